"""Test the template compiler and conversation round trips. All turns here are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm.chat import (
    TURN_END,
    TURN_START,
    chatml,
    chatml_turns,
    format_conversations,
    compute_conversation_digests,
    unescape,
)
from farelake.llm.corpus import read_table
from farelake.llm.template_compiler import CompiledTemplate, fold_constants
from farelake.llm.template_syntax import (
    Block,
    Constant,
    Name,
    TemplateError,
    Output,
    parse,
)
from tests.llm.samples import (
    index_by_id,
    generate_text,
    sha256,
    read_corpus_table,
    table,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    TURN_START,
    TURN_END,
    "<",
    "|im_end|>",
    "\\",
    "\n",
    "n",
    "assistant",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def looped(body: str) -> str:
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


def expected_digests(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests[conv_id] = (
            len(turns),
            sha256("".join(f"{r}\n{t}\n" for r, t in messages)),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def collect_digests(formatted_df) -> dict:
    return {
        conv_id: tuple(row.values())[1:5]
        for conv_id, row in index_by_id(
            compute_conversation_digests(formatted_df), "conv_id"
        ).items()
    }


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT),
        min_size=1,
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(turns):
    text, spans = chatml().render(turns, 0, len(turns))
    assert chatml_turns(text) == turns and text.count(TURN_START) == text.count(
        TURN_END
    ) == len(turns)
    assert [unescape(text[start:end]) for start, end in spans] == [
        t for role, t in turns if role == "assistant" and t
    ]


def test_chatml_generation_spans_cover_only_assistant_text():
    text, spans = chatml(add_generation_prompt=True).render(
        [("user", "hi"), ("assistant", "yo")], 0, 2
    )
    assert (
        text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n<|im_start|>assistant\n"
    )
    assert spans == [(52, 54)]


def test_template_syntax_and_chunked_rendering():
    body = """
        {%- if loop.first and m.role not in ('system',) %}[none]{% elif loop.index0 % 2 %}/{% else %}|{% endif -%}
        {# a comment #}{% generation %}{{ upper(trim(m.text)) or None }}{% generation %}!{% endgeneration %}
        {%- endgeneration %}{{ '.' if loop.last else '' }}"""
    template = CompiledTemplate(
        "{{ bos }}" + looped(body) + "{{ loop.length - 1 }}", bos="<s>"
    )
    turns = [("user", " a "), ("bot", ""), ("user", "c")]
    rendered = template.render(turns, 0, 3)
    assert (rendered.text, rendered.generated) == (
        "<s>[none]A!/!|C!.2",
        [(9, 11), (12, 13), (14, 16)],
    )
    assert (
        template.render(turns[:1], 0, 3).text + template.render(turns[1:], 1, 3).text
        == rendered.text
    )


def test_constants_are_folded():
    tree = parse(
        looped(
            "a{{ b + 'c' }}{% if 1 + 1 == 3 or off %}{{ m.role }}{% else %}d{% endif %}{{ m.text }}"
        )
    )
    folded = fold_constants(tree.turn, {"b": "b", "off": False}, ["m.role", "m.text"])
    assert folded == Block((Output(Constant("abcd")), Output(Name("m.text"))))


@pytest.mark.parametrize(
    "source",
    [
        *map(
            looped,
            [
                "{{ m.__class__ }}",
                "{{ m.text.upper() }}",
                "{{ open('x') }}",
                "{{ 'a' * 9 }}",
                "{{ m['x'] }}",
            ],
        ),
        *map(
            looped,
            [
                "{{ '%9s' % 1 }}",
                "{{ messages }}",
                "{{ 1 + }}",
                "{{ m.text",
                "{% if 1 %}",
                looped(""),
            ],
        ),
        *[
            "no loop",
            "{{ m.text }}" + looped(""),
            "{% for m in range(9) %}{% endfor %}",
        ],
    ],
)
def test_rejects_invalid_or_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        CompiledTemplate(source)


def test_corpus_conversations_round_trip(spark, corpus):
    rows = [tuple(row.values()) for row in read_corpus_table(corpus, "conversations")]
    assert collect_digests(
        format_conversations(read_table(spark, str(corpus), "conversations"))
    ) == expected_digests(rows)


def test_edge_case_and_long_conversations_round_trip(spark):
    long_conversation = [
        (7, turn // 3, "assistant" if turn % 2 else "user", f"{TURN_END}{turn}")
        for turn in range(95)
    ]
    edge_cases = [
        (1, 0, "user", None),
        (1, None, None, "x"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    rows = [
        *long_conversation,
        *edge_cases,
        edge_cases[-1],
        (None, 0, "assistant", generate_text(1, 50_000)),
        (None, 1, "user", ""),
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows), turns_per_part=10
    )
    assert collect_digests(formatted_df) == expected_digests(rows)
    assert dict(formatted_df.groupBy("conv_id").count().collect()) == {
        7: 10,
        1: 1,
        None: 1,
    }


def test_empty_input_returns_no_conversations(spark):
    assert collect_digests(format_conversations(table(spark, TURNS_SCHEMA, []))) == {}
