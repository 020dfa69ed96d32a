"""Render conversations as training text with loss masks, and parse the rendered text."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    struct,
)

from farelake.llm.template_compiler import CompiledTemplate
from farelake.operators.frames import join_null_safe
from farelake.operators.ordered import add_row_index
from farelake.storage.workspace import materialize

# Longer conversations are split into parts of this many turns, which can be rendered in parallel.
TURNS_PER_PART = 256

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML = r"""
{%- for message in messages -%}
    {{ start + message.role + '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text }}{% endgeneration %}
    {%- else -%}
        {{ message.text }}
    {%- endif -%}
    {{ end + '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ start + 'assistant\n' }}{% endif -%}
"""

_CHATML_TURN = re.compile(
    rf"{re.escape(TURN_START)}((?:\\.|[^\\\n])*+)\n(.*?){re.escape(TURN_END)}\n",
    re.DOTALL,
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class ChatFormat:
    """A chat template and the control tokens that only the template may emit.

    Roles and texts are escaped before rendering. A backslash is inserted after the first character
    of each control token (matched case-insensitively), before each backslash, and before each
    newline in a role. This prevents messages from injecting turn boundaries, and ``unescape``
    restores the original exactly.
    """

    def __init__(self, source: str, control_tokens: Sequence[str], **constants: object):
        if any(
            len(token) < 2 or "\\" in token or "\n" in token for token in control_tokens
        ):
            raise ValueError(
                "a control string has two or more characters, and no backslash or line break"
            )
        self.template = CompiledTemplate(source, **constants)
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._needs_escape = re.compile(
            "|".join([r"\\", *first_char_patterns]), re.IGNORECASE
        )

    def escape(self, text: str) -> str:
        """Escape control tokens and backslashes in ``text``."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    def render(
        self, turns: Iterable[tuple[str, str]], offset: int, total: int
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and loss spans for ``turns``, starting at ``offset`` in a conversation of ``total`` turns."""
        escaped = (
            (self.escape(role).replace("\n", "\\\n"), self.escape(text))
            for role, text in turns
        )
        rendered = self.template.render(escaped, offset, total)
        return rendered.text, rendered.generated


def chatml(add_generation_prompt: bool = False) -> ChatFormat:
    """Return the ChatML format, with loss spans covering only the assistant's text."""
    markers = {"start": TURN_START, "end": TURN_END}
    return ChatFormat(
        CHATML,
        list(markers.values()),
        add_generation_prompt=add_generation_prompt,
        **markers,
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by a ``ChatFormat``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows as training text, using ChatML by default.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans`` (code point offsets, ``end`` exclusive).
    Each conversation produces one row, part 0, unless it exceeds ``turns_per_part`` turns. Longer
    conversations are split so that no task collects an unbounded number of turns; concatenate the
    parts in order to get the full text.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn``, nulls first,
    with ties broken by role and then text. A null role or text is treated as empty. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored.
    """
    df = turns_df.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    )
    turn_counts_df = df.groupBy("conv_id").agg(count("*").alias("total"))
    long_df = materialize(turn_counts_df.filter(col("total") > turns_per_part))
    parts_df = df.selectExpr("*", "0L AS part", "bigint(NULL) AS total")
    if not long_df.isEmpty():
        indexed_df = add_row_index(
            join_null_safe(df, long_df, ["conv_id"]),
            ["conv_id"],
            ["turn", "role", "text"],
        )
        split_df = indexed_df.withColumn(
            "part", expr(f"position div {turns_per_part}")
        ).drop("position")
        parts_df = join_null_safe(parts_df, long_df, ["conv_id"], "anti").unionByName(
            split_df
        )

    grouped_df = parts_df.groupBy("conv_id", "part", "total").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    position_cols = col("part") * turns_per_part, coalesce("total", size("turns"))
    rendered = _render_turns_column(
        chat_format or chatml(), col("turns.role"), col("turns.text"), *position_cols
    )
    return grouped_df.select("conv_id", "part", rendered.alias("rendered")).select(
        "conv_id", "part", "rendered.*"
    )


def chatml_turns(text: str) -> list[tuple[str, str]]:
    """Parse ChatML text into its original (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests to audit the ChatML output of ``format_conversations`` against its source.

    ``n_turns`` counts the turns, and ``turns_sha256`` hashes every role and text, each followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.
    ``formatted_chars`` is the rendered length. SHA-256 is sequential, so a single task streams each
    conversation's parts in order.
    """
    id_type = formatted_df.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (conv_id, text, spans)
            for batch in batches
            for conv_id, text, spans in zip(
                batch[0], batch[1].to_pylist(), batch[2].to_pylist(), strict=True
            )
        )
        digests = (
            (conv_id, _compute_digests(group))
            for conv_id, group in groupby(parts, lambda part: part[0])
        )
        for digest_batch in batched(digests, 4_096):
            conv_ids, rows = zip(*digest_batch, strict=True)
            yield pa.RecordBatch.from_pylist(list(rows)).add_column(
                0, "conv_id", pa.array(conv_ids, conv_ids[0].type)
            )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.select("conv_id", "text", "loss_spans").mapInArrow(
        digest, f"conv_id {id_type}, {_DIGEST_SCHEMA}"
    )


def _render_turns_column(
    chat_format: ChatFormat, roles: Column, texts: Column, offset: Column, total: Column
) -> Column:
    @arrow_udf("text string, loss_spans array<struct<start: int, end: int>>")
    def render_turns(*arrays: pa.Array) -> pa.Array:
        parts = zip(*(array.to_pylist() for array in arrays), strict=True)
        rendered = [
            chat_format.render(zip(roles, texts, strict=True), *position)
            for roles, texts, *position in parts
        ]
        return pa.array(
            rendered, pa.struct({"text": pa.string(), "loss_spans": _SPANS_TYPE})
        )

    return render_turns.asNondeterministic()(roles, texts, offset, total)


def _compute_digests(parts: Iterable[tuple[pa.Scalar, str, list[dict]]]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, spans in parts:
        turns = chatml_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
