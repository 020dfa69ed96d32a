"""Test the token automaton against sequential BPE merges, and the tokenizer against the tokenizers library."""

import json
import os
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import queries
from farelake.llm.bpe import BpeTokenizer, Encoder
from farelake.llm.token_automaton import NO_ARC, START_STATE, TokenAutomaton
from farelake.llm.tokenizer_file import TokenizerFile, UnsupportedTokenizerError
from farelake.llm.transition_tables import MAX_VECTORIZED_LENGTH, TransitionTables
from tests.llm.samples import (
    index_by_id,
    make_documents,
    generate_text,
    sha256,
    read_corpus_table,
    table,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic edge cases for normalization, pre-tokenization and merging.
EDGE_CASE_TEXTS = [
    *(None, "", " \n\t", "ΟΔΟΣ İstanbul e\u0301 ǅ ﬁ", "it's  12,345\xa0 \n€\x1cx\x00"),
    "日本語 👩\u200d👩\u200d👧 \U00010d50a\u07fd",
    *(
        "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|>",
        "</w> x</w>",
        "a" * 20_001,
        generate_text(1, 30_000),
    ),
]
SNIPPETS = [*" \n\xa0\x1c'.=saAÉİΣ1\u0301\u0338", "'ll", "<|endoftext|>"]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@st.composite
def merge_lists(draw) -> list[tuple[str, str]]:
    tokens, merges = ["a", "b"], []
    for _ in range(draw(st.integers(0, 12))):
        merges.append((draw(st.sampled_from(tokens)), draw(st.sampled_from(tokens))))
        if "".join(merges[-1]) in tokens:
            merges.pop()
        else:
            tokens.append("".join(merges[-1]))
    return merges


def compile_automaton(
    merges: list[tuple[str, str]],
) -> tuple[list[str], TokenAutomaton]:
    vocab = ["a", "b", *map("".join, merges)]
    merge_ids = [
        (vocab.index(left), vocab.index(right), vocab.index(left + right))
        for left, right in merges
    ]
    return vocab, TokenAutomaton(len(vocab), [0, 1], merge_ids)


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    delimited = "".join(f" {symbol} " for symbol in word)
    for left, right in merges:
        delimited = delimited.replace(f" {left}  {right} ", f" {left}{right} ")
    return delimited.split()


@settings(max_examples=300, deadline=None)
@given(merge_lists(), st.text("ab", max_size=30))
def test_automaton_path_matches_sequential_merges(merges, word):
    vocab, automaton = compile_automaton(merges)
    assert [
        vocab[token] for token in automaton.path(list(map(vocab.index, word)))
    ] == apply_merges_sequentially(word, merges)


@settings(max_examples=200, deadline=None)
@given(merge_lists(), st.lists(st.text("ab", min_size=1, max_size=30), max_size=8))
def test_vectorized_paths_match_sequential_merges(merges, short_words):
    vocab, automaton = compile_automaton(merges)
    words = [*short_words[:1], "ab" * MAX_VECTORIZED_LENGTH, *short_words[1:]]
    symbols = np.array(list(map(vocab.index, "".join(words))))
    tokens, offsets = TransitionTables(automaton).paths(
        symbols, np.cumsum([0, *map(len, words)])
    )
    actual = [
        [vocab[token] for token in tokens[start:end]]
        for start, end in pairwise(offsets)
    ]
    assert actual == [apply_merges_sequentially(word, merges) for word in words]


@settings(deadline=None)
@given(merge_lists())
def test_automaton_accepts_only_canonical_tokenizations(merges):
    vocab, automaton = compile_automaton(merges)
    for first, second in product(vocab, repeat=2):
        state = automaton.step(START_STATE, vocab.index(first))
        accepted = (
            state != NO_ARC and automaton.step(state, vocab.index(second)) != NO_ARC
        )
        assert accepted == (
            apply_merges_sequentially(first + second, merges) == [first, second]
        )


def test_rejects_merge_with_forward_reference():
    with pytest.raises(ValueError, match="later merge"):
        TokenAutomaton(4, [0, 1], [(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_for_arbitrary_text(name):
    encoder = Encoder(TokenizerFile(name))
    reference = load_reference_tokenizer(name)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.characters(codec="utf-8") | st.sampled_from(SNIPPETS)).map(
                "".join
            )
        )
    )
    def assert_ids_match(texts):
        actual = encoder.id_lists(pa.array(texts, pa.string())).to_pylist()
        assert actual == [reference.encode(text or "").ids for text in texts]

    assert_ids_match()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_preserves_word_boundaries_across_code_points(name):
    texts = [
        "{0}a {0}{0}. A{0}'s{0}  {0},".format(chr(code_point))
        for code_point in range(0x3100)
    ]
    actual = Encoder(TokenizerFile(name)).id_lists(pa.array(texts)).to_pylist()
    assert actual == [
        encoding.ids for encoding in load_reference_tokenizer(name).encode_batch(texts)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    tokenizer = BpeTokenizer(name)
    reference = load_reference_tokenizer(name)
    encoded_df = (
        make_documents(spark, EDGE_CASE_TEXTS)
        .coalesce(1)
        .withColumn("ids", tokenizer.encode("text"))
    )
    for row in encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect():
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert name.startswith("word") or row.decoded == (row.text or "")

    edge_case_ids_df = table(
        spark, "ids array<int>", [(None,), ([],), ([None, -1, 10**6, 0],)]
    ).coalesce(1)
    assert [
        row[0] for row in edge_case_ids_df.select(tokenizer.decode("ids")).collect()
    ] == ["", "", "!"]
    assert make_documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(UnsupportedTokenizerError, match="normalizer"):
        BpeTokenizer("other.json", str(tmp_path))


def test_corpus_token_digests_match_reference(spark, corpus):
    reference = load_reference_tokenizer(queries.TOKENIZER)
    result = index_by_id(queries.token_digests(spark, str(corpus)))
    for doc in read_corpus_table(corpus, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        digests = sha256(np.array(ids, "<u4").tobytes()), sha256(
            reference.decode(ids, skip_special_tokens=False)
        )
        assert tuple(result[doc["doc_id"]].values()) == (
            doc["doc_id"],
            len(ids),
            *digests,
        )
