"""Test suffix arrays and repeated substring removal against brute-force implementations."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.fragments import split_into_fragments
from farelake.llm.repeats import remove_repeats, repeat_groups
from farelake.llm.suffix_array import EnhancedSuffixArray
from tests.llm.samples import (
    index_by_id,
    make_documents,
    generate_text,
    sha256,
    read_corpus_table,
    with_duplicates_and_null_ids,
)

BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), min_size=3, max_size=12).map(bytes),
    min_size=1,
    max_size=5,
)


def remove_repeats_brute_force(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(content[start : start + window])
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                list(map(tuple, spans.tolist())),
                np.frombuffer(content, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def assert_repeats_removed(
    docs_df, texts: list[str | None], window: int, **options
) -> None:
    result = index_by_id(remove_repeats(docs_df, window, **options))
    actual = [
        ([tuple(span.values()) for span in row["spans"]], row["kept"])
        for _, row in sorted(result.items())
    ]
    assert actual == remove_repeats_brute_force(texts, window)


@settings(deadline=None)
@given(BYTE_STRINGS)
def test_maximal_repeats_match_brute_force(strings):
    occurrences = defaultdict(set)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences[string[start:end]].add((string_index, start))

    def is_diverse(group: set, shift: int) -> bool:
        return (
            len(
                {
                    (
                        strings[i][pos + shift]
                        if 0 <= pos + shift < len(strings[i])
                        else (i,)
                    )
                    for i, pos in group
                }
            )
            > 1
        )

    expected = [
        (len(s), sorted(group))
        for s, group in occurrences.items()
        if is_diverse(group, -1) and is_diverse(group, len(s))
    ]
    suffix_array = EnhancedSuffixArray(strings, 3)
    lengths, counts, suffixes = suffix_array.maximal_repeats()
    groups = zip(lengths, np.split(suffixes, np.cumsum(counts)), strict=False)
    actual = [
        (
            length,
            sorted(
                zip(suffix_array.string[group], suffix_array.offset[group], strict=True)
            ),
        )
        for length, group in groups
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("window", [1, 7, 100])
def test_fragments_cover_each_window_once_with_content_defined_anchors(window):
    texts = [
        text.encode()
        for text in (
            generate_text(1, 6_000),
            "ab" * 400,
            generate_text(2, 30) + generate_text(1, 200),
            "x" * window,
        )
    ]
    anchors, positions = defaultdict(set), []
    for text_index, start, num_windows, anchor, has_repeats in zip(
        *split_into_fragments(texts, window), strict=True
    ):
        assert 1 <= num_windows <= window
        assert (
            has_repeats
            or len(
                {
                    texts[text_index][pos : pos + window]
                    for pos in range(start, start + num_windows)
                }
            )
            == num_windows
        )
        for pos in range(start, start + num_windows):
            anchors[texts[text_index][pos : pos + window]].add(anchor)
            positions.append((text_index, pos))
    assert positions == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


def test_removes_repeats_from_edge_case_documents(spark):
    passage = generate_text(1, 60)
    line = generate_text(2, 12)
    texts = [
        *(
            passage,
            passage,
            None,
            "",
            "é" * 400,
            passage[:99],
            passage[1:101],
            "\x00" * 250,
        ),
        *(passage[:150], passage[150:]),
        f"{generate_text(4, 20)} {'stutter ' * 14}{generate_text(5, 20)}",
        generate_text(3, 30_000) + passage + generate_text(3, 100),
        *(
            f"{generate_text(seed, 20)} {line} {generate_text(seed % 5, 20)}"
            for seed in range(10, 60)
        ),
    ]
    assert_repeats_removed(
        with_duplicates_and_null_ids(make_documents(spark, texts)),
        texts,
        100,
        most_variants=4,
    )


def test_removes_repeats_from_highly_repetitive_text(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(40)]
    assert_repeats_removed(make_documents(spark, texts), texts, 12, most_variants=60)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_corpus_repeat_removal_matches_brute_force(spark, exports):
    docs = sorted(
        read_corpus_table(exports / "sf0.001", "documents"),
        key=lambda doc: doc["doc_id"],
    )
    result = index_by_id(queries.repeat_removal(spark, str(exports / "sf0.001")))
    for doc, (spans, remaining_bytes) in zip(
        docs,
        remove_repeats_brute_force([doc["text"] for doc in docs], 100),
        strict=True,
    ):
        size = len(doc["text"].encode())
        assert tuple(result[doc["doc_id"]].values())[1:] == (
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )


def test_repeat_groups_list_all_occurrences_without_splitting_long_repeats(spark):
    passage = generate_text(1, 60)
    long_passage = generate_text(3, 300)
    texts = [
        passage,
        passage,
        f"A{passage}A",
        f"B{passage[:200]}B{passage[:200]}C",
        generate_text(2, 60),
        long_passage,
        f"D{long_passage}D",
    ]
    rows = sorted(
        repeat_groups(make_documents(spark, texts), most_variants=2).collect()
    )
    groups = [
        [(row.doc_id, row.start, row.length) for row in group_rows]
        for _, group_rows in groupby(rows, lambda row: row[0])
    ]
    for occurrences in groups:
        (content,) = {
            texts[doc_id][start : start + length]
            for doc_id, start, length in occurrences
        }
        expected = [
            (i, pos)
            for i, text in enumerate(texts)
            for pos in range(len(text))
            if text.startswith(content, pos)
        ]
        assert [occurrence[:2] for occurrence in occurrences] == expected
    covered_positions = {
        pos
        for row in rows
        if row.doc_id == 1
        for pos in range(row.start, row.start + row.length)
    }
    assert covered_positions == set(range(len(passage))) and 4 not in {
        row.doc_id for row in rows
    }
    assert [occurrences for occurrences in groups if occurrences[0][0] == 5] == [
        [(5, 0, len(long_passage)), (6, 1, len(long_passage))]
    ]
