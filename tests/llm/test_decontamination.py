"""Test the phrase index against a brute-force scan, and check the contamination rule."""

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import lit, split

from farelake.llm import decontamination, queries, queries_sql
from farelake.llm.decontamination import measure_contamination
from farelake.llm.phrase_index import PhraseIndex
from tests.llm.samples import (
    index_by_id,
    make_documents,
    generate_text,
    table,
    with_duplicates_and_null_ids,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def find_matches_brute_force(
    words: list[str], terms: list[str], slop: int
) -> set[tuple[int, int]]:
    matches = set()
    for start in range(-slop, len(words)):
        positions = [
            next(
                (
                    pos
                    for pos in range(
                        max(expected_pos, 0), min(expected_pos + slop + 1, len(words))
                    )
                    if words[pos] == term
                ),
                None,
            )
            for expected_pos, term in enumerate(terms, start)
        ]
        if None not in positions and any(
            pos == expected_pos for expected_pos, pos in enumerate(positions, start)
        ):
            matches.add((start, max(positions) + 1))
    return matches


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, folder, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcd", k=rng.randint(1, 40)) for _ in range(30)]
    phrases = [rng.choices("aabbcde", k=rng.randint(0, 5)) for _ in range(25)]
    index = PhraseIndex.build(
        make_documents(spark, map(" ".join, texts)), split("text", " "), folder=folder
    )
    matches_df = index.search(
        table(spark, "phrase_id bigint, terms array<string>", enumerate(phrases)), slop
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        (phrase_id, doc_id, *match)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for match in find_matches_brute_force(words, terms, slop)
    )


def test_word_delimiters_and_lowercasing_are_ascii_only(spark):
    texts = [f"a{chr(code_point)}B" for code_point in range(0x250)]
    texts += [
        "",
        " ",
        "...",
        "\0",
        "  One,\t\r\ntwo!  ",
        "İSTANBUL\u3000ΟΔΟΣ 😀X\u2028K\u212a",
    ]
    words_df = make_documents(spark, [*texts, None]).select(
        "doc_id", decontamination.words("text").alias("words")
    )
    expected = [
        re.findall(r"(?:[0-9a-z]|[^\0-\x7f])+", text.encode().lower().decode())
        for text in texts
    ]
    assert [row["words"] for _, row in sorted(index_by_id(words_df).items())] == [
        *expected,
        None,
    ]


def test_invalid_utf8_bytes_do_not_split_words(spark):
    # Synthetic input: an invalid byte inside a word, and a multibyte sequence truncated by a comma.
    invalid_utf8 = lit(b"A\xffb c\xc3,d").cast("string")
    assert spark.range(1).select(decontamination.words(invalid_utf8)).first()[0] == [
        "a\ufffdb",
        "c\ufffd",
        "d",
    ]


def test_word_splitting_avoids_regexp_functions(spark, corpus, capsys):
    spark.read.parquet(str(corpus / "documents.parquet")).select(
        decontamination.words("text").alias("words")
    ).explain()
    plan = capsys.readouterr().out
    assert "regexp" not in plan and plan.count("translate(") == 1


def test_contamination_handles_edge_case_documents_and_items(spark):
    item_words = [f"w{i}" for i in range(15)]
    passage = " ".join(item_words[:13])
    texts = [
        ", ".join(item_words).upper(),
        f"{passage} {generate_text(1, 247)}",
        f"{passage} {generate_text(1, 248)}",
        " ".join(item_words[:12]),
        f"{generate_text(2, 60_000)} Short-Ä short_Ä x short ä",
        None,
        "",
    ]
    benchmark_items = [(10, " ".join(item_words))] * 2 + [
        (9, passage),
        (3, "short Ä"),
        (4, None),
        (5, "..."),
        (None, "x"),
    ]
    docs_df = with_duplicates_and_null_ids(make_documents(spark, texts))
    result = index_by_id(
        measure_contamination(docs_df, table(spark, ITEMS_SCHEMA, benchmark_items))
    )
    summary = {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for doc_id, row in result.items()
    }
    assert summary == {
        0: (15, 15, [9, 10], True),
        1: (260, 13, [9, 10], True),
        2: (261, 13, [9, 10], False),
        3: (12, 0, [], False),
        4: (60_007, 5, [3], False),
        5: (0, 0, [], False),
        6: (0, 0, [], False),
    }
    assert result[4]["spans"] == [{"start": 60_000, "end": 60_005}]


def test_empty_benchmark_produces_no_matches(spark):
    result = index_by_id(
        measure_contamination(
            make_documents(spark, ["two words"]), table(spark, ITEMS_SCHEMA, [])
        )
    )
    assert (result[0]["n_words"], result[0]["n_hit"], result[0]["contaminated"]) == (
        2,
        0,
        False,
    )


def test_benchmark_overlap_matches_reference_sql(spark, corpus):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(str(corpus / f"{name}.parquet")).create_view(name)
    expected = sorted(connection.sql(queries_sql.BENCHMARK_OVERLAP).fetchall())
    assert (
        sorted(map(tuple, queries.benchmark_overlap(spark, str(corpus)).collect()))
        == expected
    )
    assert any(row[-1] for row in expected)
