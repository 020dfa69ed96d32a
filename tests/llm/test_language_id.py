"""Test the string-kernel classifier against held-out labels and the kernel definition."""

import zlib

import numpy as np
import pytest

from farelake.llm import queries
from farelake.llm.language_id import fit_language_model, ngram_buckets
from farelake.llm.stages import filter_by_language_score
from tests.llm.samples import (
    index_by_id,
    make_documents,
    generate_text,
    read_corpus_table,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu re", "bb": "sch tz ö pf ung"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 3 + seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "cc"),
        ("no label", None),
        *[rows[0]] * 100,
    ]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, rows + edge_cases), most_examples=60, landmarks=24
    )


def test_accuracy_on_held_out_documents(spark, corpus):
    result = index_by_id(queries.document_languages(spark, str(corpus)))
    docs = read_corpus_table(corpus, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(result) == len(docs) and all(
        0 <= row["score"] <= 1 for row in result.values()
    )
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in result.items() if row["held_out"]
    }
    assert (
        np.mean([result[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        >= 0.98
    )


def test_predict_handles_edge_case_texts(spark, model):
    digit_prefixed_text = "12 " * 100_000 + generate_text(99, 500, SYLLABLES["bb"])
    texts = [
        None,
        "",
        "1 + 2",
        generate_text(98, 30, SYLLABLES["aa"]).upper(),
        digit_prefixed_text,
        "ö",
    ]
    result = index_by_id(
        make_documents(spark, texts).select(
            "doc_id", model.predict("text").alias("best")
        )
    )
    assert model.languages == ["aa", "bb"]
    assert [result[doc_id]["best"]["lang"] for doc_id in range(6)] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "bb",
    ]
    assert result[0]["best"]["score"] == 0 and result[3]["best"]["score"] > 0.8


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    docs_df = make_documents(
        spark,
        [
            generate_text(97, 40, SYLLABLES["aa"]),
            "Это совсем другое письмо",
            None,
            "42",
        ],
    )
    filtered_df = filter_by_language_score(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 0]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    docs_df = make_documents(spark, ["kalo", "7"])
    assert {
        row[0] for row in docs_df.select(empty_model.predict("text")["lang"]).collect()
    } == {"und"}
    assert list(index_by_id(filter_by_language_score(docs_df, empty_model))) == [0]


def test_bucket_overlap_matches_ngram_overlap():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    first, second = "banana bread", "a bandana"
    assert len(ngram_buckets(first, 3)) == len(extract_ngrams(first))
    assert len(
        np.intersect1d(ngram_buckets(first, 3), ngram_buckets(second, 3))
    ) == len(extract_ngrams(first) & extract_ngrams(second))


def test_preserves_ngrams_across_chunk_boundaries():
    assert np.array_equal(
        ngram_buckets("a" * 65_533 + "wxyz", 4), ngram_buckets("a" * 9 + "wxyz", 4)
    )
