"""Test the pipeline end to end on a small synthetic corpus with one case per stage."""

import corpus_pipeline
from farelake.llm.corpus import deduplicate_by_id
from farelake.llm.stages import drop_contaminated, drop_near_duplicates
from tests.llm.samples import index_by_id, make_documents, generate_text, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def run_pipeline(
    spark, folder, docs: list[tuple], benchmark_items: list[tuple]
) -> dict:
    table(spark, DOCUMENTS_SCHEMA, docs).coalesce(2).write.parquet(
        f"{folder.path}/documents.parquet"
    )
    table(spark, ITEMS_SCHEMA, benchmark_items).write.parquet(
        f"{folder.path}/benchmark.parquet"
    )
    return index_by_id(corpus_pipeline.run(spark, folder.path))


def test_applies_every_stage_and_keeps_clean_documents(spark, folder):
    benchmark_text = generate_text(100, 30)
    clean_texts = [generate_text(seed, 200) for seed in range(20)]
    # The password is a fake test value.
    retained_texts = [
        *clean_texts,
        f"{generate_text(30, 100)} password=made-up-value",
        generate_text(31, 20_000),
    ]
    dropped_texts = [
        None,
        "",
        "12 34",
        "Совсем другое письмо",
        clean_texts[0],
        retained_texts[-1] + " kalo",
        f"{generate_text(32, 50)} {benchmark_text}",
    ]
    docs = [
        (doc_id, text, "aa" if doc_id < 20 else None, None, None)
        for doc_id, text in enumerate(retained_texts + dropped_texts)
    ]
    result = run_pipeline(
        spark,
        folder,
        [*docs, docs[1], (None, generate_text(33, 50), "aa", None, None)],
        [(1, benchmark_text)],
    )
    assert sorted(result) == list(range(len(retained_texts)))
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in result.values())
    assert (
        "secret</w>" in result[20]["decoded"] and "value" not in result[20]["decoded"]
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    assert run_pipeline(spark, folder, [], []) == {}


def test_filters_preserve_input_columns(spark):
    columns = "count", "text", "doc_id", "map(1, 2) AS component_id", "1 AS `odd.name`"
    docs_df = make_documents(spark, ["a b", "a b"]).selectExpr(*columns)
    filtered_df = drop_contaminated(
        drop_near_duplicates(docs_df.union(docs_df)), table(spark, ITEMS_SCHEMA, [])
    )
    assert filtered_df.collect() == docs_df.take(1)


def test_deduplicate_by_id_keeps_max_row(spark):
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
    )
    assert {
        doc_id: row["text"]
        for doc_id, row in index_by_id(deduplicate_by_id(docs_df)).items()
    } == {1: "b", 2: None}
