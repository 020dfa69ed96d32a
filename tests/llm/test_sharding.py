"""Test k-d sharding against a sort-based weighted median reference."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from farelake.llm import queries
from farelake.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    index_by_id,
    make_documents,
    read_corpus_table,
    table,
    with_duplicates_and_null_ids,
)

DOCUMENT_POINTS_SCHEMA = "doc_id bigint, text string, x double, y double"


def get_shard_sizes(assignments: dict) -> list[int]:
    """Return each non-empty shard's size in bytes, asserting that its slots are contiguous and ordered by ID."""
    shards = defaultdict(list)
    for _, row in sorted(assignments.items()):
        shards[row["shard"]].append(row)
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row["size"] for row in rows) for _, rows in sorted(shards.items())]


def split_by_sorting(rows: list[tuple], num_shards: int) -> list[set[int]]:
    if num_shards == 1:
        return [{row[0] for row in rows}]
    axis = max(
        (2, 3), key=lambda i: max(row[i] for row in rows) - min(row[i] for row in rows)
    )
    sorted_rows = sorted(rows, key=lambda row: row[axis])
    cumulative_bytes = [0, *accumulate(len(row[1]) + 1 for row in sorted_rows)]
    target_bytes = cumulative_bytes[-1] * (num_shards // 2) // num_shards
    split = min(
        range(len(cumulative_bytes)),
        key=lambda i: (abs(cumulative_bytes[i] - target_bytes), -i),
    )
    return split_by_sorting(sorted_rows[:split], num_shards // 2) + split_by_sorting(
        sorted_rows[split:], num_shards - num_shards // 2
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, folder):
    rng = random.Random(0)
    rows = [
        (n, "x" * rng.randrange(200), rng.random(), rng.random() ** 3)
        for n in range(400)
    ]
    rows += [(400, "", 0.0, 0.0), (401, "", 1.0, 1.0)]
    docs_df = table(spark, DOCUMENT_POINTS_SCHEMA, rows)
    assignments_df = assign_shards(docs_df, ["x", "y"], target_bytes=9_000)
    write_shards(docs_df, assignments_df, folder / "shards")
    written_ids = [
        pq.read_table(f"{folder.path}/shards/shard={shard}")["doc_id"].to_pylist()
        for shard in range(5)
    ]
    assert written_ids == [sorted(ids) for ids in split_by_sorting(rows, 5)]
    assert max(get_shard_sizes(index_by_id(assignments_df))) <= 9_000


def test_shards_are_balanced_with_tied_null_and_extreme_metadata(spark):
    values = [None, math.nan, math.inf, -1e308, 1e308, *[5.0] * 10]
    rows = [
        (n, None if n % 7 == 0 else "é" * (n % 9), values[n % 15], None)
        for n in range(600)
    ]
    assignments = index_by_id(
        assign_shards(
            with_duplicates_and_null_ids(table(spark, DOCUMENT_POINTS_SCHEMA, rows)),
            ["x", "y"],
            shards=4,
        )
    )
    sizes = get_shard_sizes(assignments)
    assert (
        len(assignments) == 600
        and len(sizes) == 4
        and max(sizes) - min(sizes) <= 2 * 17
    )
    assert (
        assignments[0]["size"],
        assignments[0]["text_crc32"],
        assignments[1]["size"],
    ) == (1, 0, 3)


def test_fewer_documents_than_shards(spark):
    assignments = index_by_id(
        assign_shards(make_documents(spark, ["x" * 500_000, "y"]), ["size"], shards=4)
    )
    assert sorted(get_shard_sizes(assignments)) == [2, 500_001]
    assert (
        assign_shards(make_documents(spark, []), ["doc_id"], shards=2).collect() == []
    )


def test_corpus_is_split_into_eight_balanced_shards(spark, corpus):
    assignments = index_by_id(queries.document_shards(spark, str(corpus)))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_corpus_table(corpus, "documents")
    }
    actual = {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in assignments.items()
    }
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    sizes = get_shard_sizes(assignments)
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= max(map(len, texts.values()))
