"""Tests that the skew-aware operators, which split large groups, match standard window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    rank,
    row_number,
    spark_partition_id,
)

from farelake.operators import ordered
from farelake.schemas import DOUBLE, LONG, STRING, build_schema
from tests.comparison import assert_same_rows
from tests.samples import make_df


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows (about half share a key, a third an amount) with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    keys = ["hot"] * 3 + [None, "a", "b"]
    amounts = [1e-9, 1.0001, 1.0002, 7.0, 7.0, 1e300]
    records = [
        (rng.choice(keys), step, rng.choice([None, -4, 1, 9]), rng.choice(amounts))
        for step in range(900)
    ]
    return make_df(
        session, build_schema(key=STRING, step=LONG, value=LONG, amount=DOUBLE), records
    ).repartition(5)


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole", "keyed"])
def test_running_sums_and_maxima(rows, keys):
    block = floor(col("step") / 7)
    sums_df = ordered.add_running_sums(rows, keys, "step", block, total="value")
    assert_same_rows(
        sums_df,
        rows.withColumn(
            "total", F.sum("value").over(ordered.rows_so_far(keys, "step"))
        ),
    )
    maxima_df = ordered.add_preceding_max(rows, keys, "step", block, top="value")
    assert_same_rows(
        maxima_df,
        rows.withColumn("top", F.max("value").over(ordered.rows_before(keys, "step"))),
    )


def test_row_index_follows_sort_order(rows):
    expected_index = (
        row_number().over(Window.partitionBy("key").orderBy("value", "step")) - 1
    )
    assert_same_rows(
        ordered.add_row_index(rows, ["key"], ["value", "step"]),
        rows.withColumn("position", expected_index),
    )


def test_row_index_is_contiguous_without_sort_order(rows):
    expected_index = row_number().over(Window.partitionBy("key").orderBy("step")) - 1
    indexed_df = ordered.add_row_index(rows, ["key"]).select("key", "position")
    assert_same_rows(indexed_df, rows.select("key", expected_index.alias("position")))


def test_ties_share_a_rank(rows):
    expected_rank = rank().over(Window.orderBy("key"))
    assert_same_rows(
        ordered.sort_and_rank(rows, "key", "rank"),
        rows.withColumn("rank", expected_rank),
    )


def test_sort_spreads_hot_key_across_partitions(rows):
    key_partitions = (
        ordered.sort_and_rank(rows, "key", "rank")
        .select("key", spark_partition_id())
        .collect()
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_percentiles_are_exact(rows):
    percentiles = {"lowest": 1, "median": 50, "p90": 90, "highest": 100}
    actual_df = ordered.compute_exact_percentiles(
        rows.groupBy("key", "amount").count(), ["key"], "amount", **percentiles
    )
    percentile_exprs = [
        expr(
            f"sort_array(collect_list(amount))[int(ceil(count(*) * {percent} / 100)) - 1] AS {name}"
        )
        for name, percent in percentiles.items()
    ]
    assert_same_rows(
        actual_df, rows.groupBy("key").agg(count("*").alias("count"), *percentile_exprs)
    )
