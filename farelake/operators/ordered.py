"""Running totals, row indexes and percentiles that scale to groups of any size.

A plain window processes each group in a single task. These operators split each group into contiguous
blocks, process the blocks in parallel, and carry one summary row per block across block boundaries.
``block`` must be an expression that is non-decreasing in ``order``, such as a timestamp truncated to
the hour. Callers that know their groups are small can pass None to use a plain window.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from farelake.operators.frames import join_null_safe
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize, scratch_folder

_BLOCK = "_block"
# Number of log-scale blocks per power of two, used to bucket values for percentiles.
_BLOCKS_PER_OCTAVE = 64


def rows_before(keys: list[str | Column], *order: str) -> WindowSpec:
    """Return a window over the group's rows preceding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def rows_so_far(keys: list[str | Column], *order: str) -> WindowSpec:
    """Return a window over the group's rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def add_running_sums(
    rows: DataFrame, keys: list[str], order: str, block: Column | None, **sums: str
) -> DataFrame:
    """For each ``name=column``, add the column's running sum within the group, including the current row."""
    return _add_running_aggregates(rows, keys, order, block, F.sum, rows_so_far, sums)


def add_preceding_max(
    rows: DataFrame, keys: list[str], order: str, block: Column | None, **maxima: str
) -> DataFrame:
    """For each ``name=column``, add the column's maximum over the group's preceding rows."""
    return _add_running_aggregates(rows, keys, order, block, F.max, rows_before, maxima)


def add_row_index(
    rows: DataFrame,
    keys: list[str],
    order: list[str] | None = None,
    scratch: Folder | None = None,
) -> DataFrame:
    """Add ``position``, the zero-based row index within each group, sorted by ``order``.

    Blocks are range partitions of the sorted rows, so they are balanced regardless of the values. Without
    ``order``, the input partitions serve as blocks and the rows are not shuffled. The result reads
    materialized data, so ``scratch``, if given, must exist for as long as the result is used.
    """
    sort_keys = [*keys, *(order or [])]
    sorted_rows = (
        rows.repartitionByRange(*sort_keys) if order else rows
    ).sortWithinPartitions(*sort_keys)
    # Materialize, because recomputation could change the partition boundaries.
    id_columns = {_BLOCK: spark_partition_id(), "_row": monotonically_increasing_id()}
    materialized = materialize(sorted_rows.withColumns(id_columns), scratch)
    preceding_count = coalesce(
        F.sum(count("*")).over(rows_before(keys, _BLOCK)), lit(0)
    )
    offsets = materialize(
        materialized.groupBy(*keys, _BLOCK).agg(
            (preceding_count - F.min("_row")).alias("_shift")
        ),
        scratch,
    )
    position = col("_row") + col("_shift")
    return join_null_safe(materialized, offsets, [*keys, _BLOCK]).select(
        *rows.columns, position.alias("position")
    )


def sort_and_rank(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Sort by ``column`` ascending, nulls first, and add a 1-based rank. Ties share a rank.

    ``df`` is scanned several times, so it should be a table or otherwise materialized.
    """
    counts = df.groupBy(column).agg(count("*").alias("_rows"))
    rank = (col("_through") - col("_rows") + 1).alias(rank_column)
    with scratch_folder(df.sparkSession) as scratch:
        ranges = materialize(
            counts.repartitionByRange(column).withColumn(
                "_range", spark_partition_id()
            ),
            scratch,
        )
        ranks = materialize(
            add_running_sums(
                ranges, [], column, col("_range"), _through="_rows"
            ).select(column, rank)
        )
    # The tiebreaker lets rows with a heavily skewed value span several partitions.
    ranked = join_null_safe(
        df.withColumn("_tie", spark_partition_id()), ranks, [column]
    )
    return ranked.orderBy(rank_column, "_tie").drop("_tie")


def compute_exact_percentiles(
    frequencies: DataFrame, keys: list[str], column: str, **percentiles: int
) -> DataFrame:
    """Return each group's ``count`` and, for each ``name=percent``, the value at rank ceil(count * percent / 100).

    ``frequencies`` has one row per group and positive value of ``column``, with the value's ``count``.
    Only the blocks that contain a requested percentile are sorted.
    """
    with_block = frequencies.withColumn(
        _BLOCK, floor(log2(column) * _BLOCKS_PER_OCTAVE)
    )
    block_size = F.sum("count")
    block_stats = with_block.groupBy(*keys, _BLOCK).agg(
        block_size.alias("_size"),
        (F.sum(block_size).over(rows_so_far(keys, _BLOCK)) - block_size).alias(
            "_before"
        ),
        F.sum(block_size).over(Window.partitionBy(*keys)).alias("_total"),
    )
    ranks = {
        name: expr(f"(_total * {percent} + 99) div 100")
        for name, percent in percentiles.items()
    }
    has_percentile = reduce(
        or_,
        [(rank - col("_before")).between(1, col("_size")) for rank in ranks.values()],
    )
    cumulative_count = col("_before") + F.sum("count").over(
        rows_so_far([*keys, _BLOCK], column)
    )
    agg_exprs = [
        F.min(when(col("_reached") >= rank, col(column))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        join_null_safe(with_block, block_stats.filter(has_percentile), [*keys, _BLOCK])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(F.max("_total").alias("count"), *agg_exprs)
    )


def _add_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order: str,
    block: Column | None,
    agg_fn: Callable[[Column | str], Column],
    window_fn: Callable[..., WindowSpec],
    outputs: dict[str, str],
) -> DataFrame:
    """Apply ``agg_fn`` cumulatively within each block, seeded with one row that aggregates all preceding blocks."""
    if block is None:
        return rows.withColumns(
            {
                name: agg_fn(column).over(window_fn(keys, order))
                for name, column in outputs.items()
            }
        )
    with_block = rows.withColumn(_BLOCK, block)
    prefix_aggs = [
        agg_fn(agg_fn(column)).over(rows_before(keys, _BLOCK)).alias(column)
        for column in outputs.values()
    ]
    seed_rows = (
        with_block.groupBy(*keys, _BLOCK)
        .agg(*prefix_aggs)
        .withColumn("_is_row", lit(False))
    )
    block_window = window_fn([*keys, _BLOCK], "_is_row", order)
    return (
        with_block.withColumn("_is_row", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(column).over(block_window)
                for name, column in outputs.items()
            }
        )
        .filter("_is_row")
        .drop(_BLOCK, "_is_row")
    )
