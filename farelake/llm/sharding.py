"""Partition a corpus into shards of equal byte size, clustered by metadata columns.

The shards are the leaves of a k-d tree. Each node that spans multiple shards is split along its
widest dimension at the byte-weighted median. Medians are exact: the histograms of all nodes in a
level are refined together until a single value remains. This requires no sort or shuffle of the
input rows, and only one row per node is collected to the driver.

Ties are broken by a hash of the document id, so skewed values, such as a source that dominates
the corpus, are split like any other.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    greatest,
    length,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from farelake.llm.corpus import deduplicate_by_id
from farelake.operators.ordered import rows_so_far, add_row_index
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize, scratch_folder

TARGET_BYTES = 512 * 1024 * 1024
# Limits the size of the node table that is collected and broadcast.
MAX_SHARDS = 1 << 20

# Each dimension's sort key packs the coordinate into the high bits and the tiebreaker into the low bits.
_COORDINATE_BITS = 24
_TIEBREAK_BITS = 38
_NUM_BINS = 256


class _SplitSearch(NamedTuple):
    """Search state for node ``shard``: its split point is ``goal`` bytes into the key range [``low``, ``high``]."""

    shard: int
    axis: int
    low: int
    high: int
    goal: int
    bytes: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``shard`` and ``slot`` are zero-based, and slots within a shard are contiguous and ordered by id.
    The shard count is derived from ``target_bytes`` unless ``shards`` is given. A document's size is
    the UTF-8 byte length of its text (0 if null) plus one separator byte. Documents are never split,
    so a boundary may miss the median by half a document, and shards may be empty if there are too
    few documents.

    Numeric, date and timestamp dimensions are min-max scaled; other types are hashed first. Nulls
    and non-finite values map to the minimum. Documents are deduplicated with ``deduplicate_by_id``.
    """
    if not dimensions:
        raise ValueError("sharding needs at least one dimension")
    deduped_df = deduplicate_by_id(
        docs.select(*dict.fromkeys(["doc_id", "text", *dimensions]))
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    coordinates = array(*(_as_number(deduped_df, col_name) for col_name in dimensions))
    stats_cols = [
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    ]

    with scratch_folder(docs.sparkSession) as scratch:
        df = materialize(
            deduped_df.select("doc_id", *stats_cols, coordinates.alias("point")),
            scratch,
        )
        if shards is None:
            shards = math.ceil((df.agg(F.sum("size")).first()[0] or 1) / target_bytes)
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"there must be from 1 to {MAX_SHARDS} shards, not {shards}"
            )
        # A node is identified by its first shard id, and ``leaves`` is the number of shards in its subtree.
        df = _with_sort_keys(df, len(dimensions)).withColumns(
            {"shard": lit(0), "leaves": lit(shards)}
        )
        for _ in range((shards - 1).bit_length()):
            df = materialize(_split_nodes(df, len(dimensions)), scratch)
        assignments_df = add_row_index(
            df.select("doc_id", "size", "text_crc32", "shard"), ["shard"], ["doc_id"]
        )
    return assignments_df.withColumnRenamed("position", "slot")


def write_shards(docs: DataFrame, assignments_df: DataFrame, folder: Folder) -> None:
    """Write the documents to a new ``folder``, with one Parquet file per ``shard=<number>``, sorted by slot.

    ``assignments_df`` comes from ``assign_shards``. Its ``shard`` and ``slot`` replace any columns of those names.
    """
    slots_df = assignments_df.select("doc_id", "shard", "slot")
    num_shards = (slots_df.agg(F.max("shard")).first()[0] or 0) + 1
    joined_df = deduplicate_by_id(docs.drop("shard", "slot")).join(slots_df, "doc_id")
    sorted_df = joined_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(folder.path, partitionBy="shard")


def _as_number(docs: DataFrame, col_name: str) -> Column:
    data_type = docs.schema[col_name].dataType
    value = col(col_name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _with_sort_keys(df: DataFrame, num_axes: int) -> DataFrame:
    """Replace ``point`` with ``keys``, an array with one sort key per axis, each including a tiebreaker."""
    values = [col("point")[axis] / 2 for axis in range(num_axes)]
    lows, highs = df.agg(array(*map(F.min, values)), array(*map(F.max, values))).first()
    tiebreaker = shiftrightunsigned(xxhash64("doc_id"), 64 - _TIEBREAK_BITS)
    keys = []
    for value, low, high in zip(values, lows, highs, strict=True):
        scaled = (
            lit(0) if low == high else coalesce((value - low) / (high - low), lit(0))
        )
        keys.append(
            shiftleft(floor(scaled * (2**_COORDINATE_BITS - 1)), _TIEBREAK_BITS)
            + tiebreaker
        )
    return df.withColumn("keys", array(*keys)).drop("point")


def _split_nodes(df: DataFrame, num_axes: int) -> DataFrame:
    """Reassign the rows of every non-leaf node to its left or right child."""
    searches, converged = _choose_split_axes(df, num_axes), []
    while searches:
        converged += [search for search in searches if search.low == search.high]
        searches = _narrow_searches(
            df, [search for search in searches if search.low < search.high]
        )

    key = col("keys")[col("axis")]
    # Assign the median row to the side that contains most of its bytes.
    is_right = (key > col("low")) | (
        (key == col("low")) & (2 * col("goal") < col("bytes"))
    )
    left_leaves = greatest(shiftright("leaves", 1), lit(1))
    child_cols = {
        "shard": when(is_right, col("shard") + left_leaves).otherwise(col("shard")),
        "leaves": when(is_right, col("leaves") - left_leaves).otherwise(left_leaves),
    }
    return (
        _join_searches(df, converged, "left")
        .withColumns(child_cols)
        .select(*df.columns)
    )


def _choose_split_axes(df: DataFrame, num_axes: int) -> list[_SplitSearch]:
    keys = [col("keys")[axis] for axis in range(num_axes)]
    bounds = array(*map(F.min, keys)), array(*map(F.max, keys))
    searches = []
    for shard, leaves, size, lows, highs in (
        df.filter("leaves > 1")
        .groupBy("shard", "leaves")
        .agg(F.sum("size"), *bounds)
        .collect()
    ):
        widths = [
            (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
            for low, high in zip(lows, highs, strict=True)
        ]
        axis = widths.index(max(widths))
        searches.append(
            _SplitSearch(
                shard,
                axis,
                lows[axis],
                highs[axis],
                size * (leaves // 2) // leaves,
                size,
            )
        )
    return searches


def _narrow_searches(df: DataFrame, searches: list[_SplitSearch]) -> list[_SplitSearch]:
    """Narrow each search's key range to the histogram bin where the cumulative bytes first exceed ``goal``."""
    if not searches:
        return []
    histogram_df = (
        _join_searches(df, searches, "inner")
        .withColumn("key", expr("keys[axis]"))
        .filter("key BETWEEN low AND high")
        .groupBy(
            "shard",
            "axis",
            "goal",
            expr(f"(key - low) div ((high - low) div {_NUM_BINS} + 1)").alias("bin"),
        )
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("bytes"),
        )
    )
    bin_offset = F.sum("bytes").over(rows_so_far(["shard"], "bin")) - col("bytes")
    split_bins_df = histogram_df.withColumn("goal", col("goal") - bin_offset).filter(
        "goal >= 0 AND goal < bytes"
    )
    return [
        _SplitSearch(*row)
        for row in split_bins_df.select(*_SplitSearch._fields).collect()
    ]


def _join_searches(df: DataFrame, searches: list[_SplitSearch], how: str) -> DataFrame:
    schema = pa.schema(
        {
            name: pa.int32() if name in ("shard", "axis") else pa.int64()
            for name in _SplitSearch._fields
        }
    )
    table = pa.Table.from_pylist([search._asdict() for search in searches], schema)
    return df.join(broadcast(df.sparkSession.createDataFrame(table)), "shard", how)
