"""General-purpose DataFrame helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, explode, lit, octet_length

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small. Scans ``df``, which should be flat and materialized."""
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    estimated_bytes = df.agg(
        F.sum(sum(byte_lengths, lit(16 * len(df.columns))))
    ).first()[0]
    return broadcast(df) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    No broadcast hint is added: Spark broadcasts ``right`` if it is small enough, and otherwise
    shuffles and splits skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if several downstream filters use it.

    Catalyst pushes a filter below a projection by inlining the column's expression into every
    predicate. Wrapping the expression in a single-row generator prevents that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))
