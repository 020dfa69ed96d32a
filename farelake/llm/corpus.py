"""Read corpus tables, and deduplicate or filter documents by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from farelake.operators.frames import broadcast_if_small
from farelake.session import configure, get_unset_settings
from farelake.storage.workspace import materialize

# Limit memory use: a Python worker holds several copies of each batch, and Spark's default allows 64 MB per batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Configure the session, limiting the Arrow batch size for Python workers unless it is already set."""
    for key, value in get_unset_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return configure_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``key``, for operators whose results reference rows by id.

    Among duplicates, the greatest row is kept, comparing sortable columns from left to right. Rows
    with a null id are dropped because results cannot reference them. Only rows with duplicate ids
    are shuffled.
    """
    valid_df = df.filter(col(key).isNotNull())
    duplicate_ids_df = (
        valid_df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(key)
    )
    if duplicate_ids_df.isEmpty():
        return valid_df
    ids_df = broadcast_if_small(materialize(duplicate_ids_df))
    sortable_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name, dtype in valid_df.dtypes
        if "map<" not in dtype
    ]
    max_row = max_by(struct("*"), struct(*sortable_cols))
    join_cond = valid_df[key] == ids_df[key]
    deduped_df = (
        valid_df.join(ids_df, join_cond, "left_semi")
        .groupBy(key)
        .agg(max_row.alias("_row"))
        .select("_row.*")
    )
    return valid_df.join(ids_df, join_cond, "left_anti").union(deduped_df)


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id is in ``excluded_df``. Rows are shuffled only if there are too many ids to broadcast."""
    ids_df = broadcast_if_small(materialize(excluded_df.select(key)))
    return df.join(ids_df, df[key] == ids_df[key], "left_anti")
