"""Storage for a job's working tables and intermediate results, in a folder shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelake.session import temporary_defaults
from farelake.storage.folders import Folder, Scratch

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Materialized rows are never recomputed, so their shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Compresses strings much better than the default codec and is barely slower.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's checkpoint folder. If none is set, only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
        checkpoint_dir = context.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def new_run_folder(spark: SparkSession) -> Folder:
    """Return a unique path for the tables that back a job's result."""
    return get_shared_folder(spark) / f"farelake_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Scratch]:
    """Return a temporary folder scoped to a ``with`` block, for files that no result depends on."""
    return get_shared_folder(spark).scratch()


def materialize(rows: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder, or to ``scratch`` if no result depends on them, and read them back.

    This truncates the lineage in a way that survives executor loss and pins non-deterministic
    values. It also gives the optimizer accurate size statistics: a join broadcasts the rows if
    they are small, without first shuffling the other side, and shuffles them otherwise.
    """
    spark = rows.sparkSession
    path = (scratch / uuid.uuid4().hex if scratch else new_run_folder(spark)).path
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**_COMPRESSION_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block that reads them more than once."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
