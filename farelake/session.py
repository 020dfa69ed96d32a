"""Spark session configuration for the lake's jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect results, so they override any existing session values.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# These only apply to a new session. The cache TTL lets SQL see other processes' commits after one second.
_STARTUP_CONF = {"spark.ui.enabled": "false", "spark.sql.metadataCacheTTLSeconds": "1"}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a configured session with the Spark UI disabled. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("farelake").config(map=_STARTUP_CONF)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=settings or {}).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Enforce the required settings and apply tuning defaults for any keys that are unset."""
    tuning_defaults = {
        # Parquet keeps no statistics for INT96, so time filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # List many small files with one task per core instead of one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
        # A stream lists its table's commits on every trigger. A listing job would serialize every file status each time.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # The JVM does not JIT-compile larger methods, so such stages are faster without whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    for key, value in (
        get_unset_settings(spark, tuning_defaults) | _REQUIRED_CONF
    ).items():
        spark.conf.set(key, value)
    return spark


def get_unset_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to unset keys, for jobs run and streams started inside the block."""
    applied = get_unset_settings(spark, settings)
    for key, value in applied.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_partition_count(spark: SparkSession) -> int:
    """Return a partition count for work whose cost adaptive query execution would underestimate from input size."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
