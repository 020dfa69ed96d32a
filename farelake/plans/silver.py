"""Jobs that build and maintain the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, trunc

from farelake.functions.values import sum_or_zero
from farelake.operators import layers, quality, totals
from farelake.plans import inputs
from farelake.schemas import VERSION
from farelake.session import get_parallelism
from farelake.sources.exports import ExportedTable, read_table
from farelake.storage.monthly_table import TARGET_FILE_BYTES, Period
from farelake.storage.workspace import new_run_folder
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.medallion import refine_silver
from farelake.streaming.replay import replayed
from farelake.streaming.watch import Quarantine


def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver from bronze in one batch run, using the same transformations as the stream."""
    return layers.to_silver(
        read_table(spark, data_dir, "bronze_trips"),
        read_table(spark, data_dir, "zones"),
    )


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver: parse timestamps, join pickup and dropoff zones, and filter to 2016-2020 pickups."""
    bronze = ExportedTable(spark, data_dir, "bronze_trips")
    silver = inputs.create_empty_lake(spark).silver
    await_completion(
        refine_silver(bronze, read_table(spark, data_dir, "zones"), silver, Pace.ONCE)
    )
    return silver.read()


def silver_restart_new_zones(
    spark: SparkSession, data_dir: str, last_old_version: int = 20
) -> DataFrame:
    """Stop the silver stream, load the next zone lookup and restart, so only later trips get the new names."""
    lake = inputs.create_lake_with_zones(spark, data_dir)
    with replayed(
        inputs.read_bronze_for_silver(spark, data_dir), cuts=[last_old_version]
    ) as bronze:
        bronze.release()
        await_completion(
            refine_silver(bronze, lake.zones.read(), lake.silver, Pace.ONCE)
        )
        inputs.load_next_zones(lake, data_dir)
        bronze.release()
        await_completion(
            refine_silver(bronze, lake.zones.read(), lake.silver, Pace.ONCE)
        )
    return lake.silver.read()


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that silver drops and return them with the rejection reason."""
    rejects = _build_quarantine(spark, data_dir).read()
    return rejects.select(
        "id", "pep_pickup_datetime", "pulocationid", "dolocationid", "reason"
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows for the quarantined trips that become valid with the next zone lookup."""
    return _build_quarantine(spark, data_dir).recoverable(
        inputs.read_next_zones(spark, data_dir)
    )


def silver_backfill(
    spark: SparkSession, data_dir: str, period: Period = inputs.BACKFILL_PERIOD
) -> DataFrame:
    """Backfill silver from bronze for the pickups in ``period`` and return the full table."""
    return inputs.create_lake_with_backfill(spark, data_dir, period).silver.read()


def silver_backfill_preview(
    spark: SparkSession, data_dir: str, period: Period = inputs.BACKFILL_PERIOD
) -> DataFrame:
    """Dry-run a backfill and report its daily impact on gold's row counts and revenue."""
    in_period = period.contains_sql("pickup_time")
    existing = read_table(spark, data_dir, "silver_trips")
    rebuilt = silver_batch(spark, data_dir)
    return totals.compute_backfill_impact(
        existing.filter(in_period), rebuilt.filter(in_period)
    )


def silver_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact silver's small files into a few per month and summarize each month from the compacted files."""
    silver = inputs.create_empty_lake(spark).silver
    # Write one file per version and task to mimic the output of streaming appends.
    silver.append(
        read_table(spark, data_dir, "silver_trips"), "export", split_by=VERSION
    )
    silver.compact(target_file_bytes)
    return (
        silver.read_with_paths()
        .groupBy(trunc("pickup_time", "month").alias("pickup_month"))
        .agg(
            count("*").alias("trips"),
            count_distinct("id").alias("distinct_ids"),
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
            sum_or_zero("total_amount").alias("amount"),
            count_distinct("file_path").alias("file_count"),
        )
    )


def zone_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next zone lookup with the current one and count the bronze trips affected by each change."""
    current_zones = read_table(spark, data_dir, "zones")
    next_zones = inputs.read_next_zones(spark, data_dir)
    return quality.compute_zone_change_impact(
        current_zones, next_zones, read_table(spark, data_dir, "bronze_trips")
    )


def _build_quarantine(spark: SparkSession, data_dir: str) -> Quarantine:
    quarantine = Quarantine(new_run_folder(spark), read_table(spark, data_dir, "zones"))
    await_completion(
        quarantine.start(
            ExportedTable(spark, data_dir, "bronze_trips").read_stream(
                2 * get_parallelism(spark)
            ),
            Pace.ONCE,
        )
    )
    return quarantine
