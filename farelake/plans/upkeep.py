"""Maintenance and time-travel jobs that run on a populated lake while preserving stream progress."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from farelake.functions.values import sum_or_zero
from farelake.plans import inputs
from farelake.schemas import LONG, VERSION, build_schema
from farelake.sources import unpack
from farelake.sources.exports import read_table
from farelake.storage.append_table import AppendTable
from farelake.storage.lake import Lake
from farelake.storage.monthly_table import MonthlyTable
from farelake.storage.workspace import materialize, new_run_folder, scratch_folder
from farelake.streaming.control import (
    Pace,
    process_all_available,
    await_completion,
    running,
)
from farelake.streaming.flow import BatchLimits, Flow
from farelake.streaming.medallion import FILE_INGEST, SILVER_STREAM
from farelake.streaming.purge import purge_trips
from farelake.streaming.sinks import append_to

# Compaction leaves a small file for every month with a late-arriving trip, so allow many files per batch.
_LARGE_BATCH_LIMITS = BatchLimits(bronze_files=256, silver_files=256)


def medallion_maintenance(
    spark: SparkSession, data_dir: str, load_ends: tuple[int, ...] = (13, 27)
) -> DataFrame:
    """Compact every layer and delete obsolete files between loads, returning a gold snapshot per load.

    The lake is created in a scratch folder, so this retention exercise only deletes files it wrote itself.
    """
    snapshots = []
    with scratch_folder(spark) as scratch:
        lake = Lake(scratch)
        lake.zones.replace(read_table(spark, data_dir, "zones"))
        lake.register()
        for load_no, trips in enumerate(
            inputs.split_by_version(
                read_table(spark, data_dir, "bronze_trips"), load_ends
            ),
            1,
        ):
            lake.bronze.append(trips, "export", split_by=VERSION)
            lake.bronze.compact_appends()
            Flow(lake, limits=_LARGE_BATCH_LIMITS).run_once()
            lake.silver.compact_appends()
            lake.gold.compact()
            for obsolete_folder in lake.obsolete_folders():
                scratch.remove(obsolete_folder)
            snapshots.append(
                materialize(
                    spark.sql(
                        f"SELECT {load_no} AS round_no, * FROM {lake.database}.gold"
                    )
                )
            )
    return reduce(DataFrame.union, snapshots)


def medallion_trip_purge(
    spark: SparkSession, data_dir: str, vendor: int = 4, last_before: int = 20
) -> DataFrame:
    """Purge a vendor's trips up to version ``last_before`` from all layers, load later versions, and return gold."""
    lake = inputs.create_lake_with_zones(spark, data_dir)
    pipeline = Flow(lake, additive=True)
    earlier_trips, later_trips = inputs.split_by_version(
        read_table(spark, data_dir, "bronze_trips"), [last_before]
    )
    lake.bronze.append(earlier_trips, "export")
    pipeline.run_once(count_rows=False)
    purge_trips(lake, col("vendorid") == vendor)
    lake.bronze.append(later_trips, "export")
    pipeline.run_once(count_rows=False)
    return lake.gold.read()


def medallion_add_field(
    spark: SparkSession,
    data_dir: str,
    field: str = "terminal_fee",
    added_at: str = "2019-01-17 00:00:00",
) -> DataFrame:
    """Evolve the schema with a new amount column for files arriving at or after ``added_at``, and return gold."""
    lake = inputs.create_lake_with_zones(spark, data_dir)
    with scratch_folder(spark) as scratch:
        pipeline = Flow(lake, scratch / "drop", additive=True)
        earlier_lines, later_lines = inputs.split_files_by_arrival(
            spark, data_dir, [added_at], scratch
        )
        unpack.land_files(earlier_lines, pipeline.drop)
        pipeline.run_once()
        lake.add_field(field)
        unpack.land_files(later_lines, pipeline.drop)
        pipeline.run_once()
    return lake.gold.read()


def zones_live_refresh(
    spark: SparkSession, data_dir: str, last_old_version: int = 20
) -> DataFrame:
    """Refresh the zone lookup while the streams run, so later trips get the new zone names, and return gold."""
    lake = inputs.create_lake_with_zones(spark, data_dir)
    earlier_trips, later_trips = inputs.split_by_version(
        inputs.read_bronze_for_silver(spark, data_dir), [last_old_version]
    )
    with Flow(lake).live(Pace.EAGER) as streams:
        lake.bronze.append(earlier_trips, "export")
        process_all_available(*streams)
        inputs.load_next_zones(lake, data_dir)
        lake.bronze.append(later_trips, "export")
        process_all_available(*streams)
    return lake.gold.read()


def layer_version_reads(
    spark: SparkSession,
    data_dir: str,
    load_starts: tuple[str, ...] = ("2018-12-24", "2019-01-07"),
) -> DataFrame:
    """Count rows and passengers per layer and load, as of the load's last version and streamed from the next one."""
    lake = inputs.create_lake_with_zones(spark, data_dir)
    end_versions = {}
    with scratch_folder(spark) as scratch:
        pipeline = Flow(lake, scratch / "drop", streams=[FILE_INGEST, SILVER_STREAM])
        for load_no, lines in enumerate(
            inputs.split_files_by_arrival(spark, data_dir, load_starts, scratch), 1
        ):
            unpack.land_files(lines, pipeline.drop)
            pipeline.run_once()
            end_versions |= {
                ("bronze", load_no): lake.bronze.version,
                ("silver", load_no): lake.silver.version,
            }

    results = []
    with running() as streams:
        for (layer, load_no), version in end_versions.items():
            table: MonthlyTable = getattr(lake, layer)
            sink = AppendTable(
                new_run_folder(spark),
                build_schema(rows_after=LONG, passengers_after=LONG),
            )
            later_trips = table.read_stream(
                reader=sink.folder, starting_version=version + 1
            ).select("passenger_count")
            streams.append(
                append_to(
                    later_trips,
                    sink,
                    "later_rows",
                    Pace.ONCE,
                    lambda batch: _count_rows_and_passengers(batch, "after"),
                )
            )
            key_cols = (
                lit(layer).alias("layer"),
                lit(load_no).alias("load_no"),
                expr(f"{version}L AS end_version"),
            )
            results.append(
                (
                    key_cols,
                    _count_rows_and_passengers(table.read_versioned(version), "as_of"),
                    sink,
                )
            )
        await_completion(*streams)
    count_dfs = [
        as_of.unionByName(sink.read(), True).select(*key_cols, "*")
        for key_cols, as_of, sink in results
    ]
    counts = reduce(DataFrame.union, count_dfs)
    return counts.groupBy(counts.columns[:3]).agg(
        *(sum_or_zero(name).alias(name) for name in counts.columns[3:])
    )


def _count_rows_and_passengers(trips: DataFrame, suffix: str) -> DataFrame:
    return trips.agg(
        count("*").alias(f"rows_{suffix}"),
        F.sum("passenger_count").alias(f"passengers_{suffix}"),
    )
