"""Jobs on the versioned gold table: upserts, time travel, compaction and reports."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import layers, totals
from farelake.plans import inputs
from farelake.schemas import GOLD, GOLD_KEY, VERSION
from farelake.sources.exports import read_table
from farelake.storage.keyed_table import KeyedTable
from farelake.storage.workspace import new_run_folder


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches of absolute totals into gold in order; return each row with its ``last_version``."""
    gold = inputs.create_empty_lake(spark).gold
    for updates in inputs.split_gold_updates(spark, data_dir):
        gold.merge_versions(updates)
    return gold.read_versioned().withColumnRenamed(VERSION, "last_version")


def gold_recompute_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge totals recomputed from silver into an existing gold table; return each row with its merge action."""
    gold = inputs.create_lake_with_gold(spark, data_dir).gold
    gold.merge(layers.hourly_totals(read_table(spark, data_dir, "silver_trips")))
    return totals.get_merge_result(gold.history(), gold.version)


def gold_as_of_version(
    spark: SparkSession, data_dir: str, version: int = 2000
) -> DataFrame:
    """Return the gold snapshot as of ``version``, with each row's ``last_version`` at that point."""
    gold = inputs.create_lake_with_gold(spark, data_dir).gold
    return gold.read_versioned(version).withColumnRenamed(VERSION, "last_version")


def gold_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserted and updated row counts and the resulting table size for each gold commit."""
    return totals.summarize_commits(_read_gold_updates(spark, data_dir))


def gold_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold's initial and final totals per day, to show how reliable a recent hour's totals are."""
    return totals.summarize_revisions(_read_gold_updates(spark, data_dir))


def gold_history_compaction(
    spark: SparkSession, data_dir: str, version: int = 2000
) -> DataFrame:
    """Compact gold's versions up to ``version`` into a base snapshot, and return the remaining history."""
    gold = inputs.create_lake_with_gold(spark, data_dir).gold
    gold.compact(version)
    # Report the base snapshot under ``version`` even if gold has not reached that version.
    return gold.history().selectExpr(
        f"greatest({VERSION}, {version}) AS {VERSION}", *GOLD.names
    )


def gold_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount caused by inserting updates instead of merging them, and write a repaired gold table."""
    updates = _read_gold_updates(spark, data_dir)
    KeyedTable(new_run_folder(spark), GOLD, GOLD_KEY).merge(
        totals.get_latest_snapshot(updates)
    )
    return totals.find_duplicate_keys(updates)


def busy_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in the stored gold table with more than 100 passengers, ordered by borough, zone and hour."""
    lake = inputs.create_lake_with_gold(spark, data_dir)
    lake.register("gold")
    return totals.busy_hours(lake.table("gold"))


def busy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone's consecutive busy hours into streaks."""
    return totals.find_busy_streaks(
        totals.get_latest_snapshot(_read_gold_updates(spark, data_dir))
    )


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the hourly totals up to zone, borough and city per day, with a grand total."""
    return totals.compute_daily_rollup(
        totals.get_latest_snapshot(_read_gold_updates(spark, data_dir))
    )


def top_zones_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three zones by passenger count for each borough and day."""
    return totals.find_top_zones(
        totals.get_latest_snapshot(_read_gold_updates(spark, data_dir))
    )


def _read_gold_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gold_updates")
