"""Data quality checks and summaries for the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import quality
from farelake.schemas import VERSION
from farelake.sources.exports import read_table
from farelake.storage.append_table import AppendTable
from farelake.storage.workspace import new_run_folder


def bronze_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of bronze and list the retained rows with their copy counts."""
    trips = quality.deduplicate_trips(_read_bronze(spark, data_dir))
    deduplicated_table = AppendTable(new_run_folder(spark), trips.schema)
    deduplicated_table.append(trips, "repeat_removal")
    return deduplicated_table.read().select("id", VERSION, "copies", "last_version")


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column per color: nulls, negatives, distinct values, range and mean."""
    return quality.profile_columns(_read_bronze(spark, data_dir))


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations of implausible trips, which silver does not filter out of the gold totals."""
    return quality.find_rule_violations(_read_bronze(spark, data_dir))


def fare_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fare reversal to its original trip, since gold counts the passengers of both."""
    return quality.match_reversals(_read_bronze(spark, data_dir))


def distinct_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trips per color and month without shuffling them, to detect duplicate loads."""
    return quality.estimate_distinct_trips(_read_bronze(spark, data_dir))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares, tips and payment type shares per vendor and month."""
    return quality.compute_payment_mix(_read_bronze(spark, data_dir))


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_trips")
