"""Bronze, silver and gold transformations. Each works on both batch and streaming DataFrames."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    signum,
    to_date,
    unix_seconds,
    uuid,
    when,
    window,
)

from farelake.functions.values import parse_time, timestamp
from farelake.operators.frames import with_column_once
from farelake.schemas import BRONZE, GOLD_KEY, SILVER, YELLOW, Fleet, total_of

# Bronze columns that silver parses or uses as lookup keys, plus the pass-through columns.
SILVER_INPUT_COLUMNS = [
    "pep_pickup_datetime",
    "pep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
]
SILVER_INPUT_COLUMNS += [name for name in BRONZE.names if name in SILVER.names]
# Maps each gold total to the silver column that it sums.
SUM_COLUMNS = {
    "total_passengers": "passenger_count",
    "total_distance": "trip_distance",
    "total_minutes": "trip_minutes",
    "total_amount": "total_amount",
}
# These silver columns and the pickup hour form the gold grouping key.
ZONE_SERIES_KEYS = ["color", "pickup_borough", "pickup_zone"]
GOLD_INPUT_COLUMNS = [*ZONE_SERIES_KEYS, "pickup_time", *SUM_COLUMNS.values()]


class PickupBounds(NamedTuple):
    """Exclusive bounds on silver pickup times. Out-of-range values come from incorrect meter clocks."""

    after: str = "2015-12-31 23:59:59"
    before: str = "2021-01-01 00:00:00"

    def contain(self, time_column: str) -> Column:
        return (col(time_column) > timestamp(self.after)) & (
            col(time_column) < timestamp(self.before)
        )


DEFAULT_BOUNDS = PickupBounds()


def to_bronze(trips: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    """Add a UUID and the fleet color to source trips, and standardize the fleet-specific time column names."""
    renames = {
        f"{fleet.time_prefix}{event}_datetime": f"pep_{event}_datetime"
        for event in ("pickup", "dropoff")
    }
    return trips.withColumnsRenamed(renames).withColumns(
        {"id": uuid(), "color": lit(fleet.color)}
    )


def with_times(bronze: DataFrame) -> DataFrame:
    """Add parsed ``pickup_time`` and ``dropoff_time`` columns. Invalid timestamps become null."""
    with_pickup_time = with_column_once(
        bronze, "pickup_time", parse_time("pep_pickup_datetime")
    )
    return with_pickup_time.withColumn(
        "dropoff_time", parse_time("pep_dropoff_datetime")
    )


def trip_seconds() -> Column:
    """Return the trip duration in seconds, with both timestamps truncated to whole seconds."""
    return unix_seconds("dropoff_time") - unix_seconds("pickup_time")


def to_silver(
    bronze: DataFrame,
    zones: DataFrame,
    bounds: PickupBounds = DEFAULT_BOUNDS,
    added: Sequence[str] = (),
) -> DataFrame:
    """Parse trips, join zone names and pass through ``added`` amounts, dropping the rows in ``silver_rejects``."""
    derived_columns = {
        "pickup_date": to_date("pickup_time"),
        "pickup_zone_id": col("pulocationid"),
        "dropoff_zone_id": col("dolocationid"),
        "trip_minutes": _round_to_minutes(trip_seconds()),
    }
    in_bounds = with_times(bronze).filter(bounds.contain("pickup_time"))
    return (
        _with_zone_names(in_bounds, zones, "inner")
        .withColumns(derived_columns)
        .select(*SILVER.names, *added)
    )


def silver_rejects(
    bronze: DataFrame, zones: DataFrame, bounds: PickupBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return the full bronze rows rejected from silver, each with the first matching ``reason``."""
    reason = (
        when(isnull("pickup_time"), "bad_pickup_time")
        .when(~bounds.contain("pickup_time"), "pickup_out_of_range")
        .when(isnull("pickup_match"), "unknown_pickup_zone")
        .when(isnull("dropoff_match"), "unknown_dropoff_zone")
    )
    enriched = _with_zone_names(with_times(bronze), zones, "left")
    return enriched.select(*bronze.columns, reason.alias("reason")).filter(
        isnotnull("reason")
    )


def hourly_totals(
    silver: DataFrame, count_trips: bool = False, added: Sequence[str] = ()
) -> DataFrame:
    """Aggregate gold totals by color, pickup zone name and hour, plus ``added`` amounts and optionally ``trips``."""
    sum_columns = SUM_COLUMNS | {total_of(amount): amount for amount in added}
    totals = {total: F.sum(column) for total, column in sum_columns.items()}
    totals |= {"trips": count("*")} if count_trips else {}
    return (
        silver.groupBy(*ZONE_SERIES_KEYS, window("pickup_time", "1 hour"))
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumns(
            {
                "pickup_start_time": col("window.start"),
                "pickup_end_time": col("window.end"),
            }
        )
        .select(*GOLD_KEY, *totals)
    )


def _round_to_minutes(seconds: Column) -> Column:
    """Round to whole minutes, half away from zero. Avoids ``round``, which allocates a BigDecimal per row."""
    return ((seconds + 30 * signum(seconds)) / 60).cast("bigint").cast("double")


def _with_zone_names(trips: DataFrame, zones: DataFrame, how: str) -> DataFrame:
    """Join the zone lookup for both pickup and dropoff. Spark broadcasts it if its files are small."""
    lookup = zones.select("locationid", "borough", "zone_name")
    for prefix, join_key in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        zone_names = lookup.toDF(
            f"{prefix}_match", f"{prefix}_borough", f"{prefix}_zone"
        )
        trips = trips.join(zone_names, col(join_key) == col(f"{prefix}_match"), how)
    return trips
