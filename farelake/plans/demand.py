"""Batch and streaming jobs that compute demand by zone and time from the silver table."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import demand
from farelake.schemas import VERSION
from farelake.sources.exports import read_table
from farelake.storage.workspace import new_run_folder
from farelake.streaming.control import Pace
from farelake.streaming.demand import (
    PickupSessions,
    SlidingDemand,
    ContinuousQuery,
    ZoneStatus,
)
from farelake.streaming.replay import run_replays, replayed
from farelake.streaming.views import MaterializedView

BOROUGH_PAIRS = """
    SELECT pickup_date, pickup_borough, dropoff_borough,
           count(*) AS trips, sum(tip_amount) AS tips, max(trip_minutes) AS longest_minutes
    FROM silver_stream
    GROUP BY pickup_date, pickup_borough, dropoff_borough"""

_PICKUP_COLUMNS = ("pickup_zone_id", "pickup_time")


def silver_view_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily trip counts and tips per borough pair with a SQL aggregation over the silver stream."""
    keys = ["pickup_date", "pickup_borough", "dropoff_borough"]
    view = ContinuousQuery(new_run_folder(spark), "silver_stream", BOROUGH_PAIRS, keys)
    return _replay_into_view(spark, data_dir, view, *keys, "tip_amount", "trip_minutes")


def sliding_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain demand per pickup zone in one-hour windows that slide every 15 minutes."""
    return _replay_into_view(
        spark,
        data_dir,
        SlidingDemand(new_run_folder(spark)),
        *_PICKUP_COLUMNS,
        "passenger_count"
    )


def pickup_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, starting a new session after a gap of more than ten minutes."""
    return _replay_into_view(
        spark,
        data_dir,
        PickupSessions(new_run_folder(spark)),
        *_PICKUP_COLUMNS,
        "passenger_count"
    )


def zone_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status row per zone with its latest trip, trip count and out-of-order trip count."""
    return _replay_into_view(
        spark, data_dir, ZoneStatus(new_run_folder(spark)), *_PICKUP_COLUMNS, "id"
    )


def watermark_delay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips the gold stream could drop as late data under each candidate watermark delay."""
    return demand.lateness_costs(_read_silver(spark, data_dir))


def zone_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's weekly trip count, week-over-week growth and share of citywide trips."""
    return demand.week_over_week(_read_silver(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow (dropoffs minus pickups) per zone and hour to show cab surpluses and shortages."""
    return demand.net_flow(_read_silver(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per color and day, which indicates the required fleet size."""
    return demand.peak_in_progress(_read_silver(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a zone's demand exceeds three times its average for that hour over the previous week."""
    return demand.spikes(_read_silver(spark, data_dir))


def next_fare_waits(
    spark: SparkSession, data_dir: str, soon_seconds: float = 600
) -> DataFrame:
    """Summarize the wait from a dropoff to the next pickup in the same zone, per zone and hour of day."""
    return demand.next_fare_waits(_read_silver(spark, data_dir), soon_seconds)


def ride_pooling_potential(
    spark: SparkSession, data_dir: str, within_seconds: float = 300
) -> DataFrame:
    """Count the rides per zone and day that could have been pooled with another ride on the same route."""
    return demand.pooling_potential(_read_silver(spark, data_dir), within_seconds)


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_trips")


def _replay_into_view(
    spark: SparkSession, data_dir: str, view: MaterializedView, *columns: str
) -> DataFrame:
    """Replay the selected ``columns`` of the silver commits into a materialized view and return its final state."""
    with replayed(_read_silver(spark, data_dir).select(*columns, VERSION)) as silver:
        run_replays(view.start(silver.read_stream(), Pace.EAGER), silver)
    return view.read()
