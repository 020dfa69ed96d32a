"""Taxi demand metrics by zone and time, computed from silver trips.

Trips are pre-aggregated by zone and hour or week before window functions are applied, so window
partition sizes scale with the calendar or the zone table rather than with trip volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    expr,
    hour,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    to_date,
    trunc,
    try_divide,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from farelake.functions.values import sum_or_zero
from farelake.operators.layers import ZONE_SERIES_KEYS
from farelake.operators.ordered import (
    compute_exact_percentiles,
    add_preceding_max,
    rows_so_far,
    add_running_sums,
)
from farelake.operators.versions import version_block
from farelake.schemas import ROUTE_KEY, VERSION
from farelake.storage.workspace import materialize

CANDIDATE_DELAY_HOURS = (1, 6, 24, 72, 168)

_MICROS_PER_SECOND = 1_000_000


def hourly_pickups(silver: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup zone and ``hour_start``. Hours without trips are omitted."""
    return silver.groupBy("pickup_zone_id", _hour_start("pickup_time")).agg(
        count("*").alias("trips")
    )


def week_over_week(silver: DataFrame) -> DataFrame:
    """Compute each zone's weekly trip count, week-over-week growth and share of citywide trips."""
    previous_week = (
        Window.partitionBy("pickup_zone_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        silver.groupBy(
            "pickup_zone_id", trunc("pickup_time", "week").alias("week_start")
        )
        .agg(count("*").alias("trips"))
        .withColumn("previous_trips", zeroifnull(F.sum("trips").over(previous_week)))
        .withColumn(
            "growth", try_divide(col("trips") - col("previous_trips"), "previous_trips")
        )
        .withColumn(
            "city_share",
            col("trips") / F.sum("trips").over(Window.partitionBy("week_start")),
        )
    )


def spikes(
    silver: DataFrame, days: int = 7, factor: int = 3, min_trips: int = 5
) -> DataFrame:
    """Return zone-hours whose trips exceed ``factor`` times the same hour's mean over the preceding ``days``."""
    same_hour = Window.partitionBy("pickup_zone_id", hour("hour_start"))
    lookback_window = same_hour.orderBy(unix_date(to_date("hour_start"))).rangeBetween(
        -days, -1
    )
    return (
        hourly_pickups(silver)
        .withColumn("earlier", zeroifnull(F.sum("trips").over(lookback_window)))
        .filter(
            (col("trips") >= min_trips)
            & (col("trips") * days > col("earlier") * factor)
        )
        .select(
            "pickup_zone_id",
            "hour_start",
            "trips",
            (col("earlier") / days).alias("usual_trips"),
        )
    )


def net_flow(silver: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total that resets at midnight."""
    unpivot_expr = "stack(2, pickup_zone_id, pickup_time, true, dropoff_zone_id, dropoff_time, false)"
    since_midnight = rows_so_far(["zone_id", to_date("hour_start")], "hour_start")
    return (
        silver.selectExpr(f"{unpivot_expr} AS (zone_id, time, is_pickup)")
        .filter(isnotnull("time"))
        .groupBy("zone_id", _hour_start("time"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_cabs", col("dropoffs") - col("pickups"))
        .withColumn("day_balance", F.sum("net_cabs").over(since_midnight))
    )


def peak_in_progress(silver: DataFrame) -> DataFrame:
    """Return the peak concurrent trips at any pickup time, and when the peak first occurs, per color and day."""
    events = (
        silver.filter(col("dropoff_time") > col("pickup_time"))
        .selectExpr(
            "color",
            "stack(2, pickup_time, 1, 0, dropoff_time, 0, 1) AS (time, pickups, dropoffs)",
        )
        .groupBy("color", "time")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    cumulative = add_running_sums(
        events,
        ["color"],
        "time",
        _hour_start("time"),
        begun="pickups",
        ended="dropoffs",
    )
    # The count is negated so that min() picks the highest count, breaking ties by earliest time.
    sort_key = struct((col("ended") - col("begun")).alias("negated"), "time")
    return (
        cumulative.filter(col("pickups") > 0)
        .groupBy("color", to_date("time").alias("pickup_day"))
        .agg(
            (-F.min(sort_key)["negated"]).alias("peak_trips"),
            F.min(sort_key)["time"].alias("peak_time"),
        )
    )


def next_fare_waits(silver: DataFrame, threshold_seconds: float = 600) -> DataFrame:
    """Count dropoffs followed by a same-zone pickup and summarize the waits, per dropoff zone and hour of day."""
    valid_dropoff = "IF(dropoff_time >= pickup_time, dropoff_time, NULL)"
    unpivot_expr = (
        f"stack(2, pickup_zone_id, pickup_time, 0, dropoff_zone_id, {valid_dropoff}, 1)"
    )
    # Negate the timestamps so that the next pickup is the maximum over the preceding rows.
    events = (
        silver.selectExpr(f"{unpivot_expr} AS (dropoff_zone_id, time, is_dropoff)")
        .filter(isnotnull("time"))
        .groupBy("dropoff_zone_id", (-unix_micros("time")).alias("negated"))
        .agg(
            F.sum("is_dropoff").alias("count"),
            (F.min("is_dropoff") == 0).alias("has_pickup"),
        )
        .withColumn("pickup", when(col("has_pickup"), col("negated")))
    )
    hour_block = expr(f"negated div {3_600 * _MICROS_PER_SECOND}")
    keys = ["dropoff_zone_id", "hour_of_day"]
    waits = materialize(
        add_preceding_max(
            events, ["dropoff_zone_id"], "negated", hour_block, following="pickup"
        )
        .filter("count > 0")
        .withColumn("hour_of_day", hour(timestamp_micros(-col("negated"))))
        .groupBy(
            *keys,
            ((col("negated") - col("following")) / _MICROS_PER_SECOND).alias("wait"),
        )
        .agg(F.sum("count").alias("count"))
    )
    counts = waits.groupBy(keys).agg(
        F.sum("count").alias("dropoffs"),
        sum_or_zero(when(isnotnull("wait"), col("count"))).alias("followed"),
        sum_or_zero(when(col("wait") <= threshold_seconds, col("count"))).alias(
            "followed_soon"
        ),
    )
    medians = compute_exact_percentiles(
        waits.filter(isnotnull("wait")), keys, "wait", median_wait_seconds=50
    )
    return counts.join(medians.drop("count"), keys, "left")


def pooling_potential(silver: DataFrame, within_seconds: float = 300) -> DataFrame:
    """Count poolable rides per pickup zone and day: those with another same-route ride within ``within_seconds``.

    Matches are counted as a difference of running totals, which avoids a self-join. Each route is
    split into time blocks, and events are replicated to every block within ``within_seconds`` of them.
    """
    radius = round(within_seconds * _MICROS_PER_SECOND)
    width = max(12 * radius, 3_600 * _MICROS_PER_SECOND)

    def block_start(time: Column) -> Column:
        return time - pmod(time, lit(width))

    def cumulative_rides(offset: int) -> Column:
        block_window = Window.partitionBy(*ROUTE_KEY, "block").orderBy("time")
        return zeroifnull(
            F.sum("count").over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    time = col("time")
    return (
        silver.dropDuplicates(["color", *ROUTE_KEY, "pickup_time", "dropoff_time"])
        .groupBy(*ROUTE_KEY, unix_micros("pickup_time").alias("time"))
        .count()
        .withColumn(
            "block",
            explode(
                sequence(
                    block_start(time - radius), block_start(time + radius), lit(width)
                )
            ),
        )
        .withColumn(
            "partners", cumulative_rides(radius) - cumulative_rides(-radius - 1) - 1
        )
        .filter(col("block") == block_start(time))
        .groupBy("pickup_zone_id", to_date(timestamp_micros(time)).alias("pickup_date"))
        .agg(
            F.sum("count").alias("rides"),
            sum_or_zero(when(col("partners") > 0, col("count"))).alias(
                "poolable_rides"
            ),
            F.max("partners").alias("most_partners"),
        )
    )


def lateness_costs(
    silver: DataFrame, delay_hours: tuple[int, ...] = CANDIDATE_DELAY_HOURS
) -> DataFrame:
    """Count the late trips, late passengers and affected gold rows for each candidate watermark delay.

    A trip is late if its pickup hour ended at least that long before the latest pickup in earlier versions.
    """
    commits = silver.groupBy(VERSION).agg(F.max("pickup_time").alias("newest"))
    max_event_times = add_preceding_max(
        commits, [], VERSION, version_block(), clock="newest"
    )

    def sum_late(column: str, delay: int) -> Column:
        closed_at = col("hour_start") + expr(f"INTERVAL {1 + delay} HOURS")
        return F.sum(when(closed_at <= col("clock"), col(column))).alias(
            f"{column}_{delay}"
        )

    def build_metrics(delay: int) -> Column:
        return struct(
            lit(delay).alias("delay_hours"),
            sum_or_zero(f"trips_{delay}").alias("late_trips"),
            sum_or_zero(f"passengers_{delay}").alias("late_passengers"),
            count(f"trips_{delay}").alias("gold_rows_hit"),
            zeroifnull(F.sum(f"trips_{delay}") / F.sum("trips")).alias("late_share"),
        )

    late_sums = [
        sum_late(column, delay)
        for delay in delay_hours
        for column in ("trips", "passengers")
    ]
    gold_rows = (
        silver.groupBy(*ZONE_SERIES_KEYS, _hour_start("pickup_time"), VERSION)
        .agg(count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
        .join(max_event_times, VERSION, "left")
        .groupBy(*ZONE_SERIES_KEYS, "hour_start")
        .agg(F.sum("trips").alias("trips"), *late_sums)
    )
    return gold_rows.agg(array(*map(build_metrics, delay_hours)).alias("costs")).select(
        inline("costs")
    )


def _hour_start(time_column: str) -> Column:
    return date_trunc("hour", time_column).alias("hour_start")
