"""Forecast hourly pickups per zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hour,
    least,
    lit,
    make_dt_interval,
    sequence,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from farelake.functions.values import timestamp

_ZONE_COLUMN = "pickup_zone_id"
# A slot is a combination of day type (weekday or weekend) and hour of day.
_SLOT_COLUMNS = ["weekend", "hour"]


def forecast_pickups(
    hourly_df: DataFrame,
    start: str,
    horizon_hours: int = 168,
    weeks: int = 4,
    prior_trips: float = 4,
) -> DataFrame:
    """Return ``forecast_trips`` for ``horizon_hours`` from ``start``, for each zone with earlier pickups.

    ``hourly_df`` holds ``trips`` per zone and ``hour_start``; rows at or after ``start`` are ignored.
    A zone's mean for each weekday and weekend hour over the last ``weeks`` is shrunk towards its share
    of the citywide mean for that hour, with ``prior_trips`` as the pseudocount for the citywide prior.
    """
    start_ts = timestamp(start)
    history_df = hourly_df.filter(col("hour_start") < start_ts)
    num_days = weeks * when(col("weekend"), 2).otherwise(5)
    slots_df = _slot_trips(
        history_df.filter(
            col("hour_start") >= start_ts - _hours_interval(weeks * 7 * 24)
        ),
        num_days,
    )
    zone_totals_df = slots_df.groupBy(_ZONE_COLUMN).agg(
        F.sum("seen").alias("zone_trips")
    )
    # The unpartitioned window is safe because it covers only the 48 slots.
    city_shares_df = slots_df.groupBy(_SLOT_COLUMNS).agg(
        (F.sum("seen") / F.sum(F.sum("seen")).over(Window.partitionBy())).alias("share")
    )

    forecast_hours = explode(
        sequence(
            start_ts, start_ts + _hours_interval(horizon_hours - 1), _hours_interval(1)
        )
    )
    expected = col("zone_trips") * col("share")
    smoothed = expected * (zeroifnull("seen") + prior_trips) / (expected + prior_trips)
    return (
        _with_slot(
            history_df.select(_ZONE_COLUMN)
            .distinct()
            .withColumn("hour_start", forecast_hours)
        )
        .join(zone_totals_df, _ZONE_COLUMN, "left")
        .join(city_shares_df, _SLOT_COLUMNS, "left")
        .join(slots_df, [_ZONE_COLUMN, *_SLOT_COLUMNS], "left")
        .select(
            _ZONE_COLUMN,
            "hour_start",
            zeroifnull(smoothed / num_days).alias("forecast_trips"),
        )
    )


def _slot_trips(hourly_df: DataFrame, num_days: Column) -> DataFrame:
    """Sum trips per zone and slot over the slot's ``num_days`` days, as ``seen``.

    A one-off spike does not predict future demand, so each slot's busiest day is capped at about
    four standard deviations above the mean of its other days.
    """
    max_trips = F.max("trips")
    other_days_total = F.sum("trips") - max_trips
    other_days_mean = other_days_total / (num_days - 1)
    capped_total = other_days_total + least(
        max_trips, other_days_mean + 4 * sqrt(other_days_mean) + 3
    )
    return (
        _with_slot(hourly_df)
        .groupBy(_ZONE_COLUMN, *_SLOT_COLUMNS)
        .agg(capped_total.alias("seen"))
    )


def _with_slot(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"weekend": weekday("hour_start") >= 5, "hour": hour("hour_start")}
    )


def _hours_interval(num_hours: int) -> Column:
    return make_dt_interval(hours=lit(num_hours))
