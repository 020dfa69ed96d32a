"""Regression models for trip duration and fare, trained on historical trips."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, floor, ln, weekday, when

from farelake.models.linear import LinearModel
from farelake.operators.layers import trip_seconds

MINUTES_RANGE = (1, 180)
FARE_RANGE = (1, 500)
# Meter tariff codes other than the standard rate (1); some are flat fares.
SPECIAL_TARIFFS = [2, 3, 4, 5, 6]

# Knots, in miles, of the spline that models duration as a function of distance.
_SPLINE_KNOTS = (0.01, 0.25, 1, 4, 10)


class MeterLimits(NamedTuple):
    """Readings above these limits are meter faults and treated as null. Train and predict with the same limits."""

    miles: float = 200
    minutes: float = 240


def train_duration(
    silver_df: DataFrame, limits: MeterLimits = MeterLimits()
) -> LinearModel:
    """Fit a model of log minutes on distance and hour of day, with separate weekday and weekend hour effects."""
    terms = [
        "miles IS NULL",
        *(f"greatest(ln(miles / {knot}), 0)" for knot in _SPLINE_KNOTS),
        *(f"hour = {hour}" for hour in range(24)),
        *(f"weekend AND hour = {hour}" for hour in range(24)),
    ]
    training_df = (
        _with_duration_features(
            silver_df.filter(col("trip_minutes").between(*MINUTES_RANGE)), limits
        )
        .groupBy("weekend", "hour", floor(50 * ln("miles")).alias("band"))
        .agg(
            avg("miles").alias("miles"),
            avg(ln("trip_minutes")).alias("label"),
            count("*").alias("trips"),
        )
    )
    return LinearModel.fit(training_df, terms)


def predict_duration(
    model: LinearModel, silver_df: DataFrame, limits: MeterLimits = MeterLimits()
) -> DataFrame:
    """Add a ``predicted_minutes`` column."""
    minutes = _clip(exp("estimate"), MINUTES_RANGE).alias("predicted_minutes")
    return (
        _with_duration_features(silver_df, limits)
        .withColumn("estimate", model.predict())
        .select(*silver_df.columns, minutes)
    )


def train_tariff(
    trips_df: DataFrame, limits: MeterLimits = MeterLimits()
) -> LinearModel:
    """Fit each tariff's base fare and per-mile and per-minute rates on bronze trips with parsed timestamps."""
    # When distance or duration is missing, the other must account for both, so each case has its own rates.
    rate_terms = [
        "miles",
        "minutes",
        "IF(minutes IS NULL, miles, 0)",
        "IF(miles IS NULL, minutes, 0)",
        "miles IS NULL",
        "minutes IS NULL",
        "miles IS NULL AND minutes IS NULL",
    ]
    tariff_terms = [
        f"IF(tariff = {code}, double({term}), 0)"
        for code in SPECIAL_TARIFFS
        for term in ["1", *rate_terms]
    ]
    training_df = (
        _with_fare_features(
            trips_df.filter(col("fare_amount").between(*FARE_RANGE)), limits
        )
        .groupBy(
            "tariff",
            floor(4 * col("miles")).alias("quarter_miles"),
            floor("minutes").alias("band"),
        )
        .agg(
            avg("miles").alias("miles"),
            avg("minutes").alias("minutes"),
            avg("fare_amount").alias("label"),
            count("*").alias("trips"),
        )
    )
    return LinearModel.fit(training_df, rate_terms + tariff_terms)


def predict_fare(
    model: LinearModel, trips_df: DataFrame, limits: MeterLimits = MeterLimits()
) -> DataFrame:
    """Add an ``expected_fare`` column to bronze trips with parsed timestamps."""
    fare = _clip(col("estimate"), FARE_RANGE).alias("expected_fare")
    return (
        _with_fare_features(trips_df, limits)
        .withColumn("estimate", model.predict())
        .select(*trips_df.columns, fare)
    )


def _with_duration_features(silver_df: DataFrame, limits: MeterLimits) -> DataFrame:
    return silver_df.withColumns(
        {
            "miles": _null_if_out_of_range(col("trip_distance"), limits.miles),
            "hour": F.hour("pickup_time"),
            "weekend": weekday("pickup_time") >= 5,
        }
    )


def _with_fare_features(trips_df: DataFrame, limits: MeterLimits) -> DataFrame:
    return trips_df.withColumns(
        {
            "miles": _null_if_out_of_range(col("trip_distance"), limits.miles),
            "minutes": _null_if_out_of_range(trip_seconds() / 60, limits.minutes),
            "tariff": when(col("ratecodeid").isin(SPECIAL_TARIFFS), col("ratecodeid")),
        }
    )


def _null_if_out_of_range(value: Column, max_value: float) -> Column:
    return when((value > 0) & (value <= max_value), value)


def _clip(value: Column, bounds: tuple[int, int]) -> Column:
    low, high = bounds
    return when(value < low, low).when(value > high, high).otherwise(value)
