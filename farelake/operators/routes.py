"""Route and fare metrics. A route is an ordered pair of pickup and dropoff zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from farelake.functions.values import finite_or_null, sum_or_zero
from farelake.operators.ordered import compute_exact_percentiles
from farelake.schemas import ROUTE_KEY
from farelake.storage.workspace import materialize

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB and has about 1% relative error.
_HLL_PRECISION = 14
_FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_trips_by_route(silver: DataFrame) -> DataFrame:
    """Count ``trips`` per route, producing the edge list of the zone graph."""
    return silver.groupBy(ROUTE_KEY).agg(count("*").alias("trips"))


def compute_route_medians(silver: DataFrame, column: str) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of the finite, positive values of ``column`` per route."""
    frequencies = (
        silver.filter(_is_positive(column)).groupBy(*ROUTE_KEY, column).count()
    )
    return compute_exact_percentiles(
        materialize(frequencies), ROUTE_KEY, column, median=50
    )


def build_route_matrix(silver: DataFrame) -> DataFrame:
    """Compute outbound and return trip counts, revenue, and median and p90 duration in minutes per route."""
    minutes = when(_is_positive("trip_minutes"), col("trip_minutes")).alias("minutes")
    frequencies = materialize(
        silver.groupBy(*ROUTE_KEY, minutes).agg(
            count("*").alias("count"), F.sum("total_amount").alias("amount")
        )
    )
    trips = col("trips")
    two_way_trips = F.sum(trips).over(
        Window.partitionBy(least(*ROUTE_KEY), greatest(*ROUTE_KEY))
    )
    return_trips = when(
        col("pickup_zone_id") == col("dropoff_zone_id"), trips
    ).otherwise(two_way_trips - trips)
    totals = (
        frequencies.groupBy(ROUTE_KEY)
        .agg(F.sum("count").alias("trips"), sum_or_zero("amount").alias("amount"))
        .select(*ROUTE_KEY, "trips", return_trips.alias("return_trips"), "amount")
    )
    valid_durations = frequencies.filter(isnotnull("minutes"))
    percentiles = compute_exact_percentiles(
        valid_durations, ROUTE_KEY, "minutes", median_minutes=50, p90_minutes=90
    )
    return (
        totals.join(percentiles, ROUTE_KEY, "left")
        .fillna(0, ["count"])
        .withColumnRenamed("count", "timed_trips")
    )


def find_fare_outliers(silver: DataFrame, factor: float = 2) -> DataFrame:
    """Return trips whose ``total_amount`` exceeds ``factor`` times the route median."""
    medians = materialize(compute_route_medians(silver, "total_amount"))
    return (
        silver.filter(_is_positive("total_amount"))
        .join(
            medians.withColumnsRenamed(
                {"median": "route_median", "count": "route_trips"}
            ),
            ROUTE_KEY,
        )
        .filter(col("total_amount") > factor * col("route_median"))
        .select("id", *ROUTE_KEY, "total_amount", "route_median", "route_trips")
    )


def estimate_fare_quantiles(silver: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p50, p90 and p99 of ``total_amount`` per borough and hour of day.

    The relative rank error is at most 1/``accuracy``.
    """
    quantiles = percentile_approx(
        "total_amount", list(_FARE_QUANTILES.values()), accuracy
    )
    return (
        silver.filter(finite_or_null("total_amount").isNotNull())
        .groupBy("pickup_borough", hour("pickup_time").alias("hour_of_day"))
        .agg(
            count("*").alias("trips"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_FARE_QUANTILES)
            ),
        )
    )


def build_daily_route_sketches(silver: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of distinct routes per color and day."""
    # Pre-aggregate by route with a plain hash aggregate so the sketches process far fewer rows.
    route_counts = silver.groupBy("color", "pickup_date", *ROUTE_KEY).count()
    return route_counts.groupBy("color", "pickup_date").agg(
        F.sum("count").alias("trips"),
        hll_sketch_agg(xxhash64(*ROUTE_KEY), _HLL_PRECISION).alias("routes"),
    )


def estimate_rolling_distinct_routes(
    sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count trips and estimate distinct routes over the trailing ``window_days``, per color and day with trips."""
    return (
        sketches.withColumn("ahead", explode(lit(list(range(window_days)))))
        .groupBy("color", date_add("pickup_date", "ahead").alias("pickup_date"))
        .agg(
            F.sum("trips").alias("window_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
            (F.min("ahead") == 0).alias("has_trips"),
        )
        .filter("has_trips")
        .drop("has_trips")
    )


def _is_positive(column: str) -> Column:
    """Check that ``column`` is finite and positive, using two comparisons to allow Parquet predicate pushdown."""
    return (col(column) > 0) & (col(column) < float("inf"))
