"""Jobs that compute route statistics and run graph analytics on the zone network."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import districts, network, routes
from farelake.schemas import ROUTE_KEY, VERSION
from farelake.sources.exports import read_table
from farelake.storage.append_table import AppendTable
from farelake.storage.workspace import new_run_folder
from farelake.streaming.control import Pace
from farelake.streaming.demand import HeavyHitterRoutes
from farelake.streaming.replay import run_replays, replayed


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with trip counts, revenue and exact travel time percentiles."""
    return routes.build_route_matrix(_read_silver(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose total amount is more than twice their route's median."""
    return routes.find_fare_outliers(_read_silver(spark, data_dir))


def fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trip totals per borough and hour of the day."""
    return routes.estimate_fare_quantiles(_read_silver(spark, data_dir))


def rolling_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and use them to estimate distinct routes over a rolling 7-day window."""
    sketches = routes.build_daily_route_sketches(_read_silver(spark, data_dir))
    sketch_table = AppendTable(new_run_folder(spark), sketches.schema)
    sketch_table.append(sketches, "daily")
    return routes.estimate_rolling_distinct_routes(sketch_table.read())


def heavy_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter routes (at a threshold of 0.3% of trips) in the silver stream using fixed-size state."""
    heavy_hitters = HeavyHitterRoutes(new_run_folder(spark))
    with replayed(_read_silver(spark, data_dir).select(*ROUTE_KEY, VERSION)) as silver:
        run_replays(heavy_hitters.start(silver.read_stream(), Pace.EAGER), silver)
    return heavy_hitters.read()


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the route graph, weighted by trip count."""
    return network.compute_pagerank(
        routes.count_trips_by_route(_read_silver(spark, data_dir))
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting each observed route by its median duration."""
    inter_zone_trips = _read_silver(spark, data_dir).filter(
        "pickup_zone_id != dropoff_zone_id"
    )
    medians = routes.compute_route_medians(inter_zone_trips, "trip_minutes").select(
        *ROUTE_KEY, "median"
    )
    return network.find_shortest_paths(
        medians.toDF("from_zone_id", "to_zone_id", "minutes")
    )


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into catchments: connected components formed by linking each zone to its top destination."""
    return network.find_catchments(
        routes.count_trips_by_route(_read_silver(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into dispatch districts by community detection, favoring intra-district traffic."""
    return districts.detect_districts(
        routes.count_trips_by_route(_read_silver(spark, data_dir)),
        read_table(spark, data_dir, "zones"),
    )


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_trips")
