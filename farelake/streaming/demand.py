"""Materialized views of live demand over the silver stream."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    lit,
    struct,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.values import sum_or_zero
from farelake.operators.ordered import rows_before, rows_so_far
from farelake.operators.versions import DELETED
from farelake.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    ROUTE_KEY,
    STRING,
    TIMESTAMP,
    VERSION,
    build_schema,
)
from farelake.storage.edition_table import SnapshotTable
from farelake.storage.folders import Folder
from farelake.storage.keyed_table import KeyedTable
from farelake.streaming.control import Pace
from farelake.streaming.sinks import fold_into, merge_into
from farelake.streaming.views import MaterializedView

_ZONE_COLUMN = "pickup_zone_id"


class ContinuousQuery(MaterializedView):
    """A user-supplied SQL aggregation over the stream, which is exposed as the temporary view ``view``.

    ``keys`` are the result's grouping columns. The table's schema is inferred from the query, so it
    can be read only after ``start``. Only a projection may follow the aggregation: a stream never
    retracts a group that no longer satisfies a HAVING clause, so filter the table instead.
    """

    def __init__(self, folder: Folder, view: str, sql: str, keys: list[str]):
        self.folder = folder
        self.view = view
        self.sql = sql
        self.keys = keys

    def start(self, df: DataFrame, trigger: Pace) -> StreamingQuery:
        df.createOrReplaceTempView(self.view)
        result_df = df.sparkSession.sql(self.sql)
        _require_top_level_aggregate(result_df)
        self.table = KeyedTable(self.folder, result_df.schema.toNullable(), self.keys)
        return merge_into(result_df, self.table, "standing_query", trigger)


class SlidingDemand(MaterializedView):
    """Trip and passenger counts per pickup zone over sliding windows. Late trips are always counted."""

    SCHEMA = build_schema(
        pickup_zone_id=INT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        trips=LONG,
        passengers=LONG,
    )

    def __init__(
        self, folder: Folder, length: str = "1 hour", slide_duration: str = "15 minutes"
    ):
        self.table = KeyedTable(
            folder, self.SCHEMA, [_ZONE_COLUMN, "window_start"], "window_start"
        )
        self.length = length
        self.every = slide_duration

    def start(self, df: DataFrame, trigger: Pace) -> StreamingQuery:
        windows_df = (
            df.groupBy(_ZONE_COLUMN, window("pickup_time", self.length, self.every))
            .agg(
                count("*").alias("trips"),
                sum_or_zero("passenger_count").alias("passengers"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        return merge_into(windows_df, self.table, "sliding_demand", trigger)


class PickupSessions(MaterializedView):
    """Per-zone sessions of consecutive pickups at most ``gap_minutes`` apart.

    Spark's session window sends all of a zone's trips to one task and, without a watermark, rewrites
    every session in every batch. Instead, trips are pre-aggregated into tumbling windows as long as
    the gap, which cannot contain a session boundary, so even a busy zone has at most one row per
    window. Sessions are stored split at midnight and merged on read, so a batch only looks up the
    dates of its own trips.
    """

    SCHEMA = build_schema(
        pickup_zone_id=INT,
        first_pickup=TIMESTAMP,
        last_pickup=TIMESTAMP,
        trips=LONG,
        passengers=LONG,
    )

    _ZONE_DAY = [_ZONE_COLUMN, "pickup_date"]

    def __init__(self, folder: Folder, gap_minutes: int = 10):
        schema = build_schema(self.SCHEMA, pickup_date=DATE)
        self.table = KeyedTable(
            folder, schema, [*self._ZONE_DAY, "first_pickup"], "pickup_date"
        )
        self.gap = f"{gap_minutes} minutes"

    def start(self, df: DataFrame, trigger: Pace) -> StreamingQuery:
        trips_df = df.select(
            _ZONE_COLUMN,
            "pickup_time",
            "passenger_count",
            to_date("pickup_time").alias("pickup_date"),
        )
        return merge_into(
            trips_df, self.table, "pickup_sessions", trigger, self._changed_sessions
        )

    def read(self) -> DataFrame:
        segments_df = self._with_beginnings(self.table.read(), [_ZONE_COLUMN])
        sessions = segments_df.groupBy(_ZONE_COLUMN, col("began").alias("first_pickup"))
        return sessions.agg(*(agg.alias(name) for name, agg in self._totals().items()))

    def _changed_sessions(self, trips_df: DataFrame) -> DataFrame:
        """Return upserts for sessions that ``trips_df`` starts or extends, and deletes for stored ones merged into them."""
        windows_df = trips_df.groupBy(
            *self._ZONE_DAY, window("pickup_time", self.gap)
        ).agg(
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
            count("*").alias("trips"),
            sum_or_zero("passenger_count").alias("passengers"),
            lit(False).alias("stored"),
        )
        stored_df = self.table.lookup(trips_df.select(self._ZONE_DAY).distinct())
        segments_df = stored_df.withColumn("stored", lit(True)).unionByName(
            windows_df.drop("window")
        )
        session_window = Window.partitionBy(*self._ZONE_DAY, "began")
        session_aggs = self._totals() | {"untouched": bool_and("stored")}
        return (
            self._with_beginnings(segments_df, self._ZONE_DAY, "stored")
            .withColumns(
                {name: agg.over(session_window) for name, agg in session_aggs.items()}
            )
            .filter("NOT untouched AND (begins OR (stored AND first_pickup > began))")
            .withColumn(DELETED, ~col("begins"))
        )

    def _with_beginnings(
        self, segments_df: DataFrame, keys: list[str], *tiebreakers: str
    ) -> DataFrame:
        """Add a session start flag (``begins``) and the session start time (``began``) to each segment."""
        first_pickup = col("first_pickup")
        cutoff = F.max("last_pickup").over(
            rows_before(keys, "first_pickup", *tiebreakers)
        ) + expr(f"INTERVAL {self.gap}")
        session_start = F.max(when(col("begins"), first_pickup)).over(
            rows_so_far(keys, "first_pickup", *tiebreakers)
        )
        return segments_df.withColumn(
            "begins", coalesce(first_pickup > cutoff, lit(True))
        ).withColumn("began", session_start)

    @staticmethod
    def _totals() -> dict[str, Column]:
        return {
            "last_pickup": F.max("last_pickup"),
            "trips": F.sum("trips"),
            "passengers": F.sum("passengers"),
        }


class ZoneStatus(MaterializedView):
    """The latest trip, trip count and out-of-order trip count for each pickup zone.

    The input stream must include ``commit_version`` and deliver whole commits in order.
    """

    SCHEMA = build_schema(
        pickup_zone_id=INT,
        trips=LONG,
        latest_id=STRING,
        latest_pickup=TIMESTAMP,
        last_version=LONG,
        out_of_order=LONG,
    )

    def __init__(self, folder: Folder):
        self.table = SnapshotTable(folder, self.SCHEMA)

    def start(self, df: DataFrame, trigger: Pace) -> StreamingQuery:
        trips_df = df.select(_ZONE_COLUMN, "id", "pickup_time", VERSION)
        return fold_into(trips_df, self.table, "zone_status", trigger, self._updated)

    def _updated(self, trips_df: DataFrame) -> DataFrame:
        stored_df = self.read()
        pickup_time = col("pickup_time")
        # IDs are only needed for each version's latest trips; all other trips share one group per zone.
        batch_stats_df = (
            trips_df.join(self._clocks(stored_df, trips_df), [_ZONE_COLUMN, VERSION])
            .groupBy(
                _ZONE_COLUMN,
                when(pickup_time == col("newest"), col("id")).alias("latest_id"),
            )
            .agg(
                count("*").alias("trips"),
                F.max(pickup_time).alias("latest_pickup"),
                F.max(VERSION).alias("last_version"),
                count_if(pickup_time < col("clock")).alias("out_of_order"),
            )
        )
        latest_trip = F.max(struct("latest_pickup", "latest_id"))
        return (
            stored_df.unionByName(batch_stats_df)
            .groupBy(_ZONE_COLUMN)
            .agg(
                F.sum("trips").alias("trips"),
                latest_trip["latest_id"].alias("latest_id"),
                latest_trip["latest_pickup"].alias("latest_pickup"),
                F.max("last_version").alias("last_version"),
                F.sum("out_of_order").alias("out_of_order"),
            )
        )

    @staticmethod
    def _clocks(stored_df: DataFrame, trips_df: DataFrame) -> DataFrame:
        """Return the latest pickup (``newest``) and earlier versions' high-water mark (``clock``) per zone and version."""
        prior_max_in_batch = F.max("newest").over(rows_before([_ZONE_COLUMN], VERSION))
        return (
            trips_df.groupBy(_ZONE_COLUMN, VERSION)
            .agg(F.max("pickup_time").alias("newest"))
            .join(stored_df, _ZONE_COLUMN, "left")
            .select(
                _ZONE_COLUMN,
                VERSION,
                "newest",
                greatest(prior_max_in_batch, "latest_pickup").alias("clock"),
            )
        )


class HeavyHitterRoutes(MaterializedView):
    """The most frequent routes, estimated from a Misra-Gries summary with a fixed number of counters.

    Each batch's exact counts are merged as in Agarwal et al., "Mergeable Summaries" (2012). Estimates
    never overcount, and undercount by at most the total trip count divided by ``counters``. An extra
    row, flagged ``is_total``, holds the exact total trip count.
    """

    SCHEMA = build_schema(
        pickup_zone_id=INT, dropoff_zone_id=INT, is_total=BOOLEAN, trips=LONG
    )

    def __init__(self, folder: Folder, counters: int = 2_000):
        self.table = SnapshotTable(folder, self.SCHEMA)
        self.counters = counters

    def start(self, df: DataFrame, trigger: Pace) -> StreamingQuery:
        return fold_into(
            df.select(ROUTE_KEY), self.table, "heavy_routes", trigger, self._merged
        )

    def read(self, share: float = 0.003) -> DataFrame:
        """Return every route with at least ``share`` of all trips. Any false positives are within the error bound."""
        summary_df = self.table.read()
        total_trips = summary_df.filter("is_total").agg(F.sum("trips")).scalar()
        return (
            summary_df.filter(~col("is_total"))
            .select(
                *ROUTE_KEY,
                col("trips").alias("estimated_trips"),
                total_trips.alias("all_trips"),
            )
            .filter(
                col("estimated_trips") >= col("all_trips") * (share - 1 / self.counters)
            )
        )

    def _merged(self, trips_df: DataFrame) -> DataFrame:
        counts_df = trips_df.groupingSets([ROUTE_KEY, []], *ROUTE_KEY).agg(
            (grouping_id() > 0).alias("is_total"), count("*").alias("trips")
        )
        merged_df = (
            self.table.read()
            .unionByName(counts_df)
            .groupBy(*ROUTE_KEY, "is_total")
            .agg(F.sum("trips").alias("trips"))
        )
        top_df = merged_df.orderBy(desc("is_total"), desc("trips"), *ROUTE_KEY).limit(
            self.counters + 1
        )
        # If the summary is full, decrement every counter by the minimum count, which no evicted route exceeds.
        global_window = Window.partitionBy()
        should_decrement = ~col("is_total") & (
            count("*").over(global_window) > self.counters
        )
        return top_df.withColumn(
            "trips",
            col("trips")
            - when(should_decrement, F.min("trips").over(global_window)).otherwise(0),
        )


def _require_top_level_aggregate(df: DataFrame) -> None:
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "SubqueryAlias", "WithCTE"):
        node = node.children().last()
    if node.nodeName() != "Aggregate":
        raise ValueError(
            f"a standing query must end in its aggregate, not in a {node.nodeName()}"
        )
