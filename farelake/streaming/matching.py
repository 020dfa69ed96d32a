"""Stream-stream join of the drop folder and the topic, to measure which source delivers a trip first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.values import digest
from farelake.schemas import BINARY, INT, LONG, STRING, TRIP, build_schema
from farelake.session import get_partition_count, temporary_defaults
from farelake.sources import drop_folder, topic
from farelake.storage.append_table import AppendTable
from farelake.storage.edition_table import SnapshotTable
from farelake.storage.folders import Folder
from farelake.streaming.control import (
    NO_STATE_ROW_TRACKING,
    Pace,
    get_checkpoint_folder,
)
from farelake.streaming.sinks import append_to

_STREAM_NAME = "channel_matches"
_LINE_KEY = ["file_name", "line_no"]
_MESSAGE_KEY = ["msg_partition", "msg_offset"]

_JOIN_SETTINGS = NO_STATE_ROW_TRACKING | {
    # This format keeps both sides of the join in one state store instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # A no-data batch produces no matches; the next batch with input evicts the expired state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class BucketCountChangedError(RuntimeError):
    """Raised when salt buckets are replanned after the first start, since records in state would miss their matches."""


class ChannelMatches:
    """All pairs of a file line and a message that contain the same trip and arrive within ``max_lag`` of each other.

    A record is evicted from state once both streams have advanced ``max_lag`` plus ``lateness`` past it. Records
    arriving more than ``lateness`` behind both streams are dropped, and counted by ``progress.get_state_metrics``.

    Skewed trip keys are salted on both sides of the join (the ``*_lane`` columns). Each record is hashed to one
    salt bucket of its own source and replicated to every bucket of the other, so each pair matches exactly once.
    All other trips have one bucket per source and are stored once.
    """

    SCHEMA = build_schema(
        file_name=STRING, line_no=LONG, msg_partition=INT, msg_offset=LONG, lag_ms=LONG
    )

    def __init__(
        self, folder: Folder, max_lag: str = "3 days", lateness: str = "1 hour"
    ):
        self.table = AppendTable(folder, self.SCHEMA)
        self.lanes = SnapshotTable(
            folder / "lanes",
            build_schema(trip=BINARY, line_lanes=INT, message_lanes=INT),
        )
        self.apart = max_lag
        self.lateness = lateness

    def plan_lanes(
        self,
        lines: DataFrame,
        messages: DataFrame,
        copies_per_lane: int = 20_000,
        sampled: float = 0.01,
    ) -> None:
        """Compute salt bucket counts for skewed trips from a sample of the stored ``lines`` and ``messages``.

        Must be called before the first start. The sample affects only how work is distributed, never the join result.
        """
        if get_checkpoint_folder(self.table.folder, _STREAM_NAME).exists():
            raise BucketCountChangedError(
                f"the stream of {self.table.folder.path} has already started"
            )

        def estimate_bucket_count(source: str) -> Column:
            required_buckets = ceil(
                count_if(col("route") == source) / (sampled * copies_per_lane)
            )
            return greatest(
                lit(1),
                least(required_buckets, lit(get_partition_count(self.table.spark))),
            ).alias(f"{source}_lanes")

        file_trips = _parse_file_trips(lines.sample(sampled, seed=0)).select(
            "trip", lit("line").alias("route")
        )
        topic_trips = _parse_topic_trips(messages.sample(sampled, seed=0)).select(
            "trip", lit("message").alias("route")
        )
        bucket_counts = (
            file_trips.unionByName(topic_trips)
            .groupBy("trip")
            .agg(estimate_bucket_count("line"), estimate_bucket_count("message"))
        )
        self.lanes.replace(
            bucket_counts.filter(greatest("line_lanes", "message_lanes") > 1)
        )

    def start(
        self, lines: DataFrame, messages: DataFrame, trigger: Pace
    ) -> StreamingQuery:
        """Start or resume the streaming join of the drop folder's ``lines`` and the broker's ``messages``."""
        file_trips = self._in_lanes(
            _parse_file_trips(lines), _LINE_KEY, own="line", other="message"
        )
        topic_trips = self._in_lanes(
            _parse_topic_trips(messages), _MESSAGE_KEY, own="message", other="line"
        )
        max_lag = expr(f"INTERVAL {self.apart}")
        sent_at = col("msg_time")
        matches = (
            file_trips.withWatermark("landed_at", self.lateness)
            .join(
                topic_trips.withWatermark("msg_time", self.lateness),
                ["trip", "line_lane", "message_lane"],
            )
            .filter(col("landed_at").between(sent_at - max_lag, sent_at + max_lag))
            .select(
                *_LINE_KEY,
                *_MESSAGE_KEY,
                (unix_millis("landed_at") - unix_millis(sent_at)).alias("lag_ms"),
            )
        )
        with temporary_defaults(self.table.spark, _JOIN_SETTINGS):
            return append_to(matches, self.table, _STREAM_NAME, trigger)

    def read(self) -> DataFrame:
        """Return the pairs matched so far."""
        return self.table.read()

    def _in_lanes(
        self, trips: DataFrame, key_columns: list[str], own: str, other: str
    ) -> DataFrame:
        own_bucket_count, other_bucket_count = (
            coalesce(f"{source}_lanes", lit(1)) for source in (own, other)
        )
        return trips.join(self.lanes.read(), "trip", "left").select(
            *trips.columns,
            pmod(F.hash(*key_columns), own_bucket_count).alias(f"{own}_lane"),
            explode(sequence(lit(0), other_bucket_count - 1)).alias(f"{other}_lane"),
        )


def _parse_file_trips(lines: DataFrame) -> DataFrame:
    trips = drop_folder.parse_lines(
        drop_folder.filter_completed_files(lines), *_LINE_KEY, "landed_at"
    )
    return trips.select(*_LINE_KEY, "landed_at", _trip_digest())


def _parse_topic_trips(messages: DataFrame) -> DataFrame:
    trips = topic.decode_trips(
        topic.filter_by_topic(messages), *_MESSAGE_KEY, "msg_time"
    )
    return trips.select(*_MESSAGE_KEY, "msg_time", _trip_digest())


def _trip_digest() -> Column:
    """Return the ``trip`` join key as a digest to keep state small. Trips without a pickup time yield no row.

    Using a generator blocks pushdown of the join's predicates, which would parse each record again.
    """
    return explode(when(isnotnull("tpep_pickup_datetime"), array(digest(TRIP)))).alias(
        "trip"
    )
