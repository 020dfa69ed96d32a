"""Streaming queries that load trips from the two sources through bronze and silver into gold.

Each function starts its stream, or resumes it from the checkpoint stored with its target table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import now
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.functions.values import digest
from farelake.operators import layers
from farelake.operators.layers import (
    DEFAULT_BOUNDS,
    GOLD_INPUT_COLUMNS,
    SILVER_INPUT_COLUMNS,
    PickupBounds,
)
from farelake.schemas import (
    BRONZE,
    GOLD,
    LONG,
    SILVER,
    TRIP_DEDUP_KEY,
    YELLOW,
    Fleet,
    get_extra_columns,
    build_schema,
    add_amount_fields,
)
from farelake.session import get_parallelism, temporary_defaults
from farelake.sources import drop_folder
from farelake.sources.drop_folder import FILES_PER_BATCH
from farelake.sources.topic import MESSAGES_PER_BATCH, Topic, decode_trips
from farelake.storage.append_table import AppendTable
from farelake.storage.edition_table import SnapshotTable
from farelake.storage.folders import Folder
from farelake.storage.keyed_table import KeyedTable
from farelake.streaming.control import (
    NO_STATE_ROW_TRACKING,
    StreamableTable,
    Pace,
    start_with_backfill,
)
from farelake.streaming.sinks import accumulate_into, append_to, merge_into

FILE_INGEST = "files"
GREEN_INGEST = "green_files"
TOPIC_INGEST = "topic"
SILVER_STREAM = "silver"
GOLD_STREAM = "gold"
ADDITIVE_GOLD_STREAM = "added_totals"
RECENT_HOURS_STREAM = "recent_hours"

LATENESS_LIMIT = "1 day"
COUNTED_GOLD = build_schema(GOLD, trips=LONG)


def ingest_files(
    source_folder: Folder,
    bronze: AppendTable,
    pace: Pace,
    max_files: int = FILES_PER_BATCH,
    fleet: Fleet = YELLOW,
) -> StreamingQuery:
    """Append a bronze row for every non-blank line in a fleet's drop folder. Each fleet has its own checkpoint.

    Each batch is coalesced to at most two files per core, which the silver stream reads as one batch. Many small
    input files would otherwise become many small batches, each with its own lookup and merge in gold.
    """
    trips = drop_folder.stream_trips(
        source_folder,
        max_files,
        add_amount_fields(fleet.schema, get_extra_columns(BRONZE, bronze.schema)),
    )
    stream_name = FILE_INGEST if fleet == YELLOW else f"{fleet.color}_{FILE_INGEST}"
    bronze_rows = layers.to_bronze(trips, fleet)
    return append_to(
        bronze_rows,
        bronze,
        stream_name,
        pace,
        lambda batch_df: batch_df.coalesce(2 * get_parallelism(bronze.spark)),
    )


def ingest_topic(
    topic: Topic,
    bronze: AppendTable,
    pace: Pace,
    max_messages: int = MESSAGES_PER_BATCH,
) -> StreamingQuery:
    """Append a bronze row for every message in the topic."""
    trips = decode_trips(topic.read_stream(max_messages), "msg_partition", "msg_offset")
    return append_to(layers.to_bronze(trips), bronze, TOPIC_INGEST, pace)


def refine_silver(
    bronze: StreamableTable,
    zones: DataFrame | SnapshotTable,
    silver: AppendTable,
    pace: Pace,
    bounds: PickupBounds = DEFAULT_BOUNDS,
    max_files: int | None = None,
) -> StreamingQuery:
    """Cast bronze trips to the silver schema and enrich them with zone names. Batches default to two files per core.

    If ``zones`` is a table rather than a DataFrame, each batch reads its latest snapshot.
    """
    extra_columns = get_extra_columns(SILVER, silver.schema)
    trips = bronze.read_stream(
        max_files or 2 * get_parallelism(silver.spark), silver.folder
    ).select(*SILVER_INPUT_COLUMNS, *extra_columns)
    if isinstance(zones, DataFrame):
        return append_to(
            layers.to_silver(trips, zones, bounds, extra_columns),
            silver,
            SILVER_STREAM,
            pace,
        )
    return append_to(
        trips,
        silver,
        SILVER_STREAM,
        pace,
        lambda batch_df: layers.to_silver(
            batch_df, zones.read(), bounds, extra_columns
        ),
    )


def total_gold(
    silver: StreamableTable,
    gold: KeyedTable,
    pace: Pace,
    max_files: int | None = None,
    after_merge: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Upsert running hourly totals into gold. Batches default to one file per core.

    There is no watermark: a trip counts toward its hour however late it arrives, so state never expires.
    """
    trips = silver.read_stream(max_files or get_parallelism(gold.spark), gold.folder)
    totals = layers.hourly_totals(trips, added=_get_added_amount_columns(gold))
    return merge_into(totals, gold, GOLD_STREAM, pace, after_merge=after_merge)


def add_to_gold(
    silver: StreamableTable, gold: KeyedTable, pace: Pace, max_files: int | None = None
) -> StreamingQuery:
    """Add each batch's totals to the stored totals, as a stateless alternative to ``total_gold``.

    This costs an extra lookup per batch, but allows corrections and new columns in gold.
    """
    extra_columns = _get_added_amount_columns(gold)
    trips = silver.read_stream(
        max_files or get_parallelism(gold.spark), gold.folder
    ).select(*GOLD_INPUT_COLUMNS, *extra_columns)
    return accumulate_into(
        trips,
        gold,
        ADDITIVE_GOLD_STREAM,
        pace,
        lambda batch_df: layers.hourly_totals(batch_df, added=extra_columns),
    )


def aggregate_recent_hours(
    silver: StreamableTable,
    target: KeyedTable,
    pace: Pace,
    lateness: str = LATENESS_LIMIT,
    max_commits: int | None = None,
) -> StreamingQuery:
    """Upsert hourly totals like ``total_gold``, but evict each hour's state ``lateness`` after it ends.

    Batches contain whole commits, so that part of a commit cannot advance the watermark past the rest of it.
    """

    def start_query(trips: DataFrame, pace: Pace) -> StreamingQuery:
        return merge_into(
            _aggregate_with_watermark(
                trips, lateness, _get_added_amount_columns(target)
            ),
            target,
            RECENT_HOURS_STREAM,
            pace,
        )

    return start_with_backfill(
        start_query, silver.read_stream, target.folder, pace, max_commits
    )


def append_closed_hours(
    silver: StreamableTable,
    target: AppendTable,
    pace: Pace,
    lateness: str = LATENESS_LIMIT,
    max_commits: int | None = None,
) -> StreamingQuery:
    """Append each hour's totals once, when the pickup watermark passes its end. Batches contain whole commits."""

    def start_query(trips: DataFrame, pace: Pace) -> StreamingQuery:
        return append_to(
            _aggregate_with_watermark(
                trips, lateness, _get_added_amount_columns(target)
            ),
            target,
            "closed_hours",
            pace,
        )

    return start_with_backfill(
        start_query, silver.read_stream, target.folder, pace, max_commits
    )


def aggregate_distinct_trips(
    bronze: StreamableTable,
    zones: DataFrame,
    target: KeyedTable,
    pace: Pace,
    bounds: PickupBounds = DEFAULT_BOUNDS,
) -> StreamingQuery:
    """Maintain hourly totals of deduplicated bronze trips.

    State holds only trips that pass the silver filters: a digest of each, plus the columns that gold aggregates.
    """
    dedup_key = digest(StructType([BRONZE[name] for name in TRIP_DEDUP_KEY]))
    trips = bronze.read_stream(
        2 * get_parallelism(target.spark), target.folder
    ).withColumn("id", dedup_key)
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a stream, now() is the batch's
    # checkpointed timestamp and is stable on replay, so a trip is new if and only if all its occurrences are in one batch.
    flagged_trips = (
        layers.to_silver(trips, zones, bounds)
        .withColumn("seen", now())
        .groupBy("id", *GOLD_INPUT_COLUMNS)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )
    with temporary_defaults(target.spark, NO_STATE_ROW_TRACKING):
        return accumulate_into(
            flagged_trips,
            target,
            "distinct_trips",
            pace,
            lambda batch_df: layers.hourly_totals(batch_df.filter("is_new")),
        )


def _get_added_amount_columns(table: AppendTable | KeyedTable) -> list[str]:
    return [
        name.removeprefix("total_")
        for name in get_extra_columns(COUNTED_GOLD, table.schema)
    ]


def _aggregate_with_watermark(
    trips: DataFrame, lateness: str, extra_columns: list[str]
) -> DataFrame:
    return layers.hourly_totals(
        trips.withWatermark("pickup_time", lateness),
        count_trips=True,
        added=extra_columns,
    )
