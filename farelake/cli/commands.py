"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farelake.operators import layers, totals
from farelake.operators.layers import PickupBounds
from farelake.plans.index import discover_jobs
from farelake.session import get_parallelism
from farelake.sources import archive, drop_folder, zones
from farelake.sources.topic import FolderTopic, KafkaTopic, Topic, publish_trips
from farelake.storage.folders import Folder
from farelake.storage.lake import Lake
from farelake.storage.monthly_table import Period
from farelake.streaming import demand, feed
from farelake.streaming.control import (
    Pace,
    await_any_termination,
    await_completion,
    start_with_backfill,
)
from farelake.streaming.flow import BatchLimits, Flow
from farelake.streaming.medallion import (
    ADDITIVE_GOLD_STREAM,
    GOLD_STREAM,
    RECENT_HOURS_STREAM,
    SILVER_STREAM,
)
from farelake.streaming.progress import ProgressLog
from farelake.streaming.purge import purge_trips
from farelake.streaming.state import read_running_totals
from farelake.streaming.views import MaterializedView
from farelake.streaming.watch import DeadLetters, Quarantine

FEED_CONSUMERS = {
    "changes": feed.ChangeLog,
    "replica": feed.Replica,
    "history": feed.ValidityHistory,
    "borough-totals": feed.BoroughTotals,
    "busy-alerts": feed.BusyAlerts,
}
SILVER_VIEWS = {
    "sliding-demand": demand.SlidingDemand,
    "sessions": demand.PickupSessions,
    "heavy-routes": demand.HeavyHitterRoutes,
}


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the database with empty bronze, silver and gold tables, and load the zones."""
    _lake(spark, args).set_up()
    load_zones(spark, args)


def load_zones(spark: SparkSession, args: Namespace) -> None:
    """Load a new version of the zone lookup table. The silver stream picks it up in its next micro-batch."""
    lake = _lake(spark, args)
    rejected_df = zones.load_zones(lake, args.zones)
    print(f"loaded {lake.zones.read().count()} zones")
    if not rejected_df.isEmpty():
        rejected_df.show(truncate=False)


def stage_files(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV archive to a new drop folder as JSON files with non-overlapping pickup time ranges."""
    trips_df = archive.read_archive(spark, args.archive, args.strict)
    print(
        f"staged {drop_folder.stage_trips(trips_df, Folder(spark, args.drop), args.files)} trips"
    )


def stage_topic(spark: SparkSession, args: Namespace) -> None:
    """Publish the CSV archive to the topic as Avro messages."""
    trips_df = archive.read_archive(spark, args.archive, args.strict)
    print(f"published {publish_trips(trips_df, _topic(spark, args))} trips")


def run(spark: SparkSession, args: Namespace) -> None:
    """Stream the drop folder and the topic through bronze and silver into gold."""
    lake = _lake(spark, args)
    topic = _topic(spark, args)
    drop, green_drop = (
        path and Folder(spark, path) for path in (args.drop, args.green_drop)
    )
    limits = BatchLimits(
        *(getattr(args, f"max_{name}") for name in BatchLimits._fields)
    )
    pipeline = Flow(
        lake,
        drop,
        topic,
        _bounds(args),
        limits,
        args.only,
        args.lateness,
        args.additive,
        green_drop,
    )
    stream_folders = {SILVER_STREAM: lake.silver.folder, GOLD_STREAM: lake.gold.folder}
    stream_folders |= dict.fromkeys(
        (ADDITIVE_GOLD_STREAM, RECENT_HOURS_STREAM), lake.gold.folder
    )
    with (
        ProgressLog(Folder(spark, args.progress_log), stream_folders)
        if args.progress_log
        else nullcontext()
    ):
        if args.live:
            with pipeline.live() as streams:
                await_any_termination(*streams)
        else:
            print(
                "bronze has {bronze} rows and silver {silver}".format(
                    **pipeline.run_once()
                )
            )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the gold change feed and show it."""
    consumer = FEED_CONSUMERS[args.consumer](Folder(spark, args.table))
    read_changes = partial(_lake(spark, args).gold.change_stream, args.from_version)
    await_completion(
        start_with_backfill(
            consumer.start,
            read_changes,
            consumer.table.folder,
            _trigger_mode(args),
            args.max_commits,
        )
    )
    _output_result(consumer.read(), args)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Refresh a materialized view of demand from the silver stream and show it."""
    view = SILVER_VIEWS[args.view](Folder(spark, args.table))
    _refresh_view(
        view,
        _lake(spark, args).silver.read_stream(
            get_parallelism(spark), view.table.folder
        ),
        args,
    )


def standing_query(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming SQL aggregation over the silver_stream view and show the result."""
    view = demand.ContinuousQuery(
        Folder(spark, args.table), "silver_stream", args.query, args.keys
    )
    _refresh_view(
        view,
        _lake(spark, args).silver.read_stream(get_parallelism(spark), view.folder),
        args,
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the bronze rows that silver rejects and show them with the rejection reason."""
    lake = _lake(spark, args)
    view = Quarantine(Folder(spark, args.table), lake.zones.read(), _bounds(args))
    _refresh_view(
        view,
        lake.bronze.read_stream(2 * get_parallelism(spark), view.table.folder),
        args,
    )


def dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's invalid messages to a dead-letter table and show them with the rejection reason."""
    _refresh_view(
        DeadLetters(Folder(spark, args.table)), _topic(spark, args).read_stream(), args
    )


def audit_state(spark: SparkSession, args: Namespace) -> None:
    """List the days on which gold differs from its stream's running totals. Stop the stream first."""
    gold = _lake(spark, args).gold
    _output_result(
        totals.reconcile_daily_totals(gold.read(), read_running_totals(gold)).filter(
            "differing_rows > 0"
        ),
        args,
    )


def changes(spark: SparkSession, args: Namespace) -> None:
    """Show the gold change feed."""
    _output_result(_lake(spark, args).gold.changes(args.from_version), args)


def busy_hours(spark: SparkSession, args: Namespace) -> None:
    """List the hours above the passenger threshold, by borough, zone and hour."""
    _output_result(
        totals.busy_hours(_lake(spark, args).gold.read(args.version), args.passengers),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query over the tables bronze, silver, gold, zones, gold_changes and busy_hours."""
    lake = _lake(spark, args)
    lake.register()
    _output_result(lake.sql(args.query), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a period of silver from bronze. Let the silver stream catch up and stop it first; reset gold after."""
    lake = _lake(spark, args)
    lake.silver.replace_period(
        _rebuild_silver(lake, args), Period(args.start, args.end)
    )


def preview_backfill(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a backfill: show its impact on gold per day without modifying the lake."""
    lake = _lake(spark, args)
    period_filter = Period(args.start, args.end).contains_sql("pickup_time")
    current_df = lake.silver.read().filter(period_filter)
    rebuilt_df = _rebuild_silver(lake, args).filter(period_filter)
    _output_result(
        totals.compute_backfill_impact(current_df, rebuilt_df).orderBy("pickup_date"),
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact silver into a few large files per month. Its streams may keep running."""
    _lake(spark, args).silver.compact(args.file_bytes, Period(args.start, args.end))


def compact_appends(spark: SparkSession, args: Namespace) -> None:
    """Compact the files appended to bronze and silver since the last compaction. Their streams may keep running."""
    lake = _lake(spark, args)
    for table in (lake.bronze, lake.silver):
        table.compact_appends(args.file_bytes)


def add_field(spark: SparkSession, args: Namespace) -> None:
    """Add an amount field from the drop folder's files to bronze and silver, and its sum to gold if additive."""
    _lake(spark, args).add_field(args.name)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete the bronze trips that match a SQL predicate from all layers. Gold must be additive."""
    purge_trips(_lake(spark, args), expr(args.condition))


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore an earlier version of gold as a new version. Only an additive stream can resume from it."""
    _lake(spark, args).gold.restore(args.version)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Truncate a layer and its downstream layers, and clear their checkpoints. Stop the streams first."""
    _lake(spark, args).reset(args.layer)


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that are only needed to read older table versions."""
    for folder in _lake(spark, args).obsolete_folders():
        print(folder.path)


def job(spark: SparkSession, args: Namespace) -> None:
    """Run the named job on a folder of exported data."""
    _output_result(discover_jobs()[args.name](spark, args.data), args)


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(Folder(spark, args.lake), args.database)


def _bounds(args: Namespace) -> PickupBounds:
    return PickupBounds(args.pickups_after, args.pickups_before)


def _rebuild_silver(lake: Lake, args: Namespace) -> DataFrame:
    return layers.to_silver(lake.bronze.read(), lake.zones.read(), _bounds(args))


def _topic(spark: SparkSession, args: Namespace) -> Topic | None:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, args.kafka_options)
    if args.topic_folder:
        return FolderTopic(
            Folder(spark, args.topic_folder),
            args.topic,
            messages_per_file=args.messages_per_file,
        )
    return None


def _refresh_view(
    view: MaterializedView, stream_df: DataFrame, args: Namespace
) -> None:
    await_completion(view.start(stream_df, _trigger_mode(args)))
    _output_result(view.read(), args)


def _trigger_mode(args: Namespace) -> Pace:
    return Pace.LIVE if args.live else Pace.ONCE


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
