"""Tests for the medallion streams, covering restarts, crashes, rate limits and late data."""

import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from farelake.operators import layers
from farelake.operators.totals import reconcile_daily_totals
from farelake.schemas import BRONZE, GOLD, GOLD_KEY, MESSAGE, SILVER, ZONES
from farelake.sources.topic import FolderTopic
from farelake.storage.append_table import APPEND_METADATA_SCHEMA, AppendTable
from farelake.storage.keyed_table import KeyedTable
from farelake.storage.lake import Lake
from farelake.streaming import medallion
from farelake.streaming.control import (
    Pace,
    process_all_available,
    await_completion,
    running,
    start_with_backfill,
    stop_all_streams,
    stop_streams,
    parse_stream_name,
)
from farelake.streaming.feed import ChangeLog
from farelake.streaming.flow import Flow, MissingZonesError
from farelake.streaming.progress import ProgressLog, get_state_metrics
from farelake.streaming.state import read_running_totals
from tests.comparison import assert_same_rows, to_sorted_tuples, values
from tests.samples import (
    bronze_trip,
    drop_file,
    make_df,
    gold_row,
    trip_message,
    silver_trip,
)

MINUTES_PER_DAY = 24 * 60


def append_silver(lake: Lake, *minutes: float) -> None:
    lake.silver.append(
        make_df(
            lake.spark, SILVER, [silver_trip("trip", minute) for minute in minutes]
        ),
        "test",
    )


def append_bronze(lake: Lake, *trips: dict) -> None:
    lake.bronze.append(make_df(lake.spark, BRONZE, list(trips)), "test")


def test_file_ingest_limits_batch_size_and_reads_only_new_files_on_restart(
    lake, folder
):
    drop_folder = folder / "drop"
    for name in "abc":
        drop_file(drop_folder, f"{name}.json", 1)
    await_completion(
        medallion.ingest_files(drop_folder, lake.bronze, Pace.ONCE, max_files=2)
    )
    initial_ids = values(lake.bronze.read(), "id")
    drop_file(drop_folder, "d.json", 1)
    for _ in range(2):
        await_completion(
            medallion.ingest_files(drop_folder, lake.bronze, Pace.ONCE, max_files=2)
        )
    assert values(lake.bronze.read(APPEND_METADATA_SCHEMA), "_batch") == [0, 0, 1, 2]
    assert (
        len(set(values(lake.bronze.read(), "id")) - set(initial_ids)) == 1
        and len(set(initial_ids)) == 3
    )


def test_topic_ingest_limits_batch_size_and_tolerates_offset_gaps(spark, lake, folder):
    topic = FolderTopic(folder / "topic", messages_per_file=2)
    topic.load(
        make_df(
            spark, MESSAGE, [trip_message(offset, 1) for offset in (5, 6, 90, 2**40)]
        )
    )
    await_completion(
        medallion.ingest_topic(topic, lake.bronze, Pace.ONCE, max_messages=3)
    )
    assert values(lake.bronze.read(APPEND_METADATA_SCHEMA), "_batch") == [0, 0, 1, 1]
    with pytest.raises(ValueError, match="per file"):
        topic.read_stream(max_messages=1)


def test_ingest_crash_after_append_preserves_rows_and_ids(lake, folder, monkeypatch):
    drop_folder, bronze = folder / "drop", lake.bronze
    drop_file(drop_folder, "a.json", 1, 2)

    def append_then_fail(*args):
        AppendTable.append(bronze, *args)
        raise InterruptedError

    monkeypatch.setattr(bronze, "append", append_then_fail)
    with pytest.raises(StreamingQueryException):
        await_completion(medallion.ingest_files(drop_folder, bronze, Pace.ONCE))
    ids = values(lake.bronze.read(), "id")
    await_completion(medallion.ingest_files(drop_folder, lake.bronze, Pace.ONCE))
    assert values(lake.bronze.read(), "id") == ids and len(ids) == 2


def test_silver_stream_uses_zone_snapshot_from_startup(spark, lake):
    with running(
        medallion.refine_silver(lake.bronze, lake.zones.read(), lake.silver, Pace.EAGER)
    ) as streams:
        lake.zones.replace(
            make_df(
                spark,
                ZONES,
                [(1, "Harbor", "New Pier", None), (2, "Harbor", None, None)],
            )
        )
        append_bronze(lake, bronze_trip("before"))
        process_all_available(*streams)
    append_bronze(lake, bronze_trip("after"))
    await_completion(
        medallion.refine_silver(lake.bronze, lake.zones.read(), lake.silver, Pace.ONCE)
    )
    assert to_sorted_tuples(lake.silver.read(), "id", "pickup_zone") == [
        ("after", "New Pier"),
        ("before", "Pier"),
    ]


@pytest.mark.parametrize("batches", [2, 5])
def test_gold_is_independent_of_input_order_and_batching(spark, lake, batches):
    rng = random.Random(batches)
    trips = [
        silver_trip(
            str(i),
            rng.choice([-900 * MINUTES_PER_DAY, 0, 59, 60, 30 * MINUTES_PER_DAY]),
            pickup_zone=rng.choice([None, "a"]),
        )
        for i in range(40)
    ]
    for batch_id in range(batches):
        lake.silver.append(make_df(spark, SILVER, trips[batch_id::batches]), "test")
    await_completion(
        medallion.total_gold(lake.silver, lake.gold, Pace.ONCE, max_files=1)
    )
    assert lake.gold.version == batches - 1
    assert_same_rows(
        lake.gold.read(), layers.hourly_totals(make_df(spark, SILVER, trips))
    )


def test_batch_replayed_after_crash_updates_totals_and_change_feed_exactly_once(lake):
    def fail_on_second_batch(batch_id: int) -> None:
        if batch_id == 1:
            raise InterruptedError

    for _ in range(3):
        append_silver(lake, 0)
    with pytest.raises(StreamingQueryException):
        await_completion(
            medallion.total_gold(
                lake.silver,
                lake.gold,
                Pace.ONCE,
                max_files=1,
                after_merge=fail_on_second_batch,
            )
        )
    assert values(lake.gold.read(), "total_passengers") == [2]
    await_completion(
        medallion.total_gold(lake.silver, lake.gold, Pace.ONCE, max_files=1)
    )
    upserts_df = lake.gold.changes().filter("_change_type != 'update_preimage'")
    assert to_sorted_tuples(upserts_df, "_commit_version", "total_passengers") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_state_store_reconciliation_detects_external_writes_to_gold(spark, lake):
    append_silver(lake, 0, 60)
    await_completion(medallion.total_gold(lake.silver, lake.gold, Pace.ONCE))
    assert_same_rows(read_running_totals(lake.gold), lake.gold.read())
    lake.gold.merge(
        make_df(spark, GOLD, [gold_row("Pier", 9), gold_row("Elsewhere", None)])
    )
    audit_df = reconcile_daily_totals(lake.gold.read(), read_running_totals(lake.gold))
    assert to_sorted_tuples(audit_df, "gold_rows", "state_rows", "differing_rows") == [
        (3, 2, 2)
    ]


def test_gold_does_not_reprocess_compacted_silver_rows(lake):
    for _ in range(2):
        append_silver(lake, 0)
        lake.silver.compact()
        await_completion(medallion.total_gold(lake.silver, lake.gold, Pace.ONCE))
    assert values(lake.gold.read(), "total_passengers") == [2]


def test_watermark_evicts_old_windows_and_reports_dropped_rows(lake, folder):
    totals = KeyedTable(folder / "recent", medallion.COUNTED_GOLD, GOLD_KEY)
    for _ in range(2):
        append_silver(lake, 0, 3 * MINUTES_PER_DAY)
        await_completion(
            query := medallion.aggregate_recent_hours(lake.silver, totals, Pace.ONCE)
        )
    assert values(totals.read(), "trips") == [1, 2]
    assert get_state_metrics(query) == {"state_rows": 1, "dropped_as_late": 1}


def test_pipeline_applies_configured_watermark_to_gold(lake):
    for _ in range(2):
        append_silver(lake, 0, 3 * MINUTES_PER_DAY)
        Flow(lake, streams=["gold"], lateness="1 day").run_once()
    assert values(lake.gold.read(), "total_passengers") == [1, 2]


def test_watermarked_backfill_batches_on_month_and_commit_boundaries(
    spark, lake, folder
):
    append_silver(lake, -40 * MINUTES_PER_DAY, -MINUTES_PER_DAY)
    lake.silver.compact()
    for start_minute in (0, 10 * MINUTES_PER_DAY, 20 * MINUTES_PER_DAY):
        trips_df = make_df(
            spark,
            SILVER,
            [
                silver_trip("trip", start_minute + days * MINUTES_PER_DAY)
                for days in range(0, 9, 3)
            ],
        )
        lake.silver.append(trips_df.repartition(3), "test")
    totals = KeyedTable(folder / "recent", medallion.COUNTED_GOLD, GOLD_KEY)
    with ProgressLog(folder / "log") as log:
        await_completion(
            medallion.aggregate_recent_hours(
                lake.silver, totals, Pace.ONCE, max_commits=2
            )
        )
    # Expected batches: two compacted months, the superseded commit plus one active commit, then the last two commits.
    assert [
        row_count
        for _, row_count in to_sorted_tuples(log.read(), "batch_id", "input_rows")
        if row_count
    ] == [2, 3, 6]
    assert values(totals.read(), "trips") == [1] * 11


def test_change_feed_backfill_batches_on_merge_boundaries(spark, lake, folder):
    for zone in "abc":
        lake.gold.merge(make_df(spark, GOLD, [gold_row(zone, 1)]))
    log = ChangeLog(folder / "log")
    await_completion(
        start_with_backfill(
            log.start,
            lake.gold.change_stream,
            log.table.folder,
            Pace.ONCE,
            max_commits=2,
        )
    )
    assert to_sorted_tuples(
        log.table.read(APPEND_METADATA_SCHEMA), "_commit_version", "_batch"
    ) == [(0, 0), (1, 0), (2, 1)]


def test_backlog_metric_counts_rows_deferred_by_rate_limit_per_batch(lake, folder):
    with ProgressLog(folder / "log", {"gold": lake.gold.folder}) as log:
        for commits in ([(0,), (0, 1), (0, 1, 2)], [(0,), (0, 1, 2, 3)]):
            for minutes in commits:
                append_silver(lake, *minutes)
            await_completion(
                medallion.total_gold(lake.silver, lake.gold, Pace.ONCE, max_files=1)
            )
    assert [
        backlog
        for _, backlog in to_sorted_tuples(log.read(), "batch_id", "backlog_rows")
    ] == [5, 3, 0, 4, 0]


def test_hourly_window_is_appended_once_when_watermark_reaches_window_end(lake, folder):
    closed_hours = AppendTable(folder / "closed", medallion.COUNTED_GOLD)
    row_counts = []
    for minutes in ((0, MINUTES_PER_DAY + 59), (1, MINUTES_PER_DAY + 60), (2,)):
        append_silver(lake, *minutes)
        await_completion(
            medallion.append_closed_hours(lake.silver, closed_hours, Pace.ONCE)
        )
        row_counts.append(closed_hours.read().count())
    assert row_counts == [0, 1, 1]
    assert to_sorted_tuples(closed_hours.read(), "pickup_start_time", "trips") == [
        (datetime(2019, 1, 1), 2)
    ]


def test_trips_are_deduplicated_across_restarts(lake, folder):
    totals = KeyedTable(folder / "distinct", GOLD, GOLD_KEY)
    for other_trip in (bronze_trip("copy"), bronze_trip("another", passenger_count=4)):
        append_bronze(lake, bronze_trip("trip"), other_trip)
        await_completion(
            medallion.aggregate_distinct_trips(
                lake.bronze, lake.zones.read(), totals, Pace.ONCE
            )
        )
    assert values(totals.read(), "total_passengers") == [5]


def test_live_pipeline_updates_busy_hours_until_all_streams_are_stopped(
    spark, lake, folder
):
    drop_folder = folder / "drop"
    topic = FolderTopic(folder / "topic")
    lake.register()
    with Flow(lake, drop_folder, topic).live() as streams:
        assert [parse_stream_name(stream.name) for stream in streams] == [
            "files",
            "topic",
            "silver",
            "gold",
        ]
        drop_file(drop_folder, "a.json", 60, 40)
        process_all_available(*streams)
        assert (
            values(lake.table("gold"), "total_passengers") == [100]
            and lake.table("busy_hours").isEmpty()
        )
        topic.load(make_df(spark, MESSAGE, [trip_message(0, 1)]))
        process_all_available(*streams)
        assert values(lake.table("busy_hours"), "total_passengers") == [101]
        assert stop_all_streams(spark) == {} and not spark.streams.active


def test_stop_streams_continues_when_one_query_fails_to_stop(lake, folder):
    def raise_timeout():
        raise TimeoutError

    hung_query = SimpleNamespace(name="stubborn", stop=raise_timeout)
    healthy_query = medallion.ingest_files(folder / "drop", lake.bronze, Pace.LIVE)
    assert (
        list(stop_streams([hung_query, healthy_query])) == ["stubborn"]
        and not healthy_query.isActive
    )


def test_pipeline_without_zones_fails_to_start_and_leaves_no_active_streams(
    spark, folder
):
    with pytest.raises(MissingZonesError), Flow(
        Lake(folder / "bare"), folder / "drop"
    ).live():
        pass
    assert not spark.streams.active
