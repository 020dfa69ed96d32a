"""Tests for streams that start or resume after a table rewrite, reset or retention cleanup."""

import os
import shutil
import time
from pathlib import Path

import pytest

from farelake.schemas import GOLD, SILVER
from farelake.storage.lake import Lake
from farelake.storage.monthly_table import MonthlyTable, Period
from farelake.storage.subscriptions import StaleReaderError, VersionGoneError
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.feed import Replica
from farelake.streaming.flow import Flow
from farelake.streaming.medallion import total_gold
from tests.comparison import values
from tests.samples import make_df, gold_row, silver_trip

JANUARY = Period("2019-01-01", "2019-02-01")
DECEMBER_MINUTE = -1


def make_trip_df(lake: Lake, passengers: int, minute: int = 0):
    return make_df(
        lake.spark, SILVER, [silver_trip("trip", minute, passenger_count=passengers)]
    )


def read_gold_totals(lake: Lake) -> list[int]:
    await_completion(total_gold(lake.silver, lake.gold, Pace.ONCE))
    return values(lake.gold.read(), "total_passengers")


def apply_retention(lake: Lake) -> None:
    for obsolete_folder in lake.obsolete_folders():
        shutil.rmtree(obsolete_folder.path)


def test_gold_requires_reset_to_pick_up_backfill(lake):
    lake.silver.append(
        make_trip_df(lake, 1).union(make_trip_df(lake, 2, DECEMBER_MINUTE)), "test"
    )
    assert read_gold_totals(lake) == [1, 2]
    lake.silver.replace_period(make_trip_df(lake, 70), JANUARY)
    lake.silver.append(make_trip_df(lake, 4), "test")
    with pytest.raises(StaleReaderError):
        read_gold_totals(lake)
    lake.reset("gold")
    assert read_gold_totals(lake) == [2, 74]


@pytest.mark.parametrize(
    "compact", [MonthlyTable.compact, MonthlyTable.compact_appends]
)
def test_stream_starts_from_compacted_files_and_resumes_after_recompaction(
    lake, compact
):
    lake.silver.append(make_trip_df(lake, 1), "test")
    for expected in (11, 21):
        compact(lake.silver)
        apply_retention(lake)
        lake.silver.append(make_trip_df(lake, 10), "test")
        assert read_gold_totals(lake) == [expected]


def test_backfill_is_detected_after_compaction(lake, folder):
    lake.silver.read_stream(reader=folder / "view")
    lake.silver.replace_period(make_trip_df(lake, 7), JANUARY)
    lake.silver.compact()
    apply_retention(lake)
    for reader in (folder / "view", None):
        with pytest.raises(StaleReaderError):
            lake.silver.read_stream(reader=reader)


def test_layer_reset_invalidates_existing_readers(lake, folder):
    stream_factories = {
        "bronze": lambda: lake.bronze.read_stream(reader=folder / "quarantine"),
        "silver": lambda: lake.silver.read_stream(reader=folder / "sessions"),
        "gold": lambda: lake.gold.change_stream(reader=folder / "replica"),
    }
    for open_stream in stream_factories.values():
        assert open_stream().isStreaming
    for layer, open_stream in reversed(stream_factories.items()):
        assert open_stream().isStreaming
        lake.reset(layer)
        with pytest.raises(StaleReaderError):
            open_stream()


def test_expired_versions_fail_only_consumers_that_have_not_read_them(
    spark, lake, folder
):
    def sync_replica(name: str) -> list[int]:
        replica = Replica(folder / name)
        await_completion(
            replica.start(
                lake.gold.change_stream(reader=replica.table.folder), Pace.ONCE
            )
        )
        return values(replica.read(), "total_passengers")

    lake.gold.merge(make_df(spark, GOLD, [gold_row("a", 1)]))
    assert sync_replica("early") == [1]
    lake.gold.compact()
    apply_retention(lake)
    lake.gold.merge(make_df(spark, GOLD, [gold_row("b", 2)]))
    assert sync_replica("early") == [1, 2]
    with pytest.raises(VersionGoneError):
        sync_replica("late")

    lake.gold.merge(make_df(spark, GOLD, [gold_row("c", 3)]))
    lake.gold.compact()
    apply_retention(lake)
    with pytest.raises(VersionGoneError):
        sync_replica("early")


def test_gold_cannot_resume_after_unread_appends_expire(lake):
    lake.silver.append(make_trip_df(lake, 1), "test")
    assert read_gold_totals(lake) == [1]
    lake.silver.append(make_trip_df(lake, 2), "test")
    lake.silver.compact()
    apply_retention(lake)
    with pytest.raises(VersionGoneError):
        read_gold_totals(lake)
    with pytest.raises(VersionGoneError):
        lake.silver.read_stream()
    lake.reset("gold")
    assert read_gold_totals(lake) == [3]


@pytest.mark.parametrize(
    "other", [{"lateness": "1 day"}, {"additive": True}], ids=["lateness", "additive"]
)
def test_gold_requires_reset_when_aggregation_mode_changes(lake, other):
    lake.silver.append(make_trip_df(lake, 3), "test")
    assert read_gold_totals(lake) == [3]
    lake.silver.compact()
    apply_retention(lake)
    lake.silver.append(make_trip_df(lake, 1), "test")
    pipeline = Flow(lake, streams=["gold"], **other)
    with pytest.raises(StaleReaderError):
        pipeline.run_once()
    lake.reset("gold")
    pipeline.run_once()
    assert values(lake.gold.read(), "total_passengers") == [4]


def test_gold_processes_files_with_old_modification_times(lake):
    lake.silver.append(make_trip_df(lake, 1), "test")
    assert read_gold_totals(lake) == [1]
    lake.silver.append(make_trip_df(lake, 1), "test")
    old_mtime = time.time() - 30 * 24 * 3_600
    for file in Path(lake.silver.folder.path).glob("data/appends/commit=1/*"):
        os.utime(file, (old_mtime, old_mtime))
    assert read_gold_totals(lake) == [2]
