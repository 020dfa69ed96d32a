"""Tests that commits are atomic, idempotent and invisible to readers until published."""

import shutil
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from farelake.schemas import (
    BRONZE,
    GOLD,
    GOLD_KEY,
    SILVER,
    VERSION,
    VERSIONED,
    build_schema,
)
from farelake.storage import feed_table
from farelake.storage.append_table import AppendTable
from farelake.storage.catalog import ManagedTableError
from farelake.storage.feed_table import ChangeFeedTable
from farelake.storage.folders import ConcurrentWriteError, Folder
from farelake.storage.keyed_table import ConflictingUpdateError, KeyedTable
from farelake.storage.lake import Lake
from farelake.storage.monthly_table import MonthlyTable, Period, RowCountError
from farelake.storage.subscriptions import VersionGoneError
from farelake.storage.workspace import CHECKPOINT_DIR, materialize, scratch_folder
from tests.comparison import to_sorted_tuples, values
from tests.samples import NEW_YEAR, bronze_trip, make_df, gold_row, silver_trip

JANUARY = Period("2019-01-01", "2019-02-01")
MINUTES_IN_JANUARY = 31 * 24 * 60


def make_totals_df(spark, *rows: tuple):
    return make_df(spark, GOLD, [gold_row(*row) for row in rows])


def make_updates_df(spark, *rows: tuple):
    """Build a versioned gold DataFrame from (version, zone, passengers) tuples."""
    return make_df(
        spark,
        build_schema(GOLD, VERSIONED),
        [gold_row(*row, commit_version=version) for version, *row in rows],
    )


def passengers(df) -> list[tuple]:
    return to_sorted_tuples(df, "pickup_zone", "total_passengers")


def read_change_feed(gold: ChangeFeedTable, starting_version: int = 0) -> list[tuple]:
    return to_sorted_tuples(
        gold.changes(starting_version),
        "_commit_version",
        "_change_type",
        "total_passengers",
    )


def trips(spark, **minutes: float):
    return make_df(
        spark,
        SILVER,
        [silver_trip(trip_id, minute) for trip_id, minute in minutes.items()],
    )


def make_failing_df(df):
    """Return a copy of ``df`` that raises an error when evaluated."""
    return df.withColumn("color", raise_error(col("color")).cast("string"))


def interrupt(*_):
    raise InterruptedError


def corrupt_data_files(folders) -> None:
    """Overwrite the Parquet files under ``folders`` with invalid bytes so that reading any of them fails."""
    files = [file for folder in folders for file in folder.rglob("*.parquet")]
    assert files
    for file in files:
        file.write_bytes(b"spoiled")


class TestFolders:
    def test_second_publish_raises_concurrent_write_error(self, folder):
        first_draft = folder.draft()
        second_draft = folder.draft()
        first_draft.write_note({"by": "first"})
        second_draft.write_note({"by": "second"})
        (folder / "commit=1").publish(first_draft)
        with pytest.raises(ConcurrentWriteError):
            (folder / "commit=1").publish(second_draft)
        assert (folder / "commit=1").read_note() == {"by": "first"}

    def test_partition_values_are_listed_in_numeric_order(self, folder):
        parent = folder / "batch=5" / "odd, name"
        for name in ("batch=10", "batch=9", "other=1", "_drafts"):
            (parent / name).create()
        assert parent.numbers("batch") == [9, 10]

    def test_scratch_folder_cleanup_preserves_materialized_data(self, spark):
        materialized_df = materialize(spark.range(3))
        with pytest.raises(InterruptedError), scratch_folder(spark) as scratch:
            scratch.write_note({})
            interrupt()
        assert Path(scratch.path).parent == Path(spark.conf.get(CHECKPOINT_DIR))
        assert not scratch.exists() and materialized_df.count() == 3

    def test_scratch_folder_remove_rejects_outside_paths(self, folder):
        with folder.scratch() as scratch:
            for outside_folder in (
                folder,
                scratch / "..",
                Folder(folder.spark, f"{scratch.path}2"),
            ):
                with pytest.raises(ValueError):
                    scratch.remove(outside_folder)


class TestAppendTable:
    def test_append_is_idempotent_per_writer_and_batch_id(self, spark, folder):
        table = AppendTable(folder, SILVER)
        table.append(trips(spark, a=0), "first", 0)
        table.append(trips(spark, b=0), "second", 0)
        table.append(trips(spark, a=0), "first", 0)
        assert values(table.read(), "id") == ["a", "b"]

    def test_columns_match_by_name_and_missing_columns_are_null(self, spark, folder):
        table = AppendTable(folder, SILVER)
        table.append(trips(spark, a=0).select("color", "id"), "writer")
        assert to_sorted_tuples(table.read(), "id", "color", "pickup_zone") == [
            ("a", "yellow", None)
        ]

    def test_failed_append_commits_nothing(self, spark, folder):
        table = AppendTable(folder, SILVER)
        with pytest.raises(PySparkException):
            table.append(
                trips(spark, a=0).union(make_failing_df(trips(spark, b=0))), "writer"
            )
        assert table.last_batch("writer") == -1 and table.read().isEmpty()

    def test_append_rejects_path_traversal_in_writer_name(self, spark, folder):
        with pytest.raises(ValueError):
            AppendTable(folder, SILVER).append(trips(spark, a=0), "../elsewhere")


class TestFeedTable:
    @pytest.fixture
    def gold(self, folder) -> ChangeFeedTable:
        return ChangeFeedTable(
            folder, GOLD, GOLD_KEY, "pickup_start_time", compact_every=3
        )

    def test_merge_matches_columns_by_name_and_upserts_null_keys_and_values(
        self, spark, gold
    ):
        gold.merge(make_totals_df(spark, (None, 5), ("kept", 6), ("nulled", 7)))
        gold.merge(
            make_totals_df(spark, (None, 2), ("new", 1), ("nulled", None)).select(
                GOLD.names[::-1]
            )
        )
        assert passengers(gold.read()) == [
            (None, 2),
            ("kept", 6),
            ("new", 1),
            ("nulled", None),
        ]
        assert passengers(gold.read(version=0)) == [
            (None, 5),
            ("kept", 6),
            ("nulled", 7),
        ]

    @pytest.mark.parametrize(
        "most_broadcast_keys",
        [0, feed_table.MOST_BROADCAST_KEYS],
        ids=["large", "small"],
    )
    def test_updating_null_total_emits_preimage(
        self, spark, gold, monkeypatch, most_broadcast_keys
    ):
        monkeypatch.setattr(feed_table, "MOST_BROADCAST_KEYS", most_broadcast_keys)
        gold.merge_versions(make_updates_df(spark, (3, "a", None)))
        gold.merge_versions(make_updates_df(spark, (8, "a", 4), (8, "a", 4)))
        assert read_change_feed(gold) == [
            (3, "insert", None),
            (8, "update_postimage", 4),
            (8, "update_preimage", None),
        ]
        assert read_change_feed(gold, starting_version=4) == read_change_feed(gold)[1:]

    def test_merge_is_idempotent(self, spark, gold):
        for _ in range(2):
            gold.merge_versions(make_updates_df(spark, (4, "a", 1)))
            gold.merge(make_totals_df(spark, ("b", 2)), "stream", 0)
        assert read_change_feed(gold) == [(4, "insert", 1), (5, "insert", 2)]

    def test_merge_with_conflicting_rows_for_key_commits_nothing(self, spark, gold):
        gold.merge(make_totals_df(spark, ("a", 1)))
        with pytest.raises(ConflictingUpdateError):
            gold.merge(make_totals_df(spark, ("b", 2), (None, 3), (None, None)))
        with pytest.raises(ConflictingUpdateError):
            gold.merge_versions(
                make_updates_df(
                    spark, (1, "b", 2), (2, "a", 3), (2, "a", 4), (3, "a", 5)
                )
            )
        assert read_change_feed(gold) == [(0, "insert", 1)]

    @pytest.mark.parametrize(
        "late",
        [(5, "a", 2), (5, "new", 1), (4, "a", 1)],
        ids=["conflict", "new_key", "older"],
    )
    def test_stale_update_is_rejected_unless_exact_replay(self, spark, gold, late):
        gold.merge_versions(make_updates_df(spark, (5, "a", 1)))
        with pytest.raises(ConflictingUpdateError):
            gold.merge_versions(make_updates_df(spark, late, (6, "b", 3)))
        gold.merge_versions(make_updates_df(spark, (5, "a", 1), (6, "b", 4)))
        assert read_change_feed(gold) == [(5, "insert", 1), (6, "insert", 4)]

    def test_compacting_past_latest_version_does_not_block_later_merges(
        self, spark, gold
    ):
        gold.merge_versions(make_updates_df(spark, (5, "a", 1)))
        gold.compact(2000)
        gold.merge_versions(make_updates_df(spark, (6, "a", 2)))
        assert gold.version == 6 and passengers(gold.read()) == [("a", 2)]

    def test_keyed_table_rejects_conflicting_rows_for_key(self, spark, folder):
        table = KeyedTable(folder, GOLD, GOLD_KEY)
        table.merge(make_totals_df(spark, (None, None), (None, None)))
        with pytest.raises(ConflictingUpdateError):
            table.merge(make_totals_df(spark, ("a", 1), ("a", None)))
        assert passengers(table.read()) == [(None, None)]

    def test_merge_and_lookup_prune_day_partitions_of_base_snapshot(self, spark, gold):
        def make_hourly_df(passenger_count: int, *days_back: int):
            start_times = [NEW_YEAR - timedelta(days=days) for days in days_back]
            return make_df(
                spark,
                GOLD,
                [
                    gold_row("a", passenger_count, pickup_start_time=start)
                    for start in start_times
                ],
            )

        gold.merge(make_hourly_df(1, *range(0, 1_101, 50)))
        gold.compact()
        corrupt_data_files(
            [
                *sorted(Path(gold.folder.path).glob("data/bases/*/day=*"))[1:-1],
                Path(gold.folder.path, "data/merges"),
            ]
        )
        assert values(gold.lookup(make_hourly_df(0, 0, 1_100)), "total_passengers") == [
            1,
            1,
        ]
        gold.merge(make_hourly_df(2, 0, 1_100))
        assert (
            read_change_feed(gold, 1)
            == [(1, "update_postimage", 2)] * 2 + [(1, "update_preimage", 1)] * 2
        )

    def test_compaction_preserves_table_contents_and_change_feed(self, spark, gold):
        gold.merge_versions(
            make_updates_df(spark, (1, "a", 1), (2, "a", 2), (2, "b", 7), (9, "a", 3))
        )
        before = (
            passengers(gold.read()),
            passengers(gold.read(version=1)),
            read_change_feed(gold),
        )
        for _ in range(2):
            gold.compact(5)
        assert (
            passengers(gold.read()),
            passengers(gold.read(version=1)),
            read_change_feed(gold),
        ) == before
        assert to_sorted_tuples(gold.history(), VERSION, "total_passengers") == [
            (5, 2),
            (5, 7),
            (9, 3),
        ]

    def test_interrupted_compaction_preserves_history(self, spark, gold, monkeypatch):
        gold.merge_versions(make_updates_df(spark, (1, "a", 1), (2, "a", 2)))
        monkeypatch.setattr(Folder, "publish", interrupt)
        with pytest.raises(InterruptedError):
            gold.compact()
        assert values(gold.history(), VERSION) == [1, 2]

    def test_merges_continue_after_auto_compaction(self, spark, gold):
        for batch_id in (0, 1, 2, 2, 3):
            gold.merge(make_totals_df(spark, ("a", 10 + batch_id)), "stream", batch_id)
        assert read_change_feed(gold, starting_version=3) == [
            (3, "update_postimage", 13),
            (3, "update_preimage", 12),
        ]
        assert [obsolete.name for obsolete in gold.obsolete_folders()] == [
            "through=0",
            "through=1",
            "through=2",
        ]

    def test_small_merges_do_not_rewrite_large_base_snapshot(self, spark, gold):
        gold.merge(
            make_totals_df(spark, *((str(uuid.uuid4()), 1) for _ in range(2000)))
        )
        gold.compact()
        for passenger_count in range(3):
            gold.merge(make_totals_df(spark, ("a", passenger_count)))
        assert [obsolete.name for obsolete in gold.obsolete_folders()] == ["through=0"]

    def test_expired_versions_raise_and_later_versions_remain_readable(
        self, spark, gold
    ):
        for passenger_count in range(4):
            gold.merge(make_totals_df(spark, ("a", passenger_count)))
        for obsolete in gold.obsolete_folders():
            shutil.rmtree(obsolete.path)
        assert read_change_feed(gold, starting_version=3) == [
            (3, "update_postimage", 3),
            (3, "update_preimage", 2),
        ]
        assert [passengers(gold.read(version)) for version in (2, 3)] == [
            [("a", 2)],
            [("a", 3)],
        ]
        with pytest.raises(VersionGoneError):
            gold.changes(2)
        with pytest.raises(VersionGoneError):
            gold.read(1)


class TestMonthlyTable:
    @pytest.fixture
    def silver(self, spark, folder) -> MonthlyTable:
        silver = MonthlyTable(folder, SILVER, "pickup_time", "id")
        silver.append(trips(spark, december=-1, first=0), "stream")
        silver.append(trips(spark, second=5000, february=MINUTES_IN_JANUARY), "stream")
        return silver

    def test_backfill_overwrites_only_target_period_and_is_idempotent(
        self, spark, silver
    ):
        for _ in range(2):
            silver.replace_period(trips(spark, rebuilt=7, outside=-7), JANUARY)
        silver.append(trips(spark, later=9), "stream")
        assert values(silver.read(), "id") == [
            "december",
            "february",
            "later",
            "rebuilt",
        ]

    def test_failed_backfill_preserves_existing_rows(self, spark, silver):
        with pytest.raises(PySparkException):
            silver.replace_period(make_failing_df(trips(spark, rebuilt=7)), JANUARY)
        assert silver.read().count() == 4

    def test_compaction_rewrites_only_target_period(self, silver):
        paths_before = dict(
            to_sorted_tuples(silver.read_with_paths(), "id", "file_path")
        )
        silver.compact(period=JANUARY)
        paths_after = dict(
            to_sorted_tuples(silver.read_with_paths(), "id", "file_path")
        )
        assert (
            silver.read().count() == 4 and paths_after["first"] == paths_after["second"]
        )
        assert {
            trip_id
            for trip_id in paths_before
            if paths_after[trip_id] == paths_before[trip_id]
        } == {"december", "february"}

    def test_compaction_splits_large_month_by_target_file_size(self, spark, silver):
        silver.append(trips(spark, **{f"trip {i}": i for i in range(3000)}), "stream")
        silver.compact(target_file_bytes=silver.folder.size() // 3)
        rows_per_file_df = (
            silver.read_with_paths()
            .filter("month(pickup_time) = 1")
            .groupBy("file_path")
            .count()
        )
        assert (
            len(row_counts := values(rows_per_file_df, "count")) in (3, 4)
            and sum(row_counts) == 3002
        )
        assert len(silver.obsolete_folders()) == 3

    def test_compact_appends_marks_commits_obsolete_and_preserves_earlier_rewrites(
        self, spark, silver
    ):
        silver.replace_period(trips(spark, rebuilt=7), JANUARY)
        silver.compact_appends()
        paths_before = dict(
            to_sorted_tuples(silver.read_with_paths(), "id", "file_path")
        )
        silver.append(trips(spark, later=9), "stream")
        silver.compact_appends()
        assert [obsolete.name for obsolete in silver.obsolete_folders()] == [
            "commit=0",
            "commit=1",
            "commit=2",
        ]
        assert values(silver.read(), "id") == [
            "december",
            "february",
            "later",
            "rebuilt",
        ]
        assert (
            paths_before.items()
            <= dict(
                to_sorted_tuples(silver.read_with_paths(), "id", "file_path")
            ).items()
        )

    def test_compact_appends_limits_rows_per_file_regardless_of_file_size(
        self, spark, silver
    ):
        silver.append(trips(spark, **{f"trip {i}": i for i in range(3000)}), "stream")
        ids_before = values(silver.read(), "id")
        silver.compact_appends(most_rows=1000)
        row_counts = values(
            silver.read_with_paths().groupBy("file_path").count(), "count"
        )
        assert (
            len(row_counts) == 6
            and max(row_counts) <= 1000
            and values(silver.read(), "id") == ids_before
        )

    def test_batch_ids_are_retained_after_obsolete_commits_are_deleted(
        self, spark, silver
    ):
        silver.compact()
        for obsolete in silver.obsolete_folders():
            shutil.rmtree(obsolete.path)
        silver.compact()
        silver.append(trips(spark, repeated=0), "stream", 1)
        silver.append(trips(spark, later=0), "stream")
        assert values(silver.read(), "id") == [
            "december",
            "february",
            "first",
            "later",
            "second",
        ]

    def test_compaction_aborts_on_row_count_mismatch(self, silver, monkeypatch):
        monkeypatch.setattr(silver, "_one_task_per_file", lambda df, _: df.limit(3))
        with pytest.raises(RowCountError):
            silver.compact()
        assert silver.read().count() == 4


class TestLake:
    COUNTS = "SELECT (SELECT count(*) FROM bronze), (SELECT count(*) FROM silver), (SELECT count(*) FROM gold)"

    def fill(self, spark, lake) -> None:
        lake.bronze.append(make_df(spark, BRONZE, [bronze_trip("a")]), "stream")
        lake.silver.append(trips(spark, a=0), "stream")
        lake.gold.merge(make_totals_df(spark, ("Pier", 101)))

    def test_registered_tables_reflect_later_commits_and_rewrites(self, spark, lake):
        lake.set_up()
        assert lake.sql(self.COUNTS).first() == (0, 0, 0)
        for _ in range(2):
            self.fill(spark, lake)
        lake.silver.compact()
        assert lake.sql(self.COUNTS).first() == (2, 2, 1)
        lake.silver.replace_period(trips(spark, rebuilt=0), JANUARY)
        assert values(lake.table("silver"), "id") == ["rebuilt"]
        assert passengers(lake.table("busy_hours")) == [("Pier", 101)]

    def test_change_feed_is_queryable_in_sql_from_any_version(self, spark, lake):
        lake.set_up()
        changes_query = "SELECT * FROM gold_changes WHERE _commit_version >= 1"
        for passenger_count in (5, 8):
            assert lake.sql(changes_query).isEmpty()
            lake.gold.merge(make_totals_df(spark, ("Pier", passenger_count)))
        lake.gold.compact()
        change_rows = to_sorted_tuples(
            lake.sql(changes_query), "_change_type", "total_passengers"
        )
        assert change_rows == [("update_postimage", 8), ("update_preimage", 5)]
        inserted, preimage, postimage = to_sorted_tuples(
            lake.table("gold_changes"), "_commit_version", feed_table.COMMIT_TIME
        )
        assert inserted[1] < preimage[1] == postimage[1]

    def test_gold_view_reads_only_latest_base_snapshot_after_compactions(
        self, spark, lake
    ):
        lake.register("gold")
        for zone in ("a", "b", "a", "c"):
            lake.gold.merge(make_totals_df(spark, (zone, lake.gold.version)))
            lake.gold.compact()
        corrupt_data_files(
            Path(obsolete.path)
            for obsolete in lake.obsolete_folders()
            if "/bases/" in obsolete.path
        )
        assert passengers(lake.table("gold")) == [("a", 1), ("b", 0), ("c", 2)]

    def test_spark_sql_reflects_all_commits_across_compaction_and_retention(
        self, spark, lake
    ):
        def get_row_counts() -> list[int]:
            table_names = ("bronze", "silver", "gold", "busy_hours")
            return [
                spark.sql(f"SELECT count(*) FROM {lake.database}.{name}").first()[0]
                for name in table_names
            ]

        lake.register()
        assert get_row_counts() == [0, 0, 0, 0]
        self.fill(spark, lake)
        lake.gold.merge(make_totals_df(spark, ("second", 1)))
        assert get_row_counts() == [1, 1, 2, 1]
        for table in (lake.bronze, lake.silver, lake.gold):
            table.compact()
        for obsolete in lake.obsolete_folders():
            shutil.rmtree(obsolete.path)
        lake.gold.merge(make_totals_df(spark, ("third", 200)))
        lake.silver.append(trips(spark, b=0), "stream")
        assert get_row_counts() == [1, 2, 3, 2]
        assert passengers(
            lake.table("gold_changes").filter("_commit_version >= 2")
        ) == [("third", 200)]
        with pytest.raises(PySparkException, match="up to version 1 were removed"):
            lake.table("gold_changes").count()

    def test_reset_clears_target_and_downstream_layers(self, spark, lake):
        lake.set_up()
        self.fill(spark, lake)
        lake.reset("silver")
        assert (
            lake.sql(self.COUNTS).first() == (1, 0, 0)
            and read_change_feed(lake.gold) == []
        )
        assert len(lake.obsolete_folders()) == 2
        lake.set_up()
        assert lake.sql(self.COUNTS).first() == (0, 0, 0)

    def test_register_does_not_overwrite_managed_table_with_same_name(
        self, spark, lake
    ):
        spark.sql(f"CREATE DATABASE {lake.database}")
        spark.range(3).write.saveAsTable(f"{lake.database}.bronze")
        with pytest.raises(ManagedTableError):
            lake.register()
        assert spark.table(f"{lake.database}.bronze").count() == 3

    def test_folder_name_is_sanitized_into_valid_database_name(self, folder):
        lake = Lake(folder / "cab-trips.2019")
        lake.set_up()
        assert lake.database == "cab_trips_2019" and lake.sql(self.COUNTS).first() == (
            0,
            0,
            0,
        )
