"""Tests for versioning, purges, restores and schema evolution on a lake populated by its streams."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from farelake.operators import demand, quality
from farelake.schemas import BRONZE, BRONZE_LINEAGE, GOLD, SILVER, VERSION
from farelake.storage.append_table import AppendTable
from farelake.storage.subscriptions import StaleReaderError, VersionGoneError
from farelake.streaming import feed
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.demand import ZoneStatus
from farelake.streaming.flow import Flow
from farelake.streaming.medallion import refine_silver
from farelake.streaming.purge import PurgeRefusedError, purge_trips
from farelake.streaming.sinks import append_to
from tests.comparison import to_sorted_tuples, values
from tests.executed import executed_plans
from tests.idling import collect_idle_jobs
from tests.samples import (
    NAN,
    bronze_trip,
    drop_file,
    make_df,
    gold_row,
    silver_trip,
    source_trip,
)


def changes(lake, starting_version: int) -> list[tuple]:
    return to_sorted_tuples(
        lake.gold.changes(starting_version),
        "_commit_version",
        "_change_type",
        "total_passengers",
    )


def test_arrival_order_operators_run_on_versioned_lake_tables(lake, folder):
    drop_folder = folder / "drop"
    for file_name, passenger_counts in (("a.json", [1]), ("b.json", [1, 2])):
        drop_file(drop_folder, file_name, *passenger_counts)
        Flow(lake, drop_folder, streams=["files", "silver"]).run_once()
    lake.bronze.compact()
    bronze_df = lake.bronze.read_versioned()
    silver_df = lake.silver.read_versioned()
    assert to_sorted_tuples(
        quality.deduplicate_trips(bronze_df), "passenger_count", VERSION, "last_version"
    ) == [(1, 0, 1), (2, 1, 1)]
    assert quality.match_reversals(bronze_df).isEmpty() and set(
        values(demand.lateness_costs(silver_df), "late_trips")
    ) == {0}
    status = ZoneStatus(folder / "status")
    await_completion(
        status.start(lake.silver.read_stream(reader=status.table.folder), Pace.ONCE)
    )
    assert to_sorted_tuples(status.read(), "trips", "last_version") == [(3, 1)]
    assert [
        path[-6:] for path in values(lake.bronze.read(BRONZE_LINEAGE), "source_file")
    ] == ["a.json", *["b.json"] * 2]


def test_compaction_preserves_row_versions(spark, lake, folder):
    for trip_id in "abcd":
        lake.silver.append(make_df(spark, SILVER, [silver_trip(trip_id)]), "test")
        if trip_id == "b":
            lake.silver.compact()
    assert [
        values(lake.silver.read_versioned(version), "id") for version in (0, 2)
    ] == [["a"], ["a", "b", "c"]]
    sink = AppendTable(folder / "copy", lake.silver.read_versioned().schema)
    await_completion(
        append_to(
            lake.silver.read_stream(reader=sink.folder, starting_version=1),
            sink,
            "copy",
            Pace.ONCE,
        )
    )
    assert to_sorted_tuples(sink.read(), "id", VERSION) == [
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]


def test_concurrent_writers_get_unique_versions(spark, lake):
    def append_batches(writer: str) -> None:
        for batch_id in range(3):
            lake.bronze.append(
                make_df(spark, BRONZE, [bronze_trip(f"{writer}{batch_id}")]),
                writer,
                batch_id,
            )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_batches, "abcd"))
    assert values(lake.bronze.read_versioned(), VERSION) == list(range(12))
    assert [lake.bronze.last_batch(writer) for writer in "abcd"] == [2] * 4


def test_purge_corrects_gold_exactly_once_and_pipeline_resumes(spark, lake, folder):
    only_trip_in_hour = bronze_trip(
        "alone", "2019-01-01 05:00:00", vendorid=4, passenger_count=7
    )
    trips = [
        bronze_trip("purged", vendorid=4, passenger_count=2),
        bronze_trip("kept", passenger_count=None),
        only_trip_in_hour,
    ]
    pipeline = Flow(lake, additive=True)
    purge_condition = col("vendorid") == 4
    lake.bronze.append(make_df(spark, BRONZE, trips), "test")
    pipeline.run_once()
    lake.silver.read_stream(reader=folder / "view")
    for _ in range(2):
        purge_trips(lake, purge_condition)
    assert changes(lake, 1) == [
        (1, "delete", 7),
        (1, "update_postimage", None),
        (1, "update_preimage", 2),
    ]
    assert (
        values(lake.bronze.read(), "id") == values(lake.silver.read(), "id") == ["kept"]
    )
    with pytest.raises(StaleReaderError):
        lake.silver.read_stream(reader=folder / "view")

    lake.bronze.append(make_df(spark, BRONZE, [only_trip_in_hour]), "test")
    with pytest.raises(PurgeRefusedError, match="catch up"):
        purge_trips(lake, purge_condition)
    pipeline.run_once()
    assert changes(lake, 2) == [(2, "insert", 7)]
    purge_trips(lake, lit(True))
    assert lake.gold.read().isEmpty() and lake.bronze.read().isEmpty()
    with pytest.raises(VersionGoneError):
        lake.bronze.read_versioned(0)


def test_purge_scans_each_layer_once_to_match_rows_and_twice_to_rewrite(spark, lake):
    lake.bronze.append(
        make_df(
            spark, BRONZE, [bronze_trip("purged", vendorid=4), bronze_trip("kept")]
        ),
        "test",
    )
    assert Flow(lake, additive=True).run_once() == {"bronze": 2, "silver": 2}
    with executed_plans(spark) as plan_lines:
        purge_trips(lake, col("vendorid") == 4)
    scans = [line for line in plan_lines if line.startswith("FileScan parquet")]
    for layer in (lake.bronze, lake.silver):
        assert sum(f"{layer.folder.path}/data" in scan for scan in scans) == 3


def test_run_without_row_counts_or_new_trips_scans_no_tables(spark, lake):
    lake.bronze.append(make_df(spark, BRONZE, [bronze_trip("a")]), "test")
    pipeline = Flow(lake, additive=True)
    pipeline.run_once(count_rows=False)
    with executed_plans(spark) as plan_lines:
        pipeline.run_once(count_rows=False)
    assert not any("FileScan" in line for line in plan_lines) and values(
        lake.gold.read(), "total_passengers"
    ) == [1]


def test_purge_handles_duplicate_and_null_ids_null_zone_names_and_added_fields(
    spark, lake
):
    lake.add_field("pier_fee")
    trips = [
        *[bronze_trip("twice", vendorid=4, pier_fee=8.0)] * 2,
        *[bronze_trip("kept", pier_fee=0.5)] * 2,
        bronze_trip("twice", "2019-01-01 05:00:00", vendorid=1),
        bronze_trip("unnamed zone", vendorid=4, pulocationid=2, pier_fee=NAN),
        bronze_trip(None, vendorid=4, pulocationid=2, passenger_count=5),
        bronze_trip("not in silver", None, vendorid=4),
    ]
    lake.bronze.append(make_df(spark, lake.bronze.schema, trips), "test")
    Flow(lake, additive=True).run_once()
    purge_trips(lake, col("vendorid") == 4)
    totals = to_sorted_tuples(
        lake.gold.read(), "total_passengers", "pickup_zone", "total_pier_fee"
    )
    assert totals == [(2, "Pier", 1.0), (5, None, None)]
    assert lake.bronze.read().count() == lake.silver.read().count() == 3


def test_purge_is_rejected_when_running_totals_would_undo_it(spark, lake):
    lake.gold.merge(make_df(spark, GOLD, [gold_row("Pier", 1)]), "gold", 0)
    with pytest.raises(PurgeRefusedError, match="running totals"):
        purge_trips(lake, lit(True))


def test_restore_commits_one_version_and_propagates_to_change_feed_consumers(
    spark, lake, folder
):
    lake.register("gold")
    lake.gold.merge(make_df(spark, GOLD, [gold_row("changed", 1), gold_row("same", 5)]))
    lake.gold.merge(
        make_df(
            spark,
            GOLD,
            [gold_row("changed", 2), gold_row(None, 300, pickup_borough="Heights")],
        )
    )
    for _ in range(2):
        lake.gold.restore(0)
    assert changes(lake, 2) == [
        (2, "delete", 300),
        (2, "update_postimage", 1),
        (2, "update_preimage", 2),
    ]
    assert (
        values(lake.table("gold"), "total_passengers") == [1, 5]
        and lake.gold.read(1).count() == 3
    )

    consumer_classes = (
        feed.Replica,
        feed.ValidityHistory,
        feed.BoroughTotals,
        feed.BusyAlerts,
    )
    replica, history, borough_totals, alerts = consumers = [
        cls(folder / cls.__name__) for cls in consumer_classes
    ]
    await_completion(
        *(
            consumer.start(lake.gold.change_stream(), Pace.ONCE)
            for consumer in consumers
        )
    )
    assert values(replica.read(), "total_passengers") == [1, 5] and values(
        alerts.read(), VERSION
    ) == [1]
    assert to_sorted_tuples(
        history.read().filter("pickup_zone IS NULL"), "valid_from", "valid_to"
    ) == [(1, 2)]
    assert to_sorted_tuples(borough_totals.read(), "gold_rows", "passengers") == [
        (2, 6)
    ]

    lake.gold.merge(make_df(spark, GOLD, [gold_row(None, 9, pickup_borough="Heights")]))
    assert changes(lake, 3) == [(3, "insert", 9)]


def test_added_field_propagates_to_gold_and_change_feed_remains_readable(
    spark, lake, folder
):
    pipeline = Flow(lake, (folder / "drop").create(), additive=True)
    lake.register()
    for name in ("before", "after"):
        Path(pipeline.drop.path, f"{name}.json").write_text(
            json.dumps(source_trip(60) | {"pier_fee": 1.5})
        )
        pipeline.run_once()
        lake.add_field("pier_fee")
    columns = "total_passengers", "total_pier_fee"
    assert to_sorted_tuples(spark.table(f"{lake.database}.busy_hours"), *columns) == [
        (120, 1.5)
    ]
    assert to_sorted_tuples(lake.table("gold_changes"), *columns) == [
        (60, None),
        (60, None),
        (120, 1.5),
    ]
    for name in ("amount", "extra", "no name"):
        with pytest.raises(ValueError):
            lake.add_field(name)


def test_yellow_and_green_ingests_use_separate_schemas_and_checkpoints(lake, folder):
    pipeline = Flow(
        lake,
        folder / "yellow",
        green_drop=(folder / "green").create(),
        streams=["files", "green_files"],
    )
    drop_file(pipeline.drop, "a.json", 1)
    Path(pipeline.green_drop.path, "a.json").write_text(
        '{"lpep_pickup_datetime": "noon", "trip_type": 2}'
    )
    for _ in range(2):
        pipeline.run_once()
    trips = to_sorted_tuples(
        lake.bronze.read(), "color", "pep_pickup_datetime", "trip_type"
    )
    assert trips == [("green", "noon", 2), ("yellow", "2019-01-01 00:10:00", None)]


def test_idle_polling_with_many_processed_commits_runs_no_spark_jobs(spark, lake):
    trip_df = make_df(spark, BRONZE, [bronze_trip("a")])
    for _ in range(34):
        lake.bronze.append(trip_df, "test")
    assert not collect_idle_jobs(
        spark,
        refine_silver(lake.bronze, lake.zones, lake.silver, Pace.EAGER, max_files=34),
    )
    assert lake.silver.read().count() == 34
