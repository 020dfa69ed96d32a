"""Tests that materialized views resume from checkpoints and that change feed consumers are idempotent."""

import pytest
from pyspark.sql.types import StructType

from farelake.schemas import BRONZE, MESSAGE, SILVER, VERSIONED, ZONES, build_schema
from farelake.storage.append_table import AppendTable
from farelake.streaming import demand, feed, watch
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.views import MaterializedView
from tests.comparison import to_sorted_tuples, values
from tests.executed import executed_plans
from tests.samples import (
    NAN,
    TWO_ZONES,
    bronze_trip,
    make_df,
    gold_row,
    trip_message,
    silver_trip,
)


@pytest.fixture
def deliver(spark, folder):
    """Return a function that streams batches into a view, restarting between batches, and reads the result."""

    def run(view: MaterializedView, schema: StructType, *batches: list):
        source = AppendTable(folder / "source", schema)
        for rows in batches:
            source.append(make_df(spark, schema, rows), "test")
            await_completion(view.start(source.read_stream(), Pace.ONCE))
        return view.read()

    return run


def make_change_rows(version: int, *images: int | float) -> list[dict]:
    """Build change feed rows for one hour: an insert from one value, or a preimage and postimage from two."""
    change_types = (
        ["insert"] if len(images) == 1 else ["update_preimage", "update_postimage"]
    )
    return [
        gold_row(
            None, image if isinstance(image, int) else None, total_amount=float(image)
        )
        | {"_change_type": change_type, "_commit_version": version}
        for change_type, image in zip(change_types, images)
    ]


# Version 2 is duplicated within the first batch. The second batch redelivers versions 1 and 2.
REDELIVERED = (
    make_change_rows(1, 50)
    + make_change_rows(2, 50, 120)
    + make_change_rows(2, 50, 120),
    make_change_rows(1, 50)
    + make_change_rows(2, 50, 120)
    + make_change_rows(3, 120, 120)
    + make_change_rows(4, 120, 70),
)


def test_replica_applies_each_change_once(deliver, folder):
    replica_df = deliver(
        feed.Replica(folder / "view"),
        feed.CHANGES,
        *REDELIVERED,
        make_change_rows(1, 50)
    )
    assert to_sorted_tuples(
        replica_df, "total_passengers", "first_version", "last_version", "updates"
    ) == [(70, 1, 4, 3)]


def test_history_adds_row_only_when_values_change(deliver, folder):
    history_df = deliver(
        feed.ValidityHistory(folder / "view"), feed.CHANGES, *REDELIVERED
    )
    assert to_sorted_tuples(
        history_df, "valid_from", "valid_to", "total_passengers"
    ) == [(1, 2, 50), (2, 4, 120), (4, None, 70)]


def test_borough_totals_count_each_change_once(deliver, folder):
    totals_df = deliver(feed.BoroughTotals(folder / "view"), feed.CHANGES, *REDELIVERED)
    assert to_sorted_tuples(totals_df, "gold_rows", "passengers", "amount") == [
        (1, 70, 70.0)
    ]


@pytest.mark.parametrize("copies", [1, 2])
def test_borough_totals_shuffle_change_rows_only_if_duplicates_exist(
    spark, deliver, folder, copies
):
    with executed_plans(spark) as plan_lines:
        totals_df = deliver(
            feed.BoroughTotals(folder / "view"),
            feed.CHANGES,
            make_change_rows(1, 50) * copies + make_change_rows(2, 50, 70),
        )
    assert any(
        line.startswith("Exchange") and "pickup_zone" in line for line in plan_lines
    ) == (copies > 1)
    assert to_sorted_tuples(totals_df, "gold_rows", "passengers", "amount") == [
        (1, 70, 70.0)
    ]


def test_borough_totals_track_applied_versions_per_borough_and_day(deliver, folder):
    other_borough_row = gold_row(
        None, None, pickup_borough="Heights", _change_type="insert", _commit_version=1
    )
    batches = (
        make_change_rows(0, 5) + make_change_rows(2, 5, 6),
        [],
        [
            other_borough_row,
            *make_change_rows(2, 5, 6),
            *make_change_rows(3, 6, 7),
            *make_change_rows(9, 7, 8),
        ],
    )
    totals_df = deliver(
        feed.BoroughTotals(folder / "view"),
        feed.CHANGES,
        *batches,
        make_change_rows(9, 7, 8)
    )
    assert to_sorted_tuples(totals_df, "passengers", "pickup_borough", "gold_rows") == [
        (0, "Heights", 1),
        (8, None, 1),
    ]


def test_superseded_extreme_and_nan_amounts_do_not_affect_totals(deliver, folder):
    batches = make_change_rows(1, 1e20) + make_change_rows(
        2, 1e20, NAN
    ), make_change_rows(3, NAN, 0.01)
    assert values(
        deliver(feed.BoroughTotals(folder / "view"), feed.CHANGES, *batches), "amount"
    ) == [0.01]


def test_alert_fires_again_only_when_demand_recrosses_threshold(deliver, folder):
    batches = make_change_rows(1, 101) + make_change_rows(
        2, 101, 150
    ), make_change_rows(3, 150, 100) + make_change_rows(4, 100, 101)
    alerts_df = deliver(feed.BusyAlerts(folder / "view"), feed.CHANGES, *batches)
    assert to_sorted_tuples(alerts_df, "commit_version", "previous_passengers") == [
        (1, None),
        (4, 100),
    ]


def test_late_trip_merges_two_sessions(deliver, folder):
    batches = [
        silver_trip("a", 0),
        silver_trip("b", 20),
        silver_trip("apart", 30.01),
    ], [silver_trip("late", 10)]
    assert values(
        deliver(demand.PickupSessions(folder / "view"), SILVER, *batches), "trips"
    ) == [1, 3]


def test_session_spans_midnight(deliver, folder):
    batches = [silver_trip("a", -9), silver_trip("b", 9)], [
        silver_trip("between", 0),
        silver_trip("earlier", -19),
    ]
    assert values(
        deliver(demand.PickupSessions(folder / "view"), SILVER, *batches), "trips"
    ) == [4]


@pytest.mark.parametrize(
    "filtered",
    ["{} HAVING count(*) < 2", "WITH t AS ({}) SELECT * FROM t WHERE trips < 2"],
)
def test_continuous_query_requiring_retractions_is_rejected(deliver, folder, filtered):
    sql = filtered.format(
        "SELECT color, count(*) AS trips FROM trips WHERE id != '' GROUP BY color"
    )
    with pytest.raises(ValueError, match="must end in its aggregate"):
        deliver(
            demand.ContinuousQuery(folder / "view", "trips", sql, ["color"]),
            SILVER,
            [silver_trip("a")],
        )


def test_late_trip_does_not_overwrite_latest_trip_for_zone(deliver, folder):
    batches = [silver_trip("new", 9, commit_version=0)], [
        silver_trip("old", 5, commit_version=1)
    ]
    status_df = deliver(
        demand.ZoneStatus(folder / "view"), build_schema(SILVER, VERSIONED), *batches
    )
    assert to_sorted_tuples(
        status_df, "trips", "latest_id", "last_version", "out_of_order"
    ) == [(2, "new", 1, 1)]


def test_heavy_hitters_stay_within_error_bound_with_few_counters(deliver, folder):
    view = demand.HeavyHitterRoutes(folder / "view", counters=10)
    destinations = [
        [0] * 20 + list(range(first_zone, first_zone + 40))
        for first_zone in (100, 200, 300)
    ]
    deliver(
        view,
        SILVER,
        *(
            [silver_trip("trip", dropoff_zone_id=zone) for zone in zones]
            for zones in destinations
        )
    )
    ((zone, estimate, total),) = to_sorted_tuples(
        view.read(share=0.3), "dropoff_zone_id", "estimated_trips", "all_trips"
    )
    assert (zone, total) == (0, 180) and 60 - 180 / 10 <= estimate <= 60
    assert view.table.read().count() <= 11


def test_quarantine_keeps_full_rows_for_recovery_with_updated_zones(
    spark, deliver, folder
):
    quarantine = watch.Quarantine(folder / "view", make_df(spark, ZONES, TWO_ZONES))
    batches = [
        bronze_trip("new zone", pulocationid=3, tip_amount=2.0),
        bronze_trip("sound"),
    ], [bronze_trip("bad", "")]
    assert values(deliver(quarantine, BRONZE, *batches), "id") == ["bad", "new zone"]
    updated_zones_df = make_df(
        spark, ZONES, [*TWO_ZONES, (3, "Heights", "Steps", None)]
    )
    assert to_sorted_tuples(
        quarantine.recoverable(updated_zones_df), "pickup_zone", "tip_amount"
    ) == [("Steps", 2.0)]


def test_dead_letters_preserve_raw_payload(deliver, folder):
    key, value, *metadata = trip_message(1, 1)
    # Synthetic invalid messages: a truncated value, and a key encoding null for a trip that has a pickup time.
    batches = [trip_message(0, 1), (key, value[:9], *metadata)], [
        (b"\x02", value, *metadata)
    ]
    dead_letters_df = deliver(watch.DeadLetters(folder / "view"), MESSAGE, *batches)
    assert to_sorted_tuples(dead_letters_df, "reason", "msg_value") == [
        ("bad_value", value[:9]),
        ("wrong_key", value),
    ]
