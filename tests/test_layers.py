"""Tests for the silver and gold transformations, using inputs small enough to verify by hand."""

from datetime import datetime

from farelake.operators import layers, quality
from farelake.operators.layers import PickupBounds
from farelake.schemas import BRONZE, SILVER, VERSIONED, ZONES, build_schema
from tests.comparison import to_sorted_tuples, values
from tests.samples import TWO_ZONES, bronze_trip, make_df, silver_trip


def bronze_and_zones(spark, trips: list[dict]):
    return make_df(spark, BRONZE, trips), make_df(spark, ZONES, TWO_ZONES)


def test_trips_are_accepted_or_rejected_with_first_failed_check(spark):
    trips = [
        bronze_trip("just inside", "2015-12-31 23:59:59.5"),
        bronze_trip("bad dropoff", pep_dropoff_datetime="junk"),
        bronze_trip("on the lower bound", "2015-12-31 23:59:59"),
        bronze_trip("on the upper bound", "2021-01-01", pulocationid=9),
        bronze_trip("no such day", "2016-02-30 00:00:00"),
        bronze_trip("no zones", pulocationid=None, dolocationid=9),
        bronze_trip("unknown dropoff", dolocationid=9),
    ]
    tables = bronze_and_zones(spark, trips)
    assert values(layers.to_silver(*tables), "id") == ["bad dropoff", "just inside"]
    assert dict(to_sorted_tuples(layers.silver_rejects(*tables), "id", "reason")) == {
        "on the lower bound": "pickup_out_of_range",
        "on the upper bound": "pickup_out_of_range",
        "no such day": "bad_pickup_time",
        "no zones": "unknown_pickup_zone",
        "unknown dropoff": "unknown_dropoff_zone",
    }
    assert values(
        layers.to_silver(*tables, PickupBounds("2015-01-01", "2016-01-01")), "id"
    ) == [
        "just inside",
        "on the lower bound",
    ]


def test_minutes_round_half_away_from_zero_after_truncating_to_seconds(spark):
    expected = {
        "00:10:29.9": 0,
        "00:10:30": 1,
        "00:11:30": 2,
        "00:09:36": 0,
        "00:09:30.9": -1,
        "00:08:30": -2,
    }
    trips = [
        bronze_trip(
            dropoff,
            "2019-01-01 00:10:00.9",
            pep_dropoff_datetime=f"2019-01-01 {dropoff}",
        )
        for dropoff in expected
    ]
    assert (
        dict(
            to_sorted_tuples(
                layers.to_silver(*bronze_and_zones(spark, trips)), "id", "trip_minutes"
            )
        )
        == expected
    )


def test_totals_group_by_zone_name_and_hour_and_ignore_null_values(spark):
    trips = [
        silver_trip("first", 0, passenger_count=2),
        silver_trip("same name", 59.99, pickup_zone_id=7, passenger_count=3),
        silver_trip("uncounted", 30, passenger_count=None),
        silver_trip("on the hour", 60, passenger_count=None),
        silver_trip("unnamed", 0, pickup_zone=None),
    ]
    totals_df = layers.hourly_totals(make_df(spark, SILVER, trips))
    assert to_sorted_tuples(
        totals_df, "pickup_zone", "pickup_end_time", "total_passengers"
    ) == [
        (None, datetime(2019, 1, 1, 1), 1),
        ("Pier", datetime(2019, 1, 1, 1), 5),
        ("Pier", datetime(2019, 1, 1, 2), None),
    ]


def test_drops_duplicates_and_reversal_pairs_but_keeps_unmatched_reversal(spark):
    amounts = {
        "a": 9.0,
        "a again": 9.0,
        "a reversed": -9.0,
        "b": 5.0,
        "b again": 5.0,
        "lone reversal": -7.0,
    }
    trips = [
        bronze_trip(trip_id, total_amount=amount, commit_version=0)
        for trip_id, amount in amounts.items()
    ]
    assert values(
        quality.drop_duplicates_and_reversals(
            make_df(spark, build_schema(BRONZE, VERSIONED), trips)
        ),
        "id",
    ) == ["b", "lone reversal"]
