"""Tests for graph algorithms on topologies absent from dense city traffic: long chains and isolated clusters."""

import pytest

from farelake.operators import districts, network
from farelake.schemas import DOUBLE, INT, LONG, ZONES, build_schema
from tests.comparison import to_sorted_tuples
from tests.samples import make_df

FLOWS_SCHEMA = build_schema(pickup_zone_id=INT, dropoff_zone_id=INT, trips=LONG)
LEGS_SCHEMA = build_schema(from_zone_id=INT, to_zone_id=INT, minutes=DOUBLE)


def test_catchments_follow_long_chains_and_cycles(spark):
    chain = [(zone, zone + 1, 1) for zone in range(1, 40)]
    cycle = [(zone, 50 + (zone - 49) % 23, 1) for zone in range(50, 73)]
    catchments_df = network.find_catchments(
        make_df(spark, FLOWS_SCHEMA, [*chain, *cycle, (45, 60, 1), (99, 99, 5)])
    )
    assert set(to_sorted_tuples(catchments_df, "catchment_id", "catchment_zones")) == {
        (1, 40),
        (45, 24),
        (99, 1),
    }


def test_shortest_paths_minimize_duration_then_hop_count(spark):
    chain = [(zone, zone + 1, 1.0) for zone in range(1, 7)]
    paths_df = network.find_shortest_paths(
        make_df(spark, LEGS_SCHEMA, [*chain, (1, 7, 6.5), (1, 3, 2.0)])
    )
    actual = {row[:2]: row[2:] for row in to_sorted_tuples(paths_df, *paths_df.columns)}
    assert len(actual) == 21
    assert (actual[1, 3], actual[1, 7], actual[2, 7]) == (
        (2.0, 1, 2.0),
        (6.0, 5, 6.5),
        (5.0, 5, None),
    )


def test_pagerank_redistributes_rank_of_dangling_nodes(spark):
    scores = dict(
        to_sorted_tuples(
            network.compute_pagerank(make_df(spark, FLOWS_SCHEMA, [(1, 2, 7)])),
            "zone_id",
            "score",
        )
    )
    assert scores == pytest.approx({1: 1 / 2.85, 2: 1.85 / 2.85})


@pytest.mark.parametrize(
    "boroughs",
    [{}, {1: "A", 2: "A", 4: "A", 3: "B", 5: "B", 6: "B"}],
    ids=["none", "wrong"],
)
def test_detects_two_communities_regardless_of_boroughs(spark, boroughs):
    edges = [
        (1, 2, 9),
        (2, 3, 9),
        (3, 1, 9),
        (4, 5, 9),
        (5, 6, 9),
        (6, 4, 9),
        (3, 4, 1),
    ]
    zones_df = make_df(
        spark,
        ZONES,
        [(zone, borough, None, None) for zone, borough in boroughs.items()],
    )
    districts_df = districts.detect_districts(
        make_df(spark, FLOWS_SCHEMA, edges), zones_df
    )
    assert dict(to_sorted_tuples(districts_df, "zone_id", "district_id")) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 4,
    }
