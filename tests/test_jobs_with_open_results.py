"""Tests for jobs with nondeterministic output: random IDs, file layouts, approximations and dropped late data."""

import bisect
import itertools
import uuid
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from farelake.plans import (
    flow,
    gold,
    gold_sql,
    history,
    ingest,
    ingest_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    routes,
    routes_sql,
    silver,
    silver_sql,
    upkeep,
    upkeep_sql,
)
from farelake.schemas import GOLD_KEY, GOLD_TOTALS, ROUTE_KEY, TRIP, TRIP_KEY
from tests.comparison import assert_same_rows, close, to_records, to_sorted_tuples
from tests.samples import encode_avro_record

BRONZE_JOBS = {
    ingest.bronze_from_files: ingest_sql.FILE_BRONZE,
    ingest.bronze_from_topic: ingest_sql.TOPIC_BRONZE,
    ingest.bronze_two_writers: ingest_sql.BRONZE_BY_CHANNEL,
}


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def index_by_key(rows: list[dict], *key_columns: str) -> dict:
    by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def route_weights(data) -> dict[tuple[int, int], int]:
    return {
        route: row["trips"]
        for route, row in index_by_key(
            data.rows(routes_sql.ROUTE_TRIPS), *ROUTE_KEY
        ).items()
    }


@parametrize_jobs(*BRONZE_JOBS)
def test_bronze_contains_every_record_with_unique_id(results, data, job):
    bronze = results(job)
    assert_same_rows(bronze.drop_columns("id"), data.query(BRONZE_JOBS[job]))
    assert (
        len({uuid.UUID(record_id) for record_id in bronze["id"].to_pylist()})
        == bronze.num_rows
    )


@parametrize_jobs(loading.stage_json_drop)
def test_staged_files_partition_archive_into_disjoint_ranges(results, data, job):
    staged = results(job)
    assert_same_rows(
        staged.drop_columns("drop_file"), data.query(loading_sql.ARCHIVED_TRIPS)
    )
    pickups_by_file = defaultdict(list)
    for row in to_records(staged):
        pickups_by_file[row["drop_file"]].append(
            (row["tpep_pickup_datetime"] is not None, row["tpep_pickup_datetime"] or "")
        )
    ranges = sorted(
        (min(pickups), max(pickups)) for pickups in pickups_by_file.values()
    )
    assert len(ranges) > 2
    assert all(earlier[1] < later[0] for earlier, later in itertools.pairwise(ranges))


@parametrize_jobs(loading.stage_topic_messages)
def test_staged_messages_match_avro_encoded_archive(results, data, job):
    messages = to_records(results(job))
    expected = Counter(
        tuple(
            encode_avro_record([trip[name] for name in schema.names], schema)
            .hex()
            .upper()
            for schema in (TRIP_KEY, TRIP)
        )
        for trip in data.rows(loading_sql.ARCHIVED_TRIPS)
    )
    assert Counter((row["key_hex"], row["value_hex"]) for row in messages) == expected
    assert {row["topic"] for row in messages} == {"yellow_taxi"}
    assert len(index_by_key(messages, "msg_partition", "msg_offset")) == len(messages)
    key_partitions = {(row["key_hex"], row["msg_partition"]) for row in messages}
    assert len(key_partitions) == len(dict(key_partitions))


@parametrize_jobs(loading.csv_scan_sorted)
def test_trips_are_sorted_by_pickup_rank(results, job):
    ranks = results(job)["pickup_rank"].to_pylist()
    assert ranks == sorted(ranks)


@parametrize_jobs(history.busy_hours_report)
def test_busy_hours_report_is_sorted(results, job):
    sort_columns = ("pickup_borough", "pickup_zone", "pickup_start_time")
    assert [
        tuple(row[name] for name in sort_columns) for row in to_records(results(job))
    ] == to_sorted_tuples(results(job), *sort_columns)


@parametrize_jobs(silver.silver_compaction)
def test_compaction_keeps_every_trip_in_one_file_per_month(results, data, job):
    months = results(job)
    assert_same_rows(
        months.drop_columns("file_count"), data.query(silver_sql.MONTH_SUMMARIES)
    )
    assert set(months["file_count"].to_pylist()) == {1}


@parametrize_jobs(gold.gold_watermark_stream, gold.gold_closed_hours_stream)
def test_watermark_drops_only_late_trips(results, data, job):
    actual = index_by_key(to_records(results(job)), *GOLD_KEY)
    expected = data.rows(gold_sql.GOLD_WITH_LATENESS)
    if job is gold.gold_closed_hours_stream:
        max_event_time = data.rows("SELECT max(pickup_time) AS time FROM silver_trips")[
            0
        ]["time"]
        expected = [
            row
            for row in expected
            if row["pickup_end_time"] + timedelta(days=1) <= max_event_time
        ]
    expected = index_by_key(expected, *GOLD_KEY)
    assert actual.keys() <= expected.keys()
    for key, expected_row in expected.items():
        assert (
            expected_row["on_time_trips"]
            <= actual.get(key, {"trips": 0})["trips"]
            <= expected_row["trips"]
        )
        if expected_row["on_time_trips"] == expected_row["trips"]:
            assert all(
                close(actual[key][name], expected_row[name]) for name in GOLD_TOTALS
            )


@parametrize_jobs(upkeep.layer_version_reads)
def test_layer_versions_align_with_load_boundaries(results, data, job):
    assert_same_rows(
        results(job).drop_columns("end_version"),
        data.query(upkeep_sql.COUNTS_BEFORE_AND_AFTER_LOADS),
    )
    loads = to_sorted_tuples(
        results(job), "layer", "load_no", "end_version", "rows_as_of"
    )
    for (layer, _, version, row_count), (
        next_layer,
        _,
        next_version,
        next_row_count,
    ) in itertools.pairwise(loads):
        assert layer != next_layer or next_version >= version + (
            next_row_count > row_count
        )


@parametrize_jobs(flow.stream_progress_log)
def test_progress_log_accounts_for_every_row(results, data, job):
    batches = sorted(to_records(results(job)), key=lambda row: row["batch_id"])
    inputs = {"silver": "bronze_trips", "gold": f"({silver_sql.SILVER_ROWS})"}
    for stream, source in inputs.items():
        stream_batches = [row for row in batches if row["stream"] == stream]
        assert (
            sum(row["input_rows"] for row in stream_batches)
            == data.rows(f"SELECT count(*) AS n FROM {source}")[0]["n"]
        )
        # The source is fully loaded before the stream starts, so a batch's backlog is the input of all later batches.
        expected_backlog = [
            sum(row["input_rows"] for row in stream_batches[index + 1 :])
            for index in range(len(stream_batches))
        ]
        assert (
            len(stream_batches) > 1
            and [row["backlog_rows"] for row in stream_batches] == expected_backlog
        )
    assert (
        max(row["state_rows"] for row in batches)
        == data.query(gold_sql.GOLD_FROM_BRONZE).num_rows
    )


@pytest.mark.parametrize(
    "job, exact",
    [
        (quality.distinct_trips_approx, quality_sql.EXACT_DISTINCT_TRIPS),
        (routes.rolling_routes_approx, routes_sql.EXACT_ROLLING_DISTINCT_ROUTES),
    ],
    ids=["trips", "routes"],
)
def test_approx_distinct_counts_are_within_five_percent(results, data, job, exact):
    *key_columns, count_column, estimate_column = results(job).column_names
    estimated = index_by_key(to_records(results(job)), *key_columns)
    expected = index_by_key(data.rows(exact), *key_columns)
    assert estimated.keys() == expected.keys()
    for key, row in expected.items():
        assert estimated[key][count_column] == row[count_column]
        assert abs(estimated[key][estimate_column] - row[estimate_column]) <= max(
            2, 0.05 * row[estimate_column]
        )


@parametrize_jobs(routes.fare_quantiles_approx)
def test_fare_quantile_rank_error_is_within_one_percent(results, data, job):
    group_columns = ("pickup_borough", "hour_of_day")
    estimated = index_by_key(to_records(results(job)), *group_columns)
    expected = index_by_key(data.rows(routes_sql.SORTED_AMOUNTS), *group_columns)
    assert estimated.keys() == expected.keys()
    for key, row in expected.items():
        amounts = row["amounts"]
        count = len(row["amounts"])
        assert estimated[key]["trips"] == count
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect.bisect_left(amounts, estimated[key][name]) + 1
            max_rank = bisect.bisect_right(amounts, estimated[key][name])
            assert (
                min_rank <= max_rank
                and min_rank - count / 100 - 1
                <= quantile * count
                <= max_rank + count / 100 + 1
            )


@parametrize_jobs(routes.heavy_routes_approx)
def test_heavy_hitters_include_frequent_routes_and_exclude_rare_routes(
    results, data, job
):
    reported = index_by_key(to_records(results(job)), *ROUTE_KEY)
    trip_counts = route_weights(data)
    total = sum(trip_counts.values())
    assert {
        route for route, count in trip_counts.items() if count >= 0.003 * total
    } <= reported.keys()
    for route, row in reported.items():
        assert row["all_trips"] == total
        assert (
            trip_counts[route] >= 0.002 * total
            and abs(row["estimated_trips"] - trip_counts[route]) <= 0.001 * total
        )


@parametrize_jobs(routes.zone_pagerank)
def test_pagerank_matches_linear_system_solution(results, data, job):
    trip_counts = route_weights(data)
    zones = sorted({zone for route in trip_counts for zone in route})
    transitions = np.array(
        [[trip_counts.get((src, dst), 0) for dst in zones] for src in zones], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transitions.T,
        np.full(len(zones), 0.15 / len(zones)),
    )
    scores = index_by_key(to_records(results(job)), "zone_id")
    assert len(scores) == len(zones)
    np.testing.assert_allclose(
        [scores[zone,]["score"] for zone in zones], expected, rtol=1e-8
    )


@parametrize_jobs(routes.zone_fastest_paths)
def test_fastest_paths_match_floyd_warshall(results, data, job):
    direct_minutes = {
        route: row["median_minutes"]
        for route, row in index_by_key(
            data.rows(routes_sql.ROUTE_MEDIAN_DURATIONS), *ROUTE_KEY
        ).items()
    }
    zones = sorted({zone for route in direct_minutes for zone in route})
    # Durations are whole minutes, so encoding cost as minutes * 1024 + hops breaks ties by hop count.
    cost = np.array(
        [
            [direct_minutes.get((src, dst), np.inf) * 1024 + 1 for dst in zones]
            for src in zones
        ]
    )
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, via, None] + cost[None, via, :])
    expected = {
        (src, dst): (
            cost[i, j] // 1024,
            cost[i, j] % 1024,
            direct_minutes.get((src, dst)),
        )
        for (i, src), (j, dst) in itertools.permutations(enumerate(zones), 2)
        if np.isfinite(cost[i, j])
    }
    paths = index_by_key(to_records(results(job)), "from_zone_id", "to_zone_id")
    actual = {
        pair: (row["fastest_minutes"], row["legs"], row["direct_minutes"])
        for pair, row in paths.items()
    }
    assert actual == expected


@parametrize_jobs(routes.zone_communities)
def test_district_modularity_meets_borough_baseline_and_is_locally_optimal(
    results, data, job
):
    trip_counts = route_weights(data)
    assignments = sorted(to_records(results(job)), key=lambda row: row["zone_id"])
    zones = [row["zone_id"] for row in assignments]
    assert zones == sorted({zone for route in trip_counts for zone in route})
    directed_weights = np.array(
        [
            [0 if src == dst else trip_counts.get((src, dst), 0) for dst in zones]
            for src in zones
        ],
        float,
    )
    weights = directed_weights + directed_weights.T
    degrees = weights.sum(axis=1)
    assert [row["linked_trips"] for row in assignments] == list(degrees)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels) -> float:
        labels = np.array(labels)
        return modularity_matrix[labels[:, None] == labels].sum()

    districts = [row["district_id"] for row in assignments]
    assert all(district == zones[districts.index(district)] for district in districts)
    boroughs = {row["locationid"]: row["borough"] for row in data.rows("FROM zones")}
    assert (
        compute_modularity(districts)
        >= compute_modularity([str(boroughs.get(zone)) for zone in zones]) - 1e-9
    )
    for index, candidate in itertools.product(range(len(zones)), set(districts)):
        assert (
            compute_modularity([*districts[:index], candidate, *districts[index + 1 :]])
            <= compute_modularity(districts) + 0.001
        )
