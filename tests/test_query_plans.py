"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import DataFrame

from farelake.operators import intake, versions
from farelake.plans import gold, history, ingest, loading, routes, silver
from farelake.sources.exports import SCHEMAS, read_table
from tests.comparison import to_sorted_tuples, values
from tests.executed import executed_plans
from tests.samples import NAN, NEW_YEAR, make_df, gold_row

SHUFFLE = "Exchange hashpartitioning"


@pytest.fixture
def data_dir(exports) -> str:
    return str(exports / "sf0.001")


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_silver_avoids_shuffle_and_parses_each_timestamp_once(spark, data_dir, plan):
    plan_text = plan(silver.silver_batch(spark, data_dir))
    assert (
        plan_text.count("BroadcastHashJoin"),
        plan_text.count(SHUFFLE),
        plan_text.count("RLIKE"),
    ) == (2, 0, 2)


def test_zones_above_size_threshold_are_not_broadcast(spark, data_dir, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in plan(silver.silver_batch(session, data_dir))


def test_gold_shuffles_once_with_partial_aggregation_and_column_pruning(
    spark, data_dir, plan
):
    plan_text = plan(gold.gold_batch(spark, data_dir))
    assert (
        plan_text.count(SHUFFLE) == 1
        and "partial_sum" in plan_text
        and "tip_amount" not in plan_text
    )


def test_latest_version_is_selected_without_sorting(spark, data_dir, plan):
    plan_text = plan(history.gold_as_of_version(spark, data_dir))
    assert (
        "partial_max_by" in plan_text
        and "Sort" not in plan_text
        and "LessThanOrEqual(commit_version,2000)" in plan_text
    )


def test_change_feed_is_read_without_shuffle(spark, data_dir, lake, plan):
    lake.gold.merge_versions(read_table(spark, data_dir, "gold_updates"))
    assert "Exchange" not in plan(lake.gold.changes(2000))


@pytest.mark.parametrize("copies, shuffles", [(2, 1), (20, 2)])
def test_replayed_rows_add_shuffle_only_for_skewed_keys(
    spark, lake, monkeypatch, copies, shuffles
):
    monkeypatch.setattr(versions, "VERSIONS_PER_BLOCK", 3)
    updates = [
        *[gold_row(None, None, total_amount=-0.0, total_minutes=NAN, commit_version=0)]
        * copies,
        gold_row(None, 2, total_amount=-0.0, commit_version=1),
        gold_row(
            "Pier",
            3,
            total_amount=0.0,
            pickup_start_time=NEW_YEAR.replace(hour=5),
            commit_version=2,
        ),
    ]
    with executed_plans(spark) as plan_lines:
        lake.gold.merge_versions(
            make_df(spark, SCHEMAS["gold_updates"], updates).repartition(2)
        )
    assert (
        sum(line.startswith(SHUFFLE) and "pickup_zone" in line for line in plan_lines)
        == shuffles
    )
    changes_df = lake.gold.changes()
    assert to_sorted_tuples(
        changes_df, "_commit_version", "_change_type", "total_passengers"
    ) == [
        (0, "insert", None),
        (1, "update_postimage", 2),
        (1, "update_preimage", None),
        (2, "insert", 3),
    ]
    assert set(map(str, values(changes_df, "total_amount"))) == {"0.0"}


@pytest.mark.parametrize(
    "job",
    [loading.csv_load_by_header, routes.route_fare_outliers],
    ids=lambda job: job.__name__,
)
def test_join_to_group_aggregates_does_not_shuffle_rows(spark, data_dir, plan, job):
    assert SHUFFLE not in plan(job(spark, data_dir))


def test_filters_do_not_duplicate_record_decoding(spark, data_dir, plan):
    assert (
        plan(
            intake.invalid_messages(read_table(spark, data_dir, "trip_messages"))
        ).count("from_avro")
        == 1
    )
    reconcile_plan = plan(ingest.channel_reconcile(spark, data_dir))
    assert reconcile_plan.count("from_avro") == reconcile_plan.count("from_json") == 1
    assert plan(ingest.json_field_drift(spark, data_dir)).count("parseJson") == 1
    assert plan(ingest.drop_file_audit(spark, data_dir)).count("from_json") == 2
