"""Tests for model quality against baselines on held-out trips, and for handling of edge-case input."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from farelake.models import anomalies
from farelake.plans import predictions
from farelake.plans.shared_sql import SILVER_TRIPS, add_timestamps_sql
from farelake.sources.exports import read_table
from tests import odd_tables
from tests.comparison import DataFolder, to_records

TRAINING_FILTER = f"pickup_time < TIMESTAMP '{predictions.TRAINING_CUTOFF}'"


@pytest.fixture(scope="module")
def export(exports) -> DataFolder:
    return DataFolder(exports / "sf0.01")


def relative_mae(
    result: pd.DataFrame,
    label_column: str,
    prediction_column: str,
    bounds: tuple[int, int],
    train_labels: pd.Series,
) -> float:
    """Return the model's MAE divided by the MAE of predicting the training median, for labels within `bounds`."""
    eval_df = result[result[label_column].between(*bounds)]
    median = train_labels[train_labels.between(*bounds)].median()
    return (eval_df[label_column] - eval_df[prediction_column]).abs().mean() / (
        eval_df[label_column] - median
    ).abs().mean()


def test_duration_model_beats_median_baseline(spark, export):
    result = predictions.trip_minutes_model(spark, export.path).toPandas()
    train_labels = (
        export.query(f"SELECT trip_minutes FROM {SILVER_TRIPS} WHERE {TRAINING_FILTER}")
        .to_pandas()
        .trip_minutes
    )
    assert (
        relative_mae(
            result, "trip_minutes", "predicted_minutes", (1, 180), train_labels
        )
        <= 0.5
    )


def test_fare_model_beats_median_baseline(spark, export):
    result = predictions.fare_model(spark, export.path).toPandas()
    train_labels = (
        export.query(
            f"SELECT fare_amount FROM {add_timestamps_sql('bronze_trips')} WHERE {TRAINING_FILTER}"
        )
        .to_pandas()
        .fare_amount
    )
    assert (
        relative_mae(result, "fare_amount", "expected_fare", (1, 500), train_labels)
        <= 0.2
    )


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, export):
    result = predictions.generous_tip_model(spark, export.path).toPandas()
    num_positive = result.generous.sum()
    num_negative = (~result.generous).sum()
    rank_sum = result.probability.rank()[result.generous].sum()
    area_under_roc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert area_under_roc >= 0.68
    assert abs(result.probability.mean() - result.generous.mean()) <= 0.05


def test_forecast_beats_zone_mean_baseline(spark, exports):
    export = DataFolder(exports / "sf0.1")
    result = predictions.zone_demand_forecast(spark, export.path).toPandas()
    lookback_filter = (
        f"pickup_time >= TIMESTAMP '{predictions.TRAINING_CUTOFF}' - INTERVAL 28 DAYS"
    )
    zone_means = export.query(
        f"SELECT pickup_zone_id, count(*) FILTER ({lookback_filter}) / 672 AS mean FROM {SILVER_TRIPS} WHERE {TRAINING_FILTER} GROUP BY 1"
    ).to_pandas()
    result = result.merge(zone_means)
    assert len(result) == 168 * len(zone_means)
    assert (
        result.actual_trips.sum()
        == export.query(
            f"SELECT id FROM {SILVER_TRIPS} WHERE NOT {TRAINING_FILTER}"
        ).num_rows
    )
    assert math.dist(result.actual_trips, result.forecast_trips) <= 0.9 * math.dist(
        result.actual_trips, result["mean"]
    )
    assert result.forecast_trips.sum() == pytest.approx(
        result.actual_trips.sum(), rel=0.05
    )


def test_hourly_profile_clusters_converge_with_low_inertia(spark, export):
    result = (
        predictions.zone_rhythm_clusters(spark, export.path)
        .toPandas()
        .set_index("pickup_zone_id")
        .sort_index()
    )
    trips = export.query(
        f"SELECT pickup_zone_id, hour(pickup_time) AS hour FROM {SILVER_TRIPS}"
    ).to_pandas()
    counts = pd.crosstab(trips.pickup_zone_id, trips.hour).loc[
        lambda df: df.sum(axis=1) >= 20
    ]
    assert list(result.index) == list(counts.index)
    assert list(result.trips) == list(counts.sum(axis=1)) and list(
        result.peak_hour
    ) == list(counts.idxmax(axis=1))
    assert all(
        cluster == members.index.min()
        for cluster, members in result.groupby("cluster_id")
    )

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[result.cluster_id].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert (
        len(centroids) <= 4 and (assigned_distances <= nearest_distances + 1e-9).all()
    )
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_inflated_fare_gets_high_anomaly_score(spark, export):
    bronze_df = read_table(spark, export.path, "bronze_trips")
    typical_trip_filter = "ratecodeid = 1 AND trip_distance BETWEEN 2 AND 3 AND fare_amount BETWEEN 9 AND 12 AND payment_type = 2"
    # Synthetic anomaly: a typical trip charged eight times its fare, with the total adjusted to match.
    fare = col("fare_amount")
    overrides = {
        "id": lit("faulty"),
        "fare_amount": 8 * fare,
        "total_amount": col("total_amount") + 7 * fare,
    }
    anomaly_df = (
        bronze_df.where(typical_trip_filter)
        .orderBy("id")
        .limit(1)
        .withColumns(overrides)
    )
    scores = (
        anomalies.score_trips(bronze_df.unionByName(anomaly_df))
        .toPandas()
        .set_index("id")
    )
    assert scores.main_signal["faulty"] == "fare"
    assert scores.anomaly_score["faulty"] > scores.anomaly_score.quantile(0.95)


def test_extreme_distance_on_rare_route_gets_high_anomaly_score(spark, exports):
    bronze_df = read_table(spark, str(exports / "sf0.1"), "bronze_trips")
    scores = (
        anomalies.score_trips(bronze_df)
        .join(bronze_df.select("id", "trip_distance"), "id")
        .toPandas()
    )
    outlier_scores = scores.anomaly_score[scores.trip_distance > 8_000]
    assert len(outlier_scores) and outlier_scores.min() > scores.anomaly_score.quantile(
        0.99
    )


@pytest.mark.parametrize(
    "job, column, low, high",
    [
        (predictions.trip_minutes_model, "predicted_minutes", 1, 180),
        (predictions.fare_model, "expected_fare", 1, 500),
        (predictions.generous_tip_model, "probability", 0, 1),
        (predictions.zone_demand_forecast, "forecast_trips", 0, 100),
        (predictions.trip_anomaly_scores, "anomaly_score", 0, 1000),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_edge_case_rows_get_bounded_predictions(
    spark, tmp_path, job, column, low, high
):
    rows = to_records(job(spark, str(odd_tables.write(tmp_path))))
    assert rows and all(low <= row[column] <= high for row in rows)


@pytest.mark.parametrize(
    "job, column",
    [
        (predictions.trip_minutes_model, "predicted_minutes"),
        (predictions.fare_model, "expected_fare"),
        (predictions.generous_tip_model, "probability"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_empty_training_set_yields_null_predictions(spark, tmp_path, job, column):
    rows = to_records(job(spark, str(odd_tables.write(tmp_path)), until="1990-01-01"))
    assert rows and all(row[column] is None for row in rows)
