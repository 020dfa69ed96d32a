"""Jobs that train models on the trips before a cutoff date and score the trips on or after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from farelake.functions.values import timestamp
from farelake.models import anomalies, forecast, regression, rhythms, tipping
from farelake.models.linear import LinearModel
from farelake.operators import demand, layers
from farelake.session import get_parallelism
from farelake.sources.exports import ExportedTable, read_table
from farelake.storage.append_table import AppendTable
from farelake.storage.workspace import materialize, new_run_folder
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.sinks import append_to

TRAINING_CUTOFF = "2019-01-14"


def trip_minutes_model(
    spark: SparkSession, data_dir: str, until: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a trip duration model, then load it to score the held-out trips as a stream."""
    silver = ExportedTable(spark, data_dir, "silver_trips")
    run_folder = new_run_folder(spark)
    train_trips, _ = _split(silver.read(), until)
    regression.train_duration(train_trips).save(run_folder / "model")

    _, test_stream = _split(silver.read_stream(2 * get_parallelism(spark)), until)
    scored = regression.predict_duration(
        LinearModel.load(run_folder / "model"), test_stream
    )
    predictions = scored.select("id", "trip_minutes", "predicted_minutes")
    predictions_table = AppendTable(run_folder / "predictions", predictions.schema)
    await_completion(
        append_to(predictions, predictions_table, "trip_minutes", Pace.ONCE)
    )
    return predictions_table.read()


def fare_model(
    spark: SparkSession, data_dir: str, until: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train a tariff model and predict fares for held-out trips, to impute missing fares and detect faulty meters."""
    train_trips, test_trips = _split(
        layers.with_times(read_table(spark, data_dir, "bronze_trips")), until
    )
    return regression.predict_fare(
        regression.train_tariff(train_trips), test_trips
    ).select("id", "fare_amount", "expected_fare")


def generous_tip_model(
    spark: SparkSession, data_dir: str, until: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each held-out card payment has a tip of at least 20% of the fare."""
    train_trips, test_trips = _split(
        tipping.card_payments(
            layers.with_times(read_table(spark, data_dir, "bronze_trips"))
        ),
        until,
    )
    model = tipping.train(train_trips, new_run_folder(spark))
    return tipping.predict(model, test_trips).select("id", "generous", "probability")


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, until: str = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast a week of hourly pickups per zone and join the actual counts for comparison."""
    hourly_pickups = materialize(
        demand.hourly_pickups(read_table(spark, data_dir, "silver_trips"))
    )
    join_keys = ["pickup_zone_id", "hour_start"]
    joined = forecast.forecast_pickups(hourly_pickups, until).join(
        hourly_pickups, join_keys, "left"
    )
    return joined.select(
        *join_keys, zeroifnull("trips").alias("actual_trips"), "forecast_trips"
    )


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the zones by their daily pickup profile, such as business, residential or nightlife."""
    return rhythms.cluster_profiles(
        rhythms.daily_profiles(read_table(spark, data_dir, "silver_trips"))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bronze trip to detect meter faults that fixed rules miss."""
    return anomalies.score_trips(read_table(spark, data_dir, "bronze_trips"))


def _split(trips: DataFrame, until: str) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("pickup_time") < timestamp(until)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
