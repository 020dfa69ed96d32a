"""Cluster zones by their hourly distribution of pickups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
)

from farelake.storage.workspace import materialize


def daily_profiles(silver_df: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return ``trips``, ``peak_hour`` and 24 hourly pickup ``shares`` for each zone with at least ``min_trips``."""
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    return (
        silver_df.groupBy("pickup_zone_id", F.hour("pickup_time").alias("hour"))
        .count()
        .groupBy("pickup_zone_id")
        .agg(F.sum("count").alias("trips"), counts_by_hour.alias("by_hour"))
        .filter(col("trips") >= min_trips)
        .withColumn(
            "counts",
            transform(
                lit(list(range(24))), lambda hour: zeroifnull(col("by_hour")[hour])
            ),
        )
        .select(
            "pickup_zone_id",
            "trips",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("trips")).alias("shares"),
        )
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Replace ``shares`` with a ``cluster_id`` from the best of ``num_runs`` k-means runs.

    Each cluster is identified by its lowest zone ID.
    """
    features_df = materialize(profiles_df).withColumn(
        "features", array_to_vector("shares")
    )
    output_cols = [name for name in profiles_df.columns if name != "shares"]
    if features_df.isEmpty():
        return features_df.select(
            *output_cols, col("pickup_zone_id").alias("cluster_id")
        )
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-9).fit(features_df)
        for seed in range(num_runs)
    ]
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    cluster_ids_df = clustered_df.groupBy("prediction").agg(
        F.min("pickup_zone_id").alias("cluster_id")
    )
    return clustered_df.join(cluster_ids_df, "prediction").select(
        *output_cols, "cluster_id"
    )
