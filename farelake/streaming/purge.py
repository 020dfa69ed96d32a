"""Delete ingested trips from all three layers without a reset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from farelake.operators.layers import SUM_COLUMNS, hourly_totals
from farelake.schemas import GOLD_KEY, total_of
from farelake.storage.lake import Lake
from farelake.storage.subscriptions import list_unread_commits
from farelake.storage.workspace import materialize, scratch_folder
from farelake.streaming.medallion import ADDITIVE_GOLD_STREAM


class PurgeRefusedError(RuntimeError):
    """Raised when the streams would reintroduce the purged trips."""


def purge_trips(lake: Lake, condition: Column) -> None:
    """Delete the bronze trips matching ``condition``, their silver rows and their contribution to gold.

    Affected gold hours are recomputed in a single new version, and hours with no remaining trips are deleted.
    The silver and gold streams must be caught up and stopped, and can resume afterwards. Gold must use the
    additive stream, because the others keep their own totals in state. Other tables downstream of bronze or
    silver become stale. The purge is idempotent: rerunning it, even after an interruption, does only the remaining work.
    """
    bronze = lake.bronze
    silver = lake.silver
    gold = lake.gold
    extra_columns = lake.added_fields
    if gold.writers - {ADDITIVE_GOLD_STREAM}:
        raise PurgeRefusedError(
            "gold's stream keeps running totals; reset gold and fill it additively"
        )
    if list_unread_commits(silver.folder) or list_unread_commits(gold.folder):
        raise PurgeRefusedError("let the silver and gold streams catch up first")
    with scratch_folder(lake.spark) as scratch:
        purged_ids = materialize(
            bronze.read().filter(condition).select("id").distinct(), scratch
        )
        if purged_ids.isEmpty():
            return
        recomputed_totals = materialize(
            _recompute_totals_excluding(silver.read(), purged_ids, extra_columns),
            scratch,
        )
        # Purge downstream first, since each layer's affected rows are identified from the layer upstream of it.
        gold.correct(
            gold.lookup(recomputed_totals), recomputed_totals.filter("trips > 0")
        )
        silver.remove(purged_ids, corrected=gold.folder)
        bronze.remove(purged_ids, corrected=silver.folder)


def _recompute_totals_excluding(
    silver: DataFrame, purged_ids: DataFrame, extra_columns: list[str]
) -> DataFrame:
    """Recompute totals and trip counts for the affected gold keys, excluding ``purged_ids``, which must be distinct."""
    joined = silver.join(
        purged_ids.toDF("_purged_id"), col("id") == col("_purged_id"), "left"
    )
    is_purged = isnotnull("_purged_id")
    # Sums ignore nulls, so a purged trip still marks its hour as affected without contributing to the totals.
    masked_columns = {
        name: when(~is_purged, col(name))
        for name in (*SUM_COLUMNS.values(), *extra_columns)
    }
    trips = joined.withColumns(masked_columns | {"_purged": is_purged.cast("int")})
    totals = hourly_totals(trips, count_trips=True, added=[*extra_columns, "_purged"])
    purged_count_column = total_of("_purged")
    return (
        totals.filter(col(purged_count_column) > 0)
        .withColumn("trips", col("trips") - col(purged_count_column))
        .drop(purged_count_column)
    )
