"""Computing gold's hourly totals, in batch and as streams."""

import logging
from contextlib import AbstractContextManager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from farelake.operators import layers, quality
from farelake.operators.totals import reconcile_daily_totals
from farelake.plans import inputs
from farelake.schemas import GOLD, GOLD_KEY, VERSION
from farelake.sources.exports import read_table
from farelake.storage.append_table import AppendTable
from farelake.storage.keyed_table import KeyedTable
from farelake.storage.monthly_table import Period
from farelake.storage.workspace import new_run_folder
from farelake.streaming import medallion
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.progress import get_state_metrics
from farelake.streaming.replay import Replay, run_replays, replayed
from farelake.streaming.state import read_running_totals

log = logging.getLogger(__name__)


class PlannedCrash(RuntimeError):
    """The failure that the recovery drill causes on purpose."""


def gold_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per color and pickup zone, straight from bronze in one run by the streams' rules."""
    bronze = read_table(spark, data_dir, "bronze_trips")
    zones = read_table(spark, data_dir, "zones")
    return layers.hourly_totals(layers.to_silver(bronze, zones))


def gold_settled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals for the books: each trip counts once, and a reversed trip not at all."""
    settled = quality.drop_duplicates_and_reversals(
        read_table(spark, data_dir, "bronze_trips")
    )
    return layers.hourly_totals(
        layers.to_silver(settled, read_table(spark, data_dir, "zones")),
        count_trips=True,
    )


def gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into hourly totals, merging the totals that each batch changes into gold."""
    return _stream_to_gold(spark, data_dir).read()


def gold_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per pickup day that the gold stream's saved running totals are the totals that gold holds."""
    gold = _stream_to_gold(spark, data_dir)
    return reconcile_daily_totals(gold.read(), read_running_totals(gold))


def gold_crash_replay(
    spark: SparkSession, data_dir: str, crashing_batch: int = 1
) -> DataFrame:
    """A recovery drill: fail between a merge and its progress record, restart, and return gold."""

    def crash(batch: int) -> None:
        if batch == crashing_batch:
            raise PlannedCrash(
                f"batch {batch} is merged, but its progress is not saved"
            )

    gold = inputs.create_empty_lake(spark).gold
    with _replay_silver(spark, data_dir) as silver:
        try:
            run_replays(
                medallion.total_gold(silver, gold, Pace.EAGER, after_merge=crash),
                silver,
            )
        except StreamingQueryException as error:
            if PlannedCrash.__name__ not in str(error):
                raise
            run_replays(medallion.total_gold(silver, gold, Pace.EAGER), silver)
    return gold.read()


def gold_after_backfill(
    spark: SparkSession, data_dir: str, period: Period = inputs.BACKFILL_PERIOD
) -> DataFrame:
    """Backfill a period of silver and stream the table as it then stands into an empty gold."""
    lake = inputs.create_lake_with_backfill(spark, data_dir, period)
    await_completion(medallion.total_gold(lake.silver, lake.gold, Pace.ONCE))
    return lake.gold.read()


def gold_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the hourly totals with a one-day lateness limit, which bounds the state but may drop late trips."""
    totals = KeyedTable(new_run_folder(spark), medallion.COUNTED_GOLD, GOLD_KEY)
    with _replay_silver(spark, data_dir) as silver:
        query = run_replays(
            medallion.aggregate_recent_hours(silver, totals, Pace.EAGER), silver
        )
    log.info(
        "%(state_rows)d hours are still open; late trips of %(dropped_as_late)d were dropped",
        get_state_metrics(query),
    )
    return totals.read()


def gold_closed_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each hour's totals once and for good, a day after the hour has ended."""
    closed = AppendTable(new_run_folder(spark), medallion.COUNTED_GOLD)
    with _replay_silver(spark, data_dir) as silver:
        run_replays(medallion.append_closed_hours(silver, closed, Pace.EAGER), silver)
    return closed.read()


def gold_single_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into hourly totals that count a trip once, however often it was loaded."""
    zones = read_table(spark, data_dir, "zones")
    totals = KeyedTable(new_run_folder(spark), GOLD, GOLD_KEY)
    with replayed(read_table(spark, data_dir, "bronze_trips").drop("id")) as bronze:
        run_replays(
            medallion.aggregate_distinct_trips(bronze, zones, totals, Pace.EAGER),
            bronze,
        )
    return totals.read()


def _stream_to_gold(spark: SparkSession, data_dir: str) -> KeyedTable:
    gold = inputs.create_empty_lake(spark).gold
    with _replay_silver(spark, data_dir) as silver:
        run_replays(medallion.total_gold(silver, gold, Pace.EAGER), silver)
    return gold


def _replay_silver(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[Replay]:
    """A replay of the silver columns that gold needs."""
    silver = read_table(spark, data_dir, "silver_trips")
    return replayed(silver.select(*layers.GOLD_INPUT_COLUMNS, VERSION))
