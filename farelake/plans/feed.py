"""Batch and streaming jobs that read the gold table's change feed."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import totals
from farelake.plans import inputs
from farelake.sources.exports import read_table
from farelake.storage.feed_table import COMMIT_TIME
from farelake.storage.workspace import new_run_folder
from farelake.streaming import feed
from farelake.streaming.control import Pace, process_all_available, running
from farelake.streaming.views import MaterializedView

DECREASED_AMOUNTS = """
    SELECT color, pickup_start_time, pickup_end_time, pickup_borough, pickup_zone, _commit_version AS commit_version,
           max(total_amount) FILTER (WHERE _change_type = 'update_preimage') AS old_amount,
           max(total_amount) FILTER (WHERE _change_type = 'update_postimage') AS new_amount
    FROM {changes}
    WHERE _change_type != 'insert'
    GROUP BY ALL
    HAVING new_amount < old_amount"""


def change_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full gold change feed: inserts, plus the preimage and postimage of each update."""
    return change_feed_from_version(spark, data_dir, 0)


def change_feed_from_version(
    spark: SparkSession, data_dir: str, version: int = 2000
) -> DataFrame:
    """Return gold changes starting at ``version``. The first preimages still hold totals from earlier versions."""
    return (
        inputs.create_lake_with_gold(spark, data_dir)
        .gold.changes(version)
        .drop(COMMIT_TIME)
    )


def change_feed_net(
    spark: SparkSession, data_dir: str, since: int = 1000, until: int = 3000
) -> DataFrame:
    """Return the net changes to gold between two versions, for consumers that sync infrequently."""
    return totals.compute_net_changes(
        read_table(spark, data_dir, "gold_updates"), since, until
    )


def change_feed_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query ``gold_changes`` with SQL for updates that reduced previously reported hourly revenue."""
    lake = inputs.create_lake_with_gold(spark, data_dir)
    lake.register("gold")
    return spark.sql(DECREASED_AMOUNTS, changes=lake.table("gold_changes"))


def gold_restore_version(
    spark: SparkSession, data_dir: str, version: int = 2000
) -> DataFrame:
    """Restore gold to ``version`` in a single new commit and return the resulting updates and deletes."""
    gold = inputs.create_lake_with_gold(spark, data_dir).gold
    restore_commit_version = (gold.version or 0) + 1
    gold.restore(version)
    return gold.changes(restore_commit_version).drop(COMMIT_TIME)


def change_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gold change feed during concurrent merges and return all delivered changes."""
    return _run_consumer(spark, data_dir, feed.ChangeLog)


def feed_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a downstream replica of gold using only the change feed."""
    return _run_consumer(spark, data_dir, feed.Replica)


def feed_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of gold totals, with the version range in which each row was valid."""
    return _run_consumer(spark, data_dir, feed.ValidityHistory)


def feed_borough_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily borough totals from the change feed without rescanning gold."""
    return _run_consumer(spark, data_dir, feed.BoroughTotals)


def feed_busy_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a commit takes a zone's hourly passenger count above 100."""
    return _run_consumer(spark, data_dir, feed.BusyAlerts)


def _run_consumer(
    spark: SparkSession, data_dir: str, consumer_type: type[MaterializedView]
) -> DataFrame:
    """Start a consumer on an empty gold table, merge the updates while it runs, and return its output table."""
    gold = inputs.create_empty_lake(spark).gold
    consumer = consumer_type(new_run_folder(spark))
    with running(
        consumer.start(gold.change_stream(reader=consumer.table.folder), Pace.EAGER)
    ) as queries:
        for updates in inputs.split_gold_updates(spark, data_dir):
            gold.merge_versions(updates)
        process_all_available(*queries)
    return consumer.read()
