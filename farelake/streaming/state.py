"""Looking into the running totals that the gold stream has saved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelake.storage.folders import read_folders
from farelake.storage.keyed_table import KeyedTable
from farelake.streaming.control import get_checkpoint_folder
from farelake.streaming.medallion import GOLD_STREAM


def read_running_totals(gold: KeyedTable) -> DataFrame:
    """Return the totals in the gold stream's state as of its last committed batch, in the gold schema.

    The stream adds new trips to its state rather than to the table, so it overwrites any other writer's
    correction to an hour as soon as another trip for that hour arrives.
    """
    checkpoint = get_checkpoint_folder(gold.folder, GOLD_STREAM)
    if not (checkpoint / "commits" / "[0-9]*").has_matches():
        return read_folders(gold.spark, gold.schema, [])
    # The state store names every aggregate "sum", so rename them by position.
    totals = col("value").cast(StructType([gold.schema[name] for name in gold.values]))
    return (
        gold.spark.read.format("statestore")
        .load(checkpoint.path)
        .select("key.*", totals.alias("totals"))
        .withColumns(
            {
                "pickup_start_time": col("window.start"),
                "pickup_end_time": col("window.end"),
            }
        )
        .select("*", "totals.*")
        .select(gold.schema.names)
    )
