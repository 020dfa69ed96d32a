"""Jobs that set up the tables, load the zones, and read and stage the CSV archive."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from farelake.operators.ordered import sort_and_rank
from farelake.plans import inputs
from farelake.session import get_partition_count
from farelake.sources import archive, drop_folder
from farelake.sources.exports import read_table
from farelake.sources.topic import FolderTopic, publish_trips
from farelake.storage.lake import TABLES
from farelake.storage.workspace import materialize, new_run_folder, scratch_folder

log = logging.getLogger(__name__)


def layer_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the database and its four tables, load the zones, and list each column with its table's row count."""
    lake = inputs.create_empty_lake(spark)
    lake.set_up()
    inputs.load_next_zones(lake, data_dir)
    return reduce(
        DataFrame.union, (_describe_table(name, lake.table(name)) for name in TABLES)
    )


def zones_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the all-string zone lookup into the typed zone table, one row per id, and return the table."""
    lake = inputs.create_empty_lake(spark)
    inputs.load_next_zones(lake, data_dir)
    return lake.table("zones")


def zone_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected zone lookup lines as strings, with the reason, for the data owner to correct."""
    return inputs.load_next_zones(inputs.create_empty_lake(spark), data_dir)


def csv_scan_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived 2016-2019 trips, sorted and ranked by their pickup datetime string."""
    with inputs.archive_trips(spark, data_dir) as trips:
        return sort_and_rank(materialize(trips), "tpep_pickup_datetime", "pickup_rank")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archive file's header to catch files that positional column mapping would misread."""
    return archive.check_headers(read_table(spark, data_dir, "trip_csv_lines"))


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2016-2019 archive, mapping columns by each file's header regardless of its layout."""
    return archive.load_by_header(
        archive.filter_by_file_name(read_table(spark, data_dir, "trip_csv_lines"))
    )


def stage_json_drop(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Stage the archive as JSON files range-partitioned by pickup time; return the trips with their ``drop_file``."""
    drop_dir = new_run_folder(spark)
    with inputs.archive_trips(spark, data_dir) as archived, scratch_folder(
        spark
    ) as scratch:
        # Materialize so that computing the range bounds and writing don't each decompress and parse the archive.
        trips = materialize(archived, scratch)
        log.info(
            "staged %d trips",
            drop_folder.stage_trips(
                trips, drop_dir, files or 2 * get_partition_count(spark)
            ),
        )
    staged = drop_folder.read_trips(drop_dir)
    return staged.withColumn("drop_file", substring_index("source_file", "/", -1)).drop(
        "source_file"
    )


def stage_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as Avro messages keyed by pickup time; return them with hex-encoded keys and values."""
    topic = FolderTopic(new_run_folder(spark))
    with inputs.archive_trips(spark, data_dir) as trips:
        log.info("published %d trips", publish_trips(trips, topic))
    key = F.hex("msg_key").alias("key_hex")
    value = F.hex("msg_value").alias("value_hex")
    return topic.read().select("topic", key, value, "msg_partition", "msg_offset")


def _describe_table(name: str, table: DataFrame) -> DataFrame:
    """Return one row per column of the table's read schema, with its ordinal, type and the table's row count."""
    columns = ", ".join(
        f"'{column}', {ordinal}, '{data_type}'"
        for ordinal, (column, data_type) in enumerate(table.dtypes, 1)
    )
    stack_expr = (
        f"stack({len(table.dtypes)}, {columns}) AS (column_name, ordinal, data_type)"
    )
    return table.agg(count("*").alias("row_count")).selectExpr(
        f"'{name}' AS table_name", stack_expr, "row_count"
    )
