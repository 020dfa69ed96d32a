"""Helpers that stage the tables of a data folder as input for the lake's jobs.

The context managers write their files to a scratch folder, which is deleted on exit.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from farelake.functions.values import timestamp
from farelake.operators.layers import SILVER_INPUT_COLUMNS, to_silver
from farelake.schemas import VERSION
from farelake.sources import archive, drop_folder, unpack, zones
from farelake.sources.exports import read_table
from farelake.sources.topic import FolderTopic, filter_by_topic
from farelake.storage.folders import Folder
from farelake.storage.lake import Lake
from farelake.storage.monthly_table import Period
from farelake.storage.workspace import materialize, new_run_folder, scratch_folder
from farelake.streaming.replay import DEFAULT_SLICES, compute_slice_boundaries

BACKFILL_PERIOD = Period("2019-01-01", "2019-02-01")


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a new run folder."""
    return Lake(new_run_folder(spark))


def create_lake_with_zones(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake that contains only the current zone lookup."""
    lake = create_empty_lake(spark)
    lake.zones.replace(read_table(spark, data_dir, "zones"))
    return lake


def create_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and merge every version of the exported updates into its gold table."""
    lake = create_empty_lake(spark)
    lake.gold.merge_versions(read_table(spark, data_dir, "gold_updates"))
    return lake


def create_lake_with_backfill(
    spark: SparkSession, data_dir: str, period: Period
) -> Lake:
    """Create a lake with the exported silver rows, then backfill ``period`` from bronze."""
    lake = create_empty_lake(spark)
    lake.silver.append(
        read_table(spark, data_dir, "silver_trips").drop(VERSION), "export"
    )
    rebuilt = to_silver(
        read_table(spark, data_dir, "bronze_trips"),
        read_table(spark, data_dir, "zones"),
    )
    lake.silver.replace_period(rebuilt, period)
    return lake


def write_next_zones_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the next version of the zone lookup to a CSV file and return its path."""
    return unpack.unpack_lookup(
        read_table(spark, data_dir, "zone_csv_lines"), new_run_folder(spark)
    )


def load_next_zones(lake: Lake, data_dir: str) -> DataFrame:
    """Load the next version of the zone lookup from CSV and return the rejected lines."""
    return zones.load_zones(lake, write_next_zones_csv(lake.spark, data_dir))


def read_next_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the next version of the zone lookup without loading it into a table."""
    return zones.parse_zone_lines(read_table(spark, data_dir, "zone_csv_lines"))


def read_completed_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the drop folder's fully uploaded files."""
    return drop_folder.filter_completed_files(
        read_table(spark, data_dir, "trip_json_lines")
    )


def read_bronze_for_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze columns needed to build silver, plus the commit version."""
    return read_table(spark, data_dir, "bronze_trips").select(
        *SILVER_INPUT_COLUMNS, VERSION
    )


def split_by_version(df: DataFrame, upper_bounds: Sequence[int]) -> list[DataFrame]:
    """Split ``df`` into version ranges ending at each of ``upper_bounds`` (inclusive), plus the remainder."""
    bounds = pairwise([-(2**63), *upper_bounds, 2**63 - 1])
    return [
        df.filter(col(VERSION).between(lower + 1, upper)) for lower, upper in bounds
    ]


def split_gold_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the gold update log into a few batches on version boundaries."""
    updates = read_table(spark, data_dir, "gold_updates")
    return split_by_version(updates, compute_slice_boundaries(updates))


def split_files_by_arrival(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str], scratch: Folder
) -> list[DataFrame]:
    """Split the JSON lines into batches by each file's first arrival time; each cutoff starts a new batch."""
    lines = read_table(spark, data_dir, "trip_json_lines")
    batch_index = sum(
        (F.min("landed_at") >= timestamp(cutoff)).cast("int") for cutoff in cutoffs
    )
    files = materialize(
        lines.groupBy("file_name").agg(batch_index.alias("load")), scratch
    )
    return [
        lines.join(files.filter(files.load == index), "file_name", "semi")
        for index in range(len(cutoffs) + 1)
    ]


def split_messages_by_time(
    spark: SparkSession, data_dir: str, cutoff: str, scratch: Folder
) -> list[DataFrame]:
    """Split the trip topic in two, just before each partition's first message at or after ``cutoff``."""
    messages = filter_by_topic(read_table(spark, data_dir, "trip_messages"))
    since_cutoff = messages.filter(col("msg_time") >= timestamp(cutoff))
    end_offsets = materialize(
        since_cutoff.groupBy("msg_partition").agg(F.min("msg_offset").alias("end")),
        scratch,
    )
    in_first_batch = isnull("end") | (col("msg_offset") < col("end"))
    return [
        messages.join(end_offsets, "msg_partition", "left")
        .filter(condition)
        .drop("end")
        for condition in (in_first_batch, ~in_first_batch)
    ]


def get_batch_size(file_count: int) -> int:
    """Return the default files-per-batch limit, reduced for small inputs so they still span several batches."""
    return min(drop_folder.FILES_PER_BATCH, max(1, -(-file_count // DEFAULT_SLICES)))


def get_files_per_batch(drop_dir: Folder) -> int:
    """Return ``get_batch_size`` for the number of files in a drop folder."""
    return get_batch_size(len(drop_dir.children()))


@contextmanager
def archive_trips(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield the 2016-2019 trips, read from the archive's gzipped CSV files."""
    with scratch_folder(spark) as folder:
        lines = archive.filter_by_file_name(
            read_table(spark, data_dir, "trip_csv_lines")
        )
        yield archive.read_archive(
            spark, unpack.unpack_archive(lines, folder / "archive"), missing_ok=True
        )


@contextmanager
def filled_drop_folder(spark: SparkSession, data_dir: str) -> Iterator[Folder]:
    """Yield a drop folder populated with all exported files, including incomplete uploads."""
    with scratch_folder(spark) as drop_dir:
        unpack.land_files(read_table(spark, data_dir, "trip_json_lines"), drop_dir)
        yield drop_dir


@contextmanager
def empty_topic(spark: SparkSession) -> Iterator[FolderTopic]:
    """Yield a trip topic backed by a new, empty log."""
    with scratch_folder(spark) as folder:
        yield FolderTopic(folder)


@contextmanager
def filled_topic(spark: SparkSession, data_dir: str) -> Iterator[FolderTopic]:
    """Yield a trip topic backed by a log populated with all exported messages."""
    with empty_topic(spark) as topic:
        topic.load(read_table(spark, data_dir, "trip_messages"))
        yield topic
