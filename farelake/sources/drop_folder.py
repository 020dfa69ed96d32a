"""The drop folder: a landing zone for continuously arriving JSON Lines files, with one trip per line."""

import re

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from farelake.functions.json_lines import with_parsed_json
from farelake.functions.values import is_blank
from farelake.schemas import SOURCE_TRIP
from farelake.storage.folders import NO_FILE_AGE_LIMIT, Folder

DEFAULT_FILE_COUNT = 100_000
FILES_PER_BATCH = 9_600

# In-progress uploads use a different suffix.
COMPLETED_SUFFIX = ".json"

_FILE_LISTING_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"{{*{COMPLETED_SUFFIX},part-*}}",
}


def stage_trips(
    trips: DataFrame, drop_folder: Folder, files: int = DEFAULT_FILE_COUNT
) -> int:
    """Write ``trips`` to a new drop folder as files that cover disjoint ranges of pickup time.

    Returns the number of trips. Fails if the folder already exists instead of overwriting it.
    """
    observation = Observation()
    partitioned = trips.repartitionByRange(
        files, "tpep_pickup_datetime"
    ).sortWithinPartitions("tpep_pickup_datetime")
    renamed = partitioned.selectExpr(
        *(f"{name.lower()} AS {name}" for name in SOURCE_TRIP.names)
    )
    # Disable the per-file record limit, which could split equal pickup times across two files.
    renamed.observe(observation, count("*").alias("trips")).write.option(
        "maxRecordsPerFile", 0
    ).json(drop_folder.path)
    return observation.get.get("trips", 0)


def read_trips(drop_folder: Folder) -> DataFrame:
    """Read trips from completed files, adding a ``source_file`` column."""
    return _parse_trip_files(
        drop_folder.spark.read.text(_completed_files_glob(drop_folder))
    )


def stream_trips(
    drop_folder: Folder,
    max_files: int = FILES_PER_BATCH,
    members: StructType = SOURCE_TRIP,
) -> DataFrame:
    """Stream trips from completed files using the ``members`` schema: existing files first, then new arrivals."""
    if not drop_folder.has_matches():
        drop_folder.create()
    # With a glob as the path, Spark would run a job to list every match again on each trigger.
    reader = drop_folder.spark.readStream.options(
        maxFilesPerTrigger=max_files, **_FILE_LISTING_OPTIONS, **NO_FILE_AGE_LIMIT
    )
    return _parse_trip_files(
        reader.text(drop_folder.path).filter(_is_completed_file(drop_folder)), members
    )


def filter_completed_files(lines: DataFrame) -> DataFrame:
    """Return the lines of completed files, which are the only ones ingested."""
    return lines.filter(col("file_name").endswith(COMPLETED_SUFFIX))


def parse_lines(
    lines: DataFrame, *passthrough_cols: str, members: StructType = SOURCE_TRIP
) -> DataFrame:
    """Parse each non-blank ``line_text`` as a trip, keeping ``passthrough_cols``. Malformed lines yield all nulls."""
    parsed = with_parsed_json(
        lines.filter(~is_blank("line_text")), "trip", "line_text", members
    )
    return parsed.selectExpr(
        *passthrough_cols, *(f"trip.{name} AS {name.lower()}" for name in members.names)
    )


def _completed_files_glob(drop_folder: Folder) -> str:
    return f"{drop_folder.path}/*{COMPLETED_SUFFIX}"


def _is_completed_file(drop_folder: Folder) -> Column:
    """Check whether a row's file is a completed top-level entry of the drop folder, or a part file inside one."""
    depth = len(re.findall("[^/]+", drop_folder.uri))
    return col("_metadata.file_path").rlike(
        rf"^(?:[^/]++/++){{{depth}}}[^/]*{re.escape(COMPLETED_SUFFIX)}(?:/|$)"
    )


def _parse_trip_files(
    raw_lines: DataFrame, members: StructType = SOURCE_TRIP
) -> DataFrame:
    lines = raw_lines.selectExpr(
        "_metadata.file_path AS source_file", "value AS line_text"
    )
    return parse_lines(lines, "source_file", members=members)
