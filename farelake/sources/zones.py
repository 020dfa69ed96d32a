"""Load a version of the zone lookup from its CSV file."""

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from farelake.functions.csv_cells import CSV_OPTIONS, split_csv_line
from farelake.functions.values import is_blank
from farelake.schemas import STRING, ZONES, build_schema
from farelake.storage import catalog
from farelake.storage.folders import Folder
from farelake.storage.lake import Lake

log = logging.getLogger(__name__)

_RAW_CSV_SCHEMA = build_schema(**dict.fromkeys(ZONES.names, STRING))


def load_zones(lake: Lake, csv_path: str) -> DataFrame:
    """Replace the lake's zones table with the lookup at ``csv_path`` and return the rejected rows.

    The raw file stays queryable as ``zones_csv``, with string columns. A running pipeline uses the
    new version starting with its next batch.
    """
    raw_table = f"{lake.database}.zones_csv"
    catalog.create_database(lake.database, lake.root / "catalog")
    catalog.create_table(
        raw_table, _RAW_CSV_SCHEMA, Folder(lake.spark, csv_path), "csv", **CSV_OPTIONS
    )
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    checked_zones = _check_ids(
        lake.spark.table(raw_table).select("*", sort_key.alias("line_no"))
    )

    observation = Observation()
    lake.zones.replace(
        _select_valid_zones(
            checked_zones.observe(observation, count("reason").alias("rejected"))
        )
    )
    lake.register("zones")
    if rejected_count := observation.get.get("rejected"):
        log.warning("rejected %d lines of %s", rejected_count, csv_path)
    return checked_zones.filter(isnotnull("reason")).select(*ZONES.names, "reason")


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse the lookup's ``line_no`` and ``line_text`` rows into the zones that ``load_zones`` would load."""
    header = lines.agg(F.min("line_no").alias("line_no"))
    data_lines = lines.join(header, "line_no", "left_anti").filter(
        ~is_blank("line_text")
    )
    field_exprs = [
        nullif(get("cells", index), lit("")).alias(name)
        for index, name in enumerate(ZONES.names)
    ]
    return _select_valid_zones(
        _check_ids(
            data_lines.withColumn("cells", split_csv_line("line_text")).select(
                "line_no", *field_exprs
            )
        )
    )


def _check_ids(raw_zones: DataFrame) -> DataFrame:
    """Add a typed ``zone_id`` and a rejection ``reason`` for rows with an invalid or duplicate ID."""
    row_number = F.row_number().over(Window.partitionBy("zone_id").orderBy("line_no"))
    reason = when(isnull("zone_id"), "no_integer_id").when(
        row_number > 1, "repeated_id"
    )
    return raw_zones.withColumn(
        "zone_id", col("locationid").try_cast("bigint")
    ).withColumn("reason", reason)


def _select_valid_zones(checked_zones: DataFrame) -> DataFrame:
    """Return the valid zones with typed IDs. The IDs are unique, so joining on them never duplicates a trip."""
    return (
        checked_zones.filter(isnull("reason"))
        .withColumn("locationid", col("zone_id"))
        .select(ZONES.names)
    )
