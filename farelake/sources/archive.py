"""Readers for the trip archive: monthly CSV files with headers, whose schema changed over the years.

Functions that take ``lines`` expect a DataFrame with ``file_name``, ``line_no`` and ``line_text`` columns.
"""

import fnmatch

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    from_csv,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from farelake.functions.csv_cells import CSV_OPTIONS, split_csv_line
from farelake.functions.values import is_blank, parse_numbers, sum_or_zero
from farelake.schemas import STRING, TRIP, to_ddl, build_schema
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize

# Matches the yellow taxi files from 2016 to 2019.
ARCHIVE_PATTERN = "yellow_tripdata_201[6-9]*.csv.gz"

_RAW_CSV_SCHEMA = build_schema(**dict.fromkeys(TRIP.names, STRING))
# Read the raw lines after each file's header. Parsing them into fields in the same pass would
# also drop lines containing only tabs or control characters, which do not count as blank.
_RAW_LINE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": "",
    "sep": "\uffff",
}
_MAX_FILES_IN_ERROR = 10


class HeaderError(ValueError):
    """Raised when file headers show that mapping columns by position would misread the data."""


def read_archive(
    spark: SparkSession, glob: str, strict: bool = False, missing_ok: bool = False
) -> DataFrame:
    """Read trips from the files matching ``glob``, mapping columns to the trip schema by position.

    Empty, missing and unparseable values become null. ``strict`` raises if a header has different or
    reordered columns. ``missing_ok`` returns an empty DataFrame when no files match.
    """
    paths = [] if missing_ok and not Folder(spark, glob).has_matches() else [glob]
    if strict and paths:
        validate_headers(read_lines(spark, glob))
    lines = (
        spark.read.schema("line_text string")
        .options(**_RAW_LINE_OPTIONS)
        .csv(paths)
        .filter(~is_blank("line_text"))
    )
    trips = lines.select(
        from_csv("line_text", to_ddl(_RAW_CSV_SCHEMA), CSV_OPTIONS).alias("cells")
    )
    return parse_numbers(trips.select("cells.*"), TRIP)


def read_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Read the files matching ``glob`` as lines, numbered from 1 per file, with the file path as ``file_name``."""
    lines = spark.read.text(glob).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line_text"),
    )
    # Each split is read by one task, so its row IDs are consecutive. Materialize to keep them stable.
    lines = materialize(lines)
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = (
        coalesce(F.sum(count("*")).over(preceding_splits), lit(0)) + 1 - F.min("row_id")
    )
    split_offsets = materialize(
        lines.groupBy("file_name", "split_start").agg(line_offset.alias("shift"))
    )
    return lines.join(split_offsets, ["file_name", "split_start"]).select(
        "file_name", (col("row_id") + col("shift")).alias("line_no"), "line_text"
    )


def filter_by_file_name(lines: DataFrame, pattern: str = ARCHIVE_PATTERN) -> DataFrame:
    """Return the lines whose file name matches a glob pattern."""
    return lines.filter(
        col("file_name").rlike(f"^{fnmatch.translate(pattern)}".replace(r"\Z", r"\z"))
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header`` and its line number as ``header_no``."""
    # Aggregating strings per file requires a sort, so first filter out most rows by line number.
    first_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    candidates = lines.filter(
        col("line_no") <= lit(first_line_nos.agg(F.max("header_no")).first()[0])
    )
    return candidates.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("header"),
        F.min("line_no").alias("header_no"),
    )


def count_trips(lines: DataFrame) -> DataFrame:
    """Count the non-blank lines after each file's header, returning a single row with ``row_count``."""
    non_blank = (~is_blank("line_text")).cast("int")
    counts_per_file = lines.groupBy("file_name").agg(
        (F.sum(non_blank) - min_by(non_blank, "line_no")).alias("trips")
    )
    return counts_per_file.agg(sum_or_zero("trips").alias("row_count"))


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the trip schema and count lines whose field count differs from the header's."""
    actual_names = col("names")
    expected_names = lit(TRIP.names)
    match_status = (
        when(actual_names == expected_names, "match")
        .when(actual_names == F.slice(expected_names, 1, size(actual_names)), "prefix")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .otherwise("other")
    )
    headers = _add_header_names(get_file_headers(lines)).select(
        "file_name",
        size(actual_names).alias("header_cells"),
        match_status.alias("verdict"),
        (~is_blank("header")).cast("int").alias("header_lines"),
    )
    width_counts = (
        lines.filter(~is_blank("line_text"))
        .groupBy("file_name", size(split_csv_line("line_text")).alias("width"))
        .count()
    )
    return (
        headers.join(width_counts, "file_name", "left")
        .groupBy("file_name", "header_cells", "verdict")
        .agg(
            (sum_or_zero("count") - F.max("header_lines")).alias("data_lines"),
            sum_or_zero(when(col("width") != col("header_cells"), col("count"))).alias(
                "ragged_lines"
            ),
        )
    )


def validate_headers(lines: DataFrame) -> None:
    """Raise ``HeaderError`` if any file cannot be mapped by position. Missing trailing columns are allowed."""
    invalid_files = (
        check_headers(lines)
        .filter(col("verdict").isin("reordered", "other"))
        .orderBy("file_name")
    )
    examples = [
        f"{row.file_name} ({row.verdict})"
        for row in invalid_files.take(_MAX_FILES_IN_ERROR)
    ]
    if examples:
        raise HeaderError(
            f"headers differ from the trip fields, for example in {', '.join(examples)}"
        )


def load_by_header(lines: DataFrame) -> DataFrame:
    """Parse trips from ``lines``, mapping columns by name using each file's own header."""
    column_indexes = transform(
        lit(TRIP.names), lambda field: array_position("names", field).cast("int") - 1
    )
    column_mappings = materialize(
        _add_header_names(get_file_headers(lines)).select(
            "file_name", "header", column_indexes.alias("places")
        )
    )
    trips = (
        lines.join(column_mappings, "file_name")
        .filter((col("line_text") != col("header")) & ~is_blank("line_text"))
        .select(
            "file_name", "line_no", "places", split_csv_line("line_text").alias("cells")
        )
    )
    field_exprs = [
        f"nullif(get(cells, places[{index}]), '') AS {name}"
        for index, name in enumerate(TRIP.names)
    ]
    return parse_numbers(trips.selectExpr("file_name", "line_no", *field_exprs), TRIP)


def _add_header_names(headers: DataFrame) -> DataFrame:
    return headers.withColumn(
        "names", transform(split_csv_line("header"), lambda name: lower(trim(name)))
    )
