"""Convert exported tables of lines back into the source files that the readers expect.

Very large source files are written and read as multiple parts. The original file name is the suffix
of each part's name in a drop folder, and of the parent folder's name in an archive, so file name
patterns match the parts just as they would the original file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from farelake.functions.values import is_blank
from farelake.session import get_partition_count
from farelake.sources import archive
from farelake.storage.folders import Folder

LINES_PER_PART = 100_000


def land_files(lines: DataFrame, drop_folder: Folder) -> None:
    """Write the files in ``lines`` to a drop folder in a flat layout, so a single listing finds them all."""
    parts = _repartition_by_file_part(
        lines.select("file_name", _part_number("line_no").alias("part"), "line_text")
    )
    with (drop_folder / "_drafts").scratch() as staging_folder:
        parts.drop("part").write.mode("append").partitionBy("file_name").text(
            staging_folder.path
        )
        drop_folder.take_parts(staging_folder)


def extract_landed_file_name(path_col: str) -> Column:
    """Extract the original file name passed to ``land_files`` from a column of part file URIs."""
    encoded_name = regexp_extract(path_col, "file_name=([^/]*)(/[^/]*)?$", 1)
    # The name is percent-encoded twice: once as a partition folder name and again in the URI.
    return _percent_decode(_percent_decode(encoded_name))


def unpack_archive(
    lines: DataFrame, folder: Folder, pattern: str = archive.ARCHIVE_PATTERN
) -> str:
    """Write ``lines`` as gzipped CSV files and return a glob for those whose name matches ``pattern``."""
    part_lines = lines.select(
        "file_name", _part_number("line_no").alias("part"), "line_no", "line_text"
    )
    # Every part needs a non-blank header. The reader would skip a blank one and use the first trip as the header.
    headers = (
        part_lines.select("file_name", "part")
        .distinct()
        .join(archive.get_file_headers(lines), "file_name")
        .filter((col("part") > _part_number("header_no")) | is_blank("header"))
        .select(
            "file_name",
            "part",
            when(is_blank("header"), ",").otherwise(col("header")).alias("line_text"),
        )
    )
    parts = _repartition_by_file_part(
        part_lines.unionByName(headers, allowMissingColumns=True)
    )
    sorted_lines = parts.sortWithinPartitions(
        "part", "file_name", asc_nulls_first("line_no")
    ).drop("line_no")
    writer = sorted_lines.write.partitionBy("part", "file_name").option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(folder.path, compression="gzip")
    return f"{folder.path}/part=*/file_name={pattern}"


def unpack_lookup(lines: DataFrame, folder: Folder) -> str:
    """Write the lookup lines, one per zone, to a single file and return the path to read."""
    lines.coalesce(1).sortWithinPartitions("line_no").select("line_text").write.text(
        folder.path
    )
    return folder.path


def _part_number(line_no_col: str) -> Column:
    return expr(f"{line_no_col} div {LINES_PER_PART}")


def _repartition_by_file_part(lines: DataFrame) -> DataFrame:
    return lines.repartition(
        get_partition_count(lines.sparkSession), "file_name", "part"
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
