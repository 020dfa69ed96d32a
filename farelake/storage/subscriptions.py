"""Bind a table to its streaming source and track the stream's read progress.

A Spark checkpoint only lists the files a stream has seen. If pointed at a rebuilt source, the
stream would treat every file as new and double-count its rows. It also cannot detect a file that
was deleted before being listed.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from farelake.storage.folders import Folder, read_folders

# Matches a commit folder, or a rewrite's month partition, under a table's ``data`` folder.
_DATA_FOLDER_PATTERN = r"^.*/data/(.*(commit|through|month)=(\d+))/"


class StaleReaderError(RuntimeError):
    """A table must be rebuilt because its source rows have since been replaced or deleted."""


class VersionGoneError(LookupError):
    """The folders containing the requested version were deleted as obsolete."""


def subscribe(
    reader: Folder | None, source: Folder, get_start_position: Callable[[], dict] = dict
) -> dict:
    """Bind the table in ``reader`` to ``source`` and return its stream's start position.

    ``get_start_position`` is called only on the first subscription, and later calls with a different
    source raise ``StaleReaderError``. Without a reader, nothing is persisted and the result is empty.
    """
    if reader is None:
        return {}
    metadata_folder = reader / "subscription"
    if not metadata_folder.exists():
        start = get_start_position()
        staging_folder = reader.draft()
        staging_folder.write_note({"source": source.uri, "start": start})
        metadata_folder.publish(staging_folder)
        return start
    metadata = metadata_folder.read_note()
    if metadata["source"] != source.uri:
        raise StaleReaderError(
            f"{reader.path} was built from {metadata['source']}; rebuild it to follow {source.uri}"
        )
    return metadata["start"]


def require_no_missing_files(
    reader: Folder | None, source: Folder, count_committed_files: Callable[[], int]
) -> None:
    """Raise if an unread file in ``source`` has been deleted since the first run of ``reader``.

    ``count_committed_files`` returns the total number of files ever committed to ``source``.
    """
    if reader is None:
        return
    metadata_folder = reader / "followed"
    if not metadata_folder.exists():
        existing_count = source.count_files()
        staging_folder = reader.draft()
        staging_folder.write_note(
            {
                "path": source.path,
                "gone_before": count_committed_files() - existing_count,
            }
        )
        metadata_folder.publish(staging_folder)
        return
    expected_count = (
        count_committed_files() - metadata_folder.read_note()["gone_before"]
    )
    if (
        source.count_files() < expected_count
        and list_source_files(reader).count() < expected_count
    ):
        raise VersionGoneError(
            f"files of {source.path} were removed before {reader.path} had read them; rebuild it"
        )


def list_source_files(reader: Folder) -> DataFrame:
    """List the files that the reader's stream has already read or can currently read.

    Each row has the file's ``path``, its ``modificationTime`` if it still exists, and its source
    ``offset`` if a committed batch has processed it.
    """
    spark = reader.spark
    processed_df = reader.spark.sql("SELECT '' AS path, 0L AS offset WHERE false")
    for checkpoint in (reader / "progress").children():
        if committed_ids := [
            int(batch.name)
            for batch in (checkpoint / "commits").children()
            if batch.name.isdigit()
        ]:
            # An offset file contains a version, the batch metadata and then one line per source.
            last_offset = json.loads(
                (checkpoint / "offsets" / str(max(committed_ids)))
                .read_text()
                .splitlines()[2]
            )["logOffset"]
            log_df = spark.read.schema("path string, batchId bigint").json(
                (checkpoint / "sources" / "0").path
            )
            processed_df = processed_df.union(
                log_df.filter(col("batchId") <= last_offset)
            )
    existing_df = (
        _get_source_folder(reader)
        .list_files()
        .withColumn("path", _normalize_file_uri("path"))
    )
    return existing_df.join(
        processed_df.withColumn("path", _normalize_file_uri("path")).distinct(),
        "path",
        "full",
    )


def count_rows_per_file(reader: Folder, unread_at: int) -> DataFrame:
    """Return the ``list_source_files`` entries still unread at offset ``unread_at``, each with its row ``count``."""
    unread_df = list_source_files(reader).filter(
        coalesce(col("offset") > unread_at, lit(True))
    )
    min_mtime = timestamp_micros(
        lit(unread_df.agg(F.min(unix_micros("modificationTime"))).first()[0]).cast(
            "bigint"
        )
    )
    source_df = read_folders(reader.spark, StructType(), [_get_source_folder(reader)])
    recent_df = source_df.filter(col("_metadata.file_modification_time") >= min_mtime)
    return unread_df.join(
        recent_df.groupBy(
            _normalize_file_uri("_metadata.file_path").alias("path")
        ).count(),
        "path",
    )


def list_unread_commits(reader: Folder) -> list[str]:
    """List the stream's unread folders in order: rewritten month partitions first, then commits."""
    if not (reader / "followed").exists():
        return []
    folder, kind, number = (
        regexp_extract("path", _DATA_FOLDER_PATTERN, group) for group in (1, 2, 3)
    )
    unread_groups = (
        list_source_files(reader)
        .filter(isnull("offset"))
        .groupBy(kind != "month", number.cast("bigint"))
    )
    return [
        ",".join(folders)
        for *_, folders in sorted(unread_groups.agg(collect_set(folder)).collect())
    ]


def build_folder_glob(data_folder: Folder, names: Sequence[str]) -> Folder:
    """Build a glob matching the named subfolders of ``data_folder``."""
    return data_folder / f"{{{','.join(names)}}}"


def _get_source_folder(reader: Folder) -> Folder:
    return Folder(reader.spark, (reader / "followed").read_note()["path"])


def _normalize_file_uri(path_column: str) -> Column:
    """Normalize URIs, since file listings use ``file:/`` while a stream's source log uses ``file:///``."""
    return regexp_replace(path_column, ":/+", ":/")
