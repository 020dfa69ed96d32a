"""Append-only tables that accept batches from multiple concurrent writers."""

import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.schemas import LONG, STRING, build_schema
from farelake.storage.folders import (
    SMALL_ROW_GROUPS,
    ConcurrentWriteError,
    Folder,
    stream_folder,
    read_folders,
)
from farelake.storage.subscriptions import subscribe

# Metadata columns stored with every row: the writer's name and its batch ID.
APPEND_METADATA_SCHEMA = build_schema(_writer=STRING, _batch=LONG)


class CommitMetadata(NamedTuple):
    """Metadata stored with a commit: its version, each writer's last batch ID, and the cumulative data file count."""

    version: int = -1
    batches: Mapping[str, int] = {}
    files: int = 0


class AppendTable:
    """An append-only table stored under ``data/appends/commit=<version>``.

    Spark's file sink allows only one query per folder. This table stages each batch and renames it
    to the next available version, so several streams can share a table, readers see only complete
    batches, and a batch replayed after a crash is detected by its ID. ``on_commit`` is called once
    a change is visible.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.folder = folder
        self.schema = schema
        self.spark = folder.spark
        self._on_commit = on_commit
        self._data = folder / "data"
        self._appends = self._data / "appends"

    @property
    def version(self) -> int:
        """The version of the latest append, or -1 if there is none."""
        return self._tip().version

    def has_batch(self, writer: str, batch_id: int) -> bool:
        """Return whether the writer's batch has already been committed."""
        return batch_id <= self.last_batch(writer)

    def last_batch(self, writer: str) -> int:
        """Return the writer's highest committed batch ID, or -1 if there is none."""
        return self._tip().batches.get(writer, -1)

    def append(
        self,
        df: DataFrame,
        writer: str,
        batch_id: int | None = None,
        rows_per_file: int = 0,
        split_by: str | None = None,
    ) -> None:
        """Append ``df`` as one batch, by default with the writer's next ID. Already committed batches are skipped.

        Columns are matched by name: missing columns are filled with nulls and extra columns are kept. Each
        file holds at most ``rows_per_file`` rows and a single value of the ``split_by`` column, if set.
        """
        if not re.fullmatch(r"\w+", writer, re.ASCII):
            raise ValueError(
                f"a writer's name may hold only letters, digits and underscores: {writer!r}"
            )
        last_batch_id = self.last_batch(writer)
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id <= last_batch_id:
            return
        staging_folder = self.folder.draft()
        output_df = self._conformed(
            df.drop(*APPEND_METADATA_SCHEMA.names),
            f"'{writer}' AS _writer",
            f"{batch_id}L AS _batch",
        )
        df_writer = output_df.write.options(
            maxRecordsPerFile=rows_per_file, **SMALL_ROW_GROUPS
        )
        df_writer.parquet(staging_folder.path, partitionBy=split_by)
        self._publish_as_next(staging_folder, {writer: batch_id})
        self._on_commit()

    def read(self, *extra_schemas: StructType) -> DataFrame:
        """Read the current table contents, including any stored columns listed in ``extra_schemas``."""
        return read_folders(
            self.spark,
            build_schema(self.schema, *extra_schemas),
            [self._appends.create()],
        )

    def read_stream(
        self, max_files: int | None = None, reader: Folder | None = None
    ) -> DataFrame:
        """Stream all previously appended batches, then new ones. Batches are never split unless ``max_files`` is set.

        ``reader`` is the folder of the stream's target table, which then cannot subscribe to any other source.
        """
        subscribe(reader, self.folder)
        return stream_folder(self._appends.create(), self.schema, max_files)

    def _conformed(self, df: DataFrame, *metadata_exprs: str) -> DataFrame:
        input_cols = df.columns
        cast_exprs = [
            f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return df.selectExpr(
            *cast_exprs,
            *(name for name in input_cols if name not in self.schema.names),
            *metadata_exprs,
        )

    def _publish_as_next(
        self, staging_folder: Folder, batch_ids: dict[str, int]
    ) -> None:
        """Commit staged files as the next version. On a write conflict, rewrite only the metadata and retry."""
        file_count = staging_folder.count_files()
        while True:
            latest = self._tip()
            staging_folder.write_note(
                CommitMetadata(
                    latest.version + 1,
                    {**latest.batches, **batch_ids},
                    latest.files + file_count,
                )._asdict()
            )
            with suppress(ConcurrentWriteError):
                return self._commit(latest.version + 1).publish(staging_folder)

    def _tip(self) -> CommitMetadata:
        versions = self._appends.numbers("commit")
        return (
            CommitMetadata(**self._commit(versions[-1]).read_note())
            if versions
            else CommitMetadata()
        )

    def _commit(self, version: int) -> Folder:
        return self._appends / f"commit={version}"
