"""An append table that tracks row versions and supports rewrites while its streams keep running."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from farelake.schemas import LONG, VERSION, build_schema
from farelake.storage import catalog
from farelake.storage.append_table import (
    APPEND_METADATA_SCHEMA,
    AppendTable,
    CommitMetadata,
)
from farelake.storage.folders import (
    Folder,
    stream_folder,
    partition_value_sql,
    read_folders,
)
from farelake.storage.subscriptions import (
    StaleReaderError,
    VersionGoneError,
    build_folder_glob,
    require_no_missing_files,
    subscribe,
)

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Tasks sort rows uncompressed, so file size is a poor estimate of the memory a sort needs.
MAX_SORTED_ROWS = 1_000_000

_REWRITE_NUMBER = partition_value_sql("rewrites/rewrite")
_APPEND_VERSION = partition_value_sql("appends/commit")
# Rewritten rows store their original commit version in _version.
_ROW_VERSION = f"coalesce(_version, {_APPEND_VERSION})"


class RowCountError(RuntimeError):
    """A compaction would have lost or added rows, so it was not published."""


class Period(NamedTuple):
    """A time range from ``start`` (inclusive) to ``end`` (exclusive), in ISO format. None means unbounded."""

    start: str | None = None
    end: str | None = None

    def contains_sql(self, column: str) -> str:
        bounds = {">=": self.start, "<": self.end}
        predicates = [
            f"{column} {op} TIMESTAMP'{datetime.fromisoformat(bound)}'"
            for op, bound in bounds.items()
            if bound
        ]
        return (
            " AND ".join([f"{column} IS NOT NULL", *predicates])
            if predicates
            else "true"
        )


ALL_TIME = Period()


class _RewriteMetadata(NamedTuple):
    """Metadata describing which rows a rewrite supersedes.

    A rewrite supersedes the rows within ``period`` in appends up to ``tip`` and, unless
    ``appends_only`` is set, in earlier rewrites. ``replaced_by`` and ``replaced_at`` are the number
    and table version of the latest rewrite so far that changed data rather than just file layout.
    """

    number: int = -1
    tip: CommitMetadata = CommitMetadata()
    period: Period = ALL_TIME
    appends_only: bool = False
    replaced_by: int = -1
    replaced_at: int = -1


class MonthlyTable(AppendTable):
    """An append table with rewrites under ``data/rewrites/rewrite=<number>``, partitioned by month of ``time_column``.

    A rewrite's metadata identifies the rows it supersedes. Readers filter those out, so a single
    rename swaps old rows for new ones and concurrent appends are preserved. Rewrites also preserve
    the additional stored columns in ``extra_schema``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        time_column: str | None,
        id_column: str,
        extra_schema: StructType = StructType(),
        on_commit: Callable[[], None] = lambda: None,
    ):
        super().__init__(folder, schema, on_commit)
        self.id_column = id_column
        self._time = time_column or "timestamp(NULL)"
        self._kept_schema = build_schema(schema, extra_schema, APPEND_METADATA_SCHEMA)
        self._stored_schema = build_schema(self._kept_schema, _version=LONG)

    def read(self, *extra_schemas: StructType) -> DataFrame:
        return self._scan(self._rewrites()).selectExpr(
            *build_schema(self.schema, *extra_schemas).names
        )

    def read_versioned(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (latest by default), including each row's ``commit_version``."""
        rewrites = self._rewrites()
        df = self._scan(rewrites)
        if version is not None:
            if rewrites and 0 <= version < rewrites[0].replaced_at:
                raise VersionGoneError(
                    f"rows of {self.folder.path} were replaced after version {version}"
                )
            df = df.filter(_version_predicate(f"<= {version}"))
        return df.selectExpr(*self.schema.names, f"{_ROW_VERSION} AS {VERSION}")

    def read_stream(
        self,
        max_files: int | None = None,
        reader: Folder | None = None,
        starting_version: int = 0,
        only: Sequence[str] = (),
    ) -> DataFrame:
        """Stream a snapshot as of the first run of ``reader``, then later appends. Without a reader, stream all appends.

        Rows include their ``commit_version`` and begin at the first run's ``starting_version``.
        Later compactions are skipped. Starting fails if rows were replaced, since a stream cannot
        retract them, or if unread files were deleted. ``only`` restricts the stream to the given
        entries of ``list_unread_commits``.
        """
        rewrites = self._rewrites()
        appends = self._appends.create()
        replaced_by = rewrites[0].replaced_by if rewrites else -1

        def build_start_position(known_rewrites: list[_RewriteMetadata]) -> dict:
            folders = [
                appends.name,
                *(f"rewrites/rewrite={rewrite.number}" for rewrite in known_rewrites),
            ]
            predicates = [
                self._is_live_sql(known_rewrites),
                *(
                    [_version_predicate(f">= {starting_version}")]
                    if starting_version
                    else []
                ),
            ]
            return {
                "folders": folders,
                "wanted": " AND ".join(predicates),
                "replaced_by": replaced_by if known_rewrites else -1,
            }

        start = subscribe(
            reader, self.folder, lambda: build_start_position(rewrites)
        ) or build_start_position([])
        if replaced_by != start["replaced_by"] and not (
            reader and replaced_by in reader.numbers("corrected_for")
        ):
            raise StaleReaderError(
                f"rows of {self.folder.path} were replaced; rebuild the table that follows it"
            )
        if reader is None and set(range(starting_version, self.version + 1)) - set(
            appends.numbers("commit")
        ):
            raise VersionGoneError(
                f"appends of {self.folder.path} were removed; only a reader can start without them"
            )
        require_no_missing_files(
            reader,
            build_folder_glob(self._data, start["folders"]),
            lambda: self._tip().files,
        )
        df = stream_folder(
            build_folder_glob(self._data, only or start["folders"]),
            self._stored_schema,
            max_files,
        )
        return df.filter(start["wanted"]).selectExpr(
            *self.schema.names, f"{_ROW_VERSION} AS {VERSION}"
        )

    def read_with_paths(self) -> DataFrame:
        """Read the table, including each row's source ``file_path``."""
        return self._scan(self._rewrites()).selectExpr(
            *self.schema.names, "_metadata.file_path"
        )

    def replace_period(self, df: DataFrame, period: Period) -> None:
        """Overwrite ``period`` with the rows of ``df`` that fall within it, at the current table version."""
        rewrite = self._next_rewrite(period, replaces=True)
        versioned_df = self._conformed(
            df, f"{max(rewrite.tip.version, 0)}L AS _version"
        )
        self._publish_rewrite(
            self._write_rewrite(self._with_month(versioned_df, period)), rewrite
        )

    def remove(self, ids_df: DataFrame, corrected: Folder | None = None) -> None:
        """Delete the rows matching ``ids_df`` by rewriting the table.

        ``corrected`` is a downstream table from which the same rows were already deleted, so its
        stream can continue. All other readers become stale.
        """
        rewrite = self._next_rewrite(ALL_TIME, replaces=True)
        self._compact(
            rewrite,
            TARGET_FILE_BYTES,
            lambda df: df.join(ids_df, self.id_column, "left_anti"),
        )
        if corrected:
            (corrected / f"corrected_for={rewrite.number}").create()

    def compact(
        self, target_file_bytes: int = TARGET_FILE_BYTES, period: Period = ALL_TIME
    ) -> None:
        """Rewrite the rows in ``period`` into as few files per month as the target size allows."""
        self._compact(self._next_rewrite(period), target_file_bytes)

    def compact_appends(
        self,
        target_file_bytes: int = TARGET_FILE_BYTES,
        most_rows: int = MAX_SORTED_ROWS,
    ) -> None:
        """Compact only rows not yet rewritten, so the cost scales with new data rather than table size.

        This runs alongside the streams, so each task, and hence each file, is limited to about ``most_rows`` rows.
        """
        self._compact(
            self._next_rewrite(ALL_TIME)._replace(appends_only=True),
            target_file_bytes,
            most_rows=most_rows,
        )

    def obsolete_folders(self) -> list[Folder]:
        """List folders superseded by an ``ALL_TIME`` compaction. Older streams need them until they have read them."""
        rewrites = self._rewrites()
        last_superseded = _last_superseded_version(rewrites)
        oldest_live = rewrites[-1].number if rewrites else 0
        obsolete_numbers = [
            number
            for number in (self._data / "rewrites").numbers("rewrite")
            if number < oldest_live
        ]
        appends = [
            self._commit(version)
            for version in self._appends.numbers("commit")
            if version <= last_superseded
        ]
        return appends + list(map(self._rewrite_folder, obsolete_numbers))

    def register(self, name: str) -> None:
        """Create or update the catalog view ``name``."""
        rewrites = self._rewrites()
        is_known = f"coalesce({_REWRITE_NUMBER}, -1) <= {rewrites[0].number if rewrites else -1}"
        catalog.create_table(f"{name}_files", self._stored_schema, self._data.create())
        live_rows_sql = (
            f"FROM {name}_files WHERE {is_known} AND {self._is_live_sql(rewrites)}"
        )
        catalog.create_view(
            self.spark, name, f"SELECT {', '.join(self.schema.names)} {live_rows_sql}"
        )

    def _compact(
        self,
        rewrite: _RewriteMetadata,
        target_file_bytes: int,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
        most_rows: float = math.inf,
    ) -> None:
        rewrites = self._rewrites()
        folders = self._live_appends(rewrites, rewrite.tip.version)
        folders += (
            []
            if rewrite.appends_only
            else [self._rewrite_folder(previous.number) for previous in rewrites]
        )
        stored_df = read_folders(self.spark, self._stored_schema, folders)
        live_df = stored_df.filter(self._is_live_sql(rewrites))
        versioned_df = live_df.selectExpr(
            *self._kept_schema.names, f"{_ROW_VERSION} AS _version"
        )
        output_df = self._with_month(filter_rows(versioned_df), rewrite.period)
        # Safe to collect: one row per calendar month.
        rows_per_month = dict(output_df.groupBy("month").count().collect())
        expected_count = sum(rows_per_month.values())
        is_delete = rewrite.replaced_by == rewrite.number
        if not rows_per_month:
            if is_delete:
                self._publish_rewrite(self.folder.draft(), rewrite)
            return
        # Undersized files are acceptable for a delete, so skip a count by attributing all bytes to the remaining rows.
        bytes_per_row = sum(folder.size() for folder in folders) / (
            expected_count if is_delete else stored_df.count()
        )
        files_per_month = {
            month: math.ceil(
                max(count * bytes_per_row / target_file_bytes, count / most_rows)
            )
            for month, count in rows_per_month.items()
        }
        staging_folder = self._write_rewrite(
            self._one_task_per_file(output_df, files_per_month)
        )

        written_count = read_folders(self.spark, self.schema, [staging_folder]).count()
        if written_count != expected_count:
            raise RowCountError(
                f"compaction wrote {written_count} of {expected_count} rows"
            )
        self._publish_rewrite(staging_folder, rewrite)

    def _tip(self) -> CommitMetadata:
        """Return the latest commit, even if it was rewritten and deleted, so versions are never reused."""
        return max(
            super()._tip(), self._last_rewrite().tip, key=lambda commit: commit.version
        )

    def _rewrite_folder(self, number: int) -> Folder:
        return self._data / "rewrites" / f"rewrite={number}"

    def _rewrite(self, number: int) -> _RewriteMetadata:
        metadata = (
            _RewriteMetadata(**self._rewrite_folder(number).read_note())
            if number >= 0
            else _RewriteMetadata()
        )
        return metadata._replace(
            tip=CommitMetadata(*metadata.tip), period=Period(*metadata.period)
        )

    def _last_rewrite(self) -> _RewriteMetadata:
        return self._rewrite(
            max((self._data / "rewrites").numbers("rewrite"), default=-1)
        )

    def _next_rewrite(self, period: Period, replaces: bool = False) -> _RewriteMetadata:
        previous = self._last_rewrite()
        last_commit = self._tip()
        replacement = (
            (previous.number + 1, last_commit.version)
            if replaces
            else (previous.replaced_by, previous.replaced_at)
        )
        return _RewriteMetadata(
            previous.number + 1, last_commit, period, False, *replacement
        )

    def _rewrites(self) -> list[_RewriteMetadata]:
        """List the live rewrites, from the newest back to the most recent full-table rewrite."""
        rewrites, rewrite = [], self._last_rewrite()
        while rewrite.number >= 0:
            rewrites.append(rewrite)
            is_full_rewrite = rewrite.period == ALL_TIME and not rewrite.appends_only
            rewrite = self._rewrite(-1 if is_full_rewrite else rewrite.number - 1)
        return rewrites

    def _live_appends(
        self, rewrites: list[_RewriteMetadata], max_version: float = math.inf
    ) -> list[Folder]:
        last_superseded = _last_superseded_version(rewrites)
        return [
            self._commit(version)
            for version in self._appends.numbers("commit")
            if last_superseded < version <= max_version
        ]

    def _is_live_sql(self, rewrites: list[_RewriteMetadata]) -> str:
        if not rewrites:
            return "true"
        predicates = [
            f"coalesce({_APPEND_VERSION} > {_last_superseded_version(rewrites)}, true)"
        ]
        predicates += [f"coalesce({_REWRITE_NUMBER} >= {rewrites[-1].number}, true)"]
        for rewrite in rewrites:
            if rewrite.period != ALL_TIME:
                is_earlier = f"coalesce({_REWRITE_NUMBER} < {rewrite.number}, {_APPEND_VERSION} <= {rewrite.tip.version})"
                predicates.append(
                    f"NOT ({rewrite.period.contains_sql(self._time)} AND {is_earlier})"
                )
        return " AND ".join(predicates)

    def _scan(self, rewrites: list[_RewriteMetadata]) -> DataFrame:
        folders = self._live_appends(rewrites) + [
            self._rewrite_folder(rewrite.number) for rewrite in rewrites
        ]
        return read_folders(self.spark, self._stored_schema, folders).filter(
            self._is_live_sql(rewrites)
        )

    def _with_month(self, df: DataFrame, period: Period) -> DataFrame:
        month = expr(f"coalesce(year({self._time}) * 100 + month({self._time}), 0)")
        return df.filter(period.contains_sql(self._time)).withColumn("month", month)

    def _one_task_per_file(
        self, df: DataFrame, files_per_month: dict[int, int]
    ) -> DataFrame:
        """Assign each month its own partitions, one per output file, and hash rows across them by ID to avoid skew."""
        cases, num_partitions = [], 0
        for month, num_files in files_per_month.items():
            cases.append(
                f"WHEN {month} THEN {num_partitions} + pmod(hash({self.id_column}), {num_files})"
            )
            num_partitions += num_files
        return df.repartitionById(
            num_partitions, expr(f"CASE month {' '.join(cases)} END")
        )

    def _write_rewrite(self, df: DataFrame) -> Folder:
        staging_folder = self.folder.draft()
        df.sortWithinPartitions("month", expr(self._time)).write.partitionBy(
            "month"
        ).parquet(staging_folder.path)
        return staging_folder

    def _publish_rewrite(
        self, staging_folder: Folder, rewrite: _RewriteMetadata
    ) -> None:
        staging_folder.write_note(rewrite._asdict())
        self._rewrite_folder(rewrite.number).publish(staging_folder)
        self._on_commit()


def _last_superseded_version(rewrites: list[_RewriteMetadata]) -> int:
    """Return the latest append version that is fully superseded by a rewrite, or -1 if there is none."""
    return max(
        (rewrite.tip.version for rewrite in rewrites if rewrite.period == ALL_TIME),
        default=-1,
    )


def _version_predicate(comparison: str) -> str:
    """Build a row version predicate in two parts, so Spark can prune both appended files and rewritten row groups."""
    return f"coalesce({_APPEND_VERSION} {comparison}, true) AND (_version IS NULL OR _version {comparison})"
