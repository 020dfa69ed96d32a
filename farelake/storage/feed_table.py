"""Keyed tables with a change data feed for batch and streaming reads."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, now, xxhash64
from pyspark.sql.types import StructType

from farelake.operators import versions
from farelake.operators.versions import DELETED
from farelake.schemas import DOUBLE, TIMESTAMP, VERSION, build_schema
from farelake.storage import catalog
from farelake.storage.folders import Folder, stream_folder, read_folders
from farelake.storage.keyed_table import (
    VersionManifest,
    ConflictingUpdateError,
    KeyedTable,
)
from farelake.storage.subscriptions import (
    build_folder_glob,
    require_no_missing_files,
    subscribe,
)
from farelake.storage.workspace import cached

# Change feed column holding the time at which each change's merge was written.
COMMIT_TIME = "_commit_timestamp"

# Merges of up to this many rows broadcast their key hashes (eight bytes each).
MOST_BROADCAST_KEYS = 250_000


class _MergeStats(NamedTuple):
    """The row count, minimum and maximum version, and distinct days of a merge."""

    rows: int
    first_version: int | None
    last_version: int | None
    days: list[int]


class ChangeFeedTable(KeyedTable):
    """A keyed table that stores each merged row together with its previous values.

    Finding those values costs one lookup per merge, limited to the affected days. In return, batch
    and streaming readers of the change feed need no shuffle and no state.
    """

    def merge_versions(self, updates: DataFrame) -> None:
        """Merge stored rows that have their own ``commit_version``. One commit can span any number of versions.

        Replayed rows are deduplicated, so the merge is idempotent. Any other row for an already
        committed version causes the whole merge to be rejected.
        """
        manifest = self._commits()
        conformed_df = self._conformed(updates)
        stats = self._extent(conformed_df)
        if not stats.rows:
            return
        if manifest.version is not None and stats.first_version <= manifest.version:
            self._require_replays(
                conformed_df.filter(col(VERSION) <= manifest.version),
                stats.first_version,
            )
        if manifest.version is None or stats.last_version > manifest.version:
            new_df = self._after(manifest, conformed_df)
            with self._merging(
                manifest, stats.last_version, self._note(manifest)
            ) as staging_dir:
                history = self._stored_near(new_df, stats, manifest).unionByName(
                    self._uncrowded(new_df, stats)
                )
                self._write_linked(history, stats, manifest, staging_dir)

    def changes(self, starting_version: int = 0) -> DataFrame:
        """Return inserts, deletes, and update preimages and postimages from ``starting_version`` onward."""
        return self._images(self._merged_from(starting_version), starting_version)

    def change_stream(
        self,
        starting_version: int = 0,
        reader: Folder | None = None,
        only: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``changes`` as a stream. Each micro-batch contains complete versions, in order.

        ``reader`` is the folder of the stream's sink table. Restarts reuse the ``starting_version``
        of the first run. Starting or restarting fails if any unread versions have expired.
        ``only`` restricts the stream to a subset of ``list_unread_commits``.
        """

        def resolve_start_offset() -> dict:
            self._require_merges_from(starting_version)
            return {"version": starting_version}

        start_offset = (
            subscribe(reader, self.folder, resolve_start_offset)
            or resolve_start_offset()
        )
        require_no_missing_files(
            reader, self._merges.create(), lambda: self._note(self._commits())["files"]
        )
        source_dir = (
            build_folder_glob(self.folder / "data", only) if only else self._merges
        )
        return self._images(
            stream_folder(source_dir, self._merge_schema()), start_offset["version"]
        )

    def register(self, name: str) -> None:
        """Register the table and its change feed view ``<name>_changes``. Querying expired versions fails."""
        super().register(name)
        feed_sql = f"SELECT {', '.join(self._change_columns())} FROM {name}_merges"
        if (last_expired := self._removed_through()) is not None:
            error_sql = f"explode(array(string(raise_error('the changes up to version {last_expired} were removed'))))"
            feed_sql += f" UNION ALL SELECT {'NULL, ' * len(self.schema)}{error_sql}, {last_expired}, NULL FROM range(1)"
        catalog.create_view(self.spark, f"{name}_changes", feed_sql)

    def _merge_schema(self) -> StructType:
        previous_schema = StructType(
            [self._stored_schema[name] for name in (*self.values, DELETED)]
        )
        return build_schema(
            self._stored_schema,
            **{versions.PREVIOUS: previous_schema, COMMIT_TIME: TIMESTAMP},
        )

    def _change_columns(self) -> list[str]:
        return [*versions.build_change_feed_exprs(self.keys, self.values), COMMIT_TIME]

    def _merged_from(self, version: int) -> DataFrame:
        self._require_merges_from(version)
        merges = [
            number for number in self._merges.numbers("through") if number >= version
        ]
        return read_folders(
            self.spark, self._merge_schema(), self._folders(self._merges, merges)
        )

    def _require_replays(self, rows: DataFrame, first_version: int) -> None:
        if unmatched := rows.subtract(
            self._merged_from(first_version).select(rows.columns)
        ).first():
            raise ConflictingUpdateError(
                f"version {unmatched[VERSION]} is closed and does not hold {unmatched}"
            )

    def _images(self, rows: DataFrame, starting_version: int) -> DataFrame:
        return rows.filter(col(VERSION) >= starting_version).selectExpr(
            self._change_columns()
        )

    def _write_merge(
        self, rows: DataFrame, manifest: VersionManifest, staging_dir: Folder
    ) -> None:
        with cached(rows):
            stats = self._extent(rows)
            # Put stored rows first so the table's session runs the plan; a streaming session may have AQE disabled.
            self._write_linked(
                self._stored_near(rows, stats, manifest).unionByName(rows),
                stats,
                manifest,
                staging_dir,
            )

    def _uncrowded(self, rows: DataFrame, stats: _MergeStats) -> DataFrame:
        """Deduplicate ``rows`` up front only if replayed rows could cause task skew.

        ``add_previous_values`` already drops duplicates, so the extra shuffle is otherwise unnecessary.
        All rows of a key share a timestamp, so the largest count per timestamp bounds the count per key.
        """
        limit = versions.VERSIONS_PER_BLOCK
        skewed_df = (
            rows.groupBy(self.time_column or lit(None))
            .count()
            .filter(col("count") > limit)
        )
        if stats.rows > limit and not skewed_df.isEmpty():
            return rows.distinct()
        # Adding zero normalizes -0.0 to 0.0, as ``distinct`` does.
        return rows.withColumns(
            {
                field.name: rows[field.name] + 0
                for field in rows.schema
                if field.dataType == DOUBLE
            }
        )

    def _stored_near(
        self, rows: DataFrame, stats: _MergeStats, manifest: VersionManifest
    ) -> DataFrame:
        """Return the stored rows that ``rows`` replace, plus any same-day rows that only a shuffle could exclude."""
        stored = self._stored_rows(manifest, stats.days)
        if manifest.version is None or stats.rows > MOST_BROADCAST_KEYS:
            return stored
        key_hash = xxhash64(*self.keys)
        return stored.join(
            broadcast(rows.select(key_hash.alias("_hash"))),
            key_hash == col("_hash"),
            "left_semi",
        )

    def _write_linked(
        self,
        history: DataFrame,
        stats: _MergeStats,
        manifest: VersionManifest,
        target: Folder,
    ) -> None:
        """Write the new rows of ``history``, each with the values from its key's previous version."""
        # The base has one row per key, so only later versions can cause key skew.
        version_block = versions.version_block_for_range(
            manifest.base or 0, stats.last_version
        )
        # Put the time column first so that sorting by key also matches the output files' sort order.
        keys = sorted(self.keys, key=lambda key: key != self.time_column)
        with_previous_df = versions.add_previous_values(
            history, keys, [*self.values, DELETED], version_block
        )
        self._write(
            self._after(manifest, with_previous_df).withColumn(COMMIT_TIME, now()),
            target,
        )

    def _extent(self, rows: DataFrame) -> _MergeStats:
        return _MergeStats(
            *rows.agg(count("*"), F.min(VERSION), F.max(VERSION), self._days()).first()
        )

    @staticmethod
    def _after(manifest: VersionManifest, rows: DataFrame) -> DataFrame:
        return (
            rows
            if manifest.version is None
            else rows.filter(col(VERSION) > manifest.version)
        )
