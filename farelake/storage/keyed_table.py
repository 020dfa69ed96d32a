"""Merge-on-read tables with one current row per key."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, greatest, lit, xxhash64
from pyspark.sql.types import StructType

from farelake.operators import versions
from farelake.operators.frames import join_null_safe
from farelake.operators.versions import DELETED
from farelake.schemas import BOOLEAN, INT, VERSION, VERSIONED, build_schema
from farelake.session import get_partition_count
from farelake.storage import catalog
from farelake.storage.folders import Folder, partition_value_sql, read_folders
from farelake.storage.subscriptions import VersionGoneError
from farelake.storage.workspace import materialize, scratch_folder

COMPACTION_INTERVAL = 50
# With this many merges on top of the base, opening their files costs more than any compaction.
MAX_MERGES = 1_000


class ConflictingUpdateError(ValueError):
    """Raised when a merge would give a key two different rows in the same version."""


class VersionManifest(NamedTuple):
    """The base snapshot and subsequent merges that make up a table version, each identified by its last version."""

    base: int | None
    merges: list[int]

    @property
    def version(self) -> int | None:
        return self.merges[-1] if self.merges else self.base


class KeyedTable:
    """A table stored as merges under ``data/merges/through=<version>``, periodically compacted into ``data/bases``.

    A merge writes only its input rows, so its cost scales with the batch size rather than the table size.
    A read selects the latest row per key from the latest base snapshot and subsequent merges. Every
    ``compact_every`` merges, compaction runs if those merges total at least half the size of the base.
    Key comparisons are null-safe.

    If one of the keys is set as ``time_column``, bases are partitioned by day and merges are sorted by day.
    A lookup then reads only the requested days, however far apart they are. ``on_commit`` is
    called once a change is visible.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: list[str],
        time_column: str | None = None,
        compact_every: int = COMPACTION_INTERVAL,
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.values = [name for name in schema.names if name not in keys]
        self.time_column = time_column
        self.compact_every = compact_every
        self.spark = folder.spark
        self._on_commit = on_commit
        self._stored_schema = build_schema(schema, VERSIONED, **{DELETED: BOOLEAN})
        self._merges = folder / "data" / "merges"
        self._bases = folder / "data" / "bases"

    @property
    def version(self) -> int | None:
        """The latest version, or None before the first merge."""
        return self._commits().version

    @property
    def writers(self) -> set[str]:
        """The names of the streams that have merged into the table."""
        return set(self._note(self._commits())["batches"])

    def has_batch(self, writer: str, batch_id: int) -> bool:
        """Return whether a stream's micro-batch has already been merged."""
        return batch_id <= self._note(self._commits())["batches"].get(writer, -1)

    def merge(
        self, updates: DataFrame, writer: str | None = None, batch_id: int = 0
    ) -> None:
        """Upsert ``updates`` by key as a single new version.

        Columns are matched by name, and a row with ``_deleted`` set to true deletes its key. Identical
        rows are deduplicated; conflicting rows for one key are rejected. Streams pass their name and
        batch ID so that micro-batches that were already merged are skipped.
        """
        manifest = self._commits()
        metadata = self._note(manifest)
        if writer is not None:
            if batch_id <= metadata["batches"].get(writer, -1):
                return
            metadata["batches"][writer] = batch_id
        version = 0 if manifest.version is None else manifest.version + 1
        with self._merging(manifest, version, metadata) as staging_dir:
            self._write_merge(
                self._conformed(updates.withColumn(VERSION, lit(version))),
                manifest,
                staging_dir,
            )

    def correct(self, current_df: DataFrame, desired_df: DataFrame) -> None:
        """Merge the diff from ``current_df`` to ``desired_df`` as one version. Skip the commit if they match."""
        current_df = current_df.select(self.schema.names)
        desired_df = desired_df.select(self.schema.names)
        deleted_df = join_null_safe(
            current_df, desired_df.select(self.keys), self.keys, "left_anti"
        )
        with scratch_folder(self.spark) as scratch_dir:
            changes_df = desired_df.subtract(current_df).unionByName(
                deleted_df.withColumn(DELETED, lit(True)), True
            )
            if not (updates := materialize(changes_df, scratch_dir)).isEmpty():
                self.merge(updates)

    def restore(self, version: int) -> None:
        """Restore the table to ``version`` by committing a new version. The reverted versions remain readable."""
        self.correct(self.read(), self.read(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self.read_versioned(version).drop(VERSION)

    def read_versioned(self, version: int | None = None) -> DataFrame:
        """Like ``read``, but include each row's commit version."""
        manifest = self._commits(version)
        if version is not None and version != manifest.base:
            self._require_merges_from(0 if manifest.base is None else manifest.base + 1)
        stored_df = self._stored_rows(manifest)
        return self._latest(
            stored_df if version is None else stored_df.filter(col(VERSION) <= version)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on whichever key columns it contains."""
        manifest = self._commits()
        keys = [key for key in self.keys if key in keys_df.columns]
        can_prune_days = self.time_column in keys and manifest.version is not None
        stored_df = self._stored_rows(
            manifest, keys_df.agg(self._days()).first()[0] if can_prune_days else None
        )
        return self._latest(
            join_null_safe(stored_df, keys_df.selectExpr(*keys), keys, "left_semi")
        ).drop(VERSION)

    def history(self) -> DataFrame:
        """Return all retained rows: base rows tagged with the base's version, and later rows as they were merged."""
        manifest = self._commits()
        return self._stored_rows(manifest).withColumn(
            VERSION, greatest(VERSION, lit(manifest.base))
        )

    def compact(self, version: int | None = None) -> None:
        """Compact versions up to ``version`` (default: all) into one base without affecting readers or writers."""
        manifest = self._commits()
        if manifest.version is None:
            return
        version = (
            manifest.version if version is None else min(version, manifest.version)
        )
        if manifest.base is not None and manifest.base >= version:
            return
        staging_dir = self.folder.draft()
        base_df = self.read_versioned(version).withColumns(
            {DELETED: lit(False), "day": self._day()}
        )
        if self.time_column:
            # Range partitioning writes one file for a low-volume day and splits a high-volume day across tasks.
            base_df = base_df.repartitionByRange(
                get_partition_count(self.spark), "day", xxhash64(*self.keys)
            )
        base_df.write.partitionBy("day").parquet(staging_dir.path)
        staging_dir.write_note(self._note(manifest))
        (self._bases / f"through={version}").publish(staging_dir)
        self._on_commit()

    def obsolete_folders(self) -> list[Folder]:
        """Return the folders that are only needed to read versions up to the latest base."""
        bases = self._bases.numbers("through")
        merges = [
            number
            for number in self._merges.numbers("through")
            if bases and number <= bases[-1]
        ]
        return self._folders(self._bases, bases[:-1]) + self._folders(
            self._merges, merges
        )

    def register(self, name: str) -> None:
        """Create or refresh the view ``name`` over the current rows."""
        catalog.create_table(
            f"{name}_merges", self._merge_schema(), self._merges.create()
        )
        history_sql = (
            f"SELECT {', '.join(self._stored_schema.names)} FROM {name}_merges"
        )
        if (base := self._commits().base) is not None:
            catalog.create_table(f"{name}_bases", self._stored_schema, self._bases)
            history_sql += f""" WHERE {partition_value_sql("merges/through")} > {base}
                UNION ALL SELECT * FROM {name}_bases WHERE {partition_value_sql("bases/through")} = {base}"""
        latest_sql = versions.build_latest_rows_query(
            f"({history_sql})", self.keys, [*self.schema.names, DELETED]
        )
        catalog.create_view(
            self.spark,
            name,
            f"SELECT * EXCEPT ({DELETED}) FROM ({latest_sql}) WHERE NOT {DELETED}",
        )

    def _merge_schema(self) -> StructType:
        return self._stored_schema

    def _commits(self, version: int | None = None) -> VersionManifest:
        """Return the manifest of the folders needed to read ``version``, which defaults to the latest."""
        bases = [
            number
            for number in self._bases.numbers("through")
            if version is None or number <= version
        ]
        base, merges = max(bases, default=None), []
        for number in self._merges.numbers("through"):
            if base is None or number > base:
                merges.append(number)
            if version is not None and number >= version:
                break
        return VersionManifest(base, merges)

    def _note(self, manifest: VersionManifest) -> dict:
        """Return the cumulative commit metadata: each stream's last batch ID and the file count across all merges."""
        if manifest.version is None:
            return {"batches": {}, "files": 0}
        return (
            (self._merges if manifest.merges else self._bases)
            / f"through={manifest.version}"
        ).read_note()

    def _removed_through(self) -> int | None:
        """Return the last version whose merge was deleted. Each merge's metadata records the preceding version."""
        oldest = self._folders(self._merges, self._merges.numbers("through")[:1])
        return oldest[0].read_note()["after"] if oldest else self.version

    def _require_merges_from(self, version: int) -> None:
        """Raise if any merge from ``version`` onward has expired, to avoid returning incomplete results."""
        if (
            last_expired := self._removed_through()
        ) is not None and version <= last_expired:
            raise VersionGoneError(
                f"{self.folder.path} no longer holds the versions up to {last_expired}"
            )

    def _day(self) -> Column:
        return expr(f"coalesce(unix_date(date({self.time_column or 'NULL'})), 0)")

    def _days(self) -> Column:
        """Return an aggregate that collects the distinct days. Its size is bounded by the date range."""
        return collect_set(self._day())

    def _stored_rows(
        self, manifest: VersionManifest, days: Collection[int] | None = None
    ) -> DataFrame:
        merge_dirs = self._folders(self._merges, manifest.merges)
        merged_df = read_folders(
            self.spark, build_schema(self._stored_schema, _day=INT), merge_dirs
        )
        if days is not None:
            merged_df = merged_df.filter(
                f"_day IN ({', '.join(map(str, days)) or 'NULL'})"
            )
        if manifest.base is None:
            return merged_df.drop("_day")
        base = self._bases / f"through={manifest.base}"
        folders = (
            [base]
            if days is None
            else [base / f"day={day}" for day in set(days) & set(base.numbers("day"))]
        )
        incremental_df = merged_df.filter(col(VERSION) > manifest.base).drop("_day")
        return read_folders(self.spark, self._stored_schema, folders).unionByName(
            incremental_df
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        dtypes = {
            field.name: field.dataType.simpleString()
            for field in build_schema(self.schema, VERSIONED)
        }
        deleted = (
            f"{DELETED if DELETED in df.columns else 'false'} <=> true AS {DELETED}"
        )
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in dtypes.items()
            ),
            deleted,
        )

    def _write_merge(
        self, rows: DataFrame, manifest: VersionManifest, staging_dir: Folder
    ) -> None:
        self._write(versions.deduplicate_by_key(rows, self.keys), staging_dir)

    def _write(self, rows: DataFrame, staging_dir: Folder) -> None:
        df = rows.withColumn("_day", self._day())
        (
            df.sortWithinPartitions(self.time_column) if self.time_column else df
        ).write.parquet(staging_dir.path)

    @contextmanager
    def _merging(
        self, manifest: VersionManifest, version: int, metadata: dict
    ) -> Iterator[Folder]:
        """Yield a staging folder, then commit it as the merge ending at ``version``."""
        staged = self.folder.draft()
        try:
            yield staged
        except PySparkException as error:
            if versions.CONFLICT_MESSAGE in str(error):
                raise ConflictingUpdateError(str(error)) from error
            raise
        staged.write_note(
            metadata
            | {
                "files": metadata["files"] + staged.count_files(),
                "after": manifest.version,
            }
        )
        (self._merges / f"through={version}").publish(staged)
        self._on_commit()
        if self._is_compaction_due(
            VersionManifest(manifest.base, [*manifest.merges, version])
        ):
            self.compact()

    def _is_compaction_due(self, manifest: VersionManifest) -> bool:
        if len(manifest.merges) % self.compact_every:
            return False
        if manifest.base is None or len(manifest.merges) >= MAX_MERGES:
            return True
        merged_bytes = sum(
            folder.size() for folder in self._folders(self._merges, manifest.merges)
        )
        return 2 * merged_bytes >= (self._bases / f"through={manifest.base}").size()

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_df = versions.latest(df, self.keys, [*self.values, DELETED])
        return latest_df.filter(~col(DELETED)).select(*self.schema.names, VERSION)

    @staticmethod
    def _folders(parent: Folder, version_numbers: list[int]) -> list[Folder]:
        return [parent / f"through={number}" for number in version_numbers]
