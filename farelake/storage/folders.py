"""File system operations for table storage, using the session's Hadoop configuration."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A micro-batch has only a few files. Small row groups let Spark split them across all cores.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 * 1024 * 1024}

# By default, a file stream skips files over a week older than the newest one, which can include restored files.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_METADATA_FILE = "_note.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer published the same commit first."""


class Folder:
    """A path on any file system that Spark can access.

    Publishing relies on an atomic directory rename, as Spark's streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._path))

    def create(self) -> "Folder":
        if not self.exists():
            self._fs.mkdirs(self._path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list["Folder"]:
        """List the child files and folders whose names need no escaping."""
        return [self / name for name in self._names(r"([\w.=-]+)")]

    def labels(self, prefix: str) -> list[str]:
        """Return the partition values of the children named ``<prefix>=<value>``."""
        return self._names(rf"{prefix}=([\w.-]+)")

    def numbers(self, prefix: str) -> list[int]:
        """Return the integer partition values of the children named ``<prefix>=<number>``, in ascending order."""
        return sorted(int(value) for value in self.labels(prefix))

    def list_files(self) -> DataFrame:
        """Return the ``path`` and ``modificationTime`` of each data file under the folder or glob pattern."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return files_df.selectExpr("_metadata.file_path AS path", "modificationTime")

    def count_files(self) -> int:
        """Count the data files under the folder or glob pattern without running a Spark job."""
        return len(read_folders(self.spark, StructType(), [self])._jdf.inputFiles())

    @contextmanager
    def scratch(self) -> Iterator["Scratch"]:
        """Create a temporary subfolder and delete it on exit."""
        scratch_dir = Scratch(self)
        try:
            yield scratch_dir
        finally:
            scratch_dir.remove(scratch_dir)

    def draft(self) -> "Folder":
        """Return a unique staging path for a commit. The leading underscore hides it from Spark's readers."""
        return self / "_drafts" / f"_{uuid.uuid4().hex}"

    def publish(self, staging_dir: "Folder") -> None:
        """Atomically rename ``staging_dir`` to this path. If another writer committed first, the data stays staged."""
        self._fs.mkdirs(self._path.getParent())
        if not self.exists() and self._fs.rename(staging_dir._path, self._path):
            # If the target was created concurrently, the rename nests the staging folder inside it.
            if not (nested_dir := self / staging_dir.name).exists():
                return
            self._fs.rename(nested_dir._path, staging_dir._path)
        if not self.exists():
            raise OSError(f"could not rename {staging_dir.path} to {self.path}")
        raise ConcurrentWriteError(f"{self.path} was published by another writer")

    def take_parts(self, source_dir: "Scratch") -> None:
        """Move part files partitioned by one column here, under unique names ending in their partition folder name."""
        parts = self._listing(
            self._fs.globStatus((source_dir / "*=*" / "part-*")._path)
        )
        hadoop_path = self._java("org.apache.hadoop.fs.Path")
        prefix = uuid.uuid4().hex[:12]
        for index, part in enumerate(
            f",{parts[1:-1]}".split(f",{source_dir.uri}/")[1:]
        ):
            source = source_dir / part
            target = self / f"{prefix}-{index}.{part.partition('/')[0]}"
            if not self._fs.rename(hadoop_path(source.path), hadoop_path(target.path)):
                raise OSError(f"could not rename {source.path} to {target.path}")

    def write_note(self, metadata: dict) -> None:
        """Write a small JSON metadata file alongside the staged data files."""
        stream = self._fs.create((self / _METADATA_FILE)._path, True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self) -> dict:
        return json.loads((self / _METADATA_FILE).read_text())

    def read_text(self) -> str:
        """Read the small file at this path as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def _names(self, pattern: str) -> list[str]:
        if not self.exists():
            return []
        return re.findall(
            rf"/{pattern}(?:,[\w+.-]+:/|}}$)",
            self._listing(self._fs.listStatus(self._path)),
        )

    def _listing(self, statuses) -> str:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the whole listing in one Py4J call; one call per child is slow with thousands of entries.
        return self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class Scratch(Folder):
    """A uniquely named temporary folder. Only these folders and their contents are ever deleted."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/scratch_{uuid.uuid4().hex}")
        self.create()

    def remove(self, target: Folder) -> None:
        """Recursively delete ``target``, which must be this folder or one inside it."""
        if not f"{target.uri}/".startswith(f"{self.uri}/"):
            raise ValueError(f"{target.path} lies outside {self.path}")
        self._fs.delete(target._path, True)


def partition_value_sql(prefix: str) -> str:
    """Build SQL that extracts the number from ``<prefix>=<number>`` in a row's file path, or null if absent.

    Spark never opens files pruned by a filter on this expression alone, so they may safely be missing.
    """
    suffix_sql = f"substring_index(_metadata.file_path, '/{prefix}=', -1)"
    return f"IF(contains(_metadata.file_path, '/{prefix}='), bigint(substring_index({suffix_sql}, '/', 1)), NULL)"


def read_folders(
    spark: SparkSession, schema: StructType, folders: list[Folder]
) -> DataFrame:
    """Read all Parquet files under ``folders``, returning an empty DataFrame if there are none."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*(folder.path for folder in folders))


def stream_folder(
    folder: Folder, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files under ``folder``, oldest first."""
    reader = folder.spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder.path)
