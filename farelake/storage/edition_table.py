"""Small tables that are fully replaced on each write."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.storage import catalog
from farelake.storage.folders import Folder, read_folders


class SnapshotTable:
    """Snapshots under ``data/edition=<number>``. Readers see the latest; ``on_commit`` runs after each commit."""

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

    @property
    def edition(self) -> int:
        """The latest snapshot number, or -1 before the first write."""
        return max(self._data.numbers("edition"), default=-1)

    def replace(self, df: DataFrame, edition: int | None = None) -> None:
        """Replace the table's contents with ``df`` as snapshot ``edition``, which defaults to the next number."""
        edition = self.edition + 1 if edition is None else edition
        staging_dir = self.folder.draft()
        df.to(self.schema).write.parquet(staging_dir.path)
        (self._data / f"edition={edition}").publish(staging_dir)
        self._on_commit()

    def read(self) -> DataFrame:
        """Read the latest snapshot. The result stays pinned to it, even in a stream that runs past later commits."""
        return read_folders(self.spark, self.schema, [self._newest()])

    def obsolete_folders(self) -> list[Folder]:
        """Return the folders of all snapshots except the latest."""
        return [
            self._data / f"edition={number}"
            for number in self._data.numbers("edition")[:-1]
        ]

    def register(self, name: str) -> None:
        """Register the latest snapshot in the catalog as the table ``name``."""
        catalog.create_table(name, self.schema, self._newest())

    def _newest(self) -> Folder:
        return (self._data / f"edition={self.edition}").create()
