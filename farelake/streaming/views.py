"""Base class for materialized views maintained by a streaming query."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.storage.append_table import AppendTable
from farelake.storage.edition_table import SnapshotTable
from farelake.storage.keyed_table import KeyedTable
from farelake.streaming.control import Pace


class MaterializedView(ABC):
    """A stored ``table`` and the stream that maintains it. The checkpoint is stored in the table's folder."""

    table: AppendTable | SnapshotTable | KeyedTable

    @abstractmethod
    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        """Start consuming ``stream_df``, resuming from the checkpoint if one exists."""

    def read(self) -> DataFrame:
        """Return the view as of the last committed batch."""
        return self.table.read()
