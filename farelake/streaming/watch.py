"""Data quality streams for ingestion: quarantined trips and dead-letter messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.operators import intake, layers
from farelake.operators.layers import DEFAULT_BOUNDS, PickupBounds
from farelake.schemas import BRONZE, MESSAGE, STRING, build_schema
from farelake.storage.append_table import AppendTable
from farelake.storage.folders import Folder
from farelake.streaming.control import Pace
from farelake.streaming.sinks import append_to
from farelake.streaming.views import MaterializedView


class Quarantine(MaterializedView):
    """Bronze rows rejected by silver, stored in full with the rejection reason so they can be replayed."""

    def __init__(
        self, folder: Folder, zones: DataFrame, bounds: PickupBounds = DEFAULT_BOUNDS
    ):
        self.table = AppendTable(folder, build_schema(BRONZE, reason=STRING))
        self.zones = zones
        self.bounds = bounds

    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        return append_to(
            layers.silver_rejects(stream_df, self.zones, self.bounds),
            self.table,
            "quarantine",
            trigger,
        )

    def recoverable(self, zones: DataFrame) -> DataFrame:
        """Return the quarantined trips that are valid against the given ``zones`` snapshot, as silver rows."""
        return layers.to_silver(self.read().drop("reason"), zones, self.bounds)


class DeadLetters(MaterializedView):
    """Messages with an undecodable value or an incorrect key, stored with their original bytes."""

    def __init__(self, folder: Folder):
        self.table = AppendTable(folder, build_schema(MESSAGE, reason=STRING))

    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        return append_to(
            intake.invalid_messages(stream_df), self.table, "dead_letters", trigger
        )
