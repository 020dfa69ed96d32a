"""Replay stored rows as a stream in their original arrival order."""

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from farelake.schemas import VERSION
from farelake.storage.folders import SMALL_ROW_GROUPS, Folder, stream_folder
from farelake.storage.subscriptions import subscribe
from farelake.storage.workspace import scratch_folder
from farelake.streaming.control import process_all_available, running

DEFAULT_SLICES = 3


class Replay:
    """Stages slices of ``rows`` in ``folder`` and publishes them to a stream one at a time.

    Slice n contains the rows with ``cuts[n - 1] < order <= cuts[n]``; rows above the last boundary
    form a final slice. All slices are written in one pass, so publishing one is just a rename.
    """

    def __init__(self, rows: DataFrame, folder: Folder, order: Column, cuts: list[int]):
        self.schema = rows.schema
        self._held = folder / "held"
        self._released = (folder / "released").create()
        self._waiting = deque(f"slice={index}" for index in range(len(cuts) + 1))
        slice_index = sum(((order > boundary).cast("int") for boundary in cuts), lit(0))
        rows.withColumn("slice", slice_index).write.options(
            **SMALL_ROW_GROUPS
        ).partitionBy("slice").parquet(self._held.path)

    @property
    def remaining(self) -> int:
        """The number of slices not yet published."""
        return len(self._waiting)

    def release(self) -> None:
        """Publish the next slice, if there is one and it is not empty."""
        if (
            self._waiting
            and (staged_slice := self._held / self._waiting.popleft()).exists()
        ):
            (self._released / staged_slice.name).publish(staged_slice)

    def read_stream(
        self, max_files: int | None = None, reader: Folder | None = None
    ) -> DataFrame:
        """Stream the published slices. A slice is never split across batches unless ``max_files`` is set."""
        subscribe(reader, self._released)
        return stream_folder(self._released, self.schema, max_files)


def compute_slice_boundaries(
    rows: DataFrame, order: Column | str = VERSION, num_slices: int = DEFAULT_SLICES
) -> list[int]:
    """Return boundaries that split the distinct integer values of ``order`` into ``num_slices`` roughly equal ranges."""
    quantiles = [index / num_slices for index in range(1, num_slices)]
    boundaries = (
        rows.select(order)
        .toDF("number")
        .distinct()
        .agg(percentile_approx("number", quantiles))
        .first()[0]
    )
    return sorted(set(boundaries or []))


@contextmanager
def replayed(
    rows: DataFrame, order: Column | None = None, cuts: list[int] | None = None
) -> Iterator[Replay]:
    """Yield a temporary ``Replay`` of ``rows``, by default split into a few slices of whole versions."""
    order = col(VERSION) if order is None else order
    with scratch_folder(rows.sparkSession) as folder:
        yield Replay(
            rows,
            folder,
            order,
            compute_slice_boundaries(rows, order) if cuts is None else cuts,
        )


def run_replays(query: StreamingQuery, *replays: Replay) -> StreamingQuery:
    """Publish the replays slice by slice, waiting for ``query`` to process each, then stop the query."""
    with running(query):
        for _ in range(max(1, *(replay.remaining for replay in replays))):
            for replay in replays:
                replay.release()
            process_all_available(query)
    return query
