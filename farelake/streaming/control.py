"""Helpers to start, backfill, await and stop streaming queries."""

import logging
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from enum import Enum
from itertools import batched
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.session import get_parallelism, temporary_defaults
from farelake.storage.folders import Folder
from farelake.storage.subscriptions import list_unread_commits

log = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Error message substrings indicating that a batch failed because its stream is being stopped.
_CANCELLATION_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "InterruptedException",
    "InterruptedIOException",
)

# For state with one row per trip, where tracking the row count would cost a read for every write.
NO_STATE_ROW_TRACKING = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

BatchHandler = Callable[[DataFrame, int], None]


class BatchInterruptedError(RuntimeError):
    """The stream was stopped mid-batch and will reprocess that batch on restart."""


class StreamableTable(Protocol):
    """A table that can be read as a stream."""

    def read_stream(
        self, max_files: int | None = None, reader: Folder | None = None
    ) -> DataFrame:
        """Stream existing rows, then new ones, for the table in ``reader``, with at most ``max_files`` files per batch."""


class Pace(Enum):
    """Trigger settings that control when a stream runs its micro-batches."""

    LIVE = {"processingTime": "1 second"}
    # Starts a batch as soon as input is available.
    EAGER = {"processingTime": "0 seconds"}
    # Processes all available input, in batches within the source's rate limit, and then terminates.
    ONCE = {"availableNow": True}


def start_stream(
    df: DataFrame,
    name: str,
    table_folder: Folder,
    handler: BatchHandler,
    trigger: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch of ``df``, checkpointing inside the target table's folder.

    The query is named ``<name>@<hash of the folder path>``, so two lakes can run in one session.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id)
        except Py4JJavaError as error:
            if any(marker in str(error) for marker in _CANCELLATION_MARKERS):
                # Drop the Java stack trace: Spark scans it with a regex that causes a stack overflow.
                raise BatchInterruptedError(
                    f"{name} was stopped during batch {batch_id}"
                ) from None
            raise

    writer = (
        df.writeStream.queryName(f"{name}@{zlib.crc32(table_folder.path.encode()):08x}")
        .option("checkpointLocation", get_checkpoint_folder(table_folder, name).path)
        .outputMode(output_mode)
        .trigger(**trigger.value)
        .foreachBatch(run_batch)
    )
    with temporary_defaults(table_folder.spark, _default_settings(table_folder.spark)):
        return writer.start()


def start_with_backfill(
    start_query: Callable[[DataFrame, Pace], StreamingQuery],
    read_stream: Callable[..., DataFrame],
    reader: Folder,
    trigger: Pace,
    max_commits: int | None,
) -> StreamingQuery:
    """Start a stream that requires whole commits, first backfilling its backlog in batches of ``max_commits``.

    Spark's own rate limit counts files and would split commits. A compacted month counts as one commit.
    """
    df = read_stream(reader=reader)
    for commits in (
        list(batched(list_unread_commits(reader), max_commits))[:-1]
        if max_commits
        else ()
    ):
        await_completion(
            start_query(read_stream(reader=reader, only=commits), Pace.ONCE)
        )
    return start_query(df, trigger)


def get_checkpoint_folder(table_folder: Folder, name: str) -> Folder:
    """Return the checkpoint location of the stream ``name`` for the table in ``table_folder``."""
    return table_folder / "progress" / name


def parse_stream_name(query_name: str) -> str:
    """Extract the ``name`` passed to ``start_stream`` from a query name."""
    return query_name.partition("@")[0]


def stop_streams(queries: Iterable[StreamingQuery]) -> dict[str, Exception]:
    """Stop every query, continuing past failures, and return the errors keyed by query name or ID."""
    failures = {}
    for query in queries:
        try:
            query.stop()
        except Exception as error:
            log.warning("could not stop %s: %s", query.name, error)
            failures[query.name or query.id] = error
    return failures


def stop_all_streams(spark: SparkSession) -> dict[str, Exception]:
    """Stop every active stream in the session."""
    return stop_streams(spark.streams.active)


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[list[StreamingQuery]]:
    """Stop ``queries``, and any added to the yielded list, when the block exits."""
    active_queries = list(queries)
    try:
        yield active_queries
    finally:
        stop_streams(active_queries)


def await_completion(*queries: StreamingQuery) -> None:
    """Wait for ``Pace.ONCE`` streams to finish. If one fails, the others are stopped."""
    with running(*queries):
        for query in queries:
            query.awaitTermination()


def process_all_available(*queries: StreamingQuery) -> None:
    """Block until each stream has processed all available input. Pass upstream queries first."""
    for query in queries:
        query.processAllAvailable()


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until one of the streams terminates, and raise its error if it failed."""
    while queries and not any(query.awaitTermination(1) for query in queries):
        pass


def _default_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # The state partition count is fixed on the first run and never coalesced, so size it for one wave of tasks.
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        # State without a watermark outgrows the heap; RocksDB spills it to disk and uploads only the changelog.
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
