"""Persist per-batch streaming metrics, for tuning rate limits and monitoring state growth."""

import re
import threading
from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from farelake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from farelake.storage.append_table import AppendTable
from farelake.storage.folders import Folder
from farelake.storage.subscriptions import count_rows_per_file
from farelake.streaming.control import parse_stream_name

_MAX_WAIT_SECONDS = 60

PROGRESS = build_schema(
    stream=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    input_rows=LONG,
    duration_ms=LONG,
    rows_per_second=DOUBLE,
    state_rows=LONG,
    state_bytes=LONG,
    dropped_as_late=LONG,
    source_offset=LONG,
    backlog_rows=LONG,
)


def summarize_progress(progress: StreamingQueryProgress) -> dict:
    """Convert a batch's progress report to a ``PROGRESS`` row, leaving ``backlog_rows`` null."""
    offset_match = re.search(r"logOffset\D+(\d+)", str(progress.sources[0].endOffset))
    return {
        "stream": parse_stream_name(progress.name or str(progress.id)),
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "input_rows": progress.numInputRows,
        "duration_ms": progress.batchDuration,
        "rows_per_second": float(progress.processedRowsPerSecond),
        "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        "state_bytes": sum(state.memoryUsedBytes for state in progress.stateOperators),
        "dropped_as_late": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
        "source_offset": offset_match and int(offset_match[1]),
        "backlog_rows": None,
    }


def get_state_metrics(query: StreamingQuery) -> dict[str, int]:
    """Return the current state row count and the number of groups dropped by the watermark in recent batches."""
    batches = [summarize_progress(progress) for progress in query.recentProgress]
    return {
        "state_rows": batches[-1]["state_rows"] if batches else 0,
        "dropped_as_late": sum(batch["dropped_as_late"] for batch in batches),
    }


class ProgressLog(StreamingQueryListener):
    """Listener that, within a ``with`` block, writes batch metrics for the session's streams to a table.

    ``readers`` maps the names of streams that consume a layer to the folders of their target tables.
    For these streams, ``backlog_rows`` is the number of unread rows in the source layer when a batch ended.
    """

    def __init__(
        self,
        folder: Folder,
        readers: dict[str, Folder] | None = None,
        flush_every: int = 500,
    ):
        self.table = AppendTable(folder, PROGRESS)
        self.readers = readers or {}
        self.flush_every = flush_every
        self._spark: SparkSession = folder.spark
        self._unwritten: list[dict] = []
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)
        self._lock = threading.Lock()

    def __enter__(self) -> "ProgressLog":
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        # Listener events are asynchronous, so wait for the final reports of terminated queries.
        active_run_ids = {str(query.runId) for query in self._spark.streams.active}
        for run_id in set(self._ended) - active_run_ids:
            self._end_of(run_id).wait(_MAX_WAIT_SECONDS)
        self._spark.streams.removeListener(self)
        self.flush()

    def onQueryStarted(self, event) -> None:
        self._end_of(event.runId)

    def onQueryProgress(self, event) -> None:
        with self._lock:
            self._unwritten.append(summarize_progress(event.progress))
            should_flush = len(self._unwritten) >= self.flush_every
        if should_flush:
            self.flush()

    def onQueryTerminated(self, event) -> None:
        self._end_of(event.runId).set()

    def flush(self) -> None:
        """Append the buffered progress reports to the table."""
        with self._lock:
            for stream_name, reader_folder in self.readers.items():
                _add_backlogs(
                    [
                        batch
                        for batch in self._unwritten
                        if batch["stream"] == stream_name
                    ],
                    reader_folder,
                )
            if self._unwritten:
                self.table.append(
                    self._spark.createDataFrame(self._unwritten, PROGRESS).coalesce(1),
                    "listener",
                )
                self._unwritten = []

    def read(self) -> DataFrame:
        """Return the persisted progress log."""
        return self.table.read()

    def _end_of(self, run_id) -> threading.Event:
        with self._lock:
            return self._ended[str(run_id)]


def _add_backlogs(reports: list[dict], reader_folder: Folder) -> None:
    """Set each batch's ``backlog_rows`` to the row count of files written but not yet read when it ended."""
    batches = [batch for batch in reports if batch["source_offset"] is not None]
    if not batches:
        return
    file_row_counts = count_rows_per_file(
        reader_folder, unread_at=min(batch["source_offset"] for batch in batches)
    )
    backlog_exprs = []
    for batch in batches:
        end_ms = int(1000 * batch["started_at"].timestamp()) + batch["duration_ms"]
        is_pending = f"unix_millis(modificationTime) <= {end_ms} AND coalesce(offset > {batch['source_offset']}, true)"
        backlog_exprs.append(
            expr(f"coalesce(sum(count) FILTER (WHERE {is_pending}), 0)")
        )
    for batch, backlog in zip(
        batches, file_row_counts.agg(*backlog_exprs).first(), strict=True
    ):
        batch["backlog_rows"] = backlog
