"""Exactly-once sinks. A batch that Spark replays after a crash is detected by its batch ID.

A ``transform`` converts each batch into the rows to write. Every action on a batch recomputes it, so a
transform may evaluate it more than once only if the stream is stateless.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.storage.append_table import AppendTable
from farelake.storage.edition_table import SnapshotTable
from farelake.storage.keyed_table import KeyedTable
from farelake.storage.subscriptions import StaleReaderError
from farelake.storage.workspace import cached
from farelake.streaming.control import BatchHandler, Pace, start_stream

BatchTransform = Callable[[DataFrame], DataFrame]


def sql_transform(query: str, **parameters) -> BatchTransform:
    """Build a batch transform from SQL. ``query`` references the batch as ``{batch}`` and parameters as ``:name``."""
    return lambda batch_df: batch_df.sparkSession.sql(query, parameters, batch=batch_df)


def append_to(
    stream_df: DataFrame,
    table: AppendTable,
    name: str,
    trigger: Pace,
    transform: BatchTransform | None = None,
) -> StreamingQuery:
    """Append each batch of ``stream_df`` to ``table``, applying ``transform`` first if given."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(transform(batch_df) if transform else batch_df, name, batch_id)

    return start_stream(
        stream_df,
        name,
        table.folder,
        _make_idempotent_handler(append_batch, table, name),
        trigger,
    )


def merge_into(
    stream_df: DataFrame,
    table: KeyedTable,
    name: str,
    trigger: Pace,
    transform: BatchTransform | None = None,
    after_merge: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Upsert each batch's changed rows, after an optional ``transform`` that may also read the target table.

    ``after_merge`` is called with the batch ID once a new merge is visible to readers.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(transform(batch_df) if transform else batch_df, name, batch_id)
        if after_merge:
            after_merge(batch_id)

    return _start_merge_stream(stream_df, table, name, trigger, merge_batch)


def accumulate_into(
    stream_df: DataFrame,
    table: KeyedTable,
    name: str,
    trigger: Pace,
    transform: BatchTransform,
) -> StreamingQuery:
    """Apply ``transform`` to each batch and add the resulting increments to the stored values by key."""

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(transform(batch_df)) as increments:
            combined = table.lookup(increments).unionByName(increments)
            totals = combined.groupBy(table.keys).agg(
                *(F.sum(column).alias(column) for column in table.values)
            )
            table.merge(totals, name, batch_id)

    return _start_merge_stream(stream_df, table, name, trigger, accumulate_batch)


def fold_into(
    stream_df: DataFrame,
    table: SnapshotTable,
    name: str,
    trigger: Pace,
    transform: BatchTransform,
) -> StreamingQuery:
    """Overwrite a small table on each batch with the result of ``transform``, which combines the batch and the table."""

    def fold_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.edition:
            _drain_batch(batch_df)
        else:
            table.replace(transform(batch_df), batch_id)

    return start_stream(stream_df, name, table.folder, fold_batch, trigger)


def _start_merge_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    name: str,
    trigger: Pace,
    write_batch: BatchHandler,
) -> StreamingQuery:
    """Start the table's only writer. A second stream would lack the first one's offsets and overwrite its totals."""
    if other_writers := table.writers - {name}:
        raise StaleReaderError(
            f"{table.folder.path} is kept by the stream {other_writers.pop()}; rebuild it to use {name}"
        )
    return start_stream(
        stream_df,
        name,
        table.folder,
        _make_idempotent_handler(write_batch, table, name),
        trigger,
        "update",
    )


def _make_idempotent_handler(
    write_batch: BatchHandler, table: AppendTable | KeyedTable, name: str
) -> BatchHandler:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(name, batch_id):
            _drain_batch(batch_df)
        else:
            write_batch(batch_df, batch_id)

    return handle_batch


def _drain_batch(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink, since state is updated only when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()
