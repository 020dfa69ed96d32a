"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int, key: str | None = None
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of about ``target_rows`` rows without splitting a run of equal ``key`` values."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), target_rows):
            buffered.append(batch.slice(offset, target_rows))
            if sum(map(len, buffered)) >= target_rows:
                table = pa.Table.from_batches(buffered)
                split_index = (
                    run_starts(table[key].to_numpy())[-1] if key else len(table)
                )
                buffered = table.slice(split_index).to_batches()
                if split_index:
                    yield table.slice(0, split_index)
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)
