"""Split texts into fragments so that identical substrings share a grouping key.

A window is a substring of ``window_size`` bytes. Its anchor is the minimum hash of its short
substrings (a minimizer), so identical windows have the same anchor regardless of position, and
adjacent windows usually share one. A fragment is a run of consecutive windows with the same anchor.
Every window belongs to exactly one fragment.
"""

from typing import NamedTuple

import numpy as np

from farelake.llm.batches import concat_ranges, run_starts

# The 64-bit golden ratio constant commonly used for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a batch's hashes to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 14


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, start byte offset, window count and anchor.

    A fragment can contain duplicate windows only if ``recurs`` is true, meaning that the anchor's
    substring slides out of the window while another occurrence of it continues the run.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_fragments(texts: list[bytes], window_size: int) -> Fragments:
    """Split texts into fragments of at most ``window_size`` windows each.

    ``texts`` must be non-empty, and each text must be at least ``window_size`` bytes long.
    """
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    limits = ends - window_size + 1
    change_points, anchors, exit_points = _anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8), window_size
    )

    boundaries = np.sort(np.concatenate([change_points, starts, limits]), kind="stable")
    text_idx = np.searchsorted(starts, boundaries[:-1], side="right") - 1
    # Skip runs between a text's limit and its end, since those windows would cross into the next text.
    run_lengths = np.where(boundaries[:-1] < limits[text_idx], np.diff(boundaries), 0)

    fragments_per_run = -(-run_lengths // window_size)
    run_idx = np.repeat(np.arange(len(run_lengths)), fragments_per_run)
    offsets = (
        concat_ranges(np.zeros_like(fragments_per_run), fragments_per_run) * window_size
    )
    positions = boundaries[run_idx] + offsets
    window_counts = np.minimum(run_lengths[run_idx] - offsets, window_size)
    fragment_anchors = anchors[
        np.searchsorted(change_points, positions, side="right") - 1
    ]
    recurs = np.searchsorted(exit_points, positions) < np.searchsorted(
        exit_points, positions + window_counts - 1
    )
    return Fragments(
        text_idx[run_idx],
        positions - starts[text_idx[run_idx]],
        window_counts,
        fragment_anchors,
        recurs,
    )


def _anchor_runs(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor change offsets, the new anchors, and the offsets of windows that start with their anchor."""
    results = []
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes, length = _substring_hashes(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1], window_size // 3
        )
        minima = _sliding_minima(hashes, window_size - length + 1)
        changes = run_starts(minima)
        results.append(
            (
                start + changes,
                minima[changes],
                start + np.flatnonzero(hashes[: len(minima)] == minima),
            )
        )
    positions, anchors, exit_points = map(np.concatenate, zip(*results, strict=True))
    changes = run_starts(anchors)
    return positions[changes], anchors[changes], exit_points


def _substring_hashes(data: np.ndarray, max_length: int) -> tuple[np.ndarray, int]:
    """Hash all substrings of the largest power-of-two length up to ``max_length``; return the hashes and length."""
    hashes, length = data.astype(np.uint64), 1
    while 2 * length <= max_length:
        mixed = hashes[:-length] * _HASH_MULTIPLIER
        mixed ^= mixed >> 32
        mixed += hashes[length:]
        hashes, length = mixed, 2 * length
    return (hashes * _HASH_MULTIPLIER).view(np.int64), length


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
