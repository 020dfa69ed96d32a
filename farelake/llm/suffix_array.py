"""Find maximal repeats with a stack-based traversal of an enhanced suffix array's LCP intervals.

Longest common prefix (LCP) intervals are ranges of sorted suffixes that share a prefix. They nest
like the internal nodes of a suffix tree (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees
with enhanced suffix arrays", 2004). An interval's prefix is always right-maximal. It is a maximal
repeat if it is also left-maximal, meaning its occurrences are not all preceded by the same byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm.batches import concat_ranges


class Repeats(NamedTuple):
    """The ``length`` and occurrence ``count`` of each repeat, with the matching ``suffixes`` flattened in order."""

    length: np.ndarray
    count: np.ndarray
    suffixes: np.ndarray


class EnhancedSuffixArray:
    """A suffix array with LCP values over short strings, limited to suffixes of at least ``min_length`` bytes.

    Suffixes are numbered in input order; ``string`` and ``offset`` give the start position of each.
    Common prefixes never cross a string boundary.
    """

    def __init__(self, strings: list[bytes], min_length: int):
        self.min_length = min_length
        sizes = np.array([len(string) for string in strings])
        suffix_counts = sizes - min_length + 1
        max_length = sizes.max()
        self.string = np.repeat(np.arange(len(strings)), suffix_counts)
        self.offset = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)

        # The sort key is the zero-padded suffix followed by its length, to distinguish padding from real zero bytes.
        key_width = max_length + 4
        padded = (
            np.array(strings, f"S{key_width + suffix_counts.max()}")
            .view(np.uint8)
            .reshape(len(strings), -1)
        )
        keys = sliding_window_view(padded, key_width, axis=1)[self.string, self.offset]
        lengths = sizes[self.string] - self.offset
        keys[:, max_length:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
        self.order = np.argsort(keys.view(f"V{key_width}").ravel(), kind="stable")

        keys = keys[self.order]
        lengths = lengths[self.order]
        mismatches = keys[1:] != keys[:-1]
        mismatches[:, max_length] = True
        # LCP array: entry r is the common prefix length of the suffixes at ranks r - 1 and r, with 0 at both ends.
        self.common = np.pad(
            np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
            ),
            1,
        )

        # Use a unique sentinel as the preceding byte at the start of each string.
        prev_bytes = np.where(
            self.offset > 0, padded[self.string, self.offset - 1], 256 + self.string
        )[self.order]
        self._left_changes = np.cumsum(
            np.concatenate([[0], prev_bytes[1:] != prev_bytes[:-1]])
        )

    def maximal_repeats(self) -> Repeats:
        """Return every maximal repeat of at least ``min_length`` bytes, with all its occurrences."""
        length, first, last = (
            np.array(list(self._intervals()), np.int64).reshape(-1, 3).T
        )
        is_left_diverse = self._left_changes[last] > self._left_changes[first]
        count = (last - first + 1)[is_left_diverse]
        return Repeats(
            length[is_left_diverse],
            count,
            self.order[concat_ranges(first[is_left_diverse], count)],
        )

    def _intervals(self) -> Iterator[tuple[int, int, int]]:
        """Yield (LCP, first rank, last rank) for each interval with an LCP of at least ``min_length``, in post-order."""
        lcp = np.where(self.common >= self.min_length, self.common, 0)
        ranks = np.flatnonzero(lcp[1:] != lcp[:-1]) + 1
        stack = [(0, 0)]
        for rank, length in zip(ranks.tolist(), lcp[ranks].tolist(), strict=True):
            first = rank - 1
            while length < stack[-1][0]:
                interval_lcp, first = stack.pop()
                yield interval_lcp, first, rank - 1
            if length > stack[-1][0]:
                stack.append((length, first))
