"""Cluster 64-bit fingerprints by Hamming distance using the pigeonring principle.

Split the bits into ``m`` segments on a ring. If two fingerprints differ in at most ``d`` bits, there
is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * d / m`` bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

The first segments of such a chain can differ in only a few patterns, and the matching segments form
a bucket key. Within a bucket the chain is extended incrementally, and only pairs that stay within
every budget get the full Hamming check. Bucket sizes are not capped, so no match is missed.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    xxhash64,
)

from farelake.llm.batches import columns, rechunk_batches
from farelake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    relabel,
    to_star_edges,
)
from farelake.session import get_partition_count
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize

FINGERPRINT_BITS = 64
# Larger buckets are split into blocks of about this many fingerprints.
BLOCK_ROWS = 256

# Bounds on the bucket key width, which is sized so that unrelated fingerprints rarely collide.
_KEY_BITS = (18, 30)
_ROWS_PER_BATCH = 100_000
_MAX_SUPPORTED_DISTANCE = 8


class Ring:
    """Segment layout and bit budgets for a distance threshold, using ``2 * (max_distance + 1)`` segments."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
            raise ValueError(
                f"the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits, not {max_distance}"
            )
        self.max_distance = max_distance
        self.segments = 2 * (max_distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def keys(self, bits: int) -> list[tuple[int, int]]:
        """Return (chain start, mask of about ``bits`` bits) pairs. Near duplicates match under at least one mask."""
        length = next(
            n
            for n in self._tight_lengths()
            if (n - self.budget(n)) * FINGERPRINT_BITS >= bits * self.segments
        )
        patterns = [
            [offset for offset in range(length) if offset not in differing]
            for differing in combinations(range(length), self.budget(length))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(differing, 1)
            )
        ]
        return [
            (start, self._mask(start, pattern))
            for start in range(self.segments)
            for pattern in patterns
        ]

    def chain_tests(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start segment, budget) pairs for increasing chain lengths, up to the full ring."""
        return [
            (
                np.array(
                    [self._mask(start, range(n)) for start in range(self.segments)],
                    np.uint64,
                ),
                self.budget(n),
            )
            for n in self._tight_lengths()
        ]

    def _tight_lengths(self) -> list[int]:
        """Return the longest chain length per budget. Passing its test implies passing the shorter ones."""
        return list(
            {
                self.budget(length): length for length in range(1, self.segments + 1)
            }.values()
        )

    def _mask(self, start: int, offsets: list[int] | range) -> int:
        selected = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * self.segments // FINGERPRINT_BITS in selected
        )


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Folder,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a ``component`` column holding the representative fingerprint of each row's connected component.

    The input must be materialized and unique on ``fingerprint``.

    Large clusters of near duplicates skew their buckets. These buckets are first searched block by
    block, which connects most of a cluster. Only members outside a bucket's largest component are
    then compared across blocks. Tasks return star edges rather than all matching pairs.
    """
    ring = Ring(max_distance)
    key_bits = int(np.clip(math.log2(fingerprints.count() + 1) - 4, *_KEY_BITS))
    members = _explode_bucket_keys(fingerprints, ring, key_bits)
    block_counts = members.groupBy("bucket").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    skewed_buckets = materialize(block_counts.filter("blocks > 1"), scratch)

    block_key = xxhash64("bucket", _assign_block("blocks"))
    intra_block_edges = _build_edges(
        members.join(skewed_buckets, "bucket", "left").withColumn("tile", block_key),
        ring,
    )
    components = connected_components(intra_block_edges, scratch)
    labelled = relabel(
        fingerprints.withColumn("component", col("fingerprint")),
        "component",
        components,
    )
    if skewed_buckets.isEmpty():
        return labelled

    skewed_members = materialize(
        relabel(members.join(skewed_buckets, "bucket"), "node", components), scratch
    )
    cross_block_edges = _build_edges(
        _cross_component_tiles(skewed_members, block_rows, scratch), ring
    )
    return relabel(
        labelled, "component", connected_components(cross_block_edges, scratch)
    )


def _explode_bucket_keys(
    fingerprints: DataFrame, ring: Ring, key_bits: int
) -> DataFrame:
    keys = [
        f"struct({start}Y AS start, xxhash64({index}, fingerprint & {np.uint64(mask).view(np.int64)}L) AS bucket)"
        for index, (start, mask) in enumerate(ring.keys(key_bits))
    ]
    return fingerprints.selectExpr(
        "fingerprint", "fingerprint AS node", f"inline(array({', '.join(keys)}))"
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("fingerprint"), col(block_count_col))


def _cross_component_tiles(
    members: DataFrame, block_rows: int, scratch: Folder
) -> DataFrame:
    """Pair each block of a bucket with each block of its members outside the bucket's largest component."""
    component_sizes = members.groupBy("bucket", "node").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        max_by("node", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("outer_blocks"),
    )
    rows = members.join(
        materialize(bucket_stats.filter("outer_blocks > 0"), scratch), "bucket"
    )

    def explode_blocks(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col) - 1))

    inner_rows = rows.withColumn("inner", _assign_block("blocks")).withColumn(
        "outer", explode_blocks("outer_blocks")
    )
    outer_rows = rows.filter("node != largest").withColumn(
        "inner", explode_blocks("blocks")
    )
    tiles = inner_rows.unionByName(
        outer_rows.withColumn("outer", _assign_block("outer_blocks"))
    )
    return tiles.withColumn("tile", xxhash64("bucket", "inner", "outer"))


def _build_edges(tiles: DataFrame, ring: Ring) -> DataFrame:
    """Build edges connecting the nodes of fingerprints that share a tile and are within the distance threshold."""
    chain_tests = ring.chain_tests()

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _ROWS_PER_BATCH, "tile"):
            yield pa.record_batch(
                list(_find_edges_in_tiles(chunk, chain_tests)), ["a", "b"]
            )

    compact = tiles.select(
        "tile", "start", "fingerprint", nullif("node", "fingerprint").alias("node")
    )
    partitioned = compact.repartition(
        get_partition_count(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.withColumn("node", coalesce("node", "fingerprint")).mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def _find_edges_in_tiles(
    rows: pa.Table, chain_tests: list[tuple[np.ndarray, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Find edges by comparing each row with the one ``gap`` rows ahead for increasing gaps, vectorized across tiles."""
    tile, start, fingerprint, node = columns(
        rows, "tile", "start", "fingerprint", "node"
    )
    fingerprint = fingerprint.view(np.uint64)
    a = b = np.empty(0, np.int64)
    active = np.flatnonzero(tile[:-1] == tile[1:])
    gap = 1
    while len(active):
        left = active[node[active] != node[active + gap]]
        for masks, budget in chain_tests:
            left = left[
                np.bitwise_count(
                    (fingerprint[left] ^ fingerprint[left + gap]) & masks[start[left]]
                )
                <= budget
            ]
        a = np.concatenate([a, node[left]])
        b = np.concatenate([b, node[left + gap]])
        if len(a) > 4 * len(node):
            a, b = to_star_edges(a, b)
        gap += 1
        active = active[active + gap < len(tile)]
        active = active[tile[active] == tile[active + gap]]
    return to_star_edges(a, b)
