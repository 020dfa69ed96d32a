"""Compute connected components without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from farelake.llm.batches import columns, rechunk_batches
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize

EDGE_SCHEMA = "a bigint, b bigint"

_EDGES_PER_BATCH = 1_000_000


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[leaves], nodes[root[leaves]]


def connected_components(edges_df: DataFrame, scratch: Folder) -> DataFrame:
    """Map each connected ``node`` to its ``component`` representative, materializing the result in ``scratch``.

    Each iteration merges every node into the lowest-ordered node in its neighbourhood, and each task
    then contracts its remaining edges into stars. The ordering is reseeded every other iteration, so
    even a long chain converges in a logarithmic number of iterations. Edges of high-degree nodes
    are aggregated before the shuffle.
    """
    edges_df = materialize(edges_df.filter("a != b"), scratch)
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mapping_df = materialize(
            _min_neighbours(edges_df, draw=len(mappings) // 2), scratch
        )
        mappings.append(mapping_df)
        remaining_df = relabel(
            relabel(edges_df, "a", mapping_df), "b", mapping_df
        ).filter("a != b")
        distinct_df = remaining_df.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ).distinct()
        edges_df = materialize(
            distinct_df.mapInArrow(_contract_local_edges, EDGE_SCHEMA), scratch
        )

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = relabel(mapping_df, "component", components_df)
    return materialize(components_df, scratch) if mappings else components_df


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes keep their own id."""
    joined_df = df.join(
        components_df.toDF("_node", "_component"), col(column) == col("_node"), "left"
    )
    return joined_df.withColumn(column, coalesce("_component", column)).select(
        *df.columns
    )


def _min_neighbours(edges_df: DataFrame, draw: int) -> DataFrame:
    def sort_key(node: Column) -> Column:
        return xxhash64(node, lit(draw)) if draw else node

    a, b = col("a"), col("b")
    min_endpoint = when(sort_key(a) < sort_key(b), a).otherwise(b)
    candidates_df = edges_df.select(
        explode(array(a, b)).alias("node"), min_endpoint.alias("to")
    )
    return candidates_df.groupBy("node").agg(
        min_by("to", sort_key(col("to"))).alias("component")
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edge_batch in rechunk_batches(batches, _EDGES_PER_BATCH):
        yield pa.record_batch(
            list(to_star_edges(*columns(edge_batch, "a", "b"))), ["a", "b"]
        )
