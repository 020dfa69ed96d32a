"""Approximate Euclidean nearest neighbour search using Gaussian random projections and a k-d tree.

Gaussian projections are 2-stable: a pair's squared distance over ``m`` projections, divided by its
true squared distance, is chi-square with ``m`` degrees of freedom. The search scans candidates in
order of projected distance and verifies each against the original vectors. It stops once a point as
close as the current kth neighbour would have been found with probability ``confidence``
(Sun, Wang, Qin, Zhang and Lin, "SRS", 2014), so ``confidence`` is a lower bound on expected recall.

The tree has two levels. The top level, fitted on a bounded sample, partitions the projected space
into cells. Each vector is stored in one shard of its cell, and large cells have several shards. A
task builds the subtree for one shard and searches it for one block of queries. Each query first
searches a shard of its own cell, then only the shards that the stopping test cannot prune.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from farelake.llm.batches import columns, concat_ranges
from farelake.llm.corpus import deduplicate_by_id
from farelake.llm.kd_tree import KdTree, squared_norms
from farelake.session import get_partition_count
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize, scratch_folder

PROJECTIONS = 16
CONFIDENCE = 0.97
SHARD_ROWS = 8_192
# Number of projected vectors sampled to fit the top-level tree, with at least 16 per cell.
SAMPLE_ROWS = 65_536

_SEED = 7
_QUERIES_PER_BLOCK = 2_048
_LEAF_ROWS = 512
_VERIFY_BATCH_SIZE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = CONFIDENCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build a temporary index of ``vectors`` and run ``ProjectionIndex.search`` on it."""
    with scratch_folder(vectors.sparkSession) as scratch:
        return ProjectionIndex(vectors, scratch, shard_rows=shard_rows).search(
            queries, k, confidence
        )


class ProjectionIndex:
    """A sharded index of (``vec_id``, ``embedding``) rows, stored in ``folder``.

    Vectors that are null, empty, all zero or contain a null or non-finite component are dropped from
    both the index and the queries. Shorter vectors are zero-padded. Rows are deduplicated with
    ``deduplicate_by_id``, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        folder: Folder | None = None,
        projections: int = PROJECTIONS,
        shard_rows: int = SHARD_ROWS,
    ):
        self.projections = projections
        with scratch_folder(vectors.sparkSession) as scratch:
            projected = materialize(_project_vectors(vectors, projections), scratch)
            self._top = _build_partition_tree(projected, projections, shard_rows)
            with_cells = materialize(
                projected.withColumn("cell", _assign_cell(self._top)), folder
            )
        # Safe to collect: there is one row per cell, and the sample size bounds the number of cells.
        cell_sizes = dict(with_cells.groupBy("cell").count().collect())
        self._shards = np.array(
            [
                math.ceil(cell_sizes.get(cell, 1) / shard_rows)
                for cell in range(self._top.leaves)
            ]
        )
        self._rows = with_cells.withColumn("shard", self._shard_in_cell()).drop("cell")

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return up to ``k`` neighbours per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance``.

        The vector with the same id as the query is excluded. Distances are exact, in double
        precision, and ties are broken by the smaller id.
        """
        stop_test = _StoppingTest(k, chi_square_quantile(confidence, self.projections))
        with_cells = _project_vectors(queries, self.projections).withColumn(
            "cell", _assign_cell(self._top)
        )
        sharded = with_cells.withColumns(
            {"shard": self._shard_in_cell(), "radius": lit(math.inf)}
        ).drop("cell")
        with scratch_folder(queries.sparkSession) as scratch:
            sharded = materialize(sharded, scratch)
            initial = materialize(self._visit(sharded, stop_test, scratch), scratch)
            radii = initial.groupBy(col("query_id").alias("vec_id")).agg(
                when(count("*") == k, F.max("distance")).alias("kth")
            )
            bounded = sharded.join(radii, "vec_id", "left").withColumn(
                "radius", coalesce("kth", "radius")
            )
            routed = materialize(
                bounded.withColumn("shard", self._other_shards(stop_test)).drop("kth"),
                scratch,
            )
            hits = initial.unionByName(
                self._visit(
                    routed.withColumn("shard", explode("shard")), stop_test, scratch
                )
            )
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy("distance", "vec_id")
            )
            ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "distance")
            return materialize(ranked.filter(col("rank") <= k))

    def _shard_in_cell(self) -> Column:
        ends, counts = (
            lit(values)[col("cell")]
            for values in (np.cumsum(self._shards), self._shards)
        )
        return ends - 1 - pmod(xxhash64("vec_id"), counts)

    def _other_shards(self, stop_test: "_StoppingTest") -> Column:
        tree, shard_counts = self._top, self._shards
        shard_offsets = np.cumsum(shard_counts) - shard_counts

        @arrow_udf("array<bigint>")
        def find_candidate_shards(projections: pa.Array, radii: pa.Array) -> pa.Array:
            queries = zip(_to_padded_matrix(projections), radii.to_numpy(), strict=True)
            candidate_cells = (
                tree.leaves_within(point, stop_test.reach(point, radius))
                for point, radius in queries
            )
            return pa.array(
                [
                    concat_ranges(shard_offsets[cells], shard_counts[cells])
                    for cells in candidate_cells
                ]
            )

        return array_remove(find_candidate_shards("projection", "radius"), col("shard"))

    def _visit(
        self, probes: DataFrame, stop_test: "_StoppingTest", scratch: Folder
    ) -> DataFrame:
        """Search each (query, shard) pair in ``probes``. Hot shards are replicated to one task per query block."""
        counts = probes.groupBy("shard").agg(
            ceil(count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        )
        blocks = materialize(counts, scratch)
        sides = (
            self._rows.join(blocks, "shard").withColumn(
                "block", explode(sequence(lit(0), col("blocks") - 1))
            ),
            probes.join(blocks, "shard").withColumn(
                "block", pmod(F.hash("vec_id"), col("blocks"))
            ),
        )
        num_partitions = get_partition_count(scratch.spark)
        keys = ["shard", "block"]
        vectors, queries = (
            side.drop("blocks").repartition(num_partitions, *keys).groupBy(*keys)
            for side in sides
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_shard(shard, block, stop_test), _RESULT_SCHEMA
            ).combine_chunks()

        return vectors.cogroup(queries).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, distance double"
        )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile at ``probability``, using bisection on the power series of the CDF."""
    if not 0 < probability < 1:
        raise ValueError(f"a confidence must lie between 0 and 1, not at {probability}")
    low, high = 0.0, 100.0 + 4 * degrees
    for _ in range(60):
        half_mid = (low + high) / 4
        powers = (degrees / 2 + term for term in range(int(high) + 100))
        cdf = sum(
            math.exp(power * math.log(half_mid) - half_mid - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


class _StoppingTest:
    """Early termination criterion for a ``k``-nearest-neighbour search in the projected space."""

    def __init__(self, k: int, quantile: float):
        self.k, self.quantile = k, quantile

    def reach(self, point: np.ndarray, radius: float) -> float:
        """Return the squared projected distance cutoff, with a rounding tolerance for identical vectors."""
        return self.quantile * radius**2 + 1e-20 * (point @ point)


def _search_shard(
    shard: pa.Table, block: pa.Table, stop_test: _StoppingTest
) -> Iterator[pa.RecordBatch]:
    if not len(shard) or not len(block):
        return
    embeddings = _to_padded_matrix(
        pa.concat_arrays(shard["embedding"].chunks + block["embedding"].chunks)
    )
    ids = shard["vec_id"].to_numpy()
    vectors = embeddings[: len(shard)]
    queries = embeddings[len(shard) :]
    tree = KdTree(_to_padded_matrix(shard["projection"].combine_chunks()), _LEAF_ROWS)
    points = _to_padded_matrix(block["projection"].combine_chunks())
    for query_id, radius, query, point in zip(
        *columns(block, "vec_id", "radius"), queries, points, strict=True
    ):
        top_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for rows, projected_dists in tree.nearest_first(point, _VERIFY_BATCH_SIZE):
            if projected_dists[0] > stop_test.reach(point, radius):
                break
            exact_dists = np.sqrt(squared_norms(vectors[rows] - query))
            if (is_near := (exact_dists <= radius) & (ids[rows] != query_id)).any():
                top_ids = np.append(top_ids, ids[rows[is_near]])
                distances = np.append(distances, exact_dists[is_near])
                nearest = np.lexsort((top_ids, distances))[: stop_test.k]
                top_ids = top_ids[nearest]
                distances = distances[nearest]
                radius = distances[-1] if len(top_ids) == stop_test.k else radius
        yield pa.record_batch(
            [np.full(len(top_ids), query_id), top_ids, distances], _RESULT_SCHEMA
        )


def _project_vectors(df: DataFrame, projections: int) -> DataFrame:
    """Deduplicate by id, drop invalid vectors and add a ``projection`` column."""

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        vectors = _to_padded_matrix(embeddings)
        # Weights are generated row by row, so each component gets the same ones regardless of the batch's width.
        points = vectors @ np.random.default_rng(_SEED).standard_normal(
            (vectors.shape[1], projections)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * projections, points.ravel()
        )

    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid = deduplicate_by_id(typed, "vec_id").filter(
        is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid.withColumn("projection", project("embedding"))


def _build_partition_tree(
    projected: DataFrame, projections: int, shard_rows: int
) -> KdTree:
    total = projected.count()
    uniform = xxhash64("vec_id", lit(_SEED)) / 2.0**64 + 0.5
    sample = (
        projected.filter(uniform * total <= SAMPLE_ROWS)
        .orderBy(uniform)
        .limit(SAMPLE_ROWS)
        .select("projection")
    )
    points = (
        sample.toArrow()["projection"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, projections)
    )
    return KdTree(
        points, max(32, shard_rows * len(points) / max(total, 1)), covers_space=True
    ).without_points()


def _assign_cell(tree: KdTree) -> Column:
    @arrow_udf("int")
    def find_cell(projections: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_to_padded_matrix(projections)), pa.int32())

    return find_cell("projection")


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to the length of the longest list."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
