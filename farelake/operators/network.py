"""Graph algorithms on the zone network. ``flows`` has one row per route with its ``trips``.

Each algorithm iterates a join and an aggregation over routes, never individual trips. State is
materialized between passes to keep query plans short and limit recomputation after an executor
failure to one pass. Intermediate data is deleted on return.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
)

from farelake.session import get_partition_count
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize, scratch_folder

# Virtual teleport node for the random walk. No 32-bit zone id can collide with it.
_HUB = 2**40
_STEPS_PER_PASS = 12
_DOUBLINGS_PER_PASS = 2


def to_bidirectional_edges(flows: DataFrame) -> DataFrame:
    """Emit two edges (``zone_id``, ``other``) per route, one in each direction."""
    unpivot_expr = "stack(2, pickup_zone_id, dropoff_zone_id, true, dropoff_zone_id, pickup_zone_id, false)"
    return flows.selectExpr(f"{unpivot_expr} AS (zone_id, other, is_pickup)", "trips")


def compute_pagerank(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each zone's weighted PageRank ``score`` with uniform teleportation.

    Iterates until the L1 change in the rank vector over one step is below ``tolerance``.
    """
    with scratch_folder(flows.sparkSession) as scratch:
        transitions = materialize(
            _build_transition_matrix(materialize(flows, scratch), damping), scratch
        )
        return materialize(_iterate_pagerank(transitions, tolerance, scratch))


def _iterate_pagerank(
    transitions: DataFrame, tolerance: float, scratch: Folder
) -> DataFrame:
    def propagate(ranks: DataFrame) -> DataFrame:
        return (
            ranks.join(transitions, "node")
            .groupBy("next")
            .agg(expr("sum(weight * chance)"))
            .toDF("node", "weight")
        )

    def compute_residual(ranks: DataFrame) -> float:
        signed_ranks = propagate(ranks).unionByName(
            ranks.withColumn("weight", -col("weight"))
        )
        return (
            signed_ranks.groupBy("node")
            .agg(F.abs(F.sum("weight")).alias("shift"))
            .agg(F.sum("shift"))
            .first()[0]
        )

    ranks = (
        transitions.filter(col("node") == _HUB)
        .select("next", "chance")
        .toDF("node", "weight")
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            ranks = propagate(ranks)
        ranks = materialize(ranks, scratch)
        if compute_residual(ranks) < tolerance:
            break
    zone_ranks = ranks.filter(col("node") != _HUB)
    total = zone_ranks.agg(F.sum("weight")).scalar()
    return zone_ranks.select(
        col("node").cast("int").alias("zone_id"), (col("weight") / total).alias("score")
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over ``edges`` (``from_zone_id``, ``to_zone_id``, ``minutes``).

    Pass n extends only the paths that pass n - 1 improved. A path must be strictly faster to
    replace a known one, so ties go to the path with the fewest edges.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        return materialize(_iterate_shortest_paths(edges, scratch))


def _iterate_shortest_paths(edges: DataFrame, scratch: Folder) -> DataFrame:
    keys = ["from_zone_id", "to_zone_id"]
    edges = materialize(edges.select(*keys, "minutes"), scratch)
    paths = edges.selectExpr(
        *keys, "minutes AS fastest_minutes", "1 AS legs", "minutes AS direct_minutes"
    )
    is_faster = isnull("legs") | (col("offer") < col("fastest_minutes"))
    hops = 1
    while True:
        candidates = (
            paths.filter(col("legs") == hops)
            .select("from_zone_id", col("to_zone_id").alias("via"), "fastest_minutes")
            # Repartition explicitly: the input size does not reflect the join's fan-out.
            .repartition(get_partition_count(edges.sparkSession), "from_zone_id")
            .join(edges.withColumnRenamed("from_zone_id", "via"), "via")
            .filter(col("from_zone_id") != col("to_zone_id"))
            .groupBy(keys)
            .agg(F.min(col("fastest_minutes") + col("minutes")).alias("offer"))
        )
        hops += 1
        updated = paths.join(candidates, keys, "full").select(
            *keys,
            least("fastest_minutes", "offer").alias("fastest_minutes"),
            when(is_faster, hops).otherwise(col("legs")).alias("legs"),
            "direct_minutes",
        )
        observation = Observation()
        paths = materialize(
            updated.observe(
                observation, count_if(col("legs") == hops).alias("improved")
            ),
            scratch,
        )
        if not observation.get.get("improved"):
            return paths


def find_catchments(flows: DataFrame) -> DataFrame:
    """Link each zone to its ``main_destination`` and label each connected component with its minimum zone id.

    With one outgoing edge per zone, all paths in a component lead to the same cycle. Pointer jumping
    doubles the distance at each step and tracks the minimum zone id visited, which identifies that cycle.
    """
    with scratch_folder(flows.sparkSession) as scratch:
        return materialize(_find_connected_components(flows, scratch))


def _find_connected_components(flows: DataFrame, scratch: Folder) -> DataFrame:
    is_outgoing = col("is_pickup") & (col("other") != col("zone_id"))
    top_destination = F.min(when(is_outgoing, struct(-col("trips"), "other")))["other"]
    edges = materialize(
        to_bidirectional_edges(flows)
        .groupBy("zone_id")
        .agg(top_destination.alias("main_destination")),
        scratch,
    )

    def join_successors(pointers: DataFrame) -> DataFrame:
        successors = pointers.select("zone_id", "reached", "lowest").toDF(
            "reached", "further", "lowest_ahead"
        )
        return pointers.join(successors, "reached")

    pointers = edges.withColumns(
        {"reached": coalesce("main_destination", "zone_id"), "lowest": col("zone_id")}
    )
    jump_columns = [
        col("further").alias("reached"),
        least("lowest", "lowest_ahead").alias("lowest"),
    ]
    while True:
        for _ in range(_DOUBLINGS_PER_PASS):
            pointers = join_successors(pointers).select(*edges.columns, *jump_columns)
        pointers = materialize(pointers, scratch)
        labeled = join_successors(pointers).select(
            *edges.columns, col("lowest_ahead").alias("cycle")
        )
        destinations = labeled.select("zone_id", "cycle").toDF(
            "main_destination", "next_cycle"
        )
        if (
            labeled.join(destinations, "main_destination")
            .filter(col("cycle") != col("next_cycle"))
            .isEmpty()
        ):
            break
    components = labeled.groupBy("cycle").agg(
        F.min("zone_id").alias("catchment_id"), count("*").alias("catchment_zones")
    )
    return labeled.join(components, "cycle").drop("cycle")


def _build_transition_matrix(flows: DataFrame, damping: float) -> DataFrame:
    """Return the transition probability (``chance``) for each edge from ``node`` to ``next``.

    Teleports and all transitions from dangling nodes (zones without pickups) go through a virtual
    hub node. This gives a plain Markov chain in which each step is a single join and sum.
    """
    out_weight = F.sum("trips").over(Window.partitionBy("pickup_zone_id"))
    route_edges = flows.select(
        "pickup_zone_id", "dropoff_zone_id", damping * col("trips") / out_weight
    )
    zones = (
        to_bidirectional_edges(flows)
        .groupBy("zone_id")
        .agg(bool_or("is_pickup").alias("has_pickups"))
    )
    hub, zone_count = lit(_HUB), zones.count()
    to_hub = zones.select(
        "zone_id", hub, when(col("has_pickups"), 1 - damping).otherwise(1)
    )
    # The hub has a self-loop with probability 0.5. Without it, the ranks could oscillate and never converge.
    from_hub = zones.select(hub, "zone_id", lit(0.5 / max(zone_count, 1)))
    hub_self_loop = flows.sparkSession.range(1).select(
        hub, hub, lit(0.5 if zone_count else 1.0)
    )
    return (
        route_edges.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .toDF("node", "next", "chance")
    )
