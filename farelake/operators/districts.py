"""Community detection that groups zones into districts by maximizing the modularity of the trip graph."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from farelake.operators.frames import join_null_safe
from farelake.operators.network import to_bidirectional_edges, find_catchments
from farelake.schemas import ROUTE_KEY
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize, scratch_folder

_MEMBER_COLUMNS = ["zone_id", "linked_trips", "district"]


class _DistrictAssignment(NamedTuple):
    """A scored assignment. ``members`` has each zone's ``district``, best ``target`` and modularity ``gain``."""

    members: DataFrame
    modularity: float
    best_gain: float
    best_zone: int


def detect_districts(
    flows: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Assign each zone a ``district_id`` by greedy modularity optimization, starting from the boroughs.

    Zones move to the district with the highest gain, as in the Louvain method (Blondel et al. 2008),
    until every gain is below ``min_gain``. Local moves never split a district, so clusters of heavily linked
    zones are also tried as the initial assignment. ``flows`` has one row per route with its ``trips``.
    """
    interzone_trips = when(col("zone_id") != col("other"), col("trips")).otherwise(0)
    with scratch_folder(flows.sparkSession) as scratch:
        edges = materialize(
            to_bidirectional_edges(flows)
            .groupBy("zone_id", "other")
            .agg(F.sum(interzone_trips).alias("weight")),
            scratch,
        )
        members = materialize(_assign_by_borough(edges, zones), scratch)
        if total_weight := edges.agg(F.sum("weight")).first()[0]:
            seeds = members, materialize(
                _assign_by_strongest_edge(members, edges, total_weight), scratch
            )
            assignment = max(
                (_evaluate_moves(seed, edges, total_weight, scratch) for seed in seeds),
                key=lambda a: a.modularity,
            )
            while assignment.best_gain >= min_gain:
                assignment = _improve_modularity(
                    assignment, edges, total_weight, min_gain, scratch
                )
            members = assignment.members
        district_ids = members.groupBy("district").agg(
            F.min("zone_id").alias("district_id")
        )
        return materialize(
            members.join(district_ids, "district").select(
                "zone_id", "district_id", "linked_trips"
            )
        )


def _assign_by_borough(edges: DataFrame, zones: DataFrame) -> DataFrame:
    degrees = edges.groupBy("zone_id").agg(F.sum("weight").alias("linked_trips"))
    with_borough = degrees.join(zones, col("zone_id") == col("locationid"), "left")
    boroughs = with_borough.groupBy("borough").agg(F.min("zone_id").alias("district"))
    return join_null_safe(with_borough, boroughs, ["borough"]).select(_MEMBER_COLUMNS)


def _assign_by_strongest_edge(
    members: DataFrame, edges: DataFrame, total_weight: int
) -> DataFrame:
    """Group each zone with the neighbor whose edge weight most exceeds the null model's expected weight."""
    degrees = members.drop("district")
    excess_weight = col("weight") - col("linked_trips") / total_weight * col(
        "other_trips"
    )
    edges_with_degrees = edges.join(degrees, "zone_id").join(
        degrees.toDF("other", "other_trips"), "other"
    )
    clusters = find_catchments(
        edges_with_degrees.select("zone_id", "other", excess_weight).toDF(
            *ROUTE_KEY, "trips"
        )
    )
    return (
        degrees.join(clusters, "zone_id")
        .withColumnRenamed("catchment_id", "district")
        .select(_MEMBER_COLUMNS)
    )


def _improve_modularity(
    assignment: _DistrictAssignment,
    edges: DataFrame,
    total_weight: int,
    min_gain: float,
    scratch: Folder,
) -> _DistrictAssignment:
    """Apply one round of moves. Simultaneous moves can conflict, so try all, then high-gain ones, then only the best."""
    gain = col("gain")
    for should_move in (
        gain >= min_gain,
        gain >= assignment.best_gain / 2,
        col("zone_id") == assignment.best_zone,
    ):
        reassigned = assignment.members.withColumn(
            "district", when(should_move, col("target")).otherwise(col("district"))
        )
        candidate = _evaluate_moves(
            reassigned.select(_MEMBER_COLUMNS), edges, total_weight, scratch
        )
        if candidate.modularity > assignment.modularity + min_gain / 2:
            break
    return candidate


def _evaluate_moves(
    members: DataFrame, edges: DataFrame, total_weight: int, scratch: Folder
) -> _DistrictAssignment:
    """Compute the assignment's modularity and each zone's best target district and modularity gain."""
    neighbors = members.select("zone_id", "district").toDF("other", "candidate")
    # Zero-weight self-loops ensure that each zone's current district is also a candidate.
    self_loops = members.select(
        "zone_id", col("district").alias("candidate"), lit(0).alias("weight")
    )
    district_edges = (
        edges.join(neighbors, "other").drop("other").unionByName(self_loops)
    )
    volumes = members.groupBy(col("district").alias("candidate")).agg(
        F.sum("linked_trips").alias("volume")
    )

    is_current = col("candidate") == col("district")
    degree_share = col("linked_trips") / total_weight
    volume_without_zone = col("volume") - when(
        is_current, col("linked_trips")
    ).otherwise(0)
    best_candidate = F.max(struct("affinity", "candidate"))
    scored = (
        district_edges.groupBy("zone_id", "candidate")
        .agg(F.sum("weight").alias("tie"))
        .join(members, "zone_id")
        .join(volumes, "candidate")
        .withColumn(
            "affinity", (col("tie") - degree_share * volume_without_zone) / total_weight
        )
        .groupBy(_MEMBER_COLUMNS)
        .agg(
            F.max(when(is_current, col("affinity"))).alias("at_home"),
            best_candidate.alias("best"),
        )
        .withColumns(
            {
                "target": col("best.candidate"),
                "gain": 2 * (col("best.affinity") - col("at_home")),
            }
        )
    )
    observation = Observation()
    metrics = (
        F.sum(col("at_home") - degree_share * degree_share).alias("modularity"),
        F.max("gain").alias("best_gain"),
        max_by("zone_id", struct("gain", "zone_id")).alias("best_zone"),
    )
    return _DistrictAssignment(
        materialize(scored.observe(observation, *metrics), scratch), **observation.get
    )
