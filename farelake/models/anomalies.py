"""Score trip anomalies by comparing each trip's signals with those of its peer groups."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    ln,
    log2,
    min_by,
    percentile,
    posexplode,
    shiftleft,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from farelake.functions.values import finite_or_null
from farelake.operators.layers import trip_seconds, with_times
from farelake.operators.quality import total_amount_discrepancy
from farelake.storage.workspace import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Quartiles are computed from histograms with this many bins per unit on the log scale.
_BINS_PER_UNIT = 50
# A peer group key stores its parent group in the upper 32 bits. These masks select the rollup levels:
# the group itself, its parent group and all trips.
_ROLLUP_MASKS = (-1, -1 << 32, 0)
# Sentinel for a null zone, tariff or band in a group key.
_UNKNOWN = -(2**31)


class _Signal(NamedTuple):
    value: Column
    # Name of the grouping in ``_peer_group_keys`` whose trips should have similar values.
    peers: str
    # Minimum spread, on the log scale. Prevents a low-variance signal from producing huge z-scores.
    least_spread: float = 0.15


def score_trips(bronze_df: DataFrame, min_peers: int = 8) -> DataFrame:
    """Return each trip's ``anomaly_score`` and ``main_signal``, the largest contributor to the score.

    The score is the L2 norm of the robust z-scores, each computed on a log scale from the median and
    quartiles of the trip's peer group. A group with fewer than ``min_peers`` observations falls back
    to its parent: a route to its pickup zone, a distance band to its tariff, and those to all trips.
    A route below that threshold also adds a ``rare_route`` signal. Missing values contribute nothing.

    Amounts are compared by absolute value, since a reversal repeats a valid trip with negated charges.
    """
    signals = _build_signals()
    group_keys = _peer_group_keys()
    trips_df = with_times(bronze_df).select(
        "id",
        *(signal.value.alias(name) for name, signal in signals.items()),
        *(key.alias(group) for group, key in group_keys.items()),
    )
    trips_df = trips_df.withColumns({name: asinh(name) for name in signals})
    trips_df = trips_df.withColumns({name: finite_or_null(name) for name in signals})
    stats_df = materialize(_compute_peer_stats(trips_df, signals, min_peers))
    for group in group_keys:
        group_signals = {
            name: signal for name, signal in signals.items() if signal.peers == group
        }
        trips_df = _to_z_scores(trips_df, stats_df, group, group_signals)

    l2_norm = sqrt(sum(col(name) * col(name) for name in signals))
    max_z_score = greatest(*signals)
    main_signal = when(
        max_z_score > 0,
        coalesce(*(when(col(name) == max_z_score, name) for name in signals)),
    )
    return trips_df.select(
        "id", l2_norm.alias("anomaly_score"), main_signal.alias("main_signal")
    )


def _peer_group_keys() -> dict[str, Column]:
    """Return a 64-bit group key expression for each peer grouping."""

    def pack_key(parent: Column | str, child: Column | str) -> Column:
        upper, lower = (
            coalesce(part, lit(_UNKNOWN)).cast("bigint") for part in (parent, child)
        )
        return shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(2**32 - 1))

    distance_band = floor(4 * log2(1 + finite_or_null("trip_distance")))
    return {
        "route": pack_key("pulocationid", "dolocationid"),
        "tariff_and_distance": pack_key("ratecodeid", distance_band),
        "payment": pack_key("payment_type", lit(0)),
    }


def _build_signals() -> dict[str, _Signal]:
    miles = col("trip_distance")
    minutes = trip_seconds() / 60
    fare = F.abs("fare_amount")
    return {
        # Never null, so its peer statistics count every trip on the route.
        "rare_route": _Signal(lit(0.0), "route"),
        "distance": _Signal(miles, "route"),
        "tolls": _Signal(F.abs("tolls_amount"), "route", least_spread=0.5),
        # Not grouped by distance band, where meters with the same fault would form their own baseline.
        "speed": _Signal(try_divide(60 * miles, F.abs(minutes)), "route"),
        "miles_per_fare": _Signal(try_divide(miles, fare), "route"),
        "duration": _Signal(minutes, "tariff_and_distance"),
        "fare": _Signal(fare, "tariff_and_distance"),
        "tip": _Signal(try_divide(F.abs("tip_amount"), fare), "payment"),
        "unexplained_total": _Signal(total_amount_discrepancy(), "payment"),
    }


def _to_z_scores(
    trips_df: DataFrame, stats_df: DataFrame, group: str, signals: dict[str, _Signal]
) -> DataFrame:
    """Replace the ``signals`` that share a peer ``group`` with their z-scores, using a single join."""
    agg_exprs, z_scores = [], {}
    for name, signal in signals.items():
        spread = greatest("spread", lit(signal.least_spread))
        baseline = (
            (col("shortfall"), lit(1.0))
            if name == "rare_route"
            else (col("median"), spread)
        )
        for stat, value in zip(("median", "spread"), baseline, strict=True):
            agg_exprs.append(
                F.max(when(col("reading") == name, value)).alias(f"{name}_{stat}")
            )
        z_scores[name] = zeroifnull(
            try_divide(F.abs(col(name) - col(f"{name}_median")), f"{name}_spread")
        )
    pivoted_df = (
        stats_df.filter(col("reading").isin(*signals))
        .groupBy(col("peers").alias(group))
        .agg(*agg_exprs)
    )
    return (
        trips_df.join(pivoted_df, group, "left")
        .withColumns(z_scores)
        .select(trips_df.columns)
    )


def _compute_peer_stats(
    trips_df: DataFrame, signals: dict[str, _Signal], min_peers: int
) -> DataFrame:
    """Compute ``median`` and ``spread`` per ``reading`` and ``peers`` at the finest rollup level with enough data.

    ``shortfall`` is the log ratio of ``min_peers`` to the group's own size, floored at 0.
    """
    stack_args = ", ".join(
        f"'{name}', {signal.peers}, rint({name} * {_BINS_PER_UNIT}) / {_BINS_PER_UNIT}"
        for name, signal in signals.items()
    )
    unpivoted_df = trips_df.selectExpr(
        f"stack({len(signals)}, {stack_args}) AS (reading, peers, value)"
    ).dropna()
    histograms_df = unpivoted_df.groupBy("reading", "peers", "value").count()

    def explode_rollup_levels(df: DataFrame) -> DataFrame:
        masks = posexplode(
            array(*(lit(mask).cast("bigint") for mask in _ROLLUP_MASKS))
        ).alias("width", "mask")
        return df.select("*", masks).withColumn(
            "wider", col("peers").bitwiseAND(col("mask"))
        )

    rollup_keys = ["reading", "width", "wider"]
    quartiles = percentile("value", [0.25, 0.5, 0.75], col("count"))
    baseline = struct(
        quartiles[1].alias("median"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
    )
    eligible_stats_df = (
        explode_rollup_levels(histograms_df)
        .groupBy(rollup_keys)
        .agg(F.sum("count").alias("readings"), baseline.alias("norm"))
        .filter(
            (col("readings") >= min_peers) | (col("width") == len(_ROLLUP_MASKS) - 1)
        )
    )
    shortfall = greatest(ln(min_peers / F.sum("count")), lit(0)).alias("shortfall")
    return (
        explode_rollup_levels(histograms_df.groupBy("reading", "peers").agg(shortfall))
        .join(eligible_stats_df, rollup_keys)
        .groupBy("reading", "peers", "shortfall")
        .agg(min_by("norm", "width").alias("norm"))
        .select("reading", "peers", "shortfall", "norm.*")
    )
