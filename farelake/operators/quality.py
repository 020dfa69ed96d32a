"""Data quality checks for the bronze layer: duplicates, invalid trips, charge reversals and column profiling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from farelake.functions.values import finite_or_null, parse_time, sum_or_zero
from farelake.operators.frames import join_null_safe
from farelake.operators.layers import with_times
from farelake.operators.ordered import add_row_index
from farelake.schemas import BRONZE, DOUBLE, INT, TRIP_DEDUP_KEY, VERSION
from farelake.storage.workspace import materialize

# Charges that add up to a trip's total_amount.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
]
# Join keys that match a reversal to the trip it cancels.
REVERSAL_JOIN_KEYS = [
    "color",
    "pep_pickup_datetime",
    "pep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
]

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB and has about 1% relative error.
_HLL_PRECISION = 14


class DuplicateIdError(RuntimeError):
    """Raised when row IDs are not unique."""


def validate_unique_ids(df: DataFrame) -> None:
    """Raise ``DuplicateIdError`` if any ``id`` is duplicated or null."""
    duplicate_count = df.agg(count("*") - count_distinct("id")).first()[0]
    if duplicate_count:
        raise DuplicateIdError(f"{duplicate_count} rows have no id of their own")


def total_amount_discrepancy() -> Column:
    """Return ``total_amount`` minus the sum of the trip's individual charges."""
    return finite_or_null("total_amount") - sum(
        zeroifnull(finite_or_null(charge)) for charge in CHARGE_COLUMNS
    )


def get_quality_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. The conditions require parsed timestamp columns."""
    pickup = col("pickup_time")
    dropoff = col("dropoff_time")
    return {
        "ends_before_start": dropoff < pickup,
        "over_six_hours": dropoff > pickup + expr("INTERVAL 6 HOURS"),
        "no_distance": finite_or_null("trip_distance") <= 0,
        "passenger_range": ~col("passenger_count").between(1, 9),
        "negative_total": finite_or_null("total_amount") < 0,
        "total_mismatch": F.abs(total_amount_discrepancy()) > 0.015,
    }


def find_rule_violations(
    bronze: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Return one row per trip and violated rule (default: ``get_quality_rules``). Null conditions pass."""
    rules = rules or get_quality_rules()
    flags = with_times(bronze).select(
        "id", *(condition.alias(name) for name, condition in rules.items())
    )
    violated_rules = array(*(when(col(name), name) for name in rules))
    return flags.select("id", explode(violated_rules).alias("rule_name")).filter(
        isnotnull("rule_name")
    )


def deduplicate_trips(bronze: DataFrame) -> DataFrame:
    """Return the earliest full record of each trip, with its record count (``copies``) and ``last_version``."""
    # This is a sort aggregate. With a hash as the first key, most comparisons resolve on the 8-byte prefix.
    trips = bronze.groupBy(_trip_hash().alias("_hash"), *TRIP_DEDUP_KEY).agg(
        F.min(struct(VERSION, "id")).alias("earliest"),
        count("*").alias("copies"),
        F.max(VERSION).alias("last_version"),
    )
    return trips.select(
        "earliest.id", *TRIP_DEDUP_KEY, f"earliest.{VERSION}", "copies", "last_version"
    )


def estimate_distinct_trips(bronze: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct trip count (about 1% error) per color and month."""
    row_count = count("*")
    estimate = hll_sketch_estimate(hll_sketch_agg("trip_hash", _HLL_PRECISION))
    return (
        bronze.withColumn("trip_hash", _trip_hash())
        .groupBy("color", _pickup_month())
        .agg(
            row_count.alias("bronze_rows"),
            greatest(lit(1), least(row_count, estimate)).alias("distinct_trips"),
        )
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each numeric column by color.

    Reports row and null counts, plus the negative count, distinct count, min, max and mean of finite values.
    """
    numeric_columns = [
        field.name for field in BRONZE if field.dataType in (INT, DOUBLE)
    ]
    # Pre-aggregate by value so one pass yields every metric, including the exact distinct count.
    unpivoted = bronze.unpivot("color", numeric_columns, "column_name", "value")
    frequencies = unpivoted.groupBy("color", "column_name", "value").count()
    row_count = col("count")
    finite_value = finite_or_null("value")
    return frequencies.groupBy("color", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(isnull("value"), row_count)).alias("null_count"),
        sum_or_zero(when(finite_value < 0, row_count)).alias("negative_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            F.sum(finite_value * row_count)
            / F.sum(when(finite_value.isNotNull(), row_count))
        ).alias("mean_value"),
    )


def match_reversals(bronze: DataFrame) -> DataFrame:
    """Match the nth reversal of a charge to its nth original. Unmatched reversals get a null ``original_id``."""
    join_keys = ["amount", *REVERSAL_JOIN_KEYS]
    total = col("total_amount")
    charges = bronze.select(
        "id",
        VERSION,
        *REVERSAL_JOIN_KEYS,
        F.abs(total).alias("amount"),
        (total < 0).alias("is_reversal"),
    )
    # Reversals are rare, so filter to the affected charges before numbering rows.
    reversed_charges = materialize(
        charges.filter("is_reversal").select(join_keys).distinct()
    )
    candidates = join_null_safe(charges, reversed_charges, join_keys, "left_semi")
    indexed = add_row_index(candidates, [*join_keys, "is_reversal"], [VERSION, "id"])
    originals = indexed.filter(~col("is_reversal")).select(
        *join_keys,
        "position",
        col("id").alias("original_id"),
        col(VERSION).alias("original_version"),
    )
    return join_null_safe(
        indexed.filter("is_reversal"), originals, [*join_keys, "position"], "left"
    ).select(
        col("id").alias("reversal_id"),
        (-col("amount")).alias("total_amount"),
        "original_id",
        (col(VERSION) - col("original_version")).alias("commits_apart"),
    )


def drop_duplicates_and_reversals(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze trips and drop both rows of each matched charge/reversal pair."""
    trips = materialize(deduplicate_trips(bronze))
    matched_pairs = match_reversals(trips).filter(isnotnull("original_id"))
    cancelled_ids = materialize(
        matched_pairs.select(explode(array("reversal_id", "original_id")).alias("id"))
    )
    return trips.join(cancelled_ids, "id", "left_anti").select(BRONZE.names)


def compute_payment_mix(bronze: DataFrame) -> DataFrame:
    """Compute trip share, fares and tips per month, vendor and payment type."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    trip_count = count("*")
    has_fare_and_tip = (fare > 0) & tip.isNotNull()
    return (
        bronze.select("*", _pickup_month())
        .groupBy("pickup_month", "vendorid", "payment_type")
        .agg(
            trip_count.alias("trips"),
            (
                trip_count
                / F.sum(trip_count).over(Window.partitionBy("pickup_month", "vendorid"))
            ).alias("trip_share"),
            sum_or_zero(fare).alias("fares"),
            sum_or_zero(tip).alias("tips"),
            (
                F.sum(when(has_fare_and_tip, tip)) / F.sum(when(has_fare_and_tip, fare))
            ).alias("tip_rate"),
        )
    )


def compute_zone_change_impact(
    old_zones: DataFrame, new_zones: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return the zones added, removed or changed in a new zone lookup, with their pickup and dropoff counts."""

    def nest_attributes(zones: DataFrame, prefix: str) -> DataFrame:
        attributes = struct(
            col("borough").alias(f"{prefix}_borough"),
            col("zone_name").alias(f"{prefix}_zone"),
        )
        return zones.select("locationid", attributes.alias(prefix))

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    joined_zones = nest_attributes(old_zones, "old").join(
        nest_attributes(new_zones, "new"), "locationid", "full"
    )
    trip_counts = (
        bronze.selectExpr(
            "stack(2, pulocationid, true, dolocationid, false) AS (locationid, is_pickup)"
        )
        .groupBy("locationid")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
    )
    return (
        joined_zones.filter(~col("old").eqNullSafe(col("new")))
        .join(trip_counts, "locationid", "left")
        .select(
            "locationid",
            change_type.alias("zone_change"),
            "old.*",
            "new.*",
            "pickups",
            "dropoffs",
        )
        .fillna(0, ["pickups", "dropoffs"])
    )


def _trip_hash() -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in TRIP_DEDUP_KEY)})"
    )


def _pickup_month() -> Column:
    return trunc(parse_time("pep_pickup_datetime"), "month").alias("pickup_month")
