"""DuckDB reference queries for the ``quality`` jobs."""

from farelake.operators.quality import CHARGE_COLUMNS, REVERSAL_JOIN_KEYS
from farelake.plans.shared_sql import (
    finite_or_null_sql,
    null_safe_equals_sql,
    add_timestamps_sql,
)
from farelake.schemas import BRONZE, DOUBLE, INT, TRIP_DEDUP_KEY

_DEDUP_KEY = ", ".join(TRIP_DEDUP_KEY)
_TRIPS_WITH_MONTH = f"(SELECT *, date_trunc('month', pickup_time)::date AS pickup_month FROM {add_timestamps_sql('bronze_trips')})"
_CHARGES_SUM = " + ".join(
    f"coalesce({finite_or_null_sql(charge)}, 0)" for charge in CHARGE_COLUMNS
)
_RULES = {
    "ends_before_start": "dropoff_time < pickup_time",
    "over_six_hours": "epoch_us(dropoff_time) - epoch_us(pickup_time) > 6 * 3600 * 1000000::bigint",
    "no_distance": "isfinite(trip_distance) AND trip_distance <= 0",
    "passenger_range": "passenger_count < 1 OR passenger_count > 9",
    "negative_total": "isfinite(total_amount) AND total_amount < 0",
    "total_mismatch": f"isfinite(total_amount) AND abs(total_amount - ({_CHARGES_SUM})) > 0.015",
}


def reversal_pairs_sql(bronze: str) -> str:
    """Return SQL that matches each reversal in a bronze relation to its original trip."""
    return f"""
        WITH numbered AS (
            SELECT *, row_number() OVER charge AS nth
            FROM {bronze}
            WINDOW charge AS (PARTITION BY {", ".join(REVERSAL_JOIN_KEYS)}, total_amount ORDER BY commit_version, id))
        SELECT r.id AS reversal_id, r.total_amount, o.id AS original_id,
               r.commit_version - o.commit_version AS commits_apart
        FROM (FROM numbered WHERE total_amount < 0) r
        LEFT JOIN numbered o ON {null_safe_equals_sql("r", "o", [*REVERSAL_JOIN_KEYS, "nth"])} AND o.total_amount = -r.total_amount"""


REVERSAL_PAIRS = reversal_pairs_sql("bronze_trips")

DEDUPLICATED_TRIPS = f"""
    SELECT id, commit_version, count(*) OVER trip AS copies, max(commit_version) OVER trip AS last_version
    FROM bronze_trips
    WINDOW trip AS (PARTITION BY {_DEDUP_KEY})
    QUALIFY row_number() OVER (trip ORDER BY commit_version, id) = 1"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT color, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count({field.name}) AS null_count, count(*) FILTER (value < 0) AS negative_count,
               count(DISTINCT value) AS distinct_count,
               min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
        FROM (SELECT *, {finite_or_null_sql(f"{field.name}::double")} AS value FROM bronze_trips)
        GROUP BY color""" for field in BRONZE if field.dataType in (INT, DOUBLE)
)

RULE_VIOLATIONS = (
    f"WITH trips AS {add_timestamps_sql('bronze_trips')} "
    + " UNION ALL ".join(
        f"SELECT id, '{name}' AS rule_name FROM trips WHERE {condition}"
        for name, condition in _RULES.items()
    )
)

EXACT_DISTINCT_TRIPS = f"""
    SELECT color, pickup_month, count(*) AS bronze_rows, count(DISTINCT ({_DEDUP_KEY})) AS distinct_trips
    FROM {_TRIPS_WITH_MONTH}
    GROUP BY ALL"""

PAYMENT_MIX = f"""
    SELECT pickup_month, vendorid, payment_type, count(*) AS trips,
           count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, vendorid) AS trip_share,
           coalesce(sum(fare_amount), 0) AS fares, coalesce(sum(tip_amount), 0) AS tips,
           sum(tip_amount) FILTER (fare_amount > 0)
               / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
    FROM {_TRIPS_WITH_MONTH}
    GROUP BY pickup_month, vendorid, payment_type"""
