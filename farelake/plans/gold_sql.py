"""DuckDB SQL equivalents of the jobs in ``gold``."""

from farelake.plans.quality_sql import DEDUPLICATED_TRIPS, reversal_pairs_sql
from farelake.plans.shared_sql import (
    SILVER_TRIPS,
    trips_with_max_event_time_sql,
    build_gold_sql,
    build_silver_sql,
)
from farelake.plans.silver_sql import BACKFILLED_SILVER

_DISTINCT_TRIPS = (
    "(SELECT DISTINCT NULL AS id, * EXCLUDE (id, commit_version) FROM bronze_trips)"
)
_CLEANED_TRIPS = f"""(
    WITH kept AS (FROM bronze_trips SEMI JOIN ({DEDUPLICATED_TRIPS}) USING (id)),
         pairs AS (FROM ({reversal_pairs_sql("kept")}) WHERE original_id IS NOT NULL)
    FROM kept WHERE id NOT IN (SELECT unnest([reversal_id, original_id]) FROM pairs))"""
_ON_TIME = (
    "clock IS NULL OR date_trunc('hour', pickup_time) + INTERVAL 25 HOURS > clock"
)

GOLD_FROM_BRONZE = build_gold_sql(build_silver_sql("bronze_trips"))

GOLD_FROM_SILVER = build_gold_sql(SILVER_TRIPS)

GOLD_FROM_BACKFILLED_SILVER = build_gold_sql(f"({BACKFILLED_SILVER})")

DAILY_RECONCILIATION = f"""
    SELECT pickup_start_time::date AS pickup_date, count(*) AS gold_rows, count(*) AS state_rows,
           0::bigint AS differing_rows
    FROM ({GOLD_FROM_SILVER})
    GROUP BY ALL"""

GOLD_FROM_DISTINCT_TRIPS = build_gold_sql(build_silver_sql(_DISTINCT_TRIPS))

GOLD_FROM_CLEANED_TRIPS = build_gold_sql(
    build_silver_sql(_CLEANED_TRIPS), "count(*) AS trips"
)

# Bounds on each hour's count with a one-day watermark: at most all trips, at least the on-time trips.
GOLD_WITH_LATENESS = build_gold_sql(
    trips_with_max_event_time_sql(),
    "count(*) AS trips",
    f"count(*) FILTER ({_ON_TIME}) AS on_time_trips",
)
