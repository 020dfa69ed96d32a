"""DuckDB reference queries for the ``silver`` jobs."""

from farelake.plans.inputs_sql import NEXT_ZONES
from farelake.plans.shared_sql import (
    IN_DATE_RANGE,
    SILVER_TRIPS,
    build_gold_sql,
    null_safe_equals_sql,
    build_silver_sql,
    add_timestamps_sql,
)
from farelake.schemas import GOLD_KEY

_JANUARY = (
    "pickup_time >= TIMESTAMP '2019-01-01' AND pickup_time < TIMESTAMP '2019-02-01'"
)

SILVER_ROWS = f"SELECT * FROM {build_silver_sql('bronze_trips')}"

SILVER_WITH_TWO_ZONE_VERSIONS = f"""
    SELECT * FROM {build_silver_sql("(FROM bronze_trips WHERE commit_version <= 20)")}
    UNION ALL SELECT * FROM {build_silver_sql("(FROM bronze_trips WHERE commit_version > 20)", NEXT_ZONES)}"""

REJECTED_TRIPS = f"""
    SELECT id, pep_pickup_datetime, pulocationid, dolocationid,
           CASE WHEN pickup_time IS NULL THEN 'bad_pickup_time' WHEN NOT ({IN_DATE_RANGE}) THEN 'pickup_out_of_range'
                WHEN NOT EXISTS (FROM zones WHERE locationid = pulocationid) THEN 'unknown_pickup_zone'
                ELSE 'unknown_dropoff_zone' END AS reason
    FROM {add_timestamps_sql("bronze_trips")} WHERE id NOT IN (SELECT id FROM ({SILVER_ROWS}))"""

RECOVERED_TRIPS = f"""
    SELECT * FROM {build_silver_sql("bronze_trips", NEXT_ZONES)}
    WHERE id NOT IN (SELECT id FROM ({SILVER_ROWS}))"""

BACKFILLED_SILVER = f"""
    SELECT * EXCLUDE (commit_version) FROM {SILVER_TRIPS} WHERE NOT ({_JANUARY})
    UNION ALL SELECT * FROM ({SILVER_ROWS}) WHERE {_JANUARY}"""

BACKFILL_IMPACT = f"""
    WITH old AS ({build_gold_sql(f"(FROM {SILVER_TRIPS} WHERE {_JANUARY})", "count(*) AS trips")}),
         new AS ({build_gold_sql(f"(FROM ({SILVER_ROWS}) WHERE {_JANUARY})", "count(*) AS trips")})
    SELECT coalesce(o.pickup_start_time, n.pickup_start_time)::date AS pickup_date,
           count(*) - count(o.trips) AS gained_rows, count(*) - count(n.trips) AS lost_rows,
           coalesce(sum(o.trips), 0)::bigint AS old_trips, coalesce(sum(n.trips), 0)::bigint AS new_trips,
           coalesce(sum(o.total_passengers), 0)::bigint AS old_passengers,
           coalesce(sum(n.total_passengers), 0)::bigint AS new_passengers,
           coalesce(sum(o.total_amount), 0) AS old_amount, coalesce(sum(n.total_amount), 0) AS new_amount
    FROM old o FULL JOIN new n ON {null_safe_equals_sql("o", "n", GOLD_KEY)}
    GROUP BY ALL"""

MONTH_SUMMARIES = f"""
    SELECT date_trunc('month', pickup_time)::date AS pickup_month, count(*) AS trips,
           count(DISTINCT id) AS distinct_ids, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
           coalesce(sum(total_amount), 0) AS amount
    FROM {SILVER_TRIPS}
    GROUP BY ALL"""

ZONE_CHANGES = f"""
    SELECT zone_id AS locationid, zone_change, old_borough, old_zone, new_borough, new_zone,
           (SELECT count(*) FROM bronze_trips WHERE pulocationid = zone_id) AS pickups,
           (SELECT count(*) FROM bronze_trips WHERE dolocationid = zone_id) AS dropoffs
    FROM (SELECT coalesce(o.locationid, n.locationid) AS zone_id,
                 CASE WHEN o.locationid IS NULL THEN 'added' WHEN n.locationid IS NULL THEN 'removed'
                      WHEN NOT ({null_safe_equals_sql("o", "n", ["borough", "zone_name"])}) THEN 'changed' END AS zone_change,
                 o.borough AS old_borough, o.zone_name AS old_zone, n.borough AS new_borough, n.zone_name AS new_zone
          FROM zones o FULL JOIN {NEXT_ZONES} n ON o.locationid = n.locationid)
    WHERE zone_change IS NOT NULL"""
