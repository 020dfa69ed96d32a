"""DuckDB SQL equivalents of the jobs in ``flow``."""

from farelake.plans.inputs_sql import (
    ARCHIVE_TRIPS,
    FILE_TRIPS,
    FILE_FIRST_ARRIVALS,
    NEXT_ZONES,
    TOPIC_TRIPS,
)
from farelake.plans.shared_sql import (
    PASSENGER_SUM,
    build_bronze_sql,
    gold_snapshot_sql,
    build_gold_sql,
    build_silver_sql,
)

_COMBINED_BRONZE = build_bronze_sql(FILE_TRIPS, TOPIC_TRIPS)

GOLD_FROM_BOTH_SOURCES = build_gold_sql(build_silver_sql(_COMBINED_BRONZE, NEXT_ZONES))

GOLD_FROM_DUPLICATED_ARCHIVE = build_gold_sql(
    build_silver_sql(build_bronze_sql(ARCHIVE_TRIPS, ARCHIVE_TRIPS))
)

GOLD_WITH_BUSY_FLAG = build_gold_sql(
    build_silver_sql(_COMBINED_BRONZE),
    "coalesce(sum(passenger_count) > 100, false) AS is_busy",
)

GOLD_WITH_NEXT_ZONES = build_gold_sql(build_silver_sql("bronze_trips", NEXT_ZONES))

LAYER_TOTALS = f"""
    WITH bronze AS {_COMBINED_BRONZE}, silver AS {build_silver_sql("bronze")}, gold AS ({build_gold_sql("silver")})
    SELECT 'bronze' AS layer, count(*) AS row_count, {PASSENGER_SUM} AS passengers,
           coalesce(sum(total_amount), 0) AS amount
    FROM bronze
    UNION ALL
    SELECT 'silver', count(*), {PASSENGER_SUM}, coalesce(sum(total_amount), 0) FROM silver
    UNION ALL
    SELECT 'gold', count(*), coalesce(sum(total_passengers), 0)::bigint, coalesce(sum(total_amount), 0) FROM gold"""

_ARRIVALS = (
    f"(SELECT *, first_landed AS arrived FROM {FILE_TRIPS} JOIN {FILE_FIRST_ARRIVALS} USING (file_name))",
    f"(SELECT *, max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS arrived FROM {TOPIC_TRIPS})",
)

LAYER_TOTALS_AFTER_EACH_LOAD = f"""
    WITH arrivals AS {build_bronze_sql(*_ARRIVALS, ids="IF(arrived < TIMESTAMP '2019-01-01', [1, 2], [2])")},
    bronze AS (SELECT * REPLACE (unnest(id) AS id) FROM arrivals),
    silver AS {build_silver_sql("bronze")},
    gold AS ({build_gold_sql("silver", "id")}),
    stored AS (
        SELECT id AS wave, 'bronze' AS layer, passenger_count, total_amount FROM bronze
        UNION ALL SELECT id, 'silver', passenger_count, total_amount FROM silver
        UNION ALL SELECT id, 'gold', total_passengers, total_amount FROM gold
        UNION ALL SELECT id, 'busy_hours', total_passengers, total_amount FROM gold WHERE total_passengers > 100),
    readings AS (
        SELECT unnest([0, 1, 2]) AS wave, layer
        FROM (SELECT unnest(['bronze', 'silver', 'gold', 'busy_hours']) AS layer))
    SELECT wave, layer, count(stored.wave) AS row_count, {PASSENGER_SUM} AS passengers,
           coalesce(sum(total_amount), 0) AS amount
    FROM readings LEFT JOIN stored USING (wave, layer)
    GROUP BY ALL"""

LAYER_ROW_COUNTS = f"""
    SELECT 'archive' AS layer, count(*) AS row_count FROM {ARCHIVE_TRIPS}
    UNION ALL SELECT 'zones', count(*) FROM zones
    UNION ALL SELECT 'bronze', count(*) FROM bronze_trips
    UNION ALL SELECT 'silver', count(*) FROM silver_trips
    UNION ALL SELECT 'gold', count(*) FROM {gold_snapshot_sql()}"""
