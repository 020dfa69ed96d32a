"""DuckDB SQL equivalents of the jobs in ``upkeep``."""

from farelake.plans.inputs_sql import (
    DROPPED_LINES,
    FILE_TRIPS,
    FILE_FIRST_ARRIVALS,
    json_field_sql,
)
from farelake.plans.shared_sql import build_bronze_sql, build_gold_sql, build_silver_sql
from farelake.plans.silver_sql import SILVER_WITH_TWO_ZONE_VERSIONS
from farelake.schemas import DOUBLE, build_schema

# Trips from the drop folder, each with its source line ID and its file's first arrival time.
_LANDED_TRIPS = f"""(
    SELECT *, file_name || ':' || line_no AS line_id FROM {FILE_TRIPS} JOIN {FILE_FIRST_ARRIVALS} USING (file_name))"""

GOLD_AFTER_EACH_LOAD = " UNION ALL ".join(
    f"SELECT {load_no} AS round_no, * FROM ({build_gold_sql(build_silver_sql(f'(FROM bronze_trips WHERE {predicate})'))})"
    for load_no, predicate in enumerate(
        ["commit_version <= 13", "commit_version <= 27", "true"], 1
    )
)

GOLD_WITHOUT_PURGED_TRIPS = build_gold_sql(
    build_silver_sql(
        "(FROM bronze_trips WHERE commit_version > 20 OR vendorid IS DISTINCT FROM 4)"
    )
)

GOLD_WITH_TERMINAL_FEES = f"""
    WITH fees AS (
        SELECT file_name || ':' || line_no AS id, {json_field_sql(build_schema(terminal_fee=DOUBLE)[0])} AS fee
        FROM {DROPPED_LINES} JOIN {FILE_FIRST_ARRIVALS} USING (file_name)
        WHERE first_landed >= TIMESTAMP '2019-01-17'),
    silver AS (FROM {build_silver_sql(build_bronze_sql(_LANDED_TRIPS, ids="line_id"))} LEFT JOIN fees USING (id))
    {build_gold_sql("silver", "sum(fee) AS total_terminal_fee")}"""

GOLD_WITH_TWO_ZONE_VERSIONS = build_gold_sql(f"({SILVER_WITH_TWO_ZONE_VERSIONS})")

_LOAD_NO = "1 + (first_landed >= TIMESTAMP '2018-12-24')::int + (first_landed >= TIMESTAMP '2019-01-07')::int"

# Version numbers are omitted because they depend on how the input is batched.
COUNTS_BEFORE_AND_AFTER_LOADS = f"""
    WITH bronze AS {build_bronze_sql(_LANDED_TRIPS, ids=_LOAD_NO)},
    trips AS (SELECT 'bronze' AS layer, id AS loaded_in, passenger_count FROM bronze
              UNION ALL SELECT 'silver', id, passenger_count FROM {build_silver_sql("bronze")}),
    readings AS (SELECT layer, unnest([1, 2, 3]) AS load_no FROM (SELECT unnest(['bronze', 'silver']) AS layer))
    SELECT layer, load_no,
           count(*) FILTER (loaded_in <= load_no) AS rows_as_of,
           coalesce(sum(passenger_count) FILTER (loaded_in <= load_no), 0)::bigint AS passengers_as_of,
           count(*) FILTER (loaded_in > load_no) AS rows_after,
           coalesce(sum(passenger_count) FILTER (loaded_in > load_no), 0)::bigint AS passengers_after
    FROM readings LEFT JOIN trips USING (layer)
    GROUP BY layer, load_no"""
