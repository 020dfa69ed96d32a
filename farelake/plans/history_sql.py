"""DuckDB SQL equivalents of the jobs in ``history``."""

from farelake.plans.shared_sql import (
    GOLD_WITH_PREVIOUS,
    GOLD_UPDATES,
    GOLD_VERSIONS,
    KEY,
    SILVER_TRIPS,
    TOTALS,
    UNCHANGED,
    gold_snapshot_sql,
    build_gold_sql,
    null_safe_equals_sql,
)
from farelake.schemas import GOLD_KEY

_DATED_GOLD = (
    f"(SELECT *, pickup_start_time::date AS pickup_date FROM {gold_snapshot_sql()})"
)
_GOLD_JOIN_CONDITION = null_safe_equals_sql("stored", "fresh", GOLD_KEY)
_SUMS = """
    count(*) AS gold_rows, sum(total_passengers)::bigint AS total_passengers, sum(total_distance) AS total_distance,
    sum(total_minutes) AS total_minutes, sum(total_amount) AS total_amount"""

CURRENT_GOLD = (
    f"SELECT {KEY}, {TOTALS}, commit_version AS last_version FROM {gold_snapshot_sql()}"
)

GOLD_AT_VERSION = f"SELECT {KEY}, {TOTALS}, commit_version AS last_version FROM {gold_snapshot_sql('commit_version <= 2000')}"

RECOMPUTED_GOLD = f"""
    WITH stored AS {gold_snapshot_sql()}, fresh AS ({build_gold_sql(SILVER_TRIPS)})
    SELECT *, IF(EXISTS (FROM stored WHERE {_GOLD_JOIN_CONDITION}), 'updated', 'inserted') AS merge_action FROM fresh
    UNION ALL
    SELECT {KEY}, {TOTALS}, 'kept' FROM stored WHERE NOT EXISTS (FROM fresh WHERE {_GOLD_JOIN_CONDITION})"""

COMMIT_SUMMARIES = f"""
    SELECT commit_version, count(*) FILTER (old_version IS NULL) AS inserted, count(old_version) AS updated,
           count(*) FILTER (old_version IS NOT NULL AND {UNCHANGED}) AS unchanged,
           (sum(inserted) OVER so_far)::bigint AS table_rows,
           (sum(sum(coalesce(total_passengers, 0) - coalesce(old_passengers, 0))) OVER so_far)::bigint
               AS table_passengers
    FROM {GOLD_WITH_PREVIOUS}
    GROUP BY commit_version
    WINDOW so_far AS (ORDER BY commit_version)"""

DAILY_REVISIONS = f"""
    WITH hours AS (
        SELECT {KEY}, list(commit_version ORDER BY commit_version) AS versions,
               list(total_passengers ORDER BY commit_version) AS passengers
        FROM {GOLD_VERSIONS}
        GROUP BY ALL)
    SELECT pickup_start_time::date AS pickup_date, count(*) AS gold_rows,
           count(*) FILTER (len(versions) > 1) AS revised_rows, max(versions[-1] - versions[1]) AS most_versions_open,
           coalesce(sum(passengers[1]), 0)::bigint AS first_passengers,
           coalesce(sum(passengers[-1]), 0)::bigint AS final_passengers,
           first_passengers / nullif(final_passengers, 0) AS first_share
    FROM hours
    GROUP BY pickup_date"""

COMPACTED_HISTORY = f"""
    SELECT 2000::bigint AS commit_version, {KEY}, {TOTALS} FROM {gold_snapshot_sql("commit_version <= 2000")}
    UNION ALL
    SELECT commit_version, {KEY}, {TOTALS} FROM {GOLD_VERSIONS} WHERE commit_version > 2000"""

DUPLICATE_KEYS = f"""
    SELECT {KEY}, count(*) AS stored_rows, count(DISTINCT commit_version) AS versions,
           sum(total_passengers)::bigint AS stored_passengers, sum(total_amount) AS stored_amount,
           last(total_passengers ORDER BY commit_version) AS true_passengers,
           last(total_amount ORDER BY commit_version) AS true_amount
    FROM {GOLD_UPDATES}
    GROUP BY ALL
    HAVING count(*) > 1"""

BUSY_HOURS = f"""
    SELECT {KEY}, {TOTALS}
    FROM {gold_snapshot_sql()}
    WHERE total_passengers > 100
    ORDER BY pickup_borough NULLS FIRST, pickup_zone NULLS FIRST, pickup_start_time"""

BUSY_STREAKS = f"""
    WITH busy AS (
        SELECT *, epoch(pickup_start_time) - 3600 * row_number() OVER series AS streak
        FROM {gold_snapshot_sql()}
        WHERE total_passengers > 100
        WINDOW series AS (PARTITION BY color, pickup_borough, pickup_zone ORDER BY pickup_start_time))
    SELECT color, pickup_borough, pickup_zone,
           min(pickup_start_time) AS first_hour, max(pickup_start_time) AS last_hour, count(*) AS busy_hours,
           sum(total_passengers)::bigint AS passengers, max(total_passengers) AS peak_passengers
    FROM busy
    GROUP BY color, pickup_borough, pickup_zone, streak"""

DAILY_ROLLUP = f"""
    WITH gold AS {_DATED_GOLD}
    SELECT 'zone' AS rollup_level, pickup_date, pickup_borough, pickup_zone, {_SUMS} FROM gold GROUP BY 2, 3, 4
    UNION ALL SELECT 'borough', pickup_date, pickup_borough, NULL, {_SUMS} FROM gold GROUP BY 2, 3
    UNION ALL SELECT 'day', pickup_date, NULL, NULL, {_SUMS} FROM gold GROUP BY 2
    UNION ALL SELECT 'all', NULL, NULL, NULL, {_SUMS} FROM gold HAVING count(*) > 0"""

TOP_ZONES = f"""
    WITH zone_days AS (
        SELECT pickup_date, pickup_borough, pickup_zone, coalesce(sum(total_passengers), 0)::bigint AS passengers
        FROM {_DATED_GOLD}
        GROUP BY ALL)
    SELECT pickup_date, pickup_borough, (row_number() OVER rivals)::int AS zone_rank, pickup_zone, passengers
    FROM zone_days
    WINDOW rivals AS (PARTITION BY pickup_date, pickup_borough ORDER BY passengers DESC, pickup_zone NULLS LAST)
    QUALIFY zone_rank <= 3"""
