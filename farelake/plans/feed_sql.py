"""DuckDB reference queries for the ``feed`` jobs."""

from farelake.plans.shared_sql import (
    GOLD_WITH_PREVIOUS,
    GOLD_VERSIONS,
    KEY,
    OLD_TOTALS,
    TOTALS,
    UNCHANGED,
    gold_snapshot_sql,
    null_safe_equals_sql,
)
from farelake.schemas import GOLD_KEY, GOLD_TOTALS

ALL_CHANGES = f"""
    SELECT {KEY}, {TOTALS}, IF(old_version IS NULL, 'insert', 'update_postimage') AS _change_type,
           commit_version AS _commit_version
    FROM {GOLD_WITH_PREVIOUS}
    UNION ALL
    SELECT {KEY}, {", ".join(OLD_TOTALS.values())}, 'update_preimage', commit_version
    FROM {GOLD_WITH_PREVIOUS}
    WHERE old_version IS NOT NULL"""

LATER_CHANGES = f"SELECT * FROM ({ALL_CHANGES}) WHERE _commit_version >= 2000"

NET_CHANGES = f"""
    WITH compared AS (
        SELECT later.* EXCLUDE (commit_version), IF(earlier.commit_version IS NULL, 'insert', 'update') AS net_change,
               {", ".join(f"earlier.{name} AS {old}" for name, old in OLD_TOTALS.items())}
        FROM {gold_snapshot_sql("commit_version <= 3000")} later
        LEFT JOIN {gold_snapshot_sql("commit_version <= 1000")} earlier ON {null_safe_equals_sql("later", "earlier", GOLD_KEY)})
    SELECT * FROM compared WHERE net_change = 'insert' OR NOT ({UNCHANGED})"""

_CHANGE_IMAGE_COLUMNS = ", ".join(
    f"IF(_change_type = 'update_postimage', {old}, {new}) AS {new}"
    for new, old in OLD_TOTALS.items()
)

RESTORE_CHANGES = f"""
    WITH changes AS (
        SELECT unnest(IF(restored.commit_version IS NULL, ['delete'], ['update_preimage', 'update_postimage']))
                   AS _change_type,
               latest.*, {", ".join(f"restored.{name} AS {old}" for name, old in OLD_TOTALS.items())}
        FROM {gold_snapshot_sql()} latest
        LEFT JOIN {gold_snapshot_sql("commit_version <= 2000")} restored ON {null_safe_equals_sql("latest", "restored", GOLD_KEY)})
    SELECT {KEY},
           {_CHANGE_IMAGE_COLUMNS}, _change_type, (SELECT max(commit_version) + 1 FROM gold_updates) AS _commit_version
    FROM changes
    WHERE _change_type = 'delete' OR NOT ({UNCHANGED})"""

AMOUNT_DECREASES = f"""
    SELECT {KEY}, commit_version, old_amount, total_amount AS new_amount
    FROM {GOLD_WITH_PREVIOUS}
    WHERE total_amount < old_amount"""

REPLICA_ROWS = f"""
    SELECT {KEY}, {", ".join(f"last({name} ORDER BY commit_version) AS {name}" for name in GOLD_TOTALS)},
           min(commit_version) AS first_version, max(commit_version) AS last_version, count(*) - 1 AS updates
    FROM {GOLD_VERSIONS}
    GROUP BY ALL"""

VALIDITY_RANGES = f"""
    SELECT {KEY}, {TOTALS}, commit_version AS valid_from,
           lead(commit_version) OVER (PARTITION BY {KEY} ORDER BY commit_version) AS valid_to
    FROM {GOLD_WITH_PREVIOUS}
    WHERE old_version IS NULL OR NOT ({UNCHANGED})"""

BOROUGH_DAYS = f"""
    SELECT pickup_borough, pickup_start_time::date AS pickup_date, count(*) AS gold_rows,
           coalesce(sum(total_passengers), 0)::bigint AS passengers, coalesce(sum(total_amount), 0) AS amount
    FROM {gold_snapshot_sql()}
    GROUP BY ALL"""

BUSY_THRESHOLD_CROSSINGS = f"""
    SELECT {KEY}, commit_version, old_passengers AS previous_passengers, total_passengers
    FROM {GOLD_WITH_PREVIOUS}
    WHERE total_passengers > 100 AND coalesce(old_passengers, 0) <= 100"""
