"""SQL fragments for the ``*_sql`` modules that implement the bronze, silver and gold transformations.

Those modules reimplement each corresponding job as a single DuckDB query over the data folder's tables,
without streams, files or Spark. The tests compare each job's output with its reference query.
"""

from farelake.schemas import GOLD_KEY, GOLD_TOTALS, TRIP

KEY = ", ".join(GOLD_KEY)
TOTALS = ", ".join(GOLD_TOTALS)
OLD_TOTALS = {name: name.replace("total_", "old_") for name in GOLD_TOTALS}
UNCHANGED = " AND ".join(
    f"{name} IS NOT DISTINCT FROM {old_name}" for name, old_name in OLD_TOTALS.items()
)
IN_DATE_RANGE = "pickup_time > TIMESTAMP '2015-12-31 23:59:59' AND pickup_time < TIMESTAMP '2021-01-01'"
PASSENGER_SUM = "coalesce(sum(passenger_count), 0)::bigint"


def to_utc_sql(column: str) -> str:
    """Return SQL that converts ``column`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if it is invalid."""
    pattern = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS timestamp) END"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def null_safe_equals_sql(left: str, right: str, columns: list[str]) -> str:
    """Return a null-safe equality condition between two relations on ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


SILVER_TRIPS = f"""(
    SELECT * REPLACE ({to_utc_sql("pickup_time")} AS pickup_time, {to_utc_sql("dropoff_time")} AS dropoff_time)
    FROM silver_trips)"""

GOLD_UPDATES = f"""(
    SELECT * REPLACE ({to_utc_sql("pickup_start_time")} AS pickup_start_time, {to_utc_sql("pickup_end_time")} AS pickup_end_time)
    FROM gold_updates)"""

GOLD_VERSIONS = f"(SELECT DISTINCT * FROM {GOLD_UPDATES})"

# Each version of a key with the previous version's values, which are null for the key's first version.
GOLD_WITH_PREVIOUS = f"""(
    SELECT *, lag(commit_version) OVER by_key AS old_version,
           {", ".join(f"lag({name}) OVER by_key AS {old_name}" for name, old_name in OLD_TOTALS.items())}
    FROM {GOLD_VERSIONS}
    WINDOW by_key AS (PARTITION BY {KEY} ORDER BY commit_version))"""


def gold_snapshot_sql(condition: str = "true") -> str:
    """Return SQL for the latest gold row per key among the versions that satisfy ``condition``."""
    is_latest = (
        f"row_number() OVER (PARTITION BY {KEY} ORDER BY commit_version DESC) = 1"
    )
    return f"(SELECT * FROM {GOLD_VERSIONS} WHERE {condition} QUALIFY {is_latest})"


def build_bronze_sql(*sources: str, ids: str = "NULL::varchar") -> str:
    """Return SQL that unions trip relations into bronze rows, using the expression ``ids`` instead of random ids."""
    columns = f"""
        {ids} AS id, 'yellow' AS color,
        tpep_pickup_datetime AS pep_pickup_datetime, tpep_dropoff_datetime AS pep_dropoff_datetime,
        {", ".join(name for name in TRIP.names if not name.startswith("tpep_"))},
        NULL::double AS ehail_fee, NULL::int AS trip_type"""
    return (
        "("
        + " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)
        + ")"
    )


def add_timestamps_sql(bronze: str) -> str:
    """Return SQL that adds parsed pickup and dropoff timestamps to a bronze relation."""
    timestamp_columns = f"{parse_timestamp_sql('pep_pickup_datetime')} AS pickup_time, {parse_timestamp_sql('pep_dropoff_datetime')} AS dropoff_time"
    return f"(SELECT *, {timestamp_columns} FROM {bronze})"


def build_silver_sql(bronze: str, zones: str = "zones") -> str:
    """Return SQL that transforms a bronze relation into silver rows."""
    duration_seconds = (
        "floor(epoch_us(dropoff_time) / 1e6) - floor(epoch_us(pickup_time) / 1e6)"
    )
    return f"""(
        SELECT id, color, pickup_time::date AS pickup_date, pickup_time, dropoff_time,
               pulocationid AS pickup_zone_id, p.borough AS pickup_borough, p.zone_name AS pickup_zone,
               dolocationid AS dropoff_zone_id, d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
               passenger_count, trip_distance, round(({duration_seconds}) / 60) + 0.0 AS trip_minutes, tip_amount, total_amount
        FROM {add_timestamps_sql(bronze)}
        JOIN {zones} p ON p.locationid = pulocationid
        JOIN {zones} d ON d.locationid = dolocationid
        WHERE {IN_DATE_RANGE})"""


def build_gold_sql(silver: str, *extra_aggregates: str) -> str:
    """Return SQL that aggregates a silver relation into hourly totals, plus any ``extra_aggregates``."""
    return f"""
        SELECT color, date_trunc('hour', pickup_time) AS pickup_start_time,
               date_trunc('hour', pickup_time) + INTERVAL 1 HOUR AS pickup_end_time, pickup_borough, pickup_zone,
               sum(passenger_count)::bigint AS total_passengers, sum(trip_distance) AS total_distance,
               sum(trip_minutes) AS total_minutes, sum(total_amount) AS total_amount, {", ".join(extra_aggregates)}
        FROM {silver}
        GROUP BY ALL"""


def trips_with_max_event_time_sql(group_key: str = "true") -> str:
    """Return SQL that adds to each silver trip the max pickup time for its ``group_key`` over all earlier versions."""
    return f"""(
        WITH clocks AS (
            SELECT {group_key} AS clock_group, commit_version AS clock_version, max(max(pickup_time)) OVER earlier AS clock
            FROM {SILVER_TRIPS}
            GROUP BY 1, 2
            WINDOW earlier AS (
                PARTITION BY clock_group ORDER BY clock_version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        SELECT * FROM {SILVER_TRIPS} JOIN clocks ON clock_group = {group_key} AND clock_version = commit_version)"""
