"""DuckDB SQL equivalents of the jobs in ``ingest``. Bronze's randomly generated ids are excluded."""

from farelake.plans.inputs_sql import (
    DROPPED_LINES,
    FILE_TRIPS,
    TOPIC_TRIPS,
    json_field_sql,
)
from farelake.plans.shared_sql import (
    PASSENGER_SUM,
    build_bronze_sql,
    null_safe_equals_sql,
    to_utc_sql,
    parse_timestamp_sql,
)
from farelake.schemas import SOURCE_TRIP, STRING, TRIP

_FIELDS = ", ".join(TRIP.names)
_RUN_METRICS = (
    f"count(*) AS bronze_rows, count(*) AS distinct_ids, {PASSENGER_SUM} AS passengers"
)
_HAS_TYPE_MISMATCH = " OR ".join(
    f"(json_type(doc, '$.{field.name}') != 'NULL' AND {json_field_sql(field)} IS NULL)"
    for field in SOURCE_TRIP
    if field.dataType != STRING
)

FILE_BRONZE = f"SELECT * EXCLUDE (id) FROM {build_bronze_sql(FILE_TRIPS)}"

TOPIC_BRONZE = f"SELECT * EXCLUDE (id) FROM {build_bronze_sql(TOPIC_TRIPS)}"

BRONZE_BY_CHANNEL = f"""
    SELECT *, 'files' AS channel FROM ({FILE_BRONZE})
    UNION ALL
    SELECT *, 'topic' FROM ({TOPIC_BRONZE})"""

RUNS_PER_FILE = f"""
    WITH files AS (SELECT file_name, min(landed_at) AS first_landed FROM {DROPPED_LINES} GROUP BY ALL)
    SELECT file_name, IF(first_landed < TIMESTAMP '2019-01-01', 1, 2) AS run_no, {_RUN_METRICS}
    FROM {FILE_TRIPS} JOIN files USING (file_name)
    GROUP BY ALL"""

RUNS_PER_PARTITION = f"""
    WITH log AS (SELECT *, max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS clock
                 FROM {TOPIC_TRIPS})
    SELECT IF(clock < TIMESTAMP '2019-01-01', 1, 2) AS run_no, msg_partition,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, {_RUN_METRICS}
    FROM log
    GROUP BY ALL"""

LINE_CLASSES_PER_FILE = f"""
    WITH lines AS (
        SELECT *, {_HAS_TYPE_MISMATCH} AS ill_typed, {parse_timestamp_sql("(doc ->> '$.tpep_pickup_datetime')")} AS pickup
        FROM {DROPPED_LINES})
    SELECT file_name, count(*) AS all_lines, count(*) FILTER (blank) AS blank_lines,
           count(*) FILTER (NOT blank AND doc IS NULL) AS broken_lines, count(*) FILTER (ill_typed) AS ill_typed_lines,
           count(*) FILTER (doc IS NOT NULL AND ill_typed IS NOT TRUE) AS good_lines,
           min(pickup) AS first_pickup, max(pickup) AS last_pickup
    FROM lines
    GROUP BY file_name"""

JSON_FIELD_TYPES = f"""
    WITH members AS (
        SELECT file_name, line_no, landed_at, member.key AS member_name, arg_max(member.type, member.id) AS type
        FROM {DROPPED_LINES}, json_each(doc) member
        GROUP BY ALL)
    SELECT member_name,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           member_name IN {tuple(SOURCE_TRIP.names)} AS is_declared, count(*) AS line_count,
           count(DISTINCT file_name) AS file_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM members
    GROUP BY ALL"""

INVALID_MESSAGES = f"""
    WITH sized AS (
             SELECT *, list_transform(range(5), lambda i: (2 * strlen(tpep_pickup_datetime)) >> (7 * i)) AS rests
             FROM {TOPIC_TRIPS}),
         keyed AS (
             SELECT *, list_transform(list_filter(rests, lambda rest, place: place = 1 OR rest > 0),
                                      lambda rest: printf('%02X', (rest & 127) + IF(rest > 127, 128, 0))) AS varint,
                    '00' || array_to_string(varint, '') || hex(encode(tpep_pickup_datetime)) AS right_key
             FROM sized)
    SELECT msg_partition, msg_offset, msg_time, octet_length(msg_value)::int AS value_bytes,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                WHEN NOT decodable THEN 'bad_value'
                WHEN msg_key IS NULL THEN 'no_key'
                WHEN hex(msg_key) != coalesce(right_key, '02') THEN 'wrong_key' END AS reason
    FROM keyed
    WHERE reason IS NOT NULL"""

MISSING_OFFSETS = f"""
    WITH neighbors AS (
        SELECT *, lag(msg_offset) OVER log AS before, lag(msg_time) OVER log AS before_time
        FROM trip_messages
        WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset))
    SELECT topic, msg_partition, before + 1 AS first_missing, msg_offset - 1 AS last_missing,
           msg_offset - before - 1 AS missing_count,
           {to_utc_sql("before_time")} AS time_before, {to_utc_sql("msg_time")} AS time_after
    FROM neighbors
    WHERE msg_offset - before > 1"""

PARTITION_STATS = f"""
    WITH losses AS (SELECT topic, msg_partition, sum(missing_count) AS lost FROM ({MISSING_OFFSETS}) GROUP BY ALL),
         topics AS (SELECT topic, count(*) / count(DISTINCT msg_partition) AS mean FROM trip_messages GROUP BY ALL)
    SELECT topic, msg_partition, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::bigint AS value_bytes,
           coalesce(lost, 0)::bigint AS missing_offsets, count(*) / mean AS load
    FROM trip_messages JOIN topics USING (topic) LEFT JOIN losses USING (topic, msg_partition)
    GROUP BY topic, msg_partition, lost, mean"""

DELIVERY_DELAYS = f"""
    WITH arrivals(channel, arrived_at, pickup) AS (
             SELECT 'files', landed_at, {parse_timestamp_sql("tpep_pickup_datetime")} FROM {FILE_TRIPS}
             UNION ALL
             SELECT 'topic', msg_time, {parse_timestamp_sql("tpep_pickup_datetime")} FROM {TOPIC_TRIPS}),
         delays AS (SELECT *, floor(epoch(arrived_at)) - floor(epoch(pickup)) AS delay FROM arrivals)
    SELECT channel, arrived_at::date AS arrival_date, count(*) AS trips, count(*) FILTER (delay < 0) AS before_pickup,
           count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
           count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day, count(*) FILTER (delay > 86400) AS over_a_day
    FROM delays
    GROUP BY ALL"""

SOURCE_COUNT_MISMATCHES = f"""
    WITH records AS (
        SELECT {_FIELDS}, true AS in_file FROM {FILE_TRIPS} UNION ALL SELECT {_FIELDS}, false FROM {TOPIC_TRIPS})
    SELECT {_FIELDS}, count(*) FILTER (in_file) AS file_copies, count(*) FILTER (NOT in_file) AS topic_copies
    FROM records
    WHERE {" OR ".join(f"{name} IS NOT NULL" for name in TRIP.names)}
    GROUP BY ALL
    HAVING file_copies != topic_copies"""

MATCHED_PAIRS = f"""
    SELECT file_name, line_no, msg_partition, msg_offset,
           epoch_us(landed_at) // 1000 - epoch_us(msg_time) // 1000 AS lag_ms
    FROM {FILE_TRIPS} f JOIN {TOPIC_TRIPS} m ON {null_safe_equals_sql("f", "m", TRIP.names)}
    WHERE f.tpep_pickup_datetime IS NOT NULL
      AND landed_at BETWEEN msg_time - INTERVAL 3 DAYS AND msg_time + INTERVAL 3 DAYS"""
