"""SQL fragments for the ``*_sql`` modules that parse CSV lines, JSON lines and Avro messages into rows."""

from pyspark.sql.types import DataType, StructField

from farelake.plans.shared_sql import to_utc_sql
from farelake.schemas import DOUBLE, INT, SOURCE_TRIP, STRING, TRIP

NOT_BLANK = "trim(line_text, ' ') != ''"


def split_csv_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""list_transform({raw_fields}, lambda c: IF(regexp_full_match(c, '".*"'), replace(c[2:-2], '""', '"'), c))"""


def try_cast_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that casts a string to ``data_type``, or to null if it is empty or invalid."""
    if data_type == STRING:
        return f"nullif({expr}, '')"
    pattern = (
        r"[+-]?\d+" if data_type == INT else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type.simpleString()}) END"


def json_field_sql(field: StructField) -> str:
    """Return SQL that extracts a trip field from the JSON object in column ``doc``."""
    expr = f"(doc ->> '$.{field.name}')"
    is_string = f"json_type(doc, '$.{field.name}') = 'VARCHAR'"
    return (
        expr
        if field.dataType == STRING
        else f"CASE WHEN NOT {is_string} THEN {try_cast_sql(expr, field.dataType)} END"
    )


def _decode_avro_field_sql(source: str, field: StructField) -> str:
    """Return SQL that consumes one Avro field from the hex string ``rest``, which becomes null on a decode error.

    ``head`` is the field's encoded double or varint, and ``raw`` holds its bits as a single integer.
    """
    byte = "('0x' || head[2 * i + 1:2 * i + 2])::int::hugeint"
    if field.dataType == DOUBLE:
        head = "regexp_extract(rest, '^00(.{16})', 1)"
        raw = f"list_sum(list_transform(range(len(head) // 2), lambda i: {byte} << (8 * i)::hugeint))"
        exponent = "(raw >> 52) & 2047"
        fraction = "raw & 4503599627370495"
        magnitude = f"""CASE {exponent} WHEN 2047 THEN IF({fraction} = 0, 'inf', 'nan')::double
                   WHEN 0 THEN ({fraction})::double * 5e-324
                   ELSE (1 + ({fraction})::double / pow(2, 52)) * pow(2, ({exponent})::int - 1023) END"""
        value = f"IF(raw >> 63 = 1, -1, 1) * {magnitude}"
        payload_length = "0"
        is_valid = "true"
    else:
        head = f"regexp_extract(rest, '^00((?:[89A-F].){{0,{4 if field.dataType == INT else 9}}}[0-7].)', 1)"
        raw = f"list_sum(list_transform(range(len(head) // 2), lambda i: ({byte} & 127) << (7 * i)::hugeint))"
        decoded_int = "try_cast(IF(raw & 1 = 1, -(raw + 1) // 2, raw // 2) AS int)"
        if field.dataType == INT:
            value = decoded_int
            payload_length = "0"
            is_valid = f"{decoded_int} IS NOT NULL"
        else:
            payload_length = f"2 * {decoded_int}::bigint"
            value = f"try(decode(unhex(substr(rest, 3 + len(head), {payload_length}))))"
            is_valid = f"{decoded_int} >= 0 AND len(rest) >= 2 + len(head) + {payload_length} AND {value} IS NOT NULL"
    return f"""
        SELECT * EXCLUDE (rest, head, raw), CASE WHEN head != '' THEN {value} END AS {field.name},
               CASE WHEN rest LIKE '02%' THEN rest[3:]
                    WHEN head != '' AND {is_valid} THEN rest[3 + len(head) + {payload_length}:] END AS rest
        FROM (SELECT *, {raw} AS raw FROM (SELECT *, {head} AS head FROM {source}))"""


_AVRO_STEPS = ", ".join(
    f"step{index + 1} AS MATERIALIZED ({_decode_avro_field_sql(f'step{index}', field)})"
    for index, field in enumerate(TRIP)
)
_JSON_FIELDS = ", ".join(
    f"{json_field_sql(field)} AS {field.name.lower()}" for field in SOURCE_TRIP
)
_CSV_FIELDS = ", ".join(
    f"{try_cast_sql(f'cells[{ordinal}]', field.dataType)} AS {field.name}"
    for ordinal, field in enumerate(TRIP, start=1)
)

TOPIC_TRIPS = f"""(
    WITH step0 AS (SELECT *, hex(msg_value) AS rest FROM trip_messages WHERE topic = 'yellow_taxi'), {_AVRO_STEPS}
    SELECT msg_key, msg_value, msg_partition, msg_offset, {to_utc_sql("msg_time")} AS msg_time, rest IS NOT NULL AS decodable,
           {", ".join(f"CASE WHEN rest IS NOT NULL THEN {name} END AS {name}" for name in TRIP.names)}
    FROM step{len(TRIP)})"""

DROPPED_LINES = f"""(
    SELECT file_name, line_no, {to_utc_sql("landed_at")} AS landed_at, NOT {NOT_BLANK} AS blank,
           CASE WHEN json_valid(line_text) THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END END AS doc
    FROM trip_json_lines
    WHERE file_name LIKE '%.json')"""

FILE_FIRST_ARRIVALS = f"(SELECT file_name, min(landed_at) AS first_landed FROM {DROPPED_LINES} GROUP BY ALL)"

FILE_TRIPS = f"(SELECT file_name, line_no, landed_at, {_JSON_FIELDS} FROM {DROPPED_LINES} WHERE NOT blank)"

CSV_LINES = f"""(
    SELECT *, {split_csv_sql("line_text")} AS cells, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           arg_min(line_text, line_no) OVER (PARTITION BY file_name) AS header,
           regexp_full_match(file_name, 'yellow_tripdata_201[6-9].*\\.csv\\.gz') AS is_wanted
    FROM trip_csv_lines)"""

ARCHIVE_TRIPS = f"(SELECT {_CSV_FIELDS} FROM {CSV_LINES} WHERE is_wanted AND NOT is_header AND {NOT_BLANK})"

VALIDATED_ZONES = f"""(
    WITH body AS (
             SELECT line_no, {split_csv_sql("line_text")} AS cells
             FROM zone_csv_lines
             WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines) AND {NOT_BLANK}),
         named AS (
             SELECT line_no, nullif(cells[1], '') AS id_text, nullif(cells[2], '') AS borough,
                    nullif(cells[3], '') AS zone_name, nullif(cells[4], '') AS service_zone,
                    CASE WHEN regexp_full_match(cells[1], ' *[+-]?\\d+ *') THEN try_cast(cells[1] AS bigint) END AS id
             FROM body)
    SELECT *, CASE WHEN id IS NULL THEN 'no_integer_id'
                   WHEN line_no > min(line_no) OVER (PARTITION BY id) THEN 'repeated_id' END AS reason
    FROM named)"""

NEXT_ZONES = f"(SELECT id AS locationid, borough, zone_name, service_zone FROM {VALIDATED_ZONES} WHERE reason IS NULL)"
