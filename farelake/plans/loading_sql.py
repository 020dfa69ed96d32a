"""DuckDB reference queries for the ``loading`` jobs."""

from farelake.plans.inputs_sql import (
    ARCHIVE_TRIPS,
    VALIDATED_ZONES,
    CSV_LINES,
    NEXT_ZONES,
    NOT_BLANK,
    split_csv_sql,
    try_cast_sql,
)
from farelake.schemas import BRONZE, GOLD, SILVER, TRIP, ZONES

_COLUMNS = ", ".join(
    f"('{table}', '{field.name}', {ordinal}, '{field.dataType.simpleString()}')"
    for table, schema in {
        "bronze": BRONZE,
        "silver": SILVER,
        "gold": GOLD,
        "zones": ZONES,
    }.items()
    for ordinal, field in enumerate(schema, start=1)
)
_LINES_WITH_HEADER_NAMES = f"""(
    SELECT *, list_transform({split_csv_sql("header")}, lambda name: lower(trim(name, ' '))) AS names FROM {CSV_LINES})"""
_FIELDS_BY_NAME = ", ".join(
    f"{try_cast_sql(f'cells[list_position(names, {field.name!r})]', field.dataType)} AS {field.name}"
    for field in TRIP
)

TABLE_COLUMNS = f"""
    SELECT *, IF(table_name = 'zones', (SELECT count(*) FROM {NEXT_ZONES}), 0) AS row_count
    FROM (VALUES {_COLUMNS}) t(table_name, column_name, ordinal, data_type)"""

LOADED_ZONES = f"SELECT * FROM {NEXT_ZONES}"

REJECTED_ZONE_LINES = f"""
    SELECT id_text AS locationid, borough, zone_name, service_zone, reason
    FROM {VALIDATED_ZONES}
    WHERE reason IS NOT NULL"""

ARCHIVED_TRIPS = f"SELECT * FROM {ARCHIVE_TRIPS}"

RANKED_TRIPS = f"""
    SELECT *, rank() OVER (ORDER BY tpep_pickup_datetime NULLS FIRST) AS pickup_rank
    FROM {ARCHIVE_TRIPS}
    ORDER BY pickup_rank"""

HEADER_CHECK_RESULTS = f"""
    SELECT file_name, len(names)::int AS header_cells,
           CASE WHEN names = {TRIP.names} THEN 'match'
                WHEN names = {TRIP.names}[:len(names)] THEN 'prefix'
                WHEN list_sort(names) = {sorted(TRIP.names)} THEN 'reordered'
                ELSE 'other' END AS verdict,
           count(*) FILTER (NOT is_header AND {NOT_BLANK}) AS data_lines,
           count(*) FILTER (NOT is_header AND {NOT_BLANK} AND len(cells) != len(names)) AS ragged_lines
    FROM {_LINES_WITH_HEADER_NAMES}
    GROUP BY file_name, names"""

TRIPS_BY_HEADER = f"""
    SELECT file_name, line_no, {_FIELDS_BY_NAME}
    FROM {_LINES_WITH_HEADER_NAMES}
    WHERE is_wanted AND line_text != header AND {NOT_BLANK}"""
