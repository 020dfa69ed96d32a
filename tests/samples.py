"""Factories for synthetic test rows, with defaults for any fields a test does not specify."""

import json
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.schemas import DOUBLE, INT, TRIP, TRIP_KEY
from farelake.storage.folders import Folder

NEW_YEAR = datetime(2019, 1, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
TWO_ZONES = [(1, "Harbor", "Pier", "Core"), (2, "Harbor", None, "Core")]


def table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list) -> DataFrame:
    """Build a single-partition DataFrame from rows in any format accepted by ``table``."""
    return spark.createDataFrame(table(schema, rows), schema).coalesce(1)


def bronze_trip(
    trip_id: str, pickup: str | None = "2019-01-01 00:10:00", **overrides
) -> dict:
    defaults = {
        "color": "yellow",
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
    }
    return {"id": trip_id, "pep_pickup_datetime": pickup, **defaults, **overrides}


def silver_trip(trip_id: str, minute_offset: float = 0, **overrides) -> dict:
    """Build a silver row with a pickup time ``minute_offset`` minutes after ``NEW_YEAR``."""
    pickup = NEW_YEAR + timedelta(minutes=minute_offset)
    defaults = {
        "color": "yellow",
        "pickup_zone_id": 1,
        "dropoff_zone_id": 2,
        "pickup_zone": "Pier",
        "passenger_count": 1,
    }
    return {
        "id": trip_id,
        "pickup_date": pickup.date(),
        "pickup_time": pickup,
        **defaults,
        **overrides,
    }


def gold_row(zone: str | None, total_passengers: int | None, **overrides) -> dict:
    """Build a gold row with a zone's totals for the one-hour window starting at ``NEW_YEAR``."""
    window = {
        "pickup_start_time": NEW_YEAR,
        "pickup_end_time": NEW_YEAR + timedelta(hours=1),
    }
    return {
        "color": "yellow",
        **window,
        "pickup_zone": zone,
        "total_passengers": total_passengers,
        **overrides,
    }


def source_trip(passenger_count: int) -> dict:
    """Build a trip between the two sample zones, using the source schema's field names."""
    pickup = "2019-01-01 00:10:00"
    return {
        "tpep_pickup_datetime": pickup,
        "PULocationID": 1,
        "DOLocationID": 2,
        "passenger_count": passenger_count,
    }


def drop_file(drop_folder: Folder, file_name: str, *passenger_counts: int) -> None:
    """Atomically write a JSON Lines file with one trip per value in ``passenger_counts``."""
    lines = "".join(json.dumps(source_trip(count)) + "\n" for count in passenger_counts)
    temp_path = Path(drop_folder.create().path, f"{file_name}.part")
    temp_path.write_text(lines)
    temp_path.rename(temp_path.with_name(file_name))


def trip_message(offset: int, passenger_count: int) -> tuple:
    """Build a valid Avro-encoded message for the trip topic."""
    trip = {name.lower(): value for name, value in source_trip(passenger_count).items()}
    key = encode_avro_record([trip["tpep_pickup_datetime"]], TRIP_KEY)
    return (
        key,
        encode_avro_record([trip.get(name) for name in TRIP.names]),
        "yellow_taxi",
        0,
        offset,
        NEW_YEAR,
    )


def encode_avro_record(values: list, schema: StructType = TRIP) -> bytes:
    """Encode an Avro record manually, independently of the library's codec."""
    record = b""
    for value, field in zip(values, schema):
        if value is None:
            record += b"\x02"
        elif field.dataType == DOUBLE:
            record += b"\x00" + struct.pack("<d", value)
        elif field.dataType == INT:
            record += b"\x00" + encode_varint(value)
        else:
            record += b"\x00" + encode_varint(len(value.encode())) + value.encode()
    return record


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded_bytes = []
    while zigzag > 127:
        encoded_bytes.append(128 + zigzag % 128)
        zigzag //= 128
    return bytes([*encoded_bytes, zigzag])
