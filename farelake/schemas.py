"""Central schema definitions for the lake."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def add_amount_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return ``schema`` extended with a double column for each name."""
    return build_schema(schema, **dict.fromkeys(names, DOUBLE))


def get_extra_columns(base_schema: StructType, schema: StructType) -> list[str]:
    """Return the names of the columns in ``schema`` that are not in ``base_schema``."""
    return [name for name in schema.names if name not in base_schema.names]


def total_of(amount: str) -> str:
    """Return the name of the gold column that sums an added amount column."""
    return f"total_{amount}"


def to_ddl(schema: StructType) -> str:
    """Format a schema as the column list of a CREATE TABLE statement."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


# Raw trip schema. Field order and casing match the taxi meter exports.
SOURCE_TRIP = build_schema(
    VendorID=INT,
    tpep_pickup_datetime=STRING,
    tpep_dropoff_datetime=STRING,
    passenger_count=INT,
    trip_distance=DOUBLE,
    RatecodeID=INT,
    store_and_fwd_flag=STRING,
    PULocationID=INT,
    DOLocationID=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)
TRIP = build_schema(**{field.name.lower(): field.dataType for field in SOURCE_TRIP})
TRIP_KEY = build_schema(tpep_pickup_datetime=STRING)


class Fleet(NamedTuple):
    """A taxi fleet's color and source schema. Its pickup and dropoff time columns start with ``time_prefix``."""

    color: str
    time_prefix: str
    schema: StructType


YELLOW = Fleet("yellow", "tpep_", SOURCE_TRIP)
_GREEN_FIELDS = {
    field.name.replace("tpep_", "lpep_"): field.dataType for field in SOURCE_TRIP
}
GREEN = Fleet(
    "green", "lpep_", build_schema(**_GREEN_FIELDS, ehail_fee=DOUBLE, trip_type=INT)
)

ZONES = build_schema(
    locationid=LONG, borough=STRING, zone_name=STRING, service_zone=STRING
)

BRONZE = build_schema(
    id=STRING,
    color=STRING,
    vendorid=INT,
    pep_pickup_datetime=STRING,
    pep_dropoff_datetime=STRING,
    store_and_fwd_flag=STRING,
    ratecodeid=INT,
    pulocationid=INT,
    dolocationid=INT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
    trip_type=INT,
    congestion_surcharge=DOUBLE,
)
# Bronze rows that match on these columns are duplicates of the same trip.
TRIP_DEDUP_KEY = [name for name in BRONZE.names if name != "id"]
# Lineage columns stored with each bronze row to identify its source file or message.
BRONZE_LINEAGE = build_schema(source_file=STRING, msg_partition=INT, msg_offset=LONG)

SILVER = build_schema(
    id=STRING,
    color=STRING,
    pickup_date=DATE,
    pickup_time=TIMESTAMP,
    dropoff_time=TIMESTAMP,
    pickup_zone_id=INT,
    pickup_borough=STRING,
    pickup_zone=STRING,
    dropoff_zone_id=INT,
    dropoff_borough=STRING,
    dropoff_zone=STRING,
    passenger_count=INT,
    trip_distance=DOUBLE,
    trip_minutes=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
)
ROUTE_KEY = ["pickup_zone_id", "dropoff_zone_id"]

GOLD_KEY_SCHEMA = build_schema(
    color=STRING,
    pickup_start_time=TIMESTAMP,
    pickup_end_time=TIMESTAMP,
    pickup_borough=STRING,
    pickup_zone=STRING,
)
GOLD = build_schema(
    GOLD_KEY_SCHEMA,
    total_passengers=LONG,
    total_distance=DOUBLE,
    total_minutes=DOUBLE,
    total_amount=DOUBLE,
)
GOLD_KEY = GOLD_KEY_SCHEMA.names
GOLD_TOTALS = [name for name in GOLD.names if name not in GOLD_KEY]

MESSAGE = build_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
)

VERSION = "commit_version"
VERSIONED = build_schema(commit_version=LONG)
