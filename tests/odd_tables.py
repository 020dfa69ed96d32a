"""Small synthetic edge-case datasets. Values have low cardinality, so ties and duplicates are common."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from farelake.schemas import BRONZE, DOUBLE, INT, SOURCE_TRIP, STRING, TRIP, TRIP_KEY
from farelake.sources.exports import SCHEMAS
from tests.samples import INF, NAN, NEW_YEAR, encode_avro_record, table, encode_varint

ZONES = [
    (1, "Harbor", "Pier", "Core"),
    (2, "Harbor", "Pier", "Outer"),
    (3, "Harbor", "pier ", None),
    (4, None, None, "Core"),
    (5, "Héights", None, "Core"),
    (6, "Héights", 'The "Steps", 霧', "N/A"),
    (7, "Harbor", "\U0001f695 Rank", "Core"),
    (8, "Harbor", "～ Rank", "Core"),
    (2**40, "Nowhere", "Beyond", None),
]
ZONE_LOOKUP_LINES = [
    "LocationID,Borough,Zone,service_zone",
    "1,Harbor,Pier,Core",
    " 002 ,Harbor,New Pier,Outer,surplus",
    "   ",
    '"3","Harbor","pier ",""',
    "2,Repeated,Line,Core",
    "4",
    '6,Héights,"The ""Steps"", 霧",N/A',
    "tbd,Harbor,Planned,Core",
    "7.0,Harbor,Not whole,Core",
    ",Harbor,No id,Core",
    "9,#Back\\slash,'Single', spaced ",
    "99999999999999999999,Too,Large,Core",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2019",
    "12:30:00",
    "2019-02-30 00:00:00",
    "2019-01-01 24:00:00",
    "2019-01-01 10:00:00.1234567",
    "12/31/2018 11:59 PM",
    "2015-12-31 23:59:59",
    "2015-12-31 23:59:59.5",
    "2020-12-31T23:59:59.999999",
    "2021-01-01",
    " 2019-01-01 00:00:29.9 ",
    "2019-01-31 23:59:59",
    "2019-02-01",
]
# Deliberately malformed JSON lines, plus valid but unusual ones.
EDGE_CASE_JSON = [
    "",
    "   ",
    "{}",
    "null",
    "17",
    '"text"',
    "upload interrupted",
    '{"VendorID":2,"tpep_pickup_datetime":"20',
    '{"VendorID":2} trailing',
    '{"VendorID":1}{"VendorID":2}',
    "{'VendorID':1}",
    ' {"vendorid":7,"meter":{"total_amount":1.0,"a":1,"a":2},"stops":[1,{"b":2}],"note":"a\\"b","":null} ',
    '{"VendorID":"1","passenger_count":1.5,"trip_distance":{"miles":2},"RatecodeID":true,"extra":"0.5"}',
    '{"PULocationID":2147483648,"DOLocationID":-2147483648,"fare_amount":3,"tpep_pickup_datetime":"2019-01-02"}',
    '{"mta_tax":[1],"passenger_count":2}',
    '{"tip_amount":null,"passenger_count":2}',
    '{"note":1,"note":"last counts","huge":123456789012345678901234567890123456789012345,"tiny":1e-7}',
    '{"a:1,":0,"b\\":2,":"c:3}","d" : -0.5 ,"passenger_count":007}',
    '{"a:1,":0,"b\\":2,":"c:3}","d" : -0.5 ,"_broken":"no"}',
]
# Deliberately malformed CSV lines.
EDGE_CASE_CSV = [
    "",
    "  ",
    "1",
    "#2,2019-01-01",
    ",,,",
    '+1,2019-01-01,,1.0,12f,2147483648,\\,1,1,two,"12,50",.5,5.,$1,0x1p3' + ",1" * 9,
]
_AVRO_NULL_FIELDS = b"\x02" * 17
# Deliberately malformed records: invalid union index, overlong and overflowing ints, bad lengths, invalid UTF-8.
EDGE_CASE_AVRO = [
    None,
    b"",
    b"{}",
    _AVRO_NULL_FIELDS,
    b"\x01" + _AVRO_NULL_FIELDS,
    b"\x00" + b"\x80" * 5 + b"\x00" + _AVRO_NULL_FIELDS,
    b"\x00" + encode_varint(2**31) + _AVRO_NULL_FIELDS,
    *(
        b"\x02\x00" + encode_varint(size) + b"\xff\xfe" + _AVRO_NULL_FIELDS[1:]
        for size in (-1, 2, 500, 2**62)
    ),
]
VALUES_BY_TYPE = {
    INT: [None, 0, 1, 1, 1, 2, 3, 4, 5, 6, 9, 60, -1],
    DOUBLE: [None, 0.0, -0.0, 0.3, 2.5, 12.8, -12.8],
    STRING: [None, "N", ' Ñ,"y"'],
}


def write(folder: Path, seed: int = 7, only: dict[str, list] | None = None) -> Path:
    """Write all tables with generated edge-case rows, or with the rows in ``only``, leaving other tables empty."""
    rows_by_table = (
        _generate_edge_case_rows(random.Random(seed)) if only is None else only
    )
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(schema, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list]:
    trips = [_generate_trip(rng) for _ in range(60)] + [[None] * len(TRIP)]
    return {
        "zones": ZONES,
        "zone_csv_lines": rng.sample(
            [(3 * index + 5, line) for index, line in enumerate(ZONE_LOOKUP_LINES)],
            len(ZONE_LOOKUP_LINES),
        ),
        "trip_csv_lines": _generate_csv_lines(rng, trips),
        "trip_json_lines": _generate_json_lines(rng, trips),
        "trip_messages": _generate_messages(rng, trips),
        "bronze_trips": [
            _generate_bronze_row(rng, trips, index) for index in range(500)
        ],
        "silver_trips": [_generate_silver_row(rng, index) for index in range(600)],
        "gold_updates": _generate_gold_updates(rng),
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    return NEW_YEAR + timedelta(
        days=rng.choice([-400, -8, -7, -1, 0, 0, 0, 0, 1, 3, 7, 13, 14, 31]),
        minutes=rng.choice([0, 0, 10, 20, 31, 59, 60, 1430]),
        seconds=rng.choice([0, 0, 0, 0.5]),
    )


def _generate_trip(rng: random.Random) -> list:
    def generate_raw_timestamp(timestamp: datetime) -> str | None:
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.3
            else str(timestamp.replace(tzinfo=None))
        )

    pickup = _generate_timestamp(rng)
    dropoff = pickup + timedelta(
        seconds=rng.choice([-90, -30, -24, 0, 29, 30, 90, 600, 21600, 21601])
    )
    timestamps = [generate_raw_timestamp(pickup), generate_raw_timestamp(dropoff)]
    trip = [rng.choice(VALUES_BY_TYPE[field.dataType]) for field in TRIP]
    trip[1:3] = timestamps
    return trip


def _generate_csv_lines(rng: random.Random, trips: list) -> list:
    def to_csv_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        return buffer.getvalue()

    columns = SOURCE_TRIP.names
    headers = {
        "yellow_tripdata_2016-01_0.csv.gz": ",".join(columns),
        "yellow_tripdata_2017-01 a+b%20c.csv.gz": ",".join(columns[:17]),
        "yellow_tripdata_2018-01_2.csv.gz": ",".join(reversed(columns)),
        "yellow_tripdata_2019-01_3.csv.gz": ' vendorid ,"extra",EXTRA,"odd, name",tpep_pickup_datetime',
        "yellow_tripdata_2019-02_4.csv.gz": "",
        "yellow_tripdata_2019-03_5.csv.gz.tmp": ",".join(columns),
        "yellow_tripdata_2020-01_6.csv.gz": ",".join(columns).upper(),
        "green_yellow_tripdata_2019-01_7.csv.gz": ",".join(columns),
    }
    rows = [("yellow_tripdata_2019-04_8.csv.gz", 1, ",".join(columns))]
    for file_name, header in headers.items():
        body = (
            [to_csv_line(trip) for trip in rng.choices(trips, k=25)]
            + EDGE_CASE_CSV
            + [header]
        )
        rng.shuffle(body)
        # Leave large gaps between line numbers so each file is unpacked into multiple part files.
        rows += [
            (file_name, 20_000 * index - 200_000, line)
            for index, line in enumerate([header, *body])
        ]
    return rng.sample(rows, len(rows))


def _generate_json_lines(rng: random.Random, trips: list) -> list:
    def to_json_line(trip: list) -> str:
        record = {
            field: value
            for field, value in zip(SOURCE_TRIP.names, trip)
            if value is not None
        }
        return json.dumps(record, ensure_ascii=False)

    hour_offsets = {
        "a.json": -30,
        "b c+d%20é.json": -1,
        "_c.json": 0,
        "d.json": 72,
        "e.json": 73,
        "f.json.tmp": 0,
    }
    rows = [("blank.json", 1, "", NEW_YEAR), ("upper.JSON", 1, "{}", NEW_YEAR)]
    for file_name, hour_offset in hour_offsets.items():
        for index, line in enumerate(
            [*map(to_json_line, rng.choices(trips, k=30)), *EDGE_CASE_JSON]
        ):
            rows.append(
                (
                    file_name,
                    10_000 * index,
                    line,
                    NEW_YEAR + timedelta(hours=hour_offset + index % 2),
                )
            )
    return rows


def _generate_messages(rng: random.Random, trips: list) -> list:
    start_offsets = {
        ("yellow_taxi", 0): 2**32 - 40,
        ("yellow_taxi", 3): 0,
        ("Yellow_Taxi", 0): 7,
        ("meter_status", 3): 9,
    }
    rows = []
    for (topic, partition), offset in start_offsets.items():
        for _ in range(90):
            trip = rng.choice(trips)
            valid_record = encode_avro_record(trip)
            value = rng.choice(
                [valid_record] * 6
                + [
                    valid_record + b"more",
                    valid_record[:-1],
                    rng.choice(EDGE_CASE_AVRO),
                ]
            )
            key = rng.choice(
                [encode_avro_record(trip[1:2], TRIP_KEY)] * 6 + [None, b"", b"\x02"]
            )
            offset += rng.choice([1] * 12 + [2, 5, 2**18, 2**20])
            hours = rng.choice([-80, -73, -72, -1, -1, -1, 0, 1])
            microseconds = rng.choice([0, 0, 1999])
            sent_at = NEW_YEAR + timedelta(hours=hours, microseconds=microseconds)
            rows.append((key, value, topic, partition, offset, sent_at))
    return rows


def _generate_bronze_row(rng: random.Random, trips: list, index: int) -> dict:
    """Generate a bronze row. Every third row is based on the same trip to produce duplicates."""
    values = trips[0] if index % 3 == 0 else rng.choice(trips)
    trip = {
        name.replace("tpep_", "pep_"): value for name, value in zip(TRIP.names, values)
    }
    trip["id"] = f"{rng.choice('aZé')}{index}"
    trip["color"] = rng.choice(["yellow", "yellow", "green"])
    trip["commit_version"] = rng.choice([0, 3, 20, 21, 50])
    if rng.random() < 0.3:
        trip["total_amount"] = rng.choice([12.8, -12.8, -12.8])
    if rng.random() < 0.06:
        trip[
            rng.choice([field.name for field in BRONZE if field.dataType == DOUBLE])
        ] = rng.choice([NAN, INF, -INF])
    return trip


def _generate_silver_row(rng: random.Random, index: int) -> tuple:
    pickup_zone = rng.choice([ZONES[0]] * 4 + ZONES[:7])
    dropoff_zone = rng.choice(ZONES[:8])
    pickup = _generate_timestamp(rng)
    dropoff = rng.choice(
        [
            None,
            *(
                pickup + timedelta(minutes=minutes)
                for minutes in (-5, 0, 10, 10, 20, 3000)
            ),
        ]
    )
    measures = (
        rng.choice([None, 0, 1, 4, 90]),
        rng.choice([None, 0.0, 2.5]),
        rng.choice(
            [None, -5.0, 0.0, 1.0, 2.0, 3.0, 10.0, 10.0, 20.0, 3000.0] * 5 + [NAN, INF]
        ),
        rng.choice([None, 1.5]),
        rng.choice(
            [None, -12.8, 0.0, 5.0, 5.01, 10.0, 10.0, 20.0, 20.01, 900.0] * 5
            + [NAN, INF]
        ),
    )
    id_and_color = (f"{rng.choice('aZé')}{index}", rng.choice(["yellow", "green"]))
    version = rng.choice([0, 1, 2, 70_000, 70_001, 200_000])
    return (
        *id_and_color,
        pickup.date(),
        pickup,
        dropoff,
        *pickup_zone[:3],
        *dropoff_zone[:3],
        *measures,
        version,
    )


def _generate_gold_updates(rng: random.Random) -> list:
    updates = {}
    for _ in range(500):
        window_start = NEW_YEAR + timedelta(
            hours=rng.choice([-9000, -2, -1, 0, 0, 1, 2, 4])
        )
        color = rng.choice(["yellow", "yellow", "green"])
        borough_and_zone = rng.choice(ZONES[:8])[1:3]
        key = (
            color,
            window_start,
            window_start + timedelta(hours=1),
            *borough_and_zone,
        )
        version = rng.choice(
            [0, 5, 999, 1000, 1001, 1999, 2000, 2001, 3000, 3001, 70_000, 140_000]
        )
        passengers = rng.choice([None, 3, 100, 101, 101, 101])
        minutes = rng.choice([None, 7.0, 7.0, 7.0])
        amount = rng.choice([None, 10.1, 10.1, 10.1, -3.3] * 8 + [1e15, NAN, INF])
        updates[version, key] = (version, *key, passengers, 1.5, minutes, amount)
    rows = list(updates.values())
    return rows + rng.choices(rows, k=80) + [rows[0]] * 200
