"""Test parsing of timestamps, numbers, CSV fields, JSON lines and Avro records. All malformed inputs are synthetic."""

import csv
import io
import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from farelake.functions import avro, json_lines
from farelake.functions.csv_cells import split_csv_line
from farelake.functions.values import parse_numbers, parse_time
from farelake.schemas import BINARY, DOUBLE, INT, STRING, TRIP, build_schema
from tests.comparison import to_records
from tests.odd_tables import EDGE_CASE_AVRO
from tests.samples import INF, NAN, encode_avro_record, make_df

MIXED_SCHEMA = build_schema(whole=INT, text=STRING, number=DOUBLE)

mixed_rows = st.lists(
    st.tuples(
        st.none() | st.integers(-(2**31), 2**31 - 1),
        st.none() | st.text(max_size=200),
        st.none() | st.floats(allow_nan=False),
    ),
    max_size=30,
)
few_examples = settings(max_examples=12, deadline=None, database=None)


def evaluate(spark, expression: Column, inputs, data_type=STRING) -> list:
    """Evaluate ``expression`` with ``inputs`` in a column named ``given`` and return the results in input order."""
    df = make_df(spark, build_schema(given=data_type), [(value,) for value in inputs])
    return [row["result"] for row in to_records(df.select(expression.alias("result")))]


def parse_json_objects(spark, lines: list[str]) -> list[dict | None]:
    df = make_df(spark, build_schema(given=STRING), [(line,) for line in lines])
    return [
        row["object"]
        for row in to_records(
            json_lines.with_parsed_json(df, "object", "given", MIXED_SCHEMA)
        )
    ]


def test_parse_time_accepts_only_valid_timestamps_with_full_dates(spark):
    expected = {
        "2019-01-02": datetime(2019, 1, 2),
        " 2019-01-02T03:04:05 ": datetime(2019, 1, 2, 3, 4, 5),
        "2016-02-29 23:59:59.000001": datetime(2016, 2, 29, 23, 59, 59, 1),
        **dict.fromkeys(
            [
                None,
                "",
                "2019",
                "12:30:00",
                "2019-02-29",
                "2019-01-02 24:00:00",
                "now",
                "2019-01-02\n",
            ]
        ),
    }
    assert evaluate(spark, parse_time("given"), expected) == list(expected.values())


def test_invalid_numbers_parse_to_null(spark):
    expected = {
        ("+7", "-.5"): (7, -0.5),
        ("-2147483648", "1e3"): (-(2**31), 1000.0),
        ("007", "5."): (7, 5.0),
        ("2147483648", "12f"): (None, None),
        ("1.0", "0x1p3"): (None, None),
        ("", "12,50"): (None, None),
        ("-", "1.2.3"): (None, None),
        ("1-2", "."): (None, None),
    }
    raw_df = make_df(spark, build_schema(whole=STRING, number=STRING), list(expected))
    assert parse_numbers(raw_df, MIXED_SCHEMA).collect() == list(expected.values())


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab," \\é', max_size=5), min_size=2, max_size=5), max_size=20
    )
)
def test_split_csv_line_unquotes_fields(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, split_csv_line("given"), buffer.getvalue().splitlines()) == rows
    )


def test_split_csv_line_handles_long_quoted_field(spark):
    assert evaluate(
        spark, split_csv_line("given"), ['1,"' + 'a"",' * 50_000 + '"']
    ) == [["1", 'a",' * 50_000]]


def test_json_line_must_be_exactly_one_object(spark):
    invalid_lines = [
        "",
        "7",
        "null",
        '{"whole":1',
        '{"whole":1} x',
        '{"whole":1},{"whole":2}',
        "{'whole':1}",
    ]
    assert parse_json_objects(spark, invalid_lines) == [None] * len(invalid_lines)
    assert evaluate(spark, json_lines.json_field_types("given"), invalid_lines) == [
        None
    ] * len(invalid_lines)


def test_json_masking_preserves_fields_types_and_syntax_errors(spark):
    same_schema_lines = [
        '{"a":12.5,"b":"2019-01-01 00:10:00","c":-3}',
        '{"a": 0,"b":"N","c":7}',
    ]
    assert (
        evaluate(spark, json_lines.mask_json_values("given"), same_schema_lines)
        == ['{"a":0,"b":"0","c":0}'] * 2
    )
    edge_case_lines = [
        r'{"a\":12,":1}',
        '{":12,":1}',
        r'{"a":"b\":5}"}',
        '{"a":1e5,"a":"x"}',
        '{"a":{"b":1},"c":[1,2]}',
    ]
    invalid_lines = [
        '{"a":012}',
        '{"a":1.}',
        '{"a":-}',
        '{"a":"x}',
        '{"a":"x"y"}',
        '{"a":1,}',
        '{a":1}',
    ]
    lines = same_schema_lines + edge_case_lines + invalid_lines
    masked_lines = evaluate(spark, json_lines.mask_json_values("given"), lines)
    field_types = json_lines.json_field_types("given")
    assert evaluate(spark, field_types, masked_lines) == evaluate(
        spark, field_types, lines
    )


def test_json_type_mismatch_nulls_only_affected_field(spark):
    lines = [
        '{"whole":"1","text":"a","number":2}',
        '{"WHOLE":1,"number":{"text":"inner"},"text":"outer"}',
    ]
    assert parse_json_objects(spark, lines) == [
        {"whole": None, "text": "a", "number": 2.0},
        {"whole": None, "text": "outer", "number": None},
    ]


@few_examples
@given(mixed_rows)
def test_avro_encoding_matches_reference_and_round_trips(spark, rows):
    encoded_df = make_df(spark, MIXED_SCHEMA, rows).select(
        avro.encode(MIXED_SCHEMA).alias("bytes")
    )
    results = encoded_df.withColumn(
        "decoded", avro.decode(MIXED_SCHEMA, "bytes")
    ).collect()
    assert [result.bytes for result in results] == [
        encode_avro_record(row, MIXED_SCHEMA) for row in rows
    ]
    assert [result.decoded for result in results] == rows


def test_avro_verification_accepts_edge_case_values(spark):
    rows = [(None, "", NAN), (-(2**31), "霧", -0.0), (0, None, INF), (None, None, None)]
    encoded = (
        make_df(spark, MIXED_SCHEMA, rows)
        .select(avro.encode(MIXED_SCHEMA, verify=True))
        .collect()
    )
    assert encoded == [(encode_avro_record(row, MIXED_SCHEMA),) for row in rows]


def test_avro_records_are_readable_by_java_library(spark):
    java_avro = spark._jvm.org.apache.avro
    encoded = (
        make_df(spark, MIXED_SCHEMA, [(-(2**31), "霧 " * 99, None)])
        .select(avro.encode(MIXED_SCHEMA))
        .first()[0]
    )
    reader = java_avro.generic.GenericDatumReader(
        java_avro.Schema.parse(json.dumps(avro.avro_schema(MIXED_SCHEMA)))
    )
    decoded = reader.read(
        None, java_avro.io.DecoderFactory.get().binaryDecoder(encoded, None)
    )
    assert json.loads(decoded.toString()) == {
        "whole": -(2**31),
        "text": "霧 " * 99,
        "number": None,
    }


def test_avro_decode_rejects_truncated_records_and_ignores_trailing_bytes(spark):
    valid_record = encode_avro_record([300, "é", 1.5], MIXED_SCHEMA)
    inputs = [valid_record[:length] for length in range(len(valid_record))] + [
        valid_record + b"\xff"
    ]
    decoded = evaluate(spark, avro.decode(MIXED_SCHEMA, "given"), inputs, BINARY)
    assert decoded == [None] * len(valid_record) + [
        {"whole": 300, "text": "é", "number": 1.5}
    ]


def test_malformed_avro_records_do_not_affect_adjacent_rows(spark):
    valid_record = encode_avro_record([4, "text"] + [None] * 16)
    inputs = [
        value for malformed in EDGE_CASE_AVRO for value in (malformed, valid_record)
    ]
    decoded = evaluate(
        spark, avro.decode(TRIP, "given")["tpep_pickup_datetime"], inputs, BINARY
    )
    assert decoded == [None, "text"] * len(EDGE_CASE_AVRO)
