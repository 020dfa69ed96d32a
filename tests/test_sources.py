"""Tests for the archive, drop folder, topic and zone lookup sources, using real files."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit

from farelake.functions import avro, json_lines
from farelake.schemas import MESSAGE, SOURCE_TRIP, TRIP
from farelake.session import get_parallelism
from farelake.sources import archive, drop_folder, topic, zones
from farelake.sources.topic import FolderTopic, KafkaTopic
from farelake.streaming.flow import BatchLimits, Flow
from tests.comparison import to_sorted_tuples, values
from tests.samples import drop_file, make_df, trip_message


def write_csv(path: Path, header: list[str], *lines: str) -> str:
    path.write_bytes(gzip.compress("\n".join([",".join(header), *lines]).encode()))
    return str(path)


def make_trips_df(spark, *pickup_times: str | None):
    return make_df(
        spark,
        TRIP,
        [{"tpep_pickup_datetime": pickup_time} for pickup_time in pickup_times],
    )


def test_csv_columns_map_by_position_unless_strict_or_loaded_by_header(spark, tmp_path):
    names = SOURCE_TRIP.names
    swapped_path = write_csv(
        tmp_path / "swapped.csv.gz",
        [names[3], *names[1:3], names[0], *names[4:]],
        "5,a,b,1",
    )
    shorter_path = write_csv(tmp_path / "shorter.csv.gz", names[:17], "2,a,b,6")
    columns = ("vendorid", "passenger_count")
    assert to_sorted_tuples(archive.read_archive(spark, swapped_path), *columns) == [
        (5, 1)
    ]
    assert to_sorted_tuples(
        archive.read_archive(spark, shorter_path, strict=True), *columns
    ) == [(2, 6)]
    with pytest.raises(archive.HeaderError, match=r"swapped.csv.gz \(reordered\)"):
        archive.read_archive(spark, f"{tmp_path}/*.csv.gz", strict=True)
    assert to_sorted_tuples(
        archive.load_by_header(archive.read_lines(spark, f"{tmp_path}/*")), *columns
    ) == [(1, 5), (2, 6)]


def test_read_archive_skips_only_empty_and_space_only_lines(spark, tmp_path):
    path = write_csv(
        tmp_path / "trips.csv.gz",
        SOURCE_TRIP.names,
        "1, a ",
        "",
        "  ",
        "\t",
        '2,"b,""c"""',
        '3,"open',
    )
    trips = to_sorted_tuples(
        archive.read_archive(spark, path), "vendorid", "tpep_pickup_datetime"
    )
    assert trips == [(None, None), (1, " a "), (2, 'b,"c"'), (3, "open")]


def test_json_line_that_closes_wrapper_array_is_malformed(spark, folder):
    # Synthetic invalid JSON that a parser would accept if it stopped at the closing bracket.
    line = '{"passenger_count":7},{"a":1}] junk'
    Path(folder.path, "broken.json").write_text(line)
    assert values(drop_folder.read_trips(folder), "passenger_count") == [None]
    assert (
        spark.range(1)
        .withColumn("line", lit(line))
        .select(json_lines.json_field_types("line"))
        .first()[0]
        is None
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = to_sorted_tuples(
        archive.read_lines(session, str(tmp_path)), "line_no", "line_text"
    )
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 2001)]


def test_stage_trips_returns_row_count_and_rejects_existing_folder(spark, folder):
    trips_df = make_trips_df(spark, "a", "b", "b", None)
    assert drop_folder.stage_trips(trips_df, folder / "drop", files=3) == 4
    with pytest.raises(AnalysisException):
        drop_folder.stage_trips(trips_df, folder / "drop", files=3)
    assert values(drop_folder.read_trips(folder / "drop"), "tpep_pickup_datetime") == [
        None,
        "a",
        "b",
        "b",
    ]


def test_unfinished_uploads_are_not_read(folder):
    drop_file(folder, "done.json", 1)
    drop_file(folder, "uploading.json.tmp", 2)
    assert values(drop_folder.read_trips(folder), "passenger_count") == [1]


def test_offsets_are_contiguous_across_publish_calls(spark, folder):
    folder_topic = FolderTopic(folder)
    assert [
        topic.publish_trips(
            make_trips_df(spark, *["same"] * count).repartition(2), folder_topic
        )
        for count in (3, 2)
    ] == [3, 2]
    assert values(folder_topic.read(), "msg_offset") == [0, 1, 2, 3, 4]
    assert FolderTopic(folder, "another").read().isEmpty()


def test_publish_writes_nothing_when_avro_round_trip_fails(spark, folder, monkeypatch):
    # Simulate a faulty writer that encodes every field as null.
    monkeypatch.setattr(
        avro, "_write_field", lambda field, _: [pa.array([b"\x02"] * len(field))]
    )
    with pytest.raises(PySparkException, match=avro.ROUND_TRIP_ERROR):
        topic.publish_trips(make_trips_df(spark, "lost"), FolderTopic(folder))
    assert FolderTopic(folder).read().isEmpty()


def test_kafka_options_start_from_earliest_offset_and_tolerate_data_loss(spark):
    # Placeholder address; no connection is made.
    kafka_topic = KafkaTopic(
        spark, "broker.invalid:9093", client_options={"security.protocol": "SASL_SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SASL_SSL",
    }
    assert kafka_topic.writer_options() == {**common_options, "topic": "yellow_taxi"}
    assert kafka_topic.reader_options(500) == {
        **common_options,
        "subscribe": "yellow_taxi",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_from_kafka_maps_connector_columns_to_message_schema(spark):
    kafka_df = make_df(spark, MESSAGE, [trip_message(7, 3)]).toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    messages_df = topic.from_kafka(kafka_df.withColumn("timestampType", lit(0)))
    assert to_sorted_tuples(
        topic.decode_trips(messages_df, "msg_offset"), "msg_offset", "passenger_count"
    ) == [(7, 3)]


def test_load_zones_overwrites_lookup_and_returns_rejected_rows(lake, tmp_path):
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_text(
        'LocationID,Borough,Zone,service_zone\n 03 ,,"Steps, ""Upper"""\n3,Again\nsoon,Planned\n'
    )
    rejected_df = zones.load_zones(lake, str(lookup_path))
    assert lake.table("zones").collect() == [(3, None, 'Steps, "Upper"', None)]
    assert to_sorted_tuples(rejected_df, "borough", "reason") == [
        ("Again", "repeated_id"),
        ("Planned", "no_integer_id"),
    ]
    assert values(lake.table("zones_csv"), "locationid") == [" 03 ", "3", "soon"]


def test_batch_of_many_small_files_produces_one_silver_commit(spark, lake, folder):
    # Spark reads up to 32 small files per task, so this creates three tasks per core.
    num_files = 96 * get_parallelism(spark)
    for i in range(num_files):
        drop_file(folder / "drop", f"{i}.json", i)
    Flow(
        lake,
        folder / "drop",
        limits=BatchLimits(drop_files=num_files),
        streams=["files", "silver"],
    ).run_once()
    assert (lake.bronze.version, lake.silver.version) == (0, 0)
    assert values(lake.silver.read(), "passenger_count") == list(range(num_files))
    assert len(set(values(lake.silver.read(), "id"))) == num_files
