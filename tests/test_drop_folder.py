"""Test that the drop folder stream discovers completed files with a single directory listing."""

import json

from farelake.schemas import LONG, STRING, build_schema
from farelake.sources import unpack
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.medallion import ingest_files
from tests.comparison import to_sorted_tuples, values
from tests.idling import collect_idle_jobs
from tests.samples import drop_file, make_df, source_trip

LINES_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)


def land_trips(drop_folder, *locations: tuple[str, int]) -> None:
    """Write one trip per (file name, line number) pair, using the pair's index as the passenger count."""
    lines = [
        (*location, json.dumps(source_trip(index)))
        for index, location in enumerate(locations)
    ]
    unpack.land_files(make_df(drop_folder.spark, LINES_SCHEMA, lines), drop_folder)


def test_idle_polling_with_many_ingested_files_runs_no_spark_jobs(spark, lake, folder):
    land_trips(folder / "drop", *((f"{index}.json", 1) for index in range(40)))
    threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    original_threshold = spark.conf.get(threshold_key)
    spark.conf.set(threshold_key, "32")
    try:
        assert not collect_idle_jobs(
            spark, ingest_files(folder / "drop", lake.bronze, Pace.EAGER)
        )
    finally:
        spark.conf.set(threshold_key, original_threshold)
    assert values(lake.bronze.read(), "passenger_count") == list(range(40))


def test_ingestion_preserves_file_names_and_reads_all_parts(lake, folder):
    locations = [
        ("_a, b:é/50%+{c}.json", 1),
        ("long.json", 1),
        ("long.json", 10 * unpack.LINES_PER_PART),
    ]
    land_trips(folder / "drop", *locations, ("upload.json.tmp", 1))
    land_trips(folder / "drop")
    land_trips(folder / "drop", locations[0])
    await_completion(ingest_files(folder / "drop", lake.bronze, Pace.ONCE))
    bronze_df = lake.bronze.read(build_schema(source_file=STRING)).withColumn(
        "name", unpack.extract_landed_file_name("source_file")
    )
    assert to_sorted_tuples(bronze_df, "passenger_count", "name") == [
        (index, locations[index][0]) for index in (0, 0, 1, 2)
    ]


def test_ingests_only_completed_top_level_entries(lake, folder):
    drop_folder = folder / "drop"
    await_completion(ingest_files(drop_folder, lake.bronze, Pace.ONCE))
    drop_file(drop_folder, "whole.json", 1)
    drop_file(drop_folder / "parts.json", "part-0.txt", 2)
    drop_file(drop_folder / "parts.json.tmp", "part-0.json", 3)
    drop_file(drop_folder / "done", "whole.json", 4)
    drop_file(drop_folder, "part-0.json.tmp", 5)
    await_completion(ingest_files(drop_folder, lake.bronze, Pace.ONCE))
    assert values(lake.bronze.read(), "passenger_count") == [1, 2]
