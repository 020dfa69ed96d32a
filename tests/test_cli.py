"""Test the data lake lifecycle through the CLI: set up, stage, run, query, maintain and rebuild."""

import gzip

import pytest

from farelake.cli import main
from farelake.schemas import SOURCE_TRIP
from tests.comparison import to_sorted_tuples, values

# Synthetic data: two high-occupancy trips in the same hour, and one from a zone found only in the next lookup version.
TRIP_CSV_LINES = [
    "1,2019-01-01 00:10:00,,60,,,,1,1",
    "1,2019-01-01 00:20:00,,5,,,,1,1",
    "1,2019-02-01 00:00:00,,1,,,,2,1",
]
ZONE_LOOKUP_CSV = "LocationID,Borough,Zone,service_zone\n1,Harbor,Pier,Core\n"


def test_end_to_end_ingestion_reporting_and_rebuild(spark, tmp_path, capsys):
    def run_cli(command: str, *args) -> str:
        main([command, *map(str, args)])
        return capsys.readouterr().out

    def run_and_read(command: str, *args):
        output_path = tmp_path / f"result_{len(list(tmp_path.iterdir()))}"
        run_cli(command, *lake_args, *args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    lookup_path = tmp_path / "lookup.csv"
    trips_path = tmp_path / "trips.csv.gz"
    lookup_path.write_text(ZONE_LOOKUP_CSV)
    trips_path.write_bytes(
        gzip.compress(
            "\n".join([",".join(SOURCE_TRIP.names), *TRIP_CSV_LINES]).encode()
        )
    )
    lake_args = ("--lake", tmp_path / "lake")
    drop_args = ("--drop", tmp_path / "drop")
    topic_args = ("--topic-folder", tmp_path / "topic")

    assert run_cli("setup", *lake_args, "--zones", lookup_path) == "loaded 1 zones\n"
    assert (
        run_cli(
            "stage-files", "--archive", trips_path, "--strict", *drop_args, "--files", 2
        )
        == "staged 3 trips\n"
    )
    assert (
        run_cli("stage-topic", "--archive", trips_path, *topic_args)
        == "published 3 trips\n"
    )
    assert (
        run_cli("run", *lake_args, *drop_args, *topic_args)
        == "bronze has 6 rows and silver 4\n"
    )
    assert to_sorted_tuples(
        run_and_read("busy-hours"), "pickup_zone", "total_passengers"
    ) == [("Pier", 130)]
    assert values(run_and_read("changes"), "_change_type") == ["insert"]
    assert values(
        run_and_read("follow", "busy-alerts", "--table", tmp_path / "alerts"),
        "total_passengers",
    ) == [130]
    assert values(
        run_and_read("watch", "sessions", "--table", tmp_path / "sessions"), "trips"
    ) == [4]
    assert (
        values(run_and_read("quarantine", "--table", tmp_path / "quarantine"), "reason")
        == ["unknown_pickup_zone"] * 2
    )
    assert "yellow_taxi" not in run_cli(
        "dead-letters", *topic_args, "--table", tmp_path / "letters"
    )
    assert run_and_read("audit-state").isEmpty()
    run_cli("compact-appends", *lake_args)
    query_args = (
        "SELECT color, count(*) AS trips FROM silver_stream GROUP BY color",
        "--keys",
        "color",
    )
    assert values(
        run_and_read("standing-query", *query_args, "--table", tmp_path / "standing"),
        "trips",
    ) == [4]

    lookup_path.write_text(ZONE_LOOKUP_CSV + "2,Heights,Steps,Core\n")
    run_cli("load-zones", *lake_args, "--zones", lookup_path)
    backfill_args = ("--start", "2019-02-01", "--end", "2019-03-01")
    assert to_sorted_tuples(
        run_and_read("preview-backfill", *backfill_args),
        "gained_rows",
        "old_trips",
        "new_trips",
    ) == [(1, 0, 2)]
    run_cli("backfill", *lake_args, *backfill_args)
    run_cli("compact", *lake_args)
    assert values(
        run_and_read("sql", "SELECT count(*) AS trips FROM silver"), "trips"
    ) == [6]
    run_cli("reset", *lake_args, "gold")
    run_cli("run", *lake_args, "--only", "gold")
    assert values(run_and_read("sql", "SELECT * FROM gold"), "total_passengers") == [
        2,
        130,
    ]

    run_cli("reset", *lake_args, "silver")
    assert (
        run_cli("run", *lake_args, "--only", "silver", "gold")
        == "bronze has 6 rows and silver 6\n"
    )
    assert values(run_and_read("sql", "SELECT * FROM gold"), "total_passengers") == [
        2,
        130,
    ]
    assert f"{tmp_path}/lake/gold/generation=0\n" in run_cli("obsolete", *lake_args)


def test_runs_job_by_name(spark, exports, capsys):
    main(["job", "layer_counts", "--data", str(exports / "sf0.001")])
    assert "|bronze " in capsys.readouterr().out


def test_help_lists_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert (
        "busy_streaks\n    Join each zone's consecutive busy hours"
        in capsys.readouterr().out
    )
