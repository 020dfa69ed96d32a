"""The options that each command takes."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from farelake.cli import commands
from farelake.operators.layers import DEFAULT_BOUNDS
from farelake.operators.totals import BUSY_PASSENGER_THRESHOLD
from farelake.plans.index import discover_jobs
from farelake.sources.drop_folder import DEFAULT_FILE_COUNT
from farelake.sources.topic import MESSAGES_PER_FILE, TRIP_TOPIC
from farelake.storage.lake import LAYERS
from farelake.storage.monthly_table import TARGET_FILE_BYTES
from farelake.streaming.flow import STREAMS, BatchLimits

Command = Callable[[SparkSession, Namespace], None]


def build_parser() -> ArgumentParser:
    """A parser whose result holds the function to call as ``command``."""
    parser = ArgumentParser(
        prog="farelake",
        description="Set up, fill, query and maintain a lake of cab trips.",
    )
    parser.add_argument(
        "--master", help="Spark's master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = inspect.getdoc(command)
        options = subparsers.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for add_group in option_groups:
            add_group(options)
        return options

    required_topic = partial(_topic_options, required=True)
    for command in (commands.setup, commands.load_zones):
        add(command, _lake_options).add_argument(
            "--zones", required=True, help="the zone lookup's CSV file"
        )
    add(commands.stage_files, _archive_options, _drop_options)
    add(commands.stage_topic, _archive_options, required_topic)
    add(commands.run, _lake_options, _topic_options, _bounds_options, _run_options)

    follow = add(
        commands.follow, _lake_options, _feed_options, _commit_options, _view_options
    )
    follow.add_argument("consumer", choices=commands.FEED_CONSUMERS)
    add(commands.watch, _lake_options, _view_options).add_argument(
        "view", choices=commands.SILVER_VIEWS
    )
    add(commands.standing_query, _lake_options, _aggregate_options, _view_options)
    add(commands.quarantine, _lake_options, _bounds_options, _view_options)
    add(commands.dead_letters, required_topic, _view_options)

    add(commands.changes, _lake_options, _feed_options, _result_options)
    add(commands.busy_hours, _lake_options, _report_options, _result_options)
    add(commands.sql, _lake_options, _result_options).add_argument("query")
    add(commands.audit_state, _lake_options, _result_options)

    add(commands.backfill, _lake_options, _bounds_options, _period_options)
    add(
        commands.preview_backfill,
        _lake_options,
        _bounds_options,
        _period_options,
        _result_options,
    )
    add(commands.compact, _lake_options, _period_options, _file_size_options)
    add(commands.compact_appends, _lake_options, _file_size_options)
    add(commands.add_field, _lake_options).add_argument("name")
    add(commands.purge, _lake_options).add_argument("condition")
    add(commands.restore, _lake_options).add_argument("version", type=int)
    add(commands.reset, _lake_options).add_argument("layer", choices=LAYERS)
    add(commands.obsolete, _lake_options)
    add(commands.job, _job_options, _result_options)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key.strip(), value.strip()


def _settings_file(path: str) -> dict[str, str]:
    lines = map(str.strip, Path(path).read_text().splitlines())
    return dict(_setting(line) for line in lines if line and not line.startswith("#"))


def _lake_options(options: ArgumentParser) -> None:
    options.add_argument("--lake", required=True, help="the lake's root folder")
    options.add_argument(
        "--database", default="farelake", help="the SQL database of its tables"
    )


def _archive_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--archive", required=True, help="a glob pattern of the CSV files"
    )
    options.add_argument(
        "--strict", action="store_true", help="refuse files with unexpected headers"
    )


def _drop_options(options: ArgumentParser) -> None:
    options.add_argument("--drop", required=True, help="the drop folder to create")
    options.add_argument(
        "--files", type=int, default=DEFAULT_FILE_COUNT, help="how many files to write"
    )


def _topic_options(options: ArgumentParser, required: bool = False) -> None:
    where = options.add_mutually_exclusive_group(required=required)
    where.add_argument("--kafka", metavar="SERVERS", help="the brokers' addresses")
    where.add_argument("--topic-folder", help="a folder that stands in for the brokers")
    options.add_argument("--topic", default=TRIP_TOPIC)
    options.add_argument(
        "--messages-per-file",
        type=int,
        default=MESSAGES_PER_FILE,
        help="of a topic folder",
    )
    options.add_argument(
        "--kafka-options",
        type=_settings_file,
        metavar="FILE",
        help="lines of KEY=VALUE",
    )


def _bounds_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--pickups-after", default=DEFAULT_BOUNDS.after, metavar="TIME"
    )
    options.add_argument(
        "--pickups-before", default=DEFAULT_BOUNDS.before, metavar="TIME"
    )


def _run_options(options: ArgumentParser) -> None:
    options.add_argument("--drop", help="the drop folder")
    options.add_argument("--green-drop", help="the green fleet's drop folder")
    options.add_argument(
        "--additive",
        action="store_true",
        help="add to gold's stored totals instead of keeping state",
    )
    options.add_argument(
        "--live", action="store_true", help="keep running on one-second triggers"
    )
    options.add_argument(
        "--only", nargs="+", choices=STREAMS, default=STREAMS, help="the streams to run"
    )
    options.add_argument(
        "--lateness",
        metavar="INTERVAL",
        help="bound gold's state by dropping trips this late",
    )
    options.add_argument(
        "--progress-log", metavar="FOLDER", help="record every batch in this table"
    )
    for name, limit in BatchLimits()._asdict().items():
        options.add_argument(
            f"--max-{name.replace('_', '-')}",
            type=int,
            default=limit,
            metavar="N",
            help="per batch",
        )


def _feed_options(options: ArgumentParser) -> None:
    options.add_argument("--from-version", type=int, default=0)


def _commit_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--max-commits",
        type=int,
        default=BatchLimits().commits,
        metavar="N",
        help="per batch",
    )


def _view_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--table",
        required=True,
        help="the folder of the kept table and its stream's progress",
    )
    options.add_argument(
        "--live", action="store_true", help="keep running on one-second triggers"
    )
    _result_options(options)


def _aggregate_options(options: ArgumentParser) -> None:
    options.add_argument("query")
    options.add_argument(
        "--keys",
        required=True,
        nargs="+",
        metavar="COLUMN",
        help="the columns that it groups by",
    )


def _report_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--passengers",
        type=int,
        default=BUSY_PASSENGER_THRESHOLD,
        help="list hours with more",
    )
    options.add_argument("--version", type=int, help="as gold stood at this version")


def _period_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--start", metavar="TIME", help="the first pickup time of the period"
    )
    options.add_argument(
        "--end", metavar="TIME", help="the first pickup time after the period"
    )


def _file_size_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the size to aim for"
    )


def _job_options(options: ArgumentParser) -> None:
    jobs = discover_jobs()
    options.add_argument("name", choices=jobs, metavar="NAME")
    options.add_argument(
        "--data", required=True, help="the folder of the exported tables"
    )
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )


def _result_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="without --output, how many rows to show"
    )
