"""Jobs that ingest the drop folder and the topic into bronze and audit both sources."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, unix_seconds

from farelake.functions.values import sum_or_zero
from farelake.operators import intake, quality
from farelake.plans import inputs
from farelake.schemas import BRONZE, BRONZE_LINEAGE
from farelake.session import get_parallelism
from farelake.sources import drop_folder, unpack
from farelake.sources.exports import ExportedTable, read_table
from farelake.sources.topic import decode_trips, filter_by_topic
from farelake.storage.append_table import APPEND_METADATA_SCHEMA, AppendTable
from farelake.storage.workspace import materialize, new_run_folder, scratch_folder
from farelake.streaming.control import Pace, await_completion, running
from farelake.streaming.matching import ChannelMatches
from farelake.streaming.medallion import (
    FILE_INGEST,
    TOPIC_INGEST,
    ingest_files,
    ingest_topic,
)
from farelake.streaming.progress import get_state_metrics
from farelake.streaming.replay import compute_slice_boundaries, run_replays, replayed
from farelake.streaming.watch import DeadLetters

log = logging.getLogger(__name__)

SECOND_RUN_START = "2019-01-01 00:00:00"


def bronze_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the drop folder into bronze, writing one row with a generated id per non-blank line."""
    bronze = inputs.create_empty_lake(spark).bronze
    with inputs.filled_drop_folder(spark, data_dir) as drop_dir:
        await_completion(
            ingest_files(
                drop_dir, bronze, Pace.ONCE, inputs.get_files_per_batch(drop_dir)
            )
        )
    return bronze.read()


def bronze_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip topic into bronze, writing one row with a generated id per message."""
    bronze = inputs.create_empty_lake(spark).bronze
    with inputs.filled_topic(spark, data_dir) as topic:
        await_completion(ingest_topic(topic, bronze, Pace.ONCE))
    return bronze.read()


def bronze_two_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both sources concurrently into one bronze table; return it with each row's ``channel``."""
    bronze = inputs.create_empty_lake(spark).bronze
    with (
        inputs.filled_drop_folder(spark, data_dir) as drop_dir,
        inputs.filled_topic(spark, data_dir) as topic,
        running(
            ingest_files(
                drop_dir, bronze, Pace.ONCE, inputs.get_files_per_batch(drop_dir)
            )
        ) as queries,
    ):
        await_completion(*queries, ingest_topic(topic, bronze, Pace.ONCE))
    quality.validate_unique_ids(bronze.read())
    return bronze.read(APPEND_METADATA_SCHEMA).select(
        *BRONZE.names, col("_writer").alias("channel")
    )


def bronze_files_restart(
    spark: SparkSession, data_dir: str, second_run_from: str = SECOND_RUN_START
) -> DataFrame:
    """Ingest the drop folder in three incremental runs, and report load metrics per file and run.

    The first run reads the files that landed before ``second_run_from``; the third finds no new files.
    """
    bronze = inputs.create_empty_lake(spark).bronze
    last_batch_ids = []
    with scratch_folder(spark) as scratch, scratch_folder(spark) as drop_dir:
        for lines in inputs.split_files_by_arrival(
            spark, data_dir, [second_run_from], scratch
        ):
            unpack.land_files(lines, drop_dir)
            await_completion(
                ingest_files(
                    drop_dir, bronze, Pace.ONCE, inputs.get_files_per_batch(drop_dir)
                )
            )
            last_batch_ids.append(bronze.last_batch(FILE_INGEST))
        await_completion(ingest_files(drop_dir, bronze, Pace.ONCE))
    ingested_rows = _add_run_number(bronze, last_batch_ids)
    # Extract the file name once per file rather than once per row.
    file_names = (
        ingested_rows.select("source_file")
        .distinct()
        .withColumn("file_name", unpack.extract_landed_file_name("source_file"))
    )
    return (
        ingested_rows.join(materialize(file_names), "source_file")
        .groupBy("file_name", "run_no")
        .agg(*_build_run_metrics())
    )


def bronze_topic_restart(
    spark: SparkSession, data_dir: str, second_run_from: str = SECOND_RUN_START
) -> DataFrame:
    """Stop topic ingestion and resume it from its checkpoint; report each run's offsets per partition.

    The first run reads each partition up to, but excluding, its first message at or after ``second_run_from``.
    """
    bronze = inputs.create_empty_lake(spark).bronze
    last_batch_ids = []
    with scratch_folder(spark) as scratch, inputs.empty_topic(spark) as topic:
        for messages in inputs.split_messages_by_time(
            spark, data_dir, second_run_from, scratch
        ):
            topic.load(messages)
            await_completion(ingest_topic(topic, bronze, Pace.ONCE))
            last_batch_ids.append(bronze.last_batch(TOPIC_INGEST))
    offset_bounds = F.min("msg_offset").alias("first_offset"), F.max(
        "msg_offset"
    ).alias("last_offset")
    return (
        _add_run_number(bronze, last_batch_ids)
        .groupBy("run_no", "msg_partition")
        .agg(*offset_bounds, *_build_run_metrics())
    )


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each drop folder file that ingestion would silently parse to nulls."""
    return intake.audit_files(inputs.read_completed_file_lines(spark, data_dir))


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the JSON fields and types in the drop folder, including undeclared ones."""
    return intake.field_drift(inputs.read_completed_file_lines(spark, data_dir))


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trip topic as a stream and list the dead-lettered messages with their rejection reasons."""
    messages = filter_by_topic(
        ExportedTable(spark, data_dir, "trip_messages").read_stream(
            2 * get_parallelism(spark)
        )
    )
    dead_letters = DeadLetters(new_run_folder(spark))
    await_completion(dead_letters.start(messages, Pace.ONCE))
    value_bytes = length("msg_value").alias("value_bytes")
    return dead_letters.read().select(
        "msg_partition", "msg_offset", "msg_time", value_bytes, "reason"
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in the message log. Ingestion does not fail on this data loss."""
    return intake.offset_gaps(read_table(spark, data_dir, "trip_messages"))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew per topic, since the busiest partition limits ingestion throughput."""
    return intake.partition_load(read_table(spark, data_dir, "trip_messages"))


def channel_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per channel and day by delivery delay after pickup: within an hour, within a day, or later."""
    file_trips = drop_folder.parse_lines(
        inputs.read_completed_file_lines(spark, data_dir), "landed_at"
    )
    topic_trips = decode_trips(
        filter_by_topic(read_table(spark, data_dir, "trip_messages")), "msg_time"
    )
    file_arrivals = file_trips.select(
        lit(FILE_INGEST), "landed_at", "tpep_pickup_datetime"
    )
    topic_arrivals = topic_trips.select(
        lit(TOPIC_INGEST), "msg_time", "tpep_pickup_datetime"
    )
    return intake.delivery_delays(
        file_arrivals.union(topic_arrivals).toDF(
            "channel", "arrived_at", "tpep_pickup_datetime"
        )
    )


def channel_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose record counts differ between the drop folder and the topic."""
    file_trips = drop_folder.parse_lines(
        inputs.read_completed_file_lines(spark, data_dir)
    )
    topic_trips = decode_trips(
        filter_by_topic(read_table(spark, data_dir, "trip_messages"))
    )
    return intake.trip_count_mismatches(file_trips, topic_trips)


def channel_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match identical trips across channels with a stream-stream join; measure how far the file lags the message."""
    lines = read_table(spark, data_dir, "trip_json_lines")
    messages = read_table(spark, data_dir, "trip_messages").drop("msg_key")
    landed_seconds = unix_seconds("landed_at")
    sent_seconds = unix_seconds("msg_time")
    # Slice both replays at the same time boundaries so that neither stream runs ahead of the other.
    boundaries = compute_slice_boundaries(lines, landed_seconds)
    matches = ChannelMatches(new_run_folder(spark))
    matches.plan_lanes(lines, messages)
    with (
        replayed(lines, landed_seconds, boundaries) as file_replay,
        replayed(messages, sent_seconds, boundaries) as topic_replay,
    ):
        query = run_replays(
            matches.start(
                file_replay.read_stream(), topic_replay.read_stream(), Pace.EAGER
            ),
            file_replay,
            topic_replay,
        )
    if dropped_count := get_state_metrics(query)["dropped_as_late"]:
        log.warning("%d records came too late to be matched", dropped_count)
    return matches.read()


def _add_run_number(bronze: AppendTable, last_batch_ids: list[int]) -> DataFrame:
    """Read bronze with its lineage columns and add ``run_no``, the number of the run that ingested each row."""
    run_no = 1 + sum(
        (col("_batch") > last_batch_id).cast("int") for last_batch_id in last_batch_ids
    )
    return bronze.read(BRONZE_LINEAGE, APPEND_METADATA_SCHEMA).withColumn(
        "run_no", run_no
    )


def _build_run_metrics() -> list[Column]:
    return [
        count("*").alias("bronze_rows"),
        count_distinct("id").alias("distinct_ids"),
        sum_or_zero("passenger_count").alias("passengers"),
    ]
