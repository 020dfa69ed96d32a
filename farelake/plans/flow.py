"""End-to-end pipeline jobs from the sources to gold: one-off runs, live streaming, restarts and rebuilds."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farelake.functions.values import sum_or_zero
from farelake.operators import totals, versions
from farelake.operators.frames import join_null_safe
from farelake.plans import inputs
from farelake.schemas import GOLD, GOLD_KEY
from farelake.session import get_partition_count
from farelake.sources import archive, drop_folder, unpack
from farelake.sources.exports import ExportedTable, read_table
from farelake.sources.topic import publish_trips
from farelake.storage import catalog
from farelake.storage.folders import Folder
from farelake.storage.lake import LAYERS
from farelake.storage.workspace import materialize, new_run_folder, scratch_folder
from farelake.streaming.control import (
    Pace,
    process_all_available,
    await_completion,
    stop_all_streams,
)
from farelake.streaming.flow import BatchLimits, Flow
from farelake.streaming.medallion import (
    GOLD_STREAM,
    SILVER_STREAM,
    refine_silver,
    total_gold,
)
from farelake.streaming.progress import ProgressLog
from farelake.streaming.replay import compute_slice_boundaries

log = logging.getLogger(__name__)

SECOND_LOAD_START = "2019-01-01 00:00:00"

# Name of the passenger count column in each layer.
_PASSENGER_COLUMNS = {
    "bronze": "passenger_count",
    "silver": "passenger_count",
    "gold": "total_passengers",
    "busy_hours": "total_passengers",
}


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the tables and zones, stream the drop folder and the topic through all layers, and return gold."""
    lake = inputs.create_empty_lake(spark)
    with inputs.filled_drop_folder(spark, data_dir) as drop_dir, inputs.filled_topic(
        spark, data_dir
    ) as topic:
        limits = BatchLimits(drop_files=inputs.get_files_per_batch(drop_dir))
        Flow(lake, drop_dir, topic, limits=limits).run_afresh(
            inputs.write_next_zones_csv(spark, data_dir)
        )
    return lake.table("gold")


def archive_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archive in both sources and stream it through all layers, so every trip counts twice in gold."""
    with _create_empty_flow(spark, data_dir) as (pipeline, scratch):
        with inputs.archive_trips(spark, data_dir) as archived_trips:
            trips = materialize(archived_trips, scratch)
        drop_folder.stage_trips(trips, pipeline.drop, 2 * get_partition_count(spark))
        publish_trips(trips, pipeline.topic)
        Flow(pipeline.lake, pipeline.drop, pipeline.topic).run_once()
    gold = pipeline.lake.gold.read()
    report_dir = pipeline.lake.root / "reports" / "busy_hours"
    totals.busy_hours(gold).write.parquet(report_dir.path)
    log.info("the busy hours are listed in %s", report_dir.path)
    return gold


def medallion_live_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all streams on one-second triggers as input arrives, and return gold with an ``is_busy`` flag.

    The flag comes from the ``busy_hours`` view, which is created before any trip arrives and queried
    with SQL after each load, while the streams are running.
    """
    with _create_empty_flow(spark, data_dir) as (
        pipeline,
        scratch,
    ), pipeline.live() as queries:
        pipeline.lake.register("gold")
        for stage_load in _prepare_loads(pipeline, data_dir, scratch):
            stage_load()
            process_all_available(*queries)
            busy_keys = materialize(
                spark.table(f"{pipeline.lake.database}.busy_hours").select(GOLD_KEY)
            )
            log.info("%d hours are busy so far", busy_keys.count())
    busy_flags = busy_keys.withColumn("is_busy", lit(True))
    return join_null_safe(
        pipeline.lake.table("gold"), busy_flags, GOLD_KEY, "left"
    ).fillna(False, "is_busy")


def layers_live_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each layer by table name while the streams are running, before any input and after each load."""
    with _create_empty_flow(spark, data_dir) as (pipeline, scratch):
        pipeline.lake.register()
        totals_sql = " UNION ALL ".join(
            f"""SELECT :wave AS wave, '{layer}' AS layer, count(*) AS row_count,
                       coalesce(sum({passenger_column}), 0) AS passengers, coalesce(sum(total_amount), 0) AS amount
                FROM {pipeline.lake.database}.{layer}"""
            for layer, passenger_column in _PASSENGER_COLUMNS.items()
        )
        with pipeline.live() as queries:
            snapshots = [materialize(spark.sql(totals_sql, {"wave": 0}))]
            for load_no, stage_load in enumerate(
                _prepare_loads(pipeline, data_dir, scratch), 1
            ):
                stage_load()
                process_all_available(*queries)
                snapshots.append(materialize(spark.sql(totals_sql, {"wave": load_no})))
    return reduce(DataFrame.union, snapshots)


def medallion_stop_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the session's streams mid-run and resume them; return row, passenger and amount totals per layer."""
    with _create_empty_flow(spark, data_dir) as (pipeline, scratch):
        stage_first_load, stage_second_load = _prepare_loads(
            pipeline, data_dir, scratch
        )
        stage_first_load()
        with pipeline.live() as queries:
            process_all_available(queries[0])
            stop_all_streams(spark)
        stage_second_load()
        pipeline.run_once()
    return reduce(
        DataFrame.union,
        [
            _summarize_layer(layer, getattr(pipeline.lake, layer).read())
            for layer in LAYERS
        ],
    )


def layer_reset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, reset both, and rebuild them from the same bronze with the updated zone lookup."""
    lake = inputs.create_lake_with_zones(spark, data_dir)
    bronze = ExportedTable(spark, data_dir, "bronze_trips")

    def build_silver_and_gold() -> None:
        await_completion(
            refine_silver(bronze, lake.zones.read(), lake.silver, Pace.ONCE)
        )
        await_completion(total_gold(lake.silver, lake.gold, Pace.ONCE))

    build_silver_and_gold()
    lake.reset("silver")
    inputs.load_next_zones(lake, data_dir)
    build_silver_and_gold()
    return lake.gold.read()


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, duration, state size and rows held back by a limit per silver and gold micro-batch."""
    lake = inputs.create_lake_with_zones(spark, data_dir)
    trips = inputs.read_bronze_for_silver(spark, data_dir)
    for load in inputs.split_by_version(trips, compute_slice_boundaries(trips)):
        lake.bronze.append(load, "export")
    bronze = lake.bronze
    silver = lake.silver
    gold = lake.gold
    with ProgressLog(
        new_run_folder(spark), {SILVER_STREAM: silver.folder, GOLD_STREAM: gold.folder}
    ) as progress:
        await_completion(
            refine_silver(
                bronze,
                lake.zones.read(),
                silver,
                Pace.ONCE,
                max_files=_get_table_batch_size(bronze.read()),
            )
        )
        await_completion(
            total_gold(silver, gold, Pace.ONCE, _get_table_batch_size(silver.read()))
        )
    return progress.read().filter("input_rows > 0")


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in the archive and the rows in each layer, querying the layers by table name."""
    database_dir = new_run_folder(spark)
    database = database_dir.name
    catalog.create_database(database, database_dir)
    exported_tables = {
        "zones": "zones",
        "bronze": "bronze_trips",
        "silver": "silver_trips",
        "gold_updates": "gold_updates",
    }
    for name, table in exported_tables.items():
        ExportedTable(spark, data_dir, table).register(f"{database}.{name}")
    gold_sql = versions.build_latest_rows_query(
        f"{database}.gold_updates", GOLD_KEY, GOLD.names
    )
    catalog.create_view(spark, f"{database}.gold", gold_sql)

    archive_count = archive.count_trips(
        archive.filter_by_file_name(read_table(spark, data_dir, "trip_csv_lines"))
    )
    count_queries = [
        f"SELECT '{name}', count(*) FROM {database}.{name}"
        for name in ("zones", "bronze", "silver", "gold")
    ]
    return archive_count.select(lit("archive").alias("layer"), "row_count").union(
        spark.sql(" UNION ALL ".join(count_queries))
    )


@contextmanager
def _create_empty_flow(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[Flow, Folder]]:
    """Yield a pipeline with empty sources and only the zone lookup loaded, along with a scratch folder."""
    file_count = (
        read_table(spark, data_dir, "trip_json_lines")
        .select("file_name")
        .distinct()
        .count()
    )
    limits = BatchLimits(drop_files=inputs.get_batch_size(file_count))
    with scratch_folder(spark) as scratch, inputs.empty_topic(spark) as topic:
        yield Flow(
            inputs.create_lake_with_zones(spark, data_dir),
            scratch / "drop",
            topic,
            limits=limits,
        ), scratch


def _prepare_loads(
    pipeline: Flow, data_dir: str, scratch: Folder
) -> list[Callable[[], None]]:
    """Return two callables that stage the files and messages: those before ``SECOND_LOAD_START``, then the rest."""

    def stage_load(lines: DataFrame, messages: DataFrame) -> None:
        unpack.land_files(lines, pipeline.drop)
        pipeline.topic.load(messages)

    file_loads = inputs.split_files_by_arrival(
        scratch.spark, data_dir, [SECOND_LOAD_START], scratch
    )
    message_loads = inputs.split_messages_by_time(
        scratch.spark, data_dir, SECOND_LOAD_START, scratch
    )
    return [
        partial(stage_load, *load)
        for load in zip(file_loads, message_loads, strict=True)
    ]


def _get_table_batch_size(table: DataFrame) -> int:
    return inputs.get_batch_size(len(table.inputFiles()))


def _summarize_layer(layer: str, rows: DataFrame) -> DataFrame:
    return rows.agg(
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        sum_or_zero(_PASSENGER_COLUMNS[layer]).alias("passengers"),
        sum_or_zero("total_amount").alias("amount"),
    )
