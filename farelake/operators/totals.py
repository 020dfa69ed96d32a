"""Reports on hourly totals. ``gold`` is the current snapshot and ``history`` holds every version of its rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    grouping_id,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from farelake.functions.values import sum_or_zero
from farelake.operators import versions
from farelake.operators.layers import ZONE_SERIES_KEYS
from farelake.operators.ordered import add_running_sums
from farelake.operators.versions import PREVIOUS
from farelake.schemas import GOLD_KEY, GOLD_TOTALS, VERSION
from farelake.storage.workspace import materialize

BUSY_PASSENGER_THRESHOLD = 100


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the latest gold row for each key in ``history``."""
    return versions.latest(history, GOLD_KEY, GOLD_TOTALS).drop(VERSION)


def busy_hours(
    gold: DataFrame, passenger_threshold: int = BUSY_PASSENGER_THRESHOLD
) -> DataFrame:
    """Return the hourly rows above ``passenger_threshold``, ordered by borough, zone and hour."""
    busy_hours = gold.filter(col("total_passengers") > passenger_threshold)
    return busy_hours.orderBy("pickup_borough", "pickup_zone", "pickup_start_time")


def find_busy_streaks(
    gold: DataFrame, passenger_threshold: int = BUSY_PASSENGER_THRESHOLD
) -> DataFrame:
    """Group consecutive busy hours into streaks per color and zone (gaps and islands)."""
    # Each window partition has at most one row per calendar hour, regardless of trip volume.
    zone_window = Window.partitionBy(ZONE_SERIES_KEYS).orderBy("pickup_start_time")
    expected_hour = lag("pickup_start_time").over(zone_window) + expr("INTERVAL 1 HOUR")
    return (
        gold.filter(col("total_passengers") > passenger_threshold)
        .withColumn("begins", ~expected_hour.eqNullSafe(col("pickup_start_time")))
        .withColumn("streak", count_if("begins").over(zone_window))
        .groupBy(*ZONE_SERIES_KEYS, "streak")
        .agg(
            F.min("pickup_start_time").alias("first_hour"),
            F.max("pickup_start_time").alias("last_hour"),
            count("*").alias("busy_hours"),
            F.sum("total_passengers").alias("passengers"),
            F.max("total_passengers").alias("peak_passengers"),
        )
        .drop("streak")
    )


def compute_daily_rollup(gold: DataFrame) -> DataFrame:
    """Roll up daily totals at zone, borough and city level, plus a grand total."""
    group_columns = ["pickup_date", "pickup_borough", "pickup_zone"]
    level = get(lit(["zone", "borough", "day", "all"]), bit_count(grouping_id()))
    sum_exprs = [F.sum(name).alias(name) for name in GOLD_TOTALS]
    return (
        _add_pickup_date(gold)
        .rollup(*group_columns)
        .agg(level.alias("rollup_level"), count("*").alias("gold_rows"), *sum_exprs)
        .select("rollup_level", *group_columns, "gold_rows", *GOLD_TOTALS)
    )


def find_top_zones(gold: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` zones by passenger count for each borough and day."""
    borough_day_window = Window.partitionBy("pickup_date", "pickup_borough")
    rank = row_number().over(
        borough_day_window.orderBy(desc("passengers"), asc_nulls_last("pickup_zone"))
    )
    return (
        _add_pickup_date(gold)
        .groupBy("pickup_date", "pickup_borough", "pickup_zone")
        .agg(sum_or_zero("total_passengers").alias("passengers"))
        .select(
            "pickup_date",
            "pickup_borough",
            rank.alias("zone_rank"),
            "pickup_zone",
            "passengers",
        )
        .filter(col("zone_rank") <= top_n)
    )


def summarize_commits(history: DataFrame) -> DataFrame:
    """Return the inserted and updated key counts and the resulting table size for each version."""
    commits = (
        versions.add_previous_values(
            history.distinct(),
            GOLD_KEY,
            GOLD_TOTALS,
            versions.version_block_for_history(history),
        )
        .groupBy(VERSION)
        .agg(
            count_if(isnull(PREVIOUS)).alias("inserted"),
            count(PREVIOUS).alias("updated"),
            count_if(col(PREVIOUS) == struct(*GOLD_TOTALS)).alias("unchanged"),
            (
                sum_or_zero("total_passengers")
                - sum_or_zero(f"{PREVIOUS}.total_passengers")
            ).alias("gained"),
        )
    )
    running_sums = {"table_rows": "inserted", "table_passengers": "gained"}
    return add_running_sums(
        materialize(commits), [], VERSION, versions.version_block(), **running_sums
    ).drop("gained")


def summarize_revisions(history: DataFrame) -> DataFrame:
    """Return the revised row count, maximum version span, and initial and final passenger totals per pickup date."""
    key_revisions = history.groupBy(GOLD_KEY).agg(
        (F.max(VERSION) - F.min(VERSION)).alias("versions_open"),
        min_by("total_passengers", VERSION).alias("first"),
        max_by("total_passengers", VERSION).alias("final"),
    )
    return (
        _add_pickup_date(key_revisions)
        .groupBy("pickup_date")
        .agg(
            count("*").alias("gold_rows"),
            count_if(col("versions_open") > 0).alias("revised_rows"),
            F.max("versions_open").alias("most_versions_open"),
            sum_or_zero("first").alias("first_passengers"),
            sum_or_zero("final").alias("final_passengers"),
        )
        .withColumn("first_share", try_divide("first_passengers", "final_passengers"))
    )


def compute_net_changes(history: DataFrame, since: int, until: int) -> DataFrame:
    """Return the keys whose rows differ between versions ``since`` and ``until``, with old and new totals."""
    old_names = [name.replace("total_", "old_") for name in GOLD_TOTALS]
    old_version = when(col(VERSION) <= since, col(VERSION))
    return (
        history.filter(col(VERSION) <= until)
        .groupBy(GOLD_KEY)
        .agg(
            *map(versions.newest, GOLD_TOTALS),
            when(F.min(VERSION) <= since, "update")
            .otherwise("insert")
            .alias("net_change"),
            *(
                max_by(name, old_version).alias(old_name)
                for name, old_name in zip(GOLD_TOTALS, old_names)
            ),
        )
        .filter(
            (col("net_change") == "insert")
            | (struct(*GOLD_TOTALS) != struct(*old_names))
        )
    )


def find_duplicate_keys(appended_rows: DataFrame) -> DataFrame:
    """Return keys duplicated by appending updates instead of upserting, with their inflated and correct totals."""
    key_stats = appended_rows.groupBy(GOLD_KEY).agg(
        count("*").alias("stored_rows"),
        count_distinct(VERSION).alias("versions"),
        F.sum("total_passengers").alias("stored_passengers"),
        F.sum("total_amount").alias("stored_amount"),
        max_by("total_passengers", VERSION).alias("true_passengers"),
        max_by("total_amount", VERSION).alias("true_amount"),
    )
    return key_stats.filter(col("stored_rows") > 1)


def get_merge_result(history: DataFrame, version: int) -> DataFrame:
    """Return the snapshot as of ``version``, with the ``merge_action`` that version applied to each row."""
    action = (
        when(F.max(VERSION) < version, "kept")
        .when(F.min(VERSION) < version, "updated")
        .otherwise("inserted")
    )
    history_as_of = history.filter(col(VERSION) <= version)
    return history_as_of.groupBy(GOLD_KEY).agg(
        *map(versions.newest, GOLD_TOTALS), action.alias("merge_action")
    )


def reconcile_daily_totals(stored: DataFrame, state: DataFrame) -> DataFrame:
    """Reconcile ``stored`` gold with the running totals in ``state``, counting rows and mismatches per pickup date."""
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        state.withColumn("is_stored", lit(False))
    )
    is_stored = col("is_stored")

    def totals_where(condition: Column) -> Column:
        return struct(
            *(F.max(when(condition, col(name))).alias(name) for name in GOLD_TOTALS)
        )

    comparison = combined.groupBy(GOLD_KEY).agg(
        bool_or(is_stored).alias("in_table"),
        bool_or(~is_stored).alias("in_state"),
        (totals_where(is_stored) == totals_where(~is_stored)).alias("same_totals"),
    )
    return (
        _add_pickup_date(comparison)
        .groupBy("pickup_date")
        .agg(
            count_if("in_table").alias("gold_rows"),
            count_if("in_state").alias("state_rows"),
            count_if(expr("NOT (in_table AND in_state AND same_totals)")).alias(
                "differing_rows"
            ),
        )
    )


def compute_backfill_impact(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Compute the impact on gold of replacing ``old_trips`` with ``new_trips`` in silver.

    Returns the number of gold rows added and removed, and the old and new totals, per pickup date.
    """
    sum_columns = [
        f"{prefix}_{name}"
        for name in ("trips", "passengers", "amount")
        for prefix in ("old", "new")
    ]

    def select_metrics(trips: DataFrame, prefix: str) -> DataFrame:
        metrics = (
            f"1 AS {prefix}_trips",
            f"passenger_count AS {prefix}_passengers",
            f"total_amount AS {prefix}_amount",
        )
        return trips.selectExpr(
            *ZONE_SERIES_KEYS,
            "date_trunc('hour', pickup_time) AS pickup_start_time",
            *metrics,
        )

    combined = select_metrics(old_trips, "old").unionByName(
        select_metrics(new_trips, "new"), allowMissingColumns=True
    )
    hourly_totals = combined.groupBy(*ZONE_SERIES_KEYS, "pickup_start_time").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return (
        _add_pickup_date(hourly_totals)
        .groupBy("pickup_date")
        .agg(
            count_if(isnull("old_trips")).alias("gained_rows"),
            count_if(isnull("new_trips")).alias("lost_rows"),
            *(sum_or_zero(name).alias(name) for name in sum_columns),
        )
    )


def _add_pickup_date(gold: DataFrame) -> DataFrame:
    return gold.withColumn("pickup_date", to_date("pickup_start_time"))
