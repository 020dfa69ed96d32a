"""Consumers of the gold change data feed. They read only the feed, never the gold table itself.

Each expects batches of complete versions in commit order, as produced by ``FeedTable.change_stream``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from farelake.operators import versions
from farelake.operators.frames import join_null_safe
from farelake.operators.totals import BUSY_PASSENGER_THRESHOLD
from farelake.operators.versions import DELETE, PREIMAGE, PREVIOUS
from farelake.schemas import (
    BOOLEAN,
    DATE,
    GOLD,
    GOLD_KEY_SCHEMA,
    GOLD_KEY,
    GOLD_TOTALS,
    LONG,
    STRING,
    VERSION,
    build_schema,
)
from farelake.storage.append_table import AppendTable
from farelake.storage.folders import Folder
from farelake.storage.keyed_table import KeyedTable
from farelake.streaming.control import Pace
from farelake.streaming.sinks import append_to, merge_into, sql_transform
from farelake.streaming.views import MaterializedView

CHANGES = build_schema(GOLD, _change_type=STRING, _commit_version=LONG)

# Deleted keys are kept as tombstones (``gone``) so that older changes are recognized if they are redelivered.
_STATE_COLUMNS = [*GOLD_TOTALS, "gone"]


class ChangeLog(MaterializedView):
    """Append-only log of every change as delivered."""

    def __init__(self, folder: Folder):
        self.table = AppendTable(folder, CHANGES)

    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        return append_to(stream_df, self.table, "change_log", trigger)


class Replica(MaterializedView):
    """Replica of gold that also tracks each row's first version, last version and update count."""

    SCHEMA = build_schema(GOLD, first_version=LONG, last_version=LONG, updates=LONG)

    def __init__(self, folder: Folder):
        self.table = KeyedTable(
            folder,
            build_schema(self.SCHEMA, gone=BOOLEAN),
            GOLD_KEY,
            "pickup_start_time",
        )

    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        return merge_into(
            _to_history_rows(stream_df),
            self.table,
            "replica",
            trigger,
            self._changed_rows,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("NOT gone").drop("gone")

    def _changed_rows(self, changes: DataFrame) -> DataFrame:
        stored_rows = self.table.lookup(changes).withColumnRenamed(
            "last_version", VERSION
        )
        return (
            _union_stored_with_newer(stored_rows, changes)
            .groupBy(GOLD_KEY)
            .agg(
                *map(versions.newest, _STATE_COLUMNS),
                F.min(coalesce("first_version", VERSION)).alias("first_version"),
                F.max(VERSION).alias("last_version"),
                (zeroifnull(F.max("updates")) + count("*") - 1).alias("updates"),
            )
        )


class ValidityHistory(MaterializedView):
    """SCD Type 2 history of gold totals, valid from version ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

    SCHEMA = build_schema(GOLD, valid_from=LONG, valid_to=LONG)

    def __init__(self, folder: Folder):
        schema = build_schema(self.SCHEMA, gone=BOOLEAN)
        self.table = KeyedTable(
            folder, schema, [*GOLD_KEY, "valid_from"], "pickup_start_time"
        )

    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        return merge_into(
            _to_history_rows(stream_df),
            self.table,
            "validity_history",
            trigger,
            self._closed_and_opened,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("NOT gone").drop("gone")

    def _closed_and_opened(self, changes: DataFrame) -> DataFrame:
        open_rows = (
            self.table.lookup(changes)
            .filter(isnull("valid_to"))
            .withColumnRenamed("valid_from", VERSION)
        )
        history = _union_stored_with_newer(open_rows.drop("valid_to"), changes)
        version_block = versions.version_block_for_history(changes)
        with_previous = versions.add_previous_values(
            history, GOLD_KEY, _STATE_COLUMNS, version_block
        )
        interval_starts = with_previous.filter(
            ~col(PREVIOUS).eqNullSafe(struct(*_STATE_COLUMNS))
        )
        return (
            versions.add_next_version(
                interval_starts, GOLD_KEY, "valid_to", version_block
            )
            .filter(isnull("stored") | isnotnull("valid_to"))
            .withColumnRenamed(VERSION, "valid_from")
        )


class BoroughTotals(MaterializedView):
    """Daily totals per borough, maintained by adding post-images and retracting pre-images and deletes.

    Amounts are summed as decimals so that retractions leave no rounding error. Amounts outside the
    decimal range are counted in ``too_high`` or ``too_low`` instead; NaN is counted in both.
    """

    _KEYS = ["pickup_borough", "pickup_date"]
    _EXACT = DecimalType(38, 12)
    _BEYOND_EXACT = 1e26
    _SUMS = build_schema(
        gold_rows=LONG,
        passengers=LONG,
        exact_amount=_EXACT,
        too_high=LONG,
        too_low=LONG,
    )

    def __init__(self, folder: Folder):
        schema = build_schema(
            self._SUMS, pickup_borough=STRING, pickup_date=DATE, last_version=LONG
        )
        self.table = KeyedTable(folder, schema, self._KEYS)

    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        dated_changes = stream_df.withColumn(
            "pickup_date", to_date("pickup_start_time")
        ).drop("total_distance", "total_minutes")
        return merge_into(
            dated_changes, self.table, "borough_totals", trigger, self._changed_days
        )

    def read(self) -> DataFrame:
        positive_overflow = when(col("too_high") > 0, float("inf")).otherwise(0)
        negative_overflow = when(col("too_low") > 0, float("-inf")).otherwise(0)
        amount = (
            col("exact_amount").cast("double") + positive_overflow + negative_overflow
        )
        daily_totals = self.table.read().filter(
            "gold_rows != 0 OR passengers != 0 OR exact_amount != 0"
        )
        return daily_totals.select(
            *self._KEYS, "gold_rows", "passengers", amount.alias("amount")
        )

    def _changed_days(self, changes: DataFrame) -> DataFrame:
        stored_totals = self.table.read()
        sum_exprs = [F.sum(name).alias(name) for name in self._SUMS.names]
        # Versions above the latest stored one have not been applied to any day, so they can be aggregated together.
        version = col("_commit_version")
        latest_version = self.table.history().agg(F.max("last_version")).first()[0]
        first_new_version = 0 if latest_version is None else latest_version + 1
        deltas_by_version = (
            self._signed(_deduplicate_changes(changes))
            .groupBy(
                *self._KEYS,
                when(version > first_new_version, first_new_version)
                .otherwise(version)
                .alias("since"),
            )
            .agg(*sum_exprs, F.max(version).alias("_commit_version"))
        )
        unapplied_deltas = (
            join_null_safe(
                deltas_by_version,
                stored_totals.select(*self._KEYS, "last_version"),
                self._KEYS,
                "left",
            )
            .filter(
                isnull("last_version") | (col("_commit_version") > col("last_version"))
            )
            .drop("last_version")
        )
        return (
            stored_totals.unionByName(unapplied_deltas, allowMissingColumns=True)
            .groupBy(self._KEYS)
            .agg(*sum_exprs, F.max("_commit_version").alias("last_version"))
            .filter(isnotnull("last_version"))
        )

    def _signed(self, changes: DataFrame) -> DataFrame:
        """Add columns with each change's signed contribution to the totals."""
        sign = when(col("_change_type").isin(PREIMAGE, DELETE), -1).otherwise(1)
        amount = col("total_amount")
        return changes.withColumns(
            {
                "gold_rows": sign,
                "passengers": sign * zeroifnull("total_passengers"),
                "exact_amount": zeroifnull((sign * amount).try_cast(self._EXACT)),
                # Spark orders NaN above every number.
                "too_high": when(amount >= self._BEYOND_EXACT, sign).otherwise(0),
                "too_low": when(
                    (amount <= -self._BEYOND_EXACT) | isnan(amount), sign
                ).otherwise(0),
            }
        )


class BusyAlerts(MaterializedView):
    """One alert for each version in which a zone's hourly passenger total rises above the threshold."""

    SCHEMA = build_schema(
        GOLD_KEY_SCHEMA,
        commit_version=LONG,
        previous_passengers=LONG,
        total_passengers=LONG,
    )

    _CROSSINGS = """
        SELECT color, pickup_start_time, pickup_end_time, pickup_borough, pickup_zone,
               _commit_version AS commit_version,
               max(passengers) FILTER (WHERE is_before) AS previous_passengers,
               max(passengers) FILTER (WHERE NOT is_before) AS total_passengers
        FROM (SELECT * EXCEPT (total_passengers), total_passengers AS passengers,
                     _change_type IN (:before, :deleted) AS is_before
              FROM {batch})
        WHERE is_before OR passengers > :busy
        GROUP BY ALL
        HAVING total_passengers IS NOT NULL AND (previous_passengers > :busy) IS NOT TRUE"""

    def __init__(self, folder: Folder, passengers: int = BUSY_PASSENGER_THRESHOLD):
        self.table = AppendTable(folder, self.SCHEMA)
        self.passengers = passengers

    def start(self, stream_df: DataFrame, trigger: Pace) -> StreamingQuery:
        find_crossings = sql_transform(
            self._CROSSINGS, before=PREIMAGE, deleted=DELETE, busy=self.passengers
        )
        return append_to(stream_df, self.table, "busy_alerts", trigger, find_crossings)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate changes. Row hashes are checked first, so full rows are shuffled only if a hash repeats."""
    duplicate_hashes = (
        changes.groupBy(xxhash64(*changes.columns)).count().filter("count > 1")
    )
    return changes if duplicate_hashes.isEmpty() else changes.distinct()


def _to_history_rows(changes: DataFrame) -> DataFrame:
    """Convert inserts, post-images and deletes to versioned history rows."""
    change_type = col("_change_type")
    version = col("_commit_version")
    return changes.filter(change_type != PREIMAGE).select(
        *GOLD.names, (change_type == DELETE).alias("gone"), version.alias(VERSION)
    )


def _union_stored_with_newer(stored_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Union each key's stored row, flagged ``stored``, with its distinct newer ``changes``.

    Duplicate and stale changes are dropped. Uses a join rather than a window so that Spark can
    split the changes of a skewed key.
    """
    applied_versions = stored_rows.select(*GOLD_KEY, col(VERSION).alias("applied"))
    joined = join_null_safe(changes.distinct(), applied_versions, GOLD_KEY, "left")
    newer_changes = joined.filter(
        isnull("applied") | (col(VERSION) > col("applied"))
    ).drop("applied")
    return stored_rows.withColumn("stored", lit(True)).unionByName(
        newer_changes, allowMissingColumns=True
    )
