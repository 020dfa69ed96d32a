"""Data quality audits of the file and topic sources, covering problems that ingestion silently ignores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    max_by,
    min_by,
    shiftright,
    to_date,
    unix_seconds,
    when,
    zeroifnull,
)

from farelake.functions import avro, json_lines
from farelake.functions.values import is_blank, parse_time, sum_or_zero
from farelake.operators.frames import with_column_once
from farelake.schemas import MESSAGE, SOURCE_TRIP, STRING, TRIP, TRIP_KEY, build_schema
from farelake.session import get_partition_count

_PARTITION_KEYS = ["topic", "msg_partition"]
_LINE_CLASSES = ("blank", "broken", "ill_typed", "good")


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's blank, malformed, type-mismatched and valid lines, and report its pickup time range."""
    numeric_fields = [field.name for field in SOURCE_TRIP if field.dataType != STRING]
    typed = json_lines.with_parsed_json(
        lines.withColumn("blank", is_blank("line_text")),
        "trip",
        "line_text",
        SOURCE_TRIP,
    )
    parsed = json_lines.with_parsed_json(
        typed,
        "texts",
        "line_text",
        build_schema(**dict.fromkeys(numeric_fields, STRING)),
    )
    # A field has a type mismatch if it is non-null when parsed as a string but null when parsed as a number.
    has_type_mismatch = expr(
        " OR ".join(
            f"(texts.{name} IS NOT NULL AND trip.{name} IS NULL)"
            for name in numeric_fields
        )
    )
    line_class = (
        when(col("blank"), "blank")
        .when(isnull("trip"), "broken")
        .when(has_type_mismatch, "ill_typed")
        .otherwise("good")
    )
    return (
        parsed.select(
            "file_name",
            line_class.alias("class"),
            parse_time("trip.tpep_pickup_datetime").alias("pickup"),
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("all_lines"),
            *(
                count_if(col("class") == name).alias(f"{name}_lines")
                for name in _LINE_CLASSES
            ),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
        )
    )


def field_drift(lines: DataFrame) -> DataFrame:
    """Report schema drift: line count, file count and landing time range per top-level field and JSON type."""
    return (
        lines.groupBy(
            "file_name", json_lines.mask_json_values("line_text").alias("skeleton")
        )
        .agg(
            count("*").alias("lines"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        # Masked JSON compresses so well that AQE would otherwise coalesce the parsing into one task.
        .repartition(get_partition_count(lines.sparkSession))
        .select(
            "*",
            explode(json_lines.json_field_types("skeleton")).alias(
                "member_name", "json_type"
            ),
        )
        .groupBy(
            "member_name",
            "json_type",
            col("member_name").isin(SOURCE_TRIP.names).alias("is_declared"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last_landed"),
        )
    )


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose value or key is missing or invalid, each with the first matching ``reason``."""
    reason = (
        when(zeroifnull(length("msg_value")) == 0, "no_value")
        .when(isnull("trip"), "bad_value")
        .when(isnull("msg_key"), "no_key")
        .when(
            col("msg_key") != avro.encode(TRIP_KEY, "trip.tpep_pickup_datetime"),
            "wrong_key",
        )
    )
    decoded = messages.withColumn("trip", avro.decode(TRIP, "msg_value"))
    return (
        with_column_once(decoded, "reason", reason)
        .filter(isnotnull("reason"))
        .select(*MESSAGE.names, "reason")
    )


def offset_gaps(messages: DataFrame, block_bits: int = 18) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    Gaps are first found within blocks of offsets, which spreads a hot partition across tasks. Each
    block is then collapsed into a single span to find the gaps between blocks.
    """
    spans = messages.select(
        *_PARTITION_KEYS,
        shiftright("msg_offset", block_bits).alias("block"),
        *(
            col(f"msg_{name}").alias(f"{bound}_{name}")
            for bound in ("first", "last")
            for name in ("offset", "time")
        ),
    )
    blocks = spans.groupBy(*_PARTITION_KEYS, "block").agg(
        F.min("first_offset").alias("first_offset"),
        min_by("first_time", "first_offset").alias("first_time"),
        F.max("last_offset").alias("last_offset"),
        max_by("last_time", "last_offset").alias("last_time"),
    )
    return _find_span_gaps(spans, [*_PARTITION_KEYS, "block"]).unionByName(
        _find_span_gaps(blocks, _PARTITION_KEYS)
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Count messages, bytes and missing offsets per partition, with ``load`` relative to the topic's mean."""
    expected_count = F.max("msg_offset") - F.min("msg_offset") + 1
    return (
        messages.groupBy(_PARTITION_KEYS)
        .agg(
            count("*").alias("messages"),
            sum_or_zero(length("msg_value")).alias("value_bytes"),
            (expected_count - count("*")).alias("missing_offsets"),
        )
        .withColumn(
            "load", col("messages") / avg("messages").over(Window.partitionBy("topic"))
        )
    )


def delivery_delays(trips: DataFrame) -> DataFrame:
    """Bucket trips by the delay from pickup to ``arrived_at``, per ``channel`` and arrival date.

    Trips without a valid pickup time are counted in ``trips`` only.
    """
    delay_seconds = unix_seconds("arrived_at") - unix_seconds(
        parse_time("tpep_pickup_datetime")
    )
    delay_hours = col("delay_seconds") / 3600
    return (
        trips.withColumn("delay_seconds", delay_seconds)
        .groupBy("channel", to_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("trips"),
            count_if(delay_hours < 0).alias("before_pickup"),
            count_if(delay_hours.between(0, 1)).alias("within_hour"),
            count_if((delay_hours > 1) & (delay_hours <= 24)).alias("within_day"),
            count_if(delay_hours > 24).alias("over_a_day"),
        )
    )


def trip_count_mismatches(file_trips: DataFrame, topic_trips: DataFrame) -> DataFrame:
    """Return trips whose counts differ between the file and topic sources, ignoring all-null records."""
    tagged = file_trips.withColumn("in_file", lit(True)).unionByName(
        topic_trips.withColumn("in_file", lit(False))
    )
    counts = tagged.groupBy(TRIP.names).agg(
        count_if("in_file").alias("file_copies"),
        count_if(~col("in_file")).alias("topic_copies"),
    )
    # A single predicate on the counts cannot be pushed below the aggregate, so nothing is parsed twice.
    is_all_null = expr(" AND ".join(f"{name} IS NULL" for name in TRIP.names))
    return counts.filter(
        when(is_all_null, col("topic_copies")).otherwise(col("file_copies"))
        != counts.topic_copies
    )


def _find_span_gaps(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Find the missing offset ranges between consecutive spans in each group."""
    window = Window.partitionBy(keys).orderBy("first_offset")
    previous_offset = lag("last_offset").over(window)
    gaps = spans.select(
        *_PARTITION_KEYS,
        (previous_offset + 1).alias("first_missing"),
        (col("first_offset") - 1).alias("last_missing"),
        (col("first_offset") - previous_offset - 1).alias("missing_count"),
        lag("last_time").over(window).alias("time_before"),
        col("first_time").alias("time_after"),
    )
    return gaps.filter(col("missing_count") > 0)
