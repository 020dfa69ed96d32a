"""Resolve not-modified WARC revisit records to their original payloads.

When a server returns 304, the crawler stores a ``revisit`` record without a payload. Its content is
that of the latest earlier full response for the same URL, provided that the validators match.

The as-of join runs on a range-partitioned timeline with one narrow row per URL and timestamp, so a
heavily crawled URL is spread across tasks to avoid skew. Payloads are shuffled once, by row ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    decode,
    encode,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from farelake.llm.http_fields import canonical_url, field, merge_fields, parse_fields
from farelake.operators.frames import with_column_once
from farelake.operators.ordered import add_preceding_max
from farelake.storage.workspace import materialize, scratch_folder

RESOLVED = "resolved"
MISMATCH = "validator_mismatch"
NO_RESPONSE = "no_earlier_response"
MALFORMED = "malformed"

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# HTTP status codes for which the payload is the complete resource.
_FULL_STATUSES = (200, 203)
_BLANK_LINE = "\r\n\r\n"


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse a binary column that holds one uncompressed WARC record per row.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``,
    ``payload_digest``, ``truncated``, ``http_status``, ``http_headers`` and ``payload``. Missing or
    unparseable values are null. A record is truncated if it has a ``WARC-Truncated`` header or is
    shorter than its declared length.
    """
    # Latin-1 decodes one character per byte, so header lengths can be used as byte offsets into the record.
    header_blocks = split(
        substring_index(decode("record", "ISO-8859-1"), _BLANK_LINE, 2), _BLANK_LINE
    )
    df = with_column_once(
        raw_df.select(col(record_col).alias("record")), "heads", header_blocks
    )
    warc_header = get("heads", 0)
    http_header = get("heads", 1)
    warc_header_utf8 = make_valid_utf8(encode(warc_header, "ISO-8859-1").cast("string"))
    df = with_column_once(
        df,
        "fields",
        when(warc_header.startswith("WARC/"), parse_fields(warc_header_utf8)),
    )

    def get_warc_field(name: str) -> Column:
        return field(col("fields"), name)

    df = with_column_once(
        df, "declared", get_warc_field("Content-Length").try_cast("int")
    )
    is_http = http_header.startswith("HTTP/")
    block_start = length(warc_header) + len(_BLANK_LINE)
    http_header_length = when(
        is_http, length(http_header) + len(_BLANK_LINE)
    ).otherwise(0)
    is_incomplete = length("record") - block_start < col("declared")
    payload_length = greatest("declared", lit(0)) - http_header_length
    return df.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        lower(get_warc_field("WARC-Type")).alias("warc_type"),
        get_warc_field("WARC-Target-URI").alias("target_uri"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        get_warc_field("WARC-Profile").alias("profile"),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            get_warc_field("WARC-Truncated").isNotNull()
            | coalesce(is_incomplete, lit(True))
        ).alias("truncated"),
        regexp_extract(http_header, r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        when(is_http, parse_fields(http_header)).alias("http_headers"),
        substring("record", block_start + http_header_length + 1, payload_length).alias(
            "payload"
        ),
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, including duplicates. Expects the ``parse_records`` schema.

    A revisit's candidate is the latest strictly earlier full response (status 200 or 203, not
    truncated) with the same ``canonical_url``. Timestamp ties are broken by the highest record ID.
    The result has ``record_id``, ``target_uri``, ``canonical_url``, ``warc_date``, ``status``, and the
    candidate's ID and date as ``refers_to`` and ``refers_to_date``. Only resolved rows also get the
    candidate's ``http_status``, its ``http_headers`` updated with the revisit's, and its ``payload``.

    ======================= ====================================================================
    ``resolved``            the validators match (see ``_validators_match``)
    ``validator_mismatch``  the validators differ, so the archive lacks the referenced version
    ``no_earlier_response`` there is no candidate
    ``malformed``           the revisit has no absolute URL or no date
    ======================= ====================================================================

    Other records and other columns are ignored.
    """
    filtered_df = materialize(_filter_revisits_and_responses(records_df))
    revisits_df = filtered_df.filter("is_revisit").drop("payload", "row")
    response = struct(
        "record_id", "warc_date", "http_status", "http_headers", "validators", "payload"
    )
    responses_df = filtered_df.filter("NOT is_revisit").select(
        "row", response.alias("response")
    )
    joined_df = revisits_df.join(
        _asof_join_responses(filtered_df), ["canonical_url", "warc_date"], "left"
    )
    # Salt null join keys with values that never match, so revisits without a candidate don't skew one task.
    salted_key = xxhash64("record_id", "target_uri", "warc_date").bitwiseOR(
        lit(-(2**63))
    )
    joined_df = joined_df.withColumn("row", coalesce("row", salted_key)).join(
        responses_df, "row", "left"
    )

    status = (
        when(isnull("canonical_url") | isnull("warc_date"), MALFORMED)
        .when(isnull("response"), NO_RESPONSE)
        .when(
            _validators_match(col("response.validators"), col("validators")), RESOLVED
        )
        .otherwise(MISMATCH)
    )
    resolved_cols = {
        "http_status": col("response.http_status"),
        "http_headers": merge_fields(col("response.http_headers"), col("http_headers")),
        "payload": col("response.payload"),
    }
    return joined_df.withColumn("status", status).select(
        *("record_id", "target_uri", "canonical_url", "warc_date", "status"),
        col("response.record_id").alias("refers_to"),
        col("response.warc_date").alias("refers_to_date"),
        *(
            when(col("status") == RESOLVED, value).alias(name)
            for name, value in resolved_cols.items()
        ),
    )


def _filter_revisits_and_responses(records_df: DataFrame) -> DataFrame:
    """Keep not-modified revisits and full responses, and assign each a unique row ID."""
    is_not_modified = coalesce(
        col("profile").contains(_NOT_MODIFIED_PROFILE), col("http_status") == 304
    )
    is_revisit = (col("warc_type") == "revisit") & is_not_modified
    is_complete = col("http_status").isin(*_FULL_STATUSES) & ~col(
        "truncated"
    ).eqNullSafe(True)
    is_full_response = (
        (col("warc_type") == "response") & is_complete & isnotnull("payload")
    )
    headers = col("http_headers")
    validators = struct(
        field(headers, "ETag").alias("etag"),
        field(headers, "Last-Modified").alias("modified"),
        lower("payload_digest").alias("digest"),
    )
    flagged_df = with_column_once(
        records_df, "is_revisit", when(is_revisit, True).when(is_full_response, False)
    )
    return flagged_df.filter(isnotnull("is_revisit")).select(
        *(
            "record_id",
            "target_uri",
            "warc_date",
            "http_status",
            "http_headers",
            "payload",
            "is_revisit",
        ),
        canonical_url(col("target_uri")).alias("canonical_url"),
        validators.alias("validators"),
        monotonically_increasing_id().alias("row"),
    )


def _asof_join_responses(df: DataFrame) -> DataFrame:
    """Return the ``row`` ID of the latest earlier response for each revisit URL and timestamp."""
    keys = ["canonical_url", "warc_date"]
    response = when(
        ~col("is_revisit"), struct("warc_date", "record_id", "validators", "row")
    )
    grouped = df.dropna(subset=keys).groupBy(*keys)
    timeline_df = grouped.agg(
        F.max(response).alias("response"), bool_or("is_revisit").alias("is_revisited")
    )
    with scratch_folder(df.sparkSession) as scratch:
        narrow_df = timeline_df.withColumn(
            "response", col("response").dropFields("record_id", "validators")
        )
        ranges_df = materialize(
            narrow_df.repartitionByRange(*keys).withColumn(
                "range", spark_partition_id()
            ),
            scratch,
        )
        latest_df = add_preceding_max(
            ranges_df, ["canonical_url"], "warc_date", col("range"), latest="response"
        )
        return materialize(latest_df.filter("is_revisited").select(*keys, "latest.row"))


def _validators_match(stored: Column, revisit: Column) -> Column:
    """Check whether a 304 validates a stored response (RFC 9111, 4.3.4).

    The revisit's ETag takes precedence: a strong ETag must equal the stored one, and a weak ETag must
    equal it ignoring ``W/``. Without an ETag, any Last-Modified date must equal the stored date. Payload
    digests that use the same algorithm must always be equal. A revisit without validators always matches.
    """

    def strip_weak_prefix(etag: Column) -> Column:
        return regexp_replace(etag, "^W/", "")

    def get_algorithm(validators: Column) -> Column:
        return substring_index(validators["digest"], ":", 1)

    is_same_version = (
        when(
            revisit["etag"].startswith("W/"),
            strip_weak_prefix(revisit["etag"]).eqNullSafe(
                strip_weak_prefix(stored["etag"])
            ),
        )
        .when(isnotnull(revisit["etag"]), revisit["etag"].eqNullSafe(stored["etag"]))
        .otherwise(
            isnull(revisit["modified"])
            | revisit["modified"].eqNullSafe(stored["modified"])
        )
    )
    digest_mismatch = (get_algorithm(revisit) == get_algorithm(stored)) & (
        revisit["digest"] != stored["digest"]
    )
    return is_same_version & ~digest_mismatch.eqNullSafe(True)
