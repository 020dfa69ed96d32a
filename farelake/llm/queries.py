"""Queries that run the operators on a directory of corpus tables and return digests that are cheap to compare."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from farelake.llm.bpe import BpeTokenizer
from farelake.llm.corpus import read_table
from farelake.llm.decontamination import measure_contamination
from farelake.llm.language_id import fit_language_model
from farelake.llm.neighbours import nearest_neighbours
from farelake.llm.repeats import remove_repeats
from farelake.llm.secret_scan import CHECKSUM_RULES, GENERIC_RULES, find_secrets
from farelake.llm.sharding import assign_shards
from farelake.llm.simhash import near_duplicate_groups

TOKENIZER = "word_bpe_49k.json"
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = docs.select("doc_id", "held_out", model.predict("text").alias("best"))
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = BpeTokenizer(TOKENIZER)
    encoded = read_table(spark, sf_dir, "documents").select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _ids_sha256(col("ids")).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and flag contaminated documents."""
    stats = measure_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("bigint").alias("n_items")
    return stats.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    ).withColumnRenamed("distance", "score")


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of equal byte size, by language, source and length."""
    sharded = assign_shards(
        read_table(spark, sf_dir, "documents"), SHARD_DIMENSIONS, shards=SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the generic rule matches.

    The span of an assignment runs from its keyword to the end of its value.
    """
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *CHECKSUM_RULES,
    ]
    scanned = read_table(spark, sf_dir, "documents").select(
        "doc_id", find_secrets("text", rules).alias("found")
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def _ids_sha256(ids: Column) -> Column:
    @arrow_udf("string")
    def little_endian_sha256(lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in lists
            ],
            pa.string(),
        )

    return little_endian_sha256(ids)
