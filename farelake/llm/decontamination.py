"""Detect benchmark contamination in training documents using phrase search over a positional inverted index."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
)

from farelake.llm.corpus import deduplicate_by_id
from farelake.llm.phrase_index import PhraseIndex
from farelake.operators.ordered import rows_before
from farelake.storage.workspace import materialize, scratch_folder

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

# Words are delimited by ASCII whitespace, control characters and punctuation.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def words(text: Column | str) -> Column:
    """Tokenize text into words, lowercasing ASCII letters only.

    A single pass lowercases letters and replaces every separator with a space. Splitting on one
    literal character lets the JVM skip its regex engine, which would cost more than the rest of the search.
    """
    cleaned = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(cleaned, " "), "")


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Measure the overlap of each document (``doc_id``, ``text``) with the benchmark (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document word counts as a hit if it falls inside a window match; ``slop`` relaxes
    matching as in ``PhraseIndex.search``. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_hit``, ``spans`` (maximal runs of matched words, ``end`` exclusive), ``item_ids`` (ascending)
    and ``contaminated``.

    Null and empty texts have no words and never match. Duplicate items count once. Items with a null
    id produce hits but are omitted from ``item_ids``. Documents are deduplicated with
    ``deduplicate_by_id``. Other columns are ignored.
    """
    texts_df = deduplicate_by_id(docs_df.select("doc_id", "text"))
    windows_df = materialize(_distinct_windows(benchmark_df, window_size))
    with scratch_folder(docs_df.sparkSession) as scratch:
        index = PhraseIndex.build(
            texts_df,
            words("text"),
            windows_df.select(explode("terms").alias("term")),
            scratch,
        )
        lengths_df = materialize(index.lengths())
        matches_df = index.search(windows_df, slop)

    n_hit = coalesce("n_hit", lit(0))
    return (
        lengths_df.join(_merge_match_spans(matches_df), "doc_id", "left")
        .join(
            _collect_matched_items(
                matches_df, windows_df, _item_windows(benchmark_df, window_size)
            ),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            col("length").cast("bigint").alias("n_words"),
            n_hit.alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (n_hit * words_per_hit >= col("length"))).alias(
                "contaminated"
            ),
        )
    )


def _item_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    items_df = benchmark_df.select("item_id", words("text").alias("words")).filter(
        size("words") > 0
    )
    starts = explode(
        sequence(lit(1), greatest(lit(1), size("words") - window_size + 1))
    )
    return items_df.withColumn("first", starts).select(
        "item_id", F.slice("words", "first", window_size).alias("terms")
    )


def _distinct_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    """Deduplicate windows across items so each is searched only once, and assign each a ``phrase_id``."""
    distinct_df = _item_windows(benchmark_df, window_size).select("terms").distinct()
    return distinct_df.withColumn("phrase_id", monotonically_increasing_id())


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent match spans within each document."""
    prev_max_end = F.max("end").over(rows_before(["doc_id"], "start", "end"))
    is_new_span = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    spans_df = (
        matches_df.withColumn("start", greatest("start", lit(0)))
        .withColumn("opens_span", is_new_span)
        .withColumn(
            "span",
            F.sum("opens_span").over(
                Window.partitionBy("doc_id").orderBy("start", "end")
            ),
        )
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans_df.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


def _collect_matched_items(
    matches_df: DataFrame, windows_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    phrase_items_df = item_windows_df.join(windows_df, "terms").select(
        "phrase_id", "item_id"
    )
    matched_items_df = matches_df.select("doc_id", "phrase_id").join(
        phrase_items_df, "phrase_id"
    )
    return matched_items_df.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
