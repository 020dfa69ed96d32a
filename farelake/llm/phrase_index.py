"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

Postings keep the documents' partitioning instead of being partitioned by term, so building them
needs no shuffle and frequent words cause no skew. Posting lists are joined on (document, position),
so no term or passage can create a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    rank,
    sequence,
    size,
)

from farelake.operators.frames import broadcast_if_small
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize, scratch_folder

# Sentinel term appended to every document. Its position equals the document's length.
_END = ""
# Number of a phrase's shortest posting lists to scan in full. The rest are probed only at their intersection.
_LEADING_LISTS = 2


class PhraseIndex:
    """An index of materialized ``postings``, with one (``term``, ``doc_id``, 0-based ``position``) row per token."""

    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        tokens: Column,
        vocabulary: DataFrame | None = None,
        folder: Folder | None = None,
    ) -> "PhraseIndex":
        """Build an index in ``folder`` from each document's array of non-empty ``tokens``. Ids must be unique.

        If the phrases are known in advance, pass ``vocabulary`` to index only its ``term`` values.
        """
        terminated_tokens = array_append(coalesce(tokens, array()), _END)
        postings = docs.select(
            "doc_id", posexplode(terminated_tokens).alias("position", "term")
        )
        if vocabulary is not None:
            terms = (
                vocabulary.select("term")
                .union(docs.sparkSession.range(1).select(lit(_END)))
                .distinct()
            )
            postings = postings.join(
                broadcast_if_small(materialize(terms, folder)), "term", "left_semi"
            )
        return cls(materialize(postings, folder))

    def lengths(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``length`` in tokens."""
        return self.postings.filter(col("term") == _END).select(
            "doc_id", col("position").alias("length")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all matches of (``phrase_id``, ``terms``) rows as (``phrase_id``, ``doc_id``, ``start``, ``end``).

        A phrase matches at ``start`` if each term occurs at ``start`` plus its offset in the phrase,
        or up to ``slop`` positions later, and at least one term is at its exact position. A slop of
        0 finds exact phrases. ``end`` is the position after the last term required for the match.
        Matches may overlap, and an empty phrase never matches.
        """
        with scratch_folder(phrases.sparkSession) as scratch:
            terms = broadcast_if_small(
                materialize(self._terms_by_rarity(phrases, scratch), scratch)
            )
            candidates = materialize(self._leading_intersection(terms, slop), scratch)
            doc_ids = broadcast_if_small(
                materialize(candidates.select("doc_id").distinct(), scratch)
            )
            return materialize(
                _verify_candidates(
                    candidates,
                    terms,
                    self.postings.join(doc_ids, "doc_id", "semi"),
                    slop,
                )
            )

    def _terms_by_rarity(self, phrases: DataFrame, scratch: Folder) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` and ``rarity`` rank (1 for the shortest posting list)."""
        offsets = posexplode("terms").alias("offset", "term")
        terms = phrases.select("phrase_id", size("terms").alias("size"), offsets)
        term_counts = self.postings.groupBy("term").agg(count("*").alias("frequency"))
        frequencies = broadcast_if_small(materialize(term_counts, scratch))
        rarity = rank().over(
            Window.partitionBy("phrase_id").orderBy(
                asc_nulls_first("frequency"), "offset"
            )
        )
        return terms.join(frequencies, "term", "left").select(
            *terms.columns, rarity.alias("rarity")
        )

    def _leading_intersection(self, terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by intersecting the offset-adjusted posting lists of each phrase's rarest terms."""
        adjusted_position = col("position") - col("offset")
        return (
            self.postings.join(terms.filter(col("rarity") <= _LEADING_LISTS), "term")
            .withColumn(
                "start", explode(sequence(adjusted_position - slop, adjusted_position))
            )
            .groupBy("phrase_id", "doc_id", "start", "size")
            .agg(bit_count(bit_or(expr("shiftleft(1, rarity)"))).alias("lists"))
            .filter(col("lists") == least("size", lit(_LEADING_LISTS)))
            .select("phrase_id", "doc_id", "start")
        )


def _verify_candidates(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates where every term occurs at most ``slop`` after its expected position, and at least one at it."""
    expected_position = col("start") + col("offset")
    match_keys = ["phrase_id", "doc_id", "start", "size"]
    term_hits = (
        candidates.join(terms, "phrase_id")
        .withColumn(
            "position", explode(sequence(expected_position, expected_position + slop))
        )
        .join(postings, ["doc_id", "position", "term"], "semi")
    )
    if slop:
        term_hits = term_hits.groupBy(*match_keys, "offset").agg(
            F.min("position").alias("position")
        )
    is_full_match = (count("*") == col("size")) & bool_or(
        col("position") == expected_position
    )
    matches = term_hits.groupBy(*match_keys).agg(
        is_full_match.alias("is_whole"), (F.max("position") + 1).alias("end")
    )
    return matches.filter("is_whole").select("phrase_id", "doc_id", "start", "end")
