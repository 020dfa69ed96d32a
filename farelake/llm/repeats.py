"""Find and remove long repeated byte strings in a corpus using partitioned suffix arrays.

A suffix array of the whole corpus does not fit on one machine. However, only suffixes that share
their first ``min_length`` bytes can form a repeat, so it can be built in independent partitions:

1. Split the texts into ``fragments`` and shuffle only their anchors. A fragment whose anchor
   occurs only once cannot contain a repeat and is filtered out.
2. Extract the remaining fragments, combining duplicates before the shuffle.
3. Split skewed anchors, which have too many distinct fragments, into single windows keyed by content.
4. Build enhanced suffix arrays over complete anchor groups and scan them for maximal repeats.

Hashes are only used to route fragments. Every repeat is verified by comparing bytes.

Texts are treated as UTF-8 bytes and null texts as empty. Matches never cross document boundaries.
Documents are deduplicated with ``deduplicate_by_id``, and only ``doc_id`` and ``text`` are used.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from farelake.llm.batches import columns, concat_ranges, rechunk_batches, run_starts
from farelake.llm.corpus import deduplicate_by_id
from farelake.llm.fragments import split_into_fragments
from farelake.llm.suffix_array import EnhancedSuffixArray
from farelake.operators.ordered import rows_before, rows_so_far
from farelake.session import get_partition_count
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize, scratch_folder

MIN_LENGTH = 100
# Maximum number of distinct fragments per anchor in a suffix array.
MAX_VARIANTS = 1_024

_FRAGMENTS_PER_ARRAY = 256
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, most_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Deduplicate substrings of ``min_length`` bytes, keeping the first occurrence by id and then position.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, ``end`` exclusive) and the ``kept`` bytes, which may begin or end inside a multi-byte
    character. Occurrences may overlap, and all are detected in the original input.
    """
    texts = _texts(docs)
    candidates = materialize(_find_candidates(texts, min_length))
    with scratch_folder(docs.sparkSession) as scratch:
        # Materialize so that the text shuffle is freed before the fragment shuffle begins.
        occurrences = materialize(
            _extract_fragments(texts, candidates, min_length), scratch
        )
        fragments, _ = _distinct_fragments(
            occurrences, min_length, most_variants, scratch
        )
        originals = materialize(_first_occurrence_windows(fragments, min_length))

    ranges = [
        col(f"{side}.{field}")
        for side in ("fragments", "originals")
        for field in ("start", "windows")
    ]
    joined = texts.join(candidates, "doc_id", "left").join(originals, "doc_id", "left")
    deduped = joined.select(
        "doc_id", "bytes", _cut(col("bytes"), ranges, min_length).alias("cut")
    )
    return deduped.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "cut.spans",
        "nvl(cut.kept, bytes) AS kept",
    )


def repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, most_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Return all occurrences of each maximal repeat as ``repeat_id``, ``length``, ``doc_id`` and ``start``.

    The suffix arrays find a long repeat as one segment per fragment, and segments with the same
    occurrences are then merged. A group therefore covers either the whole repeat or the part before
    a more frequent passage within it, which forms its own group.
    """
    texts = _texts(docs)
    with scratch_folder(docs.sparkSession) as scratch:
        candidates = materialize(_find_candidates(texts, min_length), scratch)
        occurrences = materialize(
            _extract_fragments(texts, candidates, min_length), scratch
        )
        fragments, skewed_anchors = _distinct_fragments(
            occurrences, min_length, most_variants, scratch
        )
        exploded = _explode_windows(
            occurrences.join(skewed_anchors, "anchor", "semi"), min_length
        )
        occurrences = occurrences.join(skewed_anchors, "anchor", "anti").unionByName(
            exploded
        )
        members = occurrences.join(_members(fragments, min_length), "bytes")
        segments = members.selectExpr(
            "repeat_id", "length", "doc_id", "start + offset AS start"
        ).distinct()
        return materialize(
            _merge_overlapping_groups(materialize(segments, scratch), scratch)
        )


def _texts(docs: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return unique_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(nvl(text, '')) AS bytes"
    )


def _find_candidates(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's ``fragments`` whose anchor occurs more than once in the corpus.

    ``lane`` salts the shuffle key: an anchor's nth fragment in a batch goes to lane n along with the
    anchor's count in that batch, so each batch sends at most one row per key, even for hot anchors.
    Sorting keeps the batches, and therefore the lanes, deterministic across task retries.
    """

    def list_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frags = split_into_fragments(batch["bytes"].to_pylist(), window)
            order = np.argsort(frags.anchor, kind="stable")
            counts = np.diff(run_starts(frags.anchor[order]), append=len(order))
            lane, seen = np.empty((2, len(order)), np.int32)
            lane[order], seen[order] = concat_ranges(
                np.zeros_like(counts), counts
            ), np.repeat(counts, counts)
            seen += frags.recurs
            locations = [
                batch["doc_id"].take(frags.text),
                frags.start.astype(np.int32),
                frags.windows.astype(np.int32),
            ]
            yield pa.record_batch(
                [frags.anchor, lane, seen, *locations],
                "anchor lane seen doc_id start windows".split(),
            )

    schema = "anchor bigint, lane int, seen int, doc_id bigint, start int, windows int"
    return (
        texts.filter(F.length("bytes") >= window)
        .sortWithinPartitions("doc_id")
        .mapInArrow(list_fragments, schema)
        .withColumn("seen", F.sum("seen").over(Window.partitionBy("anchor", "lane")))
        .filter("seen > 1")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "windows", "anchor"))).alias(
                "fragments"
            )
        )
    )


def _extract_fragments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return one row per candidate fragment, with its ``bytes``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, rows = (
                batch["bytes"].to_pylist(),
                batch["fragments"].value_parent_indices(),
            )
            start, windows, anchor = batch["fragments"].flatten().flatten()
            locations = zip(
                *(column.to_numpy().tolist() for column in (rows, start, windows)),
                strict=True,
            )
            slices = pa.array(
                [
                    contents[row][offset : offset + count + window - 1]
                    for row, offset, count in locations
                ]
            )
            doc_id = batch["doc_id"].take(rows)
            yield pa.record_batch(
                {"anchor": anchor, "bytes": slices, "doc_id": doc_id, "start": start}
            )

    schema = "anchor bigint, bytes binary, doc_id bigint, start int"
    return (
        texts.join(candidates, "doc_id")
        .mapInArrow(extract, schema)
        .withColumn("copies", lit(1))
    )


def _distinct_fragments(
    occurrences: DataFrame, window: int, most_variants: int, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fragments, partitioned and sorted by anchor, and the skewed anchors that were split."""
    distinct = materialize(_deduplicate_fragments(occurrences), scratch)
    variant_counts = distinct.groupBy("anchor").count()
    skewed = materialize(
        variant_counts.filter(col("count") > most_variants).select("anchor"), scratch
    )
    exploded = _deduplicate_fragments(
        _explode_windows(distinct.join(skewed, "anchor", "semi"), window)
    )
    fragments = distinct.join(skewed, "anchor", "anti").unionByName(exploded)
    return (
        fragments.repartition(
            get_partition_count(scratch.spark), "anchor"
        ).sortWithinPartitions("anchor"),
        skewed,
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with its earliest location and total number of copies."""
    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    deduped = fragments.groupBy("anchor", "bytes").agg(
        earliest, F.sum("copies").alias("copies")
    )
    return deduped.select("anchor", "bytes", "earliest.*", "copies")


def _explode_windows(fragments: DataFrame, window: int) -> DataFrame:
    shifted = fragments.withColumn(
        "shift", explode(sequence(lit(0), F.length("bytes") - window))
    )
    content = substring("bytes", col("shift") + 1, window)
    start = (col("start") + col("shift")).alias("start")
    return shifted.select(
        xxhash64(content).alias("anchor"),
        content.alias("bytes"),
        "doc_id",
        start,
        "copies",
    )


def _first_occurrence_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Return each document's ``originals``: the runs of candidate windows with no earlier occurrence.

    Listing first occurrences instead of repeats avoids emitting a row for each duplicate fragment.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _FRAGMENTS_PER_ARRAY, "anchor"):
            yield _find_first_occurrences(chunk, window)

    runs = fragments.mapInArrow(scan, "doc_id bigint, start int, windows int")
    return runs.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("originals")
    )


def _find_first_occurrences(fragments: pa.Table, window: int) -> pa.RecordBatch:
    # Sort so that a lower suffix index means an earlier position in the corpus.
    ordered = fragments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    suffix_array = EnhancedSuffixArray(ordered["bytes"].to_pylist(), window)
    length, count, suffixes = suffix_array.maximal_repeats()
    is_duplicate = suffixes != np.repeat(
        np.minimum.reduceat(suffixes, np.cumsum(count) - count), count
    )
    begin = suffixes[is_duplicate]
    end = (suffixes + np.repeat(length - window + 1, count))[is_duplicate]
    num_bins = len(suffix_array.string) + 1
    is_repeated = (
        np.cumsum(
            np.bincount(begin, minlength=num_bins)
            - np.bincount(end, minlength=num_bins)
        )[:-1]
        > 0
    )

    runs = run_starts(2 * suffix_array.string + is_repeated)
    windows = np.diff(runs, append=len(is_repeated))[~is_repeated[runs]]
    runs = runs[~is_repeated[runs]]
    doc_id, start = (
        column[suffix_array.string[runs]]
        for column in columns(ordered, "doc_id", "start")
    )
    start = (start + suffix_array.offset[runs]).astype(np.int32)
    return pa.record_batch(
        {"doc_id": doc_id, "start": start, "windows": windows.astype(np.int32)}
    )


def _members(fragments: DataFrame, window: int) -> DataFrame:
    """Return one row per occurrence of a maximal repeat in a distinct fragment."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _FRAGMENTS_PER_ARRAY, "anchor"):
            # One extra copy is enough to represent all duplicates of a fragment.
            strings = (
                chunk["bytes"].to_pylist()
                + chunk["bytes"].filter(chunk["copies"].to_numpy() > 1).to_pylist()
            )
            array = EnhancedSuffixArray(strings, window)
            length, count, suffixes = array.maximal_repeats()
            matches = zip(
                array.string[suffixes],
                array.offset[suffixes],
                np.repeat(length, count),
                strict=True,
            )
            if members := [
                _build_repeat_member(strings[row], offset, size)
                for row, offset, size in matches
                if row < len(chunk)
            ]:
                yield pa.RecordBatch.from_pylist(members)

    return fragments.mapInArrow(
        scan, "bytes binary, offset bigint, length bigint, repeat_id string"
    )


def _build_repeat_member(fragment: bytes, offset: int, length: int) -> dict:
    repeat_id = hashlib.sha256(fragment[offset : offset + length]).hexdigest()
    return {
        "bytes": fragment,
        "offset": offset,
        "length": length,
        "repeat_id": repeat_id,
    }


def _merge_overlapping_groups(occurrences: DataFrame, scratch: Folder) -> DataFrame:
    """Merge groups whose first occurrences overlap and whose other occurrences have the same relative offsets."""
    first_occurrences = occurrences.groupBy("repeat_id").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    segments = (
        occurrences.join(materialize(first_occurrences, scratch), "repeat_id")
        .groupBy("repeat_id", "length", "first")
        .agg(
            bit_xor(xxhash64("doc_id", col("start") - col("first.start"))).alias(
                "pattern"
            )
        )
        .selectExpr("repeat_id", "pattern", "first.*", "first.start + length AS end")
    )
    keys = ["doc_id", "pattern"]
    is_group_start = coalesce(
        col("start") > F.max("end").over(rows_before(keys, "start", "end")), lit(True)
    )
    merged_groups = (
        segments.withColumn("head", when(is_group_start, struct("start", "repeat_id")))
        .withColumn("head", F.max("head").over(rows_so_far(keys, "start", "end")))
        .groupBy("head.repeat_id")
        .agg((F.max("end") - F.min("start")).alias("length"))
    )
    return materialize(merged_groups, scratch).join(
        occurrences.drop("length"), "repeat_id"
    )


def _cut(content: Column, ranges: list[Column], window: int) -> Column:
    """Return the ``spans`` of duplicate candidate windows and the ``kept`` bytes (null if there are no spans)."""

    @arrow_udf("spans array<struct<start: int, end: int>>, kept binary")
    def remove_repeated_spans(texts: pa.Array, *lists: pa.Array) -> pa.Array:
        spans = [
            _repeated_spans(*row, window)
            for row in zip(*map(_to_numpy_arrays, lists), strict=True)
        ]
        kept = [
            _remove_spans(text.as_py(), dups) if dups else None
            for text, dups in zip(texts, spans, strict=True)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(spans, _SPANS_TYPE), pa.array(kept, pa.binary())],
            ["spans", "kept"],
        )

    return remove_repeated_spans.asNondeterministic()(content, *ranges)


def _to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0))[:-1]
    )


def _repeated_spans(
    starts: np.ndarray,
    windows: np.ndarray,
    original_starts: np.ndarray,
    original_windows: np.ndarray,
    window: int,
) -> list[tuple[int, int]]:
    if windows.sum() == original_windows.sum():
        return []
    # Originals are contained in candidates, so a repeated run begins where a candidate starts or an original ends.
    lower = np.sort(np.concatenate([starts, original_starts + original_windows]))
    upper = np.sort(np.concatenate([starts + windows, original_starts]))
    begin = lower[lower < upper]
    end = upper[lower < upper] + window - 1
    gaps = begin[1:] > end[:-1]
    return list(
        zip(
            begin[np.append(True, gaps)].tolist(),
            end[np.append(gaps, True)].tolist(),
            strict=True,
        )
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    starts, ends = zip(*spans, strict=True)
    return b"".join(
        text[lower:upper]
        for lower, upper in zip((0, *ends), (*starts, len(text)), strict=True)
    )
