"""Detect near-duplicate documents using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farelake.llm.corpus import deduplicate_by_id
from farelake.llm.pigeonring import FINGERPRINT_BITS, BLOCK_ROWS, hamming_components
from farelake.storage.workspace import materialize, scratch_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches the seed used by Spark's xxhash64.
_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is lowercased (A to Z only) and split on ASCII whitespace. Repeated shingles count each time.
    Text with fewer than ``shingle_words`` words forms a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply ``compute_fingerprint`` to the full text of each row, returning 0 for null text."""

    @arrow_udf("bigint")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [compute_fingerprint(text or b"", shingle_words) for text in encoded],
            pa.int64(),
        )

    return simhash_fingerprint(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Text is read once
    and never shuffled, and identical fingerprints are deduplicated before the search. Null and empty
    texts have fingerprint 0 and are matched like any other. Documents are deduplicated with
    ``deduplicate_by_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    deduped_df = deduplicate_by_id(docs.select("doc_id", "text"))
    with scratch_folder(docs.sparkSession) as scratch:
        hashed_df = materialize(
            deduped_df.select(
                "doc_id", simhash("text", shingle_words).alias("fingerprint")
            ),
            scratch,
        )
        distinct_df = materialize(
            hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
            scratch,
        )
        components_df = materialize(
            hamming_components(distinct_df, max_distance, scratch, block_rows), scratch
        )
        # Materialize first, because AQE only splits skewed partitions when both join inputs are plain shuffles.
        labels_df = materialize(
            components_df.groupBy("component").agg(
                F.min("first_id").alias("component_id")
            ),
            scratch,
        )
        labeled_df = components_df.join(labels_df, "component")
        return materialize(
            hashed_df.join(labeled_df, "fingerprint").select(
                "doc_id", "fingerprint", "component_id"
            )
        )
