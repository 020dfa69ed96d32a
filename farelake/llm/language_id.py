"""Language identification using kernel ridge regression with a blended-spectrum string kernel.

The kernel of two texts is the number of distinct character n-grams they share, over all lengths up
to ``longest_gram``, divided by the geometric mean of their individual n-gram counts. N-grams are
hashed into a fixed number of buckets, which bounds both model size and memory use per text.

With Nystroem landmarks ``Z``, one regression per language solves
``(K_XZ' K_XZ + ridge * K_ZZ) A = K_XZ' Y``. The scores for a batch of texts with presence matrix
``P`` are ``(P P_Z') A``, evaluated as ``P (P_Z' A)`` with the right factor precomputed.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    regexp_like,
    xxhash64,
)

from farelake.storage.workspace import materialize, scratch_folder

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
# The 32-bit golden ratio constant commonly used for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 16
_TEXTS_PER_MATMUL = 64
# Each training task returns one landmarks-by-landmarks matrix to the driver.
_FIT_TASKS = 6
_LETTER_PATTERN = r"\p{L}"


class LanguageModel(NamedTuple):
    """A fitted classifier. ``weights`` has a row per language and a column per n-gram bucket."""

    languages: list[str]
    weights: np.ndarray
    longest_gram: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the full text's predicted ``lang`` and its regression ``score``, clipped to [0, 1].

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model had
        no training data. Ties are broken by language sort order.
        """

        @arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return self._classify(texts.to_pylist())

        # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
        return identify_language.asNondeterministic()(text)

    def _classify(self, texts: list[str | None]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        letter_regex = regex.compile(_LETTER_PATTERN)
        valid_rows = [
            row
            for row, text in enumerate(texts)
            if self.languages and text and letter_regex.search(text)
        ]
        for start in range(0, len(valid_rows), _TEXTS_PER_MATMUL):
            rows = valid_rows[start : start + _TEXTS_PER_MATMUL]
            outputs = self.regressions([texts[row] for row in rows])
            labels[rows] = np.array(self.languages, object)[outputs.argmax(axis=1)]
            scores[rows] = outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    def regressions(self, texts: list[str]) -> np.ndarray:
        """Multiply the sparse, normalized presence matrix by the weights to get scores of shape (texts, languages)."""
        features = [ngram_buckets(text, self.longest_gram) for text in texts]
        sizes = np.array([len(buckets) for buckets in features])
        buckets = np.concatenate(features)
        row_starts = np.cumsum(sizes) - sizes
        sums = [
            np.add.reduceat(weights.take(buckets), row_starts, dtype=np.float64)
            for weights in self.weights
        ]
        return np.stack(sums, axis=1) / np.sqrt(sizes)[:, None]


def fit_language_model(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    most_examples: int = 8_000,
    landmarks: int = 512,
    max_ngram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a classifier for the languages in ``label_col`` on a sample of at most ``most_examples`` full texts.

    The sample is roughly balanced across languages and selected by text hash, so it does not depend
    on ids or row order. Duplicate rows count once. Rows with a null label or no letters are ignored;
    if no rows remain, the model has no languages.
    """
    labelled_df = df.select(col(text_col).alias("text"), col(label_col).alias("label"))
    labelled_df = labelled_df.filter(col("label").isNotNull() & has_letter("text"))
    counts_df = labelled_df.groupBy("label").agg(approx_count_distinct("text"))
    label_counts = dict(sorted(counts_df.limit(MAX_LANGUAGES + 1).collect()))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} holds more than {MAX_LANGUAGES} different languages"
        )
    if not label_counts:
        return LanguageModel([], np.zeros((0, _NUM_BUCKETS), np.float32), max_ngram)

    with scratch_folder(df.sparkSession) as scratch:
        sample_df = materialize(
            _stratified_sample(labelled_df, label_counts, most_examples), scratch
        )
        basis = _Landmarks(
            sample_df.orderBy("turn", "label").limit(landmarks), max_ngram
        )
        gram_matrix, moments = np.hsplit(
            _normal_equations(sample_df, basis, list(label_counts)), [len(basis)]
        )
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * basis.kernel_matrix(), moments, rcond=1e-12
    )[0]
    return LanguageModel(
        list(label_counts), basis.bucket_weights(coefficients), max_ngram
    )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a Unicode letter, or null if the text is null."""
    return regexp_like(text, lit(_LETTER_PATTERN))


def ngram_buckets(text: str, max_ngram: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hash buckets of the lowercased text, padded with a space at each end."""
    padded = f" {text.lower()} "
    present = np.zeros(_NUM_BUCKETS, bool)
    for start in range(0, len(padded), _CHARS_PER_BATCH):
        chunk = padded[start : start + _CHARS_PER_BATCH + max_ngram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.full(len(code_points) + 1, _HASH_MULTIPLIER)
        for length in range(min(max_ngram, len(code_points))):
            hashes = (hashes[:-1] + code_points[length:]) * _HASH_MULTIPLIER
            present[(hashes >> (32 - _BUCKET_BITS)).astype(np.intp)] = True
    return np.flatnonzero(present)


class _Landmarks:
    """N-gram features of the landmark texts, stored as one bit per (bucket, landmark) pair."""

    def __init__(self, landmarks_df: DataFrame, max_ngram: int):
        @arrow_udf("binary")
        def encode_bitmaps(texts: pa.Array) -> pa.Array:
            features = (ngram_buckets(text, max_ngram) for text in texts.to_pylist())
            return pa.array(
                [
                    zlib.compress(np.packbits(np.bincount(ids, minlength=_NUM_BUCKETS)))
                    for ids in features
                ]
            )

        bitmaps = sorted(
            row[0] for row in landmarks_df.select(encode_bitmaps("text")).collect()
        )
        self.longest_gram = max_ngram
        self._bits = np.zeros((_NUM_BUCKETS, (len(bitmaps) + 7) // 8), np.uint8)
        self._norms = np.zeros(len(bitmaps))
        for landmark, bitmap in enumerate(bitmaps):
            buckets = np.flatnonzero(
                np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            )
            self._bits[buckets, landmark // 8] |= 128 >> landmark % 8
            self._norms[landmark] = np.sqrt(len(buckets))

    def __len__(self) -> int:
        return len(self._norms)

    def kernel(self, buckets: np.ndarray) -> np.ndarray:
        """Compute the kernel between one text's n-gram buckets and every landmark."""
        shared_counts = np.unpackbits(self._bits[buckets], axis=1, count=len(self)).sum(
            axis=0, dtype=np.uint32
        )
        return shared_counts / (self._norms * np.sqrt(len(buckets)))

    def kernel_matrix(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        return np.stack([self.kernel(buckets) for buckets in self._spectra()])

    def bucket_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-language landmark coefficients into n-gram bucket weights."""
        weights = np.zeros((coefficients.shape[1], _NUM_BUCKETS), np.float32)
        for buckets, scaled in zip(
            self._spectra(), coefficients / self._norms[:, None], strict=True
        ):
            weights[:, buckets] += scaled[:, None]
        return weights

    def _spectra(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self), 8):
            packed_bits = self._bits[:, start // 8].copy()
            yield from (
                np.flatnonzero(packed_bits & (128 >> bit))
                for bit in range(min(8, len(self) - start))
            )


def _stratified_sample(
    labelled_df: DataFrame, label_counts: dict[str, int], most_examples: int
) -> DataFrame:
    """Add ``turn``, each text's approximate hash rank within its language, and keep the rows with the lowest values."""
    label_count = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )[col("label")]
    approx_rank = (xxhash64("text") / 2.0**64 + 0.5) * label_count
    sample_df = labelled_df.withColumn("turn", approx_rank).filter(
        col("turn") <= most_examples / len(label_counts)
    )
    return sample_df.distinct().orderBy("turn", "label").limit(most_examples)


def _normal_equations(
    sample_df: DataFrame, basis: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``K_XZ' [K_XZ | Y]``, where ``Y`` holds the one-hot encoded language labels."""
    shape = (len(basis), len(basis) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.stack(
                [
                    basis.kernel(ngram_buckets(text, basis.longest_gram))
                    for text in batch["text"].to_pylist()
                ]
            )
            targets = [
                [label == language for language in languages]
                for label in batch["label"].to_pylist()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample_df.repartition(_FIT_TASKS)
        .mapInArrow(accumulate, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
