"""BPE encoding and decoding of text columns, using the automaton in ``token_automaton``.

Both are column functions that need no shuffle. The merges are compiled once into transition tables,
whose size depends only on the vocabulary and which are serialized with the tasks. Each distinct
word is encoded once per batch, and nothing is cached across batches.
"""

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from farelake.llm.token_automaton import TokenAutomaton
from farelake.llm.tokenizer_file import TokenizerFile
from farelake.llm.transition_tables import TransitionTables
from farelake.llm.word_splitter import bytes_to_unicode


class BpeTokenizer:
    """BPE tokenizer whose output matches the ``tokenizers`` library for the same tokenizer file."""

    def __init__(self, name: str, folder: str | None = None):
        """Load and compile the tokenizer file ``name`` from ``folder`` (default: ``TOKENIZER_DIR``)."""
        config = TokenizerFile(name, folder)
        self._encoder = Encoder(config)
        self._decoder = Decoder(config)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        No special tokens are added, but any that appear literally in the text are encoded as their ids.
        """
        encoder = self._encoder

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return encoder.id_lists(texts)

        # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for every reference to the ids.
        return bpe_encode.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ``ids`` to text, including special tokens.

        If the tokenizer file has no decoder, the raw tokens are joined with spaces. Null and unknown
        ids are skipped, and a null array yields an empty string.
        """
        decoder = self._decoder

        @arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return decoder.texts(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        encoder, decoder = self._encoder, self._decoder

        @arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            id_lists = encoder.id_lists(texts)
            return pa.StructArray.from_arrays(
                [id_lists, decoder.texts(id_lists)], ["ids", "decoded"]
            )

        return bpe_round_trip.asNondeterministic()(text)


class Encoder:
    """Splits on added tokens, pre-tokenizes the remaining text, and runs each word through the automaton."""

    def __init__(self, config: TokenizerFile):
        vocab = config.vocabulary
        # A byte may map to a different base symbol at the end of a word than inside it.
        inner_ids = [vocab[char] for char in bytes_to_unicode()]
        word_end_ids = [vocab[char + config.word_end] for char in bytes_to_unicode()]
        merges = (
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in config.merges
        )
        self._tables = TransitionTables(
            TokenAutomaton(max(vocab.values()) + 1, inner_ids + word_end_ids, merges)
        )
        self._inner, self._last = np.array([inner_ids, word_end_ids], np.int32)
        self._splitter = config.splitter
        self._added = pa.array(list(config.added_tokens), pa.string())
        self._added_ids = pa.array(
            [[token_id] for token_id in config.added_tokens.values()],
            pa.list_(pa.int32()),
        )
        longest_first = sorted(config.added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def id_lists(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        segments = [self._added_pattern.split(text or "") for text in texts.to_pylist()]
        is_added = np.array(
            [
                index % 2
                for text_segments in segments
                for index in range(len(text_segments))
            ],
            bool,
        )
        pieces = self._splitter.pieces(
            list(chain.from_iterable(segments)), uncut=is_added
        )
        return _concat_lists(
            _encode_parts(pieces, self._piece_ids), np.cumsum([0, *map(len, segments)])
        )

    def _piece_ids(self, pieces: pa.StringArray) -> pa.ListArray:
        added_ids = self._added_ids.take(pc.index_in(pieces, self._added))
        return pc.coalesce(
            added_ids, _encode_parts(self._splitter.words(pieces), self._word_ids)
        )

    def _word_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        offsets = np.append(0, np.cumsum(pc.binary_length(words)))
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        symbols = self._inner[word_bytes]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._last[word_bytes[last_byte_indices]]
        token_ids, offsets = self._tables.paths(symbols, offsets)
        return pa.ListArray.from_arrays(offsets, token_ids)


class Decoder:
    """Converts token ids back to text by vocabulary lookup."""

    def __init__(self, config: TokenizerFile):
        vocab = config.vocabulary | config.added_tokens
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        self._separator = b"" if config.decodes_bytes else b" "
        self._labels = np.full(max(vocab.values()) + 1, None, object)
        for token, token_id in vocab.items():
            is_byte_level = config.decodes_bytes and set(token) <= char_to_byte.keys()
            self._labels[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

    def texts(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to a string, skipping unknown ids."""
        return pa.array(
            [self._text(row.values) if row.is_valid else "" for row in id_lists],
            pa.string(),
        )

    def _text(self, ids: pa.Array) -> str:
        token_ids = ids.drop_null().to_numpy()
        token_bytes = self._labels[
            token_ids[(token_ids >= 0) & (token_ids < len(self._labels))]
        ]
        return self._separator.join(filter(None, token_bytes.tolist())).decode(
            errors="replace"
        )


def _encode_parts(
    parts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each list's parts and concatenate their ids in order. ``encode_fn`` receives each distinct part once."""
    dict_array = parts.values.dictionary_encode()
    return _concat_lists(
        encode_fn(dict_array.dictionary).take(dict_array.indices), parts.offsets
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
