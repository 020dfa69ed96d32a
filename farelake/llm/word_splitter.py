"""Pre-tokenize batches of text into the words that a byte-level BPE tokenizer encodes independently."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

_OTHER, _SPACE, _LETTER, _PUNCTUATION = range(4)
# End of the Latin, Greek and Cyrillic blocks. None of their letters combines with the preceding character.
_PLAIN_LETTERS_END = 0x530
# Exclusive upper bound of the Unicode whitespace code points.
_SPACES_END = 0x3001


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: visible Latin-1 to itself, the rest to code points starting at U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


class WordSplitter:
    """Applies a tokenizer file's normalizer and pre-tokenizer, without its model.

    Texts are first split into ``pieces`` at context-independent word boundaries. A piece made of
    plain letters is a single word. Other pieces fall back to the ``tokenizers`` library, because
    which characters are letters or combining marks depends on the version of the Unicode tables.
    For the same reason, a letter counts as plain only if the library treats it that way.
    """

    def __init__(self, spec: dict):
        steps = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        tokenizer = Tokenizer.from_str(
            json.dumps({**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._byte_of = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        self._lowers, self._drops_space = self._words_of("A") == [b"a"], self._words_of(
            " a"
        ) == [b"a"]

        letters = self._plain_letters()
        self._plain_piece = f"^ ?[{letters}]+$"
        spaces = regex.findall(
            r"\p{White_Space}", "".join(map(chr, range(_SPACES_END)))
        )
        self._kinds = np.full(_SPACES_END + 1, _OTHER, np.uint8)
        for char_class, characters in (
            (_SPACE, spaces),
            (_LETTER, letters),
            (_PUNCTUATION, string.punctuation),
        ):
            self._kinds[list(map(ord, characters))] = char_class

    def pieces(self, texts: list[str], uncut: np.ndarray) -> pa.ListArray:
        """Split each text before every whitespace run and between a plain letter and ASCII punctuation.

        Texts flagged in the ``uncut`` mask are not split. An empty text has no pieces.
        """
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        char_classes = self._kinds.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
            (after == _PUNCTUATION) & (before == _LETTER)
        )
        is_boundary[:-1] &= np.repeat(~uncut, np.diff(text_offsets))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        encoded = joined.encode()
        is_char_start = np.append(np.frombuffer(encoded, np.uint8) >> 6 != 0b10, True)
        byte_offsets = np.flatnonzero(is_char_start)[boundaries].astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), pieces
        )

    def words(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the normalized words of each piece as bytes."""
        is_plain = pc.match_substring_regex(pieces, self._plain_piece).to_numpy(
            zero_copy_only=False
        )
        plain_words = self._plain_words(pieces.filter(is_plain))
        other_words = pa.array(
            map(self._words_of, pieces.filter(~is_plain).to_pylist()),
            pa.list_(pa.binary()),
        )
        words = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(np.arange(len(plain_words) + 1), plain_words),
                other_words,
            ]
        )
        return words.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _plain_letters(self) -> str:
        samples = [
            f"a{letter}a"
            for letter in map(chr, range(_PLAIN_LETTERS_END))
            if letter.isalpha()
        ]
        sample_words = zip(
            samples, self._plain_words(pa.array(samples)).to_pylist(), strict=True
        )
        return "".join(
            sample[1]
            for sample, word in sample_words
            if self._words_of(sample) == [word]
        )

    def _plain_words(self, pieces: pa.StringArray) -> pa.BinaryArray:
        trimmed = pc.ascii_ltrim(pieces, " ") if self._drops_space else pieces
        return (pc.utf8_lower(trimmed) if self._lowers else trimmed).cast(pa.binary())

    def _words_of(self, text: str) -> list[bytes]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        pre_tokenized = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [
            word.translate(self._byte_of).encode("latin-1") for word, _ in pre_tokenized
        ]
