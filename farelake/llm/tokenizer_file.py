"""Load the vocabulary, merges and pre-tokenizer configuration from a byte-level BPE ``tokenizer.json``."""

import json
import os
from pathlib import Path

from farelake.llm.word_splitter import WordSplitter

# Pre-tokenization regex used by tokenizers that discard whitespace.
_SPACELESS_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
)


class UnsupportedTokenizerError(ValueError):
    """Raised when the file uses an unimplemented feature that cannot be ignored without changing the token ids."""


class TokenizerFile:
    """The tokenizer configuration needed for encoding and decoding. Truncation and padding are not applied.

    A file is supported only if chunking text with ``WordSplitter.pieces`` leaves the pre-tokenized words unchanged.
    """

    def __init__(self, name: str, folder: str | None = None):
        """Load the file ``name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        _check_support(spec)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.added_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.splitter = WordSplitter(spec)
        self.decodes_bytes = bool(spec["decoder"])


def _check_support(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    feature_usage = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            option: any(token[option] for token in spec["added_tokens"])
            for option in token_options
        },
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
        "an unknown normalizer": not all(
            map(
                _is_supported_normalizer,
                _flatten_steps(spec["normalizer"], "normalizers"),
            )
        ),
        "an unknown pre-tokenizer": not _is_supported_pre_tokenizer(
            _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
        ),
    }
    if unsupported := [
        feature for feature, is_used in feature_usage.items() if is_used
    ]:
        raise UnsupportedTokenizerError(f"the tokenizer uses {', '.join(unsupported)}")


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _is_supported_normalizer(step: dict) -> bool:
    return step["type"] in ("NFC", "NFD", "Lowercase") or step == {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }


def _is_supported_pre_tokenizer(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as byte_level_step]:
            return byte_level_step.get("use_regex", True)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _SPACELESS_WORD_PATTERN
    return False
