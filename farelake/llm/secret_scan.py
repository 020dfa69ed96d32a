"""Detect and redact credentials in text without a shuffle.

A scan has three steps. Aho-Corasick automata first find the keywords of all rules at once. Each
rule's regex is then evaluated only at its keyword hits, anchored at the hit position. Finally,
matches for formats with an embedded checksum are kept only if the checksum is valid.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce

from farelake.llm import checksums

PLACEHOLDER = "[SECRET]"

# Keywords are matched against folded text. Folding hex digits to "0" lets one keyword match any hex run.
CASE_FOLD_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
HEX_FOLD_TABLE = str.maketrans(dict.fromkeys("0123456789abcdef", "0"))

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Rule(NamedTuple):
    """A secret detection rule. After folding, every match of ``pattern`` must start with one of ``keywords``.

    The secret is the first capture group, or the whole match if there is none. Matches for a rule are
    leftmost and non-overlapping. A match that fails ``is_valid`` is dropped but still consumes its text.
    Non-ASCII characters are replaced with ``?`` before matching. A span covers only the secret, unless
    ``whole_match`` is set to also include its context, such as the variable name in an assignment.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[str], bool] = bool
    folding: dict[int, int | str] = CASE_FOLD_TABLE
    whole_match: bool = False


def min_length_validator(min_length: int) -> Callable[[str], bool]:
    """Return a validator that checks that a secret has at least ``min_length`` characters."""
    return lambda secret: len(secret) >= min_length


# Provider-agnostic patterns: credential assignments, access key ids and long hex strings.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length_validator(8),
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length_validator(16)),
    Rule("hex", ("0" * 32,), r"[0-9a-f]+", folding=HEX_FOLD_TABLE),
)
# Published credential formats that embed a checksum.
CHECKSUM_RULES = (
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksums.has_crc32_suffix,
    ),
    Rule("npm_token", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksums.has_crc32_suffix),
    Rule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        checksums.is_bech32,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{checksums.BASE58}]{{107}}",
        checksums.is_base58check,
    ),
    Rule(
        "card_number",
        ("card",),
        r"""(?i)card(?:[ _]?(?:number|no\.?))?["':= ]{1,6}([2-6](?:[ -]?\d){12,18})(?!\d)""",
        checksums.passes_luhn,
    ),
)
RULES = GENERIC_RULES + CHECKSUM_RULES


def find_secrets(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return all secrets in the text as an array of (``kind``, ``start``, ``end``), empty for null text.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap.
    They are sorted by start offset, with ties broken by rule order.
    """
    scanner = Scanner(rules)

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text or "") for text in texts.to_pylist()], _SPANS_TYPE
        )

    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it for every reference to its result.
    return scan_for_secrets.asNondeterministic()(text)


def redact_secrets(
    text: Column | str, placeholder: str = PLACEHOLDER, rules: Sequence[Rule] = RULES
) -> Column:
    """Replace each secret with ``placeholder``, merging overlaps. Nulls and text without secrets are unchanged."""
    scanner = Scanner(rules)

    @arrow_udf("string")
    def redacted_or_null(texts: pa.Array) -> pa.Array:
        results = ((text, scanner.spans(text or "")) for text in texts.to_pylist())
        return pa.array(
            [
                _replace_spans(text, spans, placeholder) if spans else None
                for text, spans in results
            ],
            pa.string(),
        )

    return coalesce(redacted_or_null.asNondeterministic()(text), text)


class Scanner:
    """A secret scanner that compiles its rules into one Aho-Corasick automaton per fold table."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = list(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        fold_tables = {id(rule.folding): rule.folding for rule in rules}
        self._automata = [
            (fold_table, self._automaton(fold_table))
            for fold_table in fold_tables.values()
        ]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret in ``text``."""
        ascii_text = text.encode("ascii", "replace").decode()
        last_match_end = [0] * len(self._rules)
        findings = []
        for start, rule_idx in sorted(self._hits(ascii_text)):
            rule = self._rules[rule_idx]
            pattern = self._patterns[rule_idx]
            if start >= last_match_end[rule_idx] and (
                match := pattern.match(ascii_text, start)
            ):
                last_match_end[rule_idx] = match.end()
                secret_group = min(pattern.groups, 1)
                if rule.is_valid(match[secret_group]):
                    span_group = 0 if rule.whole_match else secret_group
                    findings.append(
                        (match.start(span_group), rule_idx, match.end(span_group))
                    )
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(findings)
        ]

    def _hits(self, text: str) -> list[tuple[int, int]]:
        """Return (start offset, rule index) for each keyword hit."""
        return [
            (last_idx + 1 - length, rule_idx)
            for fold_table, automaton in self._automata
            for last_idx, (length, rule_indices) in automaton.iter(
                text.translate(fold_table)
            )
            for rule_idx in rule_indices
        ]

    def _automaton(self, fold_table: dict) -> ahocorasick.Automaton:
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(self._rules):
            if rule.folding is fold_table:
                for keyword in rule.keywords:
                    rules_by_keyword[keyword.translate(fold_table)].append(rule_idx)
        automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            automaton.add_word(keyword, (len(keyword), rule_indices))
        automaton.make_automaton()
        return automaton


def _replace_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
