"""Test the secret scanner against unanchored regex searches. All credentials here are fake or published examples."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import checksums, queries
from farelake.llm.secret_scan import GENERIC_RULES, Scanner
from farelake.llm.stages import redact
from tests.llm.samples import (
    index_by_id,
    generate_text,
    sha256,
    read_corpus_table,
    table,
)

# Each entry is (kind, regex, capture group of the secret, minimum secret length).
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "ſecret",
    "secre",
    "=",
    " : ",
    '"',
    "AKIA",
    "ABC123",
    "0a" * 8,
    " ",
    "😀",
    "x",
]


def find_secrets_by_regex(
    text: str, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_base(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def make_fake_token(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "x")
    return f"{prefix}_{body}{encode_in_base(zlib.crc32(body.encode()), checksums.BASE62, 6)}"


def make_fake_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return encode_in_base(int.from_bytes(payload_with_checksum), checksums.BASE58, 111)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_anchored_scan_matches_regex_search(text):
    assert Scanner(GENERIC_RULES).spans(text) == find_secrets_by_regex(text)


@pytest.mark.parametrize(
    ("kind", "lead", "secret"),
    [
        ("github_token", "é ", make_fake_token("ghp")),
        ("npm_token", "é ", make_fake_token("npm")),
        ("wallet_key", "é ", make_fake_wallet_key()),
        ("age_key", "é ", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card_number", "Card no. ", "4111 1111 1111 1111"),
    ],
)
def test_detects_secret_only_when_checksum_is_valid(kind, lead, secret):
    assert Scanner().spans(f"{lead}{secret}.") == [
        (kind, len(lead), len(lead + secret))
    ]
    assert Scanner().spans(f"{lead}{secret[:-1]}7.") == []


def test_redacts_edge_case_documents(spark):
    long_text = generate_text(1, 100_000)
    assignment = f'token = "{"0a" * 20}"'
    rows = [
        (0, f"{long_text} {assignment}", 1),
        (1, f"😀{'f' * 32} {assignment}!", None),
        (2, None, None),
    ]
    rows += [(3, "", 7)] * 2
    docs_df = table(spark, "doc_id bigint, text string, n_chars bigint", rows)
    redacted_texts = [
        f'{long_text} token = "[SECRET]"',
        '😀[SECRET] token = "[SECRET]"!',
    ]
    expected = [
        (doc_id, text, len(text)) for doc_id, text in enumerate(redacted_texts)
    ] + rows[2:]
    assert [row[:3] for row in redact(docs_df).collect()] == expected and redact(
        docs_df
    ).dtypes == docs_df.dtypes


def test_corpus_findings_match_regex_search(spark, corpus):
    result = index_by_id(queries.secret_findings(spark, str(corpus)))
    for doc in read_corpus_table(corpus, "documents"):
        spans = find_secrets_by_regex(doc["text"], whole_match=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert list(result[doc["doc_id"]].values())[1:] == [
            *counts,
            sha256(serialized_spans),
            serialized_spans,
        ]
    assert any(row["spans"] for row in result.values())


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        (f'😀 Token = "{"0a" * 16}"', [1, 0, 1], "assign:2:43,hex:11:43"),
        (
            f"api_key:AKIA{'X' * 12}\0AKIA{'X' * 11}",
            [1, 1, 0],
            "assign:0:24,access:8:24",
        ),
        (f"{'f' * 31}apikey=12345678", [1, 0, 1], "hex:0:32,assign:31:46"),
        ("password=1234567 Card no. 4111 1111 1111 1111", [0, 0, 0], ""),
        (None, [0, 0, 0], ""),
    ]
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = index_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, (_, counts, serialized_spans) in enumerate(cases):
        assert list(result[doc_id].values())[1:5] == [*counts, sha256(serialized_spans)]
    assert (
        result[0]["spans"] == cases[0][2] and result[3]["spans"] == "card_number:26:45"
    )
