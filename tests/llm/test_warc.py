"""Test WARC record parsing and revisit resolution. All records are synthetic."""

import random

from pyspark.sql.functions import col, lit

from farelake.llm.http_fields import canonical_url
from farelake.llm.warc import (
    MALFORMED,
    MISMATCH,
    NO_RESPONSE,
    RESOLVED,
    parse_records,
    resolve_revisits,
)
from tests.llm.samples import CONFLICTING_COLUMNS, table

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(
    name, path, second, *fields, status=200, body=b"", kind="response", warc=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *fields, "", ""]).encode() + body
    date = (
        f"2024-01-01T00:{second // 60:02}:{second % 60:02}Z"
        if second >= 0
        else "yesterday"
    )
    headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}",
        *warc,
    ]
    url = path if "." in path else f"http://example.org/{path}"
    headers += [f"WARC-Target-URI: {url}", f"Content-Length: {len(block)}"]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def revisit(name, path, second, *fields, warc=()) -> bytes:
    return record(
        name,
        path,
        second,
        *fields,
        status=304,
        kind="revisit",
        warc=[NOT_MODIFIED, *warc],
    )


def collect_resolved_revisits(spark, records: list[bytes | None]) -> list:
    parsed_df = parse_records(
        table(spark, "record binary", [(content,) for content in records])
    )
    return sorted(
        resolve_revisits(
            parsed_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0)))
        ).collect()
    )


def test_canonical_urls(spark):
    expected = {
        "<HTTP://Example.ORG:80>": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1#top": "https://example.org/A?a=1&b=2",
        "https://Me@example.org:80/?": "https://Me@example.org:80/",
        "example.org/page": None,
        None: None,
    }
    urls_df = table(spark, "url string", [(url,) for url in expected])
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_revisit_resolution_selects_response_checks_validators_and_merges_headers(
    spark,
):
    body = b"\xff\x00\r\n\r\n" * 100_000
    stored_headers = [
        'ETag: "1"',
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Content-Length: 600000",
        "Vary: x,\r\n y",
    ]
    revisit_headers = [
        'etag: "1"',
        "set-cookie: c",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
    ]
    cases = [
        *(
            record("full", "ä", 1, *stored_headers, body=body),
            revisit("merged", "HTTP://EXAMPLE.org/ä#x", 9, *revisit_headers),
        ),
        *(
            record("cut", "ä", 2, body=b"abcdefgh")[:-9],
            record("said-cut", "ä", 3, warc=["WARC-Truncated: time"]),
        ),
        *(
            record("gone", "ä", 4, status=404),
            record("same-time", "ä", 9),
            revisit("early", "ä", 1),
        ),
        *(
            revisit("weak", "ä", 5, 'ETag: W/"1"'),
            revisit("other-tag", "ä", 5, 'ETag: "2"'),
        ),
        *(
            record("tie-1", "b", 1),
            record("tie-2", "b", 1, 'ETag: W/"1"', "Last-Modified: then"),
        ),
        *(
            revisit("strong", "b", 2, 'ETag: "1"'),
            revisit("dated", "b", 2, "Last-Modified: then"),
        ),
        *(
            revisit("other-date", "b", 2, "Last-Modified: now"),
            revisit("no-date", "b", -1),
            revisit("no-url", ".", 2),
        ),
        *[
            record("digested", "c", 1, warc=["WARC-Payload-Digest: sha1:A"]),
            revisit("twice", "c", 2),
        ]
        * 2,
        revisit("other-digest", "c", 2, warc=["WARC-Payload-Digest: sha1:B"]),
        record(
            "other-profile",
            "c",
            3,
            kind="revisit",
            warc=["WARC-Profile: x/revisit/identical-payload-digest"],
        ),
        *(None, b"", b"\xfe not a record"),
    ]
    rows = collect_resolved_revisits(spark, cases)
    assert [(row.record_id, row.status, row.refers_to) for row in rows] == [
        ("dated", RESOLVED, "tie-2"),
        ("early", NO_RESPONSE, None),
        ("merged", RESOLVED, "full"),
        ("no-date", MALFORMED, None),
        ("no-url", MALFORMED, None),
        ("other-date", MISMATCH, "tie-2"),
        ("other-digest", MISMATCH, "digested"),
        ("other-tag", MISMATCH, "full"),
        ("strong", MISMATCH, "tie-2"),
        *[("twice", RESOLVED, "digested")] * 2,
        ("weak", RESOLVED, "full"),
    ]
    assert (
        all((row.payload is None) == (row.status != RESOLVED) for row in rows)
        and rows[2].payload == body
    )
    merged_headers = [f"{name}: {value}" for name, value in rows[2].http_headers]
    assert merged_headers == [
        "Content-Length: 600000",
        "Vary: x, y",
        'etag: "1"',
        "set-cookie: c",
    ]


def test_as_of_join_handles_skewed_url_across_range_partitions(spark):
    rng = random.Random(0)
    fetches = [
        (f"{n:03}", rng.choice("hhhhhhabc"), rng.randrange(900), rng.random() < 0.04)
        for n in range(500)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = collect_resolved_revisits(
        session,
        [
            (record if is_response else revisit)(*fetch)
            for *fetch, is_response in fetches
        ],
    )

    def get_latest_response_id(path: str, before: int) -> str | None:
        candidates = [
            (ts, name)
            for name, fetch_path, ts, is_response in fetches
            if is_response and fetch_path == path and ts < before
        ]
        return max(candidates)[1] if candidates else None

    expected = [
        (name, get_latest_response_id(path, second))
        for name, path, second, is_response in fetches
        if not is_response
    ]
    assert [(row.record_id, row.refers_to) for row in rows] == expected


def test_empty_archive_has_no_revisits(spark):
    assert collect_resolved_revisits(spark, []) == []
