"""Test WARC revisit resolution against known results and a scan of each URL's history. All records are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from keyferry.llm.warc import canonical_url, parse_records, resolve_revisits
from tests.llm.support import collect_by_id
from tests.support.results import records, rows

PAGE_URL = "https://example.org/page"


def make_warc_record(
    record_id,
    offset_seconds,
    headers=(),
    payload=None,
    url=PAGE_URL,
    status=None,
    fields=(),
):
    """Build a WARC response record if a payload is given, otherwise a revisit record."""
    status = status or (304 if payload is None else 200)
    block = "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + (
        payload or b""
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds):%Y-%m-%dT%H:%M:%SZ}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def parse_raw_records(spark, raw_records):
    return parse_records(
        spark.createDataFrame([(record,) for record in raw_records], "record binary")
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://User@WWW.Example.ORG:80/a/?b=2&utm_source=x&a=1#top": "example.org/a?a=1&b=2",
        "https://example.org./a?a=1&b=2": "example.org/a?a=1&b=2",
        "https://example.org:443": "example.org",
        "https://example.org/?": "example.org",
        "https://example.org:8080/A#x?y": "example.org:8080/A",
        "mailto:someone@example.org": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_validators_determine_revisit_outcome(spark):
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    raw_records = [
        make_warc_record(
            "full",
            10,
            ['ETag: "a"', last_modified],
            b"body",
            fields=["WARC-Payload-Digest: sha1:X"],
        ),
        make_warc_record("error", 11, payload=b"down", status=503),
        make_warc_record("cut", 12, payload=b"bo", fields=["WARC-Truncated: length"]),
        make_warc_record("short", 13, payload=b"long body")[:-9],
        make_warc_record(
            "weak", 20, ['etag: W/"a"'], url="http://www.example.org/page/#x"
        ),
        make_warc_record("dated", 20, [last_modified]),
        make_warc_record("digest", 20, fields=["WARC-Payload-Digest: sha1:X"]),
        make_warc_record("bare", 20),
        make_warc_record("other tag", 20, ['ETag: "b"', last_modified]),
        make_warc_record(
            "other digest", 20, ['ETag: "a"'], fields=["WARC-Payload-Digest: sha1:Y"]
        ),
        make_warc_record("same instant", 10, ['ETag: "a"']),
        make_warc_record("elsewhere", 20, url=f"{PAGE_URL}2"),
        make_warc_record("no url", 20, url=""),
        make_warc_record(
            "other profile",
            20,
            fields=["WARC-Profile: revisit/identical-payload-digest"],
        ),
        *(None, b"", b"\xff\xfe not a record"),
    ]
    actual = collect_by_id(
        resolve_revisits(parse_raw_records(spark, raw_records)), "record_id"
    )
    assert {
        record_id: (row["outcome"], row["original_id"], row["payload"])
        for record_id, row in actual.items()
    } == {
        **dict.fromkeys(["weak", "dated", "digest"], ("validated", "full", b"body")),
        "bare": ("unvalidated", "full", b"body"),
        **dict.fromkeys(["other tag", "other digest"], ("mismatch", "full", None)),
        **dict.fromkeys(
            ["same instant", "elsewhere", "no url"], ("no_original", None, None)
        ),
    }


def test_merges_only_allowed_headers_and_preserves_binary_payload(spark):
    payload = bytes(range(256)) * 4_000 + b"\r\n\r\n"
    original_headers = [
        "Content-Type: image/png",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
        "X-Long: één\r\n two",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "Content-Type: a/b",
        "Content-Length: 0",
        "set-cookie: c=3",
        "Connection: x-hop",
        "X-Hop: 1",
        "Age: 7",
    ]
    [row] = records(
        resolve_revisits(
            parse_raw_records(
                spark,
                [
                    make_warc_record("full", 1, original_headers, payload),
                    make_warc_record("again", 2, revisit_headers),
                ],
            )
        )
    )
    assert row["payload"] == payload
    assert [tuple(header.values()) for header in row["headers"]] == [
        ("content-type", "image/png"),
        ("x-long", "één two"),
        ("set-cookie", "c=3"),
        ("age", "7"),
    ]


def test_skewed_urls_with_timestamp_ties_and_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    visits = [
        (
            rng.randrange(300),
            f"r{i:04}",
            f"{PAGE_URL}/{rng.choice([0, 0, 0, rng.randrange(40)])}",
            rng.random() < 0.05,
        )
        for i in range(1500)
    ]
    visits += visits[:200]
    raw_records = [
        make_warc_record(
            record_id,
            offset_seconds,
            payload=record_id.encode() if is_response else None,
            url=url,
        )
        for offset_seconds, record_id, url, is_response in visits
    ]
    expected = []
    for offset_seconds, record_id, url, _ in (
        visit for visit in visits if not visit[-1]
    ):
        prior_responses = [
            visit
            for visit in visits
            if visit[-1] and visit[2] == url and visit[0] < offset_seconds
        ]
        expected.append(
            (record_id, max(prior_responses)[1].encode() if prior_responses else None)
        )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = resolve_revisits(
            parse_raw_records(spark, raw_records).selectExpr(
                "*", "1 AS outcome", "2 AS etag", "3 AS _block"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows(result_df, "record_id", "payload") == sorted(expected)


def test_empty_table(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).count() == 0
