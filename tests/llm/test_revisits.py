"""Test WARC parsing and revisit resolution. All sites and records, including corrupt ones, are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

from pyspark.sql import functions as F

from formleaf.llm import queries, revisits, warc
from tests.llm.corpora import add_conflicting_columns
from tests.support.compare import collect_rows, settings

START = datetime(2024, 1, 1, tzinfo=UTC)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_record(kind, name, url, offset_seconds, headers, **other):
    timestamp = (
        None if offset_seconds is None else START + timedelta(seconds=offset_seconds)
    )
    fields = {
        "warc_type": kind,
        "record_id": name,
        "target_uri": url,
        "warc_date": timestamp,
    }
    return fields | {"headers": list(headers.items())} | other


def make_response(name, url, offset_seconds, etag='"1"', last_modified="Mon", **other):
    headers = {"ETag": etag, "Last-Modified": last_modified} if etag else {}
    return (
        make_record(
            "response",
            name,
            url,
            offset_seconds,
            headers,
            status=200,
            payload=name.encode(),
        )
        | other
    )


def make_revisit(name, url, offset_seconds, etag='"1"', **other):
    headers = {"etag": etag} if etag else {}
    return (
        make_record("revisit", name, url, offset_seconds, headers, profile=PROFILE)
        | other
    )


def collect_resolved_revisits(spark, records):
    records_df = spark.createDataFrame(records, warc.WARC_RECORD_SCHEMA).coalesce(2)
    return revisits.resolve_revisits(
        add_conflicting_columns(records_df, "url", "row", "outcome")
    ).collect()


def serialize_warc_record(kind, block, extra_headers=""):
    header = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{extra_headers}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTP://user@Example.COM:80>": "http://example.com/",
        "https://example.com:443/A/?b=2&utm_source=x&a=1&#top": "https://example.com/A/?a=1&b=2",
        " https://example.com:80?gclid=1 ": "https://example.com:80/",
        "http://example.com/a@b?next=http://X/?y#z?w": "http://example.com/a@b?next=http://X/?y",
        "http://%45xample.com/%7eann%2f%c3%a9?%61=%26": "http://example.com/~ann%2F%C3%A9?a=%26",
        "http://example.com/100%/%zz%2541%4": "http://example.com/100%/%zz%2541%4",
        "http://example.com/a/./b/../%2E%2e/../c//.d/e/..": "http://example.com/c//.d/",
        "http://example.com/.?up=/../": "http://example.com/?up=/../",
        f"http://a/{'x/' * 20_000}..": f"http://a/{'x/' * 19_999}",
        f"http://a/{' ' * 50_000}b ": f"http://a/{' ' * 50_000}b",
        "dns:Example.com": "dns:Example.com",
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", revisits.canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_percent_decodes_only_unreserved_characters(spark):
    urls_df = spark.range(0, 256, 1, 1).select(
        F.format_string("http://a/x%%%02x", "id").alias("url")
    )
    actual = [
        row[0]
        for row in urls_df.select(revisits.canonicalize_url(F.col("url"))).collect()
    ]
    assert actual == [
        f"http://a/x{quote(byte.to_bytes(), safe='')}" for byte in range(256)
    ]


def test_reports_each_resolution_outcome(spark):
    records = [
        make_response("first", "http://a", 10),
        *[
            make_response(
                "second", "http://A:80/", 20, '"2"', "Tue", payload=b"x" * 3_000_000
            )
        ]
        * 2,
        make_response("cut off", "http://a", 21, truncated=True),
        make_response("failed", "http://a", 22, status=503),
        make_response("undated", "http://a", None),
        make_response(
            "digested", "http://b", 1, None, payload_digest="sha1:AB", payload=b""
        ),
        make_revisit("too early", "http://a", 10),
        make_revisit("weak", "http://a/#x", 20, 'W/"1"'),
        *[make_revisit("twice", "http://a", 30, '"2"')] * 2,
        make_revisit(
            "stale", "http://a", 30, headers=[("ETag", '"1"'), ("Last-Modified", "Tue")]
        ),
        make_revisit("by date", "http://a", 30, headers=[("last-modified", "Tue")]),
        make_revisit("bare", "http://a", 30, headers=None, profile=None, status=304),
        make_revisit("by digest", "http://b", 2, payload_digest="sha1:ab"),
        make_revisit("other algorithm", "http://b", 2, payload_digest="sha256:ab"),
        make_revisit(
            "other profile", "http://a", 30, profile="identical-payload-digest"
        ),
        make_revisit("no url", None, 30),
        make_revisit("no date", "http://a", None),
        {"error": "a row of nulls"},
    ]
    rows = collect_resolved_revisits(spark, records)
    payload_sizes = [None if row.payload is None else len(row.payload) for row in rows]
    outcomes = [
        (row.record_id, row.outcome, row.validator, row.original_id) for row in rows
    ]
    assert sorted((*row, size) for row, size in zip(outcomes, payload_sizes)) == [
        ("bare", "no_validator", None, "second", None),
        ("by date", "resolved", "last_modified", "second", 3_000_000),
        ("by digest", "resolved", "payload_digest", "digested", 0),
        ("no date", "no_earlier_response", None, None, None),
        ("no url", "no_earlier_response", None, None, None),
        ("other algorithm", "no_validator", None, "digested", None),
        ("stale", "validator_mismatch", "etag", "second", None),
        ("too early", "no_earlier_response", None, None, None),
        *[("twice", "resolved", "etag", "second", 3_000_000)] * 2,
        ("weak", "resolved", "etag", "first", 5),
    ]


def test_only_permitted_headers_are_updated(spark):
    preserved_headers = [
        ("Content-Length", "5"),
        ("Content-Encoding", "gzip"),
        ("X-Hop", "old"),
        ("Via", "s"),
    ]
    stored_headers = [("ETag", '"1"'), ("Link", "a"), *preserved_headers, ("link", "b")]
    allowed_updates = [("etag", '"1"'), ("LINK", "c"), ("Link", "d"), ("Age", "0")]
    ignored_updates = [
        ("Content-Length", "0"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "new"),
        ("TE", ""),
    ]
    records = [
        make_response("r", "http://a", 1, headers=stored_headers),
        make_revisit("v", "http://a", 2, headers=ignored_updates + allowed_updates),
    ]
    (resolved,) = collect_resolved_revisits(spark, records)
    assert (resolved.status, resolved.headers) == (
        200,
        preserved_headers + allowed_updates,
    )


def test_resolves_skewed_url_across_partitions(spark):
    rng = random.Random(0)
    records = []
    latest_response_by_url = {}
    expected = {}
    for offset_seconds in range(3000):
        record_id = str(offset_seconds)
        url = f"http://{rng.choice(['hot'] * 20 + list('abcxyz'))}/"
        if rng.random() < (0.002 if "hot" in url else 0.1):
            records.append(make_response(record_id, url, offset_seconds))
            latest_response_by_url[url] = record_id
        else:
            records.append(make_revisit(record_id, url, offset_seconds))
            expected[record_id] = latest_response_by_url.get(url)
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, shuffle_conf):
        assert {
            row.record_id: row.original_id
            for row in collect_resolved_revisits(spark, records)
        } == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_resolved_revisits(spark, []) == []


def test_plain_and_gzipped_files_are_read_byte_for_byte(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n"
    warc_header_template = (
        "WARC-Target-URI: <http://a/>\r\nWARC-Date: 2024-01-01T00:00:00{}Z\r\n"
    )
    http_header = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nX: a\r\n b\r\n\r\n'
    response = serialize_warc_record(
        "response", http_header + body, warc_header_template.format("")
    )
    revisit = serialize_warc_record(
        "revisit", b'HTTP/2 304\nETag: "1"\n\n', warc_header_template.format(".5")
    )
    gzip_members = map(
        gzip.compress, [serialize_warc_record("warcinfo", b""), response]
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "b.warc").write_bytes(revisit)
    (tmp_path / "c.txt").write_bytes(revisit)
    (resolved,) = collect_rows(
        revisits.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    )
    assert (resolved["payload"], resolved["original_date"]) == (body, START)
    assert resolved["headers"][0] == {"name": "X", "value": "a b"}
    (report_row,) = (
        queries.archive_revisits(spark, str(tmp_path)).drop("payload").collect()
    )
    assert (report_row.outcome, report_row.headers.split("\n")[0]) == (
        "resolved",
        "X: a b",
    )


def test_revisit_validators_fall_back_to_warc_headers(spark):
    def build_record(kind, day, block=b"", extra_headers=""):
        base_headers = (
            f"WARC-Target-URI: http://a/\r\nWARC-Date: 2024-01-0{day}T00:00:00Z\r\n"
        )
        return serialize_warc_record(
            kind, block, f"{base_headers}WARC-Profile: {PROFILE}\r\n{extra_headers}"
        )

    records = [
        build_record(
            "response",
            1,
            b'HTTP/1.1 200 OK\r\nETag: "1"\r\nLast-Modified: Mon\r\n\r\nbody',
        ),
        build_record("revisit", 2, extra_headers='WARC-Etag: "1"\r\n'),
        build_record("revisit", 3, extra_headers="WARC-Last-Modified: Mon\r\n"),
        build_record(
            "revisit", 4, b'HTTP/1.1 304\r\netag: "2"\r\n\r\n', 'WARC-Etag: "1"\r\n'
        ),
    ]
    archives_df = spark.createDataFrame([(b"".join(records),)], "content binary")
    resolved_df = revisits.resolve_revisits(warc.parse_archives(archives_df)).orderBy(
        "warc_date"
    )
    assert resolved_df.select("outcome", "validator", "payload").collect() == [
        ("resolved", "etag", b"body"),
        ("resolved", "last_modified", b"body"),
        ("validator_mismatch", "etag", None),
    ]


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid_record = serialize_warc_record("resource", b"fine", "WARC-Date: never\r\n")
    corrupt_archive = (
        b"junk\nmore\n"
        + valid_record
        + b"WARC/1.0\r\n\r\nlost\n"
        + valid_record
        + valid_record[:-6]
    )
    rows = [
        (content,)
        for content in (None, b"", corrupt_archive, gzip.compress(valid_record)[:30])
    ]
    archives_df = spark.createDataFrame(rows, "content binary").coalesce(1)
    assert [
        (row.error or "")[:16] for row in warc.parse_archives(archives_df).collect()
    ] == [
        "bytes that belon",
        "",
        "no valid Content",
        "",
        "the archive ends",
        "damaged compress",
    ]
