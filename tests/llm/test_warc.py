"""Test WARC revisit resolution on hand-written records and against a brute-force search.

All records are synthetic.
"""

import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rarecast.functions.frames import create_local_df
from rarecast.llm.kernels import archives
from rarecast.llm.warc import (
    canonical_url,
    parse_records,
    read_records,
    resolve_revisits,
)
from tests.llm.corpora import collect_by_id, make_documents

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_record(
    record_type, record_id, site, timestamp, status, http_headers, warc=(), payload=b""
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *http_headers, "", ""]).encode()
        + payload
    )
    date = (
        "never"
        if timestamp is None
        else datetime.fromtimestamp(timestamp, UTC).isoformat()
    )
    header_lines = [
        "WARC/1.1",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
    ]
    header_lines += [
        f"WARC-Target-URI: http://{site}.example/",
        *warc,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response(
    record_id, site, timestamp, *http_headers, status=200, warc=(), payload=b"body"
):
    return make_record(
        "response", record_id, site, timestamp, status, http_headers, warc, payload
    )


def make_revisit(record_id, site, timestamp, *http_headers, warc=(PROFILE,)):
    return make_record("revisit", record_id, site, timestamp, 304, http_headers, warc)


def parse_and_resolve(spark, records):
    parsed_df = parse_records(
        create_local_df(spark, [(record,) for record in records], "record binary")
    )
    conflicting_columns = {
        name: F.lit(0) for name in ("status", "source", "at", "canonical_url")
    }
    return resolve_revisits(parsed_df.withColumns(conflicting_columns)).collect()


def test_assigns_each_revisit_status(spark):
    etag = 'ETag: "1"'
    weak_etag = 'ETag: W/"1"'
    other_etag = 'etag: "2"'
    last_modified = "Last-Modified: Monday"
    records = [
        make_response("a1", "a", 10, etag, last_modified),
        make_response("error", "a", 20, other_etag, status=500),
        make_response("cut", "a", 21, other_etag, warc=["WARC-Truncated: length"]),
        make_response("short", "a", 22, other_etag)[:-6],
        make_response(
            "a2", "a", 10**6, other_etag, warc=["WARC-Payload-Digest: sha1:AAAA"]
        ),
        make_response("b1", "b", 10, other_etag),
        make_response("b2", "b", 10, weak_etag),
        b"not a record \xff",
        b"",
        None,
    ]
    digest_prefix = "WARC-Payload-Digest: sha1:"
    cases = [
        ("www.A", 30, [etag], [PROFILE], "resolved", "a1"),
        ("a", 10**5, [weak_etag], [PROFILE], "resolved", "a1"),
        ("a", 10**6, [last_modified], [PROFILE], "resolved", "a1"),
        ("a", 30, [other_etag, last_modified], [PROFILE], "mismatch", "a1"),
        ("a", 10**7, [etag], [PROFILE], "mismatch", "a2"),
        ("a", 10**7, [last_modified], [PROFILE], "unvalidated", "a2"),
        ("a", 10**7, [], [PROFILE, digest_prefix + "aaaa"], "resolved", "a2"),
        ("a", 10**7, [other_etag], [PROFILE, digest_prefix + "BBBB"], "mismatch", "a2"),
        ("a", 10**7, [other_etag], [PROFILE, "WARC-Refers-To: <a1>"], "mismatch", "a2"),
        ("b", 30, [etag], [PROFILE], "mismatch", "b2"),
        ("a", 10, [etag], [PROFILE], "no_response", None),
        ("a", None, [etag], [PROFILE], "unplaced", None),
        ("a", 30, [etag], [], "other_profile", "a1"),
    ]
    records += [
        make_revisit(i, *case[:2], *case[2], warc=case[3])
        for i, case in enumerate(cases)
    ]
    rows = parse_and_resolve(spark, records)
    actual = sorted((int(row.record_id), row.status, row.response_id) for row in rows)
    assert actual == [(i, *case[4:]) for i, case in enumerate(cases)]


def test_merges_only_allowed_headers_and_preserves_payloads(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\nWARC/1.1\r\n"
    retained_headers = [
        "Content-Length: 2048014",
        "Content-Type: text/html",
        "X-Folded: one\r\n  two",
    ]
    updated_headers = ['ETag: "1"', "set-cookie: c", "set-cookie: d"]
    excluded_headers = ["Content-Length: 0", "Connection: close, X-Hop", "X-Hop: 1"]
    records = [
        *[
            make_response(
                "a1",
                "a",
                1,
                *retained_headers,
                'ETag: "1"',
                "Set-Cookie: a",
                payload=payload,
            )
        ]
        * 2,
        *[make_revisit("again", "a", 2, *excluded_headers, *updated_headers)] * 2,
        make_response("b1", "b", 1, *updated_headers, payload=b""),
        make_revisit("empty", "b", 2, *updated_headers),
    ]
    first, second, empty = sorted(parse_and_resolve(spark, records))
    assert first == second and first.payload == payload and empty.payload == b""
    header_lines = [": ".join(header) for header in first.http_headers]
    assert header_lines == [
        *retained_headers[:2],
        "X-Folded: one two",
        *updated_headers,
    ]
    assert parse_and_resolve(spark, []) == []


def test_bucketed_as_of_join_matches_brute_force(spark, tight_limits):
    rng = random.Random(4)
    sites = rng.choices(["hot", "b", "c", "d"], [9, 1, 1, 1], k=400)
    captures = [
        (f"{i:03}", site, 100 * rng.randrange(600)) for i, site in enumerate(sites)
    ]
    responses, revisits = captures[:25], captures[25:]
    records = [make_response(*capture) for capture in responses] + [
        make_revisit(*capture) for capture in revisits
    ]

    def get_latest_response_id(site, timestamp):
        earlier = [
            (ts, record_id)
            for record_id, response_site, ts in responses
            if response_site == site and ts < timestamp
        ]
        return max(earlier, default=(None, None))[1]

    actual = sorted(
        (row.record_id, row.response_id) for row in parse_and_resolve(spark, records)
    )
    assert actual == [
        (record_id, get_latest_response_id(site, timestamp))
        for record_id, site, timestamp in revisits
    ]


def test_splits_plain_and_gzipped_files_by_content_length(spark, tmp_path):
    nested_record = b"\r\n\r\n" + make_response("inner", "a", 2, 'ETag: "2"')
    responses = [
        make_response("a0", "a", 0),
        make_response("a1", "a", 1, 'ETag: "1"', payload=nested_record),
    ]
    (tmp_path / "monday.warc.gz").write_bytes(b"".join(map(gzip.compress, responses)))
    (tmp_path / "friday.warc").write_bytes(
        make_revisit("again", "a", 3, 'ETag: "1"') + b"WARC/1.1"
    )
    records_df = read_records(spark, str(tmp_path))
    (resolved,) = resolve_revisits(records_df).collect()
    assert (resolved.response_id, resolved.payload, records_df.count()) == (
        "a1",
        nested_record,
        4,
    )


def test_reads_gzipped_file_truncated_at_any_offset():
    records = [make_response(f"a{i}", "a", i) for i in range(2)]
    first_member, second_member = map(gzip.compress, records)
    for length in range(len(second_member) + 1):
        complete, *rest = archives.iter_records(first_member + second_member[:length])
        assert complete == records[0].removesuffix(b"\r\n\r\n")
        assert len(rest) <= 1 and records[1].startswith(b"".join(rest))
    with pytest.raises(gzip.BadGzipFile):
        list(archives.iter_records(first_member + b"damage" + second_member))


def test_incomplete_records_are_marked_as_truncated(spark, tmp_path):
    # These files are deliberately corrupted for this test.
    large_record = make_response(
        "cut", "a", 2, payload=random.Random(0).randbytes(50_000)
    )
    members = (
        gzip.compress(make_response("whole", "a", 1))
        + gzip.compress(large_record)[:30_000]
    )
    bad_length_record = make_response("overstated", "a", 3).replace(
        b"Length: ", b"Length: " + b"9" * 20
    )
    (tmp_path / "cut.warc.gz").write_bytes(members)
    (tmp_path / "overstated.warc.gz").write_bytes(gzip.compress(bad_length_record))
    actual = dict(
        read_records(spark, str(tmp_path)).select("record_id", "truncated").collect()
    )
    assert actual == {"whole": False, "cut": True, "overstated": True}


def test_canonical_urls(spark):
    cases = {
        "HTTPS://u@WWW.Example.org.:443/A/?b=2&utm_source=x&a=1#top": "example.org/A?a=1&b=2",
        "http://example.org:8080?gclid=1": "example.org:8080",
        "http://example.org/?": "example.org",
        "dns:example.org": None,
        None: None,
    }
    actual = collect_by_id(make_documents(spark, cases), canonical_url(F.col("text")))
    assert actual == dict(enumerate(cases.values()))
