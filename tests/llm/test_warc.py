"""Tests for WARC I/O and capture assembly, using synthetic crawls and deliberately corrupted files."""

import gzip
from hashlib import sha1
from io import BytesIO

import pytest

from normwright.errors import InputError
from normwright.llm import queries, warc_captures
from normwright.llm.warc_captures import assemble_captures, page_records
from normwright.llm.warc_files import (
    format_record,
    parse_records,
    read_warc,
    write_warc,
)
from tests.llm.corpora import documents
from tests.support import sort_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LINK_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


@pytest.mark.parametrize("route", ["broadcast", "shuffled"])
def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_id(
    spark, tmp_path, request, route
):
    if route == "shuffled":
        request.getfixturevalue("never_broadcast")
    large_html = "é" * 500
    small_html = "x" * 999
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        fake_record,
        "y" * 3_000_000,
    ]
    rows = [
        (i, f"http://a.example/{i}\r\nWARC-Type: x", html)
        for i, html in enumerate(htmls)
    ]
    rows.append((None, None, large_html))
    documents(spark, [*rows, rows[0]], PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 2)
            if html == large_html and page_id != 2
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_rows(
        queries.warc_captures(spark, str(tmp_path)).drop("requested_url")
    ) == sort_rows(expected)


def test_write_warc_rolls_over_archives_and_refuses_to_overwrite(spark, tmp_path):
    pages_df = documents(
        spark, [(1, "https://user@a.example:8/p?q#f", "<p>")], PAGE_SCHEMA
    )
    records_df = page_records(pages_df, "2025-03-03T00:00:00Z")
    assert write_warc(records_df, tmp_path / "out", archive_bytes=1) == 3
    archives = [
        list(parse_records(BytesIO(gzip.decompress(path.read_bytes()))))
        for path in (tmp_path / "out").iterdir()
    ]
    assert {info["record_type"] for info, _ in archives} == {"warcinfo"}
    records_by_type = {record["record_type"]: record for _, record in archives}
    assert (
        records_by_type["request"]["http_head"]
        == "GET /p?q HTTP/1.1\r\nHost: a.example:8"
    )
    assert records_by_type["metadata"]["concurrent_to"] == [
        records_by_type["response"]["record_id"]
    ]
    (capture,) = assemble_captures(read_warc(spark, tmp_path / "out")).collect()
    payloads = [
        record.payload
        for record in (*capture.requests, capture.response, *capture.metadata)
    ]
    assert payloads == [b"", b"<p>", b"page-id: 1\r\n"]
    with pytest.raises(InputError, match="not empty"):
        write_warc(records_df, tmp_path / "out")


def test_empty_input_returns_no_captures(spark, tmp_path):
    documents(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_captures(spark, str(tmp_path)).collect() == []


def test_read_warc_handles_third_party_and_corrupt_archives(spark, tmp_path):
    record = format_record({"record_type": "resource", "payload": b"body"})
    (tmp_path / "plain.warc").write_bytes(
        b"WARC/1.0\nwarc-type: resource\nX-Note: a\n b\ncontent-length: 2\n\nhi\n\n"
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:30]
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "other.warc").write_bytes(b"not an archive")
    (tmp_path / "notes.txt").write_bytes(record)
    assert collect_sorted_rows(
        read_warc(spark, tmp_path), "path", "record_type", "other_fields"
    ) == [
        ("cut.warc.gz", "damaged", None),
        ("cut.warc.gz", "resource", []),
        ("other.warc", "damaged", None),
        ("plain.warc", "resource", ["X-Note: a b"]),
    ]


def test_joins_records_linked_in_either_direction_and_splits_oversized_captures(
    spark, never_broadcast, monkeypatch
):
    monkeypatch.setattr(warc_captures, "COMPANIONS_PER_ROW", 10)
    metadata_ids = [f"m{i}" for i in range(10, 60)]
    records = [
        *[
            ("r1", "response", None),
            ("q1", "request", ["r1"]),
            ("q1", "request", ["r1"]),
            ("m1", "metadata", ["q1"]),
        ],
        *[("r2", "revisit", ["q2"]), ("q2", "request", [])],
        *[("m2", "metadata", ["gone", "r2"]), ("m3", "metadata", ["q2"])],
        *[
            ("q4", "request", ["lost"]),
            ("m4", "metadata", ["lost", None]),
            ("q5", "request", None),
        ],
        *[
            ("info", "warcinfo", None),
            (None, "request", ["r1"]),
            ("untyped", None, ["r1"]),
        ],
        *[
            ("r6", "resource", None),
            *((record_id, "metadata", ["r6"]) for record_id in metadata_ids),
        ],
    ]
    captures_df = assemble_captures(documents(spark, records, RECORD_LINK_SCHEMA))
    id_exprs = (
        f"{role}.record_id AS {role}" for role in ("response", "requests", "metadata")
    )
    rows = collect_sorted_rows(captures_df.selectExpr("capture_id", *id_exprs))
    assert rows[:4] == [
        ("lost", None, ["q4"], ["m4"]),
        ("q5", None, ["q5"], []),
        ("r1", "r1", ["q1"], ["m1"]),
        ("r2", "r2", ["q2"], ["m2", "m3"]),
    ]
    assert [row[:2] for row in rows[4:]] == [*[("r6", None)] * 4, ("r6", "r6")]
    assert sorted(record_id for row in rows[4:] for record_id in row[3]) == metadata_ids
