"""Tests for lossless WARC archive round trips and rejection of corrupt input."""

import gzip
import hashlib
from datetime import datetime, timezone

import duckdb
import pytest

from recurra.llm import queries, warc
from tests.llm.helpers import collect_by_id, like_a_cluster, table

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic records that mimic the output of a third-party crawler.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:  9\r\nX-Odd: \xff\r\n\r\na: b\r\n\r\nc\r\n\r\n",
    b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 22\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\n\x00\xfe\xff\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\n\x00\xfe\xff\r\n\r\n",
]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_edge_case_pages_round_trip_through_archive_and_warc_files(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    bodies = [
        None,
        "",
        large,
        large,
        large,
        small,
        small,
        embedded_header,
        "long " * 1_000_000,
    ]
    pages = [
        (page_id, f"https://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages += [
        (9, None, "a"),
        (10, "http://a b/\r\nWARC-Type: revisit", "b"),
        (None, "u", large),
        pages[2],
    ]
    with like_a_cluster(spark):
        warc.archive_pages(table(spark, pages, PAGES_SCHEMA), f"{tmp_path}/archive")
        records_df = warc.restore_records(spark, f"{tmp_path}/archive")
        metadata = collect_by_id(warc.extract_page_metadata(records_df))
        warc.write_warc_files(records_df, f"{tmp_path}/files")

    payloads = [(body or "").encode() for body in [*bodies, "a", "b"]]
    assert len(metadata) == len(payloads)
    for page_id, payload in enumerate(payloads):
        type_and_ref = ("revisit", 4) if page_id in (2, 3) else ("response", None)
        assert metadata[page_id][1:5] == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
        )
    assert (metadata[9].url, metadata[10].url) == (
        "about:blank",
        "http://a%20b/%0D%0AWARC-Type:%20revisit",
    )
    payload_rows = spark.read.parquet(f"{tmp_path}/archive/payloads").collect()
    assert sorted(row.payload for row in payload_rows) == sorted(set(payloads))
    assert rows(warc.read_warc_files(spark, f"{tmp_path}/files")) == rows(records_df)


def test_record_conforms_to_warc_spec(spark, output):
    captured_at = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)
    warc.archive_pages(
        table(spark, [(7, "https://example.org/", "hi")], PAGES_SCHEMA),
        output,
        captured_at=captured_at,
    )

    assert b"".join(warc.restore_records(spark, output).first()).decode().split(
        "\r\n"
    ) == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:7>",
        "WARC-Date: 2025-01-02T12:00:00Z",
        "WARC-Target-URI: https://example.org/",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'hi').hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        "",
        "hi",
    ]


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path, output):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS * 2))
    )
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), output
    )
    restored = warc.restore_records(spark, output).collect()

    assert sorted(b"".join(row) + b"\r\n\r\n" for row in restored) == sorted(
        THIRD_PARTY_RECORDS * 2
    )
    assert spark.read.parquet(f"{output}/payloads").count() == 2


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_RECORDS[0][:-6])
    with pytest.raises(Exception, match="does not end where it says"):
        warc.read_warc_files(spark, f"{tmp_path}/crawl.warc").collect()


@pytest.mark.parametrize(
    "damage", ["address, X'00' AS payload", "X'00' AS address, payload"]
)
def test_rejects_corrupt_or_missing_payload(spark, tmp_path, damage):
    warc.archive_pages(
        table(spark, [(1, "u", "text")], PAGES_SCHEMA), f"{tmp_path}/good"
    )
    # Write a deliberately corrupted copy of the archive.
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    spark.sql(f"SELECT {damage} FROM parquet.`{tmp_path}/good/payloads`").write.parquet(
        f"{tmp_path}/bad/payloads"
    )

    with pytest.raises(Exception, match="no intact payload"):
        warc.restore_records(spark, f"{tmp_path}/bad").collect()


def test_empty_table(spark, output):
    warc.archive_pages(table(spark, [], PAGES_SCHEMA), output)

    assert warc.restore_records(spark, output).collect() == []


def test_sample_pages_match_reference_sql(spark, medium_sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_sample}/pages.parquet").create_view("pages")
    expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()

    assert rows(queries.archived_pages(spark, medium_sample)) == sorted(expected)
