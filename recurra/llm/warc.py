"""A content-addressed web archive that restores WARC records byte for byte.

A record is a `head` (its WARC header and, if its block is an HTTP message, the HTTP header) followed by a `payload`.
An archive is a directory with two Parquet tables. `payloads` stores each distinct payload, keyed by its SHA-256
`address`, and `heads` stores each record's exact head with its payload's address. Addresses are verified on write,
where only byte-identical payloads are deduplicated, and again on read, where a join reassembles the records.

Edge cases: null HTML becomes an empty payload and a null URL becomes `about:blank`. Spaces and control characters in a
URL are percent-encoded. Page ids are deduplicated by `tables.deduplicate_by_key`. Other columns are ignored. Empty
input produces an empty archive. Duplicate records are all preserved.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.errors import DataQualityError
from recurra.llm.arrays import Batches
from recurra.llm.tables import deduplicate_by_key, stored, encode_utf8, write_new_table
from recurra.primitives.joins import join_parent

# Defined by the WARC 1.1 standard: the line terminator, the header/record terminator, and the revisit profile.
CRLF = "\r\n"
HEADER_TERMINATOR = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = "head binary, payload binary"
_BATCH_BYTES = 8 << 20


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page in `pages` (`page_id`, `url`, `html`) to a new archive.

    Among identical payloads of at least `min_revisit_bytes`, the largest `page_id` is the response and the others are
    revisit records that refer to it. All other pages are responses. `captured_at` defaults to the current time.
    """
    deduplicated = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    page_payloads = deduplicated.select(
        "page_id", _target_uri().alias("uri"), encode_utf8("html").alias("payload")
    )
    _write_payloads(page_payloads, path)

    metadata_columns = {
        "address": _content_address(),
        "size": F.length("payload"),
        "sha1": F.sha1("payload"),
    }
    captures = stored(
        page_payloads.withColumns(metadata_columns).drop("payload"), "captures"
    )
    by_address = captures.where(F.col("size") >= min_revisit_bytes).groupBy("address")
    originals = by_address.agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    joined = join_parent(captures, originals.drop("pages"), "address", "left")

    refers_to = F.nullif("original", "page_id")
    head = _build_record_headers(
        refers_to, (captured_at or datetime.now()).astimezone(timezone.utc)
    )
    payload_address = F.when(refers_to.isNull(), F.col("address"))
    write_new_table(
        joined.select(head.alias("head"), payload_address.alias("address")),
        f"{path}/heads",
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Write existing records (`head`, `payload`), such as the output of `read_warc_files`, to a new archive."""
    records = records.select("head", F.coalesce("payload", F.lit(b"")).alias("payload"))
    _write_payloads(records, path)
    write_new_table(
        records.select("head", _content_address().alias("address")), f"{path}/heads"
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Return an archive's records (`head`, `payload`). Reading a missing or corrupted payload raises an error."""
    heads = spark.read.schema("head binary, address binary").parquet(f"{path}/heads")
    payloads = spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )
    # File name and row index distinguish even identical records, so a hot payload key is spread across many tasks.
    salted_heads = heads.select(
        F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("place"),
        "head",
        "address",
    )
    integrity_error = F.raise_error(
        F.concat(
            F.lit("The archive has no intact payload for address "), F.hex("address")
        )
    )
    payload = F.when(F.col("address").isNull(), F.lit(b"")).when(
        _content_address() == F.col("address"), F.col("payload")
    )
    return join_parent(salted_heads, payloads, "address", "left").select(
        "head", payload.otherwise(integrity_error).alias("payload")
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Extract `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` from page records.

    For a response, size and SHA-1 are computed from the payload. A revisit has no payload, so they are read from its
    headers, which describe the record it refers to.
    """
    head = F.col("head").cast("string")

    def extract_field(name: str, value_pattern: str = r"([^\r]*)") -> Column:
        return F.nullif(
            F.regexp_extract(head, rf"\r\n{name}: {value_pattern}\r\n", 1), F.lit("")
        )

    def choose_by_record_type(computed: Column, declared: Column) -> Column:
        return F.when(extract_field("WARC-Type") == "revisit", declared).otherwise(
            computed
        )

    page_id_pattern = r"<urn:page:(-?\d+)>"
    declared_size = F.regexp_extract(head, r"Content-Length: (\d+)\r\n\r\n\z", 1).cast(
        "long"
    )
    return records.select(
        extract_field("WARC-Record-ID", page_id_pattern).cast("long").alias("page_id"),
        choose_by_record_type(F.length("payload"), declared_size).alias(
            "payload_bytes"
        ),
        choose_by_record_type(
            F.sha1("payload"), extract_field("WARC-Payload-Digest", r"sha1:(\w+)")
        ).alias("payload_digest"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Refers-To", page_id_pattern)
        .cast("long")
        .alias("refers_to"),
        extract_field("WARC-Target-URI").alias("url"),
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Export records to a new directory as WARC files, one per partition, using whole-file compression."""
    lines = records.select(F.concat("head", "payload").cast("string"))
    lines.write.text(path, compression=compression, lineSep=HEADER_TERMINATOR)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records (`head`, `payload`) from plain or gzipped WARC files.

    A task holds an entire file in memory. Malformed files raise an error.
    """

    def parse_files(batches: Batches) -> Batches:
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            rows, last_flush_offset = [], 0
            for head, payload in _split_records(stream):
                rows.append({"head": head, "payload": payload})
                if stream.tell() - last_flush_offset > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, last_flush_offset = [], stream.tell()
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_files, _RECORD_SCHEMA)
    )


def _content_address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _write_payloads(df: DataFrame, path: str) -> None:
    distinct_payloads = (
        df.select("payload")
        .distinct()
        .select(_content_address().alias("address"), "payload")
    )
    payloads = write_new_table(distinct_payloads, f"{path}/payloads")
    if payloads.groupBy("address").count().where("count > 1").count():
        raise DataQualityError("Different payloads share a SHA-256 digest.")


def _target_uri() -> Column:
    """Return the URL with spaces and control characters percent-encoded so that it cannot end a header line."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(character: Column) -> Column:
        return F.when(
            character.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(character))
        ).otherwise(character)

    encoded = F.when(
        F.col("url").rlike(unsafe_pattern),
        F.array_join(F.transform(F.split("url", ""), percent_encode), ""),
    )
    return F.coalesce(encoded, "url", F.lit("about:blank"))


def _build_record_headers(refers_to: Column, captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers of a capture, omitting fields with null values."""

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat(
            F.concat_ws(CRLF, F.lit(start_line), *lines), F.lit(HEADER_TERMINATOR)
        )

    def format_record_id(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    is_revisit = refers_to.isNotNull()
    size = F.col("size")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": format_record_id(refers_to),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(format_header("WARC/1.1", fields), http_header).cast("binary")


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    terminator = HEADER_TERMINATOR.encode()
    while header := stream.readline():
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(terminator)) != terminator:
            raise ValueError(
                f"A WARC record does not end where it says: {header[:200]!r}"
            )

        http_end = (
            block.find(terminator)
            if re.search(rb"(?im)^Content-Type:[ \t]*application/http", header)
            else -1
        )
        payload_start = http_end + len(terminator) if http_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]
