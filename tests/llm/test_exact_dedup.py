"""Tests for exact deduplication, using a brute-force grouping by normalised text as the reference."""

import hashlib
import re

import duckdb
import pytest

from recurra.llm import queries
from recurra.llm.exact_dedup import (
    HASH_BASE,
    HASH_MODULI,
    drop_exact_duplicates,
    find_exact_duplicates,
    fingerprints,
)
from tests.llm.helpers import documents, like_a_cluster, prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "a b",
    "a \n b",
    "a b ",
    " a b",
    "a\xa0b",
    "A b",
    "a\0b",
    "é",
    "é",
    "ab",
    "ba",
]


def brute_force_dedup(texts):
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    return [
        (
            i,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == i,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for i, text in enumerate(normalized)
    ]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n "),
        long_text[:-1] + "!",
    ]

    assert rows(find_exact_duplicates(documents(spark, texts))) == brute_force_dedup(
        texts
    )


def test_fingerprint_collisions_are_resolved_by_text_comparison(spark):
    texts = [
        "same start, " + suffix
        for suffix in ["one", "two", "six", "two", "one", "six", "ten"]
    ] + ["hot"] * 100
    with like_a_cluster(spark):
        assert rows(
            find_exact_duplicates(documents(spark, texts), chunk_bytes=4, moduli=[1])
        ) == brute_force_dedup(texts)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    data = prose(1, 40).encode()
    expected = [
        sum(byte * HASH_BASE**i for i, byte in enumerate(data)) % modulus
        for modulus in HASH_MODULI
    ]
    (row,) = fingerprints(documents(spark, [data.decode()]), chunk_bytes).collect()

    assert tuple(row.fingerprint) == (len(data), expected)


def test_drop_duplicates_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark, [(None, "x"), (3, "a b"), (3, "a b"), (5, "a  b"), (8, "m"), (8, "n")]
    )
    deduped_df = drop_exact_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id", "text")) == [(3, "a b"), (8, "n")]


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, medium_sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_sample}/documents.parquet").create_view(
        "documents"
    )

    assert rows(queries.exact_copies(spark, medium_sample)) == sorted(
        connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    )
