"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import re
from contextlib import contextmanager
from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id count size copies keep_id fingerprint node root score toxic anchor places length number point "
    "payload address _salt _chunk _row"
).split()


def documents(spark, rows, partitions=3):
    """Build a DataFrame from texts or (id, text[, source]) tuples, adding columns that collide with internal names."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA, partitions)


def table(spark, rows, schema, partitions=3):
    df = spark.createDataFrame(
        spark.createDataFrame(rows, schema).coalesce(1).toArrow(), schema
    )
    return df.repartition(partitions).selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(seed, num_words, vocabulary=400):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if component_ids[left] != component_ids[right]:
                component_ids[left] = component_ids[right] = min(
                    component_ids[left], component_ids[right]
                )
                changed = True
    return component_ids


@contextmanager
def like_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing, and shrink Arrow batches so groups span several."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "4",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
