"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm import (
    exact_dedup,
    language_model,
    main_text,
    mixing,
    near_vectors,
    packing,
    repeats,
    simhash,
    toxicity,
    warc,
)
from recurra.llm.tables import in_fold
from recurra.session import resolve_output_dir
from recurra.sources.tables import get_export_path

# Documents excluded from each model's training set, as (number of folds, holdout fold index).
TOXICITY_HOLDOUT_FOLD = (5, 0)
LANGUAGE_MODEL_HOLDOUT_FOLD = (7, 2)

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), linked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM linked
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(get_export_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more and summarize the result for each document."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labelled documents, excluding the 20% holdout fold."""
    train_labels = read_table(spark, data_dir, "labels").where(
        ~in_fold(*TOXICITY_HOLDOUT_FOLD)
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity_model(spark, data_dir).score("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and neural models, trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*LANGUAGE_MODEL_HOLDOUT_FOLD)
    model = language_model.fit_language_model(docs.where(~is_holdout))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on common layouts and on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(
        pages, main_text.fit_extractor(main_text.label_by_markup(pages))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalization."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and group, linking same-label embeddings with cosine similarity >= 0.93."""
    return near_vectors.find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return the position of each chunk."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its connected component at Hamming distance <= 4."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC records, then restore the records and return their metadata."""
    archive_dir = resolve_output_dir(spark, output_dir, "web-archive")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.extract_page_metadata(warc.restore_records(spark, archive_dir)).drop(
        "url"
    )
