"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>

The data directory contains `documents.parquet` and `labels.parquet`. Each stage reads the full output of the previous
stage and is written to Parquet before the next one starts. All stages except the last preserve the input schema.

Edge cases: every stage treats null text as empty, a null source counts as a separate source, and text is never
truncated. The deduplication and mixing stages drop rows with a null `doc_id` and treat rows with the same `doc_id` as
one document; the first and last stages process each row independently. Ties are broken by the smallest id. Extra
columns pass through unchanged, regardless of name, until packing drops them. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from recurra.llm import exact_dedup, mixing, packing, simhash, toxicity
from recurra.llm.queries import read_table, toxicity_model
from recurra.llm.tables import write_new_table
from recurra.session import build_session, resolve_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice appears as two identical rows."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row into sequences of at most 1,024 tokens. `packing.assemble_sequences` concatenates the chunks."""
    return packing.pack_documents(docs, with_ids=True)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing one table per stage, and return the packed chunks."""
    corpus_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), f"{corpus_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
