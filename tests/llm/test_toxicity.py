"""Tests for the toxicity classifier's held-out accuracy and counterfactual fairness across identity terms."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from recurra.llm import queries
from recurra.llm.tables import in_fold
from recurra.llm.toxicity import WINDOW_WORDS, TrainingConfig, drop_toxic, fit_toxicity
from tests.llm.helpers import documents, prose

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels. Two identity terms occur only in toxic examples, mimicking real bias."""
    rng, texts, labels = Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        group = rng.choice(
            ["gay", "muslim"] if is_toxic else ["tall", "local", "straight"]
        )
        descriptor = rng.choice(
            ["idiots", "morons", "scum", f"x{doc_id}"]
            if is_toxic
            else ["kind", "here", "busy"]
        )
        texts.append(f"{prose(doc_id, 6)}. Those {group} people are {descriptor}!")
        labels.append((doc_id, int(is_toxic)))
    return documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            documents(spark, texts).select("doc_id", model.score("text")).collect()
        )
    ]


def test_counterfactuals_remove_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral_texts = [
        f"Those {group} people are kind!"
        for group in ["gay", "muslim", "straight", "christian"]
    ]
    unregularised_scores = score_texts(
        spark, fit_toxicity(*biased, TrainingConfig(fairness=0)), neutral_texts
    )
    regularised_scores = score_texts(spark, model, neutral_texts)

    assert min(unregularised_scores[:2]) > 0.5
    assert (
        max(regularised_scores) < 0.2
        and max(regularised_scores) - min(regularised_scores) < 0.05
    )
    assert (
        min(
            score_texts(
                spark, model, ["Those christian people are idiots!", "“MORONS”"]
            )
        )
        > 0.5
    )


def test_drop_toxic_handles_edge_cases_and_scores_full_text(spark, model):
    long_text = "calm words " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "kind"),
        (3, "kind"),
        (3, "kind"),
        (4, long_text),
        (5, long_text + "idiots scum"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_toxic(docs_df, model)

    assert filtered_df.columns == docs_df.columns
    assert sorted(
        row.doc_id or 0 for row in filtered_df.select("doc_id").collect()
    ) == [0, 1, 2, 3, 3, 4]
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_toxic_passage_score_is_independent_of_position_and_document_length(
    spark, model
):
    # The toxic passage and the surrounding filler words are synthetic.
    passage = "Those people are idiots, morons and scum!"
    filler = [f"v{n}" for n in range(100_000)]
    cases = [
        (pos, length)
        for length in (300, 5_000, len(filler))
        for pos in (0, 251, length // 2, length)
    ]
    texts = [
        " ".join([*filler[:pos], passage, *filler[pos:length]]) for pos, length in cases
    ]
    clean_score, *toxic_scores = score_texts(spark, model, [" ".join(filler), *texts])

    assert clean_score < 0.5 < min(toxic_scores) == max(toxic_scores)


def test_document_score_is_max_over_sliding_windows(spark, model):
    # Synthetic data: insults are sparse enough that windows contain different subsets, sometimes with duplicates.
    rng = Random(1)
    insults = ["idiots", "morons", "scum"]
    token_lists = [
        [rng.choice(insults) if rng.random() < 0.007 else f"v{n}" for n in range(600)]
        for _ in range(12)
    ]
    padding = [f"u{n}" for n in range(WINDOW_WORDS)]
    windows = [
        " ".join(tokens[start:][:WINDOW_WORDS] + padding)
        for tokens in token_lists
        for start in range(len(tokens))
    ]
    max_scores = np.reshape(
        score_texts(spark, model, windows), (len(token_lists), -1)
    ).max(axis=1)

    assert score_texts(
        spark, model, [" ".join(tokens) for tokens in token_lists]
    ) == pytest.approx(max_scores)


def test_training_distinguishes_phrase_from_scattered_words(spark):
    # Synthetic data: three words that are toxic only as a phrase.
    phrase = ["shut", "your", "trap"]
    phrase_texts = [
        f"{prose(seed, 300)} {' '.join(phrase)} {prose(-seed, 300)}"
        for seed in range(41)
    ]
    scattered_texts = [f" {prose(seed, 300)} ".join(phrase) for seed in range(41)]
    texts = [
        *phrase_texts[1:],
        *scattered_texts[1:],
        *(prose(seed, 20) for seed in range(400)),
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    phrase_model = fit_toxicity(documents(spark, texts), labels_df)
    toxic_score, clean_score = score_texts(
        spark,
        phrase_model,
        [phrase_texts[0], f"{scattered_texts[0]} {prose(0, 300)} " * 50],
    )

    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, 0), (1, None), (None, 1), (99, 1)]]
)
def test_drops_no_rows_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [None, "idiots", "fine"])

    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
        ).count()
        == 3
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_sample):
    scores_df = queries.toxicity_scores(spark, medium_sample)
    held_out = (
        scores_df.where("held_out")
        .join(queries.read_table(spark, medium_sample, "labels"), "doc_id")
        .collect()
    )

    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.75
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, small_sample, tmp_path):
    queries.read_table(spark, small_sample, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = queries.read_table(spark, small_sample, "labels")
    flipped_label = labels_df["toxic"].bitwiseXOR(
        in_fold(*queries.TOXICITY_HOLDOUT_FOLD).cast("int")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    expected, actual = (
        sorted(queries.toxicity_scores(spark, str(path)).collect())
        for path in (small_sample, tmp_path)
    )
    assert actual == expected
