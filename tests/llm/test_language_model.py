"""Tests for the language model: exact counts, normalised probabilities and held-out gains over a unigram baseline."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from recurra.llm import queries
from recurra.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from tests.llm.helpers import (
    ascii_lower,
    collect_by_id,
    documents,
    like_a_cluster,
    prose,
    words,
)

SMALL_ARCHITECTURE = LanguageModelConfig(symbols=256, own_symbols=60, common_words=80)


def tokens(text):
    return [*words(ascii_lower(text)), None]


def fit_unigram_baseline(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(math.log10(count + 1) for count in token_counts) - len(
            token_counts
        ) * math.log10(counts.total() + len(counts) + 1)
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )

    return score, counts.total()


def counting(seed):
    """Generate text with a predictable word order: consecutive numbers modulo 50."""
    start = Random(seed).randrange(50)
    return " ".join(f"n{(start + step) % 50}" for step in range(300))


@pytest.fixture(scope="module")
def training_texts():
    return [
        *map(counting, range(600)),
        prose(1, 3000, vocabulary=900),
        None,
        "",
        "É é A a </s>",
        "x" * 500,
        "x" * 500,
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_language_model(documents(spark, training_texts), SMALL_ARCHITECTURE)


def test_edge_case_rows_get_exact_counts_for_common_and_rare_words(
    spark, training_texts, model
):
    texts = [
        None,
        "",
        " \n",
        "É\té\xa0A a </s> unseen",
        "x" * 500,
        prose(2, 400_000, vocabulary=2000),
        "n1 n2",
    ]
    rows = [(None, "n1 w3"), *enumerate(texts), (6, "n1 n2")]
    with like_a_cluster(spark):
        scored = (
            score_documents(documents(spark, rows), model).orderBy("doc_id").collect()
        )

    score_baseline, total_tokens = fit_unigram_baseline(training_texts)
    assert model.tokens == total_tokens
    assert [tuple(row[:4]) for row in scored] == [
        (doc_id, *score_baseline(text)) for doc_id, text in rows
    ]
    assert all(-math.inf < row.score < 0 for row in scored)


def test_token_probabilities_sum_to_one(model):
    all_symbols = np.arange(SMALL_ARCHITECTURE.symbols)
    symbol_probs = np.exp(
        model.network.log_probabilities(
            np.tile([5, 9, 200], (SMALL_ARCHITECTURE.symbols, 1)), all_symbols
        )
    )
    prob_per_count = symbol_probs / model.masses
    counts = model.counts.toArrow()
    _, symbols = model.vocabulary.look_up(counts["word"].combine_chunks())

    known_prob = prob_per_count[symbols] @ counts["count"].to_numpy()
    unseen_prob = prob_per_count[model.vocabulary.own + 1 :].sum()
    assert symbol_probs[0] + known_prob + model.unseen * unseen_prob == pytest.approx(
        1, abs=1e-4
    )


def test_model_learns_word_order(spark, model):
    scored = collect_by_id(
        score_documents(
            documents(spark, [counting(-1), " ".join(counting(-1).split()[::-1])]),
            model,
        )
    )

    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert (
        scored[0].score > scored[0].base_score / 3
        and scored[1].score < scored[1].base_score
    )


def test_scores_are_independent_of_common_words_limit(spark):
    docs_df = documents(
        spark,
        [prose(seed, 200, vocabulary=5) + " " + prose(seed, 50) for seed in range(20)],
    )
    low_limit_rows, high_limit_rows = (
        collect_by_id(
            score_documents(
                docs_df,
                fit_language_model(
                    docs_df,
                    LanguageModelConfig(symbols=128, own_symbols=5, common_words=limit),
                ),
            )
        )
        for limit in (5, 1000)
    )
    assert [low_limit_rows[doc_id].score for doc_id in low_limit_rows] == pytest.approx(
        [high_limit_rows[doc_id].score for doc_id in low_limit_rows]
    )


def test_empty_tables(spark):
    untrained_model = fit_language_model(documents(spark, []), SMALL_ARCHITECTURE)
    (row,) = score_documents(documents(spark, ["a b"]), untrained_model).collect()

    assert tuple(row[:4]) == (0, 3, 0, 0.0) and -math.inf < row.score < 0
    assert score_documents(documents(spark, []), untrained_model).collect() == []


def test_model_beats_unigram_baseline_on_held_out_sample_text(spark, medium_sample):
    texts = dict(
        queries.read_table(spark, medium_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    score_baseline, total_tokens = fit_unigram_baseline(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scored = collect_by_id(queries.language_model_scores(spark, medium_sample))

    for doc_id, text in texts.items():
        row = scored[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == score_baseline(text)
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            total_tokens,
        )
    assert (
        np.mean(
            [
                scored[doc_id].score > scored[doc_id].base_score
                for doc_id in held_out_ids
            ]
        )
        > 0.95
    )
