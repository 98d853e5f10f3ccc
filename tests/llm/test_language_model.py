"""Tests for the GRU language model and document scoring on synthetic languages."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from rillgauge.llm.gru import Network
from rillgauge.llm.language_model import fit_language_model, score_documents
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df

END_SYMBOL_ID = 3


@pytest.fixture
def network():
    initial_network = Network.initial(
        1 / np.arange(1.0, 13), END_SYMBOL_ID, hidden=4, seed=0
    )
    return replace(
        initial_network,
        weights=np.random.default_rng(13).normal(0, 0.7, len(initial_network.weights)),
    )


def compute_reference_score(network, symbols):
    embeddings, recurrent, class_weights, class_bias, symbol_weights, symbol_bias = (
        network.parts(network.weights)
    )
    state, log_likelihood = np.zeros(network.hidden), 0.0
    for previous, symbol in zip([END_SYMBOL_ID, *symbols], symbols):
        update, reset = (
            1 / (1 + np.exp(-embeddings[previous, n] - state @ recurrent[n]))
            for n in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            embeddings[previous, 2] + reset * (state @ recurrent[2])
        )
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        class_scores = np.exp(class_weights @ state + class_bias[:, 0])
        symbol_scores = np.exp(symbol_weights @ state + symbol_bias[:, 0])
        in_class_scores = symbol_scores[
            network.class_bounds[class_id] : network.class_bounds[class_id + 1]
        ]
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / in_class_scores.sum()
        )
    return log_likelihood


def test_batched_windowed_log_likelihoods_match_sequential_reference(network):
    rng = random.Random(14)
    sequences = [
        [*rng.choices([0, 1, 2, *range(4, 12)], k=length), END_SYMBOL_ID]
        for length in (0, 700, 5, 300, 0, 450, 90)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = network.log_likelihoods(np.concatenate(sequences), offsets, window=1)
    assert actual == pytest.approx(
        [compute_reference_score(network, sequence) for sequence in sequences]
    )


def test_factored_softmax_sums_to_one(network):
    state = np.tile(np.array([0.3, -0.2, 0.9, 0.1]), (12, 1))
    log_probabilities, _ = network.run_window(
        np.full((1, 12), 5), np.arange(12)[None], state
    )
    assert np.exp(log_probabilities).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(15)
    symbols = rng.integers(0, 12, (7, 5))
    state = rng.normal(size=(5, 4))
    gradient = np.zeros_like(network.weights)
    network.run_window(symbols[:-1], symbols[1:], state, gradient)

    def compute_loss(delta):
        return (
            -replace(network, weights=network.weights + delta)
            .run_window(symbols[:-1], symbols[1:], state)[0]
            .sum()
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("broadcast_tokens", [0, 20, 10_000])
def test_counts_and_base_scores_are_exact_for_any_broadcast_limit(
    spark, broadcast_tokens
):
    rng = random.Random(16)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 50) for _ in range(20)),
        "x" * 100 + " " + "x" * 100,
    ]
    rows = [
        *enumerate(train_texts),
        *[(None, "ONE unseen")] * 2,
        (1, "x" * 101),
        (2, generate_text(rng, 20_000)),
    ]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text, lower=True), ""]
    )

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*split_words(text, lower=True), ""]]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), base_score

    model = fit_language_model(
        with_conflicting_columns(documents(spark, train_texts), "draw"),
        own_tokens=8,
        rounds=1,
    )
    scored_df = score_documents(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows), "score"),
        model,
        broadcast_tokens,
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        [compute_expected_row(*row) for row in rows],
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    assert_extra_columns_preserved(scored_df)


def test_network_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(17)

    def generate_words(num_sentences):
        word_choices = (
            ["cats", "dogs", "owls"],
            ["chase", "watch"],
            ["small", "grey"],
            ["mice.", "moths."],
        )
        return [
            rng.choice(choices)
            for _ in range(num_sentences)
            for choices in word_choices
        ]

    model = fit_language_model(
        documents(spark, [" ".join(generate_words(20)) for _ in range(300)])
    )
    words = generate_words(50)
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    ordered, shuffled = (
        score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        -50 * math.log10(24) > ordered.score > 0.5 * ordered.base_score > shuffled.score
    )


def test_model_fitted_on_empty_corpus_scores_documents(spark):
    scored_df = score_documents(
        documents(spark, [None, "a b"]),
        fit_language_model(documents(spark, []), endings=9),
    )
    assert_same_rows(
        scored_df.drop("doc_id"), [(1, 0, 0.0, -1.0), (3, 0, 0.0, -3.0)], tolerance=1e-5
    )
