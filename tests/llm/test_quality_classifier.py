"""Tests for the rule ensemble and its lasso solver, using synthetic clean and corrupted texts."""

import random

import numpy as np
import pytest

from rillgauge.llm.frames import sample_labelled_docs, sanitise_text
from rillgauge.llm.lasso import fit_lasso_logistic, sigmoid
from rillgauge.llm.quality_classifier import (
    fit_rule_ensemble,
    evaluate_rule,
    extract_quality_features,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: (text[:40] + " ") * 9,
]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(20, 150)) for _ in range(600)]
    return [
        (rng.choice(TEXT_CORRUPTIONS)(text), 0) if rng.random() < 0.25 else (text, 1)
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    # Flip every 40th training label to simulate label noise.
    labels = [
        (n, quality ^ (n % 40 == 0)) for n, (_, quality) in enumerate(corpus[:400])
    ]
    return fit_rule_ensemble(
        documents(spark, [text for text, _ in corpus]),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_sparse_ensemble_classifies_held_out_texts(spark, corpus, model):
    scored_rows = score_quality(
        documents(spark, [text for text, _ in corpus[400:]]), model
    ).collect()
    assert (
        np.mean(
            [
                (row.score >= 0.7) == quality
                for row, (_, quality) in zip(scored_rows, corpus[400:])
            ]
        )
        >= 0.95
    )
    assert 0 < len(model.weights) <= 30
    assert " if " in str(model)


def test_compiled_rules_match_numpy_on_edge_case_texts(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(5), 200_000),
            ],
        ),
        "score",
    )
    scored_df = score_quality(docs, model)
    table = scored_df.withColumns(extract_quality_features(sanitise_text())).toArrow()
    features = {
        name: table[name].to_numpy()
        for name in extract_quality_features(sanitise_text())
    }
    margins = model.intercept + sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert table["score"].to_numpy() == pytest.approx(sigmoid(margins))
    assert table["score"][0] == table["score"][1]
    assert_extra_columns_preserved(scored_df)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, None), (None, 1), (1, 0), (1, 1), (2, 7)], 0.5),
        ([(0, 1), (0, 1)], 0.75),
    ],
)
def test_score_is_constant_without_both_classes(spark, labels, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs, fit_rule_ensemble(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_training_sample_respects_max_rows(spark):
    labels = create_df(spark, "doc_id bigint, label int", [(n, 1) for n in range(300)])
    assert (
        30
        <= sample_labelled_docs(
            documents(spark, ["text"] * 300), labels, max_rows=50, seed=0
        ).count()
        <= 50
    )


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(6)
    design_matrix = rng.random((2000, 12)) < 0.3
    targets = (
        rng.random(2000)
        < sigmoid(2.0 * design_matrix[:, 0] - 3.0 * design_matrix[:, 1])
    ).astype(float)
    features = [(np.flatnonzero(column), 1.0) for column in design_matrix.T]
    intercept, weights = fit_lasso_logistic(
        features, targets, np.ones(2000), np.full(12, 25.0), tolerance=1e-12
    )
    gradient = design_matrix.T @ (
        sigmoid(intercept + design_matrix @ weights) - targets
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-25, 25], abs=0.01)
        and np.abs(gradient[2:]).max() <= 25
    )
