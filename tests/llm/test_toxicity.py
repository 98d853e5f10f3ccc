"""Tests for weakly supervised toxicity classification. The abusive texts and words are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rillgauge.llm.label_model import fit_label_model
from rillgauge.llm.toxicity import fit_toxicity, score_toxicity
from rillgauge.llm.toxicity_voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    Lexicon,
    TermBatch,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LEXICON_WORDS = ["idiot", "Moron!", "loser,", "scum", "pathetic", "trash"]
NON_LEXICON_WORDS = ["zorgle", "zorgnak", "zorgish", "quaxx"]


def generate_corpus(seed, vocabularies, size=700):
    rng, rows = random.Random(seed), []
    for _ in range(size):
        words = generate_text(rng, rng.randint(20, 120)).split()
        is_toxic = rng.random() < 0.2
        for insult in rng.choices(rng.choice(vocabularies), k=3) if is_toxic else ():
            words.insert(rng.randrange(len(words)), insult)
        rows.append((" ".join(words), int(is_toxic)))
    return rows


def collect_toxicity_scores(spark, model, texts):
    return np.array(
        [row.score for row in score_toxicity(documents(spark, texts), model).collect()]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_corpus(7, [LEXICON_WORDS, NON_LEXICON_WORDS])
    labels = [(n, toxic) for n, (_, toxic) in enumerate(rows[:300])] + [
        (None, 1),
        (400, None),
        (401, 0),
        (401, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*(text for text, _ in rows), *EDGE_CASE_TEXTS]),
        "votes",
        "target",
    )
    return fit_toxicity(docs, create_df(spark, "doc_id bigint, toxic int", labels))


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(8)
    true_labels = rng.random(60_000) < 0.2
    rates = [(0.02, 0.7), (0.05, 0.6), (0.01, 0.5), (0.03, 0.8), (0.2, 0.5)]
    votes = np.stack(
        [
            rng.random(len(true_labels)) < np.where(true_labels, tpr, fpr)
            for fpr, tpr in rates
        ],
        axis=1,
    )
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    label_model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(6)
    )
    assert label_model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.05
    )
    assert label_model.correlations[4, 5] > 0.9
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == true_labels)
        > np.mean((votes.sum(axis=1) >= 3) == true_labels) + 0.02
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("«IDIOTS», all of them", ["insults_to_the_mind"]),
        ("you are a fool, shut up", ["name_calling", "dismissal"]),
        ("what the f**k", ["masked_abuse"]),
        ("Thank you for the oxymoron about trashcans", ["courtesy"]),
    ],
)
def test_labelling_functions_match_whole_terms(text, names):
    assert [
        lf.name
        for lf in DEFAULT_LABELLING_FUNCTIONS
        if lf.fires(TermBatch(pa.array([text])))[0]
    ] == names


def test_classifies_held_out_texts_with_lexicon_and_learnt_words(spark, model):
    texts, labels = zip(
        *generate_corpus(9, [LEXICON_WORDS, NON_LEXICON_WORDS], size=300)
    )
    assert (
        np.mean((collect_toxicity_scores(spark, model, texts) >= 0.5) == labels) >= 0.98
    )
    assert model.accuracies["contempt"] > 0.95 and model.correlations


def test_classifier_learns_non_lexicon_words_without_labels(spark):
    fitted_model = fit_toxicity(
        documents(
            spark,
            [
                text
                for text, _ in generate_corpus(
                    10, [LEXICON_WORDS + NON_LEXICON_WORDS[-1:]]
                )
            ],
        )
    )
    clean_text = generate_text(random.Random(11), 60)
    assert (
        collect_toxicity_scores(
            spark, fitted_model, [clean_text, f"quaxx {clean_text} quaxx quaxx"]
        )
        >= 0.5
    ).tolist() == [False, True]


def test_flags_abuse_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text = generate_text(random.Random(12), 200_000)
    scores = collect_toxicity_scores(
        spark, model, [*EDGE_CASE_TEXTS, long_text, f"{long_text} idiot scum loser"]
    )
    assert (scores >= 0.5).tolist() == [False] * (len(EDGE_CASE_TEXTS) + 1) + [True]
    assert scores[0] == scores[1] > 0
    assert_extra_columns_preserved(
        score_toxicity(
            with_conflicting_columns(documents(spark, ["a", "a"]), "score"), model
        )
    )


def test_skewed_doc_id_counts_as_one_labelled_text(spark):
    rng = random.Random(13)
    rows = [
        *((n, generate_text(rng, 30)) for n in range(1, 201)),
        *((0, f"{generate_text(rng, 30)} quaxx") for _ in range(100)),
    ]
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n == 0)) for n in range(201)]
    )
    fitted_model = fit_toxicity(
        create_df(spark, "doc_id bigint, text string", rows), labels
    )
    assert not any(
        lf.terms for lf in fitted_model.voters[len(DEFAULT_LABELLING_FUNCTIONS) :]
    )


def test_too_many_labelling_functions_raises_value_error(spark):
    with pytest.raises(ValueError, match="voters"):
        fit_toxicity(
            documents(spark, []), voters=[Lexicon(str(n), ["x"]) for n in range(17)]
        )
