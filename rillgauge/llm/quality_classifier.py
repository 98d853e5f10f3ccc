"""Quality scoring with a sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on text statistics. The path to each node is a candidate rule. Lasso logistic
regression selects a small subset of the rules, which is compiled into a single Spark expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, struct, when

from rillgauge.llm.frames import (
    get_consistent_labels,
    sample_labelled_docs,
    sanitise_text,
)
from rillgauge.llm.lasso import fit_lasso_logistic, sigmoid
from rillgauge.llm.text_statistics import STATISTICS, text_statistics

# Each feature is a (numerator, denominator) pair of text statistics. A denominator of None gives the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "pauses_per_word": ("n_pauses", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


def evaluate_rule(
    rule: Conjunction, features: Mapping[str, Column] | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    """Return whether all of the rule's conditions are met. Accepts Spark columns or NumPy arrays."""
    predicates = (
        features[name] > bound if above else features[name] <= bound
        for name, above, bound in rule
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log-odds of good quality are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Conjunction, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability as a Spark expression."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, start=lit(self.intercept))))

    def __str__(self) -> str:
        rule_lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rule_lines])


def extract_quality_features(text: Column) -> dict[str, Column]:
    """Return the ``FEATURES`` columns, computing the text statistics once. Ratios with a zero denominator are 0."""
    counts = text_statistics(text, list(STATISTICS))
    return {
        name: counts[numerator]
        / (greatest(counts[denominator], lit(1)) if denominator else 1)
        for name, (numerator, denominator) in FEATURES.items()
    }


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a rule ensemble to predict ``labels.quality`` from at most ``max_rows`` labelled documents.

    Only the sample's features are collected to the driver. Null and conflicting labels are ignored, and ids are
    deduplicated. The model has no rules unless both classes are present, and with no labels every score is 0.5.
    """
    sample_df = sample_labelled_docs(
        docs, get_consistent_labels(labels, "quality"), max_rows, seed
    )
    vector = struct(
        *(
            value.alias(name)
            for name, value in extract_quality_features(col("text")).items()
        )
    )
    features_df = sample_df.select("doc_id", "label", vector.alias("vector"))
    table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.max("vector").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: table.flatten()[f"vector.{name}"].to_numpy() for name in FEATURES}
    targets = table["label"].to_numpy().astype(float)

    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(
        _generate_boosted_tree_paths(
            features, targets, num_trees, max_depth, np.random.default_rng(seed)
        ),
        key=len,
    ):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    sparse_columns = [
        (np.flatnonzero(evaluate_rule(rule, features)), 1.0) for rule in rules
    ]
    penalties = penalty * np.sqrt([len(rule) for rule in rules])
    intercept, weights = fit_lasso_logistic(
        sparse_columns, targets, np.ones(len(targets)), penalties
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is of good quality. Does not shuffle.

    Null text is scored as an empty string, whose features are all 0. Identical texts get identical scores, and empty
    input produces an empty result.
    """
    return docs.withColumn(
        "score", model.probability(extract_quality_features(sanitise_text()))
    )


def _generate_boosted_tree_paths(
    features: Mapping[str, np.ndarray],
    targets: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Conjunction]:
    """Fit gradient-boosted trees and yield the path to each node. Trees subsample rows and features for diversity."""
    margins = np.full(
        len(targets), np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5))
    )
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(list(features))[
            : 2 * len(features) // 3
        ].tolist()
        nodes = [((), np.flatnonzero(rng.random(len(targets)) < 0.7))]
        while nodes:
            path, rows = nodes.pop()
            node_features = {name: features[name][rows] for name in sampled_features}
            if len(path) < max_depth and (
                split := _find_best_split(
                    node_features, residuals[rows], hessians[rows]
                )
            ):
                for above in (False, True):
                    condition = Condition(split[0], above, split[1])
                    # A tighter bound makes an earlier one on the same feature and in the same direction redundant.
                    rule = (
                        *(
                            existing
                            for existing in path
                            if existing[:2] != condition[:2]
                        ),
                        condition,
                    )
                    nodes.append(
                        (rule, rows[evaluate_rule((condition,), node_features)])
                    )
                    yield rule
            elif path:
                margins[evaluate_rule(path, features)] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _find_best_split(
    features: Mapping[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and threshold with the largest second-order log-loss gain, or None if it is too small."""
    best_split, best_gain = None, 0.1
    g_total, h_total = residuals.sum(), hessians.sum()
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        splits = np.flatnonzero(sorted_values[:-1] < sorted_values[1:])
        splits = splits[
            (splits + 1 >= _MIN_LEAF_ROWS)
            & (splits + 1 <= len(values) - _MIN_LEAF_ROWS)
        ]
        g_left = np.cumsum(residuals[order])[splits]
        h_left = np.cumsum(hessians[order])[splits]
        gains = (
            g_left**2 / (h_left + 1)
            + (g_total - g_left) ** 2 / (h_total - h_left + 1)
            - g_total**2 / (h_total + 1)
        )
        if len(splits) and gains.max() > best_gain:
            split_idx = splits[gains.argmax()]
            best_split = (name, float(sorted_values[split_idx : split_idx + 2].mean()))
            best_gain = gains.max()
    return best_split
