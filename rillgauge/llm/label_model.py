"""Generative label model that combines noisy labelling functions (LFs) into the probability of a latent binary label.

Each LF fires with a probability conditioned on the label and on at most one other LF. The dependencies form the
maximum spanning forest over conditional mutual information (Chow and Liu, 1968), so correlated LFs are not
double-counted. All parameters are estimated by expectation maximisation (EM) from the counts of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from rillgauge.llm.lasso import sigmoid

_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """``tables[y, i, j, a, b]`` is the expected number of rows with label y where LF i voted a and LF j voted b."""

    tables: np.ndarray
    parents: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """For each LF, the probability of label 1 given that it fires."""
        fire_counts = np.einsum("yii->yi", self.tables[..., 1, 1])
        return fire_counts[1] / fire_counts.sum(axis=0)

    @property
    def correlations(self) -> dict[tuple[int, int], float]:
        """For each pair of dependent LFs, the partial correlation of their votes, controlling for the label."""
        totals = self.tables.sum(axis=(3, 4))
        marginal_i = self.tables[..., 1, :].sum(axis=3)
        marginal_j = self.tables[..., :, 1].sum(axis=3)
        covariance = (self.tables[..., 1, 1] - marginal_i * marginal_j / totals).sum(
            axis=0
        )
        std = np.sqrt(np.diag(covariance))
        edges = [
            (int(parent), lf) for lf, parent in enumerate(self.parents) if parent >= 0
        ]
        return {(i, j): float(covariance[i, j] / (std[i] * std[j])) for i, j in edges}

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        log_joint = np.log(self.tables[:, 0, 0].sum(axis=(1, 2)))[:, None] + np.zeros(
            len(votes)
        )
        for lf, parent in enumerate(self.parents):
            table = self.tables[:, lf, parent]
            if parent < 0:
                table = np.repeat(table.sum(axis=2, keepdims=True), 2, axis=2)
            log_joint += np.log(table / table.sum(axis=1, keepdims=True))[
                :, votes[:, lf], votes[:, parent]
            ]
        return sigmoid(log_joint[1] - log_joint[0])


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    gold_labels: np.ndarray,
    polarities: np.ndarray,
    n_iter: int = 300,
) -> LabelModel:
    """Fit the model with ``n_iter`` EM iterations on the patterns in ``votes``, weighted by ``counts``.

    ``gold_labels`` holds the true label for each pattern, or NaN if unlabelled. ``polarities`` is 1 for an LF that
    indicates label 1 and -1 for one that indicates label 0; it is only used to initialise EM by majority vote.
    """
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * len(polarities))
        .astype(float)
    )
    posterior = np.where(votes @ polarities > 0, 0.99, 0.01)
    for iteration in range(n_iter):
        posterior = np.where(np.isnan(gold_labels), posterior, gold_labels)
        tables = np.stack(
            [
                (one_hot.T * counts * weights) @ one_hot
                for weights in (1 - posterior, posterior)
            ]
        )
        tables = (
            tables.reshape(2, len(polarities), 2, len(polarities), 2).transpose(
                0, 1, 3, 2, 4
            )
            + _PSEUDO_COUNT
        )
        # Start with independent LFs; otherwise dependencies would explain away the agreement that identifies the label.
        model = LabelModel(
            tables,
            _fit_dependency_forest(
                tables, max_links=2 * len(polarities) * iteration // n_iter
            ),
        )
        posterior = model.posterior(votes)
    return model


def _fit_dependency_forest(tables: np.ndarray, max_links: int) -> np.ndarray:
    """Return each LF's parent, or -1 for a root. An edge's log-likelihood gain must exceed its BIC penalty."""
    totals = tables.sum(axis=(3, 4), keepdims=True)
    independent_counts = (
        tables.sum(axis=4, keepdims=True) * tables.sum(axis=3, keepdims=True) / totals
    )
    gains = (tables * np.log(tables / independent_counts)).sum(axis=(0, 3, 4)) - np.log(
        2 + tables[:, 0, 0].sum()
    )
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        lf = np.where(unvisited, best_gains, -1).argmax()
        unvisited[lf] = False
        improved = unvisited & (gains[lf] > best_gains)
        parents[improved], best_gains[improved] = lf, gains[lf, improved]
    parents[np.argsort(-best_gains, kind="stable")[max_links:]] = -1
    return parents
