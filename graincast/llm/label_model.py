"""A generative label model that combines noisy labelling functions (LFs) into label probabilities.

Each LF fires or abstains, at a rate that depends on the latent label and on at most one other LF.
These dependencies form the forest that explains most of the correlation between LFs given the label
(Chow and Liu 1968), so correlated LFs are not double-counted. The rates and the forest are fitted
by expectation-maximisation, which needs only the count of each vote pattern, regardless of corpus
size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from graincast.llm.training import logistic

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[y, p, j]`` is the probability that LF ``j`` fires given label ``y`` and parent vote ``p``.
    ``parents[j]`` is -1 for an LF with no parent. ``accuracies[j]`` is the estimated precision of
    LF ``j`` for label 1, and ``correlations`` holds the correlations between LFs given the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean vote matrix."""
        fired_log_ratios = np.log(self.rates[1] / self.rates[0])
        abstain_log_ratios = np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        indices = _parent_votes(votes, self.parents).astype(np.intp), np.arange(
            votes.shape[1]
        )
        log_likelihood_ratio = np.where(
            votes, fired_log_ratios[indices], abstain_log_ratios[indices]
        ).sum(axis=1)
        return logistic(np.log(self.prior / (1 - self.prior)) + log_likelihood_ratio)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model to distinct rows of ``votes``, their ``counts`` and ``labels`` (NaN if unknown).

    Labels are optional: without any, a vote is assumed to indicate label 1. Labelled rows are
    upweighted to at least the total weight of the unlabelled rows, so a few are enough to fix the
    label's meaning in any corpus.
    """
    is_labelled = ~np.isnan(labels)
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1
    )
    weights = counts * np.where(is_labelled, labelled_weight, 1)
    probs = np.where(is_labelled, labels, 1 - 0.6 ** votes.sum(axis=1))

    def run_em(parents: np.ndarray, probs: np.ndarray) -> tuple[LabelModel, np.ndarray]:
        for _ in range(_MAX_ITERATIONS):
            model = _m_step(votes, weights * np.array([1 - probs, probs]), parents)
            prev_probs = probs
            probs = np.where(is_labelled, labels, model.posterior(votes))
            if np.allclose(prev_probs, probs, rtol=0, atol=1e-5):
                break
        return model, probs

    _, probs = run_em(np.full(votes.shape[1], -1), probs)
    parents = _dependency_forest(votes, weights * np.array([1 - probs, probs]))
    return run_em(parents, probs)[0]


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _m_step(votes: np.ndarray, weights: np.ndarray, parents: np.ndarray) -> LabelModel:
    """Estimate the model parameters. ``weights[y, i]`` is row ``i``'s weight under label ``y``."""
    class_totals = weights.sum(axis=1)
    fire_counts = weights @ votes
    marginal_rates = (fire_counts.sum(axis=0) + 0.5) / (class_totals.sum() + 1)
    # Smooth each rate towards the next coarser estimate with a pseudo-count of one.
    class_rates = (fire_counts + marginal_rates) / (class_totals[:, None] + 1)
    parent_fired = _parent_votes(votes, parents)
    rates = [
        (weights @ (votes & mask) + class_rates) / (weights @ mask + 1)
        for mask in (~parent_fired, parent_fired)
    ]

    means = fire_counts / np.maximum(class_totals, 1e-12)[:, None]
    covariances = (votes.T * weights.sum(axis=0)) @ votes - fire_counts.T @ means
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-6))
    return LabelModel(
        prior=float((class_totals[1] + 0.5) / (class_totals.sum() + 1)),
        parents=parents,
        rates=np.clip(np.stack(rates, axis=1), 1e-12, 1 - 1e-12),
        accuracies=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _dependency_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning forest maximising mutual information given the label."""
    n_lfs = votes.shape[1]
    gains = np.zeros((n_lfs, n_lfs))
    for row_weights in weights:
        for left_mask in (votes, ~votes):
            for right_mask in (votes, ~votes):
                joint = (left_mask.T * row_weights) @ right_mask
                expected = np.outer(
                    row_weights @ left_mask, row_weights @ right_mask
                ) / max(row_weights.sum(), 1e-12)
                gains += joint * np.log((joint + 1e-12) / (expected + 1e-12))

    # An edge adds two parameters, so its gain must exceed this Bayesian information criterion penalty.
    best_gains = np.full(n_lfs, np.log(weights.sum() + 1))
    parents = np.full(n_lfs, -1)
    is_unvisited = np.ones(n_lfs, bool)
    while is_unvisited.any():
        node = np.argmax(np.where(is_unvisited, best_gains, -np.inf))
        is_unvisited[node] = False
        improved = is_unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
