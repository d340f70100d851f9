"""Weak supervision: train a classifier from noisy labeling functions, without ground truth.

The input is a frequency table: each distinct pattern of binary signals and its count. Its size
depends on the number of signals, not on the size of the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Priors, and their weight as a pseudo-count of candidates. The rates are the probabilities that a
# labeling function fires on a negative and on a positive candidate, keyed by its vote.
_PRIOR_SHARE = 0.1
_PRIOR_RATES = {1: (0.02, 0.6), -1: (0.3, 0.02), 0: (0.02, 0.02)}
_PRIOR_WEIGHT = 20.0
_RIDGE = 0.1
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """A model of labeling functions that are independent given the class (Dawid and Skene, 1979).

    ``rates[c, j]`` is the probability that labeling function j fires on class c, and ``share`` is
    the prior probability of class 1.
    """

    votes: np.ndarray
    share: float
    rates: np.ndarray

    @property
    def reliabilities(self) -> np.ndarray:
        """For each labeling function, the probability that its vote is correct when it fires."""
        negative, positive = self.rates * [[1 - self.share], [self.share]]
        return np.where(self.votes > 0, positive, negative) / (negative + positive)

    def log_odds(self) -> np.ndarray:
        """Return the log-odds of class 1 when nothing fires, then each labeling function's weight."""
        intercept = np.log(self.share / (1 - self.share)) + np.diff(
            np.log1p(-self.rates).sum(axis=1)
        )
        return np.append(
            intercept, np.diff(np.log(self.rates / (1 - self.rates)), axis=0)
        )

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return each pattern's probability of class 1, or 0 if it has no positive vote."""
        weights = self.log_odds()
        return _sigmoid(weights[0] + fired @ weights[1:]) * fired[
            :, self.votes > 0
        ].any(axis=1)


def fit_label_model(
    fired: np.ndarray, counts: np.ndarray, votes: Sequence[int]
) -> LabelModel:
    """Estimate the reliability of each labeling function by expectation-maximization.

    ``votes`` are 1 for positive, -1 for negative and 0 for neither class. A labeling function whose
    estimated rates contradict its vote is treated as uninformative. This prevents label switching
    and keeps the two classes from converging to an unrelated clustering of the candidates.
    """
    votes = np.array(votes)
    prior_rates = np.array([_PRIOR_RATES[vote] for vote in votes]).T
    model = LabelModel(votes, _PRIOR_SHARE, prior_rates)
    for _ in range(_MAX_ITERATIONS):
        posterior = model.posterior(fired)
        expected_counts = np.stack([1 - posterior, posterior]) * counts
        fire_counts = expected_counts @ fired + _PRIOR_WEIGHT * prior_rates
        class_sizes = expected_counts.sum(axis=1, keepdims=True) + _PRIOR_WEIGHT
        rates = fire_counts / class_sizes
        rates = np.where(
            (rates[1] - rates[0]) * votes > 0,
            rates,
            fire_counts.sum(0) / class_sizes.sum(),
        )
        positive_rate = (expected_counts[1].sum() + _PRIOR_WEIGHT * _PRIOR_SHARE) / (
            counts.sum() + _PRIOR_WEIGHT
        )
        previous = model
        model = LabelModel(votes, positive_rate, rates)
        if np.abs(model.log_odds() - previous.log_odds()).max() < _TOLERANCE:
            break
    return model


def fit_classifier(
    signals: np.ndarray, counts: np.ndarray, model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression on the label model's soft labels; return its intercept and weights.

    The labeling functions are the first columns of ``signals``. Weights are regularized towards the
    label model's log-odds, which therefore determine the predictions for unseen patterns.
    """
    features = np.column_stack([np.ones(len(signals)), signals])
    targets = model.posterior(signals[:, : len(model.votes)])
    prior_mean = np.pad(model.log_odds(), (0, signals.shape[1] - len(model.votes)))
    weights = prior_mean
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + _RIDGE * (
            weights - prior_mean
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights = weights - step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
