"""Weak supervision from labeler votes (Ratner et al., "Data Programming", 2016).

Both models are fitted on distinct vote patterns and their counts, so the input size depends on
the number of labelers rather than the size of the corpus.
"""

import numpy as np

# Weight of a labeler's prior reliability, as a pseudo-count of votes.
_PRIOR_WEIGHT = 20.0
_RELIABILITY_RANGE = (0.5, 0.99)
# Log odds for a span on which all labelers abstain.
_ABSTAIN_LOG_ODDS = -1.0
_L2_PENALTY = 1.0
_MAX_STEPS = 200
_TOLERANCE = 1e-9


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy on the spans it votes on, using expectation-maximisation.

    ``votes`` has one row per pattern and one column per labeler, with values +1, -1 or 0 (abstain).
    A single vote gives no evidence of accuracy, so only patterns with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliability = prior
    for _ in range(_MAX_STEPS):
        posterior = _sigmoid(votes @ _log_odds(reliability))[:, None]
        expected_correct = counts @ (
            posterior * (votes > 0) + (1 - posterior) * (votes < 0)
        )
        estimate = (expected_correct + _PRIOR_WEIGHT * prior) / (
            counts @ (votes != 0) + _PRIOR_WEIGHT
        )
        reliability, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliability
        if np.abs(reliability - previous).max() < _TOLERANCE:
            break
    return reliability


def train_span_classifier(
    votes: np.ndarray,
    span_features: np.ndarray,
    counts: np.ndarray,
    reliability: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights (intercept, votes, span features) to consensus soft labels.

    Each span is also included with its votes masked, so the model learns to predict from span
    features when all labelers abstain. With little data, weights stay near the consensus weights.
    """
    intercept = np.ones((len(votes), 1))
    features = np.block(
        [[intercept, votes, span_features], [intercept, 0 * votes, span_features]]
    )
    consensus_weights = np.r_[
        _ABSTAIN_LOG_ODDS, _log_odds(reliability), np.zeros(span_features.shape[1])
    ]
    targets = np.tile(_sigmoid(features[: len(votes)] @ consensus_weights), 2)
    counts = np.tile(counts, 2)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return (
            cross_entropy
            + _L2_PENALTY / 2 * np.square(weights - consensus_weights).sum()
        )

    weights = consensus_weights
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _L2_PENALTY * (
            weights - consensus_weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + _L2_PENALTY * np.identity(len(weights)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
