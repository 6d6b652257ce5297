"""A linear-chain conditional random field (CRF) with binary tags.

The score of a tag sequence is the sum of ``emissions[t]`` over tokens tagged 1, plus ``transitions[a, b]``
for each transition from tag ``a`` to ``b``. The initial state is tag 0. Sequences are concatenated into one
array, with their boundary offsets in ``bounds``.
"""

import numpy as np

from reelmart.llm.optimizers import Adam


class Posterior:
    """Exact forward-backward posterior for complete sequences of any length.

    With binary tags, each message is a scalar: the odds of tag 1 versus tag 0.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
    ) -> None:
        self._odds = np.exp(emissions.clip(-30, 30))
        self._steps = np.exp(transitions)
        self._is_bound = np.zeros(len(emissions) + 1, bool)
        self._is_bound[bounds] = True
        initial_odds = self._steps[0, 1] / self._steps[0, 0]
        self._forward = _forward_messages(
            self._odds, self._steps, self._is_bound[:-1], initial_odds
        )
        self._backward = _forward_messages(
            self._odds[::-1], self._steps.T, self._is_bound[:0:-1], 1.0
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token."""
        message_product = self._forward * self._backward
        return message_product / (message_product + self._odds)

    def expected_steps(self) -> np.ndarray:
        """Return the expected transition count for each pair of tags."""
        ones = np.ones(len(self._odds))
        prev_forward = np.stack(
            [ones, np.where(self._is_bound[:-1], 0, np.roll(self._forward, 1))]
        )
        backward = np.stack([ones, self._backward])
        normalizers = (prev_forward * (self._steps @ backward)).sum(0)
        return self._steps * (prev_forward / normalizers @ backward.T)


def fit_chain(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    *,
    penalty: float = 0.05,
    steps: int = 150
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit feature weights, bias and transitions by maximizing the likelihood of ``tags`` with an L2 ``penalty``.

    Row ``t`` of ``features`` holds the feature indices of token ``t``, padded with 0.
    """
    weights = np.zeros(features.max(initial=0) + 1)
    bias = np.full(1, -3.0)
    transitions = np.zeros((2, 2))
    prev_tags = np.roll(tags, 1)
    prev_tags[bounds[bounds < len(tags)]] = False
    observed_counts = np.bincount(2 * prev_tags + tags, minlength=4).reshape(2, 2)
    # Deduplicate feature rows so the emission score is computed once for tokens with identical features.
    unique_features, inverse_indices = np.unique(features, axis=0, return_inverse=True)

    optimizer = Adam([weights, bias, transitions])
    for step in range(steps):
        posterior = Posterior(
            (weights[unique_features].sum(1) + bias)[inverse_indices],
            transitions,
            bounds,
        )
        errors = np.bincount(
            inverse_indices, posterior.marginals() - tags, len(unique_features)
        )
        weight_grad = np.bincount(
            unique_features.ravel(),
            np.repeat(errors, unique_features.shape[1]),
            len(weights),
        )
        weight_grad[0] = 0
        grads = (
            weight_grad + penalty * weights,
            errors.sum(),
            posterior.expected_steps() - observed_counts + transitions,
        )
        optimizer.step(grads, 0.3 * (1 - step / steps))
    return weights, float(bias[0]), transitions


def _forward_messages(
    odds: np.ndarray, potentials: np.ndarray, is_start: np.ndarray, initial_odds: float
) -> np.ndarray:
    """Compute the odds of tag 1 for each token, given that token and all preceding tokens in its sequence."""
    (t00, t01), (t10, t11) = potentials
    has_prev = ~is_start
    return _scan(
        odds * np.where(is_start, initial_odds, t01 / t00),
        odds * has_prev * (t11 / t00),
        has_prev * (t10 / t00),
    )


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] + b[t] * x[t - 1]) / (1 + c[t] * x[t - 1])`` from ``x[-1] = 0``.

    Two steps compose into one of the same form, so a recursive prefix scan needs O(log n) array passes.
    """
    if len(a) < 2:
        return a
    (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
        a[1::2],
        b[1::2],
        c[1::2],
    )
    scale = 1 / (1 + c2 * a1)
    x = a.copy()
    x[1::2] = _scan(
        (a2 + b2 * a1) * scale, (a2 * c1 + b2 * b1) * scale, (c1 + c2 * b1) * scale
    )
    x[2::2] = (a[2::2] + b[2::2] * x[1:-1:2]) / (1 + c[2::2] * x[1:-1:2])
    return x
