"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Inputs have shape ``(time, window)``. The first weight axis is the direction. Gate weights have a
second axis for reset, update and candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from reelmart.llm.optimizers import Adam

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    """Activations of one time step, cached for the backward pass."""

    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


class ByteGru(NamedTuple):
    """GRU parameters. ``embedding`` holds each byte's input projection for the gates, including biases."""

    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    prior: np.ndarray

    @classmethod
    def random(
        cls,
        labels: int,
        hidden: int,
        random: np.random.Generator,
        dtype: type = np.float32,
    ) -> Self:
        """Create a randomly initialized network with ``hidden`` units per direction."""
        embedding = random.normal(0, 0.3, (2, 3, 256, hidden))
        # Bias the update gates towards retaining the hidden state.
        embedding[:, 1] += 1
        recurrence = random.normal(0, 0.5 / hidden**0.5, (2, 3, hidden, hidden))
        readout = random.normal(0, 0.5 / hidden**0.5, (2, labels, hidden))
        return cls(
            *(
                param.astype(dtype)
                for param in (embedding, recurrence, readout, np.zeros((labels, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape ``(time, label, window)``."""
        return self._read_out(
            windows, [self._run(windows, direction) for direction in range(2)]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, Self]:
        """Compute the weighted cross-entropy over all positions and its gradients by backpropagation through time."""
        caches = [list(self._run(windows, direction)) for direction in range(2)]
        d_logits = self._read_out(windows, caches)
        target_idx = (slice(None), labels, np.arange(len(labels)))
        loss = -(weights * np.log(d_logits[target_idx] + 1e-30)).sum()
        d_logits[target_idx] -= 1
        d_logits *= weights[:, None]

        grads = ByteGru(*map(np.zeros_like, self))
        grads.prior[:, 0] = d_logits.sum((0, 2))
        for direction, (order, cache) in enumerate(
            zip(_DIRECTIONS, caches, strict=True)
        ):
            self._backpropagate(
                direction, windows[order], d_logits[order], cache, grads
            )
        return loss, grads

    def _run(self, windows: np.ndarray, direction: int) -> Iterator[_StepCache]:
        """Run the forward pass for one direction, yielding time steps in processing order."""
        embedding = self.embedding[direction]
        recurrence = self.recurrence[direction]
        state = np.zeros((windows.shape[1], recurrence.shape[-1]), recurrence.dtype)
        for byte_ids in windows[_DIRECTIONS[direction]]:
            gates = embedding.take(byte_ids, axis=1)
            hidden_proj = state @ recurrence
            reset, update, candidate = gates
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            _sigmoid_in_place(sigmoid_gates)
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + update * (state - candidate)
            yield _StepCache(state, prev_state, gates, hidden_proj[2])

    def _read_out(self, windows: np.ndarray, caches: list) -> np.ndarray:
        scores = np.empty(
            (len(windows), len(self.prior), windows.shape[1]), self.prior.dtype
        )
        scores[:] = self.prior
        for readout, order, cache in zip(
            self.readout, _DIRECTIONS, caches, strict=True
        ):
            for step_scores, step in zip(scores[order], cache, strict=True):
                step_scores += readout @ step.state.T
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def _backpropagate(
        self,
        direction: int,
        windows: np.ndarray,
        d_logits: np.ndarray,
        cache: list[_StepCache],
        grads: Self,
    ) -> None:
        states, prev_states, gates, hidden_proj = map(np.stack, zip(*cache))
        reset, update, candidate = gates.swapaxes(0, 1)
        # Local derivatives of each step's hidden state with respect to its three gate pre-activations.
        dh_dcandidate = (1 - update) * (1 - candidate**2)
        dh_dreset = dh_dcandidate * hidden_proj * reset * (1 - reset)
        dh_dupdate = (prev_states - candidate) * update * (1 - update)
        dh_dinput = np.stack([dh_dreset, dh_dupdate, dh_dcandidate], 1)
        dh_dproj = np.stack([dh_dreset, dh_dupdate, dh_dcandidate * reset], 1)

        d_state = d_logits.swapaxes(1, 2) @ self.readout[direction]
        recurrence_transposed = self.recurrence[direction].swapaxes(1, 2)
        for t in range(len(cache) - 1, 0, -1):
            d_prev_by_gate = (dh_dproj[t] * d_state[t]) @ recurrence_transposed
            d_state[t - 1] += d_prev_by_gate.sum(0) + d_state[t] * update[t]

        grads.readout[direction] = (d_logits @ states).sum(0)
        grads.recurrence[direction] = (
            prev_states.swapaxes(1, 2)[:, None] @ (dh_dproj * d_state[:, None])
        ).sum(0)
        unit_grads = (
            (dh_dinput * d_state[:, None])
            .transpose(1, 3, 0, 2)
            .reshape(-1, windows.size)
        )
        byte_ids = windows.ravel().astype(np.intp)
        byte_grads = np.array([np.bincount(byte_ids, grad, 256) for grad in unit_grads])
        grads.embedding[direction] = byte_grads.reshape(3, -1, 256).swapaxes(1, 2)


def fit_gru(
    windows: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    steps: int,
    batch_size: int = 64,
) -> ByteGru:
    """Train a network to predict each window's label at every position where ``mask`` is true."""
    rng = np.random.default_rng(0)
    network = ByteGru.random(labels.max() + 1, hidden, rng)
    optimizer = Adam(network)
    for step in range(steps):
        batch_idx = rng.integers(len(labels), size=batch_size)
        weights = mask[:, batch_idx].astype(np.float32)
        _, grads = network.gradients(
            windows[:, batch_idx], labels[batch_idx], weights / weights.sum()
        )
        norm = np.sqrt(sum((grad**2).sum() for grad in grads))
        optimizer.step(
            [grad / max(norm, 1) for grad in grads], 0.06 * (1 - step / steps)
        )
    return network


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
