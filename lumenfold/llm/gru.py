"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a text window.

Following Cho et al. (2014), each direction updates its hidden state ``h`` for the byte ``x`` by

    z = sigmoid(E_z[x] + h U_z)        r = sigmoid(E_r[x] + h U_r)
    n = tanh(E_n[x] + r * (h U_n))     h' = n + z * (h - n)

Arrays are laid out as (gate, direction, window, unit), so both directions share every operation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads short windows. Its embedding stays zero, so the backward state is zero until a real byte.
PAD = 256
N_SYMBOLS = PAD + 1


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class ByteGru(NamedTuple):
    """The weights of a byte-level bidirectional GRU."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    @classmethod
    def random(
        cls, n_units: int, n_labels: int, random: np.random.Generator
    ) -> ByteGru:
        """Initialize random weights, with update gates biased towards keeping the hidden state."""
        embedding = random.normal(0, 0.3, (3, 2, N_SYMBOLS, n_units))
        embedding[0] += np.linspace(0, 3, n_units)
        embedding[:, :, PAD] = 0
        recurrent = random.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
        output = random.normal(0, 1 / np.sqrt(n_units), (2, n_labels, n_units))
        return cls(
            *(weights.astype(np.float32) for weights in (embedding, recurrent, output))
        )

    @staticmethod
    def _rows(windows: np.ndarray) -> np.ndarray:
        """Return the embedding row index for each (step, direction, window)."""
        forward = windows.T.astype(np.intp, order="C")
        return np.stack([forward, forward[::-1] + N_SYMBOLS], axis=1)

    def _steps(self, windows: np.ndarray) -> Iterator[_StepState]:
        """Yield the state of each time step. Steps overwrite shared buffers for cache locality."""
        # sigmoid(x) is (1 + tanh(x / 2)) / 2; the inner division is folded into the weights.
        gate_scales = np.array([0.5, 0.5, 1], self.embedding.dtype).reshape(3, 1, 1, 1)
        embedding = (gate_scales * self.embedding).reshape(3, 2 * N_SYMBOLS, -1)
        recurrent = gate_scales * self.recurrent
        h_prev, h_next = np.zeros(
            (2, 2, len(windows), embedding.shape[-1]), embedding.dtype
        )
        gates, h_proj = np.empty((2, 3, *h_next.shape), embedding.dtype)
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        for rows in self._rows(windows):
            h_prev, h_next = h_next, h_prev
            embedding.take(rows, axis=1, out=gates, mode="clip")
            sigmoid_gates += np.matmul(h_prev, recurrent, out=h_proj)[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(reset, h_proj[2], out=h_next)
            np.tanh(candidate, out=candidate)
            np.subtract(h_prev, candidate, out=h_next)
            h_next *= update
            h_next += candidate
            yield _StepState(h_prev, gates, h_proj[2], h_next)

    def _label(self, steps: Iterable[_StepState]) -> np.ndarray:
        direction_logits = np.stack([self.output @ step.after.mT for step in steps])
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return (position, label, window) probabilities for rows of bytes; zero at padding."""
        return self._label(self._steps(windows)) * (windows.T != PAD)[:, None]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
        steps = [_StepState(*map(np.copy, step)) for step in self._steps(windows)]
        d_logits = self._label(steps)
        is_byte = windows.T != PAD
        d_logits[:, labels, np.arange(len(windows))] -= 1
        d_logits *= (is_byte / is_byte.sum())[:, None]
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output = (d_logits @ np.stack([step.after for step in steps])).sum(axis=0)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        d_gates = []
        for step, d_from_output in zip(
            reversed(steps), (d_logits.mT @ self.output)[::-1]
        ):
            update, reset, candidate = step.gates
            d_state = d_state + d_from_output
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (step.before - candidate) * update * (1 - update)
            d_reset = d_candidate * step.recalled * reset * (1 - reset)
            d_h_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += step.before.mT @ d_h_proj
            d_state = d_state * update + (d_h_proj @ self.recurrent.mT).sum(axis=0)
            d_gates.append([d_update, d_reset, d_candidate])
        rows = self._rows(windows)[::-1].ravel()
        unit_grads = np.transpose(d_gates, (1, 4, 0, 2, 3)).reshape(-1, len(rows))
        grad_sums = np.array(
            [np.bincount(rows, grads, 2 * N_SYMBOLS) for grads in unit_grads]
        )
        d_embedding = grad_sums.reshape(3, -1, 2, N_SYMBOLS).transpose(0, 2, 3, 1)
        d_embedding[:, :, PAD] = 0
        return ByteGru(d_embedding, d_recurrent, d_output)

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rates: np.ndarray
    ) -> None:
        """Run one Adam step per (windows, labels) batch, using the learning rates in ``rates``."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (learning_rate, batch) in enumerate(zip(rates, batches), start=1):
            grads = self.gradient(*batch)
            clip_scale = 1 / max(
                1, np.sqrt(sum(np.square(grad).sum() for grad in grads))
            )
            bias_corrected_rate = (
                learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            )
            for weights, grad, m, v in zip(self, grads, first_moments, second_moments):
                m += 0.1 * (clip_scale * grad - m)
                v += 0.01 * (np.square(clip_scale * grad) - v)
                weights -= bias_corrected_rate * m / (np.sqrt(v) + 1e-8)
