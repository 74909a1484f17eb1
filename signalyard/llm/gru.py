"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a text.

Segments are batched as the columns of a ``(time, segment)`` array. Each time step is vectorised over all segments
and both directions, so it takes only a few array operations. Gates are stacked in the order reset, update, candidate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from signalyard.llm.adam import Adam

# Padding token for short segments. It saturates the update gate, so the hidden state passes through unchanged.
PAD = 256
VOCAB_SIZE = 257
_GATE_SATURATION = 60.0

BATCH_SIZE = 64


class _StepCache(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _bidirectional_indices(segments: np.ndarray) -> np.ndarray:
    """Return embedding indices of shape ``(time, direction, segment)``, with the second direction reversed in time."""
    return np.stack([segments, segments[::-1] + VOCAB_SIZE], axis=1).astype(np.int32)


class ByteGru(NamedTuple):
    """The weights of a byte-level bidirectional GRU.

    inputs: ``(gate, direction and token, unit)``, the input embedding of each byte per gate, including the bias.
    recurrent: ``(gate, direction, unit, unit)``.
    readout: ``(direction, class, unit)``, with one ``bias`` per class.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> ByteGru:
        shapes = (
            (3, 2 * VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
        )
        inputs, recurrent, readout = (
            rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(dtype)
            for shape in shapes
        )
        # Bias the update gate towards retaining state, so gradients span a few words from the start of training.
        inputs[1] += 1
        inputs[1, PAD::VOCAB_SIZE] = _GATE_SATURATION
        return cls(inputs, recurrent, readout, np.zeros((num_classes, 1), dtype))

    def _steps(self, segments: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (2, segments.shape[1], self.inputs.shape[2]), self.inputs.dtype
        )
        for token_ids in _bidirectional_indices(segments):
            gates = self.inputs.take(token_ids, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid in place via tanh, because this loop dominates the runtime.
            sigmoids, candidate = gates[:2], gates[2]
            sigmoids += hidden_proj[:2]
            np.tanh(sigmoids, out=sigmoids)
            sigmoids += 1
            sigmoids *= 0.5
            candidate += sigmoids[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= sigmoids[1]
            state += candidate
            yield _StepCache(
                prev_state, sigmoids[0], sigmoids[1], hidden_proj[2], candidate, state
            )

    def _read_out(
        self, segments: np.ndarray, steps: Iterable[_StepCache]
    ) -> np.ndarray:
        logits = np.tile(self.bias, (len(segments), 1, segments.shape[1]))
        for forward, backward, step in zip(logits, logits[::-1], steps):
            step_logits = self.readout @ step.state.mT
            forward += step_logits[0]
            backward += step_logits[1]
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs *= (segments != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape ``(time, class, segment)``, with zeros at padded positions."""
        return self._read_out(segments, self._steps(segments))

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate the mean cross-entropy through time, using each segment's label for all of its bytes."""
        steps = list(self._steps(segments))
        mask = segments != PAD
        d_logits = self._read_out(segments, steps)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask[:, None] / mask.sum()
        d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)

        grads = ByteGru(*(np.zeros_like(weights) for weights in self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        d_gates, d_state = [], 0
        for step, d_step_logits in zip(steps[::-1], d_logits_by_direction[::-1]):
            grads.readout[:] += d_step_logits @ step.state
            d_state = d_state + d_step_logits.mT @ self.readout
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.before - step.candidate)
                * 2
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_hidden_proj = np.array([d_reset, d_update, d_candidate * step.reset])
            d_gates.append([d_reset, d_update, d_candidate])
            grads.recurrent[:] += step.before.mT @ d_hidden_proj
            d_state = d_state * step.update + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        hidden_size = self.inputs.shape[2]
        flat_indices = (
            _bidirectional_indices(segments)[::-1, ..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for d_embedding, d_gate in zip(grads.inputs, zip(*d_gates)):
            d_embedding[:] = np.bincount(
                flat_indices, np.ravel(d_gate), d_embedding.size
            ).reshape(d_embedding.shape)
        return grads


def train_gru(
    segments: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    seed: int,
) -> ByteGru:
    """Train a GRU on segments with zero-based class labels, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    model = ByteGru.untrained(hidden_size, len(class_counts), rng)
    optimizer = Adam(model, rate=0.04, steps=num_steps)
    for batch in rng.choice(
        len(labels),
        (num_steps, BATCH_SIZE),
        p=1 / (len(class_counts) * class_counts[labels]),
    ):
        optimizer.step(model.gradients(segments[:, batch], labels[batch]))
    return model
