"""A small bidirectional GRU that classifies every byte of a window, implemented in NumPy.

Array axes are ordered (time, gate, direction, window, unit), omitting any that do not apply. Each time
step is vectorized over both directions and all windows, so it takes only a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_BYTE_VALUES, _DIRECTIONS, _GATES = 256, 2, 3
_MAX_GRADIENT_NORM = 1.0
_ADAM_BETAS = (0.9, 0.99)


class _StepCache(NamedTuple):
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    before: np.ndarray
    state: np.ndarray


class BidirectionalGRU(NamedTuple):
    """Model weights. ``inputs`` is an embedding table per gate, direction and byte value, with biases included."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> BidirectionalGRU:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(dtype)

        inputs = sample_normal(0.3, _GATES, _DIRECTIONS * _BYTE_VALUES, hidden_size)
        # Bias the update gates towards zero so the hidden state retains several words from the start of training.
        inputs[0] += 1.5
        recurrent = sample_normal(
            hidden_size**-0.5, _GATES, _DIRECTIONS, hidden_size, hidden_size
        )
        return cls(
            inputs,
            recurrent,
            sample_normal(hidden_size**-0.5, _DIRECTIONS, num_classes, hidden_size),
            np.zeros((num_classes, 1), dtype),
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (time, class, window) for bytes of shape (window, time)."""
        return self._probabilities(
            np.stack(
                [step.state for step in self._run(_bidirectional_indices(windows))]
            )
        )

    def gradient(
        self, windows: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalGRU]:
        """Return the mean cross-entropy where ``mask`` is true, and its gradient by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        steps = list(self._run(input_ids))
        states = np.stack([step.state for step in steps])
        errors = self._probabilities(states)
        weights = mask.T / mask.sum()
        window_indices = np.arange(len(labels))
        loss = -(np.log(errors[:, labels, window_indices] + 1e-30) * weights).sum()
        errors[:, labels, window_indices] -= 1
        errors *= weights[:, None, :]
        bidirectional_errors = np.stack([errors, errors[::-1]], axis=1)
        grad_from_output = bidirectional_errors.mT @ self.output

        grad_inputs = np.empty((len(steps), _GATES, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for t, step in reversed(list(enumerate(steps))):
            grad_state += grad_from_output[t]
            grad_candidate = grad_state * step.update * (step.candidate**2 - 1) / 2
            grad_update = (
                grad_state
                * (step.candidate - step.before)
                * step.update
                * (step.update - 1)
            )
            grad_reset = grad_candidate * step.recalled * step.reset * (step.reset - 1)
            grad_inputs[t] = grad_projection = np.stack(
                [grad_update, grad_reset, grad_candidate]
            )
            grad_projection[2] *= step.reset
            grad_recurrent += step.before.mT @ grad_projection
            grad_state = grad_state * (1 - step.update) + (
                grad_projection @ self.recurrent.mT
            ).sum(axis=0)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)
            .take(input_ids, axis=1)
            .swapaxes(0, 1)
        )
        grad_embeddings = np.bincount(
            flat_indices.ravel(), grad_inputs.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        grad_output = (bidirectional_errors @ states).sum(axis=0)
        return float(loss), BidirectionalGRU(
            grad_embeddings,
            grad_recurrent,
            grad_output,
            errors.sum(axis=(0, 2))[:, None],
        )

    def _run(self, input_ids: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            projection = state @ self.recurrent
            gates[:2] += projection[:2]
            update, reset = _scaled_sigmoid(gates[:2], 1)
            gates[2] += reset * projection[2]
            # A sigmoid rescaled to (-1, 1) is equivalent to tanh, at half the cost.
            candidate = _scaled_sigmoid(gates[2], 2)
            candidate -= 1
            prev_state = state
            state = state + update * (candidate - state)
            yield _StepCache(update, reset, projection[2], candidate, prev_state, state)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states.mT
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(
    model: BidirectionalGRU,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train ``model`` in place on ``sample_batch`` output, using Adam with gradient clipping and learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in _ADAM_BETAS
    )
    for step in range(1, steps + 1):
        _, gradients = model.gradient(*sample_batch())
        clip_scale = _MAX_GRADIENT_NORM / max(
            np.sqrt(sum((grad**2).sum() for grad in gradients)), _MAX_GRADIENT_NORM
        )
        bias_correction = np.sqrt(1 - _ADAM_BETAS[1] ** step) / (
            1 - _ADAM_BETAS[0] ** step
        )
        for weights, grad, m, v in zip(
            model, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_BETAS[0]) * (clip_scale * grad - m)
            v += (1 - _ADAM_BETAS[1]) * ((clip_scale * grad) ** 2 - v)
            weights -= (
                learning_rate
                * min(1, 2 - 2 * (step - 1) / steps)
                * bias_correction
                * m
                / (np.sqrt(v) + 1e-8)
            )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices as (time, direction, window). The backward direction uses the table's upper half."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + _BYTE_VALUES], axis=1)


def _scaled_sigmoid(values: np.ndarray, scale: float) -> np.ndarray:
    """Compute ``scale / (1 + exp(values))`` in place. The weights absorb the standard sigmoid's minus sign."""
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.divide(scale, values, out=values)
