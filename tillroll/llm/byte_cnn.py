"""Byte-level CNN text classifier with multiple kernel widths, max pooling and a softmax output (Kim, 2014)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import lengths_to_offsets, expand_run_lengths

WINDOW_BYTES = 128
KERNEL_WIDTHS = (2, 4, 6)

# Windows overlap so that the widest kernel covers every position in a text.
_STRIDE = WINDOW_BYTES - max(KERNEL_WIDTHS) + 1
_WINDOWS_PER_CHUNK = 64

_BATCH_SIZE = 64
_CROP_LENGTHS = (16, 32, 64, WINDOW_BYTES, WINDOW_BYTES)
_LEARNING_RATE = 0.02


@dataclass
class ByteCnn:
    """CNN with one filter bank per kernel width, indexed by (tap, byte, filter), and a softmax output layer."""

    labels: Sequence[str]
    banks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return label probabilities for each text, averaged over its windows and weighted by letter count."""
        window_counts = (
            np.maximum(-((WINDOW_BYTES - np.diff(offsets)) // _STRIDE), 0) + 1
        )
        text_ids, window_ids = expand_run_lengths(window_counts)
        starts = offsets[text_ids] + window_ids * _STRIDE
        windows = _extract_windows(
            np.pad(data, (0, WINDOW_BYTES)), starts, offsets[text_ids + 1] - starts
        )

        pooled = [
            self._pooled(windows[i : i + _WINDOWS_PER_CHUNK])
            for i in range(0, len(text_ids), _WINDOWS_PER_CHUNK)
        ]
        letter_counts = np.count_nonzero(
            ((windows | 0x20) - ord("a") < 26) | (windows >= 0x80),
            axis=1,
            keepdims=True,
        )
        weighted_probs = _softmax(np.concatenate(pooled) @ self.weights + self.bias) * (
            letter_counts + 1e-6
        )
        totals = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        """Return the max-pooled activation of every filter for each window."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        byte_pairs = columns[:-1] << 8 | columns[1:]
        pooled = []
        for width, (tables, scale) in zip(KERNEL_WIDTHS, self._pair_tables):
            num_positions = WINDOW_BYTES - width + 1
            activations = tables[0].take(byte_pairs[:num_positions], axis=0)
            for tap, table in zip(range(2, width, 2), tables[1:]):
                activations += table.take(byte_pairs[tap : tap + num_positions], axis=0)
            pooled.append(activations.max(axis=0) * scale)
        return np.concatenate(pooled, axis=1)

    @cached_property
    def _pair_tables(self) -> list[tuple[np.ndarray, float]]:
        """Filter banks quantized to int16 with two taps per lookup, which cuts convolution memory traffic by 4x."""
        tables = []
        for bank in self.banks:
            scale = float(np.abs(bank).max()) * len(bank) / 32_000
            taps = np.round(bank / scale).astype(np.int16)
            tables.append(
                (
                    (taps[0::2, :, None] + taps[1::2, None, :]).reshape(
                        len(bank) // 2, 1 << 16, -1
                    ),
                    scale,
                )
            )
        return tables


def train_byte_cnn(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: Sequence[str],
    num_filters: int,
    steps: int,
    seed: int,
) -> ByteCnn:
    """Train the classifier with Adam on class-balanced batches of random crops of varying length."""
    rng = np.random.default_rng(seed)
    classes, targets, class_counts = np.unique(
        np.array(labels, object), return_inverse=True, return_counts=True
    )
    shapes = [
        *((width, 256, num_filters) for width in KERNEL_WIDTHS),
        (len(KERNEL_WIDTHS) * num_filters, len(classes)),
        (len(classes),),
    ]
    parameters = [rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]
    model = ByteCnn(classes.tolist(), parameters[:-2], *parameters[-2:])
    if len(classes) < 2:
        return model

    padded = np.pad(data, (0, WINDOW_BYTES))
    lengths = np.diff(offsets)
    batches = rng.choice(
        len(targets), (steps, _BATCH_SIZE), p=1 / class_counts[targets] / len(classes)
    )
    moments = [np.zeros((2, *shape), np.float32) for shape in shapes]
    for step, batch in enumerate(batches, 1):
        crop_lengths = np.minimum(
            lengths[batch], _CROP_LENGTHS[step % len(_CROP_LENGTHS)]
        )
        windows = _extract_windows(
            padded,
            offsets[batch] + rng.integers(lengths[batch] - crop_lengths + 1),
            crop_lengths,
        )
        gradients = _compute_gradients(
            model, windows[:, : crop_lengths.max() + max(KERNEL_WIDTHS)], targets[batch]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def _compute_gradients(
    model: ByteCnn, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the filter banks, weights and bias."""
    max_positions, pooled = [], []
    for bank in model.banks:
        num_positions = windows.shape[1] - len(bank) + 1
        activations = sum(
            tap_weights.take(windows[:, tap : tap + num_positions], axis=0)
            for tap, tap_weights in enumerate(bank)
        )
        max_positions.append(activations.argmax(axis=1))
        pooled.append(
            np.take_along_axis(activations, max_positions[-1][:, None], axis=1)[:, 0]
        )
    features = np.concatenate(pooled, axis=1)
    logit_grads = _softmax(features @ model.weights + model.bias)
    logit_grads[np.arange(len(targets)), targets] -= 1
    logit_grads /= len(targets)

    # Max pooling backpropagates only to the bytes that produced each filter's maximum activation.
    bank_grads = [np.zeros_like(bank) for bank in model.banks]
    for bank_grad, max_pos, pooled_grad in zip(
        bank_grads,
        max_positions,
        np.split(logit_grads @ model.weights.T, len(KERNEL_WIDTHS), axis=1),
    ):
        for tap, tap_grad in enumerate(bank_grad):
            np.add.at(
                tap_grad,
                (
                    np.take_along_axis(windows, max_pos + tap, axis=1),
                    np.arange(tap_grad.shape[1]),
                ),
                pooled_grad,
            )
    return [*bank_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of `WINDOW_BYTES` bytes per start offset, zero-padded beyond the given length."""
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    is_short = lengths < WINDOW_BYTES
    windows[is_short] *= np.arange(WINDOW_BYTES) < lengths[is_short, None]
    return windows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
