"""A small character-level CNN that classifies a candidate string in context.

Each character is embedded with its class and its zone (before, inside or after the candidate). The network
applies one convolution, max pooling per zone and mean pooling over the candidate, then one hidden layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wordtide.llm.arrays import run_starts
from wordtide.llm.logistic import sigmoid

CONTEXT_CHARS = 32
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 24
# Maximum number of positions convolved at once during inference, regardless of candidate length.
SLAB_POSITIONS = 1 << 15

_N_ZONES, _N_CHARS = 3, 128
_KERNEL_RADIUS = KERNEL // 2
# Character classes: lowercase, uppercase, digit, whitespace, other.
_CHAR_CLASSES = np.array(
    [
        [char.islower(), char.isupper(), char.isdigit(), char.isspace(), True].index(
            True
        )
        for char in map(chr, range(_N_CHARS))
    ]
)

Weights = dict[str, np.ndarray]
# (left context, candidate, right context)
Example = tuple[str, str, str]


class _Batch(NamedTuple):
    """Concatenated examples. `segments` holds `3 * example_index + zone` for each character."""

    chars: np.ndarray
    segments: np.ndarray
    lengths: np.ndarray


def init_weights(seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    specs = {
        "chars": ((_N_CHARS, EMBEDDING), 0.3),
        "classes": ((_CHAR_CLASSES.max() + 1, EMBEDDING), 0.7),
        "zones": ((_N_ZONES, EMBEDDING), 0.3),
        "kernel": ((KERNEL * EMBEDDING, FILTERS), (KERNEL * EMBEDDING) ** -0.5),
        "kernel_bias": ((FILTERS,), 0),
        "hidden": (((_N_ZONES + 1) * FILTERS + 1, HIDDEN), (4 * FILTERS) ** -0.5),
        "hidden_bias": ((HIDDEN,), 0),
        "output": ((HIDDEN,), HIDDEN**-0.5),
        "output_bias": ((1,), 0),
    }
    return {
        name: (scale * rng.standard_normal(shape)).astype(np.float32)
        for name, (shape, scale) in specs.items()
    }


def compute_logits(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    """Return the logit of each example. Long candidates are processed in chunks, without truncation."""
    batch = _encode(examples)
    maxima = np.zeros((_N_ZONES * len(examples), FILTERS), weights["kernel"].dtype)
    sums = np.zeros_like(maxima)
    for offset in range(0, len(batch.chars), SLAB_POSITIONS):
        positions = np.arange(offset, min(offset + SLAB_POSITIONS, len(batch.chars)))
        conv_out = np.maximum(
            _embed_windows(weights, batch, positions)[0] @ weights["kernel"]
            + weights["kernel_bias"],
            0,
        )
        starts = run_starts(batch.segments[positions])
        segments = batch.segments[positions[starts]]
        maxima[segments] = np.maximum(
            maxima[segments], np.maximum.reduceat(conv_out, starts)
        )
        sums[segments] += np.add.reduceat(conv_out, starts)
    return _forward_head(weights, _pool_features(maxima, sums, batch))[1]


def compute_gradients(
    weights: Weights, examples: Sequence[Example], targets: np.ndarray
) -> Weights:
    """Return the weight gradients of the mean logistic loss on the output of `compute_logits`."""
    batch = _encode(examples)
    windows, embedding_ids = _embed_windows(weights, batch, np.arange(len(batch.chars)))
    conv_out = np.maximum(windows @ weights["kernel"] + weights["kernel_bias"], 0)
    starts = run_starts(batch.segments)
    maxima = np.maximum.reduceat(conv_out, starts)
    pooled = _pool_features(maxima, np.add.reduceat(conv_out, starts), batch)
    hidden, logits = _forward_head(weights, pooled)

    d_logits = ((sigmoid(logits) - targets) / len(examples)).astype(conv_out.dtype)
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    d_pooled = d_hidden @ weights["hidden"].T
    is_max = (conv_out == maxima[batch.segments]).astype(conv_out.dtype)
    d_maxima = d_pooled[:, : _N_ZONES * FILTERS].reshape(
        maxima.shape
    ) / np.add.reduceat(is_max, starts)
    d_sums = np.zeros_like(maxima)
    d_sums[1::_N_ZONES] = d_pooled[:, _N_ZONES * FILTERS : -1] / batch.lengths[:, None]
    d_conv = (is_max * d_maxima[batch.segments] + d_sums[batch.segments]) * (
        conv_out > 0
    )
    d_windows = (d_conv @ weights["kernel"].T).reshape(-1, EMBEDDING)
    d_embeddings = [
        np.bincount(embedding_ids.ravel(), column, _N_ZONES * _N_CHARS + 1)[:-1]
        for column in d_windows.T
    ]
    d_embeddings = np.column_stack(d_embeddings).reshape(_N_ZONES, _N_CHARS, EMBEDDING)
    return {
        "chars": d_embeddings.sum(axis=0),
        "classes": np.eye(len(weights["classes"]))[_CHAR_CLASSES].T
        @ d_embeddings.sum(axis=0),
        "zones": d_embeddings.sum(axis=1),
        "kernel": windows.T @ d_conv,
        "kernel_bias": d_conv.sum(axis=0),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logits @ hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }


def train(
    examples: Sequence[Example],
    targets: np.ndarray,
    steps: int,
    seed: int = 0,
    batch_size: int = 32,
) -> Weights:
    """Train with Adam for `steps` steps, decaying the learning rate linearly to 0, and return the weights."""
    weights = init_weights(seed)
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(examples), size=batch_size)
        learning_rate = (
            0.01 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, [examples[i] for i in batch_idx], targets[batch_idx]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def _encode(examples: Sequence[Example]) -> _Batch:
    padding, zones = "\n" * CONTEXT_CHARS, []
    for before, candidate, after in examples:
        zones += (
            (padding + before)[-CONTEXT_CHARS:],
            candidate,
            (after + padding)[:CONTEXT_CHARS],
        )
    chars = np.minimum(
        np.frombuffer("".join(zones).encode("utf-32-le"), np.uint32), _N_CHARS - 1
    )
    lengths = np.array([len(zone) for zone in zones], np.int32)
    return _Batch(
        chars,
        np.repeat(np.arange(len(zones), dtype=np.int32), lengths),
        lengths[1::_N_ZONES],
    )


def _embed_windows(
    weights: Weights, batch: _Batch, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated embeddings around each position, zero-padded at example boundaries, and their ids."""
    table = (
        weights["chars"] + weights["classes"][_CHAR_CLASSES] + weights["zones"][:, None]
    ).reshape(-1, EMBEDDING)
    indices = positions[:, None] + np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1)
    segments = batch.segments.take(indices, mode="clip")
    example_idx = segments // _N_ZONES
    valid = (
        (indices >= 0)
        & (indices < len(batch.chars))
        & (example_idx == example_idx[:, _KERNEL_RADIUS, None])
    )
    embedding_ids = np.where(
        valid,
        segments % _N_ZONES * _N_CHARS + batch.chars.take(indices, mode="clip"),
        len(table),
    )
    padded = np.vstack([table, np.zeros_like(table[:1])])
    return padded.take(embedding_ids, axis=0).reshape(len(positions), -1), embedding_ids


def _pool_features(maxima: np.ndarray, sums: np.ndarray, batch: _Batch) -> np.ndarray:
    lengths = batch.lengths[:, None].astype(maxima.dtype)
    means = sums[1::_N_ZONES] / lengths
    return np.hstack(
        [
            maxima.reshape(len(lengths), _N_ZONES * FILTERS),
            means,
            np.log(lengths / CONTEXT_CHARS),
        ]
    )


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]
