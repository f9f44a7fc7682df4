"""The arithmetic of the two-head network, for use on one batch of rows inside a task.

Most players miss no day at all, so one output would be dragged to zero. Instead, two shared ReLU layers feed two
heads: the logit of missing any day, and the log-days missed if so.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Weights (one row per unit) and biases of each layer. The last layer's two units are the heads.
Layers = list[tuple[np.ndarray, np.ndarray]]

# BLAS picks its kernels by matrix shape. Scoring in blocks of one size gives equal inputs bit-equal outputs.
SCORING_BLOCK_SIZE = 384

# Adam's decay rates and its guard against division by zero (Kingma and Ba, 2015).
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-8


def init_layers(widths: Sequence[int], random: np.random.Generator) -> Layers:
    """Layers between the given widths, uniform within one over the root of each layer's fan-in."""
    return [
        (
            random.uniform(-1, 1, (units, fan_in)) / math.sqrt(fan_in),
            random.uniform(-1, 1, units) / math.sqrt(fan_in),
        )
        for fan_in, units in pairwise(widths)
    ]


def layer_widths(layers: Layers) -> tuple[int, ...]:
    """The input width, then the units of each layer."""
    return (layers[0][0].shape[1], *(len(bias) for _, bias in layers))


def flatten(layers: Layers) -> np.ndarray:
    """All weights and biases as one vector."""
    return np.concatenate([part.ravel() for layer in layers for part in layer])


def unflatten(vector: np.ndarray, widths: Sequence[int]) -> Layers:
    """The inverse of ``flatten``. The layers are views, so they follow changes to the vector."""
    layers, start = [], 0
    for fan_in, units in pairwise(widths):
        middle = start + units * fan_in
        layers.append(
            (
                vector[start:middle].reshape(units, fan_in),
                vector[middle : middle + units],
            )
        )
        start = middle + units
    return layers


def fuse_input_scaling(
    layers: Layers, factor: np.ndarray, offset: np.ndarray
) -> Layers:
    """Layers that give for ``x`` what the given ones give for ``x * factor + offset``."""
    (weights, bias), *rest = layers
    return [(weights * factor, bias + weights @ offset), *rest]


def forward(layers: Layers, inputs: np.ndarray) -> np.ndarray:
    """Both heads for each input row, without dropout. A row that holds NaN or overflows spoils only itself."""
    heads = np.empty((len(inputs), 2))
    for start in range(0, len(inputs), SCORING_BLOCK_SIZE):
        rows = inputs[start : start + SCORING_BLOCK_SIZE]
        active = np.zeros((SCORING_BLOCK_SIZE, inputs.shape[1]))
        active[: len(rows)] = rows
        with np.errstate(invalid="ignore", over="ignore"):
            for depth, (weights, bias) in enumerate(layers):
                active = (
                    np.maximum(active, 0, out=active) if depth else active
                ) @ weights.T
                active += bias
        heads[start : start + len(rows)] = active[: len(rows)]
    return heads


def loss_and_gradient(
    layers: Layers,
    inputs: np.ndarray,
    target: np.ndarray,
    reg_weight: float,
    dropout: float,
    random: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """One batch's cross-entropy plus weighted absolute error on injured rows, and its flattened gradient.

    Units that survive dropout are boosted to make up for the others, so scoring needs no correction.
    """
    activations, boost = [inputs], 1 / (1 - dropout)
    for weights, bias in layers[:-1]:
        active = activations[-1] @ (boost * weights.T)
        active += boost * bias
        active *= (active > 0) & (
            random.integers(2**16, size=active.shape, dtype=np.uint16)
            >= round(dropout * 2**16)
        )
        activations.append(active)
    logit, log_days = (activations[-1] @ layers[-1][0].T + layers[-1][1]).T

    injured = (target > 0).astype(inputs.dtype)
    miss = injured * (log_days - target)
    miss_weight = reg_weight / max(float(injured.sum()), 1)
    softplus = np.logaddexp(0, logit)
    loss = np.mean(softplus - injured * logit) + miss_weight * np.abs(miss).sum()

    slope = np.column_stack(
        [
            (np.exp(logit - softplus) - injured) / len(target),
            miss_weight * np.sign(miss),
        ]
    )
    gradients = []
    for depth in reversed(range(len(layers))):
        gradients.insert(0, (slope.T @ activations[depth], slope.sum(axis=0)))
        if depth:
            slope = slope @ (boost * layers[depth][0])
            slope *= activations[depth] > 0
    return float(loss), flatten(gradients)


def adam_step(
    optimizer: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Advance the three rows of ``optimizer`` in place: parameters, gradient mean and gradient variance."""
    parameters, momentum, variance = optimizer
    momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
    variance += (1 - VARIANCE_DECAY) * (gradient * gradient - variance)
    spread = np.sqrt(variance / (1 - VARIANCE_DECAY**step)) + EPSILON
    parameters -= learning_rate / (1 - MOMENTUM_DECAY**step) * momentum / spread
