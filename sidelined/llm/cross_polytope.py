"""Multiprobe cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

Each hash function rotates a unit vector and returns the nearest signed axis. The pseudo-random rotation is three
rounds of random sign flips, each followed by a fast Hadamard transform. A table concatenates several such hashes. The
last one may use fewer dimensions, so the number of buckets can be any power of two.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_ROTATION_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets, for vectors of dimension ``width``, a power of two."""

    width: int
    bits: int
    tables: int
    seed: int = 0

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to contain neighbours, per vector and table.

        The vector's own bucket comes first. The cost of an axis is its squared gap to the largest signed coordinate,
        and the cost of a bucket is the sum over its hashes.
        """
        buckets = np.zeros((len(vectors), self.tables, 1), np.int64)
        costs = np.zeros(buckets.shape, np.float32)
        for rotated in self._rotations(vectors):
            signed = np.concatenate([rotated, -rotated], axis=-1)
            axis_costs = (signed.max(axis=-1, keepdims=True) - signed) ** 2
            axes = _argmin_k(axis_costs, num_probes)
            # Prune (bucket, axis) pairs: one can be in the top k only if at most k pairs rank as well on both parts.
            bucket_idx, axis_idx = np.nonzero(
                np.outer(np.arange(costs.shape[-1]) + 1, np.arange(axes.shape[-1]) + 1)
                <= num_probes
            )
            costs = (
                costs[..., bucket_idx]
                + np.take_along_axis(axis_costs, axes, -1)[..., axis_idx]
            )
            buckets = buckets[..., bucket_idx] * signed.shape[-1] + axes[..., axis_idx]
            top_k = _argmin_k(costs, num_probes)
            buckets = np.take_along_axis(buckets, top_k, -1)
            costs = np.take_along_axis(costs, top_k, -1)
        return buckets + (np.arange(self.tables)[:, None] << self.bits)

    def _rotations(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rotated coordinates used by each hash function, indexed by vector and table."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(
            np.float32
        )
        bits_per_hash = self.width.bit_length()
        for signs, remaining_bits in zip(
            self._signs, range(self.bits, 0, -bits_per_hash)
        ):
            rotated = unit_vectors.T[:, :, None]
            for sign_flips in signs:
                rotated = hadamard_transform(rotated * sign_flips[:, None, :])
            yield rotated[: 1 << min(remaining_bits, bits_per_hash) - 1].transpose(
                1, 2, 0
            )

    @cached_property
    def _signs(self) -> np.ndarray:
        shape = (
            -(-self.bits // self.width.bit_length()),
            _ROTATION_ROUNDS,
            self.width,
            self.tables,
        )
        return np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis in O(n log n) time."""
    result = values.astype(values.dtype, order="C")
    stride = 1
    while stride < len(values):
        top, bottom = result.reshape(len(values) // (2 * stride), 2, -1).transpose(
            1, 0, 2
        )
        top[:], bottom[:] = top + bottom, top - bottom
        stride *= 2
    return result / len(values) ** 0.5


def _argmin_k(costs: np.ndarray, k: int) -> np.ndarray:
    return (
        costs.argmin(axis=-1, keepdims=True)
        if k == 1
        else np.argsort(costs, kind="stable")[..., :k]
    )
