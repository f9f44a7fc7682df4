"""Task-local part of a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A text has an eight-digit label in each tree. Each digit is one byte of a different MinHash, so two texts agree on a
digit with probability at least their Jaccard similarity. A label is packed into a 64-bit integer, so a sorted array of
labels acts as a trie: the leaves under any node are contiguous. The search starts at a text's leaf in every tree and
ascends one digit at a time, until the collision probability with any given match reaches the target recall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

LABEL_DIGITS = 8

# Approximate limit on the number of elements in a temporary array.
_CELLS = 1 << 20
_HASH_BATCH_SIZE = 256

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio, which is odd and has well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LSHForest:
    """MinHash LSH forest with a similarity threshold and a target recall.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``threshold``. A shingle is an n-gram
    of ``words`` lowercased, whitespace-separated words. Even a pair exactly at the threshold is found with probability
    at least ``recall``. More ``trees``, up to 63, achieve that with longer prefixes, and so with fewer false positives.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self):
        if not (self.words > 0 and 0 < self.threshold <= 1 and 0 < self.trees < 64):
            raise ValueError(
                "a forest needs words > 0, a threshold above 0 and up to 1, and 1 to 63 trees"
            )
        if self.chance_to_meet(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold"
            )

    def chance_to_meet(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that two texts share a prefix of ``depth`` digits in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def root_depth(self) -> int:
        """The shortest prefix length any text can require. Subtrees at this depth can be searched independently."""
        depths = range(LABEL_DIGITS, 0, -1)
        return next(
            depth
            for depth in depths
            if self.chance_to_meet(self.threshold, depth) >= self.recall
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes: one if it is shorter than a shingle, none if blank."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
        )
        width = min(self.words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 29
        hashes.sort()
        return hashes[_run_starts(hashes)]

    def labels(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a text's MinHash label for each tree."""
        keys = (shingles >> 32).astype(np.uint32)[:, None] | 1
        minhashes = np.full(self.trees * LABEL_DIGITS, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(keys), _HASH_BATCH_SIZE):
            np.minimum(
                minhashes,
                (keys[start : start + _HASH_BATCH_SIZE] * self._permutations).min(
                    axis=0
                ),
                out=minhashes,
            )
        return (minhashes * _HASH_MULTIPLIER >> 56).astype(np.uint8).view("<u8")

    def candidates(self, labels: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the candidate pairs as an upper triangular boolean matrix. ``labels`` has one column per tree."""
        min_similarities = np.array(
            [_min_edge_similarity(size, self.threshold) for size in sizes.tolist()]
        )
        is_candidate = np.zeros((len(labels), len(labels)), bool)
        trees_per_batch = max(_CELLS // is_candidate.size, 1)
        for tree in range(0, labels.shape[1], trees_per_batch):
            self._climb(
                labels[:, tree : tree + trees_per_batch].T,
                min_similarities,
                is_candidate,
            )
        return np.triu(is_candidate | is_candidate.T)

    def _climb(
        self, labels: np.ndarray, min_similarities: np.ndarray, is_candidate: np.ndarray
    ) -> None:
        """Traverse the given trees bottom-up in lockstep, pairing each leaf with the later leaves under its node."""
        tries = np.sort(labels)
        leaves = np.argsort(labels).ravel()
        prev_ends = np.arange(1, len(leaves) + 1)
        is_active = np.ones(len(min_similarities), bool)
        depth = LABEL_DIGITS
        while is_active.any():
            starts = _run_starts(tries >> 8 * (LABEL_DIGITS - depth)).ravel()
            node_ends = np.append(np.flatnonzero(starts), len(leaves))[
                np.cumsum(starts)
            ]
            pair_counts = (node_ends - prev_ends) * is_active[leaves]
            neighbours = leaves[
                np.repeat(node_ends - np.cumsum(pair_counts), pair_counts)
                + np.arange(pair_counts.sum())
            ]
            neighbour_is_active = is_active[neighbours]
            is_candidate[
                np.repeat(leaves, pair_counts)[neighbour_is_active],
                neighbours[neighbour_is_active],
            ] = True
            is_active &= self.chance_to_meet(min_similarities, depth) < self.recall
            prev_ends, depth = node_ends, depth - 1

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.trees * LABEL_DIGITS, dtype=np.uint32
            )
            | 1
        )


def longest_prefix_trees(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each pair of texts, the tree in which their labels have the longest common prefix."""
    batch_size = _CELLS // labels.shape[1]
    trees = np.empty(len(left), np.int64)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        trees[batch] = (labels[left[batch]] ^ labels[right[batch]]).argmin(axis=1)
    return trees


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes as an incidence matrix product over shingles found in multiple sets."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    starts = _run_starts(shingles[order])
    is_repeated = ~(starts & np.append(starts[1:], True))
    row_indices = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        order[is_repeated]
    ]
    col_indices = np.cumsum(starts[is_repeated]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    batch_size = max(_CELLS // len(sets), 1)
    num_cols = np.count_nonzero(starts & is_repeated)
    for offset in range(0, num_cols, batch_size):
        batch = slice(*np.searchsorted(col_indices, [offset, offset + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, num_cols - offset)), np.float32
        )
        incidence[row_indices[batch], col_indices[batch] - offset] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes


@lru_cache(maxsize=1 << 16)
def _min_edge_similarity(size: int, threshold: float) -> float:
    """Return the minimum similarity of a match for a set of this size, which can exceed the threshold if it is small."""
    intersection_sizes = np.arange(max(math.ceil(threshold * size - 1e-9), 1), size + 1)
    return max(
        (intersection_sizes / np.floor(intersection_sizes / threshold + 1e-9)).min(),
        threshold,
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    starts = np.ones(sorted_values.shape, bool)
    starts[..., 1:] = sorted_values[..., 1:] != sorted_values[..., :-1]
    return starts
