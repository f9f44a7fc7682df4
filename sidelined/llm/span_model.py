"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that finds typed spans in text.

A segmentation splits the tokens into background tokens and entities of bounded length. Its score is the sum of each
entity's span-level feature weights for its type, plus a transition weight for each pair of adjacent entities.
Background tokens score 0. Training maximizes the conditional likelihood of annotated examples.
"""

import warnings
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from sidelined.llm.span_features import (
    CLOSING,
    CONTENT,
    FEATURE_BITS,
    MAX_SPAN_TOKENS,
    OPENING,
    Tokens,
)

# Identical token windows are scored once per pass, so a pass must be long enough to contain duplicates.
_TOKENS_PER_PASS = 1 << 15


class Span(NamedTuple):
    """A typed text span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF. ``weights`` is indexed by [feature, kind] and ``transitions`` by [previous kind, next kind]."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        epochs: int = 4,
        batch_size: int = 32,
        learning_rate: float = 0.5,
    ) -> "SpanModel":
        """Fit with AdaGrad. Spans that split a token or exceed ``MAX_SPAN_TOKENS`` become background, with a warning."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        model = cls(
            kinds,
            np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32),
            np.zeros((len(kinds), len(kinds))),
        )
        batches = [
            TrainingBatch(batch_examples, kinds)
            for batch_examples in batched(examples, batch_size)
        ]
        accumulators = [
            np.full(params.shape, 0.01, np.float32)
            for params in (model.weights, model.transitions)
        ]
        for _ in range(epochs):
            for batch in batches:
                _, *gradients = batch.loss_and_gradients(model)
                updates = zip(
                    (model.weights, model.transitions),
                    accumulators,
                    (batch.used_features, ...),
                    gradients,
                )
                for params, accumulator, rows, gradient in updates:
                    accumulator[rows] += gradient**2
                    params[rows] -= (
                        learning_rate * gradient / np.sqrt(accumulator[rows])
                    )
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each entity type."""
        return sum(
            self.weights.take(column, axis=0) for column in np.moveaxis(features, -1, 0)
        )

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in each text's highest-scoring segmentation, in order.

        A candidate that cannot outscore background even with its best transitions is never needed, so it can be pruned
        while keeping the decoding exact.
        """
        tokens = Tokens.of(texts)
        segments_by_text = defaultdict(list)
        for first, end, kinds, scores in self._viable(tokens):
            columns = (tokens.text_numbers[first], end, first, kinds, scores)
            for text_index, *segment in zip(*(column.tolist() for column in columns)):
                segments_by_text[text_index].append(segment)
        return [
            [
                Span(
                    self.kinds[kind],
                    int(tokens.starts[first]),
                    int(tokens.ends[end - 1]),
                )
                for first, end, kind in self._best_path(
                    segments_by_text.get(text_index, ())
                )
            ]
            for text_index in range(len(texts))
        ]

    def _viable(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, ...]]:
        """Score all candidates for each entity type and yield the first token, end, kind and score of those not pruned.

        Features depend on token forms rather than words, so they repeat throughout a text. Each feature group is scored
        once per distinct context.
        """
        max_transition_gain = self.transitions.max(
            axis=0, initial=0
        ) + self.transitions.max(axis=1, initial=0)
        firsts = tokens.firsts

        def score_distinct_contexts(
            feature_fn: Callable, offsets: range, start: int, stop: int
        ) -> tuple[np.ndarray, np.ndarray]:
            representatives, group_ids = tokens.distinct(start, stop, offsets)
            return self.scores(feature_fn(representatives)), group_ids

        for start in firsts[::_TOKENS_PER_PASS]:
            stop = min(start + _TOKENS_PER_PASS, firsts[-1] + 1)
            opening_scores = np.take(
                *score_distinct_contexts(tokens.opening, OPENING, start, stop), axis=0
            )
            closing_scores = np.take(
                *score_distinct_contexts(
                    tokens.closing, CLOSING, start, stop + MAX_SPAN_TOKENS
                ),
                axis=0,
            )
            content_scores, group_ids = score_distinct_contexts(
                tokens.content, CONTENT, start, stop
            )
            thresholds = (
                -max_transition_gain.astype(opening_scores.dtype) - opening_scores
            )
            for last_offset in range(MAX_SPAN_TOKENS):
                partial_scores = content_scores[:, last_offset].take(group_ids, axis=0)
                partial_scores += closing_scores[
                    last_offset : last_offset + len(partial_scores)
                ]
                rows, kinds = np.divmod(
                    np.flatnonzero(partial_scores > thresholds), len(self.kinds)
                )
                first = start + rows
                scores = opening_scores[rows, kinds] + partial_scores[rows, kinds]
                is_valid = tokens.within_a_text(first, first + last_offset)
                yield first[is_valid], first[is_valid] + last_offset + 1, kinds[
                    is_valid
                ], scores[is_valid]

    def _best_path(self, segments: Sequence[Sequence]) -> list[tuple[int, int, int]]:
        """Run Viterbi over ``(end, first, kind, score)`` segments. A path is ``(score, last segment, backpointer)``."""
        transitions = self.transitions.tolist()
        paths_by_end = defaultdict(dict)
        ends, best_paths = [-1], [(0.0, None, None)]
        for end, first, kind, score in sorted(segments):
            prev_path = best_paths[bisect_left(ends, first) - 1]
            prefix_score = prev_path[0]
            for adjacent_kind, adjacent_path in paths_by_end.get(first, {}).items():
                if (
                    adjacent_score := adjacent_path[0]
                    + transitions[adjacent_kind][kind]
                ) > prefix_score:
                    prev_path = adjacent_path
                    prefix_score = adjacent_score
            path = (prefix_score + score, (first, end, kind), prev_path)
            if kind not in paths_by_end[end] or path[0] > paths_by_end[end][kind][0]:
                paths_by_end[end][kind] = path
            if path[0] > best_paths[-1][0]:
                ends.append(end)
                best_paths.append(path)

        best_segments, (_, segment, prev_path) = [], best_paths[-1]
        while segment:
            best_segments.append(segment)
            _, segment, prev_path = prev_path
        return best_segments[::-1]


class TrainingBatch:
    """Annotated examples, laid out so that the forward-backward algorithm is vectorized across the batch."""

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]):
        tokens = Tokens.of([text for text, _ in examples])
        first, length, self._features = tokens.candidates()
        self.used_features, self._feature_places = np.unique(
            self._features.ravel(), return_inverse=True
        )

        text_indices = tokens.text_numbers[first]
        padding_indices = np.where(tokens.text_numbers < 0, np.arange(len(tokens)), 0)
        position = first - np.maximum.accumulate(padding_indices)[first] - 1
        self._cells = (position, length - 1, text_indices)
        self._shape = (
            (position + length).max(initial=0),
            MAX_SPAN_TOKENS,
            len(examples),
            len(kinds),
        )

        self._marked = np.zeros((len(first), len(kinds)))
        starts = tokens.starts[first]
        ends = tokens.ends[first + length - 1]
        for text_index, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                is_match = (
                    (text_indices == text_index) & (starts == start) & (ends == end)
                )
                if not is_match.any():
                    warnings.warn(
                        f"a {kind} span is not 1 to {MAX_SPAN_TOKENS} whole tokens, so it counts as background"
                    )
                self._marked[is_match, kinds.index(kind)] = 1
        is_gold = self._marked.any(axis=1)
        adjacency = (first + length)[is_gold, None] == first[is_gold]
        self._marked_transitions = (
            self._marked[is_gold].T @ adjacency @ self._marked[is_gold]
        )

    def loss_and_gradients(
        self, model: SpanModel
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its gradients for the ``used_features`` weights and the transitions."""
        num_steps, _, num_examples, num_kinds = self._shape
        potentials = np.zeros(self._shape)
        scores = model.scores(self._features).astype(float)
        potentials[self._cells] = np.exp(scores)
        transition_potentials = np.vstack(
            [np.ones(num_kinds), np.exp(model.transitions)]
        )

        # State 0 is background. ``incoming`` and ``outgoing`` sum the path weights before and after an entity's start.
        forward, backward = np.zeros(
            (2, num_steps + MAX_SPAN_TOKENS + 1, num_examples, num_kinds + 1)
        )
        incoming, outgoing = np.zeros((2, num_steps, num_examples, num_kinds))
        # Normalize each step by ``scale``, or the sums over the segmentations of a long example would overflow.
        scale = np.ones((num_steps + MAX_SPAN_TOKENS, num_examples, 1))
        forward[0, :, 0] = backward[num_steps] = 1
        for step in range(num_steps):
            incoming[step] = forward[step] @ transition_potentials
            forward[step + 1, :, 0] = forward[step].sum(axis=1)
            forward[step + 1 : step + 1 + MAX_SPAN_TOKENS, :, 1:] += (
                incoming[step] * potentials[step]
            )
            scale[step] = forward[step + 1].sum(axis=1, keepdims=True)
            forward[step + 1 : step + 1 + MAX_SPAN_TOKENS] /= scale[step]
        for step in reversed(range(num_steps)):
            potentials[step] /= np.cumprod(scale[step : step + MAX_SPAN_TOKENS], axis=0)
            outgoing[step] = (
                potentials[step]
                * backward[step + 1 : step + 1 + MAX_SPAN_TOKENS, :, 1:]
            ).sum(axis=0)
            backward[step] = (
                backward[step + 1, :, :1] / scale[step]
                + outgoing[step] @ transition_potentials.T
            )

        position, last_offset, text_index = self._cells
        marginals = (
            incoming[position, text_index]
            * potentials[self._cells]
            * backward[position + last_offset + 1, text_index, 1:]
        )
        errors = marginals - self._marked
        weight_gradients = np.zeros((len(self.used_features), num_kinds))
        for kind in range(num_kinds):
            weight_gradients[:, kind] = np.bincount(
                self._feature_places, errors[:, kind].repeat(self._features.shape[1])
            )
        expected_transitions = (
            np.einsum("sei,sej->ij", forward[:num_steps, :, 1:], outgoing)
            * transition_potentials[1:]
        )

        gold_score = scores[self._marked > 0].sum()
        loss = (
            np.log(scale).sum()
            - gold_score
            - (self._marked_transitions * model.transitions).sum()
        )
        return loss, weight_gradients, expected_transitions - self._marked_transitions
