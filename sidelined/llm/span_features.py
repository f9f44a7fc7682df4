"""Candidate span generation and span-level feature extraction for the span model.

Every span of up to ``MAX_SPAN_TOKENS`` tokens within a text is a candidate. Its features fall into three groups:
opening (left boundary), closing (right boundary) and content (all tokens in the span).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa

MAX_SPAN_TOKENS = 12
CONTEXT_TOKENS = 4
FEATURE_BITS = 17

# Token offsets used by each feature group, relative to the span's first token (or its last token, for CLOSING).
OPENING = range(-CONTEXT_TOKENS, 1)
CLOSING = range(3)
CONTENT = range(MAX_SPAN_TOKENS)

# Features represent these words by their cue group. All other tokens are represented only by their shape.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme madame monsieur sr sra señor señora",
    "naming": "name named dear signed regards sincerely patient customer nom nombre",
    "given": "ahmed alice ana andrea anna carlos carmen david elena emma fatima hans james jean john jose juan julia "
    "laura linda luis maria marie mary michael mohammed paul peter pierre robert sarah sofia sophie thomas wei",
    "phone": "phone tel telephone mobile cell call fax telefon téléphone teléfono",
    "birth": "born birth birthday dob geboren né née nacido nacida",
    "identity": "ssn passport reisepass passeport pasaporte",
    "secret": "token key apikey secret password passwd bearer",
    "street": "street st avenue ave road rd lane drive boulevard straße rue calle",
    "month": "january february march april may june july august september october november december",
    "domain": "com org net edu gov info io",
    "at": "at",
    "dot": "dot",
}

_CUE_GROUP_BY_WORD = {
    word: group for group, words in CUE_WORDS.items() for word in words.split()
}
_BIT_BY_MARKER = {
    marker: 1 << index for index, marker in enumerate([*CUE_WORDS, "@", "\n", "word"])
}

_TOKEN_PATTERN = re.compile(r"([^\W_]+|[\S\n])")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, concatenated into one sequence and separated by padding with text index -1.

    ``traits`` has one row each for the shapes, cue bits, digit counts, and the Luhn sums of the digits when followed by
    an even and an odd number of digits. Tokens with identical attributes share a form id, which is their column index
    in ``traits``. A token is ``joined`` if it follows the previous token without a gap.
    """

    text_numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joined: np.ndarray
    forms: np.ndarray
    traits: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        """Tokenize each text in full."""
        padding = np.array([[-1], [-1], [-2]])
        parts, tokens = [padding.repeat(CONTEXT_TOKENS, axis=1)], [
            "\n"
        ] * CONTEXT_TOKENS
        for text_index, text in enumerate(texts):
            pieces = _TOKEN_PATTERN.split(text)
            offsets = np.fromiter(map(len, pieces), np.int64, len(pieces)).cumsum()
            parts += [
                np.array(
                    [
                        np.full(len(pieces) // 2, text_index),
                        offsets[:-1:2],
                        offsets[1::2],
                    ]
                ),
                parts[0],
            ]
            tokens += pieces[1::2] + ["\n"] * CONTEXT_TOKENS
        text_indices, starts, ends = np.concatenate(
            [*parts, padding.repeat(MAX_SPAN_TOKENS, axis=1)], axis=1
        )
        tokens += ["\n"] * MAX_SPAN_TOKENS
        form_by_traits = {}
        form_by_token = {
            token: form_by_traits.setdefault(
                _token_attributes(_canonicalize_token(token)), len(form_by_traits)
            )
            for token in dict.fromkeys(tokens)
        }
        forms = np.fromiter(map(form_by_token.get, tokens), np.int64, len(tokens))
        joined = np.append(False, starts[1:] == ends[:-1])
        return cls(
            text_indices,
            starts,
            ends,
            joined,
            forms,
            np.array(list(form_by_traits), np.uint64).T,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def firsts(self) -> np.ndarray:
        """The token indices, excluding the padding at both ends of the sequence."""
        return np.arange(CONTEXT_TOKENS, len(self) - MAX_SPAN_TOKENS - CONTEXT_TOKENS)

    def within_a_text(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a mask of the spans that contain no padding and are therefore valid candidates."""
        return (self.text_numbers[first] >= 0) & (
            self.text_numbers[first] == self.text_numbers[last]
        )

    def candidates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first token index, length and row of feature indices for every candidate span."""
        firsts = self.firsts
        rows, last_offset = np.nonzero(
            self.within_a_text(
                firsts[:, None], firsts[:, None] + np.arange(MAX_SPAN_TOKENS)
            )
        )
        first = firsts[rows]
        feature_groups = (
            self.opening(first),
            self.closing(first + last_offset),
            self.content(firsts)[rows, last_offset],
        )
        return first, last_offset + 1, np.hstack(feature_groups)

    def opening(self, first: np.ndarray) -> np.ndarray:
        """Return the features shared by all spans with a given first token, using the ``OPENING`` offsets."""
        shape = self._shapes(first)
        prev_shape = self._shapes(first - 1)
        joined = self.joined[first]
        cues = [
            self.traits[1][self.forms[first - lag]]
            for lag in range(1, CONTEXT_TOKENS + 1)
        ]
        context_cues = np.bitwise_or.reduce(cues)
        # An alphabetic secret looks like any word. Only the tokens between it and its cue, such as "=", identify it.
        cue_path = np.zeros(len(first), np.uint64)
        for lag in range(CONTEXT_TOKENS, 0, -1):
            cue_path = np.where(
                cues[lag - 1] & _BIT_BY_MARKER["secret"],
                1,
                _hash_values(cue_path, self._shapes(first - lag)) * (cue_path > 0),
            )
        return _to_feature_indices(
            "opening",
            (shape,),
            (prev_shape, joined),
            (prev_shape * joined, joined & self.joined[first - 1]),
            *(
                (context_cues & _BIT_BY_MARKER[group],)
                for group in ("naming", "phone", "birth", "identity", "secret")
            ),
            ((cues[0] | cues[1]) & _BIT_BY_MARKER["title"],),
            (cue_path,),
            (cue_path, shape * (cue_path > 0)),
        )

    def closing(self, last: np.ndarray) -> np.ndarray:
        """Return the features shared by all spans with a given last token, using the ``CLOSING`` offsets."""
        shape = self._shapes(last)
        next_shape = self._shapes(last + 1)
        joined = self.joined[last + 1]
        return _to_feature_indices(
            "closing",
            (shape,),
            (next_shape, joined),
            (next_shape * joined, joined & self.joined[last + 2]),
        )

    def content(self, first: np.ndarray) -> np.ndarray:
        """Return the content features for spans of each length from a first token, using the ``CONTENT`` offsets."""
        offsets = np.arange(MAX_SPAN_TOKENS)
        token_indices = first[:, None] + offsets
        shapes, cues, digit_counts, even_sums, odd_sums = self.traits.take(
            self.forms[token_indices], axis=1
        )
        shape_hash = np.cumsum(
            _hash_values(offsets, shapes, self.joined[token_indices] & (offsets > 0)),
            axis=1,
        )

        total_digits = np.cumsum(digit_counts, axis=1)
        luhn_sums = [
            np.cumsum(np.where(total_digits & 1 == parity, even_sums, odd_sums), axis=1)
            for parity in (0, 1)
        ]
        passes_luhn = (
            np.where(total_digits & 1, luhn_sums[1], luhn_sums[0]) % 10 == 0
        ) & (total_digits > 12)
        return _to_feature_indices(
            "content",
            (offsets + 1,),
            (shape_hash,),
            (np.minimum(total_digits, 24), passes_luhn),
            (passes_luhn,),
            (np.bitwise_or.accumulate(cues, axis=1),),
            (shapes[:, :1], shapes),
        )

    def distinct(
        self, start: int, stop: int, offsets: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group a token range by its context at ``offsets``. Return one token per group and each token's group id."""
        window = slice(start + offsets[0], stop + offsets[-1])
        token_codes = 2 * self.forms[window] + self.joined[window]
        keys = _hash_values(
            *(
                token_codes[index : index + stop - start]
                for index in range(len(offsets))
            )
        )
        group_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        representatives = np.empty(group_ids.max() + 1, np.intp)
        representatives[group_ids] = np.arange(start, stop)
        return representatives, group_ids

    def _shapes(self, token_indices: np.ndarray) -> np.ndarray:
        return self.traits[0][self.forms[token_indices]]


def luhn_sum(digits: str) -> int:
    """Sum the digits, with every second digit from the right doubled and then replaced by its digit sum."""
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )


def _canonicalize_token(token: str) -> str:
    """Map plain words to a placeholder with the same attributes, so a large vocabulary does not thrash the cache."""
    if token.isalpha() and token.lower() not in _CUE_GROUP_BY_WORD:
        return "Plain" if token.istitle() else "plain"
    return token


@lru_cache(maxsize=1 << 16)
def _token_attributes(token: str) -> tuple[int, ...]:
    digits = re.sub("[^0-9]", "", token)
    cue_group = _CUE_GROUP_BY_WORD.get(token.lower())
    if token == digits:
        shape = f"digits {min(len(token), 20)}"
    elif digits:
        shape = f"mixed {min(len(token).bit_length(), 5)} {len(token) - len(digits) <= 2 and token[0].isupper()}"
    elif token.isalnum():
        shape = (
            f"{cue_group} {token.istitle()}"
            if cue_group in (None, "given")
            else cue_group
        )
    else:
        shape = token
    cue_bit = _BIT_BY_MARKER.get(
        cue_group or ("word" if token.isalpha() and not token.istitle() else token), 0
    )
    luhn_digits = digits if len(digits) < 20 else ""
    return (
        crc32(shape.encode()),
        cue_bit,
        len(digits),
        luhn_sum(luhn_digits),
        luhn_sum(luhn_digits + "0"),
    )


def _to_feature_indices(namespace: str, *features: tuple) -> np.ndarray:
    hashes = [
        _hash_values(crc32(namespace.encode()), template_id, *values)
        for template_id, values in enumerate(features)
    ]
    return (
        np.stack(np.broadcast_arrays(*hashes), axis=-1) >> 64 - FEATURE_BITS
    ).astype(np.int32)


def _hash_values(*values: int | np.ndarray) -> np.ndarray:
    state = np.ones(1, np.uint64)
    for value in values:
        state = (state + np.asarray(value).astype(np.uint64)) * _HASH_MULTIPLIER
        state ^= state >> 29
    return state
