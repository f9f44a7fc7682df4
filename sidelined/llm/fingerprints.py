"""Lempel-Ziv phrase fingerprints, based on Raff and Nicholas, "An Alternative to NCD for Large Sequences" (2017).

LZ78 splits a text into phrases, each the shortest substring not yet in its dictionary. Texts that compress well
together share many phrases, so the Jaccard similarity of their phrase sets is a much cheaper proxy for compression
distance. A fingerprint is a bottom-k MinHash signature of the phrase set, which is enough to estimate that similarity.
It is serialized as base64-encoded big-endian 32-bit integers in ascending order.
"""

import base64
from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from sidelined.llm.frames import to_valid_text, with_arrow_columns

# Hashes per fingerprint. The standard error of a similarity estimate is at most 0.5 / sqrt(SIGNATURE_SIZE).
SIGNATURE_SIZE = 256


def with_fingerprints(
    df: DataFrame,
    text_col: str = "text",
    others: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add a ``fingerprint`` of each full text and optionally compare it with other text columns in the same row.

    ``others`` maps names to text columns. Each entry adds ``<name>_fingerprint`` and the similarity ``near_<name>``.
    Signatures are cached per batch slice, so a text repeated across columns or nearby rows is usually parsed once.

    Identical texts have identical fingerprints. Null is treated as an empty string and has an empty fingerprint. All
    rows are preserved, including duplicates, and added columns overwrite existing columns of the same name.
    """
    others = dict(others or {})
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"{name}_fingerprint string, near_{name} double" for name in others),
        ]
    )

    def compute_fingerprints(*text_arrays: pa.Array) -> list:
        get_signature = cache(lambda text: compute_signature(text, size))
        base_signatures, *other_signatures = (
            [get_signature(text) for text in array.to_pylist()] for array in text_arrays
        )
        columns = [list(map(_encode_signature, base_signatures))]
        for signatures in other_signatures:
            columns += [
                list(map(_encode_signature, signatures)),
                [likeness(*pair, size) for pair in zip(base_signatures, signatures)],
            ]
        return columns

    return with_arrow_columns(
        df,
        [to_valid_text(name) for name in (text_col, *others.values())],
        schema,
        lambda: compute_fingerprints,
    )


def with_fingerprint_similarity(
    df: DataFrame, left_col: str, right_col: str, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add ``likeness``, the similarity (0 to 1) of two serialized fingerprint columns. Null is treated as empty text."""

    def compute_similarity(*columns: pa.Array) -> list:
        signatures = (map(_decode_signature, column.to_pylist()) for column in columns)
        return [[likeness(*pair, size) for pair in zip(*signatures)]]

    return with_arrow_columns(
        df,
        [to_valid_text(left_col), to_valid_text(right_col)],
        "likeness double",
        lambda: compute_similarity,
    )


def lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 phrase dictionary of a text."""
    seen, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def compute_signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the ``size`` smallest phrase hashes of a text in ascending order."""
    return np.sort(
        np.fromiter(
            set(map(xxh32_intdigest, map(str.encode, lz78_phrases(text)))), np.uint32
        )
    )[:size]


def likeness(left: np.ndarray, right: np.ndarray, size: int = SIGNATURE_SIZE) -> float:
    """Estimate Jaccard similarity as the fraction of the union's ``size`` smallest hashes found in both signatures.

    Two empty signatures have a similarity of 1.
    """
    merged = np.sort(np.concatenate([left, right]))
    duplicate_idx = np.flatnonzero(merged[1:] == merged[:-1])
    sample_size = min(len(merged) - len(duplicate_idx), size)
    return (
        np.count_nonzero(duplicate_idx - np.arange(len(duplicate_idx)) < size)
        / sample_size
        if sample_size
        else 1.0
    )


def _encode_signature(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u4").tobytes()).decode()


def _decode_signature(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u4")
