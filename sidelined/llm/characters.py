"""Unicode code point arrays and lookup tables for character classification."""

import sys
from functools import cache

import numpy as np

CHARACTER_CLASSES = ("capital", "letter", "digit", "space", "punctuation", "symbol")

# Common sentence punctuation. Any other character that is not a letter, digit or whitespace is classed as a symbol.
_PUNCTUATION = ".,;:'\"-’“”、。，"


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to the index of its first matching class in ``CHARACTER_CLASSES``."""
    all_chars = _all_unicode_characters()
    predicates = [
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
        np.strings.isspace,
    ]
    masks = [
        *(predicate(all_chars) for predicate in predicates),
        np.isin(all_chars, list(_PUNCTUATION)),
    ]
    return np.select(masks, range(len(masks)), len(masks)).astype(np.uint8)


@cache
def small_letters() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    letters = np.flatnonzero(np.strings.isalpha(_all_unicode_characters()))
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _all_unicode_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
