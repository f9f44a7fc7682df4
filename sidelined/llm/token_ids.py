"""Encode text as token ids with the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sidelined.llm.frames import to_list_array
from sidelined.llm.segments import SegmentEncoder

# Size limit for each Python worker's cache of words and their token ids.
REMEMBERED_BYTES = 1 << 26

_SEGMENTS_PER_CALL = 256

# Bit flags for the byte classes that determine where a text can be split.
_SPACE, _ALPHANUMERIC, _MARK = 1, 2, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \n")] = _SPACE
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK


class TokenEncoder:
    """Encodes full texts without adding special tokens. Special-token strings in the input are treated as plain text.

    With a byte-level BPE tokenizer, a text's token ids are the concatenated ids of its words. Each distinct word is
    then tokenized only once, which is several times faster and produces the same ids.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")
        can_split = _splits_at_spaces(json.loads(definition))
        self._by_word = (
            SegmentEncoder(_word_starts, self._encode_words, REMEMBERED_BYTES)
            if can_split
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._by_word:
            return self._by_word(texts)
        return pa.array(
            [self._ids([text]) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, then split the ids per word by aligning cumulative token and word byte lengths."""
        ids = np.concatenate(
            [self._ids(batch) for batch in batched(words, _SEGMENTS_PER_CALL)]
        )
        word_ends = np.cumsum(pc.binary_length(pa.array(words, pa.large_string())))
        return to_list_array(
            ids,
            np.diff(
                np.cumsum(self._token_bytes[ids]).searchsorted(word_ends), prepend=-1
            ),
        )

    def _ids(self, segments: Sequence[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [list(segments)], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TokenEncoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return TokenEncoder(definition)


def _word_starts(text: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer always splits, regardless of the wider context.

    These are: whitespace after non-whitespace, punctuation after a letter or digit, and the byte after a lone newline.
    """
    classes = _BYTE_CLASSES[text]
    is_start = np.zeros(len(text), bool)
    non_space = classes > _SPACE
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    non_space[1:] |= (text[:-1] >= 0xC3) & (text[:-1] <= 0xDF)
    is_start[1:] = (classes[1:] == _SPACE) & non_space[:-1] | (classes[1:] == _MARK) & (
        classes[:-1] == _ALPHANUMERIC
    )
    is_start[1:] |= is_start[:-1] & (text[:-1] == ord("\n")) & non_space[1:]
    return is_start


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        tuple(map(pre_tokenizer.get, ("type", "use_regex", "add_prefix_space")))
        == ("ByteLevel", True, False)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
    )
