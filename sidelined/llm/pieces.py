"""SentencePiece encoding and decoding, using a Viterbi pass driven by an Aho-Corasick automaton.

The automaton scans each word once. At each position, its output links list all pieces that end there, and each match
relaxes the best score for that position. This avoids building a lattice or repeating any search.

That is all a unigram model needs. A BPE model's scores are merge ranks, so its segmentation does not maximize their
sum. It is, however, the only segmentation in which every pair of adjacent pieces is unchanged when re-encoded in
isolation. For BPE models, the same pass therefore rejects transitions between any other pairs. In both cases the ids
match the model's reference encoding.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from io import BytesIO
from itertools import pairwise
from operator import eq, itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sidelined.llm.frames import (
    Kernel,
    to_list_array,
    to_valid_text,
    with_arrow_columns,
)
from sidelined.llm.segments import SegmentEncoder

SPACE_MARKER = "▁"

# Cache limits per Python worker: bytes in the word-to-ids cache, and entries in the BPE pair compatibility cache.
REMEMBERED_BYTES = 1 << 24
REMEMBERED_NEIGHBOURS = 1 << 19

_BATCH_BYTES = 1 << 20
_UNKNOWN_PENALTY = 10.0
_NO_PIECE_ID = -1

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2


def with_piece_ids(df: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Tokenize each text in full, adding ``piece_ids``, the token count ``n_pieces`` and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text. It is false if normalization changes the text, or if
    the text contains a literal ▁, which decodes as a space. Null text is treated as empty and has no ids. Ties between
    segmentations go to the longer final piece. All rows are kept, including duplicates, and existing columns with the
    same names are replaced. The model file is only needed on the driver.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def create_kernel() -> Kernel:
        tokenizer = _get_cached_model(broadcast_model.value)

        def encode(texts: pa.Array) -> list:
            ids = tokenizer.encode(texts)
            return [
                ids,
                ids.value_lengths(),
                list(map(eq, tokenizer.decode(ids), texts.to_pylist())),
            ]

        return encode

    schema = "piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return with_arrow_columns(
        df, [to_valid_text(text_col)], schema, create_kernel, _BATCH_BYTES
    )


def with_decoded_text(
    df: DataFrame, model_file: str, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of ids into a ``decoded_text`` column.

    A null list decodes to null and an empty list to an empty string. Control ids are skipped, and null or
    out-of-vocabulary ids are treated as the unknown piece. Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def create_kernel() -> Kernel:
        tokenizer = _get_cached_model(broadcast_model.value)
        return lambda id_lists: [tokenizer.decode(id_lists)]

    return with_arrow_columns(
        df, [F.col(ids_col).cast("array<bigint>")], "decoded_text string", create_kernel
    )


class PieceModel:
    """A unigram or BPE tokenizer. The SentencePiece library is used only for the vocabulary and text normalization."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._by_merges = _parse_model_type(model) == _BPE
        self._names = processor.id_to_piece(list(range(len(processor))))
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        surfaces = []
        for piece_id, piece in enumerate(self._names):
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    self._scores[piece] = processor.get_score(piece_id)
                    self._automaton.add_word(
                        piece, (piece_id, len(piece), self._scores[piece])
                    )
        self._automaton.make_automaton()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._prefix = processor.normalize("a").removesuffix("a")
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in self._scores if len(piece) == 1}
        self._neighbours: dict[int, bool] = {}

        # Two characters that are adjacent in no piece force a boundary, so each side can be segmented independently.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            self._apart[pair] = False
        self._by_word = SegmentEncoder(
            self._word_starts, self._segment_words, REMEMBERED_BYTES
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, segmenting each distinct word only once."""
        ids = self._by_word(
            pa.array(map(self._library.normalize, texts.to_pylist()), pa.large_string())
        )
        if self._byte_ids:
            return ids
        rows = (row.values.to_numpy() for row in ids)
        unk_id = self._library.unk_id()
        return pa.array(
            [
                row[(row != unk_id) | (np.diff(row, prepend=_NO_PIECE_ID) != 0)]
                for row in rows
            ],
            ids.type,
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(_NO_PIECE_ID).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._names)), ids, self._library.unk_id())
        )
        lengths = pc.list_value_length(id_lists)
        joined = pc.binary_join(
            to_list_array(surfaces, lengths.fill_null(0)),
            pa.scalar(b"", pa.large_binary()),
        )
        return [
            (
                None
                if length is None
                else encoded.decode(errors="replace")
                .removeprefix(self._prefix)
                .replace(SPACE_MARKER, " ")
            )
            for encoded, length in zip(joined.to_pylist(), lengths.to_pylist())
        ]

    def segment(self, word: str) -> list[int]:
        """Return the piece ids on the Viterbi path through normalized text."""
        best_scores = [0.0] + [-math.inf] * len(word)
        last_ids = [_NO_PIECE_ID] * (len(word) + 1)
        is_bpe = self._by_merges
        pair_cache = self._neighbours
        for end, (piece_id, length, score) in self._matches(word):
            end += 1
            if is_bpe:
                # At most one valid piece can end at each position.
                if last_ids[end] != _NO_PIECE_ID:
                    continue
                is_compatible = pair_cache.get(last_ids[end - length] << 32 | piece_id)
                if not (
                    self._stay_apart(last_ids[end - length], piece_id)
                    if is_compatible is None
                    else is_compatible
                ):
                    continue
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], last_ids[end] = path_score, piece_id

        ids, end = [], len(word)
        while end:
            piece_id = last_ids[end]
            if piece_id != _NO_PIECE_ID:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                ]
            else:
                ids.append(self._library.unk_id())
            end -= 1 if piece_id == _NO_PIECE_ID else len(self._names[piece_id])
        return ids[::-1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, int, float]]]:
        """Iterate over piece matches by end position, with a placeholder for each out-of-vocabulary character."""
        if self._alphabet.issuperset(word):
            return self._automaton.iter(word)
        placeholder = (_NO_PIECE_ID, 1, self._unknown_score)
        unknown_matches = (
            (end, placeholder)
            for end, character in enumerate(word)
            if character not in self._scores
        )
        return merge(self._automaton.iter(word), unknown_matches, key=itemgetter(0))

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Check whether BPE over two pieces' characters (best rank first, then leftmost) reproduces the same pair."""
        expected = [
            self._names[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != _NO_PIECE_ID
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(self._neighbours) >= REMEMBERED_NEIGHBOURS:
            self._neighbours.clear()
        return self._neighbours.setdefault(
            left_id << 32 | right_id, symbols == expected
        )

    def _word_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        return np.append(True, self._apart[text_bytes[:-1], text_bytes[1:]])

    def _segment_words(self, words: list[str]) -> pa.ListArray:
        return pa.array(map(self.segment, words), pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _get_cached_model(model: bytes) -> PieceModel:
    """Return the per-process model instance, so that its word cache is reused across tasks."""
    return PieceModel(model)


def _parse_model_type(model: bytes) -> int:
    model_type = _UNIGRAM
    for field_number, value in _fields(model):
        if field_number == _TRAINER_SPEC:
            model_type = dict(_fields(value)).get(_MODEL_TYPE, model_type)
        elif (
            field_number == _PIECES
            and dict(_fields(value)).get(_PIECE_TYPE) == _USER_DEFINED
        ):
            raise ValueError("models with user-defined pieces are not supported")
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model_type


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
