"""Elias-Fano encoding: store n sorted integers below u in about n * (2 + log2(u / n)) bits, with random access.

The low bits of each value are bit-packed. The high bits are unary-coded: the i-th value sets bit ``high + i`` of a bit
vector. Reading the i-th value is therefore a *select* query for the i-th set bit. The position of every
``SAMPLE_STEP``-th set bit is stored, and the query scans forward from the preceding sample with one popcount per word.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_STEP = 128

# The bit vector uses up to three bits per value, and sampled positions in it must fit in 32 bits.
MAX_VALUES = 1 << 30

_HEADER = struct.Struct("<IIII")


@dataclass(frozen=True)
class EliasFano:
    """A compressed non-decreasing sequence of unsigned 64-bit integers."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence."""
        values, count = np.asarray(values, np.uint64), len(values)
        if count > MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(f"expected at most {MAX_VALUES} values in ascending order")
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8), 1, low_bits, "little"
        )
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        unary = np.zeros(positions[-1] + 1 if count else 0, np.uint8)
        unary[positions] = 1
        return cls(
            count,
            low_bits,
            _pack_bits(bits.ravel()),
            _pack_bits(unary),
            positions[::SAMPLE_STEP].astype("<u4"),
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        high = (self._set_bits(ranks) - ranks).astype(np.uint64)
        word_idx, shift = np.divmod(ranks * self.low_bits, 64)
        shift = shift.astype(np.uint64)
        next_word = self.lows.take(word_idx + 1, mode="clip")
        low = self.lows[word_idx] >> shift | next_word << 1 << 63 - shift
        return high << self.low_bits | low & (1 << self.low_bits) - 1

    def to_bytes(self) -> bytes:
        """Serialize the sequence to bytes."""
        header = _HEADER.pack(
            self.count, self.low_bits, len(self.lows), len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Load a serialized sequence without copying or decoding its values."""
        count, low_bits, num_low_words, num_high_words = _HEADER.unpack_from(data)
        words = np.frombuffer(data, "<u8", num_low_words + num_high_words, _HEADER.size)
        samples = np.frombuffer(data, "<u4", offset=_HEADER.size + words.nbytes)
        return cls(
            count, low_bits, words[:num_low_words], words[num_low_words:], samples
        )

    def _set_bits(self, ranks: np.ndarray) -> np.ndarray:
        sample_idx, remaining = np.divmod(ranks, SAMPLE_STEP)
        word_idx, shift = np.divmod(self.samples[sample_idx].astype(np.int64), 64)
        word = (
            self.highs[word_idx] >> shift.astype(np.uint64) << shift.astype(np.uint64)
        )
        while (
            should_advance := remaining >= (popcount := np.bitwise_count(word))
        ).any():
            remaining = remaining - popcount * should_advance
            word_idx = word_idx + should_advance
            word = np.where(should_advance, self.highs[word_idx], word)
        bits = np.unpackbits(
            word.astype("<u8").view(np.uint8).reshape(len(word), 8),
            1,
            bitorder="little",
        )
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.uint8) > remaining[:, None]
        ).argmax(axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, always returning at least one word."""
    return np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(
        "<u8"
    )
