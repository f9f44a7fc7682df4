"""Batch text encoding that encodes each distinct segment (roughly a word) only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sidelined.llm.frames import to_list_array


class SegmentEncoder:
    """Encodes texts as lists of token ids, for tokenizers whose output is the concatenation of each segment's ids.

    Args:
        find_boundaries: Returns a mask of the bytes in UTF-8 text at which a segment may start.
        encode: Returns the list of token ids for each segment.
        max_cache_bytes: Approximate size limit for the segments and token ids cached between calls.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], pa.ListArray],
        max_cache_bytes: int,
    ):
        self._find_cuts = find_boundaries
        self._encode = encode
        self._remembered_bytes = max_cache_bytes
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = pa.concat_arrays(
            [texts.cast(pa.large_string()), pa.array([" "], pa.large_string())]
        )
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts))
        is_boundary = self._find_cuts(
            np.frombuffer(data_buffer, np.uint8, text_offsets[-1] + 1)
        )
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), data_buffer
        ).dictionary_encode()
        token_ids = self._ids_of(segments.dictionary).take(segments.indices)
        return to_list_array(
            token_ids.values,
            np.diff(token_ids.offsets.to_numpy()[starts.searchsorted(text_offsets)]),
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.ListArray:
        if self._segments.nbytes + self._ids.nbytes > self._remembered_bytes:
            self._forget()
        input_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(cache_misses := distinct_segments.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
                len(cache_misses)
            )
            token_ids = pa.concat_arrays(
                [self._ids, self._encode(cache_misses.to_pylist())]
            )
            self._segments, self._ids = (
                pa.concat_arrays([self._segments, cache_misses]),
                token_ids,
            )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )
