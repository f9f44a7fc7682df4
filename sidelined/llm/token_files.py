"""Token files for training: one concatenated id array each, with Elias-Fano encoded document boundaries.

A ``.tokens`` file contains, in this order:

1. the token ids of its documents, as little-endian integers of 2 or 4 bytes, which a data loader can memory-map;
2. the start offset of each document, and the end offset of the last one;
3. the document ids, relative to the first document id;
4. a footer with the sizes of these sections.

Sections 2 and 3 are Elias-Fano sequences. With a thousand tokens per document, a boundary takes about 12 bits.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.elias_fano import EliasFano
from sidelined.llm.file_sets import FileSet
from sidelined.llm.frames import (
    SLICE_BYTES,
    to_list_array,
    iter_batch_slices,
    to_valid_text,
)
from sidelined.llm.token_ids import shared_encoder
from sidelined.operators.ranking import with_running_total

# Larger batches contain more repeated words, which only need to be encoded once.
_BATCH_BYTES = 1 << 23

_MAGIC = b"EFTOKEN1"

# Byte sizes of the token id, boundary and document id sections; first document id; bytes per token id; magic bytes.
_FOOTER = struct.Struct("<QQQqQ8s")


@dataclass(frozen=True)
class TokenLayout:
    """The end-of-document token id and the size thresholds for rolling over to a new file."""

    end_id: int = 2
    max_file_tokens: int = 1 << 28
    max_file_documents: int = 1 << 19


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize each ``text`` in full, write the token ids in ascending ``doc_id`` order, and return the file manifest.

    A null or empty text produces only the end-of-document token. Every row is written: null ids sort last, and
    duplicate ids are ordered by text hash. Other columns are ignored, and an empty input produces an empty
    manifest. The tokenizer file is only needed on the driver.
    """
    spark = docs_df.sparkSession
    file_set = FileSet.at(spark, output_dir)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = shared_encoder(tokenizer_broadcast.value)
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_batch_slices(batch.columns, _BATCH_BYTES)
        )
        rows = (
            row
            for id_column, texts in chunks
            for row in zip(id_column.to_pylist(), encoder.encode(texts))
        )
        end_token = np.array([layout.end_id], encoder.id_type).tobytes()
        id_width = encoder.id_type.itemsize
        for first_row in rows:
            file_name, stream = file_set.create(".tokens")
            doc_ids, offsets = [], [0]
            with stream:
                for doc_id, token_ids in chain([first_row], rows):
                    stream.write(
                        token_ids.values.to_numpy().astype(encoder.id_type).tobytes()
                        + end_token
                    )
                    offsets.append(offsets[-1] + len(token_ids) + 1)
                    doc_ids.append(doc_id)
                    if (
                        offsets[-1] >= layout.max_file_tokens
                        or len(doc_ids) >= layout.max_file_documents
                    ):
                        break
                stream.write(
                    _serialize_index(
                        offsets,
                        [doc_id for doc_id in doc_ids if doc_id is not None],
                        id_width,
                    )
                )
            yield {
                "file": file_name,
                "first_id": doc_ids[0],
                "documents": len(doc_ids),
                "tokens": offsets[-1],
            }

    input_df = docs_df.select(
        F.col("doc_id").cast("bigint"), to_valid_text("text").alias("text")
    )
    sorted_df = input_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return file_set.write(
        sorted_df, write_partition, "first_id bigint, documents bigint, tokens bigint"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read a directory of token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset across all files. ``ids`` is an array or, if ``packed``, a binary
    value of little-endian 32-bit integers.
    """
    file_set = FileSet.at(spark, input_dir)

    def read_file(file: str, tokens_before: int) -> Iterator[pa.RecordBatch]:
        with file_set.open(file) as stream:
            token_file = TokenFile(stream)
            doc_ids = token_file.doc_ids()
            offsets = token_file.offsets(np.arange(len(token_file) + 1))
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1)
            ).tolist()
            for start, end in pairwise([*batch_starts, len(token_file)]):
                doc_offsets, lengths = offsets[start:end], np.diff(
                    offsets[start : end + 1]
                )
                token_ids = to_list_array(
                    token_file.ids(offsets[start], offsets[end]).astype("<i4"), lengths
                )
                if packed:
                    token_ids = pa.array(
                        [row.values.to_numpy().tobytes() for row in token_ids],
                        pa.binary(),
                    )
                columns = [
                    doc_ids[start:end],
                    tokens_before + doc_offsets,
                    lengths,
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    sizes_df = file_set.manifest(spark).selectExpr(
        "file", "file_order", "tokens AS row_count", "0 AS folder"
    )
    offsets_df = with_running_total(sizes_df, "file_order", ["folder"]).selectExpr(
        "file", "rows_before AS tokens_before"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return file_set.read(offsets_df, read_file, schema)


class TokenFile:
    """Random-access reader for the documents in a token file. Only the encoded index is held in memory."""

    def __init__(self, stream: pa.NativeFile):
        footer = stream.read_at(_FOOTER.size, max(stream.size() - _FOOTER.size, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        token_bytes, boundary_bytes, doc_id_bytes, self._first_id, id_width, _ = (
            _FOOTER.unpack(footer)
        )
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_width}")
        self._boundaries = EliasFano.from_bytes(
            stream.read_at(boundary_bytes, token_bytes)
        )
        self._names = EliasFano.from_bytes(
            stream.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at a zero-based index."""
        return self.ids(*self.offsets([index, index + 1]))

    def find(self, doc_id: int) -> int | None:
        """Return the index of the first document with this id, or None if not found."""
        indices = range(self._names.count)
        index = bisect_left(indices, doc_id, key=self._doc_id)
        return index if index in indices and self._doc_id(index) == doc_id else None

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the start offsets of the documents at ``indices``. Index ``len(self)`` gives the total token count."""
        return self._boundaries.select(indices).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range ``[start, end)``."""
        id_width = self._id_type.itemsize
        return np.frombuffer(
            self._stream.read_at(int(end - start) * id_width, int(start) * id_width),
            self._id_type,
        )

    def doc_ids(self) -> pa.Array:
        """Return the id of each document."""
        non_null_ids = (
            self._names.select(np.arange(self._names.count)).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )

    def _doc_id(self, index: int) -> int:
        return self._first_id + int(self._names.select([index])[0])


def _serialize_index(offsets: list[int], doc_ids: list[int], id_width: int) -> bytes:
    first_id = doc_ids[0] if doc_ids else 0
    boundaries = EliasFano.encode(offsets).to_bytes()
    encoded_doc_ids = EliasFano.encode(
        [doc_id - first_id for doc_id in doc_ids]
    ).to_bytes()
    footer = _FOOTER.pack(
        offsets[-1] * id_width,
        len(boundaries),
        len(encoded_doc_ids),
        first_id,
        id_width,
        _MAGIC,
    )
    return boundaries + encoded_doc_ids + footer
