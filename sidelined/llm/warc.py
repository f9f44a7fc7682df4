"""Web archives in the WARC 1.1 format, compressed per record with a shared Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame containing the dictionary, followed by one frame per record.
This allows random access to any record, while markup and headers common to the records are stored only once.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidelined.llm.file_sets import FileSet
from sidelined.llm.frames import (
    SLICE_BYTES,
    LookupTable,
    iter_batch_slices,
    to_valid_text,
)
from sidelined.operators.shaping import aggregate

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, "
    "payload_digest string, file string, file_offset bigint"
)

# Constants defined by the WARC and WARC-Zstandard specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = struct.Struct("<II")
_READ_BYTES = 1 << 13
_PLACEHOLDER_URL = "about:blank"


@dataclass(frozen=True)
class ArchiveSettings:
    """Compression, file size and deduplication settings for an archive.

    The dictionary is trained on about ``sample_records`` records (at most twice that number), with each page truncated
    to ``sample_chars`` characters. Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    level: int = 6
    dictionary_bytes: int = 112_640
    sample_records: int = 1_000
    sample_chars: int = 16_384
    max_file_bytes: int = 1 << 30
    min_revisit_bytes: int = 0


def write_archives(
    df: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the file manifest.

    Pages are deduplicated by HTML: the one with the smallest id becomes a response record, and the others become
    revisit records that refer to it. Null ids sort last. Rows that tie for the smallest id are all responses,
    and duplicate rows produce duplicate records. Null HTML becomes an empty payload. Spaces, control characters and
    non-ASCII characters in a URL are percent-encoded, and a null or empty URL becomes ``about:blank``. Other columns
    are ignored, and an empty input produces an empty manifest.
    """
    file_set = FileSet.at(df.sparkSession, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    df = df.select(
        F.col("page_id").cast("bigint"),
        to_valid_text("url").alias("url"),
        to_valid_text("html").alias("html"),
    )
    dictionary = _train_dictionary(df, warc_date, settings)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        compressor = zstandard.ZstdCompressor(
            settings.level, _load_dictionary(dictionary), write_checksum=True
        )
        chunks = (
            chunk for batch in batches for chunk in iter_batch_slices(batch.columns)
        )
        rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk))
        )
        frames = (
            compressor.compress(_build_page_record(warc_date, *row)) for row in rows
        )
        for first_frame in frames:
            file_name, stream = file_set.create(".warc.zst")
            with stream:
                stream.write(_build_dictionary_frame(dictionary))
                for record_count, frame in enumerate(chain([first_frame], frames), 1):
                    stream.write(frame)
                    if stream.tell() >= settings.max_file_bytes:
                        break
                manifest_entry = {
                    "file": file_name,
                    "records": record_count,
                    "file_bytes": stream.tell(),
                }
            yield manifest_entry

    return file_set.write(
        _with_duplicate_refs(df, settings),
        write_partition,
        "records bigint, file_bytes bigint",
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory written by ``write_archives`` as one row per record, with the schema ``RECORD_SCHEMA``.

    A revisit has a null ``payload`` but keeps the original's size and digest. A corrupt file raises an error.
    """
    file_set = FileSet.at(spark, input_dir)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(file: str) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        with file_set.open(file) as stream:
            for offset, record in read_records(stream):
                rows.append(
                    {**parse_record(record), "file": file, "file_offset": offset}
                )
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return file_set.read(
        file_set.manifest(spark).select("file"), read_file, RECORD_SCHEMA
    )


def read_records(
    stream: BinaryIO, offset: int | None = None
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each record in a file, starting at ``offset`` if given."""
    stream.seek(0)
    magic, size = _FRAME_HEADER.unpack(stream.read(_FRAME_HEADER.size))
    dictionary, first_offset = (
        (stream.read(size), stream.tell())
        if magic == DICTIONARY_FRAME_MAGIC
        else (b"", 0)
    )
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))

    stream.seek(first_offset if offset is None else offset)
    buffer = stream.read(_READ_BYTES)
    while buffer:
        record_offset = stream.tell() - len(buffer)
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {record_offset} is cut off")
            chunks.append(frame_decoder.decompress(buffer))
        yield record_offset, b"".join(chunks)
        buffer = frame_decoder.unused_data or stream.read(_READ_BYTES)


def parse_record(record: bytes) -> dict:
    """Parse a response or revisit record, validating a response's payload against its digest."""
    warc, block = _parse_headers(record)
    http, payload = _parse_headers(block[: int(warc["Content-Length"])])
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc["WARC-Type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {warc['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(warc["WARC-Record-ID"]),
        "url": warc["WARC-Target-URI"],
        "record_type": warc["WARC-Type"],
        "refers_to": None if is_response else _parse_page_id(warc["WARC-Refers-To"]),
        "payload": payload if is_response else None,
        "payload_bytes": len(payload) if is_response else int(http["Content-Length"]),
        "payload_digest": digest,
    }


def _with_duplicate_refs(df: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Add ``refers_to``, the id of the original for each duplicate page. Shuffles content hashes instead of HTML."""
    hashed_df = df.selectExpr("*", "sha2(html, 256) AS content")
    aggs = ["min(page_id) AS first_id", "count(*) AS row_count"]
    counts_df = aggregate(
        hashed_df.where(f"octet_length(html) >= {settings.min_revisit_bytes}"),
        ["content"],
        *aggs,
    )
    duplicates = LookupTable(
        counts_df.where("row_count > 1").select("content", "first_id")
    )
    return duplicates.join(hashed_df).selectExpr(
        *df.columns, "if(page_id <=> first_id, NULL, first_id) AS refers_to"
    )


def _train_dictionary(
    df: DataFrame, warc_date: str, settings: ArchiveSettings
) -> bytes:
    """Train a compression dictionary on a sample of the pages. Return empty bytes if the sample is too small."""
    fraction = min(settings.sample_records / max(df.count(), 1), 1.0)
    truncated = [
        f"left({column}, {settings.sample_chars}) AS {column}"
        for column in ("url", "html")
    ]
    sample_df = (
        df.sample(fraction=fraction, seed=1)
        .selectExpr("page_id", *truncated)
        .orderBy(F.xxhash64(*df.columns))
    )
    records = [
        _build_page_record(warc_date, *row)
        for row in sample_df.take(2 * settings.sample_records)
    ]
    size = min(settings.dictionary_bytes, sum(map(len, records)) // 10)
    try:
        # The Zstandard format reserves the dictionary ids outside this range.
        dictionary_id = 2**15 + int.from_bytes(
            hashlib.sha1(b"".join(records)).digest()
        ) % (2**31 - 2**15)
        return zstandard.train_dictionary(
            size, records, dict_id=dictionary_id, level=settings.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    html: str,
    refers_to: int | None = None,
) -> bytes:
    payload = html.encode()
    digest = _payload_digest(payload)
    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        block = block + payload
        type_headers = [("WARC-Type", "response")]
    else:
        original_id = _format_record_id(refers_to, digest)
        type_headers = [
            ("WARC-Type", "revisit"),
            ("WARC-Profile", REVISIT_PROFILE),
            ("WARC-Refers-To", original_id),
        ]
    warc_headers = [
        *type_headers,
        ("WARC-Record-ID", _format_record_id(page_id, digest)),
        ("WARC-Date", warc_date),
        ("WARC-Target-URI", quote(url, safe=punctuation) or _PLACEHOLDER_URL),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _format_headers(start_line: str, headers: Iterable[tuple[str, object]]) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers), "", ""]
    ).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic URN for a page, so that a revisit can refer to its original without a lookup."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.split(":")[2]
    return int(raw_id) if raw_id else None
