"""Tests for writing and reading dictionary-compressed WARC files. The truncated file used here is synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from sidelined.llm import jobs
from sidelined.llm.warc import (
    ArchiveSettings,
    parse_record,
    read_archives,
    read_records,
    write_archives,
)
from sidelined.sources.tables import create_small_df
from tests.llm.corpus import (
    with_first_attempt_failure,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, to_sorted_tuples

LONG_TEXT = generate_text(1, 200_000)
EMBEDDED_WARC_HEADER = "é足\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_writes_dictionary_then_one_zstd_frame_per_page(spark, data_dir, tmp_path):
    pages_by_id = {row["page_id"]: row for row in read_rows(data_dir, "pages")}
    assert to_sorted_tuples(jobs.archive_pages(spark, data_dir, str(tmp_path))) == [
        (page_id, len(row["html"].encode()), digest(row["html"]), "response", None)
        for page_id, row in sorted(pages_by_id.items())
    ]

    [content] = [file.read_bytes() for file in tmp_path.glob("archives/*.warc.zst")]
    magic, dict_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dict_size])
    )
    records = list(read_records(io.BytesIO(content)))
    assert magic == 0x184D2A5D and len(records) == len(pages_by_id)
    for offset, record in records:
        assert (
            zstandard.get_frame_parameters(content[offset:]).dict_id
            == dictionary.dict_id()
            > 0
        )
        assert (
            zstandard.ZstdDecompressor(dictionary).decompress(content[offset:])
            == record
        )
        assert next(read_records(io.BytesIO(content), offset)) == (offset, record)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        fields = parse_record(record)
        assert (fields["url"], fields["payload"].decode()) == tuple(
            map(pages_by_id[fields["page_id"]].get, ("url", "html"))
        )
    assert len(content) - dict_size < 0.8 * sum(
        len(zstandard.compress(record, 6)) for _, record in records
    )
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(content[:-3])))


def test_duplicate_payloads_become_revisit_records_of_smallest_page_id(
    spark, tmp_path, either_size
):
    rows = [
        (5, "http://e/5", LONG_TEXT),
        (-2, "http://e/2", LONG_TEXT),
        (None, "http://e/n", LONG_TEXT),
        (3, None, None),
        (4, "", ""),
        (6, "http://e/a b\r\nX: é", EMBEDDED_WARC_HEADER),
        (7, "http://e/7", "twice"),
        (7, "http://e/7", "twice"),
        (None, "u", "own"),
    ]
    write_archives(with_conflicting_columns(make_pages_df(spark, rows)), str(tmp_path))

    def make_record(page_id, url, html, refers_to=None):
        record_type, payload = (
            ("response", html.encode()) if refers_to is None else ("revisit", None)
        )
        return (
            page_id,
            url,
            record_type,
            refers_to,
            payload,
            len(html.encode()),
            digest(html),
        )

    assert to_sorted_tuples(
        read_archives(spark, str(tmp_path)).drop("file", "file_offset")
    ) == [
        make_record(-2, "http://e/2", LONG_TEXT),
        make_record(3, "about:blank", ""),
        make_record(4, "about:blank", "", 3),
        make_record(5, "http://e/5", LONG_TEXT, -2),
        make_record(6, "http://e/a%20b%0D%0AX:%20%C3%A9", EMBEDDED_WARC_HEADER),
        *[make_record(7, "http://e/7", "twice")] * 2,
        make_record(None, "http://e/n", LONG_TEXT, -2),
        make_record(None, "u", "own"),
    ]


def test_files_roll_over_and_task_retries_do_not_duplicate_records(spark, tmp_path):
    rows = [
        (page_id, f"http://e/{page_id}", generate_text(page_id % 50, 5))
        for page_id in range(100)
    ]
    settings = ArchiveSettings(max_file_bytes=3_000, min_revisit_bytes=1_000)
    manifest = write_archives(
        with_first_attempt_failure(make_pages_df(spark, rows)),
        f"{tmp_path}/a b",
        settings,
    ).collect()

    assert len(manifest) > 2 and sum(entry.records for entry in manifest) == 100
    assert (
        to_sorted_tuples(
            read_archives(spark, f"{tmp_path}/a b").selectExpr(
                "page_id", "url", "string(payload)"
            )
        )
        == rows
    )


def test_empty_table_writes_empty_archive_and_rejects_overwrite(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_archives(make_pages_df(spark, []), str(tmp_path))
