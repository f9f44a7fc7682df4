"""Tests for token files and their Elias-Fano index."""

import math
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sidelined.llm import jobs
from sidelined.llm.elias_fano import EliasFano
from sidelined.llm.token_files import (
    TokenFile,
    TokenLayout,
    read_token_files,
    write_token_files,
)
from sidelined.llm.token_ids import TokenEncoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, with_first_attempt_failure
from tests.support import to_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "The",
    "é",
    "足",
    "😀",
    "1",
    ".",
    "'",
    "'s",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1f",
    "\x85",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=400).map(sorted)
)
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.select([len(values)])


def test_offset_index_size_is_near_theoretical_minimum():
    offsets = np.cumsum(
        np.random.default_rng(1).lognormal(6, 2, 100_000).astype(np.uint64) + 1
    )
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(math.e * offsets[-1] / len(offsets)) + 1
    )
    assert np.array_equal(encoded.select(np.arange(len(offsets))), offsets)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(library_ids, texts)
    )


def test_word_splitting_preserves_token_ids_for_edge_case_characters(
    encoder, library_ids
):
    texts = ["".join(characters) for characters in product("s1.' \né×\xa0", repeat=4)]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    text = "Two  Wörds, or three"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert TokenEncoder(tokenizer_json).encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_sample_corpus_export_matches_reference_tokenizer(
    spark, data_dir, sample_docs, library_ids
):
    token_arrays = [
        np.array([*library_ids(row["text"]), 2], "<u4") for row in sample_docs
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids))
        for row, token_ids, offset in zip(sample_docs, token_arrays, offsets)
    ]
    assert to_sorted_tuples(jobs.export_token_files(spark, data_dir)) == expected


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, odd_docs, tokenizer_file, library_ids, tmp_path, either_size
):
    layout = TokenLayout(end_id=50_256, max_file_documents=4)
    manifest = write_token_files(
        odd_docs, str(tmp_path), tokenizer_file, layout
    ).collect()
    rows = read_token_files(spark, str(tmp_path)).collect()
    rows.sort(key=lambda row: row.start)

    assert [row.doc_id for row in rows] == [
        -(2**63),
        1,
        1,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
        2**63 - 1,
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )
    expected = [
        (doc_id, [*library_ids(text), 50_256])
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(((row.doc_id, row.ids) for row in rows), key=repr) == sorted(
        expected, key=repr
    )

    files = [TokenFile(pa.memory_map(f"{tmp_path}/{entry.file}")) for entry in manifest]
    matches = [
        file[index].tolist() for file in files if (index := file.find(7)) is not None
    ]
    assert len(files) >= 4 and matches == [[*library_ids("1234 ?!"), 50_256]]


def test_handles_task_retries_and_empty_tables(
    spark, odd_docs, no_docs, tokenizer_file, tmp_path
):
    write_token_files(
        with_first_attempt_failure(odd_docs.select("doc_id", "text")),
        f"{tmp_path}/odd",
        tokenizer_file,
    )
    write_token_files(no_docs, f"{tmp_path}/none", tokenizer_file)
    assert read_token_files(spark, f"{tmp_path}/odd").count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(b"cut off"))
