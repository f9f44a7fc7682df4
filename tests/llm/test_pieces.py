"""Tests for SentencePiece encoding and decoding, checked against the reference library and brute-force segmentation."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sidelined.llm import jobs
from sidelined.llm.pieces import PieceModel, with_decoded_text, with_piece_ids
from sidelined.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_columns_preserved
from tests.support import to_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "tion",
    "Ä",
    "足",
    "𝒳",
    "1",
    "=",
    "====",
    ".",
    " ",
    "     ",
    "\n",
    "\r",
    "▁",
    "<s>",
    "<0x41>",
]

# Protobuf fields to append to a serialized model: one overrides its type, the other adds a user-defined piece.
AS_UNIGRAM = b"\x12\x02\x18\x01"
USER_DEFINED = b"\x0a\x07\x0a\x03<u>\x18\x04"


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.PIECE_MODEL_FILE}"


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(Path(model_file).read_bytes())


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode, texts))
    assert model.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_unigram_segmentation_maximizes_total_score(model_file, library):
    model_proto = Path(model_file).read_bytes() + AS_UNIGRAM
    unigram_model = PieceModel(model_proto)
    reference_model = SentencePieceProcessor(model_proto=model_proto)

    def compute_best_score(word):
        prefix_ids = {
            end: library.piece_to_id(word[:end]) for end in range(1, len(word) + 1)
        }
        return max(
            (
                library.get_score(piece_id) + compute_best_score(word[end:])
                for end, piece_id in prefix_ids.items()
                if piece_id
            ),
            default=0,
        )

    words = ["internation", "thereinto", "Verletzung", "aaaaaaaaa", "sidelined"]
    for word in words:
        assert sum(
            map(library.get_score, unigram_model.segment(f"▁{word}"))
        ) == compute_best_score(f"▁{word}")
    text = "internation Verletzung𝒳x"
    assert (
        unigram_model.encode(pa.array([text]))[0].as_py()
        == reference_model.encode(text)
        != library.encode(text)
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(model_proto + USER_DEFINED)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(st.text("abc x足", max_size=12), min_size=1, max_size=4))
def test_consecutive_unknown_characters_collapse_to_one_id_without_byte_fallback(
    model_type, texts
):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, token.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    # Synthetic vocabulary for this test.
    vocab = ["ab", "▁a", "bc", "▁ab", "abc", "▁", "a", "b", "c"]
    pieces = [
        encode_piece("<unk>", 0, piece_type=2),
        *(encode_piece(token, -1 - 2**rank / 512) for rank, token in enumerate(vocab)),
    ]
    model_proto = b"".join(pieces) + encode_field(2, bytes([0x18, model_type]))
    small_model = PieceModel(model_proto)
    reference_model = SentencePieceProcessor(model_proto=model_proto)

    ids = small_model.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_model.encode, texts))
    assert small_model.decode(ids) == [
        reference_model.decode(row) if row else "" for row in ids.to_pylist()
    ]


def test_cache_eviction_does_not_change_encoding(
    model_file, library, sample_docs, monkeypatch
):
    monkeypatch.setattr("sidelined.llm.pieces.REMEMBERED_BYTES", 50)
    monkeypatch.setattr("sidelined.llm.pieces.REMEMBERED_NEIGHBOURS", 50)
    model = PieceModel(Path(model_file).read_bytes())
    for doc in sample_docs[:5]:
        assert model.encode(pa.array([doc["text"]])).to_pylist() == [
            library.encode(doc["text"])
        ]


def test_sample_corpus_encoding_matches_sentencepiece(
    spark, data_dir, sample_docs, library
):
    expected = [
        (doc["doc_id"], ids := library.encode(doc["text"]), len(ids), True)
        for doc in sample_docs
    ]
    assert to_sorted_tuples(jobs.piece_encodings(spark, data_dir)) == expected


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model_file, library):
    rows = with_decoded_text(with_piece_ids(odd_docs, model_file), model_file).collect()
    texts = [text or "" for _, text, *_ in EDGE_CASE_DOCUMENTS]
    assert [(row.piece_ids, row.decoded_text) for row in rows] == [
        (library.encode(text), text) for text in texts
    ]
    assert_columns_preserved(rows, "piece_ids")
    assert with_piece_ids(no_docs, model_file).collect() == []

    id_sequences = [
        None,
        [],
        [1, *library.encode("a b"), 2],
        [None, -5, 2**40],
        [library.piece_to_id("<0xE8>")],
    ]
    decoded_df = with_decoded_text(
        create_small_df(spark, zip(id_sequences), "piece_ids array<bigint>").coalesce(
            1
        ),
        model_file,
    )
    assert [row.decoded_text for row in decoded_df.collect()] == [
        None,
        "",
        "a b",
        library.decode([0, 0, 0]),
        "�",
    ]
