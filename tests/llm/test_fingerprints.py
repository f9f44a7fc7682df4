"""Tests for Lempel-Ziv phrase fingerprints."""

import pytest

from sidelined.llm.fingerprints import (
    likeness,
    lz78_phrases,
    compute_signature,
    with_fingerprints,
    with_fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    generate_text,
)


def jaccard(left, right):
    return len(lz78_phrases(left) & lz78_phrases(right)) / len(
        lz78_phrases(left) | lz78_phrases(right)
    )


def test_lz78_emits_shortest_unseen_phrases():
    assert lz78_phrases("aababbaab足足") == {"a", "ab", "abb", "aa", "b", "足"}


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts():
    for num_words, tolerance in [(20, 1e-12), (5_000, 0.1)]:
        text = generate_text(1, num_words)
        for shared_fraction in (0, 0.3, 0.6, 0.9, 1):
            prefix_length = int(shared_fraction * len(text))
            other_text = (
                text[:prefix_length]
                + generate_text(2, num_words)[prefix_length : len(text)]
            )
            assert likeness(
                compute_signature(text), compute_signature(other_text)
            ) == pytest.approx(jaccard(text, other_text), abs=tolerance)


def test_suffix_of_long_text_affects_signature():
    text = generate_text(1, 50_000)
    assert (
        likeness(
            compute_signature(text + generate_text(2, 20_000)),
            compute_signature(text + generate_text(3, 20_000)),
        )
        < 0.9
    )


def test_handles_edge_case_documents(odd_docs, no_docs):
    paired_df = odd_docs.selectExpr("*", "left(text, 100) AS opening")
    fingerprinted_df = with_fingerprints(paired_df, others={"start": "opening"})
    rows = with_fingerprint_similarity(
        fingerprinted_df, "fingerprint", "start_fingerprint"
    ).collect()

    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert_columns_preserved(rows, "fingerprint")
    assert (
        len({(row.text or "", row.fingerprint) for row in rows})
        == len({row.fingerprint for row in rows})
        == 9
    )
    for row in rows:
        expected = jaccard(row.text, row.opening) if row.text else 1
        assert row.likeness == row.near_start == pytest.approx(expected, abs=0.02)
        assert bool(row.fingerprint) == bool(row.text)
    assert likeness(compute_signature(""), compute_signature("a")) == 0
    assert with_fingerprints(no_docs).collect() == []
