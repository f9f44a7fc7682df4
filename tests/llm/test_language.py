"""Tests for language identification."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from sidelined.llm import jobs
from sidelined.llm.language import NgramSettings, fit_language_model, with_language
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
)
from tests.support import read_rows

TRAINING_SAMPLES = [
    ("The cat, the hat.", "en"),
    ("that is THAT", "en"),
    ("Die Katze größer", "de"),
    ("猫が 好き", "ja"),
    ("42", "xx"),
]


def ngrams(text):
    normalized = f" {' '.join(''.join(char if char.isalpha() else ' ' for char in text.lower()).split())} "
    return [*normalized[1:], *zip(normalized, normalized[1:])]


def test_posteriors_match_reference_naive_bayes(spark):
    settings = NgramSettings(longest=2, bits=20, smoothing=1e-6)
    model = fit_language_model(
        make_documents_df(
            spark, [(0, text, lang, "") for text, lang in TRAINING_SAMPLES]
        ),
        settings,
    )
    assert model.languages == ("de", "en", "ja")

    texts = ["at", "e", "!!Tat  ze", "が"]
    for text, predicted_lang, posterior in zip(texts, *model.predict(texts)):
        joint_probs = {}
        for lang in model.languages:
            lang_samples = [
                sample for sample, label in TRAINING_SAMPLES if label == lang
            ]
            counts = Counter(
                ngram for sample in lang_samples for ngram in ngrams(sample)
            )
            likelihoods = [
                (counts[ngram] + 1e-6) / (counts.total() + 1e-6 * 2**20)
                for ngram in ngrams(text)
            ]
            joint_probs[lang] = len(lang_samples) * math.prod(likelihoods)
        assert predicted_lang == max(joint_probs, key=joint_probs.get)
        assert posterior == pytest.approx(
            joint_probs[predicted_lang] / sum(joint_probs.values()), rel=1e-4
        )


def test_ngrams_are_independent_of_batching():
    texts = ["", "ab c", "?", " x!", "", "longer text "]
    settings = NgramSettings()
    buckets, offsets = settings.sparse_rows(texts)
    for text, text_buckets in zip(
        texts, np.split(buckets, offsets[1:], axis=1), strict=True
    ):
        assert np.array_equal(text_buckets, settings.sparse_rows([text])[0])


def test_accuracy_on_held_out_documents(spark, learning_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(learning_dir, "documents")
    }
    rows = jobs.document_languages(spark, learning_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_handles_edge_case_documents(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    rows = with_language(odd_docs, model).collect()

    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and model.languages == ("de", "en")
    for row in rows:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (
            not any(map(str.isalpha, row.text or ""))
        )
    assert_columns_preserved(rows, "score")
    assert with_language(no_docs, model).collect() == []
    assert {
        row.lang_pred
        for row in with_language(odd_docs, fit_language_model(no_docs)).collect()
    } == {"und"}


def test_rejects_matrix_too_large_to_broadcast(odd_docs):
    with pytest.raises(ValueError, match="at most 1 languages"):
        fit_language_model(odd_docs, NgramSettings(bits=25))
