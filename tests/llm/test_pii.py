"""Tests for PII detection and masking. All names, addresses, numbers and secrets here are synthetic."""

import hashlib
import math
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidelined.llm import jobs
from sidelined.llm.pii import (
    REGEX_PII_TYPES,
    find_spans,
    fit_span_model,
    mask_pii,
    find_regex_spans,
    with_pii_spans,
)
from sidelined.llm.pii_examples import generate_synthetic_examples
from sidelined.llm.span_features import FEATURE_BITS, MAX_SPAN_TOKENS, Tokens
from sidelined.llm.span_model import TrainingBatch, Span, SpanModel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import to_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "@d.e",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1",
    "25",
    "256",
    "1.2",
    "4111 1111 ",
    "11111111",
    "é",
]


def passes_luhn(digits):
    doubled = [digit * 2 - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_span_model(jobs.read_corpus_table(spark, data_dir))


@settings(deadline=None, database=None, max_examples=2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert list(find_regex_spans(text)) == reference_spans(text)


def test_regex_search_takes_linear_time_on_repetitive_input():
    assert not any(
        list(find_regex_spans(fragment * 300_000))
        for fragment in ("a", "1", "1 ", "+1", "a@", ".")
    )


def enumerate_segmentations(model, text):
    """Map every combination of non-overlapping entity spans to its score."""
    tokens = Tokens.of([text])
    starts, lengths, features = tokens.candidates()
    scores, paths = model.scores(features), [(0.0, 0, None, ())]
    for start, end, label_scores in zip(starts, starts + lengths, scores):
        paths += [
            (
                total
                + score
                + (model.transitions[prev_label, label] if prev_end == start else 0),
                end,
                label,
                (
                    *spans,
                    Span(
                        model.kinds[label], tokens.starts[start], tokens.ends[end - 1]
                    ),
                ),
            )
            for total, prev_end, prev_label, spans in paths
            if prev_end <= start
            for label, score in enumerate(label_scores)
        ]
    return {spans: total for total, _, _, spans in paths}


@pytest.mark.parametrize("seed", range(8))
def test_dynamic_programming_matches_brute_force_segmentation(seed):
    rng = np.random.default_rng(seed)
    text = "tel 12-3 to 4 x"
    gold_spans = (Span("a", 4, 6), Span("b", 6, 8))
    model = SpanModel(
        ("a", "b"), rng.normal(0, 0.3, (1 << FEATURE_BITS, 2)), rng.normal(0, 2, (2, 2))
    )
    segmentation_scores = enumerate_segmentations(model, text)
    batch = TrainingBatch([("plain words", ()), (text, gold_spans)], model.kinds)
    normalizers = [
        sum(map(math.exp, scores.values()))
        for scores in (
            enumerate_segmentations(model, "plain words"),
            segmentation_scores,
        )
    ]
    loss, weight_grad, transition_grad = batch.loss_and_gradients(model)

    assert model.find(["", text]) == [
        [],
        list(max(segmentation_scores, key=segmentation_scores.get)),
    ]
    assert loss == pytest.approx(
        sum(map(math.log, normalizers)) - segmentation_scores[gold_spans]
    )
    weight_delta, transition_delta = (
        1e-7 * rng.normal(size=values.shape)
        for values in (model.weights, model.transitions)
    )
    perturbed_model = replace(
        model,
        weights=model.weights + weight_delta,
        transitions=model.transitions + transition_delta,
    )
    expected_loss_delta = (weight_grad * weight_delta[batch.used_features]).sum() + (
        transition_grad * transition_delta
    ).sum()
    assert batch.loss_and_gradients(perturbed_model)[0] - loss == pytest.approx(
        expected_loss_delta, rel=1e-3
    )


def test_precision_and_recall_on_held_out_examples(model):
    examples = generate_synthetic_examples(
        generate_text(1, 500).split(), 1_500, seed=99
    )
    predictions = model.find([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(predicted_spans))
        for (_, spans), predicted_spans in zip(examples, predictions)
    )
    assert true_positives > 0.95 * sum(
        len(spans) for _, spans in examples
    ) and true_positives > 0.95 * sum(map(len, predictions))


def test_candidates_include_all_token_spans_up_to_max_length():
    _, lengths, _ = Tokens.of(["word " * 50, "", "two words"]).candidates()
    assert sorted(lengths) == sorted(
        [
            1,
            1,
            2,
            *(size for size in range(1, MAX_SPAN_TOKENS + 1) for _ in range(51 - size)),
        ]
    )


def test_deduplicated_span_scoring_matches_per_span_scoring(monkeypatch):
    monkeypatch.setattr("sidelined.llm.span_model._TOKENS_PER_PASS", 1_000)
    tokens = Tokens.of(
        [
            generate_text(3, 500),
            *(text for text, _ in generate_synthetic_examples([], 200, seed=7)),
        ]
    )
    random_model = SpanModel(
        ("a", "b"),
        np.random.default_rng(0).normal(size=(1 << FEATURE_BITS, 2)),
        np.zeros((2, 2)),
    )
    starts, lengths, features = tokens.candidates()
    rows, labels = np.nonzero((scores := random_model.scores(features)) > 0)
    actual = sorted(
        segment for columns in random_model._viable(tokens) for segment in zip(*columns)
    )
    np.testing.assert_allclose(
        actual,
        np.c_[starts[rows], (starts + lengths)[rows], labels, scores[rows, labels]],
    )


@pytest.mark.parametrize(
    "name", ["Łukasz Nowak", "Иван Петров", "Νίκος Παππάς", "Šimek"]
)
def test_detects_non_ascii_names(model, name):
    assert model.find([f"ask Dr. {name} today"]) == [[Span("name", 8, 8 + len(name))]]


def test_detects_secret_without_digits(model):
    assert model.find(['set password = "madeupforthetest" first']) == [
        [Span("secret", 16, 32)]
    ]
    assert not any(
        model.find(
            [
                'the key point is "simple" here',
                "the key: nothing",
                'set colour = "green" first',
            ]
        )
    )


def test_learns_annotated_plain_words_even_from_long_examples():
    examples = [
        (
            f"password swordfish {generate_text(seed, 10 if seed else 600)}",
            [Span("a", 9, 18)],
        )
        for seed in range(20)
    ]
    assert SpanModel.fit(examples, batch_size=2).find(["password marlin is old"]) == [
        [Span("a", 9, 15)]
    ]


def test_warns_on_annotation_misaligned_with_tokens():
    with pytest.warns(UserWarning, match="counts as background"):
        SpanModel.fit([("password swordfish", [Span("a", 9, 14)])])


def test_surrounding_text_does_not_affect_detection(model):
    sentence = "call 030 123 456 or ask Dr. Ilse Brandt"
    filler = f" {generate_text(2, 3_000)} "
    text = filler + filler.join([sentence] * 3)
    [spans] = find_spans([text], model)
    assert [text[start:end] for _, start, end in spans] == ["Ilse Brandt"] * 3 + [
        "030 123 456"
    ] * 3


def test_masks_pii_in_sentences_without_false_positives(spark, model):
    masked_by_input = {
        "Write to jo.e@mail.example.org, or call +44 20 7946 0000.": "Write to [EMAIL], or call [PHONE].",
        "Write to joe [at] example [dot] org soon": "Write to [MAILBOX] soon",
        "Mrs. Edna Quill lives at 42 Larch Road now": "Mrs. [NAME] lives at [ADDRESS] now",
        "who was born on 3 May 1984 and has SSN 000-12-3456": "who was born on [BIRTHDATE] and has SSN [IDENTITY]",
        'set token = "00a1b2c3d4e5f60718293a4b5c6d7e8f" first': 'set token = "[SECRET]" first',
        "paid 4111111111111111 10.0.0.1 twice": "paid [ACCOUNT] [IP] twice",
        "or (555) 555-0100 at night": "or [TELEPHONE] at night",
    }
    non_pii_texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        "On 3 May 1984 about 12,500 people paid $4.50 each in New York.",
        "order 4111111111111112 of build 300.1.2.3 at commit 00a1b2c3d4e5f60718293a4b5c6d7e8f",
    ]
    expected = masked_by_input | dict(zip(non_pii_texts, non_pii_texts))
    result_df = mask_pii(make_documents_df(spark, enumerate(expected)), model)
    assert [
        text for _, text in to_sorted_tuples(result_df.select("doc_id", "text"))
    ] == list(expected.values())


def test_sample_corpus_spans_match_reference(spark, data_dir, sample_docs):
    for row, doc in zip(
        to_sorted_tuples(jobs.personal_data_spans(spark, data_dir)),
        sample_docs,
        strict=True,
    ):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in REGEX_PII_TYPES
        ]
        assert row[:6] == (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row[6].startswith(serialized_spans)
        assert row[6].count("secret") == doc["text"].lower().count('token = "')
        assert not row[6] or spans or "secret" in row[6]


def test_handles_edge_case_rows(model, odd_docs, no_docs):
    rows = with_pii_spans(odd_docs, model).collect()
    assert [
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    ] == [(2**63 - 1, "jo@example.org")]
    assert_columns_preserved(rows, "spans")
    expected = [
        text and text.replace("jo@example.org", "[EMAIL]")
        for _, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert [row.text for row in mask_pii(odd_docs, model).collect()] == expected
    assert with_pii_spans(no_docs, fit_span_model(no_docs, examples=50)).collect() == []
