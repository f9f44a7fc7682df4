"""Detect and mask personally identifiable information (PII).

Regexes detect well-formed email addresses, IP addresses, card numbers and international phone numbers. A semi-Markov
conditional random field covers what they miss: names, street addresses, dates of birth, identity numbers and secrets,
as well as spelled-out addresses, national phone numbers, and card numbers adjacent to other digits.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.llm.frames import to_valid_text, with_arrow_columns
from sidelined.llm.pii_examples import generate_synthetic_examples
from sidelined.llm.span_features import luhn_sum
from sidelined.llm.span_model import Example, Span, SpanModel

# PII types detected by regex. The model uses different labels.
REGEX_PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


def fit_span_model(
    docs: DataFrame,
    annotated: Sequence[Example] = (),
    examples: int = 4_000,
    sample_documents: int = 500,
    seed: int = 0,
) -> SpanModel:
    """Train the span model on synthetic ``examples`` and any user-supplied ``annotated`` sentences.

    Synthetic examples take their context words from the start of up to ``sample_documents`` texts, sampled by hash.
    """
    prefixes_df = docs.select(
        F.left(to_valid_text("text"), F.lit(200)).alias("opening")
    )
    sample = prefixes_df.orderBy(F.xxhash64("opening", F.lit(seed))).take(
        sample_documents
    )
    words = [
        word
        for (prefix,) in sample
        for word in prefix.split()
        if not re.search("[0-9@]", word)
    ]
    synthetic = generate_synthetic_examples(words, examples, seed)
    keyed_examples = [
        (i / len(dataset), example)
        for dataset in (synthetic, annotated)
        for i, example in enumerate(dataset)
    ]
    return SpanModel.fit(
        [example for _, example in sorted(keyed_examples, key=lambda entry: entry[0])]
    )


def with_pii_spans(
    df: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Scan each text in full and add its PII ``spans``, with ``kind`` and code point offsets ``start`` and ``end``.

    Regex spans come first, ordered by type as in ``REGEX_PII_TYPES`` and then by start. Model spans follow, also by type
    and start, excluding those contained in a regex span. Null or empty texts have no spans. All rows are kept,
    including duplicates, and an existing ``spans`` column is replaced.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: pa.Array) -> list:
        return [find_spans(texts.to_pylist(), broadcast_model.value)]

    return with_arrow_columns(
        df,
        [to_valid_text(text_col)],
        "spans array<struct<kind: string, start: int, end: int>>",
        lambda: detect_batch,
    )


def mask_pii(df: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span in a text column with its type, e.g. ``[EMAIL]``. Overlapping spans share a single mask.

    Nulls and texts without spans are left unchanged.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def mask_batch(column: pa.Array) -> list:
        texts = column.to_pylist()
        spans_per_text = find_spans(
            [text or "" for text in texts], broadcast_model.value
        )
        return [
            [
                _mask_spans(text, spans) if spans else text
                for text, spans in zip(texts, spans_per_text)
            ]
        ]

    return with_arrow_columns(
        df,
        [F.make_valid_utf8(F.col(text_col).cast("string"))],
        f"`{text_col}` string",
        lambda: mask_batch,
    )


def find_spans(texts: Sequence[str], model: SpanModel) -> list[list[Span]]:
    """Return the PII spans of each text, as described in ``with_pii_spans``."""
    spans_per_text = []
    for text, model_spans in zip(texts, model.find(texts)):
        regex_spans = list(find_regex_spans(text))
        bounds = sorted((span.start, span.end) for span in regex_spans)
        running_max_end = [0, *accumulate((end for _, end in bounds), max)]
        uncovered_spans = [
            span
            for span in model_spans
            if running_max_end[bisect_right(bounds, (span.start + 1,))] < span.end
        ]
        spans_per_text.append(regex_spans + sorted(uncovered_spans))
    return spans_per_text


def find_regex_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type, skipping those that fail validation.

    All searches run in linear time. To guarantee this, email addresses are matched outwards from the ``@``.
    """
    search_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        search_start = match.end() if start < match.start() else match.start()
    for match in _IP_PATTERN.finditer(text):
        if all(
            len(octet := digits.lstrip("0")) < 4 and int(octet or 0) <= 255
            for digits in match[0].split(".")
        ):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if (
            16 <= len(digits := _NON_DIGIT_PATTERN.sub("", match[0])) <= 19
            and luhn_sum(digits) % 10 == 0
        ):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15:
            yield Span("phone", *match.span())


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
