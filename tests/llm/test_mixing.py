"""Tests for source mixing by entropy balancing."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sidelined.llm import jobs
from sidelined.llm.mixing import MixSettings, mix_corpus, with_copy_counts
from sidelined.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source], _ = 2 * source_sizes[source], weights.pop(source)


def test_sample_corpus_meets_targets_without_python_udfs(spark, data_dir, sample_docs):
    mixed_df = jobs.source_mix(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in mixed_df.collect()}
    doc_sizes = defaultdict(list)
    sampled_words = Counter()
    for doc in sample_docs:
        doc_sizes[doc["source"]].append(words(doc["text"]))
        sampled_words[doc["source"]] += rows_by_id[doc["doc_id"]].taken
    targets = reference_targets(
        {source: sum(sizes) for source, sizes in doc_sizes.items()}
    )

    for doc in sample_docs:
        row, size = rows_by_id[doc["doc_id"]], words(doc["text"])
        assert row[1:4] == (
            size,
            sum(doc_sizes[doc["source"]]),
            pytest.approx(targets[doc["source"]]),
        )
        assert row.taken in (0, size, 2 * size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(doc_sizes[source]) / 2
        for source in targets
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )


def test_copy_counts_follow_exponentially_tilted_rates_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        (i, "aabc"[i % 4], int(rng.lognormvariate(5, 1.2)) + 1) for i in range(12_000)
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, source string, words int")
    weights = {"a": 1, "b": 1.4}
    result, repartitioned_result = (
        sorted(
            with_copy_counts(
                df, weights, MixSettings(budget=0.7), F.col("words")
            ).collect()
        )
        for df in (docs, docs.repartition(3))
    )
    assert result == repartitioned_result

    assert {row.copies for row in result if row.source == "c"} == {0}
    for source in weights:
        source_rows = [row for row in result if row.source == source]
        tilts = [math.log(row.rate) / row.size for row in source_rows if row.rate < 2]
        assert min(tilts) == pytest.approx(max(tilts)) and (tilts[0] > 0) == (
            source == "b"
        )
        assert all(
            math.exp(tilts[0] * row.size) >= 2 for row in source_rows if row.rate == 2
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=25
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
            for row in source_rows
        )
        short_docs = [row for row in source_rows if row.size < 150]
        assert sum(row.copies for row in short_docs) == pytest.approx(
            sum(row.rate for row in short_docs), rel=0.03
        )


def test_edge_case_documents_are_upsampled_intact(odd_docs, either_size):
    mixed_df = mix_corpus(odd_docs, (5, 2, 1))
    source_sizes = Counter()
    sampled_words = Counter()
    rows = mixed_df.collect()
    for _, text, _, source in EDGE_CASE_DOCUMENTS:
        source_sizes[source] += words(text)
    for row in rows:
        sampled_words[row.source] += words(row.text)

    assert mixed_df.columns == odd_docs.columns
    assert_columns_preserved(rows)
    assert all(words(row.text) for row in rows)
    assert all(
        count <= 2 * EDGE_CASE_DOCUMENTS.count(row)
        for row, count in Counter(row[:4] for row in rows).items()
    )
    assert all(
        sampled_words[name] == target
        for name, target in reference_targets(source_sizes).items()
        if name != "a"
    )


def test_sources_with_duplicate_rows_or_null_ids_meet_targets(spark, either_size):
    duplicate_rows = [(1, generate_text(1, 10), "en", "a")] * 40
    null_id_rows = [(None, generate_text(seed, 10), "en", None) for seed in range(40)]
    docs = with_conflicting_columns(
        make_documents_df(spark, duplicate_rows + null_id_rows)
    )
    result, repartitioned_result = (
        mix_corpus(df, (1,)).collect() for df in (docs, docs.repartition(3))
    )

    assert Counter(row.source for row in result) == {"a": 60, None: 60}
    assert Counter(result) == Counter(repartitioned_result)
    assert_columns_preserved(result)


def test_handles_empty_input_and_rejects_negative_weights(no_docs):
    assert with_copy_counts(no_docs, (1,)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        with_copy_counts(no_docs, (1, -1))
