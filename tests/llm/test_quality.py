"""Tests for the document quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from sidelined.llm import jobs
from sidelined.llm.quality import (
    STATISTIC_NAMES,
    QualitySettings,
    fit_quality_model,
    fit_isotonic_regression,
    with_quality_score,
    with_text_statistics,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_columns_preserved
from tests.support import assert_same_rows, read_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    knots, probabilities = fit_isotonic_regression(
        [(0, 0, 1), (1, 1, 1), (2, 1, 3), (3, 2, 2)]
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_fit_matches_dense_solution_and_learns_circular_boundary(spark, monkeypatch):
    monkeypatch.setattr("sidelined.llm.quality._ROWS_PER_TASK", 500)
    points = np.zeros((1_500, len(STATISTIC_NAMES)))
    points[:, :2] = np.random.default_rng(1).normal(size=(1_500, 2))
    labels = 1.0 * (np.hypot(*points[:, :2].T) < 1.2)
    train_df = spark.createDataFrame(
        pa.table({"statistics": points.tolist(), "label": labels})
    ).repartition(3)
    model = fit_quality_model(
        train_df, QualitySettings(features=200, bandwidth=1, penalty=0.5)
    )

    features = model.features(points)
    scaled = points[:200, :2] / points[:, :2].std(axis=0)
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    assert np.abs(features[:200, :-1] @ features[:200, :-1].T - kernel).mean() < 0.08
    gradient = features.T @ (features @ model.weights - labels) + 0.5 * np.append(
        model.weights[:-1], 0
    )
    assert np.abs(gradient).max() < 1e-7
    assert (
        np.mean((model.scores(points) > 0.5) == labels) > 0.97
        and (np.diff(model.chances) > 0).all()
    )


def test_predicts_held_out_labels_accurately_without_leakage(
    spark, learning_dir, tmp_path
):
    scored_table = jobs.quality_scores(spark, learning_dir).toArrow()
    labels = read_rows(learning_dir, "labels")
    rows_by_id = {row["doc_id"]: row for row in scored_table.to_pylist()}
    held_out = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in labels
        if is_held_out(label["doc_id"])
    ]

    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows_by_id.values()
    )
    assert np.mean([row["predicted"] == quality for row, quality in held_out]) > 0.92
    brier_score = np.mean([(row["score"] - quality) ** 2 for row, quality in held_out])
    assert brier_score < 0.5 * np.var([quality for _, quality in held_out])

    flipped_labels = [
        {**label, "quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    invalid_labels = [{"doc_id": None, "quality": 0}, {"doc_id": 1, "quality": None}]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels * 2 + invalid_labels),
        tmp_path / "labels.parquet",
    )
    docs_table = pq.read_table(
        f"{learning_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scored_table)


def test_handles_edge_case_rows(odd_docs, no_docs):
    train_df = with_text_statistics(odd_docs).selectExpr(
        "statistics", "int(n_chars > 100) AS label"
    )
    rows = with_quality_score(odd_docs, fit_quality_model(train_df)).collect()

    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert_columns_preserved(rows, "score")
    for subset_df, expected_score in [
        (train_df.limit(0), 0.5),
        (train_df.filter("label = 1").limit(1), 1),
    ]:
        assert {
            row.score
            for row in with_quality_score(odd_docs, fit_quality_model(subset_df))
            .select("score")
            .collect()
        } == {expected_score}
    assert (
        with_quality_score(no_docs, fit_quality_model(train_df.limit(0))).collect()
        == []
    )
