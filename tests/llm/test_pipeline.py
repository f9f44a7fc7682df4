"""End-to-end tests that check the output of each corpus pipeline stage."""

from collections import Counter

import pytest

import corpus_pipeline
from sidelined.llm.pii import find_regex_spans
from sidelined.sources.tables import create_small_df
from tests.llm.corpus import COLUMNS, assert_columns_preserved
from tests.llm.test_jaccard_join import brute_force_similar_pairs, reference_clusters
from tests.support import read_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_applies_all_stages_and_skips_them_on_resume(
    spark, data_dir, sample_docs, tmp_path, monkeypatch
):
    result_df = corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path))
    *stage_outputs, encoded_rows = (read_rows(tmp_path, name) for name in STAGE_NAMES)
    filtered, deduplicated, masked, _ = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs
    )
    assert all(
        list(row) == COLUMNS and row["n_chars"] == len(row["text"])
        for rows in stage_outputs
        for row in rows
    )

    confusion_matrix = Counter(
        (label["quality"], label["doc_id"] in filtered)
        for label in read_rows(data_dir, "labels")
    )
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
    assert all(row in sample_docs for row in stage_outputs[0])
    assert (
        set(deduplicated)
        == {
            cluster_id
            for _, cluster_id, _ in reference_clusters(
                filtered, brute_force_similar_pairs(filtered)
            )
        }
        < set(filtered)
    )

    assert masked.keys() == deduplicated.keys() and masked != deduplicated
    for doc_id, text in deduplicated.items():
        assert not list(find_regex_spans(masked[doc_id]))
        assert (
            masked[doc_id] == text or list(find_regex_spans(text)) or "token = " in text
        )

    copy_counts = Counter(row["doc_id"] for row in stage_outputs[3])
    word_counts = {doc_id: len(text.split()) for doc_id, text in masked.items()}
    assert max(copy_counts.values()) == 2 and all(
        row["text"] == masked[row["doc_id"]] for row in stage_outputs[3]
    )
    assert sum(
        word_counts[doc_id] for doc_id in copy_counts.elements()
    ) == pytest.approx(1.5 * sum(word_counts.values()), rel=0.02)
    assert (
        Counter(row["doc_id"] for row in encoded_rows if row["round_trip"])
        == copy_counts
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    assert (
        corpus_pipeline.run_pipeline(
            spark, data_dir, str(tmp_path), resume=True
        ).count()
        == result_df.count()
        == len(encoded_rows)
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_case_and_empty_tables(spark, tmp_path, request, table):
    docs_df = request.getfixturevalue(table)
    labels = [(1, 1), (1, 1), (2, None), (None, 0), (3, 1)]
    docs_df.write.parquet(f"{tmp_path}/in/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/in/labels.parquet"
    )
    encoded_rows = corpus_pipeline.run_pipeline(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).collect()

    for name in STAGE_NAMES[:-1]:
        assert (
            spark.read.parquet(f"{tmp_path}/out/{name}.parquet").columns
            == docs_df.columns
        )
    assert all(row.round_trip and row.n_pieces for row in encoded_rows) and bool(
        encoded_rows
    ) == (table == "odd_docs")
    if encoded_rows:
        assert_columns_preserved(read_rows(tmp_path / "out", "mix"))
        assert 2 not in {row.doc_id for row in encoded_rows}
