"""Tests for the n-gram Jaccard join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from sidelined.llm import jobs
from sidelined.llm.components import connected_components
from sidelined.llm.crowds import ISOLATED_BAND, assign_bands
from sidelined.llm.jaccard_join import JaccardJoin
from sidelined.llm.lsh_forest import LSHForest, pairwise_intersection_sizes
from sidelined.sources.tables import create_small_df
from tests.llm.corpus import assert_columns_preserved, make_documents_df, generate_text
from tests.support import to_sorted_tuples


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_similar_pairs(texts: dict) -> dict:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_clusters(doc_ids, edges) -> list[tuple]:
    clusters = {doc_id: {doc_id} for doc_id in doc_ids}
    for a, b in edges:
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, min(clusters[doc_id]), sum(doc_id in pair for pair in edges))
        for doc_id in sorted(doc_ids)
    ]


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_docs):
    texts = {row["doc_id"]: row["text"] for row in sample_docs}
    assert to_sorted_tuples(
        jobs.near_duplicate_classes(spark, data_dir)
    ) == reference_clusters(texts, brute_force_similar_pairs(texts))


def test_dense_clusters_chains_and_threshold_pairs_match_brute_force(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr("sidelined.llm.jaccard_join.BLOCK_TEXTS", 16)
    monkeypatch.setattr("sidelined.llm.jaccard_join.CROWD_BLOCKS", 2)
    rng = random.Random(1)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    dense_cluster = [
        " ".join(f"x{i}" if rng.random() < 0.012 else word for word in base_words)
        for i in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    at_threshold = [
        generate_text(seed, num_words)
        for seed in range(10, 30)
        for num_words in (83, 84, 104)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, 20)}" for seed in range(30, 70)
    ]
    corpus = [
        *dense_cluster,
        *chain,
        *at_threshold,
        *shared_prefix_texts,
        *[chain[4]] * 5,
        "Two  words",
        "two words",
        "two",
    ]
    texts = dict(enumerate(rng.sample(corpus, len(corpus))))
    join = JaccardJoin(make_documents_df(spark, texts.items()))
    edges = brute_force_similar_pairs(texts)

    assert to_sorted_tuples(join.classes()) == reference_clusters(texts, edges)
    canonical_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert to_sorted_tuples(join.membership()) == [
        (doc_id, canonical_ids[text]) for doc_id, text in texts.items()
    ]
    canonical_pairs = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= set(canonical_ids.values())
    ]
    assert to_sorted_tuples(join.pairs()) == canonical_pairs and 0.8 in edges.values()


@pytest.mark.parametrize("crowd_blocks", [2, 100], ids=["as a crowd", "by all tiles"])
def test_deduplication_skips_edges_within_dense_cluster_but_keeps_outgoing_edges(
    spark, monkeypatch, crowd_blocks
):
    monkeypatch.setattr("sidelined.llm.jaccard_join.BLOCK_TEXTS", 8)
    monkeypatch.setattr("sidelined.llm.jaccard_join.CROWD_BLOCKS", crowd_blocks)
    dense_cluster = [
        f"{generate_text(1, 104)} {generate_text(seed, 8)}" for seed in range(10, 70)
    ]
    single_match_texts = [
        f"{generate_text(1, 104)} {generate_text(seed, 33)}" for seed in range(10, 20)
    ]
    unmatched_texts = [
        f"{generate_text(1, 104)} {generate_text(seed, 33)}" for seed in range(70, 75)
    ]
    texts = dict(enumerate([*dense_cluster, *single_match_texts, *unmatched_texts]))

    assert [
        degree
        for _, _, degree in reference_clusters(texts, brute_force_similar_pairs(texts))[
            60:
        ]
    ] == [1] * 10 + [0] * 5
    deduplicated_df = JaccardJoin(make_documents_df(spark, texts.items())).survivors()
    assert [row[0] for row in to_sorted_tuples(deduplicated_df)] == [0, *range(70, 75)]


def test_deduplication_finds_all_edges_in_medium_bucket_alongside_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr("sidelined.llm.jaccard_join.BLOCK_TEXTS", 8)
    dense_cluster = [f"{generate_text(1, 200)} x{i}" for i in range(100)]
    # A shared prefix puts these in LSH buckets of up to eight blocks, where each text has exactly one near-duplicate.
    paired_texts = [
        f"{generate_text(2, 104)} {generate_text(seed, num_words)}"
        for seed in range(10, 40)
        for num_words in (14, 15)
    ]
    texts = dict(enumerate([*dense_cluster, *paired_texts]))
    expected = sorted(
        {
            cluster_id
            for _, cluster_id, _ in reference_clusters(
                texts, brute_force_similar_pairs(texts)
            )
        }
    )

    assert expected == [0, *range(100, 160, 2)]
    assert [
        row[0]
        for row in to_sorted_tuples(
            JaccardJoin(make_documents_df(spark, texts.items())).survivors()
        )
    ] == expected


def test_skips_pairwise_comparison_for_near_identical_and_shared_prefix_texts(
    spark, monkeypatch
):
    monkeypatch.setattr("sidelined.llm.jaccard_join.BLOCK_TEXTS", 8)
    monkeypatch.setattr("sidelined.llm.jaccard_join.CROWD_BLOCKS", 2)
    near_duplicates = [
        f"{generate_text(1, 100)} x{i} {generate_text(2, 100)}" for i in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(seed, 20)}" for seed in range(10, 160)
    ]
    texts = dict(
        enumerate([*near_duplicates, *near_duplicates[:3], *shared_prefix_texts])
    )
    original_search = JaccardJoin._search
    tile_counts = []

    def search_spy(join, tiles, *args):
        tile_counts.append(tiles.count())
        return original_search(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    clusters = to_sorted_tuples(
        JaccardJoin(make_documents_df(spark, texts.items())).classes()
    )
    assert clusters == [
        (doc_id, 0, 152) if doc_id < 153 else (doc_id, doc_id, 0) for doc_id in texts
    ]
    assert tile_counts == [0]


def test_band_assignment_at_threshold_across_buckets_and_without_first_block(spark):
    rng = random.Random(2)
    base_words = generate_text(1, 150).split()
    edited_texts = [
        " ".join(
            f"x{rng.randrange(9)}" if rng.random() < 0.02 else word
            for word in base_words
        )
        for _ in range(120)
    ]
    # Two texts with 80 shared shingles and 10 unique shingles each are exactly at the threshold.
    boundary_texts = [
        f"{generate_text(2, 84)} {generate_text(seed, 10 + seed % 2)}"
        for seed in range(10, 16)
    ]
    texts = dict(enumerate([*edited_texts, *boundary_texts]))
    # Assign the edited texts round-robin to three buckets, the last of which has no first block.
    bucket_blocks = [
        *((vertex % 3, 1 if vertex % 3 == 2 else vertex % 2) for vertex in range(120)),
        *[(3, 0)] * 6,
    ]
    rows = [
        (*bucket_blocks[vertex], 2, vertex, 2, len(shingles(text)), text)
        for vertex, text in texts.items()
    ]
    schema = "grove bigint, block bigint, blocks bigint, vertex bigint, copies bigint, size int, text string"
    assignments = to_sorted_tuples(
        assign_bands(create_small_df(spark, rows, schema), LSHForest())
    )
    edges = brute_force_similar_pairs(texts)

    bands = [band for _, band, _ in assignments]
    assert (
        bands[-6:] == [120, ISOLATED_BAND] * 3
        and len(set(bands)) == 4
        and len(assignments) < len(texts)
    )
    assert all(
        count == (0 if band == ISOLATED_BAND else 2 * bands.count(band) - 2)
        for _, band, count in assignments
    )
    for (left_id, left_band, _), (right_id, right_band, _) in combinations(
        assignments, 2
    ):
        assert left_band != right_band or ((left_id, right_id) in edges) == (
            left_band != ISOLATED_BAND
        )


def test_handles_edge_case_documents(odd_docs):
    join = JaccardJoin(odd_docs)
    clusters = to_sorted_tuples(join.classes())
    deduplicated_df = join.survivors()

    assert [row for row in clusters if row[2]] == [(1, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert len(clusters) == 13 and all(
        doc_id == cluster_id for doc_id, cluster_id, degree in clusters if not degree
    )
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == odd_docs.columns
    assert len(rows) == 11 and [row.doc_id for row in rows if row.doc_id in (1, 2)] == [
        1
    ]
    assert_columns_preserved(rows)


def test_handles_empty_input(no_docs):
    join = JaccardJoin(no_docs)
    assert (
        join.classes().collect()
        == join.survivors().collect()
        == join.pairs().collect()
        == []
    )


def test_empirical_recall_at_threshold_matches_collision_probability():
    forest, hits = LSHForest(recall=0.9, trees=8), 0
    for seed in range(600):
        shingle_sets = [
            forest.shingles(generate_text(seed, num_words)) for num_words in (44, 54)
        ]
        hits += forest.candidates(
            np.stack(list(map(forest.labels, shingle_sets))), np.array([40, 50])
        )[0, 1]
    assert hits / 600 == pytest.approx(
        forest.chance_to_meet(0.8, forest.root_depth), abs=0.03
    )
    assert (
        forest.chance_to_meet(0.8, forest.root_depth)
        >= 0.9
        > forest.chance_to_meet(0.8, forest.root_depth + 1)
    )


def test_search_depth_depends_on_lowest_possible_match_similarity():
    labels = np.array([[0], [1 << 8], [1 << 16]], np.uint64)
    assert np.argwhere(
        LSHForest().candidates(labels, np.array([50, 50, 50]))
    ).tolist() == [[0, 1]]
    assert not LSHForest().candidates(labels, np.array([2, 2, 2])).any()
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=4)


def test_intersection_sizes_are_exact_across_multiple_passes(monkeypatch):
    monkeypatch.setattr("sidelined.llm.lsh_forest._CELLS", 64)
    shingle_sets = [
        np.unique(np.random.default_rng(seed).integers(300, size=100, dtype=np.uint64))
        for seed in range(8)
    ]
    intersection_sizes = pairwise_intersection_sizes(shingle_sets)
    assert all(
        intersection_sizes[a, b]
        == len(np.intersect1d(shingle_sets[a], shingle_sets[b]))
        for a, b in combinations(range(8), 2)
    )


def test_connected_components_of_ascending_chain_and_star(spark):
    edges = [
        *((i, i + 1) for i in range(12)),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    rows = connected_components(
        create_small_df(spark, edges, "vertex bigint, other bigint")
    ).collect()
    members = {
        component_id: sorted(
            vertex for vertex, component in rows if component == component_id
        )
        for _, component_id in rows
    }
    assert sorted(members.values()) == [list(range(13)), [*range(100, 140), 200], [300]]
