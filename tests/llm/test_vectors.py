"""Test the pivot and collision vector indexes against brute-force search."""

import numpy as np
import pytest

from postwharf.llm import pivot_index
from postwharf.llm.collision_search import (
    CollisionIndex,
    SearchSettings,
    nearest_neighbours,
)
from postwharf.llm.pivot_index import IndexSettings, embedding_groups
from postwharf.llm.queries import embedding_duplicates, embedding_neighbours
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    collect_by_id,
    make_embeddings_df,
    with_conflicting_columns,
    write_table,
)
from tests.made_up import make_df


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def round_to_float32(matrix):
    return matrix.astype(np.float32).astype(np.float64)


def rotate_to_cosine(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_only_pairs_above_similarity_threshold(spark, tmp_path):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(2000, 64)))
    rotated = np.vstack(
        [
            rotate_to_cosine(rng, originals[:1000], 0.901),
            rotate_to_cosine(rng, originals[1000:], 0.899),
        ]
    )
    vectors = np.vstack([originals, 7 * rotated]).tolist()
    folder = write_table(
        tmp_path, "embeddings", list(enumerate(vectors)), EMBEDDING_SCHEMA
    )
    rows_by_id = collect_by_id(embedding_duplicates(spark, folder), "vec_id")
    linked_ids = [vec_id for vec_id in range(2000) if rows_by_id[vec_id].n_links]
    assert len(linked_ids) >= 950 and max(linked_ids) < 1000
    assert all(
        rows_by_id[2000 + vec_id][1:] == (1, vec_id, False) and rows_by_id[vec_id].kept
        for vec_id in linked_ids
    )


@pytest.mark.parametrize("sections", [1, 5])
def test_skewed_group_counts_are_exact_regardless_of_list_partitioning(
    spark, monkeypatch, sections
):
    monkeypatch.setattr(pivot_index, "_sections", lambda *_: sections)
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.normal(size=(200, 64)))
    near_duplicates = rotate_to_cosine(rng, centres[[0] * 150], 0.995)
    (orthogonal,) = rotate_to_cosine(np.random.default_rng(3), centres[[1]], 0)
    chain = [
        centres[1] * np.cos(angle) + orthogonal * np.sin(angle)
        for angle in (0.3, 0.6, 0.9)
    ]
    vectors = round_to_float32(
        np.vstack(
            [centres, near_duplicates, near_duplicates[:20], chain, centres[[2] * 40]]
        )
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9).astype(
        float
    )
    component_ids = (np.linalg.matrix_power(adjacency, 4) > 0).argmax(axis=1)
    result = embedding_groups(
        make_embeddings_df(spark, vectors.tolist()),
        settings=IndexSettings(tile_size=64),
    )
    assert collect_sorted_rows(result) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_invalid_vectors_have_no_links(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (None, [1.0] * 16),
        (50, [1.0] * 16),
        (50, [1.0] * 16),
        (51, [3e38] * 16),
    ]
    result = embedding_groups(
        with_conflicting_columns(make_df(spark, rows, EMBEDDING_SCHEMA))
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [None, *range(2 * len(INVALID_VECTORS))]
    ]
    assert collect_sorted_rows(result) == [
        *singletons,
        (50, 2, 50, True),
        (50, 2, 50, True),
        (51, 2, 50, False),
    ]
    assert embedding_groups(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("length", "norm_spread"), [(64, 0), (64, 0.5), (3, 0.5), (300, 0)]
)
def test_single_block_recall(length, norm_spread):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.normal(size=(4000, length))) * rng.lognormal(
        0, norm_spread, (4000, 1)
    )
    dot_products = vectors[:100] @ vectors.T
    dot_products[np.arange(100), np.arange(100)] = -np.inf
    neighbours = CollisionIndex(vectors, SearchSettings()).search(
        vectors[:100], np.arange(100), 20
    )
    assert (
        np.mean(
            [
                np.isin(np.argsort(-exact_scores)[:20], rows)
                for exact_scores, (rows, _) in zip(dot_products, neighbours)
            ]
        )
        >= 0.95
    )


def test_collision_index_prunes_most_candidates_before_verification(monkeypatch):
    verified_counts = []
    original_verify = CollisionIndex._verify
    monkeypatch.setattr(
        CollisionIndex,
        "_verify",
        lambda *args: verified_counts.append(len(args[1])) or original_verify(*args),
    )
    vectors = normalize_rows(np.random.default_rng(5).normal(size=(16_000, 64)))
    CollisionIndex(vectors, SearchSettings()).search(vectors[:30], np.arange(30), 20)
    assert sum(verified_counts) < 0.25 * 30 * len(vectors)


def test_neighbours_across_blocks_are_ranked_by_exact_dot_product(spark):
    vectors = round_to_float32(np.random.default_rng(6).normal(size=(1500, 32)))
    embeddings = make_embeddings_df(spark, vectors.tolist())
    small_block_settings = SearchSettings(block_size=400)
    actual = collect_sorted_rows(
        nearest_neighbours(
            embeddings,
            embeddings.filter("vec_id < 50"),
            20,
            settings=small_block_settings,
        )
    )
    dot_products = vectors[:50] @ vectors.T
    dot_products[np.arange(50), np.arange(50)] = -np.inf
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(50) for rank in range(1, 21)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    assert all(
        score == pytest.approx(dot_products[query, neighbour], rel=1e-12)
        for query, _, neighbour, score in actual
    )
    assert (
        np.mean(
            [
                (dot_products[query] > dot_products[query, neighbour]).sum() < 20
                for query, _, neighbour, _ in actual
            ]
        )
        >= 0.95
    )


def test_small_candidate_set_is_returned_in_full_with_ties_broken_by_lowest_id(
    spark, tmp_path
):
    valid_rows = [
        (20, [1.0] * 16),
        (20, [1.0] * 16),
        (31, [2.0] * 16),
        (30, [2.0] * 16),
        (32, [-1.0] * 16),
    ]
    rows = [*enumerate(INVALID_VECTORS), (None, [9.0] * 16), *valid_rows]
    expected = [(20, 1, 30, 32.0), (20, 2, 31, 32.0), (20, 3, 32, -16.0)]
    assert (
        collect_sorted_rows(
            embedding_neighbours(
                spark, write_table(tmp_path, "embeddings", rows, EMBEDDING_SCHEMA)
            )
        )
        == expected
    )

    embeddings = with_conflicting_columns(make_df(spark, rows, EMBEDDING_SCHEMA))
    empty_df = make_embeddings_df(spark, [])
    assert (
        collect_sorted_rows(
            nearest_neighbours(embeddings, embeddings.filter("vec_id = 20"), 1)
        )
        == expected[:1]
    )
    assert (
        nearest_neighbours(empty_df, embeddings).collect()
        == nearest_neighbours(embeddings, empty_df).collect()
        == []
    )
