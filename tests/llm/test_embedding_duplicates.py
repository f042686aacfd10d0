"""Test the subspace similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq

from scanprep.llm import embedding_duplicates as subspaces
from scanprep.llm import queries
from scanprep.llm.embedding_duplicates import find_embedding_duplicates
from scanprep.sources.tables import create_small_table
from tests.llm.corpus import components_of, sample_folder, with_clashing_columns
from tests.support.checks import assert_same_rows


def vectors_table(spark, rows, element_type="double"):
    return create_small_table(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    labels = components_of(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(adjacency)))]
    )
    return [
        (vec_id, int(n), labels[vec_id], labels[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_query_matches_brute_force(spark):
    table = pq.read_table(f"{sample_folder()}/embeddings.parquet")
    expected = brute_force(
        table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist())
    )
    assert_same_rows(queries.duplicate_embeddings(spark, sample_folder()), expected)


def test_finds_all_pairs_across_cell_and_tile_boundaries(spark, no_broadcast):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 20))
    near_threshold = np.repeat(centroids, 6, axis=0) + rng.normal(size=(900, 20)) * 0.35
    dense_cluster = centroids[0] + rng.normal(size=(600, 20)) * 1e-4
    vectors = np.vstack(
        [
            near_threshold * rng.uniform(0.1, 9, (900, 1)),
            dense_cluster,
            [centroids[1]] * 200,
        ]
    ).astype("f4")
    ids = rng.permutation(len(vectors)).tolist()
    df = vectors_table(spark, zip(ids, vectors.tolist()), "float")
    assert_same_rows(
        find_embedding_duplicates(df, values_per_cell=4000),
        brute_force(ids, vectors.astype(float)),
    )


def test_high_dimensional_vectors_match_brute_force_with_low_replication(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    into_tiles = subspaces._into_tiles
    tiled_dfs = []
    monkeypatch.setattr(
        subspaces,
        "_into_tiles",
        lambda *args: tiled_dfs.append(into_tiles(*args)) or tiled_dfs[0],
    )
    vectors = (
        np.repeat(rng.normal(size=(1000, 768)), 3, axis=0)
        + rng.normal(size=(3000, 768)) / 3
    ).astype("f4")
    expected = brute_force(list(range(3000)), vectors.astype(float))
    assert 1000 < sum(n_links for _, n_links, *_ in expected) < 5000
    df = vectors_table(spark, enumerate(vectors), "float")
    assert_same_rows(find_embedding_duplicates(df), expected)
    assert tiled_dfs.pop().count() == len(vectors)
    assert_same_rows(find_embedding_duplicates(df, values_per_cell=300_000), expected)
    assert tiled_dfs.pop().count() == 4 * len(vectors)


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (None, [1.0, 0.0]),
        (10, [1e300, 0.0]),
        (11, [1e-300, 0.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (20, [0.0, 1.0]),
        (20, [0.0, 1.0]),
        (21, [0.0, -1.0]),
        (30, [2.0]),
        (31, [3.0]),
    ]
    rows += [
        (40, [0.9 + 1e-9, math.sqrt(0.19), 0.0]),
        (41, [0.9 - 1e-9, -math.sqrt(0.19), 0.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), None, 21, 41]
    ]
    expected += [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (20, 1, 20, True),
        (20, 1, 20, True),
    ]
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (12, 1, 12, True),
        (40, 1, 12, False),
    ]
    assert_same_rows(
        find_embedding_duplicates(with_clashing_columns(vectors_table(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(vectors_table(spark, [])).collect() == []
