"""Tests comparing cover trees and near-duplicate vector groups with brute-force results."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm import embedding_dedup, queries, sql
from starloom.llm.batches import map_batches
from starloom.llm.cover_tree import (
    CoverTree,
    chord_distance,
    find_dense_centre,
    find_similar_pairs,
    l2_normalize,
)
from starloom.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from tests.llm.corpora import (
    brute_force_components,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_clustered_vectors(count, dimensions, seed=0):
    """Generate clusters of varying spread, so many cosine similarities lie near any threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dimensions))[rng.integers(8, size=count)]
    spread = rng.choice([0, 0.02, 0.27, 2], size=(count, 1))
    return (centres + spread * rng.normal(size=(count, dimensions))).astype(np.float32)


def brute_force_groups(vectors, labels):
    points = l2_normalize(vectors)
    adjacency = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    groups = brute_force_components(range(len(points)), lambda a, b: adjacency[a, b])
    return [
        (n, int(adjacency[n].sum()) - 1, group, n == group)
        for n, group in enumerate(groups)
    ]


def test_levels_satisfy_nesting_separation_and_covering_invariants():
    tree = CoverTree.build(
        l2_normalize(make_clustered_vectors(300, 4)), finest_radius=0.1
    )
    for depth, level in enumerate(tree.levels[:-1]):
        count, scale = len(level.radius), 2 / 2**depth
        centres = tree.points[:count]
        assert level.owner[:count].tolist() == list(range(count))
        assert (
            chord_distance(centres @ centres.T)[np.triu_indices(count, 1)] > scale
        ).all()
        distances = np.linalg.norm(tree.points - centres[level.owner], axis=1)
        assert (distances <= level.radius[level.owner] + 1e-7).all()
        assert level.radius.max() <= 2 * scale


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("least_cosine", [0, 0.93, 0.999])
def test_dual_tree_traversal_matches_brute_force(dimensions, least_cosine):
    points = l2_normalize(make_clustered_vectors(500, dimensions))
    left, right = (
        CoverTree.build(part, chord_distance(least_cosine) / 4)
        for part in np.split(points, 2)
    )
    expected = left.points @ right.points.T >= least_cosine
    assert (find_similar_pairs(left, right, least_cosine) == expected).all()


@pytest.mark.parametrize(
    ("dimensions", "block_size", "bundle_bytes"), [(3, 12, 100_000), (32, 60, 1)]
)
def test_groups_across_many_blocks_match_brute_force(
    spark, dimensions, block_size, bundle_bytes
):
    vectors = make_clustered_vectors(500, dimensions)
    vectors[:80] = vectors[0] * 2.0 ** np.arange(-40, 40)[:, None]
    labels = np.arange(500) % 10 // 8
    vectors_df = table(spark, zip(range(500), vectors, labels), VECTOR_SCHEMA)
    actual_df = find_near_duplicate_vectors(
        vectors_df, EmbeddingDedupConfig(0.93, block_size, bundle_bytes)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        brute_force_groups(vectors, labels)
    )


def test_dense_centre_requires_a_quarter_of_the_points():
    axes = np.eye(12)
    assert find_dense_centre(axes, 0.1) is None
    assert find_dense_centre(axes, -1e-6) is None
    assert (
        find_dense_centre(axes[[*range(12), 5, 5, 5]], 0.1).tolist() == axes[5].tolist()
    )


def test_large_near_duplicate_group_skips_pairwise_block_comparisons(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    # 800 near-duplicates, 20 vectors close to the similarity threshold, and 80 unrelated vectors.
    spread = np.repeat([0.05, 0.38, 100], [800, 20, 80])[:, None]
    vectors = (1 + spread * rng.normal(size=(900, 32))).astype(np.float32)
    vectors[:30], labels = vectors[30:60], np.zeros(900, int)
    pair_counts = []

    def spy_map_batches(df, batch_fn, schema):
        if "pairs" in df.columns:
            pair_counts.append(df.selectExpr("explode(pairs)").count())
        return map_batches(df, batch_fn, schema)

    monkeypatch.setattr(embedding_dedup, "map_batches", spy_map_batches)
    vectors_df = table(spark, zip(range(900), vectors, labels), VECTOR_SCHEMA)
    actual_df = find_near_duplicate_vectors(
        vectors_df, EmbeddingDedupConfig(0.93, block_size=40)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        brute_force_groups(vectors, labels)
    )
    # Even with full blocks, the near-duplicates alone would produce 20 * 21 / 2 block pairs.
    assert pair_counts[0] < 100


def test_query_matches_reference_sql(spark, tmp_path):
    vectors = [
        *make_clustered_vectors(200, 16).tolist(),
        None,
        [0] * 16,
        [None] * 16,
        [math.nan] * 16,
    ]
    labels = [n % 3 or None for n in range(204)]
    embeddings = pa.table([list(range(204)), vectors, labels], schema=VECTOR_SCHEMA)
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect().register("embeddings", embeddings).sql(sql.EMBEDDING_GROUPS)
    )
    assert to_sorted_tuples(
        queries.embedding_groups(spark, str(tmp_path))
    ) == to_sorted_tuples(expected.fetchall())


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    cases = [
        (10 + n, vector, 1, 0, 10 + n, True)
        for n, vector in enumerate(2 * invalid_vectors)
    ] + [
        (1, [1, 0], 1, 3, 1, True),
        (1, [1, 0], 1, 3, 1, True),
        (2, [3e38, 1e37], 1, 3, 1, False),
        (None, [1e-40, 0], 1, 3, 1, False),
        (3, [1, 0, 0], 1, 0, 3, True),
        (4, [1, 0], 2, 0, 4, True),
        (5, [1, 0], None, 0, 5, True),
        (6, [1, 0], None, 0, 6, True),
        (None, None, None, 0, None, False),
    ]
    actual_df = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, cases, VECTOR_SCHEMA))
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        [(case[0], *case[3:]) for case in cases]
    )
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []
