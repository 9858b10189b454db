"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import EMBEDDING_SCHEMA, reference_components
from tests.support import make_dataframe, values
from tillwatch.llm import embedding_dedup
from tillwatch.llm.embedding_dedup import near_duplicate_vectors


def collect_duplicate_groups(spark, rows, **options):
    vectors_df = make_dataframe(
        spark,
        EMBEDDING_SCHEMA,
        [dict(zip(EMBEDDING_SCHEMA.names, r, strict=True)) for r in rows],
    )
    result_df = near_duplicate_vectors(vectors_df.repartition(3), **options).orderBy(
        "vec_id"
    )
    return values(result_df, "n_links", "component_id", "kept")


def assert_matches_brute_force(spark, vectors, labels, **options):
    vectors = vectors.astype(np.float32).astype(float)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_components(len(normalized), np.argwhere(adjacency).tolist())
    expected = [
        (adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(components)
    ]
    rows = zip(range(len(normalized)), vectors.tolist(), labels.tolist(), strict=True)
    assert collect_duplicate_groups(spark, rows, **options) == expected


def test_handles_clusters_exact_duplicates_and_label_skew(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 24))[rng.integers(150, size=1500)]
    vectors = centroids + rng.normal(scale=0.3, size=centroids.shape)
    vectors[:100] = vectors[100]
    labels = np.minimum(rng.integers(9, size=1500), 2)
    assert_matches_brute_force(spark, vectors, labels, block_vectors=700)


def test_handles_similarities_within_float32_error_of_threshold(spark):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(300, 64, 2))).Q
    vectors = np.concatenate([planes[:, :, 0], planes @ [0.93, math.sqrt(1 - 0.93**2)]])
    assert_matches_brute_force(spark, vectors, np.zeros(600, int))


def test_prunes_distant_block_pairs_for_low_rank_data(strained_spark, monkeypatch):
    pair_counts = []
    original_close_blocks = embedding_dedup._close_blocks

    def close_blocks_spy(*args):
        pairs_df = original_close_blocks(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(embedding_dedup, "_close_blocks", close_blocks_spy)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1000, 5)) @ rng.normal(size=(5, 32))
    assert_matches_brute_force(
        strained_spark, vectors, np.zeros(1000, int), block_vectors=10
    )
    assert pair_counts[0] < 100 * 101 / 2 / 3


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1)]
    singletons = [(0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e-30, 0.0], 1),
        (31, [1e30, 0.0], 1),
        (31, [1e30, 0.0], 1),
        (None, [2, 0], 1),
    ]
    duplicates = [(3, 30, True), (3, 30, False), (3, 30, False)]
    assert collect_duplicate_groups(spark, rows) == [
        (3, 30, False),
        *singletons,
        *duplicates,
    ]


def test_high_dimensional_vectors_are_not_truncated(spark):
    zeros = [0.0] * 100_000
    vectors = [
        [1.0, 0.0],
        [1.0, 0.1],
        [*zeros, 1.0, 0.0],
        [*zeros, 1.0, 0.1],
        [*zeros, 0.0, 1.0],
    ]
    actual = collect_duplicate_groups(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    )
    assert actual == [
        (1, 0, True),
        (1, 0, False),
        (1, 2, True),
        (1, 2, False),
        (0, 4, True),
    ]


def test_block_size_scales_with_input_up_to_task_limit(spark):
    def get_block_size(num_vectors, dimensions):
        group_col = F.struct(F.lit(dimensions).alias("length")).alias("group")
        points_df = spark.range(num_vectors).select(group_col)
        return points_df.select(
            embedding_dedup._block_size(points_df, 8, None)
        ).first()[0]

    num_blocks = 4 * spark.sparkContext.defaultParallelism
    assert [get_block_size(10, 56), get_block_size(9000 * num_blocks, 56)] == [
        4096,
        9000,
    ]
    assert [get_block_size(10**5 * num_blocks, 56), get_block_size(10, 4088)] == [
        65536,
        1024,
    ]


def test_double_precision_input_is_not_downcast(spark):
    rows = [(0, [1e300, 0.0], 1), (1, [1e-300, 0.0], 1)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    assert (
        values(near_duplicate_vectors(vectors_df), "n_links", "component_id")
        == [(1, 0)] * 2
    )
