from math import inf, nan
from operator import mul

import numpy as np
import pytest

from tests.llm.samples import assert_matches_sql
from tests.support import assert_rows_equal
from treeledger.llm import queries, queries_sql
from treeledger.llm.kd_tree import NO_SCORE, KdTree
from treeledger.llm.vector_search import ShardedKDTreeIndex, quantize

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(
                scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
            )[:k],
            1,
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize(("extent", "dimensions"), [(2, 3), (100, 16), (10**9, 4)])
def test_sharded_search_handles_ties_and_heavily_duplicated_vector(
    spark, extent, dimensions
):
    points = np.random.default_rng(extent).integers(-extent, extent, (600, dimensions))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -300))
    vectors_df = spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    neighbors_df = ShardedKDTreeIndex(vectors_df, shard_rows=100, leaf_rows=4).top_k(
        vectors_df.filter("vec_id % 10 = 0"), 5, block_rows=25
    )
    assert_rows_equal(neighbors_df, brute_force_top_k(vectors, range(-300, 300, 10), 5))


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [nan, 1.0]),
        (13, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, []),
        (2, [1.0]),
        (2, [1.0]),
        (3, [0.0, 1.0]),
        (3, [0.25, 0.25, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        invalid_rows + valid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantize(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS shard", "3 AS score")
    )
    expected = {0: [128, -1], 1: [], 2: [256], 3: [64, 64, 256]}
    for shard_rows in (1, 100):
        assert_rows_equal(
            ShardedKDTreeIndex(vectors_df, shard_rows).top_k(vectors_df, 5),
            brute_force_top_k(expected, expected, 5),
        )
    assert ShardedKDTreeIndex(vectors_df.limit(0)).top_k(vectors_df, 5).collect() == []
    assert ShardedKDTreeIndex(vectors_df).top_k(vectors_df.limit(0), 5).collect() == []


def test_bounding_boxes_are_tight_and_score_lower_bound_improves_pruning():
    points = np.random.default_rng(0).normal(0, 1000, (5000, 3)).astype(np.int64)
    tree = KdTree.from_bytes(KdTree.build(np.arange(5000), points, 16).to_bytes())
    for (start, end), low, high in zip(tree.spans, tree.lows, tree.highs):
        assert (low == tree.points[start:end].min(axis=0)).all() and (
            high == tree.points[start:end].max(axis=0)
        ).all()
    unbounded_result = tree.search(np.arange(50), points[:50], np.full(50, NO_SCORE), 5)
    bounded_result = tree.search(np.arange(50), points[:50], unbounded_result.floors, 5)
    assert (
        bounded_result.ids == unbounded_result.ids
    ).all() and bounded_result.compared < unbounded_result.compared < 0.1 * 50 * 5000


def test_raises_when_scores_overflow_int64():
    points = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        KdTree.build(np.arange(2), points, 4).search(
            np.arange(2), points, np.full(2, NO_SCORE), 1
        )


def test_query_matches_reference_sql(spark, large_sample):
    result_df = queries.nearest_vectors(spark, large_sample)
    assert_matches_sql(
        result_df, large_sample, "embeddings", queries_sql.NEAREST_VECTORS
    )
