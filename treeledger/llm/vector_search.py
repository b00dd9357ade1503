"""Exact top-k inner product search, with one KD-tree per vector shard.

Shards and query blocks are bounded in size, and a task processes one of each at a time. Nothing is broadcast, so the
search scales to any number of vectors and queries.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    desc,
    explode,
    floor,
    forall,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from treeledger.llm.batches import sizes_to_offsets
from treeledger.llm.kd_tree import NO_SCORE, KdTree
from treeledger.sources.scratch import materialize

_SEARCH_RESULT_SCHEMA = (
    "query_id long, vector array<long>, hits array<struct<vec_id: long, score: long>>"
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize `(vec_id, embedding)` to `(vec_id, vector)`, mapping each component x to `floor(scale * x)`.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other columns are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    is_valid = col("vec_id").isNotNull() & forall(
        embedding, lambda x: F.abs(x) < float("inf")
    )
    vector = transform(embedding, lambda x: floor(x * scale))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


class ShardedKDTreeIndex:
    """KD-tree index over quantized vectors, about `shard_rows` per tree, materialized to shared storage for reuse.

    Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded.
    """

    def __init__(self, vectors: DataFrame, shard_rows: int = 8192, leaf_rows: int = 64):
        def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
            tree = KdTree.build(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), leaf_rows
            )
            return pa.table({"shard": [key[0].as_py()], "tree": [tree.to_bytes()]})

        vectors = materialize(_deduplicate_vectors(vectors))
        self.shards = max(1, ceil(vectors.count() / shard_rows))
        shard_groups = vectors.withColumn(
            "shard", _hash_partition_id("vec_id", "shard", self.shards)
        ).groupBy("shard")
        self.trees = materialize(
            shard_groups.applyInArrow(build_tree, "shard long, tree binary")
        )

    def top_k(self, queries: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
        """Return up to k matches per quantized query, ranked by inner product, as `(query_id, rank, vec_id, score)`.

        The vector with the query's own id is excluded, and ties go to the smaller id. Each query first searches one
        shard, then uses the kth score from that shard as a lower bound to prune the search of the remaining shards.
        """
        queries = materialize(
            _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        num_blocks = max(1, ceil(queries.count() / block_rows))
        initial_shard = _hash_partition_id("query_id", "shard", self.shards)
        first_pass_queries = queries.withColumns(
            {"shard": initial_shard, "floor": lit(None).cast("long")}
        )
        results = self._search(first_pass_queries, ceil(num_blocks / self.shards), k)
        if self.shards > 1:
            results = materialize(results)
            other_shard = explode(
                array_remove(_all_partition_ids(self.shards), initial_shard)
            ).alias("shard")
            second_pass_queries = results.select(
                "query_id",
                "vector",
                other_shard,
                get("hits", k - 1)["score"].alias("floor"),
            )
            results = results.unionByName(
                self._search(second_pass_queries, num_blocks, k)
            )
        rank = (
            row_number()
            .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
            .alias("rank")
        )
        hits = results.select("query_id", inline("hits"))
        return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)

    def _search(self, routed_queries: DataFrame, num_blocks: int, k: int) -> DataFrame:
        """Run `(query_id, vector, shard, floor)` queries against their shards, in `num_blocks` blocks per shard."""

        def search_block(queries: pa.Table, tree_table: pa.Table) -> pa.Table:
            ids, scores = np.empty((2, len(queries), 0), np.int64)
            if len(queries) and len(tree_table):
                min_scores = queries["floor"].fill_null(NO_SCORE).to_numpy()
                tree = KdTree.from_bytes(tree_table["tree"][0].as_py())
                results = tree.search(
                    queries["query_id"].to_numpy(),
                    _to_matrix(queries["vector"]),
                    min_scores,
                    k,
                )
                ids, scores = results.ids, results.scores
            hit_mask = scores != NO_SCORE
            hits = pa.StructArray.from_arrays(
                [ids[hit_mask], scores[hit_mask]], ["vec_id", "score"]
            )
            hits = pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(hit_mask.sum(axis=1)), pa.int32()), hits
            )
            return pa.table(
                {
                    "query_id": queries["query_id"],
                    "vector": queries["vector"],
                    "hits": hits,
                }
            )

        routed_queries = routed_queries.withColumn(
            "block", _hash_partition_id("query_id", "block", num_blocks)
        ).groupBy("shard", "block")
        trees = self.trees.withColumn(
            "block", explode(_all_partition_ids(num_blocks))
        ).groupBy("shard", "block")
        return routed_queries.cogroup(trees).applyInArrow(
            search_block, _SEARCH_RESULT_SCHEMA
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(id_col: str, salt: str, num_partitions: int) -> Column:
    return pmod(xxhash64(lit(salt), id_col), lit(num_partitions))


def _all_partition_ids(num_partitions: int) -> Column:
    return sequence(lit(0).cast("long"), lit(num_partitions - 1))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
