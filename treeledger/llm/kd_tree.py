"""KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass
from io import BytesIO

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class KdTree:
    """An array-backed complete binary tree: node n covers the rows `spans[n]`, and its children are 2n + 1 and 2n + 2.

    `lows[n]` and `highs[n]` are the corners of the node's minimum bounding box.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree by median splits on each node's widest dimension, until no leaf exceeds `leaf_size` rows."""
        num_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        lows = []
        highs = []
        for node in range(2 * num_leaves - 1):
            start, end = spans[node]
            node_points = points[order[start:end]]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            if node < num_leaves - 1:
                mid = len(node_points) // 2
                order[start:end] = order[start:end][
                    np.argpartition(
                        node_points[:, np.argmax(highs[-1] - lows[-1])], mid
                    )
                ]
                spans += [(start, start + mid), (start + mid, end)]
        min_dtype = np.min_scalar_type(-int(np.abs(points).max()) - 1)
        return cls(
            ids[order],
            points[order].astype(min_dtype),
            np.array(spans),
            *np.array([lows, highs], min_dtype),
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        return cls(**np.load(BytesIO(data)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> "Neighbours":
        """Return each query's top k rows that reach its minimum score, excluding self-matches.

        Queries traverse the tree as a batch, so each node costs one matrix product. Nodes are visited best-first by
        upper bound, and a branch is pruned for a query once its bounding box cannot reach the query's kth best score.
        """
        dimensions = self.points.shape[1]
        queries = np.pad(queries, [(0, 0), (0, max(dimensions - queries.shape[1], 0))])[
            :, :dimensions
        ]
        queries = queries.astype(self._exact_type(queries))
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        top_k = Neighbours(min_scores, k)

        def make_heap_entry(node: int, query_idx: np.ndarray) -> tuple:
            bounds = (
                positive[query_idx] @ self.highs[node]
                + negative[query_idx] @ self.lows[node]
            ).astype(np.int64)
            return -int(bounds.max()), node, query_idx, bounds

        frontier = [make_heap_entry(0, np.arange(len(queries)))]
        while frontier:
            _, node, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[bounds >= top_k.floors[query_idx]]
            if not len(query_idx):
                continue
            if node < len(self.spans) // 2:
                heapq.heappush(frontier, make_heap_entry(2 * node + 1, query_idx))
                heapq.heappush(frontier, make_heap_entry(2 * node + 2, query_idx))
            else:
                rows = slice(*self.spans[node])
                scores = (
                    queries[query_idx] @ self.points[rows].T.astype(queries.dtype)
                ).astype(np.int64)
                scores[query_ids[query_idx, None] == self.ids[rows]] = NO_SCORE
                top_k.offer(query_idx, self.ids[rows], scores)
        return top_k

    def _exact_type(self, queries: np.ndarray) -> type:
        """Choose a dtype for exact inner products. float64 is fastest, and is exact while no sum can exceed 53 bits."""
        max_abs_coords = np.maximum(
            np.abs(self.lows[0].astype(float)), np.abs(self.highs[0].astype(float))
        )
        max_abs_score = (np.abs(queries.astype(float)) @ max_abs_coords).max()
        if max_abs_score >= 2.0**63:
            raise OverflowError(
                "inner products may not fit in 64 bits; quantize with a smaller scale"
            )
        return np.float64 if max_abs_score < 2.0**52 else np.int64


class Neighbours:
    """The running top-k `ids` and `scores` per query, with ties broken by smaller id. Empty slots hold `NO_SCORE`."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.compared = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge one leaf's scores into the top k of the given queries, and raise their minimum scores."""
        self.compared += scores.size
        is_candidate = scores >= self.floors[query_idx, None]
        improved = is_candidate.any(axis=1)
        query_idx = query_idx[improved]
        scores = np.hstack(
            [
                self.scores[query_idx],
                np.where(is_candidate[improved], scores[improved], NO_SCORE),
            ]
        )
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, (len(query_idx), len(ids)))]
        )
        top_k_idx = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )
