"""A ball tree for maximum inner product search over one shard of integer vectors.

For a query q, scores within a ball are at most dot(q, centre) + |q| * radius. The search visits the child
with the higher upper bound first and prunes nodes whose bound cannot beat the current k-th result.
"""

from typing import NamedTuple

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max
# Sentinel score and ID for an empty result slot, which ranks below every real candidate.
NO_SCORE, NO_ID = -_INT64_MAX - 1, _INT64_MAX
# Below this limit, integer dot products are exact in floating point regardless of summation order.
_EXACT_FLOAT_LIMIT = 2.0**52
_ROUNDING_MARGIN = 1e-9
_MIN_SPLIT_FRACTION = 1 / 16


class BallTree(NamedTuple):
    """A ball tree stored as flat arrays.

    Node ``n`` covers rows ``starts[n]:ends[n]``. Its children are ``lefts[n]`` and ``lefts[n] + 1``;
    ``lefts[n]`` is 0 for a leaf.
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lefts: np.ndarray
    least_ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
    """Build a tree with at most ``leaf_size`` rows per leaf. Identical vectors are split in half by ID."""
    order = np.argsort(ids)
    spans = [(0, len(ids))]
    nodes = []
    while len(nodes) < len(spans):
        start, end = spans[len(nodes)]
        rows = order[start:end]
        points = vectors[rows].astype(float)
        centre = points.mean(axis=0)
        is_leaf = end - start <= leaf_size
        distances = np.linalg.norm(points - centre, axis=1)
        nodes.append(
            (
                start,
                end,
                0 if is_leaf else len(spans),
                ids[rows].min(),
                centre,
                distances.max(),
            )
        )
        if not is_leaf:
            smaller, larger = _split_node(points - points[distances.argmax()])
            order[start:end] = rows[np.concatenate([smaller, larger])]
            spans += [(start, start + len(smaller)), (start + len(smaller), end)]
    return BallTree(
        ids[order], vectors[order], *map(np.array, zip(*nodes, strict=True))
    )


def _split_node(offsets: np.ndarray) -> list[np.ndarray]:
    """Project rows onto the axis from an outlier to its farthest point and split to maximize separation.

    The smaller partition comes first because a search may visit it twice, with different queries.
    """
    projections = offsets @ offsets[np.linalg.norm(offsets, axis=1).argmax()]
    order = np.argsort(projections, kind="stable")
    count = len(projections)
    min_size = max(int(count * _MIN_SPLIT_FRACTION), 1)
    splits = np.arange(min_size, count - min_size + 1)
    separation = np.cumsum(projections[order] - projections.mean())[splits - 1] ** 2 / (
        splits * (count - splits)
    )
    return sorted(
        np.split(
            order, [splits[separation.argmax()] if separation.any() else count // 2]
        ),
        key=len,
    )


class TreeSearch:
    """Finds the top-k ``scores`` and ``ids`` for a batch of queries, breaking ties by smaller ID.

    Each query's result slots are initialized to its ``threshold``, a (score, ID) pair, and are filled
    only by rows that outrank it. Self-matches are excluded. Queries visiting the same node are batched.
    """

    def __init__(
        self,
        tree: BallTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        threshold: np.ndarray,
    ):
        dim = tree.vectors.shape[1]
        self._tree = tree
        self._query_ids = query_ids
        self._k = k
        self._queries = np.pad(
            queries[:, :dim], ((0, 0), (0, max(dim - queries.shape[1], 0)))
        )
        self._points = self._queries.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._reach = np.linalg.norm(tree.centres, axis=1) + tree.radii
        padded_radii = tree.radii + _ROUNDING_MARGIN * self._reach
        self._bounds = np.floor(
            tree.centres @ self._points.T + padded_radii[:, None] * self._norms
        ).clip(-_EXACT_FLOAT_LIMIT)
        self.scores, self.ids = np.repeat(threshold[:, :, None], k, axis=2)
        self._visit(0, np.arange(len(queries)))

    def _visit(self, node: int, query_idx: np.ndarray) -> None:
        query_idx = query_idx[
            self._beats_last(
                query_idx, self._bounds[node, query_idx], self._tree.least_ids[node]
            )
        ]
        if not len(query_idx):
            return
        if left := self._tree.lefts[node]:
            left_first = (
                self._bounds[left, query_idx] >= self._bounds[left + 1, query_idx]
            )
            self._visit(left, query_idx[left_first])
            self._visit(left + 1, query_idx)
            self._visit(left, query_idx[~left_first])
        else:
            self._scan_leaf(node, query_idx)

    def _beats_last(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_idx, -1]
        kth_id = self.ids[query_idx, -1]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def _scan_leaf(self, node: int, query_idx: np.ndarray) -> None:
        rows = slice(self._tree.starts[node], self._tree.ends[node])
        ids = self._tree.ids[rows]
        vectors = self._tree.vectors[rows]
        if self._reach[node] * self._norms[query_idx].max() < _EXACT_FLOAT_LIMIT:
            scores = (vectors @ self._points[query_idx].T).astype(np.int64)
        else:
            exact_scores = (
                vectors.astype(object) @ self._queries[query_idx].astype(object).T
            )
            scores = exact_scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)

        is_not_self = ids[:, None] != self._query_ids[query_idx]
        row, column = np.nonzero(
            self._beats_last(query_idx, scores, ids[:, None]) & is_not_self
        )
        updated_idx = np.unique(query_idx[column])
        all_query_idx = np.concatenate(
            [np.repeat(updated_idx, self._k), query_idx[column]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_idx].ravel(), scores[row, column]]
        )
        all_ids = np.concatenate([self.ids[updated_idx].ravel(), ids[row]])
        order = np.lexsort((all_ids, ~all_scores, all_query_idx))
        top_k = order[
            np.searchsorted(all_query_idx[order], updated_idx)[:, None]
            + np.arange(self._k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            all_scores[top_k],
            all_ids[top_k],
        )
