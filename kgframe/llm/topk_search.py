"""Exact search for the highest inner products of integer vectors, reading sorted lists in order.

Every component is a list of the candidates sorted by their value in it. A query reads all lists in
step, each from the end that its own component favours. After every step two bounds are known for
each candidate: what it has been seen to score plus the least, or the most, that its unread
components can add. Reading stops when no candidate outside the current best can still qualify;
only then are the final scores of those that can be resolved.

Lists are kept per block of candidates, and a step reads them for a whole block of queries at once,
so that seen parts and bounds are products of small matrices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.vectors import pack_blocks, search_blocks


def _matrix_type(bound: float) -> type:
    """The fastest number type in which sums up to ``bound`` are exact."""
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


class SortedLists:
    """The sorted component lists of one block of candidates."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, k: int):
        self.ids, self.values, self.k = ids, values, k
        self.order = np.sort(values, axis=0)
        places = np.empty(values.shape, np.int32)
        np.put_along_axis(places, np.argsort(values, axis=0, kind="stable"), np.arange(len(ids), dtype=np.int32)[:, None], axis=0)
        self.places = places  # from the smallest value upwards

    def search(self, q_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, dim = self.values.shape
        largest = float(np.abs(self.values).max(initial=0)) * float(np.abs(queries).max(initial=0)) * dim
        kind = _matrix_type(largest)
        # Positive components read their list from the top, negative ones from the bottom.
        ends = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(kind)
        own = self.ids[None, :] == q_ids[:, None] if np.isin(q_ids, self.ids).any() else None
        k = min(self.k, n)
        if k <= 0 or not len(q_ids):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        values, least, most = self.values.astype(kind), self.order[0].astype(kind), self.order[-1].astype(kind)
        depth = n // 4
        while True:
            top, bottom = self.places >= n - depth, self.places < depth
            seen = ends @ np.hstack([values * top, values * bottom]).T
            if own is not None:
                seen[own] = -largest - 1
            if depth >= n:
                can = seen >= np.partition(seen, n - k, axis=1)[:, n - k, None]
                break
            next_top, next_bottom = self.order[n - depth - 1].astype(kind), self.order[depth].astype(kind)
            lower = seen + ends @ np.hstack([~top * least, ~bottom * most]).T
            if own is not None:
                lower[own] = -largest - 1
            upper = seen + ends @ np.hstack([~top * next_top, ~bottom * next_bottom]).T
            can = upper >= np.partition(lower, n - k, axis=1)[:, n - k, None]
            if can.sum() <= 8 * k * len(q_ids):
                break
            depth = min(n, max(1, 2 * depth))
        if own is not None:
            can &= ~own
        rows, columns = np.nonzero(can)
        if depth >= n:
            scores = seen[rows, columns]
        else:
            scores = np.einsum("ij,ij->i", queries[rows], self.values[columns])
        return rows, self.ids[columns], scores.astype(np.int64)


def top_k_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 64,
    block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all ``vectors``, ties to smaller ids.

    Components become ``floor(scale * x)``. Returns (query_id, rank, vec_id, score); a query's own id
    is never among its results, and a query with fewer candidates gets all of them. Vectors that are
    null, empty or hold null or non-finite components take no part, and only vectors of equal length
    are compared. Repeated ids are separate candidates. Empty tables give an empty result.
    """

    def integers(df: DataFrame) -> DataFrame:
        scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
        # floor() of a non-finite number is a whole number, so such vectors are set to null first.
        usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.select(F.col(id_col).alias("id"), F.when(usable, scaled).alias("vector"))

    def search(ids: np.ndarray, values: np.ndarray):
        return SortedLists(ids, values.astype(np.int64), k).search

    def search_integers(ids: np.ndarray, values: np.ndarray):
        lists = search(ids, values)
        return lambda q_ids, q: lists(q_ids, q.astype(np.int64))

    return search_blocks(
        pack_blocks(integers(queries), "id", "vector", block_rows),
        pack_blocks(integers(vectors), "id", "vector", block_rows),
        search_integers,
        k,
        "long",
    )
