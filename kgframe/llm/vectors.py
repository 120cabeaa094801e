"""Vectors packed into blocks, so that a task compares many at once with matrix operations.

A block holds up to ``block_rows`` vectors of one length as a binary matrix with their ids. Blocks
are made where the rows lie, without a shuffle. A query set is compared with all rows block by
block; each pair of blocks yields the best ``k`` rows per query, and one window over those picks the
overall best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK = "dim int, ids binary, data binary"


def finite_rows(vectors: pd.Series, allow_zero: bool = True) -> np.ndarray:
    """Which of the vectors are not null and hold finite components only (and, if asked, are not zero)."""

    def good(v) -> bool:
        if v is None or len(v) == 0:
            return False
        a = np.asarray(v, dtype=np.float64)
        return bool(np.isfinite(a).all() and (allow_zero or a.any()))

    return np.fromiter(map(good, vectors), dtype=bool, count=len(vectors))


def pack_blocks(df: DataFrame, id_col: str, vector_col: str, block_rows: int = 8192, allow_zero: bool = True) -> DataFrame:
    """Blocks of the usable vectors of ``df``: (dim, ids, data), ids as int64 and data as float64 bytes.

    Rows with a null id or an unusable vector are left out. Vectors of different lengths go to
    different blocks.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, tuple[list, list]] = {}

        def row(dim: int) -> pd.DataFrame:
            ids, rows = kept.pop(dim)
            data = np.stack(rows).astype(np.float64)
            return pd.DataFrame({"dim": [dim], "ids": [np.asarray(ids, np.int64).tobytes()], "data": [data.tobytes()]})

        for pdf in batches:
            good = pdf[finite_rows(pdf["vector"], allow_zero)]
            for i, v in zip(good["id"], good["vector"]):
                ids, rows = kept.setdefault(len(v), ([], []))
                ids.append(i)
                rows.append(v)
                if len(ids) == block_rows:
                    yield row(len(v))
        for dim in list(kept):
            yield row(dim)

    usable = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return usable.where("id IS NOT NULL AND vector IS NOT NULL").mapInPandas(pack, BLOCK)


def unpack(dim: int, ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(data, np.float64).reshape(-1, dim)


def best_of_pairs(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each row number, ties to the smaller id, best first."""
    order = np.lexsort((ids, -scores, rows))
    sorted_rows = rows[order]
    starts = np.flatnonzero(np.r_[True, sorted_rows[1:] != sorted_rows[:-1]]) if len(order) else np.empty(0, np.int64)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def search_blocks(queries: DataFrame, candidates: DataFrame, search: Callable[..., Search], k: int, score_type: str) -> DataFrame:
    """The best ``k`` candidates of every query: (query_id, rank, vec_id, score).

    ``search(candidate ids, candidate matrix)`` prepares one block and returns a function of (query
    ids, query matrix) giving row numbers of queries, candidate ids and scores: at least the best
    ``k`` of that block for each query, except the query itself.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, prepared = None, None
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                if r.dim != r.q_dim:
                    continue
                if last != (r.ids, r.dim):
                    last, prepared = (r.ids, r.dim), search(*unpack(r.dim, r.ids, r.data))
                q_ids, q = unpack(r.q_dim, r.q_ids, r.q_data)
                rows, ids, scores = prepared(q_ids, q)
                best = best_of_pairs(rows, ids, scores, k)
                yield pd.DataFrame({"query_id": q_ids[rows[best]], "vec_id": ids[best], "score": scores[best]})

    # A stated query set against all rows, block by block: the product has one row per pair of blocks.
    pairs = candidates.crossJoin(queries.select(*[F.col(c).alias(f"q_{c}") for c in ("dim", "ids", "data")]))
    found = pairs.mapInPandas(compare, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
