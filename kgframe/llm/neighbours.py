"""Approximate nearest neighbours by inner product, through multi-index hashing of binary codes.

A vector's code is the signs of its components after several learned rotations. Similar vectors
have codes with few differing bits. The code is split into substrings of eight bits, each indexed on
its own: if two codes differ in at most ``radius`` bits, then by the pigeonhole principle at least
one substring differs in at most ``radius / substrings`` bits. Probing each substring's index for
such values finds every code within the radius. The vectors behind them are then ranked by their
true inner products in double precision.

Only the rotations, the largest norm and the radius are learned from a sample; every row is indexed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.vectors import finite_rows, pack_blocks, search_blocks

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
#: Bits in which two byte values differ.
DIFFERENCE = _BITS[np.arange(256)[:, None] ^ np.arange(256)[None, :]].astype(np.uint8)


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """An orthogonal matrix that brings the sample's rows close to corners of a cube.

    Alternates between taking signs of the rotated rows and finding the rotation that fits them best.
    """
    dim = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = u @ v
    return rotation


class BinaryCodes:
    """Learned codes: ``bits`` signs over as many rotations as they need."""

    def __init__(self, sample: np.ndarray, norm: float, bits: int = 256):
        self.norm = norm
        points = self._lift(sample)
        turns = -(-bits // points.shape[1])
        self.planes = np.hstack([learn_rotation(points, seed) for seed in range(turns)])[:, :bits]

    def _lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Unit vectors whose angles order candidates as inner products do, also if norms differ."""
        if query:
            return np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(vectors), 1))])
        scaled = vectors / self.norm
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        return np.packbits(self._lift(vectors, query) @ self.planes > 0, axis=1)


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits between every row of ``a`` and every row of ``b``."""
    a8, b8 = np.ascontiguousarray(a).view(np.uint64), np.ascontiguousarray(b).view(np.uint64)
    out = np.zeros((len(a), len(b)), np.uint16)
    for j in range(a8.shape[1]):
        out += np.bitwise_count(a8[:, j, None] ^ b8[None, :, j])
    return out


class CodeIndex:
    """The substring indexes of one block of candidates."""

    def __init__(self, codes: BinaryCodes, radius: int, k: int, ids: np.ndarray, vectors: np.ndarray):
        self.codes, self.radius, self.k, self.ids, self.vectors = codes, radius, k, ids, vectors
        self.table = codes.encode(vectors)
        # For each substring: the candidates sorted by its value, and where each value begins.
        self.members = np.argsort(self.table, axis=0, kind="stable").astype(np.int32)
        self.begins = np.stack([np.searchsorted(np.sort(column), np.arange(257)) for column in self.table.T])

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Candidates with a substring within ``radius / substrings`` bits of the query's.

        Once half of all candidates qualify, checking every code costs less than more probing, so
        all are returned.
        """
        hit = np.zeros(len(self.ids), bool)
        near = DIFFERENCE[code] <= radius // len(code)
        for j in range(len(code)):
            sizes = np.diff(self.begins[j])
            hit[self.members[np.repeat(near[j], sizes), j]] = True
            if 2 * np.count_nonzero(hit) > len(hit):
                return np.arange(len(hit))
        return np.flatnonzero(hit)

    def search(self, q_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, columns = [], []
        q_codes = self.codes.encode(queries, query=True)
        table = np.ascontiguousarray(self.table).view(np.uint64)
        for i, code in enumerate(q_codes):
            radius, want = self.radius, min(self.k, int((self.ids != q_ids[i]).sum()))
            while True:
                found = self.probe(code, radius)
                apart = np.bitwise_count(table[found] ^ code.view(np.uint64)).sum(axis=1)
                found = found[(apart <= radius) & (self.ids[found] != q_ids[i])]
                if len(found) >= want:
                    break
                radius += len(code)  # too few: every substring may differ in one more bit
            rows.append(np.full(len(found), i))
            columns.append(found)
        rows, columns = np.concatenate(rows), np.concatenate(columns)
        return rows, self.ids[columns], np.einsum("ij,ij->i", queries[rows], self.vectors[columns])


def fit_codes(vectors: DataFrame, id_col: str, vector_col: str, k: int, sample_rows: int, bits: int, coverage: float) -> tuple[BinaryCodes, int] | None:
    """Codes and search radius from ``sample_rows`` rows; None if no vector is usable.

    The radius covers ``coverage`` of the sample's own nearest neighbours, taken as deep as the share
    of all rows that ``k`` results are.
    """
    arr = F.col(vector_col).cast("array<double>")
    usable = F.forall(arr, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & (F.size(arr) > 0)
    squares = F.aggregate(arr, F.lit(0.0), lambda s, x: s + x * x)
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), arr.alias("vector"), squares.alias("squares"))
    n, squares = rows.agg(F.count(F.lit(1)), F.max("squares")).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    sample = sample[finite_rows(sample["vector"], allow_zero=False)]
    if not len(sample):
        return None
    lengths = sample["vector"].map(len)
    points = np.stack(sample["vector"][lengths == lengths.mode()[0]])
    codes = BinaryCodes(points, float(np.sqrt(squares)), bits)
    depth = max(1, min(len(points) - 1, round(k * len(points) / n)))
    queries = points[:500]
    products = queries @ points.T
    products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :depth]
    apart = np.take_along_axis(hamming(codes.encode(queries, query=True), codes.encode(points)), nearest, axis=1)
    return codes, int(np.quantile(apart, coverage))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 4096,
    bits: int = 256,
    coverage: float = 0.97,
    block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest found ``vectors`` of each query: (query_id, rank, vec_id, score).

    ``score`` is the inner product of the original vectors in double precision; ties go to smaller
    ids, and a query's own id is never among its results. A query that finds fewer than ``k`` codes
    within the radius widens it, so it gets ``k`` results whenever there are as many candidates.
    ``bits`` is a multiple of 64. Codes and radius are fitted on ``sample_rows`` rows. Vectors that
    are null, empty, zero or hold null or non-finite components take no part. Only vectors of the
    sample's commonest length are searched. Empty tables give an empty result.
    """
    fitted = fit_codes(vectors, id_col, vector_col, k, sample_rows, bits, coverage)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes, radius = fitted
    dim = codes.planes.shape[0] - 1

    def search(ids: np.ndarray, points: np.ndarray):
        return CodeIndex(codes, radius, k, ids, points).search

    return search_blocks(
        pack_blocks(queries, id_col, vector_col, block_rows, allow_zero=False).where(F.col("dim") == dim),
        pack_blocks(vectors, id_col, vector_col, block_rows, allow_zero=False).where(F.col("dim") == dim),
        search,
        k,
        "double",
    )
