import numpy as np
import pytest

from kgframe.llm import queries
from kgframe.llm.neighbours import nearest_neighbours
from kgframe.llm.topk_search import SortedLists, top_k_products


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")


def odd_rows():
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).astype(np.float32).tolist(), "x") for i in range(120)]
    rows[7] = (7, None, "x")
    rows[8] = (8, [0.0] * 8, "x")
    rows[9] = (9, [float("nan")] + [1.0] * 7, "x")
    rows[10] = (10, [None] + [1.0] * 7, "x")
    rows[11] = (11, [float("inf")] + [1.0] * 7, "x")
    rows[13] = (13, rows[12][1], "x")  # a tie
    return rows


def brute_force(rows, is_query, k, integer):
    good = {i: np.array(v, np.float64) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all() and (integer or any(v))}
    if integer:
        good = {i: np.floor(64 * v).astype(np.int64) for i, v in good.items()}
    return {
        (q, rank): (c, score)
        for q in good
        if is_query(q)
        for rank, (score, c) in enumerate(sorted(((int(good[q] @ v) if integer else float(good[q] @ v), i) for i, v in good.items() if i != q), key=lambda x: (-x[0], x[1]))[:k], 1)
    }


def test_top_products_equal_brute_force(spark):
    rows = odd_rows()
    df = vectors(spark, rows)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k_products(df, df.where("vec_id % 4 = 0"), k=5).collect()}
    assert got == brute_force(rows, lambda q: q % 4 == 0, 5, True)


def test_a_query_in_a_small_block_is_found_by_others():
    for n in (1, 3):
        values = np.arange(1, 2 * n + 1).reshape(n, 2)
        rows, ids, _ = SortedLists(np.arange(n), values, 5).search(np.array([0, 9]), np.array([[1, 2], [1, -1]]))
        assert ids[rows == 0].tolist() == list(range(1, n))
        assert ids[rows == 1].tolist() == list(range(n))


def test_sorted_lists_stop_early_on_skewed_scores():
    rng = np.random.default_rng(1)
    values = np.floor(1000 * rng.random((2000, 3)) ** 20).astype(np.int64)
    queries_ = rng.integers(1, 5, (10, 3))
    rows, ids, scores = SortedLists(np.arange(2000), values, 5).search(np.full(10, -1), queries_)
    assert len(rows) < 2000
    for q in range(10):
        want = np.sort(queries_[q] @ values.T)[::-1][:5]
        assert np.sort(scores[rows == q])[::-1][:5].tolist() == want.tolist()


def test_neighbours_of_odd_rows(spark):
    rows = odd_rows()
    df = vectors(spark, rows)
    want = brute_force(rows, lambda q: q % 4 == 0, 5, False)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(df, df.where("vec_id % 4 = 0"), k=5).collect()}
    assert got.keys() == want.keys()
    good = {i: np.array(v, np.float64) for i, v, _ in rows if v is not None}
    assert all(s == pytest.approx(good[q] @ good[c]) for (q, _), (c, s) in got.items())


def test_neighbour_recall(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").toPandas()
    points = np.stack(rows["embedding"]).astype(float)
    ids = rows["vec_id"].to_numpy()
    got = queries.nearest_vectors(spark, f"{data_dir}/sf0.1").toPandas().groupby("query_id")["vec_id"].apply(set)
    hits = total = 0
    for q, found in got.items():
        products = points @ points[ids == q][0]
        products[ids == q] = -np.inf
        hits += len(found & set(ids[np.argsort(-products)[:20]]))
        total += 20
        assert len(found) == 20
    assert hits / total >= 0.9


def test_empty_tables(spark):
    none = vectors(spark, [])
    assert top_k_products(none, none).count() == 0
    assert nearest_neighbours(none, none).count() == 0
    one = vectors(spark, [(0, [1.0, 2.0], "x")])
    assert top_k_products(one, one).count() == 0
    assert nearest_neighbours(one, one).count() == 0
