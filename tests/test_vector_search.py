"""Blocked vector search against one plain sort, with many equal scores."""

import numpy as np
import pytest
from shelfrank.operators import vector_search as vs


@pytest.fixture(scope="module")
def made_up(spark):
    """Vectors of small whole numbers, so products are exact and often tie."""
    random = np.random.RandomState(1)
    q, i = random.randint(-2, 3, (300, 4)).astype(float), random.randint(-2, 3, (6000, 4)).astype(float)
    queries = spark.createDataFrame([(f"u{n}", v.tolist(), n % 3) for n, v in enumerate(q)], "user string, vector array<double>, cell int").checkpoint()
    items = spark.createDataFrame([(f"i{n:05}", v.tolist(), n % 7 % 3) for n, v in enumerate(i)], "item string, vector array<double>, cell int").checkpoint()
    return queries, items, q @ i.T


def plain(scores: np.ndarray, k: int, allowed=None) -> set[tuple]:
    out = set()
    for u, row in enumerate(scores):
        some = np.arange(len(row)) if allowed is None else np.flatnonzero(allowed[u])
        order = some[np.lexsort((some, -row[some]))][:k]
        out |= {(f"u{u}", rank + 1, f"i{i:05}", row[i]) for rank, i in enumerate(order)}
    return out


def test_blocks_equal_one_sort(made_up):
    queries, items, scores = made_up
    for k, sizes in [(25, {}), (25, {"query_block_bytes": 3000, "item_block_bytes": 40000}), (7000, {})]:
        found = {tuple(r) for r in vs.blocked_topk(queries, items, k, "user", "item", **sizes).collect()}
        assert found == plain(scores, k)
    assert {tuple(r) for r in vs.broadcast_topk(queries, items, 25, "user", "item").collect()} == plain(scores, 25)


def test_bar_from_the_nearest_cell(made_up):
    queries, items, scores = made_up
    probes = queries.selectExpr("user", "vector", "explode(array(0, 1)) as step", "cell as first").selectExpr("user", "vector", "(first + step) % 3 as cell", "step + 1 as cell_rank")
    cells = np.arange(6000) % 7 % 3
    first = np.arange(300) % 3
    allowed = (cells[None] == first[:, None]) | (cells[None] == (first[:, None] + 1) % 3)
    found = {tuple(r) for r in vs.nearest_first_topk(probes, items, 25, "user", "item", "cell").collect()}
    assert found == plain(scores, 25, allowed)


def test_few_rows_leave_the_blocks(spark):
    random = np.random.RandomState(2)
    rows = lambda name, n: spark.createDataFrame([(f"{name}{i:05}", v.tolist()) for i, v in enumerate(random.randn(n, 8))], "id string, vector array<double>")
    queries, items = rows("u", 50).withColumnRenamed("id", "user"), rows("i", 20000).withColumnRenamed("id", "item")
    assert vs.block_candidates(queries, items, 20, "user", "item").count() == 50 * 20
    none = queries.limit(0)
    assert vs.blocked_topk(none, items, 20, "user", "item").count() == vs.blocked_topk(queries, items.limit(0), 20, "user", "item").count() == 0


def test_a_query_with_several_keys_is_searched_once(made_up):
    queries, items, scores = made_up
    cells, first = np.arange(6000) % 7 % 3, np.arange(300) % 3
    allowed = (cells[None] == first[:, None]) | (cells[None] == (first[:, None] + 1) % 3)
    both = queries.selectExpr("user", "vector", "array(cell, (cell + 1) % 3) as cell")
    assert vs.block_candidates(both, items, 25, "user", "item", "cell").count() == 300 * 25
    for sizes in ({}, {"query_block_bytes": 3000, "item_block_bytes": 40000}):
        found = {tuple(r) for r in vs.blocked_topk(both, items, 25, "user", "item", "cell", **sizes).collect()}
        assert found == plain(scores, 25, allowed)


def test_each_query_gets_as_many_items_as_it_wants(made_up):
    queries, items, scores = made_up
    some = queries.selectExpr("user", "vector", "int(substring(user, 2)) % 40 + 1 as wanted")
    expected = {row for row in plain(scores, 40) if row[1] <= int(row[0][1:]) % 40 + 1}
    assert {tuple(r) for r in vs.broadcast_topk(some, items, 40, "user", "item", k_col="wanted").collect()} == expected
    for sizes in ({}, {"item_block_bytes": 40000}):
        assert {tuple(r) for r in vs.blocked_topk(some, items, 40, "user", "item", k_col="wanted", **sizes).collect()} == expected


def test_single_precision_vectors_with_divisors(spark):
    random = np.random.RandomState(3)
    q, i = random.randn(40, 8).astype("float32"), random.randn(3000, 8).astype("float32")
    rows = lambda name, m: spark.createDataFrame([(f"{name}{n:05}", v.tolist(), 2.0 + n) for n, v in enumerate(m)], f"{name} string, v array<float>, by double")
    sides, columns = (rows("u", q), rows("i", i), 20, "u", "i"), {"vector_col": "v", "scale_col": "by"}
    found = vs.blocked_topk(*sides, **columns, item_block_bytes=30000).orderBy("u", "rank").collect()
    # 3000 vectors of 8 elements with 4 bytes each just fit.
    assert vs.broadcast_topk(*sides, **columns, max_bytes=96000).orderBy("u", "rank").collect() == found
    assert vs.broadcast_topk(*sides, **columns, max_bytes=95999) is None
    scores = (q / (2.0 + np.arange(40.0))[:, None]) @ (i / (2.0 + np.arange(3000.0))[:, None]).T
    assert [r["i"] for r in found] == [f"i{n:05}" for row in scores for n in np.argsort(-row)[:20]]
    assert np.allclose([r["score"] for r in found], np.sort(-scores, axis=1)[:, :20].ravel() * -1, atol=1e-12)
