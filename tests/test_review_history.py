"""Histories, stable ids and the dense core of the review log."""

from collections import defaultdict

import pytest

from shelfrank.jobs.review_history import FEATURES_BEFORE_REVIEW_SQL, extend_id_maps, features_before_review, five_core_reviews
from shelfrank.plans.pipeline import Pipeline
from shelfrank.plans.review_history import core_reviews
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_matches_sql_statement(spark, data_root, sf):
    assert_same(features_before_review(spark, f"{data_root}/{sf}"), FEATURES_BEFORE_REVIEW_SQL, f"{data_root}/{sf}")


def peeled(pairs: set[tuple], least: int) -> set[tuple]:
    """Remove one row after another until everybody has enough partners."""
    while True:
        users, items = defaultdict(set), defaultdict(set)
        for u, i in pairs:
            users[u].add(i)
            items[i].add(u)
        left = {(u, i) for u, i in pairs if len(users[u]) >= least and len(items[i]) >= least}
        if left == pairs:
            return pairs
        pairs = left


@pytest.mark.parametrize("least", [2, 3, 5])
def test_core_equals_step_by_step_removal(spark, sf001, least):
    reviews = Pipeline(spark, sf001).reviews.select("src_file", "line_no", "reviewer_id", "asin").checkpoint()
    rows = [tuple(r) for r in reviews.collect()]
    core = peeled({r[2:] for r in rows}, least)
    found = five_core_reviews(spark, sf001, least, least)
    assert found.columns == ["reviewer_id", "asin", "rating", "timestamp", "review_text", "src_file", "line_no"]
    assert sorted(tuple(r) for r in found.select("src_file", "line_no", "reviewer_id", "asin").collect()) == sorted(r for r in rows if r[2:] in core)


def test_core_unravels_chains(spark):
    """Removing one end of a made-up chain takes all of it, but not the block beside it."""
    chain = [(f"u{n}", f"i{n + d}") for n in range(30) for d in (0, 1)]
    block = [(f"b{n}", f"c{m}") for n in range(3) for m in range(3)]
    table = spark.createDataFrame(chain + block + block, "reviewer_id string, asin string")
    core = core_reviews(table, 2, 2)
    assert sorted(map(tuple, core.collect())) == sorted(block + block)
    assert core_reviews(core, 2, 2).count() == core.count() and core_reviews(table.limit(0)).count() == 0


def test_ids_stay(spark, tmp_path):
    first = spark.createDataFrame([("b", "x"), ("d", "x"), ("b", "z")], "reviewer_id string, asin string")
    second = spark.createDataFrame([("a", "x"), ("c", "y"), ("b", "y"), ("B", " x")], "reviewer_id string, asin string")
    ids = lambda table: {(r["kind"], r["ext_id"]): (r["dense_id"], r["first_delivery"]) for r in table.collect()}
    one = ids(extend_id_maps(spark, first, 7, str(tmp_path)))
    assert one == {("user", "b"): (0, 7), ("user", "d"): (1, 7), ("item", "x"): (0, 7), ("item", "z"): (1, 7)}
    two = ids(extend_id_maps(spark, second, 8, str(tmp_path)))
    assert two == one | {("user", "B"): (2, 8), ("user", "a"): (3, 8), ("user", "c"): (4, 8), ("item", " x"): (2, 8), ("item", "y"): (3, 8)}
    for again in (first, second, first.limit(0)):
        assert ids(extend_id_maps(spark, again, 9, str(tmp_path))) == two
