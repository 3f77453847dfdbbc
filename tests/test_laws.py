"""Laws of the queries whose output is random, approximate or model-dependent."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.jobs import preparation, ranking, retrieval
from shelfrank.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return Pipeline(spark, sf001)


def test_negatives_are_unseen_featured_and_ten_per_row(spark, sf001, pipe):
    neg = ranking.sample_negatives(spark, sf001).collect()
    seen = {(r.user_id, r.item_id) for r in pipe.train.select("user_id", "item_id").collect()}
    featured = {r.item_id for r in pipe.item_features.select("item_id").collect()}
    assert all((r.user_id, r.item_id) not in seen for r in neg)
    assert all(r.item_id in featured for r in neg)
    assert all(r.retrieval_score == 0.0 and r.label == 0 for r in neg)
    per_user = {}
    for r in neg:
        per_user[r.user_id] = per_user.get(r.user_id, 0) + 1
    train_rows = {}
    for r in pipe.train.select("user_id").collect():
        train_rows[r.user_id] = train_rows.get(r.user_id, 0) + 1
    assert sum(per_user.values()) == 10 * sum(train_rows.values())
    # The same seed gives the same draws.
    again = ranking.sample_negatives(spark, sf001).collect()
    assert sorted(map(tuple, neg)) == sorted(map(tuple, again))


def test_negatives_are_uniform_over_unseen_items(spark, sf001, pipe):
    neg = ranking.sample_negatives(spark, sf001)
    got = {r.item_id: r["count"] for r in neg.groupBy("item_id").count().collect()}
    featured = [r.item_id for r in pipe.item_features.select("item_id").collect()]
    seen, rows_per_user = {}, {}
    for r in pipe.train.select("user_id", "item_id").collect():
        seen.setdefault(r.user_id, set()).add(r.item_id)
        rows_per_user[r.user_id] = rows_per_user.get(r.user_id, 0) + 1
    # Expected draws of each item: every train row spreads 10 draws evenly over
    # the featured items its user has not seen.
    expected = {j: 0.0 for j in featured}
    for u, n_rows in rows_per_user.items():
        unseen = [j for j in featured if j not in seen[u]]
        for j in unseen:
            expected[j] += 10.0 * n_rows / len(unseen)
    for j, e in expected.items():
        assert abs(got.get(j, 0) - e) <= 5 * math.sqrt(e) + 1, (j, got.get(j, 0), e)


def test_cell_search_with_every_cell_equals_exact(spark, sf001):
    exact = {(r.user_ref, r.rank): (r.asin, round(r.score, 9)) for r in retrieval.exact_topk_items(spark, sf001).collect()}
    full = {(r.user_ref, r.rank): (r.asin, round(r.score, 9))
            for r in retrieval.ivf_topk_items(spark, sf001, nprobe=256).collect()}
    assert full == exact


def test_recall_report_laws(spark, sf001):
    rows = sorted(retrieval.ivf_recall_report(spark, sf001).collect(), key=lambda r: r.nprobe)
    recalls = [r.recall for r in rows]
    assert all(0.0 <= x <= 1.0 for x in recalls)
    assert all(a <= b + 1e-12 for a, b in zip(recalls, recalls[1:]))
    assert abs(recalls[-1] - 1.0) < 1e-12


def test_approximate_profile_and_quantiles(spark, sf001, pipe):
    approx = preparation.approx_dataset_profile(spark, sf001).collect()[0]
    reviews = pipe.reviews
    true_users = reviews.select("reviewer_id").distinct().count()
    true_items = reviews.select("asin").distinct().count()
    true_pairs = reviews.select("reviewer_id", "asin").distinct().count()
    for est, true in ((approx.n_users, true_users), (approx.n_items, true_items), (approx.n_pairs, true_pairs)):
        assert abs(est - true) <= 0.02 * true
    cut = preparation.approx_time_split_cutoff(spark, sf001).collect()[0]
    ts = np.array([r.timestamp for r in pipe.enriched.select("timestamp").collect()])
    n = len(ts)
    assert (ts < cut.cutoff).sum() <= 0.81 * n and (ts <= cut.cutoff).sum() >= 0.79 * n
    assert cut.n_train == (ts <= cut.cutoff).sum() and cut.n_test == n - cut.n_train
    prices = np.array([r.median_price for r in pipe.item_stats.where("median_price is not null").collect()])
    edges = sorted(preparation.approx_price_quartiles(spark, sf001).collect(), key=lambda r: r.q)
    for r in edges:
        assert (prices < r.edge).sum() <= (r.q + 0.01) * len(prices)
        assert (prices <= r.edge).sum() >= (r.q - 0.01) * len(prices)
    assert [r.edge for r in edges] == sorted(r.edge for r in edges)


def test_ranker_reload_and_missing_model(spark, sf001, tmp_path):
    from shelfrank.jobs.ranking import Ranking, load_ranker
    from shelfrank.plans import ranking as rk

    r = Ranking(spark, sf001, model_dir=str(tmp_path / "ranker"))
    model, n_trees = r.fit_and_save()
    reloaded = load_ranker(spark, r.model_dir)
    a = sorted(x.score for x in rk.score(model, r.test_matrix).collect())
    b = sorted(x.score for x in rk.score(reloaded, r.test_matrix).collect())
    assert a == b and n_trees >= 1
    with pytest.raises(FileNotFoundError):
        load_ranker(spark, str(tmp_path / "nothing-here"))
    report = ranking.train_ranker(spark, sf001, model_dir=str(tmp_path / "ranker2")).collect()[0]
    assert 0.0 <= report.auc <= 1.0 and report.n_trees >= 1
    imp = ranking.ranker_split_importance(spark, sf001).collect()
    assert all(x.feature in rk.FEATURE_NAMES and x.splits > 0 for x in imp)


def test_running_sum_does_not_depend_on_partitions(spark):
    from shelfrank.operators import ordering

    rows = [(i % 997, (i * 7919) % 13) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, w long").groupBy("k").agg(F.sum("w").alias("w"))
    few = {r.k: r.before for r in ordering.with_running_sum(df, ["k"], "before", "w").collect()}
    many = {r.k: r.before for r in ordering.with_running_sum(df, ["k"], "before", "w", 4).collect()}
    acc, expected = 0, {}
    for k, w in sorted((r.k, r.w) for r in df.collect()):
        expected[k] = acc
        acc += w
    assert few == expected == many
