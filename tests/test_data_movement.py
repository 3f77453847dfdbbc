"""Steps over many rows move them no more often than needed, with unchanged results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfrank import workspace
from shelfrank.plans import ranking as rk
from shelfrank.plans import retrieval as ret
from shelfrank.plans.features import USER_FEATURES
from shelfrank.workspace import passing_dir


@pytest.fixture
def only_shuffled_joins(spark):
    """Joins as they are on tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def test_candidates_move_once_to_items_and_once_to_users(spark, only_shuffled_joins):
    candidates = spark.range(60).select(
        (F.col("id") % 6).cast("string").alias("user_ref"), (F.col("id") % 7).cast("string").alias("asin"),
        F.rand(1).alias("retrieval_score"), F.col("id").alias("retrieval_rank"),
    )
    users = spark.range(5).select(F.col("id").cast("string").alias("user_id"), *[F.lit(float(i)).alias(c) for i, c in enumerate(USER_FEATURES)])
    items = spark.range(6).select(F.col("id").cast("string").alias("asin"), *[F.lit(float(i)).alias(c) for i, c in enumerate(rk.MATRIX_ITEM_FEATURES)])
    featured = rk.with_features(candidates, users, items, "user_ref", "asin")
    top = rk.top_k_rerank(featured.withColumn("score", F.col("retrieval_score")), "user_ref", 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    # Each side of the two joins is shuffled; the ranking needs no shuffle of its own.
    assert plan.count("Exchange hashpartitioning") == 4
    rows = featured.collect()
    assert len(rows) == 60
    assert all(r["has_user"] == (r["user_ref"] != "5") and r["has_item"] == (r["asin"] != "6") for r in rows)
    assert top.count() == 18


def test_tables_of_one_epoch_go_with_it(spark, tmp_path):
    kept = tmp_path / "kept"
    spark.range(3).write.parquet(str(kept))
    with passing_dir(spark, "test") as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
        assert spark.read.parquet(f"{folder}/rows").count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{folder}/rows")
    assert spark.read.parquet(str(kept)).count() == 3


def test_recall_joins_one_row_per_user(spark, only_shuffled_joins):
    schema = "user_ref string, asin string"
    exact = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("b", "3"), ("c", "1")], schema)
    approx = spark.createDataFrame([("a", "2"), ("a", "9"), ("b", "3"), ("b", "1")], schema)
    recall = ret.recall_against(ret.item_lists(approx), ret.item_lists(exact))
    assert "hashpartitioning(user_ref" in recall._jdf.queryExecution().executedPlan().toString()
    assert recall.first()["recall"] == pytest.approx(0.5)


def test_every_core_gets_its_share_of_the_training_matrix(spark, monkeypatch):
    monkeypatch.setattr(workspace, "PASS_BYTES", 256 * 1024, raising=False)
    seen = []
    monkeypatch.setattr(rk, "fit_ranker", lambda matrix, *_: seen.append(matrix))
    row = [F.rand(i).alias(c) for i, c in enumerate(rk.FEATURE_NAMES)] + [(F.col("id") % 2).cast("int").alias("label")]
    most, few = spark.range(0, 60000, 1, 1).select(row), spark.range(0, 160, 1, 16).select(row)
    rk.train_ranker(most.union(few), few, max_trees=1, losses_by_tree=lambda *_: [1.0])
    sizes = [r["count"] for r in seen[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 60160 and max(sizes) < 60160 / 8
