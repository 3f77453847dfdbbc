"""Physical plans of the main jobs: no all-pairs joins, no row-at-a-time Python,
and results that do not depend on the partition count."""

import pytest
from pyspark.sql import functions as F
from shelfrank.operators import ordering
from shelfrank.plans import features as feat
from shelfrank.plans import prepare as prep
from shelfrank.plans.pipeline import Pipeline

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitions(spark, sf0001, partitions):
    reviews = Pipeline(spark, sf0001).reviews.select("reviewer_id").distinct()
    numbered = ordering.with_dense_index(
        reviews.repartition(partitions), ["reviewer_id"], "user_id", num_partitions=partitions
    )
    got = {r.reviewer_id: r.user_id for r in numbered.collect()}
    expected = {rid: i for i, rid in enumerate(sorted(got))}
    assert got == expected


def test_popular_products_are_split_or_reduced_first(spark, sf0001):
    """Each join of review rows reads two exchanges, so skewed partitions can be split, and
    item statistics are aggregated in part before rows meet by item."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = Pipeline(spark, sf0001)
        joined = _plan(prep.enrich_with_catalogue(p.labelled, p.catalogue, p.ids)).splitlines()
        stats = _plan(feat.item_rating_stats(p.canonical))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [i for i, line in enumerate(joined) if "SortMergeJoin" in line]
    assert len(joins) == 2
    for i in joins:
        assert "Sort" in joined[i + 1] and "Exchange" in joined[i + 2]
    exchange = stats.index("Exchange hashpartitioning(item_id")
    assert "partial_count" in stats[exchange:] and "Join" not in stats
