"""Review histories: what was known before each review, stable ids, and the dense core of a log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.ordering import with_dense_index

MIN_PARTNERS = 5
#: Rounds of removal between two checks whether anything is left to remove.
ROUNDS = 3


def _earlier(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """Running totals per key and time over strictly earlier reviews.

    Reviews are first added up per key and time, so a popular product has one row a day.
    """
    days = reviews.where("timestamp != 0").groupBy(key, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("ratings"), F.sum("label").alias("liked")
    )
    before = Window.partitionBy(key).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    n, ratings, liked = (F.sum(c).over(before) for c in ("n", "ratings", "liked"))
    return days.select(
        key, "timestamp", F.coalesce(n, F.lit(0)).alias(f"{prefix}_review_count"),
        F.coalesce(ratings / n, F.lit(0.0)).alias(f"{prefix}_avg_rating"), F.coalesce(liked / n, F.lit(0.0)).alias(f"{prefix}_positive_ratio"),
    )


def features_before_review(labelled: DataFrame) -> DataFrame:
    """Each review with its reviewer's and product's count, mean rating and share of likes before it.

    Reviews of the same time never count, nor do reviews of unknown time (timestamp 0), which
    have no history themselves. Totals are joined by key and time, which spreads a popular
    product over as many keys as it has days.
    """
    reviews = labelled.select("src_file", "line_no", "reviewer_id", "asin", "timestamp", "rating", "label")
    users, items = _earlier(reviews, "reviewer_id", "user"), _earlier(reviews, "asin", "item")
    joined = reviews.drop("rating").join(users, ["reviewer_id", "timestamp"], "left").join(items, ["asin", "timestamp"], "left")
    return joined.select("src_file", "line_no", "reviewer_id", "asin", "timestamp", "label", *users.columns[2:], *items.columns[2:]).fillna(0)


def new_ids(seen: DataFrame, known: DataFrame, delivery: int) -> DataFrame:
    """Numbers for the (kind, ext_id) rows of ``seen`` that ``known`` lacks, after its last number.

    Each kind is numbered by itself in code-point order. Returns (kind, ext_id, dense_id,
    first_delivery), without rows if nothing is new.
    """
    fresh = seen.distinct().join(known, ["kind", "ext_id"], "left_anti")
    placed = with_dense_index(fresh, ["kind", "ext_id"], "place").checkpoint()
    firsts = placed.groupBy("kind").agg(F.min("place").alias("first"))
    ends = known.groupBy("kind").agg((F.max("dense_id") + 1).alias("next"))
    # A row per kind of id.
    shift = F.broadcast(firsts.join(ends, "kind", "left").select("kind", (F.coalesce("next", F.lit(0)) - F.col("first")).alias("shift")))
    return placed.join(shift, "kind").select(
        "kind", "ext_id", (F.col("place") + F.col("shift")).alias("dense_id"), F.lit(delivery).cast("bigint").alias("first_delivery")
    )


def core_reviews(reviews: DataFrame, min_items: int = MIN_PARTNERS, min_users: int = MIN_PARTNERS) -> DataFrame:
    """The largest part of ``reviews`` in which every reviewer has ``min_items`` products and
    every product ``min_users`` reviewers.

    Removals push others below the limit, so rounds repeat until a round removes nothing.
    They run on distinct pairs of ids alone, stored after every few rounds.
    """
    pairs = reviews.select("reviewer_id", "asin").distinct().checkpoint()
    left = pairs.count()
    while True:
        for _ in range(ROUNDS):
            users = pairs.groupBy("reviewer_id").count().where(F.col("count") >= min_items).select("reviewer_id")
            items = pairs.groupBy("asin").count().where(F.col("count") >= min_users).select("asin")
            pairs = pairs.join(users, "reviewer_id", "left_semi").join(items, "asin", "left_semi")
        pairs = pairs.checkpoint()
        before, left = left, pairs.count()
        if left in (0, before):
            break
    kept = reviews.join(pairs.select("reviewer_id").distinct(), "reviewer_id", "left_semi")
    return kept.join(pairs.select("asin").distinct(), "asin", "left_semi").select(reviews.columns)
