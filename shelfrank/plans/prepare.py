"""Data preparation: from delivered review and catalogue lines to split interactions.

Stages, each a DataFrame -> DataFrame function:

1. ``clean_reviews`` / ``clean_catalogue`` type the delivered lines and fill defaults.
2. ``label_reviews`` marks implicit positives (rating >= 4).
3. ``dense_id_maps`` numbers reviewers and products densely in sorted order.
4. ``enrich_with_catalogue`` left-joins catalogue attributes and dense ids.
5. ``time_split`` cuts at the interpolated 80th percentile of review time.

Delivery order is ``(src_file, line_no)``; the catalogue row a review matched is
identified by ``(cat_src_file, cat_line_no)``, so "first" is always well defined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.categories import leaf_category
from shelfrank.functions.prices import parse_price
from shelfrank.operators.ordering import exact_quantiles, with_dense_index

POSITIVE_THRESHOLD = 4.0
TRAIN_RATIO = 0.8


def clean_reviews(review_log: DataFrame) -> DataFrame:
    """Typed review rows; absent ids and text become '', absent or NaN ratings 0.0."""
    overall = F.col("overall")
    return review_log.select(
        F.coalesce(F.col("reviewer_id"), F.lit("")).alias("reviewer_id"),
        F.coalesce(F.col("asin"), F.lit("")).alias("asin"),
        F.when(overall.isNull() | F.isnan(overall), F.lit(0.0)).otherwise(overall).alias("rating"),
        F.coalesce(F.col("unix_review_time"), F.lit(0)).cast("bigint").alias("timestamp"),
        F.coalesce(F.col("review_text"), F.lit("")).alias("review_text"),
        "src_file",
        "line_no",
    )


def clean_brand(brand):
    return F.when(brand.isNull() | (brand == ""), F.lit("Unknown")).otherwise(brand)


def clean_catalogue(product_catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with parsed price, leaf category and brand defaulted to Unknown."""
    return product_catalogue.select(
        "asin",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        parse_price(F.col("price_raw")).alias("price"),
        clean_brand(F.col("brand")).alias("brand"),
        leaf_category(F.col("category_raw")).alias("category"),
        "src_file",
        "line_no",
    )


def price_table(product_catalogue: DataFrame) -> DataFrame:
    """Each distinct raw price field with its parsed price."""
    return (
        product_catalogue.select("price_raw")
        .distinct()
        .select("price_raw", parse_price(F.col("price_raw")).alias("price"))
    )


def leaf_table(product_catalogue: DataFrame) -> DataFrame:
    """Each distinct raw category field with its leaf category."""
    return (
        product_catalogue.select("category_raw")
        .distinct()
        .select("category_raw", leaf_category(F.col("category_raw")).alias("category"))
    )


def label_reviews(reviews: DataFrame, threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Add label = 1 when rating >= threshold, else 0."""
    return reviews.withColumn("label", (F.col("rating") >= F.lit(threshold)).cast("int"))


@dataclass
class IdMaps:
    users: DataFrame  # reviewer_id, user_id
    items: DataFrame  # asin, item_id

    def as_table(self) -> DataFrame:
        """Both maps as one (kind, ext_id, dense_id) table."""
        return self.users.select(
            F.lit("user").alias("kind"), F.col("reviewer_id").alias("ext_id"), F.col("user_id").alias("dense_id")
        ).unionByName(
            self.items.select(
                F.lit("item").alias("kind"), F.col("asin").alias("ext_id"), F.col("item_id").alias("dense_id")
            )
        )


def dense_id_maps(reviews: DataFrame) -> IdMaps:
    """Distinct reviewers and products numbered from 0 in code-point order."""
    users = with_dense_index(reviews.select("reviewer_id").distinct(), ["reviewer_id"], "user_id")
    items = with_dense_index(reviews.select("asin").distinct(), ["asin"], "item_id")
    return IdMaps(users, items)


def enrich_with_catalogue(labelled: DataFrame, catalogue: DataFrame, ids: IdMaps) -> DataFrame:
    """Interactions: every labelled review left-joined to its catalogue rows and dense ids.

    A review matching several catalogue rows (repeats or revisions) yields one row
    per match; an unmatched review keeps one row with null attributes.

    Ids and attributes are first put into one stored product table. Each review key is
    then joined once, between two exchanges, so adaptive execution can split a product
    that holds a large share of the reviews.
    """
    cat = catalogue.select(
        "asin",
        "title",
        "price",
        "brand",
        "category",
        F.col("src_file").alias("cat_src_file"),
        F.col("line_no").alias("cat_line_no"),
    )
    products = ids.items.join(cat, "asin", "left").checkpoint()
    joined = (
        labelled.select("src_file", "line_no", "reviewer_id", "asin", "rating", "timestamp", "label")
        .join(products, "asin", "left")
        .join(ids.users, "reviewer_id", "left")
    )
    return joined.select(
        "src_file",
        "line_no",
        "reviewer_id",
        "asin",
        "rating",
        "timestamp",
        "label",
        "user_id",
        "item_id",
        "title",
        "price",
        "brand",
        "category",
        "cat_src_file",
        "cat_line_no",
    )


def split_cutoff(interactions: DataFrame, ratio: float = TRAIN_RATIO) -> float | None:
    """Interpolated ``ratio`` percentile of the timestamps of all interaction rows."""
    (cutoff,), _ = exact_quantiles(interactions.select("timestamp"), "timestamp", [ratio])
    return cutoff


def time_split(interactions: DataFrame, cutoff: float | None) -> DataFrame:
    """Add split ('train' at or before the cutoff, else 'test') and the cutoff itself."""
    c = F.lit(cutoff).cast("double")
    return interactions.withColumn(
        "split", F.when(F.col("timestamp").cast("double") <= c, F.lit("train")).otherwise(F.lit("test"))
    ).withColumn("cutoff", c)


def first_catalogue_rows(catalogue: DataFrame, ids: IdMaps) -> DataFrame:
    """One display row per reviewed product: its earliest-delivered catalogue row.

    All four attributes are null when the product has no catalogue row.
    """
    attrs = F.struct("title", "price", "brand", "category")
    firsts = catalogue.groupBy("asin").agg(F.min_by(attrs, F.struct("src_file", "line_no")).alias("a"))
    return ids.items.join(firsts, "asin", "left").select(
        "item_id",
        "asin",
        F.col("a.title").alias("title"),
        F.col("a.price").alias("price"),
        F.col("a.brand").alias("brand"),
        F.col("a.category").alias("category"),
    )


def dataset_profile(reviews: DataFrame, split: DataFrame) -> DataFrame:
    """One-row summary of reviews, labels, users, items, interactions and split sizes."""
    review_side = reviews.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.count_distinct("reviewer_id").alias("n_users"),
        F.count_distinct("asin").alias("n_items"),
    )
    split_side = split.agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("user_id"))).alias("n_train_users"),
        F.count_if(F.col("cat_src_file").isNull()).alias("n_unmatched"),
        F.max("cutoff").alias("cutoff"),
    )
    one = F.lit(1)
    return review_side.withColumn("_k", one).join(split_side.withColumn("_k", one), "_k").select(
        *[F.col(c).cast("bigint") for c in
          ["n_reviews", "n_positive", "n_negative", "n_users", "n_items", "n_interactions",
           "n_train", "n_test", "n_train_users", "n_unmatched"]],
        F.col("cutoff").cast("double"),
    )
