"""User and item features from training-period interactions only.

Every function takes DataFrames and returns a DataFrame; nothing is collected
except scalars (quantile edges, price range). Pass stored rows: then each aggregate
starts with a partial aggregate in every task that reads them, and a product holding a
large share of all reviews reaches the shuffle as one small row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.ordering import exact_quantiles, with_dense_index
from shelfrank.plans.prepare import POSITIVE_THRESHOLD

MAX_BRANDS = 500
MAX_CATEGORIES = 200
POPULAR_COUNT = 100

USER_FEATURES = [
    "user_avg_rating",
    "user_review_count",
    "user_avg_price",
    "user_positive_ratio",
    "user_top_category",
    "user_top_brand",
    "user_price_std",
    "user_activity_span",
]
ITEM_FEATURES = [
    "item_avg_rating",
    "item_review_count",
    "item_positive_ratio",
    "item_price",
    "item_price_tier",
    "item_brand_encoded",
    "item_category_encoded",
]


def _train_order() -> list[Column]:
    return [
        F.col("src_file").asc_nulls_first(),
        F.col("line_no").asc_nulls_first(),
        F.col("cat_src_file").asc_nulls_first(),
        F.col("cat_line_no").asc_nulls_first(),
    ]


def canonical_item_attributes(train: DataFrame, display: DataFrame) -> DataFrame:
    """Train rows with the product's canonical price, brand and category.

    The display row of the product wins when its value is not null; otherwise the
    row's own joined value is kept.
    """
    d = display.select(
        "item_id",
        F.col("price").alias("d_price"),
        F.col("brand").alias("d_brand"),
        F.col("category").alias("d_category"),
    )
    return train.join(d, "item_id", "left").select(
        "src_file",
        "line_no",
        "cat_src_file",
        "cat_line_no",
        "user_id",
        "item_id",
        F.coalesce("d_price", "price").alias("price"),
        F.coalesce("d_brand", "brand").alias("brand"),
        F.coalesce("d_category", "category").alias("category"),
        "rating",
        "timestamp",
    )


def user_rating_stats(canonical: DataFrame) -> DataFrame:
    """Per training user: rating mean and count, price mean and sample spread,
    positive share and activity span in days."""
    return canonical.groupBy("user_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("price_std"),
        F.avg((F.col("rating") >= POSITIVE_THRESHOLD).cast("double")).alias("positive_ratio"),
        ((F.max("timestamp") - F.min("timestamp")) / F.lit(86400.0)).alias("activity_span"),
    )


def user_side_codes(canonical: DataFrame, attribute: str) -> DataFrame:
    """Codes 0, 1, ... for the non-null values of ``attribute`` by first appearance
    in train order."""
    firsts = (
        canonical.where(F.col(attribute).isNotNull())
        .groupBy(F.col(attribute).alias("value"))
        .agg(F.min(F.struct("src_file", "line_no", "cat_src_file", "cat_line_no")).alias("f"))
    )
    order = [
        F.col("f.src_file").asc_nulls_first(),
        F.col("f.line_no").asc_nulls_first(),
        F.col("f.cat_src_file").asc_nulls_first(),
        F.col("f.cat_line_no").asc_nulls_first(),
        F.col("value"),
    ]
    return with_dense_index(firsts, order, "code").select("value", "code")


def item_side_codes(capped: DataFrame, column: str) -> DataFrame:
    """Codes for the capped values of ``column`` by first appearance in item_id order."""
    firsts = capped.groupBy(F.col(column).alias("value")).agg(F.min("item_id").alias("first_item"))
    return with_dense_index(firsts, ["first_item", "value"], "code").select("value", "code")


def first_seen_codes(canonical: DataFrame, capped: DataFrame) -> DataFrame:
    """All four dictionaries as (side, attribute, value, code)."""
    parts = [
        user_side_codes(canonical, "category").select(F.lit("user").alias("side"), F.lit("category").alias("attribute"), "value", "code"),
        user_side_codes(canonical, "brand").select(F.lit("user").alias("side"), F.lit("brand").alias("attribute"), "value", "code"),
        item_side_codes(capped, "category_capped").select(F.lit("item").alias("side"), F.lit("category").alias("attribute"), "value", "code"),
        item_side_codes(capped, "brand_capped").select(F.lit("item").alias("side"), F.lit("brand").alias("attribute"), "value", "code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _encode(df: DataFrame, column: str, codes: DataFrame, out: str) -> DataFrame:
    c = codes.select(F.col("value").alias(column), F.col("code").alias(out))
    return df.join(c, column, "left").withColumn(out, F.coalesce(F.col(out), F.lit(-1).cast("bigint")))


def user_top_attributes(canonical: DataFrame, category_codes: DataFrame, brand_codes: DataFrame) -> DataFrame:
    """Each user's most frequent category and brand code; ties to the smallest code,
    null values encode as -1 and take part."""
    coded = _encode(
        _encode(canonical.select("user_id", "category", "brand"), "category", category_codes, "cat_code"),
        "brand",
        brand_codes,
        "brand_code",
    )
    return coded.groupBy("user_id").agg(
        F.mode("cat_code", deterministic=True).alias("top_category"),
        F.mode("brand_code", deterministic=True).alias("top_brand"),
    )


def _imputed_price(stats: DataFrame) -> Column:
    (median,), _ = exact_quantiles(stats.select("avg_price"), "avg_price", [0.5])
    return F.coalesce(F.col("avg_price"), F.lit(0.0 if median is None else median))


def impute_user_price(stats: DataFrame) -> DataFrame:
    """user_avg_price with missing values replaced by the median of users' means."""
    return stats.select(
        "user_id",
        _imputed_price(stats).alias("user_avg_price"),
        F.col("avg_price").isNull().alias("imputed"),
    )


def build_user_features(stats: DataFrame, tops: DataFrame) -> DataFrame:
    """Eight features per training user, keyed by user_id, with no nulls."""
    return stats.join(tops, "user_id").select(
        "user_id",
        F.col("avg_rating").alias("user_avg_rating"),
        F.col("review_count").alias("user_review_count"),
        _imputed_price(stats).alias("user_avg_price"),
        F.col("positive_ratio").alias("user_positive_ratio"),
        F.col("top_category").alias("user_top_category"),
        F.col("top_brand").alias("user_top_brand"),
        F.coalesce(F.col("price_std"), F.lit(0.0)).alias("user_price_std"),
        F.col("activity_span").alias("user_activity_span"),
    )


def item_rating_stats(canonical: DataFrame) -> DataFrame:
    """Per training item: rating mean and count, positive share, median price, and
    modal brand and category (nulls ignored, ties to the smallest string)."""
    return canonical.groupBy("item_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.avg((F.col("rating") >= POSITIVE_THRESHOLD).cast("double")).alias("positive_ratio"),
        F.median("price").alias("median_price"),
        F.coalesce(F.mode("brand", deterministic=True), F.lit("Unknown")).alias("modal_brand"),
        F.coalesce(F.mode("category", deterministic=True), F.lit("Unknown")).alias("modal_category"),
    )


def _kept_values(stats: DataFrame, column: str, limit: int) -> DataFrame:
    counts = stats.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("value")).limit(limit).select("value")


def cap_rare_values(stats: DataFrame, max_brands: int = MAX_BRANDS, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Brands and categories outside the most widely held become 'Other'.

    The kept lists hold at most ``max_brands`` and ``max_categories`` rows, so they
    are broadcast.
    """
    brands = _kept_values(stats, "modal_brand", max_brands).select(
        F.col("value").alias("modal_brand"), F.lit(True).alias("brand_kept")
    )
    cats = _kept_values(stats, "modal_category", max_categories).select(
        F.col("value").alias("modal_category"), F.lit(True).alias("category_kept")
    )
    return (
        stats.select("item_id", "modal_brand", "modal_category")
        .join(F.broadcast(brands), "modal_brand", "left")
        .join(F.broadcast(cats), "modal_category", "left")
        .select(
            "item_id",
            F.when(F.col("brand_kept"), F.col("modal_brand")).otherwise(F.lit("Other")).alias("brand_capped"),
            F.when(F.col("category_kept"), F.col("modal_category")).otherwise(F.lit("Other")).alias("category_capped"),
        )
    )


def _scaled_price(stats: DataFrame) -> Column:
    row = stats.agg(F.min("median_price").alias("lo"), F.max("median_price").alias("hi")).collect()[0]
    lo, hi = row["lo"], row["hi"]
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return F.coalesce((F.col("median_price") - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0))


def item_price_minmax(stats: DataFrame) -> DataFrame:
    """Median price scaled to 0..1 by the least and greatest over items; 0 when the
    price is missing or the range is empty."""
    return stats.select("item_id", _scaled_price(stats).alias("item_price"))


def _price_tier(stats: DataFrame) -> Column:
    edges, _ = exact_quantiles(stats.select("median_price"), "median_price", [0.25, 0.5, 0.75])
    p = F.col("median_price")
    tier = F.lit(0)
    for e in edges:
        if e is not None:
            tier = tier + F.when(p > F.lit(e), 1).otherwise(0)
    return F.when(p.isNull(), F.lit(0)).otherwise(tier).cast("int")


def item_price_tiers(stats: DataFrame) -> DataFrame:
    """Quartile tier 0-3: the number of edges strictly below the median price."""
    return stats.select("item_id", _price_tier(stats).alias("item_price_tier"))


def build_item_features(stats: DataFrame, capped: DataFrame, brand_codes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Seven features per training item, keyed by item_id, with no nulls."""
    coded = _encode(
        _encode(capped, "brand_capped", brand_codes, "item_brand_encoded"),
        "category_capped",
        category_codes,
        "item_category_encoded",
    )
    return (
        stats.withColumns({"item_price": _scaled_price(stats), "item_price_tier": _price_tier(stats)})
        .join(coded.select("item_id", "item_brand_encoded", "item_category_encoded"), "item_id")
        .select(
            "item_id",
            F.col("avg_rating").alias("item_avg_rating"),
            F.col("review_count").alias("item_review_count"),
            F.col("positive_ratio").alias("item_positive_ratio"),
            "item_price",
            "item_price_tier",
            "item_brand_encoded",
            "item_category_encoded",
        )
    )


def popular_items(item_features: DataFrame, n: int = POPULAR_COUNT) -> DataFrame:
    """The n most-reviewed items (ties by item_id), ranked from 1."""
    top = item_features.orderBy(F.col("item_review_count").desc(), F.col("item_id")).limit(n)
    w = Window.orderBy(F.col("item_review_count").desc(), F.col("item_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "item_id", "item_review_count"
    )


def user_seen_items(train: DataFrame) -> DataFrame:
    """Each training user's distinct items, ascending, and row count."""
    per_pair = train.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("user_id").agg(
        F.array_sort(F.collect_list("item_id")).alias("items"),
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )


def export_feature_store(user_features: DataFrame, item_features: DataFrame) -> DataFrame:
    """Feature tables as keyed store records: one row per key and feature."""
    users = user_features.select(
        F.concat(F.lit("user:"), F.col("user_id").cast("string")).alias("entity_key"),
        *[F.col(c).cast("double").alias(c) for c in USER_FEATURES],
    ).unpivot("entity_key", USER_FEATURES, "field", "value")
    items = item_features.select(
        F.concat(F.lit("item:"), F.col("item_id").cast("string")).alias("entity_key"),
        *[F.col(c).cast("double").alias(c) for c in ITEM_FEATURES],
    ).unpivot("entity_key", ITEM_FEATURES, "field", "value")
    return users.unionByName(items).withColumn("expires_at", F.lit(None).cast("timestamp"))
