"""Job entry points for data preparation and features.

Each function takes a session and the folder holding the delivered tables and
returns a DataFrame. Jobs that persist tables write them through
``VersionedTables`` below ``out_dir`` (default: a folder under the cluster's
checkpoint root), publishing all tables of a run together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.plans import features as feat
from shelfrank.plans import prepare as prep
from shelfrank.plans.pipeline import Pipeline
from shelfrank.workspace import VersionedTables, job_root, new_run_id

ENRICHED_COLUMNS = [
    "src_file", "line_no", "reviewer_id", "asin", "rating", "timestamp", "label", "user_id",
    "item_id", "title", "price", "brand", "category", "cat_src_file", "cat_line_no",
]


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).reviews


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).catalogue


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.price_table(Pipeline(spark, data_dir).table("product_catalogue"))


def leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.leaf_table(Pipeline(spark, data_dir).table("product_catalogue"))


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).labelled.select(
        "src_file", "line_no", "reviewer_id", "asin", "rating", "label"
    )


def _published(
    spark: SparkSession, job: str, data_dir: str, out_dir: str | None, staged: dict[str, DataFrame]
) -> VersionedTables:
    """Write tables and publish them together, replacing the versions before."""
    tables = VersionedTables(spark, out_dir or job_root(spark, job, data_dir))
    run_id = new_run_id()
    for name, df in staged.items():
        tables.stage(name, df, run_id)
    tables.commit(list(staged), run_id)
    return tables


def dense_id_maps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number users and items; write user_id_map and item_id_map; return both as one table."""
    ids = Pipeline(spark, data_dir).ids
    maps = {"user_id_map": ids.users, "item_id_map": ids.items}
    tables = _published(spark, "dense_id_maps", data_dir, out_dir, maps)
    return prep.IdMaps(*(tables.read(name) for name in maps)).as_table()


def enrich_with_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).enriched


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).interactions.select(
        "src_file", "line_no", "cat_src_file", "cat_line_no", "user_id", "item_id", "timestamp",
        "split", "cutoff",
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).profile


def first_catalogue_row_per_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).display


def canonical_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).canonical.drop("rating", "timestamp")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).user_stats


def first_seen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return feat.first_seen_codes(p.canonical, p.capped)


def user_top_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return feat.user_top_attributes(p.canonical, p.user_category_codes, p.user_brand_codes)


def impute_user_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.impute_user_price(Pipeline(spark, data_dir).user_stats)


def build_user_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the user features, write the user_features table and return it."""
    features = {"user_features": Pipeline(spark, data_dir).user_features}
    return _published(spark, "build_user_features", data_dir, out_dir, features).read("user_features")


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).item_stats


def cap_rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).capped


def item_price_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.item_price_minmax(Pipeline(spark, data_dir).item_stats)


def item_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.item_price_tiers(Pipeline(spark, data_dir).item_stats)


def build_item_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the item features, write the item_features table and return it."""
    features = {"item_features": Pipeline(spark, data_dir).item_features}
    return _published(spark, "build_item_features", data_dir, out_dir, features).read("item_features")


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).popular


def user_seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_seen_items(Pipeline(spark, data_dir).train)


def export_feature_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-load both feature tables into the store table, replacing earlier loads."""
    p = Pipeline(spark, data_dir)
    store = feat.export_feature_store(p.user_features, p.item_features)
    tables = VersionedTables(spark, out_dir or job_root(spark, "feature_store", data_dir))
    tables.write("store", store)
    return tables.read("store")


# -- approximate variants for very large inputs ---------------------------------

def approx_dataset_profile(spark: SparkSession, data_dir: str, rsd: float = 0.007) -> DataFrame:
    """Exact counts and HyperLogLog++ distinct estimates in one pass.

    rsd 0.007 gives 2^15 registers, a standard error near 0.6%, so the 2% bound is
    about 3.5 standard errors."""
    reviews = Pipeline(spark, data_dir).labelled
    return reviews.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.approx_count_distinct("reviewer_id", rsd).alias("n_users"),
        F.approx_count_distinct("asin", rsd).alias("n_items"),
        F.approx_count_distinct(F.concat_ws("\u0000", "reviewer_id", "asin"), rsd).alias("n_pairs"),
    ).select(*[F.col(c).cast("bigint") for c in ["n_reviews", "n_positive", "n_users", "n_items", "n_pairs"]])


def approx_time_split_cutoff(spark: SparkSession, data_dir: str, ratio: float = prep.TRAIN_RATIO,
                             accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna cutoff (a value from the data) and the exact split sizes it gives."""
    enriched = Pipeline(spark, data_dir).enriched
    cutoff = enriched.agg(F.percentile_approx("timestamp", ratio, accuracy).alias("c")).collect()[0]["c"]
    c = F.lit(cutoff).cast("bigint")
    return enriched.agg(
        F.count_if(F.col("timestamp") <= c).alias("n_train"),
        F.count_if(F.col("timestamp") > c).alias("n_test"),
    ).select(c.alias("cutoff"), F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"))


def approx_price_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile edges of item median prices, non-decreasing in q."""
    stats = Pipeline(spark, data_dir).item_stats
    qs = [0.25, 0.5, 0.75]
    edges = stats.agg(F.percentile_approx("median_price", qs, accuracy).alias("e"))
    return edges.select(
        F.posexplode(F.col("e")).alias("i", "edge")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("edge").cast("double"))


# -- jobs that persist their tables ---------------------------------------------

def _prepared_tables(p: Pipeline) -> dict[str, DataFrame]:
    interactions = p.interactions.select(*ENRICHED_COLUMNS, "split")
    return {
        "interactions": interactions,
        "train": interactions.where(F.col("split") == "train"),
        "test": interactions.where(F.col("split") == "test"),
        "user_id_map": p.ids.users,
        "item_id_map": p.ids.items,
        "item_metadata": p.display.drop("brand"),
    }


def prepare_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label, number, join and split; write the prepared tables; return interactions."""
    staged = _prepared_tables(Pipeline(spark, data_dir))
    return _published(spark, "prepare_interactions", data_dir, out_dir, staged).read("interactions")


def run_data_preparation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest, prepare and featurise in one run, each stage reading the previous
    stage's written tables; all tables are published together at the end, so a
    failed run leaves the previous complete set current. Returns the profile."""
    tables = VersionedTables(spark, out_dir or job_root(spark, "data_preparation", data_dir))
    run_id = new_run_id()
    root = tables.root

    def staged(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}/v={run_id}")

    source = Pipeline(spark, data_dir)
    tables.stage("reviews", source.reviews, run_id)
    tables.stage("metadata", source.catalogue, run_id)

    p = Pipeline(spark, data_dir)
    p.__dict__["reviews"] = staged("reviews")
    p.__dict__["catalogue"] = staged("metadata")
    for name, df in _prepared_tables(p).items():
        tables.stage(name, df, run_id)

    f = Pipeline(spark, data_dir)
    interactions = staged("interactions")
    f.__dict__["reviews"] = staged("reviews")
    f.__dict__["catalogue"] = staged("metadata")
    f.__dict__["enriched"] = interactions.drop("split")
    f.__dict__["cutoff"] = p.cutoff
    f.__dict__["interactions"] = interactions.withColumn("cutoff", F.lit(p.cutoff).cast("double"))
    f.__dict__["ids"] = prep.IdMaps(staged("user_id_map"), staged("item_id_map"))
    tables.stage("user_features", f.user_features, run_id)
    tables.stage("item_features", f.item_features, run_id)

    profile = prep.dataset_profile(prep.label_reviews(staged("reviews")), f.interactions)
    tables.stage("profile", profile, run_id)
    tables.commit(
        ["reviews", "metadata", "interactions", "train", "test", "user_id_map", "item_id_map",
         "item_metadata", "user_features", "item_features", "profile"],
        run_id,
    )
    return tables.read("profile")
