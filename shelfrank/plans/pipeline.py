"""The preparation and feature chain, built once per job over one input folder.

``Pipeline`` wires the stage functions together and stores what several of them read
once, as reliable checkpoints in the cluster's checkpoint folder: the interactions, the
training rows with their products' attributes, and the statistics of users and items.
Each attribute is computed on first use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.plans import features as feat
from shelfrank.plans import prepare as prep
from shelfrank.sources.tables import read_table, table_path
from shelfrank.workspace import checkpoint_root, input_identity


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str, train_ratio: float = prep.TRAIN_RATIO,
                 review_table: str = "review_log"):
        self.spark = spark
        self.data_dir = data_dir
        self.train_ratio = train_ratio
        self.review_table = review_table
        checkpoint_root(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def identity(self, *more: str) -> str:
        """Mark of the tables that interactions and features come from, and of ``more``."""
        names = [self.review_table, "product_catalogue", *more]
        return input_identity(self.spark, [table_path(self.data_dir, name) for name in names])

    # -- preparation ---------------------------------------------------------
    @cached_property
    def reviews(self) -> DataFrame:
        return prep.clean_reviews(self.table(self.review_table))

    @cached_property
    def catalogue(self) -> DataFrame:
        return prep.clean_catalogue(self.table("product_catalogue"))

    @cached_property
    def labelled(self) -> DataFrame:
        return prep.label_reviews(self.reviews)

    @cached_property
    def ids(self) -> prep.IdMaps:
        return prep.dense_id_maps(self.reviews)

    @cached_property
    def enriched(self) -> DataFrame:
        return prep.enrich_with_catalogue(self.labelled, self.catalogue, self.ids).checkpoint(eager=True)

    @cached_property
    def cutoff(self) -> float | None:
        return prep.split_cutoff(self.enriched, self.train_ratio)

    @cached_property
    def interactions(self) -> DataFrame:
        """Every interaction row with its split and the cutoff."""
        return prep.time_split(self.enriched, self.cutoff)

    @cached_property
    def train(self) -> DataFrame:
        return self.interactions.where(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.interactions.where(F.col("split") == "test")

    @cached_property
    def display(self) -> DataFrame:
        """First catalogue row per reviewed product (item_id, asin, title, price, brand, category)."""
        return prep.first_catalogue_rows(self.catalogue, self.ids)

    @cached_property
    def profile(self) -> DataFrame:
        return prep.dataset_profile(self.labelled, self.interactions)

    # -- features ------------------------------------------------------------
    @cached_property
    def canonical(self) -> DataFrame:
        return feat.canonical_item_attributes(self.train, self.display).checkpoint()

    @cached_property
    def user_stats(self) -> DataFrame:
        return feat.user_rating_stats(self.canonical).checkpoint()

    @cached_property
    def user_category_codes(self) -> DataFrame:
        return feat.user_side_codes(self.canonical, "category")

    @cached_property
    def user_brand_codes(self) -> DataFrame:
        return feat.user_side_codes(self.canonical, "brand")

    @cached_property
    def user_features(self) -> DataFrame:
        return feat.build_user_features(
            self.user_stats, feat.user_top_attributes(self.canonical, self.user_category_codes, self.user_brand_codes)
        ).checkpoint(eager=True)

    @cached_property
    def item_stats(self) -> DataFrame:
        return feat.item_rating_stats(self.canonical).checkpoint(eager=True)

    @cached_property
    def capped(self) -> DataFrame:
        return feat.cap_rare_values(self.item_stats)

    @cached_property
    def item_brand_codes(self) -> DataFrame:
        return feat.item_side_codes(self.capped, "brand_capped")

    @cached_property
    def item_category_codes(self) -> DataFrame:
        return feat.item_side_codes(self.capped, "category_capped")

    @cached_property
    def item_features(self) -> DataFrame:
        return feat.build_item_features(
            self.item_stats, self.capped, self.item_brand_codes, self.item_category_codes
        ).checkpoint(eager=True)

    @cached_property
    def features_by_reviewer(self) -> DataFrame:
        """User features whose ``user_id`` is the reviewer's delivered id."""
        named = self.user_features.join(self.ids.users, "user_id").drop("user_id")
        return named.withColumnRenamed("reviewer_id", "user_id")

    @cached_property
    def features_by_asin(self) -> DataFrame:
        """Item features with the product's delivered id."""
        return self.item_features.join(self.ids.items, "item_id")

    @cached_property
    def popular(self) -> DataFrame:
        return feat.popular_items(self.item_features)
