"""Readers for the delivered tables, each with an explicit schema.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Reading
with a declared schema keeps jobs independent of inference and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_LOG = (
    "reviewer_id string, asin string, overall double, unix_review_time bigint, "
    "review_text string, summary string, reviewer_name string, helpful array<bigint>, "
    "src_file string, line_no bigint"
)
PRODUCT_CATALOGUE = (
    "asin string, title string, brand string, price_raw string, category_raw string, "
    "description string, src_file string, line_no bigint"
)
RAW_FEED_LINES = "feed string, src_file string, line_no bigint, line string"
REC_REQUESTS = (
    "request_id bigint, received_at timestamp, user_ref string, num_candidates int, "
    "num_results int, client string"
)
PROFILE_WRITES = (
    "entity_key string, write_id bigint, field string, value double, ttl_s bigint, "
    "written_at timestamp"
)
EMBEDDING_SNAPSHOT = (
    "ref string, side string, model_tag string, exported_at timestamp, vector array<float>"
)

SCHEMAS = {
    "review_log": REVIEW_LOG,
    # Ratings given in the app: a review log without texts, whose missing columns read as null.
    "app_reviews": REVIEW_LOG,
    "product_catalogue": PRODUCT_CATALOGUE,
    "raw_feed_lines": RAW_FEED_LINES,
    "rec_requests": REC_REQUESTS,
    "profile_writes": PROFILE_WRITES,
    "embedding_snapshot": EMBEDDING_SNAPSHOT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
