"""Job entry points over the history of the review log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.preparation_sql import PREPARED_CTES
from shelfrank.plans import review_history as history
from shelfrank.plans.pipeline import Pipeline
from shelfrank.workspace import VersionedTables

#: Table that keeps the numbers of all users and items ever seen.
ID_TABLE = "id_maps"

FEATURES_BEFORE_REVIEW_SQL = f"""
WITH {PREPARED_CTES.split("prices AS")[0].rstrip().rstrip(",")}
SELECT src_file, line_no, reviewer_id, asin, timestamp, label,
  count(*) FILTER (known) OVER u AS user_review_count,
  coalesce(avg(rating) FILTER (known) OVER u, 0.0) AS user_avg_rating,
  coalesce(avg(label) FILTER (known) OVER u, 0.0) AS user_positive_ratio,
  count(*) FILTER (known) OVER i AS item_review_count,
  coalesce(avg(rating) FILTER (known) OVER i, 0.0) AS item_avg_rating,
  coalesce(avg(label) FILTER (known) OVER i, 0.0) AS item_positive_ratio
FROM (SELECT *, timestamp <> 0 AS known FROM labelled)
WINDOW u AS (PARTITION BY reviewer_id, known ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  i AS (PARTITION BY asin, known ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def features_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its reviewer's and product's rating history as it stood before."""
    return history.features_before_review(Pipeline(spark, data_dir).labelled)


def five_core_reviews(spark: SparkSession, data_dir: str, min_user_interactions: int = 5, min_item_interactions: int = 5) -> DataFrame:
    """The reviews among customers and products that all have at least five partners there."""
    return history.core_reviews(Pipeline(spark, data_dir).reviews, min_user_interactions, min_item_interactions)


def extend_id_maps(spark: SparkSession, reviews: DataFrame, delivery: int, id_dir: str) -> DataFrame:
    """Number the customers and products of a delivery that no earlier one held.

    The table of all ids under ``id_dir`` is replaced as a whole, so a failed run changes
    nothing; a delivery that brings no new ids leaves it as it is. Returns the whole table.
    """
    tables = VersionedTables(spark, id_dir)
    if tables.current_version(ID_TABLE) is None:
        known = spark.createDataFrame([], "kind string, ext_id string, dense_id bigint, first_delivery bigint")
    else:
        known = tables.read(ID_TABLE)
    seen = reviews.select(F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("reviewer_id").alias("ext_id")), F.struct(F.lit("item").alias("kind"), F.col("asin").alias("ext_id"))
    )).alias("id")).select("id.*")
    fresh = history.new_ids(seen, known, delivery).checkpoint()
    if fresh.isEmpty() and tables.current_version(ID_TABLE) is not None:
        return known
    tables.write(ID_TABLE, known.unionByName(fresh))
    return tables.read(ID_TABLE)
