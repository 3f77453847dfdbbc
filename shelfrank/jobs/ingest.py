"""Job entry points for the incoming JSON-lines feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources import delivery, feed
from shelfrank.sources.tables import read_table
from shelfrank.workspace import VersionedTables, job_root, new_run_id


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.classify_feed_lines(read_table(spark, data_dir, "raw_feed_lines"))


def parse_feed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status and key count of every raw line; rejected lines go to quarantine."""
    classified = classified_lines(spark, data_dir).checkpoint(eager=True)
    tables = VersionedTables(spark, out_dir or job_root(spark, "feed_lines", data_dir))
    tables.write("quarantine", feed.quarantine(classified))
    return classified.select("feed", "src_file", "line_no", "status", "keys")


def _ingest(spark: SparkSession, data_dir: str, out_dir: str | None, kind: str) -> DataFrame:
    classified = classified_lines(spark, data_dir).checkpoint(eager=True)
    rows = feed.review_rows(classified) if kind == "reviews" else feed.metadata_rows(classified)
    tables = VersionedTables(spark, out_dir or job_root(spark, f"ingest_{kind}", data_dir))
    run_id = new_run_id()
    tables.stage(kind, rows, run_id)
    tables.stage(f"{kind}_quarantine", feed.quarantine(classified.where(classified.feed == kind)), run_id)
    tables.commit([kind, f"{kind}_quarantine"], run_id)
    return tables.read(kind)


def ingest_feed_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed review rows of the feed, written with the quarantine of rejected lines."""
    return _ingest(spark, data_dir, out_dir, "reviews")


def ingest_feed_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue rows of the feed, written with the quarantine of rejected lines."""
    return _ingest(spark, data_dir, out_dir, "metadata")


def load_gzip_delivery(spark: SparkSession, delivery_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of gzip JSON-lines files and report what became of each file's lines.

    Writes tables ``reviews``, ``metadata`` and ``quarantine`` together, each replacing the last
    delivery's. The report has one row per file, also for empty ones; the counts of JSON,
    literal, blank and rejected lines add up to its lines.
    """
    tables = VersionedTables(spark, out_dir or job_root(spark, "delivery", delivery_dir))
    classified = feed.classify_feed_lines(delivery.delivered_lines(spark, delivery_dir)).checkpoint()
    run_id = new_run_id()
    tables.stage("reviews", feed.review_rows(classified), run_id)
    tables.stage("metadata", feed.metadata_rows(classified), run_id)
    tables.stage("quarantine", feed.quarantine(classified), run_id)
    tables.commit(["reviews", "metadata", "quarantine"], run_id)
    statuses = ["json", "literal", "blank", "rejected"]
    counts = classified.groupBy("feed", "src_file").agg(
        F.count("*").alias("n_lines"), *(F.count_if(F.col("status") == s).alias(f"n_{s}") for s in statuses)
    )
    return delivery.delivered_files(spark, delivery_dir).join(counts, ["feed", "src_file"], "left").fillna(0)
