"""Continuous ingest of review feed lines arriving as files.

Every micro-batch classifies its lines once, then writes typed review rows and
the quarantine of rejected lines through an exactly-once batch sink. A line
delivered twice in the input yields two rows, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources import feed
from shelfrank.sources.tables import RAW_FEED_LINES
from shelfrank.streaming.sink import BatchLog

REVIEW_SCHEMA = (
    "src_file string, line_no bigint, reviewer_id string, asin string, rating double, "
    "timestamp bigint, review_text string"
)
QUARANTINE_SCHEMA = "feed string, src_file string, line_no bigint, line string, reason string"


def start_review_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int = 1):
    """Start the stream over Parquet files of raw feed lines in ``landing`` (a path
    or glob); returns the StreamingQuery."""
    lines = (
        spark.readStream.schema(RAW_FEED_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    sink = BatchLog(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        reviews_only = batch.where(F.col("feed") == "reviews")
        classified = feed.classify_feed_lines(reviews_only).persist()
        try:
            sink.write(batch_id, {"reviews": feed.review_rows(classified), "quarantine": feed.quarantine(classified)})
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLog(spark, out_dir).read("reviews", REVIEW_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLog(spark, out_dir).read("quarantine", QUARANTINE_SCHEMA).drop("batch_id")
