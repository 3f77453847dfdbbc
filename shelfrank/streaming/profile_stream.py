"""Continuous upkeep of the feature store from a stream of writes.

Each micro-batch appends its write rows to the write log and, for the keys it
touches, re-derives the key's record from the key's whole log, so a late write is
placed by its written_at, never by its arrival. A write fails as a whole, so a batch
also touches the keys that earlier rows of its writes set. Records are kept with their
expiry; liveness is decided when the store is read. Both tables go through the
exactly-once batch sink, so a restart neither loses nor repeats a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.operators.store import key_states, live_at
from shelfrank.sources.tables import PROFILE_WRITES
from shelfrank.streaming.sink import BatchLog

STATE_SCHEMA = "entity_key string, field string, value double, expires_at timestamp"


def touched_states(log: DataFrame, batch: DataFrame) -> DataFrame:
    """New records of all keys that the batch changes; a key left without a record has a null field."""
    same_writes = log.join(batch.select("write_id").distinct(), "write_id", "left_semi")
    touched = batch.select("entity_key").unionByName(same_writes.select("entity_key")).distinct()
    rows = log.unionByName(batch)
    # A write may have failed through a row on a key that is not touched.
    involved = rows.join(touched, "entity_key", "left_semi").select("write_id").distinct()
    states = key_states(rows.join(involved, "write_id", "left_semi"))
    return touched.join(states, "entity_key", "left")


def start_profile_upkeep(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int = 1):
    writes = (
        spark.readStream.schema(PROFILE_WRITES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    sink = BatchLog(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            sink.write(batch_id, {"log": batch, "states": touched_states(sink.read("log", PROFILE_WRITES).drop("batch_id"), batch)})
        finally:
            batch.unpersist()

    writer = writes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def store_contents(spark: SparkSession, out_dir: str, as_of=None) -> DataFrame:
    """Live store at ``as_of`` (default: the latest write seen): each key's record
    from the last batch that touched it."""
    sink = BatchLog(spark, out_dir)
    if as_of is None:
        as_of = sink.read("log", PROFILE_WRITES).agg(F.max("written_at")).collect()[0][0]
    states = sink.read("states", STATE_SCHEMA)
    latest = states.withColumn("_last", F.max("batch_id").over(Window.partitionBy("entity_key"))).where(
        (F.col("batch_id") == F.col("_last")) & F.col("field").isNotNull()
    ).drop("_last", "batch_id")
    if as_of is None:
        return latest.limit(0)
    return live_at(latest, as_of)
