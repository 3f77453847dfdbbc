"""From raw documents to token files: a filtering and mixing pipeline in five stages.

Every stage takes the session, the documents that the stage before it kept, and the folder
of the other tables. ``run`` writes each stage's result as Parquet and reads it again, so a
failure costs one stage at most. All stages but the last return the columns they were given,
whatever further columns there are.

Null texts count as empty: they are scored like a text without words, belong to no group of
copies and hold no benchmark item. Of equal texts the smallest doc_id stays. Rows that repeat
a doc_id are kept or dropped together. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontaminate, jobs, mixing, ngram_join, toxicity
from shelfrank.llm.joins import without
from shelfrank.sources.tables import table_path
from shelfrank.workspace import fresh_dir

#: Shorter benchmark items are common phrases, which clean documents hold too.
LEAST_COPIED_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's calibrated toxicity threshold."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit(docs, labels)
    return toxicity.accepted(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = ngram_join.similar_documents(docs)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, unless it is a phrase of under LEAST_COPIED_WORDS words."""
    places = decontaminate.contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return without(docs, places.where(F.col("end_word") - F.col("first_word") >= LEAST_COPIED_WORDS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to one and a half times; every document stays."""
    return mixing.mix(docs, repetition_limit=1.5, marks=False)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return one row per document as read back from them."""
    return jobs.write_and_read_tokens(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
