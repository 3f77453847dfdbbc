"""The text, page and embedding jobs: each takes the session and a folder of tables.

``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` are read as Parquet from the
folder through Spark, so any store that Spark reads will do.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontaminate, katz, license_scan, line_dedup, mixing, ngram_join, token_files, toxicity, url_filter, vector_groups
from shelfrank.sources.tables import table_path
from shelfrank.workspace import fresh_dir

#: Id that ends every document in the token files.
END_OF_DOCUMENT = 2

#: Sections of sites that are kept or left out whatever their addresses look like.
SITE_SECTIONS = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by 75 % or more."""
    return ngram_join.similar_documents(_read(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier fitted to four fifths of the labels.

    ``held_out`` marks the fifth of the documents whose labels were never used. Beside the
    fixed cut at 0.5, ``rejected`` applies the threshold calibrated for the language.
    """
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = toxicity.score_documents(documents, model, ["doc_id"])
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= F.col("threshold")).alias("rejected"),
    )


def find_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, word edits included."""
    return decontaminate.contaminated(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in mixed order: no source is repeated over 1.5 times, none is cut.

    One row per use of a document; ordering by ``position`` gives the training order.
    """
    mixed = mixing.mix(_read(spark, data_dir, "documents"), repetition_limit=1.5)
    return mixed.select("doc_id", "source", "pass", "position")


def write_and_read_tokens(spark: SparkSession, documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of a table to the shared folder and return what they hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents, folder, tokenizer_file, END_OF_DOCUMENT, by_word=True)
    return token_files.token_file_digests(spark, folder)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into token files; one row per document as read back from them."""
    return write_and_read_tokens(spark, _read(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels, places of the plain licence phrases and a score for every document."""
    return license_scan.license_summary(_read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors of one label that have a cosine of 0.93 or more."""
    return vector_groups.similar_vectors(_read(spark, data_dir, "embeddings"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model counted on six sevenths of them."""
    documents = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = katz.fit(documents.where(~held_out))
    return katz.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat with up to two edits, where each was first, and their links."""
    return line_dedup.repeated_lines(_read(spark, data_dir, "documents"))


def judge_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address: by site section first, then by the listed patterns."""
    return url_filter.judge(_read(spark, data_dir, "pages"), SITE_SECTIONS)
