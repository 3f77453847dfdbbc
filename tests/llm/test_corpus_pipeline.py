"""The whole pipeline on a made-up folder with odd rows and clashing columns."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


def _text(n: int) -> str:
    return " ".join(f"w{n * 31 + k * k % 97}" for k in range(40))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("empty", [False, True])
def test_odd_documents(spark, tmp_path, empty):
    item = "which of these made up words stands for the answer of this question here"
    rows = [(i, _text(i), "en" if i % 2 else None, "a" if i % 3 else None) for i in range(1, 61)]
    rows += [(i, f"awful {_text(i)} awful", "en", "a") for i in range(100, 160)]
    rows += [(200, _text(1), "en", "a"), (201, _text(2) + " more", None, "b"), (202, f"{_text(202)} {item} {_text(203)}", "en", "a"), (203, None, None, None), (204, "", "en", "b")]
    docs = spark.createDataFrame([] if empty else rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("score", F.lit("s")).withColumn("pass", F.lit(1)).withColumn("position", F.lit(None).cast("int")).withColumn("threshold", F.lit(0))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.coalesce(F.col("text").startswith("awful"), F.lit(False)).cast("int").alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == (set() if empty else {*range(1, 61), 203, 204})
