"""Every operator takes nulls, empty texts, repeated rows, clashing columns and empty tables."""

import math

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import decontaminate, katz, license_scan, mixing, ngram_join, toxicity, vector_groups

WORDS = " ".join(f"w{i}" for i in range(40))
ROWS = [
    (1, WORDS, "a", "en"), (2, WORDS, "a", None), (3, WORDS + " more", None, "en"), (4, None, "b", "en"), (5, "", "b", "en"),
    (6, "two words", "b", "en"), (7, "Two WORDS", "a", "de"), (7, "Two WORDS", "a", "de"), (8, "MIT\nlicense " + "x" * 9999, "a", "en"),
]


@pytest.fixture(params=["odd", "empty"])
def documents(spark, request):
    rows = ROWS if request.param == "odd" else []
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return table.withColumn("score", F.lit("x")).withColumn("a", F.lit(1)).withColumn("n", F.lit(None).cast("int"))


def test_similar_documents(documents):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(documents).collect()}
    if found:
        assert found == {1: (36, 1), 2: (36, 1), 3: (37, 1), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (1, 6), 8: (1, 8)}


def test_contaminated(spark, documents):
    benchmark = spark.createDataFrame([(1, WORDS), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.contaminated(documents, benchmark).collect()}
    assert found == ({(1, 1, 0), (2, 1, 0), (3, 1, 0), (6, 4, 0), (7, 4, 0)} if documents.count() else set())
    assert decontaminate.contaminated(documents, benchmark.limit(0)).count() == 0


def test_mix(documents):
    mixed = mixing.mix(documents, repetition_limit=1.5)
    assert {r["doc_id"] for r in mixed.collect()} == {r["doc_id"] for r in documents.collect()}
    marked = documents.withColumn("pass", F.lit("p")).withColumn("position", F.lit("q"))
    plain = mixing.mix(marked, repetition_limit=1.5, marks=False)
    assert plain.columns == marked.columns and plain.where("pass = 'p' and position = 'q'").count() == mixed.count()


def test_source_sizes_are_words(spark):
    rows = [(1, "a    b", "x"), (2, "\ta\n\n b\x0bc ", "x"), (3, None, "y"), (4, " ", None)]
    plan = mixing.source_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["source"]: r["tokens"] for r in plan.collect()} == {"x": 5, "y": 0, None: 0}


def test_licenses(documents):
    found = {r["doc_id"]: r for r in license_scan.license_summary(documents).collect()}
    if found:
        assert (found[8]["base_labels"], found[8]["first_word"], found[8]["score"]) == ("mit", 0, 0.7)
        assert (found[4]["n_words"], found[4]["labels"], found[4]["first_word"]) == (0, "", None)


def test_katz(documents):
    model = katz.fit(documents)
    rows = katz.score(documents, model).collect()
    assert len(rows) == documents.count() and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)


def test_toxicity(spark, documents):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1), (6, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.score_documents(documents, toxicity.fit(documents, known), documents.drop("score").columns).collect()
        assert len(scored) == documents.count() and all(0 <= r["score"] <= 1 for r in scored)
        assert toxicity.accepted(documents, toxicity.fit(documents, known)).columns == documents.columns


def test_thresholds_use_every_unused_label(spark, monkeypatch):
    """Made-up texts; German ones are called toxic for a weaker word."""
    monkeypatch.setattr(toxicity, "SAMPLE_DOCUMENTS", 300)
    rows = [(i, f"{'bad worse' if i % 3 == 0 else 'good'} w{i % 11} w{i % 7}", "de" if i % 2 else "en", int(i % 3 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, calibrate = [], toxicity._calibrated
    monkeypatch.setattr(toxicity, "_calibrated", lambda d, labels, m: seen.append(labels.count()) or calibrate(d, labels, m))
    model = toxicity.fit(table, table.select("doc_id", "toxic"))
    assert seen == [1200] and set(model.thresholds) == {"", "de", "en"}
    kept = toxicity.accepted(table, model)
    assert kept.count() == kept.where("toxic = 0").count() == 1000


def test_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int, a int"
    rows = [(1, [1.0, 0.0], 1, 0), (2, [2.0, 0.1], 1, 0), (3, [1.0, 0.0], 2, 0), (4, None, 1, 0), (5, [0.0, 0.0], 1, 0), (6, [1.0, None], 1, 0), (7, [1.0, 0.0], None, 0), (8, [1.0, 0.0], 1, 0)]
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_groups.similar_vectors(spark.createDataFrame(rows, kind)).collect()}
    alone = {i: (0, i, True) for i in (3, 4, 5, 6, 7)}
    assert found == alone | {1: (2, 1, True), 2: (2, 1, False), 8: (2, 1, False)}
    assert vector_groups.similar_vectors(spark.createDataFrame([], kind)).count() == 0
