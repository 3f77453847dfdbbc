"""The cell index of a catalogue above the limit of exact search."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from shelfrank.jobs.retrieval import build_index, load_centroids
from shelfrank.plans.retrieval import EXACT_LIMIT, fill_empty_cells
from shelfrank.workspace import VersionedTables


def _unit(spark, n, dimensions=8):
    """Made-up unit vectors, a third of them in one tight bundle."""
    values = F.array(*(F.randn(seed=i) * F.when(F.col("id") % 3 == 0, 0.01).otherwise(1.0) + (1.0 if i == 0 else 0.0) for i in range(dimensions)))
    rows = spark.range(n).select(F.format_string("B%09d", "id").alias("asin"), values.alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return rows.select("asin", F.transform("v", lambda x: x / norm).alias("vector")).checkpoint()


def test_index_above_the_exact_limit(spark, tmp_path):
    items = _unit(spark, EXACT_LIMIT + 1)
    saved, centroids, n = build_index(spark, SimpleNamespace(items=items), str(tmp_path))
    cells = {r["asin"]: r["cell"] for r in saved.collect()}
    assert n == len(cells) == EXACT_LIMIT + 1 and set(cells.values()) == set(range(256))
    assert (load_centroids(spark, str(tmp_path)) == centroids).all()
    rows = VersionedTables(spark, str(tmp_path)).read("items").limit(2000).collect()
    best = (np.array([r["vector"] for r in rows]) @ centroids.T).max(axis=1)
    own = np.array([np.dot(r["vector"], centroids[cells[r["asin"]]]) for r in rows])
    assert np.allclose(own, best, atol=1e-12)


def test_centres_without_items_move(spark):
    items = _unit(spark, 300, 4)
    far = np.tile([-1.0, 0, 0, 0], (20, 1))
    centroids = fill_empty_cells(items, np.vstack([[1.0, 0, 0, 0], far]))
    vectors = np.array([r["vector"] for r in items.collect()])
    assert len(set((vectors @ centroids.T).argmax(axis=1))) == 21
    same = spark.createDataFrame([(str(n), [1.0, 0.0]) for n in range(5)], "asin string, vector array<double>")
    assert fill_empty_cells(same, np.eye(2)).shape == (2, 2)
