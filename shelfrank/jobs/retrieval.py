"""Job entry points for vector retrieval and its evaluation."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.plans import retrieval as ret
from shelfrank.plans.pipeline import Pipeline
from shelfrank.workspace import VersionedTables, job_root, new_run_id, stored


class Vectors:
    """Latest valid vectors of one snapshot, computed once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, pipeline: Pipeline | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.pipeline = pipeline or Pipeline(spark, data_dir)

    @cached_property
    def latest(self) -> DataFrame:
        return ret.latest_vectors(self.pipeline.table("embedding_snapshot")).checkpoint(eager=True)

    @cached_property
    def normalized(self) -> DataFrame:
        return ret.normalized_vectors(self.latest)

    @cached_property
    def users(self) -> DataFrame:
        return ret.user_vectors(ret.with_exported(self.latest))

    @cached_property
    def items(self) -> DataFrame:
        return ret.item_vectors(ret.with_exported(self.latest))

    @cached_property
    def exact(self) -> DataFrame:
        """Each user's 200 best items, searched for whenever they are read."""
        return ret.exact_topk(self.users, self.items, ret.TOP_K)


def latest_valid_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest export per (side, ref) with validity; invalid vectors are quarantined."""
    v = Vectors(spark, data_dir)
    tables = VersionedTables(spark, out_dir or job_root(spark, "vectors", data_dir))
    tables.write("vector_quarantine", v.latest.where(~F.col("valid")))
    return v.latest.drop("vector")


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Vectors(spark, data_dir).normalized


def exact_topk_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Vectors(spark, data_dir).exact


def build_index(spark: SparkSession, v: Vectors, out_dir: str, force_cells: bool = False,
                n_cells: int = ret.N_CELLS) -> tuple[DataFrame, np.ndarray, int]:
    """Assign item cells and save the index (centroids and items partitioned by cell).

    Below the exact-search limit every item gets cell 0 unless ``force_cells``.
    Returns the saved (asin, cell) table, the centroids and the item count.
    """
    n_items = v.items.count()
    if force_cells or ret.index_cells_needed(n_items):
        centroids = ret.train_centroids(v.items, n_cells)
        cells = ret.assign_cells(v.items, centroids)
    else:
        centroids = np.zeros((1, 0))
        cells = v.items.select("asin", F.lit(0).cast("int").alias("cell"))
    tables = VersionedTables(spark, out_dir)
    run_id = new_run_id()
    centroid_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centroids)]
    tables.stage(
        "centroids", spark.createDataFrame(centroid_rows, "cell int, vector array<double>"), run_id
    )
    tables.stage("items", v.items.select("asin", "vector").join(cells, "asin"), run_id, partition_by=["cell"])
    tables.stage("size", spark.createDataFrame([(n_items, len(centroids))], "n_items bigint, n_cells int"), run_id)
    tables.commit(["centroids", "items", "size"], run_id)
    saved = tables.read("items").select("asin", F.col("cell").cast("int").alias("cell"))
    return saved, centroids, n_items


def load_centroids(spark: SparkSession, out_dir: str) -> np.ndarray:
    rows = VersionedTables(spark, out_dir).read("centroids").orderBy("cell").collect()
    return np.array([r["vector"] for r in rows], dtype="float64")


def build_vector_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item cells: one cell (exact search) up to 100,000 items, k-means cells above."""
    v = Vectors(spark, data_dir)
    cells, _, _ = build_index(spark, v, out_dir or job_root(spark, "vector_index", data_dir))
    return cells


def ivf_topk_items(spark: SparkSession, data_dir: str, nprobe: int = ret.N_PROBE,
                   out_dir: str | None = None) -> DataFrame:
    """Approximate top 200 per user over the 32 best of 256 cells."""
    v = Vectors(spark, data_dir)
    cells, centroids, _ = build_index(
        spark, v, out_dir or job_root(spark, "ivf_index", data_dir), force_cells=True
    )
    return ret.ivf_topk(v.users, cells, v.items, centroids, nprobe, ret.TOP_K)


def ivf_recall_report(spark: SparkSession, data_dir: str, probes: tuple[int, ...] = (1, 8, 32, 64, 256),
                      out_dir: str | None = None) -> DataFrame:
    """Recall of cell search against exact search for several probe counts."""
    v = Vectors(spark, data_dir)
    cells, centroids, _ = build_index(
        spark, v, out_dir or job_root(spark, "ivf_index", data_dir), force_cells=True
    )
    cells = cells.checkpoint(eager=True)
    n_users = v.users.count()
    exact = stored(ret.item_lists(v.exact), "exact-lists")
    rows = []
    for p in probes:
        approx = ret.ivf_topk(v.users, cells, v.items, centroids, p, ret.TOP_K)
        recall = ret.recall_against(ret.item_lists(approx), exact).collect()[0]["recall"]
        rows.append((p, float(recall) if recall is not None else None, n_users))
    return spark.createDataFrame(rows, "nprobe int, recall double, n_users bigint")


def hydrate_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's top ten items with display metadata, score rounded to 6 places."""
    v = Vectors(spark, data_dir)
    top = ret.exact_topk(v.users, v.items, k)
    p = v.pipeline
    return ret.hydrate(top, p.ids.items, p.display)


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """HR@100 and NDCG@100 of the exported vectors on held-out positive rows."""
    v = Vectors(spark, data_dir)
    positives = v.pipeline.test.where(F.col("label") == 1)
    return ret.evaluate(positives, v.users, v.items, ret.EVAL_K)


def batch_infonce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-batch contrastive loss of the exported vectors over ordered test batches."""
    v = Vectors(spark, data_dir)
    return ret.infonce_batches(v.pipeline.test, v.users, v.items)
