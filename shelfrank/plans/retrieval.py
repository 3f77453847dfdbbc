"""Retrieval: exported vectors, vector index, top-k search and its evaluation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions import vectors as vec
from shelfrank.operators.ordering import with_dense_index
from shelfrank.operators.partitioning import spread
from shelfrank.operators.vector_search import blocked_topk, broadcast_topk, nearest_cells, with_nearest_cells

EXACT_LIMIT = 100_000
N_CELLS = 256
N_PROBE = 32
TOP_K = 200
EVAL_K = 100
TEMPERATURE = 0.07
LOSS_BATCH = 1024


def latest_vectors(snapshot: DataFrame) -> DataFrame:
    """The latest export per (side, ref) with its validity, reason and norm.

    An older export is never used, even when the latest one is invalid.
    """
    latest = snapshot.groupBy("side", "ref").agg(
        F.max_by(F.struct("model_tag", "exported_at", "vector"), "exported_at").alias("x")
    )
    reason = vec.invalid_reason(F.col("x.vector"))
    return latest.select(
        "side",
        "ref",
        F.col("x.model_tag").alias("model_tag"),
        F.col("x.exported_at").alias("exported_at"),
        F.col("x.vector").alias("vector"),
        reason.alias("reason"),
    ).select(
        "side",
        "ref",
        "model_tag",
        "exported_at",
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.when(F.col("reason").isNull() | (F.col("reason") == "zero"), vec.norm(F.col("vector"))).alias("norm"),
        "vector",
    )


def normalized_vectors(latest: DataFrame) -> DataFrame:
    """Valid latest vectors scaled to unit length: (side, ref, vector array<double>)."""
    return latest.where(F.col("valid")).select(
        "side", "ref", vec.normalized(F.col("vector"), F.col("norm")).alias("vector")
    )


def with_exported(latest: DataFrame) -> DataFrame:
    """Unit vectors with what they come from: the exported vector and its divisor.

    Exported vectors are in single precision, so a search sends them at half the size.
    """
    divisor = F.greatest("norm", F.lit(vec.MIN_NORM))
    return latest.where("valid").select(
        "side", "ref", vec.normalized(F.col("vector"), F.col("norm")).alias("vector"), F.col("vector").alias("exported"), divisor.alias("divisor")
    )


def _vector_columns(vectors: DataFrame) -> list[str]:
    return [c for c in ("vector", "exported", "divisor") if c in vectors.columns]


def _sent(*sides: DataFrame) -> dict[str, str]:
    """Which columns a search sends: exported vectors where both sides have them."""
    return {"vector_col": "exported", "scale_col": "divisor"} if all("exported" in side.columns for side in sides) else {}


def user_vectors(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("side") == "user").select(F.col("ref").alias("user_ref"), *_vector_columns(normalized))


def item_vectors(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("side") == "item").select(F.col("ref").alias("asin"), *_vector_columns(normalized))


def exact_topk(users: DataFrame, items: DataFrame, k: int = TOP_K, k_col: str | None = None) -> DataFrame:
    """(user_ref, rank, asin, score): each user's k best items by inner product.

    With ``k_col``, a column of ``users`` says how many items each one wants, at most k.
    """
    options = {"k_col": k_col, **_sent(users, items)}
    fast = broadcast_topk(users, items, k, "user_ref", "asin", **options)
    return fast if fast is not None else blocked_topk(users, items, k, "user_ref", "asin", **options)


def train_centroids(items: DataFrame, n_cells: int = N_CELLS, seed: int = 42, max_iter: int = 20) -> np.ndarray:
    """K-means under cosine distance over unit item vectors; returns the centres
    (at most n_cells x dimension, a bounded matrix)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = spread(items.select(array_to_vector("vector").alias("features"))).cache()
    try:
        model = KMeans(k=n_cells, distanceMeasure="cosine", seed=seed, maxIter=max_iter).fit(data)
    finally:
        data.unpersist()
    return fill_empty_cells(items, np.asarray(model.clusterCenters(), dtype="float64"))


def fill_empty_cells(items: DataFrame, centroids: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Move the centres of cells without items onto the worst-placed items of the fullest cells.

    No centre can be nearer to an item than the item itself, so each moved centre gets one.
    Rounds repeat as other items may follow and leave a cell empty; cells stay empty only if
    there are fewer different items than cells.
    """
    spark, centroids = items.sparkSession, centroids.copy()
    for _ in range(rounds):
        centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cell int, centre array<double>")
        placed = items.join(assign_cells(items, centroids), "asin").join(F.broadcast(centres), "cell")
        score = vec.inner_product(F.col("vector"), F.col("centre"))
        # One row per cell.
        cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.min_by("vector", score).alias("worst")).collect()
        empty = sorted(set(range(len(centroids))) - {c["cell"] for c in cells})
        full = sorted((c for c in cells if c["n"] > 1), key=lambda c: -c["n"])
        if not empty or not full:
            break
        for cell, source in zip(empty, full):
            centroids[cell] = source["worst"]
    return centroids


def assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(asin, cell): the cell with the largest centroid inner product, smaller on ties."""
    return nearest_cells(items, centroids, 1, "asin").select("asin", "cell")


def ivf_topk(users: DataFrame, cells: DataFrame, items: DataFrame, centroids: np.ndarray,
             nprobe: int = N_PROBE, k: int = TOP_K) -> DataFrame:
    """Approximate top-k: exact scores over the items of each user's nprobe best cells."""
    probes = with_nearest_cells(users, centroids, nprobe).withColumnRenamed("cells", "cell")
    return blocked_topk(probes, items.join(cells, "asin"), k, "user_ref", "asin", "cell", **_sent(users, items))


def item_lists(found: DataFrame) -> DataFrame:
    """(user_ref, items): each user's found items in one row."""
    return found.groupBy("user_ref").agg(F.collect_list("asin").alias("items"))


def recall_against(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Mean over users of shared items / exact items, both sides as ``item_lists``."""
    shared = F.size(F.array_intersect("items", F.coalesce("_approx", F.array().cast("array<string>"))))
    both = exact.join(approx.withColumnRenamed("items", "_approx"), "user_ref", "left")
    return both.agg(F.avg(shared / F.size("items")).alias("recall"))


def hydrate(top: DataFrame, item_map: DataFrame, display: DataFrame) -> DataFrame:
    """Add item_id and display metadata to ranked (user_ref, rank, asin, score) rows."""
    d = display.select("asin", "title", "price", "category")
    return (
        top.join(item_map, "asin", "left")
        .join(d, "asin", "left")
        .select(
            "user_ref",
            "rank",
            "item_id",
            "asin",
            F.coalesce(F.col("title"), F.lit("")).alias("title"),
            F.bround(F.col("score"), 6).alias("score"),
            F.when(F.col("title").isNotNull(), F.col("price")).alias("price"),
            F.when(F.col("title").isNotNull(), F.col("category")).alias("category"),
        )
    )


def evaluate(test_positives: DataFrame, users: DataFrame, items: DataFrame, k: int = EVAL_K) -> DataFrame:
    """Hit rate and NDCG at k over test rows (not users) whose reviewer has a vector.

    The rank of a row's item is its position in the user's exact top-k list, which
    equals 1 + the number of items scoring higher or equal with a smaller id.
    """
    rows = test_positives.select(F.col("reviewer_id").alias("user_ref"), "asin").join(
        users.select("user_ref"), "user_ref", "left_semi"
    )
    top = exact_topk(users.join(rows.select("user_ref").distinct(), "user_ref", "left_semi"), items, k)
    scored = rows.join(top.select("user_ref", "asin", "rank"), ["user_ref", "asin"], "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("rank").isNotNull(), 1.0).otherwise(0.0)).alias("hits"),
        F.sum(F.when(F.col("rank").isNotNull(), 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("gain"),
    ).select(
        F.col("n_rows").cast("bigint"),
        F.when(F.col("n_rows") > 0, F.col("hits") / F.col("n_rows")).otherwise(0.0).alias("hit_rate"),
        F.when(F.col("n_rows") > 0, F.col("gain") / F.col("n_rows")).otherwise(0.0).alias("ndcg"),
    )


def infonce_batches(test_rows: DataFrame, users: DataFrame, items: DataFrame,
                    batch_size: int = LOSS_BATCH, temperature: float = TEMPERATURE) -> DataFrame:
    """In-batch contrastive loss (user to item) over consecutive test batches.

    Rows keep their delivery order; only rows whose user and item both have vectors
    take part. Each batch holds at most ``batch_size`` rows.
    """
    u = users.select(F.col("user_ref").alias("reviewer_id"), F.col("vector").alias("u"))
    i = items.select("asin", F.col("vector").alias("v"))
    kept = test_rows.select("src_file", "line_no", "cat_src_file", "cat_line_no", "reviewer_id", "asin").join(
        u, "reviewer_id"
    ).join(i, "asin")
    order = [F.col(c).asc_nulls_first() for c in ["src_file", "line_no", "cat_src_file", "cat_line_no"]]
    indexed = with_dense_index(kept, order, "_pos")
    batched = indexed.withColumn("batch", F.floor(F.col("_pos") / F.lit(batch_size)).cast("bigint"))
    schema = T.StructType(
        [
            T.StructField("batch", T.LongType()),
            T.StructField("n_rows", T.IntegerType()),
            T.StructField("loss", T.DoubleType()),
        ]
    )

    def loss(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        um = np.stack([np.asarray(x, dtype="float64") for x in pdf["u"]])
        vm = np.stack([np.asarray(x, dtype="float64") for x in pdf["v"]])
        s = um @ vm.T / temperature
        mx = s.max(axis=1, keepdims=True)
        lse = np.log(np.exp(s - mx).sum(axis=1)) + mx[:, 0]
        value = float(np.mean(lse - np.diag(s)))
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], "n_rows": [len(pdf)], "loss": [value]})

    return batched.select("batch", "_pos", "u", "v").groupBy("batch").applyInPandas(loss, schema)


def index_cells_needed(n_items: int, exact_limit: int = EXACT_LIMIT) -> bool:
    return n_items > exact_limit
