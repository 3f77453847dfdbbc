"""Ranking: candidates, the 23-feature matrix, the boosted-tree ranker, re-ranking.

Feature lookups are joins against the keyed feature tables; a candidate whose
user or item has no feature row gets zeros on that side before the cross features
are computed. All feature maths are column expressions under whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.vectors import inner_product, normalized
from shelfrank.operators.partitioning import spread
from shelfrank.operators.sampling import rejection_sample
from shelfrank.plans.features import USER_FEATURES
from shelfrank.workspace import stored, stored_for_passes

NEGATIVES_PER_ROW = 10
MAX_DRAWS = 100
SEED = 42
EPS = 1e-8
# Version of the ranker's features and settings; saved models are kept per version.
MODEL_VERSION = "gbt23-v1"
# Bins that the scores of each tree count fall into when their AUC is measured.
AUC_BINS = 4096

MATRIX_ITEM_FEATURES = [
    "item_avg_rating",
    "item_review_count",
    "item_price",
    "item_price_tier",
    "item_brand_encoded",
    "item_category_encoded",
    "item_positive_ratio",
]
CROSS_FEATURES = [
    "price_match",
    "price_tier_match",
    "brand_match",
    "category_match",
    "rating_gap",
    "popularity_score",
    "user_item_price_ratio",
    "retrieval_score",
]
FEATURE_NAMES = USER_FEATURES + MATRIX_ITEM_FEATURES + CROSS_FEATURES
ROW_KEY = ["src_file", "line_no", "cat_src_file", "cat_line_no", "_copy"]


def sample_negatives(train: DataFrame, item_features: DataFrame, n: int = NEGATIVES_PER_ROW,
                     max_draws: int = MAX_DRAWS, seed: int = SEED) -> DataFrame:
    """Per train row, up to n uniform draws from featured items the user never
    touched in training (with replacement, at most max_draws draws)."""
    keys = ["src_file", "line_no", "cat_src_file", "cat_line_no"]
    copies = train.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("_m")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.col("_m") - 1))
    )
    drawn = rejection_sample(
        copies,
        ROW_KEY,
        "user_id",
        item_features.select("item_id"),
        "item_id",
        train.select("user_id", "item_id"),
        n,
        max_draws,
        seed,
    )
    return drawn.select(
        "user_id", "item_id", F.lit(0.0).alias("retrieval_score"), F.lit(0).alias("label")
    )


def ranking_candidates(train: DataFrame, test: DataFrame, negatives: DataFrame) -> DataFrame:
    """Train positives (score 1, label 1) plus negatives, and test rows with their
    own labels (score 1)."""
    pos = train.select(F.lit("train").alias("split"), "user_id", "item_id",
                       F.lit(1.0).alias("retrieval_score"), F.lit(1).alias("label"))
    neg = negatives.select(F.lit("train").alias("split"), "user_id", "item_id", "retrieval_score", "label")
    tst = test.select(F.lit("test").alias("split"), "user_id", "item_id",
                      F.lit(1.0).alias("retrieval_score"), F.col("label").cast("int"))
    return pos.unionByName(neg).unionByName(tst)


def with_retrieval_scores(pairs: DataFrame, ids, users: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of (user_id, item_id) whose user and item both have vectors, scored by inner product.

    Pairs carry the exported vectors, in single precision, and are scaled where they are scored.
    """
    user = ids.users.join(users.withColumnRenamed("user_ref", "reviewer_id"), "reviewer_id").select(
        "user_id", F.col("exported").alias("_u"), F.col("divisor").alias("_du"))
    item = ids.items.join(items, "asin").select("item_id", F.col("exported").alias("_v"), F.col("divisor").alias("_dv"))
    # A pair recurs with every repeated review and draw; its vectors are fetched once.
    distinct = pairs.select("user_id", "item_id").distinct().join(user, "user_id").join(item, "item_id")
    scores = distinct.select("user_id", "item_id", inner_product(normalized(F.col("_u"), F.col("_du")), normalized(F.col("_v"), F.col("_dv"))).alias("retrieval_score"))
    return pairs.drop("retrieval_score").join(scores, ["user_id", "item_id"])


def _zero_filled(df: DataFrame, cols: list[str]) -> list:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]


def with_features(candidates: DataFrame, user_features: DataFrame, item_features: DataFrame,
                  user_key: str = "user_id", item_key: str = "item_id") -> DataFrame:
    """Attach zero-filled user and item features plus the eight cross features.

    Keeps every candidate column and adds ``has_user`` and ``has_item`` flags. ``user_key`` names
    the candidates' column that holds the ``user_id`` of ``user_features``, ``item_key`` a column
    of both sides. Users are joined last, so that a ranking per ``user_key`` finds its rows together.
    """
    uf = user_features.select(F.col("user_id").alias(user_key), F.lit(True).alias("has_user"), *USER_FEATURES)
    itf = item_features.select(item_key, F.lit(True).alias("has_item"), *MATRIX_ITEM_FEATURES)
    joined = candidates.join(itf, item_key, "left").join(uf, user_key, "left")
    base_cols = [c for c in candidates.columns]
    filled = joined.select(
        *base_cols,
        F.coalesce(F.col("has_user"), F.lit(False)).alias("has_user"),
        F.coalesce(F.col("has_item"), F.lit(False)).alias("has_item"),
        *_zero_filled(joined, USER_FEATURES),
        *_zero_filled(joined, MATRIX_ITEM_FEATURES),
    )
    return add_cross_features(filled)


def add_cross_features(df: DataFrame) -> DataFrame:
    u = F.col("user_avg_price")
    p = F.col("item_price")
    t = F.col("item_price_tier")
    price_match = F.least(F.greatest(F.lit(1.0) - F.abs(u - p) / (F.greatest(u, p) + EPS), F.lit(0.0)), F.lit(1.0))
    return df.select(
        "*",
        price_match.alias("price_match"),
        (F.bround(u, 0) == t).cast("double").alias("price_tier_match"),
        (F.col("user_top_brand") == F.col("item_brand_encoded")).cast("double").alias("brand_match"),
        (F.col("user_top_category") == F.col("item_category_encoded")).cast("double").alias("category_match"),
        (F.col("item_avg_rating") - F.col("user_avg_rating")).alias("rating_gap"),
        F.log1p(F.col("item_review_count")).alias("popularity_score"),
        (p / (u + EPS)).alias("user_item_price_ratio"),
    )


def feature_matrix(candidates: DataFrame, user_features: DataFrame, item_features: DataFrame) -> DataFrame:
    """(user_id, item_id, 23 features as doubles, label) in the ranker's order."""
    f = with_features(candidates, user_features, item_features)
    return f.select(
        "user_id", "item_id", *[F.col(c).cast("double").alias(c) for c in FEATURE_NAMES], F.col("label").cast("int")
    )


def missing_feature_counts(candidates: DataFrame, user_features: DataFrame, item_features: DataFrame) -> DataFrame:
    """How many candidates lacked a user or an item feature row."""
    f = with_features(candidates, user_features, item_features)
    return f.agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(~F.col("has_user")).alias("n_missing_user"),
        F.count_if(~F.col("has_item")).alias("n_missing_item"),
    )


def gbt(max_iter: int, seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        stepSize=0.05,
        maxDepth=6,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.8",
        seed=seed,
    )


def fit_ranker(train_matrix: DataFrame, max_iter: int, seed: int = SEED) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features", handleInvalid="keep")
    data = train_matrix.withColumn("label", F.col("label").cast("double"))
    return MLPipeline(stages=[assembler, gbt(max_iter, seed)]).fit(data)


def iteration_losses(model: PipelineModel, matrix: DataFrame) -> list[float]:
    """Loss on ``matrix`` after each tree (MLlib's logistic loss, twice the log-loss)."""
    assembled = model.stages[0].transform(matrix.withColumn("label", F.col("label").cast("double")))
    return list(model.stages[-1].evaluateEachIteration(assembled))


def best_tree_count(losses: list[float], patience: int) -> tuple[int, bool]:
    """Trees to keep (best loss, earliest on ties) and whether the patience rule fired."""
    best, best_i = float("inf"), -1
    for i, value in enumerate(losses):
        if value < best:
            best, best_i = value, i
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


def tree_outputs(model: PipelineModel) -> np.ndarray:
    """What every leaf of every tree adds to the model's margin; rows are filled up with zeros."""
    gbt_model = model.stages[-1]
    leaves = [re.findall(r"Predict: (\S+)", tree.toDebugString) for tree in gbt_model.trees]
    outputs = np.zeros((len(leaves), max(map(len, leaves))))
    for row, values, weight in zip(outputs, leaves, gbt_model.treeWeights):
        row[: len(values)] = np.array(values, dtype="float64") * weight
    return outputs


def _margin_counts(outputs: np.ndarray, bins: int):
    """mapInArrow body: rows per tree count, margin bin and label, summed over the task."""
    low = outputs.min(axis=1).cumsum()
    width = np.maximum(outputs.max(axis=1).cumsum() - low, 1e-300)

    def run(batches):
        trees = np.arange(len(outputs))
        counts = np.zeros((2, len(outputs) * bins), dtype="int64")
        for batch in batches:
            if batch.num_rows == 0:
                continue
            leaf = batch.column("leaf").flatten().to_numpy().astype("int64").reshape(batch.num_rows, -1)
            margins = outputs[trees, leaf].cumsum(axis=1)
            place = np.clip((margins - low) / width * (bins - 1), 0, bins - 1).astype("int64") + trees * bins
            label = batch.column("label").to_numpy() == 1
            for side, rows in enumerate((~label, label)):
                counts[side] += np.bincount(place[rows].ravel(), minlength=counts.shape[1])
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (used // bins + 1, used % bins, counts[0, used], counts[1, used])],
            ["n_trees", "bin", "neg", "pos"],
        )

    return run


def auc_by_tree_count(model: PipelineModel, matrix: DataFrame, bins: int = AUC_BINS) -> list[float]:
    """AUC on ``matrix`` of the first 1, 2, ... trees of a model, all from one pass over the rows.

    Each tree count has its own bins over the margins that it can reach. Rows in one bin
    count as ties, so a value is off by at most half the pairs that share bins. 0.5 where
    the rows hold only one label.
    """
    boosted = model.stages[-1]
    rows = model.stages[0].transform(matrix.withColumn("label", F.col("label").cast("double")))
    rows = boosted.transform(rows, {boosted.leafCol: "leaf"}).select(vector_to_array("leaf").alias("leaf"), "label")
    counts = rows.mapInArrow(_margin_counts(tree_outputs(model), bins), "n_trees long, bin long, neg long, pos long")
    counts = counts.groupBy("n_trees", "bin").agg(F.sum("neg").alias("neg"), F.sum("pos").alias("pos"))
    lower = Window.partitionBy("n_trees").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0))
    won = F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / 2)) / (F.sum("pos").cast("double") * F.sum("neg"))
    found = counts.withColumn("below", below).groupBy("n_trees").agg(
        F.when((F.sum("pos") > 0) & (F.sum("neg") > 0), won).otherwise(0.5).alias("auc")
    )
    by_count = {r["n_trees"]: r["auc"] for r in found.collect()}
    return [by_count.get(n + 1, 0.5) for n in range(len(boosted.trees))]


def auc_shortfalls(model: PipelineModel, matrix: DataFrame) -> list[float]:
    """What the AUC lacks to 1 after each tree, as a loss for ``train_ranker``."""
    return [1.0 - auc for auc in auc_by_tree_count(model, matrix)]


def train_ranker(train_matrix: DataFrame, valid_matrix: DataFrame, max_trees: int = 300, patience: int = 30,
                 first_round: int | None = None, seed: int = SEED,
                 losses_by_tree: Callable[[PipelineModel, DataFrame], list[float]] = iteration_losses,
                 ) -> tuple[PipelineModel, int]:
    """Boosted trees with early stopping on a validation loss, by default the logistic one.

    Tree m is grown with seed + m on the residuals of trees 0..m-1, so a model of
    m trees is the prefix of any longer run; rounds double the tree budget until
    the patience rule fires, then the best prefix is refitted.
    """
    columns = [*FEATURE_NAMES, "label"]
    train_matrix = spread(stored_for_passes(train_matrix.select(columns), "train-matrix"))
    valid_matrix = stored(valid_matrix.select(columns), "valid-matrix")
    # patience + 1 trees are enough to see the rule fire when the first tree is best.
    budget = min(first_round or patience + 1, max_trees)
    while True:
        model = fit_ranker(train_matrix, budget, seed)
        losses = losses_by_tree(model, valid_matrix)
        keep, stopped = best_tree_count(losses, patience)
        if stopped or budget >= max_trees:
            break
        budget = min(max_trees, budget * 2)
    if keep < len(losses):
        model = fit_ranker(train_matrix, keep, seed)
    return model, keep


def score(model: PipelineModel, featured: DataFrame) -> DataFrame:
    """Add ``score`` = P(label = 1) to rows carrying the 23 feature columns."""
    out = model.transform(featured)
    return out.withColumn("score", vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def split_counts(model: PipelineModel) -> dict[int, int]:
    """Internal nodes per feature index over all trees, from the fitted trees."""
    counts: dict[int, int] = {}
    gbt_model = model.stages[-1]
    for tree in gbt_model.trees:
        text = tree.toDebugString
        for line in text.splitlines():
            line = line.strip()
            if line.startswith("If (feature "):
                idx = int(line[len("If (feature "):].split(" ", 1)[0])
                counts[idx] = counts.get(idx, 0) + 1
    return counts


def top_k_rerank(scored: DataFrame, partition_col: str, k: int, tie_col: str = "retrieval_rank") -> DataFrame:
    """Keep each partition's k highest scores, ties by ``tie_col`` ascending."""
    w = Window.partitionBy(partition_col).orderBy(F.col("score").desc(), F.col(tie_col))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
