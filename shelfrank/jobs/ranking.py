"""Job entry points for candidates, features, the ranker and its evaluation."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.retrieval import Vectors
from shelfrank.operators.metrics import log_loss, roc_auc
from shelfrank.plans import ranking as rk
from shelfrank.plans.pipeline import Pipeline
from shelfrank.workspace import VersionedTables, job_root, new_run_id, stored


class Ranking:
    """Candidates, matrices and the ranker over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, model_dir: str | None = None, review_table: str = "review_log"):
        self.spark = spark
        self.data_dir = data_dir
        self.p = Pipeline(spark, data_dir, review_table=review_table)
        self.model_dir = model_dir or job_root(spark, f"ranker-{rk.MODEL_VERSION}", data_dir)

    @cached_property
    def negatives(self) -> DataFrame:
        return stored(rk.sample_negatives(self.p.train, self.p.item_features), "negatives")

    @cached_property
    def candidates(self) -> DataFrame:
        return rk.ranking_candidates(self.p.train, self.p.test, self.negatives)

    def matrix(self, split: str) -> DataFrame:
        cands = self.candidates.where(F.col("split") == split)
        return rk.feature_matrix(cands, self.p.user_features, self.p.item_features)

    @cached_property
    def test_matrix(self) -> DataFrame:
        return rk.feature_matrix(
            self.p.test.select("user_id", "item_id", F.lit(1.0).alias("retrieval_score"), "label"),
            self.p.user_features,
            self.p.item_features,
        )

    @property
    def identity(self) -> str:
        """Mark of the data that the ranker learns from."""
        return self.p.identity()

    def fit(self) -> tuple[PipelineModel, int]:
        return rk.train_ranker(self.matrix("train"), self.test_matrix)

    def fit_and_save(self) -> tuple[PipelineModel, int]:
        model, n_trees = self.fit()
        tables = VersionedTables(self.spark, self.model_dir)
        run_id = new_run_id()
        model.save(f"{tables.root}/model/v={run_id}")
        tables.commit(["model", tables.stage_source(self.identity, run_id)], run_id)
        return model, n_trees

    @cached_property
    def model(self) -> PipelineModel:
        """The saved ranker of this input, trained and saved first if there is none.

        New data renumbers customers and products, so a model of other data is not used.
        """
        if not VersionedTables(self.spark, self.model_dir).comes_from(self.identity):
            self.fit_and_save()
        return load_ranker(self.spark, self.model_dir)


def load_ranker(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest saved ranker; raises FileNotFoundError when there is none."""
    tables = VersionedTables(spark, model_dir)
    version = tables.current_version("model")
    if version is None:
        raise FileNotFoundError(f"no saved ranker under {model_dir}")
    return PipelineModel.load(f"{tables.root}/model/v={version}")


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ranking(spark, data_dir).negatives


def ranking_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ranking(spark, data_dir).candidates


def _test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    cands = p.test.select("user_id", "item_id", F.lit(1.0).alias("retrieval_score"), "label")
    return rk.with_features(cands, p.user_features, p.item_features)


def cross_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_features(spark, data_dir).select(
        "user_id", "item_id", "price_match", "price_tier_match", "user_item_price_ratio"
    )


def cross_affinity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_features(spark, data_dir).select("user_id", "item_id", "brand_match", "category_match")


def cross_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_features(spark, data_dir).select(
        "user_id", "item_id", "rating_gap", "popularity_score", "retrieval_score"
    )


def ranking_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test candidates' 23 features and label; writes a report of missing sides."""
    p = Pipeline(spark, data_dir)
    cands = p.test.select("user_id", "item_id", F.lit(1.0).alias("retrieval_score"), "label")
    report = rk.missing_feature_counts(cands, p.user_features, p.item_features)
    VersionedTables(spark, out_dir or job_root(spark, "ranking_matrix", data_dir)).write("missing_features", report)
    return rk.feature_matrix(cands, p.user_features, p.item_features)


def train_ranker(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save and reload the ranker; report AUC and log-loss on the test matrix."""
    r = Ranking(spark, data_dir, model_dir)
    _, n_trees = r.fit_and_save()
    reloaded = load_ranker(spark, r.model_dir)
    scored = rk.score(reloaded, r.test_matrix).checkpoint(eager=True)
    auc = roc_auc(scored).select("auc")
    ll = log_loss(scored).select("log_loss", F.col("n_rows").alias("n_test"))
    n_train = r.matrix("train").count()
    one = F.lit(1)
    return auc.withColumn("_k", one).join(ll.withColumn("_k", one), "_k").select(
        "auc", "log_loss", F.lit(n_trees).cast("int").alias("n_trees"),
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
    )


def ranker_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features the saved ranker splits on most often."""
    model = Ranking(spark, data_dir).model
    counts = rk.split_counts(model)
    rows = [(rk.FEATURE_NAMES[i], n) for i, n in counts.items() if n > 0]
    rows.sort(key=lambda r: (-r[1], r[0]))
    ranked = [(i + 1, f, n) for i, (f, n) in enumerate(rows[:10])]
    return spark.createDataFrame(ranked, "rank int, feature string, splits bigint")


def _item_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    prior = p.item_features.select("item_id", F.col("item_positive_ratio").alias("score"))
    return p.test.select("item_id", "label").join(prior, "item_id", "left").select(
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"), "label"
    )


def roc_auc_item_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of scoring test rows by their item's training positive share."""
    return roc_auc(_item_prior(spark, data_dir))


def log_loss_item_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss of the item positive-share baseline on test rows."""
    return log_loss(_item_prior(spark, data_dir))


def rerank(r: Ranking, v: Vectors, k: int = 10) -> DataFrame:
    """Re-rank each user's exact top-200 candidates with the ranker; keep k."""
    p = r.p
    cands = v.exact.withColumnRenamed("rank", "retrieval_rank").join(p.ids.items, "asin").select(
        "user_ref", "item_id", "asin", F.col("score").alias("retrieval_score"), "retrieval_rank"
    )
    # Candidates are by far the most rows: they move once to their items and once to their users.
    featured = rk.with_features(cands, p.features_by_reviewer, p.features_by_asin, "user_ref", "asin")
    scored = rk.score(r.model, featured)
    return rk.top_k_rerank(scored, "user_ref", k).select(
        "user_ref", "rank", "item_id", "asin", "score", F.col("retrieval_rank").cast("int")
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rerank(Ranking(spark, data_dir), Vectors(spark, data_dir))
