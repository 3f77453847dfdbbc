"""Saved models answer only for the data that they were trained on."""

import shutil

import pyarrow.parquet as pq
import pytest

from shelfrank.jobs.ranking import Ranking
from shelfrank.plans import ranking as rk
from shelfrank.workspace import input_identity


@pytest.fixture
def folder(sf0001, tmp_path):
    """A copy of two tables that the test may change."""
    for name in ("review_log", "product_catalogue"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_ranker_is_trained_again_on_new_data(spark, folder, monkeypatch):
    fitted = []

    def fit(train, valid, **_):
        fitted.append(train.count())
        return rk.fit_ranker(train, 1), 1

    monkeypatch.setattr(rk, "train_ranker", fit)
    for _ in range(2):
        assert Ranking(spark, str(folder)).model is not None
    assert len(fitted) == 1
    path = folder / "review_log.parquet"
    rows = pq.read_table(path)
    pq.write_table(rows.slice(0, rows.num_rows // 2), path)
    assert Ranking(spark, str(folder)).model is not None and len(fitted) == 2


def test_identity_of_folders(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    before = input_identity(spark, [path])
    assert before == input_identity(spark, [path])
    spark.range(3).write.mode("append").parquet(path)
    assert before != input_identity(spark, [path])
