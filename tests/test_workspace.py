"""Jobs write the tables they name, replace them on a second run, and report real read errors."""

import pytest

from shelfrank.jobs import preparation
from shelfrank.workspace import VersionedTables, fresh_dir


def test_jobs_write_their_tables(spark, sf0001):
    for job, names in (
        (preparation.dense_id_maps, ["user_id_map", "item_id_map"]),
        (preparation.build_item_features, ["item_features"]),
        (preparation.build_user_features, ["user_features"]),
    ):
        folder = fresh_dir(spark, "tables-test")
        rows = job(spark, sf0001, out_dir=folder).count()
        tables = VersionedTables(spark, folder)
        assert sum(tables.read(name).count() for name in names) == rows > 0
        before = tables.current_version(names[0])
        assert job(spark, sf0001, out_dir=folder).count() == rows
        assert tables.current_version(names[0]) != before


def test_only_a_missing_table_counts_as_empty(spark):
    assert VersionedTables(spark, fresh_dir(spark, "none")).current_version("t") is None
    with pytest.raises(Exception):
        VersionedTables(spark, "nosuchstore://x/y").current_version("t")
