"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over at least the cluster's default parallelism.

    CPU-heavy per-row work (vector products, tree learning) is parallel over input
    partitions, and adaptive execution may coalesce a small input into very few;
    inputs that already have enough partitions are left as they are. Call it on
    materialised or shuffle-free inputs: counting the partitions of a plan with
    shuffles runs those shuffles.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
