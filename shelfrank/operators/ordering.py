"""Global order without a single-task window.

``Window.orderBy`` with no partition runs in one task, and
``monotonically_increasing_id`` leaves gaps. These operators range-partition the
rows, number them inside each partition, freeze that layout with a reliable
checkpoint, and add each partition's offset (one small number per partition).
Dense ids, running sums for ROC AUC and exact order statistics all build on it, at
every size in the same way; adaptive execution gives small inputs few partitions.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.workspace import checkpoint_root


def _local_running_sum(weight_col: str | None):
    """mapInArrow body: partition id and inclusive running sum of a weight."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        carry = 0
        for batch in batches:
            n = batch.num_rows
            if weight_col is None:
                import numpy as np

                cum = np.arange(carry + 1, carry + n + 1, dtype="int64")
            else:
                w = batch.column(weight_col).to_numpy(zero_copy_only=False).astype("int64")
                cum = w.cumsum() + carry
            if n:
                carry = int(cum[-1])
            yield batch.append_column("_sr_pid", pa.array([pid] * n, pa.int32())).append_column(
                "_sr_cum", pa.array(cum, pa.int64())
            )

    return run


def with_running_sum(
    df: DataFrame,
    order_cols: list[str | Column],
    out_col: str,
    weight_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the exclusive running sum of ``weight_col`` (or of 1) in global order.

    Rows that tie on ``order_cols`` get distinct consecutive values in an
    unspecified order; pass a unique key among ``order_cols`` when that matters.
    The weight column must be integral.
    """
    weight = F.lit(1).cast("bigint") if weight_col is None else F.col(weight_col).cast("bigint")
    checkpoint_root(df.sparkSession)
    parts = [num_partitions] if num_partitions else []
    ranged = df.repartitionByRange(*parts, *order_cols).sortWithinPartitions(*order_cols)
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("_sr_pid", T.IntegerType()), T.StructField("_sr_cum", T.LongType())]
    )
    local = ranged.mapInArrow(_local_running_sum(weight_col), schema).checkpoint(eager=True)
    totals = local.groupBy("_sr_pid").agg(F.max("_sr_cum").alias("t")).collect()
    by_pid = {r["_sr_pid"]: r["t"] for r in totals}
    size = (max(by_pid) + 1) if by_pid else 1
    offsets, acc = [], 0
    for pid in range(size):
        offsets.append(acc)
        acc += by_pid.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_sr_pid") + 1)
    return local.withColumn(out_col, offset + F.col("_sr_cum") - weight).drop("_sr_pid", "_sr_cum")


def with_dense_index(
    df: DataFrame, order_cols: list[str | Column], out_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Number rows 0, 1, 2, ... in the order of ``order_cols``."""
    return with_running_sum(df, order_cols, out_col, None, num_partitions)


def order_statistics(df: DataFrame, col: str, ranks: list[int]) -> dict[int, float]:
    """Values at the given 0-based ranks of the non-null values of ``col``.

    Values are first counted per distinct value (a map-side combined aggregate),
    so the sort only sees distinct values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_running_sum(counts, [col], "_before", "_n")
    wanted = sorted(set(ranks))
    hit = F.lit(False)
    for r in wanted:
        hit = hit | ((F.col("_before") <= r) & (F.col("_before") + F.col("_n") > r))
    rows = placed.where(hit).select(col, "_before", "_n").collect()
    out = {}
    for r in wanted:
        for row in rows:
            if row["_before"] <= r < row["_before"] + row["_n"]:
                out[r] = float(row[col])
    return out


def exact_quantiles(df: DataFrame, col: str, qs: list[float]) -> tuple[list[float | None], int]:
    """Exact quantiles with linear interpolation at position q * (n - 1).

    Returns the quantiles (None when there are no values) and the value count.
    """
    values = df.where(F.col(col).isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in qs], 0
    positions = [q * (n - 1) for q in qs]
    ranks = []
    for h in positions:
        lo = math.floor(h)
        ranks += [lo, min(lo + 1, n - 1)]
    stats = order_statistics(df, col, ranks)
    out = []
    for h in positions:
        lo = math.floor(h)
        frac = h - lo
        a = stats[lo]
        b = stats[min(lo + 1, n - 1)]
        out.append(a if frac == 0 else a + frac * (b - a))
    return out, n
