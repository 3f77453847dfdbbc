"""Top-k inner-product search between query vectors and item vectors.

Pairs are scored in NumPy (BLAS) inside tasks and only each query's best k per
block of items leave a task, so no all-pairs table ever exists.

- ``broadcast_topk``: the item matrix is broadcast to every task when its size
  (rows x dimension x 8 bytes, or 4 in single precision) is under a budget checked before
  collecting it. Only the queries are shuffled, once.
- ``blocked_topk``: the general path. Queries and items are hashed into blocks of bounded
  bytes, and every pair of blocks is one group. Where all items fit one block, a query's
  results are final when they leave the task; otherwise a ``row_number`` merge keeps the
  global top-k. Items may have a key (a cell of a vector index); a query then only meets the
  items of the keys that it lists, and its vector is still sent once per block of items.

Within a task, scores in single precision tell which items can be among the best. Each
query's k-th best score so far, less the largest possible rounding error, is the bar that
later items must reach. Only what passes is scored in double precision, sorted and returned.

Ties are broken by item id ascending, so results are deterministic and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.operators.partitioning import spread

DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Bytes of vectors in one block of queries and one of items.
QUERY_BLOCK_BYTES = 64 * 1024 * 1024
ITEM_BLOCK_BYTES = 128 * 1024 * 1024
# Queries and items whose scores are held at once.
STEP_QUERIES = 512
STEP_ITEMS = 1024
# Queries that are worth a task of their own.
LEAST_QUERIES = 256
# Groups for each core, so that cores finish at about the same time.
GROUPS_PER_CORE = 3
# Candidates scored in double precision at once.
STEP_EXACT = 16384


class Vectors:
    """Vectors with their divisors: rows in full precision, and all in single precision, on demand."""

    def __init__(self, raw: np.ndarray, scale: np.ndarray | None = None):
        self.raw, self.scale = raw, scale

    @cached_property
    def near(self) -> np.ndarray:
        found = np.empty(self.raw.shape, "float32")
        for rows in self._steps():
            found[rows] = self.rows(rows)
        return found

    @cached_property
    def longest(self) -> float:
        """The largest length of a vector."""
        exact = (self.rows(rows) for rows in self._steps())
        return max((np.sqrt(np.einsum("ij,ij->i", x, x)).max() for x in exact), default=0.0)

    def _steps(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.raw), STEP_EXACT):
            yield np.arange(start, min(start + STEP_EXACT, len(self.raw)))

    def rows(self, places: np.ndarray) -> np.ndarray:
        found = self.raw[places].astype("float64", copy=False)
        return found if self.scale is None else found / self.scale[places, None]


def _kth_best(rows: np.ndarray, scores: np.ndarray, n: int, k: int) -> np.ndarray:
    """The k-th best score of each of n rows; minus infinity where a row has fewer."""
    counts = np.bincount(rows, minlength=n)
    width = int(counts.max(initial=0))
    if width < k:
        return np.full(n, -np.inf, "float32")
    order = np.argsort(rows.astype("uint16"), kind="stable")
    table = np.full((n, width), -np.inf, "float32")
    table[rows[order], np.arange(len(rows)) - np.repeat(counts.cumsum() - counts, counts)] = scores[order]
    return np.partition(table, width - k, axis=1)[:, width - k]


def _ranked_exactly(queries: np.ndarray, items: Vectors, tie: np.ndarray, rows: np.ndarray, cols: np.ndarray, k: int):
    """Places of each row's k best candidates among ``rows`` and ``cols``, best first, their scores and ranks from 1."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), STEP_EXACT):
        part = slice(start, start + STEP_EXACT)
        scores[part] = np.einsum("ij,ij->i", queries[rows[part]], items.rows(cols[part]))
    order = np.lexsort((tie[cols], -scores, rows))
    rank = np.arange(1, len(rows) + 1) - np.searchsorted(rows[order], np.arange(len(queries)))[rows[order]]
    order, rank = order[rank <= k], rank[rank <= k]
    return order, scores[order], rank


def _best(queries: np.ndarray, items: Vectors, tie: np.ndarray, k: int, tiles: list[tuple[int, int, np.ndarray | None]]):
    """Row, item, score and rank of each query's k best items.

    ``tie`` orders items of equal scores. A tile is a run of items with the queries that it is for.
    """
    n, d = queries.shape
    near = queries.astype("float32")
    # Twice the largest error of a product in single precision.
    slack = (2.0 * (d + 8) * 2.0**-23 * np.sqrt(np.einsum("ij,ij->i", queries, queries)) * items.longest).astype("float32")
    bar = np.full(n, -np.inf, "float32")
    buffer = np.empty(n * STEP_ITEMS, "float32")
    kept, fresh, waiting = [np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "float32")], [], 0

    def settle():
        nonlocal kept, fresh, waiting, bar
        rows, cols, scores = (np.concatenate(x) for x in zip(kept, *fresh))
        bar = np.maximum(bar, _kth_best(rows, scores, n, k) - slack)
        passing = scores >= bar[rows]
        kept, fresh, waiting = [x[passing] for x in (rows, cols, scores)], [], 0
        if len(kept[0]) > 2 * n * k:
            # Many equal scores: only their order decides.
            best = _ranked_exactly(queries, items, tie, kept[0], kept[1], k)[0]
            kept = [x[best] for x in kept]

    for first, last, who in tiles:
        for start in range(first, last, STEP_ITEMS):
            block = items.near[start:min(start + STEP_ITEMS, last)]
            left = near if who is None else near[who]
            found = np.matmul(left, block.T, out=buffer[:len(left) * len(block)].reshape(len(left), -1))
            least = bar.copy() if who is None else bar[who]
            new = np.flatnonzero(np.isneginf(least))
            if len(new) and len(block) > k:
                some = np.arange(n)[new] if who is None else who[new]
                least[new] = np.partition(found[new], -k, axis=1)[:, -k] - slack[some]
                bar[some] = least[new]
            hits = np.flatnonzero((found >= least[:, None]).ravel())
            rows = hits // len(block)
            fresh.append([rows if who is None else who[rows], hits % len(block) + start, found.ravel()[hits]])
            waiting += len(hits)
            if waiting > n * k:
                settle()
    settle()
    order, scores, rank = _ranked_exactly(queries, items, tie, kept[0], kept[1], k)
    return kept[0][order], kept[1][order], scores, rank


def _search(q_ids: pa.Array, queries: Vectors, i_ids: pa.Array, items: Vectors, k: np.ndarray,
            q_keys: list | None = None, i_keys: np.ndarray | None = None) -> Iterator[list[pa.Array]]:
    """Arrays (query id, rank, item id, score, k) of the best k[i] items of each query i, some queries at a time.

    With keys, items come sorted by key.
    """
    tie = np.empty(len(i_ids), "int64")
    tie[pc.array_sort_indices(i_ids).to_numpy()] = np.arange(len(i_ids))
    if i_keys is not None:
        names, starts = np.unique(i_keys, return_index=True)
        ends = np.append(starts[1:], len(i_keys))
    by_k = np.argsort(k, kind="stable")
    for start in range(0, len(by_k), STEP_QUERIES):
        some = by_k[start:start + STEP_QUERIES]
        tiles = [(0, len(i_ids), None)]
        if i_keys is not None:
            asked = np.concatenate([np.asarray(q_keys[i], "int64") for i in some])
            row = np.repeat(np.arange(len(some)), [len(q_keys[i]) for i in some])
            order = np.argsort(asked, kind="stable")
            low, high = (np.searchsorted(asked[order], names, side) for side in ("left", "right"))
            tiles = [(s, e, np.unique(row[order[a:b]])) for s, e, a, b in zip(starts, ends, low, high) if b > a]
        rows, cols, scores, rank = _best(queries.rows(some), items, tie, int(k[some].max()), tiles)
        wanted = rank <= k[some][rows]
        rows, cols, scores, rank = (x[wanted] for x in (rows, cols, scores, rank))
        yield [q_ids.take(pa.array(some[rows])), pa.array(rank.astype("int32")), i_ids.take(pa.array(cols)), pa.array(scores),
               pa.array(k[some][rows].astype("int32"))]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column, which all have one length."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [p.flatten().to_numpy(zero_copy_only=False).reshape(len(p), -1) for p in parts if len(p)]
    return np.concatenate(parts) if parts else np.zeros((0, 0))


def _width(vectors: T.StructField) -> int:
    """Bytes of one element of a vector column."""
    return 4 if vectors.dataType.elementType == T.FloatType() else 8


def _divisors(rows: pa.Table | pa.RecordBatch) -> np.ndarray | None:
    return None if rows.column("s").null_count else rows.column("s").to_numpy()


def _ranked(pairs: DataFrame, query_col: str, item_col: str) -> DataFrame:
    w = Window.partitionBy(query_col).orderBy(F.col("score").desc(), F.col(item_col))
    return pairs.withColumn("rank", F.row_number().over(w)).where("rank <= _k")


def broadcast_topk(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_col: str,
    item_col: str,
    vector_col: str = "vector",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    k_col: str | None = None,
    scale_col: str | None = None,
) -> DataFrame | None:
    """Exact top-k with the item matrix broadcast; None when it exceeds ``max_bytes``.

    Returns (query_col, rank, item_col, score) with rank from 1. ``k_col`` and ``scale_col``
    are as in ``blocked_topk``.
    """
    spark = queries.sparkSession
    stats = items.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vector_col)).alias("d")).collect()[0]
    n, d = stats["n"], stats["d"] or 0
    if n * max(d, 1) * _width(items.schema[vector_col]) > max_bytes:
        return None
    scale = (F.lit(None) if scale_col is None else F.col(scale_col)).cast("double").alias("s")
    table = items.select(F.col(item_col).cast("string").alias("i"), F.col(vector_col).alias("v"), scale).toArrow()
    shared = spark.sparkContext.broadcast((table.column("i").combine_chunks(), _matrix(table.column("v")), _divisors(table)))

    def run(batches):
        i_ids, i_mat, i_scale = shared.value
        found = None
        for batch in batches:
            if batch.num_rows == 0 or len(i_ids) == 0:
                continue
            found = found or Vectors(i_mat, i_scale)
            queries = Vectors(_matrix(batch.column("v")), _divisors(batch))
            for part in _search(batch.column("q"), queries, i_ids, found, batch.column("k").to_numpy()):
                yield pa.RecordBatch.from_arrays(part[:4], [query_col, "rank", item_col, "score"])

    wanted = queries.select(F.col(query_col).cast("string").alias("q"), F.col(vector_col).alias("v"), scale, (F.lit(k) if k_col is None else F.col(k_col)).cast("int").alias("k"))
    schema = T.StructType([T.StructField(query_col, T.StringType()), T.StructField("rank", T.IntegerType()),
                           T.StructField(item_col, T.StringType()), T.StructField("score", T.DoubleType())])
    return wanted.repartition(spark.sparkContext.defaultParallelism * GROUPS_PER_CORE, "q").mapInArrow(run, schema)


def _block_search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Body of one group: a block of queries against a block of items."""
    sides = [[], []]
    for batch in rows:
        for side, mask in zip(sides, (pc.invert(batch.column("_item")), batch.column("_item"))):
            side.append(batch.filter(mask))
    queries, items = (pa.Table.from_batches(side) for side in sides)
    del sides
    if queries.num_rows == 0 or items.num_rows == 0:
        return
    keys = None
    if items.column("_keys").null_count == 0:
        keys = items.column("_keys").combine_chunks().flatten().to_numpy()
        order = np.argsort(keys, kind="stable")
        items, keys = items.take(pa.array(order)), keys[order]
    ids = [t.column("_id").combine_chunks() for t in (queries, items)]
    scales = [None if t.column("_scale").null_count else t.column("_scale").to_numpy() for t in (queries, items)]
    k = queries.column("_k").to_numpy()
    asked = None if keys is None else queries.column("_keys").to_pylist()
    vectors = []
    for table, scale in zip((queries, items), scales):
        vectors.append(Vectors(_matrix(table.column("_v")), scale))
    del queries, items, table
    for part in _search(ids[0], vectors[0], ids[1], vectors[1], k, asked, keys):
        yield pa.RecordBatch.from_arrays(part, ["_q", "rank", "_i", "score", "_k"])


def _blocks(queries: DataFrame, items: DataFrame, k: int, query_block_bytes: int, item_block_bytes: int) -> tuple[int, int]:
    """How many blocks of queries and of items to search."""
    size = lambda df: df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("_v").cast("long")), F.lit(0))).first()
    width = _width(items.schema["_v"])
    (n, q_size), (_, i_size) = size(queries), size(items)
    item_blocks = max(1, -(-i_size * width // item_block_bytes))
    groups = queries.sparkSession.sparkContext.defaultParallelism * GROUPS_PER_CORE
    busy = min(-(-n // LEAST_QUERIES), -(-groups // item_blocks))
    return max(1, busy, -(-q_size * width // query_block_bytes)), item_blocks


def _candidates(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_col: str,
    item_col: str,
    key_col: str | None = None,
    vector_col: str = "vector",
    scale_col: str | None = None,
    k_col: str | None = None,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> tuple[DataFrame, int]:
    """Each query's best items in every block of items, and the number of these blocks."""
    element = "float" if all(df.schema[vector_col].dataType.elementType == T.FloatType() for df in (queries, items)) else "double"

    def side(df: DataFrame, id_col: str, is_item: bool) -> DataFrame:
        keys = F.lit(None)
        if key_col is not None:
            df = df.where(F.col(key_col).isNotNull())
            keys = F.col(key_col) if isinstance(df.schema[key_col].dataType, T.ArrayType) else F.array(key_col)
        return df.select(
            F.lit(is_item).alias("_item"), F.col(id_col).cast("string").alias("_id"), F.col(vector_col).cast(f"array<{element}>").alias("_v"),
            (F.lit(None) if scale_col is None else F.col(scale_col)).cast("double").alias("_scale"), keys.cast("array<int>").alias("_keys"),
            (F.lit(k) if is_item or k_col is None else F.col(k_col)).cast("int").alias("_k"),
        )

    q, it = side(queries, query_col, False), side(items, item_col, True)
    q_blocks, i_blocks = _blocks(q, it, k, query_block_bytes, item_block_bytes)
    own = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = q.withColumn("_qb", own(q_blocks)).withColumn("_ib", every(i_blocks)).unionByName(
        it.withColumn("_ib", own(i_blocks)).withColumn("_qb", every(q_blocks))
    )
    found = rows.groupBy("_qb", "_ib").applyInArrow(_block_search, "_q string, rank int, _i string, score double, _k int")
    return found.select(F.col("_q").alias(query_col), "rank", F.col("_i").alias(item_col), "score", "_k"), i_blocks


def block_candidates(queries: DataFrame, items: DataFrame, k: int, query_col: str, item_col: str, *args, **options) -> DataFrame:
    """(query_col, item_col, score): up to k items per query and block of items, among them all of
    the query's k best. Takes the options of ``blocked_topk``."""
    return _candidates(queries, items, k, query_col, item_col, *args, **options)[0].select(query_col, item_col, "score")


def blocked_topk(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_col: str,
    item_col: str,
    key_col: str | None = None,
    vector_col: str = "vector",
    **options,
) -> DataFrame:
    """Exact top-k per query among the items sharing its key (all items when
    ``key_col`` is None). Returns (query_col, rank, item_col, score).

    There is one row per query; its ``key_col`` holds a key or a list of keys. ``scale_col`` names
    a number that each vector is divided by, ``k_col`` the number of items that a query wants
    in place of ``k``.
    """
    found, item_blocks = _candidates(queries, items, k, query_col, item_col, key_col, vector_col, **options)
    if item_blocks > 1:
        found = _ranked(found, query_col, item_col)
    return found.select(query_col, F.col("rank").cast("int").alias("rank"), item_col, "score")


def nearest_first_topk(
    probes: DataFrame, items: DataFrame, k: int, query_col: str, item_col: str, key_col: str, vector_col: str = "vector"
) -> DataFrame:
    """Exact top-k per query among the items of all its keys.

    ``probes`` has a row for each query and key, with the key's place for the query in ``cell_rank``.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("cell_rank", key_col))), lambda x: x[key_col])
    queries = probes.groupBy(query_col).agg(F.first(vector_col).alias(vector_col), ordered.alias(key_col))
    return blocked_topk(queries, items, k, query_col, item_col, key_col, vector_col)


def topk(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_col: str,
    item_col: str,
    vector_col: str = "vector",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Exact top-k: broadcast path when the item matrix fits the budget, else blocks."""
    fast = broadcast_topk(queries, items, k, query_col, item_col, vector_col, max_broadcast_bytes)
    if fast is not None:
        return fast
    return blocked_topk(queries, items, k, query_col, item_col, None, vector_col)


def with_nearest_cells(vectors: DataFrame, centroids: np.ndarray, nprobe: int, vector_col: str = "vector") -> DataFrame:
    """Add ``cells``: the ``nprobe`` cells with the largest centroid inner product, best first
    (ties to the smaller cell). The centroid matrix is small (cells x dimension) and broadcast."""
    shared = vectors.sparkSession.sparkContext.broadcast(np.asarray(centroids, dtype="float64"))

    def run(batches):
        c = shared.value
        p = min(nprobe, c.shape[0])
        for batch in batches:
            if batch.num_rows == 0:
                continue
            scores = _matrix(batch.column(vector_col)).astype("float64", copy=False) @ c.T
            order = np.argsort(-scores, axis=1, kind="stable")[:, :p].astype("int32")
            cells = pa.ListArray.from_arrays(pa.array(np.arange(0, order.size + 1, p, dtype="int32")), pa.array(order.ravel()))
            yield batch.append_column("cells", cells)

    return spread(vectors).mapInArrow(run, T.StructType([*vectors.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType()))]))


def nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, nprobe: int, id_col: str, vector_col: str = "vector"
) -> DataFrame:
    """For each vector, the ``nprobe`` nearest cells as (id_col, cell, cell_rank)."""
    found = with_nearest_cells(vectors.select(id_col, vector_col), centroids, nprobe, vector_col).select(id_col, F.posexplode("cells").alias("_place", "cell"))
    return found.select(id_col, "cell", (F.col("_place") + 1).alias("cell_rank"))
