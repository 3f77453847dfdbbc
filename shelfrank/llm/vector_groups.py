"""Near-duplicate vectors by Euclidean hashing, checked by exact cosine.

Vectors are scaled to unit length and projected on random directions; the projections,
shifted and cut into steps, name a bucket in each of several tables (p-stable hashing).
Vectors that share a bucket are compared in blocks of bounded size, however many there are,
and a pair counts in the first table that brings it together. Tasks return link counts and
one edge per vector, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.workspace import checkpoint_root

TABLES = 24
PROJECTIONS = 8
#: Length of a projection step. Two unit vectors at cosine 0.93 lie 0.374 apart and share a
#: step with probability 0.80, so one of the tables brings them together in 99 % of cases.
STEP = 1.5
#: Vectors on either side of one comparison.
BLOCK = 1024


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision and the rows they came from; unusable ones are left out."""
    rows, vectors = [], []
    for i, v in enumerate(column.to_pylist()):
        v = np.array([np.nan if x is None else x for x in v or []], np.float64)
        size = np.sqrt(v @ v) if len(v) else 0.0
        if np.isfinite(size) and size > 0:
            rows.append(i)
            vectors.append(v / size)
    return np.array(rows, int), vectors


def _buckets(batches):
    for batch in batches:
        rows, vectors = _unit(batch.column("embedding"))
        keys, packed = [], []
        for v in vectors:
            random = _directions(len(v))
            steps = np.floor((random[0] @ v + random[1]) / STEP).astype(np.int64).reshape(TABLES, PROJECTIONS)
            keys.append((steps * random[2]).sum(axis=1))
            packed.append(v.tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("vec_id").take(pa.array(rows, pa.int64())),
                batch.column("label").take(pa.array(rows, pa.int64())),
                pa.array([k.tolist() for k in keys], pa.list_(pa.int64())),
                pa.array(packed, pa.binary()),
            ],
            ["vec_id", "label", "buckets", "vector"],
        )


_CACHE: dict[int, tuple] = {}


def _directions(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if size not in _CACHE:
        random = np.random.RandomState(size + 17)
        _CACHE[size] = (
            random.normal(size=(TABLES * PROJECTIONS, size)),
            random.uniform(0, STEP, TABLES * PROJECTIONS),
            random.randint(1, 1 << 40, PROJECTIONS) * 2 + 1,
        )
    return _CACHE[size]


def _cells(batches):
    """Yield the rows of each cell; batches arrive sorted by cell."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        cell = table.column("cell").to_numpy()
        cuts = np.flatnonzero(np.diff(cell)) + 1
        edges = [0, *cuts.tolist()]
        for a, b in zip(edges, edges[1:]):
            yield table.slice(a, b - a)
        held = table.slice(edges[-1])
    if held is not None and held.num_rows:
        yield held


def _compared(least: float):
    def run(batches):
        for rows in _cells(batches):
            ids = rows.column("vec_id").to_numpy()
            if len(ids) < 2:
                continue
            group = rows.column("table").to_numpy()[0]
            side = rows.column("side").to_numpy()
            packed = rows.column("vector").to_pylist()
            same = np.array([len(p) for p in packed])
            buckets = np.array(rows.column("buckets").to_pylist())
            for size in np.unique(same):
                at = np.flatnonzero(same == size)
                x = np.frombuffer(b"".join(packed[i] for i in at), np.float64).reshape(len(at), -1)
                # A cell compares two parts of a bucket, or one part with itself.
                one = side[at[0]] == 0
                left = np.flatnonzero(side[at] >= 0)
                right = left if one else np.flatnonzero(side[at] < 0)
                a, b = np.nonzero(x[left] @ x[right].T >= least)
                a, b = at[left[a]], at[right[b]]
                new = (a < b if one else a != b) & (ids[a] != ids[b])
                new &= ~(buckets[a, :group] == buckets[b, :group]).any(axis=1)
                a, b = a[new], b[new]
                if not len(a):
                    continue
                links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                root = np.arange(len(ids))
                while True:
                    low = np.minimum(root[a], root[b])
                    now = root.copy()
                    np.minimum.at(now, a, low)
                    np.minimum.at(now, b, low)
                    if (now == root).all():
                        break
                    root = now
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(links[found].astype(np.int64))],
                    ["vec_id", "other", "links"],
                )

    return run


def similar_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least ``least``.
    Vectors that are null, empty or zero, or hold a null or non-finite component, and those
    without a label or id link with nothing. Rows that repeat a vec_id are one node.
    """
    checkpoint_root(embeddings.sparkSession)
    usable = embeddings.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).where(
        "vec_id is not null and label is not null"
    )
    hashed = usable.mapInArrow(_buckets, "vec_id long, label long, buckets array<long>, vector binary").checkpoint()
    placed = hashed.select("vec_id", "label", F.posexplode("buckets").alias("table", "bucket"))
    crowded = (
        placed.groupBy("label", "table", "bucket").count().where("count > 1")
        .withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
    )
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    mates = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = (
        placed.join(crowded, ["label", "table", "bucket"]).withColumn("part", part).withColumn("mate", mates)
        .select(
            "vec_id", "table", F.signum(F.col("mate") - F.col("part")).cast("int").alias("side"),
            F.xxhash64("label", "table", "bucket", F.least("part", "mate"), F.greatest("part", "mate")).alias("cell"),
        )
    )
    cells = pairs.join(hashed.select("vec_id", "buckets", "vector"), "vec_id").repartition("cell").sortWithinPartitions("cell")
    found = cells.mapInArrow(_compared(least), "vec_id long, other long, links long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "vec_id", "other").withColumnRenamed("id", "vec_id")
    return (
        embeddings.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"),
            (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )
