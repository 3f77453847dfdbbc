"""Documents whose word-shingle sets have a Jaccard similarity above a threshold.

Shingles are ordered rarest first, and a document is indexed only by the prefix of that
order which any similar document must touch. Documents that share a prefix shingle are
candidates; length, positional and suffix filters drop most of them, and each remaining
pair is checked once against both whole sets.

A group of thousands of near copies would give millions of pairs. Candidates are
therefore taken in two steps that lose no link between groups:

1. every document is checked against one hub, the document it shares most prefix
   shingles with among those that come first in their shingle's list;
2. pairs that share a prefix shingle but are still in different components are all
   checked. Pairs inside one component are never enumerated.

All shingles are counted over all documents, in buckets of bounded size. The counts only
affect the order, so where two shingles share a slot of the table that tasks receive, it
costs time, never a link. Lists of frequent shingles are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.joins import near
from shelfrank.llm.text import lists, shingle_hashes, sliced, word_hashes
from shelfrank.workspace import checkpoint_root

#: Documents that must hold a shingle before it is moved back in the order.
REPEATED = 3
#: Shingles counted in one task, on average, and the bits of a hash that tell them apart.
BUCKET_SHINGLES = 1 << 21
BUCKET_BITS = 24
#: Tasks receive one byte for each of so many slots, filled from at most so many shingles.
#: When more repeat, those in the fewest documents are left at the front of the order.
SLOT_BITS = 25
MOST_RANKED = 1 << 22
#: Documents in one part of a frequent shingle's list.
LIST_PART = 4096
PARTS = 16


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in sliced([batch]):
        yield from shingle_hashes(*word_hashes(part.column("text")))


def _summaries(batches):
    """Size, content key and counts by hash range of each document's set."""
    edges = (np.arange(1, PARTS, dtype=np.uint64) << np.uint64(60)).astype(np.uint64)
    for batch in batches:
        sizes, keys, parts = [], [], []
        for s in _sets(batch):
            sizes.append(len(s))
            keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            parts.append(np.diff(np.searchsorted(s, edges), prepend=0, append=len(s)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists(parts, pa.int32())],
            ["doc_id", "n_shingles", "set_key", "parts"],
        )


def _sorted_counts(keys: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``keys`` and the sum of ``seen`` for each."""
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], np.add.reduceat(seen, first) if len(first) else seen[:0]


def _tallies(bits: int):
    """Shingles of a batch with their counts, packed into one row for each of 2**bits buckets."""

    def run(batches):
        for batch in sliced(batches):
            sets = [*_sets(batch), np.empty(0, np.uint64)]
            keys = np.sort(np.concatenate(sets)) >> np.uint64(64 - bits - BUCKET_BITS)
            keys, seen = _sorted_counts(keys, np.ones(len(keys), np.int64))
            bucket = (keys >> np.uint64(BUCKET_BITS)).astype(np.int32)
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(first, len(keys))
            # Sorted high bytes and counts of one shrink to little when they are compressed.
            packed = [(keys >> np.uint64(16)).astype(np.uint8), keys.astype(np.uint16), np.minimum(seen, 65535).astype(np.uint16)]
            columns = [
                pa.Array.from_buffers(
                    pa.binary(), len(first), [None, pa.py_buffer((ends * p.itemsize).astype(np.int32)), pa.py_buffer(p)]
                )
                for p in packed
            ]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[first]), *columns], ["bucket", "high", "low", "seen"])

    return run


def _ranks(bits: int):
    """Slots of a bucket's repeated shingles, one row for each power of two in their counts."""

    def run(table):
        whole = lambda name, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)])
        keys = whole("high", np.uint8).astype(np.int64) << 16 | whole("low", np.uint16)
        order = np.argsort(keys, kind="stable")
        keys, seen = _sorted_counts(keys[order], whole("seen", np.uint16).astype(np.int64)[order])
        keys, seen = keys[seen >= REPEATED], seen[seen >= REPEATED]
        slots = (table.column("bucket")[0].as_py() << BUCKET_BITS | keys) >> (bits + BUCKET_BITS - SLOT_BITS)
        level = np.log2(seen).astype(np.int32)
        found = [(int(k), slots[level == k].astype(np.uint32)) for k in np.unique(level)]
        return pa.table(
            {
                "level": pa.array([k for k, _ in found], pa.int32()),
                "n": pa.array([len(x) for _, x in found], pa.int64()),
                "slots": pa.array([x.tobytes() for _, x in found], pa.binary()),
            }
        )

    return run


def _levels(texts: DataFrame, shingles: int) -> np.ndarray:
    """For each slot of shingle hashes, the binary logarithm of the documents that hold one of them."""
    bits = max(9, (shingles // BUCKET_SHINGLES).bit_length())
    tallies = texts.mapInArrow(_tallies(bits), "bucket int, high binary, low binary, seen binary")
    ranks = tallies.groupBy("bucket").applyInArrow(_ranks(bits), "level int, n long, slots binary").checkpoint()
    least, room = 64, MOST_RANKED
    for level, n in sorted(ranks.groupBy("level").agg(F.sum("n")).collect(), reverse=True):
        room -= n
        if room < 0:
            break
        least = level
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    for level, slots in sorted(ranks.where(F.col("level") >= least).select("level", "slots").collect()):
        table[np.frombuffer(slots, np.uint32)] = level
    return table


def _prefixes(levels, percent: int):
    """Prefix entries of each document in rarest-first order."""

    def run(batches):
        table = levels.value
        for batch in sliced(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            out = [[], [], [], [], []]
            for doc_id, s in zip(ids, _sets(batch)):
                n = len(s)
                if not n:
                    continue
                level = table[s >> np.uint64(64 - SLOT_BITS)]
                keep = np.argsort(level, kind="stable")[: n + 1 - (n * percent + 99) // 100]
                split = (1 << level[keep].astype(np.int64)) // LIST_PART
                spread = (int(doc_id) * 0x9E3779B1 & 0x7FFFFFFF) >> 7
                out[0].append(s[keep].view(np.int64))
                out[1].append(np.where(split > 0, spread % (split + 1), -1))
                out[2].append(np.arange(len(keep)))
                out[3].append(np.full(len(keep), n))
                out[4].append(np.full(len(keep), doc_id))
            if out[0]:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), k, safe=False) for c, k in zip(out, kinds)],
                    ["shingle", "part", "position", "n", "doc_id"],
                )

    return run


def _hash_sets(batches):
    for batch in sliced(batches):
        sets = [s.tobytes() for s in _sets(batch)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(sets, pa.binary())],
            [*(c for c in batch.schema.names if c != "text"), "shingles"],
        )


def _common(batches):
    for batch in batches:
        common = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common.append((len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))))
        sizes = np.array(common, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), *(pa.array(c) for c in sizes.T)], ["a", "b", "nx", "ny", "common"]
        )


def _required(n, m, percent: int):
    """Shingles that two sets of n and m must share at least, before rounding up."""
    return (n + m) * percent / (100 + percent)


def _checked(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the threshold."""
    hubs = pairs.select("b").distinct().checkpoint()
    left = documents.join(near(pairs), F.col("doc_id") == F.col("a")).select("a", "b", "text")
    right = documents.join(near(hubs), F.col("doc_id") == F.col("b")).select("b", "text")
    left = left.mapInArrow(_hash_sets, "a long, b long, shingles binary").withColumnRenamed("shingles", "x")
    right = right.mapInArrow(_hash_sets, "b long, shingles binary").withColumnRenamed("shingles", "y")
    sizes = left.join(right, "b").select("a", "b", "x", "y").mapInArrow(_common, "a long, b long, nx long, ny long, common long")
    return sizes.where(F.col("common") * 100 >= percent * (F.col("nx") + F.col("ny") - F.col("common"))).select("a", "b").distinct()


def _filtered(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of sets that pass the length and suffix filters.

    The suffix filter compares how many shingles both sets have in each range of hash
    values: the differences add up to no more than the sets' symmetric difference.
    """
    x = sets.select(F.col("node").alias("a"), F.col("n_shingles").alias("nx"), F.col("parts").alias("px"))
    y = sets.select(F.col("node").alias("b"), F.col("n_shingles").alias("ny"), F.col("parts").alias("py"))
    apart = F.aggregate(F.zip_with("px", "py", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, d: s + d)
    nx, ny = F.col("nx"), F.col("ny")
    return (
        pairs.join(x, "a")
        .join(y, "b")
        .where(F.least(nx, ny) * 100 >= F.greatest(nx, ny) * percent)
        .where(apart <= nx + ny - 2 * F.ceil(_required(nx, ny, percent)))
        .select("a", "b")
    )


def similar_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents(doc_id, text)``.

    Two documents link when their sets of five-word shingles (lower-cased A-Z, words
    split at ASCII white space) share at least ``percent`` of their union.
    ``component_id`` is the smallest doc_id reachable over links. Texts of one to four
    words have their word sequence as the only shingle; null texts and texts without
    words have an empty set and link with nothing. Rows without a doc_id come back with
    a null component. Rows that repeat a doc_id count as one document.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select("doc_id", "text")
    rows = texts.mapInArrow(_summaries, "doc_id long, n_shingles long, set_key binary, parts array<int>").checkpoint()
    levels = _levels(texts, rows.agg(F.sum("n_shingles")).first()[0] or 0)
    shared = spark.sparkContext.broadcast(levels)

    copies = rows.where("set_key is not null and doc_id is not null")
    sets = copies.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("parts").alias("parts"),
        F.count(F.lit(1)).alias("copies"),
    ).checkpoint()
    # Only sets that occur again need a look for their first document.
    again = near(sets.where("copies > 1").select("set_key", "node").checkpoint())
    member = copies.select("doc_id", "set_key").join(again, "set_key", "left")
    member = member.select("doc_id", F.coalesce("node", "doc_id").alias("node")).checkpoint()
    sets = sets.select("node", "n_shingles", "parts")

    entries = texts.where("doc_id is not null").mapInArrow(
        _prefixes(shared, percent), "shingle long, part int, position int, n int, doc_id long"
    )
    listed = Window.partitionBy("shingle", "part").orderBy("position", "doc_id")
    entries = (
        entries.withColumn("hub", F.first("doc_id").over(listed))
        .withColumn("next", F.lead("doc_id").over(listed))
        .where("part >= 0 or next is not null or hub <> doc_id")
        .drop("next")
        .checkpoint()
    )

    # Step 1: each document and its hub; the hubs of a split list meet in the smallest.
    parts = entries.where("part >= 0 and hub = doc_id")
    tops = parts.groupBy("shingle").agg(F.min_by("doc_id", F.struct("position", "doc_id")).alias("top"))
    met = parts.join(tops, "shingle").select("doc_id", F.col("top").alias("hub"))
    chosen = (
        entries.select("doc_id", "hub")
        .where("doc_id <> hub")
        .groupBy("doc_id", "hub")
        .count()
        .groupBy("doc_id")
        .agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    )
    to_a = member.select(F.col("doc_id"), F.col("node").alias("a"))
    to_b = member.select(F.col("doc_id").alias("hub"), F.col("node").alias("b"))
    pairs = chosen.unionAll(met).join(to_a, "doc_id").join(to_b, "hub").where("a <> b").select("a", "b").distinct()
    tried = _filtered(pairs, sets, percent).checkpoint()
    links = _checked(tried, texts, percent).checkpoint()
    first = connected_components(links, "a", "b").checkpoint()

    # Step 2: whatever shares a prefix shingle across components.
    placed = sets.select("node").join(first.withColumnRenamed("id", "node"), "node", "left")
    placed = placed.select(F.col("node").alias("doc_id"), F.coalesce("component_id", "node").alias("c"))
    lists_ = entries.select("shingle", "position", "n", "doc_id").join(placed, "doc_id")
    mixed = (
        lists_.groupBy("shingle", "c").count().groupBy("shingle")
        .agg(F.max_by("c", F.struct("count", "c")).alias("most"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").drop("groups")
    )
    lists_ = lists_.join(mixed, "shingle").checkpoint()
    x = lists_.where("c <> most").select("shingle", *(F.col(k).alias(f"{k}_x") for k in ("position", "n", "doc_id", "c")))
    n, m = F.col("n_x"), F.col("n")
    rest = F.least(n - F.col("position_x"), m - F.col("position"))
    # Beyond the shared prefix shingles, two sets have in common at most one set's other shingles.
    others = F.ceil(F.greatest(n, m) * percent / 100) - 1
    across = (
        x.join(lists_, "shingle")
        .where("c_x <> c and (c = most or doc_id_x < doc_id)")
        .where(F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        .select(
            F.least("doc_id_x", "doc_id").alias("a"),
            F.greatest("doc_id_x", "doc_id").alias("b"),
            (rest >= _required(n, m, percent)).alias("reachable"),
            F.ceil(_required(n, m, percent) - others).alias("needed"),
        )
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"), F.max("needed").alias("needed"), F.max("reachable").alias("reachable"))
        .where("reachable and shared >= needed")
        .select("a", "b")
    )
    before = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = _filtered(across.join(before, ["a", "b"], "left_anti"), sets, percent).checkpoint()
    more = _checked(across, texts, percent)

    final = connected_components(links.unionAll(more), "a", "b").withColumnRenamed("id", "node")
    placed = member.distinct().join(final, "node", "left").select("doc_id", F.coalesce("component_id", "node").alias("component_id"))
    return (
        rows.select("doc_id", "n_shingles")
        .join(placed.groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
