"""Find lines that repeat across documents, edits included.

A line is cut into one segment more than the edits allowed, so a similar line holds one
segment unchanged near its place. Every distinct line lists its segments, and looks up those
substrings of itself that a line of about its length could have as a segment there. Lines
that meet this way and whose letter pairs differ little are compared exactly, bit-parallel
within a band as wide as the edits allowed. Equal lines are one line from the start, so
frequent lines cost no more than others.
"""

from __future__ import annotations

import hashlib
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.joins import near
from shelfrank.llm.text import sliced
from shelfrank.workspace import checkpoint_root

#: Most edits between two lines, and the characters that the shorter one needs for each.
EDITS = 2
EDIT_LENGTH = 10


def edits_allowed(length: int) -> int:
    """Edits that a line of this length may be from a longer one; below EDIT_LENGTH only equal lines link."""
    return min(EDITS, length // EDIT_LENGTH)


def line_key(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), "little", signed=True)


def _segments(length: int) -> list[tuple[int, int]]:
    """Start and end of each segment of a line of this length."""
    parts = edits_allowed(length) + 1
    cuts = [i * length // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def _keys(line: str, places: list[tuple[int, int, int, int]]) -> set[int]:
    """A key for each place: length of the listed line, number of its segment, start and end here."""
    data = line.encode() if line.isascii() else None
    part = lambda a, b: data[a:b] if data is not None else line[a:b].encode()
    return {size << 40 | i << 32 | zlib.crc32(part(a, b)) for size, i, a, b in places}


def listed_keys(line: str) -> set[int]:
    """Keys under which a line is listed: one for each of its segments."""
    return _keys(line, [(len(line), i, a, b) for i, (a, b) in enumerate(_segments(len(line)))])


def sought_keys(line: str) -> set[int]:
    """Keys that a line looks up among lines no longer than itself."""
    places, length = [], len(line)
    for shorter in range(EDITS + 1):
        size = length - shorter
        edits = edits_allowed(size)
        if not edits or shorter > edits:
            continue
        for i, (a, b) in enumerate(_segments(size)):
            # Edits left of the segment move it, and so do those right of it.
            low = max(0, a - i, a + shorter - (edits - i))
            high = min(length - (b - a), a + i, a + shorter + (edits - i))
            places += [(size, i, at, at + b - a) for at in range(low, high + 1)]
    return _keys(line, places)


def pair_parities(lines: list[str]) -> np.ndarray:
    """For each line, whether each of 64 groups of adjacent letter pairs occurs an odd number of times.

    An edit replaces at most two pairs by two others, so it changes four bits at most.
    """
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    line = np.repeat(np.arange(len(lines), dtype=np.int32), [len(x) for x in lines])
    groups = (letters[:-1] * np.uint32(0x9E3779B1) + letters[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(26)
    places = (line[1:] * 64 + groups.astype(np.int32))[line[1:] == line[:-1]]
    odd = np.bincount(places, minlength=64 * len(lines)).reshape(-1, 64) & 1
    return np.packbits(odd.astype(bool), axis=1).view(np.int64).ravel()


def within(x: str, y: str) -> bool:
    """Whether two lines are no more edits apart than the shorter one allows.

    Bit t of ``reach[e]`` says that, with e edits, the part of ``y`` read so far can end as many
    places from its own position in ``x`` as t lies from the middle of the band.
    """
    most = edits_allowed(min(len(x), len(y)))
    if abs(len(x) - len(y)) > most:
        return False
    start, end = 0, 0
    while start < min(len(x), len(y)) and x[start] == y[start]:
        start += 1
    while end < min(len(x), len(y)) - start and x[-1 - end] == y[-1 - end]:
        end += 1
    x, y = x[start : len(x) - end], y[start : len(y) - end]
    band = 2 * most + 1
    padded = [None] * most + list(x) + [None] * band
    reach = [((2 << e) - 1) << most for e in range(most + 1)]
    for j, c in enumerate(y):
        same = sum(1 << t for t, d in enumerate(padded[j : j + band]) if d == c)
        new = [reach[0] & same]
        for e in range(1, most + 1):
            changed, added, left_out = reach[e - 1], reach[e - 1] >> 1, new[e - 1] << 1
            new.append((reach[e] & same | changed | added | left_out) & (1 << band) - 1)
        if not new[most]:
            return False
        reach = new
    return bool(reach[most] >> (len(x) - len(y) + most) & 1)


def _lines(batches):
    """The lines of each text; one without any gives a row whose line is null, with its id as key."""
    for batch in sliced(batches):
        ids, numbers, keys = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found = [(number, line_key(line)) for number, line in enumerate((text or "").split("\n")) if line.strip()]
            for number, key in found or [(None, doc_id)]:
                ids.append(doc_id)
                numbers.append(number)
                keys.append(key)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(keys, pa.int64())], ["doc_id", "line", "key"])


def _signed(keys_of, names):
    def run(batches):
        for batch in sliced(batches):
            lines = list({x for t in batch.column("text").to_pylist() for x in (t or "").split("\n") if edits_allowed(len(x)) and x.strip()})
            found = [keys_of(line) for line in lines]
            counts = [len(keys) for keys in found]
            parts = np.fromiter(chain.from_iterable(found), np.int64, sum(counts))
            keys = np.repeat(np.array([line_key(line) for line in lines], np.int64), counts)
            pairs = np.repeat(pair_parities(lines), counts)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (parts, keys, pairs)], names)

    return run


def _texts(batches):
    for batch in sliced(batches):
        seen = {x for t in batch.column("text").to_pylist() for x in (t or "").split("\n") if edits_allowed(len(x))}
        yield pa.RecordBatch.from_arrays([pa.array(map(line_key, seen), pa.int64()), pa.array(seen, pa.string())], ["key", "text"])


def _close(batches):
    for batch in batches:
        keep = [within(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, n_lines, repeated, linked) for each document of ``documents(doc_id, text)``.

    ``linked`` has every line that equals another or is at most EDITS edits from it, with
    EDIT_LENGTH characters of the shorter line for each edit: its number
    (from 0), ``first_doc`` and ``first_line``, which name the first line of its class, and
    ``links``, the number of such other lines. Lines are of one class if a chain of links joins
    them; order is by doc_id, then line. ``repeated`` lists the numbers of linked lines that are
    not the first of their class. Blank lines are not counted. Null and empty texts have no
    lines. Rows without an id give no row. Repeated ids are one document.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    listed = texts.mapInArrow(_signed(listed_keys, ["part", "b", "y"]), "part long, b long, y long").distinct()
    sought = texts.mapInArrow(_signed(sought_keys, ["part", "a", "x"]), "part long, a long, x long")
    changed = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    # The high bits of ``part`` are the length of the shorter line.
    edits = F.least(F.lit(EDITS), F.floor(F.shiftright("part", 40) / EDIT_LENGTH))
    pairs = sought.join(listed, "part").where("a <> b").where(changed <= 4 * edits)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().checkpoint()
    known = texts.mapInArrow(_texts, "key long, text string").join(near(wanted), "key", "left_semi").distinct()
    known = known.checkpoint()
    compared = pairs.join(known.select(F.col("key").alias("a"), F.col("text").alias("x")), "a").join(
        known.select(F.col("key").alias("b"), F.col("text").alias("y")), "b"
    )
    links = compared.select("a", "b", "x", "y").mapInArrow(_close, "a long, b long").checkpoint()
    classes = connected_components(links, "a", "b").withColumnRenamed("id", "key")
    lines = texts.mapInArrow(_lines, "doc_id long, line int, key long").checkpoint()
    # Equal lines are one row here; those that have no partner are left out.
    known = lines.where("line is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "line")).alias("first"))
    known = known.join(classes, "key", "left").where("n > 1 or component_id is not null")
    known = known.select("key", "n", "first", F.coalesce("component_id", "key").alias("class")).checkpoint()
    both = links.unionAll(links.select("b", "a")).toDF("key", "other")
    close = both.join(known.select(F.col("key").alias("other"), "n"), "other").groupBy("key").agg(F.sum("n").alias("close"))
    first = known.groupBy("class").agg(F.min("first").alias("first"))
    partners = known.drop("first").join(first, "class").join(close, "key", "left")
    partners = partners.select("key", "first", (F.col("n") - 1 + F.coalesce("close", F.lit(0))).alias("links")).checkpoint()
    has_partner = F.col("line").isNotNull() & F.col("links").isNotNull()
    again = F.when(has_partner & (F.struct("doc_id", "line") != F.col("first")), F.col("line"))
    linked = F.struct("line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"), "links")
    return lines.join(near(partners), "key", "left").groupBy("doc_id").agg(
        F.count("line").alias("n_lines"),
        F.array_sort(F.collect_list(again)).alias("repeated"),
        F.array_sort(F.collect_list(F.when(has_partner, linked))).alias("linked"),
    )
