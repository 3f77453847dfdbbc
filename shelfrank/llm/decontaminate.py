"""Find benchmark items inside documents by edit distance over words.

Items and item-sized windows of every document go through the same random walk (the CGK
embedding), after which a few edits change few positions. Samples of those positions are
hash keys; a window that shares a key with an item of its length is compared with it
exactly. Rounds of new walks and samples are added until edited copies of the items are
found with the target recall. Where MOST_ROUNDS do not reach it, as for items of over a
hundred words, the windows still left are compared with every item of their length.

Only windows that could match are embedded. An item cut into one segment more than the
edits allowed keeps a segment whole, and each edit removes at most two word pairs; both
tests lose nothing. Items are broadcast in blocks of a bounded size, each compared with
all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.text import ALPHANUMERIC, mix, sliced, word_hashes
from shelfrank.workspace import checkpoint_root

#: One edit is allowed for this many words of an item.
WORDS_PER_EDIT = 5
#: Items with fewer words are too short for edits, and match only word for word.
LEAST_WORDS = 8
TARGET_RECALL = 0.98
SAMPLED = 4
SAMPLES = 8
MOST_ROUNDS = 24
#: Words of the items broadcast together (8 bytes each).
BLOCK_WORDS = 500_000
SLOT_BITS = 20


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * np.uint64(2 * k * k + 6 * k + 3)
    return runs * np.uint64(0x9E3779B97F4A7C15)


def _slots(words: np.ndarray, size: int) -> np.ndarray:
    """A table slot for each run of ``size`` words."""
    return (_runs(words, size) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class _Round:
    """One random walk and its position samples for windows of one length."""

    def __init__(self, length: int, seed: int):
        random = np.random.RandomState((length * 1009 + seed) % (1 << 32))
        self.length = length
        self.steps = random.randint(1, 1 << 62, 3 * length).astype(np.uint64)
        self.samples: dict[int, list[int]] = {}
        for sample in range(SAMPLES):
            for at in random.choice(2 * length, SAMPLED, replace=False):
                self.samples.setdefault(int(at), []).append(sample)
        self.last = max(self.samples) + 1

    def keys(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """SAMPLES keys for each window ``words[start : min(start + length, end)]``."""
        keys = np.zeros((len(starts), SAMPLES), np.uint64)
        at = starts.copy()
        stop = np.minimum(starts + self.length, ends)
        for step in range(self.last):
            inside = at < stop
            symbol = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            for sample in self.samples.get(step, ()):
                keys[:, sample] = mix(keys[:, sample] + symbol + np.uint64(1))
            at += inside & (mix(symbol ^ self.steps[step]) & np.uint64(1)).astype(bool)
        return keys + np.arange(SAMPLES, dtype=np.uint64)


class Items:
    """The search structure over one block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[np.ndarray]):
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, t in zip(ids, texts):
            if 0 < len(t) < LEAST_WORDS:
                self.short.setdefault(len(t), {}).setdefault(int(_runs(t, len(t))[0]), []).append(i)
        kept = [i for i, t in enumerate(texts) if len(t) >= LEAST_WORDS]
        self.ids = [ids[i] for i in kept]
        self.texts = [texts[i] for i in kept]
        self.by_length: dict[int, list[int]] = {}
        for i, t in enumerate(self.texts):
            self.by_length.setdefault(len(t), []).append(i)
        # Each slot says, one bit per length (several share a bit beyond 64), where a run occurs.
        self.bit = {m: np.uint64(k % 64) for k, m in enumerate(sorted(self.by_length))}
        self.runs = {size: np.zeros(1 << SLOT_BITS, np.uint64) for size in (2, 3, 4)}
        for t in self.texts:
            m, edits = len(t), len(t) // WORDS_PER_EDIT
            size = m // (edits + 1)
            segments = np.arange(edits + 1) * m // (edits + 1)
            self.runs[2][_slots(t, 2)] |= np.uint64(1) << self.bit[m]
            self.runs[size][_slots(t, size)[segments]] |= np.uint64(1) << self.bit[m]
        self.below_target: set[int] = set()
        self.rounds = {m: self._rounds(m, members) for m, members in sorted(self.by_length.items())}
        self.alike = {m: self._alike(m) for m in self.rounds}

    def _alike(self, length: int) -> bool:
        """Whether different items of this length share a key, so that one place can match both."""
        for _, keys, owner in self.rounds[length]:
            if ((keys[1:] == keys[:-1]) & (owner[1:] != owner[:-1])).any():
                return True
        return False

    def _rounds(self, length: int, members: list[int]) -> list[tuple[_Round, np.ndarray, np.ndarray]]:
        """Rounds until edited copies of these items are found often enough."""
        random = np.random.RandomState(length)
        size = length + length // WORDS_PER_EDIT
        copies, of = [], []
        for k in range(max(len(members), 200)):
            item = members[k % len(members)]
            copies.append(_edited(self.texts[item], length // WORDS_PER_EDIT, size, random))
            of.append(item)
        edited, starts = np.concatenate(copies), np.arange(len(copies)) * size
        of, found, rounds = np.array(of), np.zeros(len(copies), bool), []
        flat = np.concatenate([self.texts[i] for i in members])
        at = np.arange(len(members)) * length
        while found.mean() < TARGET_RECALL and len(rounds) < MOST_ROUNDS:
            walk = _Round(length, len(rounds))
            keys = walk.keys(flat, at, at + length).ravel()
            owner = np.repeat(np.array(members), SAMPLES)
            order = np.argsort(keys, kind="stable")
            rounds.append((walk, keys[order], owner[order]))
            for window, item in _matches(rounds[-1], edited, starts, starts + size):
                found[window] |= of[window] == item
        if found.mean() < TARGET_RECALL:
            self.below_target.add(length)
        return rounds


def _edited(words: np.ndarray, edits: int, size: int, random) -> np.ndarray:
    """A copy with random substitutions, insertions and deletions, followed by other words."""
    out = words.tolist()
    for _ in range(edits):
        at, kind = random.randint(len(out)), random.randint(3)
        new = [int(random.randint(1, 1 << 62))] if kind < 2 else []
        out[at : at + (kind != 1)] = new
    out += random.randint(1, 1 << 62, size).tolist()
    return np.array(out[:size], np.uint64)


def _matches(entry, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """(window, item) for each key that a window shares with an item; every owner of a key counts."""
    walk, table, owner = entry
    keys = walk.keys(words, starts, ends)
    lo, hi = np.searchsorted(table, keys, "left"), np.searchsorted(table, keys, "right")
    hits = set()
    for window, sample in zip(*np.nonzero(hi > lo)):
        hits.update((int(window), int(i)) for i in owner[lo[window, sample] : hi[window, sample]])
    return sorted(hits)


def edits_inside(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest edits between ``item`` and any run inside ``words``, and where that run ends.

    Bit-parallel: one column of the edit matrix is two integers of vertical steps.
    """
    m = len(item)
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for j, w in enumerate(words.tolist()):
        match = places.get(w, 0)
        carry = (((match & up) + up) ^ up) | match
        more = down | ~(carry | up) & full
        less = up & carry
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        vertical = match | down
        up = less | ~(vertical | more) & full
        down = more & vertical
        if score < best:
            best, end = score, j + 1
    return best, end


def _find(shared):
    def run(batches):
        items: Items = shared.value
        for batch in sliced(batches):
            words, offsets = word_hashes(batch.column("text"), ALPHANUMERIC)
            rows = []
            if items.texts and len(words):
                seeds = {}
                for size in (3, 4):
                    lengths = items.runs[size][_slots(words, size)]
                    at = np.flatnonzero(lengths)
                    seeds[size] = at, lengths[at]
                pairs = np.append(items.runs[2][_slots(words, 2)], np.uint64(0))
                for m in items.rounds:
                    rows += _of_length(items, m, words, offsets, seeds, pairs)
            ids = batch.column("doc_id")
            found = [(ids[d].as_py(), items.ids[i], int(s), int(e), int(n)) for d, i, s, e, n in rows]
            found += [(ids[d].as_py(), i, s, e, 0) for d, i, s, e in _word_for_word(items, words, offsets)]
            columns = list(zip(*found)) if found else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "first_word", "end_word", "edits"]
            )

    return run


def _word_for_word(items: Items, words, offsets) -> list[tuple[int, int, int, int]]:
    """(document, item id, first word, end word) wherever a short item stands unchanged."""
    rows = []
    for m, known in items.short.items():
        runs = _runs(words, m)
        at = np.flatnonzero(np.isin(runs, np.fromiter(known, np.uint64, len(known))))
        docs = np.searchsorted(offsets, at, "right") - 1
        inside = at + m <= offsets[docs + 1]
        for start, doc in zip(at[inside].tolist(), docs[inside].tolist()):
            first = start - int(offsets[doc])
            rows += [(doc, item, first, first + m) for item in known[int(runs[start])]]
    return rows


def _starts(items: Items, m: int, offsets, seeds, pairs) -> np.ndarray:
    """Starts of the windows of ``m`` words that could be within reach of an item."""
    edits = m // WORDS_PER_EDIT
    at, lengths = seeds[m // (edits + 1)]
    at = at[(lengths >> items.bit[m] & np.uint64(1)).astype(bool)]
    if not len(at):
        return at
    docs = np.searchsorted(offsets, at, "right") - 1
    reach = at[:, None] + np.arange(-m - edits, edits + 1)
    starts = np.unique(reach[(reach >= offsets[docs][:, None]) & (reach < offsets[docs + 1][:, None])])
    # Count known pairs over the stretches around the seeds only.
    stretch = np.unique(np.minimum(starts[:, None] + np.array([0, m + edits - 1]), len(pairs)))
    near = np.zeros(len(stretch), np.int64)
    known = np.add.reduceat(
        np.append(pairs >> items.bit[m] & np.uint64(1), np.uint64(0)).astype(np.int32), stretch
    )
    near[1:] = known.cumsum()[:-1]
    count = near[np.searchsorted(stretch, np.minimum(starts + m + edits - 1, len(pairs)))] - near[np.searchsorted(stretch, starts)]
    return starts[count >= m - 1 - 2 * edits]


def _of_length(items: Items, m: int, words, offsets, seeds, pairs) -> list[tuple]:
    starts, edits, rows = _starts(items, m, offsets, seeds, pairs), m // WORDS_PER_EDIT, {}
    tried: set[tuple[int, int]] = set()

    def compare(start: int, doc: int, item: int) -> tuple[int, int] | None:
        """Note the place where the item stands near ``start``, if it does, and return it."""
        tried.add((start, item))
        lo, hi = max(offsets[doc], start - edits), min(offsets[doc + 1], start + m + 2 * edits)
        if edits_inside(items.texts[item], words[lo:hi])[0] > edits:
            return None
        # The window may have cut the copy: place it within a wider stretch.
        lo, hi = max(offsets[doc], start - m), min(offsets[doc + 1], start + 2 * m)
        best, end = edits_inside(items.texts[item], words[lo:hi])
        end += lo
        _, size = edits_inside(items.texts[item][::-1], words[lo:end][::-1])
        rows[doc, item, int(end)] = (doc, item, end - size - offsets[doc], end - offsets[doc], best)
        return end - size, end

    for entry in items.rounds[m]:
        if not len(starts):
            break
        docs = np.searchsorted(offsets, starts, "right") - 1
        covered = np.zeros(len(starts), bool)
        for window, item in _matches(entry, words, starts, offsets[docs + 1]):
            start, doc = int(starts[window]), int(docs[window])
            if covered[window] and not items.alike[m] or (start, item) in tried:
                continue
            if place := compare(start, doc, item):
                covered |= (starts > place[0] - m // 2) & (starts < place[1] - m // 2)
        if not items.alike[m]:
            starts = starts[~covered]
    if m in items.below_target:
        last = (-1, 0)
        for start, doc in zip(starts.tolist(), (np.searchsorted(offsets, starts, "right") - 1).tolist()):
            # One comparison also covers the windows that start up to ``edits`` words later.
            if doc != last[0] or start > last[1] + edits:
                last = (doc, start)
                for item in items.by_length[m]:
                    if (start, item) not in tried:
                        compare(start, doc, item)
    return list(rows.values())


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places in ``documents(doc_id, text)`` that copy an item of ``benchmark(item_id, text)``.

    Returns doc_id, item_id, first_word and end_word (words of letters and digits, from 0,
    end exclusive) and edits. A place counts when at most one word in WORDS_PER_EDIT was
    changed, inserted or deleted, and for items below LEAST_WORDS words when none was; case
    and punctuation never matter. Null and empty texts and items without words match nothing,
    repeated items each match, and an empty benchmark gives an empty result.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    words = items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    blocks = 1 + words // (2 * BLOCK_WORDS)
    found = spark.createDataFrame([], "doc_id long, item_id long, first_word long, end_word long, edits int")
    texts = documents.select("doc_id", "text")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        hashes, offsets = word_hashes(pa.array(rows["text"], pa.string()), ALPHANUMERIC)
        known = Items(rows["item_id"].tolist(), [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
        found = found.unionAll(texts.mapInArrow(_find(spark.sparkContext.broadcast(known)), found.schema))
    return found.distinct()
