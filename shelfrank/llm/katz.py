"""Katz back-off scores: how likely each text is under word pairs counted in a corpus.

All neighbouring words are counted as pairs. A pair seen at most five times is discounted by
Good-Turing; what the seen pairs of a context leaves goes to all other words in proportion to
their own probability, with a weight that makes every context's probabilities add up to one.
A word's own probability is add-one smoothed, which leaves a share for unknown words.

No task holds the tables. They are cut into parts by hash, more of them for a larger corpus,
and a part is stored as a row of packed arrays. A pair lies in the part of its second word, so
that the word's own count is known there; the pairs of common words are spread over all parts.
Texts are dealt into blocks by id and travel compressed, those with neighbouring ids together.
Each block asks every part for the distinct words and pairs it holds, and the answers meet its
texts in one co-grouped task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.text import mix, sliced, word_hashes
from shelfrank.workspace import checkpoint_root, fresh_dir

#: The pairs of words with at least this share of the tokens are spread; there are at most 1 / SHARE.
SHARE = 1e-5
#: Pairs seen more often are not discounted.
RELIABLE = 5
BLOCK_DOCUMENTS = 4096
#: Documents whose ids differ only in so many low bits share a block.
NEAR_BITS = 6
#: Low bits that pairs' hashes do without. A part holds some 2**20 pairs, so an unseen pair is
#: taken for one of them once in 2**36 times.
SPARED_BITS = np.uint64(8)
#: Tokens of the corpus for each part of the tables.
PART_TOKENS = 1 << 20
#: Text whose tokens a task looks up at a time.
SLICE_BYTES = 1 << 20
END = np.uint64(1)
WORD, PAIR = 1, 2
#: What is known of a word: its count, the sum of count + 1 over the words seen after it, and
#: how many of its pairs were seen once, twice and so on.
CONTEXT = np.dtype([("count", "i8"), ("after", "i8"), ("seen", "i8", RELIABLE + 1)])
ANSWER = np.dtype([("count", "i8"), ("weight", "f4")])
TABLE = "kind int, part long, keys binary, data binary"
TEXTS = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])


@dataclass
class KatzModel:
    """Totals, the folder of the tables and their number of parts, common words, and what discounts leave."""

    folder: str
    tokens: int
    words: int
    parts: int
    common: np.ndarray
    left: np.ndarray

    @property
    def norm(self) -> float:
        return float(self.tokens + self.words + 1)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's offsets."""
    words, offsets = word_hashes(column)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after an end."""
    return np.concatenate([[END], tokens[:-1]])


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word) >> SPARED_BITS


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _pair_parts(pair: np.ndarray, word: np.ndarray, common: np.ndarray, parts: int) -> np.ndarray:
    return np.where(_find(common, word)[1], pair, word) % np.uint64(parts)


def _dealt(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, in order, and the places of its rows."""
    order = np.argsort(part, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(places):
            yield int(part[places[0]]), places


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array; the first bytes of all values come first, then the second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences, which are smaller."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return _unpack(data, np.uint64).cumsum(dtype=np.uint64)


def _all(column: pa.ChunkedArray, unpack, *kind) -> np.ndarray:
    return np.concatenate([unpack(x.as_py(), *kind) for x in column])


def _rows(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.binary() if name in ("keys", "data") else pa.int32() if name == "kind" else pa.int64() for name in names]
    return pa.table([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names)


def _word_counts(batches):
    for batch in sliced(batches):
        found, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])


PAIR_COUNT = np.dtype([("context", "u8"), ("n", "i8")])


def _pair_counts(shared, parts: int):
    """Count the pairs of each slice of text and pack them by part, sorted by their second word."""

    def run(batches):
        common = shared.value[0]
        for batch in sliced(batches):
            word = _tokens(batch.column("text"))[0]
            context = _contexts(word)
            pair, first, n = np.unique(_pair_keys(context, word), return_index=True, return_counts=True)
            first, n = first[order := np.argsort(word[first])], n[order]
            counts = np.empty(len(n), PAIR_COUNT)
            counts["context"], counts["n"], word = context[first], n, word[first]
            part = _pair_parts(pair[order], word, common, parts)
            rows = [(p, _pack_keys(word[at]), _pack(counts[at])) for p, at in _dealt(part)]
            yield from _rows(rows, ["part", "keys", "data"]).to_batches()

    return run


def _merged(shared, parts: int):
    """Add up the pairs of a part; returns its table of pairs and what it knows of contexts, by their part."""

    def run(table: pa.Table) -> pa.Table:
        common, counts = shared.value
        word, found = _all(table.column("keys"), _unpack_keys), _all(table.column("data"), _unpack, PAIR_COUNT)
        pair, first, at = np.unique(_pair_keys(found["context"], word), return_index=True, return_inverse=True)
        n = np.bincount(at, found["n"]).astype(np.int64)
        word, context = word[first], found["context"][first]
        # All pairs of a word that is not common are here, and each of its tokens ends one.
        words, at = np.unique(word, return_inverse=True)
        own = np.bincount(at, n).astype(np.int64)
        place, known = _find(common, words)
        own[known] = counts[place[known]]
        own = own[at]
        contexts, at = np.unique(context, return_inverse=True)
        data = np.empty(len(contexts), CONTEXT)
        data["count"], data["after"] = np.bincount(at, n), np.bincount(at, own + 1)
        for r in range(RELIABLE + 1):
            data["seen"][:, r] = np.bincount(at, n == r + 1)
        rows = [(WORD, p, _pack_keys(contexts[i]), _pack(data[i])) for p, i in _dealt(contexts % np.uint64(parts))]
        rows.append((PAIR, table.column("part")[0].as_py(), _pack_keys(pair), _pack(n)))
        return _rows(rows, ["kind", "part", "keys", "data"])

    return run


def _summed(table: pa.Table) -> pa.Table:
    """Add up what the parts know of the same contexts."""
    keys, at = np.unique(_all(table.column("keys"), _unpack_keys), return_inverse=True)
    found, data = _all(table.column("data"), _unpack, CONTEXT), np.empty(len(keys), CONTEXT)
    data["count"], data["after"] = np.bincount(at, found["count"]), np.bincount(at, found["after"])
    for r in range(RELIABLE + 1):
        data["seen"][:, r] = np.bincount(at, found["seen"][:, r])
    rows = _rows([(WORD, table.column("part")[0].as_py(), _pack_keys(keys), _pack(data))], ["kind", "part", "keys", "data"])
    return rows.append_column("seen", pa.array([data["seen"].sum(axis=0).tolist()], pa.list_(pa.int64())))


def discounts(seen: dict[int, int]) -> dict[int, float]:
    """Katz's discount for each count up to RELIABLE, from the number of pairs seen that often.

    Where these numbers give no discount between 0 and 1, as in tiny corpora, it is r / (r + 1).
    """
    n = lambda r: seen.get(r, 0)
    last = (RELIABLE + 1) * n(RELIABLE + 1) / n(1) if n(1) else 1.0
    out = {}
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * n(r + 1) / (r * n(r)) if n(r) else 0.0
        d = (turing - last) / (1 - last) if last < 1 else 0.0
        out[r] = d if 0 < d < 1 else r / (r + 1)
    return out


def fit(documents: DataFrame) -> KatzModel:
    """Count ``documents(text)`` and store the model's tables in the shared folder.

    Null texts count as empty ones. An empty table gives a model that knows no word.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    folder, texts = fresh_dir(spark, "katz"), documents.select("text")

    words = texts.mapInArrow(_word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = words.agg(F.sum("n"), F.count("key")).first()
    total = int(total or 0)
    rows = words.where(F.col("n") >= total * SHARE).toPandas()
    common, counts = rows["key"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(common)
    shared, parts = spark.sparkContext.broadcast((common[order], counts[order])), 1 + total // PART_TOKENS

    pairs = texts.mapInArrow(_pair_counts(shared, parts), "part long, keys binary, data binary")
    pairs.groupBy("part").applyInArrow(_merged(shared, parts), TABLE).write.partitionBy("kind").parquet(f"{folder}/pairs")
    contexts = spark.read.schema(TABLE).parquet(f"{folder}/pairs").where(F.col("kind") == WORD)
    contexts.groupBy("part").applyInArrow(_summed, f"{TABLE}, seen array<long>").write.parquet(f"{folder}/words")
    seen = spark.read.schema("seen array<long>").parquet(f"{folder}/words").select(F.posexplode("seen").alias("r", "n"))
    cut = discounts({r["r"] + 1: r["n"] for r in seen.groupBy("r").agg(F.sum("n").alias("n")).collect()})
    return KatzModel(folder, total, int(distinct), parts, common[order], np.array([0.0] + [r * cut[r] for r in sorted(cut)]))


def _left(n: np.ndarray, model: KatzModel) -> np.ndarray:
    """Counts of pairs after the discount."""
    return np.where(n <= RELIABLE, model.left[np.minimum(n, RELIABLE)], n)


def _packed(batches):
    """The texts of each block in a slice, compressed into one row."""
    for batch in sliced(batches):
        texts = pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) for f in TEXTS], schema=TEXTS)
        dealt = list(_dealt(batch.column("block").to_numpy()))
        packed = [_pack(np.frombuffer(texts.take(pa.array(at)).serialize(), np.uint8)) for _, at in dealt]
        yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in dealt], pa.int64()), pa.array(packed, pa.binary())], ["block", "texts"])


def _unpacked(rows: pa.Table) -> pa.Table:
    return pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(_unpack(x.as_py(), np.uint8)), TEXTS) for x in rows.column("texts")], TEXTS)


def _wanted(texts: pa.Table, model: KatzModel) -> list[tuple[int, np.ndarray, list[tuple[int, np.ndarray]]]]:
    """The distinct words and pairs of a block, sorted, and their places by part."""
    words, pairs, parts = [], [], []
    for batch in sliced(texts.to_batches(), size=SLICE_BYTES):
        tokens = _tokens(batch.column("text"))[0]
        pair, first = np.unique(_pair_keys(_contexts(tokens), tokens), return_index=True)
        words.append(np.unique(tokens))
        pairs.append(pair)
        parts.append(_pair_parts(pair, tokens[first], model.common, model.parts))
    words = np.unique(np.concatenate(words))
    pairs, first = np.unique(np.concatenate(pairs), return_index=True)
    parts = np.concatenate(parts)[first]
    return [(WORD, words, list(_dealt(words % np.uint64(model.parts)))), (PAIR, pairs, list(_dealt(parts)))]


def _asked(shared):
    def run(packed: pa.Table) -> pa.Table:
        block = packed.column("block")[0].as_py()
        wanted = _wanted(_unpacked(packed), shared.value)
        rows = [(block, kind, p, _pack_keys(keys[at])) for kind, keys, dealt in wanted for p, at in dealt]
        return _rows(rows, ["block", "kind", "part", "keys"])

    return run


def _looked_up(shared):
    """Answer what all blocks ask of one part."""

    def run(asked: pa.Table, tables: pa.Table) -> pa.Table:
        model: KatzModel = shared.value
        held = {kind: (np.empty(0, np.uint64), np.empty(0, ANSWER if kind == WORD else np.int64)) for kind in (WORD, PAIR)}
        for row in tables.to_pylist():
            data = _unpack(row["data"], CONTEXT if row["kind"] == WORD else np.int64)
            if row["kind"] == WORD:
                known, data = data, np.empty(len(data), ANSWER)
                spent = known["count"] - known["seen"][:, :RELIABLE] @ (np.arange(1, RELIABLE + 1) - model.left[1:])
                # One more than its count divides a context, so that something is always left to back off with.
                data["count"] = known["count"]
                data["weight"] = np.log10((1 - spent / (known["count"] + 1)) / ((model.norm - known["after"]) / model.norm))
            held[row["kind"]] = _unpack_keys(row["keys"]), data
        rows = []
        for block, kind, part, wanted in zip(*(asked.column(x) for x in ("block", "kind", "part", "keys"))):
            keys, data = held[kind.as_py()]
            at, known = _find(keys, _unpack_keys(wanted.as_py()))
            answer = np.zeros(len(at), data.dtype)
            answer[known] = data[at[known]]
            rows.append((block.as_py(), kind.as_py(), part.as_py(), _pack(answer)))
        return _rows(rows, ["block", "kind", "part", "data"])

    return run


def _answered(shared):
    def run(packed: pa.Table, answers: pa.Table) -> pa.Table:
        model: KatzModel = shared.value
        texts = _unpacked(packed)
        given = {(r["kind"], r["part"]): r["data"] for r in answers.to_pylist()}
        (_, words, word_parts), (_, pairs, pair_parts) = _wanted(texts, model)
        about, times = np.empty(len(words), ANSWER), np.empty(len(pairs), np.int64)
        for kind, values, dealt in ((WORD, about, word_parts), (PAIR, times, pair_parts)):
            for part, at in dealt:
                values[at] = _unpack(given[kind, part], values.dtype)
        out = []
        for batch in sliced(texts.to_batches(), size=SLICE_BYTES):
            tokens, offsets = _tokens(batch.column("text"))
            word = about[np.searchsorted(words, tokens)]
            context = about[np.searchsorted(words, _contexts(tokens))]
            n = times[np.searchsorted(pairs, _pair_keys(_contexts(tokens), tokens))]
            own = np.log10((word["count"] + 1) / model.norm)
            higher = np.log10(np.where(n > 0, _left(n, model), 1) / (context["count"] + 1))
            full = np.where(n > 0, higher, own + context["weight"])
            sums = [np.add.reduceat(x, offsets[:-1]) for x in ((word["count"] > 0).astype(np.int64), own, full)]
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), *(pa.array(x) for x in sums)]
            out.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]))
        kinds = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
        return pa.Table.from_batches(out, pa.schema(kinds))

    return run


def score(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Log10 probabilities of every row of ``documents(doc_id, text)``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    base_score (words on their own) and score (with back-off from pairs). A null or empty
    text is a lone end.
    """
    spark = documents.sparkSession
    blocks = 1 + documents.count() // BLOCK_DOCUMENTS
    shared = spark.sparkContext.broadcast(model)
    block = F.pmod(F.xxhash64(F.shiftright("doc_id", NEAR_BITS)), F.lit(blocks)).alias("block")
    texts = documents.select("doc_id", "text", block).mapInArrow(_packed, "block long, texts binary")
    asked = texts.groupBy("block").applyInArrow(_asked(shared), "block long, kind int, part long, keys binary")
    words = spark.read.schema(TABLE).parquet(f"{model.folder}/words")
    pairs = spark.read.schema(TABLE).parquet(f"{model.folder}/pairs").where(F.col("kind") == PAIR)
    tables = words.unionByName(pairs)
    answers = asked.groupBy("part").cogroup(tables.groupBy("part")).applyInArrow(
        _looked_up(shared), "block long, kind int, part long, data binary"
    )
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _answered(shared), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
