"""Token ids in flat binary files that readers map into memory.

Documents are range-partitioned and sorted by id. Each task encodes its documents and
writes one shard: ``<name>.tokens`` (unsigned 16-bit ids, 32-bit where the vocabulary needs
it), ``<name>.offsets`` (64-bit document offsets inside the shard, one more than documents)
and ``<name>.docs`` (64-bit document ids), all little-endian. ``index.json`` lists the shards
in order with their base, the number of ids before them, from a running sum over shards.

A task writes files named by its attempt and reports them when they are complete; the index
names only reported files. Lost executors and repeated tasks therefore cannot damage a
data set, though files of abandoned attempts may stay beside it.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import ChainMap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.text import sliced

#: Words whose ids a Python worker remembers, at about 200 bytes each, also after the job. The first
#: ones met stay; they hold the frequent words.
REMEMBERED = 500_000
PUNCTUATION = b".,;:!?&%$*#"
NO_ID = -(1 << 63)


def _place(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if "://" not in folder and folder.startswith("file:"):
        folder = folder[5:]
    return pyarrow.fs.FileSystem.from_uri(folder)


class WordEncoder:
    """Encodes texts by their words, each distinct word once.

    Right for tokenizers that ignore case, drop white space, and split at it and before
    punctuation: there, the ids of a text are those of its parts one after the other.
    """

    def __init__(self, tokenizer, dtype):
        self.tokenizer, self.dtype, self.known = tokenizer, dtype, {}

    @staticmethod
    def stem(word: bytes) -> bytes:
        """The word without punctuation after its last letter or digit; words with markup stay as they are."""
        if b"<" in word:
            return word
        stem = word.lower().rstrip(PUNCTUATION)
        return stem if stem[-1:].isalnum() or stem.decode()[-1:].isalnum() else word

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        words = list(set().union(*split))
        stems = [self.stem(w) for w in words]
        tails = [w[len(s) :] for w, s in zip(words, stems)]
        new = list({*stems, *tails}.difference(self.known))
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        ids = {w: array(self.dtype.char, e.ids).tobytes() for w, e in zip(new, encoded)}
        if len(self.known) < REMEMBERED:
            self.known.update(ids)
        parts = ChainMap(ids, self.known) if len(self.known) >= REMEMBERED else self.known
        found = {w: parts[s] + parts[t] for w, s, t in zip(words, stems, tails)}
        return [b"".join(map(found.__getitem__, text)) for text in split]


class TextEncoder:
    """Encodes whole texts, for any tokenizer."""

    def __init__(self, tokenizer, dtype):
        self.tokenizer, self.dtype = tokenizer, dtype

    def encode(self, texts: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]


def _pieces(column: pa.Array, size: int = 1 << 22) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column as bytes, in groups of about ``size`` bytes."""
    group, held, first = [], 0, 0
    for i, text in enumerate(column):
        text = text.as_buffer().to_pybytes() if text.is_valid else b""
        group.append(text)
        held += len(text)
        if held >= size:
            yield first, group
            group, held, first = [], 0, i + 1
    if group:
        yield first, group


_ENCODERS: dict[tuple, object] = {}


def _write_shard(folder: str, tokenizer, end_id: int | None, by_word: bool):
    def run(batches):
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer.value)
        dtype = np.dtype("<u2" if max(model.get_vocab_size(), (end_id or 0) + 1) <= 1 << 16 else "<u4")
        kind = WordEncoder if by_word else TextEncoder
        # A worker serves many tasks: keep what it has learned about this tokenizer.
        encoder = _ENCODERS.setdefault((hash(tokenizer.value), kind), kind(model, dtype))
        end = b"" if end_id is None else np.array([end_id], dtype).tobytes()
        task = TaskContext.get()
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        store, path = _place(folder)
        ids, lengths = [], []
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in sliced(batches):
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
                for _, texts in _pieces(batch.column("text")):
                    for encoded in encoder.encode(texts):
                        out.write(encoded + end)
                        lengths.append((len(encoded) + len(end)) // dtype.itemsize)
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<i8")
        for kind, values in (("offsets", offsets), ("docs", np.concatenate([*ids, np.empty(0, np.int64)]).astype("<i8"))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        columns = [[task.partitionId()], [name], [len(lengths)], [int(offsets[-1])], [dtype.str]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "name", "documents", "tokens", "dtype"])

    return run


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None, by_word: bool = False
) -> dict:
    """Encode ``documents(doc_id, text)`` into token files in ``folder``; returns the index.

    ``folder`` must be empty or new, and reachable by every executor. ``tokenizer_file`` is a
    ``tokenizers`` JSON file on the driver; ``end_id`` is appended to every document, and
    ``by_word`` turns on the faster way that ``WordEncoder`` describes. Null texts are
    empty documents. Rows that share an id are all written, ordered by text. A null id is
    stored as the smallest 64-bit integer. An empty table gives an index without tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = documents.sparkSession.sparkContext.broadcast(source.read())
    store, path = _place(folder)
    store.create_dir(path, recursive=True)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(
        _write_shard(folder, tokenizer, end_id, by_word), "part long, name string, documents long, tokens long, dtype string"
    ).collect()
    index, base = {"dtype": "<u2", "shards": []}, 0
    for shard in sorted(shards, key=lambda s: s["part"]):
        index["dtype"] = shard["dtype"]
        index["shards"].append({"name": shard["name"], "documents": shard["documents"], "tokens": shard["tokens"], "base": base})
        base += shard["tokens"]
    with store.open_output_stream(f"{path}/index.json") as out:
        out.write(json.dumps(index).encode())
    return index


class Shard:
    """One shard, mapped into memory where the folder is a local path."""

    def __init__(self, folder: str, name: str, dtype: str):
        store, path = _place(folder)
        self.tokens, self.offsets, self.docs = (
            self._read(store, f"{path}/{name}.{kind}", kind_of)
            for kind, kind_of in (("tokens", dtype), ("offsets", "<i8"), ("docs", "<i8"))
        )

    @staticmethod
    def _read(store, path: str, dtype: str) -> np.ndarray:
        if isinstance(store, pyarrow.fs.LocalFileSystem):
            with pa.memory_map(path) as source:
                return np.frombuffer(source.read_buffer(), dtype)
        with store.open_input_file(path) as source:
            return np.frombuffer(source.read_buffer(), dtype)

    def __len__(self) -> int:
        return len(self.docs)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[self.offsets[i] : self.offsets[i + 1]]


def read_index(folder: str) -> dict:
    store, path = _place(folder)
    with store.open_input_file(f"{path}/index.json") as source:
        return json.loads(source.read())


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids before the document over all shards; the checksum is over the
    ids as little-endian unsigned 32-bit integers.
    """
    index = read_index(folder)
    dtype = index["dtype"]

    def run(batches):
        for batch in batches:
            for name, base in zip(batch.column("name").to_pylist(), batch.column("base").to_pylist()):
                shard = Shard(folder, name, dtype)
                sums = [zlib.crc32(shard[i].astype("<u4").tobytes()) for i in range(len(shard))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.docs, mask=shard.docs == NO_ID),
                        pa.array(shard.offsets[:-1] + base),
                        pa.array(np.diff(shard.offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    rows = [(s["name"], s["base"]) for s in index["shards"] if s["documents"]]
    shards = spark.createDataFrame(rows, "name string, base long").repartition(max(1, len(rows)))
    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
