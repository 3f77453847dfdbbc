"""Convolutional text classifier for toxic documents.

Every word is embedded by hashing: the sum of one vector for the word and one for its
stem (its first bytes), so inflected and compounded forms share what was learned. Filters
that span one, two and three words slide over the whole text, each keeps its largest
response, and a logistic layer turns these into a score between 0 and 1. The network is
trained in NumPy on a bounded sample of labelled documents; scoring runs in Arrow-batched
tasks over every document. Thresholds are calibrated by language on all labelled documents
that the training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.joins import near
from shelfrank.llm.text import ALPHANUMERIC, sliced, word_hashes
from shelfrank.workspace import checkpoint_root

#: Labelled documents that the classifier is trained on, and the longest text among them.
SAMPLE_DOCUMENTS = 6500
SAMPLE_CHARACTERS = 1_000_000
#: Steps of the scores between which thresholds are sought.
SCORE_BINS = 10_000
BUCKETS = 1 << 24
STEM_BYTES = 5
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Words in fewer sampled documents than this keep a zero vector.
LEAST_DOCUMENTS = 5
EPOCHS = 12
BATCH = 32
RATE = 0.1
#: Share of the vocabulary that each training batch does without. Only the strongest word
#: of a text moves a filter, so the others are learned when that one is missing.
DROPOUT = 0.4
#: Documents scored this close to their label change no weight, which saves most of the work.
SETTLED = 0.02
#: Words convolved at a time, which bounds the memory a very long text needs.
PIECE = 1 << 16
#: A language needs so many calibration documents of either class for its own threshold.
LEAST_CALIBRATION = 5


@dataclass
class TextCnn:
    """Weights, and the buckets that have an embedding row."""

    buckets: np.ndarray
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def rows(self) -> np.ndarray:
        """Embedding row by bucket; row 0 is the zero vector of unknown words."""
        rows = np.zeros(BUCKETS, np.uint16)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    def features(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter over a text, and the position it came from.

        ``words`` has two embedding rows per word. Texts shorter than a filter leave its
        response at 0 with position -1.
        """
        best = np.zeros((len(WIDTHS), FILTERS), np.float32)
        where = np.full((len(WIDTHS), FILTERS), -1)
        for lo in range(0, len(words), PIECE):
            part = words[lo : lo + PIECE + max(WIDTHS) - 1]
            response = (self.embedding[part[:, 0]] + self.embedding[part[:, 1]]) @ self.kernel
            column = 0
            for k, width in enumerate(WIDTHS):
                n = len(part) - width + 1
                if n > 0:
                    z = response[:n, column : column + FILTERS].copy()
                    for j in range(1, width):
                        z += response[j : j + n, column + j * FILTERS : column + (j + 1) * FILTERS]
                    at = z.argmax(axis=0)
                    top = z[at, np.arange(FILTERS)] + self.bias[k]
                    better = top > best[k]
                    best[k][better] = top[better]
                    where[k][better] = at[better] + lo
                column += width * FILTERS
        return best.ravel(), where.ravel()

    def score(self, words: np.ndarray) -> float:
        z = float(self.features(words)[0] @ self.out + self.offset[0])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets per word (word and stem), and each text's word offsets."""
    words, offsets, stems = word_hashes(column, ALPHANUMERIC, STEM_BYTES)
    both = np.stack([words, stems * np.uint64(0x9E3779B97F4A7C15)], axis=1) >> np.uint64(40)
    return both.astype(np.int32), offsets


def _hashed(batches):
    for batch in sliced(batches):
        words, offsets = _buckets(batch.column("text"))
        packed = [words[lo:hi].tobytes() for lo, hi in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("toxic"), pa.array(packed, pa.binary())], ["lang", "toxic", "words"]
        )


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> TextCnn:
    """Fit the network to texts given as word and stem buckets, by Adagrad on the log loss."""
    random = np.random.RandomState(seed)
    seen = [np.unique(t) for t in texts]
    buckets, counts = np.unique(np.concatenate([*seen, np.empty(0, np.int32)]), return_counts=True)
    kept = np.flatnonzero(counts >= LEAST_DOCUMENTS)
    kept = kept[np.argsort(-counts[kept], kind="stable")][: (1 << 16) - 2]
    columns = sum(WIDTHS) * FILTERS
    model = TextCnn(
        np.sort(buckets[kept]).astype(np.int64),
        random.normal(0, 0.1, (len(kept) + 1, DIMENSIONS)).astype(np.float32),
        random.normal(0, 0.3, (DIMENSIONS, columns)).astype(np.float32),
        np.zeros((len(WIDTHS), FILTERS), np.float32),
        random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
        np.array([np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))], np.float32),
    )
    model.embedding[0] = 0
    rows = model.rows()
    texts = [rows[t] for t in texts]
    weights = [model.embedding, model.kernel, model.bias, model.out, model.offset]
    history = [np.full(w.shape, 1e-2, np.float32) for w in weights]
    first = np.concatenate([[0], np.cumsum(WIDTHS)[:-1]]) * FILTERS
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            grads = [None] + [np.zeros_like(w) for w in weights[1:]]
            touched, change = [], []
            known = random.random_sample(len(model.embedding)) >= DROPOUT
            for i in order[at : at + BATCH]:
                text = texts[i] * known[texts[i]]
                value, where = model.features(text)
                error = 1 / (1 + np.exp(-np.clip(value @ model.out + model.offset[0], -30, 30))) - labels[i]
                if abs(error) < SETTLED:
                    continue
                grads[3] += error * value
                grads[4] += error
                for f in np.flatnonzero(where >= 0):
                    k, c = divmod(f, FILTERS)
                    back = error * model.out[f]
                    grads[2][k, c] += back
                    for j in range(WIDTHS[k]):
                        column = first[k] + j * FILTERS + c
                        pair = text[where[f] + j]
                        grads[1][:, column] += back * (model.embedding[pair[0]] + model.embedding[pair[1]])
                        touched += [pair[0], pair[1]]
                        change += [back * model.kernel[:, column]] * 2
            for w, h, g in list(zip(weights, history, grads))[1:]:
                g /= BATCH
                h += g * g
                w -= RATE * g / np.sqrt(h)
            if touched:
                unique, group = np.unique(np.array(touched), return_inverse=True)
                g = np.zeros((len(unique), DIMENSIONS), np.float32)
                np.add.at(g, group, np.array(change, np.float32) / BATCH)
                history[0][unique] += g * g
                model.embedding[unique] -= RATE * g / np.sqrt(history[0][unique])
                model.embedding[0] = 0
    return model


def best_threshold(bins: np.ndarray, toxic: np.ndarray, others: np.ndarray) -> float:
    """The cut with the highest F1 between bins of scores, given how many texts of either kind each holds."""
    order = np.argsort(-bins)
    bins, toxic, others = bins[order], toxic[order], others[order]
    k = int((2 * toxic.cumsum() / ((toxic + others).cumsum() + toxic.sum())).argmax())
    below = bins[k + 1] + 1 if k + 1 < len(bins) else 0
    return float(bins[k] + below) / 2 / SCORE_BINS


def _calibrated(documents: DataFrame, labels: DataFrame, model: TextCnn) -> dict[str, float]:
    """Thresholds by language, and under "" that of all languages, from all given labels."""
    place = F.floor(toxicity(F.col("text"), model, documents) * SCORE_BINS).alias("bin")
    scored = documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(near(labels), "doc_id").select("lang", "toxic", place)
    counts = scored.groupBy("lang", "bin").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("others")).checkpoint()
    enough = F.least(F.sum("toxic"), F.sum("others")) >= LEAST_CALIBRATION
    languages = counts.where("lang <> ''").groupBy("lang").agg(enough.alias("enough")).where("enough")
    every = counts.groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")).toPandas()
    found = counts.join(languages, "lang").toPandas()
    cut = lambda rows: best_threshold(*(rows[c].to_numpy(np.int64) for c in ("bin", "toxic", "others")))
    everyone = cut(every) if min(every["toxic"].sum(), every["others"].sum()) >= LEAST_CALIBRATION else 0.5
    return {"": everyone} | {lang: cut(rows) for lang, rows in found.groupby("lang")}


def fit(documents: DataFrame, labels: DataFrame) -> TextCnn:
    """Train on some of the documents that ``labels(doc_id, toxic)`` covers and calibrate on all others.

    Up to SAMPLE_DOCUMENTS of at most SAMPLE_CHARACTERS are drawn for training by a hash of the
    id, from four fifths of the labels. Rows with a null id or label are ignored. Without toxic
    documents to train on, the model scores every text 0.5 and its thresholds reject nothing.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = F.xxhash64("doc_id", F.lit("sample"))
    sample = known.where(F.pmod(drawn, F.lit(5)) != 0).orderBy(drawn, "doc_id").limit(SAMPLE_DOCUMENTS).checkpoint()
    rows = (
        documents.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id")
        .where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARACTERS)
        .select("text", "lang", "toxic").mapInArrow(_hashed, "lang string, toxic int, words binary").toPandas()
    )
    texts = [np.frombuffer(w, np.int32).reshape(-1, 2) for w in rows["words"]]
    y = rows["toxic"].to_numpy(np.float32) if len(rows) else np.empty(0, np.float32)
    model = train(texts, y)
    if not y.any():
        model.out[:] = model.offset[:] = 0
        model.thresholds = {"": 1.0}
    else:
        unused = known.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_anti").checkpoint()
        model.thresholds = _calibrated(documents, unused, model)
    return model


def toxicity(text: Column, model: TextCnn, documents: DataFrame) -> Column:
    """The score of each text, from 0 to 1; null and empty texts get that of a text without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        known, rows, scores = shared.value, _embedding_rows(shared), []
        for part in sliced([pa.RecordBatch.from_arrays([column], ["text"])]):
            words, offsets = _buckets(part.column("text"))
            words = rows[words]
            scores += [known.score(words[lo:hi]) for lo, hi in zip(offsets[:-1], offsets[1:])]
        return pa.array(scores, pa.float64())

    return F.arrow_udf(score, "double")(text)


@lru_cache(1)
def _embedding_rows(shared) -> np.ndarray:
    return shared.value.rows()


def _threshold(model: TextCnn) -> Column:
    """A language without a threshold of its own uses the one of all languages together."""
    cut = F.lit(model.thresholds[""])
    for name, value in model.thresholds.items():
        cut = F.when(F.col("lang") == name, value).otherwise(cut) if name else cut
    return cut


def score_documents(documents: DataFrame, model: TextCnn, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document with its toxicity ``score`` and ``threshold``."""
    return documents.select(*keep, toxicity(F.col("text"), model, documents).alias("score"), _threshold(model).alias("threshold"))


def accepted(documents: DataFrame, model: TextCnn) -> DataFrame:
    """The documents that score below their language's threshold, with all their columns, whatever their names."""
    return documents.where(toxicity(F.col("text"), model, documents) < _threshold(model))
