"""Vectorised word and shingle hashing for Arrow batches.

A word's hash is a polynomial over random byte values modulo 2**64, taken from one
running sum over the text buffer, so no Python object is made per word. Upper-case
A-Z hash like a-z. Equal words always hash alike; two different words share a hash
with a probability near 2**-61.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_values() -> np.ndarray:
    values = np.random.RandomState(20240501).randint(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
    values = values * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTE_VALUES = _byte_values()


def _table(member) -> np.ndarray:
    return np.array([bool(member(b)) for b in range(256)])


#: Words are runs of anything but ASCII white space.
NOT_SPACE = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = _table(lambda b: b >= 0x80 or chr(b).isalnum())


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = np.concatenate([np.ones(1, np.uint64), np.full(n - 1, _BASE).cumprod()])
            self.down = np.concatenate([np.ones(1, np.uint64), np.full(n - 1, _BASE_INVERSE).cumprod()])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each text's offsets (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    n = len(column)
    if n == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    size = 8 if wide else 4
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32, n + 1, column.offset * size).astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, which bounds what a task holds."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
        # Python workers are kept between stages; what Arrow has freed should go back.
        pa.default_memory_pool().release_unused()


def _pieces(is_word: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about CHUNK_BYTES that cut no word."""
    at, total = 0, len(is_word)
    while at < total:
        end = min(at + CHUNK_BYTES, total)
        while end < total and is_word[end] and is_word[end - 1]:
            edge = np.searchsorted(edges, end)
            if edge < len(edges) and edges[edge] == end:
                break
            end += 1
        yield at, end
        at = end


def word_hashes(
    column: pa.Array, members: np.ndarray = NOT_SPACE, stem_bytes: int | None = None
) -> tuple[np.ndarray, ...]:
    """Hashes of all words of a string column in order, and the word offsets of each text.

    With ``stem_bytes`` a third array holds the hash of each word's first so many bytes.
    """
    data, offsets = text_bytes(column)
    if len(data) == 0:
        none = np.empty(0, np.uint64)
        return (none, np.zeros(len(offsets), np.int64), *([none] if stem_bytes else []))
    is_word = members[data]
    edges = np.unique(offsets)
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = is_word[:-1]
    before[edges[edges < len(data)]] = False
    starts = np.flatnonzero(is_word & ~before)
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = is_word[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(is_word & ~after) + 1
    del before, after
    hashes = np.empty(len(starts), np.uint64)
    stems = np.empty(len(starts) if stem_bytes else 0, np.uint64)
    first = 0
    for lo, hi in _pieces(is_word, edges):
        last = np.searchsorted(starts, hi)
        up, down = _POWERS.get(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        hashes[first:last] = (sums[e] - sums[s]) * down[s]
        if stem_bytes:
            stems[first:last] = (sums[np.minimum(e, s + stem_bytes)] - sums[s]) * down[s]
        first = last
    return (mix(hashes), np.searchsorted(starts, offsets), *([mix(stems)] if stem_bytes else []))


def word_counts(column: pa.Array, members: np.ndarray = NOT_SPACE) -> np.ndarray:
    """Number of words in each text."""
    data, offsets = text_bytes(column)
    if len(data) == 0:
        return np.zeros(len(offsets) - 1, np.int64)
    is_word = members[data]
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1]
    edges = offsets[offsets < len(data)]
    starts[edges] = is_word[edges]
    return np.diff(np.searchsorted(np.flatnonzero(starts), offsets))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than ``size`` has its whole word sequence as the only
    shingle; one without words has none.
    """
    weights = np.full(size, _BASE).cumprod()
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if hi - lo >= size:
            yield np.unique(runs[lo : hi - size + 1])
        elif hi > lo:
            short = words[lo:hi] * weights[: hi - lo]
            yield mix(np.array([short.sum(dtype=np.uint64) + np.uint64(hi - lo)]))
        else:
            yield np.empty(0, np.uint64)


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one NumPy array per row."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.empty(0, kind.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False)))
