"""Find licence statements in documents with an ordered list of signature rules.

``license_rules`` holds about two hundred licence names as regular expressions. Each gives
three rules of rising priority: the name alone, the name in a grant ("licensed under ..."),
and the licence's identifier in an SPDX tag. Three plain phrases come on top, whose places
are always reported. Rules run over the text's lower-case words joined by single spaces, so
punctuation and line ends never matter. A rule runs only where its keyword is among the
words, and no rule runs on a text without any trigger.

A detection inside the interval of one with a higher priority, or of a longer one with the
same priority, is marked as suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.license_rules import RULES
from shelfrank.llm.text import ALPHANUMERIC, sliced, word_counts
from shelfrank.workspace import checkpoint_root

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
GRANT = (
    r"(?:licensed|released|distributed|available|published|provided|offered|redistributed)"
    r" under (?:the )?(?:terms of )?(?:the )?"
)
#: Every rule needs one of these somewhere in the lower-case text.
TRIGGERS = (b"licen", b"gpl", b"spdx", b"cc0", b"cc", b"openrail", b"mulan", b"wtfpl", b"cddl", b"eupl", b"public", b"commons", b"granted", b"permitted", b"reserved", b"altered")
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
DETECTION = "array<struct<label:string,rule:string,phrase:boolean,first_word:int,end_word:int,confidence:double,suppressed:boolean>>"


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    confidence: float
    phrase: bool = False


def _pattern(words: str) -> re.Pattern:
    return re.compile(rb"(?<!\S)(?:" + words.encode() + rb")(?!\S)")


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, highest priority first."""
    found, tagged = [], set()
    for number, line in enumerate(RULES.strip().splitlines()):
        label, keyword, name = (part.strip() for part in line.split(" | ", 2))
        found.append(Rule(f"{label}/name/{number}", label, keyword.encode(), _pattern(name), 1, 0.8))
        found.append(Rule(f"{label}/grant/{number}", label, keyword.encode(), _pattern(f"{GRANT}(?:{name})"), 2, 0.95))
        if label not in tagged:
            tagged.add(label)
            tag = " ".join(re.findall("[0-9a-z]+", label))
            tag = f"spdx license identifier {tag}(?: only| or later)?"
            found.append(Rule(f"{label}/tag", label, b"spdx", _pattern(tag), 3, 1.0))
    for phrase, label in PHRASES.items():
        found.append(Rule(f"{label}/phrase", label, phrase.split()[0].encode(), _pattern(phrase), 0, 0.7, True))
    return tuple(sorted(found, key=lambda r: -r.priority))


def scan(text: bytes) -> list[dict]:
    """All detections in a text, suppressed ones included."""
    text = text.lower()
    if not any(t in text for t in TRIGGERS):
        return []
    words = WORDS.findall(text)
    known, line = set(words), b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    hits = []
    for rule in rules():
        if rule.keyword in known:
            places = np.array([m.span() for m in rule.pattern.finditer(line)]).reshape(-1, 2)
            hits += [(rule, first, last + 1) for first, last in np.searchsorted(spaces, places).tolist()]
    hits.sort(key=lambda h: (-h[0].priority, h[1] - h[2], h[1]))
    # Kept intervals that lie in no other, in ascending order of both their ends.
    starts: list[int] = []
    ends: list[int] = []
    out = []
    for rule, first, end in hits:
        before = bisect_right(starts, first)
        inside = before > 0 and ends[before - 1] >= end
        if not inside:
            covered = slice(bisect_left(starts, first), bisect_right(ends, end))
            starts[covered], ends[covered] = [first], [end]
        out.append(
            {
                "label": rule.label, "rule": rule.name, "phrase": rule.phrase, "first_word": first,
                "end_word": end, "confidence": rule.confidence, "suppressed": inside,
            }
        )
    return out


def _scan(batches):
    kind = pa.list_(
        pa.struct(
            [("label", pa.string()), ("rule", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int32()),
             ("end_word", pa.int32()), ("confidence", pa.float64()), ("suppressed", pa.bool_())]
        )
    )
    for batch in sliced(batches):
        column = batch.column("text")
        found = [scan(t.as_buffer().to_pybytes()) if t.is_valid else [] for t in column]
        counts = word_counts(column, ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(found, kind)],
            ["doc_id", "n_words", "detections"],
        )


def license_detections(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, detections) for every row of ``documents(doc_id, text)``.

    A detection has its label, rule, interval of words, confidence, and whether a better one
    covers it. Null and empty texts have no words and no detections; repeated rows are
    each reported.
    """
    checkpoint_root(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, n_words long, detections {DETECTION}")


def license_summary(documents: DataFrame) -> DataFrame:
    """One row per document: places of the plain phrases, labels of all rules, and a score.

    ``score`` is the highest confidence among the detections that count, 0 without any.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    phrases = F.filter("detections", lambda d: d["phrase"])
    counted = F.filter("detections", lambda d: d["phrase"] | ~d["suppressed"])
    return license_detections(documents).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d["first_word"])).cast("long").alias("last_word"),
        joined(F.transform(phrases, lambda d: d["label"])).alias("base_labels"),
        joined(F.transform(counted, lambda d: d["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform(counted, lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
    )
