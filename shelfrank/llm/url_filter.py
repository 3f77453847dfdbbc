"""Judge page addresses by many glob rules at once.

All rules are packed end to end into one row of 64-bit words, a bit for every place in a
rule. One pass over an address moves the bits of all rules together: a bit steps on where
the next character fits its rule (the Shift-And method), and a bit before a wildcard also
stays where the wildcard covers the character. The steps run on many addresses at a time.

Rules see the canonical form ``.host/path?query``: the host's A-Z in lower case, no scheme
and no fragment. ``url_rules`` describes the glob language.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.text import text_bytes
from shelfrank.llm.url_rules import RULES
from shelfrank.session import ship_package

#: Addresses that move through the automaton together.
ADDRESSES = 2048
#: Host, path and query of an address.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
SPECIAL = re.compile(r"([*?\[])")
WITHIN = np.ones(256, bool)
WITHIN[[ord("/"), ord("?")]] = False
LATER_BYTES = np.arange(256) & 0xC0 == 0x80


@dataclass(frozen=True)
class Automaton:
    """Bit masks by byte value, each as a row of words, and the last bit of every rule."""

    steps: np.ndarray
    stays: np.ndarray
    start: np.ndarray
    last: np.ndarray


def _either_case(members: np.ndarray) -> np.ndarray:
    letters = np.arange(ord("A"), ord("Z") + 1)
    found = members.copy()
    found[letters] = found[letters + 32] = members[letters] | members[letters + 32]
    return found


def _members(glob: str, at: int, any_case: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """The bytes that lead to a set ``[...]`` and those that keep it, and the place behind it."""
    end = glob.index("]", at + 2)
    body, found = glob[at + 1 : end], np.zeros(256, bool)
    inverse = body.startswith("!")
    for first, last in re.findall(r"(.)(?:-(.))?", body[inverse:]):
        found[ord(first) : ord(last or first) + 1] = True
    found = _either_case(found) if any_case else found
    return (~found & ~LATER_BYTES, LATER_BYTES.copy(), end + 1) if inverse else (found, np.zeros(256, bool), end + 1)


def places(glob: str, any_case: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """For the start and every place of a rule: the bytes that lead to it and those that keep it."""
    found = [(np.zeros(256, bool), np.zeros(256, bool))]
    at = 0
    while at < len(glob):
        if glob[at] == "*":
            run = len(glob) - at - len(glob[at:].lstrip("*"))
            found[-1] = (found[-1][0], found[-1][1] | (True if run > 1 else WITHIN))
            at += run
        elif glob[at] == "?":
            found.append((WITHIN & ~LATER_BYTES, LATER_BYTES.copy()))
            at += 1
        elif glob[at] == "[":
            *members, at = _members(glob, at, any_case)
            found.append(tuple(members))
        else:
            for byte in glob[at].encode():
                exact = np.arange(256) == byte
                found.append((_either_case(exact) if any_case else exact, np.zeros(256, bool)))
            at += 1
    return found


@cache
def automaton(rules: tuple[tuple[str, bool], ...]) -> Automaton:
    """Pack rules, each a glob and whether its letters match in either case."""
    found = [places(*rule) for rule in rules]
    edges = np.cumsum([0, *(len(f) for f in found)])
    width = int(edges[-1]) // 64 + 1

    def packed(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((*bits.shape[:-1], width * 64), bool)
        padded[..., : bits.shape[-1]] = bits
        return np.packbits(padded, axis=-1, bitorder="little").view("<u8").astype(np.uint64)

    flat = np.array([place for f in found for place in f], bool).reshape(-1, 2, 256)
    start = np.isin(np.arange(edges[-1]), edges[:-1])
    return Automaton(packed(flat[:, 0].T), packed(flat[:, 1].T), packed(start), edges[1:] - 1)


def matches(machine: Automaton, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each address, a range of ``data``, fits each rule as a whole."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    state = np.repeat(machine.start[None], len(order), 0)
    running = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), "left")
    for at, count in enumerate(running.tolist()):
        byte, old = data[starts[:count] + at], state[:count]
        new = old << np.uint64(1)
        new[:, 1:] |= old[:, :-1] >> np.uint64(63)
        new &= machine.steps[byte]
        new |= old & machine.stays[byte]
        state[:count] = new
    fits = np.empty((len(order), len(machine.last)), bool)
    fits[order] = state[:, machine.last // 64] >> (machine.last % 64).astype(np.uint64) & np.uint64(1)
    return fits


def fitting_rules(address: Column, rules: tuple[tuple[str, bool], ...]) -> Column:
    """The numbers of the rules that fit a canonical address, in ascending order (null: none)."""

    def find(column: pa.Array) -> pa.Array:
        data, offsets = text_bytes(column)
        machine, numbers, counts = automaton(rules), [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for at in range(0, len(column), ADDRESSES):
            edges = offsets[at : at + ADDRESSES + 1]
            fits = matches(machine, data, edges[:-1], np.diff(edges))
            numbers.append(np.nonzero(fits)[1])
            counts.append(fits.sum(1))
        ends = np.cumsum(np.concatenate(counts))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(numbers), pa.int32()))

    return F.arrow_udf(find, "array<int>")(address)


def filter_rules(text: str = RULES) -> list[tuple[str, str]]:
    """(verdict, glob) of every line of a rule list."""
    return [tuple(line.split(None, 1)) for line in text.strip().splitlines()]


def judge(pages: DataFrame, sites: dict[str, str], filters: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row for each row of ``pages(page_id, url)`` with the rule and verdict for its address.

    ``sites`` maps ``host/path`` to ``allow`` or ``block``. Such a rule fits its host and all
    subdomains where the path starts with the rule's; the longest wins and is named in ``rule``.
    Other addresses are blocked if a glob of ``filters`` blocks them and none allows them.
    ``filters`` in the result lists all globs that fit.

    A null address, or one without ``://``, has an empty host and path, fits nothing and is
    allowed. Repeated rows are each judged; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    filters = filter_rules() if filters is None else filters
    named = sorted(sites, key=len, reverse=True)
    # The first fitting rule decides: the longest site rule, then what allows, then what blocks.
    ordered = [(sites[site], site) for site in named] + sorted(filters, key=lambda f: f[0] != "allow")
    literal = tuple((f"*.{SPECIAL.sub(r'[\1]', site)}**", False) for site in named)
    rules = literal + tuple((glob, True) for _, glob in ordered[len(named) :])
    verdicts, names = (F.array(*(F.lit(o[i]) for o in ordered)).cast("array<string>") for i in (0, 1))
    part = lambda number: F.coalesce(F.regexp_extract("url", ADDRESS, number), F.lit(""))
    found = pages.select(
        "page_id", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase).alias("host"), part(2).alias("path"), part(3).alias("query")
    ).withColumn("fitting", fitting_rules(F.concat(F.lit("."), "host", "path", "query"), rules))
    first = F.get("fitting", F.lit(0))
    return found.select(
        "page_id", "host", "path",
        F.when(first < len(named), F.get(names, first)).alias("rule"),
        F.coalesce(F.get(verdicts, first), F.lit("allow")).alias("verdict"),
        F.transform(F.filter("fitting", lambda n: n >= len(named)), lambda n: F.get(names, n)).alias("filters"),
    )
