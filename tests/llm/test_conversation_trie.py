"""The tree of shared beginnings against a plain walk over made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shelfrank.llm.conversation_trie import prefix_trie

KIND = "conv_id long, turn long, role string, text string, n_convs int, digest string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        out.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_equals_plain_walk(spark, block_turns):
    chance = random.Random(block_turns)
    said = [("user", "a  b"), ("user", ""), ("assistant", "c\td e"), ("", "é"), ("user", "x " * 5000)]
    # Made-up chats; ids 900 and 901 have no turns.
    talks = {i * 37 % 10007: [said[min(int(chance.expovariate(0.9)), 4)] for _ in range(chance.randint(1, 9))] for i in range(1, 300)}
    talks |= {i: talks[37] for i in range(20000, 20200)}
    rows = [(i, n if n else None, r or None, t or None, 0, "x") for i, turns in talks.items() for n, (r, t) in enumerate(turns)]
    chance.shuffle(rows)
    table, ids = spark.createDataFrame([*rows, (None, 1, "user", "x", 0, "x")], KIND), spark.createDataFrame([(900,), (901,), (900,), (37,), (None,)], "conv_id long")
    found = prefix_trie(table, ids, block_turns).collect()
    expected = plain(talks | {900: [], 901: []})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_few_rows(spark):
    none = spark.createDataFrame([], KIND)
    assert prefix_trie(none).count() == 0
    nobody = hashlib.sha256(b"5").hexdigest()
    assert [tuple(r) for r in prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long")).collect()] == [(5, 0, None, 1, 0, 1, 0, nobody)]
    twice = spark.createDataFrame([(1, 0, "user", "a", 0, "")] * 2, KIND)
    assert {tuple(r) for r in prefix_trie(twice).collect()} == plain({1: [("user", "a")] * 2})
