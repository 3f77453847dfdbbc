"""Mending edits against a search over all of them, on made-up damaged chats."""

import hashlib
import heapq
import random
import re

from shelfrank.llm.conversation_repair import repair

KIND = "conv_id long, turn long, role string, text string, cost int, audit string"
NONE = hashlib.sha256(b"").hexdigest()


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Search all edits in order of cost, then of their letters."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 60:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*out, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + (role[:1] or "-"), (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, roles + new[0], (*out, f"{new}:{text}")))


def plain(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        turns.append((role, text, "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None))
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, out = cheapest(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def test_equals_search(spark):
    chance = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "é?\n", "cut", "end.) ", " \t", None, "a. "]
    talks = {
        i: [(chance.choice([None, *range(9)]) if i % 3 else n, chance.choice(roles[: 2 + i % 7]), f"{chance.choice(texts)} {chance.randint(1, 3)}." if i % 2 else chance.choice(texts)) for n in range(chance.randint(1, 7))]
        for i in range(250)
    }
    rows = [(i, *turn, 7, "x") for i, turns in talks.items() for turn in turns]
    chance.shuffle(rows)
    known = spark.createDataFrame([(999,), (1,), (999,), (None,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair(spark.createDataFrame([*rows, (None, 1, "user", "x", 0, "")], KIND), known).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", NONE)
    assert found == {i: plain(turns) for i, turns in talks.items()}


def test_few_and_long(spark):
    none = spark.createDataFrame([], KIND)
    assert repair(none).count() == 0
    long = [(1, n, "user" if n % 2 == 0 else "assistant", f"{n}.", 0, "") for n in range(20001)] + [(2, 0, "user", "word " * 200000 + ".", 0, "")]
    found = {r["conv_id"]: (r["cost"], r["audit"]) for r in repair(spark.createDataFrame(long, KIND)).collect()}
    assert found == {1: (2, "K" * 20000 + "D"), 2: (2, "D")}
