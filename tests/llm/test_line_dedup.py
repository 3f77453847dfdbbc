"""Signatures lose no close pair of lines, and the distance agrees with the plain recurrence."""

import random
import time

from shelfrank.llm.line_dedup import edits_allowed, listed_keys, pair_parities, repeated_lines, sought_keys, within


def plain(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x):
        new = [i + 1]
        for j, b in enumerate(y):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (a != b)))
        row = new
    return row[-1]


def edited(line, n, rng):
    for _ in range(n):
        at, kind = rng.randrange(len(line) + 1), rng.randrange(3)
        line = line[:at] + ("é" if kind < 2 else "") + line[at + (kind > 0) :]
    return line


def test_close_lines_meet():
    rng = random.Random(5)
    for _ in range(3000):
        x = "".join(rng.choice("ab c") for _ in range(rng.randint(8, 40)))
        y = edited(x, rng.randint(0, 4), rng)
        edits = edits_allowed(min(len(x), len(y)))
        close = plain(x, y) <= edits
        assert within(x, y) == close
        if close and x != y:
            longer, shorter = (x, y) if len(x) >= len(y) else (y, x)
            assert sought_keys(longer) & listed_keys(shorter)
            old, new = pair_parities([x, y]).tolist()
            assert ((old ^ new) & (1 << 64) - 1).bit_count() <= 4 * edits


def test_repeated_lines(spark):
    line = "a line that is long enough to compare"
    rows = [(1, f"{line}\nshort\n\nother words that stand here alone"), (2, f"{line}!\nshort\nshorn"), (3, None), (4, ""), (None, line)]
    found = {r["doc_id"]: (r["n_lines"], r["repeated"]) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (3, []), 2: (3, [0, 1]), 3: (0, []), 4: (0, [])}


def test_links_name_the_first_line_and_count_partners(spark):
    line = "a line that is long enough to compare"
    rows = [(1, f"alone\n{line}"), (2, f"{line}!!\n{line}"), (3, f"{line}!!!!\n\nshort"), (4, "short")]
    found = {r["doc_id"]: [tuple(x) for x in r["linked"]] for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # The line with four marks is two edits from that with two only, but of the same class as all.
    assert found == {1: [(1, 1, 1, 2)], 2: [(0, 1, 1, 3), (1, 1, 1, 2)], 3: [(0, 1, 1, 1), (2, 3, 2, 1)], 4: [(0, 3, 2, 1)]}


def test_edited_lines_of_one_document_set(spark):
    """Every close pair of a set of long lines that share their beginning is found, and no other."""
    rng = random.Random(8)
    base = "".join(rng.choice("abcdefgh ") for _ in range(120))
    lines = [base[:60] + edited(base[60:], rng.choice([1, 2, 9]), rng) for _ in range(60)]
    group = list(range(len(lines)))
    for i, x in enumerate(lines):
        for j in range(i):
            if plain(x, lines[j]) <= 2:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    expected = {i for i, g in enumerate(group) if g != i}
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"] for r in repeated_lines(documents).collect() if r["repeated"]} == expected
    assert 0 < len(expected) < len(lines) - 1


def test_short_lines_one_edit_apart(spark):
    rows = [(1, "Read more about us\nContact"), (2, "Read more about us!\nContacts"), (3, "Read more about us!!!")]
    found = {r["doc_id"]: r["repeated"] for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [0], 3: []}


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "x", 5, "the same line"), (2, "y", 6, "the same line")], "doc_id long, key string, line int, text string")
    assert [r["repeated"] for r in repeated_lines(rows).orderBy("doc_id").collect()] == [[], [0]]
    assert repeated_lines(rows.limit(0)).count() == 0


def test_very_long_lines_take_linear_time():
    middle = "long line " * 40_000
    started = time.monotonic()
    assert within(f"a{middle}b", f"c{middle}d")
    assert not within(f"a{middle}bb", f"c{middle}dd")
    assert time.monotonic() - started < 10
