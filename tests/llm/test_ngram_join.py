"""The join finds the same groups as a comparison of all pairs, whatever order the counts give."""

import random
import re

import numpy as np

from shelfrank.llm import ngram_join
from shelfrank.llm.text import shingle_hashes, word_hashes


def plain(documents):
    """{doc_id: (size, smallest doc_id reachable)} from all pairs."""
    sets = {}
    for doc_id, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            x, y = sets[a], sets[b]
            if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), g) for d, g in group.items()}


def made_up_documents():
    """Unlike texts that share a passage, near copies in chains, exact copies, short and empty texts."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(40)]
    texts = [" ".join([word() for _ in range(60)] + passage) for _ in range(60)]
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(12))]) for _ in range(30)]
    for start in range(5):
        words = [word() for _ in range(80)]
        for _ in range(8):
            words[rng.randrange(80)] = word()
            texts.append(" ".join(words))
    texts += ["One two\tthree", "one TWO three", "one two", "", None, "  ", "é à ü ö ß", "é à ü ö ß"] + [texts[0]] * 5
    order = rng.sample(range(1000), len(texts))
    return list(zip(order, texts))


def test_groups_equal_all_pairs(spark):
    rows = made_up_documents()
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(table).collect()}
    assert found == plain(rows)


def test_counts_cover_all_documents(spark):
    """A shingle that never repeats within one partition is counted all the same."""
    shared = "these five words come again"
    rows = [(i, f"{shared} a{i} b{i} c{i}") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    levels = ngram_join._levels(table, 160)
    words, offsets = word_hashes(table.select("text").toArrow().column("text"))
    slots = [s >> np.uint64(64 - ngram_join.SLOT_BITS) for s in shingle_hashes(words, offsets)]
    common = set(slots[0].tolist()).intersection(*(s.tolist() for s in slots[1:]))
    assert [levels[s] for s in common] == [5]
    assert (levels > 0).sum() == 1
