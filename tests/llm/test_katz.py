"""Scores equal Katz's formula computed word by word, for rare words too."""

import math
import random
from collections import Counter

import pytest

from shelfrank.llm import katz


def plain(texts, scored):
    """Scores of ``scored`` under all word pairs of ``texts``."""
    split = lambda text: [*text.split(), None]
    words = Counter(w for t in texts for w in split(t))
    pairs = Counter(p for t in texts for p in zip([None, *split(t)], split(t)))
    cut = katz.discounts(Counter(pairs.values()))
    norm = sum(words.values()) + len(words) + 1
    own = lambda w: (words[w] + 1) / norm
    higher = {(c, w): n * cut.get(n, 1.0) / (words[c] + 1) for (c, w), n in pairs.items()}
    spent, lower = Counter(), Counter()
    for (c, w), p in higher.items():
        spent[c] += p
        lower[c] += own(w)
    chance = lambda c, w: higher.get((c, w)) or own(w) * (1 - spent[c]) / (1 - lower[c])
    return [sum(math.log10(chance(c, w)) for c, w in zip([None, *split(t)], split(t))) for t in scored]


@pytest.mark.parametrize("part_tokens", [katz.PART_TOKENS, 20_000])
def test_pairs_of_rare_words_count(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(katz, "PART_TOKENS", part_tokens)
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 90_000}" for _ in range(600)) for _ in range(400)]
    # Two words that only ever stand together, each with less than 1e-5 of the tokens.
    texts[0] += " seldom seen"
    scored = [*texts[:20], "seldom seen", "seen seldom", "w1 unheard w2", ""]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in katz.score(table(scored), katz.fit(table(texts))).collect()}
    assert [found[i] for i in range(len(scored))] == pytest.approx(plain(texts, scored), rel=1e-5)
    assert found[20] > found[21] + 1
