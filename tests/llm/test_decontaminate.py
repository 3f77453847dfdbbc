"""Short items are found word for word, long ones with as many edits as their length allows."""

import random

from shelfrank.llm.decontaminate import contaminated


def found(spark, documents, items):
    documents = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, contaminated(documents, items).collect()))


def test_short_items(spark):
    item = "Who wrote the first long poem?"
    documents = [(1, f"Ask: {item} And {item}"), (2, "who wrote the last long poem"), (3, "who wrote the first"), (4, "long poem"), (5, None)]
    assert found(spark, documents, [(7, item), (8, item), (9, "..."), (10, None)]) == [
        (1, 7, 1, 7, 0), (1, 7, 8, 14, 0), (1, 8, 1, 7, 0), (1, 8, 8, 14, 0)
    ]


def test_long_items_with_many_edits(spark):
    """Every copy of a 200-word item with up to 40 changed words is found, and no worse one."""
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**6)}"
    item = [word() for _ in range(200)]
    documents = []
    for doc_id, changes in enumerate([0, 10, 20, 30, 35, 40, 40, 40, 50, 60]):
        copy = list(item)
        # The changes leave a run of words whole, as edits do that stand close together.
        for at in rng.sample(range(20, 200), changes):
            copy[at] = word()
        documents.append((doc_id, " ".join([word() for _ in range(30)] + copy + [word() for _ in range(30)])))
    assert [(r[0], r[4]) for r in found(spark, documents, [(1, " ".join(item))])] == [
        (0, 0), (1, 10), (2, 20), (3, 30), (4, 35), (5, 40), (6, 40), (7, 40)
    ]
