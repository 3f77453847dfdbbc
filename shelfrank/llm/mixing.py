"""Mix sources by temperature: small sources are repeated, large ones are not, within limits.

Each source's share of the tokens is raised to an exponent between 0 (all sources alike)
and 1 (as they are) and normalised. The exponent is found by narrowing an interval until
the mixture meets a target entropy or the most repeated source meets a repetition limit.
The weights are then realised as whole passes over a source plus one part of a pass; a
pass is a permutation of the source's documents by a seeded hash, and the last one ends
where the source's token budget is spent.

Everything per source stays in tables, so there may be any number of sources. Only the
sums for a grid of exponents reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.joins import near
from shelfrank.llm.turns import word_count
from shelfrank.workspace import checkpoint_root

GRID = 32
STEPS = 5
#: Tokens in one block of a permutation; only the block where a budget ends is looked at by document.
BLOCK_TOKENS = 4_000_000


def _draw(seed: int, turn: Column) -> Column:
    """A document's place in a pass, from 0 up to 1."""
    return F.pmod(F.xxhash64(F.lit(seed), turn.cast("long"), "doc_id"), F.lit(1 << 52)) / float(1 << 52)


def mixing_exponent(
    sources: DataFrame, target_entropy: float | None, repetition_limit: float | None, budget: float | None
) -> tuple[float, float]:
    """The exponent for ``sources(tokens)``, and the budget in tokens.

    It is the largest exponent whose mixture reaches ``target_entropy`` (in nats), or a
    larger one where otherwise some source would be repeated over ``repetition_limit``
    times. Without a budget the least repeated source is passed over exactly once.
    """
    total, largest, smallest = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total:
        return 1.0, 0.0
    logs = F.log(F.col("tokens") / float(total))

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        parts = [f(a) for a in exponents for f in (lambda a: F.sum(F.exp(a * logs)), lambda a: F.sum(logs * F.exp(a * logs)))]
        row = sources.agg(*(p.alias(f"s{i}") for i, p in enumerate(parts))).first()
        return list(zip(row[::2], row[1::2]))

    def budget_for(a: float, norm: float) -> float:
        return budget if budget else largest * norm / (largest / total) ** a

    def search(holds) -> float:
        """The end of the interval of exponents, from 0 or 1, where ``holds`` changes."""
        low, high = 0.0, 1.0
        for _ in range(STEPS):
            grid = [low + (high - low) * k / GRID for k in range(GRID + 1)]
            good = [holds(a, *s) for a, s in zip(grid, sums(grid))]
            if all(good) or not any(good):
                return low if good[0] else high
            at = good.index(not good[0])
            low, high = grid[at - 1], grid[at]
        return high if not good[0] else low

    exponent = 1.0
    if target_entropy is not None:
        enough = lambda a, norm, slope: _entropy(a, norm, slope) >= target_entropy
        ends = [enough(a, *s) for a, s in zip((0.0, 1.0), sums([0.0, 1.0]))]
        exponent = 1.0 if ends[1] else 0.0 if not ends[0] else search(enough)
    elif repetition_limit is not None:
        exponent = 0.0
    if repetition_limit is not None:
        modest = lambda a, norm, slope: (
            budget_for(a, norm) * (smallest / total) ** a / norm / smallest <= repetition_limit * (1 + 1e-9)
        )
        exponent = max(exponent, search(modest))
    return exponent, budget_for(exponent, sums([exponent])[0][0])


def _entropy(exponent: float, norm: float, slope: float) -> float:
    import math

    return math.log(norm) - exponent * slope / norm


def source_plan(
    documents: DataFrame,
    target_entropy: float | None = None,
    repetition_limit: float | None = 1.5,
    budget: float | None = None,
    seed: int = 7,
) -> DataFrame:
    """One row per source: tokens, weight, repeats, and where its last pass ends.

    ``passes`` whole passes are followed by the documents whose draw lies below ``cut``.
    A null source is a source of its own. Sources without tokens have weight 0 and are
    passed over once.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("n")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("n").alias("tokens")).checkpoint()
    exponent, spent = mixing_exponent(sources.where("tokens > 0"), target_entropy, repetition_limit, budget)
    powers = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    norm = sources.agg(F.sum(powers)).first()[0] or 1.0
    repeats = F.when(F.col("tokens") > 0, F.round(F.col("weight") * spent / F.col("tokens"), 9)).otherwise(1.0)
    plan = (
        sources.withColumn("weight", powers / norm)
        .withColumn("repeats", repeats)
        .withColumn("passes", F.floor("repeats"))
        .withColumn("left", (F.col("repeats") - F.col("passes")) * F.col("tokens"))
        .withColumn("blocks", F.ceil(F.col("tokens") / BLOCK_TOKENS))
    )
    # Find the block in which each source's budget ends, then the document.
    same = F.col("source").eqNullSafe(F.col("of"))
    ends = plan.where("left > 0").select(F.col("source").alias("of"), "passes", "left", "blocks")
    drawn = (
        sizes.join(ends, same)
        .select("source", "n", "left", "doc_id", _draw(seed, F.col("passes")).alias("draw"), "blocks")
        .withColumn("block", F.floor(F.col("draw") * F.col("blocks")))
    )
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        drawn.groupBy("source", "block").agg(F.sum("n").alias("size"), F.first("left").alias("left"))
        .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where("before < left and before + size >= left")
        .groupBy("source").agg(F.min(F.struct("block", "before")).alias("end"))
        .select(F.col("source").alias("of"), F.col("end.block").alias("end_block"), "end.before")
    )
    within = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        drawn.join(last, same & (F.col("block") == F.col("end_block")))
        .withColumn("upto", F.col("before") + F.sum("n").over(within))
        .where("upto >= left")
        .groupBy("source").agg(F.min("draw").alias("cut"))
        .select(F.col("source").alias("of"), (F.col("cut") + 2.0**-53).alias("cut"))
    )
    return plan.join(cuts, same, "left").select(
        "source", "tokens", "weight", "repeats", "passes", F.coalesce("cut", F.lit(0.0)).alias("cut")
    )


def mix(documents: DataFrame, seed: int = 7, marks: bool = True, **targets) -> DataFrame:
    """All columns of ``documents``, each row as often as its source's weight asks for.

    Adds ``pass`` (from 0) and ``position`` (0 to 1): ordering by position gives every
    stretch of the output the same mixture. They replace columns of these names; without
    ``marks`` nothing is added or replaced. ``targets`` are those of ``source_plan``.
    Rows that repeat a doc_id are taken or left together. Needs doc_id, source and text;
    other columns are carried along. An empty table stays empty.
    """
    plan = near(source_plan(documents, seed=seed, **targets).checkpoint())
    plan = plan.select(F.struct(F.col("source").alias("of"), "repeats", "passes", "cut").alias("_plan"))
    turns = F.col("_plan.passes") + (_draw(seed, F.col("_plan.passes")) < F.col("_plan.cut")).cast("long")
    repeated = (
        documents.join(plan, documents["source"].eqNullSafe(F.col("_plan.of")))
        .withColumn("_turns", turns)
        .where("_turns > 0")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_turns") - 1)))
    )
    if not marks:
        return repeated.select(documents.columns)
    return (
        repeated.withColumn("position", (F.col("_pass") + _draw(seed, F.col("_pass"))) / F.col("_plan.repeats"))
        .withColumn("pass", F.col("_pass"))
        .drop("_plan", "_turns", "_pass")
    )
