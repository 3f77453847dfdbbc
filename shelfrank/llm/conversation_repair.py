"""Find structural faults in conversations and the cheapest edits that mend them.

A sound conversation may start with a system turn, then alternates between user and assistant
and ends with the assistant. Every turn becomes one letter for its role and fault, and every
conversation one signature. What the rest of a conversation costs depends only on its
remaining letters and on where it stands in that grammar. So signatures are sorted from their
ends, which brings equal endings together: each ending is a node that all conversations with
it share, and its costs and best next edits are computed once for each grammar state. (Where
a common ending lies across two tasks, both compute it.)

The turns of one conversation are read in order by one task, which holds none of their texts.
"""

from __future__ import annotations

import hashlib
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.text import sliced
from shelfrank.llm.turns import ordered, with_identity

#: Grammar states: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Where a turn with a fitting new role leads from each state, and that role.
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Letter of a turn that must go. Other letters are role initials, in upper case when truncated.
GONE = "x"
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

Node = tuple[tuple[int, str], ...]


def _with_inserts(options: list[dict[str, int]], step: dict[int, int]) -> Node:
    """The least cost and its first edit for every state, when turns may be inserted as well."""
    costs = [min(o.values(), default=1 << 60) for o in options]
    for _ in range(len(costs)):
        costs = [min(c, INSERT + costs[step[s]]) for s, c in enumerate(costs)]
    every = [o | {"I": INSERT + costs[step[s]]} for s, o in enumerate(options)]
    return tuple((c, min(e for e, cost in o.items() if cost == c)) for c, o in zip(costs, every))


#: The empty ending: nothing is left to do at the start or after an assistant turn.
END = _with_inserts([{"": 0}, {}, {}, {"": 0}], FITTING)


def ending(letter: str, rest: Node) -> Node:
    """The node of an ending that starts with ``letter`` and goes on with ``rest``."""
    options = []
    for state in range(4):
        found = {"D": DELETE + rest[state][0]}
        if letter != GONE:
            extra = TRUNCATED if letter.isupper() else 0
            found["R"] = REROLE + extra + rest[FITTING[state]][0]
            kept = KEEP.get((state, letter.lower()))
            if kept is not None:
                found["K"] = extra + rest[kept][0]
        options.append(found)
    return _with_inserts(options, FITTING)


def follow(state: int, edit: str, letter: str) -> int:
    """The state after an edit."""
    return state if edit == "D" else KEEP[state, letter.lower()] if edit == "K" else FITTING[state]


def _audit(backward: str, nodes: list[Node]) -> tuple[int, str]:
    """Cost and edits of a signature, given backward, from the nodes of its endings."""
    left, state, edits = len(backward), START, []
    while edit := nodes[left][state][1]:
        edits.append(edit)
        state = follow(state, edit, backward[left - 1] if left else "")
        left -= edit != "I"
    return nodes[-1][START][0], "".join(edits)


def _audits(batches):
    """Add cost and audit to rows sorted by their backward signatures."""
    last, nodes, found = "", [END], (0, "")
    for batch in batches:
        out = []
        for backward in batch.column("backward").to_pylist():
            if backward != last:
                del nodes[len(commonprefix([last, backward])) + 1 :]
                for letter in backward[len(nodes) - 1 :]:
                    nodes.append(ending(letter, nodes[-1]))
                last, found = backward, _audit(backward, nodes)
            out.append(found)
        costs, audits = zip(*out) if out else ((), ())
        kept = batch.drop_columns(["backward"])
        yield kept.append_column("cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(audits, pa.string()))


def _repaired(batches):
    """Apply audits: each conversation's report comes first, then its turns in order."""
    report, state, at, state_hash = None, START, 0, None

    def say(role: str, text: str) -> None:
        nonlocal state_hash
        if state_hash is None:
            state_hash = hashlib.sha256()
        else:
            state_hash.update(b"\n")
        state_hash.update(f"{role}:{text}".encode())

    def insert() -> None:
        nonlocal state, at
        while report["audit"][at : at + 1] == "I":
            state, at = FITTING[state], at + 1
            say(ROLES[state], "")

    def close() -> dict:
        insert()
        return report | {"repaired_sha256": (state_hash or hashlib.sha256()).hexdigest()}

    for batch in sliced(batches):
        done = []
        for conv_id, head, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "report", "role", "text"))):
            if head is not None:
                if report is not None:
                    done.append(close())
                report, state, at, state_hash = {"conv_id": conv_id} | head, START, 0, None
                continue
            insert()
            edit, at = report["audit"][at], at + 1
            state = follow(state, edit, role[:1])
            if edit != "D":
                say(ROLES[state] if edit == "R" else role, text)
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if report is not None:
        yield pa.RecordBatch.from_pylist([close()])


def signatures(turns: DataFrame) -> DataFrame:
    """Fault counts and signature of every conversation in ``turns(conv_id, turn, role, text)``."""
    trimmed = F.rtrim("text", F.lit(SPACES))
    rows = with_identity(turns).select(
        "conv_id", "turn", "role", "leading", "identity", (trimmed == "").alias("empty"), (~F.right(trimmed, F.lit(1)).isin(*".!?")).alias("cut")
    )
    in_order = Window.partitionBy("conv_id").orderBy(*ordered())
    initial = F.substring("role", 1, 1)
    rows = rows.select(
        "conv_id", "turn", "identity", "empty", "cut", initial.alias("initial"),
        F.row_number().over(in_order).alias("place"),
        (F.concat(F.lag(initial).over(in_order), initial)).alias("pair"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("next_turn"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "identity").orderBy("place")) > 1
    fault = F.when(F.col("empty"), "blank").when(seen, "duplicate").when(F.col("cut"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNotNull(), GONE).otherwise(role)
    count = lambda condition: F.count(F.when(condition, 1))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda s: s["letter"]), "")
    return rows.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("turn").isNotNull() & F.col("next_turn")), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(F.col("pair").isNotNull() & ~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        joined.alias("signature"),
    )


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults, the cheapest mending edits and a digest of the result.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles may not follow
    each other. Each turn's first fault counts: ``blank``, ``duplicate`` of an earlier turn, or
    ``truncated``, without an end mark. ``audit`` lists the edits in order: K keeps a turn, R
    gives it the fitting role, D deletes it, I inserts an empty one. The costs are constants of
    this module; among equally cheap audits the first in ASCII order is taken.

    ``conversations(conv_id)`` names further conversations, which may have no turns; these have
    no faults and an empty audit. Null roles and texts count as empty, turns without a number
    come first, and rows without a conv_id are left out.
    """
    found = signatures(turns)
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        found = found.join(ids, "conv_id", "full").fillna(0, COUNTS).fillna("", ["signature"])
    backward = found.select("conv_id", *COUNTS, F.reverse("signature").alias("backward"))
    kinds = ", ".join(f"{c} long" for c in ["conv_id", *COUNTS, "cost"])
    # Ids split a signature that very many conversations share.
    audited = (
        backward.repartitionByRange("backward", "conv_id").sortWithinPartitions("backward").mapInArrow(_audits, f"{kinds}, audit string")
    )
    text_rows = with_identity(turns).withColumn("turn", F.col("turn").cast("long"))
    nothing = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in text_rows.schema if f.name != "conv_id"}
    reports = audited.select("conv_id", *nothing.values(), F.struct(*COUNTS, "cost", "audit").alias("report"))
    both = reports.unionByName(text_rows.withColumn("report", F.lit(None).cast(reports.schema["report"].dataType)))
    return (
        both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), *ordered())
        .select("conv_id", "report", "role", "text").mapInArrow(_repaired, f"{kinds}, audit string, repaired_sha256 string")
    )
