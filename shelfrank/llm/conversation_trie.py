"""The tree of shared beginnings of all conversations.

Every distinct sequence of first turns is a node. Conversations are first grouped by digests
of whole blocks of turns, each taken over all turns up to the block's end. A block that all
its group's conversations share is a plain chain of nodes and needs no further grouping. Only
where siblings differ are the blocks opened and grouped turn by turn, one row for each
distinct block rather than for each conversation.

Sums over subtrees need no walk over the tree. Every node belongs to its smallest member, and
a conversation owns its nodes from some depth on. So what a subtree holds is a plain sum over
its members, taken by the same grouping.

One task reads the turns of a conversation in order, but holds only one block of them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.turns import ordered, with_identity, word_count
from shelfrank.workspace import checkpoint_root

BLOCK_TURNS = 4
ROOT = bytes(16)
#: Conversation ids that are joined to one text before hashing come from a range of this size.
IDS = 4096


def _blocks(size: int):
    """Cut sorted turns into blocks and chain their digests."""
    turn = pa.struct([("digest", pa.binary()), ("parent", pa.binary()), ("words_before", pa.int64())])
    kind = pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int64()), ("before", pa.binary()), ("after", pa.binary()),
         ("turns", pa.list_(turn)), ("words", pa.int64()), ("last", pa.bool_())]
    )

    def run(batches):
        current, digest, depth, words, turns, out = None, ROOT, 0, 0, [], []

        def close(last: bool) -> None:
            out.append((current, depth - len(turns), turns[0][1], digest, turns, words, last))

        for batch in batches:
            for conv_id, identity, n_words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "identity", "n_words"))):
                if conv_id != current:
                    if turns:
                        close(True)
                    current, digest, depth, words, turns = conv_id, ROOT, 0, 0, []
                elif len(turns) == size:
                    close(False)
                    turns = []
                parent, digest = digest, hashlib.blake2b(digest + identity, digest_size=16).digest()
                turns.append((digest, parent, words))
                depth, words = depth + 1, words + n_words
            if out:
                yield _batch(out, kind)
                out.clear()
        if turns:
            close(True)
            yield _batch(out, kind)

    return run


def _batch(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)]
    names = ("digest", "parent", "words_before")
    columns[4] = [[dict(zip(names, t)) for t in turns] for turns in columns[4]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)


def _hash_ids(batches):
    """SHA-256 of each node's joined ids, which arrive in order and in pieces."""
    node, state = None, None
    for batch in batches:
        done = []
        for digest, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
            if digest != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = digest, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["digest", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["digest", "ends_sha256"])


def _by_turn(blocks: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row per node from distinct blocks; ``measures`` maps columns to how they add up.

    Blocks without siblings open into their nodes as they are; others share nodes.
    """
    nodes = blocks.select("divided", "depth", *measures, F.posexplode("turns").alias("place", "node")).select(
        "divided", "node.*", (F.col("depth") + F.col("place") + 1).alias("depth"), *measures
    )
    keys = ["digest", "parent", "words_before", "depth"]
    shared = nodes.where("divided").groupBy(*keys).agg(*(F.expr(f"{how}({c})").alias(c) for c, how in measures.items()))
    return nodes.where("not divided").select(*keys, *measures).unionByName(shared)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of turns.
    ``n_convs`` counts the conversations, ``n_children`` the different next turns and
    ``n_leaves`` the ends without a next turn at or below the node. ``saved_tokens`` are the
    words that need not be read again if each node at or below this one is read once.
    ``ends_sha256`` is the hash of the comma-joined ids that end here.

    ``conversations(conv_id)`` names further conversations, which may have no turns. Null roles
    and texts count as empty, turns without a number come first, repeated rows are turns of
    their own, and rows without a conv_id are left out. Without conversations there is no row.
    """
    checkpoint_root(turns.sparkSession)
    rows = with_identity(turns).withColumn("n_words", word_count(F.col("text"))).drop("text")
    blocks = (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", *ordered()).select("conv_id", "identity", "n_words")
        .mapInArrow(
            _blocks(block_turns),
            "conv_id long, depth long, before binary, after binary, turns array<struct<digest:binary,parent:binary,words_before:long>>, words long, last boolean",
        )
        .checkpoint()
    )
    distinct = blocks.groupBy("before", "after", "depth").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns")
    )
    siblings = distinct.groupBy("before").agg((F.count("*") > 1).alias("divided"))
    distinct = distinct.join(siblings, "before").checkpoint()
    nodes = _by_turn(distinct, {"n_convs": "sum", "conv_id": "min"})
    children = nodes.groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children.where(F.col("digest") != F.lit(ROOT)), "digest", "left").fillna(0, ["n_children"]).checkpoint()

    ends = blocks.where("last").select("conv_id", F.col("after").alias("end"), "words")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", F.lit(ROOT).alias("end"), F.lit(0).cast("long").alias("words")))
    # Up to its first own node, a conversation repeats words of smaller ones.
    owned = nodes.groupBy("conv_id").agg(F.min("words_before").alias("own_from"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    members = ends.join(owned, "conv_id", "left").select(
        "conv_id", "end", F.coalesce("own_from", "words").alias("repeated"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    ).checkpoint()
    root = members.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("repeated").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")
    ).first()

    sums = blocks.select("conv_id", "after").join(members, "conv_id").groupBy("after").agg(F.sum("repeated").alias("repeated"), F.sum("leaf").alias("n_leaves"))
    sums = _by_turn(distinct.select("after", "depth", "turns", "divided").join(sums, "after"), {"repeated": "sum", "n_leaves": "sum"})
    owners = members.select("conv_id", F.col("repeated").alias("owner_repeated"))
    below = (
        nodes.join(sums.select("digest", "repeated", "n_leaves"), "digest").join(owners, "conv_id")
        .withColumn("saved_tokens", F.col("repeated") - F.col("owner_repeated") - (F.col("n_convs") - 1) * F.col("words_before"))
    )
    # Nodes of the first turn know their parent, so they look up themselves and crowd no key.
    parents = nodes.select(F.col("digest").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    below = below.withColumn("above", F.when(F.col("depth") > 1, F.col("parent")).otherwise(F.col("digest"))).join(parents, "above")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    below = below.select("digest", "conv_id", "depth", F.when(F.col("depth") > 1, F.col("parent_conv_id")).otherwise(root["conv_id"]).alias("parent_conv_id"), *counts)

    first_turns = nodes.where("depth = 1").count()
    top = [(ROOT, root["conv_id"], 0, None, root["n_convs"], first_turns, root["n_leaves"] if first_turns else 1, root["saved_tokens"])]
    found = below.unionByName(turns.sparkSession.createDataFrame(top if root["n_convs"] else [], below.schema))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = members.groupBy("end", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(joined.alias("ids"))
    hashes = pieces.repartition("end").sortWithinPartitions("end", "piece").mapInArrow(_hash_ids, "digest binary, ends_sha256 string")
    return found.join(hashes, "digest", "left").select(
        "conv_id", "depth", "parent_conv_id", *counts, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
