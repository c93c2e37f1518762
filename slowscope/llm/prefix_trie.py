"""Prefix trie of conversations: which beginnings are shared, and what sharing them saves.

A node is a distinct sequence of first turns. The trie is walked as one long
list of arcs, an enter and an exit arc for every node (an Euler tour). Ranking
that list gives each arc its place, and whatever is summed over a subtree is then
the difference of two running totals: at the node's exit and at its entry.
No step depends on the depth of the trie, and neither a very common first turn
nor a very long conversation ends in one task.
"""

from __future__ import annotations

import hashlib
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowscope.llm.common import stored
from slowscope.llm.list_ranking import list_rank
from slowscope.operators.sequence import in_order, running, with_next

KEY = ["k1", "k2"]  # 128-bit hash of a sequence of turns; the empty one has zeros


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the conversation, ``depth``, the keys of its first turns with and without this one, ``chars``."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    rows = rows.select("*", F.xxhash64(F.lit(1), "role", "text").alias("t1"), F.xxhash64(F.lit(2), "role", "text").alias("t2"), F.length("text").alias("chars"))
    placed = running(in_order(rows.withColumn("one", F.lit(1).cast("long")), "conv_id", "turn", "role", "text", keep=["conv_id", "t1", "t2", "chars", "one"]), ["conv_id"], depth=("sum", "one"))
    # A turn hashed with its position: the exclusive or of such hashes identifies a sequence.
    turn = [F.xxhash64("depth", "t1", "t2").alias("t1"), F.xxhash64("depth", "t2", "t1").alias("t2")]
    summed = running(placed.select("at", "part", "conv_id", "depth", "chars", *turn), ["conv_id"], k1=("bit_xor", "t1"), k2=("bit_xor", "t2"))
    above = [F.col(k).bitwiseXOR(F.col(t)).alias(f"above_{k}") for k, t in zip(KEY, ("t1", "t2"))]
    return stored(summed.select("conv_id", "depth", "chars", *KEY, *above), "prefixes")


def digest_of_ids(ends: DataFrame, chunk: int = 500) -> DataFrame:
    """SHA-256 of the comma-joined ids, in ascending order, for every key of ``ends (k1, k2, conv_id)``.

    Ids are joined in chunks where they lie sorted; a key's chunks then stream through its digest.
    """

    def join(batches):
        for batch in batches:
            rows = []
            for key, run in groupby(zip(batch.k1.tolist(), batch.k2.tolist(), batch.conv_id.tolist()), itemgetter(0, 1)):
                ids = [conv for _, _, conv in run]
                rows += [(*key, ids[i], ",".join(map(str, ids[i : i + chunk]))) for i in range(0, len(ids), chunk)]
            yield pd.DataFrame(rows, columns=[*KEY, "first", "ids"])

    def digest(batches):
        key, sha = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(batch.k1, batch.k2, batch.ids):
                if (k1, k2) == key:
                    sha.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, sha.hexdigest()))
                key, sha = (k1, k2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, sha.hexdigest())], columns=[*KEY, "ends_sha256"])

    joined = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInPandas(join, "k1 long, k2 long, first long, ids string")
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInPandas(digest, "k1 long, k2 long, ends_sha256 string")


def tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The arcs of the Euler tour as links ``id, next``, and ``node, parent, parent_conv_id`` of all nodes.

    Node ``n`` has the enter arc ``2n`` and the exit arc ``2n + 1``. In the order
    of parents, each parent followed by its children, the arc that follows is
    always the entry of the next row, or the exit of the parent if the next row is another parent's.
    """
    head = nodes.select(*KEY, F.lit(0).alias("child"), "conv_id", "node", F.col("node").alias("head"), F.col("conv_id").alias("head_conv"))
    none = F.lit(0).cast("long")
    child = nodes.where("depth > 0").select(F.col("above_k1").alias("k1"), F.col("above_k2").alias("k2"), F.lit(1).alias("child"), "conv_id", "node", none.alias("head"), none.alias("head_conv"))
    rows = in_order(head.unionByName(child), *KEY, "child", "conv_id", keep=[*KEY, "child", "node", "head", "head_conv"])
    named = with_next(running(rows, KEY, parent=("sum", "head"), parent_conv_id=("sum", "head_conv")), "after", "child", "node")
    more = F.coalesce(F.col("after.child") == 1, F.lit(False))
    arcs = named.select((2 * F.col("node") + F.col("child")).alias("id"), F.when(more, 2 * F.col("after.node")).otherwise(2 * F.col("parent") + 1).alias("next"))
    root = nodes.where("depth = 0").select((2 * F.col("node") + 1).alias("id"), F.lit(None).cast("long").alias("next"))
    return arcs.unionByName(root), named.where("child = 1").select("node", "parent", "parent_conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of ``turns (conv_id, turn, role, text)``.

    Turns are ordered by ``turn`` (null first), then by role and text; a null role
    or text counts as an empty one, and a repeated row as a turn of its own. Turns without ``conv_id``
    belong to no conversation. ``conversations (conv_id)`` may name more
    conversations, without turns. Other columns are ignored.

    Returns for each node ``conv_id``, the least conversation that starts with
    it; ``depth``; ``parent_conv_id``; ``n_convs``, the conversations that start with it; ``n_children``;
    ``n_leaves``, childless nodes in its subtree; ``saved_tokens``, the code points that need not be stored or
    processed again below and at this node; and ``ends_sha256``, the digest of the conversations that end here.
    The root is the node of depth 0. Without conversations there are no nodes.
    """
    steps = prefixes(turns)
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(k) for k in KEY]))
    last = stored(last, "conversation-ends")
    shared = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    found = steps.groupBy(*KEY, "above_k1", "above_k2", "depth", "chars").agg(*shared)
    zero = F.lit(0).cast("long")
    root = last.agg(*shared).where("n_convs > 0").select(*[zero.alias(k) for k in (*KEY, "above_k1", "above_k2", "depth")], F.lit(0).alias("chars"), "conv_id", "n_convs")
    nodes = stored(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")

    links, parents = tour(nodes)
    parents = stored(parents, "trie-parents")
    children = parents.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    nodes = stored(nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long")), "trie-nodes")

    enter = nodes.select((2 * F.col("node")).alias("id"), "leaf", "saved")
    arcs = list_rank(links).join(enter, "id", "left").select((-F.col("rank")).alias("place"), F.expr("id div 2").alias("node"), F.coalesce("leaf", zero).alias("leaf"), F.coalesce("saved", zero).alias("saved"), F.lit(0).alias("tour"))
    totals = running(in_order(arcs, "place"), ["tour"], leaves=("sum", "leaf"), savings=("sum", "saved"))
    within = totals.groupBy("node").agg((F.max("leaves") - F.min("leaves")).alias("leaves"), (F.max("savings") - F.min("savings")).alias("savings"))

    digests = digest_of_ids(last)
    nothing = hashlib.sha256(b"").hexdigest()
    return nodes.join(within, "node").join(parents, "node", "left").join(digests, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.col("leaf")).alias("n_leaves"), (F.col("savings") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
