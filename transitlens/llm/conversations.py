"""The trie of conversations that begin alike, with totals for every subtree.

Each distinct beginning of a conversation is a node: a model that keeps its state
there need not read those turns again for the other conversations that share them.
Totals over subtrees come from parallel tree contraction. Each round compresses all
unary chains, by joins that double the distance covered, and then rakes all leaves
into their parents. The rounds are undone in reverse to give every node its total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.scans import running, stored

# Turns are numbered and hashed in chunks of about so many, also within a conversation.
CHUNK_TURNS = 512
NO_ENDS = hashlib.sha256(b"").hexdigest()
PREFIX = ["depth", "a", "b"]


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``role`` and ``text`` of every turn: ``depth`` counts from 1
    by ``turn``, nulls first, then by role and text. Null roles and texts become empty.
    Rows without a ``conv_id`` belong to no conversation and go."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-1 << 62)).alias("chunk"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    return running(rows, ["conv_id"], "chunk", order, {"depth": F.lit(1)}).select("conv_id", "depth", "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with 128 bits, ``a`` and ``b``, that name the turns up to it, and those
    that name the ones before it. Each turn is hashed with its depth; as the exclusive
    or of such hashes can be taken in any order, long conversations are hashed in parts."""
    own = {"a": F.xxhash64("depth", "role", "text"), "b": F.xxhash64(F.lit("b"), "text", "role", "depth")}
    rows = in_order(turns).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
        *[h.alias(f"own_{n}") for n, h in own.items()], F.floor(F.col("depth") / CHUNK_TURNS).alias("chunk"))
    hashed = running(rows, ["conv_id"], "chunk", ["depth"], {n: F.col(f"own_{n}") for n in own},
                     F.bit_xor, Column.bitwiseXOR)
    before = [F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"before_{n}") for n in own]
    return hashed.select("conv_id", *PREFIX, "bytes", *before)


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for the ids of each prefix, from rows in order, however many there are."""
    now, digest = None, None
    for frame in frames:
        done = []
        for prefix, ids in frame.groupby(PREFIX, sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if prefix == now:
                digest.update(b"," + text)
                continue
            if now is not None:
                done.append((*now, digest.hexdigest()))
            now, digest = prefix, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=[*PREFIX, "ends_sha256"])
    if now is not None:
        yield pd.DataFrame([(*now, digest.hexdigest())], columns=[*PREFIX, "ends_sha256"])


def _sum(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _compress(tree: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """The nodes of all unary chains with the node below their chain and what to add to
    its total; and the tree without them."""
    one = (F.col("children") == 1) & F.col("parent").isNotNull()
    child = tree.select(F.col("node").alias("below"), F.col("edge").alias("below_edge"), one.alias("more"))
    chains = stored(tree.where(one).join(child, F.col("only_child") == F.col("below")).select(
        "node", "parent", "edge", "below", _sum("own", "below_edge").alias("gain"), "more"), "trie")
    if chains.isEmpty():
        return None, tree
    inner = chains.select(F.col("below").alias("node"))
    while not chains.where("more").isEmpty():
        # Each node unites its stretch with that of the node below; the distances double.
        further = chains.select(F.col("node").alias("next"), F.col("below").alias("next_below"),
                                F.col("gain").alias("next_gain"), F.col("more").alias("next_more"))
        chains = stored(chains.where("not more").unionByName(
            chains.where("more").join(further, F.col("below") == F.col("next")).select(
                "node", "parent", "edge", F.col("next_below").alias("below"),
                _sum("gain", "next_gain").alias("gain"), F.col("next_more").alias("more"))), "trie")
    tops = chains.join(inner, "node", "left_anti").select(
        F.col("below").alias("end"), F.col("parent").alias("above"), _sum("gain", "edge").alias("through"))
    rest = tree.where(~one).join(tops, F.col("node") == F.col("end"), "left").select(
        "node", F.coalesce("above", "parent").alias("parent"), "own",
        F.coalesce("through", "edge").alias("edge"), "children")
    return chains.select("node", "below", "gain"), rest


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the totals of ``values`` (longs, never null) over its subtree, its
    own included.

    ``tree`` has ``node``, unique and of any type, and ``parent``, null for a root; there
    may be several roots. An empty tree has no totals.
    """
    alive = tree.select("node", "parent", F.array(*[F.col(v).cast("long") for v in values]).alias("own"),
                        F.array(*[F.lit(0).cast("long") for _ in values]).alias("edge"))
    rounds = []
    while True:
        children = alive.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(
            F.count("*").alias("children"), F.min("node").alias("only_child"))
        alive = stored(alive.join(children, F.col("node") == F.col("of"), "left").select(
            "node", "parent", "own", "edge", F.coalesce("children", F.lit(0)).alias("children"), "only_child"), "trie")
        if alive.where("parent is not null").isEmpty():
            break
        chains, rest = _compress(alive)
        rest = stored(rest.select("node", "parent", "own", "edge", "children"), "trie")
        leaf = (F.col("children") == 0) & F.col("parent").isNotNull()
        passed = rest.where(leaf).select("parent", _sum("own", "edge").alias("up")).groupBy(
            F.col("parent").alias("of")).agg(F.array(*[F.sum(F.col("up")[i]) for i in range(len(values))]).alias("up"))
        rounds.append((chains, rest.where(leaf).select("node", "own")))
        alive = rest.where(~leaf).join(passed, F.col("node") == F.col("of"), "left").select(
            "node", "parent", F.when(F.col("up").isNull(), F.col("own")).otherwise(_sum("own", "up")).alias("own"), "edge")
    totals = alive.select("node", "own")
    for chains, leaves in reversed(rounds):
        totals = totals.unionByName(leaves)
        if chains is not None:
            ends = totals.select(F.col("node").alias("end"), "own")
            totals = totals.unionByName(stored(chains.join(ends, F.col("below") == F.col("end")).select(
                "node", _sum("gain", "own").alias("own")), "trie"))
    return totals.select("node", *[F.col("own")[i].alias(v) for i, v in enumerate(values)])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (roles and texts) of the conversations in ``turns``.

    ``conv_id`` is the smallest conversation that begins so, and with ``depth``, the
    number of turns, names the node; ``parent_conv_id`` names its parent in the same way.
    ``n_convs`` counts the conversations, ``n_children`` the ways in which they go on
    and ``n_leaves`` those in which they end without another going on. ``saved_tokens``
    is the text (in bytes) of the subtree that need not be read again. ``ends_sha256``
    is the digest of the conversations that end here.

    ``conversations`` adds those without turns, which end at the root; their ``conv_id``
    may repeat. Without any conversation there is no root. Turns are put in order as
    ``in_order`` does; repeated rows are turns of their own.
    """
    rows = stored(_prefixes(turns), "trie")
    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct(*PREFIX), "depth").alias("x")).select("conv_id", "x.*")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(
            ends, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in PREFIX])
        ends = ends.unionByName(silent)
    ends = stored(ends.select("conv_id", *PREFIX), "trie")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in PREFIX], "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"),
        *[F.lit(None).cast("long").alias(c) for c in ("before_a", "before_b")])
    nodes = stored(rows.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.first("before_a").alias("before_a"), F.first("before_b").alias("before_b")).unionByName(root), "trie")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"),
                         F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    digests = ends.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "conv_id").mapInPandas(
        _digests, "depth long, a long, b long, ends_sha256 string")
    key = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = stored(nodes.join(above, ["depth", "before_a", "before_b"], "left").select(
        *PREFIX, "conv_id", "n_convs", "parent_conv_id", key.alias("node"), parent.alias("parent"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie")
    children = tree.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(tree.join(children, "node", "left").join(digests, PREFIX, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS))}), "trie")
    totals = subtree_totals(
        tree.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), ["n_leaves", "saved_tokens"])
    return tree.drop("saved_tokens").join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
