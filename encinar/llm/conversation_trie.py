"""Prefix trie of conversations: which openings they share, and how much that saves.

Every distinct sequence of first turns is a node. Each node belongs to the
chain of one of its conversations, the one whose id has the smallest hash. A
chain runs down without a gap, and a node has only about log(n) different
chains above it for n conversations, whatever their lengths and order. Sums
over subtrees go up from chain to chain in that many steps, and then along
each chain in one running sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encinar.session import written

_WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids per piece of an id list: no more can share one piece.
_IDS_PER_PIECE = 1 << 16
_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _running(rows: DataFrame, key: str, **aggregates) -> DataFrame:
    """Add running aggregates within ``key`` to rows that carry their sorted place in ``_place``.

    Each is given as the aggregate of rows, the aggregate of such results, and
    the function that joins two of them. Rows are aggregated per partition of
    the sort, and what comes before a partition is added to it, so a long
    conversation is never in one task.
    """
    rows = rows.withColumn("_part", F.shiftright("_place", 33))
    inside = Window.partitionBy(key, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, "_part").agg(*[own.alias(f"_{n}") for n, (own, _, _) in aggregates.items()])
    parts = parts.select(key, "_part", *[whole(f"_{n}").over(before).alias(f"_{n}")
                                         for n, (_, whole, _) in aggregates.items()])
    out = rows.withColumns({n: own.over(inside) for n, (own, _, _) in aggregates.items()}).join(parts, [key, "_part"])
    return out.withColumns({n: both(F.col(n), F.coalesce(F.col(f"_{n}"), F.lit(0).cast("long")))
                            for n, (_, _, both) in aggregates.items()}).drop("_part", *[f"_{n}" for n in aggregates])


def number_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``conv_id, position, role, text``: the turns of each conversation, numbered from 1.

    They are ordered by turn, NULL first; turns with one number by role and
    text. A NULL role or text becomes empty. Rows without a conversation id
    are left out.
    """
    rows = conversations.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("_turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    placed = rows.orderBy("conv_id", F.col("_turn").asc_nulls_first(), "role", "text") \
                 .withColumn("_place", F.monotonically_increasing_id())
    counted = _running(written(placed, "turns"), "conv_id", position=(F.count(F.lit(1)), F.sum, lambda a, b: a + b))
    return counted.select("conv_id", "position", "role", "text", "_place")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Add two 64-bit names of the sequence of turns up to each turn, and of the one before it.

    A name is the XOR of hashes of (position, role, text): equal sequences have equal names.
    """
    hashed = turns.withColumns({"_h1": F.xxhash64("position", "role", "text"),
                                "_h2": F.xxhash64("text", "position", "role")})
    named = _running(hashed, "conv_id", **{n: (F.bit_xor(h), F.bit_xor, lambda a, b: a.bitwiseXOR(b))
                                           for n, h in (("name1", "_h1"), ("name2", "_h2"))})
    return named.withColumns({"_up1": F.col("name1").bitwiseXOR(F.col("_h1")),
                              "_up2": F.col("name2").bitwiseXOR(F.col("_h2"))})


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum the ``values`` over the subtree of every node of a tree that is cut into chains.

    ``tree`` has ``node``, its ``chain`` and ``depth``, and ``up_chain``, the
    parent's chain (NULL for the root). Returns ``node`` and the totals under
    the values' names.
    """
    sums = [F.sum(v).alias(v) for v in values]
    tops = tree.filter("up_chain != chain").select("chain", "up_chain", (F.col("depth") - 1).alias("up_depth"))
    moved = tree.select("node", "chain", "depth", *values)
    points = [moved]
    while not moved.isEmpty():
        # What a chain has got since the last step goes to the node that it hangs from.
        moved = written(moved.groupBy("chain").agg(*sums).join(tops, "chain")
                        .groupBy(F.col("up_chain").alias("chain"), F.col("up_depth").alias("depth")).agg(*sums), "branches")
        points.append(moved)
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), points)
    placed = every.groupBy("chain", "depth").agg(F.max("node").alias("node"), *sums) \
                  .orderBy("chain", F.desc("depth")).withColumn("_place", F.monotonically_increasing_id())
    totals = _running(written(placed, "points"), "chain", **{v: (F.sum(v), F.sum, lambda a, b: a + b) for v in values})
    return totals.select("node", *values)


def _hash_id_lists(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas.

    The ids are joined in pieces of bounded size, which then stream through
    the hash in order, so a node's list is never in memory at once.
    """
    pieces = members.groupBy("node", F.floor(F.col("conv_id") / _IDS_PER_PIECE).alias("_piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for now, ids in zip(batch.column("node").to_pylist(), batch.column("_ids").to_pylist()):
                if now != node:
                    if digest is not None:
                        nodes.append(node)
                        digests.append(digest.hexdigest())
                    node, digest = now, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())],
                                             ["node", "ends_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])],
                                             ["node", "ends_sha256"])

    return (pieces.repartition("node").sortWithinPartitions("node", "_piece").select("node", "_ids")
            .mapInArrow(run, "node long, ends_sha256 string"))


def conversation_trie(conversations: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The prefix trie of conversations, one row per node.

    A node stands for a distinct sequence of first turns (role and text); the
    root, at depth 0, for the empty one. Its members are the conversations
    that begin with it. ``ids`` may name conversations (column ``conv_id``)
    that have no turns: they are members of the root alone.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in the subtree), ``saved_tokens`` (words that the subtree need not
    hold again because conversations share its turns) and ``ends_sha256`` (of
    the ids of the conversations that end here, ascending, comma-joined).
    Turns are ordered and NULLs read as in ``number_turns``. Without
    conversations there is no node. Other columns are ignored.
    """
    turns = _prefixes(number_turns(conversations, conv_id, turn, role, text))
    turns = written(turns.select("conv_id", "position", "name1", "name2", "_up1", "_up2",
                                 F.regexp_count("text", F.lit(_WORD)).cast("long").alias("_words")), "prefixes")
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("_length"))
    if ids is not None:
        named = ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("_length"))
        lengths = lengths.unionByName(named).groupBy("conv_id").agg(F.max("_length").alias("_length"))
    least = F.min_by("conv_id", F.struct(F.xxhash64("conv_id"), "conv_id")).alias("chain")
    nodes = turns.groupBy("position", "name1", "name2").agg(
        F.min("conv_id").alias("conv_id"), least, F.count(F.lit(1)).alias("n_convs"), F.max("_words").alias("_words"),
        F.min("_up1").alias("_up1"), F.min("_up2").alias("_up2"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id() + 1), "nodes")
    zero = F.lit(0).cast("long")
    root = lengths.agg(F.min("conv_id").alias("conv_id"), least, F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0") \
        .select(zero.alias("node"), zero.alias("position"), "conv_id", "chain", "n_convs",
                zero.alias("_words"), zero.alias("name1"), zero.alias("name2"))
    above = nodes.drop("_up1", "_up2").unionByName(root)
    parents = above.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("chain").alias("up_chain"),
                           (F.col("position") + 1).alias("position"), F.col("name1").alias("_up1"), F.col("name2").alias("_up2"))
    linked = written(nodes.join(parents, ["position", "_up1", "_up2"], "left").drop("_up1", "_up2")
                     .unionByName(root, allowMissingColumns=True).withColumnRenamed("position", "depth"), "linked")
    children = linked.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")) \
                     .agg(F.count(F.lit(1)).alias("n_children"))
    tree = written(linked.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("_words")}), "trie")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])

    last = turns.join(lengths, "conv_id").filter("position = _length").select("conv_id", "position", "name1", "name2")
    ends = last.join(nodes.select("node", "position", "name1", "name2"), ["position", "name1", "name2"]).select("node", "conv_id")
    ends = ends.unionByName(lengths.filter("_length = 0").select(zero.alias("node"), "conv_id"))
    return (tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(_hash_id_lists(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)).alias("ends_sha256")))
