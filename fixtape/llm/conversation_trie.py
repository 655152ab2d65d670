"""A trie of conversations that start alike, with totals for every subtree.

Conversations that share their first turns share the nodes of a trie, so a language model
has to read these turns only once. Every node is named by a 128-bit digest of the turns that
lead to it, which all conversations compute on their own: turn by turn, the digests of
(depth, turn) are combined by exclusive-or.

Subtree totals need no walk up the trie, as the conversations are its paths. The values of a node
are counted on one conversation that passes through it. Each conversation sums what is counted on
it from every turn to its end, and a node's total is the sum of these over its members.

No conversation, however long, is sorted or summed up in one task: turns are numbered by
their place in a sort over all tasks, and running digests are taken over ``STRETCH`` turns
and then over stretches. The digest over the ids that end at one node must be taken in
order; its task streams them in blocks and holds one block at a time.

Defined results for odd rows: turns with a null conversation id are left out; a null turn
number comes first; a null role or text counts as empty; turns with equal numbers are in
order of role and text, and equal rows count as often as they occur; no rows give no nodes;
other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtape.llm.text import broadcast_if_small
from fixtape.session import shared_dir

STRETCH = 4096
#: Conversation ids whose texts are joined before they are digested.
ID_BLOCK = 4096


def number_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv, pos, a, b, bytes): the place of every turn in its conversation, from 1, with a
    128-bit digest and the UTF-8 length of its text."""
    order = ["conv", "turn", "role", "text"]
    turns = conversations.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv", F.monotonically_increasing_id().alias("at"), F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit("second"), "text", "role").alias("b"), F.octet_length("text").cast("long").alias("bytes")).checkpoint()
    task = F.shiftright("at", 33)
    earlier = Window.partitionBy("conv").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Only conversations that go on from one task to the next have turns before their first here.
    before = placed.groupBy("conv", task.alias("task")).agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(earlier)).filter("before is not null").drop("n")
    here = F.row_number().over(Window.partitionBy("conv", "task").orderBy("at"))
    return placed.withColumn("task", task).withColumn("here", here).join(broadcast_if_small(before), ["conv", "task"], "left").select(
        "conv", (F.col("here") + F.coalesce("before", F.lit(0))).alias("pos"), "a", "b", "bytes")


def share_heads(turns: DataFrame, group: int = 5, spread: int = 9) -> tuple[DataFrame, DataFrame]:
    """Rebuild conversations so that they share beginnings: number c starts with the first h
    turns of the first conversation of its group of ``group`` numbers, followed by its own
    turns after its first h, where h is the crc32 of c modulo ``spread``.

    Returns the turns as ``number_turns`` gives them, and ``(conv, length)``."""
    sizes = turns.groupBy("conv").agg(F.max("pos").alias("n")).checkpoint()
    first = sizes.select(F.col("conv").alias("base"), F.col("n").alias("base_n"))
    head = F.crc32(F.col("conv").cast("string").cast("binary")) % spread
    convs = sizes.withColumns({"h": head, "base": F.col("conv") - F.col("conv") % group}).join(first, "base", "left").withColumn(
        "taken", F.least("h", F.coalesce("base_n", F.lit(0)))).select(
        "conv", "h", "base", "taken", (F.col("taken") + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("length")).checkpoint()
    own = turns.join(broadcast_if_small(convs), "conv").filter(F.col("pos") > F.col("h")).select(
        "conv", (F.col("pos") - F.col("h") + F.col("taken")).alias("pos"), "a", "b", "bytes")
    heads = turns.filter(F.col("pos") < spread).withColumnRenamed("conv", "base").join(
        convs.select("conv", "base", "h"), "base").filter(F.col("pos") <= F.col("h")).select("conv", "pos", "a", "b", "bytes")
    return heads.union(own), convs.select("conv", "length")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the node it leads to and the node before it, as structs of two numbers."""
    mixed = turns.select("conv", "pos", "bytes", F.xxhash64("pos", "a").alias("a"), F.xxhash64("pos", "b").alias("b"),
                         F.floor(F.col("pos") / STRETCH).alias("stretch"))
    within = Window.partitionBy("conv", "stretch").orderBy("pos")
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = mixed.groupBy("conv", "stretch").agg(F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y")).select(
        "conv", "stretch", F.bit_xor("x").over(earlier).alias("x"), F.bit_xor("y").over(earlier).alias("y")).filter("x is not null")
    running = mixed.withColumns({"p": F.bit_xor("a").over(within), "q": F.bit_xor("b").over(within)}).join(
        before, ["conv", "stretch"], "left")
    p, q = (F.col(own).bitwiseXOR(F.coalesce(past, F.lit(0))) for own, past in (("p", "x"), ("q", "y")))
    return running.select("conv", "pos", "bytes", F.struct(p.alias("p"), q.alias("q")).alias("node"), F.struct(
        p.bitwiseXOR(F.col("a")).alias("p"), q.bitwiseXOR(F.col("b")).alias("q")).alias("parent"))


def _path_totals(tree: DataFrame, values: list[str], paths: DataFrame) -> DataFrame:
    """Subtree sums from ``paths(conv, pos, node)``. Every node of ``tree`` has the ``conv`` and
    ``pos`` of one place where it occurs."""
    counted = paths.join(tree.select("conv", "pos", *values), ["conv", "pos"], "left").fillna(0, values).withColumn(
        "stretch", F.floor(F.col("pos") / STRETCH))
    rest = Window.partitionBy("conv", "stretch").orderBy(F.desc("pos"))
    later = Window.partitionBy("conv").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    after = counted.groupBy("conv", "stretch").agg(*(F.sum(v).alias(v) for v in values)).select(
        "conv", "stretch", *(F.sum(v).over(later).alias(f"later_{v}") for v in values)).filter(f"later_{values[0]} is not null")
    sums = counted.select("conv", "stretch", "node", *(F.sum(v).over(rest).alias(v) for v in values)).join(
        after, ["conv", "stretch"], "left")
    return sums.groupBy("node").agg(*(F.sum(F.col(v) + F.coalesce(f"later_{v}", F.lit(0))).alias(v) for v in values))


def subtree_totals(tree: DataFrame, values: list[str], paths: DataFrame | None = None) -> DataFrame:
    """Sums of ``values`` over the subtree of every node of ``tree(node, parent, ...)``, whose
    roots have a null parent.

    With ``paths(conv, pos, node)``, which lead from the roots through all nodes, each node is
    counted on the path and at the place that ``tree`` gives as ``conv`` and ``pos``. Without
    them the tree is contracted in parallel. Each round

    * rakes all leaves: their totals are final and are added to their parents;
    * compresses unary chains: of neighbours with one child each, those with the lowest number
      drawn in this round are taken out, and their child is hung on their parent.

    Then the rounds are undone from the last to the first: a node that was taken out has its own
    share plus the total of the child it had then. The number of rounds grows with the logarithm
    of the depth, and a round only costs joins of the nodes that are left."""
    if paths is not None:
        return _path_totals(tree, values, paths)
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    kids = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids")).filter("node is not null")
    live = tree.select("node", "parent", *values).join(kids, "node", "left").fillna(0, ["kids"]).checkpoint()
    rounds = []
    while not live.isEmpty():
        is_leaf, draw = F.col("kids") == 0, lambda c: F.xxhash64(F.lit(len(rounds)), c)
        raked = live.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(is_leaf).alias("gone"), F.min(F.when(~is_leaf, F.col("node"))).alias("child"),
            *(F.sum(F.when(is_leaf, F.col(v))).alias(f"raked_{v}") for v in values))
        unary = (F.col("kids") == 1) & F.col("parent").isNotNull()
        state = live.filter(~is_leaf).join(raked, "node").select(
            "node", "parent", "child", (F.col("kids") - F.col("gone")).alias("kids"), *(plus(v, F.col(f"raked_{v}")) for v in values)).withColumn(
            "out", F.coalesce(unary & (draw("node") < draw("parent")) & (draw("node") < draw("child")), F.lit(False))).checkpoint()
        out = state.filter("out")
        rounds.append((live.filter(is_leaf).select("node", *values), out.select("node", "child", *values)))
        hung = out.select(F.col("child").alias("node"), F.col("parent").alias("above"))
        gained = out.groupBy(F.col("parent").alias("node")).agg(*(F.sum(v).alias(f"gained_{v}") for v in values))
        live = state.filter("not out").join(hung, "node", "left").join(gained, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "kids", *(plus(v, F.col(f"gained_{v}")) for v in values)).checkpoint()
    totals = tree.select("node", *values).limit(0)
    for leaves, out in reversed(rounds):
        below = totals.select(F.col("node").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
        undone = out.join(below, "child").select("node", *(plus(v, F.col(f"below_{v}")) for v in values)).checkpoint()
        totals = totals.union(leaves).union(undone)
    return totals


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending, comma-joined ids of ``ends(node, conv)`` for each node."""
    block = F.floor(F.col("conv") / ID_BLOCK)
    texts = ends.groupBy("node", block.alias("block")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sha = None, None
        for frame in frames:
            done = []
            for p, q, ids in zip(frame["p"].tolist(), frame["q"].tolist(), frame["ids"]):
                if (p, q) == now:
                    sha.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, sha.hexdigest()))
                now, sha = (p, q), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["p", "q", "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, sha.hexdigest())], columns=["p", "q", "ends_sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "block").select("node.p", "node.q", "ids").mapInPandas(
        digest, "p long, q long, ends_sha256 string").select(F.struct("p", "q").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (as from :func:`number_turns`) of the
    conversations in ``lengths(conv, length)``: its smallest member ``conv_id`` and ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of its
    subtree, and ``ends_sha256`` over the ids of conversations that end there."""
    shared_dir(turns.sparkSession)
    steps = _prefixes(turns).checkpoint()
    zero = F.lit(0).cast("long")
    root: Column = F.struct(zero.alias("p"), zero.alias("q"))
    inner = steps.groupBy("node").agg(F.min("conv").alias("conv_id"), F.min("pos").cast("long").alias("depth"),
                                      F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"), F.min("parent").alias("parent"))
    top = lengths.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        root.alias("node"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("bytes"), F.lit(None).cast(
            "struct<p:bigint,q:bigint>").alias("parent"))
    nodes = inner.unionByName(top).checkpoint()
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).filter("node is not null")
    known = nodes.join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()
    paths = steps.select("conv", "pos", "node").union(lengths.select("conv", zero.alias("pos"), root.alias("node")))
    totals = subtree_totals(known.select(
        "node", "parent", F.col("conv_id").alias("conv"), F.col("depth").alias("pos"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"], paths)
    last = steps.join(lengths, "conv").filter("pos = length").select("node", "conv").union(
        lengths.filter("length = 0").select(root.alias("node"), "conv"))
    above = known.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(totals, "node").join(_id_digests(last), "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
