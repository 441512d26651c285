"""Prefix tree of conversations: which openings are shared, and how much text sharing them saves.

Conversations are cut at half depth, again and again, until blocks of ``BLOCK`` turns are left.
On the way down the prefix before every cut gets a name, so that all blocks can be built at once,
each below the named prefix it hangs from.  On the way up the totals of the lower blocks are
grafted onto the blocks above them.  A conversation of any length so takes a logarithmic number
of steps, and no task ever holds more than one block of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import attach_groups, saved

BLOCK = 64  # turns
CHUNK_BITS = 12  # turn numbers and conversation ids are handled in ranges of 4096


def named(*parts: Column | str) -> Column:
    """A 128-bit name for ``parts``: equal parts have equal names."""
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text) with the turns of every conversation numbered from 1.

    They are ordered by ``turn``, missing numbers first, and by role and text where numbers
    repeat.  Missing roles and texts become empty; rows without a ``conv_id`` are left out.
    """
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.shiftright("turn", CHUNK_BITS), F.lit(-(2**62))).alias("chunk"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = filled.groupBy("conv_id", "chunk").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("conv_id", "chunk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = filled.withColumn("place", place).join(before, ["conv_id", "chunk"])
    return placed.select("conv_id", (F.col("place") + F.col("before")).alias("depth"), "role", "text")


def carried(values: DataFrame, combine: Callable[[Column, Column], Column], start: Column, down: bool) -> DataFrame:
    """What all blocks above (``down``) or below each block of a conversation combine to.

    ``values`` has (conv_id, block, value).  Neighbouring blocks are joined to halves of the next
    larger cut until one block is left, then each half hands its result to the two it is made of.
    Returns (conv_id, block, carried), where ``start`` stands for no blocks at all.
    """
    values = saved(values, "conversation-blocks")
    if values.where("block > 0").isEmpty():
        return values.select("conv_id", "block", start.alias("carried"))
    upper, lower = (F.max(F.when(F.col("block") % 2 == side, F.col("value"))).alias(name) for side, name in enumerate(("upper", "lower")))
    halves = saved(values.groupBy("conv_id", F.shiftright("block", 1).alias("half")).agg(upper, lower), "conversation-halves")
    both = F.when(F.col("lower").isNull(), F.col("upper")).otherwise(combine(F.col("upper"), F.col("lower")))
    outer = carried(halves.select("conv_id", F.col("half").alias("block"), both.alias("value")), combine, start, down)
    joined = halves.join(outer.withColumnRenamed("block", "half"), ["conv_id", "half"])
    passed = F.col("carried")
    if down:
        of_upper, of_lower = passed, combine(passed, F.col("upper"))
    else:
        of_upper, of_lower = F.when(F.col("lower").isNull(), passed).otherwise(combine(F.col("lower"), passed)), passed
    first = joined.select("conv_id", (F.col("half") * 2).alias("block"), of_upper.alias("carried"))
    second = joined.where("lower is not null").select("conv_id", (F.col("half") * 2 + 1).alias("block"), of_lower.alias("carried"))
    return first.unionByName(second)


def visits_of(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation at every depth: (conv_id, block, depth, name, parent, size of the last text).

    ``name`` stands for all turns down to that depth and ``parent`` for all but the last.
    """
    turn = F.struct("depth", named("role", "text").alias("said"), F.char_length("text").cast("long").alias("size"))
    keyed = in_order(turns).select("conv_id", F.expr(f"(depth - 1) div {BLOCK}").alias("block"), turn.alias("turn"))
    blocks = saved(keyed.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns")), "conversation-turns")
    root = named(F.lit("no turns"))
    said = blocks.select("conv_id", "block", named("turns.said").alias("said"))
    after_full = blocks.where(F.size("turns") == BLOCK).select("conv_id", (F.col("block") + 1).alias("block"), F.lit(None).cast("struct<a: long, b: long>").alias("said"))
    values = said.unionByName(after_full).groupBy("conv_id", "block").agg(F.coalesce(F.max("said"), root).alias("value"))
    above = saved(carried(values, named, root, down=True), "conversation-cuts")
    at_end = above.select("conv_id", (F.col("block") - 1).alias("block"), F.col("carried").alias("cut"))

    def follow(path: Column, turn: Column) -> Column:
        parent = F.element_at(path, -1)["name"]
        return F.concat(path, F.array(F.struct(turn["depth"].alias("depth"), named(parent, turn["said"]).alias("name"), parent.alias("parent"), turn["size"].alias("size"))))

    top = F.struct(F.lit(0).cast("long").alias("depth"), F.col("carried").alias("name"), F.col("carried").alias("parent"), F.lit(0).cast("long").alias("size"))
    paths = F.aggregate("turns", F.array(top), follow)
    below = (
        blocks.join(above, ["conv_id", "block"])
        .join(at_end, ["conv_id", "block"], "left")
        .select("conv_id", "block", "cut", F.inline(F.slice(paths, 2, BLOCK)))
        .withColumn("name", F.when(F.col("depth") % BLOCK == 0, F.col("cut")).otherwise(F.col("name")))  # as the next block calls it
        .drop("cut")
    )
    roots = conversations.select("conv_id").where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("depth"), root.alias("name"),
        F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("size"),
    )
    return below.unionByName(roots)


def digests_of_ends(visits: DataFrame) -> DataFrame:
    """(name, ends_sha256): SHA-256 of the ids of all conversations that end at a node, ascending and comma-joined.

    The ids of a node are written out in ranges by many tasks; one task then reads the ranges in
    order and keeps only the running digest, however many conversations end there.
    """
    ends = visits.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = ends.groupBy("name", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(ids.alias("ids"))
    ranges = ranges.repartition("name").sortWithinPartitions("name", "chunk").select("name.a", "name.b", "ids")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = running = None
        for rows in batches:
            done = []
            for a, b, ids in zip(rows["a"], rows["b"], rows["ids"]):
                if node == (a, b):
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["a", "b", "ends_sha256"])

    return ranges.mapInPandas(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("name"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of all conversations.

    ``turns`` has (conv_id, turn, role, text); ``in_order`` says how odd rows are treated.
    ``conversations`` (conv_id) may name conversations without turns as well.  A node is a
    distinct sequence of first turns, from the empty one at depth 0 on.  Its members are the
    conversations that start with it, and its subtree includes itself.  No conversations at
    all give no rows.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256).  ``conv_id`` is the smallest member and names the node together with its depth.
    ``saved_tokens`` sums over the subtree what each node saves if its last turn is kept once:
    its other members times the code points of that turn.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    visits = saved(visits_of(turns, ids), "conversation-visits")
    count = F.count(F.lit(1))
    nodes = visits.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("size").alias("size"), count.alias("n_convs")
    )
    nodes = saved(nodes, "conversation-nodes")
    families = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(count.alias("n_children"))
    nodes = saved(nodes.join(families, "name", "left").fillna(0, ["n_children"]), "conversation-families")

    # A node's own share is booked on its smallest member.  Summed from the end of that
    # conversation, it reaches every node above, as they all have this member too.
    share = F.struct((F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    booked = visits.select("conv_id", "block", "depth", "name").join(nodes.select("conv_id", "depth", share.alias("own")), ["conv_id", "depth"], "left")
    total = lambda side: F.coalesce(F.sum(f"own.{side}"), F.lit(0)).alias(side)
    add = lambda x, y: F.struct(*((x[side] + y[side]).alias(side) for side in ("leaves", "saved")))
    blocks = booked.groupBy("conv_id", "block").agg(total("leaves"), total("saved")).select("conv_id", "block", F.struct("leaves", "saved").alias("value"))
    nothing = F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    grafts = carried(blocks, add, nothing, down=False)
    upward = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    sums = booked.select("conv_id", "block", "name", *(F.coalesce(F.sum(f"own.{side}").over(upward), F.lit(0)).alias(side) for side in ("leaves", "saved")))
    totals = sums.join(grafts, ["conv_id", "block"]).groupBy("name").agg(
        F.sum(F.col("leaves") + F.col("carried.leaves")).alias("n_leaves"), F.sum(F.col("saved") + F.col("carried.saved")).alias("saved_tokens")
    )

    parents = nodes.where("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = nodes.select("parent", "name")
    links = attach_groups(children, parents, ["parent"], "n_children").select("name", "parent_conv_id")
    return (
        nodes.join(totals, "name")
        .join(links, "name", "left")
        .join(digests_of_ends(visits), "name", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
