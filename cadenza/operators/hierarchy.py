"""Walking a parent pointer: fixed-depth ancestor columns and the full ancestor closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir


def ancestor_closure(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All (node, ancestor, depth) reachable by following ``edges`` (node, parent) one or more times.

    Breadth-first: each round joins the newest frontier to the edges once and drops pairs
    already found, so every ancestor appears once at its smallest depth and a cycle ends the
    walk instead of looping.  Each round's frontier and the result so far are checkpointed to
    the shared checkpoint folder, which keeps the plan short however deep the tree is and lets
    a lost executor's work be re-read instead of recomputed from the first round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    step = edges.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("depth")).distinct()
    frontier = step.checkpoint()
    found = frontier
    depth = 1
    while max_depth is None or depth < max_depth:
        depth += 1
        nxt = (
            frontier.alias("f")
            .join(edges.alias("e"), F.col("f.ancestor") == F.col("e.node"))
            .select(F.col("f.node").alias("node"), F.col("e.parent").alias("ancestor"), F.lit(depth).alias("depth"))
            .join(found.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
            .distinct()
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        found = found.unionByName(nxt).checkpoint()
        frontier = nxt
    return found
