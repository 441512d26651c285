"""Connected components of an undirected edge list by min-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node id reachable.

    Each round every node takes the smallest label among itself and its neighbours, then
    jumps to its label's own label (pointer jumping), so labels travel along long chains in
    logarithmically many rounds; the rounds end when no label changes.  Labels are checkpointed to the shared checkpoint folder
    each round, keeping the plan short and making a lost executor's work re-readable.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    labels = e.select(F.col("u").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = e.join(labels.select(F.col("node").alias("v"), F.col("label").alias("offer")), "v").groupBy(
            F.col("u").alias("node")
        ).agg(F.min("offer").alias("offer"))
        moved = labels.join(offers, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        parent = moved.select(F.col("node").alias("label"), F.col("label").alias("up"))
        jumped = moved.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("up"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
