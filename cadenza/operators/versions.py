"""Versioned rows: keep the latest delivery of each key, or one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str, first: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (the smallest when ``first``).

    Rows equal in key and version must be identical copies, so which copy survives does not
    matter.  One exchange on the key, then a sort inside each partition; the output stays
    hash-partitioned on ``key`` so a following join on it needs no further shuffle of this side.
    """
    order = F.col(version).asc() if first else F.col(version).desc()
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing a key are copies.

    Copies are found by sorting, which takes less memory than a hash table of all rows.
    """
    return latest_per_key(df.repartition(key), key, key)
