"""Joins of a large table with a smaller one on a key that a few values dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARE = 10_000
NULL_SHARES = 16


def frequent_keys(rows: DataFrame, key: str, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Values of ``key`` with more than ``rows_per_share`` rows, and in ``_shares`` the number of shares for them."""
    shares = F.ceil(F.count(F.lit(1)) / F.lit(rows_per_share)).cast("int")
    return rows.groupBy(key).agg(shares.alias("_shares")).where("_shares > 1")


def copies_per_share(small: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """``small`` with one copy of a row for each share of its key, numbered in ``_share``; other rows stand once."""
    last = F.coalesce("_shares", F.lit(1)) - 1
    return small.join(F.broadcast(frequent), key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), last))).drop("_shares")


def join_shared(
    rows: DataFrame, small: DataFrame, key: str, spread_by: str, how: str = "inner", counted: DataFrame | None = None, rows_per_share: int = ROWS_PER_SHARE
) -> DataFrame:
    """Join on ``key`` with the rows of each frequent key dealt over several tasks by the hash of ``spread_by``.

    A key gets one share per ``rows_per_share`` rows, and only the rows of ``small`` that frequent
    keys need are repeated, once per share, so the data moved follows the two tables.  Keys are
    counted in ``counted``, by default ``rows`` itself; give a stored table with about the same
    rows per key where ``rows`` costs much to compute.  ``how`` is inner, left, left_semi or
    left_anti, which all treat each row of ``rows`` on its own.
    """
    frequent = frequent_keys(rows if counted is None else counted, key, rows_per_share)
    # rows without a key match nothing, so they may go anywhere
    shares = F.when(F.col(key).isNull(), F.lit(NULL_SHARES)).otherwise(F.coalesce("_shares", F.lit(1)))
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_share", F.pmod(F.hash(spread_by), shares)).drop("_shares")
    return dealt.join(copies_per_share(small, frequent, key), [key, "_share"], how).drop("_share")
