"""Whole-table comparison that moves no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest(df: DataFrame) -> tuple:
    """Row count and the sum of all rows' hashes; order does not matter, repeats and NULLs do."""
    marks = [F.col(c).isNull() for c in df.columns]
    row = F.xxhash64(*df.columns, *marks).cast("decimal(20,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row)).first())


def require_digest(df: DataFrame, expected: tuple, what: str) -> DataFrame:
    """``df`` itself; fails if its rows are not those that ``expected`` was taken from."""
    found = digest(df)
    if found != expected:
        raise RuntimeError(f"{what}: {found[0]} rows differ from the {expected[0]} of their source")
    return df
