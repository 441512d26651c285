"""What several corpus operators share: saved intermediate tables and a lookup that tolerates huge groups."""

from __future__ import annotations

import gc
from collections.abc import Callable, Sequence
from sys import getsizeof

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The result has a short plan, is never computed twice and survives lost executors.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: str) -> F.Column:
    """``text`` with A-Z folded to a-z and every other character left as it is."""
    c = F.col(text)
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(F.translate(c, UPPER, UPPER.lower()))


def attach_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, largest: int = 1000) -> DataFrame:
    """Inner-join ``groups`` (one row per key, ``size`` members each) back to their member ``rows``.

    The ``largest`` groups are broadcast, so their members stay where they are.  Any other
    group holds less than 1/``largest`` of all rows, so no task of the shuffled join is
    dominated by one key.  Both inputs are read twice: pass saved tables.
    """
    top = F.broadcast(groups.orderBy(F.desc(size), *keys).limit(largest))
    heavy = rows.join(top, list(keys))
    light = rows.join(top.select(*keys), list(keys), "left_anti").join(groups, list(keys))
    return heavy.unionByName(light)


class WordCache(dict):
    """A per-worker memo of a function of one word.

    ``trim`` keeps its memory under twice ``limit`` bytes: a full memo is set aside, and words
    that are still in use come back from there.
    """

    def __init__(self, compute: Callable, limit: int = 64_000_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.size = 0
        self.aside: dict = {}

    def __missing__(self, word):
        value = self.aside.get(word)
        if value is None:
            value = self.compute(word)
        self[word] = value
        self.size += 100 + getsizeof(word) + getsizeof(value)
        return value

    def trim(self) -> None:
        """Set a full memo aside; call it between documents."""
        if self.size > self.limit:
            self.aside = dict(self)
            self.clear()
            self.size = 0


def small_enough(df: DataFrame, limit: int = 1_000_000, items: str | None = None) -> DataFrame:
    """Hint a broadcast of a saved table of short rows if it has at most ``limit`` of them.

    If the rows hold an array ``items``, its elements count as well.
    """
    size = F.lit(1) if items is None else 1 + F.size(items)
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= limit else df


_held: dict = {}


def held_by_worker(build: Callable, shared):
    """``build(shared)``, kept by the worker process for its next tasks with the same broadcast value.

    Only the latest result is kept, so a worker never holds the memos of two operators.
    """
    key = (build, id(shared))
    if key not in _held:
        _held.clear()
        gc.collect()
        _held[key] = (build(shared), shared)
    return _held[key][0]


def release_held() -> None:
    """Free what ``held_by_worker`` keeps in this worker; for operators that need the memory themselves."""
    if _held:
        _held.clear()
        gc.collect()
