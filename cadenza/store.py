"""The store: one lazily read DataFrame per table.

A job takes ``tables``, either a folder holding ``<name>.parquet`` for each table or a
``Store`` built from DataFrames (tests use that to pass small invented tables).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadenza.schema import FIXED_SIZE, SIDE_TABLES, TABLES

LINES_PER_TASK = 500_000


class Store:
    """Named tables of one data set.  Reading is lazy; each table is scanned with its declared schema.

    ``read`` opens a table by name where the data set is not a folder of Parquet tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        read: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self._read = read or (lambda name: spark.read.schema((TABLES | SIDE_TABLES)[name]).parquet(self.path(name)))
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("store built from DataFrames has no folder")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES and name not in SIDE_TABLES:
                raise KeyError(f"unknown store table {name!r}")
            self._frames[name] = self._read(name)
        return self._frames[name]

    def dim(self, name: str) -> DataFrame:
        """A fixed-size dimension (employee, genre, media_type).

        It carries no broadcast hint: the planner broadcasts it only while its measured size is
        under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution checks the runtime
        size again) and falls back to a shuffled join beyond that, so a dimension that turns
        out larger than expected never floods the executors.
        """
        if name not in FIXED_SIZE:
            raise ValueError(f"{name} is not a fixed-size table")
        return self.table(name)

    @cached_property
    def sales_tasks(self) -> int:
        """Tasks among which shuffles of all sales are dealt: the more lines, the more tasks, so that none holds more.

        Counting the lines reads the footers of their files only.  A store built from DataFrames
        may have no lines; then its invoices count.
        """
        try:
            sales = self.table("invoice_line")
        except ValueError:
            sales = self.table("invoice")
        return max(self.spark.sparkContext.defaultParallelism, -(-sales.count() // LINES_PER_TASK))

    def by_invoice(self, name: str) -> DataFrame:
        """``invoice`` or ``invoice_line``, shuffled by invoice_id, so that joining the two needs no other shuffle."""
        return self.table(name).repartition(self.sales_tasks, "invoice_id")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every table as a temporary view ``<prefix><name>`` so SQL can read it by name."""
        names = []
        for name in TABLES:
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names

    def with_tables(self, **frames: DataFrame) -> "Store":
        """A copy of this store with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Store(self.spark, self.root, merged, self._read)


def open_store(spark: SparkSession, tables: "str | Store") -> Store:
    if isinstance(tables, Store):
        return tables
    return Store(spark, str(tables))
