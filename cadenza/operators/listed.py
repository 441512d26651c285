"""Stored tables that are changed file by file.

A table is a folder with data files and lists of them.  The newest complete list names the files
that make up the table.  A change writes new files beside the old ones and then a new list, which
keeps every file the change did not touch.  Readers so see the old table or the new one, and a
change that was stopped leaves only files that no list names.  Old lists and files stay for
readers that are still on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.operators import merge


def file_name(path: str) -> str:
    """What tells a data file from all others, however its path is spelled."""
    return unquote(path).rsplit("/", 1)[-1]


class ListedTable:
    """A table under ``folder``; its rows have ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def version(self) -> int:
        """Number of the newest complete list, 0 before the first."""
        return max((n for n, _ in merge.committed(self.spark, f"{self.folder}/lists")), default=0)

    def files(self, version: int | None = None) -> list[str]:
        """The files of the table now, or as of an older version."""
        lists = dict(merge.committed(self.spark, f"{self.folder}/lists"))
        if not lists:
            return []
        return [r.file for r in self.spark.read.schema("file string").parquet(lists[version or max(lists)]).collect()]

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """The rows of ``files``, or of the whole table."""
        chosen = list(self.files() if files is None else files)
        return self.spark.read.schema(self.schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, by: str | None = None) -> list[str]:
        """Write ``rows`` to new files, which belong to the table once a list names them.

        With ``by``, no file holds rows of two values of that column; the column itself is only
        part of the folder names (``<by>=<value>``).
        """
        path = f"{self.folder}/data/{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(by) if by else rows.write
        writer.parquet(path)
        return list(self.spark.read.schema(self.schema).parquet(path).inputFiles())

    def publish(self, files: Iterable[str], number: int | None = None) -> None:
        """Make ``files`` the table, as version ``number`` (default: the next one) unless that exists."""
        listed = self.spark.createDataFrame([(f,) for f in files], "file string").coalesce(1)
        merge.write_snapshot(self.spark, listed, f"{self.folder}/lists", number or self.version() + 1)

    def holding(self, condition: Column | None = None, keys: DataFrame | None = None) -> set[str]:
        """Names of the files with rows that meet ``condition``, or whose key is in ``keys`` (one column)."""
        files = self.files()
        if not files:
            return set()
        rows = self.read(files).select("*", F.col("_metadata.file_path").alias("_file"))
        found = rows.where(condition) if keys is None else rows.join(keys, keys.columns, "left_semi")
        return {file_name(r._file) for r in found.select("_file").distinct().collect()}

    def replace(self, touched: set[str], rows: DataFrame) -> None:
        """Put ``rows`` in place of the files with the names ``touched``."""
        if touched:
            self.publish([f for f in self.files() if file_name(f) not in touched] + self.write(rows))

    def part(self, names: set[str]) -> DataFrame:
        """The rows of the files with these names."""
        return self.read(f for f in self.files() if file_name(f) in names)
