"""A current-state table kept as committed snapshot folders, merged by key and version.

Without a table format that supports MERGE, a keyed upsert is written copy-on-write: each merge
writes a new snapshot folder ``v=<number>.<attempt>`` and readers take the highest committed
one; an attempt that died before committing is ignored, so a retry never needs to remove it.  A
merge that would change nothing writes nothing, so re-running it leaves the table as it is,
and a merge given an explicit number that is already committed is skipped, which makes a
replayed streaming batch harmless.  Older snapshots stay for readers that are still on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.versions import latest_per_key
from cadenza.sources import fs


def committed(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed snapshots as (number, folder), oldest first."""
    out = []
    for name in fs.children(spark, table_dir):
        number = name[2:].split(".", 1)[0]
        if name.startswith("v=") and number.isdigit() and fs.is_complete(spark, f"{table_dir}/{name}"):
            out.append((int(number), f"{table_dir.rstrip('/')}/{name}"))
    return sorted(out)


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed snapshot, or None for an empty table."""
    done = committed(spark, table_dir)
    return done[-1][1] if done else None


def read_current(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    path = current_snapshot(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def merge_latest(spark: SparkSession, incoming: DataFrame, table_dir: str, key: str, version: str, number: int | None = None) -> str | None:
    """Upsert ``incoming`` into the table: per ``key`` the row with the greatest ``version`` wins.

    Returns the folder of the snapshot that is current afterwards.
    """
    done = committed(spark, table_dir)
    if number is not None and number in {n for n, _ in done}:
        return current_snapshot(spark, table_dir)
    schema = incoming.schema
    current = read_current(spark, table_dir, schema)
    newest = latest_per_key(incoming, key, version)
    kept = current.select(key, F.col(version).alias("_kept"))
    changes = newest.join(kept, key, "left").where(F.col("_kept").isNull() | (F.col(version) > F.col("_kept")))
    if number is None and changes.isEmpty():
        return current_snapshot(spark, table_dir)
    merged = latest_per_key(current.unionByName(newest), key, version)
    target = number if number is not None else (done[-1][0] + 1 if done else 1)
    path = f"{table_dir.rstrip('/')}/v={target:010d}.{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(spark: SparkSession, df: DataFrame, table_dir: str, number: int) -> str | None:
    """Write ``df`` as snapshot ``number`` unless that number is already committed (a replayed batch)."""
    if number in {n for n, _ in committed(spark, table_dir)}:
        return current_snapshot(spark, table_dir)
    path = f"{table_dir.rstrip('/')}/v={number:010d}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Every committed snapshot folder, oldest first (for tables that append one folder per batch)."""
    return [p for _, p in committed(spark, table_dir)]
