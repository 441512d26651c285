"""Copies of the store's tables laid out for lookups and joins on chosen columns.

Where a database would keep an index, each column gets a copy of its table:

- Id columns are bucketed by value.  The table that the ids name is bucketed by its own id into
  as many buckets, so a join of the two needs no shuffle and a lookup reads one bucket.
- Text and measures are range-partitioned and sorted, so Parquet's min/max statistics let a
  lookup or a range filter skip all other files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.compare import digest, require_digest
from cadenza.session import new_run_dir
from cadenza.store import open_store

FILES_PER_BUCKET = 4

# (table, column, the table whose rows the column names)
LOOKUPS = [
    ("employee", "title", None),
    ("invoice", "customer_id", "shopper"),
    ("invoice", "billing_country", None),
    ("invoice", "billing_city", None),
    ("invoice", "total", None),
    ("invoice_line", "invoice_id", "invoice"),
    ("invoice_line", "track_id", "track"),
    ("track", "album_id", "album"),
    ("track", "genre_id", "genre"),
    ("track", "milliseconds", None),
    ("album", "artist_id", "artist"),
    ("shopper", "support_rep_id", "employee"),
    ("shopper", "country", None),
    ("playlist_track", "track_id", "track"),
    ("playlist_track", "playlist_id", "playlist"),
]


def write_bucketed(df: DataFrame, column: str, name: str, path: str, buckets: int) -> DataFrame:
    """Save ``df`` as catalog table ``name``, bucketed by ``column``, with its files under ``path``.

    Each bucket is written by up to FILES_PER_BUCKET tasks, so one frequent value does not hold
    up a single task.
    """
    bucket = F.pmod(F.hash(column), F.lit(buckets))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_BUCKET))
    dealt = df.repartition(buckets * FILES_PER_BUCKET, bucket, part)
    dealt.write.bucketBy(buckets, column).sortBy(column).format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_ranged(df: DataFrame, column: str, path: str, files: int) -> DataFrame:
    """Write ``df`` in files of ascending ranges of ``column``; a frequent value may fill several files."""
    ranged = df.repartitionByRange(files, F.col(column), F.xxhash64(*df.columns))
    ranged.sortWithinPartitions(column).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lookup_layouts(
    spark: SparkSession, tables, out_dir: str | None = None, parts: int | None = None, prefix: str | None = None
) -> DataFrame:
    """Write one copy per entry of LOOKUPS, and the tables that ids name, and check each against its source.

    Bucketed copies are the catalog tables ``<prefix>_<table>_by_<column>``; every copy lies in
    ``<out_dir>/<table>_by_<column>``.  ``parts`` is the number of buckets or ranges and defaults
    to the shuffle partition count.

    Returns (table_name, column_name, row_count, null_count, distinct_values) of each copy.
    """
    s = open_store(spark, tables)
    out = out_dir or new_run_dir(spark, "write_lookup_layouts")
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = prefix or f"cadenza_lookup_{uuid.uuid4().hex[:12]}"
    named = sorted({target for _, _, target in LOOKUPS if target})
    bucketed = [(t, c) for t, c, target in LOOKUPS if target] + [(t, s.table(t).columns[0]) for t in named]
    sources = {t: digest(s.table(t)) for t in sorted({t for t, _, _ in LOOKUPS} | set(named))}

    def write(table: str, column: str) -> DataFrame:
        copy, df = f"{table}_by_{column}", s.table(table)
        if (table, column) in bucketed:
            written = write_bucketed(df, column, f"{prefix}_{copy}", f"{out}/{copy}", n)
        else:
            written = write_ranged(df, column, f"{out}/{copy}", n)
        return require_digest(written, sources[table], copy)

    copies = {key: write(*key) for key in dict.fromkeys([(t, c) for t, c, _ in LOOKUPS] + bucketed)}
    counted = [
        copies[t, c].agg(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(c).alias("distinct_values"),
        )
        for t, c, _ in LOOKUPS
    ]
    return reduce(DataFrame.unionAll, counted)
