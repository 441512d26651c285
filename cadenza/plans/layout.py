"""Table layouts that let later readers skip or co-locate work.

- ``write_bucketed_sales``: invoices and lines bucketed and sorted by invoice_id into the same
  number of buckets, so a join of the two on invoice_id runs without an exchange.
- ``write_partitioned_invoices``: one folder per billing country, so a reader of one country
  lists and reads only that folder.
- ``write_sorted_tracks``: range-partitioned and sorted by length, so each file covers a
  disjoint length range and Parquet min/max statistics let a range filter skip the rest.

Each job returns what it wrote, read back, and fails if those are not the rows of the source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.compare import digest, require_digest
from cadenza.schema import INVOICE, TRACK
from cadenza.session import new_run_dir
from cadenza.store import open_store


def write_bucketed_sales(spark: SparkSession, tables, out_dir: str | None = None, buckets: int | None = None, prefix: str | None = None) -> DataFrame:
    """Save invoice and invoice_line as tables bucketed and sorted by invoice_id; return the lines read back.

    The tables are external (their files live under ``out_dir``) and named
    ``<prefix>_invoice`` and ``<prefix>_invoice_line`` in the session catalog.  The bucket count
    defaults to the shuffle partition count, so joins against other shuffled data line up.
    """
    s = open_store(spark, tables)
    out = out_dir or new_run_dir(spark, "write_bucketed_sales")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = prefix or f"cadenza_sales_{uuid.uuid4().hex[:12]}"
    results = {}
    for table in ("invoice", "invoice_line"):
        source = s.table(table)
        (
            source.repartition(n, "invoice_id")  # one file per bucket, so every bucket is sorted as a whole
            .write.bucketBy(n, "invoice_id")
            .sortBy("invoice_id")
            .format("parquet")
            .option("path", f"{out}/{table}")
            .saveAsTable(f"{name}_{table}")
        )
        results[table] = require_digest(spark.table(f"{name}_{table}"), digest(source), f"{name}_{table}")
    return results["invoice_line"]


def bucketed_join(spark: SparkSession, prefix: str) -> DataFrame:
    """Lines joined to their invoices through the bucketed tables.

    The merge hint keeps the sort-merge join over matching buckets, which needs neither a
    shuffle nor a broadcast, whatever the planner estimates for either side.
    """
    lines = spark.table(f"{prefix}_invoice_line")
    return lines.join(spark.table(f"{prefix}_invoice").hint("merge"), "invoice_id")


FILES_PER_COUNTRY = 4


def country_key(country: F.Column) -> F.Column:
    return F.concat(F.lit("-"), country)


def write_partitioned_invoices(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Write invoices with one partition folder per billing country; return them read back.

    Folders are named by ``country_key``, the country behind a hyphen, since a folder name
    cannot tell empty text from NULL.  The files keep ``billing_country`` itself.  Each country
    is written as a few files.
    """
    s = open_store(spark, tables)
    path = f"{out_dir or new_run_dir(spark, 'write_partitioned_invoices')}/invoice"
    keyed = s.invoice.withColumn("country_key", country_key(F.col("billing_country")))
    keyed.repartition("country_key", F.pmod(F.hash("invoice_id"), F.lit(FILES_PER_COUNTRY))).write.partitionBy("country_key").parquet(path)
    back = spark.read.schema(INVOICE).option("basePath", path).parquet(path).select(*INVOICE.fieldNames())
    return require_digest(back, digest(s.invoice), path)


def read_invoices_of_country(spark: SparkSession, path: str, country: str) -> DataFrame:
    """Invoices of one billing country from a partitioned folder; only that partition is listed and read."""
    keyed = T.StructType([*INVOICE.fields, T.StructField("country_key", T.StringType())])
    return spark.read.schema(keyed).parquet(path).where(F.col("country_key") == country_key(F.lit(country))).select(*INVOICE.fieldNames())


def write_sorted_tracks(spark: SparkSession, tables, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Write tracks range-partitioned by milliseconds and sorted inside each file; return them read back.

    Range partitioning samples the column to cut ``files`` disjoint ranges (NULL lengths land in
    the first); the Parquet footer of each file then records its min and max length.
    """
    s = open_store(spark, tables)
    path = f"{out_dir or new_run_dir(spark, 'write_sorted_tracks')}/track"
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = s.track.repartitionByRange(n, "milliseconds").sortWithinPartitions("milliseconds")
    ranged.write.parquet(path)
    return require_digest(spark.read.schema(TRACK).parquet(path), digest(s.track), path)


WRITE_BUCKETED_SALES_SQL = "SELECT * FROM invoice_line"
WRITE_PARTITIONED_INVOICES_SQL = "SELECT * FROM invoice"
WRITE_SORTED_TRACKS_SQL = "SELECT * FROM track"
