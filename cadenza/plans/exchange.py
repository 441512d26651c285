"""Sales data set against its deliveries, and handed on as documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.exprs import yr_mo
from cadenza.plans.sales import current_invoices_of, distinct_lines_of
from cadenza.schema import INVOICE, INVOICE_FEED, INVOICE_FEEDS
from cadenza.session import new_run_dir
from cadenza.store import open_store

# ---------------------------------------------------------------- compare_invoice_deliveries


def differences(stored: DataFrame, delivered: DataFrame, keys: list[str]) -> DataFrame:
    """(kind, n, stored, delivered): how the rows of two tables with the same columns pair up, repeats included.

    Equal rows pair first (``same``, one row for all their copies, ``n`` of them), then leftover
    rows with equal ``keys`` (``changed``).  The rest is ``missing`` from the delivery or ``added`` by it.
    Rows are counted before they are compared, so copies never multiply.
    """
    columns = stored.columns
    sided = stored.select(*columns, F.lit(1).alias("_left"), F.lit(0).alias("_right")).unionByName(delivered.select(*columns, F.lit(0).alias("_left"), F.lit(1).alias("_right")))
    counted = sided.groupBy(*columns).agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    row = F.struct(*columns)
    same = counted.where("_left > 0 and _right > 0").select(F.lit("same").alias("kind"), F.least("_left", "_right").alias("n"), row.alias("stored"), row.alias("delivered"))

    def leftover(side: str, other: str, name: str) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col(side) - F.col(other)))
        rows = counted.where(F.col(side) > F.col(other)).select(*keys, row.alias(name), copies.alias("_copy"))
        return rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(name, "_copy"))).drop("_copy")

    left, right = leftover("_left", "_right", "stored").alias("l"), leftover("_right", "_left", "delivered").alias("r")
    paired = reduce(lambda a, b: a & b, (F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in [*keys, "_place"]))
    kind = F.when(F.col("delivered").isNull(), "missing").when(F.col("stored").isNull(), "added").otherwise("changed")
    rest = left.join(right, paired, "full").select(kind.alias("kind"), F.lit(1).cast("long").alias("n"), "stored", "delivered")
    return same.unionByName(rest)


def compare_invoice_deliveries(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Compare ``invoice`` with its four deliveries, per month of arrival.

    Every missing, added or changed row is written to ``differences`` under ``out_dir``, with the
    values of both sides.  Returns (yr_mo, same_rows, changed_rows, missing_rows, added_rows).
    """
    s = open_store(spark, tables)
    out = out_dir or new_run_dir(spark, "compare_invoice_deliveries")
    delivered = reduce(DataFrame.unionByName, map(s.table, INVOICE_FEEDS))
    found = differences(s.invoice.select(*INVOICE_FEED.names), delivered, ["invoice_id", "loaded_at"])
    month = yr_mo(F.coalesce(F.col("stored.loaded_at"), F.col("delivered.loaded_at")))
    found.where("kind != 'same'").withColumn("yr_mo", month).write.parquet(f"{out}/differences")
    kinds = ("same", "changed", "missing", "added")
    return found.groupBy(month.alias("yr_mo")).agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"{k}_rows") for k in kinds))


# ---------------------------------------------------------------- order_documents

JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def order_documents(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """One nested document per invoice with its lines, written as gzipped JSON lines and read back.

    Each document is the current version of an invoice and lists its distinct lines by id; an
    invoice without lines has an empty list.  The files are read back and compared with what was
    written, by a digest of every document; a difference is an error.
    """
    s = open_store(spark, tables)
    out = out_dir or new_run_dir(spark, "order_documents")
    line = F.struct("invoice_line_id", "track_id", "unit_price", "quantity")
    lines = distinct_lines_of(s).groupBy("invoice_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    documents = current_invoices_of(s).select(*INVOICE.names).join(lines, "invoice_id", "left").withColumn("lines", F.coalesce("lines", F.array()))
    documents.write.parquet(f"{out}/documents")
    stored = spark.read.parquet(f"{out}/documents")
    stored.write.options(**JSON, compression="gzip").json(f"{out}/json")
    returned = spark.read.schema(stored.schema).options(**JSON, mode="FAILFAST").json(f"{out}/json")

    def digest(df: DataFrame) -> tuple:
        whole = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in INVOICE.names), F.to_json("lines", {"ignoreNullFields": "false"}))
        return tuple(df.agg(F.count(F.lit(1)), F.sum(whole.cast("decimal(38,0)"))).first())

    if digest(stored) != digest(returned):
        raise RuntimeError("the JSON documents differ from the tables they were made from")
    return returned


COMPARE_INVOICE_DELIVERIES_SQL = """
WITH feeds AS (SELECT * FROM invoice_feed_1 UNION ALL SELECT * FROM invoice_feed_2 UNION ALL SELECT * FROM invoice_feed_3 UNION ALL SELECT * FROM invoice_feed_4),
stored AS (SELECT invoice_id, customer_id, invoice_date, billing_city, billing_country, total, loaded_at FROM invoice),
same AS (SELECT * FROM stored INTERSECT ALL SELECT * FROM feeds),
l AS (SELECT invoice_id, loaded_at, count(*) AS n FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM feeds) GROUP BY 1, 2),
r AS (SELECT invoice_id, loaded_at, count(*) AS n FROM (SELECT * FROM feeds EXCEPT ALL SELECT * FROM stored) GROUP BY 1, 2),
counted AS (
  SELECT loaded_at, 1 AS same_rows, 0 AS changed_rows, 0 AS missing_rows, 0 AS added_rows FROM same
  UNION ALL
  SELECT coalesce(l.loaded_at, r.loaded_at), 0, least(coalesce(l.n, 0), coalesce(r.n, 0)),
         greatest(coalesce(l.n, 0) - coalesce(r.n, 0), 0), greatest(coalesce(r.n, 0) - coalesce(l.n, 0), 0)
  FROM l FULL JOIN r ON l.invoice_id = r.invoice_id AND l.loaded_at = r.loaded_at)
SELECT strftime(loaded_at, '%Y-%m') AS yr_mo, CAST(sum(same_rows) AS BIGINT) AS same_rows, CAST(sum(changed_rows) AS BIGINT) AS changed_rows,
       CAST(sum(missing_rows) AS BIGINT) AS missing_rows, CAST(sum(added_rows) AS BIGINT) AS added_rows
FROM counted GROUP BY 1
"""
