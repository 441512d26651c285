"""Jobs that keep stored sales tables right: taking in deliveries and erasing a shopper."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.exprs import yr_mo
from cadenza.operators.listed import ListedTable
from cadenza.operators.merge import current_snapshot, write_snapshot
from cadenza.operators.versions import latest_per_key
from cadenza.schema import INVOICE_FEED, INVOICE_FEEDS, SIDE_TABLES, TABLES
from cadenza.session import new_run_dir
from cadenza.store import open_store

MONTHS = "yr_mo string, touched boolean, new_invoices long, replaced_invoices long, invoices long, revenue decimal(22,2)"


def month_of(file: str) -> str:
    return file.split("yr_mo=")[1].split("/")[0]


def take_in_delivery(rows: DataFrame, out_dir: str, number: int) -> None:
    """Bring the current invoices under ``out_dir`` up to date with delivery ``number``.

    The table ``current_invoice`` has one row per invoice, in files of one sale month each.  A
    delivered row replaces the stored one if it was loaded later.  Only the months that lose,
    gain or change a row are rewritten; of the others not even revenue is read again, as the
    table ``months`` carries their figures over.  Both tables are written anew or not at all: the
    figures go first, and count only once the invoices they describe are published.
    A delivery that is already taken in is left alone.
    """
    spark = rows.sparkSession
    table = ListedTable(spark, f"{out_dir}/current_invoice", rows.schema)
    if table.version() >= number:
        return
    files = table.files()
    newest = latest_per_key(rows, "invoice_id", "loaded_at")
    stored = table.read(files).select("invoice_id", F.col("loaded_at").alias("_had"), yr_mo("invoice_date").alias("_from"))
    changed = newest.join(stored, "invoice_id", "left").where(F.col("_had").isNull() | (F.col("loaded_at") > F.col("_had")))
    path = f"{out_dir}/changes/{number}-{uuid.uuid4().hex}"
    changed.withColumn("yr_mo", yr_mo("invoice_date")).write.parquet(path)
    changes = spark.read.parquet(path)

    touched = {r.yr_mo for r in changes.select(F.explode(F.array("yr_mo", "_from")).alias("yr_mo")).where("yr_mo is not null").distinct().collect()}
    staying = table.read(f for f in files if month_of(f) in touched).join(changes.select("invoice_id"), "invoice_id", "left_anti")
    columns = rows.columns
    rewritten = staying.select(*columns).unionByName(changes.select(*columns)).withColumn("yr_mo", yr_mo("invoice_date"))
    new_files = table.write(rewritten.repartition("yr_mo", F.pmod(F.xxhash64("invoice_id"), F.lit(16))), by="yr_mo") if touched else []

    now = table.read(new_files).groupBy(yr_mo("invoice_date").alias("yr_mo")).agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(22,2)").alias("revenue"))
    moves = changes.groupBy("yr_mo").agg(F.count_if(F.col("_had").isNull()).alias("new_invoices"), F.count_if(F.col("_had").isNotNull()).alias("replaced_invoices"))
    months = spark.createDataFrame([(m,) for m in sorted(touched)], "yr_mo string").join(moves, "yr_mo", "left").join(now, "yr_mo", "left").withColumn("touched", F.lit(True))
    months = months.fillna(0)
    before = figures_of(spark, out_dir, number - 1)
    if before is not None:
        kept = before.where(~F.col("yr_mo").isin(list(touched))).withColumns({"touched": F.lit(False), "new_invoices": F.lit(0), "replaced_invoices": F.lit(0)})
        months = months.unionByName(kept)
    months = months.select(*(F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], MONTHS).schema))
    write_snapshot(spark, months.coalesce(1), f"{out_dir}/months/{number}", 1)
    table.publish([f for f in files if month_of(f) not in touched] + new_files, number)


def figures_of(spark: SparkSession, out_dir: str, number: int) -> DataFrame | None:
    """Invoices and revenue per month after delivery ``number``."""
    path = current_snapshot(spark, f"{out_dir}/months/{number}")
    return spark.read.schema(MONTHS).parquet(path) if path else None


def apply_invoice_deliveries(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Take in the four invoice deliveries one after another and report the months each one touched.

    Run it again with the ``out_dir`` of a stopped run to finish it.  Returns (delivery, yr_mo,
    new_invoices, replaced_invoices, invoices, revenue), the last two as stored after the delivery.
    """
    s = open_store(spark, tables)
    out = (out_dir or new_run_dir(spark, "apply_invoice_deliveries")).rstrip("/")
    touched = []
    for number, name in enumerate(INVOICE_FEEDS, 1):
        take_in_delivery(s.table(name), out, number)
        touched.append(figures_of(spark, out, number).where("touched").drop("touched").select(F.lit(number).alias("delivery"), "*"))
    return reduce(DataFrame.unionByName, touched)


def current_invoices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current invoices that ``apply_invoice_deliveries`` keeps under ``out_dir``."""
    return ListedTable(spark, f"{out_dir}/current_invoice", INVOICE_FEED).read()


SHOPPER_TABLES = ("shopper", "invoice", *INVOICE_FEEDS, "app_sale")


def erase_shopper(spark: SparkSession, tables, customer_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Erase one shopper from all stored sales tables and report the rows erased per table.

    ``out_dir`` holds the stored tables, and is filled from ``tables`` first where it lacks one.
    Lines go first, while the invoices that lead to them are still there, so a run that was
    stopped can be repeated and finds what is left.  Only files with rows of the shopper are
    rewritten.  The app numbers its orders by itself, so they lead to no lines.

    Without ``customer_id`` the shopper with the most invoice rows is taken, the smallest id on ties.
    Returns (table_name, rows_before, rows_erased, rows_left); fails if a row of the shopper is left.
    """
    s = open_store(spark, tables)
    out = (out_dir or new_run_dir(spark, "erase_shopper")).rstrip("/")
    schemas = TABLES | SIDE_TABLES
    stored = {name: ListedTable(spark, f"{out}/{name}", schemas[name]) for name in ("invoice_line", *SHOPPER_TABLES)}
    for name, table in stored.items():
        if not table.version():
            table.publish(table.write(s.table(name)), 1)
    if customer_id is None:
        busiest = s.invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "customer_id").first()
        customer_id = busiest.customer_id if busiest else -1
    theirs = F.col("customer_id") == customer_id
    orders = reduce(DataFrame.unionByName, [stored[name].read().where(theirs).select("invoice_id") for name in ("invoice", *INVOICE_FEEDS)]).distinct()

    lines = stored["invoice_line"]
    touched = lines.holding(keys=orders)
    lines.replace(touched, lines.part(touched).join(orders, "invoice_id", "left_anti").select(*lines.schema.names))
    left = {"invoice_line": lines.holding(keys=orders)}
    for name in SHOPPER_TABLES:
        table = stored[name]
        touched = table.holding(theirs)
        table.replace(touched, table.part(touched).where(~F.coalesce(theirs, F.lit(False))))
        left[name] = table.holding(theirs)
    if any(left.values()):
        raise RuntimeError(f"rows of the shopper are left in {', '.join(name for name, files in left.items() if files)}")

    report = []
    for name, table in stored.items():
        before, after = table.read(table.files(1)).count(), table.read().count()
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_left long")


APPLY_INVOICE_DELIVERIES_SQL = """
WITH feeds AS (SELECT 1 AS feed, * FROM invoice_feed_1 UNION ALL SELECT 2, * FROM invoice_feed_2
               UNION ALL SELECT 3, * FROM invoice_feed_3 UNION ALL SELECT 4, * FROM invoice_feed_4),
current AS (SELECT * EXCLUDE rn FROM (
  SELECT k AS delivery, *, strftime(invoice_date, '%Y-%m') AS yr_mo, row_number() OVER (PARTITION BY k, invoice_id ORDER BY loaded_at DESC, feed) AS rn
  FROM range(1, 5) AS deliveries(k) JOIN feeds ON feed <= k) WHERE rn = 1),
changes AS (SELECT c.delivery, c.yr_mo, b.yr_mo AS left_month FROM current c LEFT JOIN current b ON b.delivery = c.delivery - 1 AND b.invoice_id = c.invoice_id
            WHERE b.loaded_at IS NULL OR b.loaded_at < c.loaded_at),
touched AS (SELECT delivery, yr_mo FROM changes UNION SELECT delivery, left_month FROM changes WHERE left_month IS NOT NULL)
SELECT CAST(delivery AS INTEGER) AS delivery, yr_mo,
       (SELECT count(*) FROM changes c WHERE c.delivery = t.delivery AND c.yr_mo = t.yr_mo AND left_month IS NULL) AS new_invoices,
       (SELECT count(*) FROM changes c WHERE c.delivery = t.delivery AND c.yr_mo = t.yr_mo AND left_month IS NOT NULL) AS replaced_invoices,
       (SELECT count(*) FROM current c WHERE c.delivery = t.delivery AND c.yr_mo = t.yr_mo) AS invoices,
       CAST(coalesce((SELECT sum(total) FROM current c WHERE c.delivery = t.delivery AND c.yr_mo = t.yr_mo), 0) AS DECIMAL(22,2)) AS revenue
FROM touched t
"""
