"""Sold lines joined with their invoices while both arrive as streams, in any order and after any delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import merge
from cadenza.schema import INVOICE_FEED, INVOICE_LINE
from cadenza.session import new_run_dir
from cadenza.streaming.invoices import _run_batches, read_appended, read_feed

BUYER = "invoice_id long, customer_id long, invoice_date timestamp_ntz, billing_country string"
JOINED = "invoice_line_id long, invoice_id long, customer_id long, invoice_date timestamp_ntz, billing_country string, track_id long, amount decimal(22,2)"
COLUMNS = [column.split()[0] for column in JOINED.split(", ")]


def stream_join_invoice_lines(
    spark: SparkSession, source: str, out_dir: str | None = None, invoices: str = "invoice_feed_*.parquet", lines: str = "invoice_line*.parquet",
    files_per_batch: int | None = None, stop_after_batches: int | None = None,
) -> DataFrame:
    """Give every sold line the buyer, date and country of its invoice, once both have arrived.

    What has arrived of both streams is kept in tables under ``out_dir`` without a time limit, so
    a line waits for its invoice, and an invoice for later lines, however long that takes.  Every
    batch is joined with what arrived before it on the other side.  Repeated lines count once, and
    what counts of an invoice is its first delivery.  The lines are appended to ``joined_lines``,
    where those without an invoice so far are marked as ``waiting``; a restarted run goes on where
    the last one stopped, and each line is joined once.

    ``invoices`` and ``lines`` are patterns for the files or folders of the streams under ``source``.  Invoice
    files are read in order of their age.  Returns (invoice_line_id, invoice_id, customer_id,
    invoice_date, billing_country, track_id, amount).
    """
    out = (out_dir or new_run_dir(spark, "stream_join_invoice_lines")).rstrip("/")
    firsts, joined = f"{out}/first_invoices", f"{out}/joined_lines"  # invoices fill the even numbers of joined_lines, lines the odd ones

    def arrived_lines() -> DataFrame:
        return read_appended(spark, joined, f"{JOINED}, waiting boolean")

    def take_invoices(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        delivery = F.regexp_extract("file", r"_(\d+)\.parquet", 1)  # orders deliveries with equal times
        row = F.struct("customer_id", "invoice_date", "billing_country")
        first = batch.groupBy("invoice_id").agg(F.min_by(row, F.struct("loaded_at", delivery)).alias("row")).select("invoice_id", "row.*")
        known = read_appended(spark, firsts, BUYER).select("invoice_id")
        merge.write_snapshot(spark, first.join(known, "invoice_id", "left_anti"), firsts, number)
        new = spark.read.schema(BUYER).parquet(dict(merge.committed(spark, firsts))[number])
        waiting = arrived_lines().where("waiting").select("invoice_line_id", "invoice_id", "track_id", "amount")
        merge.write_snapshot(spark, waiting.join(new, "invoice_id").select(*COLUMNS, F.lit(False).alias("waiting")), joined, 2 * number)

    def take_lines(batch: DataFrame, batch_id: int) -> None:
        amount = (F.col("unit_price") * F.col("quantity")).cast("decimal(22,2)").alias("amount")
        sold = batch.dropDuplicates(["invoice_line_id"]).select("invoice_line_id", "invoice_id", "track_id", amount)
        new = sold.join(arrived_lines().select("invoice_line_id"), "invoice_line_id", "left_anti")
        # an invoice batch that was stopped half-way finds these lines waiting when it is taken in again
        whole = {number // 2 for number, _ in merge.committed(spark, joined) if number % 2 == 0}
        folders = [folder for number, folder in merge.committed(spark, firsts) if number in whole]
        known = spark.read.schema(BUYER).parquet(*folders) if folders else spark.createDataFrame([], BUYER)
        found = new.join(known.withColumn("found", F.lit(True)), "invoice_id", "left")
        merge.write_snapshot(spark, found.select(*COLUMNS, F.col("found").isNull().alias("waiting")), joined, 2 * batch_id + 1)

    feed = read_feed(spark, f"{source}/{invoices}", INVOICE_FEED, files_per_batch=files_per_batch).select("*", F.col("_metadata.file_path").alias("file"))
    _run_batches(feed, f"{out}/_invoices", take_invoices, stop_after_batches=stop_after_batches)
    _run_batches(read_feed(spark, f"{source}/{lines}", INVOICE_LINE, files_per_batch=files_per_batch), f"{out}/_lines", take_lines, stop_after_batches=stop_after_batches)
    return arrived_lines().where("not waiting").select(*COLUMNS)


STREAM_JOIN_INVOICE_LINES_SQL = """
WITH feeds AS (SELECT 1 AS feed, * FROM invoice_feed_1 UNION ALL SELECT 2, * FROM invoice_feed_2
               UNION ALL SELECT 3, * FROM invoice_feed_3 UNION ALL SELECT 4, * FROM invoice_feed_4),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at, feed) AS rn FROM feeds) WHERE rn = 1),
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_line_id) AS rn FROM invoice_line) WHERE rn = 1)
SELECT invoice_line_id, invoice_id, customer_id, invoice_date, billing_country, track_id, CAST(unit_price * quantity AS DECIMAL(22,2)) AS amount
FROM lines JOIN firsts USING (invoice_id)
"""
