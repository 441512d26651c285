"""Structured Streaming jobs over the invoice and invoice-line feeds.

Every job reads Parquet files from a feed folder as a stream, runs until the feed is drained
(``availableNow``), and keeps its progress in a checkpoint folder, so a job stopped at any
point and started again resumes after the last committed batch.  Sinks are written so a
replayed batch cannot apply twice: file sinks commit through Spark's sink log, and
``foreachBatch`` sinks write one snapshot or folder per batch id and skip a batch id that is
already committed.  None of the results depend on how the feed is cut into batches.

``source`` is a folder of Parquet files; ``glob`` picks the feed's files or folders of files in it
(the store holds ``invoice.parquet`` and ``invoice_line.parquet`` side by side, each one file or a folder).
``out_dir`` holds the job's checkpoint and result tables; without it each run takes a fresh
folder under the session's shared checkpoint location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators import merge
from cadenza.operators.listed import ListedTable
from cadenza.operators.sessions import sessionize
from cadenza.operators.versions import latest_per_key
from cadenza.plans.upkeep import take_in_delivery
from cadenza.schema import INVOICE, INVOICE_LINE
from cadenza.session import new_run_dir

def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_as_instant(c: str) -> F.Column:
    """The instant whose UTC wall clock is the zone-less time ``c`` (watermarks need zoned times)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col(c)))


def instant_as_ntz(c: F.Column) -> F.Column:
    """Back from ``ntz_as_instant``: the zone-less UTC wall clock of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def read_feed(spark: SparkSession, source: str, schema, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # the braces make a pattern of a plain name too, which a stream may read whether it names a file or a folder
    return reader.parquet(f"{source}/{{{glob}}}" if glob else source)


def _drain(writer, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Run a stream until the feed is drained; ``stop_after_batches`` stops it early, as a crash would."""
    if stop_after_batches is None:
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        return
    q = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = q.lastProgress
            if progress is not None and int(progress["batchId"]) + 1 >= stop_after_batches:
                break
            if not q.isActive:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()


def _run_batches(feed: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append", stop_after_batches: int | None = None) -> None:
    _drain(feed.writeStream.outputMode(mode).foreachBatch(handle), checkpoint, stop_after_batches)


# ---------------------------------------------------------------- ingest_invoice_stream

INGESTED_COLUMNS = ("invoice_id", "customer_id", "invoice_date", "billing_city", "billing_country", "total", "loaded_at")


def ingest_invoice_stream(spark: SparkSession, source: str, out_dir: str | None = None, glob: str | None = "invoice.parquet", files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Keep a current invoice table up to date from the feed: per invoice_id the latest loaded_at wins.

    Each batch is taken in as one delivery (see ``cadenza.plans.upkeep``), which rewrites only the
    sale months that it changes; a replayed batch finds itself taken in and does nothing.
    """
    out = out_dir or new_run_dir(spark, "ingest_invoice_stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        take_in_delivery(batch, out, batch_id + 1)

    _run_batches(read_feed(spark, source, INVOICE, glob, files_per_batch), f"{out}/_checkpoint", handle, stop_after_batches=stop_after_batches)
    return ListedTable(spark, f"{out}/current_invoice", INVOICE).read().select(*INGESTED_COLUMNS)


# ---------------------------------------------------------------- stream_daily_country_revenue

def stream_daily_country_revenue(spark: SparkSession, source: str, out_dir: str | None = None, glob: str | None = "invoice.parquet", files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Running invoice count and revenue per (billing country, sale date) from the feed.

    A stateful streaming aggregation with no watermark, so a row arriving days late still
    updates its day; after each batch the whole result (one row per country and day, a table
    that grows with the date span, not with the feed) is published as a snapshot.
    """
    out = out_dir or new_run_dir(spark, "stream_daily_country_revenue")
    table = f"{out}/daily_country_revenue"
    agg = (
        read_feed(spark, source, INVOICE, glob, files_per_batch)
        .groupBy(F.col("billing_country").alias("country"), F.to_date("invoice_date").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(22,2)").alias("revenue"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.write_snapshot(spark, batch, table, batch_id + 1)

    _run_batches(agg, f"{out}/_checkpoint", handle, mode="complete", stop_after_batches=stop_after_batches)
    schema = "country string, sale_date date, invoices bigint, revenue decimal(22,2)"
    return merge.read_current(spark, table, schema)


# ---------------------------------------------------------------- stream_invoice_first_arrival

FIRST_ARRIVAL_COLUMNS = ("invoice_id", "customer_id", "invoice_date", "billing_country", "total", "loaded_at")


def stream_invoice_first_arrival(spark: SparkSession, source: str, out_dir: str | None = None, glob: str | None = "invoice.parquet", files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Append the first delivered version of each invoice to an append-only table; later copies are dropped.

    Per batch, the earliest row of each invoice_id in the batch is kept if the id is not yet in
    the table, and the batch's new rows are appended as their own folder, committed under the
    batch id.  The table is the union of the committed folders.
    """
    out = out_dir or new_run_dir(spark, "stream_invoice_first_arrival")
    table = f"{out}/first_arrival"

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = latest_per_key(batch, "invoice_id", "loaded_at", first=True)
        seen = read_appended(spark, table, INVOICE).select("invoice_id")
        merge.write_snapshot(spark, firsts.join(seen, "invoice_id", "left_anti"), table, batch_id + 1)

    _run_batches(read_feed(spark, source, INVOICE, glob, files_per_batch), f"{out}/_checkpoint", handle, stop_after_batches=stop_after_batches)
    return read_appended(spark, table, INVOICE).select(*FIRST_ARRIVAL_COLUMNS)


def read_appended(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The union of an append-only table's committed batch folders."""
    folders = merge.committed_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


# ---------------------------------------------------------------- stream_late_invoice_alerts

_MICROS_PER_HOUR = 3_600_000_000


def late_alerts(feed: DataFrame, hours: int) -> DataFrame:
    late = F.col("loaded_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("invoice_date"))
    micros = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("loaded_at"))
    return feed.where(late).select(
        "invoice_id", "customer_id", "invoice_date", "loaded_at",
        ((micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)).cast("long").alias("delay_hours"),
    )


def stream_late_invoice_alerts(spark: SparkSession, source: str, out_dir: str | None = None, hours: int = 24, glob: str | None = "invoice.parquet", files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Append an alert for each stored invoice row loaded more than ``hours`` after its sale time.

    A stateless filter into a Parquet file sink, whose commit log makes every alert land once
    even across restarts.
    """
    out = out_dir or new_run_dir(spark, "stream_late_invoice_alerts")
    sink = f"{out}/alerts"
    alerts = late_alerts(read_feed(spark, source, INVOICE, glob, files_per_batch), hours)
    _drain(alerts.writeStream.outputMode("append").format("parquet").option("path", sink), f"{out}/_checkpoint", stop_after_batches)
    return spark.read.schema("invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, loaded_at timestamp_ntz, delay_hours bigint").parquet(sink)


# ---------------------------------------------------------------- stream_hourly_revenue_watermark

def stream_hourly_revenue_watermark(spark: SparkSession, source: str, out_dir: str | None = None, lateness: str = "2 hours", glob: str | None = "invoice.parquet", files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Hourly invoice count and revenue on sale time, each hour emitted once the watermark passes it.

    The watermark trails the latest sale time seen by ``lateness``; rows older than it when
    they arrive are dropped, and closed hours are appended to a Parquet file sink.  Hours still
    open when the feed ends stay in the state until later data closes them.
    """
    out = out_dir or new_run_dir(spark, "stream_hourly_revenue_watermark")
    sink = f"{out}/hourly_revenue"
    hourly = (
        read_feed(spark, source, INVOICE, glob, files_per_batch)
        .withColumn("sale_instant", ntz_as_instant("invoice_date"))
        .withWatermark("sale_instant", lateness)
        .groupBy(F.window("sale_instant", "1 hour"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(22,2)").alias("revenue"))
        .select(
            instant_as_ntz(F.col("window.start")).alias("hour_start"),
            instant_as_ntz(F.col("window.end")).alias("hour_end"),
            "invoices",
            "revenue",
        )
    )
    _drain(hourly.writeStream.outputMode("append").format("parquet").option("path", sink), f"{out}/_checkpoint", stop_after_batches)
    return spark.read.schema("hour_start timestamp_ntz, hour_end timestamp_ntz, invoices bigint, revenue decimal(22,2)").parquet(sink)


# ---------------------------------------------------------------- stream_running_top_tracks

def stream_running_top_tracks(spark: SparkSession, source: str, out_dir: str | None = None, k: int = 10, glob: str | None = "invoice_line.parquet", files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Running units per track from the line feed, with the current top ``k`` published after each batch.

    The per-track sums live in the streaming state; after each batch the top ``k`` (units
    descending, then track id) is taken with a distributed top-k and written as a snapshot.
    """
    out = out_dir or new_run_dir(spark, "stream_running_top_tracks")
    table = f"{out}/top_tracks"
    units = (
        read_feed(spark, source, INVOICE_LINE, glob, files_per_batch)
        .where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(F.col("units").desc(), F.col("track_id").asc()).limit(k)
        order = Window.orderBy(F.col("units").desc(), F.col("track_id").asc())
        ranked = top.select(F.row_number().over(order).cast("int").alias("rank"), "track_id", "units")
        merge.write_snapshot(spark, ranked, table, batch_id + 1)

    _run_batches(units, f"{out}/_checkpoint", handle, mode="complete", stop_after_batches=stop_after_batches)
    return merge.read_current(spark, table, "rank int, track_id bigint, units bigint").orderBy("rank")


# ---------------------------------------------------------------- stream_purchase_sessions

def purchase_sessions(invoices: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per (shopper, session): first and last invoice time, invoices and revenue."""
    tagged = sessionize(invoices.select("customer_id", "invoice_date", "total"), "customer_id", "invoice_date", gap_minutes * 60)
    return tagged.groupBy("customer_id", "session_start").agg(
        F.max("invoice_date").alias("session_end"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").cast("decimal(22,2)").alias("revenue"),
    ).select("customer_id", "session_start", "session_end", "invoices", "revenue")


def stream_purchase_sessions(spark: SparkSession, source: str, out_dir: str | None = None, gap_minutes: int = 30, glob: str | None = "invoice.parquet", files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Purchase sessions over the distinct invoices of the feed, each as first delivered.

    The stream keeps the first-arrival table (no row is dropped for lateness, so a late
    invoice still joins or splits its shopper's sessions); sessions are then cut from that
    table by ``purchase_sessions``.
    """
    out = out_dir or new_run_dir(spark, "stream_purchase_sessions")
    firsts = stream_invoice_first_arrival(spark, source, out, glob, files_per_batch, stop_after_batches)
    return purchase_sessions(firsts, gap_minutes)


_FIRST_SQL = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at) AS rn FROM invoice) WHERE rn = 1"

INGEST_INVOICE_STREAM_SQL = """
SELECT invoice_id, customer_id, invoice_date, billing_city, billing_country, total, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS rn FROM invoice) WHERE rn = 1
"""

STREAM_DAILY_COUNTRY_REVENUE_SQL = """
SELECT billing_country AS country, CAST(invoice_date AS DATE) AS sale_date, count(*) AS invoices,
       CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM invoice GROUP BY 1, 2
"""

STREAM_INVOICE_FIRST_ARRIVAL_SQL = f"""
SELECT invoice_id, customer_id, invoice_date, billing_country, total, loaded_at FROM ({_FIRST_SQL})
"""

STREAM_LATE_INVOICE_ALERTS_SQL = """
SELECT invoice_id, customer_id, invoice_date, loaded_at,
       CAST((epoch_us(loaded_at) - epoch_us(invoice_date)) // 3600000000 AS BIGINT) AS delay_hours
FROM invoice WHERE loaded_at > invoice_date + INTERVAL 24 HOUR
"""

STREAM_RUNNING_TOP_TRACKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, track_id) AS INTEGER) AS rank, track_id, units
FROM (SELECT track_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM invoice_line WHERE track_id IS NOT NULL GROUP BY 1)
ORDER BY units DESC, track_id LIMIT 10
"""

STREAM_PURCHASE_SESSIONS_SQL = f"""
WITH f AS ({_FIRST_SQL}),
g AS (SELECT customer_id, invoice_date, total,
             CASE WHEN lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) IS NULL
                    OR invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS brk
      FROM f),
s AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY invoice_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end, count(*) AS invoices,
       CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM s GROUP BY customer_id, sid
"""
