"""Streaming jobs: results equal the batch definition, whatever the batch cut, and survive a stop."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadenza.plans.sales import current_invoices_of
from cadenza.schema import INVOICE, INVOICE_LINE
from cadenza.store import Store
from cadenza.streaming import invoices as st
from tests.oracle import assert_same_rows, rows_of_spark


def _feed(spark, df, files: int) -> str:
    """Write ``df`` as ``files`` Parquet files in loaded_at order (or as stored) into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="cadenza-feed-")
    order = "loaded_at" if "loaded_at" in df.columns else "invoice_line_id"
    rows = df.orderBy(order).collect()
    size = max(1, -(-len(rows) // files))
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], df.schema).coalesce(1).write.parquet(f"{folder}/part={i // size:04d}")
    return folder + "/part=*"


@pytest.fixture(scope="module")
def invoice_sample(spark, sf01):
    inv = spark.read.schema(INVOICE).parquet(f"{sf01}/invoice.parquet")
    return inv.where(F.col("customer_id") % 7 == 0).cache()


def _out():
    return tempfile.mkdtemp(prefix="cadenza-stream-")


def test_ingest_matches_batch_merge_with_restart(spark, invoice_sample):
    feed = _feed(spark, invoice_sample, 6)
    want = rows_of_spark(current_invoices_of(Store(spark, frames={"invoice": invoice_sample})).select(*st.INGESTED_COLUMNS))
    out = _out()
    st.ingest_invoice_stream(spark, feed, out, glob=None, files_per_batch=1, stop_after_batches=2)
    resumed = st.ingest_invoice_stream(spark, feed, out, glob=None, files_per_batch=1)
    assert_same_rows(rows_of_spark(resumed), want, "resumed")
    whole = st.ingest_invoice_stream(spark, feed, _out(), glob=None, files_per_batch=3)
    assert_same_rows(rows_of_spark(whole), want, "uninterrupted")


def test_first_arrival_keeps_earliest_version(spark, invoice_sample):
    feed = _feed(spark, invoice_sample, 5)
    want = rows_of_spark(
        invoice_sample.withColumn("_r", F.row_number().over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.partitionBy("invoice_id").orderBy("loaded_at")))
        .where("_r = 1")
        .select(*st.FIRST_ARRIVAL_COLUMNS)
    )
    out = _out()
    st.stream_invoice_first_arrival(spark, feed, out, glob=None, files_per_batch=1, stop_after_batches=2)
    got = st.stream_invoice_first_arrival(spark, feed, out, glob=None, files_per_batch=2)
    assert_same_rows(rows_of_spark(got), want, "first arrival")


def test_daily_country_revenue_counts_every_row(spark, invoice_sample):
    feed = _feed(spark, invoice_sample, 4)
    want = rows_of_spark(
        invoice_sample.groupBy(F.col("billing_country").alias("country"), F.to_date("invoice_date").alias("sale_date")).agg(
            F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(22,2)").alias("revenue")
        )
    )
    out = _out()
    st.stream_daily_country_revenue(spark, feed, out, glob=None, files_per_batch=1, stop_after_batches=1)
    got = st.stream_daily_country_revenue(spark, feed, out, glob=None, files_per_batch=1)
    assert_same_rows(rows_of_spark(got), want, "daily")


def test_late_alerts_once_each(spark, invoice_sample):
    feed = _feed(spark, invoice_sample, 4)
    want = rows_of_spark(st.late_alerts(invoice_sample, 24))
    assert want
    out = _out()
    st.stream_late_invoice_alerts(spark, feed, out, glob=None, files_per_batch=1, stop_after_batches=2)
    got = st.stream_late_invoice_alerts(spark, feed, out, glob=None, files_per_batch=1)
    assert_same_rows(rows_of_spark(got), want, "alerts")


def test_running_top_tracks(spark, sf01):
    lines = spark.read.schema(INVOICE_LINE).parquet(f"{sf01}/invoice_line.parquet")
    feed = _feed(spark, lines, 3)
    units = lines.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("u"))
    want = [(r.track_id, r.u) for r in units.orderBy(F.col("u").desc(), "track_id").limit(10).collect()]
    got = st.stream_running_top_tracks(spark, feed, _out(), glob=None, files_per_batch=1).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    assert [(r.track_id, r.units) for r in got] == want


def test_sessions_split_on_gaps(spark):
    # made-up invoices: shopper 1 has a session spanning midnight, shopper 2 two sessions with equal times
    t = dt.datetime
    rows = [
        (1, 1, t(2020, 1, 1, 23, 50), decimal.Decimal("1.00")),
        (2, 1, t(2020, 1, 2, 0, 15), decimal.Decimal("2.00")),
        (3, 1, t(2020, 1, 2, 0, 45), decimal.Decimal("3.00")),
        (4, 1, t(2020, 1, 2, 1, 16), decimal.Decimal("4.00")),
        (5, 2, t(2020, 1, 5, 10, 0), decimal.Decimal("1.00")),
        (6, 2, t(2020, 1, 5, 10, 0), decimal.Decimal("1.00")),
        (7, 2, t(2020, 1, 5, 10, 30), decimal.Decimal("1.00")),
        (8, 2, t(2020, 1, 7, 9, 0), decimal.Decimal("5.00")),
    ]
    df = spark.createDataFrame(rows, "invoice_id long, customer_id long, invoice_date timestamp_ntz, total decimal(12,2)")
    got = sorted(tuple(r) for r in st.purchase_sessions(df).collect())
    assert got == [
        (1, t(2020, 1, 1, 23, 50), t(2020, 1, 2, 0, 45), 3, decimal.Decimal("6.00")),
        (1, t(2020, 1, 2, 1, 16), t(2020, 1, 2, 1, 16), 1, decimal.Decimal("4.00")),
        (2, t(2020, 1, 5, 10, 0), t(2020, 1, 5, 10, 30), 3, decimal.Decimal("3.00")),
        (2, t(2020, 1, 7, 9, 0), t(2020, 1, 7, 9, 0), 1, decimal.Decimal("5.00")),
    ]


def test_sessions_match_brute_force(spark, invoice_sample):
    firsts = invoice_sample.withColumn(
        "_r", F.row_number().over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.partitionBy("invoice_id").orderBy("loaded_at"))
    ).where("_r = 1")
    got = sorted(tuple(r) for r in st.purchase_sessions(firsts).collect())
    by_customer = {}
    for r in firsts.select("customer_id", "invoice_date", "total").collect():
        by_customer.setdefault(r.customer_id, []).append((r.invoice_date, r.total))
    want = []
    for c, evs in by_customer.items():
        evs.sort()
        cur = None
        for ts, total in evs:
            if cur is None or ts - cur[2] > dt.timedelta(minutes=30):
                if cur:
                    want.append(tuple(cur))
                cur = [c, ts, ts, 0, decimal.Decimal("0.00")]
            cur[2] = ts
            cur[3] += 1
            cur[4] += total
        want.append(tuple(cur))
    assert got == sorted(want)


def test_hourly_watermark_drops_only_late_rows(spark):
    # made-up feed in three files; the last holds a row far older than the watermark.
    # Spark drops late rows against the watermark of the batch before, hence the third file.
    t = dt.datetime
    folder = tempfile.mkdtemp(prefix="cadenza-feed-")

    def inv(i, sale, loaded):
        return (i, 1, sale, "a", "c", None, "X", None, decimal.Decimal("1.00"), loaded)

    f1 = [inv(1, t(2020, 1, 1, 10, 5), t(2020, 1, 1, 10, 6)), inv(2, t(2020, 1, 1, 13, 0), t(2020, 1, 1, 13, 1))]
    f2 = [inv(4, t(2020, 1, 1, 16, 0), t(2020, 1, 1, 16, 1))]
    f3 = [inv(3, t(2020, 1, 1, 9, 0), t(2020, 1, 1, 17, 0)), inv(5, t(2020, 1, 2, 1, 0), t(2020, 1, 2, 1, 1))]
    for i, rows in enumerate([f1, f2, f3]):
        spark.createDataFrame(rows, INVOICE).coalesce(1).write.parquet(f"{folder}/part={i}")
    got = st.stream_hourly_revenue_watermark(spark, folder + "/part=*", _out(), glob=None, files_per_batch=1)
    hours = {r.hour_start: r.invoices for r in got.collect()}
    assert t(2020, 1, 1, 9, 0) not in hours
    assert hours.get(t(2020, 1, 1, 10, 0)) == 1 and hours.get(t(2020, 1, 1, 13, 0)) == 1


@pytest.mark.parametrize("files", [0, 3])
def test_hourly_revenue_of_a_table_kept_as_a_folder(spark, files):
    # made-up invoices, one an hour; a folder without files is a feed that has not begun
    t = dt.datetime
    folder = tempfile.mkdtemp(prefix="cadenza-feed-")
    rows = [(i, 1, t(2020, 1, 1, 8 + i), "a", "c", None, "X", None, decimal.Decimal("1.00"), t(2020, 1, 1, 9 + i)) for i in range(9)]
    os.mkdir(f"{folder}/invoice.parquet")
    if files:
        spark.createDataFrame(rows, INVOICE).repartition(files).write.mode("append").parquet(f"{folder}/invoice.parquet")
    got = sorted((r.hour_start.hour, r.invoices) for r in st.stream_hourly_revenue_watermark(spark, folder, _out()).collect())
    assert got == ([(8 + i, 1) for i in range(6)] if files else [])


@pytest.mark.parametrize("days", [0, 2])
def test_late_alerts_of_a_table_kept_as_a_folder(spark, days):
    # made-up invoices, loaded on the day of sale or two days later
    t = dt.datetime
    folder = tempfile.mkdtemp(prefix="cadenza-feed-")
    rows = [(i, 1, t(2020, 1, 1, i), "a", "c", None, "X", None, decimal.Decimal("1.00"), t(2020, 1, 1 + days, i)) for i in range(4)]
    spark.createDataFrame(rows, INVOICE).repartition(2).write.parquet(f"{folder}/invoice.parquet")
    got = sorted((r.invoice_id, r.delay_hours) for r in st.stream_late_invoice_alerts(spark, folder, _out()).collect())
    assert got == ([(i, 48) for i in range(4)] if days else [])
