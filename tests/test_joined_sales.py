"""The join of invoice and line streams: against SQL, and with either stream ahead and restarts in between."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from cadenza.operators import merge
from cadenza.schema import INVOICE_FEED, INVOICE_LINE
from cadenza.streaming import joined_sales
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

T, D = dt.datetime, decimal.Decimal


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_join_equals_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(joined_sales.stream_join_invoice_lines(spark, tables)), rows_of_duck(duck(tables), joined_sales.STREAM_JOIN_INVOICE_LINES_SQL))


def test_either_stream_may_be_ahead(spark):
    # made-up deliveries: invoice 1 comes late and is corrected later, invoice 2 comes before its lines
    source, out = tempfile.mkdtemp(prefix="cadenza-feeds-"), tempfile.mkdtemp(prefix="cadenza-joined-")
    invoice = lambda i, customer, day: (i, customer, T(2024, 1, day), None, "X", D("1.00"), T(2024, 1, day))
    line = lambda n, i, quantity=1: (n, i, None, D("0.99"), quantity)

    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{name}.parquet")

    def joined(**how):
        found = joined_sales.stream_join_invoice_lines(spark, source, out, lines="line_*.parquet", **how)
        return sorted((r.invoice_line_id, r.customer_id, r.amount) for r in found.collect())

    arrive("line_1", [line(10, 1), line(10, 1), line(11, 1, None), line(12, 99)], INVOICE_LINE)
    arrive("invoice_feed_1", [invoice(2, 7, 1)], INVOICE_FEED)
    assert joined() == []
    arrive("invoice_feed_2", [invoice(1, 6, 3), invoice(1, 5, 2), invoice(1, 5, 2)], INVOICE_FEED)
    assert joined() == [(10, 5, D("0.99")), (11, 5, None)]
    arrive("line_2", [line(20, 2, 2), line(10, 1)], INVOICE_LINE)
    arrive("line_3", [line(21, 2), line(20, 2, 2), line(13, 1)], INVOICE_LINE)
    arrive("invoice_feed_3", [invoice(1, 4, 9), invoice(2, 4, 9)], INVOICE_FEED)
    joined(files_per_batch=1, stop_after_batches=3)
    want = [(10, 5, D("0.99")), (11, 5, None), (13, 5, D("0.99")), (20, 7, D("1.98")), (21, 7, D("0.99"))]
    assert joined() == want
    assert joined() == want


def test_streams_wait_in_tables_and_resume_half_way(spark, monkeypatch):
    # made-up sales: the run stops after storing the invoices and before joining them
    source, out = tempfile.mkdtemp(prefix="cadenza-feeds-"), tempfile.mkdtemp(prefix="cadenza-joined-")
    write_snapshot = merge.write_snapshot

    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{name}.parquet")

    def stop_before_joining(spark, df, table_dir, number):
        if table_dir.endswith("joined_lines"):
            raise RuntimeError("stopped")
        return write_snapshot(spark, df, table_dir, number)

    arrive("line_1", [(10, 1, None, D("0.99"), 1)], INVOICE_LINE)
    arrive("invoice_feed_1", [(2, 7, T(2024, 1, 1), None, "X", D("1.00"), T(2024, 1, 1))], INVOICE_FEED)
    assert joined_sales.stream_join_invoice_lines(spark, source, out, lines="line_*.parquet").count() == 0
    arrive("invoice_feed_2", [(1, 5, T(2024, 1, 2), None, "X", D("1.00"), T(2024, 1, 2))], INVOICE_FEED)
    arrive("line_2", [(11, 1, None, D("0.99"), 2)], INVOICE_LINE)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(merge, "write_snapshot", stop_before_joining)
        joined_sales.stream_join_invoice_lines(spark, source, out, lines="line_*.parquet")
    found = joined_sales.stream_join_invoice_lines(spark, source, out, lines="line_*.parquet")
    assert sorted((r.invoice_line_id, r.customer_id, r.amount) for r in found.collect()) == [(10, 5, D("0.99")), (11, 5, D("1.98"))]
    assert not [path for path, folders, _ in os.walk(out) if "state" in folders]  # nothing of the streams is held in memory
