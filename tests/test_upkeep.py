"""Deliveries and erasure on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest

from cadenza.operators.listed import ListedTable
from cadenza.plans import upkeep
from cadenza.schema import INVOICE_FEED, INVOICE_FEEDS, SIDE_TABLES, TABLES
from cadenza.store import Store

T, D = dt.datetime, decimal.Decimal


def sale(i, customer, month, total, loaded):
    return (i, customer, T(2024, month, 5), "a", "X", D(total), T(2024, loaded, 1))


DELIVERIES = [
    [sale(1, 7, 1, "1.00", 2), sale(1, 7, 1, "1.00", 2), sale(2, 8, 1, "2.00", 2), sale(3, 7, 2, "4.00", 3)],
    [sale(4, 8, 3, "8.00", 4), sale(1, 7, 1, "0.50", 1)],  # the second row is older than what is stored
    [sale(2, 8, 3, "3.00", 5), sale(3, 7, 2, "4.00", 3)],  # invoice 2 moves to March
    [],
]
WANT = [
    (1, "2024-01", 2, 0, 2, D("3.00")), (1, "2024-02", 1, 0, 1, D("4.00")), (2, "2024-03", 1, 0, 1, D("8.00")),
    (3, "2024-01", 0, 0, 1, D("1.00")), (3, "2024-03", 0, 1, 2, D("11.00")),
]


def feeds(spark):
    return {name: spark.createDataFrame(rows, INVOICE_FEED) for name, rows in zip(INVOICE_FEEDS, DELIVERIES)}


def test_deliveries_rewrite_only_touched_months_and_resume(spark, monkeypatch):
    store, out = Store(spark, frames=feeds(spark)), tempfile.mkdtemp(prefix="cadenza-deliveries-")
    publish, calls = ListedTable.publish, []

    def stop_at_third(self, files, number=None):
        calls.append(list(files))
        if len(calls) == 3:
            raise RuntimeError("stopped")
        publish(self, files, number)

    monkeypatch.setattr(ListedTable, "publish", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.apply_invoice_deliveries(spark, store, out)
    assert upkeep.current_invoices(spark, out).count() == 4  # still as after the second delivery
    monkeypatch.undo()
    assert sorted(tuple(r) for r in upkeep.apply_invoice_deliveries(spark, store, out).collect()) == WANT
    february = [f for f in calls[0] if "2024-02" in f]
    table = ListedTable(spark, f"{out}/current_invoice", INVOICE_FEED)
    assert february and set(february) <= set(table.files())
    assert sorted((r.invoice_id, r.total) for r in table.read().collect()) == [(1, D("1.00")), (2, D("3.00")), (3, D("4.00")), (4, D("8.00"))]
    assert sorted(tuple(r) for r in upkeep.apply_invoice_deliveries(spark, store, out).collect()) == WANT
    assert table.version() == 4


def shop(spark):
    frames = feeds(spark)
    null = lambda schema, **given: tuple(given.get(f.name) for f in schema)
    invoice, line, shopper, app = TABLES["invoice"], TABLES["invoice_line"], TABLES["shopper"], SIDE_TABLES["app_sale"]
    frames["invoice"] = spark.createDataFrame([null(invoice, invoice_id=i, customer_id=c) for i, c in [(1, 7), (1, 7), (2, 8), (5, 7), (6, 9)]], invoice)
    frames["invoice_line"] = spark.createDataFrame([null(line, invoice_line_id=n, invoice_id=i) for n, i in enumerate([1, 1, 2, 3, 5, 6, 99, None])], line).repartition(8, "invoice_line_id")
    frames["shopper"] = spark.createDataFrame([null(shopper, customer_id=c) for c in (7, 8, 9, None)], shopper)
    frames["app_sale"] = spark.createDataFrame([null(app, invoice_id=i, customer_id=c) for i, c in [(6, 7), (2, 8)]], app)
    return Store(spark, frames=frames)


ERASED = {"shopper": (4, 1), "invoice": (5, 3), "invoice_line": (8, 4), "invoice_feed_1": (4, 3), "invoice_feed_2": (2, 1), "invoice_feed_3": (2, 1), "invoice_feed_4": (0, 0), "app_sale": (2, 1)}


def test_erasure_rewrites_only_files_of_the_shopper_and_resumes(spark, monkeypatch):
    store, out = shop(spark), tempfile.mkdtemp(prefix="cadenza-erase-")
    replace = ListedTable.replace

    def stop_at_feeds(self, touched, rows):
        if "feed_1" in self.folder:
            raise RuntimeError("stopped")
        replace(self, touched, rows)

    monkeypatch.setattr(ListedTable, "replace", stop_at_feeds)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.erase_shopper(spark, store, out_dir=out)
    monkeypatch.undo()
    found = {r.table_name: (r.rows_before, r.rows_erased) for r in upkeep.erase_shopper(spark, store, out_dir=out).collect()}
    assert found == ERASED
    lines = ListedTable(spark, f"{out}/invoice_line", TABLES["invoice_line"])
    assert {r.invoice_id for r in lines.read().collect()} == {2, 6, 99, None}
    kept = set(lines.files(1)) & set(lines.files())
    assert {r.invoice_id for r in lines.read(kept).collect()} <= {2, 6, 99, None} and kept


def test_unknown_shopper_erases_nothing(spark):
    found = upkeep.erase_shopper(spark, shop(spark), customer_id=12345).collect()
    assert {r.rows_erased for r in found} == {0} and len(found) == 8
