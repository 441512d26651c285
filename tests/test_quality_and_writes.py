"""Quality jobs, typed loading, cleaning writes and table layouts."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.plans import layout, loading, quality
from cadenza.schema import INVOICE_LINE
from cadenza.sources import tables
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

SQL_CASES = [
    (quality.duplicate_shopper_emails, quality.DUPLICATE_SHOPPER_EMAILS_SQL),
    (quality.table_quality_profile, quality.TABLE_QUALITY_PROFILE_SQL),
    (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[f.__name__ for f, _ in SQL_CASES])
def test_quality_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(rows_of_spark(fn(spark, tables)), rows_of_duck(duck(tables), sql), fn.__name__)


def _scratch():
    return tempfile.mkdtemp(prefix="cadenza-out-")


def test_validate_lines_partition_the_input(spark, sf01):
    out = _scratch()
    rejected = quality.validate_invoice_lines(spark, sf01, out_dir=out)
    assert_same_rows(rows_of_spark(rejected), rows_of_duck(duck(sf01), quality.VALIDATE_INVOICE_LINES_SQL), "rejected")
    clean = spark.read.schema(INVOICE_LINE).parquet(f"{out}/clean")
    total = spark.read.parquet(f"{sf01}/invoice_line.parquet")
    assert clean.count() + rejected.count() == total.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= set(quality.LINE_RULES)


def test_dedupe_lines_round_trip(spark, sf01):
    back = quality.dedupe_invoice_lines(spark, sf01, out_dir=_scratch())
    assert_same_rows(rows_of_spark(back), rows_of_duck(duck(sf01), quality.DEDUPE_INVOICE_LINES_SQL), "dedupe")


def test_current_invoices_merge_is_idempotent(spark, sf01):
    target = os.path.join(_scratch(), "invoice")
    first = quality.current_invoices(spark, sf01, table_dir=target)
    assert_same_rows(rows_of_spark(first), rows_of_duck(duck(sf01), quality.CURRENT_INVOICES_SQL), "current")
    snapshots = sorted(os.listdir(target))
    again = quality.current_invoices(spark, sf01, table_dir=target)
    assert sorted(os.listdir(target)) == snapshots
    assert_same_rows(rows_of_spark(again), rows_of_spark(first), "rerun")
    # feeding already merged rows back changes nothing either
    assert quality.merge_current_invoices(spark, first, target) is not None
    assert sorted(os.listdir(target)) == snapshots


def test_load_store_tables_counts(spark, sf01):
    got = rows_of_spark(loading.load_store_tables(spark, sf01, out_dir=_scratch()))
    assert_same_rows(got, rows_of_duck(duck(sf01), loading.LOAD_STORE_TABLES_SQL), "load")


def test_load_store_tables_names_bad_table(spark, tmp_path):
    bad = tmp_path / "tables"
    bad.mkdir()
    spark.createDataFrame([("1", "x")], "genre_id string, name string").write.parquet(str(bad / "genre.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="genre"):
        tables.read_typed(spark, "genre", str(bad / "genre.parquet"))
    spark.createDataFrame([(1,)], "genre_id long").write.parquet(str(bad / "thin.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="genre: missing"):
        tables.read_typed(spark, "genre", str(bad / "thin.parquet"))


def test_typed_employee(spark, sf01):
    out = _scratch()
    typed = loading.load_typed_employee(spark, sf01, out_dir=out)
    assert_same_rows(rows_of_spark(typed), rows_of_duck(duck(sf01), loading.LOAD_TYPED_EMPLOYEE_SQL), "employee")
    q = spark.read.parquet(f"{out}/employee_date_quarantine")
    raw = spark.read.parquet(f"{sf01}/employee.parquet")
    assert q.count() == typed.where(F.col("hire_date").isNull()).count() + typed.where(F.col("birthdate").isNull()).count()
    assert q.count() == raw.where(~F.col("hire_date").rlike(r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$") | F.col("hire_date").isNull()).count() + raw.where(
        ~F.col("birthdate").rlike(r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$") | F.col("birthdate").isNull()
    ).count()


def test_day_first_parsing_edge_cases(spark):
    # made-up dates for the test, including one before 1970, an impossible one and other formats
    df = spark.createDataFrame(
        [("13-01-1960 07:05",), ("31-02-2000 00:00",), ("2000-01-31 00:00",), ("",), (None,), ("01-12-2020 23:59",)], "t string"
    )
    got = [r[0] for r in df.select(loading.parse_day_first("t")).collect()]
    assert str(got[0]) == "1960-01-13 07:05:00"
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert str(got[5]) == "2020-12-01 23:59:00"


def test_csv_reader_keeps_text(spark, tmp_path):
    # made-up rows: BOM, CRLF, a quoted comma, an empty field and a trailing space
    path = tmp_path / "album.csv"
    path.write_bytes('﻿album_id,title,artist_id\r\n1,"Live, Loud",2\r\n2,Quiet ,\r\n'.encode("utf-8"))
    rows = tables.read_csv_table(spark, "album", str(path)).orderBy("album_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Live, Loud", 2), (2, "Quiet ", None)]


def test_bucketed_join_has_no_exchange(spark, sf01):
    out = _scratch()
    back = layout.write_bucketed_sales(spark, sf01, out_dir=out, buckets=4, prefix="bk_test")
    assert_same_rows(rows_of_spark(back), rows_of_duck(duck(sf01), "SELECT * FROM invoice_line"), "lines")
    assert_same_rows(rows_of_spark(spark.table("bk_test_invoice")), rows_of_duck(duck(sf01), "SELECT * FROM invoice"), "invoices")
    plan = layout.bucketed_join(spark, "bk_test")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_partitioned_invoices_round_trip_and_pruning(spark, sf01):
    out = _scratch()
    back = layout.write_partitioned_invoices(spark, sf01, out_dir=out)
    assert_same_rows(rows_of_spark(back), rows_of_duck(duck(sf01), "SELECT * FROM invoice"), "partitioned")
    one = layout.read_invoices_of_country(spark, f"{out}/invoice", "Brazil")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Brazil" in plan
    assert {r[0] for r in one.select(F.input_file_name()).distinct().collect()} <= set(
        "file://" + p for p in glob.glob(f"{out}/invoice/country_key=-Brazil/*.parquet")
    )


def test_sorted_tracks_files_hold_disjoint_ranges(spark, sf01):
    out = _scratch()
    back = layout.write_sorted_tracks(spark, sf01, out_dir=out, files=6)
    assert_same_rows(rows_of_spark(back), rows_of_duck(duck(sf01), "SELECT * FROM track"), "tracks")
    ranges = []
    for f in sorted(glob.glob(f"{out}/track/*.parquet")):
        col = pq.read_table(f, columns=["milliseconds"]).column(0).to_pylist()
        vals = [v for v in col if v is not None]
        assert vals == sorted(vals)
        if vals:
            ranges.append((min(vals), max(vals)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_csv_store_and_sql_views(spark, tmp_path):
    # made-up CSV exports of two tables; the others are header-only files
    from cadenza.schema import TABLES
    from cadenza.sources.tables import csv_store

    for name, schema in TABLES.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema.fieldNames()) + "\n", encoding="utf-8")
    (tmp_path / "genre.csv").write_text("genre_id,name\n1,Rock\n2,rock\n", encoding="utf-8")
    s = csv_store(spark, str(tmp_path))
    assert s.genre.count() == 2 and s.invoice.count() == 0
    s.register_views(prefix="csvt_")
    assert spark.sql("SELECT count(*) FROM csvt_genre WHERE lower(name) = 'rock'").first()[0] == 2
