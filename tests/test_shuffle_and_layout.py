"""Jobs that once lost rows, mixed up values or shuffled too much, on small invented tables (all rows made up)."""

from __future__ import annotations

from cadenza.operators.skew import copies_per_share, frequent_keys, join_shared
from cadenza.plans import  loading, sales
from cadenza.store import Store


def test_dates_followed_by_a_line_break_are_not_dates(spark):
    df = spark.createDataFrame([("01-02-2020 10:00",), ("01-02-2020 10:00\n",)], "d string")
    assert [x[0] is None for x in df.select(loading.parse_day_first("d")).collect()] == [False, True]


def test_shared_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, 1 if i % 10 else i) for i in range(100)] + [(100, None)], "id int, k int")
    right = spark.createDataFrame([(1, "a"), (10, "b")], "k int, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = left.join(right, "k", how)
        assert sorted(map(str, join_shared(left, right, "k", "id", how).collect())) == sorted(map(str, want.collect()))


def test_shared_join_repeats_only_what_frequent_keys_need(spark):
    left = spark.createDataFrame([(i, 1 if i < 25 else i) for i in range(100)] + [(i, None) for i in range(100, 130)], "id int, k int")
    right = spark.createDataFrame([(i, f"v{i}") for i in range(1, 90)] + [(None, "none")], "k int, v string")
    copies = copies_per_share(right, frequent_keys(left, "k", 10), "k")
    assert copies.count() == 90 + 2  # key 1 has 25 rows, so three shares
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = sorted(map(str, left.join(right, "k", how).collect()))
        assert sorted(map(str, join_shared(left, right, "k", "id", how, rows_per_share=10).collect())) == want
        assert sorted(map(str, join_shared(left, right, "k", "id", how, counted=right, rows_per_share=10).collect())) == want


def test_more_sales_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("cadenza.store.LINES_PER_TASK", 10)
    lines = spark.range(1000).selectExpr("id AS invoice_line_id", "id AS invoice_id", "id AS track_id", "1.00BD AS unit_price", "1 AS quantity")
    assert sales.distinct_lines_of(Store(spark, frames={"invoice_line": lines})).rdd.getNumPartitions() == 100
