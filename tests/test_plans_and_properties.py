"""Plan shapes and partition-independence of the jobs."""

from __future__ import annotations

import random

import pytest
from cadenza.operators.versions import one_per_key
from cadenza.plans import  sales
from cadenza.store import open_store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [ sales.artist_yearly_rank])
def test_rank_filters_become_group_limits(spark, sf01, fn):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in plan_of(fn(spark, sf01))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_repeated_lines_are_found_without_a_hash_table_of_all_lines(spark, sf01):
    s = open_store(spark, sf01)
    for lines in (sales.distinct_lines_of(s), one_per_key(s.invoice_line, "invoice_line_id")):
        assert "Aggregate" not in plan_of(lines)
        assert lines.count() == s.invoice_line.select("invoice_line_id").distinct().count()
