"""Sales analytics against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cadenza.plans import sales as m
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (m.revenue_rollup_country_genre_year, m.REVENUE_ROLLUP_COUNTRY_GENRE_YEAR_SQL),
    (m.repeat_purchase_intervals, m.REPEAT_PURCHASE_INTERVALS_SQL),
    (m.cohort_retention, m.COHORT_RETENTION_SQL),
    (m.artist_yearly_rank, m.ARTIST_YEARLY_RANK_SQL),
    (m.agent_monthly_revenue, m.AGENT_MONTHLY_REVENUE_SQL),
    (m.lapsed_customers, m.LAPSED_CUSTOMERS_SQL),
    (m.weekday_hour_revenue, m.WEEKDAY_HOUR_REVENUE_SQL),
    (m.playlist_sales_coverage, m.PLAYLIST_SALES_COVERAGE_SQL),
    (m.genre_revenue_share, m.GENRE_REVENUE_SHARE_SQL),
    (m.revenue_concentration, m.REVENUE_CONCENTRATION_SQL),
    (m.monthly_country_revenue, m.MONTHLY_COUNTRY_REVENUE_SQL),
    (m.customer_lifetime_summary, m.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (m.discount_summary, m.DISCOUNT_SUMMARY_SQL),
    (m.reconcile_invoice_totals, m.RECONCILE_INVOICE_TOTALS_SQL),
    (m.late_arrival_summary, m.LATE_ARRIVAL_SUMMARY_SQL),
    (m.new_vs_returning_revenue, m.NEW_VS_RETURNING_REVENUE_SQL),
    (m.album_buyer_depth, m.ALBUM_BUYER_DEPTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_sales_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    want = rows_of_duck(duck(tables), sql)
    assert len(want) > 0
    assert_same_rows(rows_of_spark(fn(spark, tables)), want, fn.__name__)
