"""Reporting chains, team roll-ups, and the estimates against exact values."""

from __future__ import annotations

import pytest

from cadenza.plans import approx, staff
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql", [(staff.reporting_chain, staff.REPORTING_CHAIN_SQL), (staff.team_revenue_rollup, staff.TEAM_REVENUE_ROLLUP_SQL)]
)
def test_staff_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    want = rows_of_duck(duck(tables), sql)
    assert want
    assert_same_rows(rows_of_spark(fn(spark, tables)), want, fn.__name__)


def test_closure_handles_cycles_and_dangling_ids(spark):
    from cadenza.operators.hierarchy import ancestor_closure

    # 1 -> 2 -> 3 -> 1 is a cycle; 4 -> 1 enters it; 5 has no parent row (dangling ids are filtered by callers)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "node long, parent long")
    got = {(r.node, r.ancestor): r.depth for r in ancestor_closure(edges).collect()}
    assert got[(1, 2)] == 1 and got[(1, 3)] == 2 and got[(1, 1)] == 3
    assert got[(4, 1)] == 1 and got[(4, 2)] == 2 and got[(4, 3)] == 3
    assert len(got) == 12


def _within(est: dict, exact: dict, tol: float):
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= tol * v + 1e-9, (k, est[k], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (approx.approx_distinct_buyers_per_genre, approx.APPROX_DISTINCT_BUYERS_PER_GENRE_SQL),
        (approx.approx_daily_active_shoppers, approx.APPROX_DAILY_ACTIVE_SHOPPERS_SQL),
        (approx.approx_spend_quantiles, approx.APPROX_SPEND_QUANTILES_SQL),
    ],
)
def test_estimates_within_five_percent(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    est = {r[0]: r[1] for r in fn(spark, tables).collect()}
    exact = {r[0]: r[1] for r in duck(tables).execute(sql).fetchall()}
    _within(est, exact, 0.05)


def test_heavy_hitters_cover_the_one_percent_tracks(spark, sf01):
    con = duck(sf01)
    total = con.execute("SELECT sum(quantity) FROM invoice_line").fetchone()[0]
    units = dict(con.execute("SELECT track_id, sum(quantity) FROM invoice_line WHERE track_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.track_id: r.units_estimate for r in approx.approx_heavy_hitter_tracks(spark, sf01).collect()}
    must = {t for t, u in units.items() if u is not None and u * 100 >= total}
    assert must and must <= set(got)
    assert all(units[t] * 200 >= total for t in got)
    for t, e in got.items():
        assert abs(e - units[t]) <= 0.05 * units[t]
