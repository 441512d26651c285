"""Restated months, matched refunds and merged accounts on small invented tables (all rows made up)."""

from __future__ import annotations

import duckdb

from cadenza.plans import corrections


def test_refunds_of_the_whole_store_match_a_plain_search(spark, sf01):
    """Each refund against every purchase, without windows or months."""
    want = duckdb.sql(f"""
        WITH cur AS (SELECT invoice_id, arg_max(customer_id, loaded_at) AS c, arg_max(invoice_date, loaded_at) AS d FROM '{sf01}/invoice.parquet' GROUP BY 1),
        sold AS (SELECT DISTINCT l.*, c, d FROM '{sf01}/invoice_line.parquet' l JOIN cur USING (invoice_id))
        SELECT r.invoice_line_id, (SELECT max((p.d, p.invoice_line_id)) FROM sold p WHERE p.quantity > 0 AND p.c = r.c AND p.track_id = r.track_id AND p.d < r.d)
        FROM sold r WHERE r.quantity < 0""").fetchall()
    got = corrections.match_refunds(spark, sf01).collect()
    assert sorted((r.refund_line_id, r.purchase_line_id or 0) for r in got) == sorted((i, m[1] if m and m[1] else 0) for i, m in want)
