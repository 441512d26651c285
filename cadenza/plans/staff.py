"""Reporting lines: manager chains at any depth and revenue rolled up through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.exprs import full_name
from cadenza.operators.hierarchy import ancestor_closure
from cadenza.plans.sales import current_invoices_of
from cadenza.store import Store, open_store


def _reporting_edges(s: Store) -> DataFrame:
    """(node, parent) for employees whose reports_to names an existing employee."""
    staff = s.dim("employee")
    return staff.select(F.col("employee_id").alias("node"), F.col("reports_to").alias("parent")).join(
        staff.select(F.col("employee_id").alias("parent")), "parent"
    )


def reporting_chain(spark: SparkSession, tables) -> DataFrame:
    """Every (employee, ancestor) pair up the reports_to chain, with depth and the ancestor's name."""
    s = open_store(spark, tables)
    closure = ancestor_closure(_reporting_edges(s))
    names = s.dim("employee").select(
        F.col("employee_id").alias("ancestor"), full_name("first_name", "last_name").alias("ancestor_name")
    )
    return closure.join(names, "ancestor").select(
        F.col("node").alias("employee_id"),
        F.col("ancestor").alias("ancestor_id"),
        F.col("depth").cast("int").alias("depth"),
        "ancestor_name",
    ).orderBy("employee_id", "depth")


REPORTING_CHAIN_SQL = """
WITH RECURSIVE e AS (SELECT x.employee_id AS node, x.reports_to AS parent FROM employee x JOIN employee p ON p.employee_id = x.reports_to),
c(node, ancestor, depth) AS (
  SELECT node, parent, 1 FROM e
  UNION
  SELECT c.node, e.parent, c.depth + 1 FROM c JOIN e ON e.node = c.ancestor WHERE c.depth < 100),
m AS (SELECT node, ancestor, min(depth) AS depth FROM c GROUP BY node, ancestor)
SELECT m.node AS employee_id, m.ancestor AS ancestor_id, CAST(m.depth AS INTEGER) AS depth,
       a.first_name || ' ' || a.last_name AS ancestor_name
FROM m JOIN employee a ON a.employee_id = m.ancestor
ORDER BY employee_id, depth
"""


def team_revenue_rollup(spark: SparkSession, tables) -> DataFrame:
    """Per employee: buying shoppers and invoice revenue of their own shoppers, and of their whole team.

    A shopper has one support employee, so team counts are sums of own counts over the
    employee and everyone whose chain reaches them.
    """
    s = open_store(spark, tables)
    per_customer = current_invoices_of(s).groupBy("customer_id").agg(F.sum("total").alias("spent"))
    own = (
        per_customer.join(s.shopper.select("customer_id", "support_rep_id"), "customer_id")
        .groupBy(F.col("support_rep_id").alias("node"))
        .agg(F.count(F.lit(1)).alias("own_customers"), F.sum("spent").alias("own_revenue"))
    )
    closure = ancestor_closure(_reporting_edges(s)).where(F.col("node") != F.col("ancestor"))
    below = (
        closure.join(own, "node")
        .groupBy(F.col("ancestor").alias("node"))
        .agg(F.sum("own_customers").alias("below_customers"), F.sum("own_revenue").alias("below_revenue"))
    )
    zero = F.lit(0)
    return (
        s.dim("employee")
        .select(F.col("employee_id").alias("node"))
        .join(own, "node", "left")
        .join(below, "node", "left")
        .select(
            F.col("node").alias("employee_id"),
            F.coalesce("own_customers", zero).cast("long").alias("own_customers"),
            F.coalesce("own_revenue", zero).cast("decimal(22,2)").alias("own_revenue"),
            (F.coalesce("own_customers", zero) + F.coalesce("below_customers", zero)).cast("long").alias("team_customers"),
            (F.coalesce("own_revenue", zero) + F.coalesce("below_revenue", zero)).cast("decimal(22,2)").alias("team_revenue"),
        )
        .orderBy("employee_id")
    )


TEAM_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE e AS (SELECT x.employee_id AS node, x.reports_to AS parent FROM employee x JOIN employee p ON p.employee_id = x.reports_to),
c(node, ancestor, depth) AS (
  SELECT node, parent, 1 FROM e
  UNION
  SELECT c.node, e.parent, c.depth + 1 FROM c JOIN e ON e.node = c.ancestor WHERE c.depth < 100),
pairs AS (SELECT DISTINCT node, ancestor FROM c WHERE node <> ancestor),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS rn FROM invoice) WHERE rn = 1),
own AS (SELECT s.support_rep_id AS node, count(DISTINCT s.customer_id) AS own_customers, sum(cur.total) AS own_revenue
        FROM cur JOIN shopper s ON s.customer_id = cur.customer_id GROUP BY s.support_rep_id),
team AS (SELECT x.node AS member, x.node AS head FROM (SELECT employee_id AS node FROM employee) x
         UNION ALL SELECT node, ancestor FROM pairs)
SELECT emp.employee_id,
       CAST(coalesce(o.own_customers, 0) AS BIGINT) AS own_customers,
       CAST(coalesce(o.own_revenue, 0) AS DECIMAL(22,2)) AS own_revenue,
       CAST(coalesce((SELECT sum(own.own_customers) FROM team JOIN own ON own.node = team.member WHERE team.head = emp.employee_id), 0) AS BIGINT) AS team_customers,
       CAST(coalesce((SELECT sum(own.own_revenue) FROM team JOIN own ON own.node = team.member WHERE team.head = emp.employee_id), 0) AS DECIMAL(22,2)) AS team_revenue
FROM employee emp LEFT JOIN own o ON o.node = emp.employee_id
ORDER BY emp.employee_id
"""
