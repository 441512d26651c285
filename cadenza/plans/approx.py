"""Estimates from mergeable sketches: HLL distinct counts and approximate quantiles.

Each partition builds a bounded sketch per group and the sketches merge in the shuffle, so
memory per group does not grow with the data.  Distinct counts use the DataSketches HLL
sketch with 2^14 buckets: a small group is held as a list of hash coupons, so its estimate is
exact in practice, and a large one has a standard error below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.skew import join_shared
from cadenza.plans.sales import current_invoices_of
from cadenza.store import open_store

HLL_LG_K = 14
QUANTILE_ACCURACY = 100_000
SPEND_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _distinct_estimate(c: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K)).cast("double")


def approx_distinct_buyers_per_genre(spark: SparkSession, tables) -> DataFrame:
    """Estimated distinct buying shoppers per track genre.

    (shopper, track) pairs are made distinct first, which keeps the hot track to one row per
    buyer before it meets the track table.
    """
    s = open_store(spark, tables)
    pairs = (
        s.invoice_line.select("invoice_id", "track_id")
        .join(s.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .select("customer_id", "track_id")
        .distinct()
    )
    return (
        join_shared(pairs, s.track.where(F.col("genre_id").isNotNull()).select("track_id", "genre_id"), "track_id", "customer_id", counted=s.invoice_line)
        .groupBy("genre_id")
        .agg(_distinct_estimate("customer_id").alias("buyers_estimate"))
        .orderBy("genre_id")
    )


APPROX_DISTINCT_BUYERS_PER_GENRE_SQL = """
SELECT t.genre_id, CAST(count(DISTINCT i.customer_id) AS DOUBLE) AS buyers_estimate
FROM invoice_line il JOIN invoice i ON i.invoice_id = il.invoice_id JOIN track t ON t.track_id = il.track_id
WHERE t.genre_id IS NOT NULL GROUP BY t.genre_id ORDER BY t.genre_id
"""


def approx_daily_active_shoppers(spark: SparkSession, tables) -> DataFrame:
    """Estimated distinct buying shoppers per sale date."""
    s = open_store(spark, tables)
    return (
        s.invoice.groupBy(F.to_date("invoice_date").alias("sale_date"))
        .agg(_distinct_estimate("customer_id").alias("shoppers_estimate"))
        .orderBy("sale_date")
    )


APPROX_DAILY_ACTIVE_SHOPPERS_SQL = """
SELECT CAST(invoice_date AS DATE) AS sale_date, CAST(count(DISTINCT customer_id) AS DOUBLE) AS shoppers_estimate
FROM invoice GROUP BY 1 ORDER BY 1
"""


def approx_spend_quantiles(spark: SparkSession, tables) -> DataFrame:
    """Approximate quantiles of buyers' spend over current invoice versions."""
    s = open_store(spark, tables)
    spend = current_invoices_of(s).groupBy("customer_id").agg(F.sum("total").alias("spend"))
    qs = F.percentile_approx(F.col("spend").cast("double"), list(SPEND_QUANTILES), QUANTILE_ACCURACY)
    arr = F.arrays_zip(F.array(*[F.lit(q) for q in SPEND_QUANTILES]).alias("q"), qs.alias("v"))
    return (
        spend.agg(arr.alias("z"))
        .select(F.explode("z").alias("z"))
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("double").alias("spend_estimate"))
        .orderBy("q")
    )


APPROX_SPEND_QUANTILES_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS rn FROM invoice) WHERE rn = 1),
s AS (SELECT customer_id, sum(total) AS spend FROM cur GROUP BY customer_id),
r AS (SELECT spend, row_number() OVER (ORDER BY spend) AS rn, count(*) OVER () AS n FROM s),
q AS (SELECT * FROM (VALUES (0.25), (0.5), (0.75), (0.9), (0.99)) v(q))
SELECT CAST(q.q AS DOUBLE) AS q, CAST(min(r.spend) AS DOUBLE) AS spend_estimate
FROM q JOIN r ON r.rn >= ceil(q.q * r.n) GROUP BY q.q ORDER BY q.q
"""


def approx_heavy_hitter_tracks(spark: SparkSession, tables) -> DataFrame:
    """Tracks holding at least 1% of all units sold, with their units.

    Units are summed per track with map-side partial aggregation (each partition emits one row
    per track it saw, so the hot track costs nothing extra) and compared with the grand total,
    a scalar subquery.  The totals are exact, which the estimate tolerance allows.
    """
    s = open_store(spark, tables)
    lines = s.invoice_line
    total = lines.where(F.col("track_id").isNotNull()).agg(F.sum("quantity")).scalar()
    per_track = lines.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.sum("quantity").alias("units"))
    return (
        per_track.where(F.col("units") * 100 >= total)
        .select("track_id", F.col("units").cast("double").alias("units_estimate"))
        .orderBy(F.col("units_estimate").desc(), "track_id")
    )


APPROX_HEAVY_HITTER_TRACKS_SQL = """
WITH u AS (SELECT track_id, sum(quantity) AS units FROM invoice_line WHERE track_id IS NOT NULL GROUP BY track_id)
SELECT track_id, CAST(units AS DOUBLE) AS units_estimate FROM u
WHERE units * 100 >= (SELECT sum(units) FROM u) ORDER BY units DESC, track_id
"""
