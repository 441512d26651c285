"""Sales analytics over the current invoice versions and de-duplicated lines.

Invoices are delivered more than once: exact repeats and corrected versions share an
invoice_id, and the row with the latest ``loaded_at`` is the current one.  Lines are
re-delivered as identical copies under one invoice_line_id.  The jobs here work on
``current_invoices`` and ``distinct_lines`` unless they say otherwise.

Per-shopper sequences (gaps, cohorts) are reduced to one row per shopper and calendar day or
month before any window runs, so a shopper holding a large share of all invoices costs a
window over at most the days of the sales period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.exprs import mean_half_up, line_revenue, pct_half_up, yr_mo
from cadenza.operators.ranking import rows_before, top_per_group
from cadenza.operators.skew import join_shared
from cadenza.operators.stored import stored_once
from cadenza.operators.versions import latest_per_key
from cadenza.store import Store, open_store


def current_invoices_of(s: Store) -> DataFrame:
    """The current version of each invoice: greatest loaded_at per invoice_id."""
    return latest_per_key(s.by_invoice("invoice"), "invoice_id", "loaded_at")


def distinct_lines_of(s: Store) -> DataFrame:
    """One stored line per invoice_line_id (copies share an id and are identical).

    Copies share their invoice too, so lines are shuffled by ``invoice_id`` only, and a join or
    grouping on it needs no further shuffle or sort.  Copies are found by sorting, which takes a
    fraction of the memory of a hash table of all lines and spills piece by piece.
    """
    copies = Window.partitionBy("invoice_id", "invoice_line_id").orderBy("invoice_line_id")
    lines = s.by_invoice("invoice_line").withColumn("_copy", F.row_number().over(copies))
    return lines.where("_copy = 1").drop("_copy")


def _int_div(a, b: int):
    """Floor division of a non-negative long by a positive constant, exactly."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


# ---------------------------------------------------------------- revenue_rollup_country_genre_year

def revenue_rollup_country_genre_year(spark: SparkSession, tables) -> DataFrame:
    """Line revenue and units by (country, genre, year) with rollup subtotals and a grand total.

    Lines are first summed per (country, year, track) so the rollup's row expansion runs over a
    small pre-aggregated table; ``level`` counts the grouped columns so a NULL country group
    stays apart from a subtotal.
    """
    s = open_store(spark, tables)
    per_track = (
        distinct_lines_of(s)
        .select("invoice_id", "track_id", "quantity", line_revenue().alias("rev"))
        .join(
            current_invoices_of(s).select(
                "invoice_id", F.col("billing_country").alias("country"), F.year("invoice_date").alias("yr")
            ),
            "invoice_id",
        )
        .repartition(s.sales_tasks, "country", "yr", "track_id")
        .groupBy("country", "yr", "track_id")
        .agg(F.sum("quantity").alias("u"), F.sum("rev").alias("r"))
        .repartition(s.sales_tasks, "track_id")
    )
    base = (
        per_track.join(s.track.select("track_id", "genre_id"), "track_id")
        .join(s.dim("genre").select("genre_id", F.col("name").alias("genre")), "genre_id")
        .groupBy("country", "genre", "yr")
        .agg(F.sum("u").alias("u"), F.sum("r").alias("r"))
    )
    level = F.lit(3) - (F.grouping("country") + F.grouping("genre") + F.grouping("yr"))
    return base.rollup("country", "genre", "yr").agg(
        level.cast("int").alias("level"),
        F.sum("u").cast("long").alias("units"),
        F.sum("r").cast("decimal(22,2)").alias("revenue"),
    ).select("country", "genre", "yr", "level", "units", "revenue")


_CURRENT_SQL = """cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS rn FROM invoice) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM invoice_line)"""

REVENUE_ROLLUP_COUNTRY_GENRE_YEAR_SQL = f"""
WITH {_CURRENT_SQL}
SELECT cur.billing_country AS country, g.name AS genre, CAST(year(cur.invoice_date) AS INTEGER) AS yr,
       CAST(3 - (grouping(cur.billing_country) + grouping(g.name) + grouping(year(cur.invoice_date))) AS INTEGER) AS level,
       CAST(sum(dl.quantity) AS BIGINT) AS units,
       CAST(sum(dl.unit_price * dl.quantity) AS DECIMAL(22,2)) AS revenue
FROM dl JOIN cur ON cur.invoice_id = dl.invoice_id
JOIN track t ON t.track_id = dl.track_id
JOIN genre g ON g.genre_id = t.genre_id
GROUP BY ROLLUP (cur.billing_country, g.name, year(cur.invoice_date))
"""


# ---------------------------------------------------------------- repeat_purchase_intervals

def repeat_purchase_intervals(spark: SparkSession, tables) -> DataFrame:
    """Per shopper with two or more invoices: count, mean, shortest and longest gap in calendar days.

    Invoices are first counted per (shopper, day): gaps between invoices on one day are 0, the
    gaps between consecutive distinct days come from a window over days, and the mean is the
    span in days over the gap count, since day gaps add up along the sequence.
    """
    s = open_store(spark, tables)
    days = current_invoices_of(s).groupBy("customer_id", F.to_date("invoice_date").alias("d")).agg(
        F.count(F.lit(1)).alias("c")
    )
    gap = F.datediff(F.col("d"), F.lag("d").over(Window.partitionBy("customer_id").orderBy("d")))
    per = (
        days.withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(
            F.sum("c").alias("n"),
            F.min("d").alias("first"),
            F.max("d").alias("last"),
            F.min("gap").alias("min_day_gap"),
            F.max("gap").alias("max_day_gap"),
            F.max("c").alias("max_per_day"),
        )
        .where(F.col("n") >= 2)
    )
    return per.select(
        "customer_id",
        (F.col("n") - 1).cast("long").alias("gaps"),
        (F.datediff("last", "first") / (F.col("n") - 1)).cast("double").alias("mean_gap_days"),
        F.when(F.col("max_per_day") >= 2, F.lit(0)).otherwise(F.col("min_day_gap")).cast("int").alias("min_gap_days"),
        F.coalesce(F.col("max_day_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )


REPEAT_PURCHASE_INTERVALS_SQL = f"""
WITH {_CURRENT_SQL},
g AS (SELECT customer_id,
             date_diff('day', lag(CAST(invoice_date AS DATE)) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id),
                       CAST(invoice_date AS DATE)) AS gap
      FROM cur)
SELECT customer_id, count(gap) AS gaps, avg(gap) AS mean_gap_days,
       CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(gap) >= 1
"""


# ---------------------------------------------------------------- cohort_retention

def cohort_retention(spark: SparkSession, tables) -> DataFrame:
    """Buyers of each first-purchase month still buying N calendar months later, and the retention rate."""
    s = open_store(spark, tables)
    month_index = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    months = current_invoices_of(s).select("customer_id", month_index.alias("mi")).distinct()
    with_cohort = months.withColumn("c0", F.min("mi").over(Window.partitionBy("customer_id")))
    counts = with_cohort.groupBy("c0", (F.col("mi") - F.col("c0")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_buyers")
    )
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("c0"))
    label = F.concat(
        F.lpad(_int_div(F.col("c0"), 12).cast("string"), 4, "0"), F.lit("-"), F.lpad((F.pmod("c0", F.lit(12)) + 1).cast("string"), 2, "0")
    )
    return (
        counts.withColumn("cohort_size", size)
        .select(
            label.alias("cohort"),
            F.col("months_since").cast("int").alias("months_since"),
            "active_buyers",
            F.col("cohort_size").cast("long").alias("cohort_size"),
            pct_half_up(F.col("active_buyers"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort", "months_since")
    )


COHORT_RETENTION_SQL = f"""
WITH {_CURRENT_SQL},
m AS (SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS mi FROM cur),
c AS (SELECT customer_id, min(mi) AS c0 FROM m GROUP BY customer_id),
x AS (SELECT c.c0, m.mi - c.c0 AS months_since, count(*) AS active_buyers FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
y AS (SELECT *, sum(CASE WHEN months_since = 0 THEN active_buyers END) OVER (PARTITION BY c0) AS cohort_size FROM x)
SELECT lpad(CAST(c0 // 12 AS VARCHAR), 4, '0') || '-' || lpad(CAST(c0 % 12 + 1 AS VARCHAR), 2, '0') AS cohort,
       CAST(months_since AS INTEGER) AS months_since, active_buyers, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(CAST((2000 * CAST(active_buyers AS HUGEINT) + cohort_size) // (2 * cohort_size) AS DECIMAL(38,0)) / 10 AS DECIMAL(4,1)) AS retention_pct
FROM y ORDER BY cohort, months_since
"""


# ---------------------------------------------------------------- artist_yearly_rank

def artist_yearly_rank(spark: SparkSession, tables, k: int = 10) -> DataFrame:
    """Artists ranked by line revenue within each calendar year (ties share a rank), rank at most ``k``."""
    s = open_store(spark, tables)
    per_track = (
        distinct_lines_of(s)
        .select("invoice_id", "track_id", line_revenue().alias("rev"))
        .join(current_invoices_of(s).select("invoice_id", F.year("invoice_date").alias("yr")), "invoice_id")
        .groupBy("yr", "track_id")
        .agg(F.sum("rev").alias("rev"))
    )
    track_artist = s.track.select("track_id", "album_id").join(s.album.select("album_id", "artist_id"), "album_id")
    per_artist = (
        per_track.join(track_artist.select("track_id", "artist_id"), "track_id")
        .groupBy("yr", "artist_id")
        .agg(F.sum("rev").cast("decimal(22,2)").alias("revenue"))
        .join(s.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    )
    top = top_per_group(per_artist, ["yr"], [F.col("revenue").desc_nulls_last()], max_rank=k, rank_col="rank")
    return top.select(
        F.col("yr").cast("int").alias("yr"), "artist_id", "artist_name", "revenue", F.col("rank").cast("int").alias("rank")
    ).orderBy("yr", "rank", "artist_id")


ARTIST_YEARLY_RANK_SQL = f"""
WITH {_CURRENT_SQL},
r AS (
  SELECT CAST(year(cur.invoice_date) AS INTEGER) AS yr, ar.artist_id, ar.name AS artist_name,
         CAST(sum(dl.unit_price * dl.quantity) AS DECIMAL(22,2)) AS revenue
  FROM dl JOIN cur ON cur.invoice_id = dl.invoice_id
  JOIN track t ON t.track_id = dl.track_id
  JOIN album al ON al.album_id = t.album_id
  JOIN artist ar ON ar.artist_id = al.artist_id
  GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY yr ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM r)
SELECT yr, artist_id, artist_name, revenue, rank FROM k WHERE rank <= 10
ORDER BY yr, rank, artist_id
"""


# ---------------------------------------------------------------- agent_monthly_revenue

def agent_monthly_revenue(spark: SparkSession, tables) -> DataFrame:
    """Per support employee and month: invoices, distinct buying shoppers and invoice revenue."""
    s = open_store(spark, tables)
    per_customer = current_invoices_of(s).groupBy("customer_id", yr_mo("invoice_date").alias("yr_mo")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("rev")
    )
    staff = s.dim("employee").select("employee_id")
    return (
        per_customer.join(s.shopper.select("customer_id", "support_rep_id"), "customer_id")
        .join(staff, F.col("support_rep_id") == F.col("employee_id"))
        .groupBy("employee_id", "yr_mo")
        .agg(
            F.sum("n").cast("long").alias("invoices"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("rev").cast("decimal(22,2)").alias("revenue"),
        )
        .orderBy("employee_id", "yr_mo")
    )


AGENT_MONTHLY_REVENUE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT e.employee_id, strftime(cur.invoice_date, '%Y-%m') AS yr_mo, count(*) AS invoices,
       count(DISTINCT cur.customer_id) AS customers, CAST(sum(cur.total) AS DECIMAL(22,2)) AS revenue
FROM cur JOIN shopper c ON c.customer_id = cur.customer_id
JOIN employee e ON e.employee_id = c.support_rep_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


# ---------------------------------------------------------------- lapsed_customers

def lapsed_customers(spark: SparkSession, tables, days: int = 365) -> DataFrame:
    """Buyers whose last invoice date is more than ``days`` calendar days before the latest sale."""
    s = open_store(spark, tables)
    cur = current_invoices_of(s)
    latest = cur.agg(F.max("invoice_date")).scalar()
    per = cur.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"), F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spend")
    )
    since = F.datediff(F.to_date(latest), F.to_date("last_purchase"))
    return (
        per.withColumn("days_since", since.cast("int"))
        .where(F.col("days_since") > days)
        .join(s.shopper.select("customer_id", "email", "country"), "customer_id")
        .select(
            "customer_id", "email", "country", "last_purchase", "days_since", "invoices",
            F.col("spend").cast("decimal(22,2)").alias("spend"),
        )
        .orderBy(F.col("days_since").desc(), "customer_id")
    )


LAPSED_CUSTOMERS_SQL = f"""
WITH {_CURRENT_SQL},
l AS (SELECT max(invoice_date) AS latest FROM cur),
p AS (SELECT customer_id, max(invoice_date) AS last_purchase, count(*) AS invoices, CAST(sum(total) AS DECIMAL(22,2)) AS spend
      FROM cur GROUP BY customer_id)
SELECT p.customer_id, c.email, c.country, p.last_purchase,
       CAST(date_diff('day', CAST(p.last_purchase AS DATE), CAST(l.latest AS DATE)) AS INTEGER) AS days_since,
       p.invoices, p.spend
FROM p JOIN shopper c ON c.customer_id = p.customer_id, l
WHERE date_diff('day', CAST(p.last_purchase AS DATE), CAST(l.latest AS DATE)) > 365
"""


# ---------------------------------------------------------------- weekday_hour_revenue

def weekday_hour_revenue(spark: SparkSession, tables) -> DataFrame:
    """Invoices and revenue per (weekday 1 = Monday .. 7 = Sunday, hour 0..23) of the stored sale time."""
    s = open_store(spark, tables)
    return (
        current_invoices_of(s)
        .groupBy(
            (F.weekday("invoice_date") + 1).cast("int").alias("weekday"), F.hour("invoice_date").cast("int").alias("hour")
        )
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(22,2)").alias("revenue"))
        .orderBy("weekday", "hour")
    )


WEEKDAY_HOUR_REVENUE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CAST(isodow(invoice_date) AS INTEGER) AS weekday, CAST(hour(invoice_date) AS INTEGER) AS hour,
       count(*) AS invoices, CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM cur GROUP BY 1, 2 ORDER BY 1, 2
"""


# ---------------------------------------------------------------- playlist_sales_coverage

def playlist_sales_coverage(spark: SparkSession, tables) -> DataFrame:
    """Per playlist with entries: distinct tracks, how many ever sold, their units and the sold share."""
    s = open_store(spark, tables)
    per_track = distinct_lines_of(s).groupBy("track_id").agg(F.sum("quantity").alias("u")).withColumn("sold", F.lit(True))
    entries = s.playlist_track.select("playlist_id", "track_id").distinct()
    per_playlist = (
        entries.join(per_track, "track_id", "left")
        .groupBy("playlist_id")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count("sold").alias("sold_tracks"),
            F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("units"),
        )
    )
    return (
        per_playlist.join(s.playlist.select("playlist_id", F.col("name").alias("playlist_name")), "playlist_id", "left")
        .select(
            "playlist_id", "playlist_name", "tracks", "sold_tracks", "units",
            pct_half_up(F.col("sold_tracks"), F.col("tracks")).alias("sold_pct"),
        )
        .orderBy("playlist_id")
    )


PLAYLIST_SALES_COVERAGE_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_line),
u AS (SELECT track_id, sum(quantity) AS u FROM dl WHERE track_id IS NOT NULL GROUP BY track_id),
e AS (SELECT DISTINCT playlist_id, track_id FROM playlist_track),
x AS (SELECT e.playlist_id, count(*) AS tracks, count(u.track_id) AS sold_tracks, CAST(coalesce(sum(u.u), 0) AS BIGINT) AS units
      FROM e LEFT JOIN u ON u.track_id = e.track_id GROUP BY e.playlist_id)
SELECT x.playlist_id, p.name AS playlist_name, x.tracks, x.sold_tracks, x.units,
       CAST(CAST((2000 * CAST(x.sold_tracks AS HUGEINT) + x.tracks) // (2 * x.tracks) AS DECIMAL(38,0)) / 10 AS DECIMAL(4,1)) AS sold_pct
FROM x LEFT JOIN playlist p ON p.playlist_id = x.playlist_id ORDER BY x.playlist_id
"""


# ---------------------------------------------------------------- genre_revenue_share

def genre_revenue_share(spark: SparkSession, tables) -> DataFrame:
    """Line revenue and units per genre id, and the exact share of all genre revenue."""
    s = open_store(spark, tables)
    per_genre = (
        distinct_lines_of(s)
        .groupBy("track_id")
        .agg(F.sum("quantity").alias("u"), F.sum(line_revenue()).alias("r"))
        .join(s.track.select("track_id", "genre_id"), "track_id")
        .groupBy("genre_id")
        .agg(F.sum("u").alias("units"), F.sum("r").alias("rev"))
        .join(s.dim("genre").select("genre_id", F.col("name").alias("genre")), "genre_id")
    )
    total = F.sum("rev").over(Window.partitionBy())
    return per_genre.select(
        "genre_id",
        "genre",
        F.col("units").cast("long").alias("units"),
        F.col("rev").cast("decimal(22,2)").alias("revenue"),
        pct_half_up(F.col("rev"), total, cents=True).alias("revenue_share_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "genre_id")


GENRE_REVENUE_SHARE_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_line),
x AS (SELECT g.genre_id, g.name AS genre, CAST(sum(dl.quantity) AS BIGINT) AS units, sum(dl.unit_price * dl.quantity) AS rev
      FROM dl JOIN track t ON t.track_id = dl.track_id JOIN genre g ON g.genre_id = t.genre_id GROUP BY 1, 2)
SELECT genre_id, genre, units, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(sign(rev) * ((2000 * abs(CAST(rev * 100 AS HUGEINT)) + CAST(sum(rev) OVER () * 100 AS HUGEINT)) // (2 * CAST(sum(rev) OVER () * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 10 AS DECIMAL(4,1)) AS revenue_share_pct
FROM x ORDER BY revenue DESC NULLS LAST, genre_id
"""


# ---------------------------------------------------------------- revenue_concentration

TOP_FRACTIONS_PCT = (1, 10, 20, 50)  # top 1%, 10%, 20% and 50% of buyers


def revenue_concentration(spark: SparkSession, tables) -> DataFrame:
    """Share of invoice revenue from the top 1%, 10%, 20% and 50% of buyers by spend.

    The top K buyers' revenue does not depend on how ties are broken, so it is
    sum(v * clamp(K - greater(v), 0, count(v))) over distinct spends v, where greater(v)
    is the number of buyers spending more (from ``rows_before``).  No global sort or
    single-task window is needed.
    """
    s = open_store(spark, tables)
    spend = current_invoices_of(s).groupBy("customer_id").agg(F.sum("total").alias("spend"))
    values = stored_once(spend.groupBy("spend").agg(F.count(F.lit(1)).alias("c")), "spend-values")
    n = values.agg(F.sum("c")).scalar()
    all_spend = values.agg(F.sum(F.col("spend") * F.col("c"))).scalar()
    ranked = rows_before(values, "spend", out="greater", descending=True, weight="c")
    sums = []
    for p in TOP_FRACTIONS_PCT:
        k = _int_div(n * p + 99, 100)
        take = F.greatest(F.lit(0), F.least(F.col("c"), k - F.col("greater")))
        sums.append(F.sum(F.col("spend") * take).alias(f"r{p}"))
        sums.append(F.first(k).alias(f"k{p}"))
    agg = ranked.agg(*sums)
    stack = ", ".join(f"{p / 100!r}D, k{p}, r{p}" for p in TOP_FRACTIONS_PCT)
    rows = agg.selectExpr(f"stack({len(TOP_FRACTIONS_PCT)}, {stack}) AS (top_fraction, buyers, revenue)")
    return rows.select(
        F.col("top_fraction").cast("double").alias("top_fraction"),
        F.col("buyers").cast("long").alias("buyers"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        pct_half_up(F.col("revenue"), all_spend, cents=True).alias("revenue_share_pct"),
    ).orderBy("top_fraction")


REVENUE_CONCENTRATION_SQL = f"""
WITH {_CURRENT_SQL},
s AS (SELECT customer_id, sum(total) AS spend FROM cur GROUP BY customer_id),
r AS (SELECT spend, row_number() OVER (ORDER BY spend DESC, customer_id) AS rn, count(*) OVER () AS n, sum(spend) OVER () AS tot FROM s),
f AS (SELECT * FROM (VALUES (1), (10), (20), (50)) v(p)),
k AS (SELECT f.p, (max(r.n) * f.p + 99) // 100 AS k FROM f, r GROUP BY f.p)
SELECT CAST(k.p AS DOUBLE) / 100 AS top_fraction, CAST(k.k AS BIGINT) AS buyers,
       CAST(sum(r.spend) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST((2000 * CAST(sum(r.spend) * 100 AS HUGEINT) + CAST(max(r.tot) * 100 AS HUGEINT)) // (2 * CAST(max(r.tot) * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(4,1)) AS revenue_share_pct
FROM k JOIN r ON r.rn <= k.k GROUP BY k.p, k.k ORDER BY top_fraction
"""


# ---------------------------------------------------------------- monthly_country_revenue

def monthly_country_revenue(spark: SparkSession, tables) -> DataFrame:
    """Invoice count and revenue per billing country (NULL is a group) and month."""
    s = open_store(spark, tables)
    return (
        current_invoices_of(s)
        .groupBy(F.col("billing_country").alias("country"), yr_mo("invoice_date").alias("yr_mo"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(22,2)").alias("revenue"))
        .orderBy(F.col("country").asc_nulls_first(), "yr_mo")
    )


MONTHLY_COUNTRY_REVENUE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT billing_country AS country, strftime(invoice_date, '%Y-%m') AS yr_mo, count(*) AS invoices,
       CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM cur GROUP BY 1, 2 ORDER BY country NULLS FIRST, yr_mo
"""


# ---------------------------------------------------------------- customer_lifetime_summary

def customer_lifetime_summary(spark: SparkSession, tables) -> DataFrame:
    """Per shopper with an invoice: first and last purchase, invoices, lines, units, spend, distinct tracks."""
    s = open_store(spark, tables)
    cur = current_invoices_of(s)
    per_invoice = cur.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("spend"),
    )
    per_track = (
        distinct_lines_of(s)
        .select("invoice_id", "track_id", "quantity")
        .join(cur.select("invoice_id", "customer_id"), "invoice_id")
        .repartition(s.sales_tasks, "customer_id", "track_id")
        .groupBy("customer_id", "track_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    )
    per_line = per_track.groupBy("customer_id").agg(
        F.sum("n").alias("lines"), F.sum("q").alias("units"), F.count("track_id").alias("distinct_tracks")
    )
    return (
        per_invoice.join(s.shopper.select("customer_id"), "customer_id", "left_semi")
        .join(per_line, "customer_id", "left")
        .select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            "invoices",
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
            F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
            F.col("spend").cast("decimal(22,2)").alias("spend"),
            F.coalesce(F.col("distinct_tracks"), F.lit(0)).cast("long").alias("distinct_tracks"),
        )
        .orderBy("customer_id")
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {_CURRENT_SQL},
i AS (SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
             count(*) AS invoices, CAST(sum(total) AS DECIMAL(22,2)) AS spend FROM cur GROUP BY customer_id),
l AS (SELECT cur.customer_id, count(*) AS lines, sum(dl.quantity) AS units, count(DISTINCT dl.track_id) AS distinct_tracks
      FROM dl JOIN cur ON cur.invoice_id = dl.invoice_id GROUP BY cur.customer_id)
SELECT i.customer_id, i.first_purchase, i.last_purchase, i.invoices,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, CAST(coalesce(l.units, 0) AS BIGINT) AS units, i.spend,
       CAST(coalesce(l.distinct_tracks, 0) AS BIGINT) AS distinct_tracks
FROM i JOIN shopper c ON c.customer_id = i.customer_id LEFT JOIN l ON l.customer_id = i.customer_id
ORDER BY i.customer_id
"""


# ---------------------------------------------------------------- discount_summary

def discount_summary(spark: SparkSession, tables) -> DataFrame:
    """Per month: lines, lines sold below the track's list price, and the discount given.

    Lines are summed per (month, track, price paid) before meeting the track table, so the
    join sees each hot track once per month and price.
    """
    s = open_store(spark, tables)
    per_price = (
        distinct_lines_of(s)
        .select("invoice_id", "track_id", "unit_price", "quantity")
        .join(current_invoices_of(s).select("invoice_id", yr_mo("invoice_date").alias("yr_mo")), "invoice_id")
        .groupBy("yr_mo", "track_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    )
    priced = per_price.join(s.track.select("track_id", F.col("unit_price").alias("list_price")), "track_id")
    below = F.col("unit_price") < F.col("list_price")
    return (
        priced.groupBy("yr_mo")
        .agg(
            F.sum("n").cast("long").alias("lines"),
            F.coalesce(F.sum(F.when(below, F.col("n"))), F.lit(0)).cast("long").alias("discounted_lines"),
            F.coalesce(F.sum(F.when(below, (F.col("list_price") - F.col("unit_price")) * F.col("q"))), F.lit(0))
            .cast("decimal(22,2)")
            .alias("discount_given"),
        )
        .orderBy("yr_mo")
    )


DISCOUNT_SUMMARY_SQL = f"""
WITH {_CURRENT_SQL}
SELECT strftime(cur.invoice_date, '%Y-%m') AS yr_mo, count(*) AS lines,
       count(*) FILTER (WHERE dl.unit_price < t.unit_price) AS discounted_lines,
       CAST(coalesce(sum(CASE WHEN dl.unit_price < t.unit_price THEN (t.unit_price - dl.unit_price) * dl.quantity END), 0) AS DECIMAL(22,2)) AS discount_given
FROM dl JOIN cur ON cur.invoice_id = dl.invoice_id JOIN track t ON t.track_id = dl.track_id
GROUP BY 1 ORDER BY 1
"""


# ---------------------------------------------------------------- reconcile_invoice_totals

def reconcile_invoice_totals(spark: SparkSession, tables) -> DataFrame:
    """Current invoices whose total differs from the sum of their distinct lines (NULL quantity as 0)."""
    s = open_store(spark, tables)
    sums = distinct_lines_of(s).groupBy("invoice_id").agg(
        F.sum(F.col("unit_price") * F.coalesce(F.col("quantity"), F.lit(0))).alias("line_sum")
    )
    line_sum = F.coalesce(F.col("line_sum"), F.lit(0)).cast("decimal(22,2)")
    return (
        current_invoices_of(s)
        .select("invoice_id", "total")
        .join(sums, "invoice_id", "left")
        .select("invoice_id", "total", line_sum.alias("line_sum"))
        .where(F.col("total") != F.col("line_sum"))
        .withColumn("difference", (F.col("total") - F.col("line_sum")).cast("decimal(22,2)"))
        .orderBy("invoice_id")
    )


RECONCILE_INVOICE_TOTALS_SQL = f"""
WITH {_CURRENT_SQL},
s AS (SELECT invoice_id, sum(unit_price * coalesce(quantity, 0)) AS line_sum FROM dl GROUP BY invoice_id)
SELECT cur.invoice_id, cur.total, CAST(coalesce(s.line_sum, 0) AS DECIMAL(22,2)) AS line_sum,
       CAST(cur.total - coalesce(s.line_sum, 0) AS DECIMAL(22,2)) AS difference
FROM cur LEFT JOIN s ON s.invoice_id = cur.invoice_id
WHERE cur.total <> coalesce(s.line_sum, 0) ORDER BY cur.invoice_id
"""


# ---------------------------------------------------------------- late_arrival_summary

_MICROS_PER_HOUR = 3_600_000_000


def late_arrival_summary(spark: SparkSession, tables, hours: int = 24) -> DataFrame:
    """Per month of sale: stored rows, rows loaded more than ``hours`` after the sale, share, largest delay."""
    s = open_store(spark, tables)
    inv = s.invoice
    late = F.col("loaded_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("invoice_date"))
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("loaded_at"))
    per = inv.groupBy(yr_mo("invoice_date").alias("yr_mo")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"), F.max(delay).alias("max_us")
    )
    max_hours = F.floor(F.col("max_us") / F.lit(_MICROS_PER_HOUR))
    exact_hours = F.when(
        F.col("max_us") >= 0, _int_div(F.col("max_us"), _MICROS_PER_HOUR)
    ).otherwise(max_hours.cast("long"))
    return per.select(
        "yr_mo",
        "rows",
        "late_rows",
        pct_half_up(F.col("late_rows"), F.col("rows")).alias("late_pct"),
        exact_hours.alias("max_delay_hours"),
    ).orderBy("yr_mo")


LATE_ARRIVAL_SUMMARY_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS yr_mo, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > invoice_date + INTERVAL 24 HOUR) AS late_rows,
       CAST(CAST((2000 * CAST(count(*) FILTER (WHERE loaded_at > invoice_date + INTERVAL 24 HOUR) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 10 AS DECIMAL(4,1)) AS late_pct,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(invoice_date)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM invoice GROUP BY 1 ORDER BY 1
"""


# ---------------------------------------------------------------- new_vs_returning_revenue

def new_vs_returning_revenue(spark: SparkSession, tables) -> DataFrame:
    """Per month: buyers in their first purchase month against returning buyers, and the revenue of each.

    A buyer is new in the calendar month of their first current invoice and returning in every
    later month they buy.  Invoices without a shopper or a date are left out.  Invoices are
    summed per (shopper, month) before the first month is found, so a shopper with a third of
    all invoices costs a window over at most the months of the sales period.
    """
    s = open_store(spark, tables)
    month_index = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    per_month = (
        current_invoices_of(s)
        .where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", month_index.alias("mi"))
        .agg(F.sum("total").alias("rev"))
    )
    first = F.min("mi").over(Window.partitionBy("customer_id"))
    is_new = F.col("mi") == F.col("first_mi")
    zero = F.lit(0).cast("decimal(22,2)")
    label = F.concat(
        F.lpad(_int_div(F.col("mi"), 12).cast("string"), 4, "0"), F.lit("-"), F.lpad((F.pmod("mi", F.lit(12)) + 1).cast("string"), 2, "0")
    )
    return (
        per_month.withColumn("first_mi", first)
        .groupBy("mi")
        .agg(
            F.count_if(is_new).alias("new_buyers"),
            F.count_if(~is_new).alias("returning_buyers"),
            F.coalesce(F.sum(F.when(is_new, F.col("rev"))).cast("decimal(22,2)"), zero).alias("new_revenue"),
            F.coalesce(F.sum(F.when(~is_new, F.col("rev"))).cast("decimal(22,2)"), zero).alias("returning_revenue"),
        )
        .select(label.alias("yr_mo"), "new_buyers", "returning_buyers", "new_revenue", "returning_revenue")
        .orderBy("yr_mo")
    )


NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH {_CURRENT_SQL},
m AS (SELECT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS mi, sum(total) AS rev
      FROM cur WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, min(mi) OVER (PARTITION BY customer_id) AS first_mi FROM m)
SELECT lpad(CAST(mi // 12 AS VARCHAR), 4, '0') || '-' || lpad(CAST(mi % 12 + 1 AS VARCHAR), 2, '0') AS yr_mo,
       count(*) FILTER (WHERE mi = first_mi) AS new_buyers,
       count(*) FILTER (WHERE mi > first_mi) AS returning_buyers,
       coalesce(CAST(sum(rev) FILTER (WHERE mi = first_mi) AS DECIMAL(22,2)), 0) AS new_revenue,
       coalesce(CAST(sum(rev) FILTER (WHERE mi > first_mi) AS DECIMAL(22,2)), 0) AS returning_revenue
FROM f GROUP BY mi ORDER BY yr_mo
"""


# ---------------------------------------------------------------- album_buyer_depth

def album_buyer_depth(spark: SparkSession, tables) -> DataFrame:
    """Per album with a sale: catalogue tracks, buyers, buyers of two or more of its tracks, and of all.

    A shopper bought a track when a de-duplicated line of one of their current invoices names
    it; lines without a track and invoices without a shopper are left out.  Purchases are
    reduced to distinct (shopper, track) before they meet the catalogue, counted per
    (shopper, album) and then per (album, number of tracks) before the per-album totals, so neither the best-selling track nor the
    biggest shopper is ever expanded.
    """
    s = open_store(spark, tables)
    bought = (
        distinct_lines_of(s)
        .where(F.col("track_id").isNotNull())
        .select("invoice_id", "track_id")
        .join(current_invoices_of(s).where(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id"), "invoice_id")
        .select("customer_id", "track_id")
        .repartition(s.sales_tasks, "customer_id", "track_id")
        .distinct()
    )
    track_album = s.track.where(F.col("album_id").isNotNull()).select("track_id", "album_id").distinct()
    sizes = track_album.groupBy("album_id").agg(F.count(F.lit(1)).alias("tracks"))
    per_buyer = (
        join_shared(bought, track_album, "track_id", "customer_id", counted=s.invoice_line)
        .repartition(s.sales_tasks, "customer_id", "album_id")
        .groupBy("customer_id", "album_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    per_depth = per_buyer.groupBy("album_id", "k").agg(F.count(F.lit(1)).alias("n"))
    buyers = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    titles = s.album.groupBy("album_id").agg(F.min("title").alias("album_title"))
    return (
        per_depth.join(sizes, "album_id")
        .groupBy("album_id", "tracks")
        .agg(
            F.sum("n").alias("buyers"),
            buyers(F.col("k") >= 2).alias("multi_track_buyers"),
            buyers(F.col("k") == F.col("tracks")).alias("complete_buyers"),
        )
        .join(titles, "album_id", "left")
        .select(
            "album_id", "album_title", F.col("tracks").cast("long").alias("tracks"),
            "buyers", "multi_track_buyers", "complete_buyers",
        )
        .orderBy("album_id")
    )


ALBUM_BUYER_DEPTH_SQL = f"""
WITH {_CURRENT_SQL},
bt AS (SELECT DISTINCT cur.customer_id, dl.track_id FROM dl JOIN cur ON cur.invoice_id = dl.invoice_id
       WHERE cur.customer_id IS NOT NULL AND dl.track_id IS NOT NULL),
ta AS (SELECT DISTINCT track_id, album_id FROM track WHERE album_id IS NOT NULL),
sz AS (SELECT album_id, count(*) AS tracks FROM ta GROUP BY album_id),
cb AS (SELECT bt.customer_id, ta.album_id, count(*) AS k FROM bt JOIN ta ON ta.track_id = bt.track_id GROUP BY 1, 2),
ti AS (SELECT album_id, min(title) AS album_title FROM album GROUP BY album_id)
SELECT cb.album_id, ti.album_title, CAST(sz.tracks AS BIGINT) AS tracks, count(*) AS buyers,
       count(*) FILTER (WHERE cb.k >= 2) AS multi_track_buyers,
       count(*) FILTER (WHERE cb.k = sz.tracks) AS complete_buyers
FROM cb JOIN sz ON sz.album_id = cb.album_id LEFT JOIN ti ON ti.album_id = cb.album_id
GROUP BY cb.album_id, ti.album_title, sz.tracks
ORDER BY cb.album_id
"""


# ---------------------------------------------------------------- mean_tracks_per_invoice

def mean_tracks_per_invoice(spark: SparkSession, tables) -> DataFrame:
    """Average units per invoice over all stored lines; invoices whose quantities are all NULL have no size."""
    s = open_store(spark, tables)
    sizes = s.invoice_line.groupBy("invoice_id").agg(F.sum("quantity").alias("size")).where("size is not null")
    totals = sizes.agg(F.count(F.lit(1)).alias("invoices"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("tracks"))
    mean = F.when(F.col("invoices") > 0, mean_half_up(F.col("tracks"), F.col("invoices"), precision=12))
    return totals.withColumn("mean_tracks", mean)
