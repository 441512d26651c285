"""Reports that follow sales and shoppers through time: known revenue, active buyers, stays and what is bought next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.skew import join_shared
from cadenza.session import new_run_dir
from cadenza.store import open_store


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def version_history(invoices: DataFrame) -> DataFrame:
    """(invoice_id, sale_year, total, valid_from, valid_to): each version of each invoice, the last one without an end."""
    versions = invoices.select("invoice_id", F.year("invoice_date").alias("sale_year"), "total", F.col("loaded_at").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("invoice_id").orderBy("valid_from"))
    return versions.repartition("invoice_id").dropDuplicates(["invoice_id", "valid_from"]).withColumn("valid_to", following)


def calendar(first: str, last: str) -> F.Column:
    """One row per date from column ``first`` to column ``last``."""
    return F.explode(F.sequence(F.to_date(first), F.to_date(last)))


def revenue_as_known(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Invoices and revenue of each sale year, as known at the end of every date since the first arrival.

    A version adds to its year on the date it arrives and is taken off on the date the next one
    does.  Summed per date, these changes are few, and their running total answers every report
    date at once; no date is ever compared with all versions.  The history of versions stays
    under ``out_dir``.  Returns (report_date, sale_year, invoices, revenue).
    """
    out = out_dir or new_run_dir(spark, "revenue_as_known")
    history = _written(version_history(open_store(spark, tables).invoice), f"{out}/version_history")
    gained = history.select(F.to_date("valid_from").alias("report_date"), "sale_year", F.lit(1).alias("n"), "total")
    lost = history.where("valid_to is not null").select(F.to_date("valid_to").alias("report_date"), "sale_year", F.lit(-1).alias("n"), (-F.col("total")).alias("total"))
    changes = gained.unionByName(lost).groupBy("report_date", "sale_year").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    dates = history.agg(F.min("valid_from").alias("first"), F.max("valid_from").alias("last")).where("first is not null")
    grid = dates.select(calendar("first", "last").alias("report_date")).join(history.select("sale_year").distinct())  # dates by years
    so_far = Window.partitionBy("sale_year").orderBy("report_date")
    return (
        grid.join(changes, ["report_date", "sale_year"], "left")
        .select("report_date", "sale_year", F.sum("n").over(so_far).alias("invoices"), F.sum("total").over(so_far).cast("decimal(22,2)").alias("revenue"))
        .where("invoices > 0")
    )


def approx_active_buyers_30_days(spark: SparkSession, tables, days: int = 30) -> DataFrame:
    """Estimated number of distinct buyers in the ``days`` days up to each date, within 5% of the exact one.

    Every sale is read once, into a sketch of the buyers of its date.  A date's estimate then
    comes from merging the sketches of its window.  Returns (report_date, buyers_estimate), with 0
    where nobody bought.
    """
    daily = open_store(spark, tables).invoice.groupBy(F.to_date("invoice_date").alias("sold_on")).agg(F.hll_sketch_agg("customer_id", 14).alias("buyers"))
    daily = _written(daily, f"{new_run_dir(spark, 'approx_active_buyers')}/daily")
    reached = daily.withColumn("report_date", F.explode(F.sequence("sold_on", F.date_add("sold_on", days - 1))))
    merged = reached.groupBy("report_date").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers_estimate"))
    dates = daily.agg(F.min("sold_on").alias("first"), F.max("sold_on").alias("last")).where("first is not null")
    return dates.select(calendar("first", "last").alias("report_date")).join(merged, "report_date", "left").fillna(0.0)


def app_shopper_lifetime(spark: SparkSession, tables, inactive_days: int = 365) -> DataFrame:
    """Share of app shoppers who stay longer than each number of days (the Kaplan-Meier estimate).

    A stay runs from the first to the last purchase.  Shoppers who bought within ``inactive_days``
    of the latest sale may come back: they count as staying for as long as they were seen, and
    never as leaving.  Returns (days, at_risk, shoppers_left, staying_share) per distinct stay of
    those who left.
    """
    stays = open_store(spark, tables).table("app_sale").groupBy("customer_id").agg(F.to_date(F.min("sold_at")).alias("first"), F.to_date(F.max("sold_at")).alias("last"))
    stays = _written(stays, f"{new_run_dir(spark, 'app_shopper_lifetime')}/stays")
    latest = stays.agg(F.max("last")).scalar()
    left = F.datediff(latest, "last") > inactive_days
    by_days = stays.groupBy(F.datediff("last", "first").alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("shoppers_left"))
    # one row per number of days, so these windows stay small
    longest_first, shortest_first = Window.orderBy(F.desc("days")), Window.orderBy("days")
    risky = by_days.withColumn("at_risk", F.sum("n").over(longest_first)).where("shoppers_left > 0")
    return risky.select("days", "at_risk", "shoppers_left", F.product(1 - F.col("shoppers_left") / F.col("at_risk")).over(shortest_first).alias("staying_share"))


def genre_purchase_sequences(spark: SparkSession, tables, min_share: float = 0.1, max_length: int = 3) -> DataFrame:
    """Sequences of genres that many app shoppers buy one after another, other purchases in between or not.

    Sequences grow by one genre at a time, and only those that enough shoppers show grow on.  For
    each shopper and sequence only the earliest time it is complete matters: whatever comes later
    can follow it.  A shopper's purchases are dealt over several tasks.

    Returns (genres, shoppers, next_share): ``next_share`` is the part of the shoppers showing the
    sequence without its last genre who go on to buy that one.
    """
    s = open_store(spark, tables)
    out = new_run_dir(spark, "genre_purchase_sequences")
    sales = s.table("app_sale")
    genres = s.track.where("genre_id is not null").select("track_id", "genre_id")
    least = min_share * sales.select("customer_id").distinct().count()
    bought = _written(join_shared(sales.select("customer_id", "track_id", "sold_at"), genres, "track_id", "customer_id").select("customer_id", "genre_id", "sold_at").distinct(), f"{out}/bought")

    def frequent(reached: DataFrame) -> DataFrame:
        return reached.groupBy("genres").agg(F.count(F.lit(1)).alias("shoppers")).where(F.col("shoppers") >= least)

    reached = _written(bought.groupBy("customer_id", F.array("genre_id").alias("genres")).agg(F.min("sold_at").alias("at")), f"{out}/length-1")
    known = _written(frequent(reached), f"{out}/frequent-1")
    last = known.select(F.col("genres")[0].alias("genre_id"))  # no other genre can end a frequent sequence
    purchases = bought.join(last, "genre_id", "left_semi")
    found = None
    for length in range(2, max_length + 1):
        growing = reached.join(known.select("genres"), "genres", "left_semi")
        longer = (
            join_shared(purchases, growing, "customer_id", "sold_at", counted=bought)
            .where(F.col("sold_at") > F.col("at"))
            .groupBy("customer_id", F.concat("genres", F.array("genre_id")).alias("genres"))
            .agg(F.min("sold_at").alias("at"))
        )
        reached = _written(longer, f"{out}/length-{length}")
        before = known.select(F.col("genres").alias("start"), F.col("shoppers").alias("started"))
        known = _written(frequent(reached), f"{out}/frequent-{length}")
        rows = known.join(before, F.slice("genres", 1, length - 1) == F.col("start")).select("genres", "shoppers", (F.col("shoppers") / F.col("started")).alias("next_share"))
        found = rows if found is None else found.unionByName(rows)
    return found


REVENUE_AS_KNOWN_SQL = """
WITH versions AS (SELECT DISTINCT invoice_id, loaded_at, year(invoice_date) AS sale_year, total FROM invoice),
history AS (SELECT *, lead(loaded_at) OVER (PARTITION BY invoice_id ORDER BY loaded_at) AS next_at FROM versions),
dates AS (SELECT CAST(unnest(generate_series(
              (SELECT date_trunc('day', min(loaded_at)) FROM invoice), (SELECT max(loaded_at) FROM invoice), INTERVAL 1 DAY)) AS DATE) AS report_date)
SELECT report_date, CAST(sale_year AS INTEGER) AS sale_year, count(*) AS invoices, CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM dates JOIN history ON loaded_at < report_date + INTERVAL 1 DAY AND (next_at IS NULL OR next_at >= report_date + INTERVAL 1 DAY)
GROUP BY ALL
"""

APP_SHOPPER_LIFETIME_SQL = """
WITH stays AS (SELECT customer_id, CAST(min(sold_at) AS DATE) AS first_on, CAST(max(sold_at) AS DATE) AS last_on FROM app_sale GROUP BY 1),
ends AS (SELECT last_on - first_on AS days, (SELECT max(last_on) FROM stays) - last_on > 365 AS has_left FROM stays),
risks AS (SELECT days, (SELECT count(*) FROM ends AS e WHERE e.days >= ends.days) AS at_risk, count(*) AS shoppers_left FROM ends WHERE has_left GROUP BY 1)
SELECT CAST(days AS INTEGER) AS days, at_risk, shoppers_left, product(1 - shoppers_left / at_risk) OVER (ORDER BY days) AS staying_share
FROM risks
"""
