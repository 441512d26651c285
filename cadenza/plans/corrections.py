"""Reports that set later knowledge against earlier: restated months, refunds and merged accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.exprs import line_revenue, yr_mo
from cadenza.operators.skew import join_shared
from cadenza.plans.quality import normal_email
from cadenza.plans.sales import current_invoices_of, distinct_lines_of
from cadenza.session import new_run_dir
from cadenza.store import open_store


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def month_close_restatement(spark: SparkSession, tables) -> DataFrame:
    """Each month's invoices and revenue as known when the month closed, and as known now.

    A version of an invoice is known from its ``loaded_at`` until the next version arrives, so it
    counts at the close of its own month if that instant lies between the two.  One pass over
    each invoice's versions answers this for all months.
    """
    s = open_store(spark, tables)
    versions = (
        s.invoice.select("invoice_id", "invoice_date", "total", "loaded_at")
        .repartition("invoice_id")
        .dropDuplicates(["invoice_id", "loaded_at"])
        .withColumn("replaced_at", F.lead("loaded_at").over(Window.partitionBy("invoice_id").orderBy("loaded_at")))
    )
    close = F.add_months(F.trunc("invoice_date", "month"), 1).cast("timestamp_ntz")
    current = F.col("replaced_at").isNull()
    at_close = (F.col("loaded_at") < close) & (current | (F.col("replaced_at") >= close))
    revenue = lambda known: F.coalesce(F.sum(F.when(known, F.col("total"))), F.lit(0)).cast("decimal(22,2)")
    return (
        versions.where(at_close | current)
        .groupBy(yr_mo("invoice_date").alias("yr_mo"))
        .agg(
            F.count_if(at_close).alias("closed_invoices"),
            revenue(at_close).alias("closed_revenue"),
            F.count_if(current).alias("current_invoices"),
            revenue(current).alias("current_revenue"),
        )
        .withColumn("revenue_change", (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(22,2)"))
        .orderBy("yr_mo")
    )


def match_refunds(spark: SparkSession, tables) -> DataFrame:
    """Every refunded line with the shopper's latest earlier purchase of the same track, if any.

    Refunds are lines of negative quantity.  Ties go to the largest line id.  Purchases are
    searched within the refund's month first, then among the last purchases of earlier months,
    so a shopper who keeps buying one track never fills a single sort.
    """
    s = open_store(spark, tables)
    sold = distinct_lines_of(s).join(current_invoices_of(s).select("invoice_id", "customer_id", "invoice_date"), "invoice_id")
    sold = _written(
        sold.where("quantity <> 0").select(
            "invoice_line_id", "customer_id", "track_id", "invoice_date", "quantity", line_revenue().alias("amount")
        ),
        new_run_dir(spark, "match_refunds"),
    )
    pair = ["customer_id", "track_id"]
    refunds = sold.where("quantity < 0")
    bought = sold.where("quantity > 0").join(refunds.select(*pair).distinct(), pair, "left_semi")
    purchase = F.struct(F.col("invoice_date").alias("purchased_at"), F.col("invoice_line_id").alias("purchase_line_id"))
    events = (
        refunds.unionByName(bought)
        .withColumn("purchase", F.when(F.col("quantity") > 0, purchase))
        .withColumn("month", F.trunc("invoice_date", "month"))
    )
    instant = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("invoice_date"))
    within = Window.partitionBy(*pair, "month").orderBy(instant).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*pair).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy(*pair, "month").agg(F.max("purchase").alias("last"))
    earlier = months.select(*pair, "month", F.max("last").over(before).alias("earlier"))
    found = events.withColumn("recent", F.max("purchase").over(within)).where("quantity < 0").join(earlier, [*pair, "month"], "left")
    return found.withColumn("match", F.coalesce("recent", "earlier")).select(
        F.col("invoice_line_id").alias("refund_line_id"),
        "customer_id",
        "track_id",
        F.col("invoice_date").alias("refunded_at"),
        (-F.col("amount")).cast("decimal(22,2)").alias("refund_amount"),
        "match.purchase_line_id",
        "match.purchased_at",
    )


def merge_shopper_accounts(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """One row per master account, with the invoices and spend of all accounts that share its email.

    Emails are compared without outer white space and case; the smallest customer_id of a group
    is its master, and accounts without an email stand alone.  The map from every account to its
    master is written to ``<out_dir>/account_master``.
    """
    s = open_store(spark, tables)
    email = normal_email(F.col("email"))
    accounts = s.shopper.select("customer_id", F.when(email != "", email).alias("key"))
    groups = accounts.where("key is not null").groupBy("key").agg(F.min("customer_id").alias("master"), F.count(F.lit(1)).alias("n"))
    shared = join_shared(accounts, groups.where("n > 1").drop("n"), "key", "customer_id", how="left")
    masters = _written(
        shared.select("customer_id", F.coalesce("master", "customer_id").alias("master_id")),
        f"{out_dir or new_run_dir(spark, 'merge_shopper_accounts')}/account_master",
    )
    spend = current_invoices_of(s).groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spend"))
    merged = (
        masters.join(spend, "customer_id", "left")
        .groupBy(F.col("master_id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("invoices"), F.lit(0)).cast("long").alias("invoices"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        )
    )
    own = s.shopper.select("customer_id", "first_name", "last_name", "email", "country")
    return merged.join(own, "customer_id").select("customer_id", "accounts", "first_name", "last_name", "email", "country", "invoices", "spend")
