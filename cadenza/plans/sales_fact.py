"""The wide sales table that catalogue and customer reports can share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.skew import join_shared
from cadenza.plans.sales import current_invoices_of, distinct_lines_of
from cadenza.session import new_run_dir
from cadenza.store import open_store


def build_sales_fact(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Write every distinct sold line with its invoice, shopper and catalogue entry; return it read back.

    Lines go to ``<out_dir>/sales``.  Those whose invoice is unknown go to
    ``<out_dir>/lines_without_invoice`` as they are.  An id that names no row leaves NULLs.
    The catalogue is joined into one row per track first, and the lines of a popular track, as
    well as the invoices of a busy shopper, are dealt over several tasks.
    """
    s = open_store(spark, tables)
    out = out_dir or new_run_dir(spark, "build_sales_fact")
    lines = distinct_lines_of(s)
    catalogue = (
        s.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id", "media_type_id")
        .join(s.album.select("album_id", F.col("title").alias("album_title"), "artist_id"), "album_id", "left")
        .join(s.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
        .join(s.dim("genre").select("genre_id", F.col("name").alias("genre")), "genre_id", "left")
        .join(s.dim("media_type").select("media_type_id", F.col("name").alias("media_type")), "media_type_id", "left")
    )
    invoices = current_invoices_of(s).select(
        "invoice_id", "customer_id", F.to_date("invoice_date").alias("sale_date"), "billing_country"
    )
    shoppers = s.shopper.select("customer_id", F.col("country").alias("customer_country"))
    sold = lines.join(join_shared(invoices, shoppers, "customer_id", "invoice_id", "left", counted=s.invoice), "invoice_id")
    fact = join_shared(sold, catalogue, "track_id", "invoice_line_id", "left", counted=s.invoice_line).select(
        "invoice_line_id", "invoice_id", "customer_id", "sale_date", "billing_country", "customer_country",
        "track_id", "track_name", "album_id", "album_title", "artist_id", "artist_name", "genre", "media_type",
        "quantity", "unit_price", (F.col("unit_price") * F.col("quantity")).cast("decimal(22,2)").alias("amount"),
    )
    fact.write.parquet(f"{out}/sales")
    lines.join(s.invoice.select("invoice_id"), "invoice_id", "left_anti").select(*s.invoice_line.columns).write.parquet(
        f"{out}/lines_without_invoice"
    )
    return spark.read.schema(fact.schema).parquet(f"{out}/sales")
