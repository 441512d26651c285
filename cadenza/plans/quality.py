"""Data quality: profiles, broken references, shared emails, and the cleaning jobs.

The cleaning jobs write their results (de-duplicated lines, current invoices, clean and
rejected lines) to folders and return them read back.  ``out_dir`` names the folder; when it
is not given each run takes a fresh folder under the session's shared checkpoint location.
Row counts are taken with ``Observation`` while writing, so checking a write against its
input costs no extra pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import merge
from cadenza.operators.skew import join_shared
from cadenza.operators.versions import one_per_key
from cadenza.schema import INVOICE, INVOICE_LINE, TABLES
from cadenza.session import new_run_dir
from cadenza.sources import fs
from cadenza.store import open_store

REJECTED_LINE = T.StructType(INVOICE_LINE.fields + [T.StructField("reason", T.StringType(), True)])

# ---------------------------------------------------------------- duplicate_shopper_emails

# Leading and trailing Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def normal_email(c) -> F.Column:
    """An email's normal form: outer white space removed, lower-cased."""
    return F.lower(F.regexp_replace(c, _OUTER_SPACE, ""))


def duplicate_shopper_emails(spark: SparkSession, tables) -> DataFrame:
    """Normalised emails held by two or more shopper rows, with the count and the ids ascending.

    Groups are counted first (a partial-aggregating hash count); ids are gathered only for the
    groups that repeat.
    """
    s = open_store(spark, tables)
    keyed = s.shopper.select(normal_email(F.col("email")).alias("email"), "customer_id").where(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    shared = keyed.groupBy("email").agg(F.count(F.lit(1)).alias("shoppers")).where(F.col("shoppers") >= 2)
    ids = keyed.join(shared.select("email"), "email", "left_semi").groupBy("email").agg(
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids")
    )
    return shared.join(ids, "email").select("email", "shoppers", "customer_ids").orderBy("email")


DUPLICATE_SHOPPER_EMAILS_SQL = r"""
WITH k AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id FROM shopper WHERE email IS NOT NULL)
SELECT email, count(*) AS shoppers, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email <> '' GROUP BY email HAVING count(*) >= 2 ORDER BY email
"""


# ---------------------------------------------------------------- table_quality_profile

def _profile(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    stack = ", ".join(f"'{c}', _rows - _n{i}, _d{i}" for i, c in enumerate(cols))
    return one.select(
        F.lit(name).alias("table_name"),
        F.col("_rows").alias("rows"),
        (F.col("_rows") - distinct_rows).alias("repeated_rows"),
        F.expr(f"stack({len(cols)}, {stack}) AS (column_name, nulls, distinct_values)"),
    ).select(
        "table_name",
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("distinct_values").cast("long"),
        F.col("repeated_rows").cast("long"),
    )


def table_quality_profile(spark: SparkSession, tables) -> DataFrame:
    """Per table and column: stored rows, NULLs, distinct non-NULL values, and the table's repeated rows."""
    s = open_store(spark, tables)
    parts = [_profile(name, s.table(name)) for name in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_quality_profile_sql() -> str:
    """The profile in DuckDB SQL, one SELECT per column."""
    selects = []
    for name, schema in TABLES.items():
        for f in schema.fields:
            selects.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows FROM {name}"
            )
    return "\nUNION ALL\n".join(selects)


TABLE_QUALITY_PROFILE_SQL = table_quality_profile_sql()


# ---------------------------------------------------------------- orphan_references

# Each relation: child table, referencing column, parent table, parent key.
RELATIONS = (
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("invoice", "customer_id", "shopper", "customer_id"),
    ("shopper", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ("playlist_track", "track_id", "track", "track_id"),
)


def orphan_references(spark: SparkSession, tables) -> DataFrame:
    """Per relation: child rows with a NULL reference, rows naming no parent row, and those distinct values.

    References are counted per value first, so a value held by a third of the child rows (the
    hot track) is one row when it meets the parent keys.
    """
    s = open_store(spark, tables)
    parts = []
    for child, col, parent, key in RELATIONS:
        refs = s.table(child).groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("c"))
        keys = s.table(parent).select(F.col(key).alias("ref")).distinct().withColumn("found", F.lit(True))
        flagged = refs.join(keys, "ref", "left")
        orphan = F.col("ref").isNotNull() & F.col("found").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("c"))), F.lit(0)).cast("long").alias("null_refs"),
                F.coalesce(F.sum(F.when(orphan, F.col("c"))), F.lit(0)).cast("long").alias("orphan_refs"),
                F.count_if(orphan).cast("long").alias("orphan_values"),
            ).select(F.lit(f"{child}.{col}").alias("relation"), "null_refs", "orphan_refs", "orphan_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS relation, count(*) FILTER (WHERE x.{col} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{col})) AS orphan_refs, "
    f"count(DISTINCT x.{col}) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{col})) AS orphan_values "
    f"FROM {c} x"
    for c, col, p, k in RELATIONS
)


# ---------------------------------------------------------------- validate_invoice_lines

# Rules in the order they are checked; a rejected line carries the first it breaks.
LINE_RULES = ("null_track", "unknown_track", "null_quantity", "bad_quantity", "unknown_invoice")


def classify_lines(spark: SparkSession, tables) -> DataFrame:
    """Every stored line with ``reason``: the first broken rule, or NULL for a valid line."""
    s = open_store(spark, tables)
    tracks = s.track.select("track_id").distinct().withColumn("_kt", F.lit(True))
    invoices = s.invoice.select("invoice_id").distinct().withColumn("_ki", F.lit(True))
    checked = join_shared(s.invoice_line, tracks, "track_id", spread_by="invoice_line_id", how="left")
    checked = checked.join(invoices, "invoice_id", "left")
    reason = (
        F.when(F.col("track_id").isNull(), "null_track")
        .when(F.col("_kt").isNull(), "unknown_track")
        .when(F.col("quantity").isNull(), "null_quantity")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when(F.col("_ki").isNull(), "unknown_invoice")
    )
    return checked.select(*INVOICE_LINE.fieldNames(), reason.alias("reason"))


def validate_invoice_lines(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Split lines into a clean table and a quarantine of rejected lines with their reason.

    Lines are classified once; ``<out_dir>/clean`` then gets the valid lines with the columns of
    the input, ``<out_dir>/rejected`` the others with ``reason``.  Fails if clean plus rejected
    rows do not add up to the input.  Returns the rejected lines.
    """
    out = out_dir or new_run_dir(spark, "validate_invoice_lines")
    obs = Observation("lines")
    classify_lines(spark, tables).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/checked")
    checked = spark.read.schema(REJECTED_LINE).parquet(f"{out}/checked")
    checked.where("reason is null").drop("reason").write.parquet(f"{out}/clean")
    checked.where("reason is not null").write.parquet(f"{out}/rejected")
    clean, rejected = (spark.read.schema(schema).parquet(f"{out}/{name}") for schema, name in ((INVOICE_LINE, "clean"), (REJECTED_LINE, "rejected")))
    n_clean, n_rejected = clean.count(), rejected.count()
    if n_clean + n_rejected != obs.get["rows"]:
        raise RuntimeError(f"invoice_line: {n_clean} clean + {n_rejected} rejected != {obs.get['rows']} input rows")
    return rejected


VALIDATE_INVOICE_LINES_SQL = """
SELECT il.invoice_line_id, il.invoice_id, il.track_id, il.unit_price, il.quantity,
       CASE WHEN il.track_id IS NULL THEN 'null_track'
            WHEN NOT EXISTS (SELECT 1 FROM track t WHERE t.track_id = il.track_id) THEN 'unknown_track'
            WHEN il.quantity IS NULL THEN 'null_quantity'
            WHEN il.quantity <= 0 THEN 'bad_quantity'
            WHEN NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = il.invoice_id) THEN 'unknown_invoice' END AS reason
FROM invoice_line il
WHERE il.track_id IS NULL OR il.quantity IS NULL OR il.quantity <= 0
   OR NOT EXISTS (SELECT 1 FROM track t WHERE t.track_id = il.track_id)
   OR NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = il.invoice_id)
"""


# ---------------------------------------------------------------- dedupe_invoice_lines

def dedupe_invoice_lines(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Write one line per invoice_line_id (other values, NULLs included, as stored) and return it read back."""
    s = open_store(spark, tables)
    out = out_dir or new_run_dir(spark, "dedupe_invoice_lines")
    path = f"{out}/invoice_line"
    obs = Observation("distinct_lines")
    one_per_key(s.invoice_line, "invoice_line_id").observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    back = spark.read.schema(INVOICE_LINE).parquet(path)
    if back.count() != obs.get["rows"]:
        raise RuntimeError(f"{path}: read-back count differs from the written count")
    return back


DEDUPE_INVOICE_LINES_SQL = "SELECT DISTINCT * FROM invoice_line"


# ---------------------------------------------------------------- current_invoices

def merge_current_invoices(spark: SparkSession, incoming: DataFrame, table_dir: str, batch: int | None = None) -> str | None:
    """Upsert invoice rows into the current invoice table at ``table_dir``; latest loaded_at wins."""
    return merge.merge_latest(spark, incoming, table_dir, "invoice_id", "loaded_at", number=batch)


def current_invoices(spark: SparkSession, tables, table_dir: str | None = None) -> DataFrame:
    """Merge the stored invoice deliveries into the current invoice table and return that table.

    The merge runs twice; the second run finds nothing newer and leaves the table unchanged.
    """
    s = open_store(spark, tables)
    target = table_dir or f"{new_run_dir(spark, 'current_invoices')}/invoice"
    first = merge_current_invoices(spark, s.invoice, target)
    second = merge_current_invoices(spark, s.invoice, target)
    if first != second:
        raise RuntimeError("re-running the invoice merge changed the current table")
    return merge.read_current(spark, target, INVOICE)


CURRENT_INVOICES_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS rn FROM invoice) WHERE rn = 1
"""
