"""Typed loading: check raw tables against the declared schemas and write typed tables.

Nothing is guessed: a missing column or a type that cannot be widened to the declared one
stops the job with an error naming the table.  Text is kept byte for byte, NULLs stay NULL
and repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schema import EMPLOYEE, TABLES
from cadenza.session import new_run_dir
from cadenza.sources.tables import read_typed


def load_store_tables(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Check and write every store table as a typed Parquet table; rows per table, counted read back."""
    out = out_dir or new_run_dir(spark, "load_store_tables")
    root = str(tables).rstrip("/")
    counts = []
    for name in TABLES:
        typed = read_typed(spark, name, f"{root}/{name}.parquet")
        obs = Observation(f"load_{name}")
        target = f"{out}/{name}"
        typed.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(target)
        back = spark.read.schema(TABLES[name]).parquet(target)
        counts.append((name, back, obs.get["rows"]))
    parts = []
    for name, back, written in counts:
        n = back.count()
        if n != written:
            raise RuntimeError(f"table {name}: wrote {written} rows, read back {n}")
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


LOAD_STORE_TABLES_SQL = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLES)


# ---------------------------------------------------------------- load_typed_employee

DAY_FIRST = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})\z"  # dd-MM-yyyy HH:mm

TYPED_EMPLOYEE = T.StructType(
    [
        T.StructField(f.name, T.TimestampNTZType() if f.name in ("birthdate", "hire_date") else f.dataType, True)
        for f in EMPLOYEE.fields
    ]
)


def parse_day_first(c: str) -> F.Column:
    """Timestamp without zone from ``dd-MM-yyyy HH:mm`` text; NULL for any other text or an impossible date."""
    col = F.col(c)

    def part(i: int) -> F.Column:
        return F.regexp_extract(col, DAY_FIRST, i).cast("int")

    stamp = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(col.rlike(DAY_FIRST), stamp)


def type_employee(raw: DataFrame) -> DataFrame:
    return raw.select(
        *[parse_day_first(f.name).alias(f.name) if f.name in ("birthdate", "hire_date") else F.col(f.name) for f in EMPLOYEE.fields]
    )


def employee_date_quarantine(raw: DataFrame) -> DataFrame:
    """One row per employee date that did not parse: employee_id, column name and the original text."""
    parts = []
    for c in ("birthdate", "hire_date"):
        parts.append(
            raw.where(parse_day_first(c).isNull()).select(
                "employee_id", F.lit(c).alias("column_name"), F.col(c).alias("original_text")
            )
        )
    return parts[0].unionByName(parts[1])


def load_typed_employee(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed staff table and the quarantine of unparseable dates; return the typed table read back."""
    out = out_dir or new_run_dir(spark, "load_typed_employee")
    raw = read_typed(spark, "employee", f"{str(tables).rstrip('/')}/employee.parquet")
    obs = Observation("employee")
    type_employee(raw).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/employee")
    employee_date_quarantine(raw).write.parquet(f"{out}/employee_date_quarantine")
    back = spark.read.schema(TYPED_EMPLOYEE).parquet(f"{out}/employee")
    if back.count() != obs.get["rows"]:
        raise RuntimeError("employee: read-back count differs from the written count")
    return back


LOAD_TYPED_EMPLOYEE_SQL = """
SELECT employee_id, last_name, first_name, title, reports_to, levels,
       CASE WHEN regexp_full_match(birthdate, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}') THEN try_strptime(birthdate, '%d-%m-%Y %H:%M') END AS birthdate,
       CASE WHEN regexp_full_match(hire_date, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}') THEN try_strptime(hire_date, '%d-%m-%Y %H:%M') END AS hire_date,
       address, city, state, country, postal_code, phone, fax, email
FROM employee
"""
