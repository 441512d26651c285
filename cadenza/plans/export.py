"""Run every store report and save its rows, one folder per report, resumable after a stop.

Each report is written aside, under ``<out>/_attempts``, and moved to ``<out>/<report>`` once it is
whole.  A restart skips reports that have a folder and writes the others anew, so that the
folders end the same as after an uninterrupted run; what a stopped attempt left stays aside.  Runs share a folder only if the caller gives both the same ``run_id`` or
``out_dir``, so new data or a corrected report never meets results of an earlier run.  Rows are written in the report's own order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import reports
from cadenza.session import work_root
from cadenza.sources import fs
from cadenza.store import open_store


def save_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save one report's rows, in its order, as Parquet or as CSV with a header line."""
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def export_reports(spark: SparkSession, tables, out_dir: str | None = None, run_id: str | None = None, fail_after: int | None = None) -> DataFrame:
    """Write each report's rows to its own folder and return (report_name, row_count) read back.

    Pass the ``run_id`` of a stopped run to go on with it.  ``fail_after`` stops the run with an error after that many reports were written in this
    run, which is how a stop part-way is exercised.
    """
    s = open_store(spark, tables)
    out = (out_dir or f"{work_root(spark)}/cadenza/export_reports/{run_id or uuid.uuid4().hex}").rstrip("/")
    written = 0
    parts = []
    for report in reports.REPORTS:
        name = report.__name__
        folder = f"{out}/{name}"
        if not fs.is_complete(spark, folder):
            if fail_after is not None and written >= fail_after:
                raise RuntimeError(f"export stopped before {name}")
            obs = Observation(f"export_{name}")
            attempt = f"{out}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
            report(spark, s).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(attempt)
            back = spark.read.parquet(attempt)
            if back.count() != obs.get["rows"]:
                raise RuntimeError(f"{name}: wrote {obs.get['rows']} rows, read back a different count")
            fs.move(spark, attempt, folder)
            written += 1
        parts.append(spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
