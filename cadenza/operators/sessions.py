"""Sessions: split each key's events wherever the gap to the previous event exceeds a limit.

A window over a whole key would put a shopper holding a large share of all invoices into one
task.  Instead events are windowed per (key, calendar day); the link to earlier days comes
from a table with one row per (key, day) holding that day's last event and last session start,
whose windows run over at most the days of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``: the time of the first event of the event's session.

    An event starts a session when no earlier event of its key lies within ``gap_seconds``
    before it (equal times share a session).
    """
    day = F.to_date(F.col(ts))
    events = df.withColumn("_day", day)
    days = events.groupBy(key, "_day").agg(F.max(ts).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_last").over(per_key))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    prev = F.coalesce(F.lag(ts).over(in_day), F.col("_prev_last"))
    flagged = events.join(days.select(key, "_day", "_prev_last"), [key, "_day"]).withColumn(
        "_start", F.when(prev.isNull() | (F.timestamp_add("SECOND", F.lit(gap_seconds), prev) < F.col(ts)), F.col(ts))
    )
    day_starts = flagged.groupBy(key, "_day").agg(F.max("_start").alias("_day_start"))
    carried = day_starts.withColumn(
        "_carry", F.max("_day_start").over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, "_day", "_carry")
    running = F.max("_start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        flagged.withColumn("_run", running)
        .join(carried, [key, "_day"])
        .withColumn("session_start", F.coalesce(F.col("_run"), F.col("_carry")))
        .drop("_day", "_prev_last", "_start", "_run", "_carry")
    )
