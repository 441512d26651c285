"""Repair of names and titles whose UTF-8 bytes were once read as Windows-1252, such as ``MÃºsica``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir
from cadenza.store import open_store

TEXTS = {"album": ["title"], "artist": ["name"], "track": ["name", "composer"], "playlist": ["name"]}

# What Windows-1252 shows for the bytes 80 to 9F. It leaves 81, 8D, 8F, 90 and 9D open; they stand for themselves.
SHOWN = "€\x81‚ƒ„…†‡ˆ‰Š‹Œ\x8dŽ\x8f\x90‘’“”•–—˜™š›œ\x9džŸ"
BYTES = "".join(map(chr, range(0x80, 0xA0)))


def read_again(text: Column) -> Column:
    """``text`` with its Windows-1252 bytes read as UTF-8, or as it is if that gives no valid text."""
    # Each character becomes the one with the number of its byte, which Latin-1 then writes as that byte.
    as_bytes = F.translate(text, SHOWN, BYTES)
    fits = ~text.rlike("[^\\x00-\\x7f\\xa0-\\xff" + SHOWN + "]")
    again = F.try_validate_utf8(F.encode(F.when(fits, as_bytes), "ISO-8859-1").cast("string"))
    return F.coalesce(again, text)


def repaired(df: DataFrame, column: str) -> DataFrame:
    """``df`` with every value of ``column`` read again until nothing changes; each time makes it shorter."""
    df = df.withColumn("_text", F.col(column))
    suspect = F.col("_text").rlike("[\\xc2-\\xf4][\\x80-\\xbf" + SHOWN + "]")
    while not df.where(suspect & (read_again(F.col("_text")) != F.col("_text"))).isEmpty():
        df = df.withColumn("_text", F.when(suspect, read_again(F.col("_text"))).otherwise(F.col("_text")))
    return df.withColumn(column, F.col("_text")).drop("_text")


def repair_double_encoded_text(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Write albums, artists, tracks and playlists with repaired text, and list what was repaired.

    Returns (table_name, row_id, column_name, stored, repaired), one row per value that changed.
    """
    s = open_store(spark, tables)
    out = out_dir or new_run_dir(spark, "repair_double_encoded_text")
    changes = []
    for name, columns in TEXTS.items():
        table = s.table(name)
        fixed = table.select("*", *(F.col(c).alias(f"_{c}") for c in columns))
        for column in columns:
            fixed = repaired(fixed, column)
        fixed.write.parquet(f"{out}/{name}-with-stored-text")
        both = spark.read.parquet(f"{out}/{name}-with-stored-text")
        both.select(*table.columns).write.parquet(f"{out}/{name}")
        changes += [
            both.where(F.col(c) != F.col(f"_{c}")).select(F.lit(name).alias("table_name"), F.col(table.columns[0]).alias("row_id"), F.lit(c).alias("column_name"), F.col(f"_{c}").alias("stored"), F.col(c).alias("repaired"))
            for c in columns
        ]
    return reduce(DataFrame.unionByName, changes)
