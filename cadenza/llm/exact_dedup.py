"""Exact duplicate documents, found with a two-pass Bloom filter so that only suspects are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import ascii_lower, attach_groups, saved, table

BITMAP_BITS = 32768  # bits in one bitmap of Spark's bitmap functions


def filter_bits(rows: int, max_bits: int) -> int:
    """About sixteen bits a row, as a power of two, and never more than ``max_bits``."""
    return min(max_bits, 2 ** max(15, math.ceil(math.log2(16 * max(rows, 1)))))


def repeated_slots(hashes: DataFrame, key: str, bits: int) -> DataFrame:
    """(bucket, bitmap): the filter slots that at least two rows of ``hashes`` fall on.

    Every row sets two slots.  Slots are counted with partial aggregation, and what is left
    is packed into bitmaps of ``bits`` bits altogether.
    """
    slots = hashes.select(F.explode(slots_of(key, bits)).alias("slot"))
    twice = slots.groupBy("slot").count().where("count > 1")
    return twice.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")
    )


def slots_of(key: str, bits: int) -> F.Column:
    return F.array(
        F.pmod(F.xxhash64(key), F.lit(bits)), F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(bits))
    )


def split_suspects(hashes: DataFrame, key: str, max_bits: int = 2**28) -> tuple[DataFrame, DataFrame]:
    """(suspects, singles): rows whose ``key`` may repeat, and rows whose ``key`` surely does not.

    The broadcast filter takes at most ``max_bits`` / 8 bytes.  A corpus too large for it
    fills the filter, which sends more rows the exact way and changes no result.
    """
    bits = filter_bits(hashes.count(), max_bits)
    repeated = F.broadcast(saved(repeated_slots(hashes, key, bits), "bloom-filter"))
    marked = hashes.withColumn("_slots", slots_of(key, bits))
    for i in (0, 1):
        slot = F.col("_slots")[i]
        byte = F.substring(f"_map{i}", (F.bitmap_bit_position(slot) / 8).cast("int") + 1, F.lit(1))
        bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.bitmap_bit_position(slot) % 8).cast("int"))
        marked = (
            marked.withColumn("_bucket", F.bitmap_bucket_number(slot))
            .join(repeated.select(F.col("bucket").alias("_bucket"), F.col("bitmap").alias(f"_map{i}")), "_bucket", "left")
            .withColumn(f"_hit{i}", F.coalesce(bit == 1, F.lit(False)))
            .drop("_bucket", f"_map{i}")
        )
    both = F.col("_hit0") & F.col("_hit1")
    return marked.where(both).select(*hashes.columns), marked.where(~both).select(*hashes.columns)


def exact_duplicates(docs: DataFrame, max_bits: int = 2**28) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when identical after folding A-Z; NULL counts as empty text.  Of equal
    texts the row with the largest ``doc_id`` stays.  Rows that repeat a ``doc_id`` with the
    same text are decided alike; a NULL ``doc_id`` stays only where its text has no other id.

    Returns (doc_id, keep_id, group_size, kept, text_sha256).
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashes = saved(text.select("doc_id", F.sha2(ascii_lower("text"), 256).alias("text_sha256")), "text-hashes")
    suspects, singles = split_suspects(hashes, "text_sha256", max_bits)
    suspects = saved(suspects, "repeated-hashes")
    groups = saved(
        suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "text-groups",
    )
    alone = singles.withColumn("keep_id", F.col("doc_id")).withColumn("group_size", F.lit(1).cast("long"))
    found = attach_groups(suspects, groups, ["text_sha256"], "group_size").unionByName(alone)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all of ``documents``, dropped rows included."""
    return exact_duplicates(table(spark, tables, "documents"))
