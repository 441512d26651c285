"""Documents that contain benchmark passages, found with spaced seeds over words."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import saved, small_enough, table

# Fixed masks over consecutive words: 1 takes part in the hash, 0 is ignored.
# Whichever two of 13 words are replaced, one of these masks meets only equal words somewhere.
MASKS = ("11011011", "110010111", "10001100111")


def masks_of(size: int, agreement: float) -> list[str]:
    """Masks over a whole item of ``size`` words, one of which meets only equal words if enough of them agree.

    The words are dealt into two groups more than words may differ; each mask leaves out as many groups as words.
    """
    spare = max(k for k in range(size) if size - k >= size * agreement)
    dealt = [i % (spare + 2) for i in range(size)]
    return sorted({"".join("01"[g not in out] for g in dealt) for out in combinations(range(spare + 2), spare)})


def words_of(text: str) -> F.Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(df: DataFrame, words: str, masks: Sequence[str] = MASKS) -> DataFrame:
    """One row per mask and word position where it fits: ``at``, counted from 0, and the ``seed`` hash of the words under it."""
    shortest = min(map(len, masks))
    places = F.when(F.size(words) >= shortest, F.sequence(F.lit(0), F.size(words) - shortest))
    placed = df.withColumn("at", F.explode(places))
    hashes = [
        F.when(
            F.col("at") + len(mask) <= F.size(words),
            F.xxhash64(F.lit(int("1" + mask, 2)), *(F.get(words, F.col("at") + i) for i, used in enumerate(mask) if used == "1")),
        )
        for mask in masks
    ]
    return placed.withColumn("seed", F.explode(F.array(*hashes))).where("seed is not null")


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, agreement: float = 0.8) -> DataFrame:
    """Benchmark passages inside documents, tolerating substituted words.

    A seed shared by a document and a benchmark item fixes how the two align.  The passage
    counts if, on that alignment, some ``window`` consecutive words (the whole item, if it is
    shorter) agree in at least ``agreement`` of the positions.  Items of equal words are
    reported under the smallest ``item_id``.  NULL and empty texts contain nothing.  Rows that
    share a ``doc_id`` are reported as one document, and so are all rows without one.

    Returns one row per document and item: (doc_id, item_id, doc_start, item_start, n_words,
    n_equal) for the alignment with the most equal words, positions counted in words from 0.
    """
    items = benchmark.select("item_id", words_of("text").alias("item_words")).groupBy("item_words").agg(F.min("item_id").alias("item_id"))
    items = saved(items.where(F.size("item_words") > 0), "benchmark-words")
    size = F.size("item_words")
    sizes = [r.size for r in items.where(size < window).select(size.alias("size")).distinct().collect()]
    own = {n: masks_of(n, agreement) for n in sorted(sizes)}
    parts = [seeds(items.where(size >= window), "item_words")] + [seeds(items.where(size == n), "item_words", masks) for n, masks in own.items()]
    known = saved(reduce(DataFrame.unionByName, parts).select("seed", "item_id", F.col("at").alias("item_at")), "benchmark-seeds")

    # Only ids and positions pass through the join on seeds; words are fetched for documents with a hit.
    words = docs.select("doc_id", words_of("text").alias("doc_words"))
    placed = seeds(words, "doc_words", [*MASKS, *(m for masks in own.values() for m in masks)]).select("doc_id", "at", "seed")
    hits = placed.join(small_enough(known), "seed").select(F.col("doc_id").alias("hit_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = saved(hits.distinct(), "benchmark-hits")
    aligned = (
        words.join(small_enough(hits), F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .join(small_enough(items, items="item_words"), "item_id")
        .select(
            "doc_id",
            "item_id",
            F.greatest("shift", F.lit(0)).alias("doc_start"),
            F.greatest(-F.col("shift"), F.lit(0)).alias("item_start"),
            F.least(
                F.size("doc_words") - F.greatest("shift", F.lit(0)), F.size("item_words") - F.greatest(-F.col("shift"), F.lit(0))
            ).alias("n_words"),
            "doc_words",
            "item_words",
        )
        .select(
            "doc_id", "item_id", "doc_start", "item_start", "n_words",
            F.least(F.lit(window), F.size("item_words")).alias("needed"),
            F.slice("doc_words", F.col("doc_start") + 1, F.col("n_words")).alias("doc_part"),
            F.slice("item_words", F.col("item_start") + 1, F.col("n_words")).alias("item_part"),
        )
        .dropDuplicates(["doc_id", "item_id", "doc_start", "item_start"])
    )
    equal = aligned.where("n_words >= needed").withColumn("equal", F.zip_with("doc_part", "item_part", lambda a, b: (a == b).cast("int")))
    total = lambda values: F.aggregate(values, F.lit(0), lambda s, x: s + x)
    enough = F.exists(
        F.sequence(F.lit(1), F.col("n_words") - F.col("needed") + 1),
        lambda i: total(F.slice("equal", i, F.col("needed"))) >= F.col("needed") * agreement,
    )
    found = equal.where(enough).withColumn("n_equal", total("equal"))
    best = F.max_by(F.struct("doc_start", "item_start", "n_words", "n_equal"), F.struct("n_equal", -F.col("doc_start"), -F.col("item_start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in all of ``documents``; clean documents have no row."""
    return contaminated_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
