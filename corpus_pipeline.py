"""Cleaning pipeline from raw documents to piece ids for training.

Each stage takes (spark, docs, tables): the documents that the stage before it kept, and the
folder of tables with labels and benchmark.  All but the last return the columns of their
input.  A stage's result is written and read again before the next one starts, so a lost
executor never costs more than the stage it works on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontamination, line_dedup, sentencepieces, simhash, toxicity
from cadenza.llm.common import saved, small_enough, table


EVIDENCE = 8  # equal words from which a benchmark passage makes a document unusable; shorter ones occur by chance


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` beside whole rows in ``row``, so that what a stage adds never clashes with a column."""
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold of their language."""
    labels = table(spark, tables, "labels")
    model = toxicity.fit(table(spark, tables, "documents"), labels)
    scored = saved(toxicity.with_scores(packed(docs, "doc_id", "text", "lang"), model).drop("toxic", "text"), "scored-documents")
    thresholds = model.thresholds | toxicity.calibrate(scored.where("row.text is not null"), labels, model.shares)
    return scored.where(~toxicity.rejected(thresholds)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that repeat earlier ones; ``n_chars`` follows the new text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = line_dedup.without_repeated_lines(docs.select("doc_id", "text", F.struct(F.lit(0).alias(""), *others).alias("row")), keep_columns=True)
    current = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        current["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return cleaned.select(*(current[c] if c in current else F.col("row").getField(c).alias(c) for c in docs.columns))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """(row, row_key, doc_id, text): rows with a key of their own, as ids may be missing or repeated; saved, so that keys stay the same."""
    return saved(packed(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents").select("*", "row.doc_id", "row.text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id; missing ids come last."""
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that contain a passage of the benchmark with at least ``EVIDENCE`` equal words."""
    keyed = with_row_keys(docs)
    found = decontamination.contaminated_passages(keyed.select(F.col("row_key").alias("doc_id"), "text"), table(spark, tables, "benchmark"))
    found = saved(found.where(F.col("n_equal") >= EVIDENCE).select(F.col("doc_id").alias("row_key")).distinct(), "contaminated-keys")
    return keyed.join(small_enough(found), "row_key", "left_anti").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every remaining document: (doc_id, ids, n_pieces, restored)."""
    return sentencepieces.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables)
        if i < len(STAGES) - 1:
            docs = saved(docs, f"pipeline-{name.replace(' ', '-')}")
    return docs
