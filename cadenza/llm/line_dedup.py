"""Repeated and nearly repeated lines across documents, joined on their deletion neighbourhoods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadenza.llm.common import attach_groups, release_held, saved, small_enough, table

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
WHOLE = -1


def hash_text(text: str) -> int:
    """Signed 64-bit hash."""
    h = xxh3_64_intdigest(text.encode())
    return h - 2**64 if h >= 2**63 else h


def halves(words: list[str]) -> list[int]:
    """Hashes of which two lines one word edit apart share at least one.

    An edit leaves the first half or the last half of the words as it was.  Lines whose lengths
    differ by one agree on what a half is for at least one of the two sizes used.
    """
    sizes = {len(words) // 2, (len(words) - 1) // 2}
    return [hash_text(f"{side}{' '.join(part)}") for n in sizes for side, part in (("<", words[:n]), (">", words[-n:]))]


def deletions(words: list[str]) -> np.ndarray:
    """Hash of the line without its i-th word, for every i, and of the whole line at the end."""
    size = len(words)
    x = np.fromiter((xxh3_64_intdigest(w.encode()) for w in words), np.uint64, size)
    powers = np.multiply.accumulate(np.array([1] + [BASE] * size, np.uint64))
    before = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(x * powers[:-1])])
    after = (before[-1] - before[1:]) * np.uint64(pow(BASE, -1, 2**64))
    return np.append(before[:-1] + after, before[-1]).view(np.int64)


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether at most one word is inserted, deleted or replaced between two lines."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def is_empty(line: str) -> bool:
    """Whether a line holds nothing, apart from the rest of a CRLF line break."""
    return line in ("", "\r")


def first_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every distinct line that is not empty of each document: (doc_id, line_no of its first copy, line hash, halves).

    Lines under ``min_words`` words have no halves, as they are only compared exactly.
    """

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_held()
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                seen = {}
                for i, line in enumerate(text.split("\n")):
                    if line not in seen and not is_empty(line):
                        seen[line] = i
                for line, i in seen.items():
                    words = line.split()
                    out.append((doc_id, i, hash_text(line), halves(words) if len(words) >= min_words else []))
            yield pd.DataFrame(out, columns=["doc_id", "line_no", "line", "halves"])

    return docs.mapInPandas(lines, "doc_id long, line_no int, line long, halves array<long>")


def nearly_repeated(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(doc_id, line_no) of the distinct ``lines`` that are one word edit from an earlier distinct line."""
    # Only lines that share half of their words with another line can have a neighbour.
    # The edit then lies in the other half, and only words from there need to be left out.
    parts = lines.select("doc_id", "line_no", F.posexplode("halves").alias("side", "half"))
    parts = saved(parts.withColumn("side", F.col("side") % 2), "line-halves")
    shared = saved(parts.groupBy("half").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "line-shared-halves")
    close = attach_groups(parts, shared, ["half"], "members")
    close = close.groupBy("doc_id", "line_no").agg(F.min("side").alias("low"), F.max("side").alias("high"))
    close = saved(close.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "low", "high")).alias("wanted")), "line-candidates")

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, wanted in zip(rows["doc_id"], rows["text"], rows["wanted"]):
                split = text.split("\n")
                out += [(doc_id, w["line_no"], w["low"], w["high"], split[w["line_no"]]) for w in wanted]
            yield pd.DataFrame(out, columns=["doc_id", "line_no", "low", "high", "text"])

    near = docs.join(small_enough(close, items="wanted"), "doc_id").mapInPandas(pick, "doc_id long, line_no int, low int, high int, text string")
    texts = saved(near, "line-candidate-texts")

    @F.pandas_udf("array<struct<at: int, variant: long>>")
    def variants(texts: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        out = []
        for text, a, b in zip(texts, low, high):
            words = text.split()
            middle = (len(words) - 1) // 2
            start, end = middle if a == 0 and b == 0 else 0, len(words) - middle if a == 1 else len(words)
            keys = deletions(words).tolist()
            out.append([{"at": i, "variant": keys[i]} for i in range(start, end)] + [{"at": WHOLE, "variant": keys[-1]}])
        return pd.Series(out, dtype=object)

    every = texts.select("doc_id", "line_no", F.inline(variants("text", "low", "high")))
    every = saved(every, "line-variants")
    repeated = saved(every.groupBy("variant").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "line-repeated-variants")
    members = saved(attach_groups(every, repeated, ["variant"], "members").drop("members"), "line-variant-members")

    # Lines that lose the same word position replace one word by another: compare with the
    # earliest of them.  A whole line and a line that loses a word differ by that word.
    place = F.struct("doc_id", "line_no")
    count = F.count(F.lit(1)).alias("members")
    by_place = saved(members.groupBy("variant", "at").agg(F.min(place).alias("other"), count), "line-same-place")
    whole = F.col("at") == WHOLE
    wholes = by_place.where(whole).select("variant", F.col("other").alias("whole"))
    losers = by_place.where(~whole).groupBy("variant").agg(F.min("other").alias("loser"), F.sum("members").alias("members"))
    both = saved(wholes.join(losers, "variant"), "line-lost-word")
    replaced = attach_groups(members, by_place, ["variant", "at"], "members").select(place.alias("line"), "other")
    lengthened = attach_groups(members.where(~whole), both.drop("loser"), ["variant"], "members").select(place.alias("line"), F.col("whole").alias("other"))
    shortened = both.select(F.col("whole").alias("line"), F.col("loser").alias("other"))
    pairs = replaced.unionByName(lengthened).unionByName(shortened).where("other < line").distinct()

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one_edit_apart(x.split(), y.split()) for x, y in zip(a, b)], dtype=bool)

    known = texts.select(place.alias("line"), "text")
    return (
        pairs.join(known, "line")
        .join(known.select(F.col("line").alias("other"), F.col("text").alias("other_text")), "other")
        .where(verified("text", "other_text"))
        .select("line.*")
        .distinct()
    )


def without_repeated_lines(docs: DataFrame, min_words: int = 5, keep_columns: bool = False) -> DataFrame:
    """Remove every line that repeats an earlier line of the corpus, exactly or with one word edited.

    Lines are earlier by ``doc_id``, then by their place in the document. Empty lines always
    stay; lines under ``min_words`` words are only compared exactly, as one edited word is over
    a fifth of them. A line is judged against all earlier lines of the input, also those removed
    themselves.

    Returns (doc_id, text, n_removed) with the remaining lines in order, followed by the other
    columns of ``docs`` if ``keep_columns`` is set.  A text whose lines all
    repeat becomes empty.  NULL texts stay NULL.  Rows that repeat a ``doc_id`` count as one
    document, and rows with a NULL ``doc_id`` are returned unchanged.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    lines = saved(first_lines(known, min_words), "lines")
    firsts = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("halves").alias("halves"))
    firsts = saved(firsts.select("first.*", "halves"), "distinct-lines")
    near = saved(nearly_repeated(known, firsts), "near-lines")
    kept = firsts.join(near, ["doc_id", "line_no"], "left_anti").groupBy("doc_id").agg(F.collect_list("line_no").alias("kept"))

    @F.pandas_udf("text string, n_removed int")
    def rebuild(texts: pd.Series, kept: pd.Series) -> pd.DataFrame:
        out = []
        for text, stay in zip(texts, kept):
            if text is None:
                out.append((None, 0))
                continue
            stay = set() if stay is None else set(stay)
            lines = text.split("\n")
            left = [line for i, line in enumerate(lines) if i in stay or is_empty(line)]
            out.append(("\n".join(left), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_removed"])

    # Other columns travel inside one struct, so none of their names can clash.
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]) if keep_columns else F.lit(None)
    packed = docs.select("doc_id", "text", rest.alias("rest"))
    joined = packed.where("doc_id is not null").join(kept, "doc_id", "left")
    cleaned = joined.select("doc_id", rebuild("text", "kept").alias("r"), "rest").select("doc_id", "r.*", "rest")
    cleaned = cleaned.unionByName(packed.where("doc_id is null").withColumn("n_removed", F.lit(0)))
    return cleaned.select("doc_id", "text", "n_removed", *(["rest.*"] if keep_columns and len(docs.columns) > 2 else []))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All of ``documents`` without the lines that repeat earlier ones."""
    return without_repeated_lines(table(spark, tables, "documents"))
