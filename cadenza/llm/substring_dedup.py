"""Removal of long byte strings that occur earlier in the corpus, by blockwise suffix sorting.

Sorting every suffix of a large corpus is out of reach, so only a cover sample of positions is
looked at first.  The sample is chosen by content: of the 24-byte strings inside a window of
``length`` bytes, the one with the smallest hash.  Equal windows therefore contain the same
sample at the same offset, wherever they stand, which is what a difference cover provides for
positions counted from a common start.

Consecutive windows with one sample form a run.  Runs are ranked by their whole content, so
the long ties between copies are settled by comparing ranks.  Only where different runs share
a sample are windows compared byte by byte: their suffixes are sorted one bucket, the runs of
one sample, at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadenza.llm.common import attach_groups, saved, table

GRAM = 24  # bytes of a sample
LONGEST = 4096  # windows in a run; longer ones, in periodic text, are cut
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values, by doubling."""
    size, out = 1, values
    while 2 * size <= width:
        out, size = reduce(out[:-size], out[size:]), 2 * size
    return reduce(out[: len(values) - width + 1], out[width - size :][: len(values) - width + 1])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 24 bytes from each position."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    h = x[:-16] * MIX[0]
    h ^= h >> np.uint64(29)
    h = (h + x[8:-8]) * MIX[1]
    h ^= h >> np.uint64(32)
    h = (h + x[16:]) * MIX[2]
    return h ^ h >> np.uint64(29)


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one sample: (sample, first window, end, whether windows inside may repeat)."""
    grams = gram_hashes(data)
    width = length - GRAM + 1
    least = sliding(np.minimum, grams, width)
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    start, end = np.append(0, cuts), np.append(cuts, len(least))
    if (end - start).max() > LONGEST:
        start = np.concatenate([np.arange(a, b, LONGEST) for a, b in zip(start, end)])
        end = np.append(start[1:], len(least))
    # Equal samples at most this far apart leave no window between them: one run, of periodic text.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(sliding(np.maximum, padded, width) == grams)
    close = (np.diff(chosen) <= width) & (grams[chosen[1:]] == grams[chosen[:-1]])
    periodic = np.isin(least[start], grams[chosen[1:][close]]) if close.any() else np.zeros(len(start), bool)
    return least[start], start, end, periodic


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))


def repeated_samples(data: DataFrame, length: int, bits: int) -> bytes:
    """A bitmap of ``bits`` bits of the samples that occur at least twice, by the low bits of their hash."""

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [np.empty(0, np.int64)]
            for text in rows["data"]:
                if len(text) >= length:
                    sample, _, _, periodic = runs(np.frombuffer(text, np.uint8), length)
                    found.append((np.append(sample, sample[periodic]) & np.uint64(bits - 1)).view(np.int64))
            yield pd.DataFrame({"slot": np.concatenate(found) + 1})  # Spark's bitmaps count from 1

    twice = data.select("data").mapInPandas(slots, "slot long").groupBy("slot").count().where("count > 1")
    maps = twice.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    whole = np.zeros(bits // 8, np.uint8)
    for row in maps.toLocalIterator():
        whole[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def known_in(bitmap: bytes, samples: np.ndarray) -> np.ndarray:
    slots = samples & np.uint64(8 * len(bitmap) - 1)
    return (np.frombuffer(bitmap, np.uint8)[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For runs in corpus order, which of their windows occur earlier in them: one bucket's suffix sort."""
    views = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(p, np.uint8), length) for p in parts]
    windows = np.ascontiguousarray(np.concatenate(views)).view(f"V{length}").ravel()
    order = np.argsort(windows, kind="stable")
    ordered = windows[order]
    again = np.zeros(len(windows), bool)
    again[order[1:]] = ordered[1:] == ordered[:-1]
    return np.split(again, np.cumsum([len(v) for v in views])[:-1])


def without_earlier_strings(docs: DataFrame, length: int = 100, bits: int = 2**28, bucket: int = 2000) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same document;
    strings are judged on the input, overlaps count, and none crosses documents.  NULL text is
    empty.  Rows that repeat a ``doc_id`` count as one document; rows without one are left out
    of the comparison and returned whole.

    ``bits`` / 8 bytes are broadcast to skip samples that occur once.  A corpus that fills this
    filter is handled as exactly, with more data shuffled.  A sample shared by over ``bucket``
    different runs is sorted in several buckets, whose remaining windows are matched by hash.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept): ``kept`` holds the remaining bytes.
    """
    spark = docs.sparkSession
    data = texts_of(docs)
    bitmap = spark.sparkContext.broadcast(repeated_samples(data, length, bits))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [pd.DataFrame({"sample": [], "content": [], "doc_id": [], "start": [], "periodic": []}).astype({"periodic": bool})]
            for doc_id, text in zip(rows["doc_id"], rows["data"]):
                if len(text) < length:
                    continue
                sample, start, end, periodic = runs(np.frombuffer(text, np.uint8), length)
                seen = known_in(bitmap.value, sample)
                sample, start, end, periodic = sample[seen], start[seen], end[seen], periodic[seen]
                content = [xxh3_64_intdigest(text[a : b + length - 1]) for a, b in zip(start.tolist(), end.tolist())]
                out.append(pd.DataFrame({"sample": sample.view(np.int64), "content": np.array(content, np.uint64).view(np.int64), "doc_id": doc_id, "start": start, "periodic": periodic}))
            yield pd.concat(out)

    found = data.mapInPandas(suspects, "sample long, content long, doc_id long, start long, periodic boolean")
    # Equal runs are copies: the first one stands for all of them.
    ranked = found.groupBy("sample", "content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("periodic").alias("periodic"))
    ranked = saved(ranked.select("sample", "content", "first.*", "periodic"), "substring-runs")
    mixed = ranked.groupBy("sample").agg(F.count(F.lit(1)).alias("members"), F.max("periodic").alias("p")).where("members > 1 or p")
    mixed = saved(mixed.drop("p"), "substring-mixed-samples")
    compared = attach_groups(ranked.select("sample", "doc_id", "start"), mixed, ["sample"], "members")
    compared = compared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "sample", "members")).alias("wanted"))

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, wanted in zip(rows["doc_id"], rows["data"], rows["wanted"]):
                _, start, end, _ = runs(np.frombuffer(text, np.uint8), length)
                ends = dict(zip(start.tolist(), end.tolist()))
                out += [(w["sample"], w["members"], doc_id, w["start"], text[w["start"] : ends[w["start"]] + length - 1]) for w in wanted]
            yield pd.DataFrame(out, columns=["sample", "members", "doc_id", "start", "part"])

    parts = data.join(compared, "doc_id").mapInPandas(contents, "sample long, members long, doc_id long, start long, part binary")
    buckets = F.ceil(F.col("members") / bucket)
    sorted_runs = parts.groupBy("sample", (buckets > 1).alias("split"), F.pmod(F.xxhash64("doc_id", "start"), buckets).alias("share")).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "start", "part"))).alias("runs")
    )

    def sort_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for split, members in zip(rows["split"], rows["runs"]):
                texts = [m["part"] for m in members]
                for m, again in zip(members, repeated_windows(texts, length)):
                    at = np.flatnonzero(again)
                    edges = np.flatnonzero(np.diff(at) > 1) + 1
                    out += [(m["doc_id"], m["start"] + int(p[0]), m["start"] + int(p[-1]) + 1, None) for p in np.split(at, edges) if len(p)]
                    if split:
                        left = np.flatnonzero(~again).tolist()
                        out += [(m["doc_id"], m["start"] + i, m["start"] + i + 1, xxh3_64_intdigest(m["part"][i : i + length]) - 2**63) for i in left]
            yield pd.DataFrame(out, columns=["doc_id", "first", "last", "window"]).astype({"window": "Int64"})

    spans = saved(sorted_runs.select("split", "runs").mapInPandas(sort_buckets, "doc_id long, first long, last long, window long"), "substring-spans")
    # A bucket leaves at most one copy of a window, so no window has many rows here.
    left = spans.where("window is not null")
    earliest = left.groupBy("window").agg(F.min(F.struct("doc_id", "first")).alias("holder"))
    again = left.join(earliest, "window").where("struct(doc_id, first) > struct(holder.doc_id, holder.first)")
    spans = spans.where("window is null").unionByName(again.drop("holder")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    holders = ranked.groupBy("doc_id").agg(F.collect_list("start").alias("holds"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, holds: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, held, cuts in zip(texts, holds, spans):
            if len(text) < length:
                out.append((0, 0, text))
                continue
            data = np.frombuffer(text, np.uint8)
            sample, start, end, _ = runs(data, length)
            copied = known_in(bitmap.value, sample) & ~np.isin(start, [] if held is None else held)
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, start[copied], 1)
            np.add.at(edge, end[copied] + length - 1, -1)
            for span in [] if cuts is None else cuts:
                edge[span["first"]] += 1
                edge[span["last"] + length - 1] -= 1
            removed = np.cumsum(edge[:-1]) > 0
            begins = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            out.append((int(removed.sum()), begins, data[~removed].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    cleaned = data.join(holders, "doc_id", "left").join(spans, "doc_id", "left")
    cleaned = cleaned.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "holds", "spans").alias("c"))
    whole = docs.where("doc_id is null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("kept"))
    zero = F.lit(0).cast("long")
    whole = whole.select("doc_id", F.octet_length("kept").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), "kept")
    return cleaned.select("doc_id", "n_bytes", "c.*").unionByName(whole)


def documents_without_earlier_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of all ``documents``: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    result = without_earlier_strings(table(spark, tables, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
