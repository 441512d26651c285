"""Near-duplicate documents by SimHash, with pivot distance tables in front of the bit comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadenza.llm.common import attach_groups, saved, table
from cadenza.operators.graph import connected_components

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def simhash(text: str, words: int = 3) -> int:
    """64-bit fingerprint of the text's word shingles, A-Z folded; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' XXH64 values, repeats included.
    """
    found = text.encode().lower().split()  # bytes split at ASCII white space and fold A-Z only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[i : i + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def linked_groups(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """(fingerprint, group's first fingerprint) for members of groups linked within ``max_bits``.

    Distances to the pivots are computed once per fingerprint.  By the triangle inequality two
    fingerprints within ``max_bits`` differ by no more than that in any pivot's distance, so a
    larger coordinate difference discards a pair; the survivors' bits are compared.
    """
    prints = np.sort(prints.astype(np.int64)).view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest = np.arange(len(prints))
    links = []
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            now, front = front[:64], front[64:]
            near = np.ones((len(now), len(rest)), bool)
            for pivot in range(len(PIVOTS)):
                near &= np.abs(table[now, pivot][:, None] - table[rest, pivot]) <= max_bits
            a, b = np.nonzero(near)
            reached = np.unique(b[np.bitwise_count(prints[now[a]] ^ prints[rest[b]]) <= max_bits])
            links += [(int(prints[i].view(np.int64)), int(prints[root].view(np.int64))) for i in rest[reached]]
            front = np.append(front, rest[reached])
            rest = np.delete(rest, reached)
    return links


def bit_keys(fingerprint: str, max_bits: int) -> F.Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one.

    The 64 bits are cut into ``max_bits`` + 2 blocks; at least two blocks stay equal, so there
    is a key for each pair of blocks.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    return F.array(
        *[
            F.struct(F.lit(k).cast("byte").alias("part"), F.col(fingerprint).bitwiseAND(F.lit(signed(a | b))).alias("bits"))
            for k, (a, b) in enumerate(combinations(masks, 2))
        ]
    )


def link_fingerprints(prints: DataFrame, max_bits: int, block: int = 8192) -> DataFrame:
    """(src, dst) links that connect all distinct ``fingerprint`` values within ``max_bits``.

    Only fingerprints that share a key meet.  A key with more than ``block`` fingerprints is
    dealt into blocks by hash, and every pair of blocks is compared in a row of its own.
    """
    keyed = saved(prints.select("fingerprint", F.explode(bit_keys("fingerprint", max_bits)).alias("key")).select("fingerprint", "key.*"), "simhash-keys")
    sizes = saved(keyed.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "simhash-key-sizes")
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    met = (
        attach_groups(keyed, sizes, ["part", "bits"], "members")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .groupBy("part", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1)
    )

    @F.pandas_udf("array<struct<src: long, dst: long>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"src": a, "dst": b} for a, b in linked_groups(np.asarray(g), max_bits)] for g in groups], dtype=object)

    return met.select(F.inline(links("prints"))).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and a
    group holds everything reachable over links.  NULL counts as empty text; all texts without
    words have fingerprint 0.  A NULL ``doc_id`` names a group only if it has no other id.

    Returns (doc_id, fingerprint as 16 hex digits, component_id: the smallest doc_id of the group).
    """

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    rows = saved(docs.select("doc_id", fingerprints(F.coalesce("text", F.lit(""))).alias("fingerprint")), "simhash")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "simhash-distinct")
    groups = connected_components(link_fingerprints(prints, max_bits))
    placed = saved(
        prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "simhash-groups",
    )
    heads = saved(placed.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("prints")), "simhash-heads")
    named = saved(attach_groups(placed, heads, ["component"], "prints").select("fingerprint", "copies", "component_id"), "simhash-named")
    return attach_groups(rows, named, ["fingerprint"], "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups among all of ``documents``."""
    return near_duplicates(table(spark, tables, "documents"))
