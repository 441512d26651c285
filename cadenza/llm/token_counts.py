"""Token counts of a byte-level BPE vocabulary, without producing any token identifiers."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import WordCache, held_by_worker, table

# How byte-level BPE splits text into words before merging; a published constant of the format.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that print as themselves in Latin-1 keep their character; the others take the
    characters from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def merge_ranks(merges: list) -> dict[tuple[str, str], int]:
    """Rank of each mergeable pair, from a tokenizer file's merge list in either of its spellings."""
    return {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(merges)}


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging: initial symbols minus merges.

    Live symbols form a doubly linked list.  A heap yields the adjacent pair of lowest rank,
    leftmost first; entries whose symbols have changed since they were pushed are skipped.
    """
    size = len(symbols)
    before = list(range(-1, size - 1))
    after = list(range(1, size + 1))
    heap = [
        (rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None
    ]
    heapq.heapify(heap)
    left = size
    symbols = symbols.copy()
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= size or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        if after[j] < size:
            before[after[j]] = i
        left -= 1
        for k in (before[i], i):
            if k >= 0 and after[k] < size:
                new = (symbols[k], symbols[after[k]])
                if (rank := ranks.get(new)) is not None:
                    heapq.heappush(heap, (rank, k, new))
    return left


class TokenCounter:
    """Counts tokens of whole texts for the byte-level BPE tokenizer described by ``spec``.

    Added tokens written in a text count as one token each, as the tokenizer treats them by
    default.  No begin or end tokens are counted and nothing is truncated.
    """

    def __init__(self, spec: str):
        conf = json.loads(spec)
        split = conf["pre_tokenizer"]
        if conf["model"]["type"] != "BPE" or conf.get("normalizer") or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only byte-level BPE tokenizers without normaliser or prefix space are counted")
        ranks = merge_ranks(conf["model"]["merges"])
        table_of = byte_symbols()
        self.find = regex.compile(WORDS).findall
        added = sorted((t["content"] for t in conf.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.words = WordCache(lambda word: count_after_merges([table_of[b] for b in word.encode()], ranks))
        self.spaced = WordCache(lambda rest: self.count_words(" " + rest))
        self.white_run = regex.compile(r" \s|\s |^ | $").search

    def count_words(self, text: str) -> int:
        return sum(map(self.words.__getitem__, self.find(text)))

    def count_plain(self, text: str) -> int:
        """Tokens of a text without added tokens.

        Where every space stands alone, words can only begin at it, so the parts between
        spaces are counted once each and remembered.
        """
        if self.white_run(text):
            return self.count_words(text)
        first, *rest = text.split(" ")
        return self.count_words(first) + sum(map(self.spaced.__getitem__, rest))

    def count(self, text: str) -> int:
        self.words.trim()
        self.spaced.trim()
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(map(self.count_plain, parts))


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document; a NULL text counts as empty.

    The tokenizer file is read where the job is started and sent to the workers; its size is
    that of the vocabulary.  Each worker merges a distinct word once and keeps a bounded memo.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = held_by_worker(TokenCounter, spec.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = text.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all of ``documents`` for the 50k byte-level vocabulary.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_token_counts(table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
