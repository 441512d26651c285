"""Token ids of documents in binary files with one shared zstandard dictionary.

A data file holds one zstandard frame per document, one after the other.  The frame's content
is the document's ids as little-endian unsigned 32-bit integers, the end id last.  All frames
use one dictionary trained on such content, so short documents compress well and can still be
read alone.  The index table names for each document its file, offset, length, number of ids,
the ids before it in its file, and the SHA-256 of the dictionary it needs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import WordCache, held_by_worker, saved, table
from cadenza.llm.files import new_folder, new_name, open_store
from cadenza.llm.token_counts import byte_symbols

INDEX = "file string, offset long, length long, doc_id long, n_tokens long, before long, dictionary_sha256 string"
# Characters of plain Latin text: printable ones up to U+017F that lower-case to one of themselves, and line breaks.
PLAIN = "\t\n\r" + "".join(c for c in map(chr, range(0x180)) if c.isprintable() and c.lower() < "\u0180" and len(c.lower()) == 1)


class IdEncoder:
    """Ids of whole texts from a byte-level tokenizers file that splits texts by one pattern and drops white space.

    The file's own pattern splits plain Latin text into words.  The library's model encodes each
    word once and a bounded memo serves its repeats.  Parts with added tokens or other scripts,
    which need the full normaliser, go through the whole tokenizer.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        conf = json.loads(spec)
        split = conf["pre_tokenizer"].get("pretokenizers", [{}])[0]
        if split.get("type") != "Split" or not split["invert"]:
            raise ValueError("this tokenizer does not split texts by one pattern of words")
        model, symbols = tokenizer.model, byte_symbols()
        added = [re.escape(t["content"]) for t in conf["added_tokens"]]
        pattern = split["pattern"]["Regex"]
        for kind in ("L", "N"):  # spelled out for the standard library's matcher, which is faster
            pattern = pattern.replace(rf"\p{{{kind}}}", "".join(c for c in PLAIN if unicodedata.category(c)[0] == kind))
        self.find_words = re.compile(pattern).findall
        self.find_special = re.compile("|".join([rf"[^{re.escape(PLAIN)}]", *added])).search

        def word_ids(word: str) -> bytes:
            if not (word.isascii() and word.isprintable()):  # those bytes stand for themselves
                word = "".join([symbols[b] for b in word.encode()])
            return serialized([t.id for t in model.tokenize(word)])

        self.words = WordCache(word_ids, limit=48_000_000)
        self.parts = WordCache(lambda part: serialized(tokenizer.encode(part, add_special_tokens=False).ids))
        probe = " ".join(f"In{c}{c}n't \n{c}7" for c in PLAIN)
        if self.encode(probe) != self.parts.compute(probe):
            raise ValueError("this tokenizer's texts cannot be encoded word by word")

    def encode(self, text: str) -> bytes:
        self.words.trim()
        self.parts.trim()
        if not self.find_special(text):
            return self.encode_plain(text)
        return b"".join(
            [self.parts[p] if self.find_special(p) else self.encode_plain(p) for p in text.replace("\n", " ").split(" ")]
        )

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.find_words(text.lower())))


def serialized(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def encoded(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """(doc_id, ids): each text's serialized ids; NULL text counts as empty and has the end id only."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end = held_by_worker(IdEncoder, shared.value), serialized([end_id])
        for texts in batches:
            yield pd.Series([encoder.encode(t) + end for t in texts], dtype=object)

    return docs.select("doc_id", ids(F.coalesce("text", F.lit(""))).alias("ids"))


def train_dictionary(docs: DataFrame, spec: str, end_id: int, samples: int, size: int = 65536) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes from about ``samples`` documents, at most twice as many.

    Documents are picked by a hash of their id.  The pick affects how small the files become
    and never what they hold.  Too few or too small samples give an empty dictionary.
    """
    one_in = max(1, docs.count() // samples)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).limit(2 * samples)
    contents = [bytes(row.ids) for row in encoded(picked, spec, end_id).select("ids").collect()]
    try:
        return zstandard.train_dictionary(size, contents).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_packed(docs: DataFrame, tokenizer_file: str, end_id: int, samples: int = 1000) -> tuple[DataFrame, str]:
    """Write every document's ids in ascending ``doc_id`` order; returns the index table and the folder of files.

    Each range of ids becomes one file.  Rows with a NULL or repeated ``doc_id`` are written
    as well, NULLs first.  The dictionary lies in the folder as <its SHA-256>.dict.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    folder = new_folder(spark, "packed-ids")
    trained = train_dictionary(docs, spec, end_id, samples)
    digest = hashlib.sha256(trained).hexdigest()
    store, path = open_store(folder)
    with store.open_output_stream(f"{path}/{digest}.dict") as out:
        out.write(trained)
    dictionary = spark.sparkContext.broadcast(trained)

    @F.pandas_udf("frame binary, n_tokens long")
    def compress(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary.value))
        for contents in batches:
            yield pd.DataFrame({"frame": [packer.compress(c) for c in contents], "n_tokens": [len(c) // 4 for c in contents]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name, offset, before = new_name(".ids"), 0, 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for rows in batches:
                for frame in rows["frame"]:
                    out.write(frame)
                length = rows["frame"].map(len).astype("int64")
                index = pd.DataFrame({"file": name, "offset": offset + length.cumsum() - length, "length": length})
                index["doc_id"], index["n_tokens"] = rows["doc_id"], rows["n_tokens"]
                index["before"] = before + rows["n_tokens"].cumsum() - rows["n_tokens"]
                index["dictionary_sha256"] = digest
                offset, before = offset + int(length.sum()), before + int(rows["n_tokens"].sum())
                yield index

    frames = encoded(docs, spec, end_id).select("doc_id", compress("ids").alias("c")).select("doc_id", "c.*")
    frames = saved(frames, "id-frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInPandas(write, INDEX), "packed-ids-index"), folder


def read_packed(index: DataFrame, folder: str) -> DataFrame:
    """Read every document back from its file, frame by frame.

    Returns (doc_id, start, n_tokens, ids): ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        unpackers, name, source = {}, None, None
        for rows in batches:
            contents = []
            for row in rows.itertuples():
                if row.dictionary_sha256 not in unpackers:
                    with store.open_input_file(f"{path}/{row.dictionary_sha256}.dict") as f:
                        known = zstandard.ZstdCompressionDict(f.read())
                    unpackers[row.dictionary_sha256] = zstandard.ZstdDecompressor(dict_data=known)
                if row.file != name:
                    name, source = row.file, store.open_input_file(f"{path}/{row.file}")
                contents.append(unpackers[row.dictionary_sha256].decompress(source.read_at(row.length, row.offset)))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "file": rows["file"], "before": rows["before"], "ids": contents})

    files = index.groupBy("file").agg(
        F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "file")).alias("first"), F.sum("n_tokens").alias("total")
    )
    # One row per file: the running total over files is a small table.
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    rows = index.mapInPandas(read, "doc_id long, file string, before long, ids binary")
    return rows.join(F.broadcast(starts), "file").select(
        "doc_id",
        (F.col("file_start") + F.col("before")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all of ``documents`` as packed ids and report what the files give back.

    Returns (doc_id, start, n_tokens, ids_crc32).  ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index, folder = write_packed(table(spark, tables, "documents"), vocabulary, end_id=1)
    return read_packed(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
