"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import WordCache, held_by_worker, table

SPACE = "▁"
SLICE = 250  # documents


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary of a SentencePiece model: what encoding and decoding need, small enough to broadcast."""

    pieces: list[str]
    scores: list[float]
    first_byte: int  # id of the piece for byte 0; the other 255 follow it
    unigram: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file; models without byte fallback or with another normaliser are refused."""
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        norm = proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models that keep the text as it is are supported")
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("the model needs byte pieces for characters outside its vocabulary")
        kinds = schema.ModelProto.SentencePiece
        usable = [p.piece if p.type == kinds.NORMAL else "" for p in proto.pieces]
        first_byte = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE)
        unigram = proto.trainer_spec.model_type == schema.TrainerSpec.UNIGRAM
        return cls(usable, [p.score for p in proto.pieces], first_byte, unigram)


class PieceCodec:
    """Encodes and decodes whole texts.

    A text is encoded word by word, cut only where no piece reaches across.  Within a word the
    automaton reports, at each end position, every piece that ends there, longest first along
    its output links, and one left-to-right pass keeps the best last piece of each position:

    - unigram models: the piece that gives the highest summed score;
    - BPE models: the piece that merging would leave.  Exactly one piece qualifies at each
      position, namely the one that stays unmerged next to the piece before it.

    Characters outside the vocabulary are written as byte pieces.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = {p: i for i, p in enumerate(model.pieces) if p}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.floor = min(model.scores) - 10.0  # score of a character outside a unigram vocabulary
        self.apart = WordCache(self.stay_apart)
        self.words = WordCache(self.encode_word)
        self.tokens = WordCache(lambda token: b"".join(map(self.words.__getitem__, self.find(token))))
        self.find = regex.compile(self.word_pattern()).findall
        self.spelled = [p.replace(SPACE, " ").encode() for p in model.pieces]
        self.spelled[model.first_byte : model.first_byte + 256] = [bytes([b]) for b in range(256)]

    def word_pattern(self) -> str:
        """Space marks start a word; letters also end where other characters begin, if no piece holds both."""
        across = regex.compile(rf"\p{{L}}[^\p{{L}}]|[^\p{{L}}{SPACE}]\p{{L}}")
        if any(map(across.search, self.ids)):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}]+|{SPACE}+"

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the characters of two pieces, best-scored pair first, ends with just these pieces."""
        wanted = [self.model.pieces[i] for i in pair if i >= 0]
        parts = list("".join(wanted))
        while True:
            joined = (self.ids.get(a + b) for a, b in zip(parts, parts[1:]))
            pairs = [(-self.model.scores[i], k) for k, i in enumerate(joined) if i is not None]
            if not pairs:
                return parts == wanted
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def encode_word(self, word: str) -> bytes:
        """Piece ids of one word as little-endian 32-bit integers."""
        last = [-1] * (len(word) + 1)  # id of the best last piece; -1: a character outside the vocabulary
        start = list(range(-1, len(word)))  # where that piece begins
        if self.model.unigram:
            self.relax_scores(word, last, start)
        else:
            for end, (i, length) in self.automaton.iter(word):
                if last[end + 1] < 0 and self.apart[last[end + 1 - length], i]:
                    last[end + 1], start[end + 1] = i, end + 1 - length
        out: list[int] = []
        end = len(word)
        while end:
            begin = start[end]
            out.extend([last[end]] if last[end] >= 0 else [self.model.first_byte + b for b in reversed(word[begin:end].encode())])
            end = begin
        return struct.pack(f"<{len(out)}i", *reversed(out))

    def relax_scores(self, word: str, last: list[int], start: list[int]) -> None:
        """Fill ``last`` and ``start`` with the pieces of the highest summed score."""
        ending: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        best = [0.0]
        for end, matches in enumerate(ending, 1):
            best.append(best[end - 1] + self.floor)
            for i, length in matches:
                score = best[end - length] + self.model.scores[i]
                if score > best[end]:
                    best[end], last[end], start[end] = score, i, end - length

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``, without begin or end marks; an empty text has none."""
        for memo in (self.words, self.tokens, self.apart):
            memo.trim()
        if not text:
            return np.empty(0, dtype="<i4")
        if text[0] == " " or "  " in text or SPACE in text:  # runs of space marks are encoded together
            coded = map(self.words.__getitem__, self.find(SPACE + text.replace(" ", SPACE)))
        else:
            coded = map(self.tokens.__getitem__, (SPACE + text.replace(" ", f" {SPACE}")).split(" "))
        return np.frombuffer(b"".join(coded), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space that encoding puts in front."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add to every document its piece ids and the outcome of decoding them again.

    Returns (doc_id, ids array<int>, n_pieces, restored).  ``restored`` is true when the
    decoded text equals the input; only a text that holds the space mark itself differs, by a
    space in its place.  NULL counts as empty text, which has no pieces.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_file))

    @F.pandas_udf("ids array<int>, restored boolean")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = held_by_worker(PieceCodec, model.value)
        for batch in batches:
            for a in range(0, len(batch), SLICE):  # so that only a few results are held at once
                texts = batch.iloc[a : a + SLICE]
                ids = [codec.encode(t) for t in texts]
                yield pd.DataFrame({"ids": ids, "restored": [codec.decode(i) == t for i, t in zip(ids, texts)]})

    text = docs.select("doc_id", pieces(F.coalesce("text", F.lit(""))).alias("coded"))
    return text.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_pieces"), "coded.restored")


def document_pieces(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all of ``documents`` for the 32k vocabulary in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_pieces(table(spark, tables, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
