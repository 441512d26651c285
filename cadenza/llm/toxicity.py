"""Toxicity scores from a convolutional text classifier trained in numpy on labelled documents."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import held_by_worker, table

WIDTHS = (1, 2, 3)  # words seen by a filter
SHIFTS = [(w, o) for w in WIDTHS for o in range(w)]
STEPS = 20  # of the score, for thresholds
PAD = max(WIDTHS) - 1  # empty words between documents, so that no filter spans two of them
UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # every character is a word
find_words = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]").findall
STARTS = (3, 4, 5, 6)  # letters
GROUP = 5  # letters
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@dataclass
class WordParts:
    """Embedding rows of the parts of several words, one word after the other."""

    rows: np.ndarray
    shares: np.ndarray  # how much each part adds to its word
    begin: np.ndarray
    size: np.ndarray

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all parts of the chosen words, and where each word begins among them."""
        size = self.size[words]
        first = np.cumsum(size) - size
        return np.repeat(self.begin[words] - first, size) + np.arange(size.sum()), first


@dataclass
class ToxicityModel:
    """Hashed word embeddings, filters of several widths, max pooling and a logistic output.

    The vector of a word is the sum of the embeddings of its first three, four, five and six
    letters, of the whole word, and the mean of those of all groups of five letters in it.
    Inflected forms and compounds so share what is learned, and yet can be told apart.
    ``thresholds`` holds the score from which a document of a language is rejected, and
    ``shares`` the part of each label's documents that was trained on.
    """

    embedding: np.ndarray
    filters: np.ndarray  # one matrix per (width, offset) of SHIFTS
    bias: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.7})
    shares: dict[int, float] = field(default_factory=dict)

    @classmethod
    def new(cls, buckets: int, size: int, filters: int, seed: int) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        embedding = normal(0.02, buckets + 1, size)
        embedding[buckets] = 0  # the empty word
        return cls(
            embedding,
            normal(size**-0.5, len(SHIFTS), size, filters),
            np.zeros(filters * len(WIDTHS), np.float32),
            normal(0.1, filters * len(WIDTHS)),
        )

    def parts(self, words: list[str]) -> WordParts:
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size) - size
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        powers, inverse = (np.full(len(letters) + 1, x, np.uint64) for x in (BASE, pow(BASE, -1, 2**64)))
        powers[0] = inverse[0] = 1
        powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
        sums = np.append(np.uint64(0), np.add.accumulate((letters + np.uint64(1)) * powers[:-1]))

        def row(kind: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            h = ((sums[b] - sums[a]) * inverse[a] + np.uint64(kind)) * np.uint64(0xC2B2AE3D27D4EB4F)
            return ((h ^ h >> np.uint64(32)) % np.uint64(len(self.embedding) - 1)).astype(np.int64)

        groups = np.maximum(size - GROUP + 1, 1)
        count = len(STARTS) + 1 + groups
        begin = np.cumsum(count) - count
        rows, shares = np.empty(count.sum(), np.int64), np.ones(count.sum(), np.float32)
        for k, n in enumerate(STARTS):
            rows[begin + k] = row(1, start, start + np.minimum(size, n))
        rows[begin + len(STARTS)] = row(2, start, start + size)
        inside = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
        at, a = np.repeat(begin + len(STARTS) + 1, groups) + inside, np.repeat(start, groups) + inside
        rows[at] = row(3, a, np.minimum(a + GROUP, np.repeat(start + size, groups)))
        shares[at] = np.repeat(1 / groups, groups)
        return WordParts(rows, shares, begin, count)

    def parts_of_many(self, words: list[str], at_once: int = 20_000) -> WordParts:
        """The same as ``parts``, in slices, as its intermediate results take many times the memory of the words."""
        slices = [self.parts(words[i : i + at_once]) for i in range(0, len(words), at_once)] or [self.parts([])]
        size = np.concatenate([s.size for s in slices])
        rows = np.concatenate([s.rows.astype(np.int32) for s in slices])
        return WordParts(rows, np.concatenate([s.shares for s in slices]), np.cumsum(size) - size, size)

    def vectors(self, parts: WordParts, words: np.ndarray) -> np.ndarray:
        at, first = parts.of(words)
        return np.add.reduceat(self.embedding[parts.rows[at]] * parts.shares[at, None], first)


def convolve(shifted: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Filter outputs at every word from the outputs of each (width, offset), given as [word, shift, filter]."""
    size, _, filters = shifted.shape
    out = np.empty((size - PAD, len(WIDTHS), filters), np.float32)
    k = 0
    for i, width in enumerate(WIDTHS):
        out[:, i] = shifted[: size - PAD, k]
        for offset in range(1, width):
            out[:, i] += shifted[offset : offset + size - PAD, k + offset]
        k += width
    return out.reshape(size - PAD, -1) + bias


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str], labels: list[int], steps: int = 1200, batch: int = 16, rate: float = 0.05, dropout: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Fit a model with Adagrad; the gradient reaches only the words that won the max pooling.

    Every step takes ``batch`` documents, half of them of either label, in shuffled rounds, and
    leaves out a random part of their words, so that no single rare word explains a document.
    """
    model = ToxicityModel.new(buckets=2**19, size=12, filters=8, seed=seed)
    empty = len(model.embedding) - 1
    known: dict[str, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for w in find_words(t.lower())], np.int32) for t in texts]
    parts = model.parts_of_many(list(known))
    nothing = len(known)  # the empty word, with one part
    parts = WordParts(np.append(parts.rows, np.int32(empty)), np.append(parts.shares, np.float32(1)), np.append(parts.begin, len(parts.rows)), np.append(parts.size, 1))
    gap = [nothing] * PAD
    docs = [np.append(words, np.array(gap, np.int32)) for words in docs]
    y = np.array(labels, np.float32)
    squares = {name: np.full_like(getattr(model, name), 1e-6) for name in ("embedding", "filters", "bias", "weights")}
    square = 1e-6
    rng = np.random.default_rng(seed)
    n_filters = model.filters.shape[2]

    def step(name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[name][rows] += gradient**2
        getattr(model, name)[rows] -= rate * gradient / np.sqrt(squares[name][rows])

    rounds = []
    for label in (0, 1):
        own = np.flatnonzero(y == label)
        need = steps * batch // 2
        rounds.append(np.concatenate([rng.permutation(own) for _ in range(-(-need // len(own)))])[:need].reshape(steps, -1))
    for chosen in np.concatenate(rounds, axis=1):
        ids = np.concatenate([docs[i] for i in chosen] + [np.array(gap, np.int32)])
        starts = np.cumsum([0] + [len(docs[i]) for i in chosen[:-1]])
        ids[rng.random(len(ids)) < dropout] = nothing
        words, place = np.unique(ids, return_inverse=True)
        vectors = model.vectors(parts, words)[place]
        out = convolve(np.stack([vectors @ f for f in model.filters], axis=1), model.bias)
        ends = np.append(starts[1:], len(out))
        won = np.stack([s + out[s:e].argmax(axis=0) for s, e in zip(starts, ends)])
        pooled = np.take_along_axis(out, won, axis=0)
        active = np.maximum(pooled, 0)
        error = (sigmoid(active @ model.weights + model.intercept) - y[chosen]) / len(chosen)
        back = error[:, None] * model.weights * (pooled > 0)
        touched, pulls, turns = [], [], np.zeros_like(model.filters)
        for k, (width, offset) in enumerate(SHIFTS):
            i = WIDTHS.index(width)
            part = slice(i * n_filters, (i + 1) * n_filters)
            at = won[:, part] + offset
            turns[k] = np.einsum("dfe,df->ef", vectors[at], back[:, part])
            touched.append(ids[at].ravel())
            pulls.append((back[:, part, None] * model.filters[k].T[None]).reshape(-1, vectors.shape[1]))
        winners = np.concatenate(touched)
        at, _ = parts.of(winners)
        rows, where = np.unique(parts.rows[at], return_inverse=True)
        pull = np.zeros((len(rows), vectors.shape[1]), np.float32)
        np.add.at(pull, where, np.repeat(np.concatenate(pulls), parts.size[winners], axis=0) * parts.shares[at, None])
        pull[rows == empty] = 0
        step("embedding", pull, rows)
        step("filters", turns)
        step("bias", back.sum(axis=0))
        step("weights", active.T @ error)
        square += float(error.sum()) ** 2
        model.intercept -= rate * float(error.sum()) / square**0.5
    return model


class Scorer:
    """Scores whole texts; the filters' outputs for a word are computed once and kept in a bounded table."""

    def __init__(self, model: ToxicityModel, limit: int = 200_000):
        self.model = model
        self.limit = limit
        self.rows: dict[str, int] = {}
        self.outputs = np.zeros((1024, len(SHIFTS), model.filters.shape[2]), np.float32)  # row 0: the empty word

    def look_up(self, words: list[str]) -> np.ndarray:
        new = set(words) - self.rows.keys()
        if len(self.rows) + len(new) > self.limit:
            self.rows, new = {}, set(words)
        if new:
            begin, end = len(self.rows) + 1, len(self.rows) + 1 + len(new)
            if end > len(self.outputs):
                grown = np.zeros((2 * end, *self.outputs.shape[1:]), np.float32)
                grown[: len(self.outputs)] = self.outputs
                self.outputs = grown
            vectors = self.model.vectors(self.model.parts(list(new)), np.arange(len(new)))
            for k, f in enumerate(self.model.filters):
                self.outputs[begin:end, k] = vectors @ f
            self.rows.update(zip(new, range(begin, end)))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of each text being toxic; a text without words is scored as one empty word."""
        split = [find_words(t.lower()) for t in texts]
        at = self.look_up([w for words in split for w in words])
        scores, begin = np.empty(len(texts)), 0
        for i, words in enumerate(split):
            ids = np.zeros(max(len(words), 1) + PAD, np.int64)
            ids[: len(words)] = at[begin : begin + len(words)]
            begin += len(words)
            pooled = convolve(self.outputs[ids], self.model.bias).max(axis=0)
            scores[i] = np.maximum(pooled, 0) @ self.model.weights + self.model.intercept
        return sigmoid(scores)


def known_labels(labels: DataFrame) -> DataFrame:
    """One (doc_id, toxic) for each labelled document: NULL labels are ignored, and of repeated ones the largest counts."""
    return labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def learned(shares: dict[int, float]) -> F.Column:
    """Whether a labelled document belongs to the training sample, by a hash of its id."""
    share = F.lit(0.0)
    for label, part in shares.items():
        share = F.when(F.col("toxic") == label, part).otherwise(share)
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_bytes: int = 50_000) -> ToxicityModel:
    """Train on about ``per_class`` documents of each label, and on at most four fifths of them.

    ``labels`` has (doc_id, toxic).  Documents over ``max_bytes`` are scored but not learned from,
    which bounds what the driver holds.  Without documents of both labels the model scores everything 0.
    """
    known = known_labels(labels)
    shares = {r.toxic: min(0.8, per_class / r["count"]) for r in known.groupBy("toxic").count().collect()}
    picked = F.broadcast(known.where(learned(shares)))  # about 2 * per_class short rows at any size
    short = F.octet_length("text") <= max_bytes
    rows = docs.select("doc_id", "text").where(short).join(picked, "doc_id").drop("doc_id").collect()
    rows.sort(key=lambda r: zlib.crc32(r.text.encode()))
    if len({r.toxic for r in rows}) < 2:
        model = ToxicityModel.new(buckets=2, size=2, filters=1, seed=0)
        model.weights[:], model.intercept = 0, -30.0
    else:
        model = train([r.text for r in rows], [r.toxic for r in rows])
    model.shares = shares
    return model


def calibrate(scored: DataFrame, labels: DataFrame, shares: dict[int, float], precision: float = 0.99) -> dict[str, float]:
    """Per language the lowest score from 0.5 up at which rejected documents are toxic often enough.

    All labelled documents of ``scored`` (doc_id, lang, toxicity) count that were not trained on.
    Each stands for its part of the label's documents, so the mix is that of all labelled ones.
    Languages with under 20 toxic documents among them have no entry.
    """
    apart = scored.select("doc_id", "lang", "toxicity").where("lang is not null").join(known_labels(labels).where(~learned(shares)), "doc_id")
    counts = apart.groupBy("lang", "toxic", F.floor(F.col("toxicity") * STEPS).alias("step")).count().collect()
    found = {}
    for lang in sorted({r.lang for r in counts}):
        own = [r for r in counts if r.lang == lang]
        if sum(r["count"] for r in own if r.toxic) < 20:
            continue
        found[lang] = 0.95
        for step in range(STEPS // 2, STEPS):
            clean, toxic = (sum(r["count"] / (1 - shares[r.toxic]) for r in own if r.step >= step and bool(r.toxic) == label) for label in (False, True))
            if toxic and toxic / (clean + toxic) >= precision:
                found[lang] = step / STEPS
                break
    return found


def rejected(thresholds: dict[str, float]) -> F.Column:
    """Whether ``toxicity`` reaches the threshold of the document's language, or else that of ''."""
    cut = F.lit(thresholds[""])
    for lang, at in thresholds.items():
        cut = F.when(F.col("lang") == lang, at).otherwise(cut)
    return F.floor(F.col("toxicity") * STEPS) >= F.round(cut * STEPS)


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the whole text; NULL counts as empty) and ``toxic`` to every document.

    ``toxic`` applies the threshold of the document's language, which the score itself never sees.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = held_by_worker(Scorer, shared.value)
        for texts in batches:
            yield pd.Series(np.concatenate([scorer.score(list(texts[i : i + 64])) for i in range(0, len(texts), 64)] or [[]]))

    scored = docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))
    return scored.withColumn("toxic", rejected(model.thresholds))


def held_out() -> F.Column:
    """A third of all documents, by the CRC-32 of their id as text, whose labels are never learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all of ``documents``, learned from the labels of those that are not held out.

    Returns (doc_id, held_out, score, predicted).
    """
    docs = table(spark, tables, "documents")
    model = fit(docs, table(spark, tables, "labels").where(~held_out()))
    return with_scores(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted")
    )
