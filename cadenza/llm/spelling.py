"""Spelling variants: words one edit apart, found with k-d trees over their letter counts.

One edit changes the letter counts of a word by two at most: one letter may be gained and one
lost.  A range search of that size in a k-d tree therefore reaches every near word, and the order
of the letters is compared only for the words it reaches.  Words are searched among those of
their own length and those one letter longer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import UPPER, saved

LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
find_runs = re.compile(rb"(?:[A-Za-z]++|\xc3[\x80-\xbf])++").findall  # A-Z, a-z and U+00C0 to U+00FF in UTF-8
LETTERS = 32  # coordinates; letters whose code points agree modulo 32 share one
TREE = 400_000  # letters of the words in one tree
LEAF = 8  # words
NEAR = "word string, n_near long, form string, form_n long"


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in all texts, with A-Z lower-cased."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            own = [(w.decode(), n) for w, n in seen.items() if len(w) >= min_length]
            seen.clear()
            return pd.DataFrame(own, columns=["word", "n"])

        for rows in batches:
            for text in rows["text"]:
                if text:
                    seen.update(find_runs(text.encode().translate(LOWER)))
                if len(seen) > 100_000:
                    yield counted()
        yield counted()

    found = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= min_count) & (F.char_length("word") >= min_length))


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points for each of several words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(codes), LETTERS), np.int32)
    for column in codes.T:
        counts[np.arange(len(codes)), column % LETTERS] += 1
    return counts


class LetterTree:
    """K-d tree over the letter counts of words of one length; ``order`` holds the words leaf by leaf."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        letter, most, after, begin, end = [], [], [], [], []  # of each node; ``after`` is its first child, the second follows
        todo = [(0, len(points))]
        for a, b in todo:
            own = points[self.order[a:b]]
            begin.append(a)
            end.append(b)
            k = int(own.var(axis=0).argmax()) if b - a > LEAF else 0
            column = own[:, k]
            if b - a <= LEAF or column.min() == column.max():
                letter.append(-1), most.append(0), after.append(0)
                continue
            values, sizes = np.unique(column, return_counts=True)
            cut = int(values[np.abs(np.cumsum(sizes)[:-1] * 2 - len(own)).argmin()])
            low = column <= cut
            self.order[a:b] = np.concatenate([self.order[a:b][low], self.order[a:b][~low]])
            letter.append(k), most.append(cut), after.append(len(todo))
            todo += [(a, a + int(low.sum())), (a + int(low.sum()), b)]
        self.letter, self.most, self.after, self.begin, self.end = map(np.array, (letter, most, after, begin, end))

    def reach(self, points: np.ndarray, losses: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) whose leaf lies within one gained letter and ``losses`` lost ones of the query."""
        query, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        gained, lost = np.zeros((2, len(points)), np.int8)
        found = []
        while len(query):
            done = self.letter[node] < 0
            found.append((query[done], node[done]))
            query, node, gained, lost = (x[~done] for x in (query, node, gained, lost))
            above = points[query, self.letter[node]] - self.most[node]  # over 0: in the second child's range
            low = (above <= 0) | ((above == 1) & (lost < losses))
            high = (above > 0) | ((above == 0) & (gained < 1))
            gained, lost = np.concatenate([gained[low], gained[high] + (above[high] <= 0)]), np.concatenate([lost[low] + (above[low] > 0), lost[high]])
            query, node = np.concatenate([query[low], query[high]]), np.concatenate([self.after[node[low]], self.after[node[high]] + 1])
        query, node = (np.concatenate(x) for x in zip(*found))
        size = self.end[node] - self.begin[node]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return np.repeat(query, size), self.order[np.repeat(self.begin[node], size) + inside]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of words, given as code points, differs by one replaced or one inserted letter."""
    size = short.shape[1]
    if size == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= size


def near_pairs(words: list[str], others: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, k) of all pairs one edit apart; ``others`` all have one length, ``words`` that length or one less."""
    tree = LetterTree(letter_counts(known := code_points(others)))
    same = len(words[0]) == len(others[0])
    asked = code_points(words)
    step = max(1, 8_192 // len(others[0]))
    for a in range(0, len(words), step):
        i, k = tree.reach(letter_counts(asked[a : a + step]), losses=int(same))
        for b in range(0, len(i), slice_size := max(1, 1_000_000 // len(others[0]))):
            pair = slice(b, b + slice_size)
            near = one_edit(asked[a + i[pair]], known[k[pair]])
            yield a + i[pair][near], k[pair][near]


def best_of(words: np.ndarray, near: np.ndarray, counts: np.ndarray, names: np.ndarray, own: np.ndarray) -> pd.DataFrame:
    """For each of ``words`` (places in ``own``) how many ``near`` ones it has, and the most frequent, first by name."""
    order = np.lexsort((names[near], -counts[near], words))
    words, near = words[order], near[order]
    first = np.flatnonzero(np.diff(words, prepend=-1))
    return pd.DataFrame(
        {"word": own[words[first]], "n_near": np.diff(np.append(first, len(words))), "form": names[near[first]], "form_n": counts[near[first]]}
    )


def search(rows: pd.DataFrame) -> pd.DataFrame:
    """The near words within one part of the tree: those that live there against all that look there."""
    home, guests = rows[~rows["asks"]], rows[rows["asks"]]
    found = []
    if len(home):
        names, counts = home["word"].to_numpy(object), home["n"].to_numpy()
        for _, part in guests.groupby(guests["word"].str.len()):
            own, n = part["word"].to_numpy(object), part["n"].to_numpy()
            pairs = list(near_pairs(own.tolist(), names.tolist()))
            i, k = (np.concatenate(x) for x in zip(*pairs))
            if not len(i):
                continue
            found.append(best_of(i, k, counts, names, own))
            if len(own[0]) < len(names[0]):  # the longer word has the shorter one near it, too
                found.append(best_of(k, i, n, own, names))
    columns = ["word", "n_near", "form", "form_n"]
    return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)


def top_cuts(words: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """For each length with too many words for one tree, the (letter, count) cuts of the levels above the trees.

    Every level cuts all words of the length at once, by the letter count that halves them best.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, part in rows.groupby(rows["word"].str.len()):
                points = letter_counts(code_points(part["word"].tolist()))
                for at_least in range(1, min(int(points.max()), 8) + 1):
                    yield pd.DataFrame({"size": size, "letter": range(LETTERS), "at_least": at_least, "n": (points >= at_least).sum(axis=0)})

    length = F.char_length("word")
    large = words.groupBy(length.alias("size")).agg(F.count(F.lit(1)).alias("all")).where(F.col("all") * F.col("size") > TREE)
    totals = {r["size"]: r["all"] for r in large.collect()}
    if not totals:
        return {}
    counted = words.where(length.isin(list(totals))).select("word").mapInPandas(count, "size int, letter int, at_least int, n long")
    cuts: dict[int, list[tuple[int, int]]] = {size: [] for size in totals}
    for r in sorted(counted.groupBy("size", "letter", "at_least").agg(F.sum("n").alias("n")).collect(), key=lambda r: (abs(2 * r.n - totals[r["size"]]), r.letter)):
        own = cuts[r["size"]]
        if 0 < r.n < totals[r["size"]] and r.letter not in dict(own) and 2 ** len(own) * TREE < totals[r["size"]] * r["size"]:
            own.append((r.letter, r.at_least))
    return cuts


def parts_reached(points: np.ndarray, cuts: list[tuple[int, int]], gains: int, losses: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, part): the parts of the upper tree within so many gained and lost letters of each point."""
    at = [points[:, letter] - count for letter, count in cuts]
    own = sum(((x >= 0).astype(np.int64) << j for j, x in enumerate(at)), np.zeros(len(points), np.int64))
    yield np.arange(len(points)), own
    up = [np.flatnonzero(x == -1) for x in at] if gains else []
    down = [np.flatnonzero(x == 0) for x in at] if losses else []
    for j, places in enumerate(up):
        yield places, own[places] + (1 << j)
        for k, others in enumerate(down):
            both = np.intersect1d(places, others)
            yield both, own[both] + (1 << j) - (1 << k)
    for k, places in enumerate(down):
        yield places, own[places] - (1 << k)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: their number and the most frequent of them.

    ``words`` has (word, n), each word once; pass a saved table, as it is read several times.
    Words of one length are dealt over trees by the upper levels of one large k-d tree, and each
    word looks only into the parts that an edit can lead to.  Where many words consist of the
    same letters, no cut tells them apart, so the part is dealt over tasks in squares.
    """
    cuts = top_cuts(words)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, part in rows.groupby(rows["word"].str.len()):
                points = letter_counts(code_points(part["word"].tolist()))
                own = next(parts_reached(points, cuts.get(size, []), 0, 0))[1]
                yield part.assign(size=size, part=own, asks=False)
                for other, losses in ((size, 1), (size + 1, 0)):
                    for places, reached in parts_reached(points, cuts.get(other, []), 1, losses):
                        yield part.iloc[places].assign(size=other, part=reached, asks=True)

    sent = saved(words.mapInPandas(send, "word string, n long, size int, part long, asks boolean"), "word-parts")
    lives = F.count(F.lit(1))
    crowded = sent.where("not asks").groupBy("size", "part").agg(F.least(lives, F.ceil(lives * F.col("size") / (4 * TREE))).cast("int").alias("side"))
    placed = sent.join(crowded, ["size", "part"])  # parts where no word lives have nothing to find
    own, every = F.pmod(F.xxhash64("word"), F.col("side")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("side") - 1))
    placed = placed.withColumn("other", every).withColumn("own", own)
    squares = placed.select("word", "n", "size", "part", "asks", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("row"), F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("column"))
    found = squares.groupBy("size", "part", "row", "column").applyInPandas(search, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends; every step so far is taken twice as far in each round."""
    ahead = saved(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        ahead = moved.drop("moved")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Group ``words`` (word, n) by their usual spelling.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.  The
    form of a word is its most frequent near word, the first by code points on ties, if that is
    at least ``times`` as frequent; its root is reached by following forms to the end.  A word
    that repeats counts with the sum of its rows; NULL words and NULL counts are left out.

    Returns (word, form, root, n, n_near, form_n) for every word; without a form, ``form`` and
    ``form_n`` are NULL and the root is the word itself.
    """
    known = words.where("word is not null and n is not null and word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    known = saved(known, "words")
    usual = F.col("form_n") >= F.col("n") * times
    near = saved(
        known.join(near_words(known), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
        ),
        "near-words",
    )
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
