"""Spelling variants against a direct comparison of all words."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from cadenza.llm import spelling

SCHEMA = "doc_id long, text string, word string, size int, part long"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(n: dict[str, int]) -> set[tuple]:
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v is not None and n[v] >= 2 * n[w] else None for w, v in best.items()}
    out = set()
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("tree", [spelling.TREE, 60])  # the small trees need upper levels, and squares for anagrams
def test_variants_equal_direct_comparison(spark, monkeypatch, tree):
    monkeypatch.setattr(spelling, "TREE", tree)
    rng = random.Random(4)
    words = {"".join(rng.choices("abcé", k=rng.randint(3, 7))) for _ in range(400)}
    words |= {"".join(p) for p in itertools.permutations("stones")} | {"x" * 40_000, "x" * 39_999 + "y", "ÿa", "á" + "a" * 9, "a"}
    n = {w: rng.choice([3, 3, 6, 12, 50, 200]) for w in words}
    rows = [(w, k) for w, k in n.items() if w != "a"] + [("a", n["a"] - 1), ("a", 1), (None, 5), ("", 5), ("nothing", None)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(4)).collect()
    assert len(found) == len(n)
    assert {tuple(r) for r in found} == plain_variants(n)


def test_counts_take_whole_texts(spark):
    texts = [None, "", "Été ÉTÉ, été: HOUSE-house house's ×÷ naïve", "house " * 200_000, "HOUSE_house9house", "日本house語", "Straße " * 3]
    rows = [(i, t, "clash", 1, 1) for i, t in enumerate(texts)] + [(None, "house", "", 0, 0)]
    found = spelling.word_counts(spark.createDataFrame(rows, SCHEMA), min_length=2)
    assert {tuple(r) for r in found.collect()} == {("house", 200_008), ("straße", 3)}


def test_empty_tables(spark):
    nothing = spelling.word_counts(spark.createDataFrame([], SCHEMA))
    assert spelling.spelling_variants(nothing).collect() == []


def test_runs_of_latin_letters():
    text = "Été, naïve-ly x1Ÿ ÿÀ\u0100b ß÷×"
    assert [run.decode() for run in spelling.find_runs(text.encode())] == re.findall("[A-Za-z\u00c0-\u00ff]+", text)
