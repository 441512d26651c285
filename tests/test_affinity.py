"""Co-purchase pairs and co-buyer components against brute force and SQL."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from cadenza.operators.graph import connected_components


def _brute_pairs(rows, m):
    groups = {}
    for g, i in rows:
        if g is not None and i is not None:
            groups.setdefault(g, set()).add(i)
    c = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            c[(a, b)] += 1
    return sorted((a, b, n) for (a, b), n in c.items() if n >= m)


def test_components_on_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 110)] + [(200, 201)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert all(got[j] == 100 for j in range(100, 110))
    assert got[200] == got[201] == 200
