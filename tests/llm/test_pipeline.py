"""The corpus pipeline on a few made-up documents, benchmark items and labels."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from cadenza.llm import toxicity

NAMES = ("toxic", "toxicity", "n_removed", "row_key", "row", "rest", "kept")  # that the stages use themselves
DOCS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in NAMES)


def write_tables(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="cadenza-corpus-")
    full = [(i, t, "en", "web", len(t) if t is not None else None, *(f"{c} {i}" for c in NAMES)) for i, t in rows]
    spark.createDataFrame(full, DOCS).write.parquet(f"{folder}/documents.parquet")
    bench = [(1, "yes"), (2, BENCHMARK)] if rows else []
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int("vile" in (t or ""))) for i, t in rows if i is not None and i < 60]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


rng = random.Random(8)
WORDS = ["".join(rng.choices("abcdeinorst", k=rng.randint(3, 7))) for _ in range(500)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


BENCHMARK, COPY, LINE = prose(30), prose(80), prose(12)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, prose(40) + (" vile " * 4 if i % 3 == 0 else " yes")) for i in range(80)]
    rows += [(100, COPY), (101, COPY), (102, f"{prose(30)}\n{LINE}"), (103, f"{prose(30)}\n{LINE}"), (104, f"{prose(20)} {BENCHMARK}"), (105, None), (None, prose(50))]
    return write_tables(spark, rows)


def test_stages_do_their_work_and_keep_every_column(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        rows = docs.collect()
        assert docs.columns == list(given[0].asDict())
        for r in rows:
            assert all(r[c] == given[r.doc_id][c] for c in ("lang", "source", *NAMES)), name
            assert r.n_chars == (None if r.text is None else len(r.text))
    left = {r.doc_id: r.text for r in rows}
    clean = [i for i in range(80) if i % 3]
    assert sum(i in left for i in clean) >= 50  # of 53; "yes" is no evidence
    assert sum(i in left for i in range(0, 80, 3)) <= 2
    assert 100 in left or 101 in left
    assert left.get(101, "") == "" and 104 not in left and None in left
    assert LINE in left[102] and LINE not in left[103]


def test_contaminated_documents_are_left_out_without_moving_the_others(spark, tables, capsys):
    left = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with documents too large to broadcast
    try:
        left.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in capsys.readouterr().out
    assert 104 not in {r.doc_id for r in left.collect()}


def test_word_parts_in_slices():
    model = toxicity.ToxicityModel.new(buckets=100, size=2, filters=1, seed=1)
    words = [*WORDS, "", "a"]
    whole, sliced = model.parts(words), model.parts_of_many(words, at_once=7)
    assert all((getattr(whole, name) == getattr(sliced, name)).all() for name in ("rows", "shares", "begin", "size"))


def test_whole_run(spark, tables):
    coded = corpus_pipeline.run(spark, tables)
    assert coded.columns == ["doc_id", "ids", "n_pieces", "restored"]
    rows = coded.collect()
    assert len(rows) >= 50 and all(r.restored and r.n_pieces == len(r.ids) for r in rows)


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [])).collect() == []
