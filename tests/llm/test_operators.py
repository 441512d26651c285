"""Corpus operators against plain definitions, on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from cadenza.llm import decontamination, exact_dedup, line_dedup, packed_ids, sentencepieces, simhash, substring_dedup, token_counts, toxicity, warc

SCHEMA = "doc_id long, text string, line string, _share int, lang string"
rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


PASSAGE = prose(60)
LINE = prose(15)
TEXTS = [
    None, "", " ", "\n\n", "Été ＡB <|endoftext|> 'S 12", PASSAGE, PASSAGE.upper(), PASSAGE, PASSAGE.replace(" ", "  "),
    "x " + PASSAGE + " y", LINE, LINE.replace(LINE.split()[7], "other"), LINE + " more", f"{prose(9)}\n{LINE}\n{prose(12)}",
    "a" * 5000, "ab " * 1500, prose(6000), *[prose(40) for _ in range(20)], *[PASSAGE + f" {i} " + prose(3) for i in range(30)],
    *[(prose(40)[: period - 1] + "\n") * 6 for period in (76, 77, 78)],
    *["\n".join(" ".join(rng.choices(["northern", "southern", "river"], k=rng.randint(4, 9))) for _ in range(3)) for _ in range(20)],
    "Read on\r\n\r\nbelow\r\n\r\n", "Read on\r\n\r\nabove\r\n",
]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(None, PASSAGE), (3, "\n\n")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1, "en") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_keep_the_largest_id(docs, empty):
    ids = {}
    for i, t in ROWS:
        ids.setdefault(fold(t), []).append(i)
    want = sorted(str((i, max((x for x in ids[fold(t)] if x is not None), default=None), len(ids[fold(t)]))) for i, t in ROWS)
    for bits in (2**28, 2**15):
        got = exact_dedup.exact_duplicates(docs, max_bits=bits).collect()
        assert sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in got) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_token_counts_match_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for _, t in ROWS)
    assert sorted((r.n_bytes, r.n_tokens) for r in token_counts.with_token_counts(docs, path).collect()) == want
    assert token_counts.with_token_counts(empty, path).count() == 0


def test_pieces_match_the_library_and_decode(docs, empty):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentencepieces.with_pieces(docs, path).collect()
    assert all(r.restored for r in got)
    assert sorted(r.ids for r in got) == sorted(library.encode(t or "") for _, t in ROWS)
    assert sentencepieces.with_pieces(empty, path).count() == 0


def test_unigram_pieces_have_the_best_summed_score():
    pieces = [""] * 259 + ["▁", "a", "b", "ab", "▁ab", "ba"]
    model = sentencepieces.PieceModel(pieces, [0.0] * 259 + [-3.0, -2.0, -2.0, -3.0, -5.5, -1.0], 3, unigram=True)
    codec = sentencepieces.PieceCodec(model)
    assert [pieces[i] for i in codec.encode("abab")] == ["▁", "a", "ba", "b"]


def test_packed_ids_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = sorted(packed_ids.read_packed(*packed_ids.write_packed(docs, path, end_id=1)).collect(), key=lambda r: r.start)
    assert [-1 if r.doc_id is None else r.doc_id for r in got] == sorted(-1 if i is None else i for i, _ in ROWS)
    start = 0
    texts = {i: t or "" for i, t in ROWS}
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert r.start == start
        start += r.n_tokens
    assert packed_ids.read_packed(*packed_ids.write_packed(empty, path, end_id=1)).count() == 0


def test_id_encoder_equals_the_library_on_odd_text():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = packed_ids.IdEncoder(f.read())
    pieces = ["<|endoftext|>", "'s", "N'T", "e\u0301", *"aAbItT 12.,\n\t\x00\x1c\x7f\x85\xa0\u2028ΣσςİßéÉ한中д😀½²"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert encoder.encode(text) == packed_ids.serialized(library.encode(text, add_special_tokens=False).ids), repr(text)


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, empty):
    prints = [fingerprint(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(i for (i, _), x in zip(ROWS, group) if x == g and i is not None) for g in set(group)}
    want = sorted(str((i, f"{p:016x}", first[g])) for (i, _), p, g in zip(ROWS, prints, group))
    assert sorted(str(tuple(r)) for r in simhash.near_duplicates(docs).collect()) == want
    assert simhash.near_duplicates(empty).count() == 0


def test_pivots_lose_no_link():
    base = rng.getrandbits(64)
    prints = [base] + [base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 9))) for _ in range(400)]
    signed = np.array(sorted(set(prints)), np.uint64).view(np.int64)
    roots = {int(x): int(x) for x in signed} | dict(simhash.linked_groups(signed, 3))
    for a in signed.tolist():
        for b in signed.tolist():
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                assert roots[a] == roots[b]


def test_lines_match_brute_force(docs, empty):
    seen, want = [], {}
    for i, t in sorted((i, t) for i, t in dict(ROWS).items() if i is not None):
        left, own = [], []
        for text in [] if t is None else t.split("\n"):
            words = text.split()
            near = lambda v: len(words) >= 5 and len(v.split()) >= 5 and line_dedup.one_edit_apart(words, v.split())
            if text in ("", "\r") or not any(text == v or near(v) for v in seen + own):
                left.append(text)
            if text not in ("", "\r"):
                own.append(text)
        seen += own
        want[i] = None if t is None else "\n".join(left)
    got = line_dedup.without_repeated_lines(docs, keep_columns=True)
    assert got.columns == ["doc_id", "text", "n_removed", "line", "_share", "lang"]
    assert {r.doc_id: r.text for r in got.collect()} == want | {None: PASSAGE}
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_removed_bytes_match_brute_force(docs, empty):
    seen, want = set(), {None: (0, 0, PASSAGE.encode())}
    for i, t in sorted((i, t or "") for i, t in dict(ROWS).items() if i is not None):
        data, until, gone = t.encode(), 0, []
        for k in range(len(data)):
            window = data[k : k + 100]
            if len(window) == 100:
                until = k + 100 if window in seen else until
                seen.add(window)
            gone.append(k < until)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        want[i] = (sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    for bucket in (2000, 10):
        got = substring_dedup.without_earlier_strings(docs, bits=2**18, bucket=bucket).collect()
        assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert substring_dedup.without_earlier_strings(empty, bits=2**18).count() == 0


def test_passages_are_found_despite_substitutions(spark, empty):
    item = prose(30).split()
    changed = [w if i % 9 else "zzz" for i, w in enumerate(item)]
    texts = [" ".join(item), prose(40) + " " + " ".join(changed).upper() + ". " + prose(9), " ".join(item[:8]) + " " + prose(50), prose(200), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, "too short"), (10, None)], "item_id long, text string")
    got = decontamination.contaminated_passages(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.doc_start) for r in got) == [(0, 7, 0), (1, 7, 40)]
    assert decontamination.contaminated_passages(empty, bench).count() == 0


def test_passages_are_found_wherever_a_fifth_of_the_words_differs(spark):
    def replaced(item, places):
        return " ".join("zzz" if i in places else w for i, w in enumerate(item))

    long, short = prose(40).split(), prose(13).split()
    texts = [replaced(long, range(k, 40, 5)) for k in range(5)]
    texts += [replaced(short, pair) for pair in itertools.combinations(range(13), 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # In a window of 13 words, every fifth replaced leaves ten or eleven equal.
    bench = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    got = decontamination.contaminated_passages(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, 1 if i < 5 else 2) for i in range(len(texts))]


def test_short_items_are_found(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    texts, want = [], []
    for n, item in items.items():
        for places in itertools.combinations(range(n), n // 5):
            want.append((len(texts), n))
            texts.append("before " + " ".join("zzz" if i in places else w for i, w in enumerate(item)) + " after")
        texts.append(" ".join(["zzz"] * (n // 5 + 1) + item[n // 5 + 1 :]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated_passages(docs, bench).collect()) == want


def test_pipeline_drops_rows_with_missing_or_repeated_ids(spark, tmp_path):
    copy, leak, other = prose(60), prose(30), prose(60)
    rows = [(None, copy), (5, copy), (5, copy), (4, copy), (7, other), (None, leak), (7, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left)) == sorted([(4, copy), (7, other), (7, leak)])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, left)) == sorted(map(str, docs.collect()[:5]))


def test_classifier_learns_stems_it_has_seen():
    """The insults are invented words."""
    bad = lambda: f" grumbo{rng.choice(['x', 'la', 'ten'])} "
    texts = [prose(60) + (bad() + prose(20) + bad() if i % 2 else " ") + prose(20) for i in range(400)]
    model = toxicity.train(texts[:300], [i % 2 for i in range(300)], steps=400)
    scores = toxicity.Scorer(model).score(texts[300:] + ["", "!"])
    right = (scores[:100] >= 0.7) == (np.arange(100) % 2 == 1)
    assert right.mean() >= 0.95 and np.isfinite(scores).all()


def test_classifier_tells_words_apart_by_their_late_letters():
    """The words and the run of characters are invented."""
    for good, bad in (("grumbolante", "grumbolissk"), ("山川日月木火土金", "山川日月木火土凶")):
        texts = [f"{prose(20)} {bad if i % 2 else good} {prose(20)}" for i in range(400)]
        model = toxicity.train(texts[:300], [i % 2 for i in range(300)], steps=400)
        right = (toxicity.Scorer(model).score(texts[300:]) >= 0.7) == (np.arange(100) % 2 == 1)
        assert right.mean() >= 0.95


def test_thresholds_count_all_labelled_documents_left_out_of_training(spark):
    """4000 clean documents score 0.62 in one of 100 cases; 50 toxic ones, of two languages, score 0.9."""
    rows = [(i, "en", 0.62 if i % 100 == 0 else 0.1, 0) for i in range(4000)]
    rows += [(i, "en" if i % 2 else "fr", 0.9, 1) for i in range(4000, 4050)]
    scored = spark.createDataFrame(rows, "doc_id long, lang string, toxicity double, toxic int")
    labels = scored.select("doc_id", "toxic")
    assert toxicity.calibrate(scored.drop("toxic"), labels, {0: 0.0, 1: 0.0}) == {"en": 0.65, "fr": 0.5}
    # All but a few clean documents were trained on: those left stand for the others.
    assert toxicity.calibrate(scored.drop("toxic"), labels, {0: 0.9, 1: 0.0})["en"] == 0.65


def test_scores_without_usable_labels(docs, empty):
    labels = docs.sparkSession.createDataFrame([(1, None), (1, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert toxicity.with_scores(docs, model).where("toxic").count() == 0
    assert toxicity.with_scores(empty, model).count() == 0


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "<p>" + "é" * 600
    rows = [(1, "u", page), (2, "u\r\nX: y", page), (3, None, page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", page), (7, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    crawled, normal = (f"file://{tmp_path}/{name}" for name in ("crawled", "normal"))
    index = warc.normalise_archives(warc.write_archives(pages, crawled), crawled, normal)
    got = {r.page_id: r for r in warc.read_records(index, normal).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        r, payload = got["" if page_id is None else str(page_id)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        again = page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", "3") if again else ("response", None))
        assert r.payload is None if again else bytes(r.payload) == payload
