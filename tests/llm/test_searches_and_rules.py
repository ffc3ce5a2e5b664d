"""Hard negatives, lexical search and quality rules against plain Python versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from teamsheet.llm import hard_negatives, lexical_search, quality_rules

VECTORS = "vec_id long, embedding array<double>, label int, score string"


def _hard_negatives_by_hand(rows, positives=5, negatives=5):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(ids[a], ids[p], k, ids[n], score[p], score[n]) for k, n in enumerate(fits[:negatives], 1)]
    return sorted(tuple(map(int, r)) for r in out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 40)
    rng = np.random.default_rng(4)
    near = rng.normal(size=(6, 12))[rng.integers(0, 6, 600)] + rng.normal(size=(600, 12)) * 0.3
    vectors = np.vstack([near * rng.choice([0.1, 1, 3], (600, 1)), np.ones((80, 12)), np.zeros((20, 12)), -np.ones((3, 12))])
    good = [(i, v.tolist(), int(rng.integers(0, 4)), "own") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [1.0] * 12, None), (None, [1.0] * 12, 1), (1020, [float("nan")] * 12, 1), (1030, [None] * 12, 1),
           (1040, [float("inf")] + [1.0] * 11, 1), (1050, [1.0], 1), (1060, [], 1), (1070, [1e300] * 12, 1)]
    rows = spark.createDataFrame(good + [(*r, None) for r in odd], VECTORS)
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _hard_negatives_by_hand(good)
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).columns == got.columns
    assert hard_negatives.hard_negatives(rows, F.lit(False)).count() == 0


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked_by_hand(docs, items, k=10):
    counted = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, words = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            size = 25 + 75 * sum(c.values()) * n // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in _terms(text) if c[t]
            )
            scores += [(-score, i)] if score and i is not None else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranked_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", 32)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 600)
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Été", "a1", "B_c", "x-y"]) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.7)) % 500}"
    text = lambda most: " ".join(word() for _ in range(rng.randrange(1, most)))
    docs = [(i, text(90)) for i in range(400)] + [(400 + i, "the same old text") for i in range(15)]
    docs += [(500, None), (501, ""), (502, " -_- "), (503, "The " * 40_000 + "w1"), (None, "w1 w2 w3"), (3, "w1 w1 w2")]
    items = [(f"i{i}", text(40)) for i in range(30)] + [("none", None), ("blank", "?!"), ("same", "old the same OLD"), (None, "w1 w2"), ("unknown", "zzz")]
    frames = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"), spark.createDataFrame(items + items[:3], "item_id string, text string")
    got = lexical_search.ranked_documents(*frames)
    assert sorted(map(tuple, got.collect()), key=str) == _ranked_by_hand(docs, items)
    shared = spark.createDataFrame([("x", "w1"), ("x", "w2 w1")], frames[1].schema)
    assert [r.score for r in lexical_search.ranked_documents(frames[0], shared).orderBy("rank").collect()] == [r[3] for r in sorted(_ranked_by_hand(docs, [("x", "w1 w2 w1")]), key=lambda r: r[1])]
    assert lexical_search.ranked_documents(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.ranked_documents(frames[0], frames[1].limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def _measures_by_hand(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_equal_plain_python(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["ab", "é", "😀", "#", "|", " ", " ", "\n", "\t", " ", "c."]) for _ in range(rng.randrange(300))) for _ in range(150)]
    texts += [None, "", " \n ", "a", "a b", "a b c", "a a a a", "x y z x y z", "one\none\n\n\none ", "w " * 30_000, " ".join(map(str, range(30_000)))]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "a", "own")], "doc_id long, text string, votes string")
    judged = quality_rules.judged_texts(rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: r for r in judged.collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        want = _measures_by_hand(text)
        assert tuple(got[i][n] for n in names) == want
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert 0 <= got[i].probability <= 1 and got[i].kept == (not got[i].base_failed and got[i].probability >= 0.5)
    assert quality_rules.judged_texts(rows.limit(0)).count() == 0


def test_estimate_finds_how_often_rules_are_right():
    rng = random.Random(7)
    right = [(0.97, 0.8), (0.99, 0.6), (0.95, 0.7), (0.9, 0.9)]
    votes, good = Counter(), Counter()
    for _ in range(20_000):
        kind = quality_rules.GOOD if rng.random() < 0.8 else quality_rules.POOR
        cast = "".join("1" if rng.random() < 0.2 else str(kind if rng.random() < r[kind == quality_rules.POOR] else 2 - kind) for r in right)
        votes[cast] += 1
        good[cast] += kind == quality_rules.GOOD
    model = quality_rules.estimated(votes, len(right))
    assert abs(model.good - 0.8) < 0.05
    for found, (on_good, on_poor) in zip(model.right, right):
        assert abs(found[quality_rules.GOOD] - on_good) < 0.05 and abs(found[quality_rules.POOR] - on_poor) < 0.15
    missed = sum(n - good[v] if model.log_odds(v) > 0 else good[v] for v, n in votes.items())
    missed_if_all_must_pass = sum(good[v] if "2" in v else n - good[v] for v, n in votes.items())
    assert missed < 0.5 * missed_if_all_must_pass
