"""Lexical search, near copies of vectors and hard negatives against brute force, on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import hard_negatives, lexical_search, vector_copies
from recordflow.llm.texts import hash_ranges

VECTORS = "vec_id long, embedding array<double>, label int, row string, block int"  # with column names that the operators use themselves
ODD = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0], [1.0, 2.0], [1e200] * 12, [1e200] * 12]


def as_rows(vectors, labels):
    return [(k, None if v is None else [None if x is None else float(x) for x in v], label, "x", k) for k, (v, label) in enumerate(zip(vectors, labels))]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, groups of near copies of which one is large, and odd ones."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 12))
    copies = [base[k] + 0.12 * rng.normal(size=12) for k in range(200) for _ in range(2)]
    hot = [base[0] + 0.02 * rng.normal(size=12) for _ in range(900)]
    found = [*base, *copies, *hot, *ODD]
    labels = [int(x) for x in rng.integers(0, 3, len(base))]
    labels += [labels[k] for k in range(200) for _ in range(2)] + [labels[0]] * len(hot) + [1] * len(ODD)
    labels[5] = None
    return found, labels


def test_near_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_copies, "BLOCK_ROWS", 100)  # many cells and blocks
    rows, labels = vectors
    usable = [k for k, v in enumerate(rows) if labels[k] is not None and v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, component = [0] * len(rows), list(range(len(rows)))
    for size in (2, 12):
        own = [k for k in usable if len(rows[k]) == size]
        unit = np.array([np.array(rows[k], float) / max(np.abs(rows[k])) for k in own])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        mark = np.array([labels[k] for k in own])
        near = (unit @ unit.T >= vector_copies.SIMILAR) & (mark[:, None] == mark)
        np.fill_diagonal(near, False)
        lowest = np.arange(len(own))
        for _ in own:
            new = np.minimum(lowest, np.where(near, lowest, len(own)).min(axis=1))
            if (new == lowest).all():
                break
            lowest = new
        for i, k in enumerate(own):
            links[k], component[k] = int(near[i].sum()), own[lowest[i]]
    got = vector_copies.near_vectors(spark.createDataFrame(as_rows(rows, labels), VECTORS)).collect()
    want = {k: (links[k], component[k], component[k] == k) for k in range(len(rows))}
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got}
    assert len(got) == len(rows)
    assert sum(found[k][0] for k in found) >= 0.99 * sum(links) and all(found[k][0] <= links[k] for k in found)
    assert sum(found[k] == want[k] for k in found) >= 0.99 * len(rows)


def test_border_is_exact_in_few_dimensions():
    assert vector_copies.border(8) == pytest.approx(math.sqrt(1 - vector_copies.SIMILAR**2))
    assert vector_copies.border(64) < vector_copies.border(16)


def negatives(rows, labels, anchors):
    """(anchor, positive, rank, negative, scores) by sorting all vectors for each anchor."""
    known = [k for k, v in enumerate(rows) if labels[k] is not None and v is not None and len(v) and all(x is not None and abs(x) < 1e5 for x in v)]
    scaled, found = {k: [math.floor(256 * x) for x in rows[k]] for k in known}, []
    for a in anchors:
        if a not in scaled:
            continue
        score = {k: sum(map(int.__mul__, scaled[a], scaled[k])) for k in known if len(rows[k]) == len(rows[a])}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            hard = [k for k in order if labels[k] != labels[a] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            found += [(a, p, rank, k, score[p], score[k]) for rank, k in enumerate(hard[:5], 1)]
    return sorted(found)


def test_hard_negatives(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 500)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rows, labels = list(vectors[0]), vectors[1]
    rows[70:90] = [np.ones(12)] * 20  # ties
    frame = spark.createDataFrame(as_rows(rows, labels), VECTORS)
    want = negatives(rows, labels, range(0, len(rows), 10))
    assert len(want) > 300
    assert sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect())) == want
    assert sorted(map(tuple, hard_negatives.mine(frame.union(frame), F.col("vec_id") % 10 == 0).collect())) == want


def test_large_scores_are_exact():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-(2**25), 2**25, (3, 60)).astype(float) for _ in range(2))
    assert hard_negatives.scores(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    odd = spark.createDataFrame(as_rows(ODD[:5], [1] * 5), VECTORS)
    assert vector_copies.near_vectors(empty).count() == 0
    assert {(r["n_links"], r["kept"]) for r in vector_copies.near_vectors(odd).collect()} == {(0, True)}
    assert hard_negatives.mine(empty, F.lit(True)).count() == hard_negatives.mine(odd, F.lit(False)).count() == 0


def ranked(docs, queries):
    """(query, rank, document, score) by scoring every document for every query."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: Counter(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", (text or "").translate(lower)))
    own = {k: terms(t) for k, t in docs if k is not None}
    holders, count = Counter(t for c in own.values() for t in c), sum(1 for c in own.values() if c)
    length, found = sum(sum(c.values()) for c in own.values()), []
    for query, text in queries:
        scores = []
        for k, c in own.items():
            norm = 75 + (25 * sum(c.values()) * count) // length
            weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) for t in c}
            score = sum(n * weight[t] * ((10**9 * c[t]) // (1000 * c[t] + 12 * norm)) for t, n in terms(text).items() if t in c)
            scores += [(-score, k)] * (score > 0)
        found += [(query, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:20], 1)]
    return sorted(found)


def test_best_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "NODE_VALUES", 4000)  # many small trees
    monkeypatch.setattr(lexical_search, "QUERIES", 10)  # and several passes
    rng = np.random.default_rng(9)
    said = [" ".join(f"W{int(x)}" for x in rng.zipf(1.3, n) % 300) for n in rng.integers(1, 60, 700)]
    docs = list(enumerate([*said, said[3], said[3], None, "", "--- !", "é à　ü 漢字 😀", "w1 " * 5000, "x" * 3000]))
    queries = [(f"q{k}", text) for k, text in enumerate([*said[:25], None, "", "漢字-w7", "unheard", "X" * 3000, "w2 w2 w2 w9"])]
    frame = spark.createDataFrame([(k, t, "x", k) for k, t in docs] + [(None, "w1", "x", 0)], "doc_id long, text string, terms string, id int")
    asked = spark.createDataFrame(queries + [queries[0], (None, "w1")], "item_id string, text string")
    got = lexical_search.best_documents(frame, asked)
    assert sorted(map(tuple, got.collect())) == ranked(docs, queries)
    assert lexical_search.best_documents(frame.limit(0), asked).count() == lexical_search.best_documents(frame, asked.limit(0)).count() == 0


def test_long_words_differ():
    """Two words whose sums of powers are equal modulo 2^64, whatever the power and the letters' numbers."""
    pattern = [bin(k).count("1") % 2 for k in range(4096)]
    one, two = ("".join("ab"[bit ^ flip] for bit in pattern).encode() for flip in (0, 1))
    data = np.frombuffer(one + two, np.uint8)
    found = hash_ranges(data, np.array([0, 4096]), np.array([4096, 8192]))
    assert found[0] != found[1]
