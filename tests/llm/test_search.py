"""Whitening, nearest vectors and lexical search against brute force, over odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from barflow.llm.lexical_search import best_in_shard, search
from barflow.llm.vector_search import nearest_vectors
from barflow.llm.whitening import whiten

ID = lambda i: (i is None, i or 0)
VECTORS = "vec_id long, embedding array<float>, label int, query_id long, rank int, x string, score double"


def terms(text):
    folded = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def ranked(docs, items, k):
    """Every document's score for every item, by the formula; made-up ids may repeat or be null."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, found in counts:
            damping = 10 + 90 * found.total() * n_docs // n_terms
            score = 0
            for t in wanted & found.keys():
                holding = sum(t in c for _, c in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1))) * (
                    10 ** 9 * found[t] // (1000 * found[t] + 8 * damping))
            if score > 0:
                scores.append((-score, ID(doc_id), doc_id))
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def test_search_ranks_as_brute_force(spark, docs, no_docs):
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    items = [(0, "the MIT License of a FOX"), (1, "word1 word2 one 日本語"), (1, "naïve dog"), (2, None), (3, "absent?"), (None, "one")]
    asked = spark.createDataFrame([(*i, "x", 1) for i in items], "item_id long, text string, doc_id string, rank int")
    for k in (1, 3, 50):
        assert sorted(map(tuple, search(docs, asked, k).collect()), key=str) == ranked(texts, items, k)
    assert search(no_docs, asked).count() == search(docs, asked.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_best_in_shard_equals_sorting_all(seed):
    random = np.random.default_rng(seed)
    n, k, scores, lists = int(random.integers(1, 900)), int(random.integers(1, 12)), None, []
    scores = np.zeros(n, np.int64)
    for _ in range(random.integers(0, 9)):
        docs = random.permutation(n)[:random.integers(0, n + 1)]
        gains = np.sort(random.integers(0, 4 if seed % 2 else 10 ** 6, len(docs)))[::-1]
        scores[docs] += gains
        lists.append((docs, gains))
    want = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] > 0]
    found, got = best_in_shard(lists, n, k)
    assert found.tolist() == want and got.tolist() == scores[want].tolist()


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in groups, with copies, odd rows and clashing columns."""
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 24))
    rows = [(i, (centres[i % 40] + 0.6 * random.standard_normal(24)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[7][1]) for i in range(400)] + [rows[5], rows[5]]
    rows += [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] + [1.0] * 23), (9300, [1.0, 2.0]), (9400, [1.0, 2.5]),
             (None, rows[3][1]), (9500, [None] + [1.0] * 23), (9600, [])]
    return spark.createDataFrame([(*r, 1, 0, 0, "x", 0.5) for r in rows], VECTORS).repartition(5).cache()


def test_nearest_vectors_are_found(vectors):
    rows = {(r.vec_id, tuple(r.embedding)) for r in vectors.collect() if r.vec_id is not None and r.embedding
            and None not in r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding)}
    queries = vectors.where("vec_id % 100 = 0 OR vec_id IS NULL")
    found = {}
    for r in nearest_vectors(vectors, queries, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = wanted = 0
    assert set(found) == {i for i, _ in rows if i % 100 == 0}
    for query, own in rows:
        if query % 100:
            continue
        apart = sorted((math.dist(v, own), i) for i, v in rows if i != query and len(v) == len(own))
        known = {i: d for d, i in apart}
        got = found[query]
        assert [rank for rank, _, _ in got] == list(range(1, min(10, len(apart)) + 1))
        assert all(math.isclose(score, known[i], abs_tol=1e-12) for _, i, score in got)
        assert [(s, i) for _, i, s in got] == sorted((s, i) for _, i, s in got)
        hits += len({i for _, i, _ in got} & {i for _, i in apart[:10]})
        wanted += min(10, len(apart))
    assert hits >= 0.97 * wanted
    assert [i for _, i, _ in found[3000]] == [7, *range(3001, 3010)]  # copies: the smallest ids
    assert nearest_vectors(vectors.limit(0), queries).count() == nearest_vectors(vectors, queries.limit(0)).count() == 0


def test_whitened_vectors_have_no_correlations(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and len(r.embedding) == 24
            and None not in r.embedding and np.isfinite(r.embedding).all()]
    steps = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    n, apart = len(rows), len(rows) * steps - steps.sum(0)
    done = whiten(vectors, components=8)
    got = done.rows.collect()
    assert done.n == n and done.identity_error < 1e-9
    assert sorted((str(r.vec_id), int(r.deviation)) for r in got) == sorted(
        (str(i), int(d)) for (i, _), d in zip(rows, (apart ** 2).sum(1)))
    variances, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert np.allclose(done.explained, variances[::-1][:8] / variances.sum())
    white = (apart / n) @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    by_id = {i: w for (i, _), w in zip(rows, white)}
    assert all(np.allclose(np.abs(r.whitened), np.abs(by_id[r.vec_id]), atol=1e-8) for r in got)


def test_whitening_without_variance(spark):
    made = lambda rows: whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=3)
    flat = made([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [6.0, 5.0])])
    assert all(r.whitened[0] is not None and r.whitened[1] is None for r in flat.rows.collect())
    assert np.allclose(flat.explained, [1, 0]) and flat.identity_error < 1e-9
    alone = made([(1, [1.0, 5.0])])
    assert [tuple(r) for r in alone.rows.collect()] == [(1, 0, [None, None])] and alone.explained == [0, 0]
    assert made([]).rows.count() == made([(1, None)]).n == 0
