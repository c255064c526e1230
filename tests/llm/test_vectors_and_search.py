"""Centroid clustering and ranked search against plain loops, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from motorshed.llm import queries
from motorshed.llm.centroids import cluster_vectors, nearest, walsh_hadamard
from motorshed.llm.ranked_search import Queries, best_documents, search


def plain_clusters(rows):
    """Clusters by the definition: (id, cluster, distance) and the centroids."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in named[:16]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    closest = lambda v: min(range(len(centroids)), key=lambda k: (distance(v, centroids[k]), k))
    for _ in range(3):
        groups = {}
        for _, v in kept:
            groups.setdefault(closest(v), []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c for k, c in enumerate(centroids)]
    return [(i, closest(v), distance(v, centroids[closest(v)])) for i, v in kept], centroids


@pytest.fixture(scope="module")
def vectors():
    chosen = random.Random(3)
    middles = [[chosen.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + chosen.gauss(0, 0.2))) for x in chosen.choice(middles)]) for i in range(300)]
    same = rows[7][1]
    odd = [(400, None), (401, []), (402, same[:63]), (403, [None, *same[1:]]), (404, [math.nan, *same[1:]]), (405, [math.inf, *same[1:]]), (None, same)]
    return [*rows, rows[5], (500, same), (501, same), *odd]


def test_clusters_equal_plain_loops(spark, vectors, tmp_path):
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in vectors], "vec_id long, embedding array<float>, id int, cluster int")
    expected, centroids = plain_clusters(vectors)
    found, last = cluster_vectors(table)
    by_text = lambda rows: sorted(map(str, rows))
    assert by_text(map(tuple, found.collect())) == by_text(expected) and last.tolist() == centroids
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    inside = lambda k: sum(d for _, c, d in expected if c == k)
    whole = sum(d for _, _, d in expected)
    assert by_text(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect())) == by_text((i, k, d, inside(k), whole, digest(k)) for i, k, d in expected)


def test_few_and_no_vectors(spark, vectors):
    table = spark.createDataFrame(vectors[:3], "vec_id long, embedding array<double>")
    assert sorted(r.distance for r in cluster_vectors(table)[0].collect()) == [0, 0, 0]
    assert cluster_vectors(table.limit(0))[0].isEmpty()
    with pytest.raises(Exception, match="would not fit"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], table.schema))


def test_coarse_coefficients_come_first_and_distances_are_kept():
    rows = np.random.default_rng(1).integers(-1000, 1000, (40, 64))
    there = walsh_hadamard(rows)
    assert (np.abs(there[:, 1]) == np.abs(rows[:, :32].sum(axis=1) - rows[:, 32:].sum(axis=1))).all()
    assert (((there[:20] - there[20:]) ** 2).sum(axis=1) == 64 * ((rows[:20] - rows[20:]) ** 2).sum(axis=1)).all()
    assert nearest(there[:5], np.concatenate([there[3:5], there[3:5]]))[0][3:].tolist() == [0, 1]


def plain_ranking(documents, items):
    terms = lambda t: [x.translate({k: k + 32 for k in range(65, 91)}) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    texts = [(i, Counter(terms(t))) for i, t in documents]
    n, length = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    having = Counter(w for _, c in texts for w in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in texts:
            m = 25 + 75 * c.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text) if c[w])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:10], start=1)]
    return out


def test_ranking_equals_plain_scores(spark, tmp_path):
    chosen = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "abcdefghijklmno" for b in ("", "é", "9", "xyz")]
    text = lambda most: " ".join(chosen.choices(vocabulary, k=chosen.randint(1, most))).title()
    documents = [(i, text(60)) for i in range(400)]
    documents += [(1000, None), (1001, ""), (1002, "..."), (None, text(9)), documents[3], (2000, documents[5][1]), (1999, documents[5][1])]
    items = [(k, text(12)) for k in range(70)] + [(70, None), (71, "unknown"), (72, "")]
    items += [items[4], (5, "A a a, b!")]
    corpus = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(plain_ranking(documents, items))
    for block in (1000, 30):
        assert sorted(map(tuple, best_documents(corpus, benchmark, block=block).collect())) == expected
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(map(tuple, queries.benchmark_search(spark, str(tmp_path)).collect())) == expected
    assert best_documents(corpus, benchmark.limit(0)).isEmpty() and best_documents(corpus.limit(0), benchmark).isEmpty()


def test_bounds_spare_documents():
    chosen = np.random.default_rng(5)
    vectors = np.where(chosen.random((4000, 300)) < 0.02, chosen.integers(1, 1000, (4000, 300)), 0).astype(float)
    wanted = Queries(np.where(chosen.random((64, 300)) < 0.01, 5.0, 0.0), 10)
    assert search(wanted, vectors, np.arange(4000)) < 0.7 * 64 * 4000
