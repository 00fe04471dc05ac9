"""Vector clusters, spelling variants and shingle near duplicates against plain statements of what they compute."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiaudit.llm import clusters, common, jobs, minhash, spelling

WORD = re.compile("[^\x20\x09-\x0D]+")


def _clusters(rows, k=16, rounds=3):
    """Plain assignment to the nearest centroid, and rounded-down means, in whole numbers."""
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]
    vectors = np.array([v for _, v in kept])
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if turn == rounds:
            return sorted(zip([i for i, _ in kept], nearest.tolist(), distance.min(axis=1).tolist())), centroids
        for c in set(nearest.tolist()):
            own = vectors[nearest == c]
            centroids[c] = [int(x) // len(own) for x in own.sum(axis=0)]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_clusters_of_stored_vectors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, centroids = _clusters([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()])
    rows = jobs.vector_clusters(spark, data_dir).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == expected
    inertia = Counter()
    for _, c, d in expected:
        inertia[c] += d
    for r in rows:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], inertia.total())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_odd_vectors(spark):
    good = [0.5] * 64
    rows = [(1, good, 7), (1, good, 7), (2, [float("nan")] + good[1:], 7), (3, None, 7), (4, good[1:], 7), (5, [None] + good[1:], 7),
            (None, [-0.5] * 64, 7), (6, [float("inf")] + good[1:], 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    made, centroids = clusters.centroid_clusters(frame, start)
    assert sorted(map(tuple, made.collect()), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)] and len(centroids) == 3
    assert clusters.cluster_report(made, centroids).count() == 3
    none, centroids = clusters.centroid_clusters(frame.limit(0), start)
    assert clusters.cluster_report(none, centroids).count() == 0


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(2)
    vectors, pivots = draw.integers(-40, 40, (3000, 64)), draw.integers(-40, 40, (16, 64))
    vectors[:1500] = pivots[draw.integers(0, 16, 1500)] + draw.integers(-3, 4, (1500, 64))
    centroids = pivots + draw.integers(-2, 3, pivots.shape)
    to_pivots = np.sqrt(clusters.squared_distances(vectors, pivots)).astype(np.float32)
    exact = clusters.squared_distances(vectors, centroids)
    assert (clusters.lower_bounds(to_pivots, centroids, pivots) ** 2 <= exact).all()
    number, distance, computed = clusters.nearest(vectors, to_pivots, centroids, pivots)
    assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert computed < 0.6 * exact.size
    near = slice(0, 1500)
    assert clusters.nearest(vectors[near], to_pivots[near], centroids, pivots)[2] < 0.1 * exact[near].size


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_edit_rows_over_sorted_lists():
    draw = random.Random(4)
    lists = [sorted({"".join(draw.choices("abé", k=draw.randint(0, 7))) for _ in range(n)}) for n in (1, 2, 60, 90)]
    words, numbers = sum(lists, []), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    a, b = spelling.one_edit_apart(words, numbers)
    expected = {(i, j) for i in range(len(words)) for j in range(len(words))
                if numbers[i] == numbers[j] and _one_edit(words[i], words[j])}
    assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected


def _spelling(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    near = defaultdict(list)
    for a in words:
        for b in words:
            if abs(len(a) - len(b)) < 2 and _one_edit(a, b):
                near[a].append(b)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o))
        if words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


@pytest.mark.parametrize("part", [20_000, 7])
def test_spelling_forms(spark, stored_documents, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    draw = random.Random(8)
    # Made up for the test: words with misspellings, and misspellings of these.
    base = ["".join(draw.choices("abcdeéÉX", k=draw.randint(6, 9))) for _ in range(40)]
    texts = [" ".join(w for w in base for _ in range(150))]
    for n in (25, 5):
        base = [w[:i] + draw.choice(["", "z", w[i] + "y"]) + w[i + 1:] for w in base for i in [draw.randrange(len(w))]]
        texts.append("-".join(w for w in base for _ in range(n)))
    texts += [None, "", "x" * 3000 + " " + "x" * 3001] * 5 + [r.text for r in stored_documents.limit(60).collect()]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    made = spelling.spelling_forms(docs)
    assert made.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, made.collect()), key=lambda r: r[0]) == _spelling(texts)
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def _near_duplicates(rows):
    sets = [_shingles(r.text) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    shared = Counter((a, b) for h in holders.values() for k, a in enumerate(h) for b in h[k + 1:])
    for (a, b), n in shared.items():
        if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n):
            parent[root(a)] = root(b)
    first = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            first[root(i)] = min(first.get(root(i), r.doc_id), r.doc_id)
    return [(r.doc_id, len(s), first.get(root(i)), r.doc_id == first.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("parts", [None, (5, 400)])
def test_near_duplicates(spark, odd_documents, stored_documents, monkeypatch, parts):
    if parts:
        monkeypatch.setattr(minhash, "LIST_PART", parts[0])
        monkeypatch.setattr(minhash, "SET_PART", parts[1])
    # Made up for the test: copies of one text with some words changed.
    draw = random.Random(6)
    words = [f"w{i}" for i in range(120)]
    copies = [(5000 + i, " ".join(draw.choice("xyz") if draw.random() < p else w for w in words)) for i in range(60) for p in [i / 1500]]
    columns = ["doc_id", "text"]
    docs = (odd_documents.select(columns).union(stored_documents.select(columns))
            .union(spark.createDataFrame(copies + [(None, "no id here at all"), (None, "x y")], "doc_id long, text string")))
    made = minhash.near_duplicates(docs.withColumn("node", F.lit("clash"))).collect()
    assert sorted(map(tuple, made), key=str) == sorted(_near_duplicates(docs.collect()), key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_groups_are_dealt_whole(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("key")).union(spark.createDataFrame([(1, 9), (2, 9)], "id long, key long"))
    dealt = common.dealt_groups(rows, "key", "id", 100).toPandas()
    assert dealt.place.value_counts().max() < 250
    together = {frozenset(p) for _, ids in dealt[dealt.key == 1].groupby("place").id for p in ((a, b) for a in ids for b in ids if a < b)}
    assert len(together) == 333 * 332 // 2
    assert dealt[dealt.key == 9].place.nunique() == 1
