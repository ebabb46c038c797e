"""Vector codes, hard negatives and exact copies, against brute force on small rows made up for the test."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import hard_negatives as H
from tidewatch.llm import vector_codes as V
from tidewatch.llm.exact_copies import exact_copies

ROWS = "vec_id long, embedding array<float>, label int"


def some_vectors(n, dims, seed, spread=1.0):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, spread) for _ in range(dims)] for _ in range(7)]
    rows = []
    for i in rng.sample(range(3 * n), n):
        c = rng.choice(centres)
        rows.append((i, [round(x + rng.gauss(0, 0.3), 2) for x in c], rng.choice([0, 1, 1, 1, 2, None])))
    rows += [(5000 + k, rows[0][1], rows[0][2]) for k in range(40)]  # a vector that is very common
    bad = [None, [], [1.0] * (dims - 1) + [None], [float("nan")] * dims, [float("inf")] * dims, [1.0] * (dims - 1), [1e30] * dims]
    return rows + [(6000 + k, v, 1) for k, v in enumerate(bad)]


def whole(vector, factor, dims):
    if vector is None or len(vector) != dims or any(x is None or not math.isfinite(x) or abs(x) > 1e6 for x in vector):
        return None
    return [math.floor(factor * x) for x in vector]


def as_float(spark, rows):
    df = spark.createDataFrame(rows, ROWS)
    return df, [(r.vec_id, r.embedding, r.label) for r in df.collect()]


@pytest.mark.parametrize("n,dims", [(600, 8), (90, 4)])
def test_vector_codes_equal_brute_force(spark, n, dims):
    df, rows = as_float(spark, some_vectors(n, dims, n))
    codes, books = V.compress_vectors(df.withColumn("code", F.lit("taken")))
    got = sorted((r.vec_id, tuple(r.code), r.error) for r in codes.collect())

    kept = sorted((i, whole(v, 1024, dims)) for i, v, _ in rows if whole(v, 1024, dims))
    width = dims // 4
    parts = [[(i, v[p * width:(p + 1) * width]) for i, v in kept] for p in range(4)]
    books_ = [[v for _, v in part[:256]] for part in parts]

    def nearest(book, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p in range(4):
            members = defaultdict(list)
            for _, v in parts[p]:
                members[nearest(books_[p], v)[1]].append(v)
            for k, vs in members.items():
                books_[p][k] = [sum(c) // len(vs) for c in zip(*vs)]
    assert [b.tolist() for b in books] == books_
    found = [[nearest(books_[p], v) for _, v in parts[p]] for p in range(4)]
    assert got == sorted((i, tuple(f[j][1] for f in found), sum(f[j][0] for f in found)) for j, (i, _) in enumerate(kept))


def test_vector_codes_of_an_empty_table(spark):
    codes, books = V.compress_vectors(spark.createDataFrame([(1, None, 1)], ROWS))
    assert codes.count() == 0 and books == []


@pytest.mark.parametrize("tree_size", [2048, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(H, "TREE_SIZE", tree_size)
    df, rows = as_float(spark, some_vectors(500, 6, 3))
    got = sorted(map(tuple, H.hard_negatives(df.withColumn("score", F.lit(0)), F.col("vec_id") % 20 == 0).collect()))
    kept = [(i, whole(v, 256, 6), label) for i, v, label in rows if whole(v, 256, 6) and label is not None]
    expected = []
    for a, va, la in kept:
        if a % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in kept if i != a)
        for s, p, _ in [r for r in scored if r[2] == la][:5]:
            inside = [r for r in scored if r[2] != la and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            expected += [(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(inside)]
    assert len(expected) > 100 and got == sorted(expected)


def test_hard_negatives_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, [1.0], 1), (None, [1.0], 1), (2, None, 1)], ROWS)
    assert H.hard_negatives(df, F.col("vec_id") % 50 == 0).count() == 0
    assert H.hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_exact_copies_equal_brute_force(spark):
    texts = ["a b", "a  b", "a\t\n b", " a b", "a b ", "", None, " ", " ", "A b", "é", "x" * 200_000, "x " * 100_000]
    rng = random.Random(1)
    rows = [(i, rng.choice(texts) if i % 3 else "very common") for i in rng.sample(range(9_000), 3_000)]
    rows += [(None, "a b"), (None, "only here"), (None, "only here"), (rows[0][0], rows[0][1]), (7_777_777, "once")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("first", F.lit(1))
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()].append(i)
    expected = []
    for digest, ids in groups.items():
        ids = sorted(ids, key=lambda i: (i is None, i or 0))
        expected += [(i, ids[0], len(ids), k == 0, digest) for k, i in enumerate(ids)]
    assert sorted(map(tuple, exact_copies(df).collect()), key=str) == sorted(expected, key=str)
    assert exact_copies(df.where("false")).count() == 0
