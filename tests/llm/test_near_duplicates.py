import itertools
import random

import numpy as np
import pytest

from tidewatch.llm import ngram_join
from tidewatch.llm.components import connected_components
from tidewatch.llm.hashing import shingle_set
from tidewatch.llm.ngram_join import near_duplicate_groups, parity_sketch, signatures, wide_sketches


def shingles(text):
    """The same sets, from plain Python."""
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with 0 to 6 replaced words, a shared passage, short, blank and odd ones."""
    draw = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts = []
    for _ in range(6):
        base = draw.choices(vocabulary, k=draw.choice([12, 60, 150, 400]))
        texts += [edited(draw, base, k % 7) for k in range(14)]
    long = draw.choices(vocabulary, k=2100)
    texts += [edited(draw, long[30 * k:], 12 * k) for k in range(8)]
    texts += [passage + " " + " ".join(draw.choices(vocabulary, k=draw.choice([5, 30, 200]))) for _ in range(25)]
    texts += [None, "", "  \t\n", "one", "ONE", "one two", "one two three four five", "One two\tthree four FIVE", "É é", "é é", "x " * 5000]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == expected_groups(rows)


@pytest.mark.parametrize("long_set", [20, 100, 2048])
@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_similar_sets_share_a_signature_whatever_is_frequent(rows, monkeypatch, share, long_set):
    monkeypatch.setattr(ngram_join, "LONG_SET", long_set)
    sets = [shingle_set(t) for _, t in rows]
    everything = np.unique(np.concatenate(sets))
    frequent = np.sort(np.random.default_rng(1).choice(everything, int(share * len(everything)), replace=False))
    signed = [set(signatures(s, frequent).tolist()) for s in sets]
    similar = 0
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[a], sets[b]))
        union = len(sets[a]) + len(sets[b]) - shared
        if shared and 100 * shared >= 80 * union and shared < union:
            similar += 1
            assert signed[a] & signed[b]
    assert similar > 20


def test_long_sets_meet_when_similar_and_not_for_a_shared_passage():
    draw = np.random.default_rng(7)
    passage = draw.integers(0, 2**64, 60, dtype=np.uint64)
    none = np.empty(0, np.uint64)
    for size in (1700, 2048, 2049, 2600, 9000):
        base = draw.integers(0, 2**64, size, dtype=np.uint64)
        for kept in (0.8, 0.9, 0.999):  # a subset with exactly that similarity, and a set with as many members replaced
            subset = np.sort(base[: -(-int(size * kept * 1000) // 1000) + 1])
            swapped = size - int(size * (1 - kept) / (1 + kept))
            other = np.sort(np.concatenate((base[:swapped], draw.integers(0, 2**64, size - swapped, dtype=np.uint64))))
            for near in (subset, other):
                assert np.intersect1d(signatures(np.sort(base), none), signatures(near, none)).size
    long = [set(signatures(np.sort(np.append(passage, draw.integers(0, 2**64, 4000, dtype=np.uint64))), none).tolist())
            for _ in range(40)]
    assert sum(bool(a & b) for a, b in itertools.combinations(long, 2)) < 10


def test_parity_bits_never_differ_more_than_the_sets(rows):
    sets = [shingle_set(t) for _, t in rows if t and t.strip()][:40]
    for a, b in itertools.combinations(sets, 2):
        differing = len(np.setxor1d(a, b))
        bits = np.unpackbits((parity_sketch(a) ^ parity_sketch(b)).view(np.uint8)).sum()
        assert bits <= differing
        low, high = sorted((a, b), key=len)
        if 100 * len(low) >= 80 * len(high):
            wide = [w for w in wide_sketches(low) if len(w) == len(wide_sketches(high)[0])][0]
            assert np.unpackbits((wide ^ wide_sketches(high)[0]).view(np.uint8)).sum() <= differing


def test_odd_rows_and_columns(spark):
    rows = [(None, "a b c d e f", 1), (3, "a b c d e f", 2), (3, "a b c d e f", 2), (2, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(near_duplicate_groups(df).collect(), key=str)
    assert [(r.doc_id, r.n_shingles) for r in got] == sorted([(None, 2), (3, 2), (3, 2), (2, 0)], key=str)
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}}


def test_frequent_shingles_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT_SHINGLES", 1 << 20)
    df = spark.createDataFrame([(k, "the same five words here " + str(k)) for k in range(50)], "doc_id long, text string")
    assert 1 <= len(ngram_join.frequent_shingles(df)) <= 50
