"""Personal data, fingerprints, benchmark overlaps and mixing, against plain-Python versions on small rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewatch.llm.decontamination import benchmark_overlaps, without_benchmark_texts
from tidewatch.llm.fingerprints import document_fingerprints, likeness, with_fingerprint
from tidewatch.llm.mixing import DIMENSIONS, mix, rake, reached_targets
from tidewatch.llm.personal_data import find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made up for the test: none of these belongs to a person.
TEXTS = [
    "a@b.co_x@y.org", "1.2.3.4.5.6.7.8 and 4111 1111 1111 1111-", "+49 (0) 151 2345-678 +1+2345678901", None, "",
    "é 😀 x@y.de 300.1.1.1", "x@y " * 700 + "IBAN DE89 3704 0044 0532 0130 00 and ssn 123-45-6789", "9" * 100_000,
    "a" * 100_000 + "@", "1-" * 50_000, "a.b@c.d.e..f@g.h", "+1234567890" * 3, "q@w.e. " * 400, "no. 123-45-6789",
]


def luhn(digits):
    total = sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits)))
    return total % 10 == 0


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_patterns(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(df).collect()}
    for i, text in enumerate(TEXTS):
        expected = [(k, m.start(), m.end(), m[0]) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if is_valid(k, m[0])]
        assert [(s.kind, s.start, s.end, s.value) for s in found[i] if s.kind in PLAIN] == expected
    assert [s.kind for s in found[6] if s.kind not in PLAIN] == ["iban", "national_id"]
    assert not found[13]  # a number of that form without a word that tells what it is


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers from public documentation; the sentences are made up for the test.
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947",
               "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " Please pay", " I paid", " 2024 was paid", " BIC", ", then", " and", " DE89370400440532013000"]
    texts = [(f"To {n}{a}", n, a) for n in numbers for a in after]
    df = spark.createDataFrame([(k, t) for k, (t, _, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans if s.kind == "iban"] for r in find_personal_data(df).collect()}
    masked = {r.doc_id: r.text for r in mask_personal_data(df).collect()}
    for k, (_, number, rest) in enumerate(texts):
        assert found[k] == [number] + [numbers[0]] * (numbers[0] in rest)
        assert masked[k] == f"To <IBAN>{rest.replace(numbers[0], '<IBAN>')}"
    wrong = spark.createDataFrame([(0, "DE89370400440532013001 X"), (1, "DE893704004405320130 00X")], "doc_id long, text string")
    assert not any(r.spans for r in find_personal_data(wrong).collect() for s in r.spans if s.kind == "iban")


def test_masking_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "me@x.org, 10.0.0.1", "a"), (None, None, "b"), (1, "me@x.org, 10.0.0.1", "a")],
                               "doc_id long, text string, spans string")
    out = mask_personal_data(df)
    assert out.columns == df.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "<EMAIL>, <IP>", "a"), (None, None, "b"), (1, "<EMAIL>, <IP>", "a")], key=str)


def test_fingerprints_follow_edits(spark):
    draw = random.Random(2)
    words = [f"w{draw.randrange(5000)}" for _ in range(600)]
    moved = words[300:] + words[:300]
    edited = words[:]
    edited[100] = "changed"
    other = [f"v{draw.randrange(5000)}" for _ in range(600)]
    texts = [" ".join(t) for t in (words, words, edited, moved, other)] + ["", None, " ", "one", "one two", "a " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in document_fingerprints(df).collect()}
    assert prints[0] == prints[1] and prints[5] == prints[6] == prints[7] == ""
    assert prints[8] != prints[9] and all(len(p) % 5 == 0 for p in prints.values())
    pairs = spark.createDataFrame([(k, prints[0], prints[k]) for k in range(5)] + [(5, "", ""), (6, "", prints[0])],
                                  "k int, a string, b string")
    near = {r.k: r.n for r in pairs.select("k", likeness("a", "b").alias("n")).collect()}
    assert near[1] == 1 and near[2] > 0.9 and near[4] < 0.1 and near[5] == 1 and near[6] == 0
    # A set of k-mers would be almost the same after swapping the halves; the order in the text tells them apart.
    assert 0.2 < near[3] < 0.8


def test_a_fingerprint_is_of_the_smallest_numbered_kmers(spark):
    text = " ".join(random.Random(5).choices(["a", "b", "c", "d"], k=200))
    df = with_fingerprint(spark.createDataFrame([(text,)], "text string"), "text", "f")
    words, seen, rows = text.split(), Counter(), []
    for i in range(198):
        kmer = tuple(words[i:i + 3])
        rows.append((i, *kmer, seen[kmer]))
        seen[kmer] += 1
    numbered = spark.createDataFrame(rows, "place int, x string, y string, z string, n int").select(
        "place", F.shiftright(F.xxhash64(F.shiftright(F.xxhash64("x", "y", "z"), 28), "n"), 28).alias("h")).collect()
    parts = defaultdict(list)
    for r in numbered:
        parts[(r.h >> 30) & 63].append((r.h & (1 << 36) - 1, r.place, r.h))
    chosen = [(part, [h for _, _, h in sorted(sorted(found)[:2], key=lambda f: f[1])]) for part, found in parts.items()]
    marks = spark.createDataFrame(chosen, "part int, h array<long>").select(
        "part", F.expr("right(hex(if(size(h) = 1, hash(h[0]), hash(h[0], get(h, 1)))), 4)").alias("mark")).collect()
    assert set(re.findall(r"(?s).{5}", df.first().f)) == {chr(48 + r.part) + r.mark for r in marks}


def test_fingerprints_tell_how_often_a_passage_is_repeated(spark):
    passage = " ".join(f"p{k}" for k in range(60)) + " "
    df = spark.createDataFrame([(passage * 2, passage * 20, passage * 19)], "a string, b string, c string")
    for name in "abc":
        df = with_fingerprint(df, name, f"f{name}")
    near = df.select(likeness("fa", "fb").alias("far"), likeness("fb", "fc").alias("close")).first()
    assert near.far < 0.2 and near.close > 0.6


@pytest.fixture(scope="module")
def benchmark(spark):
    draw = random.Random(3)
    items = [[f"q{draw.randrange(900)}" for _ in range(n)] for n in (40, 30, 14, 5)]
    return items, spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(9, None)], "item_id long, text string")


def test_overlaps_survive_replaced_words(spark, benchmark):
    items, table = benchmark
    draw = random.Random(8)

    def around(words):
        return " ".join([f"t{draw.randrange(900)}" for _ in range(50)] + words + [f"t{draw.randrange(900)}" for _ in range(50)])

    changed = items[0][:]
    for k in range(5, 40, 9):
        changed[k] = "other"
    texts = [around(items[0]), around(changed), around([w.upper() + "," for w in items[1]]), around(items[2]), around(items[3]),
             around([]), None, "", around(items[0][:8]), around(items[0][10:35])]
    df = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(df, table).collect()}
    assert found == {(0, 0), (1, 0), (2, 1), (3, 2), (4, 3), (9, 0), (None, 0)}
    kept = without_benchmark_texts(df.withColumn("item_id", F.lit(1)), table)
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 7, 8] and kept.columns == ["doc_id", "text", "item_id"]
    assert benchmark_overlaps(df, table.limit(0)).count() == 0 and benchmark_overlaps(df.limit(0), table).count() == 0


def test_no_run_with_four_fifths_unchanged_is_missed(spark):
    draw = random.Random(4)
    items = [[f"i{n}w{k}" for k in range(n)] for n in (50, 20, 15, 12)]
    texts = [[w if k % 5 else "other" for k, w in enumerate(items[0])]]
    expected = {(0, 0, 16, 20)}
    for n in range(1, 401):
        item = n % 4
        length = min(20, len(items[item]))
        start = draw.randrange(len(items[item]) - length + 1)
        run = items[item][start:start + length]
        for k in draw.sample(range(length), length // 5):
            run[k] = f"other{k}"
        texts.append([f"t{k}" for k in range(draw.randrange(30))] + run + ["end"] * draw.randrange(3))
        expected.add((n, item, length - length // 5, length))
    df = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    assert set(map(tuple, benchmark_overlaps(df, table).collect())) == expected


def test_short_items_are_found_as_they_are(spark):
    # Made up for the test.
    items = [(1, "What is the boiling point of water?"), (2, "name a colour"), (3, "..."), (4, None), (2, "Name a colour!"),
             (5, "one two three four five six seven eight nine ten eleven")]
    texts = ["Quiz: what is the BOILING point of water (in Celsius)?", "what is the boiling point of milk?", "Name a colour.",
             "Please name a colour", None, "", "one two three four five six seven eight nine ten eleven " * 2,
             "what is the boiling point of"]
    table = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, benchmark_overlaps(df, table).collect()))
    assert found == [(0, 1, 7, 7), (2, 2, 3, 3), (6, 5, 11, 11)]


def test_raking_meets_all_targets(spark):
    draw = random.Random(6)
    cells = [(f"s{a}", f"l{b}", f"t{c}", draw.randrange(1, 1000)) for a in range(4) for b in range(3) for c in range(2)]
    targets = [("source", f"s{a}", 0.25) for a in range(4)] + [("lang", "l0", 0.5), ("lang", "l1", 0.3), ("lang", "l2", 0.2)] \
        + [("topic", "t0", 0.6), ("topic", "t1", 0.4)]
    raked = rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"),
                 spark.createDataFrame(targets, "dimension string, value string, share double")).toPandas()
    for dimension in DIMENSIONS:
        shares = raked.groupby(dimension).weight.sum()
        for _, value, share in (t for t in targets if t[0] == dimension):
            assert shares[value] == pytest.approx(share, abs=1e-3)


def test_the_mix_is_near_its_budget_and_repeatable(spark):
    rows = [(k, "word " * (5 + k % 20), f"s{k % 3 if k % 2 else 0}", None if k % 50 == 0 else "en", 5) for k in range(6000)]
    df = spark.createDataFrame(rows + [(None, None, None, None, 1), (1, "", "s1", "en", 1)], "doc_id long, text string, source string, lang string, probability int")
    drawn = mix(df).toPandas()
    total = sum(5 + k % 20 for k in range(6000))
    assert drawn.n_tokens.sum() == pytest.approx(total / 2, rel=0.05)
    assert set(drawn.doc_id) == set(mix(df).toPandas().doc_id)
    assert mix(df.limit(0)).count() == 0


def test_the_drawn_tokens_meet_the_targets(spark):
    rows = [(k, "word " * (5 + k % 20), "small" if k % 25 == 0 else "large", "en" if k % 3 else "de", "x" if k % 7 else "y") for k in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    wanted = {("source", "small"): 0.3, ("source", "large"): 0.7, ("lang", "en"): 0.5, ("lang", "de"): 0.5, ("topic", "x"): 0.6, ("topic", "y"): 0.4}
    targets = spark.createDataFrame([(*k, v) for k, v in wanted.items()], "dimension string, value string, share double")
    drawn = mix(df, F.col("topic"), targets).toPandas()
    assert drawn.n_tokens.sum() == pytest.approx(sum(5 + k % 20 for k in range(20_000)) / 2, rel=0.05)
    for (dimension, value), share in wanted.items():
        assert drawn[drawn[dimension] == value].n_tokens.sum() / drawn.n_tokens.sum() == pytest.approx(share, abs=0.02)


def test_no_document_is_repeated_beyond_the_limit(spark):
    rows = [(k, "word " * 10, "tiny" if k % 200 == 0 else "large", "en", "x") for k in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    targets = spark.createDataFrame([("source", "tiny", 0.5), ("source", "large", 0.5), ("lang", "en", 1.0), ("topic", "x", 1.0)],
                                    "dimension string, value string, share double")
    drawn = mix(df, F.col("topic"), targets, max_copies=4).toPandas()
    assert drawn[drawn.source == "tiny"].groupby("doc_id").size().eq(4).all() and (drawn.source == "tiny").sum() == 400
    cells = spark.createDataFrame([("tiny", "en", "x", 1000), ("large", "en", "x", 199_000)], "source string, lang string, topic string, tokens long")
    reached = {r.value: r.reached for r in reached_targets(rake(cells, targets, max_gain=8), targets).collect()}
    assert reached["tiny"] == pytest.approx(0.04, abs=0.005) and reached["en"] == pytest.approx(1)
