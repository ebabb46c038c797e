"""Benchmark passages inside training texts, found with spaced seeds.

A spaced seed looks at some positions of a short run of words and ignores the
others, so it still matches when an ignored word was replaced.  The seeds of
all benchmark items are joined with those of the texts, and around each hit
the words are compared one by one, in every run that contains it.  Everything is built-in SQL functions.

Most positions of most texts match no seed.  A bit table of fixed size, made
from the benchmark's seeds and tested inside the same expression that walks
over a text, drops them before any row is made; the join that follows is
exact, so the table only saves work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.bits import bit_table, may_contain
from tidewatch.llm.components import stored
from tidewatch.sources.tables import table_path

MASKS = ("1111011", "110010111", "11000100111")
"""Each mask covers a run of words; 1 marks the words that must agree.

Together they miss nothing: wherever 4 of 20, 3 of 15 or 2 of 12 words are
replaced, one of them still fits in somewhere.
"""
OVERLAP_WORDS = 20
MIN_SHARED = 0.8
LEAST_WORDS = 12
"""Shorter items have too few words for a replaced one to be told from chance, so they are searched for as they are."""
LEAST_INSIDE = 5
"""Items shorter than this say little inside other text and count only where they are the whole text."""
ALWAYS = [k for k, looks in enumerate(zip(*MASKS)) if set(looks) == {"1"}]
"""The positions at which all masks look."""
_WORDS = r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"


def _hashed_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.expr(f"transform({_WORDS}, w -> xxhash64(w))"))


def _seed(mask: int) -> str:
    picked = ", ".join(f"words[i + {k}]" for k, c in enumerate(MASKS[mask]) if c == "1")
    return f"if(i + {len(MASKS[mask])} <= size(words), xxhash64({mask}, {picked}), NULL)"


def _places() -> str:
    return f"if(size(words) >= {LEAST_WORDS}, sequence(0, size(words) - {min(map(len, MASKS))}), CAST(array() AS ARRAY<INT>))"


def _around(place: str) -> str:
    """The words from ``OVERLAP_WORDS`` before a place to the last that a run with that place can reach."""
    return (f"transform(sequence({place} - {OVERLAP_WORDS}, {place} + {OVERLAP_WORDS - 1}), "
            "i -> if(i < 0, NULL, hash(get(words, i))))")


def _seeds(df: DataFrame, keep: str) -> DataFrame:
    """One row ``(place, seed)`` beside the columns of ``df`` for each seed that passes ``keep``.

    A seed never looks at a null word.
    """
    known = " AND ".join(f"words[i + {k}] IS NOT NULL" for k in ALWAYS)
    df = df.withColumn("places", F.expr(f"filter({_places()}, i -> {known})"))
    found = [f"filter(transform(places, i -> struct(i AS place, {_seed(m)} AS seed)), s -> {keep})" for m in range(len(MASKS))]
    return df.withColumn("hit", F.explode(F.expr(f"concat({', '.join(found)})")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, shared_words, compared_words)``: the benchmark items that each text repeats.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other
    columns are ignored.  An item counts as repeated when some run of
    ``OVERLAP_WORDS`` of its words (the whole item, if it is shorter) stands
    in the text with at least ``MIN_SHARED`` of the words unchanged; case and
    punctuation are ignored.  An item of under ``LEAST_WORDS`` words must stand in
    the text unchanged, one of under ``LEAST_INSIDE`` must be the whole text, and
    one without words is never found.  Null and empty texts
    repeat nothing; repeated rows and ids give one result row for each pair
    of ids, null ids included.
    """
    items = _hashed_words(benchmark.select("item_id", "text")).drop("text")
    found = _long_overlaps(docs, items.where(F.size("words") >= LEAST_WORDS))
    short = items.where(F.size("words").between(1, LEAST_WORDS - 1))
    lengths = [r[0] for r in short.select(F.size("words")).distinct().collect()]  # under LEAST_WORDS numbers
    return found.unionByName(_short_overlaps(docs, short, sorted(lengths))) if lengths else found


def _short_overlaps(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Items of these lengths that stand unchanged in a text."""
    items = stored(items.select("item_id", F.col("words").alias("item_words"), F.xxhash64("words").alias("run")).distinct(), "short-items")
    texts = _hashed_words(docs.select("doc_id", "text")).drop("text").withColumn("bits", bit_table(items.select("run")))
    runs = []
    for n in lengths:
        fits = f"size(words) >= {n}" if n >= LEAST_INSIDE else f"size(words) = {n}"
        places = f"if({fits}, sequence(1, size(words) - {n - 1}), CAST(array() AS ARRAY<INT>))"
        runs.append(f"filter(transform({places}, i -> struct(xxhash64(slice(words, i, {n})) AS run, i AS place, {n} AS n)), "
                    f"s -> {may_contain('bits', 's.run')})")
    hits = texts.select("doc_id", "words", F.explode(F.expr(f"concat({', '.join(runs)})")).alias("hit")).select(
        "doc_id", "hit.run", F.expr("slice(words, hit.place, hit.n)").alias("found_words")).distinct()
    return hits.join(items, "run").where("found_words = item_words").select(
        "doc_id", "item_id", F.size("item_words").alias("shared_words"), F.size("item_words").alias("compared_words")).distinct()


def _long_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of ``LEAST_WORDS`` words or more of which a run stands in a text, with few words replaced."""
    length = f"least(size(words), {OVERLAP_WORDS})"
    # Runs of the item that contain the place start from the first to the last of these places in "item_words".
    seeds = stored(_seeds(items, "s.seed IS NOT NULL").select(
        "item_id", F.col("hit.seed").alias("seed"), F.expr(_around("hit.place")).alias("item_words"),
        F.expr(length).alias("compared_words"),
        F.expr(f"greatest(0, hit.place - {length} + 1) - hit.place + {OVERLAP_WORDS}").alias("first"),
        F.expr(f"least(hit.place, size(words) - {length}) - hit.place + {OVERLAP_WORDS}").alias("last")).distinct(),
        "benchmark-seeds")
    texts = _hashed_words(docs.select("doc_id", "text")).drop("text").withColumn("bits", bit_table(seeds.select("seed")))
    # Words that no item has cannot be part of an overlap; most places in a text end here.
    texts = texts.withColumn("known", bit_table(items.select(F.explode("words").alias("word"))))
    texts = texts.withColumn("words", F.expr(f"transform(words, w -> if({may_contain('known', 'w')}, w, NULL))"))
    hits = _seeds(texts, may_contain("bits", "s.seed")).select(
        "doc_id", F.col("hit.seed").alias("seed"),
        F.expr(_around("hit.place")).alias("around"))
    same = hits.join(seeds, "seed").withColumn("same", F.expr("zip_with(item_words, around, (a, b) -> coalesce(a = b, false))"))
    same = same.where(F.expr(f"size(filter(same, x -> x)) >= {MIN_SHARED} * compared_words"))
    compared = same.select("doc_id", "item_id", "compared_words", F.expr(
        "array_max(transform(sequence(first, last), k -> size(filter(slice(same, k + 1, compared_words), x -> x))))").alias("shared_words"))
    good = compared.where(F.col("shared_words") >= MIN_SHARED * F.col("compared_words"))
    best = good.groupBy("doc_id", "item_id").agg(F.max(F.struct("shared_words", "compared_words")).alias("best"))
    return best.select("doc_id", "item_id", "best.shared_words", "best.compared_words")


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, with all their columns."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_leaked"]), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text of ``documents`` that repeats an item of ``benchmark``."""
    return benchmark_overlaps(spark.read.parquet(table_path(sf_dir, "documents")),
                              spark.read.parquet(table_path(sf_dir, "benchmark")))
