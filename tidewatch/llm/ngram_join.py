"""Exact Jaccard self-join of texts on word shingles, by prefixes of token combinations.

Two sets of which at most ``m`` members of one are missing in the other must
share a member among the first ``m + 1`` of any fixed order of all shingles.
The order here puts rare shingles first and frequent ones last.  Frequent
shingles would gather many unrelated texts, so they count in pairs: they fall
into classes, the prefix is extended by one member for each class, and pairs
of the same class are indexed instead of single members.  A set with ``r``
rare members and ``w_c`` members of class ``c`` in its prefix has a long enough
prefix when ``r + sum(max(0, w_c - 1)) > m``: if a similar set shared no rare
member and at most one member of each class, more than ``m`` would be missing.

Long texts often share a passage and nothing else, so single shingles would
bring most of them together.  All their shingles therefore count in
combinations: they are dealt into more parts than two similar sets can have
differing members, so at least one part is the same in both, and the contents
of whole parts are indexed.

Every pair that could be similar therefore meets under some signature, and
the Jaccard similarity of the pairs is then computed from the whole texts.
Groups of copies are not expanded into pairs: equal sets are one node, and
within a signature all texts are first compared with the one of the smallest
id; only texts that are still in different components are compared with each
other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components, stored
from tidewatch.llm.hashing import mix, shingle_set
from tidewatch.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_PERCENT = 80
FREQUENT_SHINGLES = 1 << 20
"""At most this many shingles count as frequent: those with over 1/2**20 of all occurrences (8 MB in every task)."""
CLASS_SHARE = 16
"""A size lane from ``n`` shingles has ``n / CLASS_SHARE`` classes of frequent shingles."""
SKETCH_WORDS = 16
LONG_SET = 2048
"""Pairs whose larger set has more shingles than this meet by the contents of whole parts."""
LONG_LANE_STEP = 1.25
SPARE_PARTS = 1.25
"""Parts for each member in which two similar sets can differ; those of under two members are then seldom needed."""


def _frequent_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t, SHINGLE_WORDS) for t in batch.column("text").to_pylist()]
        tokens, counts = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
        total = int(counts.sum())
        keep = (counts > 1) & (counts * FREQUENT_SHINGLES > total)
        yield pa.RecordBatch.from_pydict({"token": np.append(tokens[keep].view(np.int64), 0),
                                          "n": np.append(counts[keep], 0), "total": np.append(counts[keep] * 0, total)})


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The sorted hashes of shingles that hold over ``1 / FREQUENT_SHINGLES`` of all occurrences.

    Such a shingle holds at least that share in some batch of texts, so the
    batches name the candidates and Spark sums them.  There can be no more
    than ``FREQUENT_SHINGLES`` of them however large the corpus is.  They
    only shape the search; which texts are found similar does not depend on
    them.
    """
    found = docs.select("text").mapInArrow(_frequent_in_batches, "token long, n long, total long")
    found = stored(found.groupBy("token").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "frequent-shingles")
    everything = found.agg(F.sum("total")).first()[0] or 0
    rows = found.where((F.col("n") > 1) & (F.col("n") * FREQUENT_SHINGLES > everything)).select("token").toPandas()
    return np.sort(rows["token"].to_numpy(np.int64).view(np.uint64))


def _lanes(size: int, min_percent: int) -> set[int]:
    """Lanes for the frequent classes; the lane of the larger of two similar sets is among both sets' lanes."""
    return {size.bit_length(), (size * 100 // min_percent).bit_length()}


def _long_lane(size: int) -> int:
    return math.ceil(math.log(size / LONG_SET, LONG_LANE_STEP))


def part_signatures(tokens: np.ndarray, lane: int, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """Hashes of the contents of the parts of a set, for pairs whose larger set is in this lane.

    A similar set differs in at most ``differing`` members and so in no more
    parts.  Parts of under two members are left out where more than that
    number remain without them.
    """
    largest = math.ceil(LONG_SET * LONG_LANE_STEP ** lane) + 1
    differing, most = ((n + largest) * (100 - min_percent) // (100 + min_percent) for n in (len(tokens), largest))
    parts = math.ceil(most * SPARE_PARTS) + 1
    members = np.bincount(((tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), minlength=parts)
    ends = np.cumsum(members)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)))
    contents = mix(sums[ends] - sums[ends - members] + mix(np.arange(parts, dtype=np.uint64) + np.uint64(lane << 40)))
    least = next(n for n in (2, 1, 0) if np.count_nonzero(members >= n) > differing)
    return contents[members >= least]


def signatures(tokens: np.ndarray, frequent: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """The signatures of one shingle set; sets that reach the similarity share at least one."""
    size, largest = len(tokens), len(tokens) * 100 // min_percent
    out = [prefix_signatures(tokens, frequent, min_percent)] if size <= LONG_SET else []
    if largest > LONG_SET:
        lanes = range(_long_lane(max(size, LONG_SET + 1)), _long_lane(largest) + 1)
        out += [part_signatures(tokens, lane, min_percent) for lane in lanes]
    return np.concatenate(out)


def prefix_signatures(tokens: np.ndarray, frequent: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """Rare members of the prefix, and pairs of its frequent ones."""
    size = len(tokens)
    if not size:
        return tokens
    missing = size - -(-size * min_percent // 100)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        common = frequent[at] == tokens
        rare, common = tokens[~common], tokens[common]
    else:
        rare, common = tokens, tokens[:0]
    if len(rare) > missing:
        return rare[: missing + 1]
    needed, out = missing + 1 - len(rare), [rare]
    for lane in _lanes(size, min_percent):
        classes = common % np.uint64(max(1, (1 << (lane - 1)) // CLASS_SHARE))
        first = np.zeros(len(common), dtype=bool)
        first[np.unique(classes, return_index=True)[1]] = True
        length = int(np.searchsorted(np.cumsum(~first), needed)) + 1
        members, classes = common[:length], classes[:length]
        order = np.argsort(classes, kind="stable")
        for group in np.split(members[order], np.flatnonzero(np.diff(classes[order])) + 1):
            a, b = np.triu_indices(len(group), 1)
            out.append(mix(group[a] * np.uint64(0x9E3779B97F4A7C15) + mix(group[b]) + np.uint64(lane)))
    return np.concatenate(out)


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """1,024 parity bits: those in which two sets differ number no more than the members in which they differ."""
    bits = np.bincount((tokens >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def wide_sketches(tokens: np.ndarray, min_percent: int = MIN_PERCENT) -> list[np.ndarray]:
    """Parity bits in about the number of members, for the lowest and the highest of the set's lanes."""
    out = []
    for lane in sorted({max(6, x) for x in _lanes(len(tokens), min_percent)}):
        bits = np.bincount((tokens >> np.uint64(64 - lane)).astype(np.int64), minlength=1 << lane) & 1
        out.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
    return [out[0], out[-1]]


def _describe(frequent, min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(t, SHINGLE_WORDS) for t in part.column("text").to_pylist()]
                keys = [(int(mix(s).sum(dtype=np.uint64)), int(mix(s ^ np.uint64(0x5555)).sum(dtype=np.uint64))) for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "size": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([f"{a:016x}{b:016x}" for a, b in keys]),
                    "sketch": pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
                    "wide": pa.array([wide_sketches(s, min_percent) for s in sets], pa.list_(pa.list_(pa.int64()))),
                    "signatures": pa.array([signatures(s, frequent.value, min_percent).view(np.int64) for s in sets],
                                           pa.list_(pa.int64()))})
    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = (None, None)
    for batch in batches:
        shared = []
        for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
            if a != last[0]:
                last = (a, shingle_set(a, SHINGLE_WORDS))
            shared.append(len(np.intersect1d(last[1], shingle_set(b, SHINGLE_WORDS), assume_unique=True)))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("size_a"),
                                          batch.column("size_b"), pa.array(shared, pa.int64())],
                                         ["a", "b", "size_a", "size_b", "shared"])


def _similar(pairs: DataFrame, docs: DataFrame, facts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts reach the similarity.

    Wide sketches first rule out pairs of long texts, then the texts of the
    remaining pairs are compared.
    """
    pairs = stored(pairs, "pairs")
    sketched = _rows_of(facts, pairs)
    for end in ("b", "a"):
        pairs = pairs.join(sketched.select(F.col("doc_id").alias(end), F.col("wide").alias(f"wide_{end}")), end)
    # Of two sets of different lanes the larger one's lowest is the smaller one's highest.
    x, y = (f"if(size(wide_{p}[0]) >= size(wide_{q}[0]), wide_{p}[0], wide_{p}[1])" for p, q in ("ab", "ba"))
    differing = F.expr(f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (n, k) -> n + k)")
    likely = stored(pairs.where(_room(differing, min_percent)).select("a", "b", "size_a", "size_b"), "likely-pairs")
    texts = _rows_of(docs, likely)
    with_texts = (likely.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    found = with_texts.mapInArrow(_overlaps, "a long, b long, size_a long, size_b long, shared long")
    return found.where(F.col("shared") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("shared")) * min_percent).select("a", "b")


def _rows_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of documents that stand in a pair; while these are few, the others are not shuffled."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-documents")
    return docs.join(ends, "doc_id", "left_semi")


def _room(differing: Column, min_percent: int) -> Column:
    """Whether so many differing members still allow the similarity."""
    return differing * (100 + min_percent) <= (F.col("size_a") + F.col("size_b")) * (100 - min_percent)


def _may_be_similar(min_percent: int) -> Column:
    """Whether sizes and parity sketches leave room for the similarity (never false for a similar pair)."""
    differing = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(1, SKETCH_WORDS)),
                    F.bit_count(F.col("sketch_a")[0].bitwiseXOR(F.col("sketch_b")[0])))
    return ((F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * min_percent)
            & _room(differing, min_percent))


def near_duplicate_groups(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Texts are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``min_percent`` hundredths; ``component_id`` is the
    smallest ``doc_id`` that links reach.  A null or blank text has no
    shingles and stays alone.  Rows with a null id are kept, alone; rows
    that repeat an id form one node, whose text is one of theirs.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts))
    described = stored(texts.mapInArrow(
        _describe(frequent, min_percent),
        "doc_id long, size long, set_key string, sketch array<long>, wide array<array<long>>, "
        "signatures array<long>"), "shingle-sets")
    owners = described.where("size > 0").groupBy("set_key").agg(F.min("doc_id").alias("owner"))
    members = described.select("doc_id", "size", "set_key").join(owners, "set_key", "left")

    sets = described.where("size > 0").join(owners, "set_key").where("doc_id = owner")
    entries = sets.select("doc_id", F.explode("signatures").alias("signature"))
    by_signature = Window.partitionBy("signature").orderBy("doc_id")
    buckets = stored(entries.select("signature", "doc_id", F.first("doc_id").over(by_signature).alias("pivot"),
                                    F.lead("doc_id").over(by_signature).isNotNull().alias("more"))
                     .where("more OR doc_id <> pivot").drop("more"), "signature-buckets")
    facts = stored(sets.select("doc_id", "size", "sketch", "wide").dropDuplicates(["doc_id"]), "set-sketches")

    def side(name: str) -> DataFrame:
        return facts.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"),
                            F.col("sketch").alias(f"sketch_{name}"))

    def check(pairs: DataFrame) -> DataFrame:
        likely = pairs.join(side("a"), "a").join(side("b"), "b").where(_may_be_similar(min_percent))
        return _similar(likely.select("a", "b", "size_a", "size_b"), texts, facts, min_percent)

    stars = buckets.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(check(stars), "similar-to-pivot")
    first = connected_components(links)

    labelled = (buckets.join(first.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = stored(labelled.join(mixed.where("low <> high").select("signature"), "signature", "left_semi")
                       .join(facts.drop("wide"), "doc_id"), "open-buckets")
    left = open_rows.select("signature", "pivot", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "size", "sketch")])
    right = open_rows.select("signature", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "size", "sketch")])
    rest = (left.join(right, "signature")
            .where("doc_id_a < doc_id_b AND component_a <> component_b AND doc_id_a <> pivot")
            .where(_may_be_similar(min_percent))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "size_a", "size_b").distinct())
    more = _similar(rest, texts, facts, min_percent)
    groups = connected_components(links.unionByName(more))
    return (members.join(groups.select(F.col("node").alias("owner"), "component"), "owner", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "owner", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")))
