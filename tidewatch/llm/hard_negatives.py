"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products with an anchor.  Anchors are dealt into trees of
bounded size, each a spanning tree of least total edge length.  For a row x, an
anchor a and its parent p in the tree, the scores differ by (a - p)x, which is
at most the length of the edge times that of x.  Bounds thus pass from parent to
child, and a row is scored exactly only where its bounds meet a window of
scores that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.components import stored
from tidewatch.llm.vectors import matrix, whole_vectors
from tidewatch.session import fresh_dir
from tidewatch.sources.tables import spread

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_SHARE, GREATEST_SHARE = 50, 95
"""A negative's score lies between these percentages of the positive's score."""
TREE_SIZE = 2_048
"""About how many anchors one tree has.  All rows are read twice for each tree, which is sent to every task."""
CELLS = 1 << 21
"""Anchors times rows whose bounds a task holds at a time."""
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass
class Tree:
    """Anchors, parents first."""

    ids: np.ndarray
    labels: list
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def _span(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which Prim's algorithm adds the vectors, and by vector its parent and the edge length."""
    points = vectors.astype(np.float64)
    parents, order = np.full(len(points), -1), []
    reach = np.full(len(points), np.inf)
    edges, open_ = np.zeros(len(points)), np.ones(len(points), bool)
    at = 0
    for _ in range(len(points)):
        order.append(at)
        open_[at] = False
        edges[at] = reach[at] if parents[at] >= 0 else 0.0
        length = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = open_ & (length < reach)
        reach[closer], parents[closer] = length[closer], at
        at = int(np.argmin(np.where(open_, reach, np.inf)))
    return np.array(order), parents, edges


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of one partition as a tree: ``place`` and ``parent`` are positions in its order."""
    anchors = pa.Table.from_batches(list(batches))
    if not anchors.num_rows:
        return
    order, parents, edges = _span(matrix(anchors.column("vector")))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    anchors = anchors.take(order).append_column("place", pa.array(np.arange(len(order))))
    parents = np.where(parents < 0, -1, place[parents])[order]
    yield from anchors.append_column("parent", pa.array(parents)).append_column("edge", pa.array(edges[order])).to_batches()


class _Best:
    """For each anchor and window of scores the best rows met so far, ties to the smaller id."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, count: int):
        self.lows, self.highs, self.count = lows.copy(), highs, count
        self.rows: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, anchor: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for w, (low, high) in enumerate(zip(self.lows[anchor], self.highs[anchor])):
            inside = (scores >= low) & (scores <= high)
            if not inside.any():
                continue
            old = self.rows.get((anchor, w), (scores[:0], ids[:0]))
            s, i = np.concatenate([old[0], scores[inside]]), np.concatenate([old[1], ids[inside]])
            best = np.lexsort((i, -s))[: self.count]
            self.rows[anchor, w] = s[best], i[best]
            if len(best) == self.count:  # lower scores are of no more use
                self.lows[anchor, w] = s[best[-1]]


def _search(batches: Iterator[pa.RecordBatch], tree: Tree, best: _Best, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The best rows of one task for each anchor and window."""
    numbers = {label: k for k, label in enumerate(dict.fromkeys(tree.labels))}
    anchor_labels = np.array([numbers[x] for x in tree.labels])
    largest = int(abs(tree.vectors).max()) * tree.vectors.shape[1]
    step = max(64, CELLS // len(tree.ids))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            chunk = batch.slice(start, step)
            ids = chunk.column("vec_id").to_numpy()
            labels = np.array([numbers.get(x, -1) for x in chunk.column("label").to_pylist()])
            rows, anchors = matrix(chunk.column("vector")), tree.vectors
            lengths = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
            if int(abs(rows).max()) * largest < 2**53:  # sums of floating-point numbers are exact up to here
                rows, anchors = rows.astype(np.float64), anchors.astype(np.float64)
            least, most = np.empty((2, len(anchors), len(ids)))
            for a, parent in enumerate(tree.parents):
                if parent < 0:
                    least[a], most[a] = -np.inf, np.inf
                else:
                    change = lengths * tree.edges[a] + 1.0
                    np.subtract(least[parent], change, out=least[a])
                    np.add(most[parent], change, out=most[a])
                of_use = (labels == anchor_labels[a]) == same_label
                if same_label:
                    of_use &= ids != tree.ids[a]
                of_use &= (most[a] >= best.lows[a].min()) & (least[a] <= best.highs[a].max())
                hits = np.flatnonzero(of_use) if parent >= 0 else np.arange(len(ids))
                if not len(hits):
                    continue
                scores = rows[hits] @ anchors[a]
                least[a, hits] = most[a, hits] = scores
                wanted = of_use[hits]
                best.add(a, scores[wanted].astype(np.int64), ids[hits][wanted])
    if best.rows:
        scores, ids = zip(*best.rows.values())
        keys = np.repeat(np.array(list(best.rows)), [len(i) for i in ids], axis=0)
        yield pa.RecordBatch.from_pydict({"anchor": keys[:, 0], "window": keys[:, 1], "id": np.concatenate(ids),
                                          "score": np.concatenate(scores)})


def _best_rows(rows: DataFrame, tree: Tree, lows: np.ndarray, highs: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """``anchor, window, id, score, rank``: for each anchor and window the ``count`` best rows of all."""
    shared = rows.sparkSession.sparkContext.broadcast((tree, lows, highs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, lows, highs = shared.value
        return _search(batches, tree, _Best(lows, highs, count), same_label)

    found = rows.mapInArrow(search, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _windows(positives: list, anchors: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and positive the lowest and highest score of its negatives."""
    lows, highs = np.full((anchors, POSITIVES), _HIGHEST), np.full((anchors, POSITIVES), _LOWEST)
    for r in positives:
        lows[r.anchor, r.rank - 1] = -(-r.score * LEAST_SHARE // 100)
        highs[r.anchor, r.rank - 1] = r.score * GREATEST_SHARE // 100
    return lows, highs


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives the highest-scoring rows of another label in the positive's window.

    ``rows`` has ``vec_id, label, embedding``; the ids are whole numbers.  An
    anchor's positives are the ``POSITIVES`` other rows of its label that score
    highest.  A negative scores from ``LEAST_SHARE`` to ``GREATEST_SHARE`` per
    cent of its positive.  Equal scores are ordered by id.  Gives ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a vector that ``whole_vectors`` accepts take
    no part, nor do those whose vector has another length than most anchors'.
    Rows that repeat an id count each by itself, but an anchor is searched for
    once, with its smallest label and vector, and never has its own id as a positive.  A
    positive that scores below zero has no window, so no negatives; an empty
    table gives no rows.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(spread(rows).where("vec_id IS NOT NULL AND label IS NOT NULL"), SCALE)
                     .withColumn("vec_id", F.col("vec_id").cast("long")), "vectors")
    anchors = vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anchors = stored(anchors, "anchors")
    size, n_anchors = anchors.agg(F.mode(F.size("vector"), True), F.count("*")).first()
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n_anchors:
        return spark.createDataFrame([], out)
    vectors, anchors = (x.where(F.size("vector") == size) for x in (vectors, anchors))
    n_trees = -(-n_anchors // TREE_SIZE)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema) + ", place long, parent long, edge double"
    trees = stored(anchors.repartition(n_trees).mapInArrow(_trees, schema).withColumn("tree", F.spark_partition_id()), "anchor-trees")
    path = fresh_dir(spark, "hard-negatives")
    for k in range(n_trees):
        nodes = trees.where(F.col("tree") == k).orderBy("place").toArrow()  # about TREE_SIZE rows
        if not nodes.num_rows:
            continue
        tree = Tree(nodes["vec_id"].to_numpy(), nodes["label"].to_pylist(), matrix(nodes["vector"]), nodes["parent"].to_numpy(),
                    nodes["edge"].to_numpy())
        every = np.full((len(tree.ids), 1), _LOWEST), np.full((len(tree.ids), 1), _HIGHEST)
        positives = _best_rows(vectors, tree, *every, POSITIVES, True).select("anchor", "id", "score", "rank").collect()
        lows, highs = _windows(positives, len(tree.ids))
        pairs = spark.createDataFrame([(r.anchor, r.rank - 1, int(tree.ids[r.anchor]), r.id, r.score) for r in positives],
                                      "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        negatives = _best_rows(vectors, tree, lows, highs, NEGATIVES, False).join(F.broadcast(pairs), ["anchor", "window"])
        negatives.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(out).parquet(path)
