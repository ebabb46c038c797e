"""Quality of documents by co-training: a text view and a metadata view teach each other.

Labelled documents train two logistic classifiers, one on the words of a text,
one on what can be said about the document besides (source, language, length,
and statistics of its lines, words and characters).  In each round both views
score the whole table, either labels the unlabelled documents it is surest of,
and the other learns from them.  At the end the views are weighed against each other on labelled
documents that neither has learned from, which also calibrates the result.

Only the rows to learn from meet in one task: at most ``MAX_LABELLED`` labelled
documents and ``4 * PASSED_ON`` that the views have labelled for each other.  Every document is scored, from its whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.components import stored
from tidewatch.llm.hashing import word_hashes
from tidewatch.sources.tables import table_path

MAX_LABELLED = 12_000
"""At most so many labelled documents are learned from, drawn by a hash of their ids."""
WORD_BITS = 17
ROUNDS = 3
SURE = 0.98
"""A view passes on labels only where at least this share of its labels is right on the rows set aside."""
PASSED_ON = 500
"""The documents of each class that one view passes on in a round: the surest of the whole table."""
KEEP_FROM = 0.5
_LANGS = ("en", "de", "fr", "es")
_SOURCE_SLOTS = 64


def text_features(text: str | None) -> np.ndarray:
    """The distinct hashed words of a text, with and without their punctuation."""
    words = np.concatenate([word_hashes(text), word_hashes(text, plain=True)])
    return np.unique((words >> np.uint64(64 - WORD_BITS)).astype(np.int32))


def metadata_features(text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    """Source (hashed), language, length, and statistics of lines, words and characters."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    size = len(data) + 1.0
    counts = np.bincount(data, minlength=256)
    words = word_hashes(text)
    distinct = len(np.unique(words)) + 1.0
    densities = np.array([counts[65:91].sum(), counts[48:58].sum(), counts[33], counts[124], counts[35:39].sum() + counts[42],
                          counts[10], counts[46], counts[44]]) / size
    slots = np.zeros(_SOURCE_SLOTS)
    slots[crc32((source or "").encode("utf-8", "replace")) % _SOURCE_SLOTS] = 1.0
    return np.array([
        1.0, np.log(size), np.log1p(len(words)), np.log(size / (len(words) + 1.0)), np.log((len(words) + 1.0) / distinct),
        float(len(words) == 0), *np.log(densities + 1e-3), *densities, *[float(lang == x) for x in _LANGS], *slots])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_dense(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = _sigmoid(rows @ weights)
        curve = (rows * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, rows.T @ (p - labels) + ridge * weights)
    return weights


class WordView:
    """Logistic regression on the distinct words that tell the classes apart."""

    MIN_CHI_SQUARE = 20.0

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 20) -> None:
        """Keep the words whose counts in the two classes differ beyond chance, then fit their weights by AdaGrad."""
        flat, sizes = _flat(rows)
        seen = np.bincount(flat, minlength=1 << WORD_BITS)
        good = np.bincount(flat, np.repeat(labels, sizes), 1 << WORD_BITS)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        chi = (good - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9)
        self.weights, self.bias = np.zeros(1 << WORD_BITS), float(np.log(share / (1 - share)))
        self.used = chi >= self.MIN_CHI_SQUARE
        rows = [r[self.used[r]] for r in rows]
        squares, order = np.full(1 << WORD_BITS, 1e-2), np.random.default_rng(1)
        for _ in range(epochs):
            for picked in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 64)):
                index, sizes = _flat([rows[i] for i in picked])
                slope = _sigmoid(self._sums(index, sizes)) - labels[picked]
                gradient = np.bincount(index, np.repeat(slope, sizes), 1 << WORD_BITS)
                touched = np.flatnonzero(gradient)
                squares[touched] += gradient[touched] ** 2
                self.weights[touched] -= 0.3 * gradient[touched] / np.sqrt(squares[touched])
                self.bias -= 0.05 * slope.mean()

    def _sums(self, index: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), self.weights[index], len(sizes)) + self.bias

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        return self._sums(*_flat(rows))


class MetadataView:
    """Logistic regression on standardized metadata."""

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> None:
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-6
        self.mean[0], self.scale[0] = 0.0, 1.0
        self.weights = _fit_dense((rows - self.mean) / self.scale, labels)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int64), np.array([len(r) for r in rows], dtype=np.int64)


@dataclass
class QualityModel:
    """The two trained views, the weights that combine them, and the limits from which on each view is sure.

    ``sure`` holds for each view the highest logit of a surely poor document and the lowest of a surely good one.
    """

    words: WordView
    metadata: MetadataView
    combine: np.ndarray
    sure: list[tuple[float, float]]

    def score(self, words: list[np.ndarray], metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The combined probability of good quality, and each view's own."""
        a, b = self.words.logits(words), self.metadata.logits(metadata)
        return _sigmoid(_evidence(a, b) @ self.combine), _sigmoid(a), _sigmoid(b)


def _evidence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Both logits and the lower one: a document is poor as soon as one view is sure of it."""
    a, b = np.clip(a, -12, 12), np.clip(b, -12, 12)
    return np.stack([np.ones(len(a)), a, b, np.minimum(a, b)], axis=1)


def _sure_from(scores: np.ndarray, right: np.ndarray) -> float:
    """The lowest score from which on a share ``SURE`` of the labels is right, or infinity.

    Two more errors are assumed than were seen, so few rows prove nothing.
    """
    order = np.argsort(-scores, kind="stable")
    precise = np.cumsum(~right[order]) + 2 <= (1 - SURE) * np.arange(1, len(order) + 1)
    return float(scores[order[np.flatnonzero(precise)[-1]]]) if precise.any() else np.inf


def fit_views(words: list[np.ndarray], metadata: np.ndarray, labels: np.ndarray, taught: np.ndarray, aside: np.ndarray) -> QualityModel:
    """Fit both views to rows whose label is 1 (good), 0 (poor) or -1 (unlabelled).

    ``taught`` has two columns: the labels that the text view and the metadata
    view have been given for unlabelled rows, or -1.  The labelled rows
    ``aside`` tell how sure a view may be, and combine and calibrate the
    views; where they or the others lack a class, all labelled rows do both.
    """
    aside, train = aside & (labels >= 0), ~aside & (labels >= 0)
    if min(len(np.unique(labels[aside])), len(np.unique(labels[train]))) < 2:
        aside = train = labels >= 0
    views, logits = (WordView(), MetadataView()), []
    for v, (view, pick) in enumerate(zip(views, (lambda rows: [words[k] for k in rows], lambda rows: metadata[rows]), strict=True)):
        wanted = np.where(train, labels, np.where(labels < 0, taught[:, v], -1))
        rows = np.flatnonzero(wanted >= 0)
        view.fit(pick(rows), wanted[rows].astype(float))
        logits.append(view.logits(pick(np.flatnonzero(aside))))
    known = labels[aside]
    sure = [(-_sure_from(-x, known == 0), _sure_from(x, known == 1)) for x in logits]
    return QualityModel(*views, _fit_dense(_evidence(*logits), known.astype(float)), sure)


def _document_features(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    rows = list(zip(*[batch.column(c).to_pylist() for c in ("text", "lang", "source")], strict=True))
    return [text_features(text) for text, _, _ in rows], np.array([metadata_features(*row) for row in rows])


_ROW = "id long, label int, for_words int, for_metadata int"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words, metadata = _document_features(batch)
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("id", "label", "for_words", "for_metadata")},
                "words": pa.array(words, pa.list_(pa.int32())), "metadata": pa.array(list(metadata), pa.list_(pa.float64()))})


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the views to all rows of the one task, whose number is bounded; nothing without both classes."""
    parts, words = [], []
    for batch in batches:
        words += [np.asarray(w.values.to_numpy(), np.int32) for w in batch.column("words")]
        parts.append((np.array([batch.column(c).to_numpy() for c in ("id", "label", "for_words", "for_metadata")]),
                      np.array(batch.column("metadata").to_pylist())))
    if not parts:
        return
    (ids, labels, *taught), metadata = np.hstack([p for p, _ in parts]), np.vstack([m for _, m in parts])
    if {0, 1} <= set(labels.tolist()):
        order = np.lexsort((metadata.sum(1), ids))  # whatever order the rows came in, the model is the same
        model = fit_views([words[i] for i in order], metadata[order], labels[order], np.stack(taught, 1)[order], ids[order] % 5 == 0)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})


def _view_logits(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, metadata = _document_features(batch)
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "words": shared.value.words.logits(words),
                                                  "metadata": shared.value.metadata.logits(metadata)})
    return run


def _surest(scores: DataFrame, model: QualityModel) -> DataFrame:
    """``(id, for_words, for_metadata)``: what each view teaches the other, at most ``4 * PASSED_ON`` rows.

    Copies of a text have equal scores and would crowd out all others, so one
    document stands for all with the same two scores.
    """
    picked = []
    for view, pupil, (poor, good) in zip(("words", "metadata"), ("for_metadata", "for_words"), model.sure, strict=True):
        for label, sure, order in ((0, F.col(view) <= F.lit(poor), F.col(view)), (1, F.col(view) >= F.lit(good), -F.col(view))):
            once = scores.where(sure).groupBy("words", "metadata").agg(F.min("id").alias("id")).withColumn("order", order)
            picked.append(once.orderBy("order", "id").limit(PASSED_ON).select("id", F.lit(label).alias(pupil)))
    every = picked[0]
    for more in picked[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    return every.groupBy("id").agg(*[F.coalesce(F.min(c), F.lit(-1)).alias(c) for c in ("for_words", "for_metadata")])


def train_quality_model(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Co-train on ``docs (doc_id, text, lang, source)`` and ``labels (doc_id, quality, toxic)``; None without both classes.

    A document is good when its quality is 1 and it is not toxic.  Labels
    with a null are ignored.  Rows that repeat an id are learned from together.
    """
    good = F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).when((F.col("quality") == 0) | (F.col("toxic") == 1), 0)
    number = F.xxhash64(F.col("doc_id").cast("string")).alias("id")
    known = labels.where("doc_id IS NOT NULL").select(number, good.alias("label")).where("label IS NOT NULL")
    docs = docs.select(number, "text", "lang", "source")
    schema = f"{_ROW}, words array<int>, metadata array<double>"

    def features(rows: DataFrame) -> DataFrame:
        """The rows of ``docs`` named by a bounded table of ids."""
        named = docs.join(F.broadcast(rows.withColumnRenamed("id", "_id")), F.col("id") == F.col("_id")).drop("_id")
        return named.mapInArrow(_features, schema)

    def fit(rows: DataFrame) -> QualityModel | None:
        found = rows.repartition(1).mapInArrow(_fit, "model binary").collect()
        return pickle.loads(found[0]["model"]) if found else None

    nothing = F.lit(-1)
    chosen = known.join(docs.select("id"), "id", "left_semi").orderBy("id", "label").limit(MAX_LABELLED)
    labelled = stored(features(chosen.withColumns({"for_words": nothing, "for_metadata": nothing})), "labelled-features")
    model = fit(labelled)
    for _ in range(rounds if model else 0):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        logits = docs.mapInArrow(_view_logits(shared), "id long, words double, metadata double")
        scores = stored(logits.join(known, "id", "left_anti"), "view-scores")
        model = fit(labelled.unionByName(features(_surest(scores, model).withColumn("label", nothing))))
    return model


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(*_document_features(batch)) if batch.num_rows else [np.empty(0)] * 3
            kept = [batch.column(k) for k in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*kept, *[pa.array(x, pa.float64()) for x in found]],
                                             [*batch.schema.names, "quality_score", "text_score", "metadata_score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``quality_score`` and each view's own score, all from 0 (poor) to 1 (good).

    ``docs`` needs ``text``, ``lang`` and ``source``, which may be null; all
    rows and columns are kept, columns named like the scores are replaced.  Without a
    model every score is 1.
    """
    names = ("quality_score", "text_score", "metadata_score")
    docs = docs.drop(*names)
    if model is None:
        return docs.withColumns({n: F.lit(1.0) for n in names})
    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]])
    return docs.mapInArrow(_scores(docs.sparkSession.sparkContext.broadcast(model)), schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, and whether each document is good enough to keep."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text", "lang", "source")
    model = train_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, model).select("doc_id", "quality_score", "text_score", "metadata_score",
                                             (F.col("quality_score") >= KEEP_FROM).alias("keep"))
