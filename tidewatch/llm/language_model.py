"""Log-probabilities of whole texts under a recurrent language model and under plain word counts.

Word counts and recurrent weights are learned from all training texts.  Each
task trains on its own texts, and the weights are averaged between rounds.
The recurrent model predicts the most frequent words, the end of a text, and one class for all other words; a
word of that class is then predicted by its count, so every word of the corpus
has a probability of its own and all unseen words share one.

Frequent words are looked up inside the tasks that run the model.  The many
rare words are joined with their counts, so no task needs the whole list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import recurrent
from tidewatch.llm.components import stored
from tidewatch.llm.hashing import word_hashes
from tidewatch.sources.tables import spread, table_path

FREQUENT_WORDS = 1 << 20
"""At most this many words count as frequent: those with over 1/2**20 of all tokens (20 MB in every task)."""
TRAINING_ROUNDS = 2
"""The training texts are dealt into so many parts by a hash of their ids; after each part the tasks' weights are averaged."""
TOKENS_AT_A_TIME = 1 << 20
"""A task trains on texts of about so many tokens at a time, which bounds its memory."""
AVERAGING_TASKS = 16
SMOOTHING = 0.1
DISCOUNT = 0.5
"""Taken off the count of each word outside the vocabulary and given to unseen words."""
_END = np.uint64(1)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in ten, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(t) for t in batch.column("text").to_pylist()]
        found, counts = np.unique(np.concatenate([*words, np.full(len(words), _END)]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": found.astype(np.uint64).view(np.int64), "n": counts.astype(np.int64)})


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word, by its hash, and the end of a text stand in ``texts (text)``."""
    return texts.select("text").mapInArrow(_count_batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Frequent words in order of their hashes, their counts and word numbers, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    distinct: int
    other_tokens: int
    other_distinct: int

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1)))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is frequent, and its place in the list if so."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.words[at] == words, at

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes with the end, whether they are frequent, their places, and their word numbers."""
        words = np.append(word_hashes(text), _END)
        known, at = self.find(words)
        numbers = np.where(known, self.numbers[at] if len(self.words) else 0, recurrent.OTHER)
        numbers[-1] = recurrent.END
        return words, known, at, numbers.astype(np.int32)


def build_lexicon(counts: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """The lexicon of a table of word counts, and the counts by word number."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * FREQUENT_WORDS > tokens).toPandas()
    words, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    order = np.argsort(words)
    words, n, numbers = words[order], n[order], np.zeros(len(words), np.int32)
    top = [i for i in np.lexsort((words, -n)) if words[i] != _END][: recurrent.VOCABULARY - recurrent.FIRST_WORD]
    numbers[top] = np.arange(len(top)) + recurrent.FIRST_WORD
    ends = int(n[words == _END].sum())
    by_number = np.zeros(recurrent.FIRST_WORD + len(top))
    by_number[recurrent.FIRST_WORD:] = n[top]
    by_number[recurrent.END] = ends
    others = tokens - ends - int(n[top].sum())
    by_number[recurrent.OTHER] = others
    return Lexicon(words, n, numbers, tokens, distinct, others, distinct - len(top) - (ends > 0)), by_number


def _packed(weights: dict[str, np.ndarray], tokens: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"name": list(weights), "tokens": [tokens] * len(weights),
                                       "value": [v.astype(np.float32).tobytes() for v in weights.values()]})


def _fit(shared, start):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, texts, waiting, tokens = start.value, [], 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                texts.append(shared.value.encode(text)[3])
                waiting += len(texts[-1])
                if waiting >= TOKENS_AT_A_TIME:
                    weights, texts, waiting, tokens = recurrent.train(weights, texts), [], 0, tokens + waiting
        if texts:
            weights, tokens = recurrent.train(weights, texts), tokens + waiting
        if tokens:
            yield _packed(weights, tokens)
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of several tasks' weights, each counted by its tokens."""
    sums, tokens = {}, {}
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["name"]] = sums.get(row["name"], 0.0) + np.frombuffer(row["value"], np.float32).astype(np.float64) * row["tokens"]
            tokens[row["name"]] = tokens.get(row["name"], 0) + row["tokens"]
    for name, total in sums.items():
        yield _packed({name: total / tokens[name]}, tokens[name])


def fit_weights(texts: DataFrame, shared, start: dict) -> dict[str, np.ndarray]:
    """Recurrent weights fitted to every text of ``texts (doc_id, text)`` once."""
    weights, context = start, texts.sparkSession.sparkContext
    schema = "name string, tokens long, value binary"
    for part in range(TRAINING_ROUNDS):
        some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(TRAINING_ROUNDS)) == part).select("text")
        fitted = some.mapInArrow(_fit(shared, context.broadcast(weights)), schema)
        means = fitted.repartition(AVERAGING_TASKS).mapInArrow(_average, schema).toArrow()  # at most AVERAGING_TASKS models
        means = [row for batch in _average(means.to_batches()) for row in batch.to_pylist()]
        weights = {r["name"]: np.frombuffer(r["value"], np.float32).reshape(start[r["name"]].shape) for r in means} or weights
    return weights


def _score(shared, weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for batch in batches:
            texts = [lexicon.encode(t) for t in batch.column("text").to_pylist()]
            if not texts:
                continue
            scores = recurrent.log_likelihoods(weights.value, [t[3] for t in texts]) / np.log(10)
            base, known_tokens, rare = np.zeros(len(texts)), [], []
            for i, (words, known, at, numbers) in enumerate(texts):
                counts = lexicon.counts[at[known]]
                base[i] = lexicon.base(counts).sum()
                other = numbers[known] == recurrent.OTHER
                scores[i] += np.log10((counts[other] - DISCOUNT) / max(lexicon.other_tokens, 1)).sum()
                known_tokens.append(int(known.sum()))
                rare.append(words[~known].view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(t[0]) for t in texts], pa.int64()),
                "n_known": pa.array(known_tokens, pa.int64()), "base": base, "score": scores, "rare": pa.array(rare, pa.list_(pa.int64()))})
    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for ``docs (doc_id, text)``.

    The rows for which ``training`` holds are learned from; all are scored.
    Scores are log10 probabilities of the whole text with its end.  A null
    or blank text is just the end.  Rows that repeat an id are scored as one
    document, by the sum of their log-probabilities; other columns are
    ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text", training.alias("_training"))
    learned = texts.where("_training")
    counts = stored(word_counts(learned), "word-counts")
    lexicon, by_number = build_lexicon(counts)
    shared = context.broadcast(lexicon)
    weights = context.broadcast(fit_weights(spread(learned.select("doc_id", "text")), shared, recurrent.new_weights(by_number)))

    scored = texts.select("doc_id", "text").mapInArrow(
        _score(shared, weights), "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>")
    whole = F.struct("n_tokens", "n_known", "base", "score")
    rows = scored.select("doc_id", whole.alias("whole"), F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "rare")).alias("k", "word"))
    rows = rows.select("doc_id", "word", F.when(F.col("k") == 0, F.col("whole")).alias("whole"))
    rare = counts.where(F.col("n") * FREQUENT_WORDS <= lexicon.tokens)
    n, others = F.coalesce("n", F.lit(0)), float(max(lexicon.other_tokens, 1))
    # As many unseen words are assumed as there are rare ones, and share what was taken off the counts.
    unseen = DISCOUNT * max(lexicon.other_distinct, 1) / (lexicon.other_distinct + 1) / others
    base = F.log10((n + SMOOTHING) / F.lit(lexicon.tokens + SMOOTHING * (lexicon.distinct + 1)))
    score = F.log10(F.when(n > 0, (n - DISCOUNT) / F.lit(others)).otherwise(F.lit(unseen)))
    first = F.col("whole").isNotNull()
    return rows.join(rare, "word", "left").groupBy("doc_id").agg(
        F.sum("whole.n_tokens").alias("n_tokens"),
        F.sum(F.when(first, F.col("whole.n_known")).otherwise((n > 0).cast("long"))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        F.sum(F.when(first, F.col("whole.base")).otherwise(base)).alias("base_score"),
        F.sum(F.when(first, F.col("whole.score")).otherwise(score)).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from nine tenths of it."""
    scores = score_texts(spark.read.parquet(table_path(sf_dir, "documents")), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
