"""Compression of vectors to short codes: each part is replaced by the number of its nearest codebook entry.

Finding the nearest of all entries for each part is most of the work.  Parts
are therefore placed in the cells of a grid.  For a cell's box, the least and
greatest distance to each entry tell which entries can be the nearest to some
point inside; the others are dominated.  A task remembers the few that are left
for each cell it has met and computes exact distances to these alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import stored
from tidewatch.llm.vectors import matrix, whole_vectors
from tidewatch.sources.tables import spread, table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
CELL_BITS = 5
"""Cells are 2**CELL_BITS wide in each component: narrow enough to leave about ten entries for vectors of length one."""
REMEMBERED = 200_000
"""Cells that a task remembers for each part; when there are more, it starts anew, which costs time only."""
CHUNK = 2048
"""Rows that are compared at a time, which bounds the memory."""


class NearestEntry:
    """The nearest entry of one codebook, ties to the lower number."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        self.cells: dict[bytes, np.ndarray] = {}

    def _remember(self, keys: list[bytes], cells: np.ndarray) -> None:
        """Find the entries that are not dominated in these cells."""
        least = np.zeros((len(cells), len(self.codebook)), np.int64)
        most = np.zeros_like(least)
        for column, values in zip(cells.T, self.codebook.T):
            steps, place = np.unique(column, return_inverse=True)
            low = (steps << CELL_BITS)[:, None]
            high = low + (1 << CELL_BITS) - 1
            least += (np.maximum(np.maximum(low - values, values - high), 0) ** 2)[place]
            most += (np.maximum(abs(values - low), abs(values - high)) ** 2)[place]
        row, entry = np.nonzero(least <= most.min(axis=1)[:, None])
        self.cells.update(zip(keys, np.split(entry, np.searchsorted(row, np.arange(1, len(cells))))))

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest entry, and its squared distance."""
        cells = np.ascontiguousarray(points >> CELL_BITS)
        keys, first, place = np.unique(cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel(),
                                       return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in keys]
        if len(self.cells) > REMEMBERED:
            self.cells.clear()
        new = [i for i, k in enumerate(keys) if k not in self.cells]
        if new:
            self._remember([keys[i] for i in new], cells[first[new]])
        entries = [self.cells[keys[i]] for i in place]
        sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        starts = np.cumsum(sizes) - sizes
        entries = np.concatenate(entries)
        distances = ((np.repeat(points, sizes, axis=0) - self.codebook[entries]) ** 2).sum(axis=1)
        nearest = np.minimum.reduceat(distances, starts)
        hits = np.flatnonzero(distances == np.repeat(nearest, sizes))
        return entries[hits[np.searchsorted(hits, starts)]], nearest


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]):
    """Chunks of a task's rows with their parts, the parts' entries and distances (one row for each part position)."""
    nearest = [NearestEntry(c) for c in codebooks]
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            rows = batch.slice(start, CHUNK)
            parts = np.split(matrix(rows.column("vector")), len(codebooks), axis=1)
            found = [find(p) for find, p in zip(nearest, parts)]
            yield rows, parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def _next_codebooks(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    width = codebooks[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(c), width + 1), np.int64) for c in codebooks]
        for _, parts, entries, _ in _assigned(batches, codebooks):
            for t, part, entry in zip(total, parts, entries):
                np.add.at(t, entry, np.column_stack([part, np.ones(len(part), np.int64)]))
        for k, t in enumerate(total):
            used = np.flatnonzero(t[:, -1])
            yield pa.RecordBatch.from_pydict({"part": np.full(len(used), k), "entry": used, "sums": list(t[used])})

    partial = vectors.mapInArrow(sums, "part long, entry long, sums array<long>")
    rows = partial.groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums"))
    new = [c.copy() for c in codebooks]
    for row in rows.collect():  # at most one row for each entry
        new[row.part][row.entry] = np.array(row.sums[:-1]) // row.sums[-1]
    return new


def compress_vectors(rows: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for the vectors of ``rows (vec_id, label, embedding)``, and the codebooks to read them with.

    The codes have ``vec_id, label, code, error``: a list of entry numbers in
    order of the parts, and the squared distance to the vector they stand for.
    Each codebook starts with the parts of the ``ENTRIES`` smallest ids and is
    fitted to all vectors in ``ROUNDS`` rounds.

    Vectors that ``whole_vectors`` leaves out get no code, nor do those whose
    length differs from that of the smallest id or is no multiple of ``PARTS``.
    Repeated ids are coded row by row; a null id never starts a codebook entry
    unless all ids are null.  A table without vectors gives no codes and no codebooks.
    """
    vectors = stored(whole_vectors(spread(rows), SCALE).where(F.size("vector") % PARTS == 0), "vectors")
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}"
    schema += ", code array<int>, error long"
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return rows.sparkSession.createDataFrame([], schema), []
    vectors = vectors.where(F.size("vector") == len(first[0].vector))
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    codebooks = np.split(np.array([r.vector for r in start], np.int64), PARTS, axis=1)
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(vectors, codebooks)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, entries, distances in _assigned(batches, codebooks):
            yield pa.RecordBatch.from_arrays(
                [chunk.column("vec_id"), chunk.column("label"), pa.array(list(entries.T.astype(np.int32)), pa.list_(pa.int32())),
                 pa.array(distances.sum(axis=0))], ["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(codes, schema), codebooks


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The codes of the ``embeddings`` table in hexadecimal, with the error of each vector and of all with its label."""
    codes, codebooks = compress_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
    codes = stored(codes, "vector-codes")
    totals = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel()).encode()).hexdigest()
    text = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(totals, codes["label"].eqNullSafe(totals["of_label"])).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
