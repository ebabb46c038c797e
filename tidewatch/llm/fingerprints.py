"""Order MinHash fingerprints of texts, which follow edit distance rather than shared words alone.

The k-mers are runs of ``K`` words.  Each k-mer is numbered by its occurrence
in the text, the hash range is cut into ``BINS`` parts, and in each part the
two smallest numbered k-mers are selected.  Their hashes, taken in the order
in which they stand in the text, give that part's mark.  Moving a passage
changes the order and so the marks, which a plain set of k-mers would not
show.

Everything is built-in SQL functions on one row.  A hash and a place share one
64-bit number, so one sort of plain numbers brings equal k-mers together by
place, which numbers them.  Each k-mer is then hashed with its number, and a
second sort brings the parts together and puts the smallest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 3
BINS = 64
PLACE_BITS = 28
"""Bits for a k-mer's place in the text; the other 36 hold a hash."""

_PLACE_MASK = (1 << PLACE_BITS) - 1
_BIN = "shiftrightunsigned({}, 58)"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of the column ``text`` as a new column ``name``.

    A fingerprint is a string of marks of five characters, one for each part
    of the hash range that has a k-mer.  Runs of over twelve characters
    without white space count as several words.  A text of fewer than ``K``
    words is one k-mer; a null, empty or blank text has the empty
    fingerprint.
    """
    kmer = ", ".join(f"get(_words, i + {k})" for k in range(K))
    df = df.withColumn("_words", F.expr(f"regexp_extract_all(coalesce({text}, ''), '\\\\S{{1,12}}', 0)"))
    df = df.withColumn("_kmers", F.expr(
        f"if(size(_words) = 0, CAST(array() AS ARRAY<BIGINT>), sort_array(transform("
        f"sequence(0, greatest(size(_words) - {K}, 0)), i -> (xxhash64({kmer}) & {~_PLACE_MASK}L) | i)))")).drop("_words")
    identity = "shiftright({}, %d)" % PLACE_BITS
    df = df.withColumn("_runs", F.expr(
        f"if(size(_kmers) = 0, CAST(array() AS ARRAY<INT>), filter(sequence(0, size(_kmers) - 1), "
        f"i -> i = 0 OR {identity.format('_kmers[i]')} <> {identity.format('_kmers[i - 1]')}))"))
    df = df.withColumn("_kmers", F.expr(
        "sort_array(flatten(transform(_runs, (s, r) -> transform("
        "slice(_kmers, s + 1, coalesce(get(_runs, r + 1), size(_kmers)) - s), "
        f"(k, n) -> (xxhash64({identity.format('k')}, n) & {~_PLACE_MASK}L) | (k & {_PLACE_MASK}L)))))")).drop("_runs")
    starts = (f"filter(sequence(0, size(_kmers) - 1), i -> i = 0 OR {_BIN.format('_kmers[i]')} <> {_BIN.format('_kmers[i - 1]')})")
    first, second = "_kmers[i]", "get(_kmers, i + 1)"
    paired = f"coalesce({_BIN.format(second)} = {_BIN.format(first)}, false)"
    ahead = f"({first} & {_PLACE_MASK}L) < ({second} & {_PLACE_MASK}L)"
    mark = (f"CASE WHEN NOT {paired} THEN hash({identity.format(first)}) "
            f"WHEN {ahead} THEN hash({identity.format(first)}, {identity.format(second)}) "
            f"ELSE hash({identity.format(second)}, {identity.format(first)}) END")
    return df.withColumn(name, F.expr(
        f"if(size(_kmers) = 0, '', array_join(transform({starts}, i -> concat("
        f"char(CAST(48 + {_BIN.format(first)} AS INT)), right(lpad(hex({mark}), 16, '0'), 4))), ''))")).drop("_kmers")


def likeness(a: str, b: str) -> Column:
    """The share, from 0 to 1, of the hash range's parts in which two fingerprints agree.

    Parts that are empty in both do not count.  Two empty fingerprints are
    alike (1); a null one gives null.
    """
    marks = "regexp_extract_all({}, '(?s).{{5}}', 0)"
    parts = "regexp_replace({}, '(?s)(.).{{4}}', '$1')"
    both = f"size(array_intersect({marks.format(a)}, {marks.format(b)}))"
    used = f"size(array_union(split({parts.format(a)}, ''), split({parts.format(b)}, '')))"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D WHEN {a} = '' OR {b} = '' THEN 0D "
                  f"WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({both} AS DOUBLE) / {used} END")


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs (doc_id, text)``; rows are kept as they are."""
    return with_fingerprint(docs.select("doc_id", "text"), "text", "fingerprint").select("doc_id", "fingerprint")
