"""Groups of documents whose texts are equal up to white space.

A copied text may make up a large part of all rows, so the frequent texts are
taken out first.  Spark's frequent-items sketch, a Misra-Gries summary of fixed
size, names the digests that may be frequent; one aggregation counts them
exactly.  These verified groups are few, so they are broadcast and settle their
documents where these are read.  The remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import stored
from tidewatch.sources.tables import table_path

FREQUENT = 1_000
"""How many digests may be broadcast, which bounds that table to a few hundred kilobytes.  A text that makes up more than
about one in ``FREQUENT`` rows is never shuffled."""
COUNTERS = 10_000
"""Counters of the summary; it misses no digest with more than about 4 in ``COUNTERS`` of all rows."""


def text_digest(text: str) -> Column:
    """SHA-256 of a text in UTF-8 after replacing each run of ASCII white space by one space; a null text is an empty one."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("group_size"))


def _frequent_groups(rows: DataFrame) -> DataFrame:
    """The exact groups of at most ``FREQUENT`` digests, among them every very frequent one."""
    summary = rows.select(F.xxhash64("digest").alias("hash")).agg(
        F.expr(f"approx_top_k(hash, {FREQUENT}, {COUNTERS})").alias("items"))
    likely = summary.select(F.explode("items.item").alias("hash"))
    return _groups(rows.join(F.broadcast(likely), F.xxhash64("digest") == likely["hash"], "left_semi")).where("group_size > 1")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs (doc_id, text)`` the row of equal text that stays, and the size of their group.

    Gives ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts
    the row with the smallest id stays; rows without an id come last.  Rows that
    repeat an id and a text are copies like others: one row of each group is
    ``kept``, never more.  Other columns are ignored; an empty table gives no rows.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(text_digest("text").alias("digest"), place.alias("place")), "digests")
    frequent = F.broadcast(stored(_frequent_groups(rows), "frequent-digests"))
    settled = rows.join(frequent, "digest")
    others = rows.join(frequent, "digest", "left_anti")
    repeated = _groups(others).where("group_size > 1")
    grouped = settled.unionByName(others.join(repeated, "digest", "left"), allowMissingColumns=True)
    first = F.coalesce("first", "place")
    return grouped.select(
        "place.doc_id", first["doc_id"].alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (first["row"] == F.col("place.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The groups of equal texts of the ``documents`` table."""
    return exact_copies(spark.read.parquet(table_path(sf_dir, "documents")))
