"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewatch.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    The files survive the loss of executors, unlike cached blocks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored_links(links: DataFrame) -> tuple[DataFrame, dict]:
    """Write the links, and tell by their number and a checksum whether a round has changed them."""
    seen = Observation()
    counted = links.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    return stored(counted, "links"), seen.get


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of a table of links ``(a, b)``.

    ``component`` is the smallest node that is reachable.  Each round links
    every node's larger neighbours, then its smaller ones, to the smallest
    neighbour, until the links are stars.  Rounds grow with the logarithm of
    the longest path; no round makes more links than it read.  Nulls and
    loops are ignored; a table without links gives no rows.
    """
    links, before = _stored_links(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while before["n"]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.expr(
            "CASE WHEN b = low THEN array(struct(a AS a, low AS b)) ELSE array(struct(b AS a, low AS b)) END"
        )).alias("link")).select("link.*").distinct()
        links, mark = _stored_links(small)
        if mark == before:
            break
        before = mark
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
