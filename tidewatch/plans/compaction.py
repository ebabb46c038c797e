"""Merging the many small files that frequent appends leave in the stored tables.

Compaction looks at the dates that were appended to since the last one.
Where a date has more files than its size needs, its rows are written anew to
a folder of this run.  The IDs of all rows that were appended since then are
added to an index in hash buckets, so later ingests read few of them.  At the
end one small file makes the new layout current.

Until then readers and ingests use the old layout, and a run that is stopped
midway leaves only files that no layout names.  Replaced files are kept, since a
reader may still use them; ``superseded_folders`` lists them for deletion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans.runs import if_present, run_folder, run_name
from tidewatch.plans.store import (DAILY_SOURCES, EVENT_TABLES, LAYOUT_SCHEMA, NO_DATE, STORED_SCHEMAS, Layout, Store, id_bucket,
                                   id_columns, newest_of_each_date)

FILE_BYTES = 128 * 1024 * 1024
ID_RUNS = 8
"""When the ID index has this many runs, they are merged into one."""


def _files(rows: DataFrame) -> DataFrame:
    """Each file with its date, run, size and number of rows; reads no column."""
    return rows.groupBy("event_date", "run", F.col("_metadata.file_path").alias("path")).agg(
        F.first("_metadata.file_size").alias("bytes"), F.count("*").alias("rows"))


def _merge(rows: DataFrame, dates: DataFrame, target: str) -> None:
    """Write the rows of each date to its number of ``writers``, sorted by source."""
    sized = rows.join(F.broadcast(dates), rows["event_date"].eqNullSafe(dates["of_date"]))
    # Hashing the poll too spreads a busy source over all files of its date.
    dealt = sized.withColumn("writer", F.pmod(F.xxhash64("src_ip", "poll_id"), "writers")).repartition("event_date", "writer")
    dealt.sortWithinPartitions("event_date", "src_ip").select(*rows.columns).write.partitionBy("event_date").parquet(target)


def compact(spark: SparkSession, store: Store, table: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge the small files of an event table or of the daily summary; without appends since the last time this does nothing."""
    layout = store.layout(spark, table)
    recent = store.folders(spark, table, (), layout.open_run)
    if recent is None:
        return
    base, run = store.path(table), run_name()
    new = _files(recent).select("event_date").distinct().collect()
    touched = {r.event_date for r in new}
    settled = tuple((r, d) for r, d in layout.settled if d not in touched)
    open_folders = tuple((layout.open_run, d) for d in touched)
    changed = tuple((r, d) for r, d in layout.settled if d in touched) + open_folders

    sizes = _files(store.folders(spark, table, changed, None)).groupBy("event_date").agg(
        F.count("*").alias("files"), F.greatest(F.lit(1), F.expr(f"sum(bytes) DIV {file_bytes}")).alias("writers")).collect()
    small = [(r.event_date, r.writers) for r in sizes if r.files > r.writers]  # one row for each date at most
    merged = {d for d, _ in small}
    if small:
        rows = store.folders(spark, table, tuple(f for f in changed if f[1] in merged), None)
        rows = rows.select(*STORED_SCHEMAS[table].names)
        _merge(newest_of_each_date(rows) if table == DAILY_SOURCES else rows, spark.createDataFrame(small, "of_date date, writers long"), run_folder(base, run))
    settled += tuple(f for f in changed if f[1] not in merged) + tuple((run, d) for d in merged)
    ids = () if table == DAILY_SOURCES else _index(spark, store, table, layout, recent, run)
    _publish(spark, store, table, Layout(layout.version + 1, f"after-{run}", settled, ids))


def _index(spark: SparkSession, store: Store, table: str, layout: Layout, recent: DataFrame, run: str) -> tuple:
    """Add the IDs of recent rows to the index as a new run, and return its runs."""
    parts = [recent.select(*id_columns(table)).withColumn("bucket", id_bucket())]
    runs = layout.id_runs
    if len(runs) >= ID_RUNS:
        parts.append(store.ids(spark, table, runs))
        runs = ()
    rows = reduce(DataFrame.unionByName, parts)
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(run_folder(store.path(table) + "/_ids", run))
    return (*runs, run)


def _publish(spark: SparkSession, store: Store, table: str, layout: Layout) -> None:
    """Make a layout the current one, by a single file."""
    rows = [("open", layout.open_run, None), *[("ids", r, None) for r in layout.id_runs], *[("rows", r, d) for r, d in layout.settled]]
    spark.createDataFrame([(layout.version, *r) for r in rows], LAYOUT_SCHEMA).coalesce(1).write.mode("append").parquet(
        store.path(table) + "/_layouts")


def stored_files(spark: SparkSession, store: Store) -> DataFrame:
    """``table_name, event_date, stored_rows, files`` for each date with rows of each event table."""
    parts = []
    for table in EVENT_TABLES:
        layout = store.layout(spark, table)
        rows = store.folders(spark, table, layout.settled, layout.open_run)
        if rows is not None:
            parts.append(_files(rows).groupBy(F.lit(table).alias("table_name"), "event_date").agg(
                F.sum("rows").alias("stored_rows"), F.count("*").alias("files")))
    if not parts:
        return spark.createDataFrame([], "table_name string, event_date date, stored_rows long, files long")
    return reduce(DataFrame.unionByName, parts)


def superseded_folders(spark: SparkSession, store: Store, table: str) -> list[str]:
    """Folders with rows that the current layout does not name: replaced ones, and those of runs that were stopped.

    They can be deleted once no reader uses an older layout, while no compaction runs.
    """
    layout, base = store.layout(spark, table), store.path(table)
    rows = if_present(lambda: spark.read.schema(STORED_SCHEMAS[table]).option("basePath", base).parquet(base))
    found = [] if rows is None else rows.where(F.col("run") != layout.open_run).select("run", "event_date").distinct().collect()
    return sorted(f"{run_folder(base, r.run)}/event_date={r.event_date or NO_DATE}" for r in found
                  if (r.run, r.event_date) not in set(layout.settled))
