"""Report writers.

Every report has one place.  Each run writes a new folder there and then
becomes the current export (see ``runs``), which replaces the previous one
for readers at once and whole.  Nothing is deleted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans.runs import current_run, publish, run_folder, run_name
from tidewatch.session import local_path, shared_dir


def export(spark: SparkSession, place: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder of ``place``, make it the current export, and return it."""
    run = run_name()
    folder = run_folder(place, run)
    write(folder)
    publish(spark, place, run)
    return folder


def export_place(spark: SparkSession, name: str) -> str:
    """Where the report jobs export the report of this name."""
    return f"{shared_dir(spark)}/exports/{name}"


def current_export(spark: SparkSession, name: str) -> str | None:
    """The folder of the latest complete export of a report job, or None; the rows lie beside it in ``rows``."""
    folder = current_run(spark, export_place(spark, name))
    return None if folder is None else folder + "/export"


def exported(rows: DataFrame, name: str, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Compute ``rows`` once, export them with ``write`` to the report's place, and return them.

    The rows are kept beside the export as a table, so reading the returned
    DataFrame does not compute them again.
    """
    spark = rows.sparkSession

    def fill(folder: str) -> None:
        rows.write.parquet(folder + "/rows")
        write(spark.read.schema(rows.schema).parquet(folder + "/rows"), folder + "/export")

    folder = export(spark, export_place(spark, name), fill)
    return spark.read.schema(rows.schema).parquet(folder + "/rows")


def write_lines(df: DataFrame, col: str, target: str) -> None:
    """One text output of the given column, one value per line."""
    df.select(col).write.text(target)


def write_geo_csv(geo: DataFrame, target: str) -> None:
    """Four-column CSV without header: ip, longitude, latitude, geo_address."""
    (geo.select("ip", "longitude", "latitude", "geo_address").write
     .option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(target))


def write_outputs(lines: DataFrame, outputs: list[str], order: list[str], target: str) -> None:
    """One text output for each value of ``outputs``, its lines in order.

    Range partitioning on outputs and order splits a large output over
    several part files whose names keep the order.  There are as many
    writers as shuffle partitions, and at least one for each core, since
    small outputs cost a file each.

    In a local or mounted folder the tasks write these files themselves, in
    the same layout.  Spark's own writer starts several processes there for
    each file, to set its permissions, which takes far longer than the lines.
    """
    spark = lines.sparkSession
    writers = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = lines.withColumns({c: F.nullif(F.col(c).cast("string"), F.lit("")) for c in outputs})  # both go to one output
    dealt = named.repartitionByRange(writers, *outputs, *order).sortWithinPartitions(*outputs, *order)
    folder = local_path(spark, target)
    if folder is None:
        dealt.select(*outputs, "line").write.partitionBy(*outputs).text(target)
        return
    os.makedirs(folder)  # fails where the folder exists, as Spark's writer does
    texts = dealt.select(*outputs, F.col("line").cast("binary"))
    texts.mapInArrow(_write_files(outputs, folder), "files long").agg(F.sum("files")).collect()
    open(f"{folder}/_SUCCESS", "w").close()


def _write_files(outputs: list[str], folder: str):
    """Write the sorted lines of a task, one file for each output.

    A file gets its name when it is complete.  A task that runs again gives
    the same names, so it replaces what the first attempt wrote.  The inner
    functions use nothing of this package, so executors need no copy of it.
    """
    special = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""  # what Spark escapes in the folder name of a partition value

    def output_folder(values: tuple) -> str:
        names = [re.sub(special, lambda m: f"%{ord(m[0]):02X}", v or "") or "__HIVE_DEFAULT_PARTITION__" for v in values]
        return "/".join([folder, *map("{}={}".format, outputs, names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files = TaskContext.get(), 0
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for values, group in groupby(rows, key=lambda row: row[:-1]):
            place = output_folder(values)
            os.makedirs(place, exist_ok=True)
            unfinished = f"{place}/.part-{task.taskAttemptId()}"
            with open(unfinished, "wb") as out:
                out.writelines((line or b"") + b"\n" for *_, line in group)
            os.replace(unfinished, f"{place}/part-{task.partitionId():05d}.txt")
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})
    return run


def write_per_source(lines: DataFrame, order_cols: list[str], target: str) -> None:
    """One text output per attacker address (``src_ip=<ip>/part-*``), lines in ingest order."""
    write_outputs(lines, ["src_ip"], order_cols, target)
