"""Folders that hold several runs, and a list of the complete ones.

Nothing is overwritten or deleted.  Each run writes a new folder
``run=<name>``, and when that is complete adds it to the list ``_runs`` with
one small file.  A reader looks there first, so it never meets a run that is
half-written, and finds the newest one in the same place every time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import fresh_dir


def run_name() -> str:
    """A new name that sorts by time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None where its path does not exist."""
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def run_folder(place: str, run: str) -> str:
    return f"{place.rstrip('/')}/run={run}"


def publish(spark: SparkSession, place: str, run: str) -> None:
    """Make a complete run the current one of its place."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{place.rstrip('/')}/_runs")


def current_run(spark: SparkSession, place: str) -> str | None:
    """The folder of the newest complete run, or None before the first."""
    runs = if_present(lambda: spark.read.schema("run string").parquet(f"{place.rstrip('/')}/_runs"))
    run = None if runs is None else runs.agg(F.max("run")).first()[0]
    return None if run is None else run_folder(place, run)


def computed_once(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder of the shared folder and read them from there.

    For rows that a job needs several times: they are computed once, and the
    files outlast a lost executor.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
