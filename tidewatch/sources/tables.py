"""Reading the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.schemas import LANDED


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema (never inferred)."""
    return spark.read.schema(LANDED[name]).parquet(table_path(base_dir, name))


def read_landed_path(spark: SparkSession, path: str, schema) -> DataFrame:
    """A landed table at an explicit path (file or folder), with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def stream_source(base_dir: str, name: str) -> str:
    """Source path of a landed table for a file stream.

    A landing folder is streamed as it is; a single landed file is named by
    a one-file glob pattern, because a file stream source takes folders or
    patterns only.
    """
    path = table_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a narrow input over the cluster's cores before heavy per-row work.

    Landed poll responses and pages are few rows of large text; a small
    file is one Parquet row group and so one task.  Large inputs already
    have at least as many splits as cores and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
