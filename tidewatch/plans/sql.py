"""Free-form Spark SQL over the stored tables.

Each stored table is registered as a temporary view under its own name;
values are passed as named parameters (``:name``), never pasted into the
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.store import STORED_SCHEMAS, Store


def run_sql_on(spark: SparkSession, tables: dict[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run the caller's SQL on the given tables, with bound parameters."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def run_sql(spark: SparkSession, store: Store, text: str, args: dict | None = None,
            allowlist: DataFrame | None = None) -> DataFrame:
    """Run the caller's SQL on the stored tables, and on ``allowlist`` if given."""
    tables = {name: store.read_or_empty(spark, name) for name in STORED_SCHEMAS}
    return run_sql_on(spark, tables | ({} if allowlist is None else {"allowlist": allowlist}), text, args)
