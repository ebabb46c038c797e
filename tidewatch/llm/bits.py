"""A table of bits of fixed size that tells, inside an expression, which values cannot be in a set.

It is made by a query and read as a scalar subquery, so it reaches every task
once.  A value of the set always passes; of the others nearly all fail until
the set is much larger than the table.  Joins that follow stay exact, so the
table only saves shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_WORDS = 1 << 17
"""Size of the table in 64-bit numbers: one megabyte, whatever the size of the set."""


def bit_table(hashes: DataFrame) -> Column:
    """The table of a one-column table of 64-bit hashes, as a scalar subquery; each hash sets two bits."""
    name = hashes.columns[0]
    bits = hashes.select(F.explode(F.expr(f"array({name}, shiftrightunsigned({name}, 32))")).alias("h")).select(
        F.expr(f"CAST(h & {TABLE_WORDS - 1} AS INT)").alias("slot"),
        F.expr("shiftleft(1L, CAST(shiftrightunsigned(h, 20) & 63 AS INT))").alias("bit"))
    slots = hashes.sparkSession.range(TABLE_WORDS).select(F.col("id").cast("int").alias("slot"))
    filled = slots.join(bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")), "slot", "left")
    return filled.agg(F.expr("transform(array_sort(collect_list(struct(slot, coalesce(bits, 0L) AS bits))), s -> s.bits)")).scalar()


def may_contain(table: str, value: str) -> str:
    """SQL condition on the column ``table`` and the 64-bit hash ``value``."""
    return " AND ".join(
        f"({table}[CAST({h} & {TABLE_WORDS - 1} AS INT)] & shiftleft(1L, CAST(shiftrightunsigned({h}, 20) & 63 AS INT))) <> 0"
        for h in (value, f"shiftrightunsigned({value}, 32)"))


def only_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose id in ``column`` is not among ``ids`` (one column)."""
    table = bit_table(ids.select(F.xxhash64(ids.columns[0]).alias("hash")))
    return df.withColumn("_bits", table).where(F.expr(may_contain("_bits", f"xxhash64({column})"))).drop("_bits")
