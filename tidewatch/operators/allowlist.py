"""Address-in-network matching against the allowlist.

A range join written as an equi-join: for each prefix length present in
the allowlist (33 at most), the address is shifted right by ``32 - len``
and joined on ``(prefix_len, network >> (32 - len))``.  Only the distinct
addresses are expanded, never the event rows, and the allowlist side is
never broadcast by hint: adaptive execution broadcasts it when its runtime
size is small and otherwise keeps a shuffled hash or sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.ip import ipv4_to_long

MAX_PREFIX_LENGTHS = 33


def _shift(number, bits):
    return F.call_function("shiftright", number, bits)


def address_matches(addresses: DataFrame, ip_col: str, entries: DataFrame) -> DataFrame:
    """``(ip_col, entry)`` for every distinct address and every entry containing it."""
    lengths = sorted(r[0] for r in entries.select("prefix_len").distinct().collect())
    if len(lengths) > MAX_PREFIX_LENGTHS:
        raise ValueError("prefix lengths must lie in 0-32")
    distinct = addresses.select(F.col(ip_col)).where(F.col(ip_col).isNotNull()).distinct() \
        .withColumn("_n", ipv4_to_long(ip_col)).where(F.col("_n").isNotNull())
    if not lengths:
        return distinct.select(ip_col, F.lit(None).cast("string").alias("entry")).where(F.lit(False))
    expanded = distinct.select(ip_col, "_n", F.explode(F.array(*[F.lit(x) for x in lengths])).alias("prefix_len"))
    keyed = expanded.withColumn("_key", _shift(F.col("_n"), 32 - F.col("prefix_len")))
    nets = entries.select("entry", "prefix_len", _shift(F.col("network"), 32 - F.col("prefix_len")).alias("_key"))
    return keyed.join(nets, ["prefix_len", "_key"]).select(ip_col, "entry")


def matched_addresses(addresses: DataFrame, ip_col: str, entries: DataFrame) -> DataFrame:
    """Distinct matched addresses with the sorted distinct entry texts containing them."""
    return address_matches(addresses, ip_col, entries).groupBy(ip_col).agg(
        F.array_sort(F.collect_set("entry")).alias("entries"))


def match_allowlist(alerts: DataFrame, entries: DataFrame, ip_col: str = "src_ip") -> DataFrame:
    """Alerts whose source lies in at least one allowlist entry, with those entries."""
    matched = matched_addresses(alerts, ip_col, entries)
    return alerts.join(matched, ip_col).select("event_id", ip_col, "entries")


def outside_allowlist(df: DataFrame, entries: DataFrame, ip_col: str) -> DataFrame:
    """Rows whose address lies in no allowlist entry (invalid addresses included)."""
    matched = address_matches(df, ip_col, entries).select(ip_col).distinct()
    return df.join(matched, ip_col, "left_anti")


def flag_allowlisted(df: DataFrame, entries: DataFrame, ip_col: str, row_key: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``allowlisted``: whether the address lies in some entry.

    ``row_key`` columns, when given, spread rows without an address over
    the shuffle instead of sending them all to one partition.
    """
    matched = address_matches(df, ip_col, entries).select(F.col(ip_col).alias("_key")).distinct() \
        .withColumn("allowlisted", F.lit(True))
    key = F.col(ip_col)
    if row_key:
        filler = F.concat(F.lit("\u0000"), *[F.col(c).cast("string") for c in row_key])
        key = F.when(key.isNotNull(), key).otherwise(filler)
    return df.withColumn("_key", key).join(matched, "_key", "left").drop("_key").withColumn(
        "allowlisted", F.coalesce("allowlisted", F.lit(False)))
