"""Report aggregates over the stored tables.

Every report is one plan: scan (with the window pushed to Parquet) ->
filter -> at most one shuffle on the report key, partially aggregated
before the shuffle so a busy attacker address costs one partial row per
task, not one row per alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.lines import credential_line, live_log_line, stored_log_line
from tidewatch.functions.times import in_window, window_bounds


def in_time_window(df: DataFrame, as_of, hours: int, col: str = "event_time") -> DataFrame:
    """Rows strictly inside ``(as_of - hours, as_of)``; ``hours = 0`` keeps everything.

    On a stored table the matching ``event_date`` bounds are added too, so
    only the partitions of the window's dates are listed and read.
    """
    if not hours:
        return df
    rows = df.where(in_window(col, as_of, hours))
    if "event_date" in df.columns:
        start, end = window_bounds(as_of, hours)
        rows = rows.where((F.col("event_date") >= F.to_date(start)) & (F.col("event_date") <= F.to_date(end)))
    return rows


def distinct_sources(df: DataFrame, as_of, hours: int, out: str = "ip") -> DataFrame:
    """Distinct source addresses in the window (the blocklist)."""
    return in_time_window(df, as_of, hours).select(F.col("src_ip").alias(out)).distinct()


def source_locations(attacks: DataFrame, as_of, hours: int) -> DataFrame:
    """One location per source, from its first stored alert in the window (delivery order)."""
    first = in_time_window(attacks, as_of, hours).groupBy("src_ip").agg(
        F.min(F.struct("polled_at", "poll_id", "position", "longitude", "latitude", "geo_address")).alias("f"))
    return first.select(F.col("src_ip").alias("ip"), "f.longitude", "f.latitude", "f.geo_address")


def daily_sources(attacks: DataFrame, requests: DataFrame) -> DataFrame:
    """For each source and event date its stored alerts and requests, and where its first stored alert placed it."""
    first = F.struct("polled_at", "poll_id", "position", "longitude", "latitude", "geo_address")
    rows = attacks.select("event_date", "src_ip", F.lit(1).alias("alert"), first.alias("first")).unionByName(
        requests.select("event_date", "src_ip", F.lit(0).alias("alert")), allowMissingColumns=True)
    return rows.groupBy("event_date", "src_ip").agg(
        F.sum("alert").alias("alerts"), F.sum(1 - F.col("alert")).alias("requests"), F.min("first").alias("first")
    ).select("event_date", "src_ip", "alerts", "requests", "first.*")


def exported_counts(requests: DataFrame, as_of, hours: int, logged: DataFrame | None = None) -> DataFrame:
    """Requests in the window for every source ever logged, zeros included.

    With ``logged (src_ip)``, the sources that were ever logged as the daily
    summary knows them, only the requests of the window's dates are read.
    """
    if logged is None:
        return requests.groupBy("src_ip").agg(
            F.count_if(in_window("event_time", as_of, hours)).cast("bigint").alias("requests"))
    counts = in_time_window(requests, as_of, hours).groupBy("src_ip").agg(F.count("*").alias("requests"))
    return logged.distinct().join(counts, "src_ip", "left").select("src_ip", F.coalesce("requests", F.lit(0)).alias("requests"))


def export_totals(requests: DataFrame, as_of, hours: int, logged: DataFrame | None = None) -> DataFrame:
    """Sources ever logged, sources active in the window, requests in the window (one row)."""
    counts = exported_counts(requests, as_of, hours, logged)
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("sources_total"),
        F.count_if(F.col("requests") > 0).cast("bigint").alias("sources_active"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
    )


def attacker_log_lines(requests: DataFrame, as_of, hours: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Access-log line of every stored request in the window, with its source."""
    rows = in_time_window(requests, as_of, hours)
    line = stored_log_line("dst_ip", "event_time", "method", "url", "status", "body")
    return rows.select("src_ip", "event_id", line.alias("line"), *keep)


def live_log_lines(requests: DataFrame) -> DataFrame:
    """Raw access-log line of every stored request, with the poll that stored it."""
    line = live_log_line("dst_ip", "receipt_text", "method", "uri", "response_text", "body")
    extra = ["_order"] if "_order" in requests.columns else []
    return requests.select("poll_id", "src_ip", "event_id", line.alias("line"), *extra)


def weak_credential_lines(findings: DataFrame, as_of, hours: int, reveal: bool = False) -> DataFrame:
    """One labelled line per finding in the window; equal findings are not merged."""
    rows = in_time_window(findings, as_of, hours)
    return rows.select("event_id", credential_line("service", "user_name", "password", reveal).alias("line"))


def approx_attacker_count(attacks: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per event date, an estimate of the distinct attacker addresses (HyperLogLog++).

    ``relative_sd = 0.01`` keeps every estimate well inside 5% of the
    exact count while each group's sketch stays a few kilobytes.
    """
    dated = attacks.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    return dated.groupBy("event_date").agg(
        F.approx_count_distinct("src_ip", relative_sd).cast("double").alias("sources"))


def attack_sources_per_day(attacks: DataFrame) -> DataFrame:
    """Per event date, the exact number of distinct attacker addresses and of stored alerts.

    Grouped on ``(date, address)`` first, so a busy address collapses to one
    partial row per task before the per-date count.
    """
    dated = attacks.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    per_source = dated.groupBy("event_date", "src_ip").agg(F.count(F.lit(1)).alias("alerts"))
    return per_source.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("alerts").cast("bigint").alias("alerts"))
