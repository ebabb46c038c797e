"""Ingest jobs: landed polls -> stored tables.

One function per feed handles one batch of polls, whether the batch is the
whole landed table (a batch job) or one micro-batch of a stream.  Stored
keys are read afresh on every call, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.alerts import alert_decisions, attacks_of, batch_attackers, first_weak_of, weak_of
from tidewatch.operators.reports import live_log_lines
from tidewatch.operators.sensor import sensor_attacks_of, sensor_decisions, sensor_weak_of
from tidewatch.operators.traffic import received_between, store_requests
from tidewatch.plans.exports import write_outputs
from tidewatch.plans.runs import computed_once, if_present, run_folder, run_name
from tidewatch.plans.store import Store, append_new, stored_matches
from tidewatch.plans.summary import update_summary
from tidewatch.sources.feeds import (alert_records_with_status, alert_rejects_of, parse_alert_polls,
                                     parse_sensor_polls, read_http_audit, sensor_records_with_status,
                                     sensor_rejects_of)
from tidewatch.sources.lists import load_allowlist

ALERT_FEED = "alert"
SENSOR_FEED = "sensor"
REJECT_KEY = ["poll_id", "kind", "record_position"]
FINDING_KEY = ["feed", "event_id"]
LIVE_LOG_INDEX = "poll_id long, run string"


def _prior_weak(spark: SparkSession, store: Store, records: DataFrame) -> DataFrame | None:
    """The alert feed's stored findings that share an event ID with these records."""
    found = stored_matches(spark, store, "weak_credentials", records.where("event_id IS NOT NULL"), ["event_id"],
                           ["event_id", "polled_at", "poll_id", "feed"])
    return None if found is None else found.where(F.col("feed") == ALERT_FEED).drop("feed")


def ingest_alert_batch(spark: SparkSession, polls: DataFrame, store: Store,
                       audit: DataFrame | None = None, live_log_dir: str | None = None, summarise: bool = True) -> None:
    """Route and store one batch of alert polls; optionally back-fill the attackers' requests.

    Without ``summarise`` the daily summary is left as it is, for a store that no report over long history will read.

    Order of appends: rejects, attack alerts, weak credentials, HTTP logs, summary.
    Attack alerts go before weak credentials because an attack is checked
    against the findings of earlier polls only; with that order a replayed
    batch can never see its own findings as earlier ones.
    """
    parsed = parse_alert_polls(polls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.count()  # the rejects read it in two branches at a time, which would both parse
        append_new(spark, store, "alert_rejects", alert_rejects_of(parsed), REJECT_KEY)
        records = alert_records_with_status(parsed).where("is_object")
        prior_weak = _prior_weak(spark, store, records)
        decisions = computed_once(alert_decisions(records, prior_weak), "alert-decisions")
        read_polls = parsed.drop("items", "response_error")  # kept beside the parse, so that no response is read again
        append_new(spark, store, "attack_alerts", attacks_of(decisions), ["event_id"])
        findings = weak_of(decisions).withColumn("feed", F.lit(ALERT_FEED))
        append_new(spark, store, "weak_credentials", findings, FINDING_KEY)
        if audit is not None:
            low, high = read_polls.agg(F.min(_window_start()), F.max("polled_at")).first()
            if low is not None:
                attackers = batch_attackers(records, keep=("polled_at", "look_back_hours"), first_weak=first_weak_of(decisions))
                requests = store_requests(attackers, read_http_audit(received_between(audit, low, high)))
                append_new(spark, store, "http_logs", computed_once(requests, "requests"), ["event_id"])
                if live_log_dir:
                    write_live_logs(requests_of_polls(spark, store, read_polls), live_log_dir)
        if summarise:
            update_summary(spark, store, _dates_of(records, read_polls))
    finally:
        parsed.unpersist()


def _window_start():
    return F.col("polled_at") - F.make_dt_interval(F.lit(0), F.greatest("look_back_hours", F.lit(0)))


def _dates_of(records: DataFrame, polls: DataFrame) -> DataFrame:
    """The event dates of which these polls can have stored alerts or requests."""
    windows = F.explode(F.sequence(F.to_date(_window_start()), F.to_date("polled_at"))).alias("event_date")
    return records.select(F.to_date("event_time").alias("event_date")).unionByName(polls.select(windows))


def requests_of_polls(spark: SparkSession, store: Store, polls: DataFrame) -> DataFrame:
    """The stored HTTP-log rows that these polls stored, read back from the table.

    Live logs are written from the table, not from the rows being appended,
    so a batch whose logs were lost gets them when it is replayed.  Only the
    event dates the polls' look-back windows can reach are read.
    """
    logs = store.read_or_empty(spark, "http_logs")
    low, high = polls.agg(F.min(F.to_date(_window_start())), F.max(F.to_date("polled_at"))).first()
    dated = logs.where((F.col("event_date") >= F.lit(low)) & (F.col("event_date") <= F.lit(high)))
    return dated.join(polls.select("poll_id").distinct(), "poll_id", "left_semi")


def live_log_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(poll_id, run)``: the folder ``run=<run>`` under ``out_dir`` that holds each poll's live logs."""
    path = f"{out_dir.rstrip('/')}/_index"
    index = if_present(lambda: spark.read.schema(LIVE_LOG_INDEX).parquet(path))
    return spark.range(0).selectExpr("id AS poll_id", "'' AS run").where(F.lit(False)) if index is None else index


def read_live_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(poll_id, src_ip, value)``: every live log line once, from the indexed folders."""
    lines = spark.read.schema("value string, run string, poll_id long, src_ip string").text(out_dir)
    return lines.join(live_log_index(spark, out_dir), ["run", "poll_id"], "left_semi").select("poll_id", "src_ip", "value")


def write_live_logs(requests: DataFrame, out_dir: str) -> None:
    """One text output per poll and attacker address, for the polls that have none yet.

    Each call writes a new folder ``run=<time>`` under ``out_dir`` and then
    adds its polls to the index there (``_index``).  A folder that a crash left half-written is not in
    the index, so its polls are written again, and a poll in the index is
    never written twice: the indexed folders hold each line exactly once,
    whatever was replayed.

    Range partitioning on ``(poll, address, order)`` splits a busy
    attacker's lines over several ordered part files instead of one task.
    """
    spark = requests.sparkSession
    new = requests.join(live_log_index(spark, out_dir).select("poll_id").distinct(), "poll_id", "left_anti")
    lines = live_log_lines(new.withColumn("_order", F.struct("polled_at", "poll_id", "audit_seq")))
    run = run_name()
    write_outputs(lines, ["poll_id", "src_ip"], ["_order"], run_folder(out_dir, run))
    new.select("poll_id").distinct().withColumn("run", F.lit(run)).repartition(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/_index")


def ingest_sensor_batch(spark: SparkSession, polls: DataFrame, store: Store, allowlist_lines: DataFrame) -> None:
    """Route and store one batch of sensor polls against the current allowlist."""
    parsed = parse_sensor_polls(polls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.count()
        append_new(spark, store, "sensor_rejects", sensor_rejects_of(parsed), REJECT_KEY)
        events = sensor_records_with_status(parsed).where("is_object")
        decisions = computed_once(sensor_decisions(events, load_allowlist(allowlist_lines)), "sensor-decisions")
        append_new(spark, store, "sensor_alerts", sensor_attacks_of(decisions), ["event_id"])
        findings = sensor_weak_of(decisions).withColumn("feed", F.lit(SENSOR_FEED))
        append_new(spark, store, "weak_credentials", findings, FINDING_KEY)
    finally:
        parsed.unpersist()
