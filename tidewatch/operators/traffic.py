"""Attacker HTTP traffic: method filter, time-windowed attacker join, stored requests.

The attacker join matches each poll's attackers to their flow-audit rows
inside that poll's look-back window.  An equi-join on the address alone
would pair every audit row of a busy address with every poll naming it;
both sides are therefore keyed by ``(src_ip, hour)``: the audit row by its
receipt hour, the poll by every hour its window touches.  Each audit row
then meets only the polls whose window covers its hour, and the exact
strict bounds are checked after the join.

Stored requests need only the first poll that covers them.  They are not
joined with all polls of their hour, but put in order with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import clean_body, request_url
from tidewatch.functions.times import in_window, to_epoch
from tidewatch.schemas import ATTACKER_FLOW_DIRECTION, STORED_METHODS

HTTP_LOG_COLUMNS = ["event_id", "src_ip", "dst_ip", "method", "status", "url", "body", "event_time", "poll_id"]

_BUCKET_SECONDS = 3600


def _hour(ts) -> F.Column:
    return F.floor(to_epoch(ts, 0) / _BUCKET_SECONDS).cast("bigint")


def received_between(audit: DataFrame, low, high) -> DataFrame:
    """Audit rows whose receipt time text lies between two times.

    The text has a fixed width and sorts like the time, so this reaches the
    Parquet scan and skips row groups.  Malformed times are in no window.
    """
    text = "yyyy-MM-dd HH:mm:ss"
    return audit.where((F.col("receipt_time") >= F.date_format(F.lit(low).cast("timestamp_ntz"), text))
                       & (F.col("receipt_time") <= F.date_format(F.lit(high).cast("timestamp_ntz"), text)))


def stored_body(method, body) -> F.Column:
    """POST keeps its cleaned body; GET and HEAD store ''."""
    return F.when(F.col(method) == "POST", clean_body(body)).otherwise(F.lit(""))


def filter_http_methods(audit: DataFrame) -> DataFrame:
    """Rows whose method is exactly GET, HEAD or POST, with the stored body."""
    return audit.where(F.col("method").isin(*STORED_METHODS)).select(
        "audit_seq", "method", stored_body("method", "body").alias("body"))


def filter_http_audit(audit_typed: DataFrame, as_of, hours: int) -> DataFrame:
    """Direction-10 rows received strictly inside the window, any method."""
    return audit_typed.where((F.col("direction") == ATTACKER_FLOW_DIRECTION) & in_window("event_time", as_of, hours)) \
        .select("audit_seq", "event_id", "src_ip", "method", "event_time")


def request_url_and_body(audit: DataFrame) -> DataFrame:
    return audit.select("audit_seq", request_url("dst_ip", "dst_port", "uri").alias("url"),
                        clean_body("body").alias("clean_body"))


def _windows_by_hour(attackers: DataFrame) -> DataFrame:
    """``attackers`` once for each hour that their poll's look-back window touches."""
    start = F.col("polled_at") - F.make_dt_interval(F.lit(0), F.col("look_back_hours"))
    windows = attackers.select(
        "poll_id", "polled_at", "src_ip", start.alias("_start"),
        F.when(F.col("look_back_hours") >= 0,
               F.sequence(_hour(start), _hour(F.col("polled_at")))).alias("_hours"))
    return windows.select("poll_id", "polled_at", "src_ip", "_start", F.explode("_hours").alias("_hour"))


def attacker_traffic(attackers: DataFrame, audit_typed: DataFrame, audit_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(poll, audit row)`` pairs: direction-10 rows of the poll's attackers inside its look-back.

    ``attackers`` has ``poll_id, polled_at, look_back_hours, src_ip``.
    The window is strictly after ``polled_at - look_back_hours`` and
    strictly before ``polled_at``.
    """
    keyed_polls = _windows_by_hour(attackers)
    rows = audit_typed.where((F.col("direction") == ATTACKER_FLOW_DIRECTION) & F.col("event_time").isNotNull()) \
        .select("audit_seq", "src_ip", "event_id", "event_time", *audit_cols) \
        .withColumn("_hour", _hour(F.col("event_time")))
    # The audit side streams and the few polls per (address, hour) are the
    # buffered side, so a busy address never buffers its audit rows.
    pairs = rows.join(keyed_polls, ["src_ip", "_hour"]) \
        .where((F.col("event_time") > F.col("_start")) & (F.col("event_time") < F.col("polled_at")))
    return pairs.select("poll_id", "polled_at", "audit_seq", "src_ip", "event_id", "event_time", *audit_cols)


def request_counts(attackers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per poll and attacker, the number of matched audit rows (0 when none)."""
    counts = pairs.groupBy("poll_id", "src_ip").agg(F.count(F.lit(1)).alias("requests"))
    return attackers.select("poll_id", "src_ip").join(counts, ["poll_id", "src_ip"], "left") \
        .select("poll_id", "src_ip", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))


_RAW = ("dst_ip", "dst_port", "method", "uri", "status", "body", "receipt_time", "response_code")


def _polls_by_end(attackers: DataFrame) -> DataFrame:
    """For each address and hour, the polls ``_polls`` that can be the first to cover a request, by their end ``_at``.

    ``_at`` is null for the polls that end after the hour.  Of those with one
    look-back only the earliest can be the first.  A poll that ends inside the
    hour covers all of it up to its end, since a look-back has whole hours.
    """
    windows = _windows_by_hour(attackers.where("look_back_hours > 0"))
    at = F.when(_hour(F.col("polled_at")) == F.col("_hour"), F.col("polled_at"))
    poll = F.struct("polled_at", "poll_id", "_start")
    return windows.groupBy("src_ip", "_hour", at.alias("_at"), (F.col("polled_at") - F.col("_start")).alias("_look_back")) \
        .agg(F.min(poll).alias("_poll")).groupBy("src_ip", "_hour", "_at").agg(F.array_sort(F.collect_list("_poll")).alias("_polls"))


def _with_first_poll(rows: DataFrame, attackers: DataFrame) -> DataFrame:
    """The requests that a poll of their source covers, with the first such ``_poll``.

    Each hour of an address is passed once, backwards in time: the polls met
    last before a request are the next to end after it.  So a busy address
    costs its requests and its polls, not one times the other.
    """
    rows = rows.where("src_ip IS NOT NULL").withColumn("_hour", _hour(F.col("event_time")))
    both = rows.withColumn("_at", F.col("event_time")).unionByName(_polls_by_end(attackers), allowMissingColumns=True)
    # At equal times the requests come first, since a poll does not cover its own end.
    backwards = Window.partitionBy("src_ip", "_hour").orderBy(F.desc_nulls_first("_at"), F.col("_polls").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.expr("get(filter(_next, p -> event_time > p._start AND event_time < p.polled_at), 0)")
    return both.withColumn("_next", F.last("_polls", ignorenulls=True).over(backwards)) \
        .where("_polls IS NULL").withColumn("_poll", first).where("_poll IS NOT NULL")


def store_requests(attackers: DataFrame, audit_typed: DataFrame) -> DataFrame:
    """HTTP log rows: each event ID once, from the earliest poll, then the lowest audit_seq.

    Only GET, HEAD and POST are stored.  The raw receipt and status texts
    and the uri are kept for the live access-log lines.
    """
    rows = audit_typed.where((F.col("direction") == ATTACKER_FLOW_DIRECTION) & F.col("event_time").isNotNull()
                             & F.col("method").isin(*STORED_METHODS)).select("audit_seq", "src_ip", "event_id", "event_time", *_RAW)
    pairs = _with_first_poll(rows, attackers) \
        .select("audit_seq", "src_ip", "event_id", "event_time", "_poll.polled_at", "_poll.poll_id", *_RAW)
    row = F.struct("polled_at", "poll_id", "audit_seq", "src_ip", "event_time", *_RAW)
    best = pairs.groupBy("event_id").agg(F.min(row).alias("r")).select("event_id", "r.*")
    return best.select(
        "event_id", "src_ip", "dst_ip", "method", "status",
        request_url("dst_ip", "dst_port", "uri").alias("url"),
        stored_body("method", "body").alias("body"),
        "event_time", "poll_id", "polled_at", "audit_seq", "uri",
        F.col("receipt_time").alias("receipt_text"), F.col("response_code").alias("response_text"),
    )


# Reference SQL (DuckDB dialect, landed tables as views) for the audit filters.
_WS = r"[\s\pZ\x{85}\x{0B}]"

FILTER_HTTP_METHODS_SQL = rf"""
SELECT audit_seq, method,
       CASE WHEN method = 'POST' THEN coalesce(regexp_replace(body, '^{_WS}+|{_WS}+$', '', 'g'), '') ELSE '' END AS body
FROM http_audit WHERE method IN ('GET', 'HEAD', 'POST')
"""

REQUEST_URL_AND_BODY_SQL = rf"""
SELECT audit_seq, coalesce(dst_ip, '') || ':' || coalesce(dst_port, '') || coalesce(uri, '') AS url,
       coalesce(regexp_replace(body, '^{_WS}+|{_WS}+$', '', 'g'), '') AS clean_body
FROM http_audit
"""

FILTER_HTTP_AUDIT_SQL = """
SELECT audit_seq, event_id, src_ip, method, t AS event_time FROM (
  SELECT *, CASE WHEN regexp_full_match(receipt_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(receipt_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM http_audit)
WHERE direction = '10' AND t > TIMESTAMP '2026-03-30 00:00:00' AND t < TIMESTAMP '2026-03-31 00:00:00'
"""
