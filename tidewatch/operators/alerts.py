"""First-wins storage of alert records, and the per-poll attacker sets.

Delivery order is ``(polled_at, poll_id, position)``.  "First wins" is a
``min`` over a struct that starts with those three fields, computed with a
hash aggregate that combines partially before the shuffle, instead of a
window that sorts every delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.ip import ipv4_to_long, is_internal
from tidewatch.operators.routing import ATTACK, WEAK_CREDENTIAL, geo_default, route_alerts

ATTACK_COLUMNS = ["event_id", "src_ip", "dst_ip", "longitude", "latitude", "geo_address",
                  "event_time", "alert_type", "poll_id"]
WEAK_COLUMNS = ["event_id", "src_ip", "dst_ip", "service", "user_name", "password", "event_time", "poll_id"]

_ORDER = ["polled_at", "poll_id", "position"]
_PRIOR = "prior_weak_credential"


def has_event_id(col: str = "event_id") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def _poll_key() -> Column:
    return F.struct("polled_at", "poll_id")


def alert_decisions(records: DataFrame, prior_weak: DataFrame | None = None) -> DataFrame:
    """One row per event ID with its first attack delivery ``a``, its first
    weak-password delivery ``w`` and the poll ``w_poll`` of its first
    weak-password finding (stored earlier or in these records).

    ``records`` are alert records in any order with ``polled_at``,
    ``poll_id`` and ``position``.  ``prior_weak`` holds already stored
    findings (``event_id, polled_at, poll_id``).
    """
    lon, lat, addr, _ = geo_default()
    routed = route_alerts(records).where(has_event_id() & F.col("route").isin(ATTACK, WEAK_CREDENTIAL))
    routed = routed.select(
        "event_id", "route", *_ORDER, "src_ip", "dst_ip", "event_time",
        F.col("name").alias("alert_type"), lon.alias("longitude"), lat.alias("latitude"),
        addr.alias("geo_address"), "service", "user_name", "password")
    if prior_weak is not None:
        prior = prior_weak.select("event_id", F.lit(_PRIOR).alias("route"), "polled_at", "poll_id")
        routed = routed.unionByName(prior, allowMissingColumns=True)
    is_attack = F.col("route") == ATTACK
    is_weak = F.col("route") == WEAK_CREDENTIAL
    attack_row = F.struct(*_ORDER, "src_ip", "dst_ip", "longitude", "latitude", "geo_address",
                          "event_time", "alert_type")
    weak_row = F.struct(*_ORDER, "src_ip", "dst_ip", "service", "user_name", "password", "event_time")
    return routed.groupBy("event_id").agg(
        F.min(F.when(is_attack, attack_row)).alias("a"),
        F.min(F.when(is_weak | (F.col("route") == _PRIOR), _poll_key())).alias("w_poll"),
        F.min(F.when(is_weak, weak_row)).alias("w"),
    )


def attacks_of(decisions: DataFrame) -> DataFrame:
    """Stored attacks: the first attack delivery, unless the ID was a finding of a strictly earlier poll.

    The first attack delivery either precedes every finding's poll (and
    wins) or no later attack delivery can win either, so the one
    aggregation of ``alert_decisions`` decides it.
    """
    a_poll = F.struct(F.col("a.polled_at").alias("polled_at"), F.col("a.poll_id").alias("poll_id"))
    keep = F.col("a").isNotNull() & (F.col("w_poll").isNull() | (a_poll <= F.col("w_poll")))
    return decisions.where(keep).select("event_id", "a.*")


def weak_of(decisions: DataFrame) -> DataFrame:
    """Stored weak-password findings: the first weak-password delivery of each ID."""
    return decisions.where(F.col("w").isNotNull()).select("event_id", "w.*")


def first_weak_of(decisions: DataFrame) -> DataFrame:
    """The poll ``w_poll`` of the first weak-password finding of each event ID that has one."""
    return decisions.where(F.col("w_poll").isNotNull()).select("event_id", "w_poll")


def split_alerts(records: DataFrame, prior_weak: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Attack alerts and weak-password findings, each event ID stored once."""
    decisions = alert_decisions(records, prior_weak)
    return attacks_of(decisions), weak_of(decisions)


def attack_rows(attacks: DataFrame) -> DataFrame:
    return attacks.select(*ATTACK_COLUMNS)


def weak_rows(weak: DataFrame) -> DataFrame:
    return weak.select(*WEAK_COLUMNS)


def batch_attackers(records: DataFrame, prior_weak: DataFrame | None = None,
                    keep: tuple[str, ...] = (), first_weak: DataFrame | None = None) -> DataFrame:
    """Distinct ``(poll_id, src_ip)`` of each poll's attack-routed records.

    Events already stored count; event IDs that were weak-password findings
    of a strictly earlier poll do not.  Where the decisions on these records
    are made already, ``first_weak_of`` them saves finding the findings again.
    """
    routed = route_alerts(records)
    if first_weak is None:
        weak_keys = routed.where((F.col("route") == WEAK_CREDENTIAL) & has_event_id()) \
            .select("event_id", "polled_at", "poll_id")
        if prior_weak is not None:
            weak_keys = weak_keys.unionByName(prior_weak.select("event_id", "polled_at", "poll_id"))
        first_weak = weak_keys.groupBy("event_id").agg(F.min(_poll_key()).alias("w_poll"))
    first_weak = first_weak.withColumnRenamed("event_id", "_key")
    attacks = routed.where(F.col("route") == ATTACK).withColumn("_key", spread_missing_key("event_id"))
    checked = attacks.join(first_weak, "_key", "left") \
        .where(F.col("w_poll").isNull() | (_poll_key() <= F.col("w_poll")))
    return checked.select("poll_id", "src_ip", *keep).distinct()


def spread_missing_key(col: str) -> Column:
    """A join key that is the column, or for a null or empty value a per-delivery text that matches nothing.

    Rows without a key would otherwise all meet in one shuffle partition.
    """
    filler = F.concat(F.lit("\u0000"), F.col("poll_id").cast("string"), F.lit("/"), F.col("position").cast("string"))
    return F.when(F.col(col).isNotNull() & (F.col(col) != ""), F.col(col)).otherwise(filler)


def first_deliveries(records: DataFrame) -> DataFrame:
    """First delivery of every non-empty event ID, with its number of deliveries."""
    cols = [c for c in records.columns if c not in _ORDER and c != "event_id"]
    best = records.where(has_event_id()).groupBy("event_id").agg(
        F.min(F.struct(*_ORDER, *cols)).alias("f"), F.count(F.lit(1)).alias("deliveries"))
    return best.select("f.polled_at", "f.poll_id", "f.position", "event_id",
                       *[F.col("f." + c) for c in cols], "deliveries")


def drop_seen_events(records: DataFrame) -> DataFrame:
    """Records whose event ID no earlier poll delivered; within a poll, its first position only."""
    firsts = records.where(has_event_id()).groupBy("event_id").agg(
        F.min(F.struct(*_ORDER)).alias("f"))
    return firsts.select(F.col("f.poll_id").alias("poll_id"), F.col("f.position").alias("position"),
                         "event_id")


def flag_internal_sources(records: DataFrame) -> DataFrame:
    """Per distinct source text: validity, number and private-range flag."""
    distinct = records.select("src_ip").where(F.col("src_ip").isNotNull()).distinct()
    number = ipv4_to_long("src_ip")
    return distinct.select(
        "src_ip", number.isNotNull().alias("is_valid"), number.alias("ip_number"),
        is_internal(number).alias("is_internal"))


def ipv4_numbers(texts: DataFrame, *cols: str) -> DataFrame:
    """Per distinct non-null text of the given columns: its IPv4 number or null."""
    unioned = None
    for c in cols:
        part = texts.select(F.col(c).alias("ip"))
        unioned = part if unioned is None else unioned.unionByName(part)
    distinct = unioned.where(F.col("ip").isNotNull()).distinct()
    return distinct.select("ip", ipv4_to_long("ip").alias("ip_number"))


__all__ = ["ATTACK_COLUMNS", "WEAK_COLUMNS", "batch_attackers", "drop_seen_events",
           "first_deliveries", "flag_internal_sources", "ipv4_numbers", "split_alerts"]


# Reference SQL (DuckDB dialect, landed tables as views): the IPv4 number by octet.
IPV4_NUMBERS_SQL = r"""
SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                 AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                 AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
            THEN ((TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT)) * 256
                  + TRY_CAST(split_part(ip, '.', 3) AS BIGINT)) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_number
FROM (SELECT src_ip AS ip FROM http_audit UNION SELECT dst_ip FROM http_audit) WHERE ip IS NOT NULL
"""
