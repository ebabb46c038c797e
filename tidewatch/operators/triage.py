"""Questions that analysts ask of the stored tables: what was missed, what matters, who is exposed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import to_epoch
from tidewatch.operators.allowlist import flag_allowlisted, outside_allowlist
from tidewatch.operators.enrichment import hosted_domains


def coverage_gaps(polls: DataFrame) -> DataFrame:
    """The stretches between a collector's first and last poll that no valid poll's look-back covers.

    ``polls`` has ``collector, polled_at, look_back_hours, is_valid``.
    ``failed_polls`` counts the collector's invalid polls from the gap's
    start to its end.  How far earlier polls reach is found within each
    date and over one row for each date, so a collector's whole history is
    never sorted in one task.
    """
    covers = polls.where("is_valid AND look_back_hours > 0").select(
        "collector", (F.col("polled_at") - F.make_dt_interval(F.lit(0), F.col("look_back_hours"))).alias("start"),
        F.col("polled_at").alias("end"))
    limits = polls.groupBy("collector").agg(F.array(F.min("polled_at"), F.max("polled_at")).alias("limits")) \
        .select("collector", F.explode("limits").alias("start")).withColumn("end", F.col("start"))
    stretches = covers.unionByName(limits).withColumn("date", F.to_date("start"))
    before = (Window.unboundedPreceding, -1)
    reach = stretches.groupBy("collector", "date").agg(F.max("end").alias("reach")).select(
        "collector", "date",
        F.max("reach").over(Window.partitionBy("collector").orderBy("date").rowsBetween(*before)).alias("earlier_dates"))
    same_date = F.max("end").over(Window.partitionBy("collector", "date").orderBy("start", "end").rowsBetween(*before))
    gaps = (stretches.withColumn("same_date", same_date).join(reach, ["collector", "date"])
            .select("collector", F.greatest("same_date", "earlier_dates").alias("gap_start"), F.col("start").alias("gap_end"))
            .where("gap_end > gap_start"))
    failed = polls.where("NOT is_valid").select("collector", "polled_at", F.to_date("polled_at").alias("date"))
    by_date = gaps.withColumn("date", F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))))
    inside = F.col("polled_at").between(F.col("gap_start"), F.col("gap_end"))
    return by_date.join(failed, ["collector", "date"], "left").groupBy("collector", "gap_start", "gap_end").agg(
        F.count_if(F.coalesce(inside, F.lit(False))).alias("failed_polls"))


def alert_evidence(attacks: DataFrame, requests: DataFrame, hours: int = 1) -> DataFrame:
    """For each stored alert the attacker's requests less than ``hours`` away, those to the target, and those answered there."""
    low, high = (F.col("event_time") + sign * F.make_dt_interval(F.lit(0), F.lit(hours)) for sign in (-1, 1))
    alerts = attacks.select("event_id", "src_ip", "dst_ip", low.alias("low"), high.alias("high"))
    answered = F.col("status").between(200, 299)
    times = requests.where("event_time IS NOT NULL").select(
        "src_ip", "dst_ip", F.col("event_time").alias("time"), F.lit(1).alias("requests"), F.lit(1).alias("target_requests"),
        F.coalesce(answered, F.lit(False)).cast("int").alias("succeeded"))
    columns = ["requests", "target_requests", "succeeded"]
    found = _sums_between(alerts, times, ["src_ip"], columns[:1]).unionByName(
        _sums_between(alerts, times, ["src_ip", "dst_ip"], columns[1:]), allowMissingColumns=True)
    none = attacks.select("event_id", *[F.lit(0).cast("long").alias(c) for c in columns])
    return found.unionByName(none).groupBy("event_id").agg(*[F.sum(c).alias(c) for c in columns])


def _sums_between(spans: DataFrame, events: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Terms by ``event_id`` that add up to the sums of ``columns`` over the events of equal ``keys`` strictly between ``low`` and ``high``.

    No span meets single events: the sum is that of the whole hours from the one
    of ``low`` to the one before that of ``high``, less the running total of the
    first up to ``low``, plus the running total of the last before ``high``.
    """
    def hour(time):
        return F.floor(to_epoch(time, 0) / 3600).cast("long")

    by_time = events.groupBy(*keys, "time").agg(*[F.sum(c).alias(c) for c in columns]).withColumn("hour", hour(F.col("time")))
    by_hour = by_time.groupBy(*keys, "hour").agg(*[F.sum(c).alias(c) for c in columns])
    hours = spans.select("event_id", *keys, F.explode(F.sequence(hour(F.col("low")), hour(F.col("high")))).alias("hour"),
                         hour(F.col("high")).alias("last")).where("hour < last")
    whole = hours.join(by_hour, [*keys, "hour"]).select("event_id", *columns)

    # At equal times a span's end comes before the events and its start after them.
    ends = F.explode(F.array(F.struct(F.col("high").alias("time"), F.lit(0).alias("place"), F.lit(1).alias("sign")),
                             F.struct(F.col("low").alias("time"), F.lit(2).alias("place"), F.lit(-1).alias("sign"))))
    points = spans.where("low IS NOT NULL").select("event_id", *keys, ends.alias("end")).select("event_id", *keys, "end.*")
    line = by_time.withColumn("place", F.lit(1)).unionByName(points.withColumn("hour", hour(F.col("time"))), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "hour").orderBy("time", "place").rowsBetween(Window.unboundedPreceding, 0)
    totals = line.select("event_id", "sign", *[F.sum(c).over(so_far).alias(c) for c in columns]).where("sign IS NOT NULL")
    return whole.unionByName(totals.select("event_id", *[(F.col("sign") * F.col(c)).alias(c) for c in columns]))


def blocklist_changes(current: DataFrame, published: DataFrame, seen: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Which addresses to add to a published blocklist, to keep in it or to remove from it.

    ``current (ip)`` are the addresses to block, of which trusted ones are
    left out; ``seen (src_ip, event_time)`` tells when each was last seen.
    """
    block = outside_allowlist(current.distinct(), allowlist, "ip").withColumn("is_current", F.lit(True))
    listed = published.select("ip").distinct().withColumn("is_published", F.lit(True))
    last = seen.groupBy(F.col("src_ip").alias("ip")).agg(F.max("event_time").alias("last_seen"))
    change = F.when(F.col("is_current").isNull(), "remove").when(F.col("is_published").isNull(), "add").otherwise("keep")
    return block.join(listed, "ip", "full").join(last, "ip", "left").select("ip", change.alias("change"), "last_seen")


def exposed_accounts(findings: DataFrame, attacks: DataFrame) -> DataFrame:
    """Each account with a weak password once, and how many attackers its server has had.

    An account is a server, a service in any letter case, and a user name.
    """
    accounts = findings.groupBy("dst_ip", F.lower("service").alias("service"), "user_name").agg(
        F.count("*").alias("findings"), F.count_distinct("password").alias("passwords"),
        F.count_distinct("src_ip").alias("sources"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    attackers = attacks.where("dst_ip IS NOT NULL").groupBy("dst_ip").agg(F.count_distinct("src_ip").alias("attackers"))
    return accounts.join(attackers, "dst_ip", "left").select(
        "dst_ip", "service", "user_name", "findings", "passwords", "sources",
        F.coalesce("attackers", F.lit(0)).alias("attackers"), "first_seen", "last_seen")


def attacker_profile(attacks: DataFrame, sensor_alerts: DataFrame, requests: DataFrame, findings: DataFrame,
                     pages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """One row for each attacker address with everything stored about it."""
    first = F.struct("polled_at", "poll_id", "position", "longitude", "latitude", "geo_address")
    seen = attacks.select("src_ip", "dst_ip", "event_time", F.lit("alert").alias("kind"), first.alias("place"))
    for rows, kind in ((sensor_alerts, "sensor"), (requests, "request")):
        seen = seen.unionByName(rows.select("src_ip", "dst_ip", "event_time", F.lit(kind).alias("kind")), allowMissingColumns=True)
    profile = seen.groupBy("src_ip").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        *[F.count_if(F.col("kind") == kind).alias(name)
          for kind, name in (("alert", "alerts"), ("sensor", "sensor_alerts"), ("request", "requests"))],
        F.count_distinct("dst_ip").alias("targets"), F.min("place").getField("geo_address").alias("geo_address"))
    weak = findings.where("src_ip IS NOT NULL").groupBy("src_ip").agg(F.count("*").alias("weak_findings"))
    domains = hosted_domains(seen, pages, "src_ip").groupBy(F.col("ip").alias("src_ip")).agg(F.count("domain").alias("domains"))
    known = flag_allowlisted(profile.join(weak, "src_ip", "left").join(domains, "src_ip", "left"), allowlist, "src_ip")
    return known.select("src_ip", "first_seen", "last_seen", "alerts", "sensor_alerts", "requests", "targets",
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("weak_findings", "domains")],
                        "geo_address", F.col("allowlisted").alias("trusted"))
