"""Named jobs over a folder of landed tables.

Each job takes ``(spark, base_dir)`` plus keyword parameters and returns a
DataFrame.  Report jobs derive the stored tables from the landed polls in
the same plan (exactly what the ingest jobs store), so a report can run
without a prior ingest; the ``ingest_*`` and ``stream_*`` jobs really write
the stored tables, under a fresh folder of the session's shared folder, and
return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import to_epoch
from tidewatch.operators import alerts as A
from tidewatch.operators import reports as R
from tidewatch.operators.allowlist import match_allowlist as _match_allowlist
from tidewatch.operators.allowlist import outside_allowlist
from tidewatch.operators.enrichment import domain_report, enrich_domains as _enrich_domains, hosted_domains
from tidewatch.operators.routing import default_geo as _default_geo
from tidewatch.operators.routing import route_alerts as _route_alerts
from tidewatch.operators.routing import sensor_labels as _sensor_labels
from tidewatch.operators.sensor import SENSOR_ALERT_COLUMNS, sensor_attacks_of, sensor_decisions, sensor_weak_of, split_sensor
from tidewatch.operators.sensor import route_sensor_events as _route_sensor
from tidewatch.operators.traffic import HTTP_LOG_COLUMNS
from tidewatch.operators import traffic as TR
from tidewatch.plans.ingest import ALERT_FEED, SENSOR_FEED, ingest_alert_batch, ingest_sensor_batch
from tidewatch.plans.compaction import compact, stored_files
from tidewatch.plans.exports import exported, write_geo_csv, write_lines, write_outputs, write_per_source
from tidewatch.plans.runs import computed_once
from tidewatch.plans.store import EVENT_TABLES, Store
from tidewatch.plans.summary import read_summary
from tidewatch.session import fresh_dir
from tidewatch.sources import feeds, lists, pages
from tidewatch.sources.tables import read_landed, stream_source, table_path
from tidewatch.streaming.dedup import read_deduplicated, start_bounded_dedup
from tidewatch.streaming.ingest import start_alert_ingest, start_sensor_ingest

# Reporting cut-off of the landed snapshot and the report look-back.
REPORT_AS_OF = "2026-03-31 00:00:00"
REPORT_HOURS = 24
# Fixed zone of the epoch conversion: UTC+08:00.
EPOCH_UTC_OFFSET_HOURS = 8
# Attacker address of the single-source log query.
LOG_SOURCE_IP = "198.18.7.23"

INGEST_ORDER = ["polled_at", "poll_id", "audit_seq"]
MERGED_WEAK_COLUMNS = ["event_id", "feed", "src_ip", "dst_ip", "service", "user_name", "password", "event_time"]


# --------------------------------------------------------------------------- shared inputs

def _alert_records(spark: SparkSession, base: str) -> DataFrame:
    """The parsed alert records, for jobs that need them more than once."""
    return computed_once(feeds.read_alert_records(read_landed(spark, base, "alert_polls"), extra=("look_back_hours",)),
                         "alert-records")


def _sensor_events(spark: SparkSession, base: str) -> DataFrame:
    return feeds.read_sensor_events(read_landed(spark, base, "sensor_polls"))


def allowlist_entries(spark: SparkSession, base: str) -> DataFrame:
    return lists.load_allowlist(read_landed(spark, base, "allowlist_lines"))


def _audit(spark: SparkSession, base: str) -> DataFrame:
    return feeds.read_http_audit(read_landed(spark, base, "http_audit"))


def stored_alerts(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The attack-alert and alert weak-credential tables an ingest of ``base`` stores."""
    return A.split_alerts(read_alert_records(spark, base))


def stored_attacks(spark: SparkSession, base: str) -> DataFrame:
    return stored_alerts(spark, base)[0]


def stored_requests(spark: SparkSession, base: str) -> DataFrame:
    """The HTTP log table an ingest of ``base`` stores (with its ordering columns)."""
    return _requests_of(_alert_records(spark, base), _audit(spark, base))


def _requests_of(records: DataFrame, audit: DataFrame) -> DataFrame:
    return TR.store_requests(A.batch_attackers(records, keep=("polled_at", "look_back_hours")), audit)


def stored_sensor(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return split_sensor(_sensor_events(spark, base), allowlist_entries(spark, base))


def merged_weak(spark: SparkSession, base: str) -> DataFrame:
    return _merged(stored_alerts(spark, base)[1], stored_sensor(spark, base)[1])


def _merged(alert_weak: DataFrame, sensor_weak: DataFrame) -> DataFrame:
    alert_weak, sensor_weak = alert_weak.withColumn("feed", F.lit(ALERT_FEED)), sensor_weak.withColumn("feed", F.lit(SENSOR_FEED))
    return alert_weak.select(*MERGED_WEAK_COLUMNS).unionByName(sensor_weak.select(*MERGED_WEAK_COLUMNS))


def stored_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    """The named tables that an ingest of ``base`` stores, each computed once and each feed parsed once."""
    made = {}
    if {"attack_alerts", "weak_credentials", "http_logs"} & set(names):
        records = _alert_records(spark, base)
        decisions = computed_once(A.alert_decisions(records), "alert-decisions")
        made["attack_alerts"] = A.attacks_of(decisions)
        if "http_logs" in names:
            made["http_logs"] = computed_once(_requests_of(records, _audit(spark, base)), "http-logs")
    if {"sensor_alerts", "weak_credentials"} & set(names):
        routed = computed_once(sensor_decisions(_sensor_events(spark, base), allowlist_entries(spark, base)), "sensor-decisions")
        made["sensor_alerts"] = sensor_attacks_of(routed)
        if "weak_credentials" in names:
            made["weak_credentials"] = _merged(A.weak_of(decisions), sensor_weak_of(routed))
    return [made[name] for name in names]


# --------------------------------------------------------------------------- readers

def read_alert_records(spark, base):
    return feeds.read_alert_records(read_landed(spark, base, "alert_polls"))


def read_http_audit(spark, base):
    return _audit(spark, base).select(*feeds.HTTP_AUDIT_COLUMNS)


def read_sensor_events(spark, base):
    return _sensor_events(spark, base)


def read_blocklist(spark, base):
    return lists.read_blocklist(read_landed(spark, base, "blocklist_lines"))


def load_allowlist(spark, base):
    """Write the allowlist table and the lines that are none; return the table."""
    def write(rows, folder):
        rows.write.parquet(folder + "/allowlist")
        allowlist_rejects(spark, base).write.parquet(folder + "/allowlist_rejects")

    return exported(allowlist_entries(spark, base), "allowlist", write)


def allowlist_rejects(spark, base):
    return lists.allowlist_rejects(read_landed(spark, base, "allowlist_lines"))


def alert_envelope_rejects(spark, base):
    return feeds.alert_envelope_rejects(read_landed(spark, base, "alert_polls"))


def sensor_rejects(spark, base):
    return feeds.sensor_rejects(read_landed(spark, base, "sensor_polls"))


def audit_rejects(spark, base):
    return feeds.audit_rejects(read_landed(spark, base, "http_audit"))


def extract_hosted_domains(spark, base):
    return pages.extract_hosted_domains(read_landed(spark, base, "reverse_ip_pages"))


def latest_reverse_pages(spark, base):
    return pages.latest_reverse_pages(read_landed(spark, base, "reverse_ip_pages"))


def latest_site_titles(spark, base):
    return pages.latest_site_titles(read_landed(spark, base, "site_titles"))


def latest_whois_records(spark, base):
    return pages.latest_whois_records(read_landed(spark, base, "whois_records"))


# --------------------------------------------------------------------------- record-level

def route_alerts(spark, base):
    return _route_alerts(read_alert_records(spark, base)).select("poll_id", "position", "event_id", "route")


def default_geo(spark, base):
    return _default_geo(read_alert_records(spark, base))


def first_alert_deliveries(spark, base):
    firsts = A.first_deliveries(read_alert_records(spark, base))
    return firsts.select(*feeds.ALERT_RECORD_COLUMNS, "deliveries")


def drop_seen_events(spark, base):
    return A.drop_seen_events(read_alert_records(spark, base))


def flag_internal_sources(spark, base):
    return A.flag_internal_sources(read_alert_records(spark, base))


def ipv4_to_long(spark, base):
    return A.ipv4_numbers(read_landed(spark, base, "http_audit"), "src_ip", "dst_ip")


def to_epoch_seconds(spark, base, utc_offset_hours: float = EPOCH_UTC_OFFSET_HOURS):
    recs = read_alert_records(spark, base)
    return recs.select("poll_id", "position", to_epoch("event_time", utc_offset_hours).alias("epoch_seconds"))


def request_url_and_body(spark, base):
    return TR.request_url_and_body(read_landed(spark, base, "http_audit"))


def filter_http_methods(spark, base):
    return TR.filter_http_methods(read_landed(spark, base, "http_audit"))


def filter_http_audit(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return TR.filter_http_audit(_audit(spark, base), as_of, hours)


def sensor_labels(spark, base):
    return _sensor_labels(_sensor_events(spark, base))


def route_sensor_events(spark, base):
    return _route_sensor(_sensor_events(spark, base), allowlist_entries(spark, base)).select("poll_id", "position", "id", "route")


def sensor_event_count(spark, base):
    return feeds.sensor_event_count(read_landed(spark, base, "sensor_polls"))


# --------------------------------------------------------------------------- stored tables

def ingest_alert_polls(spark, base):
    """Run the alert ingest into a fresh store; return the stored attack alerts."""
    store = Store(fresh_dir(spark, "store"))
    ingest_alert_batch(spark, read_landed(spark, base, "alert_polls"), store, summarise=False)
    return store.read(spark, "attack_alerts").select(*A.ATTACK_COLUMNS)


def ingest_weak_credentials(spark, base):
    """Run the alert ingest into a fresh store; return the stored alert weak credentials."""
    store = Store(fresh_dir(spark, "store"))
    ingest_alert_batch(spark, read_landed(spark, base, "alert_polls"), store, summarise=False)
    return store.read(spark, "weak_credentials").where(F.col("feed") == ALERT_FEED).select(*A.WEAK_COLUMNS)


def ingest_attacker_traffic(spark, base):
    """Run the alert ingest with attacker back-fill into a fresh store; return the stored requests."""
    store = Store(fresh_dir(spark, "store"))
    ingest_alert_batch(spark, read_landed(spark, base, "alert_polls"), store,
                       audit=read_landed(spark, base, "http_audit"), live_log_dir=store.path("live_logs"), summarise=False)
    return store.read(spark, "http_logs").select(*HTTP_LOG_COLUMNS)


def ingest_sensor_polls(spark, base):
    """Run the sensor ingest into a fresh store; return the stored sensor alerts."""
    store = Store(fresh_dir(spark, "store"))
    ingest_sensor_batch(spark, read_landed(spark, base, "sensor_polls"), store,
                        read_landed(spark, base, "allowlist_lines"))
    return store.read(spark, "sensor_alerts").select(*SENSOR_ALERT_COLUMNS)


def ingest_sensor_weak_credentials(spark, base):
    """Run the sensor ingest into a fresh store; return the stored sensor weak credentials."""
    store = Store(fresh_dir(spark, "store"))
    ingest_sensor_batch(spark, read_landed(spark, base, "sensor_polls"), store,
                        read_landed(spark, base, "allowlist_lines"))
    return store.read(spark, "weak_credentials").where(F.col("feed") == SENSOR_FEED).select(*A.WEAK_COLUMNS)


def compact_stored_tables(spark, base, appends=2):
    """Ingest the landed polls in several appends, merge the small files these leave, and return the files of each date."""
    store = Store(fresh_dir(spark, "store"))
    ingest_in_parts(spark, base, store, appends, summarise=False)
    for table in EVENT_TABLES:
        compact(spark, store, table)
    return stored_files(spark, store)


def ingest_in_parts(spark, base, store, parts, **options):
    """Ingest the polls of both feeds in order of time, so many at a time that there are ``parts`` ingests of each."""
    audit, allowlist = read_landed(spark, base, "http_audit"), read_landed(spark, base, "allowlist_lines")
    for name in ("alert_polls", "sensor_polls"):
        polls = read_landed(spark, base, name)
        shares = [k / parts for k in range(1, parts)]
        limits = polls.agg(F.percentile_approx(F.unix_micros(F.col("polled_at").cast("timestamp")), shares, 10_000)).first()[0] or []
        part = F.lit(0)
        for limit in limits:
            part = part + (F.unix_micros(F.col("polled_at").cast("timestamp")) > limit).cast("int")
        for k in range(parts):
            some = polls.where(part == k)
            if name == "alert_polls":
                ingest_alert_batch(spark, some, store, audit=audit, **options)
            else:
                ingest_sensor_batch(spark, some, store, allowlist)


def daily_attacker_summary(spark, base):
    """Run the alert ingest with attacker back-fill into a fresh store; return the daily summary that it keeps."""
    store = Store(fresh_dir(spark, "store"))
    ingest_alert_batch(spark, read_landed(spark, base, "alert_polls"), store, audit=read_landed(spark, base, "http_audit"))
    placed = [F.when(F.col("alerts") > 0, F.col(c)).alias(c) for c in ("longitude", "latitude", "geo_address")]
    return read_summary(spark, store).select("event_date", "src_ip", "alerts", "requests", *placed)


def merge_weak_credentials(spark, base):
    return merged_weak(spark, base)


def weak_credentials_in_window(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return R.in_time_window(merged_weak(spark, base), as_of, hours)


def alerts_in_window(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return R.in_time_window(stored_attacks(spark, base), as_of, hours).select(*A.ATTACK_COLUMNS)


def batch_attackers(spark, base):
    return A.batch_attackers(_alert_records(spark, base))


def attacker_traffic(spark, base):
    attackers = A.batch_attackers(_alert_records(spark, base), keep=("polled_at", "look_back_hours"))
    return TR.attacker_traffic(attackers, _audit(spark, base)).select("poll_id", "audit_seq", "src_ip", "event_id")


def request_counts(spark, base):
    attackers = computed_once(A.batch_attackers(_alert_records(spark, base), keep=("polled_at", "look_back_hours")), "attackers")
    pairs = TR.attacker_traffic(attackers, _audit(spark, base))
    return TR.request_counts(attackers, pairs)


# --------------------------------------------------------------------------- allowlist

def match_allowlist(spark, base):
    return _match_allowlist(computed_once(stored_attacks(spark, base), "attack-alerts"), allowlist_entries(spark, base))


def attack_alerts_outside_allowlist(spark, base):
    attacks = computed_once(stored_attacks(spark, base).select(*A.ATTACK_COLUMNS), "attack-alerts")
    return outside_allowlist(attacks, allowlist_entries(spark, base), "src_ip").select(*A.ATTACK_COLUMNS)


def blocklist_outside_allowlist(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    ips = computed_once(R.distinct_sources(stored_attacks(spark, base), as_of, hours), "attackers")
    return exported(outside_allowlist(ips, allowlist_entries(spark, base), "ip").select("ip"),
                    report_name("blocklist-outside-allowlist", hours), lines_of("ip"))


# --------------------------------------------------------------------------- reports

def lines_of(column):
    """A writer of one text output with one value of ``column`` on each line."""
    return lambda rows, folder: write_lines(rows, column, folder)


def report_name(name, hours):
    """The name under which a report of this look-back is exported; ``exports.current_export`` finds the latest one."""
    return f"{name}-{hours}-hours" if hours else f"{name}-all-history"


def blocklist_report(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return exported(R.distinct_sources(stored_attacks(spark, base), as_of, hours), report_name("blocklist", hours), lines_of("ip"))


def sensor_blocklist_report(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    """The distinct attack sources that the threat sensor stored, as a blocklist."""
    return exported(R.distinct_sources(stored_sensor(spark, base)[0], as_of, hours),
                    report_name("sensor-blocklist", hours), lines_of("ip"))


def blocklist_all_history(spark, base):
    return blocklist_report(spark, base, hours=0)


def geo_report(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return exported(R.source_locations(stored_attacks(spark, base), as_of, hours), report_name("locations", hours), write_geo_csv)


def geo_report_all_history(spark, base):
    return geo_report(spark, base, hours=0)


def approx_attacker_count(spark, base):
    return R.approx_attacker_count(stored_attacks(spark, base))


def attack_sources_per_day(spark, base):
    return R.attack_sources_per_day(stored_attacks(spark, base))


def attacker_log_report(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    """Access-log lines by attacker; the totals of the export are written beside it."""
    requests = computed_once(stored_requests(spark, base), "http-logs")

    def write(rows, folder):
        write_per_source(rows, INGEST_ORDER, folder + "/logs")
        R.export_totals(requests, as_of, hours).coalesce(1).write.json(folder + "/totals")

    lines = R.attacker_log_lines(requests, as_of, hours, keep=tuple(INGEST_ORDER))
    return exported(lines, report_name("attacker-logs", hours), write).drop(*INGEST_ORDER)


def attacker_log_report_all_history(spark, base):
    return attacker_log_report(spark, base, hours=0)


def live_log_report(spark, base):
    """Raw access-log lines by poll and attacker, one output for each pair."""
    lines = R.live_log_lines(stored_requests(spark, base).withColumn("_order", F.struct(*INGEST_ORDER)))
    return exported(lines, "live-logs", lambda rows, folder: write_outputs(rows, ["poll_id", "src_ip"], ["_order"], folder)).drop("_order")


def export_totals(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return R.export_totals(stored_requests(spark, base), as_of, hours)


def exported_counts(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return R.exported_counts(stored_requests(spark, base), as_of, hours)


def distinct_log_sources(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return R.distinct_sources(stored_requests(spark, base), as_of, hours, out="src_ip")


def logs_for_source(spark, base, ip=LOG_SOURCE_IP, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    rows = R.in_time_window(stored_requests(spark, base).where(F.col("src_ip") == ip), as_of, hours)
    return rows.select("event_id", "dst_ip", "event_time", "method", "url", "status", "body")


def weak_credential_report(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS, reveal=True):
    return exported(R.weak_credential_lines(merged_weak(spark, base), as_of, hours, reveal),
                    report_name("credentials" if reveal else "masked-credentials", hours), lines_of("line"))


def weak_credential_report_all_history(spark, base, reveal=True):
    return weak_credential_report(spark, base, hours=0, reveal=reveal)


# --------------------------------------------------------------------------- enrichment

def attacker_domains(spark, base):
    attackers = stored_attacks(spark, base).select(F.col("src_ip").alias("ip"))
    return hosted_domains(attackers, read_landed(spark, base, "reverse_ip_pages"))


def enrich_domains(spark, base):
    domains = pages.extract_hosted_domains(read_landed(spark, base, "reverse_ip_pages"))
    return _enrich_domains(domains, read_landed(spark, base, "site_titles"), read_landed(spark, base, "whois_records"))


def hosted_domain_report(spark, base, as_of=REPORT_AS_OF, hours=REPORT_HOURS):
    return _domain_report(spark, base, R.distinct_sources(stored_attacks(spark, base), as_of, hours), report_name("attacker-domains", hours))


def blocklist_domain_report(spark, base):
    return _domain_report(spark, base, read_blocklist(spark, base), "blocklist-domains")


def _domain_report(spark, base, addresses, name):
    blocks = domain_report(addresses, read_landed(spark, base, "reverse_ip_pages"),
                           read_landed(spark, base, "site_titles"), read_landed(spark, base, "whois_records"))
    return exported(blocks, name, lines_of("block"))


# --------------------------------------------------------------------------- streams

def stream_alert_ingest(spark, base, max_files_per_trigger=None):
    """Stream the landed alert polls to completion; return the stored attack alerts."""
    root = fresh_dir(spark, "stream-alerts")
    store = Store(root + "/store")
    q = start_alert_ingest(spark, stream_source(base, "alert_polls"), store, root + "/checkpoint",
                           available_now=True, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return store.read_or_empty(spark, "attack_alerts").select(*A.ATTACK_COLUMNS)


def stream_attacker_traffic(spark, base, max_files_per_trigger=None):
    """Stream the alert polls with attacker back-fill; return the stored requests."""
    root = fresh_dir(spark, "stream-traffic")
    store = Store(root + "/store")
    q = start_alert_ingest(spark, stream_source(base, "alert_polls"), store, root + "/checkpoint",
                           audit_source=table_path(base, "http_audit"), live_log_dir=root + "/live_logs",
                           available_now=True, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return store.read_or_empty(spark, "http_logs").select(*HTTP_LOG_COLUMNS)


def stream_sensor_ingest(spark, base, max_files_per_trigger=None):
    """Stream the landed sensor polls to completion; return the stored sensor alerts."""
    root = fresh_dir(spark, "stream-sensor")
    store = Store(root + "/store")
    q = start_sensor_ingest(spark, stream_source(base, "sensor_polls"), store, root + "/checkpoint",
                            allowlist_source=table_path(base, "allowlist_lines"), available_now=True,
                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return store.read_or_empty(spark, "sensor_alerts").select(*SENSOR_ALERT_COLUMNS)


def stream_bounded_dedup(spark, base, max_files_per_trigger=None):
    """Stream the alert polls through the deduplication with bounded memory; return kept and set-aside records."""
    root = fresh_dir(spark, "stream-dedup")
    start_bounded_dedup(spark, stream_source(base, "alert_polls"), root + "/out", root + "/checkpoint", available_now=True,
                        max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_deduplicated(spark, root + "/out")
