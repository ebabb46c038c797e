"""Jobs for analysts over a folder of landed tables; each takes ``(spark, base_dir)`` like those in ``jobs``."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewatch.operators import reports as R
from tidewatch.operators import triage as T
from tidewatch.operators.alerts import ATTACK_COLUMNS
from tidewatch.operators.sensor import SENSOR_ALERT_COLUMNS
from tidewatch.operators.traffic import HTTP_LOG_COLUMNS
from tidewatch.plans import jobs
from tidewatch.plans.exports import exported, write_lines
from tidewatch.plans.runs import computed_once
from tidewatch.plans.sql import run_sql_on
from tidewatch.sources.feeds import parse_alert_polls
from tidewatch.sources.tables import read_landed

ANSWERED_ATTACKERS_SQL = """
SELECT src_ip, count(*) AS requests, count(DISTINCT dst_ip) AS targets
FROM http_logs
WHERE status = :status AND src_ip IN (SELECT src_ip FROM attack_alerts) AND src_ip IN (SELECT src_ip FROM sensor_alerts)
GROUP BY src_ip
"""


def alert_coverage_gaps(spark, base):
    polls = parse_alert_polls(read_landed(spark, base, "alert_polls"))
    return T.coverage_gaps(polls.select("collector", "polled_at", "look_back_hours",
                                        F.col("response_error").isNull().alias("is_valid")))


def alert_evidence(spark, base):
    return T.alert_evidence(*jobs.stored_tables(spark, base, "attack_alerts", "http_logs"))


def blocklist_changes(spark, base, as_of=jobs.REPORT_AS_OF, hours=jobs.REPORT_HOURS):
    """The changes to the published blocklist; the new list is exported, one address a line."""
    seen = computed_once(jobs.stored_attacks(spark, base).select("src_ip", "event_time").unionByName(
        jobs.stored_sensor(spark, base)[0].select("src_ip", "event_time")), "seen-attackers")
    changes = T.blocklist_changes(R.distinct_sources(seen, as_of, hours), jobs.read_blocklist(spark, base), seen,
                                  jobs.allowlist_entries(spark, base))
    return exported(changes, jobs.report_name("published-blocklist", hours), lambda rows, folder: write_lines(rows.where("change <> 'remove'"), "ip", folder))


def exposed_accounts(spark, base):
    return T.exposed_accounts(*jobs.stored_tables(spark, base, "weak_credentials", "attack_alerts"))


def attacker_profile(spark, base):
    tables = jobs.stored_tables(spark, base, "attack_alerts", "sensor_alerts", "http_logs", "weak_credentials")
    return T.attacker_profile(*tables, read_landed(spark, base, "reverse_ip_pages"), jobs.allowlist_entries(spark, base))


def sql(spark, base, text=ANSWERED_ATTACKERS_SQL, args=None):
    """A caller's statement on the stored tables; its whole result is exported and returned.

    The default statement counts the answered requests of attackers that both feeds know.
    """
    attacks, findings, requests, sensor = jobs.stored_tables(
        spark, base, "attack_alerts", "weak_credentials", "http_logs", "sensor_alerts")
    tables = {"attack_alerts": attacks.select(*ATTACK_COLUMNS), "weak_credentials": findings,
              "http_logs": requests.select(*HTTP_LOG_COLUMNS), "sensor_alerts": sensor.select(*SENSOR_ALERT_COLUMNS),
              "allowlist": jobs.allowlist_entries(spark, base)}
    result = run_sql_on(spark, tables, text, {"status": 200} if args is None else args)
    return exported(result, "sql", lambda rows, folder: rows.write.json(folder))
