"""Physical plans: no pair-producing joins, no Python row functions, partial aggregation, pushdown."""

import datetime as dt
import os
import tempfile

import pytest

from tidewatch.operators.reports import distinct_sources, in_time_window
from tidewatch.operators.routing import route_alerts
from tidewatch.plans import jobs
from tidewatch.schemas import ALERT_POLLS
from tidewatch.sources.feeds import parse_alert_polls

REPORTS = [
    jobs.blocklist_report, jobs.geo_report, jobs.attacker_log_report, jobs.export_totals, jobs.exported_counts,
    jobs.weak_credential_report, jobs.hosted_domain_report, jobs.blocklist_domain_report, jobs.match_allowlist,
    jobs.attack_alerts_outside_allowlist, jobs.blocklist_outside_allowlist, jobs.route_sensor_events,
    jobs.request_counts, jobs.attacker_traffic, jobs.live_log_report, jobs.approx_attacker_count,
    jobs.attack_sources_per_day, jobs.first_alert_deliveries, jobs.enrich_domains, jobs.attacker_domains,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_pair_joins_or_python_rows(spark, root, job):
    plan = executed_plan(job(spark, os.path.join(root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan


def test_routing_reads_each_address_once(spark):
    records = spark.createDataFrame([("scan", "198.18.0.1"), ("scan", "10.0.0.1"), ("scan", "10.0.0")], "name string, src_ip string")
    routed = route_alerts(records).select("route")
    assert [r.route for r in routed.collect()] == ["attack", "dropped", "rejected"]
    assert routed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_each_response_is_checked_once(spark):
    polls = spark.createDataFrame([(1, "c", dt.datetime(2026, 3, 1), 1, '{"code": 0, "data": {"data": []}}')], ALERT_POLLS)
    plan = parse_alert_polls(polls)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lengthOfJsonArray(") == 1


def test_busy_source_is_combined_before_the_shuffle(spark):
    # One address holds a third of the rows.
    rows = [("198.18.0.1" if i % 3 == 0 else f"198.19.{i % 250}.{i % 200}", dt.datetime(2026, 3, 30, 12))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "src_ip string, event_time timestamp_ntz")
    plan = df.transform(lambda d: distinct_sources(d, "2026-03-31 00:00:00", 24))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_attacker_join_is_keyed_by_address_and_hour(spark, root):
    plan = executed_plan(jobs.attacker_traffic(spark, os.path.join(root, "sf0.001")))
    assert "_hour" in plan
