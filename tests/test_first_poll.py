"""Which poll stores a request: the first that ends after it and whose look-back reaches it."""

import datetime as dt
import random

from tidewatch.operators.traffic import store_requests
from tidewatch.sources.feeds import read_http_audit

DAY = dt.datetime(2026, 3, 1)
AUDIT = ("audit_seq long, event_id string, src_ip string, dst_ip string, dst_port string, method string, uri string, "
         "response_code string, body string, receipt_time string, direction string")


def tables(spark, polls, requests):
    attackers = spark.createDataFrame(polls, "poll_id long, polled_at timestamp_ntz, look_back_hours int, src_ip string")
    audit = [(i, f"e{i}", ip, "10.0.0.1", "80", "GET", "/", "200", None, str(at), "10") for i, (ip, at) in enumerate(requests)]
    return attackers, read_http_audit(spark.createDataFrame(audit, AUDIT))


def test_requests_go_to_the_first_poll_that_covers_them(spark):
    rng = random.Random(5)
    addresses = ["198.18.0.1", "198.18.0.2", "198.18.0.3"]
    # Few different minutes, so that polls end together, on the hour and at the time of a request.
    minute = lambda hours: DAY + dt.timedelta(minutes=10 * rng.randrange(6 * hours))
    polls = [(i, minute(30), rng.choice([-1, 0, 1, 1, 2, 5, 24]), rng.choice(addresses[:2])) for i in range(60)]
    requests = [(rng.choice(addresses), minute(30)) for _ in range(600)]
    expected = {}
    for i, (ip, at) in enumerate(requests):
        covering = [(end, poll) for poll, end, hours, source in polls
                    if source == ip and end - dt.timedelta(hours=hours) < at < end]
        if covering:
            expected[f"e{i}"] = min(covering)[1]
    stored = store_requests(*tables(spark, polls, requests)).select("event_id", "poll_id").collect()
    assert {r.event_id: r.poll_id for r in stored} == expected
    assert len(stored) == len(expected) > 100


def test_requests_of_a_busy_source_are_not_joined_with_its_polls(spark):
    polls = [(i, DAY + dt.timedelta(hours=1, seconds=i), 1, "198.18.0.1") for i in range(100)]
    stored = store_requests(*tables(spark, polls, [("198.18.0.1", DAY + dt.timedelta(hours=1, seconds=i)) for i in range(100)]))
    assert {r.event_id: r.poll_id for r in stored.collect()} == {f"e{i}": i + 1 for i in range(99)}
    assert "Join" not in stored._jdf.queryExecution().executedPlan().toString()
