"""The analysts' jobs against plain-Python versions of them."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewatch.operators.triage import coverage_gaps
from tidewatch.plans import triage

import brute

AS_OF = dt.datetime(2026, 3, 31)


def keyed(df, *key):
    rows = df.collect()
    found = {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in rows}
    assert len(found) == len(rows)
    return found


def is_valid(response):
    try:
        body = json.loads(response or "")
    except ValueError:
        return False
    code = body.get("code") if isinstance(body, dict) else None
    data = body.get("data") if isinstance(body, dict) else None
    return type(code) in (int, float) and code == 0 and isinstance(data, dict) and isinstance(data.get("data"), list)


def gaps_of(polls):
    """Gaps by walking each collector's covered stretches in order."""
    out = {}
    for collector in {p[0] for p in polls}:
        own = [p for p in polls if p[0] == collector]
        reach, last = min(p[1] for p in own), max(p[1] for p in own)
        covers = sorted((t - dt.timedelta(hours=h), t) for _, t, h, ok in own if ok and h > 0)
        for start, end in [*covers, (last, last)]:
            if start > reach:
                out[collector, reach] = (start, sum(not ok and reach <= t <= start for _, t, _, ok in own))
            reach = max(reach, end)
    return out


def test_coverage_gaps(spark, base):
    polls = [(p["collector"], p["polled_at"], p["look_back_hours"], is_valid(p["response"])) for p in brute.load(base, "alert_polls")]
    assert keyed(triage.alert_coverage_gaps(spark, base), "collector", "gap_start") == gaps_of(polls)


def test_coverage_gaps_over_dates_and_edges(spark):
    """Polls made up for the test: a long gap, touching windows, a failed first and last poll, a single poll."""
    day = dt.datetime(2026, 3, 1)
    hours = [("a", 0, 1, False), ("a", 5, 2, True), ("a", 7, 2, True), ("a", 80, 1, True), ("a", 30, 1, False),
             ("a", 79, 0, True), ("a", 90, 3, False), ("b", 4, 1, False), ("c", 0, 1, True), ("c", 40, 48, True)]
    polls = [(c, day + dt.timedelta(hours=t), h, ok) for c, t, h, ok in hours]
    df = spark.createDataFrame(polls, "collector string, polled_at timestamp_ntz, look_back_hours int, is_valid boolean")
    found = keyed(coverage_gaps(df), "collector", "gap_start")
    assert found == gaps_of(polls)
    assert len(found) == 3
    assert coverage_gaps(df.where(F.lit(False))).count() == 0


def test_alert_evidence(spark, base):
    attacks, (_, stored) = brute.ingest_alerts(base)[0], brute.requests(base)
    exp = {}
    for event_id, a in attacks.items():
        near = [s for s in stored.values() if a["event_time"] is not None and s["src_ip"] == a["src_ip"]
                and abs(s["event_time"] - a["event_time"]) < dt.timedelta(hours=1)]
        target = [s for s in near if s["dst_ip"] is not None and s["dst_ip"] == a["dst_ip"]]
        exp[event_id,] = (len(near), len(target), sum(200 <= (s["status"] or 0) <= 299 for s in target))
    assert keyed(triage.alert_evidence(spark, base), "event_id") == exp


def test_blocklist_changes(spark, base):
    entries = brute.allowlist(base)
    seen = [(a["src_ip"], a["event_time"]) for a in brute.ingest_alerts(base)[0].values()]
    seen += [(a["sip"], a["event_time"]) for a in brute.ingest_sensor(base)[0].values()]
    current = {ip for ip, t in seen if brute.in_window(t, AS_OF, 24) and not brute.in_allowlist(ip, entries)}
    published = {r["line"].strip() for r in brute.load(base, "blocklist_lines")} - {""}
    exp = {}
    for ip in current | published:
        change = "remove" if ip not in current else "keep" if ip in published else "add"
        exp[ip,] = (change, max((t for x, t in seen if x == ip and t is not None), default=None))
    assert keyed(triage.blocklist_changes(spark, base), "ip") == exp


def findings_of(base):
    out = [(w["src_ip"], w["dst_ip"], w["service"], w["user_name"], w["password"], w["event_time"])
           for w in brute.ingest_alerts(base)[1].values()]
    return out + [(w["sip"], w["dip"], w["service"], w["loginuser"], w["message"], w["event_time"])
                  for w in brute.ingest_sensor(base)[1].values()]


def test_exposed_accounts(spark, base):
    groups = {}
    for f in findings_of(base):
        groups.setdefault((f[1], None if f[2] is None else f[2].lower(), f[3]), []).append(f)
    attacks = brute.ingest_alerts(base)[0].values()
    exp = {}
    for key, rows in groups.items():
        times = [f[5] for f in rows if f[5] is not None]
        exp[key] = (len(rows), len({f[4] for f in rows} - {None}), len({f[0] for f in rows} - {None}),
                    len({a["src_ip"] for a in attacks if key[0] is not None and a["dst_ip"] == key[0]}),
                    min(times, default=None), max(times, default=None))
    assert keyed(triage.exposed_accounts(spark, base), "dst_ip", "service", "user_name") == exp


def test_attacker_profile_and_sql(spark, base):
    attacks, (_, stored), entries = brute.ingest_alerts(base)[0], brute.requests(base), brute.allowlist(base)
    seen = {"alert": [(a["src_ip"], a["dst_ip"], a["event_time"]) for a in attacks.values()],
            "sensor": [(a["sip"], a["dip"], a["event_time"]) for a in brute.ingest_sensor(base)[0].values()],
            "request": [(s["src_ip"], s["dst_ip"], s["event_time"]) for s in stored.values()]}
    places, pages, weak = {}, brute.latest_pages(base), [f[0] for f in findings_of(base)]
    for a in sorted(attacks.values(), key=lambda a: (a["polled_at"], a["poll_id"], a["position"])):
        places.setdefault(a["src_ip"], a["geo_address"])
    exp = {}
    for ip in {row[0] for rows in seen.values() for row in rows}:
        own = [row for rows in seen.values() for row in rows if row[0] == ip]
        times = [t for _, _, t in own if t is not None]
        domains = {d for _, d in brute.page_domains(pages[ip]["html"])} if ip in pages else set()
        exp[ip,] = (min(times, default=None), max(times, default=None), *[sum(r[0] == ip for r in rows) for rows in seen.values()],
                    len({d for _, d, _ in own} - {None}), weak.count(ip), len(domains), places.get(ip),
                    bool(brute.in_allowlist(ip, entries)))
    assert keyed(triage.attacker_profile(spark, base), "src_ip") == exp

    both = {r[0] for r in seen["alert"]} & {r[0] for r in seen["sensor"]}
    answered = {}
    for s in stored.values():
        if s["src_ip"] in both and s["status"] == 200:
            answered.setdefault((s["src_ip"],), []).append(s["dst_ip"])
    assert keyed(triage.sql(spark, base), "src_ip") == {k: (len(v), len(set(v) - {None})) for k, v in answered.items()}
