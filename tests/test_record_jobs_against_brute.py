"""Record-level and sensor jobs against plain-Python versions, on the small and the odd tables."""

import datetime as dt
import json

from tidewatch.plans import jobs

import brute

AS_OF = dt.datetime(2026, 3, 31)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def srt(items):
    return sorted(items, key=repr)


def test_read_sensor_events_and_labels(spark, base):
    events = brute.sensor_events(base)
    cols = ("poll_id", "position", "id", "sip", "dip", "happentime", "event_time", "type", "signame", "payload",
            "loginuser", "message")
    assert rows(jobs.read_sensor_events(spark, base), *cols) == srt(tuple(e[c] for c in cols) for e in events)
    exp = srt((e["poll_id"], e["position"], (e["type"] or "") + " : " + (e["signame"] or ""),
               (None if e["payload"] is None else e["payload"].split(":")[0].replace("账户", ""))
               if e["type"] == brute.WEAK else None) for e in events)
    assert rows(jobs.sensor_labels(spark, base), "poll_id", "position", "label", "service") == exp


def test_route_sensor_events(spark, base):
    entries = brute.allowlist(base)

    def route(e):
        if e["type"] == brute.WEAK:
            return "weak_credential"
        if brute.ip_number(e["sip"]) is None:
            return "rejected"
        if brute.internal(e["sip"]):
            return "internal"
        return "allowlisted" if brute.in_allowlist(e["sip"], entries) else "attack"
    exp = srt((e["poll_id"], e["position"], e["id"], route(e)) for e in brute.sensor_events(base))
    assert rows(jobs.route_sensor_events(spark, base), "poll_id", "position", "id", "route") == exp


def test_sensor_event_count_and_rejects(spark, base):
    polls = brute.load(base, "sensor_polls")
    exp_counts, exp_rejects = [], []
    for p in polls:
        try:
            j = json.loads(p["response"]) if p["response"] is not None else None
        except ValueError:
            j = None
        ok = (isinstance(j, dict) and isinstance(j.get("desc"), str) and "update success" in j["desc"]
              and isinstance(j.get("list"), list))
        if not ok:
            exp_rejects.append((p["poll_id"], "response", None))
            continue
        objs = [e for e in j["list"] if isinstance(e, dict)]
        start = p["polled_at"] - dt.timedelta(minutes=5)
        inside = sum(1 for e in objs if (t := brute.wall_time(e.get("happentime"))) is not None
                     and start < t < p["polled_at"])
        detail = j.get("detail")
        m = detail.get("matchnum") if isinstance(detail, dict) else None
        m = m if isinstance(m, int) and not isinstance(m, bool) else (
            int(m) if isinstance(m, float) and m.is_integer() else None)
        exp_counts.append((p["poll_id"], len(objs), inside, m))
        for i, e in enumerate(j["list"]):
            raw = e.get("id") if isinstance(e, dict) else None
            good = isinstance(e, dict) and ((isinstance(raw, int) and not isinstance(raw, bool))
                                            or (isinstance(raw, str) and raw.isascii() and raw.isdigit()))
            if not good:
                exp_rejects.append((p["poll_id"], "record", i))
    assert rows(jobs.sensor_event_count(spark, base), "poll_id", "records", "in_window", "matchnum") == srt(exp_counts)
    assert rows(jobs.sensor_rejects(spark, base), "poll_id", "kind", "record_position") == srt(exp_rejects)


def test_alert_envelope_rejects(spark, base):
    polls = brute.load(base, "alert_polls")
    exp = []
    for p in polls:
        try:
            j = json.loads(p["response"]) if p["response"] is not None else None
        except ValueError:
            j = None
        code = j.get("code") if isinstance(j, dict) else None
        data = j.get("data") if isinstance(j, dict) else None
        arr = data.get("data") if isinstance(data, dict) else None
        if not (isinstance(code, (int, float)) and not isinstance(code, bool) and code == 0 and isinstance(arr, list)):
            exp.append((p["poll_id"], "response", None))
            continue
        for i, e in enumerate(arr):
            if not isinstance(e, dict):
                exp.append((p["poll_id"], "record", i))
                continue
            eid = brute.text(e.get("事件ID(eventId)"))
            name = brute.text(e.get("事件名称(name)"))
            src = brute.text(e.get("来源IP(srcAddress)"))
            if not eid or (name != brute.WEAK and brute.ip_number(src) is None):
                exp.append((p["poll_id"], "record", i))
    assert rows(jobs.alert_envelope_rejects(spark, base), "poll_id", "kind", "record_position") == srt(exp)


def test_record_level_alert_jobs(spark, base):
    recs = brute.alert_records(base)
    attack = [r for r in recs if brute.route(r) == "attack"]

    def blank(r):
        return r["longitude"] is None or r["latitude"] is None or r["geo_address"] is None
    exp_geo = srt((r["poll_id"], r["position"], "" if blank(r) else r["longitude"], "" if blank(r) else r["latitude"],
                   "" if blank(r) else r["geo_address"], blank(r)) for r in attack)
    assert rows(jobs.default_geo(spark, base), "poll_id", "position", "longitude", "latitude", "geo_address",
                "geo_blank") == exp_geo

    ordered = sorted(recs, key=lambda r: (r["polled_at"], r["poll_id"], r["position"]))
    first, count = {}, {}
    for r in ordered:
        if r["event_id"]:
            first.setdefault(r["event_id"], r)
            count[r["event_id"]] = count.get(r["event_id"], 0) + 1
    assert rows(jobs.drop_seen_events(spark, base), "poll_id", "position", "event_id") == srt(
        (r["poll_id"], r["position"], e) for e, r in first.items())
    assert rows(jobs.first_alert_deliveries(spark, base), "event_id", "poll_id", "position", "name", "deliveries") == srt(
        (e, r["poll_id"], r["position"], r["name"], count[e]) for e, r in first.items())

    srcs = {r["src_ip"] for r in recs if r["src_ip"] is not None}
    exp_flags = srt((s, brute.ip_number(s) is not None, brute.ip_number(s), brute.internal(s)) for s in srcs)
    assert rows(jobs.flag_internal_sources(spark, base), "src_ip", "is_valid", "ip_number", "is_internal") == exp_flags

    def epoch(r):
        t = r["event_time"]
        return None if t is None else int((t - dt.datetime(1970, 1, 1)).total_seconds()) - 8 * 3600
    assert rows(jobs.to_epoch_seconds(spark, base), "poll_id", "position", "epoch_seconds") == srt(
        (r["poll_id"], r["position"], epoch(r)) for r in recs)


def test_windowed_selections(spark, base):
    attacks, weak, _ = brute.ingest_alerts(base)
    inside = [e for e, a in attacks.items() if brute.in_window(a["event_time"], AS_OF, 24)]
    assert rows(jobs.alerts_in_window(spark, base), "event_id") == srt((e,) for e in inside)
    _, sweak = brute.ingest_sensor(base)
    merged = [(e, "alert", w["event_time"]) for e, w in weak.items()]
    merged += [(f"sensor:{i}", "sensor", w["event_time"]) for i, w in sweak.items()]
    assert rows(jobs.merge_weak_credentials(spark, base), "event_id", "feed") == srt((e, f) for e, f, _ in merged)
    assert rows(jobs.weak_credentials_in_window(spark, base), "event_id", "feed") == srt(
        (e, f) for e, f, t in merged if brute.in_window(t, AS_OF, 24))
    entries = brute.allowlist(base)
    recent = {a["src_ip"] for a in attacks.values() if brute.in_window(a["event_time"], AS_OF, 24)}
    assert rows(jobs.blocklist_outside_allowlist(spark, base), "ip") == srt(
        (ip,) for ip in recent if not brute.in_allowlist(ip, entries))
    _, stored = brute.requests(base)
    busiest = max({s["src_ip"] for s in stored.values()} or {"none"},
                  key=lambda ip: sum(1 for s in stored.values() if s["src_ip"] == ip))
    exp = srt((s["event_id"], s["url"], s["status"]) for s in stored.values()
              if s["src_ip"] == busiest and brute.in_window(s["event_time"], AS_OF, 24))
    assert rows(jobs.logs_for_source(spark, base, ip=busiest), "event_id", "url", "status") == exp


def test_read_http_audit(spark, base):
    audit = brute.load(base, "http_audit")
    exp = srt((a["audit_seq"], a["method"], a["body"], a["direction"], brute.whole(a["response_code"]),
               brute.wall_time(a["receipt_time"])) for a in audit)
    assert rows(jobs.read_http_audit(spark, base), "audit_seq", "method", "body", "direction", "status",
                "event_time") == exp
