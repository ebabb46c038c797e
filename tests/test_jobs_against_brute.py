"""Each job against a plain-Python version of it, on the small and the odd tables."""

import datetime as dt

from tidewatch.plans import jobs

import brute

AS_OF = dt.datetime(2026, 3, 31)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_read_alert_records(spark, base):
    got = rows(jobs.read_alert_records(spark, base), "poll_id", "position", "event_id", "name", "src_ip",
               "dst_ip", "receipt_text", "event_time", "longitude", "latitude", "geo_address", "service",
               "user_name", "password")
    exp = sorted((r["poll_id"], r["position"], r["event_id"], r["name"], r["src_ip"], r["dst_ip"],
                  r["receipt_text"], r["event_time"], r["longitude"], r["latitude"], r["geo_address"],
                  r["service"], r["user_name"], r["password"]) for r in brute.alert_records(base))
    assert got == exp


def test_route_alerts(spark, base):
    got = rows(jobs.route_alerts(spark, base), "poll_id", "position", "route")
    exp = sorted((r["poll_id"], r["position"], brute.route(r)) for r in brute.alert_records(base))
    assert got == exp


def test_ingest_alert_polls(spark, base):
    attacks, _, _ = brute.ingest_alerts(base)
    cols = ("event_id", "src_ip", "dst_ip", "longitude", "latitude", "geo_address", "event_time", "alert_type", "poll_id")
    exp = sorted(tuple(a[c] for c in cols) for a in attacks.values())
    assert rows(jobs.ingest_alert_polls(spark, base), *cols) == exp
    assert rows(jobs.stored_attacks(spark, base), *cols) == exp


def test_ingest_weak_credentials(spark, base):
    _, weak, _ = brute.ingest_alerts(base)
    cols = ("event_id", "src_ip", "dst_ip", "service", "user_name", "password", "event_time", "poll_id")
    exp = sorted(tuple(w[c] for c in cols) for w in weak.values())
    assert rows(jobs.ingest_weak_credentials(spark, base), *cols) == exp


def test_batch_attackers(spark, base):
    _, _, attackers = brute.ingest_alerts(base)
    exp = sorted((a["poll_id"], a["src_ip"]) for a in attackers)
    assert rows(jobs.batch_attackers(spark, base), "poll_id", "src_ip") == exp


def test_attacker_traffic_and_counts(spark, base):
    pairs, stored = brute.requests(base)
    exp_pairs = sorted((p["poll_id"], a["audit_seq"], a["src_ip"], a["event_id"]) for p, a, _ in pairs)
    assert rows(jobs.attacker_traffic(spark, base), "poll_id", "audit_seq", "src_ip", "event_id") == exp_pairs
    counts = {}
    for p, a, _ in pairs:
        counts[(p["poll_id"], a["src_ip"])] = counts.get((p["poll_id"], a["src_ip"]), 0) + 1
    _, _, attackers = brute.ingest_alerts(base)
    exp_counts = sorted((a["poll_id"], a["src_ip"], counts.get((a["poll_id"], a["src_ip"]), 0)) for a in attackers)
    assert rows(jobs.request_counts(spark, base), "poll_id", "src_ip", "requests") == exp_counts


def test_ingest_attacker_traffic(spark, base):
    _, stored = brute.requests(base)
    cols = ("event_id", "src_ip", "dst_ip", "method", "status", "url", "body", "event_time", "poll_id")
    exp = sorted(tuple(s[c] for c in cols) for s in stored.values())
    assert rows(jobs.ingest_attacker_traffic(spark, base), *cols) == exp


def test_attacker_log_report(spark, base):
    _, stored = brute.requests(base)
    def line(s):
        t = s["event_time"].strftime("%Y-%m-%d %H:%M:%S") if s["event_time"] else ""
        code = "-" if s["status"] is None else str(s["status"])
        return f'{s["dst_ip"]} - [{t}] "{s["method"]} {s["url"]} HTTP/1.1" {code} - {s["body"]} '
    exp = sorted((s["src_ip"], s["event_id"], line(s)) for s in stored.values()
                 if brute.in_window(s["event_time"], AS_OF, 24))
    assert rows(jobs.attacker_log_report(spark, base), "src_ip", "event_id", "line") == exp
    exp_all = sorted((s["src_ip"], s["event_id"], line(s)) for s in stored.values())
    assert rows(jobs.attacker_log_report_all_history(spark, base), "src_ip", "event_id", "line") == exp_all


def test_live_log_report(spark, base):
    _, stored = brute.requests(base)
    def line(s):
        a = s["raw"]
        head = (f'{a["dst_ip"] or ""} - [{a["receipt_time"] or ""}] "{a["method"]} {a["uri"] or ""} HTTP/1.1" '
                f'{a["response_code"] or ""} ')
        return head + f'- {s["body"]} ' if a["method"] == "POST" else head
    exp = sorted((s["poll_id"], s["src_ip"], s["event_id"], line(s)) for s in stored.values())
    assert rows(jobs.live_log_report(spark, base), "poll_id", "src_ip", "event_id", "line") == exp


def test_export_totals_and_counts(spark, base):
    _, stored = brute.requests(base)
    per = {}
    for s in stored.values():
        per[s["src_ip"]] = per.get(s["src_ip"], 0) + int(brute.in_window(s["event_time"], AS_OF, 24))
    assert rows(jobs.exported_counts(spark, base), "src_ip", "requests") == sorted(per.items())
    exp = (len(per), sum(1 for v in per.values() if v), sum(per.values()))
    assert rows(jobs.export_totals(spark, base), "sources_total", "sources_active", "requests") == [exp]
    active = sorted((ip,) for ip, v in per.items() if v)
    assert rows(jobs.distinct_log_sources(spark, base), "src_ip") == active


def test_blocklist_and_geo(spark, base):
    attacks, _, _ = brute.ingest_alerts(base)
    inside = [a for a in attacks.values() if brute.in_window(a["event_time"], AS_OF, 24)]
    assert rows(jobs.blocklist_report(spark, base), "ip") == sorted({(a["src_ip"],) for a in inside})
    assert rows(jobs.blocklist_all_history(spark, base), "ip") == sorted({(a["src_ip"],) for a in attacks.values()})
    for picked, job in ((inside, jobs.geo_report), (list(attacks.values()), jobs.geo_report_all_history)):
        first = {}
        for a in sorted(picked, key=lambda a: (a["polled_at"], a["poll_id"], a["position"])):
            first.setdefault(a["src_ip"], (a["src_ip"], a["longitude"], a["latitude"], a["geo_address"]))
        assert rows(job(spark, base), "ip", "longitude", "latitude", "geo_address") == sorted(first.values())


def test_approx_attacker_count(spark, base):
    attacks, _, _ = brute.ingest_alerts(base)
    exact = {}
    for a in attacks.values():
        if a["event_time"] is not None:
            exact.setdefault(a["event_time"].date(), set()).add(a["src_ip"])
    got = {r["event_date"]: r["sources"] for r in jobs.approx_attacker_count(spark, base).collect()}
    assert set(got) == set(exact)
    for d, ips in exact.items():
        assert abs(got[d] - len(ips)) <= 0.05 * len(ips)
    alerts = {}
    for a in attacks.values():
        if a["event_time"] is not None:
            alerts[a["event_time"].date()] = alerts.get(a["event_time"].date(), 0) + 1
    per_day = {r["event_date"]: (r["sources"], r["alerts"]) for r in jobs.attack_sources_per_day(spark, base).collect()}
    assert per_day == {d: (len(ips), alerts[d]) for d, ips in exact.items()}


def test_sensor_ingest(spark, base):
    attacks, weak = brute.ingest_sensor(base)
    cols = ("event_id", "src_ip", "dst_ip", "event_time", "alert_type", "poll_id")
    exp = sorted((i, a["sip"], a["dip"], a["event_time"], a["alert_type"], a["poll_id"]) for i, a in attacks.items())
    assert rows(jobs.ingest_sensor_polls(spark, base), *cols) == exp
    wcols = ("event_id", "src_ip", "dst_ip", "service", "user_name", "password", "event_time", "poll_id")
    exp_w = sorted((f"sensor:{i}", w["sip"], w["dip"], w["service"], w["loginuser"], w["message"],
                    w["event_time"], w["poll_id"]) for i, w in weak.items())
    assert rows(jobs.ingest_sensor_weak_credentials(spark, base), *wcols) == exp_w


def test_weak_credential_report(spark, base):
    _, weak, _ = brute.ingest_alerts(base)
    _, sweak = brute.ingest_sensor(base)
    found = [(e, w["service"], w["user_name"], w["password"], w["event_time"]) for e, w in weak.items()]
    found += [(f"sensor:{i}", w["service"], w["loginuser"], w["message"], w["event_time"]) for i, w in sweak.items()]
    def line(f):
        return f"service: {f[1] or ''} ,user : {f[2] or ''},pass : {f[3] or ''}"
    exp = sorted((f[0], line(f)) for f in found if brute.in_window(f[4], AS_OF, 24))
    assert rows(jobs.weak_credential_report(spark, base), "event_id", "line") == exp
    assert rows(jobs.weak_credential_report_all_history(spark, base), "event_id", "line") == sorted(
        (f[0], line(f)) for f in found)


def test_allowlist_matching(spark, base):
    entries = brute.allowlist(base)
    got = {r["entry"]: (r["network"], r["prefix_len"], r["description"]) for r in jobs.load_allowlist(spark, base).collect()}
    assert got == entries
    attacks, _, _ = brute.ingest_alerts(base)
    exp = sorted((e, a["src_ip"], brute.in_allowlist(a["src_ip"], entries)) for e, a in attacks.items()
                 if brute.in_allowlist(a["src_ip"], entries))
    got_m = sorted((r["event_id"], r["src_ip"], list(r["entries"])) for r in jobs.match_allowlist(spark, base).collect())
    assert got_m == exp
    outside = sorted((e,) for e, a in attacks.items() if not brute.in_allowlist(a["src_ip"], entries))
    assert rows(jobs.attack_alerts_outside_allowlist(spark, base), "event_id") == outside


def test_domain_reports(spark, base):
    pages = brute.load(base, "reverse_ip_pages")
    exp = sorted((p["page_id"], p["ip"], pos, d) for p in pages if p["html"] is not None
                 for pos, d in brute.page_domains(p["html"]))
    assert rows(jobs.extract_hosted_domains(spark, base), "page_id", "ip", "position", "domain") == exp
    block_ips = {r["line"].strip() for r in brute.load(base, "blocklist_lines")} - {""}
    exp_b = brute.domain_blocks(base, block_ips)
    assert rows(jobs.blocklist_domain_report(spark, base), "ip", "domain", "block") == sorted(
        (k[0], k[1], v) for k, v in exp_b.items())
    attacks, _, _ = brute.ingest_alerts(base)
    recent = {a["src_ip"] for a in attacks.values() if brute.in_window(a["event_time"], AS_OF, 24)}
    exp_h = brute.domain_blocks(base, recent)
    assert rows(jobs.hosted_domain_report(spark, base), "ip", "domain", "block") == sorted(
        (k[0], k[1], v) for k, v in exp_h.items())


def test_latest_lookups(spark, base):
    assert dict(rows(jobs.latest_site_titles(spark, base), "domain", "title")) == brute.latest_values(
        base, "site_titles", "title")
    assert dict(rows(jobs.latest_whois_records(spark, base), "domain", "whois_text")) == brute.latest_values(
        base, "whois_records", "whois_text")
    exp = {ip: (r["page_id"], r["fetched_at"]) for ip, r in brute.latest_pages(base).items()}
    got = {r["ip"]: (r["page_id"], r["fetched_at"]) for r in jobs.latest_reverse_pages(spark, base).collect()}
    assert got == exp
