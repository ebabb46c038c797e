"""Hand-written rows for the rules that the landed tables exercise rarely."""

import datetime as dt
import ipaddress
import json

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.ip import ipv4_to_long, is_internal
from tidewatch.functions.lines import payload_service, sensor_label, stored_log_line
from tidewatch.functions.text import clean_body, request_url, strip_space
from tidewatch.functions.times import in_window, parse_wall_time, to_epoch
from tidewatch.operators.alerts import split_alerts
from tidewatch.operators.allowlist import match_allowlist
from tidewatch.operators.enrichment import enrich_domains
from tidewatch.operators.traffic import filter_http_methods
from tidewatch.schemas import ALERT_POLLS, ALLOWLIST_LINES, HTTP_AUDIT, SITE_TITLES, WHOIS_RECORDS
from tidewatch.sources.feeds import alert_envelope_rejects, read_alert_records
from tidewatch.sources.lists import allowlist_rejects, load_allowlist
from tidewatch.sources.pages import extract_hosted_domains

WEAK = "弱口令"


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_ipv4_to_long(spark):
    got = one_col(spark, ["192.168.1.13", "255.255.255.255", "0.0.0.0", "010.1.1.1", "::1", "1.2.3",
                          "1.2.3.256", "", None, " 1.2.3.4", "1.2.3.4\n", "1.2.3.4.5", "1..3.4"], ipv4_to_long)
    assert got == [3232235789, 4294967295, 0, 167837953, None, None, None, None, None, None, None, None, None]


def test_private_ranges(spark):
    inside = ["10.0.0.0", "172.16.0.0", "172.31.255.255", "192.168.1.13"]
    outside = ["172.15.255.255", "172.32.0.0", "127.0.0.1", "169.254.1.1", "100.64.0.1"]
    got = one_col(spark, inside + outside, lambda c: is_internal(ipv4_to_long(c)))
    assert got == [True] * 4 + [False] * 5


def test_wall_time_and_epoch(spark):
    got = one_col(spark, ["2026-03-01 08:00:00", "2026-02-30 00:00:00", "2026/03/05 10:11:12", "2026-03-05",
                          "N/A", "", None, "2026-03-01 24:00:00"], parse_wall_time)
    assert got == [dt.datetime(2026, 3, 1, 8)] + [None] * 7
    epoch = one_col(spark, ["2026-03-01 08:00:00"], lambda c: to_epoch(parse_wall_time(c), 8))
    assert epoch == [1772323200]


def test_window_is_strict_and_zero_hours_keeps_all(spark):
    times = [dt.datetime(2026, 3, 30), dt.datetime(2026, 3, 30, 0, 0, 1), dt.datetime(2026, 3, 30, 23, 59, 59),
             dt.datetime(2026, 3, 31), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r[0] for r in df.select(in_window("t", "2026-03-31 00:00:00", 24)).collect()]
    assert got == [False, True, True, False, None]
    assert df.where(in_window("t", "2026-03-31 00:00:00", 24)).count() == 2
    assert [r[0] for r in df.select(in_window("t", "2026-03-31 00:00:00", 0)).collect()] == [True] * 5


def test_text_helpers(spark):
    assert one_col(spark, ["\t q=1 '\t\n", None, "a b", "　x "], clean_body) == ["q=1 '", "", "a b", "x"]
    assert one_col(spark, [" x "], strip_space) == ["x"]
    df = spark.createDataFrame([("10.1.0.5", "8080", "/a?b=1"), ("10.1.0.5", None, "/")], "d string, p string, u string")
    assert [r[0] for r in df.select(request_url("d", "p", "u")).collect()] == ["10.1.0.5:8080/a?b=1", "10.1.0.5:/"]
    assert one_col(spark, ["FTP账户:root", "SSH login pi", "a:b:c", None], payload_service) == ["FTP", "SSH login pi", "a", None]
    df = spark.createDataFrame([("Web attack", "sig-1"), (None, "s")], "t string, s string")
    assert [r[0] for r in df.select(sensor_label("t", "s")).collect()] == ["Web attack : sig-1", " : s"]


def test_stored_log_line_with_empty_body(spark):
    df = spark.createDataFrame([("10.1.0.5", dt.datetime(2026, 3, 1), "GET", "10.1.0.5:80/", 200, "")],
                               "d string, t timestamp_ntz, m string, u string, s int, b string")
    line = df.select(stored_log_line("d", "t", "m", "u", "s", "b")).first()[0]
    assert line == '10.1.0.5 - [2026-03-01 00:00:00] "GET 10.1.0.5:80/ HTTP/1.1" 200 -  '


def test_http_methods_are_exact(spark):
    rows = [(1, "GET", "x"), (2, "get", "x"), (3, "PUT", "x"), (4, "POST", " y\t"), (5, None, "x"), (6, "HEAD", None),
            (7, "Post", "x"), (8, "POST", None)]
    df = spark.createDataFrame(rows, "audit_seq bigint, method string, body string")
    got = sorted(tuple(r) for r in filter_http_methods(df).collect())
    assert got == [(1, "GET", ""), (4, "POST", "y"), (6, "HEAD", ""), (8, "POST", "")]


def polls_frame(spark, responses):
    rows = [(i + 1, "c", dt.datetime(2026, 3, 1, i), 1, r) for i, r in enumerate(responses)]
    return spark.createDataFrame(rows, ALERT_POLLS)


def rec(eid, name, src, t="2026-03-01 00:00:00", **geo):
    r = {"事件ID(eventId)": eid, "事件名称(name)": name, "来源IP(srcAddress)": src, "目的IP(destAddress)": "10.1.0.1",
         "采集器接收时间(collectorReceiptTime)": t}
    keys = {"lon": "来源经度(srcGeoLongitude)", "lat": "来源纬度(srcGeoLatitude)", "addr": "来源地理详细地址(srcGeoAddress)"}
    for k, v in geo.items():
        r[keys[k]] = v
    return r


def envelope(*records, code=0):
    return json.dumps({"code": code, "msg": "ok", "data": {"total": len(records), "data": list(records)}},
                      ensure_ascii=False)


def test_bad_envelopes_are_rejected(spark):
    polls = polls_frame(spark, [
        envelope(rec("a1", "x", "198.18.0.1"), code=1), "<html>502</html>", None,
        '{"code": "0", "data": {"data": []}}', '{"code": 0, "data": {"data": null}}',
        '{"code": 0, "data": {"data": [5, {"事件ID(eventId)": ""}]',
        envelope(rec("a2", "x", "198.18.0.1"), 7, rec(None, "x", "198.18.0.1"), rec("a3", "x", "1.2.3"),
                 rec("a4", WEAK, "bad"), rec("a5", "x", "10.0.0.1")),
        envelope(),
    ])
    got = sorted((r.poll_id, r.kind, r.record_position) for r in alert_envelope_rejects(polls).collect())
    assert got == [(1, "response", None), (2, "response", None), (3, "response", None), (4, "response", None),
                   (5, "response", None), (6, "response", None),
                   (7, "record", 1), (7, "record", 2), (7, "record", 3)]
    assert sorted((r.poll_id, r.position) for r in read_alert_records(polls).collect()) == [
        (7, 0), (7, 2), (7, 3), (7, 4), (7, 5)]


def test_routing_first_wins_and_geo_default(spark):
    polls = polls_frame(spark, [
        envelope(rec("e1", "SQL injection", "198.18.0.1", lon="1.5", lat="2.5", addr="A"),
                 rec("w1", WEAK, "10.0.0.1"), rec("e3", WEAK, "198.18.0.3"),
                 rec("e4", "Port scan", "198.18.0.4", lon="1", addr="B"),
                 rec("e5", "Port scan", "10.0.0.5"), rec("e6", WEAK + " ", "198.18.0.6")),
        envelope(rec("e1", "changed", "198.18.0.9", lon="9", lat="9", addr="Z"),
                 rec("e3", "Port scan", "198.18.0.3"), rec("e7", "Port scan", "198.18.0.7"),
                 rec("e7", WEAK, "198.18.0.7"),
                 rec("e8", "Port scan", "198.18.0.8", t="2025-01-01 00:00:00")),
    ])
    attacks, weak = split_alerts(read_alert_records(polls))
    got = {r.event_id: (r.src_ip, r.longitude, r.latitude, r.geo_address, r.alert_type, r.poll_id)
           for r in attacks.collect()}
    assert got == {
        "e1": ("198.18.0.1", "1.5", "2.5", "A", "SQL injection", 1),
        "e4": ("198.18.0.4", "", "", "", "Port scan", 1),
        "e6": ("198.18.0.6", "", "", "", WEAK + " ", 1),
        "e7": ("198.18.0.7", "", "", "", "Port scan", 2),
        "e8": ("198.18.0.8", "", "", "", "Port scan", 2),
    }
    assert sorted(r.event_id for r in weak.collect()) == ["e3", "e7", "w1"]


def test_allowlist_lines_and_matching(spark):
    lines = [(" 198.18.3.0/24 ", "a"), ("198.18.3.0/30", "b"), ("198.18.4.1", "b"), ("\t198.18.4.1\r", "a"),
             ("198.18.4.1/32", "a"), ("198.18.7.1/24", "a"), ("10.0.0.0/33", "a"), ("2001:db8::/32", "a"),
             ("localhost", "a"), ("1.2.3", "a"), ("# note", "a"), ("   ", "a"), ("0.0.0.0/0", "c")]
    df = spark.createDataFrame(lines, ALLOWLIST_LINES)
    entries = load_allowlist(df)
    got = {r.entry: (r.network, r.prefix_len, r.description) for r in entries.collect()}
    net3, host4 = int(ipaddress.ip_address("198.18.3.0")), int(ipaddress.ip_address("198.18.4.1"))
    assert got == {"198.18.3.0/24": (net3, 24, "a"), "198.18.3.0/30": (net3, 30, "b"),
                   "198.18.4.1": (host4, 32, "a"), "198.18.4.1/32": (host4, 32, "a"),
                   "0.0.0.0/0": (0, 0, "c")}
    assert sorted(r.entry for r in allowlist_rejects(df).collect()) == [
        "1.2.3", "10.0.0.0/33", "198.18.7.1/24", "2001:db8::/32", "localhost"]
    alerts = spark.createDataFrame([("a", "198.18.3.2"), ("b", "198.18.4.1"), ("c", "bad")], "event_id string, src_ip string")
    got_m = {r.event_id: list(r.entries) for r in match_allowlist(alerts, entries).collect()}
    assert got_m == {"a": ["0.0.0.0/0", "198.18.3.0/24", "198.18.3.0/30"],
                     "b": ["0.0.0.0/0", "198.18.4.1", "198.18.4.1/32"]}


def test_hosted_domain_extraction(spark):
    html = ('<html><ul class="nav"><li class="ReLists"><div>0</div><div><a>decoy.example.net</a></div></li></ul>'
            '<br><ul class="ResultListWrap"><li class="head"><div>No.</div><div><a>Domain</a></div></li>'
            '<li class="ReLists odd"><div>1</div><div><a href="#">a.example.com</a></div></li>'
            '<li class="x ReLists"><div>2</div><div>no link</div></li>'
            '<li class="ReLists"><div>3</div><div><span>x</span><a href="#">b.example.org</a><a>c</a></div></li>'
            '</ul></html>')
    pages = spark.createDataFrame([(1, "198.18.0.1", dt.datetime(2026, 3, 1), html),
                                   (2, "198.18.0.2", dt.datetime(2026, 3, 1), None)],
                                  "page_id bigint, ip string, fetched_at timestamp_ntz, html string")
    got = [(r.page_id, r.position, r.domain) for r in extract_hosted_domains(pages).orderBy("position").collect()]
    assert got == [(1, 1, "a.example.com"), (1, 3, "b.example.org")]


@pytest.mark.parametrize("html, domains", [
    ("<ul class='ResultListWrap'><li class='ReLists'><div>1</div><div><a>a.example</a></div></li></ul>", [(1, "a.example")]),
    ('<UL CLASS="ResultListWrap"><LI title=" class=x>" class=ReLists><b>n</b><DIV>1</DIV><i>-</i><DIV><p><A href=">">a.example</A></p></DIV>'
     '<div><a>third</a></div></LI></UL>', [(1, "a.example")]),
    ('<ul class="resultlistwrap"><li class="ReLists"><div>1</div><div><a>a.example</a></div></li></ul> ResultListWrap', []),
    ('<ul class="ResultListWrap"><li class="ReLists"><div><div><a>x</a></div><div><a>y</a></div></div><div>no link</div>'
     '<li class="ReLists"><div>2</div><div><br><a>b<i>.example</i></a></div></ul>', [(2, "b.example")]),
    ('<ul class="ResultListWrap"><li class="ReLists"><div><ul><li class="ReLists"><div></div><div><a>inner</a></div></li></ul></div>'
     '<!-- <div><a>old</a></div> --><div><a>a.example</a></div></li></ul>', [(1, "a.example")]),
    ('</div></ul><ul class="ResultListWrap"><li class="ReLists"><div></div><div><a>open', [(1, "open")]),
])
def test_hosted_domains_follow_the_nesting(spark, html, domains):
    pages = spark.createDataFrame([(1, "198.18.0.1", html)], "page_id bigint, ip string, html string")
    assert sorted((r.position, r.domain) for r in extract_hosted_domains(pages).collect()) == domains


def test_enrichment_fallbacks_and_latest_values(spark):
    domains = spark.createDataFrame([("a.com",), ("b.com",), ("B.com",)], "domain string")
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    titles = spark.createDataFrame([("a.com", "old", t0), ("a.com", "zz", t1), ("a.com", "new", t1),
                                    ("a.com", None, dt.datetime(2026, 3, 3)), ("b.com", "", t0)], SITE_TITLES)
    whois = spark.createDataFrame([("a.com", "Registrar: R", t0)], WHOIS_RECORDS)
    got = {r.domain: (r.title, r.whois, r.has_title, r.has_whois) for r in enrich_domains(domains, titles, whois).collect()}
    assert got == {"a.com": ("new", "Registrar: R", True, True), "b.com": ("", "no whois info! ", True, False),
                   "B.com": ("--", "no whois info! ", False, False)}


def test_audit_schema_is_declared(spark):
    assert [f.name for f in HTTP_AUDIT.fields][:3] == ["audit_seq", "event_id", "src_ip"]


def test_from_epoch_round_trip(spark):
    from tidewatch.functions.times import from_epoch
    got = one_col(spark, [1772323200, 0, None], lambda c: from_epoch(c, 8), kind="bigint")
    assert got == ["2026-03-01 08:00:00", "1970-01-01 08:00:00", None]


def test_records_read_at_once_equal_those_read_one_by_one(spark):
    """The same values beside plain records only, and beside an element that is none; all made up for the test."""
    values = {'"a"': "a", "7": "7", "1.50": "1.5", '"\\"Infinity\\""': '"Infinity"', "-1e400": "-Infinity", "null": None, "true": "true",
              '{"x": [1, 2.50]}': '{"x":[1,2.5]}', '""': "", '"\\ud83d\\ude00"': "\U0001f600", '"\\u4e2d"': "中"}
    polls = []
    for i, value in enumerate(values):
        record = '{"事件ID(eventId)": "e", "来源地理详细地址(srcGeoAddress)": %s}' % value
        polls += [(2 * i + k, "c", dt.datetime(2026, 3, 1), 1, '{"code": 0, "data": {"data": [%s]}}' % items)
                  for k, items in enumerate([record, record + ', "{}"'])]
    df = spark.createDataFrame(polls, ALERT_POLLS)
    got = {r.poll_id: (r.position, r.geo_address) for r in read_alert_records(df).collect()}
    assert got == {2 * i + k: (0, text) for i, text in enumerate(values.values()) for k in (0, 1)}
    assert [(r.poll_id, r.record_position) for r in alert_envelope_rejects(df).orderBy("poll_id").where("reason LIKE 'element%'").collect()] \
        == [(2 * i + 1, 1) for i in range(len(values))]
