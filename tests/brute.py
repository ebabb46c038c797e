"""Plain-Python versions of the jobs, written row by row, used as test oracles.

They follow the job descriptions directly (poll by poll, record by record)
with the standard library: ``json``, ``ipaddress``, ``html.parser``.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq

WEAK = "弱口令"
KEYS = [("事件ID(eventId)", "event_id"), ("事件名称(name)", "name"), ("来源IP(srcAddress)", "src_ip"),
        ("目的IP(destAddress)", "dst_ip"), ("采集器接收时间(collectorReceiptTime)", "receipt_text"),
        ("来源经度(srcGeoLongitude)", "longitude"), ("来源纬度(srcGeoLatitude)", "latitude"),
        ("来源地理详细地址(srcGeoAddress)", "geo_address"), ("应用协议(appProtocol)", "service"),
        ("来源用户名(srcUserName)", "user_name"), ("密码(passwd)", "password")]
SENSOR_KEYS = ["sip", "dip", "happentime", "type", "signame", "payload", "loginuser", "message"]


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def wall_time(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def ip_number(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", s):
        return None
    parts = [int(p) for p in s.split(".")]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]


PRIVATE = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]


def internal(s):
    n = ip_number(s)
    return None if n is None else any(ipaddress.ip_address(n) in net for net in PRIVATE)


def strip(s):
    return s.strip() if s is not None else None


# --------------------------------------------------------------------------- alerts

def alert_records(base):
    polls = sorted(load(base, "alert_polls"), key=lambda p: (p["polled_at"], p["poll_id"]))
    out = []
    for p in polls:
        try:
            j = json.loads(p["response"]) if p["response"] is not None else None
        except ValueError:
            continue
        if not isinstance(j, dict):
            continue
        code = j.get("code")
        if isinstance(code, bool) or not isinstance(code, (int, float)) or code != 0:
            continue
        data = j.get("data")
        arr = data.get("data") if isinstance(data, dict) else None
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            if not isinstance(e, dict):
                continue
            r = {"poll_id": p["poll_id"], "polled_at": p["polled_at"], "position": i,
                 "look_back_hours": p["look_back_hours"]}
            for k, n in KEYS:
                r[n] = text(e.get(k))
            r["event_time"] = wall_time(r["receipt_text"])
            out.append(r)
    return out


def route(r):
    if r["name"] == WEAK:
        return "weak_credential"
    if ip_number(r["src_ip"]) is None:
        return "rejected"
    return "dropped" if internal(r["src_ip"]) else "attack"


def ingest_alerts(base):
    """Poll by poll, as the platform tool does: seen weak IDs loaded before each poll."""
    recs = alert_records(base)
    attacks, weak = {}, {}
    by_poll = {}
    for r in recs:
        by_poll.setdefault((r["polled_at"], r["poll_id"]), []).append(r)
    attackers = []
    for key in sorted(by_poll):
        seen_weak = set(weak)
        poll_attackers = set()
        for r in by_poll[key]:
            rt = route(r)
            eid = r["event_id"]
            if rt == "attack" and eid not in seen_weak:
                poll_attackers.add(r["src_ip"])
            if not eid:
                continue
            if rt == "attack" and eid not in seen_weak and eid not in attacks:
                blank = r["longitude"] is None or r["latitude"] is None or r["geo_address"] is None
                attacks[eid] = dict(r, alert_type=r["name"],
                                    longitude="" if blank else r["longitude"],
                                    latitude="" if blank else r["latitude"],
                                    geo_address="" if blank else r["geo_address"])
            elif rt == "weak_credential" and eid not in weak:
                weak[eid] = dict(r)
        first = by_poll[key][0]
        for ip in poll_attackers:
            attackers.append({"poll_id": first["poll_id"], "polled_at": first["polled_at"],
                              "look_back_hours": first["look_back_hours"], "src_ip": ip})
    return attacks, weak, attackers


def in_window(t, as_of, hours):
    if not hours:
        return True
    if t is None:
        return False
    return as_of - dt.timedelta(hours=hours) < t < as_of


def whole(s):
    if s is None:
        return None
    s = s.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def requests(base):
    _, _, attackers = ingest_alerts(base)
    audit = load(base, "http_audit")
    by_src = {}
    for a in audit:
        by_src.setdefault(a["src_ip"], []).append(a)
    pairs = []
    for p in attackers:
        start = p["polled_at"] - dt.timedelta(hours=p["look_back_hours"])
        for a in by_src.get(p["src_ip"], []):
            t = wall_time(a["receipt_time"])
            if a["direction"] == "10" and t is not None and start < t < p["polled_at"]:
                pairs.append((p, a, t))
    stored = {}
    for p, a, t in sorted(pairs, key=lambda x: (x[0]["polled_at"], x[0]["poll_id"], x[1]["audit_seq"])):
        if a["method"] not in ("GET", "HEAD", "POST") or a["event_id"] in stored:
            continue
        body = (a["body"] or "").strip() if a["method"] == "POST" else ""
        stored[a["event_id"]] = {
            "event_id": a["event_id"], "src_ip": a["src_ip"], "dst_ip": a["dst_ip"], "method": a["method"],
            "status": whole(a["response_code"]),
            "url": (a["dst_ip"] or "") + ":" + (a["dst_port"] or "") + (a["uri"] or ""),
            "body": body, "event_time": t, "poll_id": p["poll_id"], "raw": a}
    return pairs, stored


# --------------------------------------------------------------------------- sensor

def sensor_events(base):
    polls = sorted(load(base, "sensor_polls"), key=lambda p: (p["polled_at"], p["poll_id"]))
    out = []
    for p in polls:
        try:
            j = json.loads(p["response"]) if p["response"] is not None else None
        except ValueError:
            continue
        if not isinstance(j, dict) or not isinstance(j.get("desc"), str) or "update success" not in j["desc"]:
            continue
        arr = j.get("list")
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            if not isinstance(e, dict):
                continue
            raw = e.get("id")
            if isinstance(raw, int) and not isinstance(raw, bool):
                rid = raw
            elif isinstance(raw, str) and re.fullmatch(r"[0-9]+", raw):
                rid = int(raw)
            else:
                rid = None
            r = {"poll_id": p["poll_id"], "polled_at": p["polled_at"], "position": i, "id": rid}
            for k in SENSOR_KEYS:
                r[k] = text(e.get(k))
            r["event_time"] = wall_time(r["happentime"])
            out.append(r)
    return out


def allowlist(base):
    entries = {}
    for row in load(base, "allowlist_lines"):
        t = row["line"].strip()
        if not t or t.startswith("#"):
            continue
        addr, _, pre = t.partition("/")
        n = ip_number(addr)
        if n is None or t.count("/") > 1:
            continue
        if "/" in t:
            if not re.fullmatch(r"[0-9]{1,2}", pre) or int(pre) > 32:
                continue
            plen = int(pre)
        else:
            plen = 32
        try:
            ipaddress.ip_network(f"{addr}/{plen}")
        except ValueError:
            continue
        prev = entries.get(t)
        name = row["list_name"] if prev is None else min(prev[2], row["list_name"])
        entries[t] = (n, plen, name)
    return entries


def in_allowlist(ip, entries):
    n = ip_number(ip)
    if n is None:
        return []
    return sorted(e for e, (net, plen, _) in entries.items() if net <= n <= net + 2 ** (32 - plen) - 1)


def ingest_sensor(base):
    entries = allowlist(base)
    attacks, weak = {}, {}
    for r in sensor_events(base):
        if r["id"] is None:
            continue
        if r["type"] == WEAK:
            if r["id"] not in weak:
                p = r["payload"]
                weak[r["id"]] = dict(r, service=None if p is None else p.split(":")[0].replace("账户", ""))
        elif ip_number(r["sip"]) is not None and not internal(r["sip"]) and not in_allowlist(r["sip"], entries):
            if r["id"] not in attacks:
                attacks[r["id"]] = dict(r, alert_type=(r["type"] or "") + " : " + (r["signame"] or ""))
    return attacks, weak


# --------------------------------------------------------------------------- pages

class _Pages(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.stack, self.items, self.cur = [], [], None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        parent = self.stack[-1] if self.stack else None
        node = {"tag": tag, "cls": a.get("class") or "", "divs": 0, "parent": parent, "text": None}
        if (tag == "li" and parent and parent["tag"] == "ul" and parent["cls"] == "ResultListWrap"
                and "ReLists" in node["cls"]):
            self.items.append(node)
        if tag == "div" and parent and parent["tag"] == "li":
            parent["divs"] += 1
            node["idx"] = parent["divs"]
        if tag == "a":
            p = parent
            while p and p["tag"] != "div":
                p = p["parent"]
            li = p["parent"] if p else None
            if p and p.get("idx") == 2 and li in self.items and li["text"] is None:
                li["text"] = ""
                self.cur = li
        if tag in ("br", "meta", "img", "hr", "input", "link"):
            return
        self.stack.append(node)

    def handle_endtag(self, tag):
        if tag == "a" and self.cur is not None:
            self.cur = None
        while self.stack:
            if self.stack.pop()["tag"] == tag:
                break

    def handle_data(self, data):
        if self.cur is not None:
            self.cur["text"] += data


def page_domains(html):
    p = _Pages()
    p.feed(html)
    return [(i + 1, it["text"]) for i, it in enumerate(p.items) if it["text"] is not None]


def latest_pages(base):
    best = {}
    for r in load(base, "reverse_ip_pages"):
        if r["html"] is None:
            continue
        k = (r["fetched_at"], r["page_id"])
        if r["ip"] not in best or k > best[r["ip"]][0]:
            best[r["ip"]] = (k, r)
    return {ip: r for ip, (_, r) in best.items()}


def latest_values(base, table, value):
    best = {}
    for r in load(base, table):
        if r[value] is None:
            continue
        k = (-r["fetched_at"].timestamp(), r[value])
        if r["domain"] not in best or k < best[r["domain"]]:
            best[r["domain"]] = k
    return {d: k[1] for d, k in best.items()}


def domain_blocks(base, ips):
    pages = latest_pages(base)
    titles = latest_values(base, "site_titles", "title")
    whois = latest_values(base, "whois_records", "whois_text")
    out = {}
    for ip in set(ips):
        page = pages.get(ip)
        if page is None:
            continue
        for _, d in page_domains(page["html"]):
            out[(ip, d)] = (f"{ip} --- {d}:{titles.get(d, '--')}\n{whois.get(d, 'no whois info! ')}\n" + "-" * 50)
    return out
