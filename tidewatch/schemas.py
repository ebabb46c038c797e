"""Declared schemas of the landed tables and of the feed records.

Nothing is inferred: every read names its schema, so a renamed or retyped
upstream column fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed tables, as written by the collectors.
ALERT_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("look_back_hours", T.IntegerType()),
    T.StructField("response", T.StringType()),
])

SENSOR_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("response", T.StringType()),
])

HTTP_AUDIT = T.StructType([
    T.StructField("audit_seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("dst_port", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("response_code", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("receipt_time", T.StringType()),
    T.StructField("direction", T.StringType()),
])

ALLOWLIST_LINES = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

BLOCKLIST_LINES = T.StructType([T.StructField("line", T.StringType())])

REVERSE_IP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

SITE_TITLES = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

WHOIS_RECORDS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("whois_text", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

LANDED = {
    "alert_polls": ALERT_POLLS,
    "sensor_polls": SENSOR_POLLS,
    "http_audit": HTTP_AUDIT,
    "allowlist_lines": ALLOWLIST_LINES,
    "blocklist_lines": BLOCKLIST_LINES,
    "reverse_ip_pages": REVERSE_IP_PAGES,
    "site_titles": SITE_TITLES,
    "whois_records": WHOIS_RECORDS,
}

# Alert-platform record keys, as the platform names them, and our column names.
ALERT_RECORD_KEYS = [
    ("事件ID(eventId)", "event_id"),
    ("事件名称(name)", "name"),
    ("来源IP(srcAddress)", "src_ip"),
    ("目的IP(destAddress)", "dst_ip"),
    ("采集器接收时间(collectorReceiptTime)", "receipt_text"),
    ("来源经度(srcGeoLongitude)", "longitude"),
    ("来源纬度(srcGeoLatitude)", "latitude"),
    ("来源地理详细地址(srcGeoAddress)", "geo_address"),
    ("应用协议(appProtocol)", "service"),
    ("来源用户名(srcUserName)", "user_name"),
    ("密码(passwd)", "password"),
]

# Threat-sensor record keys read as text; ``id`` is read separately.
SENSOR_RECORD_KEYS = ["sip", "dip", "happentime", "type", "signame", "payload", "loginuser", "message"]

# The alert name and sensor type that mark a weak-password finding ("weak password").
WEAK_PASSWORD_NAME = "弱口令"

# The sensor's answer text for a successful query.
SENSOR_SUCCESS_DESC = "update success"

# Flow direction code of the flows fetched for attackers.
ATTACKER_FLOW_DIRECTION = "10"

# HTTP methods stored from the flow audit; only POST keeps its body.
STORED_METHODS = ["GET", "HEAD", "POST"]

# Wall-clock time format used by every feed.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ddl_field(name: str) -> str:
    """Quote a raw feed key for a DDL schema string."""
    return "`" + name.replace("`", "``") + "`"
