"""Report line formats.

The formats are the operator-facing text of the reports::

    stored access log  {dst_ip} - [{event_time}] "{method} {url} HTTP/1.1" {status} - {body}<space>
    live access log    {dst_ip} - [{receipt_time}] "{method} {uri} HTTP/1.1" {response_code}<space>
                       POST adds: - {body}<space>
    credential line    service: {service} ,user : {user_name},pass : {password}
    domain block       {ip} --- {domain}:{title}<newline>{whois}<newline>--------...(50)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.text import blank_if_null

# Fallback texts of the domain report when no title or WHOIS record was saved.
NO_TITLE = "--"
NO_WHOIS = "no whois info! "
BLOCK_RULE = "-" * 50

MASKED_PASSWORD = "******"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stored_log_line(dst_ip, event_time, method, url, status, body) -> Column:
    """Access-log line of a stored request; a null time prints as ``[]``, a null status as ``-``."""
    when = blank_if_null(F.date_format(_col(event_time), "yyyy-MM-dd HH:mm:ss"))
    code = F.coalesce(_col(status).cast("string"), F.lit("-"))
    return F.concat(
        blank_if_null(dst_ip), F.lit(" - ["), when, F.lit('] "'), blank_if_null(method), F.lit(" "),
        blank_if_null(url), F.lit(' HTTP/1.1" '), code, F.lit(" - "), blank_if_null(body), F.lit(" "),
    )


def live_log_line(dst_ip, receipt_time, method, uri, response_code, body) -> Column:
    """Raw access-log line written while ingesting; only POST shows its body."""
    head = F.concat(
        blank_if_null(dst_ip), F.lit(" - ["), blank_if_null(receipt_time), F.lit('] "'),
        blank_if_null(method), F.lit(" "), blank_if_null(uri), F.lit(' HTTP/1.1" '),
        blank_if_null(response_code), F.lit(" "),
    )
    return F.when(_col(method) == "POST", F.concat(head, F.lit("- "), blank_if_null(body), F.lit(" "))) \
        .otherwise(head)


def credential_line(service, user_name, password, reveal: bool = False) -> Column:
    """One weak-credential line; the password is masked unless ``reveal``."""
    shown = blank_if_null(password) if reveal else F.lit(MASKED_PASSWORD)
    return F.concat(
        F.lit("service: "), blank_if_null(service), F.lit(" ,user : "), blank_if_null(user_name),
        F.lit(",pass : "), shown,
    )


def domain_block(ip, domain, title, whois) -> Column:
    """Report block of one attacker address and one hosted domain."""
    return F.concat(
        blank_if_null(ip), F.lit(" --- "), blank_if_null(domain), F.lit(":"), blank_if_null(title),
        F.lit("\n"), blank_if_null(whois), F.lit("\n"), F.lit(BLOCK_RULE),
    )


def sensor_label(alert_type, signame) -> Column:
    """``type : signame`` with null parts as ''."""
    return F.concat(blank_if_null(alert_type), F.lit(" : "), blank_if_null(signame))


def payload_service(payload) -> Column:
    """Service named by a sensor payload such as ``FTP账户:root``.

    The text before the first ``:`` (all of it without one) with every
    ``账户`` ("account") removed; nothing is trimmed.
    """
    return F.replace(F.substring_index(_col(payload), ":", 1), F.lit("账户"), F.lit(""))
