"""Trusted-address (allowlist) and published bad-address (blocklist) files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.ip import ipv4_to_long, pow2
from tidewatch.functions.text import strip_space

_PREFIX = r"^[0-9]{1,2}\z"


def _entries(lines: DataFrame) -> DataFrame:
    """Stripped, non-blank, non-comment lines with their parsed parts."""
    text = strip_space("line")
    parts = lines.select(text.alias("entry"), "list_name") \
        .where((F.col("entry") != "") & ~F.col("entry").startswith("#"))
    address = F.substring_index("entry", "/", 1)
    has_slash = F.col("entry").contains("/")
    prefix_text = F.when(has_slash, F.substring_index("entry", "/", -1))
    one_slash = F.size(F.split("entry", "/")) <= 2
    prefix = F.when(~has_slash, F.lit(32)).when(prefix_text.rlike(_PREFIX), prefix_text.cast("int"))
    number = ipv4_to_long(address)
    host_mask = pow2(32 - prefix) - 1
    host_bits_clear = (number.bitwiseAND(host_mask) == 0)
    reason = (
        F.when(~one_slash, F.lit("more than one '/'"))
        .when(number.isNull(), F.lit("not an IPv4 address"))
        .when(prefix.isNull() | (prefix > 32), F.lit("prefix is not 0-32"))
        .when(~host_bits_clear, F.lit("host bits set beyond the prefix"))
    )
    return parts.select("entry", "list_name", number.alias("network"),
                        prefix.alias("prefix_len"), reason.alias("reason"))


def load_allowlist(lines: DataFrame) -> DataFrame:
    """Distinct valid allowlist entries with their numeric network and prefix length.

    A valid entry is a bare IPv4 address (prefix 32) or ``address/prefix``
    with no host bits set.  Different texts of one network stay separate.
    ``description`` is the smallest list name giving the text.
    """
    valid = _entries(lines).where(F.col("reason").isNull())
    return valid.groupBy("entry").agg(
        F.min("list_name").alias("description"),
        F.first("network").alias("network"),
        F.first("prefix_len").cast("int").alias("prefix_len"),
    )


def allowlist_rejects(lines: DataFrame) -> DataFrame:
    """Allowlist lines that are not valid addresses or networks, for operators to fix."""
    bad = _entries(lines).where(F.col("reason").isNotNull())
    return bad.groupBy("entry").agg(
        F.array_sort(F.collect_set("list_name")).alias("list_names"),
        F.first("reason").alias("reason"),
    )


def read_blocklist(lines: DataFrame) -> DataFrame:
    """Distinct non-blank stripped lines of a published bad-address file, unvalidated."""
    return lines.select(strip_space("line").alias("ip")).where(F.col("ip") != "").distinct()


# Reference SQL (DuckDB dialect, landed tables as views) for the list readers.
_WS = r"[\s\pZ\x{85}\x{0B}]"

READ_BLOCKLIST_SQL = rf"""
SELECT DISTINCT ip FROM (
  SELECT regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS ip FROM blocklist_lines)
WHERE ip <> ''
"""

_ALLOWLIST_PARTS_SQL = rf"""
WITH stripped AS (
  SELECT regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS entry, list_name FROM allowlist_lines),
kept AS (SELECT * FROM stripped WHERE entry <> '' AND NOT starts_with(entry, '#')),
parts AS (
  SELECT entry, list_name,
         CASE WHEN regexp_full_match(entry, '[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}(/[0-9]{{1,2}})?')
              THEN TRY_CAST(split_part(split_part(entry, '/', 1), '.', 1) AS BIGINT) END AS a,
         CASE WHEN regexp_full_match(entry, '[0-9.]+(/[0-9]{{1,2}})?') THEN TRY_CAST(split_part(split_part(entry, '/', 1), '.', 2) AS BIGINT) END AS b,
         CASE WHEN regexp_full_match(entry, '[0-9.]+(/[0-9]{{1,2}})?') THEN TRY_CAST(split_part(split_part(entry, '/', 1), '.', 3) AS BIGINT) END AS c,
         CASE WHEN regexp_full_match(entry, '[0-9.]+(/[0-9]{{1,2}})?') THEN TRY_CAST(split_part(split_part(entry, '/', 1), '.', 4) AS BIGINT) END AS d,
         CASE WHEN contains(entry, '/') THEN TRY_CAST(split_part(entry, '/', 2) AS INTEGER) ELSE 32 END AS prefix_len
  FROM kept),
checked AS (
  SELECT *, a * 16777216 + b * 65536 + c * 256 + d AS network,
         a IS NOT NULL AND a <= 255 AND b <= 255 AND c <= 255 AND d <= 255 AND prefix_len <= 32
           AND (a * 16777216 + b * 65536 + c * 256 + d) % (1::BIGINT << greatest(0, 32 - prefix_len)) = 0 AS valid
  FROM parts)
"""

LOAD_ALLOWLIST_SQL = _ALLOWLIST_PARTS_SQL + """
SELECT entry, min(list_name) AS description, any_value(network) AS network, any_value(prefix_len) AS prefix_len
FROM checked WHERE valid GROUP BY entry
"""

ALLOWLIST_REJECTS_SQL = _ALLOWLIST_PARTS_SQL + """
SELECT entry, list_sort(list_distinct(list(list_name))) AS list_names, 'not a valid address or network' AS reason
FROM checked WHERE valid IS NOT TRUE GROUP BY entry
"""
