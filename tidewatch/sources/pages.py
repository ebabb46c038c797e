"""Saved reverse-IP lookup pages, site titles and WHOIS records.

The hosted-domain list of a page is the ``li`` items whose class contains
``ReLists`` directly under ``<ul class="ResultListWrap">``; the domain is
the text of the first link in the item's second ``div`` child.  A page is cut
into tags and text, and one ``aggregate`` walks over them with the open
elements, all in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE = (r"""(?is)<!--.*?-->|<(script|style|textarea|title)\b.*?</\1\s*>|"""
          r"""</?[a-z](?:[^"'>]++|"[^"]*+"|'[^']*+')*+>|[^<]++|<""")
_TAG_NAME = r"^</?([a-zA-Z][^\s/>]*)"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>]++)"""
_CLASS = (r"(?is)^<[a-z][^\s/>]*+(?:[\s/]++(?!class[\s=/>])[^\s=/>]++(?:\s*+=\s*+" + _VALUE + r")?+)*+"
          r"""[\s/]++class\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
# Elements without content, and those whose whole content is one piece.
_NEVER_OPEN = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr",
               "script", "style", "textarea", "title")

# The outermost element stands for the page itself, so that every element has a parent.
_START = """named_struct(
  'open', array(named_struct('tag', '', 'class', '', 'item', 0, 'divs', 0)), 'items', 0,
  'reading', CAST(array() AS ARRAY<INT>), 'text', '', 'links', CAST(array() AS ARRAY<STRUCT<item: INT, domain: STRING>>))"""
_FINISHED_LINKS = "concat(s.links, transform(s.reading, i -> named_struct('item', i, 'domain', s.text)))"
# How many of the innermost open elements a tag closes; a list item also ends where the next one starts.
_CLOSED = """CASE WHEN p.closing THEN array_position(reverse(s.open.tag), p.tag)
  WHEN p.tag = 'li' AND get(reverse(filter(s.open.tag, t -> t IN ('li', 'ul', 'ol'))), 0) = 'li' THEN array_position(reverse(s.open.tag), 'li')
  ELSE 0 END"""
_IS_ITEM = "p.tag = 'li' AND up.tag = 'ul' AND up.class = 'ResultListWrap' AND contains(p.class, 'ReLists')"
_OPENED = f"""transform(array(element_at(o, -1)), up -> concat(slice(o, 1, size(o) - 1),
  array(named_struct('tag', up.tag, 'class', up.class, 'item', up.item, 'divs', up.divs + if(p.tag = 'div', 1, 0)),
        named_struct('tag', p.tag, 'class', p.class, 'item', CASE WHEN {_IS_ITEM} THEN s.items + 1
          WHEN p.tag = 'div' AND up.tag = 'li' AND up.divs = 1 THEN up.item ELSE 0 END, 'divs', 0))))[0]"""
_LINKED_ITEMS = """transform(filter(o, e -> e.tag = 'div' AND e.item > 0 AND NOT array_contains(s.reading, e.item)
  AND NOT array_contains(s.links.item, e.item)), e -> e.item)"""
_STEP = f"""CASE
  WHEN p.tag = '' THEN if(size(s.reading) = 0, s, named_struct('open', s.open, 'items', s.items, 'reading', s.reading,
    'text', concat(s.text, p.text), 'links', s.links))
  ELSE transform(array(slice(s.open, 1, size(s.open) - CAST({_CLOSED} AS INT))), o -> transform(
    array(p.tag = 'a' OR NOT array_contains(o.tag, 'a')), ends -> named_struct(
      'open', if(p.closing OR p.void, o, {_OPENED}),
      'items', s.items + if(NOT p.closing AND exists(slice(o, -1, 1), up -> {_IS_ITEM}), 1, 0),
      'reading', CASE WHEN NOT ends THEN s.reading WHEN p.tag = 'a' AND NOT p.closing THEN {_LINKED_ITEMS}
        ELSE CAST(array() AS ARRAY<INT>) END,
      'text', if(ends, '', s.text), 'links', if(ends, {_FINISHED_LINKS}, s.links)))[0])[0] END"""


def extract_hosted_domains(pages: DataFrame) -> DataFrame:
    """One row per page and listed domain: ``page_id, ip, position, domain``.

    ``position`` is 1-based among the page's ``ReLists`` items.  Pages with
    null html, error pages and the decoy and header items give nothing.
    """
    def piece(text):
        tag = F.lower(F.regexp_extract(text, _TAG_NAME, 1))
        css = F.concat(*[F.regexp_extract(text, _CLASS, k) for k in (1, 2, 3)])
        return F.struct(tag.alias("tag"), text.startswith("</").alias("closing"), tag.isin(*_NEVER_OPEN).alias("void"),
                        F.when(tag.isin("ul", "li"), css).otherwise("").alias("class"),
                        F.when(text.startswith("<!--"), "").otherwise(text).alias("text"))

    pieces = F.transform(F.regexp_extract_all("html", F.lit(_PIECE), F.lit(0)), piece)
    listed = pages.where(F.contains("html", F.lit("ResultListWrap"))).select("page_id", "ip", pieces.alias("pieces"))
    links = F.expr(f"aggregate(pieces, {_START}, (s, p) -> {_STEP}, s -> {_FINISHED_LINKS})")
    links = listed.select("page_id", "ip", F.explode(links).alias("link"))
    return links.select("page_id", "ip", F.col("link.item").alias("position"), "link.domain")


def latest_reverse_pages(pages: DataFrame) -> DataFrame:
    """Per looked-up address, its latest page with content (ties: greatest page_id)."""
    latest = pages.where(F.col("html").isNotNull()).groupBy("ip").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("m"))
    return latest.select("ip", "m.page_id", "m.fetched_at")


def latest_value(lookups: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the non-null value of the latest ``fetched_at`` (ties: smallest value).

    One partial aggregation; no sort of the lookups.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             F.col("fetched_at"))
    order = F.struct((-micros).alias("newest_first"), F.col(value).alias("v"))
    best = lookups.where(F.col(value).isNotNull()).groupBy(key).agg(F.min(order).alias("m"))
    return best.select(key, F.col("m.v").alias(value))


def latest_site_titles(titles: DataFrame) -> DataFrame:
    return latest_value(titles, "domain", "title")


def latest_whois_records(whois: DataFrame) -> DataFrame:
    return latest_value(whois, "domain", "whois_text")


# Reference SQL (DuckDB dialect, landed tables as views) for the latest lookups.
LATEST_REVERSE_PAGES_SQL = """
SELECT ip, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at
FROM reverse_ip_pages WHERE html IS NOT NULL GROUP BY ip
"""

LATEST_SITE_TITLES_SQL = """
SELECT domain, title FROM (
  SELECT domain, title, row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, title ASC) AS rn
  FROM site_titles WHERE title IS NOT NULL) WHERE rn = 1
"""

LATEST_WHOIS_RECORDS_SQL = """
SELECT domain, whois_text FROM (
  SELECT domain, whois_text, row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, whois_text ASC) AS rn
  FROM whois_records WHERE whois_text IS NOT NULL) WHERE rn = 1
"""
