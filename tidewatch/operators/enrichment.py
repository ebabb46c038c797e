"""Attacker enrichment from saved lookups: hosted domains, titles and WHOIS text.

The reverse-IP, title and WHOIS lookups are saved tables, so enrichment is
three joins with no network calls from executors.  Pages are narrowed to
the requested addresses' latest pages before any HTML is scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.lines import NO_TITLE, NO_WHOIS, domain_block
from tidewatch.sources.pages import extract_hosted_domains, latest_value


def hosted_domains(addresses: DataFrame, pages: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Distinct ``(ip, domain)`` from each address's latest saved page with content.

    The latest page is picked together with its html in one aggregation
    over the requested addresses' pages, so pages and addresses are each
    read once and only the chosen pages are scanned for domains.
    """
    wanted = addresses.select(F.col(ip_col).alias("ip")).distinct()
    candidate = pages.where(F.col("html").isNotNull()).join(wanted, "ip", "left_semi")
    latest = candidate.groupBy("ip").agg(F.max(F.struct("fetched_at", "page_id", "html")).alias("m")) \
        .select("ip", "m.page_id", "m.html")
    return extract_hosted_domains(latest).select("ip", "domain").distinct()


def _with_lookups(domains: DataFrame, titles: DataFrame, whois: DataFrame) -> DataFrame:
    t = latest_value(titles, "domain", "title")
    w = latest_value(whois, "domain", "whois_text")
    return domains.join(t, "domain", "left").join(w, "domain", "left").select(
        *domains.columns,
        F.coalesce("title", F.lit(NO_TITLE)).alias("title"),
        F.coalesce("whois_text", F.lit(NO_WHOIS)).alias("whois"),
        F.col("title").isNotNull().alias("has_title"),
        F.col("whois_text").isNotNull().alias("has_whois"),
    )


def enrich_domains(domains: DataFrame, titles: DataFrame, whois: DataFrame) -> DataFrame:
    """Title and WHOIS text per distinct domain, with the report's fallbacks."""
    return _with_lookups(domains.select("domain").distinct(), titles, whois)


def domain_report(addresses: DataFrame, pages: DataFrame, titles: DataFrame, whois: DataFrame,
                  ip_col: str = "ip") -> DataFrame:
    """One report block per address and hosted domain."""
    enriched = _with_lookups(hosted_domains(addresses, pages, ip_col), titles, whois)
    return enriched.select("ip", "domain", domain_block("ip", "domain", "title", "whois").alias("block"))
