"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, newlines, carriage returns,
# no-break and ideographic spaces included).  ``trim`` removes spaces only.
# Possessive, and starting only where a run starts, so inner runs are passed once.
_EDGE_SPACE = r"(?U)^\s++|(?<!\s)\s++\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def blank_if_null(text: Column | str) -> Column:
    return F.coalesce(_col(text), F.lit(""))


def clean_body(body: Column | str) -> Column:
    """Request body without edge white space; a missing body becomes ''."""
    return blank_if_null(strip_space(body))


def request_url(dst_ip: Column | str, dst_port: Column | str, uri: Column | str) -> Column:
    """``dst_ip:port`` followed by the URI, no scheme; null parts print as ''."""
    return F.concat(blank_if_null(dst_ip), F.lit(":"), blank_if_null(dst_port), blank_if_null(uri))


def whole_number(text: Column | str) -> Column:
    """A status text without edge white space read as an int, else null."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+\z"), stripped.try_cast("int"))
