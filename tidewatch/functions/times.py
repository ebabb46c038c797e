"""Wall-clock time parsing and report windows.

Feed times are local wall-clock texts without a zone.  They are read as
``timestamp_ntz`` so that no session time zone can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_WALL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# 1-based start and length of year, month, day, hour, minute and second in that shape.
_FIELDS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; other forms and impossible dates give null."""
    c = _col(text)
    parts = [F.substring(c, pos, length).try_cast("int") for pos, length in _FIELDS]
    made = F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)"))
    return F.when(c.rlike(_WALL_TIME), made)


def to_epoch(ts_ntz: Column | str, utc_offset_hours: float) -> Column:
    """Epoch seconds of a wall-clock time read in a fixed UTC offset."""
    c = _col(ts_ntz)
    day_seconds = F.unix_date(F.to_date(c)).cast("bigint") * 86400
    clock = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return (day_seconds + clock - F.lit(int(round(utc_offset_hours * 3600)))).cast("bigint")


def ntz_literal(value: str | dt.datetime) -> Column:
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def window_bounds(as_of: str | dt.datetime, hours: int) -> tuple[Column, Column]:
    """``(as_of - hours, as_of)`` as ``timestamp_ntz`` literals."""
    end = ntz_literal(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(int(hours)))
    return start, end


def in_window(ts: Column | str, as_of: str | dt.datetime, hours: int) -> Column:
    """True when ``ts`` lies strictly inside ``(as_of - hours, as_of)``.

    ``hours = 0`` means all history: every row passes, null times included.
    A null time gives null, which filters and ``count_if`` treat as outside.
    The bare comparisons are kept (no ``coalesce``) so that they reach the
    Parquet scan as pushed filters.
    """
    c = _col(ts)
    if not hours:
        return F.lit(True)
    start, end = window_bounds(as_of, hours)
    return (c > start) & (c < end)


def from_epoch(seconds: Column | str, utc_offset_hours: float) -> Column:
    """Epoch seconds to a ``yyyy-MM-dd HH:mm:ss`` wall-clock text in a fixed UTC offset.

    Computed as an interval added to the 1970-01-01 wall clock, so the
    session time zone plays no part.
    """
    shifted = _col(seconds).cast("bigint") + F.lit(int(round(utc_offset_hours * 3600)))
    epoch_wall = ntz_literal("1970-01-01 00:00:00")
    wall = epoch_wall + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), shifted.cast("decimal(18,6)"))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
