"""Routing rules of the alert platform and the threat sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.ip import ipv4_to_long, is_internal
from tidewatch.functions.lines import payload_service, sensor_label
from tidewatch.schemas import WEAK_PASSWORD_NAME

ATTACK = "attack"
WEAK_CREDENTIAL = "weak_credential"
REJECTED = "rejected"
DROPPED = "dropped"
INTERNAL = "internal"
ALLOWLISTED = "allowlisted"


def is_weak_password(name: Column | str) -> Column:
    """Exactly the weak-password name, no trimming; null is not."""
    c = F.col(name) if isinstance(name, str) else name
    return c.eqNullSafe(WEAK_PASSWORD_NAME)


def alert_route(name: Column | str, src_ip: Column | str) -> Column:
    """Where one alert record goes.

    ``weak_credential`` for the weak-password name whatever the source;
    else ``attack`` for a valid external IPv4 source; ``rejected`` for a
    null or malformed source; ``dropped`` for a private source.

    The address is an argument of the function that tests it, so its text is
    read once and not again for each test.
    """
    by_source = F.transform(F.array(ipv4_to_long(src_ip)), lambda number: (
        F.when(number.isNull(), F.lit(REJECTED)).when(is_internal(number), F.lit(DROPPED)).otherwise(F.lit(ATTACK))))
    return F.when(is_weak_password(name), F.lit(WEAK_CREDENTIAL)).otherwise(F.get(by_source, F.lit(0)))


def route_alerts(records: DataFrame) -> DataFrame:
    """Every alert record with its ``route``, before any deduplication."""
    return records.withColumn("route", alert_route("name", "src_ip"))


def geo_default(longitude: str = "longitude", latitude: str = "latitude",
                geo_address: str = "geo_address") -> tuple[Column, Column, Column, Column]:
    """All-or-nothing geo default: if any of the three is null, all three become ''.

    Returns the three columns and the ``geo_blank`` flag.
    """
    blank = F.col(longitude).isNull() | F.col(latitude).isNull() | F.col(geo_address).isNull()
    pick = [F.when(blank, F.lit("")).otherwise(F.col(c)) for c in (longitude, latitude, geo_address)]
    return pick[0], pick[1], pick[2], blank


def default_geo(records: DataFrame) -> DataFrame:
    """Attack-routed records with the geo default applied; never filled from other records."""
    lon, lat, addr, blank = geo_default()
    return route_alerts(records).where(F.col("route") == ATTACK).select(
        "poll_id", "position", lon.alias("longitude"), lat.alias("latitude"),
        addr.alias("geo_address"), blank.alias("geo_blank"))


def sensor_route(type_col: Column | str, sip: Column | str, allowlisted: Column) -> Column:
    """Where one sensor record goes: weak_credential, rejected, internal, allowlisted or attack."""
    number = ipv4_to_long(sip)
    return (
        F.when(is_weak_password(type_col), F.lit(WEAK_CREDENTIAL))
        .when(number.isNull(), F.lit(REJECTED))
        .when(is_internal(number), F.lit(INTERNAL))
        .when(F.coalesce(allowlisted, F.lit(False)), F.lit(ALLOWLISTED))
        .otherwise(F.lit(ATTACK))
    )


def sensor_labels(events: DataFrame) -> DataFrame:
    """Alert label of every sensor record and, for weak-password records, the payload's service."""
    return events.select(
        "poll_id", "position",
        sensor_label("type", "signame").alias("label"),
        F.when(is_weak_password("type"), payload_service("payload")).alias("service"),
    )
