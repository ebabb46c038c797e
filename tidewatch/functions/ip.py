"""IPv4 text to numbers, validity and private-range tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated decimal numbers up to 255, of one to three ASCII digits.
# ``\z`` (not ``$``) so that a trailing newline never passes.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_DOTTED_QUAD = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_to_long(text: Column | str) -> Column:
    """``a*16777216 + b*65536 + c*256 + d`` for a plain IPv4 text, else null.

    Spaces, IPv6, short forms and octets above 255 give null.  One regex
    test, then one split on the dots.
    """
    c = F.col(text) if isinstance(text, str) else text
    number = F.aggregate(F.split(c, r"\.", -1), F.lit(0).cast("bigint"), lambda n, octet: n * 256 + octet.try_cast("bigint"))
    return F.when(c.rlike(_DOTTED_QUAD), number)


def is_ipv4(text: Column | str) -> Column:
    """True for a plain IPv4 text, false otherwise (null input included)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.rlike(_DOTTED_QUAD), F.lit(False))


def is_internal(number: Column) -> Column:
    """10.0.0.0/8, 172.16.0.0/12 or 192.168.0.0/16; null for a null number.

    Loopback, link-local and shared address space count as external.
    """
    return (
        (F.shiftright(number, 24) == 10)
        | (F.shiftright(number, 20) == (172 * 16 + 1))
        | (F.shiftright(number, 16) == (192 * 256 + 168))
    )


def network_end(network: Column, prefix_len: Column) -> Column:
    """Last address number of a network: ``network + 2^(32 - prefix_len) - 1``."""
    return network + pow2(32 - prefix_len) - 1


def pow2(bits: Column) -> Column:
    """``2^bits`` as bigint for a column of bit counts 0-32."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
