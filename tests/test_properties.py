"""Property checks of the IPv4 and network expressions against Python's ipaddress."""

import ipaddress
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.functions.ip import ipv4_to_long, is_internal

PRIVATE = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]

octet_text = st.one_of(st.integers(0, 300).map(str), st.text("0123456789", min_size=0, max_size=4))
address_text = st.one_of(
    st.integers(0, 2**32 - 1).map(lambda n: str(ipaddress.ip_address(n))),
    st.lists(octet_text, min_size=1, max_size=6).map(".".join),
    st.text(" .0123456789:abcdef\t", max_size=18),
)


def expected(text):
    if not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text):
        return None
    parts = [int(p) for p in text.split(".")]
    if any(p > 255 for p in parts):
        return None
    return int(ipaddress.ip_address(".".join(str(p) for p in parts)))


@settings(max_examples=5, deadline=None)
@given(st.lists(address_text, min_size=200, max_size=200))
def test_ipv4_numbers_and_private_ranges(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    rows = df.select("ip", ipv4_to_long("ip").alias("n"), is_internal(ipv4_to_long("ip")).alias("p")).collect()
    for r in rows:
        n = expected(r.ip)
        assert r.n == n
        assert r.p == (None if n is None else any(ipaddress.ip_address(n) in net for net in PRIVATE))
