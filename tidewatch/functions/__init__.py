"""Column expressions shared by all jobs.  None of them is a Python UDF."""

from tidewatch.functions.ip import ipv4_to_long, is_internal, is_ipv4, network_end
from tidewatch.functions.text import blank_if_null, clean_body, request_url, strip_space
from tidewatch.functions.times import in_window, parse_wall_time, to_epoch, window_bounds

__all__ = [
    "blank_if_null", "clean_body", "in_window", "ipv4_to_long", "is_internal", "is_ipv4",
    "network_end", "parse_wall_time", "request_url", "strip_space", "to_epoch", "window_bounds",
]
