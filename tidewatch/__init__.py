"""tidewatch: security alert and HTTP audit analytics on Spark.

The library reads landed alert-platform and threat-sensor poll responses,
flow-audit HTTP records, trusted-address and bad-address lists and saved
reverse-IP / title / WHOIS lookups.  It routes alerts into external attacks
and weak-password findings, stores every event once, links attackers to
their HTTP requests and hosted domains, and produces the operator reports
(blocklists, attacker locations, access logs, credential lists, domain
blocks) in batch and in Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
