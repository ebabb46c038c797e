"""Jobs over flat landed tables against their reference SQL, run by DuckDB."""

import os

import duckdb
import pytest

from tidewatch.operators.alerts import IPV4_NUMBERS_SQL
from tidewatch.operators.traffic import FILTER_HTTP_AUDIT_SQL, FILTER_HTTP_METHODS_SQL, REQUEST_URL_AND_BODY_SQL
from tidewatch.plans import jobs
from tidewatch.schemas import LANDED
from tidewatch.sources.feeds import AUDIT_REJECTS_SQL
from tidewatch.sources.lists import ALLOWLIST_REJECTS_SQL, LOAD_ALLOWLIST_SQL, READ_BLOCKLIST_SQL
from tidewatch.sources.pages import LATEST_REVERSE_PAGES_SQL, LATEST_SITE_TITLES_SQL, LATEST_WHOIS_RECORDS_SQL

CASES = [
    (jobs.read_blocklist, READ_BLOCKLIST_SQL, ["ip"]),
    (jobs.load_allowlist, LOAD_ALLOWLIST_SQL, ["entry", "description", "network", "prefix_len"]),
    (jobs.allowlist_rejects, ALLOWLIST_REJECTS_SQL, ["entry", "list_names"]),
    (jobs.latest_reverse_pages, LATEST_REVERSE_PAGES_SQL, ["ip", "page_id", "fetched_at"]),
    (jobs.latest_site_titles, LATEST_SITE_TITLES_SQL, ["domain", "title"]),
    (jobs.latest_whois_records, LATEST_WHOIS_RECORDS_SQL, ["domain", "whois_text"]),
    (jobs.ipv4_to_long, IPV4_NUMBERS_SQL, ["ip", "ip_number"]),
    (jobs.audit_rejects, AUDIT_REJECTS_SQL, ["audit_seq", "bad_time", "bad_src", "bad_dst", "bad_status"]),
    (jobs.filter_http_methods, FILTER_HTTP_METHODS_SQL, ["audit_seq", "method", "body"]),
    (jobs.request_url_and_body, REQUEST_URL_AND_BODY_SQL, ["audit_seq", "url", "clean_body"]),
    (jobs.filter_http_audit, FILTER_HTTP_AUDIT_SQL, ["audit_seq", "event_id", "src_ip", "method", "event_time"]),
]


def duck(base, sql):
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, name + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def norm(v):
    return tuple(v) if isinstance(v, list) else v


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, root, scale, job, sql, cols):
    base = os.path.join(root, scale)
    got = sorted(tuple(norm(r[c]) for c in cols) for r in job(spark, base).collect())
    exp = sorted(tuple(norm(row[c]) for c in cols) for row in duck(base, sql))
    assert got == exp
