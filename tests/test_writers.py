"""Exports written through the command line, read back line for line."""

import csv
import glob
import os
import tempfile

from tidewatch import cli
from tidewatch.plans import jobs
from tidewatch.sources.tables import table_path


def newest(folder):
    """The current export: the newest run folder under the output folder."""
    runs = sorted(name for name in os.listdir(folder) if not name.startswith((".", "_")))
    return os.path.join(folder, runs[-1])


def read_lines(folder):
    folder = newest(folder)
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_ingest_then_reports(spark, root):
    base = os.path.join(root, "sf0.001")
    work = tempfile.mkdtemp(prefix="exports-")
    store = os.path.join(work, "store")
    cli.main(["ingest-alerts", "--polls", table_path(base, "alert_polls"), "--store", store,
              "--audit", table_path(base, "http_audit"), "--live-logs", os.path.join(work, "live")])
    cli.main(["ingest-sensor", "--polls", table_path(base, "sensor_polls"), "--store", store,
              "--allowlist", table_path(base, "allowlist_lines")])
    window = ["--as-of", jobs.REPORT_AS_OF, "--hours", "0"]

    live = {}
    ordered = jobs.stored_requests(spark, base).orderBy("polled_at", "poll_id", "audit_seq").collect()
    live_lines = {r.event_id: r.line for r in jobs.live_log_report(spark, base).collect()}
    for r in ordered:
        live.setdefault((r.poll_id, r.src_ip), []).append(live_lines[r.event_id])
    for (poll, ip), want in live.items():
        folder = glob.glob(os.path.join(work, "live", "run=*", f"poll_id={poll}", f"src_ip={ip}"))[0]
        text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
        assert text == "".join(x + "\n" for x in want)

    out = os.path.join(work, "banip")
    cli.main(["report", "blocklist", "--store", store, "--out", out, *window])
    assert sorted(read_lines(out)) == sorted(r.ip for r in jobs.blocklist_all_history(spark, base).collect())
    cli.main(["report", "blocklist", "--store", store, "--out", out, "--as-of", jobs.REPORT_AS_OF])
    assert sorted(read_lines(out)) == sorted(r.ip for r in jobs.blocklist_report(spark, base).collect())

    out = os.path.join(work, "geo")
    cli.main(["report", "geo", "--store", store, "--out", out, *window])
    got = []
    for path in sorted(glob.glob(os.path.join(newest(out), "part-*"))):
        with open(path, encoding="utf-8", newline="") as fh:
            got.extend(tuple(row) for row in csv.reader(fh))
    exp = [tuple(r) for r in jobs.geo_report_all_history(spark, base).collect()]
    assert sorted(got) == sorted(exp)

    out = os.path.join(work, "logs")
    cli.main(["report", "logs", "--store", store, "--out", out, *window])
    expected = {}
    ordered = jobs.stored_requests(spark, base).orderBy("polled_at", "poll_id", "audit_seq").collect()
    lines = {r.event_id: r.line for r in jobs.attacker_log_report_all_history(spark, base).collect()}
    for r in ordered:
        expected.setdefault(r.src_ip, []).append(lines[r.event_id])
    for ip, want in expected.items():
        folder = os.path.join(newest(out), f"src_ip={ip}")
        text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
        assert text == "".join(x + "\n" for x in want)

    out = os.path.join(work, "sheepwall")
    cli.main(["report", "credentials", "--store", store, "--out", out, "--reveal", *window])
    assert sorted(read_lines(out)) == sorted(r.line for r in jobs.weak_credential_report_all_history(spark, base).collect())
    cli.main(["report", "credentials", "--store", store, "--out", out, *window])
    assert all(line.endswith(",pass : ******") for line in read_lines(out))
