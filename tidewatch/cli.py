"""Command line: ingest, stream and export reports.

    python -m tidewatch ingest-alerts  --polls P --store S [--audit A --live-logs L]
    python -m tidewatch ingest-sensor  --polls P --allowlist A --store S
    python -m tidewatch stream-alerts  --landing D --store S --checkpoint C [--audit A --live-logs L]
    python -m tidewatch stream-sensor  --landing D --allowlist A --store S --checkpoint C
    python -m tidewatch load-allowlist --lines A --out O
    python -m tidewatch sql --store S --query "SELECT ... WHERE src_ip = :ip" --param ip=198.18.0.1 [--allowlist A] [--out O]
    python -m tidewatch compact --store S
    python -m tidewatch current --out O
    python -m tidewatch report {blocklist,geo,logs,credentials,domains} --store S --out O
                                [--hours H] [--as-of T] [--allowlist A] [--reveal]
                                [--pages P --titles T --whois W [--blocklist B]]

``--hours 0`` means all history.  Reports read the stored tables.  Every
export is a new folder under ``--out``, printed at the end, which becomes the
current one when it is complete; ``current`` prints that folder.  Nothing is
deleted: ``compact`` prints the folders that it has replaced.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json


from tidewatch.operators import reports as R
from tidewatch.operators.allowlist import outside_allowlist
from tidewatch.operators.enrichment import domain_report
from tidewatch.plans import exports
from tidewatch.plans.compaction import compact, superseded_folders
from tidewatch.plans.ingest import ingest_alert_batch, ingest_sensor_batch
from tidewatch.plans.runs import current_run
from tidewatch.plans.sql import run_sql
from tidewatch.plans.store import DAILY_SOURCES, EVENT_TABLES, Store
from tidewatch.plans.summary import read_summary
from tidewatch.schemas import (ALERT_POLLS, ALLOWLIST_LINES, BLOCKLIST_LINES, HTTP_AUDIT, REVERSE_IP_PAGES, SENSOR_POLLS,
                               SITE_TITLES, WHOIS_RECORDS)
from tidewatch.session import build_session
from tidewatch.sources.lists import allowlist_rejects, load_allowlist, read_blocklist
from tidewatch.sources.tables import read_landed_path
from tidewatch.streaming.ingest import start_alert_ingest, start_sensor_ingest


def _now() -> str:
    return dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def run_report(spark, args) -> dict:
    store = Store(args.store)
    as_of, hours = args.as_of or _now(), args.hours
    totals = {}

    def attackers():
        """Stored alerts; over all history their daily summary, which gives the same sources and locations."""
        summary = None if hours else read_summary(spark, store)
        return store.read_or_empty(spark, "attack_alerts") if summary is None else summary.where("alerts > 0")

    def write(folder: str) -> None:
        if args.kind == "blocklist":
            ips = R.distinct_sources(attackers(), as_of, hours)
            if args.allowlist:
                ips = outside_allowlist(ips, load_allowlist(read_landed_path(spark, args.allowlist, ALLOWLIST_LINES)), "ip")
            exports.write_lines(ips, "ip", folder)
        elif args.kind == "geo":
            exports.write_geo_csv(R.source_locations(attackers(), as_of, hours), folder)
        elif args.kind == "logs":
            requests, summary = store.read_or_empty(spark, "http_logs"), read_summary(spark, store)
            lines = R.attacker_log_lines(requests, as_of, hours, keep=("polled_at", "poll_id", "audit_seq"))
            exports.write_per_source(lines, ["polled_at", "poll_id", "audit_seq"], folder)
            logged = None if summary is None else summary.where("requests > 0").select("src_ip")
            totals.update(R.export_totals(requests, as_of, hours, logged).first().asDict())
        elif args.kind == "credentials":
            findings = store.read_or_empty(spark, "weak_credentials")
            exports.write_lines(R.weak_credential_lines(findings, as_of, hours, args.reveal), "line", folder)
        elif args.kind == "domains":
            ips = read_blocklist(read_landed_path(spark, args.blocklist, BLOCKLIST_LINES)) if args.blocklist \
                else R.distinct_sources(attackers(), as_of, hours)
            blocks = domain_report(ips, read_landed_path(spark, args.pages, REVERSE_IP_PAGES),
                                   read_landed_path(spark, args.titles, SITE_TITLES),
                                   read_landed_path(spark, args.whois, WHOIS_RECORDS))
            exports.write_lines(blocks, "block", folder)

    print(exports.export(spark, args.out, write))
    return totals


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewatch")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest-alerts")
    p.add_argument("--polls", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--audit")
    p.add_argument("--live-logs")

    p = sub.add_parser("ingest-sensor")
    p.add_argument("--polls", required=True)
    p.add_argument("--allowlist", required=True)
    p.add_argument("--store", required=True)

    for name in ("stream-alerts", "stream-sensor"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--store", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--available-now", action="store_true")
        if name == "stream-alerts":
            p.add_argument("--audit")
            p.add_argument("--live-logs")
        else:
            p.add_argument("--allowlist", required=True)

    p = sub.add_parser("sql")
    p.add_argument("--store", required=True)
    p.add_argument("--query", required=True)
    p.add_argument("--param", action="append", default=[], help="name=value, bound as :name")
    p.add_argument("--allowlist", help="trusted-address lines, offered as the table allowlist")
    p.add_argument("--out", help="folder for the whole result, as Parquet; without it the rows are printed")

    p = sub.add_parser("load-allowlist")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("compact")
    p.add_argument("--store", required=True)

    p = sub.add_parser("current")
    p.add_argument("--out", required=True)

    p = sub.add_parser("report")
    p.add_argument("kind", choices=["blocklist", "geo", "logs", "credentials", "domains"])
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--hours", type=int, default=24)
    p.add_argument("--as-of")
    p.add_argument("--allowlist")
    p.add_argument("--reveal", action="store_true")
    p.add_argument("--blocklist", help="for the domain report: a bad-address file instead of the stored attackers")
    p.add_argument("--pages")
    p.add_argument("--titles")
    p.add_argument("--whois")

    args = parser.parse_args(argv)
    spark = build_session("tidewatch-" + args.command)
    if args.command == "ingest-alerts":
        audit = read_landed_path(spark, args.audit, HTTP_AUDIT) if args.audit else None
        ingest_alert_batch(spark, read_landed_path(spark, args.polls, ALERT_POLLS), Store(args.store),
                           audit=audit, live_log_dir=args.live_logs)
    elif args.command == "ingest-sensor":
        ingest_sensor_batch(spark, read_landed_path(spark, args.polls, SENSOR_POLLS), Store(args.store),
                            read_landed_path(spark, args.allowlist, ALLOWLIST_LINES))
    elif args.command == "stream-alerts":
        start_alert_ingest(spark, args.landing, Store(args.store), args.checkpoint, audit_source=args.audit,
                           live_log_dir=args.live_logs, available_now=args.available_now).awaitTermination()
    elif args.command == "stream-sensor":
        start_sensor_ingest(spark, args.landing, Store(args.store), args.checkpoint,
                            allowlist_source=args.allowlist, available_now=args.available_now).awaitTermination()
    elif args.command == "load-allowlist":
        lines = read_landed_path(spark, args.lines, ALLOWLIST_LINES)

        def write(folder: str) -> None:
            load_allowlist(lines).write.parquet(folder + "/allowlist")
            allowlist_rejects(lines).write.parquet(folder + "/allowlist_rejects")

        print(exports.export(spark, args.out, write))
    elif args.command == "sql":
        params = dict(p.split("=", 1) for p in args.param)
        trusted = load_allowlist(read_landed_path(spark, args.allowlist, ALLOWLIST_LINES)) if args.allowlist else None
        result = run_sql(spark, Store(args.store), args.query, params, trusted)
        if args.out:
            print(exports.export(spark, args.out, result.write.parquet))
        else:
            for row in result.toLocalIterator():
                print(json.dumps(row.asDict(recursive=True), ensure_ascii=False, default=str))
    elif args.command == "compact":
        for table in (*EVENT_TABLES, DAILY_SOURCES):
            compact(spark, Store(args.store), table)
            for folder in superseded_folders(spark, Store(args.store), table):
                print(folder)
    elif args.command == "current":
        print(current_run(spark, args.out) or "")
    elif args.command == "report":
        totals = run_report(spark, args)
        if totals:
            print(json.dumps(totals))


if __name__ == "__main__":
    main()
