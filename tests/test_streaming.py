"""Streams equal the batch result, across several micro-batches and a restart."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tidewatch.operators.alerts import ATTACK_COLUMNS, WEAK_COLUMNS
from tidewatch.plans import jobs
from tidewatch.sources.tables import table_path
from tidewatch.streaming.dedup import read_deduplicated, start_bounded_dedup


def land_in_chunks(base, name, folder, chunks):
    """Split a landed table into poll-ordered files with increasing modification times."""
    table = pq.read_table(table_path(base, name)).sort_by([("polled_at", "ascending"), ("poll_id", "ascending")])
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"polls-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return paths


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def deduplicated(records, hours=72):
    """Plain version: the first delivery of each event that is on time, and every other record."""
    out, seen = [], set()
    for r in sorted(records, key=lambda r: (r.polled_at, r.poll_id, r.position)):
        on_time = r.event_time is not None and dt.timedelta(0) <= r.polled_at - r.event_time <= dt.timedelta(hours=hours)
        if not r.event_id or on_time and (r.event_id, r.event_time) in seen:
            continue
        if on_time:
            seen.add((r.event_id, r.event_time))
        out.append((r.poll_id, r.position, r.event_id, r.event_time, on_time))
    return sorted(out, key=str)


def test_bounded_deduplication_with_restart_equals_plain_version(spark, root):
    base = os.path.join(root, "odd")
    expected = deduplicated(jobs.read_alert_records(spark, base).collect())
    assert {r[4] for r in expected} == {True, False}
    assert sorted(map(tuple, jobs.stream_bounded_dedup(spark, base).collect()), key=str) == expected

    work = tempfile.mkdtemp(prefix="dedup-")
    files = land_in_chunks(base, "alert_polls", os.path.join(work, "all"), 5)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    state = []
    for some in (files[:3], files[3:]):  # the second part is read after a restart from the checkpoint
        for f in some:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        query = start_bounded_dedup(spark, landing, work + "/out", work + "/checkpoint", available_now=True, max_files_per_trigger=1)
        query.awaitTermination()
        state += [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress]
    assert sorted(map(tuple, read_deduplicated(spark, work + "/out").collect()), key=str) == expected
    assert max(state) < sum(r[4] for r in expected)  # events of long ago are forgotten
