"""Deduplication of the alert stream with bounded memory.

The stored tables remember every event ID for good.  This stream remembers an
event only as long as a poll can still deliver it on time, so its state does
not grow with history.  The price is paid by late records: they are not
compared with anything, but set aside in an output of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators.alerts import has_event_id
from tidewatch.plans.runs import if_present, run_folder, run_name
from tidewatch.schemas import ALERT_POLLS
from tidewatch.sources.feeds import alert_records_with_status, parse_alert_polls
from tidewatch.streaming.ingest import POLL_INTERVAL, poll_stream, start_batches

ON_TIME_HOURS = 72
ROWS = "poll_id long, position int, event_id string, event_time timestamp_ntz"


def first_deliveries(records: DataFrame, hours: int = ON_TIME_HOURS) -> DataFrame:
    """Of a stream of alert records in poll order, each event's first delivery on time, and every record that is not on time.

    A record is on time when its event happened at most ``hours`` before the
    poll and not after it.  Equal ``event_id`` and ``event_time`` make an event.

    The state is an aggregation by event, from which Spark removes an event as
    soon as the watermark has passed its time.  No later record of the event can
    be on time then.  A micro-batch puts out every event that it has met; the
    times of the first and the last micro-batch of an event tell whether it is new.
    """
    age = F.col("polled_at") - F.col("event_time")
    on_time = F.coalesce(age.between(F.make_dt_interval(F.lit(0)), F.make_dt_interval(F.lit(0), F.lit(hours))), F.lit(False))
    records = records.where(has_event_id()).select("polled_at", "poll_id", "position", "event_id", "event_time", on_time.alias("on_time"))
    events = (records.where("on_time").withColumn("at", F.col("event_time").cast("timestamp"))
              .withColumn("batch", F.current_timestamp()).withWatermark("at", f"{hours} hours")
              .groupBy("event_id", "at").agg(F.min(F.struct("polled_at", "poll_id", "position", "event_time")).alias("first"),
                                             F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
              .where("first_batch = last_batch"))
    kept = events.select("first.poll_id", "first.position", "event_id", "first.event_time", F.lit(True).alias("on_time"))
    return kept.unionByName(records.where("NOT on_time").select(*kept.columns))


def start_bounded_dedup(spark: SparkSession, source: str, out_dir: str, checkpoint: str, hours: int = ON_TIME_HOURS,
                        available_now: bool = False, max_files_per_trigger: int | None = None,
                        interval: str = POLL_INTERVAL) -> StreamingQuery:
    """Stream landed alert polls into ``kept`` and ``set_aside`` under ``out_dir``; read them with ``read_deduplicated``.

    Poll files must land in poll order.  Each micro-batch writes a folder of its
    own and is then listed, so one that was stopped midway and runs again is not
    read twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        run = run_name()
        batch.persist()
        try:
            for name, condition in (("kept", "on_time"), ("set_aside", "NOT on_time")):
                batch.where(condition).drop("on_time").write.parquet(run_folder(f"{out_dir}/{name}", run))
        finally:
            batch.unpersist()
        spark.createDataFrame([(batch_id, run)], "batch long, run string").coalesce(1).write.mode("append").parquet(f"{out_dir}/_batches")

    records = alert_records_with_status(parse_alert_polls(poll_stream(spark, ALERT_POLLS, source, max_files_per_trigger), to_spread=False))
    return start_batches(first_deliveries(records.where("is_object"), hours), handle, checkpoint, available_now, interval, "update")


def read_deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept and the set-aside records, told apart by ``on_time``."""
    batches = if_present(lambda: spark.read.schema("batch long, run string").parquet(f"{out_dir}/_batches"))
    if batches is None:
        return spark.createDataFrame([], ROWS + ", on_time boolean")
    runs = batches.groupBy("batch").agg(F.min("run").alias("run"))
    rows = [spark.read.schema(ROWS + ", run string").parquet(f"{out_dir}/{name}").withColumn("on_time", F.lit(name == "kept"))
            for name in ("kept", "set_aside")]
    return rows[0].unionByName(rows[1]).join(runs, "run", "left_semi").drop("run")
