"""Later ingests, replays and odd responses: nothing is lost and nothing is stored twice."""

import json
import tempfile
import time

from pyspark.sql import functions as F

from tidewatch.functions.text import strip_space
from tidewatch.plans.ingest import  read_live_logs
from tidewatch.schemas import ALERT_POLLS, SENSOR_POLLS
from tidewatch.sources.feeds import alert_envelope_rejects, read_alert_records, read_sensor_events


def live_lines(spark, folder):
    return sorted(map(tuple, read_live_logs(spark, folder).collect()))


def poll_rows(spark, schema, responses):
    """Made-up polls with the given response bodies."""
    rows = []
    for k, response in enumerate(responses):
        values = {"poll_id": k, "response": response, "look_back_hours": 1}
        rows.append(tuple(values.get(f.name, "x" if f.dataType.simpleString() == "string" else None) for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def test_alert_responses_are_judged_whole(spark):
    record = {"事件ID(eventId)": "e1", "事件名称(name)": "scan", "来源IP(srcAddress)": "198.18.0.9"}
    good = json.dumps({"code": 0, "data": {"data": [record]}}, ensure_ascii=False)
    bodies = [good, good + "\n" * 64, good + " " * 10_000, good + '{"a": 1}', good + " garbage }", good + "," + good, good[:-3],
              json.dumps({"code": 0, "data": {"data": [json.dumps(record), record]}})]
    polls = poll_rows(spark, ALERT_POLLS, bodies)
    assert sorted(r.poll_id for r in read_alert_records(polls).collect()) == [0, 1, 2, 7]
    rejects = {(r.poll_id, r.kind) for r in alert_envelope_rejects(polls).collect()}
    assert rejects == {(3, "response"), (4, "response"), (5, "response"), (6, "response"), (7, "record")}


def test_sensor_ids_are_judged_as_written(spark):
    ids = ["5", "5.0", '"7"', '"7.0"', "-3", '" 8"', "null", '"-5"', "1" * 30]
    body = '{"desc": "update success", "list": [' + ", ".join(f'{{"id": {i}, "type": "t"}}' for i in ids) + "]}" + "\n" * 100
    got = {r.position: r.id for r in read_sensor_events(poll_rows(spark, SENSOR_POLLS, [body])).collect()}
    assert got == {0: 5, 1: None, 2: 7, 3: None, 4: -3, 5: None, 6: None, 7: None, 8: None}


def test_parsing_time_grows_with_the_records(spark):
    def seconds(n):
        # Made up: the second element is a text that looks like an object, so element kinds are judged one by one.
        record = {"事件ID(eventId)": "e", "事件名称(name)": "scan", "来源IP(srcAddress)": "198.18.0.9", "more": "x" * 300}
        body = json.dumps({"code": 0, "data": {"data": [record, "{}"] + [record] * n}}, ensure_ascii=False)
        polls = poll_rows(spark, ALERT_POLLS, [body])
        start = time.monotonic()
        assert read_alert_records(polls).select(F.count("event_id"), F.max("position")).first() == (n + 1, n + 1)
        return time.monotonic() - start

    seconds(100)
    assert seconds(20_000) < 8 * seconds(5_000) + 5


def test_stripping_a_long_text_is_fast(spark):
    text = "\t a" + " " * 1_000_000 + "b \u00a0\n"
    start = time.monotonic()
    got = spark.createDataFrame([(text,)], "t string").select(strip_space("t")).first()[0]
    assert got == text.strip() and time.monotonic() - start < 20
