"""Unwrapping landed feed responses into typed records.

A landed poll holds the raw response body of one request.  The envelope is
parsed once with ``from_json``.  Where not all of its elements are plain
records, the record array is read as an array of raw JSON texts so that a
non-object element can be told apart and reported, and each element is
parsed again with the record schema.  Everything stays in JVM expressions,
so the unwrapping is a narrow map over the polls with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.ip import is_ipv4
from tidewatch.functions.text import whole_number
from tidewatch.functions.times import parse_wall_time
from tidewatch.sources.tables import spread
from tidewatch.schemas import (ALERT_RECORD_KEYS, SENSOR_RECORD_KEYS, SENSOR_SUCCESS_DESC,
                               WEAK_PASSWORD_NAME, ddl_field)

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}

# ``code`` is read as a variant so that the number 0 and the text "0" differ.
_ALERT_ENVELOPE = f"code variant, data struct<data: array<string>>, {_CORRUPT} string"
_ALERT_FIELDS = [k for k, _ in ALERT_RECORD_KEYS]
_ALERT_RECORD = ", ".join(f"{ddl_field(k)} string" for k in _ALERT_FIELDS)
_ALERT_RESPONSE = f"code variant, data struct<data: array<struct<{_ALERT_RECORD}>>>, {_CORRUPT} string"

_SENSOR_ENVELOPE = f"desc string, detail variant, list array<string>, {_CORRUPT} string"
# So is the sensor's ``id``, in which the number -5 is valid and the text "-5" is not.
_SENSOR_RECORD = "id variant, " + ", ".join(f"{k} string" for k in SENSOR_RECORD_KEYS)

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _is_one_object(text: Column) -> Column:
    """The text is one complete JSON object and nothing else but white space."""
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"^\s*+\{") & one_value, F.lit(False))


# A quoted text that holds the start of an object; the keys of objects never look like this.
_QUOTED_OBJECT = r'"(?:\s|\\[nrt])*+(?:\{|\\u007[bB])'


def _object_flags(path: str) -> Column:
    """Which elements of the array at ``path`` are objects, or an empty array where all that look like objects are.

    Elements are read as texts, in which an object and a string that holds
    one look alike.  Only a response with such a string is parsed again.
    """
    elements = F.try_variant_get(F.try_parse_json("response"), path, "array<variant>")
    flags = F.transform(elements, lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
    return F.coalesce(F.when(F.col("response").rlike(_QUOTED_OBJECT), flags), F.array().cast("array<boolean>"))


def _variant_is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_TYPE), F.lit(False))


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, evaluating it above the parse.

    A plain filter on a parsed column is pushed below the projection that
    parses (and below the spreading exchange), so the parser would run
    twice, once in the scan task.  Filtering on a generated column keeps
    the filter where it is written.
    """
    marker = F.explode_outer(F.when(condition, F.array(F.lit(True))))
    return df.select("*", marker.alias("_keep")).where(F.col("_keep")).drop("_keep")


def _parsed_items(items: Column, record_ddl: str, fields: list[str], path: str) -> Column:
    """Each raw element text as its parsed ``record`` and whether it ``is_object``, computed before the rows are generated.

    The flags are an argument beside the elements, not a part of the function:
    inside it, the whole response would be searched again for every element.
    """
    parsed = F.zip_with(items, _object_flags(path), lambda e, flag: F.struct(
        e.startswith("{").alias("like_object"), F.from_json(e, f"{record_ddl}, {_CORRUPT} string", _JSON_OPTIONS).alias("rec"),
        F.coalesce(flag, F.lit(True)).alias("may_be_object")))
    return F.transform(parsed, lambda p: F.struct(
        F.struct(*[p["rec"].getField(k).alias(k) for k in fields]).alias("record"),
        F.coalesce(p["like_object"] & p["rec"].getField(_CORRUPT).isNull() & p["may_be_object"], F.lit(False)).alias("is_object")))


# A number too large for a double comes as a text in quotes where a record is not parsed by itself.
_QUOTED_NUMBERS = ('"Infinity"', '"-Infinity"')


def _needs_element_texts(parse: Column, records: Column, fields: list[str]) -> Column:
    """Whether ``parse``, the response read at once with its ``records``, may differ from reading them one by one.

    That is so for an element that is no object, for escaped surrogates, of
    which one may stand alone, and for numbers too large for a double.
    """
    too_large = F.exists(records, lambda r: F.coalesce(
        F.greatest(*[r.getField(k).isin(*_QUOTED_NUMBERS) for k in fields]), F.lit(False)))
    surrogate = F.col("response").contains(r"\ud") | F.col("response").contains(r"\uD")
    return F.coalesce(parse.isNull() | parse.getField(_CORRUPT).isNotNull() | surrogate, F.lit(True)) | F.coalesce(too_large, F.lit(False))


def _explode_items(parsed_polls: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of a valid response, with ``position`` and ``is_object``."""
    rows = parsed_polls.select(*keep, F.posexplode_outer("items").alias("position", "_item")) \
        .where(F.col("position").isNotNull())
    return rows.select(*keep, F.col("position").cast("int").alias("position"), F.col("_item.is_object").alias("is_object"),
                       F.col("_item.record").alias("_record"))


def _response_rejects(parsed: DataFrame) -> DataFrame:
    bad = rows_where(parsed, F.col("response_error").isNotNull())
    return bad.select("poll_id", F.lit("response").alias("kind"),
                      F.lit(None).cast("int").alias("record_position"), F.col("response_error").alias("reason"))


# --------------------------------------------------------------------------- alerts

def parse_alert_polls(polls: DataFrame, to_spread: bool = True) -> DataFrame:
    """One row per poll with ``items`` (parsed elements) and ``response_error`` (null when valid).

    A response is valid when it is a complete JSON object whose ``code`` is
    the number 0 and whose ``data.data`` is an array.  Streams cannot be
    spread over the cores here.
    """
    at_once = F.col("_at_once")
    records = at_once["data"]["data"]
    parsed = (spread(polls) if to_spread else polls) \
        .withColumn("_at_once", F.from_json("response", _ALERT_RESPONSE, _JSON_OPTIONS)) \
        .withColumn("_by_element", _needs_element_texts(at_once, records, _ALERT_FIELDS)) \
        .withColumn("_env", F.when(F.col("_by_element"), F.from_json("response", _ALERT_ENVELOPE, _JSON_OPTIONS)))
    by_element, items = F.col("_by_element"), F.col("_env.data.data")
    code = F.when(by_element, F.col("_env.code")).otherwise(at_once["code"])
    code_is_zero = _variant_is_number(code) & (F.try_variant_get(code, "$", "double") == 0)
    unreadable = by_element & (F.col("_env").isNull() | (F.col(f"_env.{_CORRUPT}").isNotNull() & items.isNull()))
    error = (
        F.when(F.col("response").isNull(), F.lit("null response"))
        .when(unreadable | ~_is_one_object(F.col("response")), F.lit("not a complete JSON object"))
        .when(~F.coalesce(code_is_zero, F.lit(False)), F.lit("code is not the number 0"))
        .when(F.when(by_element, items.isNull()).otherwise(records.isNull()), F.lit("no array at data.data"))
    )
    whole = F.transform(records, lambda r: F.struct(r.alias("record"), r.isNotNull().alias("is_object")))
    elements = F.when(by_element, _parsed_items(items, _ALERT_RECORD, _ALERT_FIELDS, "$.data.data")).otherwise(whole)
    return parsed.withColumn("response_error", error).select(
        *[c for c in polls.columns if c != "response"],
        F.when(F.col("response_error").isNull(), elements).alias("items"),
        "response_error",
    )


def alert_records_with_status(parsed_polls: DataFrame) -> DataFrame:
    """Every element of every valid response, typed, with ``is_object``."""
    keep = [c for c in parsed_polls.columns if c not in ("items", "response_error")]
    rows = _explode_items(parsed_polls, keep)
    fields = [F.col("_record").getField(k).alias(name) for k, name in ALERT_RECORD_KEYS]
    out = rows.select(*keep, "position", "is_object", *fields)
    return out.withColumn("event_time", parse_wall_time("receipt_text"))


ALERT_RECORD_COLUMNS = [
    "poll_id", "polled_at", "position", "event_id", "name", "src_ip", "dst_ip", "receipt_text",
    "event_time", "longitude", "latitude", "geo_address", "service", "user_name", "password",
]


def read_alert_records(polls: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed alert records of every valid landed response, every delivery kept.

    Text is taken as given (never trimmed); a JSON number becomes its
    decimal text; a missing key or JSON null gives null.  ``event_time`` is
    the receipt text read as a wall-clock time, else null.
    """
    recs = alert_records_with_status(parse_alert_polls(polls))
    return recs.where("is_object").select(*ALERT_RECORD_COLUMNS, *extra)


def alert_envelope_rejects(polls: DataFrame) -> DataFrame:
    """Landed alert responses and records that cannot be stored.

    ``kind = 'response'`` for a bad response, ``'record'`` for an element
    that is not an object, lacks an event ID, or is not a weak-password
    finding and has no valid IPv4 source.
    """
    return alert_rejects_of(parse_alert_polls(polls))


def alert_rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejects of already parsed alert polls (see ``alert_envelope_rejects``)."""
    recs = alert_records_with_status(parsed)
    reason = (
        F.when(~F.col("is_object"), F.lit("element is not a JSON object"))
        .when(F.col("event_id").isNull() | (F.col("event_id") == ""), F.lit("missing event ID"))
        .when(~F.col("name").eqNullSafe(WEAK_PASSWORD_NAME) & ~is_ipv4("src_ip"),
              F.lit("source is not a valid IPv4 address"))
    )
    bad_records = recs.select("poll_id", F.lit("record").alias("kind"),
                              F.col("position").alias("record_position"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    return _response_rejects(parsed).unionByName(bad_records)


# --------------------------------------------------------------------------- sensor

def parse_sensor_polls(polls: DataFrame) -> DataFrame:
    """One row per sensor poll with ``items``, ``matchnum`` and ``response_error``."""
    env = F.from_json("response", _SENSOR_ENVELOPE, _JSON_OPTIONS)
    parsed = spread(polls).withColumn("_env", env)
    items = F.col("_env.list")
    desc = F.col("_env.desc")
    error = (
        F.when(F.col("response").isNull(), F.lit("null response"))
        .when(F.col("_env").isNull() | (F.col(f"_env.{_CORRUPT}").isNotNull() & items.isNull())
              | ~_is_one_object(F.col("response")), F.lit("not a complete JSON object"))
        .when(~F.coalesce(desc.contains(SENSOR_SUCCESS_DESC), F.lit(False)),
              F.lit("desc does not report success"))
        .when(items.isNull(), F.lit("no array at list"))
    )
    matchnum_v = F.try_variant_get(F.col("_env.detail"), "$.matchnum", "variant")
    matchnum_d = F.try_variant_get(matchnum_v, "$", "double")
    matchnum = F.when(_variant_is_number(matchnum_v) & (matchnum_d == F.floor(matchnum_d)),
                      F.try_variant_get(matchnum_v, "$", "bigint"))
    return parsed.withColumn("response_error", error).select(
        *[c for c in polls.columns if c != "response"],
        F.when(F.col("response_error").isNull(), _parsed_items(items, _SENSOR_RECORD, ["id", *SENSOR_RECORD_KEYS], "$.list")).alias("items"),
        matchnum.alias("matchnum"),
        "response_error",
    )


def _sensor_id(value: Column) -> Column:
    """A JSON integer, or a text of decimal digits, as bigint; otherwise null.

    The number is judged as written, so ``5.0`` is not an integer.  Only a
    number may have a sign.
    """
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"^[0-9]+\z")), text.try_cast("bigint"))


def sensor_records_with_status(parsed_polls: DataFrame) -> DataFrame:
    keep = [c for c in parsed_polls.columns if c not in ("items", "response_error", "matchnum")]
    rows = _explode_items(parsed_polls, keep)
    out = rows.select(
        *keep, "position", "is_object",
        _sensor_id(F.col("_record.id")).alias("id"),
        (F.col("_record.id").isNull() | F.is_variant_null("_record.id")).alias("id_missing"),
        *[F.col("_record").getField(k).alias(k) for k in SENSOR_RECORD_KEYS],
    )
    return out.withColumn("event_time", parse_wall_time("happentime"))


SENSOR_EVENT_COLUMNS = [
    "poll_id", "polled_at", "position", "id", "sip", "dip", "happentime", "event_time",
    "type", "signame", "payload", "loginuser", "message",
]


def read_sensor_events(polls: DataFrame) -> DataFrame:
    """Typed threat-sensor records of every valid landed response, every delivery kept."""
    recs = sensor_records_with_status(parse_sensor_polls(polls))
    return recs.where("is_object").select(*SENSOR_EVENT_COLUMNS)


def sensor_rejects(polls: DataFrame) -> DataFrame:
    """Landed sensor responses and records that cannot be read."""
    return sensor_rejects_of(parse_sensor_polls(polls))


def sensor_rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejects of already parsed sensor polls (see ``sensor_rejects``)."""
    recs = sensor_records_with_status(parsed)
    reason = (
        F.when(~F.col("is_object"), F.lit("element is not a JSON object"))
        .when(F.col("id_missing"), F.lit("missing id"))
        .when(F.col("id").isNull(), F.lit("id is neither an integer nor a digit string"))
    )
    bad_records = recs.select("poll_id", F.lit("record").alias("kind"),
                              F.col("position").alias("record_position"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    return _response_rejects(parsed).unionByName(bad_records)


def sensor_event_count(polls: DataFrame, look_back_minutes: int = 5) -> DataFrame:
    """Per valid sensor poll: records delivered, those inside the look-back, and the reported count."""
    parsed = parse_sensor_polls(polls)
    recs = sensor_records_with_status(parsed)
    start = F.col("polled_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(look_back_minutes)))
    inside = (F.col("event_time") > start) & (F.col("event_time") < F.col("polled_at"))
    per_poll = recs.groupBy("poll_id").agg(
        F.count_if(F.col("is_object")).alias("records"),
        F.count_if(F.col("is_object") & F.coalesce(inside, F.lit(False))).alias("in_window"))
    valid = rows_where(parsed.select("poll_id", "matchnum", "response_error"), F.col("response_error").isNull())
    return valid.join(per_poll, "poll_id", "left").select(
        "poll_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("in_window", F.lit(0)).cast("bigint").alias("in_window"), "matchnum")


# --------------------------------------------------------------------------- HTTP audit

HTTP_AUDIT_COLUMNS = [
    "audit_seq", "event_id", "src_ip", "dst_ip", "dst_port", "method", "uri", "status", "body",
    "event_time", "direction",
]


def read_http_audit(audit: DataFrame) -> DataFrame:
    """Typed flow-audit rows: status and receipt time parsed, every other value as received.

    The raw ``receipt_time`` and ``response_code`` texts are kept alongside
    for the live access-log lines.
    """
    return audit.select(
        *[c for c in audit.columns],
        whole_number("response_code").alias("status"),
        parse_wall_time("receipt_time").alias("event_time"),
    )


def audit_rejects(audit: DataFrame) -> DataFrame:
    """Flow-audit rows whose time, addresses or status cannot be typed, with the defects found."""
    flags = audit.select(
        "audit_seq",
        parse_wall_time("receipt_time").isNull().alias("bad_time"),
        (~is_ipv4("src_ip")).alias("bad_src"),
        (~is_ipv4("dst_ip")).alias("bad_dst"),
        whole_number("response_code").isNull().alias("bad_status"),
    )
    return flags.where("bad_time OR bad_src OR bad_dst OR bad_status")


# Reference SQL (DuckDB dialect, landed tables as views) for the flow-audit checks.
_DUCK_WS = r"[\s\pZ\x{85}\x{0B}]"
_DUCK_QUAD = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"


def _duck_valid_ipv4(col: str) -> str:
    octets = " AND ".join(f"TRY_CAST(split_part({col}, '.', {i}) AS INTEGER) <= 255" for i in range(1, 5))
    return f"coalesce(regexp_full_match({col}, '{_DUCK_QUAD}') AND {octets}, false)"


AUDIT_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT audit_seq,
         NOT coalesce(regexp_full_match(receipt_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                      AND try_strptime(receipt_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_time,
         NOT {_duck_valid_ipv4('src_ip')} AS bad_src,
         NOT {_duck_valid_ipv4('dst_ip')} AS bad_dst,
         NOT coalesce(regexp_full_match(regexp_replace(response_code, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g'), '[+-]?[0-9]+')
                      AND TRY_CAST(regexp_replace(response_code, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g') AS INTEGER) IS NOT NULL,
                      false) AS bad_status
  FROM http_audit)
WHERE bad_time OR bad_src OR bad_dst OR bad_status
"""
