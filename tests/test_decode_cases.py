"""One payload shape per case: which decode and how, which are refused and why."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from plateflow.sources.decode import classify_messages
from plateflow.streaming.source import ENVELOPE_SCHEMA

BASE = '{"ptsId":"PTS_1","plateNumber":"AAA","color":"red","speed":55.5,"vehicleType":"Car","timestamp":"2024-07-01 20:00:00"}'
ARRIVAL = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Made-up payloads for the test, each changing one thing of BASE; expected (reason, speed, event time, pts_id).
CASES = {
    "base": (BASE, None, 55.5, dt.datetime(2024, 7, 2, 3, 0, 0), "PTS_1"),
    "speed absent": (BASE.replace('"speed":55.5,', ""), None, 0.0, None, None),
    "speed null": (BASE.replace("55.5", "null"), None, 0.0, None, None),
    "speed quoted": (BASE.replace("55.5", '"55.5"'), None, 55.5, None, None),
    "numeric id": (BASE.replace('"PTS_1"', "7"), None, None, None, "7"),
    "color absent": (BASE.replace('"color":"red",', ""), None, None, None, None),
    "epoch millis": (BASE.replace('"2024-07-01 20:00:00"', "1704067200000"), None, None, dt.datetime(2024, 1, 1), None),
    "time absent": (BASE.replace(',"timestamp":"2024-07-01 20:00:00"', ""), None, None, dt.datetime(2024, 7, 1), None),
    "truncated": (BASE[:40], "malformed_json", None, None, None),
    "empty": ("", "malformed_json", None, None, None),
    "json null": ("null", "malformed_json", None, None, None),
    "array": ("[" + BASE + "]", "malformed_json", None, None, None),
    "extra field": (BASE.replace("{", '{"lane":2,', 1), "unknown_field", None, None, None),
    "empty id": (BASE.replace('"PTS_1"', '""'), "missing_key", None, None, None),
    "null plate": (BASE.replace('"AAA"', "null"), "missing_key", None, None, None),
    "junk speed": (BASE.replace("55.5", '"fast"'), "bad_speed", None, None, None),
    "boolean speed": (BASE.replace("55.5", "true"), "bad_speed", None, None, None),
    "iso time": (BASE.replace("2024-07-01 20:00:00", "2024-01-01T00:00:00Z"), "bad_timestamp", None, None, None),
    "day 32": (BASE.replace("2024-07-01 20:00:00", "2024-01-32 00:00:00"), "bad_timestamp", None, None, None),
    "text after the object": (BASE + " xyz", "malformed_json", None, None, None),
    "two objects": (BASE + BASE, "malformed_json", None, None, None),
    "brace too many": (BASE + "}", "malformed_json", None, None, None),
    "blanks around": (f" {BASE}\n", None, 55.5, None, "PTS_1"),
    "repeated field": (BASE.replace('"speed":55.5', '"speed":1,"speed":2.5'), None, 2.5, None, "PTS_1"),
    "quoted nan": (BASE.replace("55.5", '"NaN"'), "bad_speed", None, None, None),
    "quoted infinity": (BASE.replace("55.5", '"-Infinity"'), "bad_speed", None, None, None),
    "smallest long as time": (BASE.replace('"2024-07-01 20:00:00"', str(-(2**63))), "bad_timestamp", None, None, None),
    "id with an exponent": (BASE.replace('"PTS_1"', "1e3"), None, None, None, "1000"),
    "id with a fraction of zero": (BASE.replace('"PTS_1"', "1000.0"), None, None, None, "1000"),
    "id below one": (BASE.replace('"PTS_1"', "25e-2"), None, None, None, "0.25"),
    "text id like a double": (BASE.replace('"PTS_1"', '"1000.0"'), None, None, None, "1000.0"),
    "epoch millis with an exponent": (BASE.replace('"2024-07-01 20:00:00"', "1.7040672e12"), None, None, dt.datetime(2024, 1, 1), None),
    "epoch millis with a fraction of zero": (BASE.replace('"2024-07-01 20:00:00"', "1704067200000.0"), None, None, dt.datetime(2024, 1, 1), None),
    "epoch millis with a fraction": (BASE.replace('"2024-07-01 20:00:00"', "1704067200000.5"), "bad_timestamp", None, None, None),
    "line end after the time": (BASE.replace("20:00:00", "20:00:00\\n"), "bad_timestamp", None, None, None),
    "hour 24": (BASE.replace("20:00:00", "24:00:00"), "bad_timestamp", None, None, None),
    "no such day": (BASE.replace("2024-07-01", "2023-02-29"), "bad_timestamp", None, None, None),
    "time before 1970": (BASE.replace("2024-07-01 20", "1582-10-10 20"), None, None, dt.datetime(1582, 10, 11, 3), None),
    "escaped id": (BASE.replace("PTS_1", "\\u0050TS_1"), None, 55.5, None, "PTS_1"),
    "year zero": (BASE.replace("2024-07-01", "0000-07-01"), "bad_timestamp", None, None, None),
    "quoted exponent": (BASE.replace("55.5", '" 5.5e1 "'), None, 55.0, None, None),
    "quoted type suffix": (BASE.replace("55.5", '"12.5d"'), "bad_speed", None, None, None),
    "quoted hexadecimal": (BASE.replace("55.5", '"0x1p3"'), "bad_speed", None, None, None),
    "extra and bad speed": (BASE.replace("55.5", '"fast"').replace("{", '{"lane":2,', 1), "unknown_field", None, None, None),
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(name, payload.encode("utf-8"), ARRIVAL) for name, (payload, *_ ) in CASES.items()]
    rows.append(("not utf8", b'{"ptsId":"\xff\xfe"}', ARRIVAL))
    rows.append(("null value", None, ARRIVAL))
    df = spark.createDataFrame(rows, "name string, msg_value binary, arrival_time timestamp")
    return {r["name"]: r for r in classify_messages(df).collect()}


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(decoded, name):
    _, reason, speed, event_time, pts_id = CASES[name]
    row = decoded[name]
    assert row["reason"] == reason
    if speed is not None:
        assert row["speed"] == speed
    if event_time is not None:
        assert row["event_time"].astimezone(dt.timezone.utc).replace(tzinfo=None) == event_time
    if pts_id is not None:
        assert row["pts_id"] == pts_id


def test_epoch_time_after_year_9999(spark):
    payload = BASE.replace('"2024-07-01 20:00:00"', "300000000000000").encode()
    df = spark.createDataFrame([(payload, ARRIVAL)], "msg_value binary, arrival_time timestamp")
    row = classify_messages(df).selectExpr("reason", "unix_millis(event_time) AS millis").first()
    assert (row.reason, row.millis) == (None, 300000000000000)


def test_undecodable_bytes_and_null_values(decoded):
    assert decoded["not utf8"]["reason"] == "malformed_json"
    assert decoded["null value"]["reason"] == "malformed_json"
    assert decoded["color absent"]["color"] is None


def test_text_is_not_tried_as_a_number(spark, capsys):
    messages = spark.createDataFrame([], "topic string, topic_partition int, msg_offset long, msg_value binary, arrival_time timestamp")
    classify_messages(messages).explain()
    plan = capsys.readouterr().out
    tried = re.findall(r"(\S+) try_variant_get\(\S+\[(?:speed|timestamp)\], \$, (?:DoubleType|LongType)", plan)
    assert tried and set(tried) == {"THEN"}


def test_field_names_are_not_checked_one_by_one(spark, capsys):
    """A condition on each field name is interpreted for every message, which takes as long as the parse."""
    messages = spark.createDataFrame([], ENVELOPE_SCHEMA)
    classify_messages(messages).select("reason").explain("extended")
    assert "array_except" in (plan := capsys.readouterr().out) and "exists(map_keys" not in plan


def test_fields_are_not_read_in_one_large_method(spark, capsys):
    """Spark marks what it joins into one generated method with a star; the JVM does not compile a method as large as this one."""
    classify_messages(spark.createDataFrame([], ENVELOPE_SCHEMA)).explain()
    reading = [line for line in capsys.readouterr().out.splitlines() if "try_variant_get" in line or "_speed_kind" in line]
    assert len(reading) > 1 and not any(re.search(r"\*\(\d+\) Project", line) for line in reading)
