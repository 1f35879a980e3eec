"""Reports over a few made-up readings whose results follow from their definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from plateflow.operators import alerts, counts, quality, speed
from plateflow.sources.decode import classify_messages, recovered_readings, rejected_readings

T = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)  # 05:00 local time


def _readings(spark, rows):
    return spark.createDataFrame(
        [(sensor, plate, "car", T + dt.timedelta(hours=h)) for sensor, plate, h in rows],
        "pts_id string, plate_number string, vehicle_type string, event_time timestamp",
    )


def test_hourly_profile(spark):
    # 05:00 on day one, 07:00 on day two, silent on day three, 05:00 and 06:00 on day four.
    rows = _readings(spark, [("A", "x", 0), ("A", "x", 0.5), ("A", "x", 26), ("A", "x", 72), ("A", "x", 73)])
    found = {r.hour_of_day: (r.sightings, r.days) for r in counts.hourly_profile(counts.hourly_counts(rows)).collect()}
    assert found == {5: (3, 3), 6: (1, 3), 7: (1, 2)}


def test_travel_speed(spark):
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", None, 1.0)], "pts_id string, latitude double, longitude double")
    rows = _readings(spark, [("A", "x", 0), ("A", "x", 0), ("C", "x", 0.5), ("B", "x", 1), ("B", "x", 30), ("A", "x", 31), ("B", "x", 31)])
    found = speed.travel_speed(speed.placed_sightings(rows, places)).orderBy("from_time", "from_pts_id").collect()
    assert [(r.from_pts_id, r.to_pts_id, r.seconds) for r in found] == [("A", "B", 3600.0), ("B", "A", 3600.0), ("A", "B", 0.0)]
    assert found[0].speed_kmh == pytest.approx(111.19, abs=0.01) and found[2].speed_kmh is None


def test_stream_lag_report(spark):
    log = spark.createDataFrame(
        [("q", 0, "t", 0, 0, 2, True, T), ("q", 1, "t", 0, 2, 2, True, T), ("q", 2, "t", 0, 2, 2500, True, T), ("q", 3, "t", 0, 2500, 2600, False, None)],
        "query_name string, batch_id long, topic string, topic_partition int, start_offset long, end_offset long, committed boolean, committed_at timestamp",
    )
    messages = spark.createDataFrame(
        [("t", 0, 0, None, T), ("t", 0, 1, "bad_speed", T + dt.timedelta(hours=9)), ("t", 0, 2499, None, T - dt.timedelta(hours=1)), ("t", 0, 2500, None, T)],
        "topic string, topic_partition int, msg_offset long, reason string, event_time timestamp",
    )
    found = quality.stream_lag_report(log, messages).orderBy("batch_id").collect()
    assert [(r.batch_id, r.input_rows, r.rejected_rows, r.lag_seconds) for r in found] == [(0, 2, 1, 10.0), (1, 0, 0, 10.0), (2, 1, 0, 10.0)]


def test_sensor_id_with_a_comma_is_one_sensor(spark):
    sets = alerts.alert_sets(_readings(spark, [("A,B", "x", 0), ("C", "x", 0)]))
    assert {(r.sensor_a, r.sensor_b) for r in alerts.sensor_pairs(sets).collect()} == {("A,B", "C")}
    assert alerts.repeat_alert_plates(sets).first().sensors_seen == 2


def test_sensor_travel_times(spark):
    rows = _readings(spark, [("A", "x", 0), ("B", "x", 0.25), ("A", "y", 0), ("B", "y", 0.5), ("A", "y", 1.5), ("B", "y", 2.6), ("C", "z", 0), ("D", "z", 0)])
    found = speed.sensor_travel_times(rows).collect()
    assert {(r.from_pts_id, r.to_pts_id, r.passages, r.median_seconds) for r in found} == {("A", "B", 2, 1350.0), ("B", "A", 1, 3600.0)}


def test_recovered_and_clean_sightings(spark):
    # Made-up payloads: an extra field, ISO time, a retry, an impossible ISO date, a missing plate beside an extra field.
    def payload(plate='"ab 1\u2003"', more="", time="2024-01-01 05:00:00"):
        return f'{{"ptsId":"A","plateNumber":{plate},"vehicleType":"\u00a0Car\\n","timestamp":"{time}"{more}}}'.encode()

    values = [
        payload(), payload(), payload(more=',"lane":{"a":[1]}'), payload(time="2024-01-01T12:00:00Z"),
        payload(time="2024-13-01T12:00:00Z"), payload(plate="null", more=',"lane":1'), None, b"{",
    ]
    rows = [(None, value, "t", 0, at, T) for at, value in enumerate(values)]
    messages = spark.createDataFrame(rows, "msg_key binary, msg_value binary, topic string, topic_partition int, msg_offset long, arrival_time timestamp")
    found = recovered_readings(rejected_readings(messages)).collect()
    assert {(r.msg_offset, r.reason) for r in found} == {(2, "unknown_field"), (3, "bad_timestamp")}
    assert len({r.event_time for r in found}) == 1
    clean = quality.clean_sightings(classify_messages(messages, lenient=True)).collect()
    assert {(r.msg_offset, r.copies, r.plate_number, r.vehicle_type) for r in clean} == {(0, 2, "AB1", "car"), (2, 1, "AB1", "car"), (3, 1, "AB1", "car")}
