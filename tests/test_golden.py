"""Hand-made readings with known answers: window edges, prefix sensor ids, an idle restart and midnight."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateflow.operators import alerts as A
from plateflow.operators import counts as C
from plateflow.operators import speed as S
from plateflow.operators import tables as T

# Made-up sightings for the test; times are UTC and arrival equals event time.
GOLDEN = [
    ("PTS_1", "AAA", "red", 60.0, "Car", "2024-01-01 12:00:01"),
    ("PTS_1", "BBB", "blue", 80.0, "Car", "2024-01-01 12:00:04"),
    ("PTS_1", "CCC", "white", 40.0, "Bus", "2024-01-01 12:00:07"),
    ("PTS_1", "AAA", "red", 100.0, "Car", "2024-01-01 12:00:10"),
    ("PTS_2", "AAA", "red", 90.0, "Car", "2024-01-01 12:00:25"),
    ("PTS_10", "DDD", "black", 50.0, "Truck", "2024-01-01 12:00:41"),
    ("PTS_1", "DDD", "black", 70.0, "Truck", "2024-01-01 12:00:46"),
    ("PTS_2", "BBB", "blue", 30.0, "Car", "2024-01-01 12:02:00"),
    ("PTS_1", "EEE", "grey", 20.0, "Car", "2024-01-01 23:59:52"),
    ("PTS_1", "FFF", "grey", 40.0, "Car", "2024-01-02 00:00:02"),
]


def _t(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


def _naive(ts) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(p, pl, c, s, v, _t(t), _t(t)) for p, pl, c, s, v, t in GOLDEN]
    return spark.createDataFrame(
        rows, "pts_id string, plate_number string, color string, speed double, vehicle_type string, "
        "event_time timestamp, arrival_time timestamp"
    )


def _rows(df, *cols):
    out = []
    for r in df.collect():
        out.append(tuple(_naive(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in cols))
    return sorted(out)


def test_interval_running_and_expiring_totals(readings):
    key = ("pts_id", "vehicle_type", "window_end", "total_count")
    car = [r for r in _rows(C.interval_counts(readings), *key) if r[:2] == ("PTS_1", "Car")]
    assert [r[3] for r in car] == [2, 1, 1, 1]
    running = [r[3] for r in _rows(C.running_totals(readings), *key) if r[:2] == ("PTS_1", "Car")]
    assert running == [2, 3, 4, 5]
    expiring = [r[3] for r in _rows(C.expiring_totals(readings), *key) if r[:2] == ("PTS_1", "Car")]
    assert expiring == [2, 3, 1, 2]
    assert C.interval_counts(readings).count() == 9


def test_window_counts_sum_to_three_per_reading(readings):
    w = C.window_counts(readings)
    assert w.count() == 23
    assert w.agg(F.sum("total_count")).first()[0] == 3 * len(GOLDEN)
    car = [r[1] for r in _rows(w.where("pts_id = 'PTS_1' AND vehicle_type = 'Car'"), "window_end", "total_count")]
    assert car == [2, 3, 3, 1, 1, 2, 2, 1]


def test_plate_alerts_use_exact_sensor_sets(readings):
    alerts = A.plate_alerts(readings)
    assert alerts.count() == 23
    lists = {(r[0], r[1]) for r in _rows(alerts, "plate_number", "duplicates")}
    assert lists == {("AAA", "PTS_1,PTS_2"), ("DDD", "PTS_1,PTS_10")}
    table = _rows(T.plate_alert_table(alerts), "platenumber", "time_stamp")
    assert table == [("AAA", dt.datetime(2024, 1, 1, 12, 2, 10)), ("DDD", dt.datetime(2024, 1, 1, 12, 2, 40))]


def test_average_speed_windows(readings):
    avg = S.average_speed(readings)
    assert avg.count() == 246
    pts2 = _rows(avg.where("pts_id = 'PTS_2'"), "window_end", "average_speed")
    assert pts2[0] == (dt.datetime(2024, 1, 1, 12, 0, 30), 90.0)
    assert pts2[-1] == (dt.datetime(2024, 1, 1, 12, 32, 0), 30.0)


def test_result_tables(readings):
    total = _rows(T.total_traffic_table(C.expiring_totals(readings)), "ptsid", "vehicletype", "recorddate", "totalcount")
    assert ("PTS_1", "Car", "2024-01-01", 1) in total and ("PTS_1", "Car", "2024-01-02", 2) in total
    assert len(total) == 6
    window = T.window_traffic_table(C.window_counts(readings), as_of="2024-01-01 12:00:30")
    assert _rows(window, "ptsid", "vehicletype", "totalcount") == [("PTS_1", "Bus", 1), ("PTS_1", "Car", 3), ("PTS_2", "Car", 1)]


def test_outages_and_paths(readings):
    from plateflow.operators import quality as Q

    gaps = _rows(Q.sensor_outages(readings), "pts_id", "gap_start", "gap_end")
    assert gaps == [("PTS_1", dt.datetime(2024, 1, 1, 12, 0, 46), dt.datetime(2024, 1, 1, 23, 59, 52))]
    paths = {r[0]: r[1] for r in _rows(A.plate_daily_paths(readings).where("event_date = '2024-01-01'"), "plate_number", "path")}
    assert list(paths["AAA"]) == ["PTS_1", "PTS_2"]
    assert list(paths["DDD"]) == ["PTS_10", "PTS_1"]
