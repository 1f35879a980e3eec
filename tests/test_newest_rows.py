"""The newest row of each key is found without sorting all rows."""

from __future__ import annotations

import datetime as dt

from plateflow.operators.tables import latest_average_speed, window_traffic_table

NOON = dt.datetime(2024, 1, 1, 12)


def later(seconds: int) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def test_newest_count_of_each_day(spark, capsys):
    counts = spark.createDataFrame(
        [("a", "Car", later(10), 5), ("a", "Car", later(20), 2), ("a", "Car", later(20), 2), ("a", "Car", later(86_400), 1), (None, "Car", later(0), None)],
        "pts_id string, vehicle_type string, window_end timestamp, total_count long",
    )
    table = window_traffic_table(counts)
    assert sorted(map(tuple, table.collect()), key=repr) == [
        ("a", "Car", 1, later(86_400), "2024-01-02"), ("a", "Car", 2, later(20), "2024-01-01"), (None, "Car", None, later(0), "2024-01-01"),
    ]
    table.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_newest_speed_of_each_sensor(spark, capsys):
    speeds = spark.createDataFrame(
        [("a", 50.0, later(0), "x"), ("a", None, later(30), None), ("b", 40.0, later(30), "y"), ("b", 40.0, later(30), "y"), ("b", 90.0, None, "z"), ("c", 1.0, None, "z")],
        "ptsid string, averagespeed double, time_stamp timestamp, recorddate string",
    )
    newest = latest_average_speed(speeds)
    assert sorted(map(tuple, newest.collect())) == [("a", None, later(30), None), ("b", 40.0, later(30), "y")]
    newest.select("ptsid", "averagespeed").explain()
    assert "SortAggregate" not in capsys.readouterr().out
