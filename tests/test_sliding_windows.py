"""Aggregates over sliding windows equal a plain window grouping, without a copy of a row for each of its windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from plateflow.functions.time import over_sliding_windows, sliding_window
from plateflow.operators.counts import sensor_window_counts, window_counts
from plateflow.operators.speed import average_speed, speed_panes


def test_same_windows_as_plain_grouping(spark):
    chance = random.Random(5)
    start = dt.datetime(1969, 12, 31, 20, tzinfo=dt.timezone.utc)
    rows = [
        (chance.choice(["a", "b", None]), start + dt.timedelta(seconds=30 * int(chance.expovariate(0.002))), chance.randrange(9))
        for _ in range(400)
    ]
    panes = spark.createDataFrame(rows, "key string, pane_start timestamp, n int")
    for length_s, slide_s in ((120, 30), (30, 30), (1800, 10)):
        found = over_sliding_windows(panes, ("key",), length_s, slide_s, {"n": F.sum("n"), "seen": F.collect_set("n")})
        plain = panes.groupBy("key", sliding_window("pane_start", length_s, slide_s).alias("w")).agg(F.sum("n").alias("n"), F.collect_set("n").alias("seen")).select("key", "w.end", "n", "seen")
        assert sorted(map(repr, found.withColumn("seen", F.array_sort("seen")).toArrow().to_pandas().values.tolist())) == sorted(
            map(repr, plain.withColumn("seen", F.array_sort("seen")).toArrow().to_pandas().values.tolist())
        )


def test_readings_are_not_copied_into_every_window(spark, capsys):
    readings = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), 50.0)], "pts_id string, event_time timestamp, speed double")
    average_speed(readings).explain()
    assert "Expand" not in capsys.readouterr().out
    assert average_speed(readings).count() == 60 and speed_panes(readings).count() == 1


def test_counts_are_not_copied_into_every_window(spark, capsys):
    readings = spark.createDataFrame(
        [("a", "Car", dt.datetime(2024, 1, 1)), ("a", "Car", dt.datetime(2024, 1, 1, 0, 0, 12)), ("a", None, None)],
        "pts_id string, vehicle_type string, event_time timestamp",
    )
    for counts in (window_counts(readings), sensor_window_counts(readings)):
        counts.explain()
        assert "Expand" not in capsys.readouterr().out
        assert [r.total_count for r in counts.orderBy("window_end").collect()] == [1, 2, 2, 1]
