"""The readings behind an alert are found without a copy of a reading for each window it lies in."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from plateflow.operators.alerts import alert_sightings, plate_alerts


def test_same_sightings_as_a_comparison_of_times(spark, capsys):
    chance, start = random.Random(3), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("topic", 0, n, chance.choice("xyz"), chance.choice("ab"), start + dt.timedelta(seconds=chance.randrange(0, 1500, 5)), 50.0)
        for n in range(60)
    ]
    readings = spark.createDataFrame(
        rows, "topic string, topic_partition int, msg_offset long, pts_id string, plate_number string, event_time timestamp, speed double"
    )
    alerts = plate_alerts(readings)
    found = alert_sightings(alerts, readings)
    inside = (F.col("event_time") < F.col("window_end")) & (F.col("event_time") >= F.col("window_end") - F.expr("INTERVAL 120 SECONDS"))
    plain = alerts.drop("totalcount").join(readings, "plate_number").where(inside).select(*found.columns)
    assert found.count() > 60 and sorted(found.collect()) == sorted(plain.collect())

    capsys.readouterr()
    alert_sightings(spark.createDataFrame(alerts.collect(), alerts.schema), readings).explain()
    assert "sequence(" not in capsys.readouterr().out
