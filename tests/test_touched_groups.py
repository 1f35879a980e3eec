"""Joins that ask what a batch touched share one shuffle, and the first batch of a table job needs no such join."""

from __future__ import annotations

import datetime as dt

import pytest

from plateflow.functions.time import epoch_day
from plateflow.streaming import jobs as J
from plateflow.streaming.day_store import DayStore, stored_days

MIDNIGHT = dt.datetime(2024, 1, 2)


def readings(spark, *rows):
    """Readings of one vehicle type: sensor, plate and seconds after midnight."""
    return spark.createDataFrame(
        [(sensor, "Car", plate, 50.0, MIDNIGHT + dt.timedelta(seconds=seconds)) for sensor, plate, seconds in rows],
        "pts_id string, vehicle_type string, plate_number string, speed double, event_time timestamp",
    )


def add(spark, tmp_path, table, rows, batch_id):
    delta = J.pane_deltas(rows, table)
    store = DayStore(spark, str(tmp_path / "panes"), delta.schema)
    return store, store.add(delta.withColumn("epoch_day", epoch_day(delta.columns[J.PANE_TIME[table]])), batch_id)


def run(rows, capsys):
    """The rows and the plan that made them."""
    found = sorted(map(tuple, rows.collect()))
    rows.explain()
    return found, capsys.readouterr().out


@pytest.mark.parametrize(("table", "columns"), [(J.PLATE_ALERTS, ("platenumber", "duplicates", "recorddate")), (J.WINDOW_TRAFFIC, ("ptsid", "totalcount", "recorddate"))])
def test_windows_of_two_batches(spark, tmp_path, capsys, table, columns):
    store, delta = add(spark, tmp_path, table, readings(spark, ("a", "P", -25), ("b", "P", -15), ("a", "Q", -90_000), ("c", "R", -25)), 0)
    _, plan = run(J.changed_windows(store, delta, table, 0).select(*columns), capsys)
    assert "Join" not in plan
    store, delta = add(spark, tmp_path, table, readings(spark, ("b", "P", -5), ("d", "P", 5)), 1)
    found, plan = run(J.changed_windows(store, delta, table, 1).select(*columns), capsys)
    assert plan.partition("Initial Plan")[0].count("ReusedExchange") == 1
    if table == J.PLATE_ALERTS:
        assert found == [("P", "a,b", "2024-01-02"), ("P", "a,b,d", "2024-01-02"), ("P", "b,d", "2024-01-02")]
    else:
        assert found == [("b", 1, "2024-01-02"), ("d", 1, "2024-01-02")]


def test_totals_of_two_batches(spark, tmp_path, capsys):
    columns = ("ptsid", "totalcount", "recorddate")
    store, delta = add(spark, tmp_path, J.TOTAL_TRAFFIC, readings(spark, ("a", "P", -90_000), ("a", "P", -25), ("a", "P", 100), ("b", "P", 0)), 0)
    first = J.changed_totals(store, None, delta, 0).localCheckpoint()
    assert sorted(map(tuple, first.select(*columns).collect())) == [("a", 1, "2023-12-31"), ("a", 1, "2024-01-01"), ("a", 2, "2024-01-02"), ("b", 1, "2024-01-02")]
    store, delta = add(spark, tmp_path, J.TOTAL_TRAFFIC, readings(spark, ("a", "Q", -10)), 1)
    assert stored_days(delta) == {19_723}
    found, plan = run(J.changed_totals(store, first, delta, 1).select(*columns), capsys)
    # The day that the new reading lies in, and the next, into which the total is carried.
    assert found == [("a", 2, "2024-01-01"), ("a", 3, "2024-01-02")]
    plan = plan.partition("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("FileScan") == 3
