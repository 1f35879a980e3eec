"""Streaming state: a late row behind the watermark is dropped, and running totals survive a restart."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from plateflow.operators.alerts import plate_alerts
from plateflow.operators.counts import KEYS, interval_counts, totals_with_idle_restart
from plateflow.operators.speed import average_speed
from plateflow.plans import analyses, streams
from plateflow.plans import history as backfills
from plateflow.sources.decode import decode_readings
from plateflow.sources.tables import read_messages
from plateflow.streaming import jobs as J
from plateflow.streaming.source import ENVELOPE_SCHEMA, file_message_stream
from tests.conftest import data_dir


def _message(offset: int, local_time: str, sensor: str = "PTS_1", plate: str | None = None):
    # Made-up sighting for the test; the payload time is UTC-07:00 local time.
    payload = {"ptsId": sensor, "plateNumber": plate or f"P{offset}", "color": "red", "speed": 50.0,
               "vehicleType": "Car", "timestamp": local_time}
    utc = dt.datetime.strptime(local_time, "%Y-%m-%d %H:%M:%S") + dt.timedelta(hours=7)
    return (b"PTS_1", json.dumps(payload).encode(), "plate-sightings", 0, offset, utc.replace(tzinfo=dt.timezone.utc))


def test_late_row_behind_watermark_is_dropped(spark, tmp_path):
    source = tmp_path / "source"
    times = ["2024-01-01 05:00:01", "2024-01-01 05:05:00", "2024-01-01 05:05:01", "2024-01-01 05:00:02", "2024-01-01 06:00:00"]
    for i, t in enumerate(times):
        spark.createDataFrame([_message(i, t)], ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(source / f"{i}"))
    stream = J.window_counts_stream(file_message_stream(spark, str(source), max_files_per_trigger=1))
    out = str(tmp_path / "out")
    J.start_append(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
    rows = spark.read.parquet(out).where(
        (F.col("window_end") >= F.lit(dt.datetime(2024, 1, 1, 12, 0, 10, tzinfo=dt.timezone.utc)))
        & (F.col("window_end") <= F.lit(dt.datetime(2024, 1, 1, 12, 0, 30, tzinfo=dt.timezone.utc)))
    ).collect()
    assert len(rows) == 3 and all(r["total_count"] == 1 for r in rows)


def test_average_speed_stream_keeps_slides_not_windows(spark, tmp_path):
    """Over midnight, with a late row: the closed windows of the batch analysis, from one state row per sensor and day."""
    times = ["2024-01-01 16:40:01", "2024-01-01 16:59:59", "2024-01-01 17:10:00", "2024-01-01 16:40:02", "2024-01-01 19:00:10"]
    messages = [_message(i, t) for i, t in enumerate(times)]
    for i, message in enumerate(messages):
        spark.createDataFrame([message], ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "source" / f"{i}"))
    stream = J.average_speed_stream(file_message_stream(spark, str(tmp_path / "source"), max_files_per_trigger=1))
    query = J.start_append(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()

    in_time = decode_readings(spark.createDataFrame(messages[:3] + messages[4:], ENVELOPE_SCHEMA))
    closed = average_speed(in_time).where(F.col("window_end") <= F.lit(dt.datetime(2024, 1, 2, 2, 0, tzinfo=dt.timezone.utc)))
    assert sorted(spark.read.parquet(str(tmp_path / "out")).select(*closed.columns).collect()) == sorted(closed.collect())
    assert max(operator.numRowsTotal for progress in query.recentProgress for operator in progress.stateOperators) <= 2


def test_plate_alerts_stream_keeps_slides_not_windows(spark, tmp_path):
    """Over a full hour, with a late row: the closed windows of the batch analysis, from one state row per hour."""
    # Made-up sightings of one plate.
    seen = [("04:59:01", "B"), ("04:59:30", "A"), ("05:00:15", "C"), ("05:00:20", "A"), ("04:59:31", "D"), ("05:00:45", "B"), ("05:30:00", "A")]
    messages = [_message(i, f"2024-01-01 {time}", sensor, "P") for i, (time, sensor) in enumerate(seen)]
    for i, message in enumerate(messages):
        spark.createDataFrame([message], ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "source" / f"{i}"))
    stream = J.plate_alerts_stream(file_message_stream(spark, str(tmp_path / "source"), max_files_per_trigger=1))
    query = J.start_append(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()

    alerts = plate_alerts(decode_readings(spark.createDataFrame(messages[:4] + messages[5:], ENVELOPE_SCHEMA)))
    assert sorted(spark.read.parquet(str(tmp_path / "out")).select(*alerts.columns).collect()) == sorted(alerts.collect())
    assert max(operator.numRowsTotal for progress in query.recentProgress for operator in progress.stateOperators) <= 2


def test_plate_alerts_stream_equals_batch_for_closed_windows(spark):
    base = data_dir("sf0.001")
    streamed, batch = streams.plate_alerts_stream(spark, base), analyses.plate_alerts(spark, base)
    closed = batch.where(F.col("window_end") <= F.lit(streamed.agg(F.max("window_end")).first()[0]))
    assert streamed.count() == closed.count() > 0.9 * batch.count()
    assert streamed.select(*closed.columns).exceptAll(closed).isEmpty()


def test_running_totals_continue_after_restart(spark, tmp_path):
    base = data_dir("sf0.001")
    ordered = read_messages(spark, base).withColumn("half", F.ntile(2).over(Window.orderBy("arrival_time", "msg_offset")))
    source, out, checkpoint = str(tmp_path / "source"), str(tmp_path / "updates"), str(tmp_path / "checkpoint")
    ordered.where("half = 1").drop("half").coalesce(1).write.parquet(f"{source}/1")
    J.start_update_log(J.running_totals_stream(file_message_stream(spark, source)), out, checkpoint).awaitTermination()
    ordered.where("half = 2").drop("half").coalesce(1).write.parquet(f"{source}/2")
    J.start_update_log(J.running_totals_stream(file_message_stream(spark, source)), out, checkpoint).awaitTermination()
    final = {(r["pts_id"], r["vehicle_type"]): r["total_count"] for r in J.last_emission_per_key(spark, out, KEYS).collect()}
    from plateflow.plans.analyses import readings

    expected = {(r["pts_id"], r["vehicle_type"]): r["count"] for r in readings(spark, base).groupBy(*KEYS).count().collect()}
    assert final == expected
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2


def test_topic_as_one_file_and_as_part_files(spark, tmp_path):
    one = data_dir("sf0.001")
    messages = spark.read.parquet(f"{one}/plate_messages.parquet")
    messages.repartition(3).write.parquet(str(tmp_path / "plate_messages.parquet"))
    spark.read.parquet(f"{one}/total_traffic.parquet").write.parquet(str(tmp_path / "total_traffic.parquet"))
    for job in (streams.message_stream_copy, streams.total_traffic_job):
        whole, parts = job(spark, one), job(spark, str(tmp_path))
        assert whole.count() == parts.count() and whole.exceptAll(parts).isEmpty()
    assert streams.message_stream_copy(spark, str(tmp_path)).count() == messages.count()


def test_expiring_totals_out_of_order_and_after_idle_hours(spark, tmp_path):
    # Out of order within the delay, a quiet key after three hours, and a second key that goes on.
    deliveries = [
        ["05:00:11", "05:00:07", "05:00:12"], ["05:00:16", "05:00:08"], ["05:30:00"], ["08:45:00", "08:45:01"],
        ["08:44:58", "09:00:00"], ["12:00:00"],
    ]
    source, out, offset = tmp_path / "source", str(tmp_path / "out"), 0
    for i, times in enumerate(deliveries):
        rows = [_message(offset + n, f"2024-01-01 {t}") for n, t in enumerate(times)]
        offset += len(times)
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(source / str(i)))
    stream = J.expiring_totals_stream(file_message_stream(spark, str(source), max_files_per_trigger=1))
    J.start_append(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
    batch = decode_readings(spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(str(source)))
    expected = totals_with_idle_restart(interval_counts(batch)).select("window_end", "total_count").collect()
    got = spark.read.parquet(out).select("window_end", "total_count").collect()
    last = max(r.window_end for r in expected)  # still open when the stream ends
    assert sorted(got) == sorted(r for r in expected if r.window_end < last)


def test_average_speed_stream_equals_batch_for_closed_windows(spark):
    base = data_dir("sf0.001")
    streamed = {(r.pts_id, r.window_end): r for r in streams.average_speed_stream(spark, base).collect()}
    batch = {(r.pts_id, r.window_end): r for r in analyses.average_speed(spark, base).collect()}
    assert len(streamed) > 0.9 * len(batch)
    assert all(abs(r.average_speed - batch[key].average_speed) < 1e-9 for key, r in streamed.items())


def test_second_backfill_keeps_rows_of_the_first(spark, tmp_path):
    source = data_dir("sf0.001")
    history = spark.read.parquet(f"{source}/sighting_history.parquet")
    target, tables = str(tmp_path / "target"), []
    for name, rows in (("a", history.where("pts_id = 'LPR1'")), ("b", history.where("pts_id != 'LPR1'"))):
        rows.write.parquet(str(tmp_path / name / "sighting_history.parquet"))
        spark.read.parquet(f"{source}/total_traffic.parquet").limit(0).write.parquet(str(tmp_path / name / "total_traffic.parquet"))
        tables.append(backfills.history_backfill_totals(spark, str(tmp_path / name), target))
    both = backfills.history_backfill_totals(spark, str(tmp_path / "b"), target)
    assert tables[0].count() > 0 and tables[0].exceptAll(both).isEmpty()
    assert both.count() == tables[1].count() and both.exceptAll(tables[1]).isEmpty()
