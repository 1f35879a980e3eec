"""The jobs that keep result tables current: late readings, declared tables, live figures and the audit of their state."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plateflow.operators import counts as C
from plateflow.operators import tables as T
from plateflow.plans import streams
from plateflow.plans.reference_sql import REFERENCE_SQL
from plateflow.sources.decode import decode_readings, rejected
from plateflow.streaming import jobs as J
from plateflow.streaming.source import ENVELOPE_SCHEMA, file_message_stream
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

NO_TOTALS = "ptsid string, vehicletype string, totalcount long, time_stamp timestamp, recorddate string"


def deliver(spark, folder, number: int, times: list[str]) -> None:
    """Made-up sightings of one sensor at UTC times, as one delivery."""
    rows = []
    for i, time in enumerate(times):
        at = dt.datetime.fromisoformat(time).replace(tzinfo=dt.timezone.utc)
        payload = {"ptsId": "S1", "plateNumber": f"P{i}", "speed": 50, "vehicleType": "Car", "timestamp": int(at.timestamp() * 1000)}
        rows.append((None, json.dumps(payload).encode(), "plate-sightings", 0, 1000 * number + i, at))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{number}")


def totals_job(spark, folder, **options):
    return J.TrafficTablesJob(spark, f"{folder}/state", {J.TOTAL_TRAFFIC: spark.createDataFrame([], NO_TOTALS)}, (J.TOTAL_TRAFFIC,), **options)


def test_totals_with_readings_a_month_late(spark, tmp_path):
    source = f"{tmp_path}/source"
    deliveries = [
        ["2024-03-01T23:50:00", "2024-03-01T23:59:59", "2024-03-02T00:10:00"], ["2024-03-02T01:00:00", "2024-03-03T12:00:00"],
        ["2024-04-01T10:00:00"], ["2024-03-01T23:30:00", "2024-03-02T01:30:00", "2024-04-01T10:30:00"], ["2024-04-01T11:00:00"],
    ]
    for number, times in enumerate(deliveries):
        deliver(spark, source, number, times)
    job = totals_job(spark, tmp_path, compact_every=2)
    job.run_available(file_message_stream(spark, source, max_files_per_trigger=1))
    messages = spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    want = T.total_traffic_table(C.expiring_totals(decode_readings(messages)))
    assert_same_rows(*(spark_rows(t.select(*T.TOTAL_TRAFFIC_COLUMNS))[1] for t in (job.table(J.TOTAL_TRAFFIC), want)))

    # The second merge leaves the day alone that no batch since the first has touched.
    merged = {p.parent.name: set() for p in Path(tmp_path, "state/panes/total_traffic/merged").glob("batch_id=*/epoch_day=*")}
    for path in Path(tmp_path, "state/panes/total_traffic/merged").glob("batch_id=*/epoch_day=*"):
        merged[path.parent.name].add(dt.date(1970, 1, 1) + dt.timedelta(int(path.name.partition("=")[2])))
    assert merged == {
        "batch_id=1": {dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)},
        "batch_id=3": {dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 4, 1)},
    }


@pytest.mark.parametrize(("name", "scale"), [("reported_plate_watch", "sf0.01"), ("reported_plate_watch", "odd"), ("sensor_status_board", "odd")])
def test_stream_results_equal_sql(spark, name, scale):
    folder = data_dir(scale)
    columns, got = spark_rows(getattr(streams, name)(spark, folder))
    assert got
    assert_same_rows(got, duck_rows(duck(folder), REFERENCE_SQL[name], columns), label=name)


def test_timed_batches_and_their_lag(spark, tmp_path):
    source = f"{tmp_path}/source"
    deliver(spark, source, 0, ["2024-03-01T12:00:00", "2024-03-01T12:00:20"])
    job = totals_job(spark, tmp_path)
    query = job.start(file_message_stream(spark, source), trigger_s=1)
    try:
        query.processAllAvailable()
        deliver(spark, source, 1, ["2024-03-01T11:00:00"])
        query.processAllAvailable()
    finally:
        query.stop()
    rows = job.lag_report().orderBy("batch_id").collect()
    newest = dt.datetime(2024, 3, 1, 12, 0, 10)
    assert [(r.query_name, r.batch_id, r.input_rows, r.rejected_rows, r.watermark) for r in rows] == [
        ("total_traffic", 0, 2, 0, newest), ("total_traffic", 1, 1, 0, newest)
    ]
    assert all(r.lag_seconds == (r.committed_at - r.watermark).total_seconds() for r in rows)


def test_audit_finds_an_altered_total(spark, tmp_path):
    source = f"{tmp_path}/source"
    deliver(spark, source, 0, ["2024-03-01T23:59:00", "2024-03-02T00:10:00", "2024-03-02T00:20:00"])
    job = totals_job(spark, tmp_path)
    job.run_available(file_message_stream(spark, source))
    found = [tuple(r) for r in job.audit_totals().collect()]
    assert found == [("S1", "Car", dt.datetime(2024, 3, 2, 0, 20, 5), 3, 3, False)]

    # The stored count of one interval is changed behind the job's back.
    panes = next(Path(tmp_path, "state/panes/total_traffic/batches/batch_id=0").glob("epoch_day=*"))
    changed = spark.createDataFrame(spark.read.parquet(str(panes)).withColumn("total_count", F.col("total_count") + 4).toArrow())
    changed.write.mode("append").parquet(str(panes))
    (row,) = job.audit_totals().collect()
    assert row.differs and row.written_total == 3 and row.state_total > 3


def test_audit_of_the_topic_finds_nothing(spark):
    audited = streams.running_state_audit(spark, data_dir("sf0.001"))
    assert audited.count() > 0 and audited.where("differs").isEmpty()


def test_batch_keeps_payloads_of_rejects_only(spark, monkeypatch):
    kept = []

    def counted(classified):
        kept.append(classified.groupBy(F.col("reason").isNull().alias("accepted")).agg(F.count("msg_value").alias("payloads")).collect())
        return rejected(classified)

    monkeypatch.setattr(J, "rejected", counted)
    streams.tables_job(spark, data_dir("sf0.001"), (J.TOTAL_TRAFFIC,), "payloads")
    payloads = {row.accepted: row.payloads for rows in kept for row in rows}
    assert payloads[True] == 0 and payloads[False] > 0


def test_only_rewritten_days_are_searched_for_older_rows(spark, capsys):
    columns = "ptsid string, averagespeed double, time_stamp timestamp, recorddate string, batch_id long, epoch_day int"
    first, second = dt.datetime(1970, 1, 2), dt.datetime(1970, 1, 3)
    rows = [("a", 1.0, first, "1970-01-02", 0, 1), ("a", 2.0, second, "1970-01-03", 0, 2), ("b", 3.0, second, "1970-01-03", 0, 2)]
    once = J.newest_rows(spark.createDataFrame(rows, columns), J.AVERAGE_SPEED_TRAFFIC)
    assert sorted(row["averagespeed"] for row in once.collect()) == [1.0, 2.0, 3.0]
    once.explain()
    assert "Join" not in capsys.readouterr().out
    again = spark.createDataFrame([*rows, ("a", 4.0, second, "1970-01-03", 1, 2)], columns)
    assert sorted(row["averagespeed"] for row in J.newest_rows(again, J.AVERAGE_SPEED_TRAFFIC).collect()) == [1.0, 3.0, 4.0]
