"""Jobs without a single exact answer, checked against brute force, round trips and replays."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from plateflow.functions.time import utc_date
from plateflow.plans import analyses, history, streams
from plateflow.plans.reference_sql import REFERENCE_SQL
from plateflow.sources.decode import MESSAGE_PLACE, classify_messages, recovered_readings
from plateflow.sources.sinks import land_readings, recover_quarantined
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

SF = "sf0.01"


def test_approx_distinct_plates_close_to_exact(spark):
    base = data_dir(SF)
    approx = analyses.approx_daily_distinct_plates(spark, base)
    exact = analyses.readings(spark, base).groupBy("pts_id", utc_date("event_time").alias("event_date")).agg(
        F.countDistinct("plate_number").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, ["pts_id", "event_date"]).collect()
    assert rows and all(r["sightings"] == r["n"] for r in rows)
    errors = [abs(r["distinct_plates"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_speed_quantiles_within_one_percent_of_rank(spark):
    base = data_dir(SF)
    q = {(r["pts_id"], r["event_date"]): r for r in analyses.speed_quantiles_per_sensor(spark, base).collect()}
    raw = analyses.readings(spark, base, with_flags=True).where("speed_reported").select(
        "pts_id", utc_date("event_time").alias("event_date"), "speed"
    ).collect()
    groups = {}
    for r in raw:
        groups.setdefault((r["pts_id"], r["event_date"]), []).append(r["speed"])
    assert set(groups) == set(q)
    for k, speeds in groups.items():
        assert q[k]["readings"] == len(speeds)
        assert _rank_ok(speeds, 0.5, q[k]["p50_speed"]) and _rank_ok(speeds, 0.85, q[k]["p85_speed"])


def test_arrival_lag_quantiles(spark):
    base = data_dir(SF)
    got = {r["pts_id"]: r for r in analyses.arrival_lag_quantiles(spark, base).collect()}
    raw = analyses.readings(spark, base, with_flags=True).where("time_reported").select(
        "pts_id", ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6).alias("lag")
    ).collect()
    groups = {}
    for r in raw:
        groups.setdefault(r["pts_id"], []).append(r["lag"])
    for k, lags in groups.items():
        assert got[k]["readings"] == len(lags) and got[k]["max_lag"] == pytest.approx(max(lags))
        assert _rank_ok(lags, 0.5, got[k]["p50_lag"]) and _rank_ok(lags, 0.99, got[k]["p99_lag"])


def test_results_as_json_round_trip(spark):
    base = data_dir("sf0.001")
    rows = analyses.results_as_json(spark, base).collect()
    table = {(r["ptsid"], r["recorddate"], r["vehicletype"]): r for r in analyses.total_traffic_table(spark, base).collect()}
    assert len(rows) == len(table)
    for r in rows:
        doc = json.loads(r["json"])
        assert set(doc) == {"ptsId", "vehicleType", "totalCount", "timeStamp", "recordDate"}
        want = table[(r["ptsid"], r["recorddate"], r["vehicletype"])]
        assert doc["totalCount"] == want["totalcount"] and doc["recordDate"] == want["recorddate"]
        local = want["time_stamp"].astimezone(__import__("datetime").timezone(__import__("datetime").timedelta(hours=-7)))
        assert doc["timeStamp"] == local.strftime("%Y-%m-%d %H:%M:%S")


def test_landing_twice_keeps_each_message_once(spark, tmp_path):
    base = data_dir("sf0.001")
    target = str(tmp_path / "landed")
    first = history.land_decoded_readings(spark, base, target).count()
    second = history.land_decoded_readings(spark, base, target)
    assert second.count() == first == analyses.readings(spark, base).count()
    assert second.select("topic", "topic_partition", "msg_offset").distinct().count() == first


def test_recovered_payloads_leave_the_quarantine(spark, tmp_path):
    base, target = data_dir("sf0.001"), str(tmp_path / "landed")

    def tables():
        return [spark_rows(spark.read.parquet(f"{target}/{name}").drop("event_date", "arrival_date"))[1] for name in ("readings", "quarantine")]

    history.land_decoded_readings(spark, base, target)
    recovered = history.recover_rejected_readings(spark, base, target)
    columns, moved = spark_rows(recovered)
    assert moved
    assert_same_rows(moved, spark_rows(recovered_readings(analyses.rejected_messages(spark, base)).select(*columns))[1])
    readings, quarantine = tables()
    place = len(MESSAGE_PLACE)
    messages = [tuple(row) for row in spark.read.parquet(f"{base}/plate_messages.parquet").select(*MESSAGE_PLACE).collect()]
    assert sorted(row[:place] for row in readings + quarantine) == sorted(messages)
    assert not {row[:place] for row in quarantine} & {row[:place] for row in moved}

    assert history.recover_rejected_readings(spark, base, target).isEmpty()
    for before, after in zip((readings, quarantine), tables(), strict=True):
        assert_same_rows(before, after)


def test_a_day_without_rejects_left_is_emptied(spark, tmp_path):
    # Made-up payloads: on the second day only one that can be recovered is refused.
    good = {"ptsId": "S1", "plateNumber": "P", "vehicleType": "Car"}
    at = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(b"{", "t", 0, 0, at), (json.dumps(good | {"lane": 1}).encode(), "t", 0, 1, at + dt.timedelta(days=1))]
    messages = spark.createDataFrame(rows, "msg_value binary, topic string, topic_partition int, msg_offset long, arrival_time timestamp")
    paths = [f"{tmp_path}/{name}" for name in ("readings", "quarantine")]
    land_readings(spark, classify_messages(messages), *paths)
    assert [row.msg_offset for row in recover_quarantined(spark, *paths).collect()] == [1]
    assert [[row.msg_offset for row in spark.read.parquet(path).collect()] for path in paths] == [[1], [0]]


def test_backfill_twice_is_unchanged(spark, tmp_path):
    base = data_dir("sf0.001")
    target = str(tmp_path / "totals")
    first = sorted(map(tuple, history.history_backfill_totals(spark, base, target).collect()))
    second = sorted(map(tuple, history.history_backfill_totals(spark, base, target).collect()))
    assert first == second


@pytest.mark.parametrize(
    "name,job",
    [
        ("total_traffic_job", streams.total_traffic_job),
        ("window_traffic_job", streams.window_traffic_job),
        ("plate_alert_job", streams.plate_alert_job),
        ("average_speed_job", streams.average_speed_job),
        ("running_totals_stream", streams.running_totals_stream),
        ("read_message_stream", streams.message_stream_copy),
    ],
)
def test_stream_jobs_equal_batch_statement(spark, name, job):
    base = data_dir("sf0.001")
    columns, got = spark_rows(job(spark, base))
    assert_same_rows(got, duck_rows(duck(base), REFERENCE_SQL[name], columns), label=name)


def test_stream_analyses_emit_closed_windows(spark):
    base = data_dir("sf0.001")
    batch = {tuple(r) for r in analyses.window_counts(spark, base).select("pts_id", "vehicle_type", "window_end").collect()}
    streamed = streams.window_counts_stream(spark, base)
    assert streamed.count() > 0
    assert streamed.groupBy("pts_id", "vehicle_type", "window_end").count().where("count > 1").count() == 0
    assert {tuple(r) for r in streamed.select("pts_id", "vehicle_type", "window_end").collect()} <= batch
    assert streams.expiring_totals_stream(spark, base).count() > 0
    assert streams.plate_alerts_stream(spark, base).where("totalcount < 2").count() == 0


def test_table_job_over_many_batches_with_compaction(spark, tmp_path):
    from pyspark.sql import Window

    from plateflow.sources.tables import read_messages, read_table
    from plateflow.streaming import jobs as J
    from plateflow.streaming.source import file_message_stream

    base = data_dir("sf0.001")
    source = str(tmp_path / "source")
    slots = read_messages(spark, base).withColumn("slot", F.ntile(5).over(Window.orderBy("arrival_time", "msg_offset")))
    for k in range(1, 6):
        slots.where(F.col("slot") == k).drop("slot").coalesce(1).write.parquet(f"{source}/{k}")
    existing = {t: read_table(spark, base, t) for t in J.ALL_TABLES}
    job = J.TrafficTablesJob(spark, str(tmp_path / "state"), existing, J.ALL_TABLES, compact_every=2)
    job.start(file_message_stream(spark, source, max_files_per_trigger=1), available_now=True).awaitTermination()
    # A batch repeated after a failure rewrites its snapshots and change sets and leaves the tables as they were.
    job = J.TrafficTablesJob(spark, str(tmp_path / "state"), existing, J.ALL_TABLES, compact_every=2)
    job.process_batch(spark.read.parquet(f"{source}/5"), 4)
    con = duck(base)
    for table, name in [
        (J.TOTAL_TRAFFIC, "total_traffic_job"),
        (J.WINDOW_TRAFFIC, "window_traffic_job"),
        (J.PLATE_ALERTS, "plate_alert_job"),
        (J.AVERAGE_SPEED_TRAFFIC, "average_speed_job"),
    ]:
        columns, got = spark_rows(job.table(table))
        assert_same_rows(got, duck_rows(con, REFERENCE_SQL[name], columns), label=name)


def test_command_line_lists_every_job_and_runs_one(spark, capsys):
    from plateflow.__main__ import main
    from plateflow.plans.catalog import JOBS

    with pytest.raises(SystemExit):
        main(["--help"])
    listed = capsys.readouterr().out
    assert all(name in listed for name in JOBS)
    main(["partition_offset_ranges", data_dir("sf0.001"), "--show", "3"])
    assert "topic_partition" in capsys.readouterr().out


def test_table_job_quarantines_every_rejected_message(spark):
    from plateflow.streaming import jobs as J

    base = data_dir("sf0.001")
    job = streams.tables_job(spark, base, (J.TOTAL_TRAFFIC,), "quarantine_check")
    quarantined = spark.read.parquet(job.quarantine_dir).drop("batch_id")
    columns, got = spark_rows(quarantined)
    want = spark_rows(analyses.rejected_messages(spark, base).select(*columns))[1]
    assert_same_rows(got, want, label="quarantine")
    assert quarantined.count() + analyses.readings(spark, base).count() == spark.read.parquet(f"{base}/plate_messages.parquet").count()
