"""Results do not depend on the session time zone: dates are UTC dates and instants are read as UTC."""

from __future__ import annotations

import pytest

from plateflow.plans import analyses
from plateflow.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

ZONE_SENSITIVE = {
    "total_traffic_table": analyses.total_traffic_table,
    "total_traffic_as_of": analyses.total_traffic_as_of,
    "plate_alert_as_of": analyses.plate_alert_as_of,
    "history_and_stream_window_counts": analyses.history_and_stream_window_counts,
    "sensor_type_daily_counts": analyses.sensor_type_daily_counts,
    "reject_reason_counts": analyses.reject_reasons_per_day,
    "hourly_speed_by_sensor": analyses.hourly_speed_by_sensor,
    "decode_readings": analyses.decoded_readings,
}


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(ZONE_SENSITIVE))
def test_same_result_in_another_session_zone(far_zone, name):
    base = data_dir("sf0.001")
    columns, got = spark_rows(ZONE_SENSITIVE[name](far_zone, base))
    assert_same_rows(got, duck_rows(duck(base), REFERENCE_SQL[name], columns), label=name)


def test_json_times_in_fixed_offset(far_zone):
    row = analyses.results_as_json(far_zone, data_dir("sf0.001")).first()
    table = analyses.total_traffic_table(far_zone, data_dir("sf0.001"))
    match = table.where(
        (table.ptsid == row["ptsid"]) & (table.recorddate == row["recorddate"]) & (table.vehicletype == row["vehicletype"])
    ).first()
    import datetime as dt
    import json

    local = match["time_stamp"].astimezone(dt.timezone(dt.timedelta(hours=-7))).strftime("%Y-%m-%d %H:%M:%S")
    assert json.loads(row["json"])["timeStamp"] == local
