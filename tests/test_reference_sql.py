"""Every batch job equals its DuckDB statement on the test tables (and on the small table copy with odd rows)."""

from __future__ import annotations

import pytest

from plateflow.plans import analyses, history
from plateflow.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

JOBS = {
    "decode_readings": analyses.decoded_readings,
    "rejected_readings": analyses.rejected_messages,
    "reject_reason_counts": analyses.reject_reasons_per_day,
    "sensor_readings": analyses.sensor_readings,
    "interval_counts": analyses.interval_counts,
    "running_totals": analyses.running_totals,
    "expiring_totals": analyses.expiring_totals,
    "window_counts": analyses.window_counts,
    "window_counts_by_arrival": analyses.window_counts_by_arrival,
    "sensor_type_daily_counts": analyses.sensor_type_daily_counts,
    "vehicle_mix": analyses.vehicle_mix,
    "busiest_windows": analyses.busiest_windows,
    "peak_window_per_sensor": analyses.peak_window_per_sensor,
    "history_and_stream_window_counts": analyses.history_and_stream_window_counts,
    "average_speed": analyses.average_speed,
    "average_speed_by_arrival": analyses.average_speed_by_arrival,
    "hourly_speed_by_sensor": analyses.hourly_speed_by_sensor,
    "plate_sensor_sets": analyses.plate_sensor_sets,
    "plate_alerts": analyses.plate_alerts,
    "plate_alerts_by_arrival": analyses.plate_alerts_by_arrival,
    "alert_sensor_pairs": analyses.alert_sensor_pairs,
    "alert_sightings": analyses.alert_sightings,
    "repeat_alert_plates": analyses.repeat_alert_plates,
    "plate_daily_paths": analyses.plate_daily_paths,
    "total_traffic_table": analyses.total_traffic_table,
    "total_traffic_as_of": analyses.total_traffic_as_of,
    "window_traffic_table": analyses.window_traffic_table,
    "window_traffic_as_of": analyses.window_traffic_as_of,
    "plate_alert_table": analyses.plate_alert_table,
    "plate_alert_as_of": analyses.plate_alert_as_of,
    "average_speed_table": analyses.average_speed_table,
    "speed_history": analyses.speed_history,
    "latest_average_speed": analyses.latest_average_speed,
    "retried_messages": analyses.retried_messages,
    "partition_offset_ranges": analyses.partition_offset_ranges,
    "late_arrivals": analyses.late_arrivals,
    "sensor_activity": analyses.sensor_activity,
    "sensor_outages": analyses.sensor_outages,
    "batch_progress": analyses.batch_progress,
    "restart_pending_offsets": analyses.restart_pending_offsets,
    "daily_sensor_summary": analyses.daily_sensor_summary,
    "history_backfill_totals": history.history_backfill_totals,
    "history_backfill_window_traffic": history.history_backfill_window_traffic,
    "history_backfill_plate_alerts": history.history_backfill_plate_alerts,
    "history_backfill_average_speed": history.history_backfill_average_speed,
}

_cons = {}


def _duck(scale):
    if scale not in _cons:
        _cons[scale] = duck(data_dir(scale))
    return _cons[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    df = JOBS[name](spark, data_dir(scale))
    columns, got = spark_rows(df)
    want = duck_rows(_duck(scale), REFERENCE_SQL[name], columns)
    assert_same_rows(got, want, label=f"{name}@{scale}")
