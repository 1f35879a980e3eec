"""Every job by name, for the command line."""

from __future__ import annotations

from plateflow.plans import analyses, history, streams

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
    "history_and_stream_window_counts": analyses.history_and_stream_window_counts,
    "sensor_type_daily_counts": analyses.sensor_type_daily_counts,
    "vehicle_mix": analyses.vehicle_mix,
    "busiest_windows": analyses.busiest_windows,
    "peak_window_per_sensor": analyses.peak_window_per_sensor,
    "average_speed": analyses.average_speed,
    "average_speed_by_arrival": analyses.average_speed_by_arrival,
    "hourly_speed_by_sensor": analyses.hourly_speed_by_sensor,
    "speed_quantiles_per_sensor": analyses.speed_quantiles_per_sensor,
    "arrival_lag_quantiles": analyses.arrival_lag_quantiles,
    "approx_daily_distinct_plates": analyses.approx_daily_distinct_plates,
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
    "results_as_json": analyses.results_as_json,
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
    "sensor_type_hourly_profile": analyses.sensor_type_hourly_profile,
    "plate_travel_speed": analyses.plate_travel_speed,
    "sensor_travel_times": analyses.sensor_travel_times,
    "stream_lag_report": analyses.stream_lag_report,
    "trip_origins_destinations": analyses.trip_origins_destinations,
    "congestion_periods": analyses.congestion_periods,
    "hourly_traffic_forecast": analyses.hourly_traffic_forecast,
    "misread_plates": analyses.misread_plates,
    "expire_old_plates": history.expire_old_plates,
    "recover_rejected_readings": history.recover_rejected_readings,
    "clean_sightings": history.clean_sightings,
    "history_backfill_totals": history.history_backfill_totals,
    "history_backfill_window_traffic": history.history_backfill_window_traffic,
    "history_backfill_plate_alerts": history.history_backfill_plate_alerts,
    "history_backfill_average_speed": history.history_backfill_average_speed,
    "land_decoded_readings": history.land_decoded_readings,
    "read_message_stream": streams.message_stream_copy,
    "window_counts_stream": streams.window_counts_stream,
    "plate_alerts_stream": streams.plate_alerts_stream,
    "average_speed_stream": streams.average_speed_stream,
    "running_totals_stream": streams.running_totals_stream,
    "expiring_totals_stream": streams.expiring_totals_stream,
    "total_traffic_job": streams.total_traffic_job,
    "window_traffic_job": streams.window_traffic_job,
    "plate_alert_job": streams.plate_alert_job,
    "average_speed_job": streams.average_speed_job,
    "traffic_stream_all": streams.traffic_stream_all,
    "sensor_status_board": streams.sensor_status_board,
    "reported_plate_watch": streams.reported_plate_watch,
    "running_state_audit": streams.running_state_audit,
}
