"""Batch jobs over a table directory's message topic and landed history.

Each job reads ``plate_messages`` (or ``sighting_history``), decodes it and runs one analysis. The same operators
serve the streaming jobs in ``plateflow.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.time import utc_date, utc_instant
from plateflow.operators import alerts as A
from plateflow.operators import counts as C
from plateflow.operators import planning as N
from plateflow.operators import plates as P
from plateflow.operators import quality as Q
from plateflow.operators import speed as S
from plateflow.operators import tables as T
from plateflow.sources.decode import MESSAGE_PLACE, READING_COLUMNS, classify_messages, decode_readings, rejected
from plateflow.sources.sinks import materialize
from plateflow.sources.tables import (
    AVERAGE_SPEED_TRAFFIC,
    OFFSET_COMMITS,
    SENSOR_POSITIONS,
    read_history,
    read_messages,
    read_table,
)

# Default instant for the "as of" views of the result tables.
DEFAULT_AS_OF = "2026-05-07 12:00:00"
# Default instant where landed history hands over to the live stream.
DEFAULT_CUTOVER = "2026-05-04 00:00:00"
# Default start of the day that is forecast.
DEFAULT_FORECAST_START = "2026-05-10 00:00:00"
# Default sensor for single-sensor views: the busy toll sensor.
DEFAULT_SENSOR = "LPR1"


def readings(spark: SparkSession, base_dir: str, with_flags: bool = False) -> DataFrame:
    """Decoded readings of the message topic."""
    return decode_readings(read_messages(spark, base_dir), with_flags)


def history_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed history with exact repeats (a load that ran twice) counted once; a null speed counts as 0.0."""
    hist = read_history(spark, base_dir).select(*READING_COLUMNS).distinct()
    return hist.withColumn("speed", F.coalesce("speed", F.lit(0.0)))


def clean_sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    """True sightings of the message topic: recovered readings included, retries removed, plates uniformly spelt."""
    return Q.clean_sightings(classify_messages(read_messages(spark, base_dir), lenient=True))


def _envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message columns the decoder needs (the producer key is never read)."""
    return read_messages(spark, base_dir).select(*MESSAGE_PLACE, "msg_value", "arrival_time")


def _alert_sets(spark: SparkSession, readings_df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Plate alerts with their sensors; the topic is parsed once, into panes that both steps then read."""
    panes = materialize(spark, A.plate_panes(readings_df, time_col))
    return A.alert_sets(panes, time_col="pane_start")


def _plate_alerts(spark: SparkSession, readings_df: DataFrame, time_col: str = "event_time") -> DataFrame:
    return A.alerts_from_sets(_alert_sets(spark, readings_df, time_col))


# ---- decoding -------------------------------------------------------------------------------------------------


def decoded_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of every message that decodes."""
    return readings(spark, base_dir)


def rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message that does not decode, with the first reason it fails."""
    return rejected(classify_messages(_envelope(spark, base_dir)))


def reject_reasons_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts and shares of each rejection reason."""
    return Q.reject_reason_counts(classify_messages(_envelope(spark, base_dir)))


def sensor_readings(spark: SparkSession, base_dir: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """All decoded readings of one sensor (exact id match)."""
    return readings(spark, base_dir).where(F.col("pts_id") == F.lit(sensor))


# ---- counts ---------------------------------------------------------------------------------------------------


def interval_counts(spark: SparkSession, base_dir: str, interval_s: int = C.INTERVAL_SECONDS) -> DataFrame:
    return C.interval_counts(readings(spark, base_dir), interval_s)


def _shared_interval_counts(spark: SparkSession, readings_df: DataFrame) -> DataFrame:
    """Interval counts written once (when a checkpoint folder is set): the two-level totals read them twice."""
    return materialize(spark, C.interval_counts(readings_df))


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.totals_with_idle_restart(_shared_interval_counts(spark, readings(spark, base_dir)), idle_timeout_s=None)


def expiring_totals(spark: SparkSession, base_dir: str, idle_timeout_s: int = C.IDLE_TIMEOUT_SECONDS) -> DataFrame:
    return C.totals_with_idle_restart(_shared_interval_counts(spark, readings(spark, base_dir)), idle_timeout_s)


def window_counts(
    spark: SparkSession, base_dir: str, length_s: int = C.WINDOW_SECONDS, slide_s: int = C.SLIDE_SECONDS
) -> DataFrame:
    return C.window_counts(readings(spark, base_dir), length_s, slide_s)


def window_counts_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts placed by arrival time, as a processing-time job sees them."""
    return C.window_counts(readings(spark, base_dir), time_col="arrival_time")


def sensor_type_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.sensor_type_daily_counts(readings(spark, base_dir))


def vehicle_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.vehicle_mix(readings(spark, base_dir))


def busiest_windows(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.busiest_windows(C.window_counts(readings(spark, base_dir)), k)


def peak_window_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.peak_window_per_sensor(readings(spark, base_dir))


def history_and_stream_window_counts(spark: SparkSession, base_dir: str, cutover: str = DEFAULT_CUTOVER) -> DataFrame:
    """One window-count series: landed history before ``cutover``, the decoded stream from it on."""
    cut = utc_instant(cutover)
    before = history_readings(spark, base_dir).where(F.col("event_time") < cut)
    after = readings(spark, base_dir).where(F.col("event_time") >= cut)
    both = before.select(*READING_COLUMNS).unionByName(after.select(*READING_COLUMNS))
    return C.window_counts(both)


# ---- speed ----------------------------------------------------------------------------------------------------


def average_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.average_speed(readings(spark, base_dir))


def average_speed_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.average_speed(readings(spark, base_dir), time_col="arrival_time")


def hourly_speed_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.hourly_speed_by_sensor(readings(spark, base_dir))


def speed_quantiles_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.speed_quantiles_per_sensor(readings(spark, base_dir, with_flags=True))


def arrival_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.arrival_lag_quantiles(readings(spark, base_dir, with_flags=True))


def approx_daily_distinct_plates(spark: SparkSession, base_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct plates per sensor and UTC day (HyperLogLog++), with the exact reading count."""
    return readings(spark, base_dir).groupBy("pts_id", utc_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("plate_number", relative_sd).alias("distinct_plates"),
        F.count(F.lit(1)).alias("sightings"),
    )


# ---- plate alerts ---------------------------------------------------------------------------------------------


def plate_sensor_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.plate_sensor_sets(readings(spark, base_dir))


def plate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _plate_alerts(spark, readings(spark, base_dir))


def plate_alerts_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return _plate_alerts(spark, readings(spark, base_dir), time_col="arrival_time")


def alert_sensor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sensor_pairs(_alert_sets(spark, readings(spark, base_dir)))


def alert_sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings behind each plate alert; the columns it shows are written once, so the topic is decoded once."""
    r = materialize(spark, readings(spark, base_dir).select(*MESSAGE_PLACE, "pts_id", "plate_number", "event_time", "speed"))
    return A.alert_sightings(_plate_alerts(spark, r), r)


def repeat_alert_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.repeat_alert_plates(_alert_sets(spark, readings(spark, base_dir)))


def plate_daily_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.plate_daily_paths(readings(spark, base_dir))


# ---- result tables --------------------------------------------------------------------------------------------


def total_traffic_table(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return T.total_traffic_table(expiring_totals(spark, base_dir), as_of)


def total_traffic_as_of(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return total_traffic_table(spark, base_dir, as_of)


def window_traffic_table(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return T.window_traffic_table(C.window_counts(readings(spark, base_dir)), as_of)


def window_traffic_as_of(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return window_traffic_table(spark, base_dir, as_of)


def plate_alert_table(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return T.plate_alert_table(_plate_alerts(spark, readings(spark, base_dir)), as_of)


def plate_alert_as_of(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return plate_alert_table(spark, base_dir, as_of)


def average_speed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.average_speed_table(S.average_speed(readings(spark, base_dir)))


def results_as_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.results_as_json(total_traffic_table(spark, base_dir))


def speed_history(spark: SparkSession, base_dir: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's rows of the stored average-speed table, newest first."""
    return T.speed_history(read_table(spark, base_dir, AVERAGE_SPEED_TRAFFIC), sensor)


def latest_average_speed(spark: SparkSession, base_dir: str, sensor: str | None = None) -> DataFrame:
    """Each sensor's newest row of the stored average-speed table."""
    return T.latest_average_speed(read_table(spark, base_dir, AVERAGE_SPEED_TRAFFIC), sensor)


# ---- topic and sensor health ----------------------------------------------------------------------------------


def retried_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.retried_messages(read_messages(spark, base_dir))


def partition_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.partition_offset_ranges(read_messages(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str, delay_s: int = Q.WATERMARK_DELAY_SECONDS) -> DataFrame:
    timed = readings(spark, base_dir).select(*MESSAGE_PLACE, "pts_id", "event_time", "arrival_time")
    return Q.late_arrivals(materialize(spark, timed), delay_s)


def sensor_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.sensor_activity(readings(spark, base_dir))


def sensor_outages(spark: SparkSession, base_dir: str, min_gap_s: int = Q.OUTAGE_SECONDS) -> DataFrame:
    return Q.sensor_outages(readings(spark, base_dir), min_gap_s)


def batch_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.batch_progress(read_table(spark, base_dir, OFFSET_COMMITS))


def restart_pending_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.restart_pending_offsets(read_table(spark, base_dir, OFFSET_COMMITS), read_messages(spark, base_dir))


def sensor_type_hourly_profile(
    spark: SparkSession, base_dir: str, zone_offset_s: int = C.SENSOR_ZONE_OFFSET_SECONDS
) -> DataFrame:
    """Mean sightings per sensor, vehicle type and local hour of day, to plan enforcement shifts."""
    return C.hourly_profile(materialize(spark, C.hourly_counts(readings(spark, base_dir), zone_offset_s)))


def plate_travel_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Implied speed of each plate between sensors that saw it one after the other."""
    sightings = S.placed_sightings(readings(spark, base_dir), read_table(spark, base_dir, SENSOR_POSITIONS))
    return S.travel_speed(materialize(spark, sightings))


def sensor_travel_times(spark: SparkSession, base_dir: str, longest_s: int = S.TRIP_GAP_SECONDS) -> DataFrame:
    """Hourly travel times from each sensor to the next one that vehicles reach."""
    sightings = readings(spark, base_dir).select("plate_number", "pts_id", "event_time").distinct()
    return S.sensor_travel_times(materialize(spark, sightings), longest_s)


def trip_origins_destinations(spark: SparkSession, base_dir: str, gap_s: int = S.TRIP_GAP_SECONDS) -> DataFrame:
    """Whole trips from the first to the last sensor per hour, as traffic planners and simulations need them."""
    return N.trip_origins_destinations(clean_sightings(spark, base_dir), gap_s)


def congestion_periods(spark: SparkSession, base_dir: str, slow_share: str = N.SLOW_SHARE) -> DataFrame:
    """Periods in which a sensor's average speed stayed far below its usual speed."""
    sightings = clean_sightings(spark, base_dir).select("pts_id", "event_time", "speed")
    return N.congestion_periods(materialize(spark, sightings), slow_share)


def hourly_traffic_forecast(spark: SparkSession, base_dir: str, forecast_start: str = DEFAULT_FORECAST_START) -> DataFrame:
    """The next day's sightings per sensor and hour as the days before let expect them, beside the actual ones."""
    start = utc_instant(forecast_start)
    return N.hourly_forecast(materialize(spark, N.sightings_by_hour(clean_sightings(spark, base_dir), start)), start)


def misread_plates(spark: SparkSession, base_dir: str, within_s: int = P.MISREAD_SECONDS) -> DataFrame:
    """Plates that a sensor probably misread by one character, with the plate that was likely meant."""
    return P.misread_plates(materialize(spark, P.plate_times(clean_sightings(spark, base_dir), within_s)), within_s)


def stream_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input, rejects and watermark lag of every finished micro-batch in the progress log."""
    classified = classify_messages(_envelope(spark, base_dir))
    return Q.stream_lag_report(read_table(spark, base_dir, OFFSET_COMMITS), classified)


def daily_sensor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One report row per sensor and UTC day: sightings, distinct plates, mean speed, alerts and peak window.

    The three parts aggregate on the same (sensor, day) key, so their joins line up with the aggregations'
    own partitioning. The few columns they need are written once, so the topic is decoded once.
    """
    r = materialize(spark, readings(spark, base_dir).select("pts_id", "plate_number", "speed", "event_time"))
    daily = r.groupBy("pts_id", utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("plate_number").alias("distinct_plates"),
        F.avg("speed").alias("average_speed"),
    )
    alerts = (
        _alert_sets(spark, r).select(F.explode("sensors").alias("pts_id"), "window_end")
        .groupBy("pts_id", utc_date("window_end").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("alert_windows"))
    )
    peaks = (
        C.sensor_window_counts(r)
        .groupBy("pts_id", utc_date("window_end").alias("event_date"))
        .agg(F.max("total_count").alias("peak_window_count"))
    )
    return (
        daily.join(alerts, on=["pts_id", "event_date"], how="left")
        .join(peaks, on=["pts_id", "event_date"], how="left")
        .select(
            "pts_id", "event_date", "sightings", "distinct_plates", "average_speed",
            F.coalesce("alert_windows", F.lit(0)).cast("long").alias("alert_windows"),
            "peak_window_count",
        )
    )
