"""Plates seen at several sensors within a short time: likely cloned or misread plates.

Sensor sets are exact: ids are compared whole (``LPR1`` is not ``LPR10``), sorted by code point and joined with a
comma. Windows are worked out by plate *and* stretch of time, so a plate that shows up everywhere still spreads over many
shuffle partitions; ``collect_set`` holds at most one entry per distinct sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.time import floor_to, over_sliding_windows, shift, utc_date
from plateflow.operators.quality import uniform_plate
from plateflow.sources.decode import MESSAGE_PLACE

# Plate-alert defaults of the streaming analysis: 120 s windows sliding by 10 s.
ALERT_WINDOW_SECONDS = 120
ALERT_SLIDE_SECONDS = 10


def plate_sensor_sets(
    readings: DataFrame,
    length_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """The distinct sensors that saw each plate in each sliding window: ``plate_number, window_end, sensors``."""
    panes = readings.select("plate_number", "pts_id", floor_to(time_col, slide_s).alias("pane_start"))
    sets = over_sliding_windows(panes, ("plate_number",), length_s, slide_s, {"sensors": F.collect_set("pts_id")})
    return sets.withColumn("sensors", F.array_sort("sensors"))


def alerts_from_sets(sets: DataFrame) -> DataFrame:
    """Windows whose sensor set holds two or more ids: ``plate_number, window_end, duplicates, totalcount``."""
    return sets.where(F.size("sensors") >= 2).select(
        "plate_number",
        "window_end",
        F.array_join("sensors", ",").alias("duplicates"),
        F.size("sensors").cast("long").alias("totalcount"),
    )


def alert_candidates(
    readings: DataFrame, length_s: int = ALERT_WINDOW_SECONDS, time_col: str = "event_time"
) -> DataFrame:
    """The readings that can lie in a window with two or more distinct sensors; all others are dropped.

    A window ``length_s`` long lies within two adjacent epoch-aligned buckets of the same length, so a reading
    matters only if its bucket together with the bucket before or after it holds two or more distinct sensors
    for the plate. That is decided from the smallest and largest sensor id per plate and bucket: a small
    aggregate, then an ordered pass over at most one row per plate and bucket. Every reading of every alerting
    window is kept, so the alerts computed from the candidates are exact, while single-sensor plates (nearly
    all of them) never reach the window expansion.
    """
    bucket = floor_to(time_col, length_s).alias("bucket")
    spans = readings.groupBy("plate_number", bucket).agg(F.min("pts_id").alias("lo"), F.max("pts_id").alias("hi"))
    ordered = Window.partitionBy("plate_number").orderBy("bucket")

    def with_neighbour(fn, step):
        same_pair = fn("bucket").over(ordered) == shift("bucket", step)
        two_sensors = F.least("lo", fn("lo").over(ordered)) != F.greatest("hi", fn("hi").over(ordered))
        return F.coalesce(same_pair & two_sensors, F.lit(False))

    keep = (F.col("lo") != F.col("hi")) | with_neighbour(F.lag, -length_s) | with_neighbour(F.lead, length_s)
    kept = spans.select("plate_number", "bucket", keep.alias("keep")).where("keep").drop("keep")
    return readings.withColumn("bucket", floor_to(time_col, length_s)).join(
        kept, on=["plate_number", "bucket"], how="left_semi"
    ).drop("bucket")


def plate_alerts(
    readings: DataFrame,
    length_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """Plates seen at two or more distinct sensors within one sliding window.

    ``totalcount`` counts sensors, not sightings: a plate read twice by one sensor raises nothing. Only the
    ``alert_candidates`` are expanded into windows.
    """
    return alerts_from_sets(alert_sets(readings, length_s, slide_s, time_col))


def alert_sets(
    readings: DataFrame,
    length_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """The alerts with their sensors as an array: ``plate_number, window_end, sensors``."""
    candidates = alert_candidates(readings, length_s, time_col)
    return plate_sensor_sets(candidates, length_s, slide_s, time_col).where(F.size("sensors") >= 2)


def plate_panes(readings: DataFrame, time_col: str = "event_time", slide_s: int = ALERT_SLIDE_SECONDS) -> DataFrame:
    """The distinct sensors of each plate per slide, all that the alerts need of the readings.

    ``pane_start`` stands for the time of every reading in it, as all windows start and end with a slide.
    """
    return readings.select("plate_number", "pts_id", floor_to(time_col, slide_s).alias("pane_start")).distinct()


def sensor_pairs(sets: DataFrame) -> DataFrame:
    """Which pairs of sensors appear together in alerts (``alert_sets``), how often, for how many plates and over
    which span.

    A row never holds more than one sensor with those after it in the alert's list.
    """
    firsts = sets.select("plate_number", "window_end", "sensors", F.posexplode("sensors").alias("place", "sensor_a"))
    pairs = firsts.select(
        "sensor_a", F.explode(F.expr("slice(sensors, place + 2, size(sensors))")).alias("sensor_b"), "plate_number", "window_end"
    )
    per_plate = pairs.groupBy("sensor_a", "sensor_b", "plate_number").agg(
        F.count(F.lit(1)).alias("windows"), F.min("window_end").alias("first"), F.max("window_end").alias("last")
    )
    return per_plate.groupBy("sensor_a", "sensor_b").agg(
        F.sum("windows").alias("alert_windows"),
        F.count(F.lit(1)).alias("plates"),
        F.min("first").alias("first_window_end"),
        F.max("last").alias("last_window_end"),
    )


def alert_sightings(alerts: DataFrame, readings: DataFrame, length_s: int = ALERT_WINDOW_SECONDS) -> DataFrame:
    """The readings behind each alert window: one row per (alert, reading of the plate inside its window).

    Alerts are gathered by the bucket, one window long, in which their window starts. The windows of a reading start in its
    own bucket or the one before, so two copies of it find them all, and a busy plate still spreads over many partitions.
    """
    start = shift("window_end", -length_s)
    started = alerts.groupBy("plate_number", floor_to(start, length_s).alias("bucket")).agg(
        F.collect_list(F.struct("window_end", "duplicates")).alias("windows")
    )
    own = floor_to("event_time", length_s)
    placed = readings.select(
        *MESSAGE_PLACE, "pts_id", "plate_number", "event_time", "speed", F.explode(F.array(own, shift(own, -length_s))).alias("bucket")
    )
    holding = F.filter(
        "windows", lambda w: (w["window_end"] > F.col("event_time")) & (w["window_end"] <= shift(F.col("event_time"), length_s))
    )
    found = placed.join(started, ["plate_number", "bucket"]).withColumn("window", F.explode(holding))
    return found.select("plate_number", "window.window_end", "window.duplicates", *MESSAGE_PLACE, "pts_id", "event_time", "speed")


def repeat_alert_plates(sets: DataFrame) -> DataFrame:
    """Plates ranked by how often they alerted (``alert_sets``): windows, days, the largest list and all sensors seen."""
    windows = sets.groupBy("plate_number", utc_date("window_end").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"), F.max(F.size("sensors")).alias("largest")
    )
    plates = windows.groupBy("plate_number").agg(
        F.sum("windows").alias("alert_windows"), F.count(F.lit(1)).alias("alert_days"),
        F.max("largest").cast("long").alias("max_sensors"),
    )
    sensors = sets.select("plate_number", F.explode("sensors").alias("pts_id")).distinct()
    return plates.join(sensors.groupBy("plate_number").agg(F.count(F.lit(1)).alias("sensors_seen")), "plate_number")


def plate_daily_paths(readings: DataFrame) -> DataFrame:
    """Each plate's route per UTC day: the sensors in event-time order, consecutive repeats collapsed.

    The collapse is a ``lag`` over the (plate, day) partition; the path is then gathered by an aggregate on the
    same keys, which reuses that partitioning instead of shuffling again.
    """
    day = readings.select("plate_number", "pts_id", "event_time", utc_date("event_time").alias("event_date"))
    ordered = Window.partitionBy("plate_number", "event_date").orderBy("event_time", "pts_id")
    steps = day.withColumn("is_step", F.coalesce(F.lag("pts_id").over(ordered) != F.col("pts_id"), F.lit(True)))
    gathered = steps.groupBy("plate_number", "event_date").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_step"), F.struct("event_time", "pts_id")))).alias("steps"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return gathered.select(
        "plate_number", "event_date", F.transform("steps", lambda s: s["pts_id"]).alias("path"),
        "sightings", "first_event", "last_event",
    )


def reported_plates(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a watch for reported plates looks up: per plate the times of its alerts, and per plate and sensor the first
    alert that names the sensor.

    ``alerts`` are ``plate_alerts`` rows; those without a time are left out. A plate has at most one alert time per slide.
    """
    timed = alerts.where("time_stamp IS NOT NULL").select(uniform_plate("platenumber").alias("plate"), "duplicates", "time_stamp")
    times = timed.groupBy("plate").agg(F.collect_list("time_stamp").alias("alert_times"))
    sensors = timed.select("plate", F.explode(F.split("duplicates", ",")).alias("pts_id"), "time_stamp")
    return times, sensors.groupBy("plate", "pts_id").agg(F.min("time_stamp").alias("first_named"))


def sightings_of_reported_plates(readings: DataFrame, times: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings whose plate an alert reported no later than the reading, from ``reported_plates``.

    ``earlier_alerts`` counts those alerts, ``last_alert`` is the newest, and ``known_sensor`` says whether one of them
    names the reading's sensor. Every reading is looked up by itself, so ``readings`` may be a stream without a
    watermark and a late reading counts like any other. Plates are compared without white space and in upper case.
    """
    seen = readings.withColumn("plate", uniform_plate("plate_number")).join(times, "plate")
    earlier = F.filter("alert_times", lambda at: at <= F.col("event_time"))
    seen = seen.withColumn("earlier", earlier).where(F.size("earlier") > 0).join(sensors, ["plate", "pts_id"], "left")
    return seen.select(
        *MESSAGE_PLACE, "plate_number", "pts_id", "event_time", F.size("earlier").cast("long").alias("earlier_alerts"),
        F.array_max("earlier").alias("last_alert"), F.coalesce(F.col("first_named") <= F.col("event_time"), F.lit(False)).alias("known_sensor"),
    )
