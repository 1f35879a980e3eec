"""Speed and timing statistics per sensor.

The sliding average is computed in two steps: readings are first summed into tumbling panes one slide long
(30 s), then the windows are added up from the ordered panes of each sensor. A direct sliding window would copy every
reading 60 times before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.time import floor_to, over_sliding_windows, seconds_between, utc_date

# Average-speed defaults of the streaming analysis: 1800 s windows sliding by 30 s.
SPEED_WINDOW_SECONDS = 1800
SPEED_SLIDE_SECONDS = 30

# Rank accuracy of the approximate percentiles: 1 / 10,000 of the group size, well inside 1%.
PERCENTILE_ACCURACY = 10_000


def speed_panes(readings: DataFrame, slide_s: int = SPEED_SLIDE_SECONDS, time_col: str = "event_time") -> DataFrame:
    """Partial sums per sensor and tumbling pane: ``pts_id, pane_start, speed_sum, reading_count``.

    Panes are mergeable: sums and counts of the same pane from different inputs simply add up.
    """
    return readings.groupBy("pts_id", floor_to(time_col, slide_s).alias("pane_start")).agg(
        F.sum("speed").alias("speed_sum"), F.count(F.lit(1)).alias("reading_count")
    )


def average_speed_from_panes(
    panes: DataFrame, length_s: int = SPEED_WINDOW_SECONDS, slide_s: int = SPEED_SLIDE_SECONDS
) -> DataFrame:
    """Sliding averages from (possibly repeated) panes: ``pts_id, window_end, reading_count, average_speed``."""
    sums = {"speed_sum": F.sum("speed_sum"), "reading_count": F.sum("reading_count")}
    return over_sliding_windows(panes, ("pts_id",), length_s, slide_s, sums).select(
        "pts_id", "window_end", "reading_count", (F.col("speed_sum") / F.col("reading_count")).alias("average_speed")
    )


def average_speed(
    readings: DataFrame,
    length_s: int = SPEED_WINDOW_SECONDS,
    slide_s: int = SPEED_SLIDE_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """Average speed per sensor over sliding windows, all vehicle types together.

    A missing payload speed was decoded as 0.0 and lowers the average.
    """
    return average_speed_from_panes(speed_panes(readings, slide_s, time_col), length_s, slide_s)


def hourly_speed_by_sensor(readings: DataFrame) -> DataFrame:
    """Readings, mean and maximum speed per sensor, vehicle type and UTC hour of event time."""
    return (
        readings.groupBy("pts_id", "vehicle_type", floor_to("event_time", 3600).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("speed").alias("average_speed"),
            F.max("speed").alias("max_speed"),
        )
    )


def speed_quantiles_per_sensor(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 85th-percentile speed per sensor and UTC day, over readings that reported a speed.

    Needs the ``speed_reported`` flag of ``decode_readings(..., with_flags=True)``.
    """
    reported = readings.where(F.col("speed_reported"))
    return reported.groupBy("pts_id", utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("speed", [0.5, 0.85], accuracy).alias("q"),
    ).select("pts_id", "event_date", "readings", F.col("q")[0].alias("p50_speed"), F.col("q")[1].alias("p85_speed"))


def arrival_lag_quantiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th-percentile arrival lag per sensor, plus the exact maximum, in seconds.

    The lag is arrival minus event time (negative when the sensor clock runs ahead); only readings whose
    payload carried a timestamp count. Needs ``decode_readings(..., with_flags=True)``.
    """
    lagged = readings.where(F.col("time_reported")).select(
        "pts_id", seconds_between("arrival_time", "event_time").alias("lag")
    )
    return lagged.groupBy("pts_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_lag"),
    ).select("pts_id", "readings", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p99_lag"), "max_lag")


EARTH_RADIUS_KM = 6371.0
# A plate not seen for longer than this has ended its trip.
TRIP_GAP_SECONDS = 3600


def placed_sightings(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Distinct sightings (plate, sensor, time) at sensors with a valid position, with that position in radians."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = positions.where(valid).select("pts_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    return readings.select("plate_number", "pts_id", "event_time").distinct().join(places, "pts_id")


def neighbouring_sightings(sightings: DataFrame) -> DataFrame:
    """``plate_number`` with neighbouring sightings ``from`` and ``to`` at different sensors, each a struct.

    Sightings are ordered by time, then sensor. A plate's days are ordered by themselves and each takes over the last
    sighting of the day before, so that a plate read everywhere spreads over many tasks.
    """
    place = [c for c in sightings.columns if c not in ("plate_number", "event_time", "pts_id")]
    point = F.struct("event_time", "pts_id", *place)
    dated = sightings.select("plate_number", utc_date("event_time").alias("day"), point.alias("to"))
    days = dated.groupBy("plate_number", "day").agg(F.max("to").alias("last"))
    before = F.lag("last").over(Window.partitionBy("plate_number").orderBy("day"))
    within = F.lag("to").over(Window.partitionBy("plate_number", "day").orderBy("to"))
    steps = dated.withColumn("from", within).join(days.select("plate_number", "day", before.alias("carried")), ["plate_number", "day"])
    return steps.select("plate_number", F.coalesce("from", "carried").alias("from"), "to").where("from.pts_id != to.pts_id")


def _seconds_apart() -> Column:
    return (F.unix_micros("to.event_time") - F.unix_micros("from.event_time")) / 1_000_000


def travel_speed(sightings: DataFrame) -> DataFrame:
    """Distance, time and speed between neighbouring sightings of a plate at different sensors.

    The speed is null for two sightings at the same instant.
    """
    a, b = F.col("from"), F.col("to")
    half_chord = (
        F.pow(F.sin((b["lat"] - a["lat"]) / 2), 2)
        + F.cos(a["lat"]) * F.cos(b["lat"]) * F.pow(F.sin((b["lon"] - a["lon"]) / 2), 2)
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    return neighbouring_sightings(sightings).select(
        "plate_number", a["pts_id"].alias("from_pts_id"), a["event_time"].alias("from_time"),
        b["pts_id"].alias("to_pts_id"), b["event_time"].alias("to_time"),
        distance.alias("distance_km"), _seconds_apart().alias("seconds"),
    ).withColumn("speed_kmh", F.when(F.col("seconds") > 0, F.col("distance_km") * 3600 / F.col("seconds")))


def sensor_travel_times(sightings: DataFrame, longest_s: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Passages and their median duration per sensor pair, direction and UTC hour of arrival.

    ``sightings`` holds distinct (plate, sensor, time) rows. A gap of more than ``longest_s`` ends a trip; two
    sightings at the same instant are no passage.
    """
    passages = neighbouring_sightings(sightings).select(
        F.col("from.pts_id").alias("from_pts_id"), F.col("to.pts_id").alias("to_pts_id"),
        F.col("to.event_time").alias("arrived"), _seconds_apart().alias("seconds"),
    ).where((F.col("seconds") > 0) & (F.col("seconds") <= longest_s))
    return passages.groupBy("from_pts_id", "to_pts_id", floor_to("arrived", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("passages"), F.median("seconds").alias("median_seconds")
    )
