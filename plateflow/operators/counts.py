"""Vehicle counts per sensor and vehicle type.

All counts group on ``pts_id`` and ``vehicle_type`` exactly as sent (case, white space and Unicode matter) and
count readings, so retried messages count again. Windows are epoch-aligned ``[start, end)`` on a time column,
``event_time`` by default or ``arrival_time`` to see the data the way a processing-time job sees it.

Scale notes. Every count groups on the key *and* a time bucket, so a hot sensor spreads over many shuffle
partitions and partial aggregation combines rows before the shuffle. The running totals run over
``interval_counts`` (one row per key and non-empty 5 s interval, at most 17,280 per key and day however many
readings there are) and order them per key and day, carrying totals across days through one row per key-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.time import floor_to, over_sliding_windows, shift, sliding_window, utc_date

KEYS = ("pts_id", "vehicle_type")

# Defaults of the streaming analyses: 5 s micro-batch intervals, a 3600 s idle restart of the running totals,
# and 30 s windows sliding by 10 s for the window counts.
INTERVAL_SECONDS = 5
IDLE_TIMEOUT_SECONDS = 3600
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10


def interval_counts(
    readings: DataFrame, interval_s: int = INTERVAL_SECONDS, time_col: str = "event_time"
) -> DataFrame:
    """Readings per sensor, vehicle type and tumbling interval: ``pts_id, vehicle_type, window_end, total_count``.

    Empty intervals give no row. This is the unit the running totals add up.
    """
    return (
        readings.groupBy(*KEYS, sliding_window(time_col, interval_s).alias("w"))
        .agg(F.count(F.lit(1)).alias("total_count"))
        .select(*KEYS, F.col("w.end").alias("window_end"), "total_count")
    )


def running_totals(
    readings: DataFrame, interval_s: int = INTERVAL_SECONDS, time_col: str = "event_time"
) -> DataFrame:
    """Cumulative readings per key at the end of every interval in which the key was seen; no expiry."""
    return totals_with_idle_restart(interval_counts(readings, interval_s, time_col), idle_timeout_s=None)


def _gap_exceeds(later: Column, earlier: Column, idle_timeout_s: int | None) -> Column:
    """Whether two instants lie further apart than the timeout; never without one, nor if either is missing."""
    if idle_timeout_s is None:
        return F.lit(False)
    gap = F.unix_micros(later) - F.unix_micros(earlier)
    return F.coalesce(gap > F.lit(idle_timeout_s * 1_000_000), F.lit(False))


def _runs_in_day(counts: DataFrame, idle_timeout_s: int | None) -> DataFrame:
    """Interval counts with their UTC ``day``, the restarts before them in it (``local_run``) and the readings so far in
    the day (``block_cum``) and in the current run within the day (``run_cum``)."""
    in_day = Window.partitionBy(*KEYS, "day").orderBy("window_end")
    upto = in_day.rowsBetween(Window.unboundedPreceding, 0)
    dated = counts.select(*KEYS, "window_end", "total_count", utc_date("window_end").alias("day"))
    flagged = dated.withColumn("restarts_here", _gap_exceeds(F.col("window_end"), F.lag("window_end").over(in_day), idle_timeout_s))
    local = flagged.withColumn("local_run", F.sum(F.col("restarts_here").cast("int")).over(upto)).withColumn(
        "block_cum", F.sum("total_count").over(upto)
    )
    # The day's sum minus what came before the run began.
    run_start_base = F.last(F.when(F.col("restarts_here"), F.col("block_cum") - F.col("total_count")), ignorenulls=True).over(upto)
    return local.withColumn("run_cum", F.col("block_cum") - F.coalesce(run_start_base, F.lit(0)))


def _summaries(local: DataFrame) -> DataFrame:
    return local.groupBy(*KEYS, "day").agg(
        F.min("window_end").alias("first_end"),
        F.max("window_end").alias("last_end"),
        F.sum("total_count").alias("day_total"),
        (F.max("local_run") > 0).alias("restarted"),
        F.max(F.struct("window_end", "run_cum"))["run_cum"].alias("tail"),
    )


def day_summaries(counts: DataFrame, idle_timeout_s: int | None = IDLE_TIMEOUT_SECONDS) -> DataFrame:
    """What the running totals of other days need to know of a key's day, from its interval counts.

    One row per key and UTC ``day``: the ends of its first and last interval, all its readings (``day_total``), whether
    the total ``restarted`` between its intervals, and the readings since the last restart in it (``tail``).
    """
    return _summaries(_runs_in_day(counts, idle_timeout_s))


def day_end_totals(summaries: DataFrame, idle_timeout_s: int | None = IDLE_TIMEOUT_SECONDS) -> DataFrame:
    """``day_summaries`` of whole keys with the total that each day starts from (``carry_in``) and ends with
    (``carry_out``). An ordered pass over one row per key and day; a run may go on over midnight.
    """
    over_days = Window.partitionBy(*KEYS).orderBy("day")
    days_upto = over_days.rowsBetween(Window.unboundedPreceding, 0)
    previous_end = F.lag("last_end").over(over_days)
    starts_run = previous_end.isNull() | _gap_exceeds(F.col("first_end"), previous_end, idle_timeout_s)
    carried = summaries.withColumn("starts_run", starts_run)
    carried = carried.withColumn("group", F.sum((F.col("starts_run") | F.col("restarted")).cast("int")).over(days_upto))
    # A group's first day counts from its last restart; later days of the group add in full.
    group_upto = Window.partitionBy(*KEYS, "group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carry_out = F.first("tail").over(group_upto) + F.sum("day_total").over(group_upto) - F.first("day_total").over(group_upto)
    carried = carried.withColumn("carry_out", carry_out)
    carry_in = F.when(F.col("starts_run"), F.lit(0)).otherwise(F.coalesce(F.lag("carry_out").over(over_days), F.lit(0)))
    return carried.withColumn("carry_in", carry_in).drop("starts_run", "group")


def totals_with_idle_restart(counts: DataFrame, idle_timeout_s: int | None = IDLE_TIMEOUT_SECONDS) -> DataFrame:
    """Running totals over interval counts that restart when a key's consecutive intervals end more than
    ``idle_timeout_s`` apart (exactly the timeout continues the run); ``None`` never restarts.

    Two levels, so no task orders more than one key-day: (1) ordered passes inside each key's UTC day give local
    running sums and restarts; (2) an ordered pass over one summary row per key and day carries the total into each
    day; (3) the carried total is joined back to the day's intervals.
    """
    local = _runs_in_day(counts, idle_timeout_s)
    carried = day_end_totals(_summaries(local), idle_timeout_s).select(*KEYS, "day", "carry_in")
    joined = local.join(carried, on=[*KEYS, "day"], how="inner")
    total = F.when(F.col("local_run") == 0, F.col("carry_in") + F.col("block_cum")).otherwise(F.col("run_cum"))
    return joined.select(*KEYS, "window_end", total.cast("long").alias("total_count"))


def expiring_totals(
    readings: DataFrame,
    idle_timeout_s: int = IDLE_TIMEOUT_SECONDS,
    interval_s: int = INTERVAL_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """Running readings per key and interval that restart after more than ``idle_timeout_s`` without data.

    Totals carry over midnight; only idleness restarts them.
    """
    return totals_with_idle_restart(interval_counts(readings, interval_s, time_col), idle_timeout_s)


def window_counts(
    readings: DataFrame,
    length_s: int = WINDOW_SECONDS,
    slide_s: int = SLIDE_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """Readings per key in sliding windows: ``pts_id, vehicle_type, window_start, window_end, total_count``.

    Each reading lies in ``length_s / slide_s`` windows; only non-empty windows give a row.
    """
    counts = _sliding_counts(readings, KEYS, length_s, slide_s, time_col)
    return counts.select(*KEYS, shift("window_end", -length_s).alias("window_start"), "window_end", "total_count")


def _sliding_counts(readings: DataFrame, keys: tuple[str, ...], length_s: int, slide_s: int, time_col: str) -> DataFrame:
    """``keys, window_end, total_count``, added up from counts per slide, so that no task holds a copy of a reading for each
    of its windows. Streams cannot order their rows and count every window by itself.
    """
    if readings.isStreaming:
        counts = readings.groupBy(*keys, sliding_window(time_col, length_s, slide_s).alias("w")).agg(F.count(F.lit(1)).alias("total_count"))
        return counts.select(*keys, F.col("w.end").alias("window_end"), "total_count")
    panes = readings.groupBy(*keys, floor_to(time_col, slide_s).alias("pane_start")).agg(F.count(F.lit(1)).alias("total_count"))
    return over_sliding_windows(panes, keys, length_s, slide_s, {"total_count": F.sum("total_count")})


def sensor_window_counts(
    readings: DataFrame,
    length_s: int = WINDOW_SECONDS,
    slide_s: int = SLIDE_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """Readings per sensor in sliding windows, all vehicle types together: ``pts_id, window_end, total_count``."""
    return _sliding_counts(readings, ("pts_id",), length_s, slide_s, time_col)


def sensor_type_daily_counts(readings: DataFrame) -> DataFrame:
    """True daily readings and distinct plates per sensor, vehicle type and UTC event day."""
    return readings.groupBy(*KEYS, utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sightings"), F.countDistinct("plate_number").alias("distinct_plates")
    )


def vehicle_mix(readings: DataFrame) -> DataFrame:
    """Share of each vehicle type in each sensor's daily readings; the shares of a sensor and day sum to 1."""
    per_type = readings.groupBy("pts_id", utc_date("event_time").alias("event_date"), "vehicle_type").agg(
        F.count(F.lit(1)).alias("sightings")
    )
    day_total = F.sum("sightings").over(Window.partitionBy("pts_id", "event_date"))
    return per_type.select(
        "pts_id", "event_date", "vehicle_type", "sightings", (F.col("sightings") / day_total).alias("share")
    )


def busiest_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` window-count rows with the most readings, ties to the earlier window, then sensor and type.

    A global top-k: each partition keeps its own best ``k`` before one small final merge.
    """
    order: list[Column] = [
        F.col("total_count").desc(),
        F.col("window_end").asc(),
        F.col("pts_id").asc(),
        F.col("vehicle_type").asc(),
    ]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pts_id",
        "vehicle_type",
        "window_end",
        "total_count",
    )


def peak_window_per_sensor(
    readings: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS
) -> DataFrame:
    """Each sensor's busiest sliding window of all vehicle types together, ties to the earliest window."""
    counts = sensor_window_counts(readings, length_s, slide_s)
    best = counts.groupBy("pts_id").agg(
        F.max(F.struct(F.col("total_count"), (-F.unix_micros("window_end")).alias("neg_end"))).alias("best")
    )
    return best.select(
        "pts_id",
        F.timestamp_micros(-F.col("best.neg_end")).alias("window_end"),
        F.col("best.total_count").alias("peak_count"),
    )


# The sensors' local time: UTC-07:00 without daylight saving.
SENSOR_ZONE_OFFSET_SECONDS = -7 * 3600


def hourly_counts(readings: DataFrame, zone_offset_s: int = SENSOR_ZONE_OFFSET_SECONDS) -> DataFrame:
    """Readings per sensor, vehicle type and ``hour``, counted in whole local hours since 1970."""
    hour = F.floor((F.unix_micros("event_time") + F.lit(zone_offset_s * 1_000_000)) / F.lit(3_600_000_000))
    return readings.groupBy(*KEYS, hour.alias("hour")).agg(F.count(F.lit(1)).alias("sightings"))


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Mean readings per sensor, vehicle type and hour of day, from ``hourly_counts``.

    The mean is over the days on which the sensor reported anything, so a quiet hour counts as zero and a silent day
    not at all. The hours before its first and after its last reading are not part of its first and last day.
    """
    of_day = F.pmod("hour", F.lit(24))
    days = hourly.select("pts_id", "hour", F.floor(F.col("hour") / 24).alias("day")).groupBy("pts_id", "day").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    spans = days.groupBy("pts_id").agg(
        F.count(F.lit(1)).alias("dates"), F.pmod(F.min("first"), F.lit(24)).alias("first_hour"),
        F.pmod(F.max("last"), F.lit(24)).alias("last_hour"),
    )
    profile = hourly.groupBy(*KEYS, of_day.cast("int").alias("hour_of_day")).agg(F.sum("sightings").alias("sightings"))
    outside = (F.col("hour_of_day") < F.col("first_hour")).cast("long") + (F.col("hour_of_day") > F.col("last_hour")).cast("long")
    return profile.join(spans, "pts_id").withColumn("days", F.col("dates") - outside).select(
        *KEYS, "hour_of_day", "sightings", "days", (F.col("sightings") / F.col("days")).alias("mean_sightings")
    )
