"""Streaming versions of the analyses and the jobs that keep the four result tables current.

Two families:

* **Native streaming analyses** (``*_stream``): the batch operators on a streaming frame, with a 10 s event-time
  watermark and append output, each window emitted once when it closes. Late rows behind the watermark are
  dropped, as Structured Streaming does.
* **Table jobs** (``TrafficTablesJob``): one ``foreachBatch`` query feeds every micro-batch to all analyses. Each
  batch is decoded once; rejected payloads go to a quarantine folder and accepted readings are reduced to small
  mergeable *panes* (5 s interval counts, 10 s pane counts, 10 s plate/sensor sets, 30 s speed sums), stored by day.
  The batch then recomputes only the table groups it touched, from the panes of their days, and writes them as its
  changes; running totals take all other days from one summary row each. A reader sees, per group, the newest change
  over the table as it was when the job took it over. Because panes only add up, every reading counts however late it
  arrives, and the tables equal the batch analyses over all readings. A batch replayed after a failure or a restart
  replaces exactly its own output; Spark's checkpoint keeps the offsets. Every ``compact_every`` batches the days
  touched since the last time are merged, so a batch reads one merged folder a day plus a bounded number of small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.util import inheritable_thread_target

from plateflow.functions.time import MICROS_PER_DAY, duration, epoch_day, floor_to, over_sliding_windows, shift, utc_date
from plateflow.operators import alerts as A
from plateflow.operators import counts as C
from plateflow.operators import quality as Q
from plateflow.operators import speed as S
from plateflow.operators import tables as T
from plateflow.sources.decode import DECODED_COLUMNS, MESSAGE_PLACE, accepted, classify_messages, decode_readings, rejected
from plateflow.operators.tables import upsert_by_key
from plateflow.sources.sinks import path_exists
from plateflow.sources.tables import spread_evenly
from plateflow.streaming.day_store import DayStore, stored_days

WATERMARK_SECONDS = 10
# Default trigger of the table jobs: a 5 s micro-batch interval.
TRIGGER_SECONDS = 5

TOTAL_TRAFFIC = "total_traffic"
WINDOW_TRAFFIC = "window_traffic"
PLATE_ALERTS = "plate_alerts"
AVERAGE_SPEED_TRAFFIC = "average_speed_traffic"
ALL_TABLES = (TOTAL_TRAFFIC, WINDOW_TRAFFIC, PLATE_ALERTS, AVERAGE_SPEED_TRAFFIC)

TABLE_KEYS = {
    TOTAL_TRAFFIC: T.TOTAL_TRAFFIC_KEY,
    WINDOW_TRAFFIC: T.WINDOW_TRAFFIC_KEY,
    PLATE_ALERTS: T.PLATE_ALERT_KEY,
    AVERAGE_SPEED_TRAFFIC: T.AVERAGE_SPEED_KEY,
}
TABLE_COLUMNS = {
    TOTAL_TRAFFIC: T.TOTAL_TRAFFIC_COLUMNS,
    WINDOW_TRAFFIC: T.WINDOW_TRAFFIC_COLUMNS,
    PLATE_ALERTS: T.PLATE_ALERT_COLUMNS,
    AVERAGE_SPEED_TRAFFIC: T.AVERAGE_SPEED_COLUMNS,
}


def _trigger(writer, available_now: bool, trigger_s: int):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=duration(trigger_s))


# ---- native streaming analyses --------------------------------------------------------------------------------


def watermarked_readings(messages: DataFrame, delay_s: int = WATERMARK_SECONDS) -> DataFrame:
    """Decoded readings of a message stream with an event-time watermark."""
    return decode_readings(messages).withWatermark("event_time", duration(delay_s))


def window_counts_stream(messages: DataFrame, delay_s: int = WATERMARK_SECONDS) -> DataFrame:
    """30 s / 10 s window counts, emitted once per window when the watermark closes it (append mode)."""
    return C.window_counts(watermarked_readings(messages, delay_s))


ALERT_SETS = "plate_number string, window_end timestamp, sensors array<string>"
# The watermark up to which windows are out, and the plates, slides and sensors that later windows need.
ALERT_STATE = "done_us long, plates array<string>, starts_us array<long>, sensors array<string>"
# Plates are dealt into so many parts, and the windows of each part are kept by the hour in which they end.
ALERT_PARTS = 16
ALERT_HOUR_SECONDS = 3600


def _closing_sensor_sets(length_s: int, slide_s: int):
    length_us, slide_us, hour_us = length_s * 1_000_000, slide_s * 1_000_000, ALERT_HOUR_SECONDS * 1_000_000
    slides = length_s // slide_s

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        done_us, *stored = state.get if state.exists else (None, [], [], [])
        panes = [[np.array(values, kind) for values, kind in zip(stored, ("object", "int64", "object"), strict=True)]]
        if not state.hasTimedOut:
            panes += [[batch[c].to_numpy() for c in ("plate_number", "start_us", "pts_id")] for batch in batches]
        plates, starts, sensors = (np.concatenate(parts) for parts in zip(*panes, strict=True))
        plate, plates = pd.factorize(plates)
        sensor, sensors = pd.factorize(sensors, sort=True)
        first = starts.min()
        # A plate, slide and sensor as one number each; there are so many window ends from the first slide on.
        ends = int(starts.max() - first) // slide_us + slides
        seen = np.unique((plate * ends + (starts - first) // slide_us) * len(sensors) + sensor)
        place, sensor = np.divmod(seen, len(sensors))
        plate, slide = np.divmod(place, ends)
        starts = first + slide * slide_us

        watermark_us = state.getCurrentWatermarkMs() * 1000
        hour_start = key[1] * hour_us
        needed = np.minimum(starts + length_us, hour_start + hour_us - slide_us) > watermark_us
        if needed.any():
            state.update((watermark_us, plates[plate[needed]].tolist(), starts[needed].tolist(), sensors[sensor[needed]].tolist()))
            next_end = max(int(starts[needed].min()) + slide_us, hour_start, (watermark_us // slide_us + 1) * slide_us)
            # A timeout fires once the watermark is past it, a window closes when the watermark reaches its end.
            state.setTimeoutTimestamp(int(next_end) // 1000 - 1)
        elif state.exists:
            state.remove()

        # Only plates that several sensors saw are copied into their windows, and only into those that close now.
        several = np.bincount(np.unique(plate * len(sensors) + sensor) // len(sensors))[plate] > 1
        windows = (place[several, None] + np.arange(slides)).ravel()
        window_ends = first + (windows % ends + 1) * slide_us
        closed = (window_ends <= watermark_us) & (window_ends // hour_us == key[1])
        if done_us is not None:
            closed &= window_ends > done_us
        found = np.unique(windows[closed] * len(sensors) + np.repeat(sensor[several], slides)[closed])
        windows, begins, sizes = np.unique(found // len(sensors), return_index=True, return_counts=True)
        windows, begins, sizes = (values[sizes > 1] for values in (windows, begins, sizes))
        if len(windows):
            names = sensors[found % len(sensors)]
            yield pd.DataFrame({
                "plate_number": plates[windows // ends], "window_end": pd.to_datetime(first + (windows % ends + 1) * slide_us, unit="us", utc=True),
                "sensors": [names[begin:begin + size].tolist() for begin, size in zip(begins, sizes, strict=True)],
            })

    return step


def plate_alerts_stream(messages: DataFrame, delay_s: int = WATERMARK_SECONDS) -> DataFrame:
    """120 s / 10 s plate alerts, emitted once per window when it closes (append mode).

    The state holds each plate's sensors per slide, not the twelve windows that each slide belongs to. Many plates share one
    state, kept by the hour, so that both a long backlog and a plate that shows up everywhere spread over many tasks.
    """
    slide_s, length_s = A.ALERT_SLIDE_SECONDS, A.ALERT_WINDOW_SECONDS
    readings = watermarked_readings(messages, delay_s).withColumn("pane", F.window("event_time", duration(slide_s)))

    def hour(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / ALERT_HOUR_SECONDS)

    # The slide's own time goes along for the watermark: a reading is late once its slide has closed.
    placed = readings.select(
        "plate_number", "pts_id", F.unix_micros("pane.start").alias("start_us"), F.window_time("pane").alias("pane_time"),
        F.pmod(F.xxhash64("plate_number"), F.lit(ALERT_PARTS)).alias("part"),
        F.sequence(hour(F.col("pane.end")), hour(shift("pane.start", length_s))).alias("hours"),
    )
    placed = placed.select("plate_number", "pts_id", "start_us", "pane_time", "part", F.explode("hours").alias("hour"))
    sets = placed.groupBy("part", "hour").applyInPandasWithState(
        _closing_sensor_sets(length_s, slide_s), ALERT_SETS, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return A.alerts_from_sets(sets)


SPEED_OUTPUT = "pts_id string, window_end timestamp, reading_count long, average_speed double"
# The watermark up to which windows are out, and the sums of the slides that later windows need.
SPEED_STATE = "done_us long, starts_us array<long>, speed_sums array<double>, reading_counts array<long>"


def _closing_speeds(length_s: int, slide_s: int):
    length_us, slide_us = length_s * 1_000_000, slide_s * 1_000_000

    def summed(starts: np.ndarray, speeds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, place = np.unique(starts, return_inverse=True)
        return starts, np.bincount(place, speeds, len(starts)), np.bincount(place, counts, len(starts)).astype("int64")

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        done_us, *stored = state.get if state.exists else (None, [], [], [])
        panes = [np.array(values, kind) for values, kind in zip(stored, ("int64", "float64", "int64"), strict=True)]
        if not state.hasTimedOut:
            for batch in batches:
                new = summed(batch["start_us"].to_numpy(), batch["speed"].to_numpy(), np.ones(len(batch)))
                panes = summed(*(np.concatenate(both) for both in zip(panes, new, strict=True)))
        starts, speeds, counts = panes
        place = (starts - starts[0]) // slide_us
        speed_sums, reading_counts = np.zeros(place[-1] + length_s // slide_s), np.zeros(place[-1] + length_s // slide_s, "int64")
        for later in range(length_s // slide_s):
            speed_sums[place + later] += speeds
            reading_counts[place + later] += counts
        ends = starts[0] + slide_us * np.arange(1, len(speed_sums) + 1)
        waiting = (reading_counts > 0) & (ends // MICROS_PER_DAY == key[1])
        if done_us is not None:
            waiting &= ends > done_us

        watermark_ms = state.getCurrentWatermarkMs()
        closed, open_ends = waiting & (ends <= watermark_ms * 1000), ends[waiting & (ends > watermark_ms * 1000)]
        if len(open_ends):
            needed = starts + length_us > watermark_ms * 1000
            state.update((watermark_ms * 1000, *(values[needed].tolist() for values in panes)))
            # A timeout fires once the watermark is past it, a window closes when the watermark reaches its end.
            state.setTimeoutTimestamp(int(open_ends[0]) // 1000 - 1)
        elif state.exists:
            state.remove()
        if closed.any():
            yield pd.DataFrame({
                "pts_id": key[0], "window_end": pd.to_datetime(ends[closed], unit="us", utc=True),
                "reading_count": reading_counts[closed], "average_speed": speed_sums[closed] / reading_counts[closed],
            })

    return step


def average_speed_stream(messages: DataFrame, delay_s: int = WATERMARK_SECONDS) -> DataFrame:
    """1800 s / 30 s average speed per sensor, emitted once per window when it closes (append mode).

    The state holds one sum per sensor and slide, not the 60 windows that each slide belongs to. A sensor's days are kept
    by themselves, so that a busy sensor spreads over many tasks.
    """
    slide_s, length_s = S.SPEED_SLIDE_SECONDS, S.SPEED_WINDOW_SECONDS
    readings = watermarked_readings(messages, delay_s).withColumn("pane", F.window("event_time", duration(slide_s)))
    days = F.sequence(epoch_day("pane.end"), epoch_day(shift("pane.start", length_s)))
    # The slide's own time goes along for the watermark: a reading is late once its slide has closed.
    placed = readings.select("pts_id", "speed", F.unix_micros("pane.start").alias("start_us"), F.window_time("pane").alias("pane_time"), days.alias("days"))
    placed = placed.select("pts_id", "speed", "start_us", "pane_time", F.explode("days").alias("epoch_day"))
    return placed.groupBy("pts_id", "epoch_day").applyInPandasWithState(
        _closing_speeds(length_s, slide_s), SPEED_OUTPUT, SPEED_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def running_totals_stream(messages: DataFrame) -> DataFrame:
    """Readings per sensor and vehicle type so far; in update mode each trigger emits the keys that changed.

    No watermark: no reading is ever dropped for lateness.
    """
    return decode_readings(messages).groupBy(*C.KEYS).agg(F.count(F.lit(1)).alias("total_count"))


EXPIRING_OUTPUT = StructType(
    [
        StructField("pts_id", StringType()),
        StructField("vehicle_type", StringType()),
        StructField("window_end", TimestampType()),
        StructField("total_count", LongType()),
    ]
)
# Total so far, end of the newest interval in it, and the counts of intervals that may still grow.
EXPIRING_STATE = StructType(
    [
        StructField("total", LongType()),
        StructField("last_end_us", LongType()),
        StructField("open_ends_us", ArrayType(LongType())),
        StructField("open_counts", ArrayType(LongType())),
    ]
)


def _expiring_step(interval_s: int, idle_timeout_s: int):
    interval_us = interval_s * 1_000_000
    timeout_us = idle_timeout_s * 1_000_000

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, last_end, ends, counts = state.get if state.exists else (0, None, [], [])
        waiting = dict(zip(ends, counts, strict=True))
        if not state.hasTimedOut:
            for batch in batches:
                for start, n in batch["interval_start_us"].value_counts().items():
                    waiting[int(start) + interval_us] = waiting.get(int(start) + interval_us, 0) + int(n)
        watermark_ms = state.getCurrentWatermarkMs()
        closed = sorted(end for end in waiting if end <= watermark_ms * 1000)
        totals = []
        for end in closed:
            if last_end is not None and end - last_end > timeout_us:
                total = 0
            total += waiting.pop(end)
            last_end = end
            totals.append(total)
        if waiting or last_end + timeout_us > watermark_ms * 1000:
            state.update((total, last_end, list(waiting), list(waiting.values())))
            due_us = min(waiting) if waiting else last_end + timeout_us
            state.setTimeoutTimestamp(max(-(-due_us // 1000), watermark_ms + 1))
        else:
            state.remove()
        if closed:
            yield pd.DataFrame(
                {
                    "pts_id": key[0],
                    "vehicle_type": key[1],
                    "window_end": pd.to_datetime(closed, unit="us", utc=True),
                    "total_count": totals,
                }
            )

    return step


def expiring_totals_stream(
    messages: DataFrame,
    idle_timeout_s: int = C.IDLE_TIMEOUT_SECONDS,
    interval_s: int = C.INTERVAL_SECONDS,
    delay_s: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Running totals per key in keyed streaming state that expires after ``idle_timeout_s`` without data.

    Readings are counted per interval; an interval is added to the total and emitted once the watermark has passed
    it, so readings may come in any order within the delay. The state goes once the watermark passes the idle limit.
    """
    r = watermarked_readings(messages, delay_s).select(
        *C.KEYS, "event_time", F.unix_micros(floor_to("event_time", interval_s)).alias("interval_start_us")
    )
    return r.groupBy(*C.KEYS).applyInPandasWithState(
        _expiring_step(interval_s, idle_timeout_s),
        EXPIRING_OUTPUT,
        EXPIRING_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def start_append(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, trigger_s: int = TRIGGER_SECONDS
) -> StreamingQuery:
    """Write a stream to Parquet in append mode (exactly once through the file sink's log)."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger_s).start(out_dir)


def start_update_log(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, trigger_s: int = TRIGGER_SECONDS
) -> StreamingQuery:
    """Write an update-mode stream as one ``batch_id=N`` folder per trigger; a replayed batch overwrites its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, trigger_s).start()


def last_emission_per_key(spark: SparkSession, log_dir: str, keys: tuple[str, ...]) -> DataFrame:
    """The final state of an update log: each key's row from the newest batch that emitted it."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("n"))
    return newest.select(*keys, *[F.col(f"n.{c}").alias(c) for c in values])


# ---- table jobs -----------------------------------------------------------------------------------------------


def pane_deltas(readings: DataFrame, table: str) -> DataFrame:
    """The mergeable partial aggregate one batch of readings contributes to a result table."""
    if table == TOTAL_TRAFFIC:
        return C.interval_counts(readings)
    if table == WINDOW_TRAFFIC:
        return readings.groupBy(*C.KEYS, floor_to("event_time", C.SLIDE_SECONDS).alias("pane_start")).agg(
            F.count(F.lit(1)).alias("total_count")
        )
    if table == PLATE_ALERTS:
        return readings.select(
            "plate_number", floor_to("event_time", A.ALERT_SLIDE_SECONDS).alias("pane_start"), "pts_id"
        ).distinct()
    if table == AVERAGE_SPEED_TRAFFIC:
        return S.speed_panes(readings)
    raise ValueError(f"unknown result table {table!r}")


def merge_deltas(deltas: DataFrame, table: str) -> DataFrame:
    """Pane deltas of many batches merged into one row per pane (the compacted form of the window state)."""
    if table == TOTAL_TRAFFIC:
        return deltas.groupBy(*C.KEYS, "window_end").agg(F.sum("total_count").alias("total_count"))
    if table == WINDOW_TRAFFIC:
        return deltas.groupBy(*C.KEYS, "pane_start").agg(F.sum("total_count").alias("total_count"))
    if table == PLATE_ALERTS:
        return deltas.select("plate_number", "pane_start", "pts_id").distinct()
    if table == AVERAGE_SPEED_TRAFFIC:
        return deltas.groupBy("pts_id", "pane_start").agg(
            F.sum("speed_sum").alias("speed_sum"), F.sum("reading_count").alias("reading_count")
        )
    raise ValueError(f"unknown result table {table!r}")


# Rows of a result table that one recomputation rewrites together. A batch recomputes every group it touched; a reader
# takes each group from the newest batch that touched it.
TABLE_GROUPS = {
    TOTAL_TRAFFIC: ("ptsid", "vehicletype", "recorddate"),
    WINDOW_TRAFFIC: ("ptsid", "vehicletype", "recorddate"),
    PLATE_ALERTS: ("platenumber", "recorddate"),
    AVERAGE_SPEED_TRAFFIC: ("ptsid", "time_stamp"),
}
# The keys, length and slide of the windows behind a table.
WINDOWS = {
    WINDOW_TRAFFIC: (C.KEYS, C.WINDOW_SECONDS, C.SLIDE_SECONDS),
    PLATE_ALERTS: (("plate_number",), A.ALERT_WINDOW_SECONDS, A.ALERT_SLIDE_SECONDS),
    AVERAGE_SPEED_TRAFFIC: (("pts_id",), S.SPEED_WINDOW_SECONDS, S.SPEED_SLIDE_SECONDS),
}


def changed_windows(state: DayStore, delta: DataFrame, table: str, last: int) -> DataFrame:
    """The rows of every table group that a batch touched, recomputed from the stored panes.

    Reads the days whose groups changed and the day before each, as windows reach back over midnight. The first batch
    touched all that is stored, so its own panes are enough.
    """
    keys, length_s, slide_s = WINDOWS[table]
    panes, touched = delta, None
    if last:
        ends = F.sequence(epoch_day(shift("pane_start", slide_s)), epoch_day(shift("pane_start", length_s)))
        touched = delta.select(*keys, F.explode(ends).alias("epoch_day")).distinct()
        days = {row["epoch_day"] for row in touched.select("epoch_day").distinct().collect()}
        # Keys may repeat here: a second distinct would keep Spark from using the same shuffle for both joins.
        panes = state.read(last, days | {day - 1 for day in days}).join(touched.select(*keys), [*keys], "left_semi")

    def windows(**aggregates: Column) -> DataFrame:
        return over_sliding_windows(panes.drop("epoch_day"), keys, length_s, slide_s, aggregates)

    def changed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("epoch_day", epoch_day("window_end")).join(touched, [*keys, "epoch_day"], "left_semi") if last else rows

    if table == AVERAGE_SPEED_TRAFFIC:
        # Each window is a group of its own, touched if this batch added to it.
        sums = windows(speed=F.sum("speed_sum"), reading_count=F.sum("reading_count"), newest=F.max("batch_id")).where(F.col("newest") == last)
        return T.average_speed_table(sums.withColumn("average_speed", F.col("speed") / F.col("reading_count")))
    if table == WINDOW_TRAFFIC:
        return T.window_traffic_table(changed(windows(total_count=F.sum("total_count"))))
    alerts = A.alerts_from_sets(windows(sensors=F.collect_set("pts_id")).withColumn("sensors", F.array_sort("sensors")))
    return T.plate_alert_table(changed(alerts))


SUMMARY_COLUMNS = ("first_end", "day_total", "restarted", "tail")
SUMMARY_TYPES = "first_end timestamp, day_total long, restarted boolean, tail long"
TOTAL_PANES = "pts_id string, vehicle_type string, window_end timestamp, total_count long"
# Where the time stands among the columns of a table's panes.
PANE_TIME = {TOTAL_TRAFFIC: 2, WINDOW_TRAFFIC: 2, PLATE_ALERTS: 1, AVERAGE_SPEED_TRAFFIC: 1}


def stored_summaries(changes: DataFrame) -> DataFrame:
    """The day summaries in a job's ``total_traffic`` rows, with the total that each row shows (``stored_total``)."""
    return changes.select(
        F.col("ptsid").alias("pts_id"), F.col("vehicletype").alias("vehicle_type"), F.col("time_stamp").alias("last_end"),
        utc_date("time_stamp").alias("day"), *SUMMARY_COLUMNS, F.col("totalcount").alias("stored_total"),
    )


def changed_totals(state: DayStore, summaries: DataFrame | None, delta: DataFrame, last: int) -> DataFrame:
    """``total_traffic`` rows that a batch changed, with the day summaries they follow from.

    Only the touched days of a key are counted again. Its other days come from ``summaries``, one stored row each, and
    get a new row only if the total carried into them changes the one they end with. The first batch has no ``summaries``
    and touched all that is stored, so its own counts are enough.
    """
    if summaries is None:
        totals = C.day_end_totals(C.day_summaries(delta))
    else:
        # No column is ever null, but only some of the joins below check that: said here, both joins of ``stored`` use one shuffle.
        touched = delta.select(*C.KEYS, "epoch_day").where("pts_id IS NOT NULL AND vehicle_type IS NOT NULL AND epoch_day IS NOT NULL").distinct()
        counts = merge_deltas(state.read(last, stored_days(delta)).join(touched, [*C.KEYS, "epoch_day"], "left_semi"), TOTAL_TRAFFIC)
        new = C.day_summaries(counts).withColumn("stored_total", F.lit(None).cast("long"))
        stored = stored_summaries(summaries).withColumn("epoch_day", F.unix_date("day")).join(touched.select(*C.KEYS), [*C.KEYS], "left_semi")
        stored = stored.join(touched, [*C.KEYS, "epoch_day"], "left_anti").drop("epoch_day")
        totals = C.day_end_totals(new.unionByName(stored)).where(~F.col("carry_out").eqNullSafe(F.col("stored_total")))
    return totals.select(
        F.col("pts_id").alias("ptsid"), F.col("vehicle_type").alias("vehicletype"), F.col("carry_out").cast("long").alias("totalcount"),
        F.col("last_end").alias("time_stamp"), F.col("day").cast("string").alias("recorddate"), *SUMMARY_COLUMNS,
    )


class TrafficTablesJob:
    """Keeps result tables current from a message stream.

    ``state_dir`` holds the stream checkpoint, the quarantine, a row of figures per batch and, for each table, the panes,
    the changes and the rows before the job started (``existing``, kept where the job produces no key). With
    ``database``, every batch also writes the days it changed into the declared tables there (see
    ``plateflow.sources.result_tables``).
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        existing: dict[str, DataFrame],
        tables: tuple[str, ...] = ALL_TABLES,
        compact_every: int = 100,
        database: str | None = None,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.state_dir = state_dir.rstrip("/")
        self.tables = tuple(tables)
        self.existing = existing
        self.database = database
        self._seeded: set[str] = set()
        self._stores: dict[tuple[str, str], DayStore] = {}

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.state_dir}/quarantine"

    @property
    def progress_dir(self) -> str:
        return f"{self.state_dir}/progress"

    def _store(self, kind: str, table: str, columns: StructType | None = None) -> DayStore:
        if (kind, table) not in self._stores:
            if columns is None:
                columns = self.existing[table].select(*TABLE_COLUMNS[table]).schema
                if table == TOTAL_TRAFFIC:
                    columns = StructType([*columns.fields, *StructType.fromDDL(SUMMARY_TYPES).fields])
            self._stores[kind, table] = DayStore(self.spark, f"{self.state_dir}/{kind}/{table}", columns)
        return self._stores[kind, table]

    def _for_each_table(self, step: Callable[[str], None]) -> None:
        """Run ``step`` for all tables at once, since each one's Spark jobs are small and need no other table's."""
        with ThreadPoolExecutor(len(self.tables)) as pool:
            # Each thread gets its own copy of the stream's job properties, so that stopping the query stops its jobs.
            for done in [pool.submit(inheritable_thread_target(self.spark)(step), table) for table in self.tables]:
                done.result()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Decode one micro-batch once, quarantine its rejects, add its panes, refresh the tables, note its figures."""
        # Only rejects are kept with their payload, most of a message's bytes.
        payload = F.when(F.col("reason").isNotNull(), F.col("msg_value")).alias("msg_value")
        classified = classify_messages(spread_evenly(self.spark, batch, MESSAGE_PLACE)).select(*DECODED_COLUMNS, "reason", payload).persist()
        deltas: dict[str, DataFrame] = {}

        def add_panes(table: str) -> None:
            delta = pane_deltas(accepted(classified), table)
            store = self._store("panes", table, delta.schema)
            deltas[table] = store.add(delta.withColumn("epoch_day", epoch_day(delta.columns[PANE_TIME[table]])), batch_id)

        try:
            rejected(classified).write.mode("overwrite").parquet(f"{self.quarantine_dir}/batch_id={batch_id}")
            self._for_each_table(add_panes)
            figures = classified.agg(*Q.batch_figures()).withColumn("query_name", F.lit(",".join(self.tables))).toArrow()
        finally:
            classified.unpersist()
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self._for_each_table(lambda table: self.compact(table, batch_id - 1))
        self._for_each_table(lambda table: self.publish(table, batch_id, deltas[table]))
        done = self.spark.createDataFrame(figures).withColumn("committed_at", F.current_timestamp())
        done.write.mode("overwrite").parquet(f"{self.progress_dir}/batch_id={batch_id}")

    def compact(self, table: str, last: int) -> None:
        """Merge the panes and the changes of the days touched since the last time, up to batch ``last``."""

        def combined(panes: DataFrame) -> DataFrame:
            merged = merge_deltas(panes, table)
            time = merged.columns[PANE_TIME[table]]
            return merged.withColumn("epoch_day", epoch_day(time)).hint("rebalance", "epoch_day").sortWithinPartitions("epoch_day", time)

        self._store("panes", table).merge(last, combined)
        self._store("changes", table).merge(last, lambda changes: newest_rows(changes, table).drop("batch_id"))

    def seed(self, table: str) -> DataFrame:
        """The table as it was when the job took it over, written once so that restarts see the same rows."""
        path, rows = f"{self.state_dir}/seed/{table}", self.existing[table].select(*TABLE_COLUMNS[table])
        if table not in self._seeded and not path_exists(self.spark, path):
            rows.write.mode("overwrite").parquet(path)
        self._seeded.add(table)
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self, table: str, batch_id: int, delta: DataFrame) -> None:
        """Recompute the table groups this batch touched, write them as its changes and bring declared tables up to date."""
        self.seed(table)
        panes, changes = self._store("panes", table), self._store("changes", table)
        if table == TOTAL_TRAFFIC:
            earlier = newest_rows(changes.read(batch_id - 1), table) if batch_id else None
            rows = changed_totals(panes, earlier, delta, batch_id)
        else:
            rows = changed_windows(panes, delta, table, batch_id).select(*TABLE_COLUMNS[table])
        changed = changes.add(rows.withColumn("epoch_day", epoch_day("time_stamp")), batch_id)
        if self.database:
            days = [row["recorddate"] for row in changed.select("recorddate").distinct().collect()]
            self.table(table, batch_id).where(F.col("recorddate").isin(days)).write.insertInto(f"{self.database}.{table}", overwrite=True)

    def start(self, messages: DataFrame, available_now: bool = False, trigger_s: int = TRIGGER_SECONDS) -> StreamingQuery:
        writer = (
            messages.writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(lambda df, batch_id: self.process_batch(df, batch_id))
        )
        return _trigger(writer, available_now, trigger_s).start()

    def run_available(self, messages: DataFrame) -> None:
        """Process everything available now, then stop."""
        query = self.start(messages, available_now=True)
        query.awaitTermination()

    def audit_totals(self) -> DataFrame:
        """Each live running total as a restart would go on from it (``state_total``) and as last written.

        A total is live if the key's newest interval ends at most the idle timeout before the newest of all
        (``last_seen``). The state's total is counted again from the stored panes of the last two days and the summaries of
        earlier ones; nothing is written. Null where the state or the table has no such key.
        """
        last = self.last_batch()
        written = stored_summaries(newest_rows(self._store("changes", TOTAL_TRAFFIC).read(last), TOTAL_TRAFFIC))
        panes = self._store("panes", TOTAL_TRAFFIC, StructType.fromDDL(TOTAL_PANES)).read(last)
        newest = panes.agg(F.max("window_end")).union(written.agg(F.max("last_end"))).toDF("end").agg(F.max("end").alias("end")).select(
            "end", (epoch_day("end") - 1).alias("first_day")
        ).first()
        first_day = newest["first_day"] or 0
        counted = C.day_summaries(merge_deltas(panes.where(F.col("epoch_day") >= first_day), TOTAL_TRAFFIC))
        earlier = written.where(F.unix_date("day") < first_day).drop("stored_total")

        def latest(days: DataFrame, total: str, name: str) -> DataFrame:
            return days.groupBy(*C.KEYS).agg(F.max(F.struct("last_end", F.col(total).alias(name))).alias(name))

        state = latest(C.day_end_totals(counted.unionByName(earlier)).where(F.unix_date("day") >= first_day), "carry_out", "state_total")
        found = state.join(latest(written, "stored_total", "written_total"), list(C.KEYS), "full")
        totals = [F.col(f"{name}.{name}").cast("long").alias(name) for name in ("state_total", "written_total")]
        seen = F.greatest("state_total.last_end", "written_total.last_end").alias("last_seen")
        audited = found.select(F.col("pts_id").alias("ptsid"), F.col("vehicle_type").alias("vehicletype"), seen, *totals)
        audited = audited.withColumn("differs", ~F.col("state_total").eqNullSafe(F.col("written_total")))
        return audited.where(F.col("last_seen") >= shift(F.lit(newest["end"]), -C.IDLE_TIMEOUT_SECONDS))

    def lag_report(self) -> DataFrame:
        """Rows, rejects, watermark and lag of every finished batch, as ``stream_lag_report`` has them for a progress log."""
        return Q.watermark_lag(self.progress())

    def last_batch(self) -> int | None:
        """The newest finished batch."""
        return self.progress().agg(F.max("batch_id")).first()[0] if path_exists(self.spark, self.progress_dir) else None

    def progress(self) -> DataFrame:
        """The figures of every finished batch."""
        return self.spark.read.parquet(self.progress_dir).withColumn("batch_id", F.col("batch_id").cast("long"))

    def table(self, table: str, last: int | None = None) -> DataFrame:
        """The table as a reader sees it after batch ``last`` (default: the newest finished one): the job's current rows
        upserted over the rows it took over."""
        if last is None:
            last = self.last_batch()
            if last is None:
                return self.existing[table].select(*TABLE_COLUMNS[table])
        current = newest_rows(self._store("changes", table).read(last), table).select(*TABLE_COLUMNS[table])
        return upsert_by_key(self.seed(table), current, TABLE_KEYS[table])


def newest_rows(changes: DataFrame, table: str) -> DataFrame:
    """Each group's rows from the newest batch that recomputed it.

    A group lies within one day, and only days that several batches wrote are searched for older rows.
    """
    batches = changes.groupBy("epoch_day").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    rewritten = F.col("epoch_day").isin([row["epoch_day"] for row in batches.where("first < last").collect()])
    groups, again = list(TABLE_GROUPS[table]), changes.where(rewritten)
    newest = again.groupBy(*groups).agg(F.max("batch_id").alias("batch_id"))
    return changes.where(~rewritten).unionByName(again.join(newest, [*groups, "batch_id"], "left_semi").select(*changes.columns))
