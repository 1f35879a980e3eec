"""What readers of the keyed result tables see.

The streaming analyses write one row per emission into tables keyed like Cassandra tables, so the
newest write per primary key wins. These functions compute that final state directly: "newest per key" is an
ordinary aggregate (``max_by`` the time), which combines partially before the shuffle, unlike a ``row_number`` window that
would sort every row of a key in one task. Numbers and times are aggregated by hash; a ``max`` over a struct would sort
all rows first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.time import utc_date_text, utc_instant

# Columns of the four result tables.
TOTAL_TRAFFIC_COLUMNS = ("ptsid", "vehicletype", "totalcount", "time_stamp", "recorddate")
WINDOW_TRAFFIC_COLUMNS = TOTAL_TRAFFIC_COLUMNS
PLATE_ALERT_COLUMNS = ("platenumber", "duplicates", "totalcount", "time_stamp", "recorddate")
AVERAGE_SPEED_COLUMNS = ("ptsid", "averagespeed", "time_stamp", "recorddate")

# Primary keys of the four result tables.
TOTAL_TRAFFIC_KEY = ("ptsid", "recorddate", "vehicletype")
WINDOW_TRAFFIC_KEY = TOTAL_TRAFFIC_KEY
PLATE_ALERT_KEY = ("platenumber", "recorddate", "duplicates")
AVERAGE_SPEED_KEY = ("ptsid", "time_stamp")

# How result rows render as JSON: the field names and time format the result rows declare.
RESULT_JSON_FIELDS = {
    "ptsid": "ptsId",
    "vehicletype": "vehicleType",
    "totalcount": "totalCount",
    "time_stamp": "timeStamp",
    "recorddate": "recordDate",
}
RESULT_JSON_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RESULT_JSON_ZONE = "-07:00"


def _until(df: DataFrame, time_col: str, as_of) -> DataFrame:
    return df if as_of is None else df.where(F.col(time_col) <= utc_instant(as_of))


def _newest_count_per_day(counts: DataFrame) -> DataFrame:
    newest = counts.groupBy(
        F.col("pts_id").alias("ptsid"),
        utc_date_text("window_end").alias("recorddate"),
        F.col("vehicle_type").alias("vehicletype"),
    ).agg(F.max_by("total_count", "window_end").alias("totalcount"), F.max("window_end").alias("time_stamp"))
    return newest.select(*TOTAL_TRAFFIC_COLUMNS)


def total_traffic_table(expiring_totals: DataFrame, as_of=None) -> DataFrame:
    """The last running total of each sensor, vehicle type and UTC day (not a daily count).

    ``as_of`` shows the table as it stood then: later intervals are dropped before picking the newest.
    """
    return _newest_count_per_day(_until(expiring_totals, "window_end", as_of))


def window_traffic_table(window_counts: DataFrame, as_of=None) -> DataFrame:
    """The last non-empty window count of each sensor, vehicle type and UTC day; it never shows 0."""
    return _newest_count_per_day(_until(window_counts, "window_end", as_of))


def plate_alert_table(alerts: DataFrame, as_of=None) -> DataFrame:
    """One row per plate, UTC day and exact sensor list, stamped with the latest window that raised it."""
    newest = _until(alerts, "window_end", as_of).groupBy(
        F.col("plate_number").alias("platenumber"),
        utc_date_text("window_end").alias("recorddate"),
        "duplicates",
    ).agg(F.max("window_end").alias("time_stamp"), F.max("totalcount").alias("totalcount"))
    return newest.select(*PLATE_ALERT_COLUMNS)


def average_speed_table(averages: DataFrame) -> DataFrame:
    """The average-speed history as written: one row per sensor and window end."""
    return averages.select(
        F.col("pts_id").alias("ptsid"),
        F.col("average_speed").alias("averagespeed"),
        F.col("window_end").alias("time_stamp"),
        utc_date_text("window_end").alias("recorddate"),
    )


def speed_history(table: DataFrame, sensor: str) -> DataFrame:
    """One sensor's average-speed rows, newest first, with their 1-based ``rank``.

    The ranking is global over one sensor's rows, at most one per 30 s slide.
    """
    rows = table.where(F.col("ptsid") == F.lit(sensor))
    order = Window.orderBy(F.col("time_stamp").desc_nulls_last())
    return rows.select(
        "ptsid", "time_stamp", "averagespeed", "recorddate", F.row_number().over(order).cast("int").alias("rank")
    )


def latest_average_speed(table: DataFrame, sensor: str | None = None) -> DataFrame:
    """Each sensor's newest average speed (only ``sensor``'s when given)."""
    rows = table if sensor is None else table.where(F.col("ptsid") == F.lit(sensor))
    return rows.where(F.col("time_stamp").isNotNull()).groupBy("ptsid").agg(
        F.max_by("averagespeed", "time_stamp").alias("averagespeed"), F.max("time_stamp").alias("time_stamp"),
        F.max_by("recorddate", "time_stamp").alias("recorddate"),
    )


def results_as_json(table: DataFrame) -> DataFrame:
    """Result rows with their JSON document: declared field names, times as UTC-07:00 text."""
    doc = F.to_json(
        F.struct(*[F.col(c).alias(name) for c, name in RESULT_JSON_FIELDS.items()]),
        {"timestampFormat": RESULT_JSON_TIME_FORMAT, "timeZone": RESULT_JSON_ZONE},
    )
    return table.select("ptsid", "recorddate", "vehicletype", doc.alias("json"))


def upsert_by_key(existing: DataFrame, produced: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keyed upsert: every produced row replaces the existing row with its key; other existing rows stay.

    The replaced keys are looked up first, among the produced rows in the range of the existing keys, so that neither
    memory nor the shuffle holds the keys of all produced rows. ``produced`` is read twice.
    """
    cols = list(produced.columns)
    # Each key column's range in the existing rows, one row in all.
    ends = existing.agg(*(end(c).alias(f"{name}_{c}") for c in key for name, end in (("least", F.min), ("most", F.max))))
    within = reduce(lambda a, b: a & b, (F.col(c).between(F.col(f"least_{c}"), F.col(f"most_{c}")) for c in key))
    near = produced.select(*key).join(F.broadcast(ends), within).select(*key)
    replaced = near.join(existing.select(*key), list(key), "left_semi")
    kept = existing.select(*cols).join(replaced, list(key), "left_anti")
    return kept.unionByName(produced.select(*cols)).select(*cols)


def sensor_status(total_traffic: DataFrame, window_traffic: DataFrame, plate_alerts: DataFrame, average_speed: DataFrame) -> DataFrame:
    """Each sensor's current state from the four result tables; a figure is null where a table has nothing for it.

    Per sensor of ``total_traffic``: its newest ``recorddate``, the sum of its vehicle types' newest totals, the vehicles
    in its newest window, its newest average speed, and the plate alerts of that day that name it.
    """
    totals = total_traffic.groupBy("ptsid", "vehicletype").agg(
        F.max("recorddate").alias("recorddate"), F.max_by("totalcount", "recorddate").alias("total")
    ).groupBy("ptsid").agg(F.max("recorddate").alias("recorddate"), F.sum("total").alias("total_count"))
    windows = window_traffic.where("time_stamp IS NOT NULL").groupBy("ptsid", "time_stamp").agg(F.sum("totalcount").alias("total"))
    windows = windows.groupBy("ptsid").agg(F.max_by("total", "time_stamp").alias("window_count"))
    speeds = latest_average_speed(average_speed).select("ptsid", F.col("averagespeed").alias("average_speed"))
    sensors = F.explode(F.array_distinct(F.split("duplicates", ","))).alias("ptsid")
    alerts = plate_alerts.select(sensors, "recorddate").groupBy("ptsid", "recorddate").agg(F.count(F.lit(1)).alias("alerts"))
    board = totals.join(windows, "ptsid", "left").join(speeds, "ptsid", "left").join(alerts, ["ptsid", "recorddate"], "left")
    return board.select(
        "ptsid", "recorddate", "total_count", "window_count", "average_speed", F.coalesce("alerts", F.lit(0)).alias("alerts")
    )
