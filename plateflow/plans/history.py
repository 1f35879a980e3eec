"""Backfills from the landed ``sighting_history`` and landing of decoded readings.

A backfill recomputes a result table from history with the same rules the streams use, then upserts it into the
existing table: each produced key replaces the existing row, other rows stay. Running it twice gives the same
table. Results are written as a new snapshot of a ``KeyedTable`` (by default in a fresh folder under
``spark.checkpoint.dir``) and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.time import utc_date, utc_date_text, utc_instant
from plateflow.operators import alerts as A
from plateflow.operators import counts as C
from plateflow.operators import plates as P
from plateflow.operators import quality as Q
from plateflow.operators import speed as S
from plateflow.operators import tables as T
from plateflow.plans.analyses import history_readings
from plateflow.sources.decode import classify_messages
from plateflow.sources.sinks import KeyedTable, land_readings, materialize, new_run_dir, path_exists, recover_quarantined, replace_days, staged
from plateflow.sources.tables import (
    AVERAGE_SPEED_TRAFFIC,
    PLATE_ALERTS,
    TOTAL_TRAFFIC,
    WINDOW_TRAFFIC,
    read_history,
    read_messages,
    read_table,
)

# Default end of the retention period of plates.
DEFAULT_RETENTION_CUTOFF = "2026-04-27 00:00:00"


def _backfill(
    spark: SparkSession, base_dir: str, table: str, key: tuple[str, ...], produced: DataFrame, target: str | None
) -> DataFrame:
    store = KeyedTable(spark, target or new_run_dir(spark, f"backfill_{table}"), key)
    store.seed(read_table(spark, base_dir, table).select(*produced.columns))
    # Written first, as the upsert reads it twice.
    return store.upsert(staged(spark, produced, f"backfill_{table}_rows"))


def history_backfill_totals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Backfill ``total_traffic``: running totals with the idle restart, newest interval per day."""
    counts = materialize(spark, C.interval_counts(history_readings(spark, base_dir)))
    produced = T.total_traffic_table(C.totals_with_idle_restart(counts))
    return _backfill(spark, base_dir, TOTAL_TRAFFIC, T.TOTAL_TRAFFIC_KEY, produced, target)


def history_backfill_window_traffic(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Backfill ``window_traffic``: the newest non-empty 30 s window per sensor, type and day."""
    produced = T.window_traffic_table(C.window_counts(history_readings(spark, base_dir)))
    return _backfill(spark, base_dir, WINDOW_TRAFFIC, T.WINDOW_TRAFFIC_KEY, produced, target)


def history_backfill_plate_alerts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Backfill ``plate_alerts``; old rows with other keys (such as unsorted lists) stay as they are."""
    panes = materialize(spark, A.plate_panes(history_readings(spark, base_dir)))
    produced = T.plate_alert_table(A.plate_alerts(panes, time_col="pane_start"))
    return _backfill(spark, base_dir, PLATE_ALERTS, T.PLATE_ALERT_KEY, produced, target)


def history_backfill_average_speed(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Backfill ``average_speed_traffic`` with 1800 s / 30 s sliding averages (a null speed counts as 0.0)."""
    produced = T.average_speed_table(S.average_speed(history_readings(spark, base_dir)))
    return _backfill(spark, base_dir, AVERAGE_SPEED_TRAFFIC, T.AVERAGE_SPEED_KEY, produced, target)


def land_decoded_readings(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Land decoded readings by event day and rejected payloads in a quarantine table; reruns add nothing."""
    root = target or new_run_dir(spark, "landed_readings")
    classified = classify_messages(read_messages(spark, base_dir))
    return land_readings(spark, classified, f"{root}/readings", f"{root}/quarantine")


def recover_rejected_readings(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Win back usable readings of rejected payloads, such as those of sensors whose firmware adds a field.

    Messages that are not in the tables under ``target`` yet are landed first. Recovered payloads then move from the
    quarantine to the readings there, so the quarantine holds only those still rejected; another run changes neither.
    Returns the readings that this run recovered.
    """
    root = target or new_run_dir(spark, "landed_readings")
    land_decoded_readings(spark, base_dir, root)
    return recover_quarantined(spark, f"{root}/readings", f"{root}/quarantine")


def clean_sightings(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write one table of true sightings for later analyses and return it as read back.

    Recovered readings are included, producer retries count once, and types and plates are spelt uniformly.
    ``target`` must not exist yet.
    """
    path = target or new_run_dir(spark, "clean_sightings")
    sightings = Q.clean_sightings(classify_messages(read_messages(spark, base_dir), lenient=True))
    sightings.write.parquet(path)
    return spark.read.schema(sightings.schema).parquet(path)


def expire_old_plates(
    spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_RETENTION_CUTOFF, target: str | None = None
) -> DataFrame:
    """Make plates seen before ``cutoff`` (a UTC midnight) unrecognisable and forget the alerts of earlier days.

    ``target`` holds the history by event day and the plate alerts by ``recorddate``; the first run makes both from the
    directory's tables, later ones rewrite only days with plates that have expired since. Returns the history.
    """
    root, end = target or new_run_dir(spark, "retained_plates"), utc_instant(cutoff)
    history_path, alerts_path = f"{root}/sighting_history", f"{root}/plate_alerts"
    if path_exists(spark, history_path):
        stored = spark.read.parquet(history_path)
        due = stored.where(~F.col("expired") & (F.col("event_time") < end))
        days = [row[0] for row in due.select("event_date").distinct().collect()]
        if days:
            replace_days(spark, P.expired_plates(stored.where(F.col("event_date").isin(days)), end), history_path, "event_date", days)
    else:
        history = read_history(spark, base_dir)
        # A history that an earlier run returned says which plates are pseudonyms.
        expired = F.col("expired") if "expired" in history.columns else F.lit(False)
        dated = history.withColumns({"expired": expired, "event_date": utc_date("event_time")})
        P.expired_plates(dated, end).hint("rebalance", "event_date").write.partitionBy("event_date").parquet(history_path)

    old = F.col("recorddate") < utc_date_text(end)
    if path_exists(spark, alerts_path):
        alerts = spark.read.schema(read_table(spark, base_dir, PLATE_ALERTS).schema).parquet(alerts_path)
        days = [row[0] for row in alerts.where(old).select("recorddate").distinct().collect()]
        if days:
            replace_days(spark, alerts.limit(0), alerts_path, "recorddate", days)
    else:
        read_table(spark, base_dir, PLATE_ALERTS).where(~old).write.partitionBy("recorddate").parquet(alerts_path)
    return spark.read.parquet(history_path).drop("event_date")
