"""Writing results: keyed tables kept as numbered snapshots, and replay-safe landing of readings.

There is no transactional table format on the classpath, so a keyed table is a folder of snapshots
``version=N``: each write produces a whole new snapshot from the previous state and never rewrites the folder it
reads from. Readers take the highest version. A retried write of the same version replaces that snapshot only,
so retries are harmless.

Where results go by default: a folder under the session's ``spark.checkpoint.dir``, the shared folder the cluster
names for lineage cuts and stream state.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.time import utc_date
from plateflow.operators.tables import upsert_by_key
from plateflow.sources.decode import DECODED_COLUMNS, MESSAGE_PLACE, accepted, recovered_readings, rejected


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, a folder that the driver and all executors share.

    Where it is unset, a session on one machine gets a temporary folder; on a cluster that is an error, since each
    executor would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stream state and job results")
        root = tempfile.mkdtemp(prefix="plateflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/plateflow/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder when it has one, so that several branches of a
    plan read it instead of each recomputing it (and its lineage is cut). Without a checkpoint folder ``df`` is
    returned unchanged. Use it for pre-aggregated frames or a few columns, not for whole readings.
    """
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class KeyedTable:
    """A Parquet table with a primary key, stored as snapshots ``<path>/version=N``."""

    def __init__(self, spark: SparkSession, path: str, key: tuple[str, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = tuple(key)

    def latest_version(self) -> int | None:
        if not path_exists(self.spark, self.path):
            return None
        # From the folder names, since a snapshot may have no rows.
        files = self.spark.read.parquet(self.path).inputFiles()
        return max(int(re.search(r"/version=(\d+)/", file)[1]) for file in files)

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def read(self) -> DataFrame:
        """The newest snapshot."""
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no snapshot in {self.path}")
        return self.read_version(version)

    def write_version(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        return self.read_version(version)

    def seed(self, existing: DataFrame) -> DataFrame:
        """Snapshot 0: the table as it was before this store took it over (kept if already written)."""
        if path_exists(self.spark, f"{self.path}/version=0"):
            return self.read_version(0)
        return self.write_version(existing, 0)

    def upsert(self, produced: DataFrame, version: int | None = None, base_version: int | None = None) -> DataFrame:
        """Write ``produced`` over snapshot ``base_version`` (default: the newest) as a new snapshot."""
        latest = self.latest_version()
        base = latest if base_version is None else base_version
        current = self.read_version(base)
        target = (latest + 1) if version is None else version
        return self.write_version(upsert_by_key(current, produced, self.key), target)


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for results that several later writes take rows from."""
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, part: str) -> None:
    """Append the messages of ``rows`` that the table at ``path`` does not hold yet, partitioned by the day in ``part``.

    Rows are compared by message place and day, so dynamic partition pruning limits the lookup to the days being
    written. They are brought together by day before they are written, large days over several tasks, so that a task
    does not leave a small file in every day.
    """
    rows = rows.dropDuplicates(list(MESSAGE_PLACE))
    if path_exists(spark, path):
        landed = spark.read.schema(rows.schema).parquet(path).select(*MESSAGE_PLACE, part)
        rows = rows.join(landed, on=[*MESSAGE_PLACE, part], how="left_anti")
    rows.hint("rebalance", part).write.mode("append").partitionBy(part).parquet(path)


def _dated_readings(readings: DataFrame) -> DataFrame:
    return readings.select(*DECODED_COLUMNS, utc_date("event_time").alias("event_date"))


def land_readings(
    spark: SparkSession, classified: DataFrame, readings_path: str, quarantine_path: str
) -> DataFrame:
    """Append decoded readings (partitioned by UTC ``event_date``) and rejected payloads (by ``arrival_date``).

    Messages already landed are skipped, so a rerun or a replayed stream leaves every message once; a payload whose
    reading was recovered meanwhile does not go back into the quarantine. Payloads are parsed once for both tables.
    Returns the readings table as written.
    """
    payload = F.when(F.col("reason").isNotNull(), F.col("msg_value")).alias("msg_value")
    messages = staged(spark, classified.select(*DECODED_COLUMNS, "reason", payload), "classified-messages")
    readings = _dated_readings(accepted(messages))
    _append_new(spark, readings, readings_path, "event_date")
    landed = spark.read.schema(readings.schema).parquet(readings_path)

    rejects = rejected(messages)
    recovered = _dated_readings(recovered_readings(rejects)).join(landed, [*MESSAGE_PLACE, "event_date"], "left_semi")
    rejects = rejects.join(recovered.select(*MESSAGE_PLACE), list(MESSAGE_PLACE), "left_anti")
    _append_new(spark, rejects.withColumn("arrival_date", utc_date("arrival_time")), quarantine_path, "arrival_date")
    return landed


def replace_days(spark: SparkSession, rows: DataFrame, path: str, part: str, days: list) -> None:
    """Replace ``days`` of the table at ``path``, partitioned by ``part``, with ``rows``, which may come from it.

    All of ``rows`` must be in ``days``; a day without rows becomes empty, and other days are not touched.
    """
    rows = staged(spark, rows, "replaced-days")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
    # A day without rows is not part of that write.
    for day in set(days) - {row[0] for row in rows.select(part).distinct().collect()}:
        rows.drop(part).limit(0).write.mode("overwrite").parquet(f"{path}/{part}={day}")


def recover_quarantined(spark: SparkSession, readings_path: str, quarantine_path: str) -> DataFrame:
    """Move every payload that lenient decoding can read from the quarantine to the readings, both from
    ``land_readings``; returns the moved readings with the ``reason`` they were refused for.

    Readings are added before the quarantine lets go of them, so a run that failed half-way can be repeated and no
    message is lost or doubled. Only the arrival days of recovered payloads are rewritten.
    """
    stored = spark.read.parquet(quarantine_path) if path_exists(spark, quarantine_path) else None
    if stored is None:
        return spark.createDataFrame([], spark.read.parquet(readings_path).drop("event_date").schema.add("reason", "string"))
    recovered = staged(spark, recovered_readings(stored), "recovered-readings")
    _append_new(spark, _dated_readings(recovered), readings_path, "event_date")

    days = [row[0] for row in recovered.select(utc_date("arrival_time")).distinct().collect()]
    left = stored.where(F.col("arrival_date").isin(days)).join(recovered, list(MESSAGE_PLACE), "left_anti")
    replace_days(spark, left, quarantine_path, "arrival_date", days)
    return recovered
