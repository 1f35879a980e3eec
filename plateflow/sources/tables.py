"""Reading the traffic tables.

A *table directory* holds one Parquet dataset per table, named ``<table>.parquet``. The functions here only build
lazy scans; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a table directory that plateflow reads or keeps current.
MESSAGES = "plate_messages"
HISTORY = "sighting_history"
OFFSET_COMMITS = "offset_commits"
TOTAL_TRAFFIC = "total_traffic"
WINDOW_TRAFFIC = "window_traffic"
PLATE_ALERTS = "plate_alerts"
AVERAGE_SPEED_TRAFFIC = "average_speed_traffic"
SENSOR_POSITIONS = "sensor_positions"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A batch scan of one table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_over_cores(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` round-robin repartitioned over the cluster's cores when its scan has fewer splits than that.

    A topic copy landed as a few large unsplittable files would otherwise be decoded by a few tasks while the
    rest of the cluster waits. A topic stored as many files already has enough splits and is left alone.
    """
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def spread_evenly(spark: SparkSession, df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``df`` dealt out by the columns ``by`` over as many tasks as its scan has splits, and at least one per core.

    A split without the start of a row group reads nothing, so a large file with a single row group would otherwise be held
    by one task.
    """
    return df.repartition(max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()), *by)


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw message topic as a batch table: key, value, topic, partition, offset and arrival time."""
    return spread_over_cores(spark, read_table(spark, base_dir, MESSAGES))


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings landed earlier by another loader, with exact repeats from loads that ran twice."""
    return read_table(spark, base_dir, HISTORY)
