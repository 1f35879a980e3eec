"""Streaming jobs over a table directory's copy of the topic.

The ``plate_messages`` table of a table directory is replayed as a file stream (one delivery) and processed to the
end with an ``availableNow`` trigger; on a cluster the same jobs take ``kafka_message_stream`` and a 5 s
processing-time trigger. Stream state and outputs go to a fresh folder under ``spark.checkpoint.dir``. Each job
returns its final output as a batch DataFrame read back from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import alerts as A
from plateflow.operators import counts as C
from plateflow.operators import tables as T
from plateflow.sources.decode import decode_readings
from plateflow.sources.result_tables import create_result_tables
from plateflow.sources.sinks import materialize, new_run_dir
from plateflow.sources.tables import MESSAGES, read_table
from plateflow.streaming import jobs as J
from plateflow.streaming.source import file_message_stream, kafka_message_stream, read_message_stream


def topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table directory's message topic as a stream, stored as one Parquet file or as a folder of part files."""
    # A pattern that fits just this name: a plain path would have to be a folder.
    return file_message_stream(spark, f"{base_dir.rstrip('/')}/{MESSAGES}.parque[t]")


def _append_run(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    run = new_run_dir(spark, name)
    J.start_append(stream, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def message_stream_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message of the topic from the earliest offset, key dropped, nothing filtered or decoded."""
    return _append_run(spark, "read_message_stream", read_message_stream(topic_stream(spark, base_dir)))


def window_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append_run(spark, "window_counts_stream", J.window_counts_stream(topic_stream(spark, base_dir)))


def plate_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append_run(spark, "plate_alerts_stream", J.plate_alerts_stream(topic_stream(spark, base_dir)))


def average_speed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append_run(spark, "average_speed_stream", J.average_speed_stream(topic_stream(spark, base_dir)))


def expiring_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append_run(spark, "expiring_totals_stream", J.expiring_totals_stream(topic_stream(spark, base_dir)))


def running_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running total per key: the last total the update-mode stream emitted for it."""
    run = new_run_dir(spark, "running_totals_stream")
    stream = J.running_totals_stream(topic_stream(spark, base_dir))
    J.start_update_log(stream, f"{run}/updates", f"{run}/checkpoint").awaitTermination()
    return J.last_emission_per_key(spark, f"{run}/updates", C.KEYS)


def tables_job(spark: SparkSession, base_dir: str, tables: tuple[str, ...], name: str) -> J.TrafficTablesJob:
    """A table job over the directory's topic, seeded with the directory's existing result tables."""
    existing = {t: read_table(spark, base_dir, t) for t in tables}
    job = J.TrafficTablesJob(spark, new_run_dir(spark, name), existing, tables)
    job.run_available(topic_stream(spark, base_dir))
    return job


def total_traffic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables_job(spark, base_dir, (J.TOTAL_TRAFFIC,), "total_traffic_job").table(J.TOTAL_TRAFFIC)


def window_traffic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables_job(spark, base_dir, (J.WINDOW_TRAFFIC,), "window_traffic_job").table(J.WINDOW_TRAFFIC)


def plate_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables_job(spark, base_dir, (J.PLATE_ALERTS,), "plate_alert_job").table(J.PLATE_ALERTS)


def average_speed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables_job(spark, base_dir, (J.AVERAGE_SPEED_TRAFFIC,), "average_speed_job").table(J.AVERAGE_SPEED_TRAFFIC)


def declared_tables_job(spark: SparkSession, base_dir: str, state_dir: str, database: str) -> J.TrafficTablesJob:
    """A job over all four analyses that writes into the tables declared in ``database``.

    Tables that are not there yet are created under ``state_dir`` and start with the directory's rows.
    """
    absent = [t for t in J.ALL_TABLES if not spark.catalog.tableExists(f"{database}.{t}")]
    create_result_tables(spark, f"{state_dir}/tables", database)
    for t in absent:
        read_table(spark, base_dir, t).select(*J.TABLE_COLUMNS[t]).write.insertInto(f"{database}.{t}")
    return J.TrafficTablesJob(spark, state_dir, {t: spark.table(f"{database}.{t}") for t in J.ALL_TABLES}, database=database)


def sensor_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's current state, read from the declared tables once the stream has brought them up to date."""
    run = new_run_dir(spark, "sensor_status_board")
    database = f"traffic_{run.rpartition('/')[2]}"
    declared_tables_job(spark, base_dir, run, database).run_available(topic_stream(spark, base_dir))
    return T.sensor_status(*(spark.table(f"{database}.{t}") for t in J.ALL_TABLES))


def reported_plate_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live readings of plates that earlier alerts reported, so that a suspected clone can be stopped where it appears."""
    times, sensors = (materialize(spark, t) for t in A.reported_plates(read_table(spark, base_dir, J.PLATE_ALERTS)))
    found = A.sightings_of_reported_plates(decode_readings(topic_stream(spark, base_dir)), times, sensors)
    return _append_run(spark, "reported_plate_watch", found)


def running_state_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live running totals in the stopped stream's state beside those it last wrote."""
    return tables_job(spark, base_dir, (J.TOTAL_TRAFFIC,), "running_state_audit").audit_totals()


def keep_tables_current(spark: SparkSession, base_dir: str, servers: str, state_dir: str, database: str = "traffic") -> None:
    """Read the live topic from Kafka every 5 s and keep the result tables in ``database`` current until stopped.

    ``state_dir`` holds the offsets and state; a restart with the same folder resumes there.
    """
    job = declared_tables_job(spark, base_dir, state_dir, database)
    job.start(kafka_message_stream(spark, servers)).awaitTermination()


def traffic_stream_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four analyses fed from one decoded stream; returns each table's name and row count."""
    job = tables_job(spark, base_dir, J.ALL_TABLES, "traffic_stream_all")
    counts = [job.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows") for t in J.ALL_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
