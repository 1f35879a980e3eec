"""The sighting topic as a Structured Streaming source.

On a cluster the topic is read from Kafka. Offline, or to replay a landed copy of the topic, the same envelope is
read from Parquet files as they appear in a folder; each new file is one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

# The sighting topic of the roadside sensors.
TOPIC = "plate-sightings"

# A message as the topic delivers it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("arrival_time", TimestampType()),
    ]
)


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC, starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` on Kafka; columns renamed to the envelope's."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_time"),
    )


def file_message_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Envelope rows from Parquet deliveries in ``folder`` (searched recursively), oldest files first."""
    reader = (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_message_stream(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Every message of ``topic`` with its value, place and arrival time; the producer key is dropped."""
    return messages.where(F.col("topic") == F.lit(topic)).select(
        "msg_value", "topic", "topic_partition", "msg_offset", "arrival_time"
    )
