"""Data-quality and stream-health reports over the message topic, the readings and the offset log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.joins import broadcast_if_small
from plateflow.functions.time import floor_to, seconds_between, shift, utc_date
from plateflow.sources.decode import READING_COLUMNS

# Unicode White_Space as a regular expression.
WHITE_SPACE = r"\p{IsWhite_Space}"
WATERMARK_DELAY_SECONDS = 10
OUTAGE_SECONDS = 3600


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Rejected messages per UTC arrival day and reason, and their share of all messages that arrived that day.

    One aggregate over all messages (reason null for accepted ones), then a window over the small per-day result.
    """
    per_reason = classified.groupBy(utc_date("arrival_time").alias("arrival_date"), "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    day_total = F.sum("rejected").over(Window.partitionBy("arrival_date"))
    return per_reason.select(
        "arrival_date", "reason", "rejected", (F.col("rejected") / day_total).alias("share")
    ).where(F.col("reason").isNotNull())


def payload_digest() -> Column:
    """The message value's SHA-256 digest, in binary."""
    return F.unhex(F.sha2("msg_value", 256)).alias("payload_digest")


def uniform_plate(plate: str) -> Column:
    """A plate without white space and in upper case."""
    return F.upper(F.regexp_replace(plate, WHITE_SPACE, ""))


def clean_sightings(classified: DataFrame) -> DataFrame:
    """One row per true sighting, from classified messages that still have ``msg_key`` and ``msg_value``.

    Messages of a partition with the same key and value are retries: the first stays and ``copies`` counts them.
    Vehicle types lose outer white space and become lower case; plates lose all white space and become upper case.
    """
    reading = F.struct("msg_offset", *READING_COLUMNS)
    sightings = classified.where(F.col("reason").isNull()).groupBy(
        "topic", "topic_partition", "msg_key", payload_digest()
    ).agg(F.min(reading).alias("first"), F.count(F.lit(1)).alias("copies"))
    return sightings.select("topic", "topic_partition", "first.*", "copies").withColumns({
        "vehicle_type": F.lower(F.regexp_replace("vehicle_type", rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")),
        "plate_number": uniform_plate("plate_number"),
    })


def retried_messages(messages: DataFrame) -> DataFrame:
    """Producer retries: the same key and value delivered more than once to the same partition.

    Values are compared by their SHA-256 digests, so that payloads are not shuffled; a null key groups with other
    null keys.
    """
    candidates = messages.where(F.col("msg_value").isNotNull() & (F.length("msg_value") > 0))
    groups = candidates.groupBy("topic", "topic_partition", "msg_key", payload_digest()).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic", "topic_partition", "first_offset", "last_offset", "copies",
        seconds_between("last_arrival", "first_arrival").alias("spread_seconds"),
    )


def partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages present, offset range, offsets missing from it, and arrival span."""
    return messages.groupBy("topic", "topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    ).select(
        "topic", "topic_partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_arrival", "last_arrival",
    )


def late_arrivals(
    readings: DataFrame, delay_s: int = WATERMARK_DELAY_SECONDS, bucket_s: int = 1, period_s: int = 3600
) -> DataFrame:
    """Readings that an event-time watermark of ``delay_s`` would call late, given the arrival order.

    The watermark seen by a reading is the greatest event time among readings that arrived strictly earlier,
    minus the delay. It is a running maximum over the whole topic, computed in three levels so that no task sorts
    more than the readings of one ``bucket_s`` arrival bucket: over the reading's own bucket, over the earlier
    buckets of its ``period_s`` (one row each), and over all earlier periods (one row each).
    """
    timed = readings.select(
        "topic", "topic_partition", "msg_offset", "pts_id", "event_time", "arrival_time",
        floor_to("arrival_time", bucket_s).alias("bucket"),
        F.unix_micros("arrival_time").alias("arrival_us"),
    )
    earlier = (Window.unboundedPreceding, -1)
    buckets = timed.groupBy("bucket").agg(F.max("event_time").alias("bucket_max"))
    buckets = buckets.withColumn("period", floor_to("bucket", period_s))
    periods = buckets.groupBy("period").agg(F.max("bucket_max").alias("period_max")).select(
        "period", F.max("period_max").over(Window.orderBy("period").rowsBetween(*earlier)).alias("period_prior_max")
    )
    in_period = F.max("bucket_max").over(Window.partitionBy("period").orderBy("bucket").rowsBetween(*earlier))
    before_bucket = buckets.withColumn("in_period", in_period).join(periods, "period").select(
        "bucket", F.greatest("period_prior_max", "in_period").alias("prior_max")
    )
    within = Window.partitionBy("bucket").orderBy("arrival_us").rangeBetween(Window.unboundedPreceding, -1)
    # The window leaves the readings hash-partitioned by bucket, so only the small bucket table moves.
    marked = timed.withColumn("bucket_prior_max", F.max("event_time").over(within)).join(
        before_bucket, on="bucket", how="inner"
    )
    highest = F.greatest("prior_max", "bucket_prior_max")
    watermark = F.timestamp_micros(F.unix_micros(highest) - F.lit(delay_s * 1_000_000))
    return marked.select(
        "topic", "topic_partition", "msg_offset", "pts_id", "event_time", "arrival_time", watermark.alias("watermark")
    ).where(F.col("event_time") < F.col("watermark")).select(
        "topic", "topic_partition", "msg_offset", "pts_id", "event_time", "arrival_time", "watermark",
        seconds_between("watermark", "event_time").alias("lateness_seconds"),
    )


def sensor_activity(readings: DataFrame) -> DataFrame:
    """Per sensor: readings, distinct plates, event-time span and mean arrival delay in seconds."""
    return readings.groupBy("pts_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("plate_number").alias("distinct_plates"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.avg(seconds_between("arrival_time", "event_time")).alias("mean_delay_seconds"),
    )


def sensor_outages(readings: DataFrame, min_gap_s: int = OUTAGE_SECONDS) -> DataFrame:
    """Gaps of more than ``min_gap_s`` between a sensor's consecutive distinct event times.

    No gap inside a bucket ``min_gap_s`` wide can exceed ``min_gap_s``, so only each bucket's first and last
    event time matter. The ordered pass runs over one row per sensor and non-empty bucket, so a sensor that
    sends a third of all readings costs no more than a quiet one.
    """
    buckets = readings.groupBy("pts_id", floor_to("event_time", min_gap_s).alias("bucket")).agg(
        F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t")
    )
    ordered = Window.partitionBy("pts_id").orderBy("bucket")
    gaps = buckets.select(
        "pts_id", F.lag("last_t").over(ordered).alias("gap_start"), F.col("first_t").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(gap_us > F.lit(min_gap_s * 1_000_000)).select(
        "pts_id", "gap_start", "gap_end", (gap_us / F.lit(1_000_000)).cast("long").alias("gap_seconds")
    )


def batch_progress(commits: DataFrame) -> DataFrame:
    """Per streaming query and micro-batch: partitions, messages covered, empty partitions, completion."""
    return commits.groupBy("query_name", "batch_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("messages"),
        F.count(F.when(F.col("end_offset") == F.col("start_offset"), True)).alias("empty_partitions"),
        F.bool_and("committed").alias("committed"),
        F.max("committed_at").alias("committed_at"),
    )


def resume_offsets(commits: DataFrame) -> DataFrame:
    """Where each stopped query resumes in each partition, and where its unfinished batch was planned to end.

    ``resume_offset`` is the end of the last committed batch there, or the start of batch 0 when nothing was
    committed; a batch that was planned but not committed is not progress.
    """
    last_committed = commits.where(F.col("committed")).groupBy("query_name").agg(
        F.max("batch_id").alias("last_committed_batch")
    )
    per_part = commits.groupBy("query_name", "topic", "topic_partition").agg(
        F.max(F.when(F.col("committed"), F.struct("batch_id", "end_offset"))).alias("last_done"),
        F.min(F.when(F.col("batch_id") == 0, F.col("start_offset"))).alias("first_start"),
        F.max(F.when(~F.col("committed"), F.struct("batch_id", "end_offset"))).alias("planned"),
    )
    return per_part.join(last_committed, on="query_name", how="left").select(
        "query_name", "topic", "topic_partition", "last_committed_batch",
        F.when(F.col("last_committed_batch").isNotNull(), F.col("last_done.end_offset"))
        .otherwise(F.col("first_start"))
        .alias("resume_offset"),
        F.col("planned.end_offset").alias("planned_end"),
    )


def restart_pending_offsets(commits: DataFrame, messages: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Per stopped query and partition: the resume offset and how many messages remain from there.

    The resume table has one row per query and partition; it is broadcast when its checked size allows, so
    the message scan is never shuffled on its few partition keys.
    """
    resume = resume_offsets(commits)
    counted = messages.select("topic", "topic_partition", "msg_offset").join(
        broadcast_if_small(resume.select("query_name", "topic", "topic_partition", "resume_offset"), max_broadcast_rows),
        on=["topic", "topic_partition"],
        how="inner",
    ).where(F.col("msg_offset") >= F.col("resume_offset")).groupBy("query_name", "topic", "topic_partition").agg(
        F.count(F.lit(1)).alias("pending_messages")
    )
    return resume.join(counted, on=["query_name", "topic", "topic_partition"], how="left").select(
        "query_name", "topic", "topic_partition", "last_committed_batch", "resume_offset",
        F.coalesce("pending_messages", F.lit(0)).cast("long").alias("pending_messages"),
        "planned_end",
    )


# Offsets that one join key covers when batches are matched with their messages.
OFFSET_BLOCK = 1000


def stream_lag_report(offset_commits: DataFrame, classified: DataFrame, delay_s: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per finished micro-batch: messages read, messages rejected, the event-time watermark and its lag.

    A batch is finished when all its partitions are committed. The watermark is the newest accepted event time of
    this and earlier finished batches of the query, less the delay; the lag is commit time less watermark.
    """
    place = ["topic", "topic_partition"]
    keys = ["query_name", "batch_id"]
    batches = offset_commits.groupBy(*keys).agg(
        F.min(F.coalesce("committed", F.lit(False))).alias("finished"), F.max("committed_at").alias("committed_at")
    ).where("finished").drop("finished")
    block = F.explode(F.sequence(F.floor(F.col("start_offset") / OFFSET_BLOCK), F.floor((F.col("end_offset") - 1) / OFFSET_BLOCK)))
    ranges = offset_commits.where("end_offset > start_offset").select(*keys, *place, "start_offset", "end_offset", block.alias("block"))
    messages = classified.select(
        *place, "msg_offset", F.floor(F.col("msg_offset") / OFFSET_BLOCK).alias("block"), "reason", "event_time"
    )
    read = messages.join(ranges, [*place, "block"]).where("msg_offset >= start_offset AND msg_offset < end_offset")
    return watermark_lag(batches.join(read.groupBy(*keys).agg(*batch_figures()), keys, "left"), delay_s)


def batch_figures() -> list[Column]:
    """What a lag report needs to know of a batch's classified messages."""
    return [
        F.count(F.lit(1)).alias("input_rows"), F.count("reason").alias("rejected_rows"),
        F.max(F.when(F.col("reason").isNull(), F.col("event_time"))).alias("newest"),
    ]


def watermark_lag(batches: DataFrame, delay_s: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """The lag report of batches with their ``batch_figures`` and ``committed_at``."""
    so_far = Window.partitionBy("query_name").orderBy("batch_id")
    report = batches.withColumn("watermark", shift(F.max("newest").over(so_far), -delay_s))
    return report.select(
        "query_name", "batch_id", F.coalesce("input_rows", F.lit(0)).alias("input_rows"), F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"),
        "watermark", "committed_at", seconds_between("committed_at", "watermark").alias("lag_seconds"),
    )
