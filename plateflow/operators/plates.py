"""Plates as text: readings of one vehicle under two spellings, and pseudonyms for plates past their retention."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.time import MICROS_PER_SECOND, utc_date
from plateflow.sources.decode import MESSAGE_PLACE

MISREAD_SECONDS = 600
# Longer plates are compared by halves instead of by each text that lacks one character.
LONG_PLATE = 64


def plate_times(sightings: DataFrame, within_s: int = MISREAD_SECONDS) -> DataFrame:
    """When each plate was seen, per ``bucket`` of ``within_s`` seconds, with one of its sightings and its ``total``."""
    bucket = F.floor(F.unix_micros("event_time") / (within_s * MICROS_PER_SECOND)).alias("bucket")
    seen = sightings.where("plate_number != ''").groupBy("plate_number", bucket).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("event_time").alias("times"),
        F.min(F.struct(*MESSAGE_PLACE, "pts_id", "event_time")).alias("sighting"),
    )
    return seen.withColumn("total", F.sum("n").over(Window.partitionBy("plate_number"))).drop("n")


def _neighbour_keys(plate: str) -> Column:
    """Hashes of which two plates share at least one if a single character was inserted, deleted or replaced.

    Short plates: the text itself and with each character left out. Long plates: its beginning and end, just under half as
    long as the shorter of the two, which may be this one or have one character less.
    """
    size = F.length(plate)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(F.substring(plate, F.lit(1), i - 1), F.substring(plate, i + 1, size))))
    halves = F.flatten(F.transform(
        F.array(size - 1, size),
        lambda shorter: F.array(
            F.xxhash64(shorter, F.substring(plate, F.lit(1), F.floor((shorter - 1) / 2).cast("int"))),
            F.xxhash64(-shorter, F.substring(plate, size + 1 - F.floor((shorter - 1) / 2).cast("int"), size)),
        ),
    ))
    nothing = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(
        F.when(size <= LONG_PLATE + 1, F.array_append(without, F.xxhash64(plate))).otherwise(nothing), F.when(size > LONG_PLATE, halves).otherwise(nothing)
    ))


def misread_plates(seen: DataFrame, within_s: int = MISREAD_SECONDS) -> DataFrame:
    """Sightings of plates seen only once that differ by one character from a plate seen more often at about that time.

    ``seen`` comes from ``plate_times`` with the same ``within_s`` and is read three times. The likely plate is the one
    seen closest in time, then the more frequent, then the smaller.
    """
    once = seen.where("total = 1").select("sighting.*", "plate_number", F.explode(F.sequence(F.col("bucket") - 1, F.col("bucket") + 1)).alias("bucket"))
    keyed = once.withColumn("key", F.explode(_neighbour_keys("plate_number")))
    often = seen.where("total > 1").select(F.col("plate_number").alias("likely_plate"), "bucket", "total")
    # Repeated columns make the keyed rows look small where they are stored, but they are too many for one machine's memory.
    near = keyed.hint("merge").join(often.withColumn("key", F.explode(_neighbour_keys("likely_plate"))), ["bucket", "key"]).where(
        F.levenshtein("plate_number", "likely_plate", 1) == 1
    ).drop("key").distinct()

    apart = F.array_min(F.transform("times", lambda time: F.abs(F.unix_micros(time) - F.unix_micros("event_time"))))
    times = seen.select(F.col("plate_number").alias("likely_plate"), "bucket", "times")
    timed = near.hint("merge").join(times, ["likely_plate", "bucket"]).withColumn("apart", apart).where(F.col("apart") <= within_s * MICROS_PER_SECOND)
    sighting = [*MESSAGE_PLACE, "pts_id", "plate_number", "event_time"]
    best = timed.groupBy(*sighting).agg(F.min(F.struct("apart", (-F.col("total")).alias("fewer"), "likely_plate")).alias("best"))
    return best.select(
        *sighting, "best.likely_plate", (F.col("best.apart") / MICROS_PER_SECOND).alias("seconds_apart"), (-F.col("best.fewer")).alias("likely_sightings")
    )


def expired_plates(history: DataFrame, cutoff: Column) -> DataFrame:
    """``history`` with a pseudonym for each plate seen before ``cutoff``, and ``expired`` true for those rows.

    Rows that are already expired stay as they are. A plate has one pseudonym a day (UTC), so daily figures keep their
    meaning but nobody can be followed over days. Each day has a random key of its own that is never written, so once the
    session ends a known plate does not lead to its pseudonym.
    """
    due = F.coalesce(~F.col("expired") & (F.col("event_time") < cutoff), F.lit(False))
    dated = history.withColumns({"due": due, "day": utc_date("event_time")})
    # One row a day; a local table, since literals are shown in plans and event logs.
    days = [row["day"] for row in dated.where("due").select("day").distinct().collect()]
    keys = history.sparkSession.createDataFrame([(day, secrets.token_hex(32)) for day in days], "day date, key string")
    pseudonym = F.concat(F.lit("expired-"), F.sha2(F.concat("key", "plate_number").cast("binary"), 256))
    return dated.join(F.broadcast(keys), "day", "left").withColumns(
        {"plate_number": F.when(F.col("due"), pseudonym).otherwise(F.col("plate_number")), "expired": F.col("expired") | F.col("due")}
    ).select(*history.columns)
