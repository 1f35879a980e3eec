"""Time helpers that do not depend on the session time zone.

Every date in plateflow is a UTC date and every window is aligned to 1970-01-01 00:00:00 UTC, whatever
``spark.sql.session.timeZone`` says, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp as days since 1970-01-01."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as a DateType column."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_date_text(ts: Column | str) -> Column:
    """The UTC date of a timestamp as ``yyyy-MM-dd`` text (the ``recorddate`` of the result tables)."""
    return utc_date(ts).cast("string")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long bucket that holds ``ts`` (exact long arithmetic)."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(int(seconds) * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def shift(ts: Column | str, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(seconds) * MICROS_PER_SECOND))


def duration(seconds: int) -> str:
    """A Spark interval string for ``F.window`` and ``withWatermark``."""
    return f"{int(seconds)} seconds"


def sliding_window(ts: Column | str, length_s: int, slide_s: int | None = None) -> Column:
    """Spark's epoch-aligned ``[start, end)`` window struct; sliding when ``slide_s`` is shorter than the length."""
    if slide_s is None or slide_s == length_s:
        return F.window(_col(ts), duration(length_s))
    if length_s % slide_s:
        raise ValueError(f"window length {length_s}s must be a multiple of the slide {slide_s}s")
    return F.window(_col(ts), duration(length_s), duration(slide_s))


# So many windows, end to end, are worked out together. A pane near the border of two such stretches goes to both.
STRETCH_WINDOWS = 32


def over_sliding_windows(
    panes: DataFrame, keys: tuple[str, ...], length_s: int, slide_s: int, aggregates: dict[str, Column]
) -> DataFrame:
    """``keys, window_end`` and ``aggregates`` over the rows of ``panes`` in each sliding window that holds any.

    ``pane_start`` is aligned to the slide. Aggregates must skip nulls. What a window holds changes only when a pane comes in
    or drops out, so the aggregates are taken there, over the ordered panes, and hold for all windows up to the next change.
    Neither the shuffle nor a task's memory has a copy of a row for each of its ``length_s / slide_s`` windows.
    """
    if length_s % slide_s:
        raise ValueError(f"window length {length_s}s must be a multiple of the slide {slide_s}s")
    slides, step = length_s // slide_s, F.lit(slide_s * MICROS_PER_SECOND)
    size = slides * STRETCH_WINDOWS

    def stretch(number: Column) -> Column:
        return F.round((number - F.pmod(number, F.lit(size))) / size).cast("long")

    number = F.round(F.unix_micros("pane_start") / step).cast("long")
    values = [c for c in panes.columns if c not in keys]
    numbered = panes.select(*keys, *values, number.alias("number")).select(
        "*", F.explode(F.sequence(stretch(F.col("number")), stretch(F.col("number") + (slides - 1)))).alias("stretch")
    ).repartition(*keys, "stretch")
    # Each pane and, without values, the first window end it is no longer part of.
    changes = numbered.withColumn("gone", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        *keys, "stretch", (F.col("number") + F.when(F.col("gone"), slides).otherwise(0)).alias("number"),
        *(F.when(~F.col("gone"), F.col(c)).alias(c) for c in values),
    )
    ordered = Window.partitionBy(*keys, "stretch").orderBy("number")
    held = ordered.rangeBetween(1 - slides, Window.currentRow)
    first = F.greatest("number", F.col("stretch") * size)
    last = F.least(F.lead("number").over(ordered) - 1, F.col("stretch") * size + (size - 1))
    contents = changes.select(
        *keys, first.alias("first"), last.alias("last"), F.count("pane_start").over(held).alias("held"),
        *(aggregate.over(held).alias(name) for name, aggregate in aggregates.items()),
    ).where("held > 0 AND first <= last")
    return contents.withColumn("number", F.explode(F.sequence("first", "last"))).select(
        *keys, F.timestamp_micros((F.col("number") + 1) * step).alias("window_end"), *aggregates
    )


def utc_instant(value) -> Column:
    """A timestamp literal read as UTC: ``"yyyy-MM-dd HH:mm:ss"`` text, a ``datetime``, or a Column as is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value.strip() + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    return F.lit(value)
