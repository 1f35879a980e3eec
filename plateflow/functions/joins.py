"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged (a shuffle join).

    Counting runs ``df`` once, so use this only for sides that are cheap to compute, such as a summary of a
    small log table. Sides derived from the large inputs are left to adaptive execution, which broadcasts
    them at run time when their measured size is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
