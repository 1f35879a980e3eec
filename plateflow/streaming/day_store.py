"""Rows kept by UTC day and written by numbered batches, so that a repeated batch replaces exactly its own rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructType

from plateflow.sources.sinks import path_exists


def stored_days(rows: DataFrame) -> set[int]:
    """The days of a batch as ``DayStore.add`` returns it, from the names of its folders, so that no row is read."""
    return {int(re.search(r"/epoch_day=(-?\d+)/", file)[1]) for file in rows.inputFiles()}


class DayStore:
    """``<path>/batches/batch_id=N/epoch_day=D`` holds what batch ``N`` added to day ``D`` (days since 1970-01-01 UTC).

    ``merge`` now and then combines the batches of a day into ``<path>/merged/batch_id=N/epoch_day=D``, which stands for
    all of that day up to batch ``N``. Days that no batch has touched since the last merge are neither read nor written.
    Old folders stay, since a batch repeated after a failure may need them. One job at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self.spark, self.path = spark, path
        self.schema = StructType([*columns.fields]).add("batch_id", LongType()).add("epoch_day", IntegerType())
        # The merges of each day, listed once; later ones are this job's own.
        self.merges: dict[int, set[int]] = {}
        files = spark.read.parquet(f"{path}/merged").inputFiles() if path_exists(spark, f"{path}/merged") else []
        for batch_id, day in {re.search(r"/batch_id=(\d+)/epoch_day=(-?\d+)/", file).groups() for file in files}:
            self.merges.setdefault(int(day), set()).add(int(batch_id))

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy("epoch_day").parquet(f"{self.path}/{kind}/batch_id={batch_id}")

    def _read(self, kind: str, folders: list[str]) -> DataFrame:
        root = f"{self.path}/{kind}"
        return self.spark.read.schema(self.schema).option("basePath", root).parquet(*(f"{root}/{folder}" for folder in folders))

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write what batch ``batch_id`` adds (``rows`` with ``epoch_day``) and return it as read back."""
        self._write(rows, "batches", batch_id)
        return self._read("batches", [f"batch_id={batch_id}"])

    def read(self, last: int, days: Iterable[int] | None = None) -> DataFrame:
        """All rows of ``days`` (default: of every day) up to batch ``last``, with the batch that wrote them."""
        wanted = self.merges if days is None else {day: self.merges.get(day, ()) for day in days}
        merged = {day: max(usable) for day, found in wanted.items() if (usable := [n for n in found if n < last])}
        done = max((n for found in self.merges.values() for n in found if n < last), default=-1)
        rows = self._read("batches", [f"batch_id={n}" for n in range(done + 1, last + 1)])
        if days is not None:
            rows = rows.where(rows["epoch_day"].isin(*wanted))
        if merged:
            rows = rows.unionByName(self._read("merged", [f"batch_id={n}/epoch_day={day}" for day, n in merged.items()]))
        return rows

    def merge(self, last: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Combine each day that was touched since the merge before, up to batch ``last``."""
        done = max((n for found in self.merges.values() for n in found if n < last), default=-1)
        recent = self._read("batches", [f"batch_id={n}" for n in range(done + 1, last + 1)])
        days = [row["epoch_day"] for row in recent.select("epoch_day").distinct().collect()]
        if days:
            self._write(combine(self.read(last, days)), "merged", last)
            for day in days:
                self.merges.setdefault(day, set()).add(last)
