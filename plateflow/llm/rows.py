"""Helpers shared by the text operators: Arrow column steps, unique row keys, shared-folder writes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateflow.sources.sinks import new_run_dir, shared_root

# Bytes of a batch that are worked on at a time, so that a task's memory hardly depends on Spark's batch size.
PART_BYTES = 1_000_000


def parts_of(batch: pa.RecordBatch):
    """The batch in slices of about ``PART_BYTES``."""
    rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def map_batches(df: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow``, whose tasks give unused memory back to the system when they end.

    Spark keeps a Python worker for later stages, which would else run beside what earlier ones have left in it.
    """

    def run_and_return(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return df.mapInArrow(run_and_return, schema)


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns of these names renamed, and the mapping that names them back."""
    given = {f"given {name}": name for name in df.columns if name.lower() in names}
    return df.withColumnsRenamed({name: aside for aside, name in given.items()}), given


def add_arrow_columns(
    df: DataFrame, fields: str, prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """``df`` with columns computed from whole Arrow batches.

    ``prepare`` runs once per task and returns the function that turns a batch into one array per field of
    ``fields`` (a DDL string). It may read every column of ``df``; those named like a new field are replaced.
    """
    new = StructType.fromDDL(fields)
    replaced = {name.lower() for name in new.names}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in replaced]
    schema = StructType([*(df.schema.fields[i] for i in kept), *new.fields])

    def run(batches):
        compute = prepare()
        for batch in (part for whole in batches for part in parts_of(whole)):
            columns = [*(batch.column(i) for i in kept), *compute(batch)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_batches(df, run, schema)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, or of a field in a struct column (``struct.field``), null as ``None``."""
    outer, _, inner = name.partition(".")
    column = batch.column(batch.schema.get_field_index(outer if inner else name))
    column = pc.struct_field(column, [inner]) if inner else column
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def lists_of(values: pa.Array, lengths: list[int]) -> pa.Array:
    """A list array whose rows take ``lengths`` consecutive entries of ``values``."""
    offsets = pa.array([0, *lengths], pa.int64()).to_numpy().cumsum()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` as Parquet in a fresh shared folder and read back: cuts the lineage and survives lost executors."""
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_size(text: Column | str) -> Column:
    """UTF-8 bytes of a text column; null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def with_row_key(df: DataFrame, row_id: str, job: str) -> DataFrame:
    """``df`` with ``row_key``, a unique long in the order of the integer column ``row_id``.

    Unique ids are their own keys. If some are null or repeated, the rows are ordered by id (nulls first), numbered
    and written once, so that every later reading sees the same keys.
    """
    counts = df.agg(F.count(F.lit(1)), F.count_distinct(row_id)).first()
    if counts[0] == counts[1]:
        return df.withColumn("row_key", F.col(row_id).cast("long"))
    others = [F.xxhash64(F.col(f"`{c}`").cast("string")) for c, kind in df.dtypes if kind in ("string", "bigint", "int")]
    numbered = df.orderBy(F.col(row_id).asc_nulls_first(), *others).withColumn("row_key", F.monotonically_increasing_id())
    return written(df.sparkSession, numbered, job)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder with its partitions and their order as they are."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
