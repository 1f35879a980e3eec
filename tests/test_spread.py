"""Messages are dealt out evenly, however their files are laid out."""

from __future__ import annotations

from pyspark.sql import functions as F

from plateflow.sources.tables import spread_evenly


def test_large_row_group_is_dealt_out(spark, tmp_path):
    spark.range(200_000).coalesce(1).write.parquet(f"{tmp_path}/one")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        spread = spread_evenly(spark, spark.read.parquet(f"{tmp_path}/one"), ("id",))
        largest = spread.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert largest < 50_000
