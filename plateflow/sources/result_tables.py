"""The four result tables as catalog tables: create, empty and drop them with Spark SQL.

Each table is a Parquet table at ``<root>/<name>``, partitioned by ``recorddate``. Overwriting it with ``insertInto``
replaces only the days that the new rows have, which is how the streaming jobs keep it current. Its primary key is documented in
``plateflow.operators.tables`` and kept by the jobs that write it (newest row per key).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Column definitions of the four result tables.
RESULT_TABLE_DDL = {
    "total_traffic": "ptsid STRING, vehicletype STRING, totalcount BIGINT, time_stamp TIMESTAMP, recorddate STRING",
    "window_traffic": "ptsid STRING, vehicletype STRING, totalcount BIGINT, time_stamp TIMESTAMP, recorddate STRING",
    "plate_alerts": "platenumber STRING, duplicates STRING, totalcount BIGINT, time_stamp TIMESTAMP, recorddate STRING",
    "average_speed_traffic": "ptsid STRING, averagespeed DOUBLE, time_stamp TIMESTAMP, recorddate STRING",
}


def _name(table: str, database: str | None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def create_result_tables(spark: SparkSession, root: str | None = None, database: str | None = None) -> list[str]:
    """Create the four tables if they do not exist; returns their names.

    With ``root`` each table is an external table stored at ``root/<table>``; without it the tables are managed
    and live in the session's warehouse folder.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, columns in RESULT_TABLE_DDL.items():
        name = _name(table, database)
        location = f" LOCATION '{root.rstrip('/')}/{table}'" if root else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (recorddate){location}"
        )
        names.append(name)
    return names


def truncate_result_table(spark: SparkSession, table: str, database: str | None = None) -> None:
    """Remove every row of one result table, keeping its definition.

    Managed tables are truncated; Spark refuses TRUNCATE on external tables, so their days are overwritten with no rows.
    """
    name = _name(table, database)
    qualified = f"{database}.{table}" if database else table
    if spark.catalog.getTable(qualified).tableType == "EXTERNAL":
        columns = ", ".join(f"CAST(NULL AS {column.split()[1]})" for column in RESULT_TABLE_DDL[table].split(", ")[:-1])
        for day in [row["recorddate"] for row in spark.table(qualified).select("recorddate").distinct().collect()]:
            value = "NULL" if day is None else f"'{day}'"
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (recorddate = {value}) SELECT {columns} WHERE false")
    else:
        spark.sql(f"TRUNCATE TABLE {name}")


def drop_result_tables(spark: SparkSession, database: str | None = None) -> None:
    """Drop the four tables from the catalog (their files stay where the LOCATION put them)."""
    for table in RESULT_TABLE_DDL:
        spark.sql(f"DROP TABLE IF EXISTS {_name(table, database)}")
