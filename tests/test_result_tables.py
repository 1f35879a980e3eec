"""Creating, filling, emptying and dropping the result tables through the catalog."""

from __future__ import annotations

from plateflow.plans import analyses
from plateflow.sources.result_tables import (
    RESULT_TABLE_DDL,
    create_result_tables,
    drop_result_tables,
    truncate_result_table,
)
from tests.conftest import data_dir


def test_result_table_lifecycle(spark, tmp_path):
    names = create_result_tables(spark, str(tmp_path / "tables"), database="traffic_test")
    assert len(names) == len(RESULT_TABLE_DDL)
    produced = analyses.total_traffic_table(spark, data_dir("sf0.001"))
    produced.select(*spark.table("traffic_test.total_traffic").columns).write.insertInto("traffic_test.total_traffic")
    assert spark.table("traffic_test.total_traffic").count() == produced.count() > 0
    truncate_result_table(spark, "total_traffic", database="traffic_test")
    assert spark.table("traffic_test.total_traffic").count() == 0
    drop_result_tables(spark, database="traffic_test")
    assert not spark.catalog.tableExists("traffic_test.total_traffic")


def test_managed_result_tables_truncate(spark, tmp_path):
    create_result_tables(spark, database="traffic_managed")
    produced = analyses.plate_alert_table(spark, data_dir("sf0.001"))
    produced.select(*spark.table("traffic_managed.plate_alerts").columns).write.insertInto("traffic_managed.plate_alerts")
    assert spark.table("traffic_managed.plate_alerts").count() > 0
    truncate_result_table(spark, "plate_alerts", database="traffic_managed")
    assert spark.table("traffic_managed.plate_alerts").count() == 0
    drop_result_tables(spark, database="traffic_managed")
