"""A keyed upsert looks up the few existing keys, not all produced ones."""

from __future__ import annotations

from plateflow.operators.tables import upsert_by_key


def test_only_replaced_keys_are_compared(spark, capsys):
    existing = spark.createDataFrame([("a", 1, "old"), ("b", 2, "old"), ("c", 9, "old")], "key string, n int, value string")
    produced = spark.createDataFrame([("a", 1, "new"), ("b", 3, "new"), ("z", 2, "new")], "key string, n int, value string")
    table = upsert_by_key(existing, produced, ("key", "n"))
    assert sorted(map(tuple, table.collect())) == [("a", 1, "new"), ("b", 2, "old"), ("b", 3, "new"), ("c", 9, "old"), ("z", 2, "new")]
    assert sorted(upsert_by_key(existing.limit(0), produced, ("key", "n")).collect()) == sorted(produced.collect())
    table.explain()
    assert "LeftSemi" in capsys.readouterr().out
