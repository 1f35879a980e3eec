"""Dropping common lines: against a direct version on made-up rows, and against SQL on the documents."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest

from plateflow.llm import common_lines, queries
from plateflow.llm.reference_sql import DOCUMENTS_WITHOUT_COMMON_LINES
from tests.conftest import data_dir

TEXTS = [
    None, "", "\n", "Menu\nown 1\nMENU \t", " menu", "\x0bmenu\r\nown 2\n\nÉtat", "état\nown 3", "own 4\nmenu\n", "État\n\n\nmenu", "own 5 \nétat",
]


def without_common(texts: list[str | None], least: int) -> list[tuple[int, int, str]]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    lines = [(text or "").split("\n") for text in texts]
    held = Counter(k for some in lines for k in {key(line) for line in some} if k)
    kept = [[line for line in some if held[key(line)] < least] for some in lines]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(lines, kept, strict=True)]


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
@pytest.mark.parametrize("repeated", [False, True])
def test_common_lines_equal_direct_version(spark, monkeypatch, broadcast, repeated):
    monkeypatch.setattr(common_lines, "LARGEST_BROADCAST", broadcast)
    texts = [*TEXTS, "\n".join(f"line {i}" if i % 3 else "menu" for i in range(5000))]
    rows = [(None if repeated and i > 7 else i // 2 if repeated else i, t, "mine", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, key int")
    found = common_lines.drop_common_lines(docs, min_documents=3).collect()
    got = sorted((r.n_lines, r.n_dropped, r.kept_text) for r in found)
    assert got == sorted(without_common(texts, 3))
    assert {r.doc_id for r in found} == {row[0] for row in rows}


def test_no_documents(spark):
    assert common_lines.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_equal_sql(spark):
    folder = data_dir("sf0.01")
    duck = duckdb.connect()
    duck.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    found = queries.documents_without_common_lines(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(duck.sql(DOCUMENTS_WITHOUT_COMMON_LINES).fetchall())
    assert found.where("n_dropped > 0").count() > 0
