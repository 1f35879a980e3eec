"""Lines that many documents share, such as menus and notices: every line's normalised form is hashed, the documents
that hold each hash are counted, and lines over the threshold are dropped.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.joins import broadcast_if_small
from plateflow.llm.rows import with_row_key, written

WHITE_SPACE = " \t\n\x0b\f\r"
# Common lines that every task may hold: 8 bytes each.
LARGEST_BROADCAST = 1_000_000


def line_keys(text: Column, min_length: int) -> Column:
    """The hash of each line without outer white space and with A-Z in lower case; null for lines too short to drop."""

    def key(line: Column) -> Column:
        line = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)
        return F.when(F.length(line) >= min_length, F.xxhash64(line))

    return F.transform(F.split(text, "\n", -1), key)


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped`` (from 0)."""

    def keep(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    # Inside the outer lambda the text is split once, not once for every line.
    return F.transform(F.array(F.split(text, "\n", -1)), keep)[0]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line goes from every document if at least ``min_documents`` documents hold it; lines are parted by ``\\n`` and
    compared without outer ASCII white space and with A-Z in lower case, those under ``min_length`` characters always
    stay. The other lines keep their order and spelling. A null or empty text has one empty line. Rows with null or
    repeated ids are documents of their own. Lines are told apart by 64-bit hashes.

    Each document counts a line once before anything is shuffled, and tasks add up their counts first, so a line that
    stands everywhere is a few rows. Only line positions and one copy of the texts move.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(row_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = with_row_key(texts, "id", "line-rows")
    keys = written(spark, texts.select("row_key", line_keys(F.col("text"), min_length).alias("keys")), "line-keys")
    held = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
    common = held.groupBy("key").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_documents)
    # Written, so that the join below reads both sides as they are and can split a frequent key.
    common = broadcast_if_small(written(spark, common.select("key"), "common-lines"), LARGEST_BROADCAST)
    lines = keys.select("row_key", F.posexplode("keys").alias("position", "key"))
    dropped = lines.join(common, "key", "left_semi").groupBy("row_key").agg(F.collect_list("position").alias("dropped"))
    return texts.join(dropped, "row_key", "left").select(
        F.col("id").alias(row_id), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("dropped"))).alias("kept_text"),
    )
