"""From raw documents to token ids: identify languages, drop near duplicates, cut repeated passages, drop documents
that hold benchmark text, and encode the rest.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes every result to the shared folder
and hands it to the next stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import byte_bpe, decontaminate, language, near_duplicates, repeated_text
from plateflow.llm.queries import RANK_FILE, table
from plateflow.llm.rows import written


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters or unlike all languages go."""
    model = language.fit_trigrams(docs, "text", "lang")
    found = language.identify_language(docs, model, declared="lang", host="source")
    return found.where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document with nothing else left goes."""
    text = F.col("kept_text").cast("string")
    cut = repeated_text.remove_repeats(docs, whole_characters=True).where(F.trim(text) != "")
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark windows."""
    found = decontaminate.find_benchmark_text(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~decontaminate.contaminated(decontaminate.hit_words(), F.col("n_words"))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens)
    return decoded.select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"),
    )


STAGES = [
    ("language ID", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
