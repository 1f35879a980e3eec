"""The text operators applied to whole tables of a folder, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.joins import broadcast_if_small
from plateflow.llm import (
    byte_bpe, chat, common_lines, decontaminate, language, licences, near_duplicates, repeated_text, resharding, token_alignment,
    top_k, url_rules,
)
from plateflow.llm.rows import byte_size, written
from plateflow.sources.sinks import new_run_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Rules on the crawl's hosts and paths.
URL_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]
SHARDS = 24
SHARD_ROW_OVERHEAD = 8
# Text that a file of a new shard holds, about.
SHARD_FILE_BYTES = 128_000_000
# Files that every task may hold a row for.
LARGEST_BROADCAST_FILES = 1_000_000
NEIGHBOURS = 10
QUERY_STRIDE = 100
SIMILAR_PERCENT = 85


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    tokens = byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), tokens).drop("text")
    return byte_bpe.decode(encoded, tokens).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark windows, and whether that contaminates it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, table(spark, folder, "benchmark"))
    return found.withColumn("n_hit", decontaminate.hit_words()).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' files as old shards, moved into 24 shards of near-equal bytes.

    Shards that gain or lose documents are written to the shared folder; the result describes the documents as they
    lie in those and in the untouched files.
    """
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", (byte_size("text") + SHARD_ROW_OVERHEAD).alias("size"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"),
    )
    rows = written(spark, docs.select("size", "file", "position"), "shard-rows")
    held = rows.groupBy("file").agg(F.sum("size").alias("bytes")).orderBy("file").collect()
    numbered = spark.createDataFrame([(i, row.file) for i, row in enumerate(held)], "old int, file string")
    planned = resharding.reshard(rows.join(numbered, "file"), SHARDS, "old", "position", "size")
    runs = resharding.row_runs(planned, "old", "position")
    numbered, runs = (broadcast_if_small(files, LARGEST_BROADCAST_FILES) for files in (numbered, runs))
    moved = docs.join(numbered, "file").join(runs, "old").where("position BETWEEN first AND last").select(
        "doc_id", "text", "size", "old", "shard", (F.col("first_slot") + F.col("position") - F.col("first")).alias("slot"),
        (F.col("shard") != F.col("old")).alias("moved"),
    )
    shards = new_run_dir(spark, "shards")
    files_per_shard = 1 + sum(row.bytes for row in held) // (SHARDS * SHARD_FILE_BYTES)
    affected = resharding.rewrite_affected(moved, "old", shards, files_per_shard)
    untouched = moved.join(F.broadcast(affected), "shard", "left_anti")
    return spark.read.schema(moved.schema).parquet(shards).unionByName(untouched).select(
        "doc_id", (byte_size("text") + SHARD_ROW_OVERHEAD).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("old").alias("old_shard"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding, on components in 1/1024 steps."""
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    vectors = table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by the crawl's host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def cut_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that repeat earlier text are cut out."""
    cut = repeated_text.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", byte_size("text").alias("n_bytes"),
        (byte_size("text") - F.octet_length("kept_text")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates; the one with the smallest id is kept."""
    found = near_duplicates.find_near_duplicates(table(spark, folder, "documents"), SIMILAR_PERCENT)
    return found.select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    found = licences.scan_licences(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licence_sentences", "licences")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with legal turns, rendered; joined in the order of ``piece`` the rows are the whole chat."""
    return chat.repair_chats(table(spark, folder, "conversations")).select(
        "conv_id", "turn", "piece", "repaired_role", "action", "rendered"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and of every crawled page.

    Documents declare ``lang`` and come from a ``source``, which serves as their host. Pages declare a language in
    their markup and have an address. The trigram model is fitted on a bounded sample of each language's documents.
    """
    docs, pages = table(spark, folder, "documents"), table(spark, folder, "pages")
    model = language.fit_trigrams(docs, "text", "lang")
    host = url_rules.url_host(F.col("url"))
    markup = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;"
    rows = docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
        F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"),
    ).unionByName(
        pages.select(
            F.lit(None).cast("long").alias("doc_id"), "page_id", F.regexp_replace("html", markup, " ").alias("text"),
            F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)).alias("declared"),
            host.alias("host"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        )
    )
    found = language.identify_language(rows, model, declared="declared", host="host", suffix="suffix")
    return found.select("doc_id", "page_id", "language", "probability", "accepted")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that at least ten documents share."""
    kept = common_lines.drop_common_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def align_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, and how usual its links are."""
    files = (os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES)
    first, second = token_alignment.read_tokenizers(*files)
    aligned = token_alignment.align_tokens(table(spark, folder, "documents").select("doc_id", "text"), first, second)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    # Written, since tokens are needed again once all documents are counted.
    aligned = written(spark, aligned.withColumn("groups_sha256", digest).drop("text", "groups"), "aligned-tokens")
    return aligned.join(token_alignment.score_links(aligned, first, second), "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
