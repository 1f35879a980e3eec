"""URL filtering by host-suffix and path-prefix rules.

Every URL is expanded into the expressions a rule could be written as: each suffix of its host with each prefix of
its path. Expressions and rules meet in an equi-join on the first bytes of their digests; the full digest confirms
a fit, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.rows import set_aside

PREFIX_HEX_DIGITS = 8
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and each of its parent domains."""
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the deciding rule, null if none fits) and
    ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when the URL's path
    starts with the rule's. The longest rule wins, then the longer host, then ``block`` over ``allow``. Rules with
    a null column are ignored. A null URL or one without ``://`` has neither host nor path and gets ``default``.
    Repeated pages are judged each by itself; existing columns of the four names are replaced.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("expression"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), "verdict",
    )
    # Path prefixes are only cut at lengths that some rule has; a path has few thousand lengths at most.
    lengths = sorted(row.path_length for row in rules.select("path_length").distinct().collect())
    digest = F.sha2(F.concat_ws("|", "host_length", "expression"), 256)
    known = rules.withColumn("digest", digest).select(
        F.substring("digest", 1, PREFIX_HEX_DIGITS).alias("short"), F.col("digest").alias("rule_digest"),
        F.struct(
            F.length("expression").alias("length"), "host_length", (F.col("verdict") == BLOCK).alias("blocks"),
            F.col("expression").alias("rule"), "verdict",
        ).alias("fit"),
    )
    pages, given = set_aside(pages, "fit")
    judged = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    # One look-up per distinct address: a busy site is expanded and joined once, however many pages it has.
    prefixes = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")) if lengths else F.array()
    expressions = (
        judged.select("host", "path").distinct()
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"))))
        .withColumn("prefix_length", F.explode(prefixes.cast("array<int>")))
        .select(
            "host", "path", F.length("suffix").alias("host_length"),
            F.concat("suffix", F.expr("substring(path, 1, prefix_length)")).alias("expression"),
        )
        .withColumn("digest", digest)
        .withColumn("short", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    )
    fits = (
        expressions.join(known, "short").where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path").agg(F.max("fit").alias("fit"))
    )
    return (
        judged.join(fits, ["host", "path"], "left")
        .select(*judged.columns, F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
        .withColumnsRenamed(given)
    )
