"""Language identification by Bayesian fusion of evidence.

The text's likelihood under each language (letter trigrams) is combined with the language its markup declares and
with a prior for its host. Host priors come from grouped counts over all rows and are smoothed hierarchically: a host
with few rows leans on its address suffix, a suffix with few rows on the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.joins import broadcast_if_small
from plateflow.llm.rows import add_arrow_columns, map_batches, parts_of, utf8, written

# Letters in lower case; everything else parts words. Non-ASCII bytes count as letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BUCKETS = 1 << 15
# Different texts of each language that the trigram model is fitted on, at most about so many; of a rarer one, all.
FIT_TEXTS = 5_000
# Neighbouring trigrams are not independent, so a text counts as this many at most.
MOST_EVIDENCE = 200.0
# A declared language is right this often; a host and a suffix weigh as much as so many rows of their parent.
DECLARED_RIGHT, PARENT_ROWS = 0.9, 20.0
LARGEST_BROADCAST_HOSTS = 100_000


@dataclass
class TrigramModel:
    languages: list[str]
    log_likelihood: np.ndarray  # bucket by language


def trigrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all texts and the text each belongs to; trigrams of blanks or across texts are left out."""
    folded = [b" " + b" ".join((text or b"").translate(_FOLD).split()) + b" " for text in texts]
    data = np.frombuffer(b"".join(folded), np.uint8).astype(np.uint32)
    sizes = np.array([len(f) for f in folded], np.int64)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    inside = (text[2:] == text[:-2]) & (data[1:-1] != 32)
    code = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    return (code >> np.uint32(17))[inside], text[2:][inside]


def fit_trigrams(labelled: DataFrame, text: str, language: str, texts: int = FIT_TEXTS) -> TrigramModel:
    """A model of all languages in ``labelled``, from about ``texts`` different texts of each; null labels are left out.

    The sample is drawn per language, so a rare one is in the model however large the table is. A text counts as
    often as it occurs. Languages whose texts have no letters are unknown. Without labelled text the only language is ``und`` and every trigram is as likely.
    """
    labelled = labelled.where(F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"))
    stride = F.greatest(F.lit(1), F.round(F.approx_count_distinct("text") / texts)).cast("long")
    strides = labelled.groupBy("language").agg(stride.alias("stride"))
    drawn = labelled.join(F.broadcast(strides), "language").where(F.pmod(F.xxhash64("text"), "stride") == 0)
    sample = drawn.groupBy("language", "text").agg(F.count(F.lit(1)).alias("copies"))

    def count(batches):
        for batch in (part for whole in batches for part in parts_of(whole)):
            names, codes = np.unique(batch["language"].to_pylist(), return_inverse=True)
            bucket, row = trigrams(utf8(batch, "text"))
            pairs, pair = np.unique(codes[row] * BUCKETS + bucket.astype(np.int64), return_inverse=True)
            times = np.bincount(pair, batch["copies"].to_numpy()[row], len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([str(n) for n in names[pairs // BUCKETS]], pa.string()), pa.array(pairs % BUCKETS), pa.array(times)], names=["language", "bucket", "times"]
            )

    counts = map_batches(sample, count, "language string, bucket long, times long").groupBy("language", "bucket").agg(F.sum("times").alias("times")).collect()
    languages = sorted({row.language for row in counts}) or ["und"]
    table = np.full((BUCKETS, len(languages)), 0.05)
    for row in counts:
        table[row.bucket, languages.index(row.language)] += row.times
    return TrigramModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def add_text_evidence(rows: DataFrame, model: TrigramModel, text: str = "text") -> DataFrame:
    """``rows`` with ``text_evidence`` (log-likelihood per language, at most ``MOST_EVIDENCE`` trigrams' worth) and
    ``fit`` (mean log-likelihood of a trigram under the best language, above that of even chance; null without letters)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def prepare():
        table = shared.value.log_likelihood
        chance = float(np.log(1 / BUCKETS))

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            evidence, fits, texts = [], [], utf8(batch, text)
            for at in range(0, len(texts), 500):
                bucket, row = trigrams(texts[at : at + 500])
                count = np.bincount(row, minlength=len(texts[at : at + 500]))
                total = np.stack([np.bincount(row, table[bucket, i], len(count)) for i in range(table.shape[1])], axis=1)
                mean = total / np.maximum(count, 1)[:, None]
                evidence += (mean * np.minimum(count, MOST_EVIDENCE)[:, None]).tolist()
                fits += [m - chance if n else None for m, n in zip(mean.max(axis=1, initial=-99).tolist(), count.tolist(), strict=True)]
            return [pa.array(evidence, pa.list_(pa.float64())), pa.array(fits, pa.float64())]

        return compute

    return add_arrow_columns(rows, "text_evidence array<double>, fit double", prepare)


def shares(evidence: Column) -> Column:
    """Log evidence per language as probabilities."""
    weights = F.transform(evidence, lambda x: F.exp(x - F.array_max(evidence)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def host_priors(rows: DataFrame, languages: int) -> DataFrame:
    """``host``, ``suffix`` and ``prior`` (probability per language) from the text evidence of all rows."""
    share = rows.where("fit IS NOT NULL").select("host", "suffix", shares(F.col("text_evidence")).alias("share"))
    sums = [F.sum(F.col("share")[i]).alias(f"s{i}") for i in range(languages)]
    # Written, since texts would be scored again for each use of these few rows.
    hosts = written(rows.sparkSession, share.groupBy("host", "suffix").agg(*sums), "host-sums")
    again = [F.sum(f"s{i}").alias(f"s{i}") for i in range(languages)]
    suffixes = hosts.groupBy("suffix").agg(*again)
    total = suffixes.agg(*again).first()
    corpus = np.array([total[i] or 0.0 for i in range(languages)]) + 1.0
    corpus = (corpus / corpus.sum()).tolist()

    def smoothed(parent: list[Column]) -> Column:
        seen = sum((F.col(f"s{i}") for i in range(languages)), F.lit(0.0))
        return F.array(*((F.col(f"s{i}") + PARENT_ROWS * parent[i]) / (seen + PARENT_ROWS) for i in range(languages)))

    suffixes = suffixes.select(F.col("suffix").alias("of"), smoothed([F.lit(p) for p in corpus]).alias("parent"))
    return hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("of"))).select("host", "suffix", smoothed([F.col("parent")[i] for i in range(languages)]).alias("prior"))


def identify_language(
    rows: DataFrame, model: TrigramModel, text: str = "text", declared: str | None = None, host: str | None = None, suffix: str | None = None
) -> DataFrame:
    """``rows`` with ``language``, its ``probability`` and ``accepted``.

    ``declared``, ``host`` and ``suffix`` name columns with further evidence; where one is null or not given, it says
    nothing. A row is rejected when its text has no letters (``language`` is then null) or fits every known language
    worse than even chance. Ties go to the first language by name. Existing columns of the three names are replaced.
    """
    count = len(model.languages)
    inner = F.struct("*").alias("row")
    given = [
        (F.col(f"`{name}`").cast("string") if name else F.lit(None).cast("string")).alias(alias)
        for name, alias in ((declared, "declared"), (host, "host"), (suffix, "suffix"))
    ]
    kept = [c for c in rows.columns if c.lower() not in ("language", "probability", "accepted")]
    scored = add_text_evidence(rows.select(inner, *given), model, f"row.{text}")
    evidence_only = add_text_evidence(rows.select(F.col(text).alias("text"), *given), model).drop("text")
    priors = written(rows.sparkSession, host_priors(evidence_only, count).toDF("of_host", "of_suffix", "prior"), "host-priors")
    priors = broadcast_if_small(priors, LARGEST_BROADCAST_HOSTS)
    joined = scored.join(priors, F.col("host").eqNullSafe(F.col("of_host")) & F.col("suffix").eqNullSafe(F.col("of_suffix")), "left")
    names = F.array(*map(F.lit, model.languages))
    known = F.array_contains(names, F.col("declared"))
    wrong = (1 - DECLARED_RIGHT) / max(1, count - 1)
    evidence = F.array(
        *(
            F.col("text_evidence")[i] + F.coalesce(F.log(F.col("prior")[i]), F.lit(0.0))
            + F.when(known, F.when(F.col("declared") == name, np.log(DECLARED_RIGHT)).otherwise(float(np.log(max(wrong, 1e-9))))).otherwise(0.0)
            for i, name in enumerate(model.languages)
        )
    )
    share = joined.withColumn("share", shares(evidence)).withColumn("best", F.array_max("share"))
    language = F.when(F.col("fit").isNotNull(), F.element_at(names, F.array_position("share", F.col("best")).cast("int")))
    return share.select(
        *(F.col("row")[c].alias(c) for c in kept), language.alias("language"),
        F.when(F.col("fit").isNotNull(), F.col("best")).alias("probability"), F.coalesce(F.col("fit") > -1e-6, F.lit(False)).alias("accepted"),
    )
