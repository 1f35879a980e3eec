"""Exact top-k search by inner product with the threshold algorithm.

Each task keeps its vectors in one sorted list per dimension. For a query the lists are read from their best end, a
stretch at a time; rows met for the first time are scored in full. No unseen row can score more than the sum of the
query's products with the values the lists have reached, so the search stops once that bound is below the k-th
best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Queries sent to the tasks at a time; more queries are searched in further passes.
QUERY_BLOCK = 4096
# Rows a task indexes at once. The first stretch is this fraction of a list, each further one twice the last.
INDEX_ROWS, FIRST_STRETCH = 16_384, 512


class SortedLists:
    """Rows of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32).T.copy()

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but those with id ``own``; ties go to the smaller id."""
        count = len(self.ids)
        scores, seen = np.zeros(count, self.vectors.dtype), self.ids == own
        found = np.empty(0, np.int64)
        dimensions = np.arange(len(query))
        upward = (query < 0)[:, None]
        start, stretch = 0, max(k, count // FIRST_STRETCH)
        while start < count and not seen.all():
            end = min(start + stretch, count)
            read = np.where(upward, self.lists[:, start:end], self.lists[:, count - end : count - start][:, ::-1])
            met = np.zeros(count, bool)
            met[read.ravel() if len(query) else slice(None)] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            scores[new] = self.vectors[new] @ query
            found = np.concatenate([found, new])
            found = found[np.lexsort((found, -scores[found]))[:k]]
            # An unseen row with just the k-th score may have a smaller id, so the bound must lie below it.
            if len(found) == k and query @ self.vectors[read[:, -1], dimensions] < scores[found[-1]]:
                break
            start, stretch = end, 2 * stretch
        return self.ids[found], scores[found]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, row_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row of ``queries`` its ``k`` best rows of ``vectors`` by inner product, as ``query_id``, ``rank``
    (from 1), the row id and ``score``.

    Both have an integer id and an array of long. Rows with the query's own id are left out, ties go to the smaller
    id, and a query gets fewer rows if there are fewer. Vectors that are null or hold nulls take no part, nor do
    those of another length than the query's. Repeated rows each count; repeated queries give one answer per id and
    vector. Sums must fit 63 bits; they are exact.
    """
    spark = vectors.sparkSession
    usable = F.col(vector).isNotNull() & F.col(row_id).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    rows = vectors.where(usable).select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
    asked = queries.where(usable).select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
    asked = asked.distinct()
    passes = asked.count() // QUERY_BLOCK + 1
    answers = None
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("id", "v"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast([(row.id, np.array(row.v, np.int64)) for row in block.collect()])

        def search(batches, shared=shared):
            def answer(ids, values):
                for length in {len(v) for v in values}:
                    chosen = [i for i, v in enumerate(values) if len(v) == length]
                    matrix = np.array([values[i] for i in chosen], np.int64).reshape(len(chosen), length)
                    asked_here = [(q, v) for q, v in shared.value if len(v) == length]
                    largest = max((int(np.abs(v).max(initial=0)) for _, v in asked_here), default=0)
                    # Doubles multiply faster and are exact as long as every sum stays below 2**53.
                    exact = int(np.abs(matrix).max(initial=0)) * largest * max(1, length) < 2**53
                    kind = np.float64 if exact else np.int64
                    index = SortedLists(np.array([ids[i] for i in chosen], np.int64), matrix.astype(kind))
                    for q, v in asked_here:
                        best, scores = index.best(v.astype(kind), q, k)
                        yield q, v.tobytes(), best, scores.astype(np.int64)

            def batch_of(found):
                found = [f for f in found if len(f[2])]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat([f[0] for f in found], [len(f[2]) for f in found])),
                            pa.array([f[1] for f in found for _ in f[2]], pa.binary()),
                            pa.array(np.concatenate([f[2] for f in found])),
                            pa.array(np.concatenate([f[3] for f in found])),
                        ],
                        names=["query_id", "query", "row", "score"],
                    )

            ids, values = [], []
            for batch in batches:
                ids += batch.column(0).to_pylist()
                values += (np.asarray(v.values, np.int64) for v in batch.column(1))
                if len(ids) >= INDEX_ROWS:
                    yield from batch_of(answer(ids, values))
                    ids, values = [], []
            if ids:
                yield from batch_of(answer(ids, values))

        part = rows.mapInArrow(search, "query_id long, query binary, row long, score long")
        answers = part if answers is None else answers.union(part)
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "row")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("row").alias(row_id), "score"
    )

