"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hashes, each of ``COLLECTION`` entries built from ``ROWS`` minhashes, replace the many
independent bands of plain MinHash: every entry of the one combined with every entry of the other is a table key. So
``COLLECTION`` squared tables need only twice ``COLLECTION`` entries. Documents that meet in a table are candidates;
their full shingle sets decide.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.components import connected_components
from plateflow.llm.hashes import PrefixHashes, mixed
from plateflow.llm.rows import PART_BYTES, map_batches, parts_of, set_aside, utf8, with_row_key, written

SHINGLE_WORDS = 5
ROWS, COLLECTION = 2, 8
# Shingles of a candidate group that one task compares.
BLOCK_SHINGLES = 1_000_000
# Sets of which each holds more than one in so many rows; there cannot be more of them than this number.
MOST_FREQUENT_SETS = 10_000
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_U = np.uint64


def shingle_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' word shingles, one text after the other, and how many each text has (repeats included)."""
    words = [(text or b"").lower().split() for text in texts]
    hashes = PrefixHashes(b" ".join(b" ".join(w) for w in words if w))
    sizes = np.array([len(w) for w in words], np.int64)
    lengths = np.fromiter((len(x) for w in words for x in w), np.int64, sizes.sum())
    end = (lengths + 1).cumsum() - 1
    start = end - lengths
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    first = np.repeat(sizes.cumsum() - sizes, counts) + np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
    last = first + np.repeat(np.minimum(sizes, SHINGLE_WORDS), counts) - 1
    return mixed(hashes.ranges(start[first], end[last])), counts


def minhashes(shingles: np.ndarray, starts: np.ndarray, count: int) -> list[np.ndarray]:
    """``count`` minhashes of each text; ``starts`` says where its shingles begin, and none may be empty."""
    factors = mixed(np.arange(1, count + 1, dtype=_U) * _U(0xA0761D6478BD642F)) | _U(1)
    return [np.minimum.reduceat((shingles ^ (shingles >> _U(29))) * factor, starts) for factor in factors]


def table_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys of each text, one row per text and one column per pair of collection entries."""
    values = minhashes(shingles, starts, 2 * COLLECTION * ROWS)
    entries = []
    for i in range(0, len(values), ROWS):
        entry = np.full(len(starts), i + 1, _U)
        for value in values[i : i + ROWS]:
            entry = mixed(entry * _U(31) + value)
        entries.append(entry)
    left, right = entries[:COLLECTION], entries[COLLECTION:]
    return np.stack([mixed(a + (b << _U(1))) for a in left for b in right], axis=1)


def cut_text(text: bytes | None) -> list[bytes | None]:
    """``text`` in pieces of about ``PART_BYTES`` which together have exactly its shingles: each piece starts with the last
    words of the one before and has enough words for a shingle."""
    pieces, start, end = [], 0, PART_BYTES
    while text and end < len(text) and (cut := WHITE_SPACE.search(text, end)):
        piece = text[start : cut.start()]
        before, *last = piece.rsplit(None, SHINGLE_WORDS - 1) or [b""]
        if len(last) == SHINGLE_WORDS - 1:
            pieces.append(piece)
            start += len(before)
            end = start
        end = max(end, cut.start()) + PART_BYTES
    rest = text[start:] if pieces else text
    return pieces if pieces and len(rest.split(None, SHINGLE_WORDS - 1)) < SHINGLE_WORDS else [*pieces, rest]


def unique_shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after the other, and how many each has."""
    pieces = [cut_text(text) for text in texts]
    shingles, counts = piece_shingles([piece for some in pieces for piece in some])
    if len(counts) == len(texts):
        return shingles, counts
    ends = np.append(0, counts.cumsum())[np.cumsum([0, *map(len, pieces)])]
    found = [np.unique(shingles[a:b]) for a, b in pairwise(ends.tolist())]
    return np.concatenate(found), np.array([len(some) for some in found])


def piece_shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """``unique_shingles`` of texts that are not long.

    Works on about ``PART_BYTES`` of text at a time, since hashing takes many times the memory of its result.
    """
    ends = np.cumsum([len(text or b"") for text in texts], dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PART_BYTES, prepend=0))
    found = []
    for start, end in pairwise([0, *cuts[cuts > 0].tolist(), len(texts)]):
        shingles, counts = shingle_hashes(texts[start:end])
        text = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((shingles, text))
        shingles, text = shingles[order], text[order]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[: len(text)]
        found.append((shingles[new], np.bincount(text[new], minlength=end - start)))
    shingles, counts = zip(*found, strict=True)
    return np.concatenate(shingles), np.concatenate(counts)


def sketch(texts: DataFrame) -> DataFrame:
    """``row_key``, ``n_shingles``, the set's own hash in two columns, and its table ``keys`` (null without words)."""

    def run(batches):
        for batch in batches:
            for part in parts_of(batch):
                shingles, counts = unique_shingles(utf8(part, "text"))
                full = np.flatnonzero(counts)
                starts = (counts.cumsum() - counts)[full]
                hashes = np.zeros((2, len(counts)), _U)
                keys = np.empty((0, COLLECTION**2), _U)
                if len(full):
                    hashes[:, full] = [np.add.reduceat(mixed(shingles + _U(salt)), starts) for salt in (1, 2)]
                    keys = table_keys(shingles, starts)
                rows = np.full(len(counts), None, object)
                rows[full] = [k.view(np.int64) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row_key"], pa.array(counts.astype(np.int64)), *(pa.array(h.view(np.int64)) for h in hashes),
                        pa.array(rows, pa.list_(pa.int64())),
                    ],
                    names=["row_key", "n_shingles", "set_a", "set_b", "keys"],
                )

    fields = "row_key long, n_shingles long, set_a long, set_b long, keys array<long>"
    return map_batches(texts.select("row_key", "text"), run, fields)


def groups_of(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set of its component, where sets are linked at a similarity of ``percent``.

    Searches breadth first: each set is compared with all sets not reached yet, so a set is compared with few others
    once its component is found.
    """
    _, ids = np.unique(shingles, return_inverse=True)
    starts = counts.cumsum() - counts
    root = np.arange(len(counts))
    marked = np.zeros(ids.max(initial=-1) + 1, np.int32)
    left, left_ids, left_starts = np.arange(len(counts)), ids, starts
    queue: list[int] = []
    while len(left):
        if queue:
            node = queue.pop()
            own = ids[starts[node] : starts[node] + counts[node]]
            marked[own] = 1
            common = np.add.reduceat(marked[left_ids], left_starts)
            marked[own] = 0
            reached = 100 * common >= percent * (counts[node] + counts[left] - common)
            root[left[reached]] = root[node]
            queue += left[reached].tolist()
        else:
            reached = np.arange(len(left)) == 0
            queue.append(int(left[0]))
        if reached.any():
            left_ids = left_ids[np.repeat(~reached, counts[left])]
            left = left[~reached]
            left_starts = counts[left].cumsum() - counts[left]
    return root


def confirmed_links(texts: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the rows of each candidate group (``row_key``, ``cluster``, ``n_shingles``) whose
    full sets are connected.

    A group whose sets would not fit one task is cut into blocks, and every pair of blocks is searched.
    """
    size = candidates.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("row_key"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other))
    # With several blocks, a block's own pair (b, b) is contained in its pairs with the others.
    tasks = (
        candidates.join(size, "cluster").withColumn("block", block)
        .withColumn("pair", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.filter(pairs, lambda p: F.floor(p / F.col("blocks")) != p % F.col("blocks")))))
        .select("row_key", F.struct("cluster", "pair").alias("task"))
    )

    def run(batches):
        def links(keys: list[int], words: list[bytes]):
            found = groups_of(*unique_shingles(words), percent)
            keys = np.array(keys, np.int64)
            other = np.flatnonzero(found != np.arange(len(found)))
            return keys[other], keys[found[other]]

        task, keys, words = None, [], []
        for batch in (part for whole in batches for part in parts_of(whole)):
            out = [(np.empty(0, np.int64),) * 2]
            for cluster, pair, key, text in zip(*(batch[c].to_pylist() for c in ("cluster", "pair", "row_key")), utf8(batch, "text"), strict=True):
                if (cluster, pair) != task:
                    if len(keys) > 1:
                        out.append(links(keys, words))
                    task, keys, words = (cluster, pair), [], []
                keys.append(key), words.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*out, strict=True)], names=["a", "b"])
        if len(keys) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in links(keys, words)], names=["a", "b"])

    # Each text moves once to its row's tasks, then with each task.
    rows = texts.select("row_key", "text").join(tasks, "row_key").select("task.cluster", "task.pair", "row_key", "text")
    return map_batches(rows.repartition("cluster", "pair").sortWithinPartitions("cluster", "pair", "row_key"), run, "a long, b long")


def components_of(keyed: DataFrame, percent: int) -> DataFrame:
    """``row_key``, ``n_shingles`` and ``root`` (the smallest row of its component) of texts with unique keys."""
    spark = keyed.sparkSession
    sketches = written(spark, sketch(keyed), "near-sketches")

    # Equal sets are one node, named by their smallest row.
    sets = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("row_key").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    met = sets.select("node", F.explode("keys").alias("key"))
    shared = met.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    clusters = connected_components(met.join(shared, "key").select(F.col("node").alias("a"), "b"))
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("row_key", "cluster")
    candidates = clusters.join(sketches.select("row_key", "n_shingles"), "row_key")
    components = connected_components(confirmed_links(keyed, candidates, percent))

    names = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row_key").alias("node"), F.count(F.lit(1)).alias("copies"))
    names = names.join(components, "node", "left").select("set_a", "set_b", "copies", F.coalesce("root", "node").alias("root"))
    names = written(spark, names, "near-sets")
    # Copies of one text would all meet in one task. Sets that hold more than their share of the rows are so few that every
    # task can hold them; the others are joined by their hashes.
    frequent = F.col("copies") * MOST_FREQUENT_SETS > sketches.count()
    rows = sketches.select("row_key", "n_shingles", "set_a", "set_b").join(F.broadcast(names.where(frequent).drop("copies")), ["set_a", "set_b"], "left")
    others = rows.where("n_shingles > 0 AND root IS NULL").drop("root").join(names.where(~frequent), ["set_a", "set_b"])
    named = rows.where("n_shingles = 0 OR root IS NOT NULL").select("row_key", "n_shingles", F.coalesce("root", "row_key").alias("root"))
    return named.union(others.select("row_key", "n_shingles", "root"))


def find_near_duplicates(docs: DataFrame, percent: int = 80, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of five-word shingles (the whole text if shorter) share ``percent`` of their
    union; ``component_id`` is the smallest id reachable over links. Words are parted by ASCII white space and compared
    with A-Z in lower case. Null, empty and blank texts have no shingles and no links. Rows with null or repeated ids
    are documents of their own. Two tables meet a pair at 85 % with a chance of 99.99 %, at 80 % of 99.9 %; pairs with
    common near duplicates are found through those as well.
    """
    keyed = with_row_key(docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")), "id", "near-rows")
    ids = keyed.select("row_key", "id")
    found = components_of(keyed, percent).join(ids, "row_key").join(ids.toDF("root", "component_id"), "root")
    return found.select(F.col("id").alias(row_id), "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, percent: int = 80, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest id stays, of equal ids one."""
    docs, given = set_aside(docs, "row_key")
    keyed = with_row_key(docs, row_id, "near-rows")
    found = components_of(keyed.select("row_key", F.col(text).alias("text")), percent)
    return keyed.join(found.where("row_key != root").select("row_key"), "row_key", "left_anti").drop("row_key").withColumnsRenamed(given)
