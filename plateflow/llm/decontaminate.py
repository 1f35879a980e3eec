"""Benchmark decontamination by Wu-Manber search over words.

Benchmark texts are cut into windows of consecutive words. A shift table over blocks of words says how far the
search may jump because no window can end there; where it may not jump, the block's bucket names the windows that
end with it, and comparing the words confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.rows import add_arrow_columns, byte_size, utf8

WINDOW_WORDS = 13
BLOCK_WORDS = 3
# Benchmark text held by one search; a larger benchmark is searched in several passes over the documents.
PASS_BYTES = 32_000_000

# Letters fold to lower case; every other ASCII character but digits separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


class WindowSearch:
    """Wu-Manber tables for windows of at least ``shortest`` words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]]):
        self.windows = windows
        self.shortest = min(map(len, windows))
        self.block = min(BLOCK_WORDS, self.shortest)
        self.jump = self.shortest - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for window in windows:
            for end in range(self.block, self.shortest + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), self.shortest - end)
            self.buckets[block].append(window)

    def occurrences(self, words: tuple[bytes, ...]):
        """(start, window) of every occurrence in ``words``."""
        shift, block, jump, shortest, end = self.shift.get, self.block, self.jump, self.shortest, self.shortest
        while end <= len(words):
            last = words[end - block : end]
            if step := shift(last, jump):
                end += step
                continue
            start = end - shortest
            for window in self.buckets[last]:
                if words[start : start + len(window)] == window:
                    yield start, window
            end += 1


def benchmark_searches(items: list[tuple[str, bytes | None]], size: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search for the full windows, whose jumps are long, and one for items too short to fill a window."""
    groups: dict[bool, dict[tuple[bytes, ...], set[str]]] = {True: defaultdict(set), False: defaultdict(set)}
    for item, text in items:
        words = tuple(words_of(text))
        for start in range(max(1, len(words) - size + 1) if words else 0):
            groups[len(words) >= size][words[start : start + size]].add(item)
    return [WindowSearch(windows) for windows in groups.values() if windows]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching [start, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word positions [start, end) inside benchmark windows) and
    ``hit_items`` (ids of the items whose windows occur, as sorted strings).

    A null or empty text has no words. Items without words match nothing; a null item id reads as the empty
    string; rows that share an id are one item. Existing columns of the three names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).cast("binary").alias("text")
    )
    total = items.agg(F.sum(byte_size("text"))).first()[0] or 0
    passes = total // PASS_BYTES + 1
    span_type = "array<struct<start:int,end:int>>"
    spans_of = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    found = docs.withColumns(
        {"hit_spans": F.array().cast(span_type), "hit_items": F.array().cast("array<string>")}
    )
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        shared = spark.sparkContext.broadcast([(row.item, bytes(row.text or b"")) for row in block])

        def prepare(shared=shared):
            searches = benchmark_searches(shared.value)

            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                counts, spans, hits = [], [], []
                before = zip(batch["hit_spans"].to_pylist(), batch["hit_items"].to_pylist(), strict=True)
                for raw, (marked, named) in zip(utf8(batch, text), before, strict=True):
                    words, names = tuple(words_of(raw)), set(named)
                    marks = [(mark["start"], mark["end"]) for mark in marked]
                    for search in searches:
                        for start, window in search.occurrences(words):
                            marks.append((start, start + len(window)))
                            names |= search.windows[window]
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in merged(marks)])
                    hits.append(sorted(names))
                return [
                    pa.array(counts, pa.int64()), pa.array(spans, spans_of), pa.array(hits, pa.list_(pa.string()))
                ]

            return compute

        found = add_arrow_columns(found, f"n_words long, hit_spans {span_type}, hit_items array<string>", prepare)
    return found


def contaminated(hit_words, n_words):
    """A text is contaminated when at least a twentieth of its words lies in benchmark windows."""
    return (hit_words > 0) & (20 * hit_words >= n_words)


def hit_words():
    """Words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
