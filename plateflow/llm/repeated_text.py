"""Removal of passages that repeat earlier text, byte-exact across the whole corpus.

Every string of ``LENGTH`` bytes that also starts earlier (in an earlier document, or earlier in its own) is cut out.

1. Each string is filed under its smallest k-gram hash. Neighbouring strings mostly share it, so a text becomes runs
   of strings, and equal strings always meet under one key.
2. Runs that agree in full with an earlier run repeat it. Runs that share only the key may agree in part.
3. Of those, the bytes are fetched and their suffixes sorted: a merge sort in which two suffixes are compared by
   their common extension, found by binary search over prefix polynomial hashes. Suffixes that agree over the whole
   length lie together, are compared byte by byte, and all but the earliest repeat it.
4. The repeated strings of each document are joined to spans and cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.hashes import PrefixHashes, mixed
from plateflow.llm.rows import add_arrow_columns, map_batches, parts_of, set_aside, utf8, with_row_key, written

LENGTH = 100
# Bytes of the k-grams whose smallest hash files a string. Strings under very common keys are filed once more by
# longer k-grams, so that no key gathers a large part of the corpus.
GRAM, LONG_GRAM = 24, 92
# A key is common if it occurs this often in a sample of about so many documents; at most so many keys are common.
COMMON_IN_SAMPLE, SAMPLE_DOCUMENTS, MOST_COMMON_KEYS = 10, 5_000, 50_000
# Text hashed at a time; longer texts are hashed in pieces that overlap by one string.
PIECE = 1 << 20
# Runs whose bytes are sorted at a time; all runs of one key are always sorted together.
PARTS_COMPARED = 10_000

RUN_COLUMNS = ["key", "content", "row_key", "place"]

_U = np.uint64


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    out, size = values, 1
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    count = len(values) - width + 1
    return np.minimum(out[:count], out[width - size : width - size + count])


def runs_of(pieces: list[bytes], gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings filed under one key: piece, start in it, strings, key and hash of all its bytes.

    No string crosses from one piece into the next.
    """
    sizes = np.array([len(p) for p in pieces])
    if not len(sizes) or sizes.sum() < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, _U, _U))
    ends = sizes.cumsum()
    hashes = PrefixHashes(b"".join(pieces))
    grams = hashes.grams(gram)
    keys = smallest_within(grams, LENGTH - gram + 1)
    count = len(keys)
    # Strings that start in a piece's last LENGTH - 1 bytes would cross its end.
    crossing = np.zeros(count + 1, np.int32)
    np.add.at(crossing, np.minimum(np.maximum(ends - LENGTH + 1, ends - sizes), count), 1)
    np.add.at(crossing, np.minimum(ends, count), -1)
    inside = crossing.cumsum()[:count] == 0
    # A run ends where the key changes, where its k-gram was the string's first, and at the ends of pieces.
    change = np.ones(count, bool)
    change[1:] = (keys[1:] != keys[:-1]) | (grams[: count - 1] == keys[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(change)
    end = np.append(start[1:], count)
    start, end = start[inside[start]], end[inside[start]]
    piece = np.searchsorted(ends, start, "right")
    return piece, start - (ends - sizes)[piece], end - start, keys[start], mixed(hashes.ranges(start, end + LENGTH - 1))


def pieces_of(keys: list[int], texts: list[bytes | None]):
    """Lists of (row key, offset, bytes) of about ``PIECE`` bytes each."""
    group, size = [], 0
    for key, text in zip(keys, texts, strict=True):
        for offset in range(0, max(len(text or b"") - LENGTH + 1, 0), PIECE):
            part = text[offset : offset + PIECE + LENGTH - 1]
            group.append((key, offset, part))
            size += len(part)
            if size >= PIECE:
                yield group
                group, size = [], 0
    if group:
        yield group


def filed_runs(group: list[tuple[int, int, bytes]], common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row key, start, strings, key and content hash of a group's runs; common keys are replaced by finer ones."""
    rows, offsets = (np.array([g[i] for g in group], np.int64) for i in (0, 1))
    piece, start, length, key, content = runs_of([g[2] for g in group], GRAM)
    hot = np.zeros(len(key), bool)
    if len(common) and len(key):
        hot = common[np.minimum(np.searchsorted(common, key), len(common) - 1)] == key
    out = [rows[piece[~hot]], offsets[piece[~hot]] + start[~hot], length[~hot], key[~hot], content[~hot]]
    if hot.any():
        where = list(zip(piece[hot].tolist(), start[hot].tolist(), length[hot].tolist(), strict=True))
        part, inner, finer, fine_key, fine_content = runs_of([group[p][2][s : s + n + LENGTH - 1] for p, s, n in where], LONG_GRAM)
        begin = offsets[piece[hot]] + start[hot]
        fine = (rows[piece[hot]][part], begin[part] + inner, finer + 128, mixed(~fine_key), fine_content)
        out = [np.concatenate(pair) for pair in zip(out, fine, strict=True)]
    return tuple(out)


def joined(row: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings given as (row key, start, number) with those that follow each other directly as one entry."""
    order = np.lexsort((start, row))
    row, start, count = row[order], start[order], count[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != (start + count)[:-1]))[: len(row)])
    return row[first], start[first], np.add.reduceat(count, first) if len(first) else count


def find_runs(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """The runs of all texts: ``key``, ``content``, ``row_key`` and ``place`` (start and number of strings in one).

    Of runs repeated within a piece only the first is passed on. The others are settled there and then: their
    ``place`` is the complement of the start, ``content`` the number of strings and ``key`` any value.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        for batch in (part for whole in batches for part in parts_of(whole)):
            for group in pieces_of(batch["row_key"].to_pylist(), utf8(batch, "text")):
                row, start, length, key, content = filed_runs(group, shared.value)
                order = np.lexsort((start, row, content, key))
                row, start, length, key, content = (x[order] for x in (row, start, length, key, content))
                new = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]))[: len(key)]
                old_row, old_start, strings = joined(row[~new], start[~new], length[~new] & 127)
                columns = (
                    (key[new].view(np.int64), mixed((old_row * 31 + old_start).view(_U)).view(np.int64)),
                    (content[new].view(np.int64), strings), (row[new], old_row),
                    ((start << 8 | length)[new], ~old_start),
                )
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=RUN_COLUMNS)

    return map_batches(texts.select("row_key", "text"), run, ", ".join(f"{c} long" for c in RUN_COLUMNS))


def common_keys(texts: DataFrame) -> np.ndarray:
    """Keys that a sample of the documents holds often. They only steer how runs are filed, never the result."""
    count = texts.count()
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(count, 1)), seed=7)

    def keys(batches):
        for batch in (part for whole in batches for part in parts_of(whole)):
            for group in pieces_of(batch["row_key"].to_pylist(), utf8(batch, "text")):
                values, times = np.unique(filed_runs(group, np.empty(0, _U))[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], names=["key", "times"])

    often = map_batches(sample.select("row_key", "text"), keys, "key long, times long").groupBy("key")
    found = often.agg(F.sum("times").alias("times")).where(F.col("times") >= COMMON_IN_SAMPLE)
    found = found.orderBy(F.desc("times"), "key").limit(MOST_COMMON_KEYS).collect()
    return np.sort(np.array([row.key for row in found], np.int64).view(_U))


def compare_runs(runs: DataFrame) -> DataFrame:
    """Repeated strings (``key`` null, ``start``, ``strings``) and, where several contents share a key, the first run
    of each (``key``, ``start`` as in ``place``, ``strings`` null)."""

    def run(batches):
        # Of the key that the last batch ended with: its last content, and its only first run if not yet passed on.
        last_key = last_content = waiting = None
        for batch in batches:
            key, content, row, place = (column.to_numpy() for column in batch.columns)
            if not len(key):
                continue
            settled = place < 0
            new_key = np.append(key[0] != last_key, key[1:] != key[:-1])
            new = new_key | np.append(content[0] != last_content, content[1:] != content[:-1])
            group = new_key.cumsum()
            several = np.bincount(group, new & ~settled) > 1
            passed = []
            if not new_key[0]:  # the last batch's key goes on
                several[0] = waiting is None or (new & (group == 0)).any()
                if waiting is not None and several[0]:
                    passed.append(waiting)
            if several[group[-1]]:
                waiting = None
            elif new_key.any():
                first = np.flatnonzero(new_key)[-1]
                waiting = (key[first], row[first], place[first])
            last_key, last_content = key[-1], content[-1]

            firsts = new & several[group] & ~settled
            repeats = ~new & ~settled
            rows = np.concatenate([row[settled], row[repeats], row[firsts], np.array([w[1] for w in passed], np.int64)])
            starts = np.concatenate(
                [~place[settled], place[repeats] >> 8, place[firsts], np.array([w[2] for w in passed], np.int64)]
            )
            keys = np.concatenate([row[settled], row[repeats], key[firsts], np.array([w[0] for w in passed], np.int64)])
            known = np.concatenate([content[settled], place[repeats] & 127])
            partial = np.arange(len(rows)) >= len(known)
            strings = np.concatenate([known, np.zeros(len(rows) - len(known), np.int64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, mask=~partial), pa.array(rows), pa.array(starts), pa.array(strings, mask=partial)],
                names=["key", "row_key", "start", "strings"],
            )

    ordered = runs.repartition("key").sortWithinPartitions(*RUN_COLUMNS)
    return map_batches(ordered, run, "key long, row_key long, start long, strings long")


def sorted_suffixes(hashes: PrefixHashes, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Indices that sort suffixes of ``LENGTH`` bytes within their groups (``group`` ascending), equal ones stably.

    A bottom-up merge sort over all groups at once: every suffix finds its place in the neighbouring block by binary
    search, and each comparison finds the common extension by binary search over the prefix hashes.
    """
    data, count = hashes.data, len(start)
    order = np.arange(count)
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - first
    width = 1

    def extension(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = np.zeros(len(a), np.int64)
        step = 64
        while step:
            longer = np.minimum(common + step, LENGTH)
            same = hashes.ranges(a, a + longer) == hashes.ranges(b, b + longer)
            common = np.where(same, longer, common)
            step //= 2
        return common

    while width < size.max(initial=0):
        active = np.flatnonzero(size > width)
        inner = active - first[active]
        block = inner // width
        begin = first[active] + (block ^ 1) * width
        end = np.minimum(begin + width, first[active] + size[active])
        begin = np.minimum(begin, end)
        low, high = begin.copy(), end.copy()
        own = start[order[active]]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = own[open_], start[order[middle]]
            common = extension(a, b)
            equal = common == LENGTH
            inside = np.minimum(common, LENGTH - 1)
            # The left block's suffixes go before equal ones of the right block.
            other_first = np.where(equal, block[open_] % 2 == 1, data[b + inside] < data[a + inside])
            low[open_] = np.where(other_first, middle + 1, low[open_])
            high[open_] = np.where(other_first, high[open_], middle)
        merged = order.copy()
        merged[first[active] + block // 2 * 2 * width + inner % width + low - begin] = order[active]
        order, width = merged, 2 * width
    return order


def repeated_strings(rows: np.ndarray, places: np.ndarray, keys: np.ndarray, parts: list[bytes]) -> np.ndarray:
    """(row key, start) of the strings in ``parts`` that also start earlier; every key's parts must be complete."""
    lengths = places & 127
    hashes = PrefixHashes(b"".join(parts))
    begins = np.array([len(p) for p in parts]).cumsum() - lengths - LENGTH + 1
    # Equal strings have their smallest k-gram at the same distance, so only those are compared.
    gram = np.where(places & 128, LONG_GRAM, GRAM)
    anchor = np.empty(len(parts), np.int64)
    for size in (GRAM, LONG_GRAM):
        chosen = np.flatnonzero(gram == size)
        grams = hashes.grams(size)
        for some in np.array_split(chosen, len(chosen) // 5_000 + 1):
            last = (begins + lengths - 1)[some]
            anchor[some] = last + grams[last[:, None] + np.arange(LENGTH - size + 1)].argmin(axis=1)
    part = np.repeat(np.arange(len(parts)), lengths)
    inner = np.arange(len(part)) - np.repeat(lengths.cumsum() - lengths, lengths)
    start, at = begins[part] + inner, (places >> 8)[part] + inner
    distance = anchor[part] - start
    order = np.lexsort((at, rows[part], distance, keys[part]))
    part, start, at, distance = part[order], start[order], at[order], distance[order]
    group = np.append(0, ((keys[part][1:] != keys[part][:-1]) | (distance[1:] != distance[:-1])).cumsum())
    ranked = sorted_suffixes(hashes, start, group)
    a, b = ranked[:-1], ranked[1:]
    near = np.flatnonzero((group[a] == group[b]) & (hashes.ranges(start[a], start[a] + LENGTH) == hashes.ranges(start[b], start[b] + LENGTH)))
    equal = np.zeros(len(near), bool)
    for some in np.array_split(np.arange(len(near)), len(near) // 10_000 + 1):
        span = np.arange(LENGTH)
        left, right = start[a[near[some]]][:, None] + span, start[b[near[some]]][:, None] + span
        equal[some] = (hashes.data[left] == hashes.data[right]).all(axis=1)
    if not equal.all():  # different bytes with one hash: compare this batch's strings themselves
        seen, found = set(), []
        for i in np.lexsort((at, rows[part])):
            string = hashes.data[start[i] : start[i] + LENGTH].tobytes()
            if string in seen:
                found.append(i)
            seen.add(string)
        repeated = np.array(found, np.int64)
    else:
        repeated = b[near]
    return np.stack([rows[part[repeated]], at[repeated]])


def compare_parts(texts: DataFrame, partial: DataFrame) -> DataFrame:
    """The strings (``row_key``, ``start``, number of ``strings``) that repeat others under their key."""
    wanted = partial.groupBy("row_key").agg(F.collect_list(F.struct("key", "start")).alias("wanted"))

    def fetch(batches):
        for batch in (part for whole in batches for part in parts_of(whole)):
            out = []
            for row, text, runs in zip(batch["row_key"].to_pylist(), utf8(batch, "text"), batch["wanted"], strict=True):
                for run in runs.as_py():
                    start = run["start"] >> 8
                    out.append((run["key"], row, run["start"], text[start : start + (run["start"] & 127) + LENGTH - 1]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["key", "row_key", "place", "part"]
            )

    def compare(batches):
        def strings(table: pa.Table):
            if table.num_rows:
                key, row, place = (table.column(i).to_numpy() for i in range(3))
                row, start = repeated_strings(row, place, key, table.column(3).to_pylist())
                found = joined(row, start, np.ones(len(row), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["row_key", "start", "strings"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < PARTS_COMPARED:
                continue
            table = pa.Table.from_batches(held)
            keys = table.column(0).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            yield from strings(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if held:
            yield from strings(pa.Table.from_batches(held))

    parts = texts.join(wanted, "row_key").select("row_key", "text", "wanted")
    parts = map_batches(parts, fetch, "key long, row_key long, place long, part binary")
    return map_batches(parts.repartition("key").sortWithinPartitions("key"), compare, "row_key long, start long, strings long")


def remove_repeats(
    docs: DataFrame, row_id: str = "doc_id", text: str = "text", whole_characters: bool = False
) -> DataFrame:
    """``docs`` with ``kept_text`` (binary) and ``removed_spans``, the byte ranges [start, end) cut out of the text.

    A byte goes if any ``LENGTH``-byte string over it also starts earlier: in a document with a smaller ``row_id``,
    or earlier in the same one. Strings are judged on the texts as given. Rows with null or repeated ids are put in
    a fixed order first (nulls before others); the later of two equal rows repeats the earlier. A null text counts as
    empty, and texts shorter than ``LENGTH`` stay whole. Cuts fall on bytes and may break a character, unless
    ``whole_characters`` asks to spare the characters that a cut would break. Existing columns of the two names are replaced.
    """
    spark = docs.sparkSession
    docs, given = set_aside(docs.drop("removed_spans", "kept_text"), "row_key", "found")
    keyed = with_row_key(docs, row_id, "repeat-rows")
    texts = keyed.select("row_key", F.col(text).alias("text"))
    compared = written(spark, compare_runs(find_runs(texts, common_keys(texts))), "repeated-runs")
    found = compared.where("key IS NULL").select("row_key", "start", "strings")
    found = found.unionByName(compare_parts(texts, compared.where("key IS NOT NULL")))
    found = found.groupBy("row_key").agg(F.collect_list(F.struct("start", "strings")).alias("found"))

    def prepare():
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            removed, kept = [], []
            for raw, marks in zip(utf8(batch, text), batch["removed_spans"], strict=True):
                raw, cut = raw or b"", []
                for start, count in sorted((m["start"], m["strings"]) for m in marks.as_py() or ()):
                    end = start + count + LENGTH - 1
                    if cut and start <= cut[-1]["end"]:
                        cut[-1]["end"] = max(end, cut[-1]["end"])
                    else:
                        cut.append({"start": start, "end": end})
                for span in cut if whole_characters else ():
                    while span["start"] < len(raw) and raw[span["start"]] & 0xC0 == 0x80:
                        span["start"] += 1
                    while span["end"] < len(raw) and raw[span["end"]] & 0xC0 == 0x80:
                        span["end"] -= 1
                removed.append(cut)
                bounds = [0, *(bound for span in cut for bound in (span["start"], span["end"])), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            return [pa.array(removed, spans), pa.array(kept, pa.binary())]

        return compute

    marked = keyed.join(found, "row_key", "left").drop("row_key").withColumnRenamed("found", "removed_spans").withColumnsRenamed(given)
    return add_arrow_columns(marked, "removed_spans array<struct<start:long,end:long>>, kept_text binary", prepare)
