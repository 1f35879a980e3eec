"""Which tokens of two tokenizers stand for the same text.

Both tokenizers encode every text, and the byte offsets at which tokens of both end cut them into groups. Most groups
are one token on either side with the same bytes. A map from each token of the first vocabulary to the token with the
same bytes in the second, made beforehand, finds those at once, and each task counts them in one vector as long as the
vocabulary. Only the pairs of the other groups are shuffled to be counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from plateflow.llm.rows import add_arrow_columns, lists_of, utf8, with_row_key, written

# Texts are encoded in pieces of about this many characters, cut where no token of either tokenizer can cross.
PIECE_CHARACTERS = 200_000
CUT = re.compile(r"(?<=\S) (?=\S)")
# Pairs that every task may hold, the most frequent ones; the links of all others are joined with their counts.
FREQUENT_PAIRS = 1_000_000
SPACE = "▁"


class ByteTokenizer:
    """A byte-level BPE tokenizer file (JSON) whose ids follow its merges; ``tokens`` are the bytes of each id."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        special = {token["content"] for token in model["added_tokens"]}
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError("the ids of the tokenizer do not follow its merges")
        byte = {chr(character): byte for byte, character in byte_characters().items()}
        known = {token: i for token, i in vocabulary.items() if token not in special}
        self.tokens = [b""] * (1 + max(vocabulary.values()))
        for token, i in known.items():
            self.tokens[i] = bytes(byte[c] for c in token)
        self.ranks = {self.tokens[i]: i for i in known.values()}

    def encoder(self) -> Callable[[str], list[int]]:
        """Encodes a text with a space before it; names of special tokens are plain text."""
        encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return lambda text: encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """A sentencepiece model, which puts a space before a text itself; ``tokens`` are the bytes of each id."""

    def __init__(self, model: bytes):
        self.model = model
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [
            b"" if pieces.is_control(i) or pieces.is_unknown(i)
            else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(pieces.get_piece_size())
        ]
        if any(CUT.search(token.decode("utf-8", "replace")) for token in self.tokens):
            raise ValueError("the model has pieces of several words")

    def encoder(self) -> Callable[[str], list[int]]:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model).encode


def read_tokenizers(byte_level: str, pieces: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """The tokenizers in two files, which only the driver reads."""
    return ByteTokenizer(Path(byte_level).read_text(encoding="utf-8")), PieceTokenizer(Path(pieces).read_bytes())


def cut_text(text: str) -> list[str]:
    """``text`` in pieces; the single spaces between them are left out, since encoding puts one before each piece."""
    pieces, start = [], 0
    while len(text) - start > PIECE_CHARACTERS and (cut := CUT.search(text, start + PIECE_CHARACTERS)):
        pieces.append(text[start : cut.start()])
        start = cut.end()
    return [*pieces, text[start:]] if text else []


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer):
        self.encoders = [tokenizer.encoder() for tokenizer in (first, second)]
        self.tokens = [first.tokens, second.tokens]
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in self.tokens]
        ids = {token: i for i, token in reversed([*enumerate(second.tokens)]) if token}
        self.same = np.array([ids.get(token, -1) for token in first.tokens])
        # An id is followed by a comma within its side of a group, by a bar or semicolon at its end.
        self.words = [f"{i}{mark}" for tokens, end in zip(self.tokens, "|;", strict=True) for mark in ("," + end) for i in range(len(tokens))]

    def encode(self, text: bytes | None) -> list[np.ndarray]:
        """The ids of both tokenizers; none if the tokens' bytes are not the text's."""
        decoded = (text or b"").decode("utf-8", "replace")
        sides = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
        for piece in cut_text(decoded) if decoded.encode() == text else ():
            raw = b" " + piece.encode()
            for side, encode, tokens in zip(sides, self.encoders, self.tokens, strict=True):
                ids = encode(piece)
                if b"".join(map(tokens.__getitem__, ids)) != raw:
                    return [side[0] for side in sides]
                side.append(np.array(ids, np.int64))
        return [np.concatenate(side) for side in sides]

    def __call__(self, texts: list[bytes | None]) -> list[pa.Array]:
        sides = list(zip(*map(self.encode, texts), strict=True))
        counts = [np.array([len(ids) for ids in side]) for side in sides]
        ids = [np.concatenate(side) for side in sides]
        ends = [lengths[i].cumsum() for lengths, i in zip(self.lengths, ids, strict=True)]
        # Both sides of a text have the same bytes, so offsets in the whole batch agree, and no group crosses texts.
        marks = np.zeros((2, 1 + ends[0][-1] if len(ends[0]) else 1), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        closes = [marks[1, ends[0]], marks[0, ends[1]]]
        last = [np.flatnonzero(c) for c in closes]
        a, b = (i[at] for i, at in zip(ids, last, strict=True))
        single = np.logical_and(*(np.diff(at, prepend=-1) == 1 for at in last)) & (self.same[a] == b)
        text = np.repeat(np.arange(len(texts)), counts[0])[last[0]]
        groups = np.bincount(text, minlength=len(texts))
        same = np.bincount(text[single], minlength=len(texts))
        others = a[~single] * len(self.tokens[1]) + b[~single]
        return [
            *(pa.array(n) for n in (*counts, groups)), pa.array(self.written_groups(ids, closes, last, counts), pa.string()),
            lists_of(pa.array(a[single].astype(np.int32)), same.tolist()), lists_of(pa.array(others), (groups - same).tolist()),
        ]

    def written_groups(self, ids, closes, last, counts) -> list[str]:
        """The groups of each text: ids joined by commas, both sides by a bar, groups by semicolons."""
        codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        group = [c.cumsum() - c for c in closes]
        after = [np.append(0, at + 1) for at in last]  # tokens of a side in all groups before the n-th
        sizes = [len(tokens) for tokens in self.tokens]
        codes[np.arange(len(ids[0])) + after[1][group[0]]] = ids[0] + closes[0] * sizes[0]
        codes[np.arange(len(ids[1])) + after[0][group[1] + 1]] = ids[1] + closes[1] * sizes[1] + 2 * sizes[0]
        ends = (counts[0] + counts[1]).cumsum().tolist()
        spans = (
            [codes[at : min(at + PIECE_CHARACTERS, end)] for at in range(start, end, PIECE_CHARACTERS)]
            for start, end in zip([0, *ends], ends, strict=False)
        )
        return ["".join("".join(map(self.words.__getitem__, some.tolist())) for some in span)[:-1] for span in spans]


def align_tokens(docs: DataFrame, first: ByteTokenizer, second: PieceTokenizer, text: str = "text") -> DataFrame:
    """``docs`` with the tokens of both tokenizers grouped: ``n_a``, ``n_b``, ``n_groups``, ``groups`` (such as
    ``5,6|7;8|9``: two tokens of the first stand for one of the second, then one for one), ``same_ids`` (first ids of
    groups of one token each with the same bytes) and ``other_links`` (the last tokens of each other group, as first id
    times the second vocabulary's size plus second id).

    The first tokenizer reads each text with a space before it, as the second does by itself. Texts that are null or
    empty, or that a tokenizer does not keep byte for byte, have no tokens. Existing columns of these names are
    replaced; all others and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def prepare():
        align = Aligner(*shared.value)
        return lambda batch: align(utf8(batch, text))

    fields = "n_a long, n_b long, n_groups long, groups string, same_ids array<int>, other_links array<long>"
    return add_arrow_columns(docs, fields, prepare)


def same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each id of the first vocabulary stands alone for the second's token with the same bytes."""

    def count(batches: Iterable[pa.RecordBatch]):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["same_ids"].flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    summed = aligned.select("same_ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[summed["id"].to_numpy()] = summed["n"].to_numpy()
    return total


def score_links(aligned: DataFrame, first: ByteTokenizer, second: PieceTokenizer, row_id: str = "doc_id") -> DataFrame:
    """One row per document of ``align_tokens``: its id, ``n_best`` and ``count_sum``.

    Every group links its last two tokens. A link counts as often as all documents together have its pair of ids;
    ``count_sum`` adds that up, and ``n_best`` is the number of links whose count is the highest of their second id.
    ``aligned`` is read several times, so it should be a written table. Documents without tokens have zeros; rows with
    null or repeated ids are documents of their own.

    What comes to the driver and to every task is as long as a vocabulary, or at most ``FREQUENT_PAIRS`` rows. The
    links of rarer pairs are joined with their counts, so no pair in that join is frequent.
    """
    spark, width = aligned.sparkSession, len(second.tokens)
    rows = with_row_key(aligned.select(F.col(row_id).alias("id"), "same_ids", "other_links"), "id", "aligned-rows")
    alone = same_counts(rows, len(first.tokens))
    pairs = rows.select(F.explode("other_links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    pairs = written(spark, pairs, "token-pairs")

    same = Aligner(first, second).same
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, same[alone > 0], alone[alone > 0])
    most = pairs.groupBy((F.col("pair") % width).alias("id")).agg(F.max("n").alias("n")).toArrow()
    np.maximum.at(highest, most["id"].to_numpy(), most["n"].to_numpy())

    # The least count at which all pairs that have it fit the tasks, a power of two.
    sizes = dict(pairs.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())
    least = next((p for p in range(65) if sum(n for power, n in sizes.items() if power >= p) <= FREQUENT_PAIRS), 65)
    frequent = pairs.where(F.floor(F.log2("n")) >= least).toArrow().sort_by("pair")
    known = [frequent[name].to_numpy() for name in ("pair", "n")]
    shared = spark.sparkContext.broadcast((alone, (alone == highest[same]), highest, *known))

    def prepare():
        alone, alone_best, highest, pair, count = shared.value

        def score(batch: pa.RecordBatch) -> list[pa.Array]:
            same, others = (batch.column(batch.schema.get_field_index(name)) for name in ("same_ids", "other_links"))

            def sums(column: pa.Array, values: np.ndarray) -> np.ndarray:
                ends = np.append(0, values.cumsum())[np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy()))]
                return np.diff(ends)

            ids, links = same.flatten().to_numpy(), others.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
            found = pair[at] == links if len(pair) else np.zeros(len(links), bool)
            n = count[at] * found if len(pair) else np.zeros(len(links), np.int64)
            best = found & (n == highest[links % width])
            return [
                pa.array(sums(same, alone_best[ids].astype(np.int64)) + sums(others, best.astype(np.int64))),
                pa.array(sums(same, alone[ids]) + sums(others, n)), lists_of(pa.array(links[~found]), sums(others, (~found).astype(np.int64)).tolist()),
            ]

        return score

    scored = add_arrow_columns(rows, "n_best long, count_sum long, rare array<long>", prepare)
    scored = written(spark, scored.select("row_key", "id", "n_best", "count_sum", "rare"), "token-scores")
    maxima = spark.createDataFrame(pa.table({"second": np.arange(width), "highest": highest}))
    counted = pairs.where(F.floor(F.log2("n")) < least).withColumn("second", F.col("pair") % width).join(F.broadcast(maxima), "second")
    rare = scored.select("row_key", F.explode("rare").alias("pair")).join(counted, "pair").groupBy("row_key").agg(
        F.sum("n").alias("more"), F.count_if(F.col("n") == F.col("highest")).alias("more_best")
    )
    return scored.join(rare, "row_key", "left").select(
        F.col("id").alias(row_id), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )
