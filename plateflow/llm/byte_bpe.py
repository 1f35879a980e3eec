"""Byte-level BPE through sentencepiece.

A rank file (base64 token and rank per line) is serialised directly as a sentencepiece BPE model: every byte is
written as one printable character, a piece scores its negative rank, and normalisation is the identity. The BPE
encoder merges the best-scored adjacent pair first, which is the lowest rank first. Texts are split by the
vocabulary's pattern and each match is encoded by itself; decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from plateflow.llm.rows import add_arrow_columns, lists_of, utf8

# Split pattern of the rank files; \p{White_Space} is what \s means to their own tokenizer.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Longer matches are rare and are not kept in a task's cache; the cache starts anew at this many entries.
CACHED_LENGTH, CACHED_PIECES = 40, 200_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order; ranks must run from 0 without gaps. Only the driver reads the file."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line.strip())
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0 to {len(ranked) - 1}")
    return [token for _, token in ranked]


def byte_characters() -> dict[int, int]:
    """A printable, non-space character for each byte: itself where it is one, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 0x100 + i for i, b in enumerate(others)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes (length-delimited), int (varint) or float (32 bits)."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i`` is ``tokens[i]``; one unknown piece follows them."""
    characters = byte_characters()
    pieces = [
        _field(1, token.decode("latin-1").translate(characters).encode()) + _field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    trainer = _field(3, 2) + _field(40, len(tokens)) + _field(41, 2**31) + _field(42, 2**31) + _field(43, 2**31)
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in [*pieces, unknown]) + _field(2, trainer) + _field(3, identity)


class PieceEncoder(dict):
    """Ids of split matches as little-endian 32-bit integers, computed once per distinct match."""

    def __init__(self, tokens: list[bytes], model: bytes):
        super().__init__()
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.characters = byte_characters()

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.whole.get(raw)  # a match that is itself a token stays whole, reachable by merges or not
        if rank is None:
            mapped = raw.decode("latin-1").translate(self.characters)
            ids = np.array(self.processor.encode(mapped, out_type=int), "<i4").tobytes()
        else:
            ids = struct.pack("<i", rank)
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids


def encode(df: DataFrame, tokens: list[bytes], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``token_ids`` (array of int), the ids of each whole text.

    A null or empty text has no ids. Bytes that are not UTF-8 count as U+FFFD. An existing ``token_ids`` is
    replaced; all other columns and repeated rows stay.
    """
    shared = df.sparkSession.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))

    def prepare():
        pieces, split = PieceEncoder(*shared.value), regex.compile(pattern).findall

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = []
            for raw in utf8(batch, text):
                if len(pieces) > CACHED_PIECES:
                    pieces.clear()
                rows.append(b"".join(map(pieces.__getitem__, split((raw or b"").decode("utf-8", "replace")))))
            ids = pa.array(np.frombuffer(b"".join(rows), "<i4"))
            return [lists_of(ids, [len(row) // 4 for row in rows])]

        return compute

    return add_arrow_columns(df, "token_ids array<int>", prepare)


def decode(df: DataFrame, tokens: list[bytes], ids: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded`` (binary), the bytes its ids stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(tokens)

    def prepare():
        token = shared.value.__getitem__

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(ids))
            return [pa.array([b"".join(map(token, row.as_py() or ())) for row in column], pa.binary())]

        return compute

    return add_arrow_columns(df, "decoded binary", prepare)
