"""Token alignment against a direct version with both tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from plateflow.llm import queries, token_alignment
from tests.conftest import data_dir

# Made-up texts with special names, byte tokens, a character that the second tokenizer reads as a space, and blanks.
TEXTS = [
    None, "", " ", "a", "The  quick\n\nbrown fox <s> jumps <|endoftext|> over 12345 ☃☃ dogs", "état \x1c naïve\t\tcafé 日本語 🙂", "a▁b c",
    "the the the of of", "the the of and", "x" * 3000 + " y", " leading and trailing ", "ﬁne №5 ½ é", "it's we'll non-breaking  wide",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in queries.ALIGNED_FILES]


def aligned_directly(texts, files):
    """Per text: token and group counts, links that are the most frequent of their second id, summed counts, groups."""
    first, second = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte = {c: b for b, c in token_alignment.byte_characters().items()}

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        groups = []
        if text:
            sides = [
                [(i, bytes(byte[ord(c)] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids],
                [(i, second_bytes(i)) for i in second.encode(text)],
            ]
            if all(b"".join(raw for _, raw in side) == b" " + text.encode() for side in sides):
                n = [len(side) for side in sides]
                at, ends, group = [0, 0], [0, 0], ([], [])
                while at[0] < n[0] or at[1] < n[1]:
                    side = 0 if ends[0] <= ends[1] else 1
                    token, raw = sides[side][at[side]]
                    at[side], ends[side] = at[side] + 1, ends[side] + len(raw)
                    group[side].append(token)
                    if ends[0] == ends[1]:
                        groups.append(group)
                        group = ([], [])
        rows.append(groups)
    counts = Counter((a[-1], b[-1]) for groups in rows for a, b in groups)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    return [
        (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
            sum(counts[a[-1], b[-1]] == highest[b[-1]] for a, b in groups), sum(counts[a[-1], b[-1]] for a, b in groups),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
        )
        for groups in rows
    ]


@pytest.mark.parametrize("frequent", [1_000_000, 5, 0])
def test_alignment_equals_direct_version(spark, monkeypatch, files, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    first, second = token_alignment.read_tokenizers(*files)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string").repartition(3)
    aligned = token_alignment.align_tokens(docs, first, second)
    scores = {r.doc_id: (r.n_best, r.count_sum) for r in token_alignment.score_links(aligned, first, second).collect()}
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, *scores[r.doc_id], r.groups) for r in aligned.collect()}
    want = aligned_directly(TEXTS, files)
    assert [found[i] for i in range(len(TEXTS))] == want
    assert sum(row[0] == 0 for row in want) < len(TEXTS) - 5


def test_texts_in_pieces_have_the_same_tokens(monkeypatch, files):
    align = token_alignment.Aligner(*token_alignment.read_tokenizers(*files))
    text = " ".join(t for t in TEXTS if t and "▁" not in t).encode()
    whole = align([text, b"", text])
    monkeypatch.setattr(token_alignment, "PIECE_CHARACTERS", 3)
    assert align([text, b"", text]) == whole and whole[0][0].as_py() > 100


def test_no_documents_and_repeated_ids(spark, files):
    tokenizers_read = token_alignment.read_tokenizers(*files)
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (None, None)], "doc_id long, text string")
    scores = token_alignment.score_links(token_alignment.align_tokens(docs, *tokenizers_read), *tokenizers_read).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in scores) == [(0, 0), (0, 3), (1, 5), (1, 5)]
    assert token_alignment.score_links(token_alignment.align_tokens(docs.limit(0), *tokenizers_read), *tokenizers_read).count() == 0


def test_documents_equal_direct_version(spark, files):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    found = queries.align_document_tokens(spark, folder).orderBy("doc_id").collect()
    want = aligned_directly([d.text for d in docs], files)
    assert [tuple(r) for r in found] == [
        (d.doc_id, a, b, n, n, best, total, hashlib.sha256(groups.encode()).hexdigest() if a else "")
        for d, (a, b, n, best, total, groups) in zip(docs, want, strict=True)
    ]
