"""The text queries over whole tables against direct versions of what they promise."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import corpus_pipeline
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from plateflow.llm import queries
from tests.conftest import data_dir
from tests.llm.test_operators import PATTERN


def rows(name: str) -> list[dict]:
    return pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet").to_pylist()


def hexdigest(text) -> str:
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def found(spark, query, columns: str) -> list[tuple]:
    return sorted(map(tuple, query(spark, data_dir("sf0.001")).select(*columns.split()).collect()), key=str)


def same(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want) and got == sorted(want, key=str)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents():
    return {row["doc_id"]: row["text"] for row in rows("documents")}


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoded_documents(spark, documents, encoding):
    want = []
    for doc, text in documents.items():
        ids = encoding.encode_ordinary(text or "")
        want.append((doc, len(ids), hexdigest(",".join(map(str, ids))), hexdigest(text or "")))
    same(found(spark, queries.encode_documents, "doc_id n_tokens ids_sha256 decoded_sha256"), want)


def benchmark_hits(text: str | None, windows: dict[tuple, set[str]]) -> tuple[int, int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
    hit, items = set(), set()
    for size in {len(window) for window in windows}:
        for at in range(len(words) - size + 1):
            if named := windows.get(tuple(words[at : at + size])):
                hit.update(range(at, at + size))
                items |= named
    return len(words), len(hit), sorted(items)


@pytest.fixture(scope="module")
def windows():
    held = defaultdict(set)
    for item in rows("benchmark"):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(item["text"]))
        for at in range(max(1, len(words) - 12) if words else 0):
            held[tuple(words[at : at + 13])].add(str(item["item_id"]))
    return held


def test_benchmark_overlap(spark, documents, windows):
    want = []
    for doc, text in documents.items():
        n_words, n_hit, items = benchmark_hits(text, windows)
        want.append((doc, n_words, n_hit, len(items), hexdigest(",".join(items)), n_hit > 0 and 20 * n_hit >= n_words))
    assert any(row[-1] for row in want)
    same(found(spark, queries.benchmark_overlap, "doc_id n_words n_hit n_items items_sha256 contaminated"), want)


def test_resharded_documents(spark, documents):
    got = queries.reshard_documents(spark, data_dir("sf0.001")).collect()
    texts = {doc: (text or "").encode() for doc, text in documents.items()}
    same([(r.doc_id, r.size, r.text_crc32) for r in sorted(got, key=str)], [(r.doc_id, len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in got])
    shards = defaultdict(list)
    for row in got:
        shards[row.shard].append(row)
    assert len(got) == len(texts) and set(shards) <= set(range(24)) and {row.law for row in got} == {"bytes"}
    assert all(sorted(row.slot for row in held) == list(range(len(held))) for held in shards.values())
    sizes = [sum(row.size for row in held) for held in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(row.size for row in got)


def test_nearest_embeddings(spark):
    vectors = {
        row["vec_id"]: np.floor(np.array(row["embedding"], float) * 1024).astype(int)
        for row in rows("embeddings") if row["embedding"] and None not in row["embedding"] and np.isfinite(row["embedding"]).all()
    }
    want = []
    for query in (i for i in vectors if i % 100 == 0):
        best = sorted((-int(vectors[query] @ vector), i) for i, vector in vectors.items() if i != query)[:10]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    same(found(spark, queries.nearest_embeddings, "query_id rank vec_id score"), want)


def test_judged_pages(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    want = []
    for page in rows("pages"):
        _, mark, rest = (page["url"] or "").partition("://")
        host = re.match("[^/?#]*", rest)[0] if mark else ""
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = fold(host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want.append((page["page_id"], host, path, rule, verdict))
    assert len({row[-2] for row in want}) > 2
    same(found(spark, queries.judge_pages, "page_id host path rule verdict"), want)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    return {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, documents):
    sets = {doc: shingles(text) for doc, text in sorted(documents.items())}
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if b < a and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    want = [(doc, len(sets[doc]), root[doc], doc == root[doc]) for doc in sets]
    assert not all(row[-1] for row in want)
    same(found(spark, queries.near_duplicate_documents, "doc_id n_shingles component_id kept"), want)


def test_repeated_text(spark, documents):
    seen: set[bytes] = set()
    want = []
    for doc, text in sorted(documents.items()):
        raw = (text or "").encode()
        cut = np.zeros(len(raw) + 2, bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                cut[at + 1 : at + 101] = True
            seen.add(raw[at : at + 100])
        kept = np.frombuffer(raw, np.uint8)[~cut[1:-1]].tobytes()
        want.append((doc, len(raw), len(raw) - len(kept), int((cut[1:] & ~cut[:-1]).sum()), hexdigest(kept)))
    assert any(row[2] for row in want)
    same(found(spark, queries.cut_repeated_text, "doc_id n_bytes n_removed n_spans kept_sha256"), want)


def test_every_stage_of_the_pipeline(spark, documents, windows, encoding):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [{row.doc_id: row.text for row in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(spark, stage(spark, docs, folder), "stage-test")
        assert docs.columns == columns
        kept.append({row.doc_id: row.text for row in docs.collect()})
        assert kept[-1].keys() <= kept[-2].keys()
    given, known, single, cut, clean = kept
    assert all(known.get(doc, text) == text for doc, text in given.items()) and len(known) > 0.9 * sum(len(fold(t).split()) > 5 for t in given.values())
    sets = [shingles(text) for text in single.values()]
    assert not any(100 * len(a & b) >= 80 * len(a | b) > 0 for i, a in enumerate(sets) for b in sets[:i])
    # What the cut left is in the order of the text it comes from.
    assert all(all(character in rest for character in cut[doc]) for doc, rest in ((doc, iter(single[doc])) for doc in cut))
    for doc, text in cut.items():
        n_words, n_hit, _ = benchmark_hits(text, windows)
        assert (doc in clean) != (n_hit > 0 and 20 * n_hit >= n_words)
    encoded = corpus_pipeline.encode_texts(spark, docs, folder).collect()
    assert {row.doc_id: row.token_ids for row in encoded} == {doc: encoding.encode_ordinary(text) for doc, text in clean.items()}
    assert all(row.decodes for row in encoded)
