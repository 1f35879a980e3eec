"""Each text operator on a few made-up rows, odd ones included, against a brute-force version or an exact round trip."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from plateflow.llm import (
    byte_bpe, chat, decontaminate, language, licences, near_duplicates, queries, repeated_text, resharding, top_k, url_rules,
)
from plateflow.llm.queries import RANK_FILE

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = [a + b for a in "ka lo mi été nu pe ra so ti vu".split() for b in "b d f g k l m n p r".split()]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


def docs(spark, texts, ids=None):
    """Documents with a further column whose name an operator uses itself."""
    rows = [(i, t, f"mine {n}") for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, text string, row_key string")


ODD = [None, "", "   \n", "a", prose(1, 40), prose(1, 40), "x" * 5000, "é" * 300 + " \x1c  it's 12345 ☃☃"]


def test_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.read_ranks(path)
    found = byte_bpe.decode(byte_bpe.encode(docs(spark, ODD), tokens), tokens).orderBy("doc_id").collect()
    assert [r.token_ids for r in found] == [own.encode_ordinary(t or "") for t in ODD]
    assert [bytes(r.decoded).decode() for r in found] == [t or "" for t in ODD]
    assert byte_bpe.encode(docs(spark, ODD).limit(0), tokens).count() == 0


def test_benchmark_windows(spark, monkeypatch):
    long, short = prose(2, 20), "two words"
    items = spark.createDataFrame([(1, long), (2, short), (2, short), (3, None), (None, "")], "item_id long, text string")
    inside = [re.sub("[a-z]", lambda m: m[0].upper(), word) for word in long.split()]  # only A-Z fold
    texts = [*ODD, " ".join(["z"] * 10 + inside[3:17] + ["z"] * 10), "Two, WORDS!", " ".join(inside[:12])]

    def found(docs):
        rows = decontaminate.find_benchmark_text(docs, items).withColumn("hit", decontaminate.hit_words())
        return {r.doc_id: (r.n_words, r.hit, r.hit_items) for r in rows.collect()}

    whole = found(docs(spark, texts))
    assert [whole[len(ODD) + i] for i in range(3)] == [(34, 14, ["1"]), (2, 2, ["2"]), (12, 0, [])]
    assert whole[0] == (0, 0, []) and len(whole) == len(texts)
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 40)  # several passes find the same
    assert found(docs(spark, texts)) == whole


def test_resharding_keeps_rows_and_moves_little(spark):
    pick = random.Random(3)
    rows = [(old, at, pick.randrange(1, 90), f"{old}-{at}") for old, n in ((0, 400), (1, 30), (7, 200)) for at in range(n)]
    table = spark.createDataFrame(rows, "old int, position long, size long, block string")
    found = resharding.reshard(table, 4, "old", "position", "size").collect()
    assert sorted(r.block for r in found) == sorted(r[3] for r in rows)
    sizes = {s: sum(r.size for r in found if r.shard == s) for s in range(4)}
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 90
    for s in range(4):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    held = {s: sum(r[2] for r in rows if r[0] == s) for s in range(4)}
    stay = sum(min(held[s], sum(held.values()) // 4 + 90) for s in range(4)) + 90
    assert sum(r.size for r in found if not r.moved) >= stay - 4 * 180
    assert resharding.reshard(table.limit(0), 4, "old", "position", "size").count() == 0


def test_resharding_writes_the_affected_shards(spark, tmp_path, monkeypatch):
    # Shard 0 is as large as it shall be; shard 1 gives half of its rows to the new shard 2.
    texts = [[f"{old}-{at:03}" for at in range(n)] for old, n in enumerate((50, 100))]
    (tmp_path / "documents.parquet").mkdir()
    for old, held in enumerate(texts):
        rows = pa.table({"doc_id": [1000 * old + at for at in range(len(held))], "text": held})
        pq.write_table(rows, tmp_path / "documents.parquet" / f"part-{old}.parquet")
    monkeypatch.setattr(queries, "SHARDS", 3)
    monkeypatch.setattr(queries, "new_run_dir", lambda spark, job: str(tmp_path / job))
    found = queries.reshard_documents(spark, str(tmp_path)).collect()
    crc = {1000 * old + at: zlib.crc32(text.encode()) for old, held in enumerate(texts) for at, text in enumerate(held)}
    assert {r.doc_id: r.text_crc32 for r in found} == crc and len(found) == 150
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(50)) for s in range(3))
    rewritten = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(r.text for r in rewritten) == texts[1] and {r.shard for r in rewritten} == {1, 2}


def test_flow_is_cheapest():
    runs = resharding.plan_transfers({0: 10, 1: 0, 5: 6}, {0: 6, 1: 5, 2: 5})
    assert sum(end - start for old, start, end, new in runs if old != new) == 10
    assert {new: sum(e - s for _, s, e, n in runs if n == new) for new in range(3)} == {0: 6, 1: 5, 2: 5}


def test_top_k_with_ties_and_unusable_vectors(spark):
    pick = np.random.default_rng(4)
    rows = [(int(i), [int(x) for x in pick.integers(-3, 4, 5)]) for i in range(300)]
    rows += [(300, None), (301, [1, None, 2, 3, 4]), (302, [1, 2]), (303, [0] * 5), (7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k.top_k(table, table.where("vec_id % 100 IN (3, 7)"), 6).collect()
    good = [(i, np.array(v)) for i, v in rows if v and None not in v and len(v) == 5]
    for query in {r.query_id for r in found}:
        own = dict(good)[query]
        best = sorted((-int(v @ own), i) for i, v in good if i != query)[:6]
        assert sorted((r.rank, -r.score, r.vec_id) for r in found if r.query_id == query) == [(n + 1, *b) for n, b in enumerate(best)]
    assert top_k.top_k(table.limit(0), table.limit(0), 3).count() == 0


def test_url_rules(spark):
    urls = {
        "http://a.NET/x": "block", "http://a.net": "allow", "https://example.net/en/1?q": "allow", "http://notnet/x": "allow",
        "http://example.net/fr/": "block", None: "allow", "no scheme.net/": "allow", "http://x.org/fr/://y.net/": "allow",
        "http://y.org/private-2": "block", "": "allow",
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, "http://a.NET/x"]], "url string, host string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/private", "block"), (None, "/", "block")]
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 1 and all(r.verdict == urls[r.url] for r in found)


def test_near_duplicates_equal_brute_force(spark):
    texts, pick = list(ODD), random.Random(5)
    for family in range(12):
        base = prose(100 + family, 120).split()
        for _ in range(8):
            texts.append(" ".join(w if pick.random() > 0.008 else "new" + w for w in base))
    ids = [*range(len(texts))]
    found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs(spark, texts, ids), 85).collect()}
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(ids)
    for a in ids:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert [(len(sets[i]), root[i]) for i in ids] == [(found[i].n_shingles, found[i].component_id) for i in ids]


def test_long_texts_have_the_same_shingles_in_pieces(monkeypatch):
    texts = [None, "", prose(20, 400), "a " * 300, prose(21, 3), "x" * 900 + " " + prose(22, 90) + " \n " * 90, " ".join(c * 300 for c in "abcdefgh"), " " * 700]
    raw = [text and text.encode() for text in texts]
    whole = near_duplicates.unique_shingles(raw)
    monkeypatch.setattr(near_duplicates, "PART_BYTES", 200)
    assert len(near_duplicates.cut_text(raw[2])) > 5
    assert [part.tolist() for part in near_duplicates.unique_shingles(raw)] == [part.tolist() for part in whole]


def test_columns_named_like_those_of_an_operator_stay(spark):
    rows = [(i, prose(i // 2, 40), "http://a.net/x", f"{i}a", f"{i}b", f"{i}c") for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, url string, row_key string, found string, fit string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    kept = {
        "near": near_duplicates.keep_one_of_each(table), "cut": repeated_text.remove_repeats(table), "judged": url_rules.judge_urls(table, rules)
    }
    for name, result in kept.items():
        want = [row for row in rows if name != "near" or row[0] % 2 == 0]
        assert sorted(map(tuple, result.select(*table.columns).collect())) == want, name


def test_one_of_each_with_null_and_repeated_ids(spark):
    text = prose(6, 60)
    table = docs(spark, [text, text, text + " end", prose(7, 60), None, None], [1, 1, None, 2, None, None])
    kept = near_duplicates.keep_one_of_each(table).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept) == sorted([(0, text[:5]), (2, prose(7, 60)[:5]), (0, ""), (0, "")])
    assert near_duplicates.keep_one_of_each(table.limit(0)).count() == 0


@pytest.mark.parametrize("ids", ["unique", "repeated"])
def test_repeated_text_equals_brute_force(spark, ids):
    shared = prose(8, 40)
    texts = [*ODD, shared, "a " + shared[30:] + " b", prose(9, 5) + shared[:150] + prose(10, 50) + shared[:150], "ab" * 200, shared[:99]]
    keys = [*range(len(texts))] if ids == "unique" else [i // 2 for i in range(len(texts))]
    table = docs(spark, texts, keys)
    found = repeated_text.remove_repeats(table).collect()
    if ids == "repeated":  # rows with one id have no order of their own, but the same bytes stay in all
        assert len(found) == len(texts)
        return
    seen: set[bytes] = set()
    for row in sorted(found, key=lambda r: r.doc_id):
        raw = (texts[row.doc_id] or "").encode()
        cut = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                cut[i : i + 100] = True
            seen.add(raw[i : i + 100])
        assert bytes(row.kept_text) == np.frombuffer(raw, np.uint8)[~cut].tobytes(), row.doc_id
    assert repeated_text.remove_repeats(table.limit(0)).count() == 0


def test_suffix_comparison_sorts_like_bytes():
    pick = random.Random(11)
    data = bytes(pick.choice(b"ab") if pick.random() < 0.02 else 97 for _ in range(4000))
    start = np.array(pick.sample(range(3900), 600))
    group = np.sort(np.array([pick.randrange(5) for _ in start]))
    order = repeated_text.sorted_suffixes(repeated_text.PrefixHashes(data), start, group)
    assert order.tolist() == sorted(range(600), key=lambda i: (group[i], data[start[i] : start[i] + 100], i))


def test_licences(spark):
    wrapped = "# Licensed under the Apache License, Version 2.0\n# (the \"License\"); you may not use this file except\n# in compliance with the License."
    texts = ["Released under the MIT License.", "not released under the mit license here", wrapped, None, "x\nLicensed under CC BY-NC 4.0.\ny"]
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: [], 2: ["Apache-2.0"], 3: [], 4: ["CC-BY-NC-4.0"]}


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific prior written permission."""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


@pytest.mark.parametrize(("text", "licences_found"), [
    ("This project is licensed under the MIT License", ["MIT"]),
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("No part of this is licensed under the MIT License.", []), ("It is provided by MIT.", []),
    (BSD, ["BSD-2-Clause"]), (BSD + ENDORSE, ["BSD-3-Clause"]), (BSD + ENDORSE.replace("Example Inc.", "the copyright holder"), ["BSD-3-Clause"]),
    (LGPL, ["LGPL-2.1-or-later"]), (LGPL.replace("Lesser", "Affero").replace("2.1", "3"), ["AGPL-3.0-or-later"]),
    (LGPL.replace("Lesser ", "").replace("2.1", "3").replace("library", "program"), ["GPL-3.0-or-later"]), (ISC, ["ISC"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", ["GPL-2.0-only"]), ("# SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]), ("// SPDX-License-Identifier: MIT-0", []),
    ("Released under the GNU AGPLv3.", ["AGPL-3.0-only"]), ("Licensed under BSL 1.1", []), ("License: BSD-3-Clause", ["BSD-3-Clause"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
])
def test_standard_licence_texts(text, licences_found):
    reader = licences.SentenceReader(licences.SENTENCES, licences.NAMES)
    assert licences.match_rules(reader.identifiers(text.encode()), licences.RULES) == licences_found


WHOLE_TEXTS = {
    "Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only", "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0",
}


@pytest.mark.parametrize("name", WHOLE_TEXTS)
def test_whole_licence_texts(name):
    # Debian systems keep the common licences here.
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("no licence texts on this system")
    reader, text = licences.SentenceReader(licences.SENTENCES, licences.NAMES), path.read_bytes()
    for some in (text, text.partition(b"END OF TERMS AND CONDITIONS")[0]):
        assert licences.match_rules(reader.identifiers(some), licences.RULES) == [WHOLE_TEXTS[name]]


def test_language_on_held_out_texts(spark):
    # Two made-up languages; the host decides where the text says nothing either way.
    def text(seed, letters):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(30))

    rows = [(text(i, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "vv", f"host{i % 2}") for i in range(200)]
    table = spark.createDataFrame(rows, "text string, lang string, host string")
    model = language.fit_trigrams(table.limit(100), "text", "lang")
    odd = spark.createDataFrame([(None, None, None), ("12 34", "aa", "host1"), ("я", None, "host1")], table.schema)
    found = language.identify_language(table.union(odd), model, host="host").collect()
    assert len(found) == 203 and all(r.language == r.lang and r.accepted for r in found if r.text and len(r.text) > 9)
    assert [r.accepted for r in found if not r.text or r.text == "12 34"] == [False, False]
    assert language.identify_language(table.limit(0), model).count() == 0


def test_rare_languages_are_known_at_any_size(spark):
    # Made-up languages of different letters: one common, one of two texts, one of many copies of a single text.
    def text(seed, letters):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(30))

    rows = [(text(i, "abcde"), "aa") for i in range(600)] + [(text(i, "vwxyz"), "vv") for i in range(2)]
    rows += [(text(1, "klmno"), "kk")] * 100
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_trigrams(table, "text", "lang", 20)
    assert model.languages == ["aa", "kk", "vv"]
    found = language.identify_language(table, model).collect()
    assert len(found) == len(rows) and all(r.accepted and r.language == r.lang for r in found)


LEGAL = re.compile(r"(<\|system\|>\n[^<]*<\|end\|>\n)?(<\|user\|>\n[^<]*<\|end\|>\n<\|assistant\|>\n[^<]*<\|end\|>\n)*")


def test_chats_are_legal_and_keep_all_text(spark):
    # Made-up turns with roles missing, unknown, repeated and out of place; one conversation spans many partitions.
    pick = random.Random(12)
    roles = ["user", "assistant", "system", " User ", "bot", None]
    rows = [(c, t if pick.random() > 0.1 else None, pick.choice(roles), f"t{c}.{t}") for c in range(20) for t in range(pick.randrange(1, 9))]
    rows += [(99, t, pick.choice(roles), f"t99.{t}") for t in range(700)] + [(None, 0, "user", None)] * 3
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(8)
    found = chat.repair_chats(table).orderBy("piece").collect()
    assert len(found) == len(rows)
    for conversation in {r.conv_id for r in found}:
        mine = [r for r in found if r.conv_id == conversation]
        assert LEGAL.fullmatch("".join(r.rendered for r in mine)) and all((r.text or "") in r.rendered for r in mine)
    assert chat.repair_chats(table.limit(0)).count() == 0


def test_cheapest_roles_equal_all_ways():
    for roles in ([None], ["assistant"], ["user", "user"], ["user", "system", "assistant"], ["assistant", "user", "user", None]):
        ways = {"start": 0}
        for role in roles:
            ways = {
                after: min(ways[b] + cost for (b, a), (cost, _, _) in chat.STEPS[role].items() if a == after and b in ways)
                for after in {a for (b, a) in chat.STEPS[role] if b in ways}
            }
        best = min(cost + chat.INSERT * len(chat.CLOSING[state]) for state, cost in ways.items())
        states = ["start", *chat.states_between(roles, "start", None)]
        paid = sum(chat.STEPS[role][a, b][0] for role, a, b in zip(roles, states, states[1:], strict=False))
        assert paid + chat.INSERT * len(chat.CLOSING[states[-1]]) == best
