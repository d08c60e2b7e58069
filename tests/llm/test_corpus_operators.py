"""The corpus operators against brute force, round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from adweave.llm import repeats
from adweave.llm.archives import arc_records, archive_index, convert_archives, read_arc, read_warc
from adweave.llm.contamination import contaminated_documents
from adweave.llm.licences import ANCHORS, SENTENCES, licence_matches, licence_scan, normalised
from adweave.llm.link_trust import AddressRule, judged_urls
from adweave.llm.near_duplicates import first_of_each_class, near_duplicate_classes
from adweave.llm.outliers import quality_verdicts
from adweave.llm.packing import best_fit_decreasing, packed_matrices, packed_pieces
from adweave.llm.queries import document_toxicity, tokenizer_path
from adweave.llm.repeats import removed_repeats, without_repeats
from adweave.llm.runindex import RunLengthIndex
from adweave.llm.tokens import WordTokenizer
from adweave.llm.toxicity import BlockMaxIndex, fit_toxicity, toxicity_scores, without_toxic

SCHEMA = "doc_id long, text string, lang string, source string, class_id string"
RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choice("abcdefgh") for _ in range(RANDOM.randint(2, 7))) for _ in range(3000)]


def words(n: int) -> list[str]:
    return [RANDOM.choice(VOCABULARY) for _ in range(n)]


BASE = words(200)
EDITED = [*BASE[:100], "changed", *BASE[101:]]
ROWS = [
    (1, " ".join(BASE), "en", "a", "x"),
    (2, " ".join(BASE), "en", None, None),
    (3, " ".join(EDITED), None, "a", "x"),
    (4, " ".join(words(200)), "en", "a", "x"),
    (5, " ".join(words(60) + BASE[20:90] + words(60)), "en", "a", "x"),
    (6, None, "en", "a", "x"),
    (7, "", "en", "a", "x"),
    (8, "short text", "en", "a", "x"),
    (9, " ".join(words(30_000)), "en", "a", "x"),
    (None, " ".join(words(50)), "en", "a", "x"),
    (10, "same row " * 8, "en", "a", "x"),
    (10, "same row " * 8, "en", "a", "x"),
    (11, "ünï ☃ 😀 " * 12, "de", "b", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    classes = near_duplicate_classes(docs)
    assert classes.columns == ["doc_id", "class_id", "n_links_used"]
    rows = classes.collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(ROWS)
    assert found[1] == found[2] == found[3] == 1
    assert all(found[i] == i for i in (4, 5, 6, 7, 8, 9, 10, 11))
    kept = first_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 2
    assert near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize(("copies", "most_edits"), [(250, 6), (60, 8)])
def test_near_duplicates_lose_no_link_of_a_group(spark, copies, most_edits):
    def edited(text, edits):
        text = list(text)
        for _ in range(edits):
            text[RANDOM.randrange(len(text))] = RANDOM.choice(VOCABULARY)
        return text

    base = words(150)
    texts = [edited(base, RANDOM.randint(1, most_edits)) for _ in range(copies)]
    bags = [Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in texts]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    across = [
        (a, b)
        for b in range(len(bags))
        for a in range(b)
        if found[a] != found[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()
    ]
    assert not across


def test_near_duplicates_join_a_large_group_through_any_member(spark):
    base = words(150)

    def changed(places):
        return " ".join(f"new{places}{i}" if i in places else w for i, w in enumerate(base))

    texts = [" ".join([*base[:-1], f"end{i}"]) for i in range(400)]
    # The second text of each pair is similar enough to the first only.
    for k in range(40):
        one, *more = random.Random(k).sample(range(10, 140, 6), 4)
        first = changed((one,)).split()
        texts += [" ".join(first), " ".join(f"more{k}" if i in more else w for i, w in enumerate(first))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicate_classes(rows).collect()} == {0}


@pytest.mark.parametrize("hot_bytes", [0, repeats.HOT_BYTES])
def test_repeats_equal_brute_force(docs, empty, monkeypatch, hot_bytes):
    monkeypatch.setattr(repeats, "HOT_BYTES", hot_bytes)
    got = {r.doc_id: r for r in removed_repeats(docs).collect()}
    seen: dict[bytes, int] = {}
    for doc, text, *_ in sorted((r for r in ROWS if r[0] is not None), key=lambda r: r[0]):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if seen.setdefault(raw[at : at + 50], doc) < doc:
                covered[at : at + 50] = b"\1" * 50
        kept = bytes(c for c, gone in zip(raw, covered) if not gone)
        runs = sum(1 for run in bytes(covered).split(b"\0") if run)
        row = got[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), sum(covered), runs), doc
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    rest = without_repeats(docs)
    assert rest.columns == docs.columns and {r.doc_id for r in rest.collect()} == set(got) - {2}
    assert removed_repeats(empty).count() == 0


def test_run_length_index_equals_search():
    pick = random.Random(1)
    for _ in range(60):
        letters = bytes(pick.sample(range(256), 3))
        make = lambda: bytes(pick.choice(letters) for _ in range(pick.randint(0, 12)))
        texts, width = [make() for _ in range(8)], pick.choice([1, 2, 3, 5])
        labels = [pick.randint(0, 9) for _ in texts]
        asked = [*texts, make(), b"\xfe\x00" + make()]
        found = RunLengthIndex(texts, np.array(labels), width).matches(asked)
        want = [
            (q, at, min(label for t, label in zip(texts, labels) if text[at : at + width] in t))
            for q, text in enumerate(asked)
            for at in range(len(text) - width + 1)
            if any(text[at : at + width] in t for t in texts)
        ]
        assert sorted(zip(*(x.tolist() for x in found))) == want


def test_quality(spark, docs, empty):
    shout = " ".join(w.upper() + "!!" for w in words(150))
    plain = [(i, " ".join(words(RANDOM.randint(60, 200))) + ".", "en", "a", None) for i in range(100, 800)]
    found = {r.doc_id: r for r in quality_verdicts(docs.union(spark.createDataFrame([*plain, (99, shout, "en", "a", None)], SCHEMA))).collect()}
    assert found[8].base_failed and found[6].n_words == 0 and found[10].base_failed
    assert not found[99].base_failed and not found[99].kept
    assert sum(found[i].kept for i in range(100, 800)) >= 698
    assert found[10].n_repeat_words == 16 and found[11].word_chars == 12 * 5
    assert quality_verdicts(empty).count() == 0


def counted_by_hand(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated windows, counted one by one."""
    text = text or ""
    found = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    return len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_a_plain_count(spark):
    draw = random.Random(3)
    signs = ["a", "b", "cd", "é", "😀", "#", "<x>", "\u00a0", "\u2003", " ", " ", " ", "\n", "\n", "\t", "\r", "\x0b"]
    texts = ["".join(draw.choices(signs, k=draw.choice([0, 3, 40, 400]))) for _ in range(150)] + [None, "\n\n", "a b\na b\n" * 50]
    table = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for row in quality_verdicts(table).collect():
        want = counted_by_hand(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_quality_judges_small_sources_by_all_documents_of_their_language(spark):
    shout = " ".join(w.upper() + "!!" for w in words(150))
    plain = lambda: " ".join(words(RANDOM.randint(60, 200))) + "."
    rows = [(i, plain(), "en", "large", None) for i in range(700)]
    rows += [(700, shout, "en", "junk", None), (701, plain(), "en", "good", None)]
    rows += [(702, shout, "de", "junk", None), (703, plain(), "fr", None, None)]
    found = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert [found[i] for i in range(700, 704)] == [False, True, False, True]


def test_packing_round_trip(docs, empty):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = Counter((doc, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (1,)) for doc, text, *_ in ROWS)
    placed = packed_pieces(docs, tokenizer_path(), 1).toPandas().sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and placed.groupby("sequence_id")["length"].sum().max() <= 4096
    assert placed["length"].sum() == sum(len(ids) * n for (_, ids), n in want.items())
    pieces = Counter(
        (doc, piece, at, len(ids[at : at + 4096]), zlib.crc32(np.array(ids[at : at + 4096], "<u4").tobytes()))
        for (doc, ids), times in want.items() for _ in range(times) for piece, at in enumerate(range(0, len(ids), 4096))
    )
    columns = ["piece", "start", "length", "ids_crc32"]
    ids = [None if i != i or i is None else int(i) for i in placed["doc_id"]]
    assert Counter(zip(ids, *(placed[c].tolist() for c in columns))) == pieces
    parts: dict = {}
    for row in packed_matrices(docs, tokenizer_path(), 1).collect():
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == 4096
        for doc, start, low, high in zip(row.doc_ids, row.doc_starts, row.segment_bounds, row.segment_bounds[1:]):
            assert positions[low] == 0 and positions[high - 1] == high - low - 1
            parts.setdefault((doc, start), []).append(tuple(ids[low:high].tolist()))
    for (doc, ids), times in want.items():
        assert parts[doc, 0].count(ids[:4096]) == times
        assert sum((parts[doc, at][0] for at in range(0, len(ids), 4096)), ()) == ids
    assert packed_pieces(empty, tokenizer_path(), 1).count() == packed_matrices(empty, tokenizer_path(), 1).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    # Random strings of letters, digits and signs, made up for this test.
    rng = random.Random(5)
    signs = [*"aBs10é×İß \n'!\"#$%&()*+,-./:;<=>?@[]^_`{|}~…", "e\u0301", "'s", "cat", "&&&", "क़"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for some in (texts, [t for t in texts if "İ" not in t and "<|" not in t]):
        ids, ends = WordTokenizer(tokenizer_path()).encode([t.encode() for t in some], 1)
        found = [part.tolist() for part in np.split(ids, ends)[:-1]]
        assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in some]


def test_signs_beside_a_word_do_not_make_it_new():
    tokenizer = WordTokenizer(tokenizer_path())
    tokenizer.encode([b"cat cat&&& cat*** $$$cat cat, (cat)"], 1)
    known = len(tokenizer._place)
    tokenizer.encode([b"cat$$$ &&&cat ***cat"], 1)
    assert len(tokenizer._place) == known


def test_best_fit_takes_the_tightest_row():
    sizes = [RANDOM.randint(1, 50) for _ in range(400)]
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, room in enumerate(free) if room >= size]
        at = min(fits, key=lambda i: free[i]) if fits else len(free)
        free[at : at + 1] = [(free[at] if fits else 50) - size]
    rows = best_fit_decreasing(sizes, 50)
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_contamination_finds_edited_items(spark, docs, empty):
    item = words(40)
    edited = [*item[:15], "other", *item[16:30], "more", *item[30:]]
    rows = [(50, " ".join(words(80) + edited + words(80)), "en", "a", None), (51, " ".join(item).upper() + "!", "en", "a", None)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated_documents(docs.union(spark.createDataFrame(rows, SCHEMA)), items).collect()}
    assert set(found) == {50, 51} and found[51].score == 1 and 0.85 < found[50].score < 1
    assert contaminated_documents(empty, items).count() == contaminated_documents(docs, items.limit(0)).count() == 0


def test_toxicity_learns_word_pieces(spark, docs, empty):
    rows = [(i, " ".join(words(40) + ["grumblefoo"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1000, 1400)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    asked = [(60, " ".join(words(40)) + " grumblefoos", "en", "a", None), (61, " ".join(words(40)), "en", "a", None)]
    table = docs.union(spark.createDataFrame(asked, SCHEMA))
    scores = {r.doc_id: r for r in toxicity_scores(table, model).collect()}
    assert scores[60].predicted == 1 and scores[60].evidence and scores[61].predicted == 0
    assert all(0 <= r.score <= 1 for r in scores.values()) and scores[6].score == scores[7].score
    assert 60 not in {r.doc_id for r in without_toxic(table, model).collect()}
    untaught = fit_toxicity(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert toxicity_scores(docs, untaught).where("score = 0.5").count() == len(ROWS)
    assert toxicity_scores(empty, model).count() == 0


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(8)
    vectors = []
    for _ in range(700):
        terms = np.sort(rng.choice(40, size=rng.integers(1, 6), replace=False))
        weights = rng.integers(1, 4, len(terms)).astype(float)
        vectors.append((terms, weights / np.sqrt((weights**2).sum())))
    index = BlockMaxIndex.build(vectors, 40)
    table = np.zeros((700, 40), dtype=np.float32)
    for i, (terms, weights) in enumerate(vectors):
        table[i, terms] = weights
    for terms, weights in vectors[:60]:
        near, cosine = index.nearest(terms, weights, 9)
        full = np.sort(table[:, terms] @ weights)[::-1][:9]
        assert np.allclose(cosine, full[: len(cosine)]) and not full[len(cosine) :].any()
        assert np.allclose(table[near][:, terms] @ weights, cosine)


def test_toxicity_keeps_large_ids_beside_missing_ones(spark):
    examples = spark.createDataFrame([(i, "plain words" + " grumblefoo" * (i % 2), i % 2) for i in range(80)], "doc_id long, text string, label int")
    table = spark.createDataFrame([(2**60 + 1, "a"), (None, None), (2**60 + 3, "grumblefoo")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in toxicity_scores(table, fit_toxicity(examples)).collect()} == {2**60 + 1, None, 2**60 + 3}


def test_ids_stay_exact_beside_missing_ones(spark):
    """Every operator hands back ids above 2^53 when another row of the batch has none."""
    notice = "Licensed under the MIT License.\n" + " ".join(f"word{i}" for i in range(40))
    table = spark.createDataFrame(
        [(2**60 + 1, notice, "en", "web"), (None, "other words here", None, None), (2**60 + 3, notice + " end", "en", "web")],
        "doc_id long, text string, lang string, source string",
    ).coalesce(1)
    item = spark.createDataFrame([(7, " ".join(f"word{i}" for i in range(20)))], "item_id long, text string")
    want = {2**60 + 1, None, 2**60 + 3}
    assert {r.doc_id for r in near_duplicate_classes(table).collect()} == want
    assert {r.doc_id for r in quality_verdicts(table).collect()} == want
    assert {r.doc_id for r in removed_repeats(table).collect()} == want
    assert {r.doc_id for r in packed_pieces(table, tokenizer_path(), 1).collect()} == want
    assert {i for r in packed_matrices(table, tokenizer_path(), 1).collect() for i in r.doc_ids} == want
    assert {r.doc_id for r in licence_scan(table).collect()} == want - {None}
    assert {r.doc_id for r in contaminated_documents(table, item).collect()} == want - {None}


def test_held_out_toxic_documents_are_found(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    judged = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.9 * (found[1, 1] + found[1, 0]) and found.get((0, 1), 0) <= 5


def test_licences(docs, empty, spark):
    assert all(any(a in normalised(s) for a in ANCHORS) for s in SENTENCES.values())
    header = f"Title\n{SENTENCES['gpl-free']}.\nBy someone.\n{SENTENCES['gpl-warranty']}."
    assert [m[:2] for m in licence_matches(header)] == [("gpl3-header", "GPL-3.0-or-later")]
    assert [m[0] for m in licence_matches("Released under the\nMIT License.\nText.")] == ["mit-notice"]
    assert licence_matches("A licence to print money.") == []
    assert licence_matches("Released under the GNU General Public License v3.0\nor any later version") == []
    assert licence_matches("We compared the MIT License with others.") == []
    assert licence_scan(docs).count() == licence_scan(empty).count() == 0


APACHE = """# Copyright 2020 Someone
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
BSD = """Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
   This product includes software developed by Someone.
"""
NAMES = """
4. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
GNU = """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation; either
    version {} of the License, or (at your option) any later version."""
KERNEL = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation."""


@pytest.mark.parametrize(
    ("notice", "licence"),
    [
        (APACHE, "Apache-2.0"),
        (BSD, "BSD-2-Clause"),
        (BSD + NAMES, "BSD-3-Clause"),
        (BSD + ADVERTISING + NAMES, "BSD-4-Clause"),
        (ISC, "ISC"),
        (MPL, "MPL-2.0"),
        (GNU.format("General", "2"), "GPL-2.0-or-later"),
        (GNU.format("General", "3"), "GPL-3.0-or-later"),
        (GNU.format("Lesser General", "2.1"), "LGPL-2.1-or-later"),
        (GNU.format("Lesser General", "3"), "LGPL-3.0-or-later"),
        (GNU.format("Affero General", "3"), "AGPL-3.0-or-later"),
        (KERNEL, "GPL-2.0-only"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
        ("MIT License", "MIT"),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
        ("Licensed under the Apache License 2.0.", "Apache-2.0"),
        ("Released under the GNU General Public License v3.0", "GPL-3.0-only"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("BSD 2-Clause License\n\n" + BSD, "BSD-2-Clause"),
    ],
)
def test_published_notices_are_recognised(notice, licence):
    assert [m[1] for m in licence_matches(notice)] == [licence]
    assert [m[1] for m in licence_matches(" ".join(notice.split()))] == [licence]


def test_url_verdicts(spark):
    rules = [AddressRule("allow", "good.com", "/"), AddressRule("block", "bad.com", "/"), AddressRule("allow", "bad.com", "/ok/")]
    urls = ["http://GOOD.com/a", "http://www.bad.com/x?q", "http://bad.com/ok/1", "http://friend.org/", "http://farm.org", None, "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([("good.com", "friend.org", 3), ("farm.org", "www.bad.com", 2)], "source string, target string, links long")
    found = {r.page_id: r for r in judged_urls(pages, links, rules).collect()}
    assert [found[i].verdict for i in range(7)] == ["allow", "block", "allow", "allow", "block", "allow", "allow"]
    assert found[2].rule == "bad.com/ok/" and found[0].host == "good.com" and found[5].host == found[6].path == ""


def test_archive_conversion(spark, scratch_dir):
    fields = {
        1: "URL IP-address Archive-date Content-type Archive-length",
        2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
    }
    os.makedirs(f"{scratch_dir}/arc")
    bodies = {1: ["same", "", "one\r\n\r\ntwo"], 2: ["same", "", "ünï"]}
    for version, texts in bodies.items():
        block = f"{version} 0 test\n{fields[version]}\n"
        out = f"filedesc://t 0.0.0.0 20250101000000 text/plain {len(block)}\n{block}\n".encode()
        for i, text in enumerate(texts):
            body = f"HTTP/1.1 200 OK\r\nX-Id: {10 * version + i}\r\n\r\n{text}".encode()
            extra = " 200 - - 0 t" if version == 2 else ""
            out += f"http://a.b/x y {'1.1.1.1'} 20250101020304 text/html{extra} {len(body)}\n".encode() + body + b"\n"
        with open(f"{scratch_dir}/arc/{version}.arc", "wb") as file:
            file.write(out)
        assert [h["url"] for _, h, _ in arc_records(out)] == ["http://a.b/x y"] * 3
    assert {r.item: bytes(r.payload).decode() for r in read_arc(spark, f"{scratch_dir}/arc", "X-Id").collect()} == {
        10 * version + i: text for version, texts in bodies.items() for i, text in enumerate(texts)
    }
    convert_archives(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc", "X-Id")
    records = read_warc(spark, f"{scratch_dir}/warc", "X-Id")
    found = {r.item: (r.record_type, r.refers_to, r.payload_bytes) for r in archive_index(records).collect()}
    assert found == {
        10: ("response", None, 4), 11: ("response", None, 0), 12: ("response", None, 10),
        20: ("revisit", 10, 4), 21: ("revisit", 11, 0), 22: ("response", None, 5),
    }
    assert {r.date for r in records.collect()} == {"2025-01-01T02:03:04Z"}
