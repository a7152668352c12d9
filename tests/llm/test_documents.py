"""Document operators against brute force, on small tables with nulls, copies, long texts and odd columns.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, suffix_dedup
from ledgerlens.llm.decontamination import FMIndex, benchmark_spans, is_contaminated
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.minhash_dedup import near_duplicates
from ledgerlens.llm.quality_classifier import LIMIT, document_features, is_good, learn_quality, learn_quality_of_texts, score_quality
from ledgerlens.llm.repeats import anchored_runs, word_symbols
from ledgerlens.llm.sharding import assign_shards
from ledgerlens.llm.substring_dedup import deep_nodes, remove_repeated_passages
from ledgerlens.llm.suffix_dedup import deep_shallow_order, remove_repeated_bytes

#: Columns beside doc_id and text carry names that the operators use inside.
SCHEMA = "doc_id long, text string, start string, part string, size string, anchor string, content string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y", "z", "w") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(40)] + ["Ähre", "日本", "a"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 90))) for _ in range(60)]
    texts += [texts[3], texts[3].upper(), texts[5] + " more", "x " + texts[5] + "\n" + texts[9], texts[7][:200] + texts[8][-150:]]
    texts += ["same " * 400, None, "", "  \n\t ", "one", "one", " ".join(texts[:60])]
    return list(enumerate(texts))


def test_repeated_passages_match_brute_force(spark, rows):
    got = {r.doc_id: r for r in remove_repeated_passages(table(spark, rows), window=6).collect()}
    seen, cut = set(), 0
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 5):
            window = tuple(words[a : a + 6])
            if window in seen:
                gone[a : a + 6] = [True] * 6
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), sum(gone), kept)
        cut += sum(gone)
    assert cut > 300


def test_repeated_bytes_match_brute_force(spark, rows):
    got = {r.doc_id: r for r in remove_repeated_bytes(table(spark, rows), window=24).collect()}
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(t[a : a + 24] for t in texts.values() for a in range(len(t) - 23))
    for i, text in texts.items():
        gone = bytearray(len(text))
        for a in range(len(text) - 23):
            if count[text[a : a + 24]] > 1:
                gone[a : a + 24] = b"\1" * 24
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept_bytes)) == (
            len(text), sum(gone), len(re.findall(b"\1+", gone)), kept)


def test_one_passage_with_hundreds_of_endings(spark):
    # hundreds of different endings after one passage: more runs than are compared together
    rows = [(i, "the quick brown fox jumps over it " + f"{i:04d} and then {i * 7} more") for i in range(400)]
    words = {r.doc_id: r.n_removed for r in remove_repeated_passages(table(spark, rows), window=6).collect()}
    assert words[0] == 0 and all(words[i] == 7 for i in range(1, 400))
    spans = {r.doc_id: r.n_removed for r in remove_repeated_bytes(table(spark, rows), window=24).collect()}
    assert all(n >= len("the quick brown fox jumps over it ") for n in spans.values())


@pytest.mark.parametrize("largest", [4, 30])
def test_crowded_anchors_are_cut_until_their_groups_can_be_sorted(spark, largest):
    draw = random.Random(largest)
    around = ["".join(draw.choice("abc ") for _ in range(30)) for _ in range(12)]
    texts = [draw.choice(around)[draw.randint(0, 25):] + "one passage that all of them hold" + draw.choice(around)[: draw.randint(0, 30)] for _ in range(300)]
    rows = [(i, (i, t.encode())) for i, t in enumerate(texts)]
    anchor = [t.index(b"passage that") for _, (_, t) in rows]
    # windows of 24 bytes around the 12 bytes of the anchor, as many as each text has
    first = [max(0, a - 12) for a in anchor]
    count = [min(a, len(t) - 24) - f + 1 for a, f, (_, (_, t)) in zip(anchor, first, rows)]
    contexts = spark.createDataFrame(
        [(1, i, f, n, a - f, 1, t[f : f + n + 23]) for (i, (_, t)), a, f, n in zip(rows, anchor, first, count)], suffix_dedup._CONTEXTS)
    groups, settled = suffix_dedup.split_crowded(contexts.repartition(3), 24, 12, largest)
    assert groups.groupBy("key").count().filter(f"count > {largest}").isEmpty()
    again = groups.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(suffix_dedup._sorted_groups, window=24, gram=12), "doc_id long, start long, n int")
    got = {(r.doc_id, r.start + k) for r in again.union(settled.select("doc_id", "start", "n")).collect() for k in range(r.n)}
    windows = {(i, f + k): t[f + k : f + k + 24] for (i, (_, t)), f, n in zip(rows, first, count) for k in range(n)}
    times = Counter(windows.values())
    assert got == {place for place, w in windows.items() if times[w] > 1}


def test_runs_stay_inside_the_texts_that_share_an_id(spark):
    long = " ".join(f"k{i}" for i in range(60))
    rows = [(0, long), (1, " ".join(f"m{i}" for i in range(60))), (2, "short text of eight words in all here"), (2, long), (3, " ".join(f"p{i}" for i in range(60)))]
    docs = table(spark, rows).coalesce(1)
    words = {(r.doc_id, r.n_words): r.n_removed for r in remove_repeated_passages(docs, window=6).collect()}
    assert words[1, 60] == words[3, 60] == 0 and words[2, 60] == 60
    spans = {(r.doc_id, r.n_bytes): r.n_removed for r in remove_repeated_bytes(docs, window=24).collect()}
    assert spans[1, len(rows[1][1])] == spans[3, len(rows[4][1])] == 0 and spans[2, len(long)] == len(long)


def test_rows_without_an_id_are_documents_of_their_own(spark):
    long, short = " ".join(f"k{i}" for i in range(60)), " ".join(f"m{i}" for i in range(12))
    rows = [(None, long), (None, short), (None, None), (None, "z " + short), (-5, "q " + long), (7, "own words only here and nowhere else")]
    for parts in (1, 5):
        docs = table(spark, rows).repartition(parts)
        words = remove_repeated_passages(docs, window=6).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in words) == sorted(
            [(0, 60, 0, long), (0, 12, 0, short), (0, 0, 0, ""), (0, 13, 12, "z"), (-5, 61, 60, "q"), (7, 7, 0, rows[5][1])])
        spans = remove_repeated_bytes(docs, window=24).collect()
        assert sorted((r.doc_id or 0, bytes(r.kept_bytes)) for r in spans) == sorted(
            [(0, b""), (0, b""), (0, b""), (0, b"z "), (-5, b"q "), (7, rows[5][1].encode())])


def test_runs_are_equal_only_if_all_bits_of_their_hashes_are(spark):
    # the windows of these two texts share their anchor and the lower 32 bits of their hashes
    rows = [(1, "one two three four five 22691"), (2, "one two three four five 110093")]
    symbols = [word_symbols(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)])) for _, t in rows]
    (*_, anchor, run), (*_, other_anchor, other_run) = (anchored_runs(*s, 6, 3) for s in symbols)
    assert anchor == other_anchor and run != other_run and (run ^ other_run) & np.uint64(0xFFFFFFFF) == 0
    assert [r.n_removed for r in remove_repeated_passages(table(spark, rows).coalesce(1), window=6).collect()] == [0, 0]


def test_deep_nodes_hold_suffixes_that_share_enough_words():
    words = np.array([[1, 1, 1], [1, 1, 2], [1, 1, 2], [1, 2, 2], [2, 2, 2], [2, 2, 2]], ">u4")
    assert deep_nodes(words, 3).tolist() == [0, 1, 1, 2, 3, 3]
    assert deep_nodes(words, 2).tolist() == [0, 0, 0, 1, 2, 2]
    assert deep_nodes(words[:0], 3).tolist() == []


def test_deep_shallow_order_sorts():
    draw = random.Random(1)
    strings = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 40))) for _ in range(300)]
    strings += [b"a" * 30 + s for s in strings[:100]] + strings[:20]
    assert [strings[i] for i in deep_shallow_order(strings)] == sorted(strings)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    base = [[f"v{draw.randint(0, 500)}" for _ in range(200)] for _ in range(6)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(200)] = f"new{draw.random()}"
            texts.append(" ".join(copy))
    texts += [None, None, "", "two words", "TWO  words", "other words"]
    got = {r.doc_id: r for r in near_duplicates(table(spark, enumerate(texts))).collect()}
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert len(set(root)) < len(texts) - 20


def test_near_duplicates_do_not_depend_on_partitions(spark):
    # one cluster in which each text is linked with its neighbours only, so that every link counts
    words = [f"u{k}" for k in range(260)]
    chain = table(spark, [(i, " ".join(words[i : i + 100])) for i in range(0, 160, 4)])
    for parts in (1, 7, 40):
        found = near_duplicates(chain.repartition(parts, F.xxhash64("text")), percent=80).collect()
        assert {r.component_id for r in found} == {0} and len(found) == 40


def test_rows_without_an_id_are_kept_alone(spark):
    got = near_duplicates(table(spark, [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_tree_concatenation_equals_whole_encoding(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        codec = bpe.ByteBPE(f.read(), leaf=48)
    whole, draw = Tokenizer.from_file(tokenizer_file), random.Random(3)
    unbroken = ["ab", "the", "'", "s", "'re", "!", "5", "é", "日", "😀", "<|endoftext|>", "Z"]
    for k in range(400):
        parts = unbroken if k % 2 else [*unbroken, " ", "\n", "  "]
        text = "".join(draw.choice(parts) for _ in range(draw.choice([20, 200, 600])))
        assert codec.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_joins_inside_white_space_of_every_kind_are_exact(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    whole, draw = Tokenizer.from_file(tokenizer_file), random.Random(8)
    spaces = [" ", "\u2003", "\u0085", "\xa0", "\n", "\x1c", "\u2003\u2003  "]
    texts = ["".join(draw.choices(draw.sample([*spaces, "a", "'s", "!", "\u0301"], 5), k=draw.randint(20, 90))) for _ in range(1500)]
    small, usual = bpe.ByteBPE(definition, leaf=16), bpe.ByteBPE(definition)
    run = "\u2003   \u2003\u2003\u2003\u2003 \u2003\u2003\u2003 \u2003 \u2003 \u2003"
    for codec, text in [*((small, t) for t in texts), (usual, "b" * 16_989 + run + "a" * 16_993)]:
        assert codec.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_documents_survive_encoding(spark, rows, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    got = {r.doc_id: r for r in bpe.encode_documents(table(spark, rows), tokenizer_file, long=300).collect()}
    for i, text in rows:
        assert got[i].decoded == (text or "") and got[i].ids == whole.encode(text or "", add_special_tokens=False).ids


def test_fm_index_counts_and_locates():
    draw = np.random.default_rng(4)
    text = draw.integers(1, 5, 600)
    index = FMIndex(text)
    phrases = draw.integers(1, 6, (60, 4))
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        want = [i for i in range(597) if (text[i : i + 4] == phrase).all()]
        assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == want


def test_benchmark_spans_match_brute_force(spark, rows):
    items = [(1, rows[4][1]), (-3, "w5 w6"), (2, "w1 W2"), (3, None), (4, ""), (None, "w3 w4"), (2, "w1 W2")]
    found = benchmark_spans(F.col("text"), spark.createDataFrame(items, "item_id long, text string"), window=8)
    got = {r.doc_id: r for r in table(spark, rows).select("doc_id", found.alias("f"), is_contaminated(found).alias("bad")).collect()}
    words_of = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    for i, text in rows:
        words, gone, ids = words_of(text), set(), set()
        for item, phrase in items:
            own = words_of(phrase)
            for a in range(max(1, len(own) - 7)) if own else ():
                window = own[a : a + 8]
                for b in range(len(words) - len(window) + 1):
                    if words[b : b + len(window)] == window:
                        gone.update(range(b, b + len(window)))
                        ids.add(item)
        assert got[i].f.n_words == len(words) and got[i].f["items"] == sorted(ids - {None})
        assert {k for s in got[i].f.spans for k in range(s.start, s.end)} == gone
        assert got[i].bad == (len(gone) > 0 and 20 * len(gone) >= len(words))


def test_quality_is_learnt_from_text_alone(spark):
    draw = random.Random(6)
    prose = lambda: " ".join(draw.choice(["the", "river", "was", "cold", "and", "slow", "today", "again."]) for _ in range(80))
    junk = lambda: " ".join(draw.choice(["BUY!!", "$$$", "now###", "NOW!!", "click***"]) for _ in range(80))
    texts = [prose() if i % 3 else junk() for i in range(300)] + [None, ""]
    features = document_features(table(spark, enumerate(texts)))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(2, None), (None, 1)], "doc_id long, quality int")
    model = learn_quality(features, labels)
    got = {r.doc_id: r for r in score_quality(features, model).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= LIMIT) for r in got.values())
    assert sum(got[i].predicted == (i % 3 > 0) for i in range(150, 300)) >= 148
    docs = table(spark, enumerate(texts))
    assert {r.doc_id for r in docs.filter(is_good(F.col("text"), model)).collect()} == {i for i, r in got.items() if r.predicted}
    assert learn_quality_of_texts(docs, labels) == model
    assert learn_quality(features, labels.limit(0)).limit < 0  # nothing known: every document passes


def test_licences_follow_their_sentences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n")
    binary = "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    texts = ["Text. Released under the MIT License. More.", "Licensed under the Apache License, Version 2.0.\nReleased under the MIT license!", bsd + binary, bsd, None, "", "MIT License"]
    got = {r.doc_id: (r.licenses, r.unmatched) for r in scan_licenses(table(spark, enumerate(texts))).collect()}
    assert got == {0: (["MIT"], []), 1: (["MIT", "Apache-2.0"], []), 2: (["BSD-2-Clause"], []), 3: ([], ["bsd-grant", "bsd-source"]), 4: ([], []), 5: ([], []), 6: ([], [])}


def test_standard_notices_are_found_wrapped_and_commented(spark):
    gpl = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    mit = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
           "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
           "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
           "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n"
           "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.")
    notices = {
        "GPL-2.0-or-later": gpl.format("This program", ";", "", ";", 2), "GPL-3.0-or-later": gpl.format("This program", ":", "", ",", 3),
        "LGPL-2.1-or-later": gpl.format("This library", ";", "Lesser ", ";", 2.1), "AGPL-3.0-or-later": gpl.format("Example", ":", "Affero ", ",", 3),
        "MIT": mit, "BSD-3-Clause": bsd,
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "GPL-2.0": "SPDX-License-Identifier: GPL-2.0-only",
    }
    rows, want = [], []
    for name, notice in notices.items():
        for width in (40, 47, 72, 10**4):
            lines = [line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
            for head, mark, tail in ("", "", ""), ("/*\n", " * ", "\n */\nint x;"), ("", "// ", "\nint x;"), ("#!/bin/sh\n", "# ", "\nexit"):
                rows.append((len(rows), head + "\n".join(mark + x for x in ["Copyright (c) 2020 Example", "", *lines]) + tail))
                want.append([name])
    got = {r.doc_id: r.licenses for r in scan_licenses(table(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == want


def test_shards_are_even_and_slots_have_no_gaps(spark, rows):
    placed = assign_shards(table(spark, rows + rows[:5] + [(None, "x"), (None, None)]), shards=7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == len(rows) + 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    size = {r.doc_id: r["size"] for r in placed if r.doc_id is not None}
    assert all(size[i] == len((t or "").encode()) + 1 for i, t in rows)


def test_a_new_shard_moves_few_documents(spark):
    docs = table(spark, [(i, "x") for i in range(4000)])
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n, slack=0.25).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 1200


def test_empty_tables_give_empty_results(spark, tokenizer_file):
    none = table(spark, [])
    features = document_features(none)
    results = [remove_repeated_passages(none), remove_repeated_bytes(none), near_duplicates(none), bpe.encode_documents(none, tokenizer_file),
               scan_licenses(none), assign_shards(none), features,
               none.select(benchmark_spans(F.col("text"), spark.createDataFrame([], "item_id long, text string")))]
    assert [r.count() for r in results] == [0] * len(results)
