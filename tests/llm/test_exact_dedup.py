"""Exact duplicates against brute force. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

from ledgerlens.llm.exact_dedup import PatriciaTrie, exact_duplicates


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    keep = {text: min((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return sorted(((str(i), str(keep[t]), len(ids)) for t, ids in groups.items() for i in ids))


def test_trie_keeps_every_string_and_cuts_whole_subtrees():
    draw = random.Random(3)
    strings = [bytes(draw.choices(b"ab\xff", k=draw.randint(0, 12))) for _ in range(500)]
    trie = PatriciaTrie()
    for row, text in enumerate(strings):
        trie.owner(text, (False, row, row), row).rows += 1
    assert {t: o.rows for t, o in trie.strings()} == {t: strings.count(t) for t in strings}
    cut = dict(trie.cut(trie.bytes // 2))
    left = dict(trie.strings())
    assert cut and left and not set(cut) & set(left) and set(cut) | set(left) == set(strings)
    assert trie.bytes == sum(len(n[0]) for n in _nodes(trie.root))


def _nodes(node):
    yield node
    for child in node[1].values():
        yield from _nodes(child)


def test_duplicates_match_brute_force(spark):
    draw = random.Random(4)
    words = ["a", "b", "ab", "Ähre", "日本", " ", "x" * 300]
    texts = [draw.choice([" ", "\n", " \t ", "\x0b"]).join(draw.choices(words, k=draw.randint(0, 4))) for _ in range(600)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (903, "long " * 50_000), (904, "long  " * 50_000),
            (905, "a\x00b"), (906, "a"), (None, "a"), (None, "only without an id"), (None, "only without an id"), (7, texts[7]), (7, texts[7])]
    rows += [(1000 + i, "the same text for a third of all rows") for i in range(300)]
    table = spark.createDataFrame([(i, t, "n", 1, "r") for i, t in rows], "doc_id long, text string, node string, row int, carried string").repartition(5)
    for trie_bytes in (64 << 20, 500):
        got = exact_duplicates(table, carry=("node", "carried"), trie_bytes=trie_bytes).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == _expected(rows)
        assert sum(r.kept for r in got) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows})
        assert all(r.doc_id == r.keep_id for r in got if r.kept) and {(r.node, r.carried) for r in got} == {("n", "r")}


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
