"""The prefix trie of conversations against brute force. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlens.llm import conversation_trie as trie


def brute_force(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {}
    for node in members:
        for d in range(len(node) + 1):
            below.setdefault(node[:d], []).append(node)
    parents = {}
    for node in members:
        if node:
            parents.setdefault(node[:-1], []).append(node)
    out = set()
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n)
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(parents.get(node, ())),
                 sum(n not in parents for n in below[node]), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("heavy", [100_000, 5])
def test_trie_matches_brute_force(spark, monkeypatch, heavy):
    monkeypatch.setattr(trie, "HEAVY", heavy)
    draw = random.Random(6)
    says = [("user", "hi"), ("user", "Ähre"), ("bot", "hi"), ("", ""), ("use", "rhi")]
    convs = {i: [draw.choice(says[: draw.choice((2, 5))]) for _ in range(draw.randint(1, 11))] for i in range(0, 600, 3)}
    convs |= {1000 + i: convs[0] for i in range(80)} | {2000 + i: convs[3][:1] + [("user", f"turn {i}"), ("bot", "yes")] for i in range(80)}
    long = [("user", f"{i}") for i in range(70)]
    convs |= {5: long, 4: long[:66], 50_000: long + [("bot", "x" * 100_000)], 7: [], -8: [], 50_001: long}
    rows = [(c, k or None, r or None, t or None, "x", 1) for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "hi", "x", 1)], "conv_id long, turn int, role string, text string, digest string, depth int")
    got = trie.conversation_trie(table, spark.createDataFrame([(c,) for c in [*convs, 5, None]], "conv_id long")).collect()
    want = brute_force(convs)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
