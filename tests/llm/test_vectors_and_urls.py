"""Embedding and URL operators, on small made-up tables."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.lattice_dedup import near_duplicate_vectors, nearest_lattice_point
from ledgerlens.llm.url_filter import filter_urls


def test_lattice_decoder_finds_the_nearest_point():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 8)) * 2
    point = nearest_lattice_point(x)
    assert ((point.sum(axis=1) % 2) == 0).all() and ((point * 2 % 2).std(axis=1) == 0).all()
    assert ((x - point) ** 2).sum(axis=1).max() <= 1 + 1e-9  # the covering radius


def test_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 24))
    vectors = np.concatenate([centres + draw.normal(size=centres.shape) * s for s in (0, 0.1, 0.2, 0.3, 0)])
    rows = [(i, v.tolist(), i % 30 % 4) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 24, 1), (202, [None] + [1.0] * 23, 1), (203, [float("nan")] * 24, 1), (204, [], 1),
             (205, rows[0][1], None), (206, rows[0][1][:12], 0), (207, [x * 1e-3 for x in rows[0][1]], 0), (0, rows[0][1], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, cell string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    sound = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 200 or i == 207}
    links = {i: [j for j in sound if j != i and sound[i][1] == sound[j][1] and sound[i][0] @ sound[j][0] >= 0.93] for i in sound}
    root = {i: i for i, _, _ in rows}
    for _ in range(20):
        root |= {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    assert got == {i: (len(links.get(i, [])), root[i], root[i] == i) for i in root}
    assert sum(map(len, links.values())) > 150


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_urls_follow_rules_then_models(spark):
    good = [f"https://garden{i}.com/plants/{i}" for i in range(60)]
    bad = [f"http://x{i}.example.com/en/cheap-pills-{i}" for i in range(60)]
    urls = good + bad + ["HTTP://A.WWW.Example.com/en/x?q", "http://b.net/es/1", "http://garden7.org/plants/3", "http://x7.org/en/cheap-pills-9",
                         "http://example.com", None, "no scheme", "", "http://b.net/es/1"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(table).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("garden0.com", "/plants/0", "com/", "allow") and got[60][2:] == ("example.com/en/", "block")
    assert got[120] == ("a.www.example.com", "/en/x", "www.example.com/en/", "allow") and got[121][2:] == got[128][2:] == ("net/es/", "block")
    assert got[122][2:] == (None, "allow") and got[123][2:] == (None, "block")
    assert got[124][:3] == ("example.com", "", None)
    assert all(got[i][:3] == ("", "", None) for i in (125, 126, 127))
    assert filter_urls(table.limit(0)).count() == 0
