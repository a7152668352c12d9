"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.hard_negatives import exact_products, hard_negatives, primes_for


def test_products_are_exact_at_every_size():
    draw = np.random.default_rng(1)
    for depth, largest in ((1, 5), (3, 2**30), (64, 200), (64, 2**28), (1500, 3000)):
        a, b = (draw.integers(-largest, largest + 1, (n, depth)) for n in (9, 12))
        bound = depth * largest**2
        assert (exact_products(a.astype(float), b.astype(float), bound) == a @ b.T).all()
        primes = primes_for(min(depth, 1024), bound)
        assert math.prod(primes) > 2 * bound and min(depth, 1024) * (max(primes) // 2) ** 2 <= 2**24


def _expected(rows, positives=5, negatives=3):
    sound = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            sound[i] = ([math.floor(256 * x) for x in v], label)
    out = set()
    for i, (v, label) in sound.items():
        if i % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, k) for j, (w, k) in sound.items() if j != i and len(w) == len(v))
        for ps, p, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(-s, j) for s, j, k in scored if k != label and 50 * -ps <= 100 * -s <= 95 * -ps][:negatives]
            out |= {(i, p, rank, j, -ps, s) for rank, (s, j) in enumerate(fit, 1)}
    return out


def test_negatives_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = [centres[i % 12] * 0.3 + draw.normal(size=16) * 0.2 for i in range(400)]
    vectors[100:160] = [vectors[100]] * 60  # ties
    rows = [(i, np.float32(v).tolist(), int(draw.integers(4))) for i, v in enumerate(vectors)]
    rows += [(500, None, 1), (505, [], 1), (510, [None] * 16, 1), (515, [float("nan")] * 16, 1), (520, [float("inf")] + [0.1] * 15, 1),
             (525, rows[0][1], None), (None, rows[0][1], 1), (530, [0.0] * 16, 1), (535, [1.0, 2.0], 1), (536, [1.0, 1.0], 1), (537, [1.0, 0.5], 2), rows[3], rows[5]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, cell string, rank int").repartition(3)
    want = _expected(rows)
    assert len(want) > 300 and any(r[0] == 535 for r in want)
    for sizes in ({}, {"anchors": 7, "part_rows": 90}):
        got = hard_negatives(table, F.col("vec_id") % 5 == 0, **sizes).collect()
        assert len(got) == len(want)
        assert {(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in got} == want
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
