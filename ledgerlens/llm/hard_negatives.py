"""Hard negatives by exact scores: matrix products in a residue number system.

Vectors become whole numbers, so that every score is exact and no tie depends on rounding. A float32
product of whole numbers is exact only up to 2**24. The component matrices are therefore multiplied
modulo several small primes, each product small enough, and the signed score follows from its
residues by Chinese remaindering. As many primes are used as the longest vectors need.

Anchors meet all rows block by block, twice: the first pass finds each anchor's positives, the second
the negatives inside the window of scores that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import numbers
from ledgerlens.session import materialize

#: Anchors that a task holds while the rows of its part pass by.
ANCHORS = 4096
#: Rows of one part; each part meets every block of anchors.
PART_ROWS = 200_000
#: Rows whose scores are looked at together.
TILE = 1024
#: Components multiplied at a time, so that the primes need not shrink for long vectors.
DEPTH = 1024

NONE = np.iinfo(np.int64).min


@lru_cache(maxsize=64)
def primes_for(depth: int, bound: int) -> tuple[int, ...]:
    """Odd primes whose products of ``depth`` centred residues are exact in float32 and which tell -bound..bound apart."""
    found, product = [], 1
    for p in range(2 * int((2**24 / depth) ** 0.5), 2, -1):
        if all(p % q for q in range(2, int(p**0.5) + 1)):
            found.append(p)
            product *= p
            if product > 3 * bound:  # beyond twice the bound, so that no last digit lies at the edge of its range
                break
    return tuple(found)


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """The residues nearest to 0."""
    return x - p * np.rint(x / p)


def exact_products(a: np.ndarray, b: np.ndarray, bound: int) -> np.ndarray:
    """``a @ b.T`` of whole numbers held as doubles; exact if no entry lies beyond ``bound``, which is below 2**63."""
    depth = min(DEPTH, a.shape[1])
    total, weight, before = np.zeros((len(a), len(b)), np.int64), 1, []
    for p in primes_for(depth, bound):
        x, y = (_centred(np.fmod(m, p), p).astype(np.float32) for m in (a, b))
        digit = sum(_centred(x[:, k : k + depth] @ y[:, k : k + depth].T, p) for k in range(0, a.shape[1], depth))
        # the next digit in the mixed base of the primes; digits around 0 give the sign by themselves
        base = 1
        for q, earlier in before:
            digit = _centred(digit - earlier * (base % p), p)
            base = base * q % p
        digit = _centred(_centred(digit, p) * pow(base, -1, p), p)
        before.append((p, digit))
        total += digit.astype(np.int64) * np.uint64(weight % 2**64).astype(np.int64)  # wraps, as does the sum
        weight *= p
    return total


class Best:
    """The ``most`` highest scores of each line, with the ids that have them.

    Rows arrive by rising id, so that a later row with an equal score never replaces an earlier one.
    """

    def __init__(self, lines: int, most: int):
        self.scores = np.full((lines, most), NONE)
        self.ids = np.zeros((lines, most), np.int64)

    def offer(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        allowed = allowed & (scores > self.scores[:, -1:])
        lines = np.flatnonzero(allowed.any(axis=1))
        left, row = np.where(allowed[lines], scores[lines], NONE), np.arange(len(lines))
        most = self.scores.shape[1]
        new_scores, new_ids = np.empty((2, len(lines), most), np.int64)
        for k in range(most if len(lines) else 0):
            at = left.argmax(axis=1)  # of equal scores the first, which has the smallest id
            new_scores[:, k], new_ids[:, k] = left[row, at], ids[at]
            left[row, at] = NONE
        both, both_ids = np.hstack([self.scores[lines], new_scores]), np.hstack([self.ids[lines], new_ids])
        order = np.argsort(~both, axis=1, kind="stable")[:, :most]  # ~x falls as x rises and cannot overflow
        self.scores[lines], self.ids[lines] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    return np.floor(scale * np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """Stretches of one cell's anchors or rows, with the repeats of each vec_id left out."""
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        columns = numbers(b, "cell", "dims", "is_row", "vec_id")
        same = np.ones(b.num_rows, bool)
        same[1:] = np.all([c[1:] == c[:-1] for c in columns], axis=0)
        same[0] = last == tuple(c[0] for c in columns)
        last = tuple(c[-1] for c in columns)
        b = b.filter(pa.array(~same))
        cell, dims, is_row = numbers(b, "cell", "dims", "is_row")
        edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(dims) != 0) | (np.diff(is_row) != 0)) + 1
        for a, e in pairwise([0, *edges.tolist(), b.num_rows]):
            if e > a:
                yield (cell[a], dims[a]), bool(is_row[a]), b.slice(a, e - a)


class _Search:
    """One cell's anchors and the best rows seen for them so far."""

    def __init__(self, anchors: list[pa.RecordBatch], scale: int, bound: int, most: int, window: tuple[int, int] | None):
        rows = pa.Table.from_batches(anchors).combine_chunks()
        self.ids, self.labels = (x[:, None] for x in numbers(rows, "vec_id", "label"))
        self.vectors, self.scale, self.bound = _whole(rows["embedding"].combine_chunks(), scale), scale, bound
        self.positives, self.ranges = [None], [None]
        if window:
            found = rows["positives"].to_pylist()
            self.positives, self.ranges = [], []
            for k in range(max(map(len, found))):
                ids, scores = np.array([(p[k]["id"], p[k]["score"]) if k < len(p) else (0, -1) for p in found]).T
                # a percentage of each positive's score, rounded inwards; a negative score leaves nothing between
                hundreds, rest = np.divmod(scores[:, None], 100)
                low, high = -(-window[0] * rest // 100) + window[0] * hundreds, window[1] * rest // 100 + window[1] * hundreds
                self.positives.append((ids, scores))
                self.ranges.append((low, np.where(scores[:, None] < 0, NONE, high)))
        self.best = [Best(len(rows), most) for _ in self.positives]

    def look_at(self, rows: pa.RecordBatch) -> None:
        ids, labels = numbers(rows, "vec_id", "label")
        scores = exact_products(self.vectors, _whole(rows["embedding"], self.scale), self.bound)
        alike = self.labels == labels
        for best, between in zip(self.best, self.ranges):
            allowed = alike & (self.ids != ids) if between is None else ~alike & (scores >= between[0]) & (scores <= between[1])
            best.offer(scores, allowed, ids)

    def found(self) -> Iterator[pa.RecordBatch]:
        for best, positive in zip(self.best, self.positives):
            line, k = np.nonzero(best.scores > NONE)
            ids, scores = positive or (self.ids[:, 0], self.ids[:, 0])
            yield pa.RecordBatch.from_pydict({"anchor_id": self.ids[line, 0], "positive_id": ids[line], "positive_score": scores[line],
                                              "id": best.ids[line, k], "score": best.scores[line, k]})


def _search(batches: Iterator[pa.RecordBatch], **settings):
    held, at, search = [], None, None
    for cell, is_row, run in _runs(batches):
        if cell != at:
            if search:
                yield from search.found()
            held, at, search = [], cell, None
        if not is_row:
            held.append(run)
        elif held:
            search = search or _Search(held, **settings)
            for k in range(0, run.num_rows, TILE):
                search.look_at(run.slice(k, TILE))
    if search:
        yield from search.found()


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: int = 256, anchors: int = ANCHORS, part_rows: int = PART_ROWS) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels that are not too close.

    Takes (vec_id, embedding, label); ``is_anchor`` says which rows are anchors. A score is the inner
    product of two vectors with each component x taken as floor(scale * x). An anchor's positives are
    the ``positives`` best other rows of its label. Their negatives are the ``negatives`` best rows of
    other labels whose score is from ``window[0]`` to ``window[1]`` percent of the positive's. Equal scores are ordered
    by vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without a vec_id or label take no part, nor do vectors that are null or empty, hold a null or a
    number that is not finite, or are so long that a score could exceed a long. Vectors of different
    lengths are not compared. Rows that share a vec_id and a length count once, as the one with the
    smallest label and vector. Other columns are ignored.
    """
    whole = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("is_anchor"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).withColumn("length", whole).filter(F.col("length") < 2.0**61)
    n, n_anchors, longest = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max("length")).first()
    blocks = max(1, ceil(n_anchors / anchors))
    parts = max(ceil(n / part_rows), min(vectors.sparkSession.sparkContext.defaultParallelism, ceil(n / TILE)), 1)
    settings = {"scale": scale, "bound": int((longest or 0) * (1 + 1e-9)) + 1}  # no score exceeds the longest vector's with itself

    def best(chosen: DataFrame, most: int, window: tuple[int, int] | None) -> DataFrame:
        """The best rows for the chosen anchors: each part of the rows meets each block of anchors in one cell."""
        part, block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
        columns = [F.size("embedding").alias("dims"), "vec_id", "label", "embedding"]
        every = rows.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_k"), part.alias("_p"), "vec_id", "label", "embedding").select(
            (F.col("_p") * blocks + F.col("_k")).alias("cell"), F.lit(1).alias("is_row"), *columns, F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives"))
        some = chosen.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_p"), block.alias("_k"), "vec_id", "label", "embedding", "positives").select(
            (F.col("_p") * blocks + F.col("_k")).alias("cell"), F.lit(0).alias("is_row"), *columns, "positives")
        cells = some.union(every.select(*some.columns)).repartition(parts * blocks, "cell").sortWithinPartitions("cell", "dims", "is_row", "vec_id", "label", "embedding")
        found = cells.mapInArrow(partial(_search, most=most, window=window, **settings),
                                 "anchor_id long, positive_id long, positive_score long, id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    chosen = rows.filter("is_anchor")
    close = materialize(best(chosen.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>")), positives, None)
                        .filter("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = best(chosen.join(close, F.col("vec_id") == F.col("anchor_id")), negatives, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
