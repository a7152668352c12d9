"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each document becomes the set of its distinct word shingles. Documents with equal sets form a
   class, which one member stands for from then on.
2. A signature holds the least value of the set under each of 120 hash functions. Signatures are cut
   into 20 bands of 6; sets that agree on a band are candidates. At a similarity of 0.85 a pair is
   missed by all bands with a probability of 0.00008, and at 0.8 of 0.002.
3. Candidates' signatures are compared batch by batch. After each batch a pair is dropped if the
   probability that its similarity reaches the threshold, given the matches so far and a uniform
   prior, is below ``miss``.
4. Survivors are joined into clusters, and the full sets within each cluster are compared exactly.

Large buckets and clusters are cut into blocks, and each pair of blocks is one group, so no task
holds an unbounded group. Only links that join parts are returned, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import NO_ID, batch, group_starts, id_or_marker, marker_to_null, numbers, whole_groups
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.sequences import FOLDED_KEYS, chunks, mix, prefix_sums, stretch_hash, text_block, word_hashes
from ledgerlens.session import materialize

BANDS, BAND_ROWS = 20, 6
SIGNATURE = BANDS * BAND_ROWS
#: Hashes compared before each decision.
STEP = 24
#: Members of a bucket or cluster that are compared as one block.
BLOCK = 512

_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, 1001 + SIGNATURE, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and the number of each one's text.

    Words stand between ASCII white space, with A-Z lower-cased. A text of fewer words than a shingle
    has all of them as its only one.
    """
    words, text_of, _, _ = word_hashes(data, offsets, FOLDED_KEYS)
    bounds = np.searchsorted(text_of, np.arange(len(offsets)))
    ends = bounds[1:][text_of]
    start = np.arange(len(words))
    start = start[(start + size <= ends) | (start == bounds[:-1][text_of])]
    owner = text_of[start]
    hashes = stretch_hash(prefix_sums(words), start, np.minimum(start + size, ends[start]))
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    distinct = group_starts(owner, hashes)
    return hashes[distinct], owner[distinct]


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int):
    for b in batches:
        data, offsets = text_block(b["text"])
        for a, e in chunks(offsets):
            hashes, owner = shingle_sets(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a], shingle)
            size = np.bincount(owner, minlength=e - a)
            bounds = np.append(0, np.cumsum(size))
            filled = np.flatnonzero(size)
            least = np.zeros((e - a, SIGNATURE), np.uint64)
            scratch = np.empty_like(hashes)
            for k in range(SIGNATURE if len(filled) else 0):
                np.multiply(hashes, _FACTORS[k], out=scratch)
                np.add(scratch, _SHIFTS[k], out=scratch)
                least[filled, k] = np.minimum.reduceat(scratch, bounds[filled])
            least = mix(least)
            bands = least.reshape(-1, BANDS, BAND_ROWS) * _FACTORS[:BAND_ROWS]
            keys = mix(bands.sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            content = stretch_hash(prefix_sums(hashes), bounds[:-1], bounds[1:])
            yield batch(doc_id=b["doc_id"].slice(a, e - a), n_shingles=size, content=content,
                        bands=pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
                        signature=pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary()))


def least_matches(threshold: float, miss: float) -> list[tuple[int, int]]:
    """After how many compared hashes how many have to match for a pair to stay.

    With a uniform prior, the similarity given m matches of n follows a Beta(m + 1, n - m + 1)
    distribution, whose tail is a binomial sum.
    """
    out = []
    for n in range(STEP, SIGNATURE + 1, STEP):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def _roots(n: int, pairs: Iterator[tuple[int, int]]) -> list[int]:
    """The least member of each member's part after joining pairs."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def _compare_signatures(batches: Iterator[pa.RecordBatch], bounds: list[tuple[int, int]]):
    """Links that join the surviving pairs of every bucket."""
    for rows in whole_groups(batches, "bucket", 50_000):
        bucket, doc = numbers(rows, "bucket", "doc_id")
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        edges = np.append(np.flatnonzero(group_starts(bucket)), len(bucket))
        out = []
        for a, e in zip(edges[:-1].tolist(), edges[1:].tolist()):
            order = a + np.argsort(doc[a:e], kind="stable")
            own = signatures[order]
            left, right = np.triu_indices(e - a, 1)
            matches, done = np.zeros(len(left), np.int16), 0
            for n, needed in bounds:
                matches = matches + (own[left, done:n] == own[right, done:n]).sum(axis=1, dtype=np.int16)
                stay = matches >= needed
                left, right, matches, done = left[stay], right[stay], matches[stay], n
            root = np.array(_roots(e - a, zip(left.tolist(), right.tolist())))
            joined = np.flatnonzero(root != np.arange(e - a))
            out.append((doc[order[joined]], doc[order[root[joined]]]))
        one, other = (np.concatenate(x) for x in zip(*out))
        yield batch(a=one, b=other)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int):
    for b in batches:
        data, offsets = text_block(b["text"])
        for a, e in chunks(offsets):
            hashes, owner = shingle_sets(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a], shingle)
            bounds = np.searchsorted(owner, np.arange(e - a + 1))
            members = [hashes[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([b[k].slice(a, e - a) for k in ("part", "doc_id")] + [pa.array(members, pa.binary())], ["part", "doc_id", "members"])


def _compare_sets(batches: Iterator[pa.RecordBatch], percent: int):
    """Links that join the sets of every part whose exact similarity reaches the threshold."""
    for rows in whole_groups(batches, "part", 2_000):
        part, doc = numbers(rows, "part", "doc_id")
        edges = np.append(np.flatnonzero(group_starts(part)), len(part))
        out = []
        for a, e in zip(edges[:-1].tolist(), edges[1:].tolist()):
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows["members"][a:e]]
            own = doc[a:e]
            size = np.array([len(x) for x in sets])
            starts = np.cumsum(size) - size
            _, number = np.unique(np.concatenate(sets), return_inverse=True)
            mark, pairs = np.zeros(len(number) + 1, bool), []
            for i in range(e - a - 1):
                held = number[starts[i] : starts[i] + size[i]]
                mark[held] = True
                shared = np.add.reduceat(mark[number[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1], dtype=np.int64)
                mark[held] = False
                union = size[i] + size[i + 1 :] - shared
                pairs += [(i, i + 1 + j) for j in np.flatnonzero(100 * shared >= percent * union).tolist()]
            root = np.array(_roots(e - a, pairs))
            joined = np.flatnonzero(root != np.arange(e - a))
            out.append((own[joined], own[root[joined]]))
        one, other = (np.concatenate(x) for x in zip(*out))
        yield batch(a=one, b=other)


def in_blocks(members: DataFrame, group: str, size: str, name: str) -> DataFrame:
    """Split groups of more than BLOCK members into blocks, and put each pair of blocks together as one new group."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return pairs.withColumn(name, F.when(F.col(size) <= BLOCK, F.col(group)).otherwise(
        F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))).drop("_own", "_other")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5, miss: float = 1e-5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Takes (doc_id, text) and returns one row per document: doc_id, n_shingles (size of its set),
    component_id (the smallest doc_id reachable over links, its own included) and kept (whether that
    is its own). Links are confirmed on full sets; one is missed only if banding or the Bayesian bound
    drops it, with a probability of about 0.0001 right at the threshold and far less above it.

    Null and empty texts have an empty set and no links. Documents without an id are never linked and
    have a null component_id. Rows that share a doc_id are one document. Other columns are ignored.
    """
    texts = docs.select(id_or_marker().alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(texts.mapInArrow(
        partial(_sketch, shingle=shingle), "doc_id long, n_shingles long, content long, bands array<long>, signature binary"))
    filled = sketches.filter((F.col("n_shingles") > 0) & (F.col("doc_id") != NO_ID))
    classes = materialize(filled.groupBy("content").agg(F.min(F.struct("doc_id", "bands", "signature")).alias("first")).select("content", "first.*"))
    banded = classes.select("doc_id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("held")).filter("size > 1")
    buckets = buckets.groupBy("size", "held").agg(F.min("key").alias("key"))  # bands often gather the same sets
    members = banded.join(buckets, "key").join(classes.select("doc_id", "signature"), "doc_id")
    survivors = in_blocks(members, "key", "size", "bucket").select("bucket", "doc_id", "signature").repartition("bucket").sortWithinPartitions(
        "bucket").mapInArrow(partial(_compare_signatures, bounds=least_matches(percent / 100, miss)), "a long, b long")
    clusters = materialize(connected_components(survivors))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    parts = in_blocks(clusters.join(sizes, "component").withColumnRenamed("id", "doc_id"), "component", "size", "part").select("doc_id", "part")
    # in order of doc_id, so that a task that runs again joins a part by the same links
    links = texts.join(parts.groupBy("doc_id").agg(F.collect_list("part").alias("parts")), "doc_id").select(
        F.explode("parts").alias("part"), "doc_id", "text").mapInArrow(
        partial(_sets, shingle=shingle), "part long, doc_id long, members binary").repartition("part").sortWithinPartitions("part", "doc_id").mapInArrow(
        partial(_compare_sets, percent=percent), "a long, b long")
    found = connected_components(materialize(links))
    of_class = classes.join(found, F.col("doc_id") == F.col("id"), "left").select("content", F.coalesce("component", "doc_id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "content").join(of_class, "content", "left")
    component = F.when(F.col("doc_id") != NO_ID, F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select(marker_to_null().alias("doc_id"), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
