"""Near-duplicate embeddings by lattice hashing: random projections decoded to points of the E8 lattice.

Each of several tables turns a vector by a random rotation and keeps 8 of its coordinates. Its cell is
the nearest point of the E8 lattice, the densest packing in 8 dimensions, so cells are nearly round
and close vectors seldom part. A vector also looks into the neighbouring cells that it lies closest
to. Every pair that meets in a cell is confirmed by its cosine in double precision.

Equal vectors are one until the end, and crowded cells are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import NO_ID, batch, group_starts, id_or_marker, marker_to_null, numbers, whole_groups
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.sequences import mix
from ledgerlens.session import materialize

#: With 15 tables and 2 neighbouring cells, a pair with a cosine of 0.93 is missed with a probability
#: of about 0.0002 in 64 dimensions; closer pairs far less often.
TABLES, PROBES = 15, 2
#: Distance of a unit vector's coordinates that is one step of the lattice, times the root of the dimensions.
STEP = 1.6
#: Vectors of a cell that are compared as one block.
BLOCK = 2048
#: Crowded cells that are sent to every task at most; more are joined.
MOST_BROADCAST = 100_000

#: The 240 shortest vectors of E8, which lead to the neighbouring cells.
NEIGHBOURS = np.array(
    [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    + [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    away = x[odd] - point[odd]
    worst = np.abs(away).argmax(axis=1)
    point[odd, worst] += np.where(away[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Decode rows of 8 numbers: E8 is the whole points with an even sum, and the same moved by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=8)
def _projections(dimensions: int, tables: int) -> list[tuple[np.ndarray, np.ndarray]]:
    draw = np.random.default_rng(dimensions)
    turns = [np.linalg.qr(draw.normal(size=(max(dimensions, 8),) * 2))[0][:dimensions, :8] for _ in range(tables)]
    return [(turn * np.sqrt(dimensions) / STEP, draw.uniform(0, 1, 8)) for turn in turns]


def _cell_keys(points: np.ndarray, table: int, label: np.ndarray) -> np.ndarray:
    factors = mix(np.arange(1, 9, dtype=np.uint64))
    key = ((2 * points).astype(np.int64).view(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
    return mix(key + np.uint64(table)) ^ mix(label.astype(np.int64).view(np.uint64))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too large or small
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch], tables: int, probes: int, vectors: bool):
    """For every table a vector's own cell and the closest neighbouring ones."""
    for b in batches:
        lengths = np.asarray(b["embedding"].value_lengths())
        for dimensions in np.unique(lengths):
            rows = b.take(pa.array(np.flatnonzero(lengths == dimensions)))
            unit, label = unit_rows(rows["embedding"]), np.asarray(rows["label"]) * 4099 + dimensions
            for table, (turn, shift) in enumerate(_projections(int(dimensions), tables)):
                place = unit @ turn + shift
                point = nearest_lattice_point(place)
                cells = [_cell_keys(point, table, label)]
                if vectors:
                    reach = (place - point) @ NEIGHBOURS.T
                    closest = np.argpartition(-reach, probes, axis=1)[:, :probes]
                    cells += [_cell_keys(point + NEIGHBOURS[closest[:, k]], table, label) for k in range(probes)]
                at = np.tile(np.arange(len(unit)), len(cells))
                out = {"cell": np.concatenate(cells), "vec_id": rows["vec_id"].take(pa.array(at)), "home": at * 0 + (np.arange(len(at)) < len(unit))}
                if vectors:
                    out["embedding"] = rows["embedding"].take(pa.array(at))
                yield batch(**out)


def _links(batches: Iterator[pa.RecordBatch], least: float):
    """Pairs of one cell's vectors, and of those with vectors that look into it, whose cosine is high enough."""
    for rows in whole_groups(batches, "group", 20_000):
        group, ids, home = numbers(rows, "group", "vec_id", "home")
        starts = np.flatnonzero(group_starts(group))
        ends = np.append(starts[1:], len(group))
        worth = (np.add.reduceat(home, starts) > 0) & (ends - starts > 1)
        vectors, out = rows["embedding"].combine_chunks(), []
        for a, e in zip(starts[worth].tolist(), ends[worth].tolist()):
            unit, own, lives = unit_rows(vectors.slice(a, e - a)), ids[a:e], np.flatnonzero(home[a:e])
            for at in range(0, e - a, BLOCK):
                one, other = np.nonzero(unit[at : at + BLOCK] @ unit[lives].T >= least)
                one, other = own[at + one], own[lives[other]]
                out.append(np.stack([np.maximum(one, other), np.minimum(one, other)])[:, one != other])
        if out:
            pairs = np.unique(np.concatenate(out, axis=1), axis=1)
            yield batch(a=pairs[0], b=pairs[1])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Takes (vec_id, embedding, label) and returns one row per input row: vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable over links, its own included) and
    kept (whether that is its own).

    Vectors that are null, empty or zero or hold a null or a number that is not finite have no links,
    nor have those without a label or a vec_id. Vectors of different lengths are never linked. Rows
    that share a vec_id are one vector. Other columns are ignored.
    """
    rows = vectors.select(id_or_marker("vec_id").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    classes = materialize(rows.filter(sound & F.col("label").isNotNull() & (F.col("vec_id") != NO_ID)).groupBy("label", "embedding").agg(
        F.collect_set("vec_id").alias("members")).select("label", "embedding", F.array_min("members").alias("vec_id"), "members"))
    one = classes.select("vec_id", "label", "embedding")
    crowded = materialize(one.mapInArrow(partial(_cells, tables=tables, probes=0, vectors=False), "cell long, vec_id long, home long").groupBy("cell").agg(
        F.count("*").alias("size")).filter(F.col("size") > BLOCK).select("cell", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    if crowded.count() <= MOST_BROADCAST:
        crowded = F.broadcast(crowded)
    cells = one.mapInArrow(partial(_cells, tables=tables, probes=probes, vectors=True), "cell long, vec_id long, home long, embedding array<double>")
    cells = cells.join(crowded, "cell", "left").withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    own_block = F.pmod(F.xxhash64("vec_id"), F.coalesce("blocks", F.lit(1))) == F.col("block")
    groups = cells.select(F.when(F.col("blocks").isNull(), F.col("cell")).otherwise(F.xxhash64("cell", "block")).alias("group"), "vec_id",
                          F.when(own_block, F.col("home")).otherwise(0).alias("home"), "embedding")
    links = materialize(groups.repartition("group").sortWithinPartitions("group").mapInArrow(partial(_links, least=least), "a long, b long").distinct())
    sizes = classes.select(F.col("vec_id").alias("b"), F.size("members").cast("long").alias("size"))
    linked = links.union(links.select("b", "a")).join(sizes, "b").groupBy("a").agg(F.sum("size").alias("others"))
    found = classes.select("vec_id", "members").join(linked, F.col("vec_id") == F.col("a"), "left").join(
        connected_components(links), F.col("vec_id") == F.col("id"), "left")
    found = found.select(F.explode("members").alias("_id"), (F.size("members") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    out = rows.select("vec_id").join(found, F.col("vec_id") == F.col("_id"), "left")
    return out.select(marker_to_null("vec_id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", marker_to_null("vec_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def lattice_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, from a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
