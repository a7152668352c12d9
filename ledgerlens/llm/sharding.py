"""Dealing documents to shards on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Every shard owns many virtual nodes, each at the start of a cell,
and a document belongs to the first node at or after its own cell. A shard takes no more than its
capacity: what is left over continues clockwise to the next node whose shard has room. With no slack
the shards' row counts differ by one at most; with some, fewer rows move when shards are added.

Only the number of documents per cell is needed to plan this, so the plan is made from one small
table of bounded size, and each document finds its shard from its rank within its cell.
"""

from __future__ import annotations

import hashlib
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of a document's hash that name its cell.
CELL_BITS = 14
NODES = 64


def node_cells(shards: int, nodes: int = NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; a shard's nodes do not depend on how many shards there are."""
    places = [(int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8]) >> (64 - CELL_BITS), shard)
              for shard in range(shards) for node in range(nodes)]
    return sorted(places)


def plan_cells(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int]]:
    """(cell, first rank, shard, first slot) for each stretch of a cell's documents that goes to one shard."""
    total = sum(counts.values())
    if slack:
        room = [ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    nodes, used, out, at = node_cells(shards), [0] * shards, [], 0
    waiting: list[tuple[int, int, int]] = []  # (cell, first rank, rows) that found their own shard full
    homes: list[tuple[int, int]] = []  # (node, cell)
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        homes.append((at % len(nodes), cell))

    def place(cell: int, rank: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - used[shard])
        if taken:
            out.append((cell, rank, shard, used[shard]))
            used[shard] += taken
        return taken

    for node, cell in homes:
        taken = place(cell, 0, counts[cell], nodes[node][1])
        if taken < counts[cell]:
            waiting.append((node, cell, taken))
    for node, cell, rank in waiting:
        while rank < counts[cell]:
            node = (node + 1) % len(nodes)
            rank += place(cell, rank, counts[cell] - rank, nodes[node][1])
    return out


def assign_shards(docs: DataFrame, shards: int = 16, slack: float = 0.0) -> DataFrame:
    """Give every row a shard and a slot there, without gaps from 0.

    Takes (doc_id, text) and returns one row per input row: doc_id, size (UTF-8 bytes of the text plus
    1), text_crc32, shard and slot. No shard holds more than ``(1 + slack)`` times its even share; with
    ``slack`` 0 the counts differ by one at most. Documents keep their place on the ring, so a shard
    more or a few documents more move only some of them.

    Null texts count as empty ones. Rows without a doc_id are placed by size and checksum. Repeated
    rows each have a slot. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("there has to be a shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("size", "text_crc32")).otherwise(F.xxhash64("doc_id"))
    rows = rows.withColumn("_place", place).withColumn("_cell", F.shiftrightunsigned("_place", 64 - CELL_BITS))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}  # 2**CELL_BITS rows at most
    stretches = docs.sparkSession.createDataFrame(plan_cells(counts, shards, slack), "_cell long, _first int, shard int, _slot long")
    plans = stretches.groupBy("_cell").agg(F.array_sort(F.collect_list(F.struct("_first", "shard", "_slot"))).alias("_plan"))
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", "doc_id", "size", "text_crc32")) - 1
    ranked = rows.withColumn("_rank", rank).join(F.broadcast(plans), "_cell")
    own = F.element_at(F.filter("_plan", lambda x: x["_first"] <= F.col("_rank")), -1)
    return ranked.withColumn("_own", own).select(
        "doc_id", "size", "text_crc32", F.col("_own.shard").alias("shard"), (F.col("_own._slot") + F.col("_rank") - F.col("_own._first")).alias("slot"))


def ring_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
