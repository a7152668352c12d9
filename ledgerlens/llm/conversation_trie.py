"""The prefix trie of conversations, found by hashing blocks of turns first and single turns only where needed.

A node is a sequence of turns that at least one conversation starts with. A digest names each sequence.
Conversations are first grouped by the digests of whole blocks of turns. Where all that share one block's
start also share its end, its inner nodes are known at once. Only inside blocks where siblings diverge, or
where a conversation ends, are turn boundaries grouped one by one, with one row for each different block.

Totals over subtrees are built by doubling: each round adds what lies twice as far below, so the rounds
grow with the logarithm of the longest shared beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Turns of one block.
BLOCK = 4
#: Rows with one key from which the key is looked up in a broadcast copy; at most one in so many rows is such a key.
HEAVY = 100_000
#: Conversations whose numbers differ only in so many low bits are joined into one text before it is hashed.
PACK_BITS = 14

#: Names the sequence without turns.
ROOT = hashlib.md5(b"").digest()

_BLOCKS = "conv_id long, start binary, last binary, depth long, ends boolean, prefixes array<binary>, sizes array<long>"


def _blocks(batches: Iterator[pa.RecordBatch]):
    """Every conversation's blocks, each with the digests of all beginnings that end in it; from turns in order."""
    conv, depth, start, prefixes, sizes, out = None, 0, ROOT, [], [], []

    def close(ends: bool) -> None:
        if prefixes:
            out.append((conv, start, prefixes[-1], depth, ends, prefixes, sizes))

    def rows() -> pa.RecordBatch:
        types = (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_(), pa.list_(pa.binary()), pa.list_(pa.int64()))
        names = ("conv_id", "start", "last", "depth", "ends", "prefixes", "sizes")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], list(names))

    for b in batches:
        for conv_id, turn, size in zip(*(b[k].to_pylist() for k in ("conv_id", "digest", "size"))):
            if conv_id != conv:
                close(True)
                conv, depth, start, prefixes, sizes = conv_id, 0, ROOT, [], []
            elif len(prefixes) == BLOCK:
                close(False)
                depth, start, prefixes, sizes = depth + BLOCK, prefixes[-1], [], []
            prefixes.append(hashlib.md5((prefixes[-1] if prefixes else start) + turn).digest())
            sizes.append(size)
        if out:
            yield rows()
            out.clear()
    close(True)
    if out:
        yield rows()


def _digests(batches: Iterator[pa.RecordBatch]):
    """The SHA-256 of each key's texts joined by commas, from rows in order."""
    key, digest, out = None, None, []
    for b in batches:
        for at, ids in zip(b["digest"].to_pylist(), b["ids"].to_pylist()):
            if at == key:
                digest.update(b"," + ids.encode())
            else:
                if key is not None:
                    out.append((key, digest.hexdigest()))
                key, digest = at, hashlib.sha256(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["digest", "ends_sha256"])
            out.clear()
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["digest", "ends_sha256"])


def _look_up(rows: DataFrame, key: str, table: DataFrame, uses: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table``, whose ``key`` is unique, where many rows may share one key.

    ``uses`` counts the rows of each key. Keys with more than ``HEAVY`` rows, of which there are few, are
    broadcast, so that their rows stay where they are.
    """
    heavy = F.broadcast(table.join(uses.filter(F.col("uses") > HEAVY).select(key), key, "left_semi"))
    return rows.join(heavy, key).unionByName(rows.join(heavy.select(key), key, "left_anti").join(table, key))


def _nodes(blocks: DataFrame) -> DataFrame:
    """(digest, parent, depth, size, n_convs, conv_id) of every sequence with turns."""
    siblings = blocks.groupBy("start").agg(F.count(F.lit(1)).alias("uses"))
    placed = _look_up(blocks, "start", siblings.withColumnRenamed("uses", "siblings"), siblings)
    before = F.concat(F.array("start"), F.col("prefixes"))
    turns = placed.select("siblings", "n_convs", "conv_id", "depth", "sizes", before.alias("before"), F.posexplode("prefixes").alias("at", "digest")).select(
        "siblings", "digest", F.col("before")[F.col("at")].alias("parent"), (F.col("depth") + F.col("at") + 1).alias("depth"), F.col("sizes")[F.col("at")].alias("size"),
        "n_convs", "conv_id")
    grouped = turns.filter("siblings > 1").groupBy("digest", "parent", "depth", "size").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return turns.filter("siblings = 1").drop("siblings").unionByName(grouped)


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """(digest, n_leaves, saved_tokens) of the nodes that several conversations share."""
    own_leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single"))
    # what only one conversation has below a shared node is one leaf that saves nothing
    sums = materialize(nodes.filter("n_convs > 1 or depth = 0").select(
        "digest", F.col("parent").alias("up"), "depth", own_leaves.cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")))
    deepest, step = sums.agg(F.max("depth")).first()[0] or 0, 1
    while step <= deepest:
        below = sums.filter(F.col("depth") >= step).groupBy("up").agg(
            F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"), F.count_if(F.col("depth") > 2 * step).alias("uses"))
        # the next ancestor is twice as far up; the root needs no looking up
        far, near = sums.filter(F.col("depth") > 2 * step), sums.filter(F.col("depth") <= 2 * step)
        far = _look_up(far, "up", sums.select(F.col("digest").alias("up"), F.col("up").alias("_next")), below.select("up", "uses"))
        moved = far.unionByName(near.withColumn("_next", F.when(F.col("depth") == 2 * step, F.lit(ROOT)))).select("digest", F.col("_next").alias("up"), "depth", "n_leaves", "saved_tokens")
        added = below.select(F.col("up").alias("digest"), "_leaves", "_saved")
        sums = materialize(moved.join(added, "digest", "left").select(
            "digest", "up", "depth", (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens")))
        step *= 2
    return sums.select("digest", "n_leaves", "saved_tokens")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, from the empty one on.

    Takes (conv_id, turn, role, text), a row for each turn, and optionally a table with the conv_id of all
    conversations, for those without turns. Returns for each node: conv_id (the smallest that starts so),
    depth (its turns), parent_conv_id (the conv_id of the node one turn shorter; null for the root), n_convs
    (conversations that start so), n_children, n_leaves (childless nodes of its subtree, itself included),
    saved_tokens (over its subtree, (n_convs - 1) times the bytes of each node's last text: what is not
    stored again) and ends_sha256 (the digest of the conv_ids that end here, ascending, joined by commas).

    Turns are ordered by number, null first; turns that share a number are all kept, in an order fixed by
    their role and text. Null roles and texts are empty ones. Rows without a conv_id are left out. No
    conversations give no rows. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    found = materialize(rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest").mapInArrow(_blocks, _BLOCKS))
    blocks = materialize(found.groupBy("last").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.any_value(c).alias(c) for c in ("start", "depth", "prefixes", "sizes"))).drop("last"))

    ends = found.filter("ends").select(F.col("last").alias("digest"), "conv_id")
    if conversations is not None:
        every = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.union(every.join(ends, "conv_id", "left_anti").select(F.lit(ROOT), "conv_id"))
        ends = materialize(ends)
    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("digest"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), "n_convs", "conv_id")
    nodes = materialize(_nodes(blocks).unionByName(root))
    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single")).filter("parent is not null")
    none = F.lit(0).cast("long")
    nodes = materialize(nodes.join(children.withColumnRenamed("parent", "digest"), "digest", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("n_children", "n_single")}))

    packed = ends.groupBy("digest", F.shiftright("conv_id", PACK_BITS).alias("_pack")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = packed.repartition("digest").sortWithinPartitions("digest", "_pack").select("digest", "ids").mapInArrow(_digests, "digest binary, ends_sha256 string")
    uses = nodes.select(F.col("digest").alias("parent"), F.col("n_children").alias("uses"))
    parents = _look_up(nodes.filter("depth > 0"), "parent", nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id")), uses)
    named = parents.unionByName(nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return named.join(digests, "digest", "left").join(_subtree_totals(nodes), "digest", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", none).cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
