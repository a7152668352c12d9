"""Exact duplicates with Patricia-trie owners.

A task puts the full bytes of its texts into a compressed radix trie. Where a text ends, its terminal
node keeps the smallest document and the number of copies, so that a text which a third of all
documents share leaves a task as one row. A trie that outgrows its memory sends its heaviest subtrees
on and drops them. The texts then meet by length and content hash, and a second trie for each such
pair finds the owner of every text. Equality is always decided on the bytes, never on the hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import run_dir

#: Bytes of text that a task's trie holds before it sends subtrees on.
TRIE_BYTES = 64 << 20
#: Bytes of text in one batch of rows.
BATCH_BYTES = 8 << 20

#: White space that counts as one space: the ASCII space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


class Owner:
    """What a terminal node keeps of the documents whose text ends there."""

    __slots__ = ("least", "rows", "node")

    def __init__(self, least: tuple, node: int):
        self.least, self.rows, self.node = least, 0, node


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """A radix trie over byte strings whose edges carry as many bytes as their strings share.

    A node is a list: the bytes that lead to it, its children by their first byte, and its owner if a
    string ends there.
    """

    def __init__(self):
        self.root: list = [b"", {}, None]
        self.bytes = 0

    def owner(self, text: bytes, least: tuple, node: int) -> Owner:
        """The owner kept for ``text``; a new one if the trie does not hold it."""
        at, place = self.root, 0
        while place < len(text):
            child = at[1].get(text[place])
            if child is None:
                child = [text[place:], {}, None]
                at[1][text[place]] = child
                self.bytes += len(text) - place
                at, place = child, len(text)
                continue
            edge = child[0]
            if text[place : place + len(edge)] != edge:
                shared = _common(edge, text[place : place + len(edge)])
                upper = [edge[:shared], {edge[shared]: child}, None]
                child[0] = edge[shared:]
                at[1][text[place]] = upper
                child = upper
            at, place = child, place + len(child[0])
        if at[2] is None:
            at[2] = Owner(least, node)
        return at[2]

    def strings(self, node: list | None = None, before: bytes = b"") -> Iterator[tuple[bytes, Owner]]:
        """Every string of a subtree with its owner."""
        waiting = [(node or self.root, before)]
        while waiting:
            at, prefix = waiting.pop()
            prefix += at[0]
            if at[2] is not None:
                yield prefix, at[2]
            waiting += [(child, prefix) for child in at[1].values()]

    def cut(self, leave: int) -> Iterator[tuple[bytes, Owner]]:
        """Take out the heaviest subtrees below the root until at most ``leave`` bytes stay."""
        weights = {}
        for first, child in self.root[1].items():
            waiting, weight = [child], 0
            while waiting:
                at = waiting.pop()
                weight += len(at[0])
                waiting += at[1].values()
            weights[first] = weight
        for first in sorted(weights, key=weights.get, reverse=True):
            if self.bytes <= leave:
                break
            subtree = self.root[1].pop(first)
            self.bytes -= weights[first]
            yield from self.strings(subtree)


def _order(doc_id: int | None, row: int) -> tuple:
    """Documents by doc_id, those without one last, and repeated ones in the order of their rows."""
    return (doc_id is None, doc_id or 0, row)


def _least_id(owner: Owner) -> int | None:
    missing, doc_id, _ = owner.least
    return None if missing else doc_id


#: Columns of a terminal node's row beside those of a document's row.
TERMINAL = "text binary, rows long, least_id long, least_row long"


def _terminals(strings: Iterator[tuple[bytes, Owner]], carried: pa.DataType) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def rows() -> pa.RecordBatch:
        node, text, count, least_id, least_row = zip(*held)
        empty = pa.nulls(len(held), pa.int64())
        return pa.RecordBatch.from_pydict({
            "row": empty, "doc_id": empty, "node": pa.array(node, pa.int64()), "carried": pa.nulls(len(held), carried), "text": pa.array(text, pa.binary()),
            "rows": pa.array(count, pa.int64()), "least_id": pa.array(least_id, pa.int64()), "least_row": pa.array(least_row, pa.int64())})

    size = 0
    for text, owner in strings:
        held.append((owner.node, text, owner.rows, _least_id(owner), owner.least[2]))
        size += len(text) + 64
        if size >= BATCH_BYTES:
            yield rows()
            held, size = [], 0
    if held:
        yield rows()


def _own_copies(batches: Iterator[pa.RecordBatch], trie_bytes: int):
    """A row for each document with its node in this task's trie, and a row for each terminal node."""
    trie, carried = PatriciaTrie(), pa.null()
    for b in batches:
        nodes, carried = [], b["carried"].type
        for row, doc_id, text in zip(b["row"].to_pylist(), b["doc_id"].to_pylist(), b["text"]):
            least = _order(doc_id, row)
            owner = trie.owner(text.as_py(), least, row)
            owner.rows += 1
            owner.least = min(owner.least, least)
            nodes.append(owner.node)
            if trie.bytes > trie_bytes:
                yield from _terminals(trie.cut(trie_bytes // 2), carried)
        none = pa.nulls(b.num_rows, pa.int64())
        yield pa.RecordBatch.from_pydict({
            "row": b["row"], "doc_id": b["doc_id"], "node": pa.array(nodes, pa.int64()), "carried": b["carried"],
            "text": pa.nulls(b.num_rows, pa.binary()), "rows": none, "least_id": none, "least_row": none})
    yield from _terminals(trie.strings(), carried)


def _own_all(batches: Iterator[pa.RecordBatch]):
    """The owner of every task's node, from terminal rows sorted by length and content hash."""
    trie, key, members = PatriciaTrie(), None, []

    def found() -> pa.RecordBatch:
        nodes, owners = zip(*members)
        return pa.RecordBatch.from_pydict({
            "node": pa.array(nodes, pa.int64()), "keep_id": pa.array(map(_least_id, owners), pa.int64()),
            "keep_row": pa.array([o.least[2] for o in owners], pa.int64()), "group_size": pa.array([o.rows for o in owners], pa.int64())})

    for b in batches:
        columns = (b[k].to_pylist() for k in ("length", "content", "node", "rows", "least_id", "least_row"))
        for length, content, node, rows, least_id, least_row, text in zip(*columns, b["text"]):
            if key != (length, content):
                if len(members) >= 10_000:
                    yield found()
                    members.clear()
                trie, key = PatriciaTrie(), (length, content)
            least = _order(least_id, least_row)
            owner = trie.owner(text.as_py(), least, node)
            owner.rows += rows
            owner.least = min(owner.least, least)
            members.append((node, owner))
    if members:
        yield found()


def one_space(text: Column) -> Column:
    """The text with each run of white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = (), trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Group documents whose texts are equal up to white space, and say which one stays.

    Takes (doc_id, text) and returns one row per input row: doc_id, keep_id (the doc_id of the row that
    stays), group_size (rows with this text), kept, and the columns named in ``carry`` as they came.

    Runs of ASCII white space count as one space, and a null text is an empty one. Of equal texts
    exactly one row stays: the one with the smallest doc_id; a row without a doc_id only if no other has
    one (keep_id is then null); one of the rows that share a smallest doc_id. Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       one_space(F.col("text")).cast("binary").alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    schema = T.StructType.fromDDL("row long, doc_id long, node long").add("carried", rows.schema["carried"].dataType)
    for field in T.StructType.fromDDL(TERMINAL):
        schema = schema.add(field)
    # Nodes are numbered as rows arrive, so both halves have to come from one run: it is written once.
    path = run_dir(docs.sparkSession, "exact_duplicates")
    rows.mapInArrow(partial(_own_copies, trie_bytes=trie_bytes), schema).write.parquet(path)
    owned = docs.sparkSession.read.schema(schema).parquet(path)
    terminals = owned.filter("text is not null").select(
        F.length("text").alias("length"), F.xxhash64("text").alias("content"), "node", "rows", "least_id", "least_row", "text")
    owners = (terminals.repartition("length", "content").sortWithinPartitions("length", "content")
              .mapInArrow(_own_all, "node long, keep_id long, keep_row long, group_size long"))
    return owned.filter("text is null").select("row", "doc_id", "node", "carried").join(owners, "node").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), *(F.col("carried")[c].alias(c) for c in carry))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, and the digest of the text with single spaces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = docs.select("doc_id", "text", F.sha2(one_space(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(texts, carry=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
