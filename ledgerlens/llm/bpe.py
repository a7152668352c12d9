"""Byte-level BPE encoding and decoding, with tree concatenation for long texts.

A text is halved until its parts are short, the parts are encoded on their own, and their ids are
joined. A cut before white space that follows another character is free: no token reaches over it.
Inside unbroken text the ids next to the cut may differ from those of the whole, so a window around
the join is encoded again and grows until its first and last tokens equal those already there. That
is exact, since a sequence is the encoding of its text if each neighbouring pair of tokens is. How white
space and apostrophes are split depends on what follows or precedes them, so no window ends at one.

Long documents are cut before they are dealt out, so that their parts are encoded by many tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import id_or_marker, marker_to_null

#: How a byte-level vocabulary of this family splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the longest part that is encoded in one go.
LEAF = 1 << 15
#: Characters beyond which a document's parts are encoded by several tasks.
LONG = 1 << 16
#: Characters looked through for white space near the middle of a text.
REACH = 1 << 10


def is_space(character: str) -> bool:
    """Whether the pattern takes a character for white space; it does not take the four separators that Python does."""
    return character.isspace() and not "\x1c" <= character <= "\x1f"


class ByteBPE:
    """Encoder and decoder for the text of a tokenizer file in JSON with a byte-level vocabulary."""

    def __init__(self, definition: str, leaf: int = LEAF):
        content = json.loads(definition)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.leaf = leaf

    def _whole(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all")

    def cut(self, text: str) -> tuple[int, bool]:
        """A place near the middle, and whether no token can reach over it."""
        middle = len(text) // 2
        for at in range(middle, min(middle + REACH, len(text) - 1)):
            if is_space(text[at]) and not is_space(text[at - 1]):
                return at, True
        for special in self.special:
            at = text.find(special, max(0, middle - len(special) + 1), middle + len(special) - 1)
            if at >= 0 and at < middle:
                return (at, False) if at else (len(special), False)
        return middle, False

    def leaves(self, text: str) -> Iterator[tuple[str, bool]]:
        """Parts of a text in order, each with whether it may simply be appended to those before it."""
        stack = [(text, True)]
        while stack:
            text, free = stack.pop()
            if len(text) <= self.leaf:
                yield text, free
            else:
                at, clean = self.cut(text)
                stack += [(text[at:], clean), (text[:at], free)]

    def _may_end(self, before: np.ndarray, after: np.ndarray) -> bool:
        """Whether a window may end between two tokens: at a character's edge, and where both sides are split alike without the other."""
        if self._inside_character(after[0]):
            return False
        one, other = (self.bpe.decode_bytes(x.tolist()).decode("utf-8", "ignore") for x in (before[-4:], after[:4]))
        return bool(one and other) and not is_space(one[-1]) and "'" not in (one[-1], other[0])

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts in a row from theirs."""
        reach = 8
        while len(left) and len(right):
            i, j = max(0, len(left) - reach), min(len(right), reach)
            while i and not self._may_end(left[:i], left[i:]):
                i -= 1
            while j < len(right) and not self._may_end(right[:j], right[j:]):
                j += 1
            again = self._whole(self.decode(np.concatenate([left[i:], right[:j]])))
            if len(again) > 1 and (i == 0 or again[0] == left[i]) and (j == len(right) or again[-1] == right[j - 1]) or i == 0 and j == len(right):
                return np.concatenate([left[:i], again, right[j:]])
            reach *= 2
        return np.concatenate([left, right])

    def _inside_character(self, token: int) -> bool:
        return self.bpe.decode_single_token_bytes(int(token))[0] & 0xC0 == 0x80

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self._whole(text)
        return self.combine((self._whole(part), free) for part, free in self.leaves(text))

    def combine(self, parts: Iterator[tuple[np.ndarray, bool]]) -> np.ndarray:
        """Join the encodings of a text's leaves pair by pair, as in a balanced tree."""
        parts = list(parts)
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            joined = [(np.concatenate([a, b]) if free else self.join(a, b), first) for (a, first), (b, free) in pairs]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0][0]

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> ByteBPE:
    return ByteBPE(definition)


def _output(doc_ids: pa.Array, encoded: list[np.ndarray], bpe: ByteBPE) -> pa.RecordBatch:
    ends = np.append(0, np.cumsum([len(x) for x in encoded])).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint32), *encoded]).astype(np.int32)))
    return pa.RecordBatch.from_pydict({"doc_id": doc_ids, "ids": ids, "decoded": pa.array([bpe.decode(x) for x in encoded], pa.string())})


def _encode(batches: Iterator[pa.RecordBatch], definition: str, rows: int = 256):
    bpe = codec(definition)
    for b in batches:
        for at in range(0, b.num_rows, rows):
            part = b.slice(at, rows)
            yield _output(part["doc_id"], [bpe.encode(x or "") for x in part["text"].to_pylist()], bpe)


def _leaves(batches: Iterator[pa.RecordBatch], definition: str):
    bpe = codec(definition)
    for b in batches:
        for doc, copy, text in zip(*(b[k].to_pylist() for k in ("doc_id", "copy", "text"))):
            parts, free = zip(*bpe.leaves(text))
            n = len(parts)
            yield pa.RecordBatch.from_pydict({"doc_id": [doc] * n, "copy": [copy] * n, "part": list(range(n)), "free": free, "text": parts})


def _encode_leaves(batches: Iterator[pa.RecordBatch], definition: str):
    bpe = codec(definition)
    for b in batches:
        for at in range(b.num_rows):
            row = b.slice(at, 1)
            ids = pa.array([bpe.encode(row["text"][0].as_py()).astype(np.int32)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([row[k] for k in ("doc_id", "copy", "part", "free")] + [ids], ["doc_id", "copy", "part", "free", "ids"])


def _combine(batches: Iterator[pa.RecordBatch], definition: str):
    bpe = codec(definition)
    for b in batches:
        for at in range(b.num_rows):
            parts = b["parts"][at].values
            ids = bpe.combine((np.asarray(x.values).astype(np.uint32), free) for x, free in zip(parts.field("ids"), parts.field("free").to_pylist()))
            yield _output(b["doc_id"].slice(at, 1), [ids], bpe)


def encode_documents(docs: DataFrame, tokenizer_file: str, long: int = LONG) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Takes (doc_id, text) and returns one row per input row: doc_id, ids and decoded. The tokenizer
    file is read here and sent along, so executors need not reach it. Special tokens written out in a
    text become their ids; none are added. Null and empty texts have no ids and decode to an empty
    text. Rows may repeat and doc_id may be null. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(id_or_marker().alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.length(F.coalesce("text", F.lit(""))) > long
    out = "doc_id long, ids array<int>, decoded string"
    short = texts.filter(~is_long).mapInArrow(partial(_encode, definition=definition), out)
    leaves = texts.filter(is_long).withColumn("copy", F.monotonically_increasing_id()).mapInArrow(
        partial(_leaves, definition=definition), "doc_id long, copy long, part long, free boolean, text string")
    encoded = leaves.repartition("copy", "part").mapInArrow(
        partial(_encode_leaves, definition=definition), "doc_id long, copy long, part long, free boolean, ids array<int>")
    joined = encoded.groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list(F.struct("part", "free", "ids"))).alias("parts")).mapInArrow(
        partial(_combine, definition=definition), out)
    return short.union(joined).withColumn("doc_id", marker_to_null())


def bpe_roundtrip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of ids and decoded text."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
