"""Removing passages that documents repeat, found with prefix-partitioned suffix trees.

The words from any place of a document on form a suffix. Suffixes are dealt out by ranges of their
words: where many begin alike, the bounds between two ranges are longer prefixes, so that each range
fits one task however common its first words are. Sorted suffixes with the number of words that
neighbours share are a suffix tree, cut off at the length asked for. The leaves below a node that
deep are the places of one repeat; the earliest of them stays, and longer repeats are neighbouring ones.

Only suffixes that ``repeats.find_repeats`` leaves open are dealt out; it settles the others, such as
those within copies of whole documents, without their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import batch, group_starts, key_to_null, numbers, texts_with_keys, whole_groups
from ledgerlens.llm.repeats import REPEATED, find_repeats, spread_key, word_symbols
from ledgerlens.llm.sequences import chunks, prefix_sums, stretch_hash, text_block, word_bounds
from ledgerlens.session import materialize


#: Suffixes that a task compares before it sends them.
HELD = 500_000


def flat_runs(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The row of every run in a column of lists of runs, then its fields."""
    runs = column.flatten()
    owner = np.repeat(np.arange(len(column)), np.asarray(column.value_lengths().fill_null(0)))
    return owner, *(np.asarray(x) for x in runs.flatten())


def each_window(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of every window of some runs, and the number of its run."""
    run = np.repeat(np.arange(len(n)), n)
    return start[run] + np.arange(len(run)) - (np.cumsum(n) - n)[run], run


def inside(start: np.ndarray, n: np.ndarray, window: int, size: np.ndarray) -> np.ndarray:
    """How many windows of each run lie within its text of ``size`` symbols; a shorter text may share the doc_id."""
    return np.clip(size - window + 1 - start, 0, n)


def covered(first: np.ndarray, n: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of some runs."""
    first, n = first[n > 0], n[n > 0]
    opened, closed = (np.bincount(x, minlength=size + 1) for x in (first, first + n - 1 + window))
    return np.cumsum(opened - closed)[:size] > 0


def _suffixes(batches: Iterator[pa.RecordBatch], window: int):
    """Suffixes of open runs: four bytes for each of their words, and a hash of all."""
    held: list[tuple[np.ndarray, ...]] = []
    for b in batches:
        data, offsets = text_block(b["text"])
        ids = np.asarray(b["doc_id"])
        owner, start, n = flat_runs(b["runs"])
        for a, e in chunks(offsets):
            words, text_of = word_symbols(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a])
            mine = slice(*np.searchsorted(owner, [a, e]))
            text = owner[mine] - a
            n_words = np.bincount(text_of, minlength=e - a)
            at, run = each_window(start[mine], inside(start[mine], n[mine], window, n_words[text]))
            if not len(at):
                continue
            place = at + np.searchsorted(text_of, np.arange(e - a))[text[run]]
            short = np.lib.stride_tricks.sliding_window_view((words >> np.uint64(32)).astype(">u4"), window)[place]
            held.append((short, stretch_hash(prefix_sums(words), place, place + window), ids[a:e][text[run]], at))
            if sum(len(x[1]) for x in held) >= HELD:
                yield from _sent_once(held)
                held = []
    if held:
        yield from _sent_once(held)


def _sent_once(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Send the earliest of equal suffixes, so that a passage of very many documents stays small; the others are known repeats."""
    words, whole, doc, start = (np.concatenate(x) for x in zip(*held))
    later = _later_leaves(whole, doc, start)
    first = ~later
    for words, whole, doc, start, known in (
            (words[first], whole[first], doc[first], start[first], False),
            (spread_key(doc[later], start[later])[:, None], whole[later], doc[later], start[later], True)):
        ends = np.arange(len(doc) + 1, dtype=np.int64) * words.dtype.itemsize * words.shape[1]
        suffix = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words))])
        yield batch(suffix=suffix.cast(pa.binary()), whole=whole, doc_id=doc, start=start, known=np.full(len(doc), known))


def _later_leaves(node: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which leaves of each node are not its earliest place."""
    order = np.lexsort((start, doc, node))
    new = group_starts(node[order])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    later = np.empty(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def deep_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For the sorted suffixes of a tree, a row of words each, the number of the node ``depth`` words deep above each."""
    shared = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    return np.cumsum(np.append(0, shared < depth))[: len(words)]


def _trees(batches: Iterator[pa.RecordBatch], window: int):
    """Starts of the windows that are repeated, from suffixes in the order of their words."""
    for rows in whole_groups(batches, "whole"):
        known = np.asarray(rows["known"])
        doc, start = numbers(rows.filter(pa.array(known)), "doc_id", "start")
        yield batch(doc_id=doc, start=start, n=np.ones(len(doc), np.int32))
        rows = rows.filter(pa.array(~known))
        doc, start, whole = numbers(rows, "doc_id", "start", "whole")
        words = text_block(rows["suffix"])[0].view(">u4").reshape(-1, window)
        # two words can agree in four bytes, so leaves of one node are equal only if their hashes are, too
        repeat = np.cumsum(group_starts(deep_nodes(words, window), whole))
        again = _later_leaves(repeat, doc, start)
        yield batch(doc_id=doc[again], start=start[again], n=np.ones(again.sum(), np.int32))


def _without(batches: Iterator[pa.RecordBatch], window: int):
    """The words outside all removed windows, joined by single spaces."""
    for b in batches:
        data, offsets = text_block(b["text"])
        owner, start, n = flat_runs(b["runs"])
        for a, e in chunks(offsets):
            own, bounds = data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a]
            begin, end = word_bounds(own, bounds)
            text_of = np.searchsorted(bounds, begin, side="right") - 1
            begins = np.searchsorted(text_of, np.arange(e - a + 1))
            mine = slice(*np.searchsorted(owner, [a, e]))
            text = owner[mine] - a
            gone = covered(start[mine] + begins[text], inside(start[mine], n[mine], window, np.diff(begins)[text]), window, len(begin))
            begin, end, kept_of = begin[~gone], end[~gone], text_of[~gone]
            last = np.append(kept_of[1:] != kept_of[:-1], True)[: len(kept_of)]
            size = end - begin + ~last
            ends = np.cumsum(size)
            taken = np.append(own, np.uint8(32))[np.minimum(np.arange(size.sum()) - np.repeat(ends - size - begin, size), len(own))]
            taken[(ends - 1)[~last]] = 32
            text_ends = np.append(0, np.cumsum(np.bincount(kept_of, size, e - a))).astype(np.int64)
            text = pa.LargeStringArray.from_buffers(e - a, pa.py_buffer(text_ends), pa.py_buffer(taken))
            yield batch(doc_id=b["doc_id"].slice(a, e - a), kept_text=text.cast(pa.string()), n_words=np.diff(begins),
                        n_removed=np.bincount(text_of[gone], minlength=e - a))


def by_document(runs: DataFrame, *more: str) -> DataFrame:
    """One row per document with the list of its runs: start, n and more columns."""
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", F.col("n").cast("long"), *more)).alias("runs"))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word of a ``window``-word passage that already occurs earlier.

    Takes (doc_id, text) and returns one row per document: doc_id, kept_text (the remaining words
    joined by single spaces), n_words and n_removed. Words stand between ASCII white space and count
    unchanged. "Earlier" means a smaller doc_id, or an earlier place of the same document; passages
    are judged on the text as given, not on what is left of it.

    Null and empty texts have no words and an empty kept_text. Documents shorter than the window keep
    all. Rows without a doc_id are documents of their own, before all others and in the order of their
    texts. Rows that share a doc_id are one document and should share its text; each is returned. Where
    their texts differ, places found in one are removed from the others too, as far as those reach.
    Other columns are ignored.
    """
    if window < 5:
        raise ValueError("window has to be 5 words at least")
    texts, least = texts_with_keys(docs)
    runs = materialize(find_repeats(texts, word_symbols, window, window // 2, earliest_stays=True))
    suffixes = texts.join(by_document(runs.filter(F.col("state") != REPEATED)), "doc_id").mapInArrow(
        partial(_suffixes, window=window), "suffix binary, whole long, doc_id long, start long, known boolean")
    again = suffixes.repartitionByRange("suffix").sortWithinPartitions("suffix", "whole").mapInArrow(
        partial(_trees, window=window), "doc_id long, start long, n int")
    removed = by_document(runs.filter(F.col("state") == REPEATED).select(*again.columns).union(again))
    kept = texts.join(removed, "doc_id", "left").mapInArrow(
        partial(_without, window=window), "doc_id long, kept_text string, n_words long, n_removed long")
    return kept.withColumn("doc_id", key_to_null(least))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat an earlier 20-word passage, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
