"""Removing byte strings that occur anywhere else, found by deep-shallow suffix sorting.

Deep-shallow sorting orders suffixes in two phases: multikey quicksort up to a small depth, then
blind tries for those that still agree, which are mostly suffixes with very long common prefixes. A
blind trie compares a new suffix in full with a single leaf only, however many share its prefix.

``repeats.find_repeats`` leaves runs of windows that share an anchor but differ somewhere. For each
anchor the texts after it and (reversed) before it are sorted. Two windows are equal exactly if both
common prefixes reach far enough, so the sorted orders with the lengths of common prefixes settle
all windows of the anchor without comparing pairs. The windows of anchors with too many different
surroundings for one task are first cut, in rounds, into groups that share more of the text around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import batch, group_starts, key_to_null, numbers, texts_with_keys, whole_groups
from ledgerlens.llm.repeats import CROWDED, LARGEST_GROUP, MANY, ONE, REPEATED, SETTLED, byte_symbols, find_repeats, spread_key
from ledgerlens.llm.sequences import BYTE_KEYS, chunks, mix, prefix_sums, stretch_hash, text_block
from ledgerlens.llm.substring_dedup import by_document, covered, each_window, flat_runs, inside
from ledgerlens.session import materialize

#: Characters that multikey quicksort compares before blind tries take over.
SHALLOW = 8


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


def blind_trie_order(strings: Sequence[bytes], group: list[int]) -> list[int]:
    """Order strings by inserting them into a trie that stores only where they branch.

    A node is [depth, {byte there, or -1 at the string's end: child}]; a leaf is a list of equal strings.
    """
    def byte_at(i: int, depth: int) -> int:
        return strings[i][depth] if depth < len(strings[i]) else -1

    root: tuple | list = [group[0]]
    for i in group[1:]:
        path, node = [], root
        while isinstance(node, tuple):  # follow branching bytes only; any leaf below shows how far it fits
            path.append(node)
            node = node[1].get(byte_at(i, node[0])) or next(iter(node[1].values()))
        depth = common_prefix(strings[i], strings[node[0]])
        if depth == len(strings[i]) == len(strings[node[0]]):
            node.append(i)
            continue
        above = [x for x in path if x[0] <= depth]
        if above and above[-1][0] == depth:
            above[-1][1][byte_at(i, depth)] = [i]
            continue
        below = path[len(above)] if len(above) < len(path) else node
        leaf = below
        while isinstance(leaf, tuple):
            leaf = next(iter(leaf[1].values()))
        new = (depth, {byte_at(leaf[0], depth): below, byte_at(i, depth): [i]})
        if above:
            above[-1][1][byte_at(i, above[-1][0])] = new
        else:
            root = new
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node[1][k] for k in sorted(node[1], reverse=True))
        else:
            out.extend(node)
    return out


def deep_shallow_order(strings: Sequence[bytes], depth: int = 0) -> list[int]:
    """The order of strings that agree in their first ``depth`` bytes."""
    out: list[int] = []
    limit, stack = depth + SHALLOW, [(list(range(len(strings))), depth)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            out.extend(group)
        elif depth >= limit:
            out.extend(blind_trie_order(strings, group))
        else:
            keys = [strings[i][depth] if depth < len(strings[i]) else -1 for i in group]
            pivot = keys[len(keys) // 2]
            less, same, more = ([i for i, k in zip(group, keys) if test(k)] for test in (pivot.__gt__, pivot.__eq__, pivot.__lt__))
            if pivot < 0:  # equal strings that end here
                stack.append((more, depth))
                out.extend(same)
            else:
                stack += [(more, depth), (same, depth + 1), (less, depth)]
    return out


def repeated_windows(contexts: Sequence[bytes], offset: np.ndarray, n: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For texts around one anchor, whether each window is equal to one of another text.

    Text i has its anchor at ``offset[i]`` and holds ``n[i]`` windows from its first byte on. The
    result has a row per text and a column per reach: the bytes of a window before the anchor.
    """
    m, reach = len(contexts), np.arange(window - gram + 1)
    columns = []
    sides = ([c[o:] for c, o in zip(contexts, offset)], gram, window - reach), ([c[:o][::-1] for c, o in zip(contexts, offset)], 0, reach)
    for strings, depth, needed in sides:
        order = deep_shallow_order(strings, depth)
        shared = np.array([common_prefix(strings[i], strings[j]) for i, j in zip(order, order[1:])], np.int64)
        classes = np.zeros((m, len(reach)), np.int64)
        classes[order[1:]] = np.cumsum(shared[:, None] < needed[None, :], axis=0)
        columns.append(classes)
    both = columns[0] * m + columns[1]
    present = (reach[None, :] <= offset[:, None]) & (reach[None, :] > (offset - n)[:, None])
    both[~present] = -1
    order = np.argsort(both, axis=0, kind="stable")
    ranked = np.take_along_axis(both, order, axis=0)
    equal = (ranked[1:] == ranked[:-1]) & (ranked[1:] >= 0)
    again = np.zeros((m + 1, len(reach)), bool)
    again[1:-1] |= equal
    again[:-2] |= equal
    out = np.zeros((m, len(reach)), bool)
    np.put_along_axis(out, order, again[:-1], axis=0)
    return out


_CONTEXTS = "key long, doc_id long, start long, n int, offset int, count int, context binary"


def _contexts(batches: Iterator[pa.RecordBatch], window: int):
    """The text around each open anchor, from the first to the last window of its run."""
    for b in batches:
        data, offsets = text_block(b["text"])
        ids = np.asarray(b["doc_id"])
        owner, start, n, state, anchor, offset = flat_runs(b["runs"])
        n = inside(start, n, window, np.diff(offsets)[owner])
        owner, start, n, state, anchor, offset = (x[n > 0] for x in (owner, start, n, state, anchor, offset))
        at, size = offsets[owner] + start, n - 1 + window
        yield batch(key=anchor, doc_id=ids[owner], start=start, n=n.astype(np.int32), offset=offset.astype(np.int32), count=np.full(len(n), ONE, np.int32),
                    context=pa.array([data[x : x + y].tobytes() for x, y in zip(at, size)], pa.binary()), crowded=state == CROWDED)


def _narrow(batches: Iterator[pa.RecordBatch], width: int, window: int, gram: int):
    """Cut runs where the bytes before the anchor reach a multiple of ``width``, and key each part by all that its windows share.

    Windows with ``low`` to ``low + width - 1`` bytes before the anchor all hold the ``low`` bytes before it
    and the bytes after it that the last of them holds. Parts equal to one of the same batch are settled.
    """
    for b in batches:
        doc, start, n, offset, count = numbers(b, "doc_id", "start", "n", "offset", "count")
        data, bounds = text_block(b["context"])
        lowest = (offset - n + 1) // width
        part, run = each_window(lowest, offset // width - lowest + 1)
        low = part * width
        first, last = np.minimum(offset[run], low + width - 1), np.maximum((offset - n + 1)[run], low)  # bytes before the anchor
        anchor = bounds[run] + offset[run]
        sums = prefix_sums(BYTE_KEYS[data])
        shared = stretch_hash(sums, anchor - low, anchor + window - np.minimum(low + width - 1, window - gram))
        key = mix(shared ^ mix(part.astype(np.uint64)))
        begin, end = anchor - first, anchor - last + window
        whole = stretch_hash(sums, begin, end) ^ mix((first * window + last).astype(np.uint64))
        doc, start, n, count = doc[run], start[run] + offset[run] - first, first - last + 1, count[run]
        order = np.lexsort((start, doc, whole, key))
        leads = group_starts(key[order], whole[order])
        group = np.cumsum(leads) - 1
        many = np.bincount(group, group_starts(key[order], whole[order], doc[order], start[order])) > 1
        many |= np.bincount(group, count[order] == MANY) > 0
        lead, again = order[leads], order[many[group]]
        yield batch(key=key[lead], doc_id=doc[lead], start=start[lead], n=n[lead].astype(np.int32), offset=first[lead].astype(np.int32),
                    count=np.where(many, MANY, ONE).astype(np.int32), context=pa.array([data[x:y].tobytes() for x, y in zip(begin[lead], end[lead])], pa.binary()))
        yield batch(key=spread_key(doc[again], start[again]), doc_id=doc[again], start=start[again], n=n[again].astype(np.int32),
                    offset=np.zeros(len(again), np.int32), count=np.full(len(again), SETTLED, np.int32), context=pa.nulls(len(again), pa.binary()))


def _sorted_groups(batches: Iterator[pa.RecordBatch], window: int, gram: int):
    """Runs of windows that occur elsewhere, from contexts sorted by key."""
    for rows in whole_groups(batches, "key", 20_000):
        key, doc, start, n, offset = numbers(rows, "key", "doc_id", "start", "n", "offset")
        order = np.lexsort((start, doc, key))
        order = order[group_starts(key[order], doc[order], start[order])]  # repeated rows of the table
        bounds = np.append(np.flatnonzero(group_starts(key[order])), len(order))
        out = [(doc[:0], start[:0], n[:0])]
        for a, e in zip(bounds[:-1], bounds[1:]):
            if e - a > 1:
                own = order[a:e]
                again = repeated_windows(rows["context"].take(own).to_pylist(), offset[own], n[own], window, gram)
                edges = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                text, first = np.nonzero(edges == 1)
                end = np.nonzero(edges == -1)[1]
                own = own[text]
                out.append((doc[own], start[own] + offset[own] - end + 1, end - first))
        doc, start, n = (np.concatenate(x) for x in zip(*out))
        yield batch(doc_id=doc, start=start, n=n.astype(np.int32))


def split_crowded(contexts: DataFrame, window: int, gram: int, largest: int = LARGEST_GROUP) -> tuple[DataFrame, DataFrame]:
    """Groups of contexts that one task can sort, and runs found to be repeated on the way.

    ``contexts`` all belong to anchors with more than ``largest`` different surroundings. Each round
    cuts them to windows with nearly as many bytes before the anchor, which share more text around
    it and so fall into smaller groups. Parts that meet no other are dropped. In the last round a part
    is one window and its group's windows are equal, so that groups still too large need no sorting.
    """
    width, ready, settled = window - gram + 1, [], []
    while True:
        width = -(-width // 4)
        parts = contexts.mapInArrow(partial(_narrow, width=width, window=window, gram=gram), _CONTEXTS)
        place = F.struct("doc_id", "start")
        groups = parts.filter(F.col("count") != SETTLED).groupBy("key").agg(
            F.count(F.lit(1)).alias("size"), ((F.min(place) < F.max(place)) | (F.max("count") == MANY)).alias("again")).filter("size > 1")
        met = materialize(parts.join(groups, "key", "left").filter((F.col("count") == SETTLED) | F.col("again")))
        is_settled = F.col("count") == SETTLED
        settled.append(met.filter(is_settled))
        ready.append(met.filter(~is_settled & (F.col("size") <= largest)))
        contexts = met.filter(~is_settled & (F.col("size") > largest)).select(*parts.columns)
        if width == 1:
            settled.append(contexts)
        if width == 1 or contexts.isEmpty():
            return tuple(reduce(DataFrame.union, (x.select(*parts.columns) for x in found)) for found in (ready, settled))


def _without(batches: Iterator[pa.RecordBatch], window: int):
    """The bytes outside all removed windows."""
    for b in batches:
        data, offsets = text_block(b["text"])
        owner, start, n = flat_runs(b["runs"])
        for a, e in chunks(offsets):
            own, bounds = data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a]
            mine = slice(*np.searchsorted(owner, [a, e]))
            text = owner[mine] - a
            gone = covered(start[mine] + bounds[text], inside(start[mine], n[mine], window, np.diff(bounds)[text]), window, len(own))
            removed = np.append(0, np.cumsum(gone))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            begins = bounds[:-1][np.diff(bounds) > 0]
            opens[begins] = gone[begins]
            spans = np.append(0, np.cumsum(opens))
            ends = bounds - removed[bounds]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), e - a, [None, pa.py_buffer(ends), pa.py_buffer(own[~gone])])
            yield batch(doc_id=b["doc_id"].slice(a, e - a), kept_bytes=kept.cast(pa.binary()), n_bytes=np.diff(bounds),
                        n_removed=np.diff(removed[bounds]), n_spans=np.diff(spans[bounds]))


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every byte of a ``window``-byte string that also starts anywhere else in the corpus.

    Takes (doc_id, text) and returns one row per document: doc_id, kept_bytes (the remaining UTF-8
    bytes; a removal may cut a character), n_bytes, n_removed and n_spans (unbroken removed runs).
    All copies go, also within one document and where they overlap; strings never cross documents and
    are judged on the text as given.

    Null and empty texts have no bytes; texts shorter than the window keep all. Rows that share a
    doc_id are one document and should share its text; each is returned, and they are no copies of
    each other. Where their texts differ, places found in one are removed from the others too, as far as
    those reach. Rows without a doc_id are documents of their own. Other columns are ignored.
    """
    if window < 16:
        raise ValueError("window has to be 16 bytes at least")
    gram = window // 2
    texts, least = texts_with_keys(docs)
    runs = materialize(find_repeats(texts, byte_symbols, window, gram, earliest_stays=False))
    contexts = materialize(texts.join(by_document(runs.filter(F.col("state") != REPEATED), "state", "anchor", "offset"), "doc_id").mapInArrow(
        partial(_contexts, window=window), f"{_CONTEXTS}, crowded boolean"))
    groups, found = contexts.filter("not crowded").drop("crowded"), runs.filter(F.col("state") == REPEATED).select("doc_id", "start", "n")
    crowded = contexts.filter("crowded").drop("crowded")
    if not crowded.isEmpty():
        more, settled = split_crowded(crowded, window, gram)
        groups, found = groups.union(more), found.union(settled.select("doc_id", "start", "n"))
    again = groups.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_sorted_groups, window=window, gram=gram), "doc_id long, start long, n int")
    removed = by_document(found.union(again))
    kept = texts.join(removed, "doc_id", "left").mapInArrow(
        partial(_without, window=window), "doc_id long, kept_bytes binary, n_bytes long, n_removed long, n_spans long")
    return kept.withColumn("doc_id", key_to_null(least))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes lie in 400-byte strings found elsewhere, and a digest of the rest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
