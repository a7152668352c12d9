"""Where stretches of a fixed length occur again in a corpus: the search shared by both substring operators.

A *window* is ``window`` consecutive symbols (words or bytes) of one document. Comparing every
window of a corpus would shuffle many times its size, so windows are grouped by their *anchor*: the
``gram`` consecutive symbols inside the window whose hash is smallest. Equal windows have equal
anchors, and neighbouring windows mostly share one, so a row stands for a run of windows.

1. Each task finds the runs of its documents. Runs equal to one already seen in the task are settled
   there, so a passage that a third of all documents hold is sent once per task, not once per document.
2. Runs meet by anchor. An anchor that occurs once is dropped, equal runs are settled, and what
   remains is *open*: runs that share an anchor but differ somewhere, mostly at the ends of repeats.

Callers compare the few open windows on their text. The search is exact up to collisions of 64-bit
hashes: no window that occurs again is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import batch, group_starts, numbers, whole_groups
from ledgerlens.llm.sequences import (
    BASE_INVERSE, BYTE_KEYS, chunks, mix, powers, prefix_sums, stretch_hash, text_block, word_hashes)

#: What is known of a run of windows: all repeated; to be compared; the same, in a group too large for one task.
REPEATED, OPEN, CROWDED = 0, 1, 2
#: Runs of one anchor that are compared together at most.
LARGEST_GROUP = 256
#: Symbols that are searched at once; longer documents go in overlapping pieces.
PIECE = 1 << 20
#: Places of a run that a row stands for; or its run is known to be repeated already.
SETTLED, ONE, MANY = 0, 1, 2
_POSITION = np.uint64((1 << 24) - 1)

Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between ASCII white space, and the number of its text."""
    return word_hashes(data, offsets)[:2]


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte, and the number of its text."""
    return BYTE_KEYS[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each stretch of ``width`` values, from running minima of blocks."""
    blocks = np.concatenate([x, np.full(-len(x) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - width + 1], ahead[width - 1 : len(x)])


def anchored_runs(symbols: np.ndarray, text_of: np.ndarray, window: int, gram: int) -> list[np.ndarray]:
    """Runs of windows with one anchor: first start, number, offset of the anchor, its hash, hash of the run."""
    n, parts = len(symbols), []
    for at in range(0, max(1, n - window + 1), PIECE):
        piece = symbols[at : at + PIECE + window - 1]
        if len(piece) < window:
            break
        sums = prefix_sums(piece)
        grams = mix((sums[gram:] - sums[:-gram]) * powers(BASE_INVERSE, len(piece) + 1)[: len(piece) - gram + 1])
        least = sliding_minimum((grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
        anchor = (least & _POSITION).astype(np.int64)
        texts = text_of[at : at + len(piece)]
        whole = texts[window - 1 :] == texts[: len(anchor)]
        cuts = np.append(np.flatnonzero(group_starts(anchor, whole)), len(anchor))
        first, end = cuts[:-1][whole[cuts[:-1]]], cuts[1:][whole[cuts[:-1]]]
        offset = anchor[first] - first
        run = stretch_hash(sums, first, end - 1 + window) ^ mix((offset * window + end - first).astype(np.uint64))
        parts.append([first + at, end - first, offset, grams[anchor[first]], run])
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)] * 2


def _settle(anchor, run, doc, start, count, earliest_stays: bool):
    """Order rows by run and place: (order, repeated for sure, first of its run, ONE or MANY places)."""
    order = np.lexsort((start, doc, run, anchor))
    anchor, run, doc, start, count = (x[order] for x in (anchor, run, doc, start, count))
    leads = group_starts(anchor, run)
    group, at = np.cumsum(leads) - 1, np.flatnonzero(leads)
    places = np.bincount(group, group_starts(anchor, run, doc, start))  # a repeated row is no second place
    many = (places > 1) | (np.maximum.reduceat(count, at) == MANY)
    repeated = (doc != doc[at][group]) | (start != start[at][group]) if earliest_stays else many[group]
    return order, repeated, leads, np.where(many, MANY, ONE)[group]


def _touching(doc, start, n):
    """Merge runs of one document that follow each other without a gap."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order]
    new = group_starts(doc)
    new[1:] |= start[1:] != start[:-1] + n[:-1]
    at = np.flatnonzero(new)
    return doc[at], start[at], np.add.reduceat(n, at) if len(at) else n


def _rows(anchor, run, doc, start, n, offset, count) -> pa.RecordBatch:
    return batch(anchor=anchor, run=run, doc_id=doc, start=start, n=n.astype(np.int32), offset=offset.astype(np.int32), count=count.astype(np.int32))


def spread_key(doc, start) -> np.ndarray:
    """Keys that deal settled rows out evenly."""
    return mix(start.astype(np.uint64) ^ mix(doc.astype(np.uint64)))


def _find_runs(batches: Iterator[pa.RecordBatch], symbols: Symbols, window: int, gram: int, earliest_stays: bool):
    for b in batches:
        data, offsets = text_block(b["text"])
        ids, parts = np.asarray(b["doc_id"]), []
        for a, e in chunks(offsets):
            values, text_of = symbols(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a])
            first, n, offset, anchor, run = anchored_runs(values, text_of, window, gram)
            text = text_of[first]
            begins = np.searchsorted(text_of, np.arange(e - a))
            parts.append((anchor, run, ids[a:e][text], first - begins[text], n, offset))
        if not parts or not sum(len(x[0]) for x in parts):
            continue
        anchor, run, doc, start, n, offset = (np.concatenate(x) for x in zip(*parts))
        order, repeated, leads, count = _settle(anchor, run, doc, start, np.full(len(n), ONE), earliest_stays)
        anchor, run, doc, start, n, offset = (x[order] for x in (anchor, run, doc, start, n, offset))
        yield _rows(*(x[leads] for x in (anchor, run, doc, start, n, offset, count)))
        if repeated.any():
            doc, start, n = _touching(doc[repeated], start[repeated], n[repeated])
            yield _rows(spread_key(doc, start), n * 0, doc, start, n, n * 0, n * 0 + SETTLED)


def _meet(batches: Iterator[pa.RecordBatch], earliest_stays: bool):
    for rows in whole_groups(batches, "anchor"):
        names = ("anchor", "run", "doc_id", "start", "n", "offset", "count")
        anchor, run, doc, start, n, offset, count = numbers(rows, *names)
        done = count == SETTLED
        yield batch(anchor=anchor[done], doc_id=doc[done], start=start[done], n=n[done], offset=offset[done], state=count[done] * 0 + REPEATED)
        bounds = np.append(np.flatnonzero(group_starts(anchor)), len(anchor))
        live = ~done & (np.repeat(np.diff(bounds), np.diff(bounds)) > 1)
        if not live.any():
            continue
        anchor, run, doc, start, n, offset, count = (x[live] for x in (anchor, run, doc, start, n, offset, count))
        order, repeated, leads, _ = _settle(anchor, run, doc, start, count, earliest_stays)
        anchor, doc, start, n, offset, count = (x[order] for x in (anchor, doc, start, n, offset, count))
        group = np.cumsum(group_starts(anchor)) - 1
        kinds = np.bincount(group, leads)[group]
        is_open = leads & (kinds > 1)
        fresh = repeated & (earliest_stays | (count == ONE))
        state = np.where(kinds > LARGEST_GROUP, CROWDED, OPEN)
        for take, value in ((fresh, state * 0 + REPEATED), (is_open, state)):
            yield batch(anchor=anchor[take], doc_id=doc[take], start=start[take], n=n[take], offset=offset[take], state=value[take].astype(np.int32))


def find_repeats(texts: DataFrame, symbols: Symbols, window: int, gram: int, earliest_stays: bool) -> DataFrame:
    """Runs of windows that occur again: (anchor, doc_id, start, n, offset, state); state is REPEATED, OPEN or CROWDED.

    Takes (doc_id, text) as ``texts_with_keys`` returns them, without null ids. ``start`` counts the
    document's symbols from 0, ``n`` the windows of the run, and ``offset`` the symbols from its start
    to its anchor. With ``earliest_stays`` a window is repeated if it also starts earlier (in a smaller
    doc_id, or earlier in the same document), otherwise if it also starts anywhere else. Rows that share
    a doc_id are one document. Of an open run's equals only one is returned, so every open window has to
    be compared with all the others, those of its own state at least.
    """
    runs = texts.mapInArrow(
        partial(_find_runs, symbols=symbols, window=window, gram=gram, earliest_stays=earliest_stays),
        "anchor long, run long, doc_id long, start long, n int, offset int, count int")
    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_meet, earliest_stays=earliest_stays), "anchor long, doc_id long, start long, n int, offset int, state int")
