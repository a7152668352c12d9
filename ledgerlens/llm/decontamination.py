"""Finding benchmark passages in training documents with an FM-index per shard of documents.

A shard is what a task holds at a time. Its words are indexed once, then all benchmark phrases are
searched backwards together: each step narrows every phrase's range of suffixes by two ranks in a
wavelet matrix. Occurrences are located by walking to the nearest sampled suffix position, and
overlapping ones are merged into the spans to remove.

A phrase cannot contain a word that no benchmark item has. Such words are therefore indexed as one
separator, and stretches between them that are shorter than every phrase are left out of the index.

The phrases go to every task, in blocks of a fixed number of words; each is searched for on its own.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import NO_ID, group_starts
from ledgerlens.llm.sequences import ALPHANUMERIC, FOLDED_KEYS, chunks, text_block, word_hashes

WINDOW = 13
#: Characters of benchmark text that are sent to a task at once.
BLOCK = 20_000_000
#: Every so many text positions keep their place in the suffix order.
SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Sort all suffixes by prefix doubling; the last symbol has to be smaller than all others."""
    width = int(symbols.max()).bit_length() + 1
    step = max(1, 62 // width)
    padded = np.append(symbols + 1, np.zeros(step, np.int64))
    key = reduce(lambda k, i: (k << width) | padded[i : i + len(symbols)], range(step), np.zeros(len(symbols), np.int64))
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(group_starts(key[order]))
        if rank[order[-1]] == len(key):
            return order
        key = rank * (len(key) + 1) + np.append(rank[step:], np.zeros(min(step, len(key)), np.int64))
        step *= 2


class FMIndex:
    """A searchable index of a sequence of symbols from 1 on."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self.bits = range(max(1, int(text.max()).bit_length()) - 1, -1, -1)
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        self.zeros, level = [], text[order - 1]  # the symbol before each suffix: the Burrows-Wheeler transform
        for bit in self.bits:
            ones = (level >> bit) & 1 == 1
            self.zeros.append(np.append(0, np.cumsum(~ones)))
            level = np.concatenate([level[~ones], level[ones]])
        self.sampled = np.where(order % SAMPLE == 0, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the rows before the given ones."""
        first = np.zeros_like(row)
        for bit, zeros in zip(self.bits, self.zeros):
            one = (symbol >> bit) & 1 == 1
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            first = np.where(one, zeros[-1] + first - zeros[first], zeros[first])
        return row - first

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol before the suffix in each row."""
        out = np.zeros_like(row)
        for zeros in self.zeros:
            one = zeros[row + 1] == zeros[row]
            out = out * 2 + one
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase: rows of symbols, filled up with -1 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[live]
            live, symbol = live[symbol >= 0], symbol[symbol >= 0]
            before = self.smaller[np.minimum(symbol, len(self.smaller) - 1)]
            known = symbol < len(self.smaller) - 1
            low[live] = np.where(known, before + self.rank(symbol, low[live]), 0)
            high[live] = np.where(known, before + self.rank(symbol, high[live]), 0)
            live = live[high[live] > low[live]]
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to a sampled one."""
        out, steps, open_rows = np.zeros_like(row), 0, np.arange(len(row))
        while len(open_rows):
            found = self.sampled[row]
            done = found >= 0
            out[open_rows[done]] = found[done] + steps
            row, open_rows = row[~done], open_rows[~done]
            symbol = self.symbol(row)
            row = self.smaller[symbol] + self.rank(symbol, row)
            steps += 1
        return out


class Phrases:
    """The windows of a block of benchmark items, as symbols of the words that they use."""

    def __init__(self, items: pa.Array, texts: pa.Array, window: int):
        words, owner, _, _ = word_hashes(*text_block(texts), FOLDED_KEYS, ALPHANUMERIC)
        self.vocabulary = np.unique(words)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        ends = bounds[1:][owner]
        start = np.arange(len(words))
        start = start[(start + window <= ends) | (start == bounds[:-1][owner])]
        length = np.minimum(window, ends[start] - start)
        place = start[:, None] + length[:, None] - window + np.arange(window)[None, :]
        symbols = np.searchsorted(self.vocabulary, words) + 2
        rows = np.where(np.arange(window)[None, :] >= window - length[:, None], symbols[np.maximum(place, 0)] if len(words) else 0, -1)
        self.rows, self.of = np.unique(rows, axis=0, return_inverse=True)
        self.of = self.of.ravel()
        self.item = np.asarray(items)[owner[start]]
        order = np.argsort(self.of, kind="stable")
        self.item, self.first = self.item[order], np.searchsorted(self.of[order], np.arange(len(self.rows) + 1))
        self.length = (self.rows >= 0).sum(axis=1)
        self.shortest = int(self.length.min()) if len(self.length) else 0
        self.seen = np.zeros(1 << 20, bool)  # most words are told apart by 20 bits
        self.seen[(self.vocabulary & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """Symbols of words, and 0 for those that no item has."""
        out = np.zeros(len(words), np.int64)
        likely = np.flatnonzero(self.seen[(words & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, words[likely]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == words[likely]
        out[likely[same]] = at[same] + 2
        return out

    def occurrences(self, symbols: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, phrase) of every occurrence in indexed stretches, given each symbol's place in the shard."""
        index = FMIndex(symbols)
        low, high = index.search(self.rows)
        size = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(size)), size)
        rows = low[phrase] + np.arange(len(phrase)) - (np.cumsum(size) - size)[phrase]
        return place[index.locate(rows)], phrase


def _stretches(symbols: np.ndarray, owner: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of stretches that can hold a phrase, a separator (1) after each, and their places."""
    known = symbols > 0
    new = group_starts(known, owner)
    starts = np.flatnonzero(new)
    length = np.diff(np.append(starts, len(symbols)))
    keep = known[starts] & (length >= shortest)
    starts, length = starts[keep], length[keep]
    ends = np.cumsum(length + 1)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length - 1 - starts, length + 1)
    out = np.append(symbols, 1)[place]
    out[ends - 1] = 1
    return out, place


def _scan(column: pa.Array, phrases: Phrases) -> pa.Array:
    """Index a shard of texts and search it: n_words, spans and items of each."""
    data, offsets = text_block(column)
    parts, owners, counts = [], [], np.zeros(len(column), np.int64)
    for a, e in chunks(offsets):
        words, owner, _, _ = word_hashes(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a], FOLDED_KEYS, ALPHANUMERIC)
        counts[a:e] = np.bincount(owner, minlength=e - a)
        if len(phrases.rows):
            parts.append(phrases.symbols(words))
            owners.append((owner + a).astype(np.int32))
    spans, items = [[] for _ in range(len(column))], [[] for _ in range(len(column))]
    begins = np.append(0, np.cumsum(counts))
    if parts and begins[-1]:
        owner = np.concatenate(owners)
        symbols, place = _stretches(np.concatenate(parts), owner, phrases.shortest)
        first, phrase = phrases.occurrences(symbols, place) if len(symbols) else (place, place)
        order = np.argsort(first, kind="stable")
        first, phrase = first[order], phrase[order]
        end, doc = first + phrases.length[phrase], owner[first]
        new = group_starts(doc)
        reach = np.maximum.accumulate(end)
        new[1:] |= first[1:] > reach[:-1]
        at = np.flatnonzero(new)
        for d, x, y in zip(doc[at].tolist(), first[at].tolist(), reach[np.append(at[1:], len(end)) - 1].tolist() if len(at) else []):
            spans[d].append({"start": x - int(begins[d]), "end": y - int(begins[d])})
        pairs = np.unique(np.stack([doc, phrase]), axis=1)
        for d, p in pairs.T.tolist():
            items[d].extend(phrases.item[phrases.first[p] : phrases.first[p + 1]].tolist())
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
         pa.array([sorted(set(x)) for x in items], pa.list_(pa.int64()))], ["n_words", "spans", "items"])


def _scanner(phrases: Phrases):
    def scan(column: pa.Array) -> pa.Array:
        return _scan(column, phrases)

    return scan


def _merged(spans):
    """Join sorted spans that overlap or touch."""
    def add(out, span):
        last = F.try_element_at(out, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))), F.array(longer))
        return F.when(last["end"] >= span["start"], joined).otherwise(F.concat(out, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def benchmark_spans(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """Where a text repeats ``window`` words in a row of a benchmark item, or all words of a shorter one.

    ``benchmark`` has item_id and text. The column is a struct of n_words, spans (start and end of
    every stretch of words to remove, in order, apart from each other) and items (ids of the items
    found). Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
    lower-cased.

    Null and empty texts have no words. Items without words are never found; those without an item_id
    count for spans but are not listed. Each row is judged on its own, so repeated rows do no harm.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, found = int(size) // BLOCK + 1, []
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()  # about BLOCK characters
        phrases = Phrases(pa.array([NO_ID if r.item_id is None else r.item_id for r in rows], pa.int64()), pa.array([r.text for r in rows], pa.string()), window)
        found.append(F.arrow_udf(_scanner(phrases), "n_words long, spans array<struct<start:bigint,end:bigint>>, items array<bigint>")(text.cast("string")))
    spans, ids = found[0]["spans"], found[0]["items"]
    if blocks > 1:
        spans, ids = _merged(F.array_sort(F.concat(*(x["spans"] for x in found)))), F.concat(*(x["items"] for x in found))
    return F.struct(found[0]["n_words"].alias("n_words"), spans.alias("spans"), F.array_sort(F.array_distinct(F.filter(ids, lambda x: x != NO_ID))).alias("items"))


def hit_words(found: Column) -> Column:
    """The number of words in the spans of ``benchmark_spans``."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])


def is_contaminated(found: Column) -> Column:
    """Whether spans cover a twentieth of a document's words or more."""
    hit = hit_words(found)
    return (hit > 0) & (20 * hit >= found["n_words"])


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document, and which documents are contaminated."""
    found = F.col("found")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", benchmark_spans(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet")).alias("found"))
    ids = F.array_join(F.array_sort(found["items"].cast("array<string>")), ",")
    return rows.select("doc_id", found["n_words"].alias("n_words"), hit_words(found).alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
                       F.sha2(ids, 256).alias("items_sha256"), is_contaminated(found).alias("contaminated"))
