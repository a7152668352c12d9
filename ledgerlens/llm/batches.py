"""Helpers for functions that Spark maps over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Stands for a null id inside an operator, so that rows without an id are kept and joined too.
NO_ID = -(2**63)


def id_or_marker(name: str = "doc_id") -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def marker_to_null(name: str = "doc_id") -> Column:
    return F.when(F.col(name) != NO_ID, F.col(name))


def texts_with_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """(doc_id, text) with a key of its own for each row without an id, and the smallest doc_id that is no such key.

    The keys follow each other right below the smallest id, in the order of the texts. They are written
    once, so that every later read of the table finds the same ones.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # a column that cannot be null gets no null filter in joins, so that they can share one shuffle of the texts
    never_null = id_or_marker().alias("doc_id")
    rows, with_id, least = texts.agg(F.count(F.lit(1)), F.count("doc_id"), F.min("doc_id")).first()
    least = 0 if least is None else least
    if rows == with_id:
        return texts.select(never_null, "text"), least
    first = least - (rows - with_id)
    if first < NO_ID:
        raise ValueError(f"{rows - with_id} rows without a doc_id need as many free numbers below the smallest doc_id, {least}")
    # the second sort column lets copies of one text go to several tasks
    ordered = texts.filter(F.col("doc_id").isNull()).select("text", F.monotonically_increasing_id().alias("_row")).orderBy("text", "_row")
    keyed = materialize(ordered.select(F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"), "text"))
    parts = sorted(keyed.groupBy("_part").agg(F.min("_row"), F.count(F.lit(1))).collect())
    begins = accumulate((n for *_, n in parts), initial=first)
    shifts = docs.sparkSession.createDataFrame([(part, begin - row) for (part, row, _), begin in zip(parts, begins)], "_part int, _shift long")
    keyed = keyed.join(F.broadcast(shifts), "_part").select((F.col("_row") + F.col("_shift")).alias("doc_id"), "text")
    return texts.filter(F.col("doc_id").isNotNull()).union(keyed).select(never_null, "text"), least


def key_to_null(least: int) -> Column:
    """The doc_id, or null for a key that ``texts_with_keys`` gave."""
    return F.when(F.col("doc_id") >= least, F.col("doc_id"))


def batch(**columns) -> pa.RecordBatch:
    """A record batch of numpy or Arrow columns; unsigned numbers keep their bits as signed ones."""
    arrays = {k: v.view(np.int64) if isinstance(v, np.ndarray) and v.dtype == np.uint64 else v for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in arrays.items()})


def numbers(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [np.asarray(table[n]) for n in names]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    n = 0
    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        n += b.num_rows
        if n >= rows:
            keys = np.asarray(b[key])
            last = int(np.argmax(keys == keys[-1]))
            if last:
                yield pa.Table.from_batches([*held[:-1], b.slice(0, last)])
                held, n = [b.slice(last)], b.num_rows - last
    if held:
        yield pa.Table.from_batches(held)


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the row before it."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new
