"""Differences between two stored states of a table, found by checksums so that only ranges that differ are compared row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import broadcast_if_few

#: Keys that differ only in so many low bits share one checksum.
RANGE_BITS = 10


def _row_hash(columns: Sequence[str]) -> Column:
    # a hash skips nulls, so where they are is hashed as well
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def changed_rows(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = (), show: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` (a whole number, unique in either table) whose rows differ between two states of a table.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names
    the columns with another value, in the table's order and without those of
    ``ignore``; ``old_`` and ``new_`` columns hold the values of ``show``. Nulls equal each other.

    Rows are hashed where they lie and each range of keys is reduced to one
    checksum, in which equal rows of the two states cancel out. Only the ranges that
    are left are read again and joined, so unchanged rows are never shuffled.
    """
    compared = [c for c in old.columns if c not in ignore]
    part = F.shiftright(F.col(key).cast("long"), RANGE_BITS)
    both = old.select(part.alias("_range"), _row_hash(compared).alias("_hash"), F.lit(-1).alias("_rows")).unionByName(
        new.select(part.alias("_range"), _row_hash(compared).alias("_hash"), F.lit(1).alias("_rows")))
    ranges = broadcast_if_few(both.groupBy("_range").agg(F.bit_xor("_hash").alias("_hash"), F.sum("_rows").alias("_rows"))
                              .where((F.col("_hash") != 0) | (F.col("_rows") != 0)).select("_range"))

    def suspects(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumn("_range", part).join(ranges, "_range", "left_semi")
        return rows.select(F.col(key), F.struct(*compared).alias(name))

    pairs = suspects(old, "_old").join(suspects(new, "_new"), key, "full")
    differing = F.filter(F.array(*(F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in compared)), lambda c: c.isNotNull())
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    found = pairs.select(key, change.alias("change"), differing.alias("changed_columns"),
                         *(F.col(f"_{state}")[c].alias(f"{state}_{c}") for c in show for state in ("old", "new")))
    none = F.array().cast("array<string>")
    return (found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(none)))
