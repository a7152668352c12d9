"""Distributed running totals and ranks.

A window ordered over a whole table runs in a single task. These helpers give
the same answers at any size: the ordering column is cut into value ranges
(bins) at approximate quantiles, running totals are taken within each bin by a
partitioned window, and each bin adds the exact total of the bins before it,
which is a small table of one row per bin. The quantiles only balance the
bins; the answers are exact whatever the boundaries are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import with_totals
from ledgerlens.session import materialize

#: Rows that one bin holds on average, so that the number of bins grows with the table.
ROWS_PER_BIN = 1_000_000


def prefix_sum(df: DataFrame, weight: str, order_col: str, out: str,
               group_cols: Sequence[str] = (), descending: bool = False,
               inclusive: bool = True, bins: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the same group that come
    before this row in ``order_col`` order (and this row too when ``inclusive``).

    ``order_col`` must be unique within a group and not null. ``bins`` follows
    from the number of rows unless it is given. The input is
    read by several branches, so it is materialized first (see
    :func:`ledgerlens.session.materialize`).
    """
    df = materialize(df)
    group_cols = list(group_cols)
    bins = bins or df.count() // ROWS_PER_BIN + 2
    probs = [i / bins for i in range(1, bins)]
    quantiles = F.percentile_approx(order_col, probs, max(10_000, 10 * bins))
    if group_cols:
        # One row of boundaries per group.
        joined = df.join(df.groupBy(*group_cols).agg(quantiles.alias("_bounds")), group_cols)
    else:
        joined = with_totals(df, df.agg(quantiles.alias("_bounds")))
    x = F.col(order_col)
    if descending:
        bin_of = F.size(F.filter("_bounds", lambda b: b > x))
        order = x.desc()
    else:
        bin_of = F.size(F.filter("_bounds", lambda b: b < x))
        order = x.asc()
    binned = joined.withColumn("_bin", bin_of).drop("_bounds")
    upto = Window.currentRow if inclusive else -1
    local = F.sum(weight).over(Window.partitionBy(*group_cols, "_bin").orderBy(order)
                               .rowsBetween(Window.unboundedPreceding, upto))
    binned = binned.withColumn("_local", F.coalesce(local, F.lit(0)))
    before = F.sum("_bin_total").over(Window.partitionBy(*group_cols).orderBy("_bin")
                                      .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (binned.groupBy(*group_cols, "_bin").agg(F.sum(weight).alias("_bin_total"))
               .withColumn("_offset", F.coalesce(before, F.lit(0)))
               .drop("_bin_total"))
    return (binned.join(offsets, [*group_cols, "_bin"])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_bin", "_local", "_offset"))


def rank_descending(df: DataFrame, value: str, out: str, bins: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a strictly greater ``value``.

    Ties share a rank and leave a gap. Rows with a null value rank after all
    others. Equal values are counted once per value before ranking, so a value
    shared by a large share of rows costs no more than any other. ``df`` is
    materialized once, as both the counting and the final join read it.
    """
    df = materialize(df)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).alias("_rows")))
    greater = prefix_sum(counts, "_rows", value, "_greater", descending=True,
                         inclusive=False, bins=bins)
    ranks = greater.select(value, (F.col("_greater") + 1).alias("_rank"))
    non_null = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_non_null"))
    return (with_totals(df.join(ranks, value, "left"), non_null)
            .withColumn(out, F.coalesce(F.col("_rank"), F.col("_non_null") + 1))
            .drop("_rank", "_non_null"))


def group_positions(df: DataFrame, group_cols: Sequence[str], order_col: str, out: str,
                    bins: int | None = None) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in ascending ``order_col`` order.

    ``order_col`` must be unique within a group. A group holding a large share
    of all rows is spread over many tasks.
    """
    return prefix_sum(df.withColumn("_one", F.lit(1)), "_one", order_col, out,
                      group_cols=group_cols, inclusive=False, bins=bins).drop("_one")
