"""Ordering report output and attaching grand totals to report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sort_bounded(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a result whose size is bounded by the calendar or a small dimension.

    Month-, region-, channel- or category-grain results have at most a few
    hundred rows at any data size, so they are sorted inside one partition.
    That skips the sampling job and range shuffle of a global sort. The rows move
    to it in an exchange of their own, so the work before it keeps all its
    tasks. Results that grow with the data (customers, products, lines) use
    ``orderBy``.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate ``totals`` to every row of ``df``.

    ``totals`` has exactly one row (an aggregate without grouping keys), so
    Spark broadcasts it and each row of ``df`` meets one row. Unlike a scalar
    subquery, which Spark plans and runs on its own, the join stays in one
    plan. When both sides read an expensive common input, materialize that
    input first (:func:`ledgerlens.session.materialize`).
    """
    return df.crossJoin(totals)
