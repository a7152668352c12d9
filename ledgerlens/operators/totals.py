"""Totals that reports can be built from instead of lines, and that change by what each batch of lines adds or replaces.

Two tables hold them: sales by month, region, channel and product, and purchases by month and customer.
Both are far smaller than the lines. Beside each sum they keep how many values went into it, so that a
sum of nothing is null again after its last value was taken away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import DEFAULT_CALENDAR, ReportingCalendar, in_calendar
from ledgerlens.operators.lines import with_calendar
from ledgerlens.schema import MONEY_SUM

#: The period of lines whose date is no real one.
NO_PERIOD = "none"

_PERIOD = [T.StructField("period", T.StringType()), T.StructField("in_calendar", T.BooleanType()), T.StructField("year_month", T.StringType()),
           T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
SALES_KEYS = T.StructType(_PERIOD + [T.StructField(c, T.LongType()) for c in ("region_id", "channel_id", "product_id")])
CUSTOMER_KEYS = T.StructType(_PERIOD + [T.StructField("customer_id", T.LongType())])
MEASURES = {"quantity": T.LongType(), "net_revenue": MONEY_SUM, "gross_profit": MONEY_SUM}


def totals_schema(keys: T.StructType) -> T.StructType:
    """The layout of a stored table of totals."""
    sums = [T.StructField("line_count", T.LongType())]
    for name, kind in MEASURES.items():
        sums += [T.StructField(name, kind), T.StructField(f"{name}_values", T.LongType())]
    return T.StructType(keys.fields + sums)


def signed_lines(lines: DataFrame, sign: int = 1, calendar: ReportingCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Each line as an addition to the totals, or with ``sign`` -1 as what is taken away from them."""
    dated = with_calendar(lines).withColumns({"in_calendar": in_calendar("date_key", calendar), "period": F.coalesce("year_month", F.lit(NO_PERIOD))})
    values = [F.lit(sign).cast("long").alias("line_count")]
    for name, kind in MEASURES.items():
        values += [(F.coalesce(F.col(name), F.lit(0)) * sign).cast(kind).alias(name),
                   (F.col(name).isNotNull().cast("long") * sign).alias(f"{name}_values")]
    return dated.select("transaction_id", *dict.fromkeys([*SALES_KEYS.fieldNames(), *CUSTOMER_KEYS.fieldNames()]), *values)


def add_up(parts: DataFrame, keys: T.StructType) -> DataFrame:
    """Sum additions, removals and earlier totals; keys without any line left are gone."""
    schema = totals_schema(keys)
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields[len(keys):]]
    return parts.groupBy(*keys.fieldNames()).agg(*sums).where(F.col("line_count") > 0).select(*schema.fieldNames())


def as_lines(totals: DataFrame, keys: T.StructType) -> DataFrame:
    """Totals in the layout of lines, for operators that add lines up; ``line_count`` says how many a row stands for."""
    sums = [F.when(F.col(f"{name}_values") > 0, F.col(name)).alias(name) for name in MEASURES]
    return totals.select(*keys.fieldNames(), "line_count", *sums)


def totals_of(lines: DataFrame, keys: T.StructType, calendar: ReportingCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The totals of current lines."""
    return add_up(signed_lines(lines, calendar=calendar), keys)


def in_periods(totals: DataFrame, periods: Sequence[str]) -> DataFrame:
    """The totals of some periods; a stored table is partitioned by period, so only theirs are read."""
    return totals.where(F.col("period").isin(list(periods)))
