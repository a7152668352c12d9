"""The basis every report shares: the current version of each transaction line.

The feed repeats rows and restates transactions. A transaction's current line
is its row with the latest ``loaded_at``; rows that agree on id and
``loaded_at`` are identical, so exact repeats collapse to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (DEFAULT_CALENDAR, ReportingCalendar, in_calendar,
                                        with_sale_calendar)


def current_lines(fact: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the row with the latest ``loaded_at``.

    The work is one shuffle on ``transaction_id`` followed by a sort within each
    partition. Ids are near-unique, so no partition is hot. Columns that later
    steps do not read are pruned below the shuffle by the optimizer.
    """
    latest_first = Window.partitionBy("transaction_id").orderBy(F.col("loaded_at").desc())
    return (fact
            .withColumn("_version", F.row_number().over(latest_first))
            .where(F.col("_version") == 1)
            .drop("_version"))


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add ``sale_date``, ``year``, ``month`` and ``year_month`` (null when not a real date)."""
    return with_sale_calendar(lines)


def dated_lines(fact: DataFrame, calendar: ReportingCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Current lines whose sale date is a real date inside the calendar span."""
    return with_calendar(current_lines(fact).where(in_calendar("date_key", calendar)))


def real_dated_lines(fact: DataFrame) -> DataFrame:
    """Current lines whose ``date_key`` is a real date, of any year."""
    return with_calendar(current_lines(fact)).where(F.col("sale_date").isNotNull())


def line_count(lines: DataFrame) -> Column:
    """How many lines a group has; rows of totals stand for as many as their ``line_count`` says."""
    return F.sum("line_count") if "line_count" in lines.columns else F.count(F.lit(1))


# DuckDB statement fragments naming the same inputs. Each is a CTE body.
SQL_CURRENT_LINES = (
    "SELECT * FROM fact_sales "
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1"
)


def sql_dated_lines(real_only: bool = False, calendar: ReportingCalendar = DEFAULT_CALENDAR) -> str:
    """CTE body: current lines with sale_date, year, month and year_month."""
    from ledgerlens.functions.dates import sql_in_calendar, sql_sale_date
    cond = (f"{sql_sale_date()} IS NOT NULL" if real_only else sql_in_calendar(calendar=calendar))
    return (
        "SELECT c.*, d AS sale_date, CAST(year(d) AS INTEGER) AS year, "
        "CAST(month(d) AS INTEGER) AS month, strftime(d, '%Y-%m') AS year_month "
        f"FROM (SELECT *, {sql_sale_date()} AS d FROM ({SQL_CURRENT_LINES}) WHERE {cond}) c"
    )
