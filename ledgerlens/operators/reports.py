"""Report tables for the reporting pack and its dashboards.

Scorecards are built from the base extracts and give unrounded fractions
(``0.125`` rather than ``12.5``). Missing years count as zero here, unlike in
the KPI library, because a scorecard always shows both years.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_bounded, with_totals
from ledgerlens.functions.money import (fraction, fraction_or_zero, growth, growth_or_zero,
                                        money_sum, rounded_mean, rounded_ratio, sql_fraction,
                                        sql_growth)
from ledgerlens.operators.extracts import (EXTRACT_CATEGORY_SQL, EXTRACT_CHANNEL_SQL,
                                           EXTRACT_CUSTOMER_SQL, EXTRACT_MONTHLY_SQL,
                                           EXTRACT_REGIONAL_SQL)
from ledgerlens.operators.lines import line_count, sql_dated_lines
from ledgerlens.operators.ranking import rank_descending


def monthly_scorecard(monthly: DataFrame) -> DataFrame:
    """Per month: transactions, revenue, profit, margin, growth, 3-row average and YTD.

    ``monthly`` is the monthly extract; the windows run over its rows, one per month.
    """
    # One row per month of the extract, so the series fits one partition.
    series = Window.orderBy("year_month")
    prev = F.lag("net_revenue", 1).over(series)
    back = F.lag("net_revenue", 12).over(series)
    trailing = series.rowsBetween(-2, Window.currentRow)
    ytd = (Window.partitionBy(F.substring("year_month", 1, 4)).orderBy("year_month")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.select(
        "year_month", "transactions", "net_revenue", "gross_profit",
        fraction("gross_profit", "net_revenue").alias("gross_margin"),
        growth(F.col("net_revenue"), prev).alias("mom_growth"),
        growth(F.col("net_revenue"), back).alias("yoy_growth"),
        (F.sum(F.col("net_revenue").cast("double")).over(trailing)
         / F.count("net_revenue").over(trailing)).alias("rolling_3m_avg"),
        F.sum("net_revenue").over(ytd).cast("decimal(28,2)").alias("ytd_revenue"))
        .transform(lambda d: sort_bounded(d, "year_month")))


def _two_years(df: DataFrame, by: str, base_year: int, year: int) -> DataFrame:
    return (df.groupBy(by)
            .agg(F.coalesce(F.sum(F.when(F.col("year") == base_year, F.col("net_revenue"))),
                            F.lit(Decimal("0.00"))).cast("decimal(28,2)").alias("base_revenue"),
                 F.coalesce(F.sum(F.when(F.col("year") == year, F.col("net_revenue"))),
                            F.lit(Decimal("0.00"))).cast("decimal(28,2)").alias("year_revenue")))


def regional_scorecard(regional: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Per region: both years, growth and current-year share, then a ``Total`` row.

    The region rows and the total come from one roll-up, so the extract is
    computed once.
    """
    def year_sum(y: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == y, F.col("net_revenue"))),
                          F.lit(Decimal("0.00"))).cast("decimal(28,2)")

    rolled = (regional.rollup("region_name")
              .agg(year_sum(base_year).alias("base_revenue"), year_sum(year).alias("year_revenue"),
                   F.grouping("region_name").alias("_total")))
    is_total = F.col("_total") == 1
    # One row per region plus the total: the shares are taken in one partition.
    everything = Window.partitionBy(F.lit(1))
    year_total = F.max(F.when(is_total, F.col("year_revenue"))).over(everything)
    regions = F.count(F.when(~is_total, F.lit(1))).over(everything)
    return (rolled.withColumn("_regions", regions)
            .where(F.col("_regions") > 0)
            .select(F.when(is_total, F.lit("Total")).otherwise(F.col("region_name"))
                    .alias("region_name"),
                    is_total.alias("is_total"), "base_revenue", "year_revenue",
                    growth("year_revenue", "base_revenue").alias("growth"),
                    F.when(~is_total, fraction(F.col("year_revenue"), year_total)).alias("share"))
            .transform(lambda d: sort_bounded(d, "is_total", "region_name")))


def channel_scorecard(channel: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Per channel: both years, growth and its share of each year's channel revenue."""
    per = _two_years(channel, "channel_name", base_year, year)
    # One row per channel: the shares are taken in one partition.
    every = Window.partitionBy(F.lit(1))
    return (per.select(
        "channel_name", "base_revenue", "year_revenue",
        growth("year_revenue", "base_revenue").alias("growth"),
        fraction(F.col("base_revenue"), F.sum("base_revenue").over(every)).alias("base_share"),
        fraction(F.col("year_revenue"), F.sum("year_revenue").over(every)).alias("year_share"))
        .transform(lambda d: sort_bounded(d, "channel_name")))


def category_scorecard(category: DataFrame) -> DataFrame:
    """Per category over all months: revenue, profit, margin and share of the extract."""
    per = (category.groupBy("category")
           .agg(money_sum("net_revenue").alias("net_revenue"),
                money_sum("gross_profit").alias("gross_profit")))
    # One row per category: the shares are taken in one partition.
    every = Window.partitionBy(F.lit(1))
    return (per.select(
        "category", "net_revenue", "gross_profit",
        fraction("gross_profit", "net_revenue").alias("gross_margin"),
        fraction(F.col("net_revenue"), F.sum("net_revenue").over(every)).alias("share"))
        .transform(lambda d: sort_bounded(d, F.col("net_revenue").desc_nulls_last(), "category")))


def customer_scorecard(customers: DataFrame, top: int | None = None) -> DataFrame:
    """Every customer ranked by lifetime revenue, with profit and margin.

    ``customers`` is the customer extract. The rank is computed by the
    distributed ranking of :mod:`ledgerlens.operators.ranking`, so ranking every
    customer never gathers them into one task. ``top`` keeps the first rows.
    """
    ranked = rank_descending(customers, "total_revenue", "revenue_rank")
    out = (ranked.select(
        F.col("revenue_rank").cast("int").alias("revenue_rank"), "customer_id", "customer_name",
        "segment", "region_name", "total_revenue", "total_gross_profit",
        fraction("total_gross_profit", "total_revenue").alias("gross_margin"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), "customer_id"))
    return out.limit(top) if top is not None else out


def latest_period_cards(scorecard: DataFrame, as_of: str | None = None) -> DataFrame:
    """Headline row for one month of the monthly scorecard, plus the all-month margin."""
    # One row per month: the all-month figures are windows over one partition,
    # so the scorecard is computed once.
    everything = Window.partitionBy(F.lit(1))
    overall = scorecard.select(
        "*", F.max("year_month").over(everything).alias("_latest"),
        F.sum("gross_profit").over(everything).alias("_gp"),
        F.sum("net_revenue").over(everything).alias("_rev"))
    target = F.lit(as_of) if as_of is not None else F.col("_latest")
    return (overall.where(F.col("year_month") == target)
            .select("year_month", "net_revenue", "mom_growth", "yoy_growth", "ytd_revenue",
                    fraction("_gp", "_rev").alias("gross_margin")))


def fiscal_year_cards(lines: DataFrame, channel: DataFrame, year: int = 2025,
                      focus_channel: str = "Online") -> DataFrame:
    """One headline row for a fiscal year: revenue, growth, margin, count and channel share."""
    per_key = (lines.where(F.col("year").isin(year, year - 1))
               .groupBy("year", "channel_id")
               .agg(line_count(lines).alias("_n"), F.sum("net_revenue").alias("_rev"),
                    F.sum("gross_profit").alias("_gp")))
    named = per_key.join(channel.select("channel_id", "channel_name"), "channel_id", "left")
    cur = F.col("year") == year
    matched = cur & F.col("channel_name").isNotNull()
    totals = named.agg(
        F.sum(F.when(cur, F.col("_rev"))).cast("decimal(28,2)").alias("net_revenue"),
        F.sum(F.when(F.col("year") == year - 1, F.col("_rev"))).alias("_prior"),
        F.sum(F.when(cur, F.col("_gp"))).alias("_gp"),
        F.coalesce(F.sum(F.when(cur, F.col("_n"))), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum(F.when(matched & (F.col("channel_name") == focus_channel), F.col("_rev")))
        .alias("_focus"),
        F.sum(F.when(matched, F.col("_rev"))).alias("_matched"))
    return totals.select(
        F.lit(year).cast("int").alias("year"), "net_revenue",
        growth("net_revenue", "_prior").alias("revenue_growth"),
        fraction("_gp", "net_revenue").alias("gross_margin"),
        "transactions",
        fraction(F.coalesce(F.col("_focus"), F.lit(Decimal("0.00"))), F.col("_matched"))
        .alias("channel_share"))


def growth_drivers(lines: DataFrame, members: DataFrame, base_year: int = 2024,
                   year: int = 2025, by: str = "region_name",
                   key: str = "region_id") -> DataFrame:
    """Explains total growth by member: change, own growth, contribution and direction.

    ``members`` is the dimension that names the members: the region table by
    default, or e.g. the channel table with ``key="channel_id", by="channel_name"``
    or the product table with ``key="product_id", by="category"``. Lines whose
    key matches no member are left out.
    """
    per_key = (lines.where(F.col("year").isin(base_year, year))
               .groupBy(key, "year").agg(F.sum("net_revenue").alias("net_revenue")))
    per = _two_years(per_key.join(members.select(key, by), key), by, base_year, year)
    # One row per member of a dimension: totals are taken in one partition.
    every = Window.partitionBy(F.lit(1))
    total_base = F.sum("base_revenue").over(every)
    total_change = F.sum("change").over(every)
    with_change = per.withColumn("change",
                                 (F.col("year_revenue") - F.col("base_revenue")).cast("decimal(28,2)"))
    return (with_change.select(
        by, "base_revenue", "year_revenue", "change",
        growth("year_revenue", "base_revenue").alias("growth"),
        fraction(F.col("change"), total_base).alias("contribution"),
        ((F.col("change") != 0) & (total_change != 0)
         & (F.signum(F.col("change")) != F.signum(total_change))).alias("against_total"))
        .transform(lambda d: sort_bounded(d, by)))


def seasonality_index(monthly: DataFrame) -> DataFrame:
    """Each month's revenue and transaction count over its year's average month."""
    in_year = Window.partitionBy("year")
    rev = F.col("net_revenue").cast("double")
    n = F.col("transactions").cast("double")
    return (monthly.select(
        "year", "month", "year_month",
        fraction(rev, F.avg(rev).over(in_year)).alias("revenue_index"),
        fraction(n, F.avg(n).over(in_year)).alias("transaction_index"))
        .transform(lambda d: sort_bounded(d, "year_month")))


def _money_text(x: Column) -> Column:
    r = F.round(x, 0)
    digits = F.format_number(F.abs(r), 0)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(r == 0, F.lit("-"))
            .when(r < 0, F.concat(F.lit("($"), digits, F.lit(")")))
            .otherwise(F.concat(F.lit("$"), digits)))


def _millions_text(x: Column) -> Column:
    m = rounded_mean(x, F.lit(1000000), 2)
    digits = F.format_number(F.abs(m), 2)
    return (F.when(m < 0, F.concat(F.lit("($"), digits, F.lit("M)")))
            .otherwise(F.concat(F.lit("$"), digits, F.lit("M"))))


def display_columns(scorecard: DataFrame) -> DataFrame:
    """Presentation strings for the monthly scorecard: ``$1,234``, ``50.8%``, ``$1.23M``."""
    margin = rounded_ratio("gross_profit", "net_revenue", digits=1, scale=100)
    return (scorecard.select(
        "year_month",
        _money_text(F.col("net_revenue")).alias("revenue_text"),
        _money_text(F.col("gross_profit")).alias("gross_profit_text"),
        F.when(margin.isNotNull(), F.format_string("%.1f%%", margin)).alias("margin_text"),
        F.format_number(F.col("transactions"), 0).alias("transactions_text"),
        _millions_text(F.col("net_revenue")).alias("revenue_millions_text"))
        .transform(lambda d: sort_bounded(d, "year_month")))


# DuckDB statements stating what several report tables return.

MONTHLY_SCORECARD_SQL = f"""
WITH m AS ({EXTRACT_MONTHLY_SQL})
SELECT year_month, transactions, net_revenue, gross_profit,
       {sql_fraction('gross_profit', 'net_revenue')} AS gross_margin,
       {sql_growth('net_revenue', 'lag(net_revenue, 1) OVER (ORDER BY year_month)')} AS mom_growth,
       {sql_growth('net_revenue', 'lag(net_revenue, 12) OVER (ORDER BY year_month)')} AS yoy_growth,
       SUM(CAST(net_revenue AS DOUBLE)) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         / COUNT(net_revenue) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS rolling_3m_avg,
       CAST(SUM(net_revenue) OVER (PARTITION BY year ORDER BY year_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS ytd_revenue
FROM m ORDER BY year_month
"""


def _two_year_sql(extract_sql: str, by: str) -> str:
    return (f"SELECT {by}, "
            f"CAST(COALESCE(SUM(CASE WHEN year = 2024 THEN net_revenue END), 0) AS DECIMAL(28,2)) AS b, "
            f"CAST(COALESCE(SUM(CASE WHEN year = 2025 THEN net_revenue END), 0) AS DECIMAL(28,2)) AS y "
            f"FROM ({extract_sql}) GROUP BY {by}")


REGIONAL_SCORECARD_SQL = f"""
WITH p AS ({_two_year_sql(EXTRACT_REGIONAL_SQL, 'region_name')})
SELECT region_name, false AS is_total, b AS base_revenue, y AS year_revenue,
       {sql_growth('y', 'b')} AS growth, {sql_fraction('y', 'SUM(y) OVER ()')} AS share FROM p
UNION ALL
SELECT 'Total', true, CAST(SUM(b) AS DECIMAL(28,2)), CAST(SUM(y) AS DECIMAL(28,2)),
       {sql_growth('SUM(y)', 'SUM(b)')}, CAST(NULL AS DOUBLE) FROM p HAVING COUNT(*) > 0
"""

CHANNEL_SCORECARD_SQL = f"""
WITH p AS ({_two_year_sql(EXTRACT_CHANNEL_SQL, 'channel_name')})
SELECT channel_name, b AS base_revenue, y AS year_revenue, {sql_growth('y', 'b')} AS growth,
       {sql_fraction('b', 'SUM(b) OVER ()')} AS base_share,
       {sql_fraction('y', 'SUM(y) OVER ()')} AS year_share
FROM p ORDER BY channel_name
"""

CATEGORY_SCORECARD_SQL = f"""
WITH p AS (SELECT category, CAST(SUM(net_revenue) AS DECIMAL(28,2)) AS r,
                  CAST(SUM(gross_profit) AS DECIMAL(28,2)) AS g
           FROM ({EXTRACT_CATEGORY_SQL}) GROUP BY category)
SELECT category, r AS net_revenue, g AS gross_profit, {sql_fraction('g', 'r')} AS gross_margin,
       {sql_fraction('r', 'SUM(r) OVER ()')} AS share
FROM p ORDER BY r DESC NULLS LAST, category
"""

CUSTOMER_SCORECARD_SQL = f"""
WITH c AS ({EXTRACT_CUSTOMER_SQL})
SELECT CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       customer_id, customer_name, segment, region_name, total_revenue, total_gross_profit,
       {sql_fraction('total_gross_profit', 'total_revenue')} AS gross_margin
FROM c ORDER BY total_revenue DESC NULLS LAST, customer_id
"""

LATEST_PERIOD_CARDS_SQL = f"""
WITH s AS ({MONTHLY_SCORECARD_SQL}),
o AS (SELECT max(year_month) AS latest, SUM(gross_profit) AS gp, SUM(net_revenue) AS rev FROM s)
SELECT s.year_month, s.net_revenue, s.mom_growth, s.yoy_growth, s.ytd_revenue,
       {sql_fraction('o.gp', 'o.rev')} AS gross_margin
FROM s, o WHERE s.year_month = o.latest
"""

_DATED = sql_dated_lines()

FISCAL_YEAR_CARDS_SQL = f"""
WITH l AS ({_DATED}),
a AS (SELECT CAST(SUM(CASE WHEN l.year = 2025 THEN l.net_revenue END) AS DECIMAL(28,2)) AS rev,
             SUM(CASE WHEN l.year = 2024 THEN l.net_revenue END) AS prior,
             SUM(CASE WHEN l.year = 2025 THEN l.gross_profit END) AS gp,
             CAST(COUNT(CASE WHEN l.year = 2025 THEN 1 END) AS BIGINT) AS n,
             COALESCE(SUM(CASE WHEN l.year = 2025 AND h.channel_name = 'Online' THEN l.net_revenue END), 0) AS focus,
             SUM(CASE WHEN l.year = 2025 AND h.channel_name IS NOT NULL THEN l.net_revenue END) AS matched
      FROM l LEFT JOIN dim_channel h ON l.channel_id = h.channel_id)
SELECT 2025 AS year, rev AS net_revenue, {sql_growth('rev', 'prior')} AS revenue_growth,
       {sql_fraction('gp', 'rev')} AS gross_margin, n AS transactions,
       {sql_fraction('focus', 'matched')} AS channel_share
FROM a
"""

GROWTH_DRIVERS_SQL = f"""
WITH l AS ({_DATED}),
p AS (SELECT g.region_name,
             CAST(COALESCE(SUM(CASE WHEN l.year = 2024 THEN l.net_revenue END), 0) AS DECIMAL(28,2)) AS b,
             CAST(COALESCE(SUM(CASE WHEN l.year = 2025 THEN l.net_revenue END), 0) AS DECIMAL(28,2)) AS y
      FROM l JOIN dim_region g ON l.region_id = g.region_id
      WHERE l.year IN (2024, 2025) GROUP BY g.region_name),
c AS (SELECT *, CAST(y - b AS DECIMAL(28,2)) AS ch FROM p)
SELECT region_name, b AS base_revenue, y AS year_revenue, ch AS change,
       {sql_growth('y', 'b')} AS growth, {sql_fraction('ch', 'SUM(b) OVER ()')} AS contribution,
       (ch <> 0 AND SUM(ch) OVER () <> 0 AND sign(ch) <> sign(SUM(ch) OVER ())) AS against_total
FROM c ORDER BY region_name
"""

SEASONALITY_INDEX_SQL = f"""
WITH m AS ({EXTRACT_MONTHLY_SQL})
SELECT year, month, year_month,
       {sql_fraction('CAST(net_revenue AS DOUBLE)', 'AVG(CAST(net_revenue AS DOUBLE)) OVER (PARTITION BY year)')} AS revenue_index,
       {sql_fraction('CAST(transactions AS DOUBLE)', 'AVG(CAST(transactions AS DOUBLE)) OVER (PARTITION BY year)')} AS transaction_index
FROM m ORDER BY year_month
"""
