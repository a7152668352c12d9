"""The KPI library: monthly trend, growth, year-to-date, rolling, mix and ranking reports.

Each operator takes current fact lines (see :mod:`ledgerlens.operators.lines`)
and the dimensions it needs. Aggregation always happens before any window or
dimension join, so windows run over month- or member-grain tables whose size
is bounded by the calendar or the dimension, never over fact rows.

Money is rounded half away from zero to whole units and percentages (0-100)
to one decimal, always from unrounded sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_bounded, with_totals
from ledgerlens.functions.money import (growth_pct_rounded, money_sum, rounded_mean,
                                        rounded_ratio, round_units, sql_rounded_mean_units,
                                        sql_rounded_ratio)
from ledgerlens.operators.lines import SQL_CURRENT_LINES, line_count, sql_dated_lines
from ledgerlens.operators.ranking import rank_descending
from ledgerlens.session import materialize


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Month grain: ``year_month, year, month, transactions, net_revenue, gross_profit``.

    Sums are exact decimals, null when every value of the month is null. A table
    that has this grain already, such as a written monthly extract, is returned
    as it is, so every monthly report can be built from one.
    """
    if "transactions" in lines.columns:
        return lines
    return (lines
            .groupBy("year_month", "year", "month")
            .agg(line_count(lines).alias("transactions"),
                 money_sum("net_revenue").alias("net_revenue"),
                 money_sum("gross_profit").alias("gross_profit")))


def _series_window() -> Window:
    # The monthly series has at most one row per month of the calendar.
    return Window.orderBy("year_month")


def monthly_revenue_margin(lines: DataFrame) -> DataFrame:
    """Monthly transactions, revenue, profit and gross margin percentage."""
    m = monthly_totals(lines)
    return (m.select(
        "year_month", "transactions",
        round_units("net_revenue").alias("net_revenue"),
        round_units("gross_profit").alias("gross_profit"),
        rounded_ratio("gross_profit", "net_revenue").alias("gross_margin_pct"))
        .transform(lambda d: sort_bounded(d, "year_month")))


def period_growth(lines: DataFrame, short_lag: int = 1, long_lag: int = 12) -> DataFrame:
    """Growth against the rows ``short_lag`` and ``long_lag`` places earlier in the series."""
    m = monthly_totals(lines).select("year_month", "net_revenue")
    w = _series_window()
    prev = F.lag("net_revenue", short_lag).over(w)
    back = F.lag("net_revenue", long_lag).over(w)
    return (m.select("year_month", "net_revenue", prev.alias("_prev"), back.alias("_back"))
            .select("year_month",
                    round_units("net_revenue").alias("net_revenue"),
                    round_units("_prev").alias("prior_month_revenue"),
                    growth_pct_rounded("net_revenue", "_prev").alias("mom_growth_pct"),
                    round_units("_back").alias("same_month_last_year"),
                    growth_pct_rounded("net_revenue", "_back").alias("yoy_growth_pct"))
            .transform(lambda d: sort_bounded(d, "year_month")))


def ytd_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that restarts each calendar year."""
    m = monthly_totals(lines).select("year", "month", "net_revenue")
    w = (Window.partitionBy("year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (m.select("year", "month",
                     round_units("net_revenue").alias("month_revenue"),
                     round_units(F.sum("net_revenue").over(w)).alias("ytd_revenue"))
            .transform(lambda d: sort_bounded(d, "year", "month")))


def rolling_average(lines: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly revenue with the mean of this and up to ``periods - 1`` preceding rows."""
    m = monthly_totals(lines).select("year_month", "net_revenue")
    w = _series_window().rowsBetween(-(periods - 1), Window.currentRow)
    return (m.select("year_month", "net_revenue",
                     F.sum("net_revenue").over(w).alias("_sum"),
                     F.count("net_revenue").over(w).alias("_n"))
            .select("year_month",
                    round_units("net_revenue").alias("net_revenue"),
                    rounded_mean("_sum", "_n", 0).alias("rolling_3mo_avg"))
            .transform(lambda d: sort_bounded(d, "year_month")))


def region_yoy(lines: DataFrame, members: DataFrame, base_year: int = 2024, year: int = 2025,
               by: str = "region_name", key: str = "region_id") -> DataFrame:
    """Two years of revenue per member side by side, worst growth first.

    ``lines`` are current lines with a real sale date. ``members`` is the dimension
    that names the members: booked regions by default, or e.g. the product table
    with ``key="product_id", by="category"``. A member with no revenue
    in a year shows null for it, never zero.
    """
    base_col, cur_col = f"fy{base_year}_revenue", f"fy{year}_revenue"
    by_key = (lines.where(F.col("year").isin(base_year, year))
              .groupBy(key)
              .agg(F.sum(F.when(F.col("year") == base_year, F.col("net_revenue"))).alias("_base"),
                   F.sum(F.when(F.col("year") == year, F.col("net_revenue"))).alias("_cur")))
    named = (by_key.join(members.select(key, by), key)
             .groupBy(by)
             .agg(F.sum("_base").alias("_base"), F.sum("_cur").alias("_cur")))
    growth = growth_pct_rounded("_cur", "_base")
    return (named.select(by,
                         round_units("_base").alias(base_col),
                         round_units("_cur").alias(cur_col),
                         F.when(F.col("_base").isNotNull() & F.col("_cur").isNotNull(), growth)
                         .alias("yoy_growth_pct"))
            .transform(lambda d: sort_bounded(d, F.col("yoy_growth_pct").asc_nulls_first(), by)))


def customer_totals(lines: DataFrame, customer: DataFrame) -> DataFrame:
    """Lifetime revenue and profit per customer that matches the customer dimension."""
    per_customer = (lines.groupBy("customer_id")
                    .agg(money_sum("net_revenue").alias("total_revenue"),
                         money_sum("gross_profit").alias("total_gross_profit")))
    return per_customer.join(customer.select("customer_id"), "customer_id")


def with_home_region(customers: DataFrame, customer: DataFrame, region: DataFrame) -> DataFrame:
    """Label customer rows with name, segment and home region name (null when unmatched)."""
    c = customer.select("customer_id", "customer_name", "segment", "region_id")
    r = region.select("region_id", "region_name")
    return (customers.join(c, "customer_id")
            .join(r, "region_id", "left")
            .drop("region_id"))


def top_customers(lines: DataFrame, customer: DataFrame, region: DataFrame,
                  n: int = 10, with_ties: bool = False) -> DataFrame:
    """Lifetime revenue leaderboard of the first ``n`` customers.

    Ordered by unrounded revenue descending (null last), then id. The rank
    counts all customers with a strictly greater total, so ties share a rank.
    With ``with_ties`` every customer whose rank is at most ``n`` is kept.
    The leaders come from a distributed top-k, so only ``n`` rows (plus ties)
    ever meet in one task.
    """
    totals = customer_totals(lines, customer)
    if with_ties:
        # The totals feed both the leaders and the kept set; compute them once.
        totals = materialize(totals)
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(n)
    if with_ties:
        # The n-th largest total bounds the kept set: rank <= n exactly when
        # the total is at least that value (or every customer is kept).
        cut = top.agg(F.count(F.lit(1)).alias("_k"), F.count("total_revenue").alias("_nn"),
                      F.min("total_revenue").alias("_v"))
        kept = (with_totals(totals, cut)
                .where((F.col("_k") < n) | (F.col("_nn") < n)
                       | (F.col("total_revenue") >= F.col("_v")))
                .drop("_k", "_nn", "_v"))
        ranked = rank_descending(kept, "total_revenue", "revenue_rank")
    else:
        # At most n rows, so one partition ranks them.
        ranked = top.withColumn(
            "revenue_rank",
            F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())))
    labelled = with_home_region(ranked, customer, region).select(
        F.col("revenue_rank").cast("int").alias("revenue_rank"), "customer_id",
        "customer_name", "segment", "region_name",
        round_units("total_revenue").alias("total_revenue"),
        round_units("total_gross_profit").alias("total_gross_profit"),
        F.col("total_revenue").alias("_order"))
    order = [F.col("_order").desc_nulls_last(), "customer_id"]
    # Without ties the leaderboard has at most n rows; with ties it can grow.
    out = labelled.orderBy(*order) if with_ties else sort_bounded(labelled, *order)
    return out.drop("_order")


def category_mix(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Per category: lines, units, revenue, profit, margin and share of all revenue.

    The share divides by the revenue of every current line, including lines
    whose product is unknown, so shares may add up to less than 100. Unknown
    products are kept as one unnamed group until the total is taken, so the
    lines are scanned and shuffled once.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(line_count(lines).alias("_lines"),
                        F.sum("quantity").alias("_units"),
                        F.sum("net_revenue").alias("_rev"),
                        F.sum("gross_profit").alias("_gp")))
    products = product.select("product_id", "category", F.lit(True).alias("_known"))
    per_category = (per_product.join(products, "product_id", "left")
                    .groupBy("_known", "category")
                    .agg(F.sum("_lines").alias("units_sold_transactions"),
                         F.sum("_units").cast("bigint").alias("total_units"),
                         money_sum("_rev").alias("_rev"),
                         money_sum("_gp").alias("_gp")))
    # One row per category plus one for unknown products.
    everything = Window.partitionBy(F.lit(1))
    return (per_category.withColumn("_all", F.sum("_rev").over(everything))
            .where(F.col("_known"))
            .select("category", "units_sold_transactions", "total_units",
                    round_units("_rev").alias("net_revenue"),
                    round_units("_gp").alias("gross_profit"),
                    rounded_ratio("_gp", "_rev").alias("gross_margin_pct"),
                    rounded_ratio("_rev", "_all").alias("pct_of_total_revenue"),
                    "_rev")
            .transform(lambda d: sort_bounded(d, F.col("_rev").desc_nulls_last(), "category"))
            .drop("_rev"))


def channel_mix(lines: DataFrame, channel: DataFrame) -> DataFrame:
    """Each channel's revenue and its share of the year's revenue over matched channels."""
    per_channel = (lines.groupBy("year", "channel_id")
                   .agg(F.sum("net_revenue").alias("_rev"))
                   .join(channel.select("channel_id", "channel_name"), "channel_id")
                   .groupBy("year", "channel_name")
                   .agg(money_sum("_rev").alias("_rev")))
    year_total = F.sum("_rev").over(Window.partitionBy("year"))
    return (per_channel.withColumn("_year", year_total)
            .select("year", "channel_name",
                    round_units("_rev").alias("net_revenue"),
                    rounded_ratio("_rev", "_year").alias("pct_of_year_revenue"),
                    "_rev")
            .transform(lambda d: sort_bounded(d, "year", F.col("_rev").desc_nulls_last(), "channel_name"))
            .drop("_rev"))


def new_vs_repeat(lines: DataFrame) -> DataFrame:
    """Monthly revenue and distinct customers split into first-month and later buyers.

    Lines are first reduced to one row per customer and month (map-side
    combined, so a customer holding a large share of lines costs little);
    the first month per customer is a window over those few rows.
    """
    cm = (lines.groupBy("customer_id", "year_month")
          .agg(F.sum("net_revenue").alias("_rev")))
    first = F.min("year_month").over(Window.partitionBy("customer_id"))
    typed = cm.withColumn("customer_type",
                          F.when(F.col("year_month") == first, F.lit("New"))
                          .otherwise(F.lit("Repeat")))
    return (typed.groupBy("year_month", "customer_type")
            .agg(round_units(F.sum("_rev")).alias("net_revenue"),
                 F.count(F.lit(1)).alias("distinct_customers"))
            .transform(lambda d: sort_bounded(d, "year_month", "customer_type")))


def customer_retention_cohorts(lines: DataFrame) -> DataFrame:
    """Customers grouped by first purchase month, followed month by month.

    For each cohort (first month a customer bought) and each later month
    offset, how many of its customers bought and what they spent. Lines are
    reduced to one row per customer and month first, so the first-month
    window only ever sees a customer's months.
    """
    cm = (lines.groupBy("customer_id", "year", "month", "year_month")
          .agg(F.sum("net_revenue").alias("_rev"))
          .withColumn("_m", F.col("year") * 12 + F.col("month") - 1))
    first = Window.partitionBy("customer_id")
    cohort = (cm.withColumn("_first", F.min("_m").over(first))
              .withColumn("cohort_month", F.min("year_month").over(first)))
    return (cohort.groupBy("cohort_month", (F.col("_m") - F.col("_first")).cast("int")
                           .alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 money_sum("_rev").alias("net_revenue"))
            .transform(lambda d: sort_bounded(d, "cohort_month", "months_since")))


def product_margin_outliers(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Products sold at a loss over their current lines, or listed below cost.

    One row per product of the product table that has a negative gross
    profit over its current lines or a list cost above its list price, with
    its lines, revenue, profit and margin (profit over revenue, null when
    revenue is zero). Ordered by gross profit ascending, then product id.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        money_sum("net_revenue").alias("net_revenue"),
                        money_sum("gross_profit").alias("gross_profit")))
    listed = product.select("product_id", "product_name", "category",
                            (F.col("unit_cost") > F.col("unit_price")).alias("listed_below_cost"))
    joined = listed.join(per_product, "product_id", "left")
    return (joined.where((F.col("gross_profit") < 0) | F.col("listed_below_cost"))
            .select("product_id", "product_name", "category",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    "net_revenue", "gross_profit",
                    F.when(F.col("net_revenue") != 0,
                           F.col("gross_profit").cast("double") / F.col("net_revenue").cast("double"))
                    .alias("gross_margin"),
                    "listed_below_cost")
            .orderBy(F.col("gross_profit").asc_nulls_last(), "product_id"))


def growth_anomalies(lines: DataFrame, threshold_pct: float = 15) -> DataFrame:
    """Months whose absolute month-over-month growth is strictly above the threshold.

    The threshold test is done in exact decimals, so growth of exactly the
    threshold is never flagged; the reported growth is an unrounded double.
    """
    return flag_growth(monthly_totals(lines), threshold_pct)


def flag_growth(monthly: DataFrame, threshold_pct: float = 15) -> DataFrame:
    """The months of a monthly series whose growth on the previous row exceeds the threshold."""
    from decimal import Decimal
    m = monthly.select("year_month", "net_revenue")
    prev = F.lag("net_revenue", 1).over(_series_window())
    t = F.lit(Decimal(str(threshold_pct)))
    with_prev = m.withColumn("_prev", prev)
    moved = (F.abs(F.col("net_revenue") - F.col("_prev")) * F.lit(Decimal(100))
             > t * F.abs(F.col("_prev")))
    pct = ((F.col("net_revenue") - F.col("_prev")).cast("double") * 100.0
           / F.col("_prev").cast("double"))
    return (with_prev.where((F.col("_prev") != 0) & moved)
            .select("year_month", "net_revenue", pct.alias("mom_growth_pct"))
            .transform(lambda d: sort_bounded(d, "year_month")))


# DuckDB statements stating what each report returns over the raw tables.

_DATED = sql_dated_lines()
_REAL = sql_dated_lines(real_only=True)


def _r0(x: str) -> str:
    return f"CAST(ROUND({x}, 0) AS DECIMAL(28,0))"


MONTHLY_REVENUE_MARGIN_SQL = f"""
WITH l AS ({_DATED}),
m AS (SELECT year_month, COUNT(*) AS n, SUM(net_revenue) AS rev, SUM(gross_profit) AS gp
      FROM l GROUP BY year_month)
SELECT year_month, CAST(n AS BIGINT) AS transactions, {_r0('rev')} AS net_revenue,
       {_r0('gp')} AS gross_profit, {sql_rounded_ratio('gp', 'rev')} AS gross_margin_pct
FROM m ORDER BY year_month
"""

PERIOD_GROWTH_SQL = f"""
WITH l AS ({_DATED}),
m AS (SELECT year_month, SUM(net_revenue) AS rev FROM l GROUP BY year_month),
g AS (SELECT year_month, rev, lag(rev, 1) OVER (ORDER BY year_month) AS p1,
             lag(rev, 12) OVER (ORDER BY year_month) AS p12 FROM m)
SELECT year_month, {_r0('rev')} AS net_revenue, {_r0('p1')} AS prior_month_revenue,
       {sql_rounded_ratio('rev - p1', 'p1')} AS mom_growth_pct,
       {_r0('p12')} AS same_month_last_year,
       {sql_rounded_ratio('rev - p12', 'p12')} AS yoy_growth_pct
FROM g ORDER BY year_month
"""

YTD_REVENUE_SQL = f"""
WITH l AS ({_DATED}),
m AS (SELECT year, month, SUM(net_revenue) AS rev FROM l GROUP BY year, month)
SELECT year, month, {_r0('rev')} AS month_revenue,
       {_r0('SUM(rev) OVER (PARTITION BY year ORDER BY month)')} AS ytd_revenue
FROM m ORDER BY year, month
"""

ROLLING_AVERAGE_SQL = f"""
WITH l AS ({_DATED}),
m AS (SELECT year_month, SUM(net_revenue) AS rev FROM l GROUP BY year_month),
w AS (SELECT year_month, rev,
             SUM(rev) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
             COUNT(rev) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
      FROM m)
SELECT year_month, {_r0('rev')} AS net_revenue, {sql_rounded_mean_units('s', 'n')} AS rolling_3mo_avg
FROM w ORDER BY year_month
"""

REGION_YOY_SQL = f"""
WITH l AS ({_REAL}),
r AS (SELECT g.region_name,
             SUM(CASE WHEN l.year = 2024 THEN l.net_revenue END) AS b,
             SUM(CASE WHEN l.year = 2025 THEN l.net_revenue END) AS c
      FROM l JOIN dim_region g ON l.region_id = g.region_id
      WHERE l.year IN (2024, 2025) GROUP BY g.region_name)
SELECT region_name, {_r0('b')} AS fy2024_revenue, {_r0('c')} AS fy2025_revenue,
       {sql_rounded_ratio('c - b', 'b')} AS yoy_growth_pct
FROM r ORDER BY yoy_growth_pct ASC NULLS FIRST, region_name
"""

TOP_CUSTOMERS_SQL = f"""
WITH l AS ({SQL_CURRENT_LINES}),
a AS (SELECT l.customer_id, SUM(l.net_revenue) AS rev, SUM(l.gross_profit) AS gp
      FROM l JOIN dim_customer c ON l.customer_id = c.customer_id GROUP BY l.customer_id),
k AS (SELECT *, rank() OVER (ORDER BY rev DESC NULLS LAST) AS rnk,
             row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id) AS pos FROM a)
SELECT CAST(k.rnk AS INTEGER) AS revenue_rank, k.customer_id, c.customer_name, c.segment,
       g.region_name, {_r0('k.rev')} AS total_revenue, {_r0('k.gp')} AS total_gross_profit
FROM k JOIN dim_customer c ON k.customer_id = c.customer_id
LEFT JOIN dim_region g ON c.region_id = g.region_id
WHERE k.pos <= 10 ORDER BY k.pos
"""

CATEGORY_MIX_SQL = f"""
WITH l AS ({SQL_CURRENT_LINES}),
t AS (SELECT SUM(net_revenue) AS total FROM l),
c AS (SELECT p.category, COUNT(*) AS n, SUM(l.quantity) AS units,
             SUM(l.net_revenue) AS rev, SUM(l.gross_profit) AS gp
      FROM l JOIN dim_product p ON l.product_id = p.product_id GROUP BY p.category)
SELECT category, CAST(n AS BIGINT) AS units_sold_transactions, CAST(units AS BIGINT) AS total_units,
       {_r0('rev')} AS net_revenue, {_r0('gp')} AS gross_profit,
       {sql_rounded_ratio('gp', 'rev')} AS gross_margin_pct,
       {sql_rounded_ratio('rev', 'total')} AS pct_of_total_revenue
FROM c, t ORDER BY rev DESC, category
"""

CHANNEL_MIX_SQL = f"""
WITH l AS ({_DATED}),
c AS (SELECT l.year, h.channel_name, SUM(l.net_revenue) AS rev
      FROM l JOIN dim_channel h ON l.channel_id = h.channel_id GROUP BY l.year, h.channel_name)
SELECT year, channel_name, {_r0('rev')} AS net_revenue,
       {sql_rounded_ratio('rev', 'SUM(rev) OVER (PARTITION BY year)')} AS pct_of_year_revenue
FROM c ORDER BY year, rev DESC, channel_name
"""

NEW_VS_REPEAT_SQL = f"""
WITH l AS ({_DATED}),
cm AS (SELECT customer_id, year_month, SUM(net_revenue) AS rev FROM l GROUP BY 1, 2),
f AS (SELECT *, min(year_month) OVER (PARTITION BY customer_id) AS first_month FROM cm)
SELECT year_month, CASE WHEN year_month = first_month THEN 'New' ELSE 'Repeat' END AS customer_type,
       {_r0('SUM(rev)')} AS net_revenue, CAST(COUNT(*) AS BIGINT) AS distinct_customers
FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""

GROWTH_ANOMALIES_SQL = f"""
WITH l AS ({_DATED}),
m AS (SELECT year_month, CAST(SUM(net_revenue) AS DECIMAL(28,2)) AS rev FROM l GROUP BY year_month),
g AS (SELECT year_month, rev, lag(rev) OVER (ORDER BY year_month) AS p FROM m)
SELECT year_month, rev AS net_revenue,
       CAST(rev - p AS DOUBLE) * 100.0 / CAST(p AS DOUBLE) AS mom_growth_pct
FROM g WHERE p <> 0 AND abs(rev - p) * 100 > 15 * abs(p) ORDER BY year_month
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH l AS ({_DATED}),
cm AS (SELECT customer_id, year_month, year * 12 + month - 1 AS m, SUM(net_revenue) AS rev
       FROM l GROUP BY customer_id, year_month, year, month),
f AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS first_m,
             min(year_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm)
SELECT cohort_month, CAST(m - first_m AS INTEGER) AS months_since,
       CAST(COUNT(*) AS BIGINT) AS active_customers, CAST(SUM(rev) AS DECIMAL(28,2)) AS net_revenue
FROM f GROUP BY cohort_month, m - first_m ORDER BY 1, 2
"""

PRODUCT_MARGIN_OUTLIERS_SQL = f"""
WITH l AS ({SQL_CURRENT_LINES}),
p AS (SELECT product_id, COUNT(*) AS n, CAST(SUM(net_revenue) AS DECIMAL(28,2)) AS rev,
             CAST(SUM(gross_profit) AS DECIMAL(28,2)) AS gp FROM l GROUP BY product_id)
SELECT d.product_id, d.product_name, d.category, CAST(COALESCE(p.n, 0) AS BIGINT) AS lines,
       p.rev AS net_revenue, p.gp AS gross_profit,
       CASE WHEN p.rev <> 0 THEN CAST(p.gp AS DOUBLE) / CAST(p.rev AS DOUBLE) END AS gross_margin,
       d.unit_cost > d.unit_price AS listed_below_cost
FROM dim_product d LEFT JOIN p ON d.product_id = p.product_id
WHERE p.gp < 0 OR d.unit_cost > d.unit_price
ORDER BY p.gp ASC NULLS LAST, d.product_id
"""
