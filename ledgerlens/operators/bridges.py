"""Bridges between two states of revenue: one year or quarter and the next, or a closed month and today."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (DEFAULT_CALENDAR, ReportingCalendar, in_calendar, sql_in_calendar,
                                        sql_sale_date, with_sale_calendar)
from ledgerlens.functions.money import fraction, money_sum
from ledgerlens.functions.ordering import sort_bounded, with_totals
from ledgerlens.operators.lines import sql_dated_lines
from ledgerlens.session import materialize


def revenue_bridge(lines: DataFrame, product: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Per category, why revenue changed between two years.

    Products sold in both years are kept products. If all their units had grown
    alike, revenue would have changed by ``volume_effect``; that some sold
    better than others is ``mix_effect``; other prices and discounts at this
    year's units are ``price_effect`` and ``discount_effect``. Products sold in
    one year only are ``range_effect``. The five add up to the whole change.

    Lines without revenue and of products not in the product table are left out.
    """
    used = lines.where(F.col("net_revenue").isNotNull() & F.col("year").isin(base_year, year))
    sums = [F.sum(F.when(F.col("year") == y, F.col(c))).alias(f"{k}{i}")
            for i, y in enumerate((base_year, year))
            for k, c in (("q", "quantity"), ("g", "gross_revenue"), ("n", "net_revenue"))]
    per_product = used.groupBy("product_id").agg(*sums).na.fill(0)
    # the overall unit growth and the categories both read this table
    known = materialize(per_product.join(product.select("product_id", "category"), "product_id"))
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    units = known.where(kept).agg((F.sum("q1") / F.sum("q0")).alias("_u"))
    q0, q1, g0, g1, n0, n1 = (F.col(c).cast("double") for c in ("q0", "q1", "g0", "g1", "n0", "n1"))
    own, u = q1 / F.when(kept, q0), F.col("_u")
    effects = {"volume_effect": n0 * (u - 1), "mix_effect": n0 * (own - u), "price_effect": g1 - g0 * own,
               "discount_effect": (n1 - g1) - (n0 - g0) * own}
    return with_totals(known, units).groupBy("category").agg(
        money_sum("n0").alias("base_revenue"), money_sum("n1").alias("year_revenue"),
        *(F.sum(F.when(kept, e).otherwise(0.0)).alias(name) for name, e in effects.items()),
        money_sum(F.when(kept, 0).otherwise(F.col("n1") - F.col("n0"))).alias("range_effect"))


def versions_at_close(fact: DataFrame, close_day: int = 6,
                      calendar: ReportingCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Raw fact rows that were, or are, the valid version of their transaction in their sale month.

    A month's books close at 00:00 on ``close_day`` of the next month. Adds
    ``year_month``, ``is_closed`` (valid at the close), ``is_current`` (valid
    today) and ``is_late`` (its transaction had no row at the close). A row is
    valid until the next version of its transaction arrives, so one window over
    ``transaction_id`` decides everything, and exact repeats count once.
    """
    by_id = Window.partitionBy("transaction_id")
    versions = fact.withColumn("_next", F.lead("loaded_at").over(by_id.orderBy("loaded_at"))).withColumn(
        "_first", F.min("loaded_at").over(by_id))
    dated = with_sale_calendar(versions.where(in_calendar("date_key", calendar)))
    close = F.date_add(F.add_months(F.trunc("sale_date", "month"), 1), close_day - 1).cast("timestamp_ntz")
    return (dated.withColumn("is_closed", (F.col("loaded_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close)))
            .withColumn("is_current", F.col("_next").isNull()).withColumn("is_late", F.col("_first") >= close)
            .where("is_closed or is_current").drop("_next", "_first"))


def month_close_bridge(versions: DataFrame) -> DataFrame:
    """Per month, from the revenue reported at its close to today's revenue.

    ``versions`` come from :func:`versions_at_close`. The difference is revenue
    that arrived late, and the rest: restated amounts and lines that moved into
    or out of the month.
    """
    def part(condition: str):
        return F.coalesce(money_sum(F.when(F.expr(condition), F.col("net_revenue"))), F.lit(0).cast("decimal(28,2)"))

    sums = versions.groupBy("year_month").agg(
        part("is_closed").alias("closed_revenue"), part("is_current and is_late").alias("late_revenue"),
        part("is_current").alias("current_revenue"))
    change = F.col("current_revenue") - F.col("closed_revenue") - F.col("late_revenue")
    return sums.select("year_month", "closed_revenue", "late_revenue",
                       change.cast("decimal(28,2)").alias("restatement_change"), "current_revenue")


def customer_revenue_movement(lines: DataFrame, customer: DataFrame, calendar: ReportingCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per quarter and customer segment, why revenue changed from the quarter before.

    Each customer's change goes to one column: ``new_revenue`` of customers who
    never bought before, ``returned_revenue`` of those who skipped the quarter before,
    ``expansion`` and ``contraction`` of those who bought in both, and ``lost_revenue`` of
    those who did not buy. Opening revenue and the five add up to closing revenue.
    ``net_retention`` is what the opening customers still bring, as a share of what they brought.

    Lines are summed to customer and quarter first. Each such row then counts in
    its own quarter and as the earlier one in the next, so the quarters are compared without a join.
    """
    last = calendar.end.year * 4 + (calendar.end.month - 1) // 3
    quarter = F.col("year") * 4 + F.floor((F.col("month") - 1) / 3).cast("int")
    zero = F.lit(0).cast("decimal(28,2)")
    bought = lines.groupBy("customer_id", quarter.alias("_q")).agg(F.coalesce(money_sum("net_revenue"), zero).alias("_r"))
    bought = bought.withColumn("_first", F.min("_q").over(Window.partitionBy("customer_id")))
    seen = bought.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_q", F.col("_q") + F.col("_later")).where(F.col("_q") <= last)
    now, before = F.col("_later") == 0, F.col("_later") == 1
    moves = seen.groupBy("customer_id", "_q", "_first").agg(
        F.max(now).alias("_now"), F.max(before).alias("_before"), F.coalesce(money_sum(F.when(now, F.col("_r"))), zero).alias("_r"),
        F.coalesce(money_sum(F.when(before, F.col("_r"))), zero).alias("_p"))
    change = F.col("_r") - F.col("_p")
    kind = (F.when(~F.col("_now"), "lost_revenue").when(F.col("_first") == F.col("_q"), "new_revenue").when(~F.col("_before"), "returned_revenue")
            .when(change > 0, "expansion").otherwise("contraction"))
    named = moves.withColumn("_kind", kind).join(customer.select("customer_id", "segment"), "customer_id", "left")
    columns = ("new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue")
    sums = named.groupBy("_q", "segment").agg(
        money_sum("_p").alias("opening_revenue"), *(F.coalesce(money_sum(F.when(F.col("_kind") == c, change)), zero).alias(c) for c in columns),
        money_sum("_r").alias("closing_revenue"))
    kept = F.col("opening_revenue") + F.col("expansion") + F.col("contraction") + F.col("lost_revenue")
    name = F.concat(F.floor(F.col("_q") / 4).cast("string"), F.lit("-Q"), (F.col("_q") % 4 + 1).cast("string"))
    return sort_bounded(sums.select(name.alias("quarter"), "segment", "opening_revenue", *columns, "closing_revenue",
                                    fraction(kept, "opening_revenue").alias("net_retention")), "quarter", "segment")


REVENUE_BRIDGE_SQL = f"""
WITH l AS ({sql_dated_lines()}),
p AS (SELECT d.category, d.product_id,
             {", ".join(f"CAST(SUM(CASE WHEN l.year = {y} THEN {c} ELSE 0 END) AS DOUBLE) AS {k}{i}"
                        for i, y in enumerate((2024, 2025))
                        for k, c in (("q", "quantity"), ("g", "gross_revenue"), ("n", "net_revenue")))}
      FROM l JOIN dim_product d ON l.product_id = d.product_id
      WHERE net_revenue IS NOT NULL GROUP BY d.category, d.product_id),
k AS (SELECT *, q0 > 0 AND q1 > 0 AS kept, q1 / NULLIF(q0, 0) AS own,
             (SELECT SUM(q1) / SUM(q0) FROM p WHERE q0 > 0 AND q1 > 0) AS u FROM p)
SELECT category, CAST(SUM(n0) AS DECIMAL(28,2)) AS base_revenue, CAST(SUM(n1) AS DECIMAL(28,2)) AS year_revenue,
       SUM(CASE WHEN kept THEN n0 * (u - 1) ELSE 0 END) AS volume_effect,
       SUM(CASE WHEN kept THEN n0 * (own - u) ELSE 0 END) AS mix_effect,
       SUM(CASE WHEN kept THEN g1 - g0 * own ELSE 0 END) AS price_effect,
       SUM(CASE WHEN kept THEN (n1 - g1) - (n0 - g0) * own ELSE 0 END) AS discount_effect,
       CAST(SUM(CASE WHEN kept THEN 0 ELSE n1 - n0 END) AS DECIMAL(28,2)) AS range_effect
FROM k GROUP BY category
"""

MONTH_CLOSE_BRIDGE_SQL = f"""
WITH f AS (SELECT DISTINCT transaction_id, loaded_at, date_key, net_revenue FROM fact_sales),
m AS (SELECT CAST(range AS DATE) AS month, CAST(range + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS close
      FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
d AS (SELECT *, date_trunc('month', {sql_sale_date()}) AS month FROM f WHERE {sql_in_calendar()}),
closed AS (SELECT d.month, SUM(d.net_revenue) AS v FROM d JOIN m ON d.month = m.month
           WHERE d.loaded_at < m.close AND NOT EXISTS (
             SELECT 1 FROM f WHERE f.transaction_id = d.transaction_id AND f.loaded_at > d.loaded_at AND f.loaded_at < m.close)
           GROUP BY d.month),
now AS (SELECT d.month, SUM(d.net_revenue) AS v,
               SUM(CASE WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.transaction_id = d.transaction_id AND f.loaded_at < m.close)
                        THEN d.net_revenue END) AS late
        FROM d JOIN m ON d.month = m.month
        WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.transaction_id = d.transaction_id AND f.loaded_at > d.loaded_at)
        GROUP BY d.month)
SELECT strftime(COALESCE(c.month, n.month), '%Y-%m') AS year_month, CAST(COALESCE(c.v, 0) AS DECIMAL(28,2)) AS closed_revenue,
       CAST(COALESCE(late, 0) AS DECIMAL(28,2)) AS late_revenue,
       CAST(COALESCE(n.v, 0) - COALESCE(c.v, 0) - COALESCE(late, 0) AS DECIMAL(28,2)) AS restatement_change,
       CAST(COALESCE(n.v, 0) AS DECIMAL(28,2)) AS current_revenue
FROM closed c FULL JOIN now n ON c.month = n.month
"""

CUSTOMER_REVENUE_MOVEMENT_SQL = f"""
WITH c AS (SELECT customer_id, year * 4 + (month - 1) // 3 AS q, COALESCE(SUM(net_revenue), 0) AS r FROM ({sql_dated_lines()}) GROUP BY ALL),
f AS (SELECT customer_id, MIN(q) AS first FROM c GROUP BY customer_id),
g AS (SELECT f.customer_id, f.first, x.range AS q, n.r AS r, p.r AS p
      FROM f CROSS JOIN range({2024 * 4}, {2026 * 4}) x LEFT JOIN c n ON n.customer_id = f.customer_id AND n.q = x.range
      LEFT JOIN c p ON p.customer_id = f.customer_id AND p.q = x.range - 1 WHERE n.r IS NOT NULL OR p.r IS NOT NULL),
k AS (SELECT d.segment, g.q, COALESCE(r, 0) AS r, COALESCE(p, 0) AS p, COALESCE(r, 0) - COALESCE(p, 0) AS change,
             CASE WHEN r IS NULL THEN 'lost' WHEN first = q THEN 'new' WHEN p IS NULL THEN 'returned' WHEN r > p THEN 'up' ELSE 'down' END AS kind
      FROM g LEFT JOIN dim_customer d ON d.customer_id = g.customer_id),
s AS (SELECT q, segment, CAST(SUM(p) AS DECIMAL(28,2)) AS opening_revenue,
             {", ".join(f"CAST(COALESCE(SUM(change) FILTER (kind = '{k}'), 0) AS DECIMAL(28,2)) AS {c}" for k, c in
                        (("new", "new_revenue"), ("returned", "returned_revenue"), ("up", "expansion"), ("down", "contraction"), ("lost", "lost_revenue")))},
             CAST(SUM(r) AS DECIMAL(28,2)) AS closing_revenue FROM k GROUP BY q, segment)
SELECT (q // 4) || '-Q' || (q % 4 + 1) AS quarter, * EXCLUDE (q),
       CASE WHEN opening_revenue <> 0 THEN CAST(opening_revenue + expansion + contraction + lost_revenue AS DOUBLE) / CAST(opening_revenue AS DOUBLE) END AS net_retention
FROM s
"""
