"""Base extracts: the pre-aggregated tables every report and dashboard is built from.

Money keeps its cents. Each extract aggregates fact lines by their foreign
keys first (combined map-side), then joins the few resulting rows to the
dimension that names them, so a dimension join never sees raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.functions.money import money_sum
from ledgerlens.operators.kpi import customer_totals, monthly_totals, with_home_region
from ledgerlens.operators.lines import SQL_CURRENT_LINES, sql_dated_lines


def extract_monthly(lines: DataFrame) -> DataFrame:
    """Month grain: ``year_month, year, month, transactions, net_revenue, gross_profit``."""
    return (monthly_totals(lines)
            .select("year_month", "year", "month", "transactions", "net_revenue", "gross_profit")
            .transform(lambda d: sort_bounded(d, "year_month")))


def extract_regional(lines: DataFrame, region: DataFrame) -> DataFrame:
    """Booked region by month: revenue and profit."""
    per_key = (lines.groupBy("region_id", "year", "month", "year_month")
               .agg(F.sum("net_revenue").alias("_rev"), F.sum("gross_profit").alias("_gp")))
    return (per_key.join(region.select("region_id", "region_name"), "region_id")
            .groupBy("region_name", "year", "month", "year_month")
            .agg(money_sum("_rev").alias("net_revenue"), money_sum("_gp").alias("gross_profit"))
            .transform(lambda d: sort_bounded(d, "region_name", "year_month")))


def extract_channel(lines: DataFrame, channel: DataFrame) -> DataFrame:
    """Channel by month: revenue. Lines with no known channel are left out."""
    per_key = (lines.groupBy("channel_id", "year", "year_month")
               .agg(F.sum("net_revenue").alias("_rev")))
    return (per_key.join(channel.select("channel_id", "channel_name"), "channel_id")
            .groupBy("channel_name", "year", "year_month")
            .agg(money_sum("_rev").alias("net_revenue"))
            .transform(lambda d: sort_bounded(d, "year_month", "channel_name")))


def extract_category(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Product category by month: revenue and profit."""
    per_key = (lines.groupBy("product_id", "year_month")
               .agg(F.sum("net_revenue").alias("_rev"), F.sum("gross_profit").alias("_gp")))
    return (per_key.join(product.select("product_id", "category"), "product_id")
            .groupBy("category", "year_month")
            .agg(money_sum("_rev").alias("net_revenue"), money_sum("_gp").alias("gross_profit"))
            .transform(lambda d: sort_bounded(d, "year_month", "category")))


def extract_customer(lines: DataFrame, customer: DataFrame, region: DataFrame) -> DataFrame:
    """Customer lifetime totals with segment and home region, largest first."""
    totals = customer_totals(lines, customer)
    return (with_home_region(totals, customer, region)
            .select("customer_id", "customer_name", "segment", "region_name",
                    "total_revenue", "total_gross_profit")
            .orderBy(F.col("total_revenue").desc_nulls_last(), "customer_id"))


_DATED = sql_dated_lines()

EXTRACT_MONTHLY_SQL = f"""
WITH l AS ({_DATED})
SELECT year_month, year, month, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(SUM(net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(SUM(gross_profit) AS DECIMAL(28,2)) AS gross_profit
FROM l GROUP BY year_month, year, month ORDER BY year_month
"""

EXTRACT_REGIONAL_SQL = f"""
WITH l AS ({_DATED})
SELECT g.region_name, l.year, l.month, l.year_month,
       CAST(SUM(l.net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(SUM(l.gross_profit) AS DECIMAL(28,2)) AS gross_profit
FROM l JOIN dim_region g ON l.region_id = g.region_id
GROUP BY g.region_name, l.year, l.month, l.year_month ORDER BY 1, 4
"""

EXTRACT_CHANNEL_SQL = f"""
WITH l AS ({_DATED})
SELECT h.channel_name, l.year, l.year_month, CAST(SUM(l.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM l JOIN dim_channel h ON l.channel_id = h.channel_id
GROUP BY h.channel_name, l.year, l.year_month ORDER BY 3, 1
"""

EXTRACT_CATEGORY_SQL = f"""
WITH l AS ({_DATED})
SELECT p.category, l.year_month, CAST(SUM(l.net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(SUM(l.gross_profit) AS DECIMAL(28,2)) AS gross_profit
FROM l JOIN dim_product p ON l.product_id = p.product_id
GROUP BY p.category, l.year_month ORDER BY 2, 1
"""

EXTRACT_CUSTOMER_SQL = f"""
WITH l AS ({SQL_CURRENT_LINES}),
a AS (SELECT customer_id, SUM(net_revenue) AS rev, SUM(gross_profit) AS gp FROM l GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.segment, g.region_name,
       CAST(a.rev AS DECIMAL(28,2)) AS total_revenue, CAST(a.gp AS DECIMAL(28,2)) AS total_gross_profit
FROM a JOIN dim_customer c ON a.customer_id = c.customer_id
LEFT JOIN dim_region g ON c.region_id = g.region_id
ORDER BY a.rev DESC NULLS LAST, c.customer_id
"""
