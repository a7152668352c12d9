"""Drawing lines for an audit of the books: by revenue, without replacement, repeatable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import money_sum
from ledgerlens.operators.builders import keyed_draw
from ledgerlens.operators.lines import sql_dated_lines
from ledgerlens.session import materialize


def audit_sample(lines: DataFrame, n: int = 60, seed: int = 42) -> DataFrame:
    """``n`` lines per sale month, each drawn with a chance proportional to its revenue among those left.

    Every line gets the score ``-ln(u) / net_revenue`` with ``u`` drawn from the
    seed and its transaction id; the lowest scores of a month are such a draw.
    Scores do not depend on ``n``, on other lines or on partitioning, so a larger ``n`` only adds
    lines and auditors can repeat the draw. Each task keeps its ``n`` lowest
    scores per month, and only those are shuffled. Lines without positive
    revenue are never drawn. ``month_revenue`` is what the month's lines add up to, to project findings.
    """
    # the draw and the totals both read the lines
    valued = materialize(lines.where(F.col("net_revenue") > 0).select("year_month", "transaction_id", "customer_id", "net_revenue"))
    u = (keyed_draw(seed, "audit", "transaction_id") + 1).cast("double") / F.lit(float(16**15 + 1))
    scored = valued.withColumn("_score", -F.log(u) / F.col("net_revenue").cast("double"))
    order = F.row_number().over(Window.partitionBy("year_month").orderBy("_score", "transaction_id"))
    months = valued.groupBy("year_month").agg(money_sum("net_revenue").alias("month_revenue"))
    return (scored.withColumn("draw_order", order).where(F.col("draw_order") <= n)
            .join(F.broadcast(months), "year_month")  # one row per month
            .select("year_month", "draw_order", "transaction_id", "customer_id", "net_revenue", "month_revenue"))


AUDIT_SAMPLE_SQL = f"""
WITH l AS (SELECT * FROM ({sql_dated_lines()}) WHERE net_revenue > 0),
s AS (SELECT *, CAST(SUM(net_revenue) OVER (PARTITION BY year_month) AS DECIMAL(28,2)) AS month_revenue,
             -ln(CAST(CAST('0x' || md5('42:audit:' || transaction_id)[1:15] AS BIGINT) + 1 AS DOUBLE) / {float(16**15 + 1)!r}) / CAST(net_revenue AS DOUBLE) AS score
      FROM l),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY score, transaction_id) AS INTEGER) AS draw_order FROM s)
SELECT year_month, draw_order, transaction_id, customer_id, net_revenue, month_revenue FROM r WHERE draw_order <= 60
"""
