"""Exception lists over members and time: declines that totals hide, and weeks that the season does not explain."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import growth, money_sum
from ledgerlens.functions.ordering import sort_bounded, with_totals
from ledgerlens.operators.lines import sql_dated_lines
from ledgerlens.session import materialize

ATTRIBUTES = ("region_name", "channel_name", "category", "segment")


def attributed_revenue(lines: DataFrame, customer: DataFrame, product: DataFrame, region: DataFrame, channel: DataFrame,
                       base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Revenue of two years per region, channel, category and customer segment; unknown ones are null.

    Lines are added up per customer and category before they meet the customers, and the few
    rows per segment that are left before they meet regions and channels.
    """
    sums = [F.sum(F.when(F.col("year") == y, F.col("net_revenue"))).alias(name)
            for y, name in ((base_year, "base_revenue"), (year, "year_revenue"))]
    again = [F.sum(name).alias(name) for name in ("base_revenue", "year_revenue")]
    two_years = lines.where(F.col("year").isin(base_year, year)).join(product.select("product_id", "category"), "product_id", "left")
    return (two_years.groupBy("customer_id", "region_id", "channel_id", "category").agg(*sums)
            .join(customer.select("customer_id", "segment"), "customer_id", "left")
            .groupBy("region_id", "channel_id", "category", "segment").agg(*again)
            .join(region.select("region_id", "region_name"), "region_id", "left")
            .join(channel.select("channel_id", "channel_name"), "channel_id", "left")
            .groupBy(*ATTRIBUTES).agg(*again))


def hidden_declines(revenue: DataFrame, attributes: Sequence[str] = ATTRIBUTES, threshold_pct: float = 15,
                    min_share_pct: float = 1) -> DataFrame:
    """The broadest combinations of attribute values whose revenue fell by more than ``threshold_pct`` percent.

    ``revenue`` has a row per combination of all attributes with ``base_revenue``
    and ``year_revenue``, as :func:`attributed_revenue` gives. A group chooses
    values for one or more attributes; the others are null in its row. Groups
    with less than ``min_share_pct`` percent of all base revenue are left out, and
    so is every group that only narrows another declining one.
    """
    revenue = materialize(revenue)  # the groups and the total both read it
    names, zero = list(attributes), F.lit(0).cast("decimal(28,2)")
    chosen = F.grouping_id(*names)
    groups = revenue.cube(*names).agg(chosen.alias("_left_out"), *(F.coalesce(money_sum(c), zero).alias(c) for c in ("base_revenue", "year_revenue")))
    bits = {name: 1 << (len(names) - 1 - i) for i, name in enumerate(names)}
    known = reduce(and_, (F.col(name).isNotNull() | (F.col("_left_out").bitwiseAND(bit) != 0) for name, bit in bits.items()))
    total = revenue.agg(F.coalesce(money_sum("base_revenue"), zero).alias("_total"))
    share, fall = (F.lit(Decimal(str(x))) for x in (min_share_pct, threshold_pct))
    base, now = F.col("base_revenue"), F.col("year_revenue")
    falls = (base > 0) & (base * 100 >= share * F.col("_total")) & ((now - base) * 100 < -fall * base)
    declines = materialize(with_totals(groups.where(known & (F.col("_left_out") < 2 ** len(names) - 1)), total).where(falls).drop("_total"))

    # every broader group of each decline, by leaving out some of its attributes
    broader = [sum(bits[name] for name in some) for k in range(1, len(names)) for some in combinations(names, k)]
    wider = declines.withColumn("_more", F.explode(F.array(*map(F.lit, broader)))).where(F.col("_left_out").bitwiseAND(F.col("_more")) == 0)
    wider = wider.select(*(F.when(F.col("_more").bitwiseAND(bit) == 0, F.col(name)).alias(f"_w_{name}") for name, bit in bits.items()),
                         F.struct(*names).alias("_narrow"))
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"_w_{name}")) for name in names))
    narrow = wider.join(declines.select(*names), same, "left_semi").select(*(F.col(f"_narrow.{name}").alias(f"_w_{name}") for name in names)).distinct()
    return (declines.join(narrow, same, "left_anti")
            .select(*names, "base_revenue", "year_revenue", growth("year_revenue", "base_revenue").alias("growth"))
            .transform(lambda d: sort_bounded(d, *names)))


def _median(values: Column) -> Column:
    """The median of an array without nulls; the middle two are averaged."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def regional_anomalies(lines: DataFrame, region: DataFrame, start: dt.date = dt.date(2024, 1, 1), weeks: int = 104,
                       trailing: int = 12, factor: float = 6) -> DataFrame:
    """Weeks in which a region's revenue departed from its recent level by far more than the season explains.

    A region's level is the median of its ``trailing`` preceding weeks. Revenue
    over level is compared with the same week's median over all regions, the
    season; what is left is the week's deviation. A week is listed when its deviation exceeds
    ``factor`` times the median deviation of the preceding weeks. Medians keep
    single odd weeks from hiding others. ``start`` is a Monday; weeks without enough history are not judged.

    Lines are summed to region and week first. What follows runs on one row per
    region and week.
    """
    week = F.floor(F.datediff("sale_date", F.lit(start)) / 7).cast("int")
    sums = (lines.withColumn("_week", week).where(F.col("_week").between(0, weeks - 1)).groupBy("region_id", "_week")
            .agg(F.sum("net_revenue").alias("_rev")).join(region.select("region_id", "region_name"), "region_id")
            .groupBy("region_name", "_week").agg(money_sum("_rev").alias("revenue")))
    every = region.select("region_name").distinct().withColumn("_week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    series = every.join(sums, ["region_name", "_week"], "left").na.fill(0, ["revenue"]).withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))
    before = Window.partitionBy("region_name").orderBy("_week").rowsBetween(-trailing, -1)

    def usual(c: Column) -> Column:
        found = F.collect_list(c).over(before)
        return F.when(F.size(found) == trailing, _median(found))

    judged = series.withColumn("_level", usual(F.col("revenue").cast("double")))
    judged = judged.withColumn("_index", F.when(F.col("_level") > 0, F.col("revenue").cast("double") / F.col("_level")))
    judged = judged.withColumn("_season", _median(F.collect_list("_index").over(Window.partitionBy("_week"))))
    judged = judged.withColumn("deviation", F.when(F.col("_season") > 0, F.col("_index") / F.col("_season") - 1))
    judged = judged.withColumn("_spread", usual(F.abs("deviation")))
    return (judged.where(F.abs("deviation") > factor * F.col("_spread"))
            .select(F.date_add(F.lit(start), F.col("_week") * 7).alias("week_start"), "region_name", "revenue",
                    (F.col("_level") * F.col("_season")).alias("expected_revenue"), "deviation")
            .transform(lambda d: sort_bounded(d, "week_start", "region_name")))


HIDDEN_DECLINES_SQL = f"""
WITH l AS ({sql_dated_lines()}),
a AS (SELECT g.region_name, h.channel_name, p.category, c.segment, CASE WHEN l.year = 2024 THEN net_revenue END AS b, CASE WHEN l.year = 2025 THEN net_revenue END AS y
      FROM l LEFT JOIN dim_region g USING (region_id) LEFT JOIN dim_channel h USING (channel_id)
      LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_customer c ON c.customer_id = l.customer_id),
q AS (SELECT region_name, channel_name, category, segment, grouping_id(region_name, channel_name, category, segment) AS gid,
             CAST(COALESCE(SUM(b), 0) AS DECIMAL(28,2)) AS b, CAST(COALESCE(SUM(y), 0) AS DECIMAL(28,2)) AS y
      FROM a GROUP BY CUBE (region_name, channel_name, category, segment)),
d AS (SELECT * FROM q WHERE gid < 15 AND (region_name IS NOT NULL OR gid & 8 > 0) AND (channel_name IS NOT NULL OR gid & 4 > 0)
      AND (category IS NOT NULL OR gid & 2 > 0) AND (segment IS NOT NULL OR gid & 1 > 0)
      AND b > 0 AND b * 100 >= (SELECT COALESCE(SUM(b), 0) FROM a) AND (y - b) * 100 < -15 * b)
SELECT region_name, channel_name, category, segment, b AS base_revenue, y AS year_revenue, CAST(y - b AS DOUBLE) / CAST(b AS DOUBLE) AS growth
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM d w WHERE w.gid <> d.gid AND (w.region_name IS NULL OR w.region_name = d.region_name) AND (w.channel_name IS NULL OR w.channel_name = d.channel_name)
  AND (w.category IS NULL OR w.category = d.category) AND (w.segment IS NULL OR w.segment = d.segment))
"""

REGIONAL_ANOMALIES_SQL = f"""
WITH l AS ({sql_dated_lines()}),
r AS (SELECT g.region_name, (l.sale_date - DATE '2024-01-01') // 7 AS w, SUM(l.net_revenue) AS v
      FROM l JOIN dim_region g ON l.region_id = g.region_id GROUP BY ALL),
s AS (SELECT n.region_name, w.range AS w, CAST(COALESCE(r.v, 0) AS DECIMAL(28,2)) AS v
      FROM (SELECT DISTINCT region_name FROM dim_region) n CROSS JOIN range(104) w LEFT JOIN r ON r.region_name = n.region_name AND r.w = w.range),
a AS (SELECT *, CASE WHEN COUNT(*) OVER b = 12 THEN median(CAST(v AS DOUBLE)) OVER b END AS level FROM s
      WINDOW b AS (PARTITION BY region_name ORDER BY w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
i AS (SELECT *, CASE WHEN level > 0 THEN CAST(v AS DOUBLE) / level END AS idx FROM a),
t AS (SELECT *, median(idx) OVER (PARTITION BY w) AS season FROM i),
d AS (SELECT *, CASE WHEN season > 0 THEN idx / season - 1 END AS deviation FROM t),
p AS (SELECT *, CASE WHEN COUNT(deviation) OVER b = 12 THEN median(abs(deviation)) OVER b END AS spread FROM d
      WINDOW b AS (PARTITION BY region_name ORDER BY w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT CAST(DATE '2024-01-01' + CAST(w * 7 AS INTEGER) AS DATE) AS week_start, region_name, v AS revenue, level * season AS expected_revenue, deviation
FROM p WHERE abs(deviation) > 6 * spread
"""
