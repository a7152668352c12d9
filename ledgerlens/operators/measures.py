"""Measures evaluated under slicers, as a BI model would evaluate them.

A :class:`Slicers` value holds optional exact-match lists for region, channel,
year and customer name. Region and channel slicers filter lines. Time
measures (previous month, previous year, year-to-date) are computed on
calendar months before the year slicer is applied, so January still sees the
December before it; the year slicer then only removes output rows. Ratios of
measures are 0, not null, when the denominator is missing or zero.

Lines are first reduced to one row per region, channel and day or month
(combined map-side), and only those rows meet the dimensions and windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.functions.dates import month_index
from ledgerlens.functions.money import fraction_or_zero, growth_or_zero, money_sum
from ledgerlens.operators.lines import SQL_CURRENT_LINES, sql_dated_lines
from ledgerlens.operators.ranking import rank_descending


@dataclass(frozen=True)
class Slicers:
    """Exact-match filters; ``None`` means the slicer is not set."""

    regions: Sequence[str] | None = None
    channels: Sequence[str] | None = None
    years: Sequence[int] | None = None
    names: Sequence[str] | None = None


NO_SLICERS = Slicers()


def _sliced_grain(lines: DataFrame, region: DataFrame, channel: DataFrame,
                  slicers: Slicers, keys: Sequence[str]) -> DataFrame:
    """Lines summed to ``keys`` plus region and channel, with slicers applied.

    Keys may be calendar columns, ``region_name`` and ``channel_name``. Lines with
    an unknown region or channel drop out where that one is a key or sliced,
    and stay otherwise.
    """
    names = {"region_name", "channel_name"} & set(keys)
    keys = [k for k in keys if k not in names]
    pre = (lines.groupBy("region_id", "channel_id", *keys)
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("net_revenue").alias("net_revenue"),
                F.sum("gross_profit").alias("gross_profit")))
    for dim, name, wanted in ((region, "region", slicers.regions), (channel, "channel", slicers.channels)):
        if wanted is not None or f"{name}_name" in names:
            pre = pre.join(dim.select(f"{name}_id", f"{name}_name"), f"{name}_id")
        if wanted is not None:
            pre = pre.where(F.col(f"{name}_name").isin(list(wanted)))
    return pre


def measure_totals(lines: DataFrame, region: DataFrame, channel: DataFrame,
                   slicers: Slicers = NO_SLICERS,
                   by: Sequence[str] = ("region_name", "year")) -> DataFrame:
    """Total revenue, total gross profit and margin fraction per group."""
    keys = [k for k in ("year", "month", "year_month") if k in by]
    g = _sliced_grain(lines, region, channel, slicers, [*(keys or ["year"]), *(["region_name"] if "region_name" in by else [])])
    if slicers.years is not None:
        g = g.where(F.col("year").isin(list(slicers.years)))
    if "channel_name" in by and "channel_name" not in g.columns:
        g = g.join(channel.select("channel_id", "channel_name"), "channel_id", "left")
    return (g.groupBy(*by)
            .agg(money_sum("net_revenue").alias("total_revenue"),
                 money_sum("gross_profit").alias("total_gross_profit"))
            .withColumn("gross_margin", fraction_or_zero("total_gross_profit", "total_revenue")))


BY_REGION = ("region_name",)


def _months(lines: DataFrame, region: DataFrame, channel: DataFrame, slicers: Slicers,
            by: Sequence[str]) -> DataFrame:
    """Revenue per month and ``by``: ``region_name``, ``channel_name``, both, or neither."""
    calendar = ["year", "month", "year_month"]
    g = _sliced_grain(lines, region, channel, slicers, [*by, *calendar])
    return (g.groupBy(*by, *calendar)
            .agg(money_sum("net_revenue").alias("total_revenue"))
            .withColumn("_m", month_index()))


def _after_year_slicer(df: DataFrame, slicers: Slicers) -> DataFrame:
    if slicers.years is not None:
        df = df.where(F.col("year").isin(list(slicers.years)))
    return df


def _calendar_offset(offset: int, by: Sequence[str]) -> Column:
    w = (Window.partitionBy(*by).orderBy("_m").rangeBetween(-offset, -offset))
    return F.sum("total_revenue").over(w).cast("decimal(28,2)")


def measure_mom(lines: DataFrame, region: DataFrame, channel: DataFrame,
                slicers: Slicers = NO_SLICERS, by: Sequence[str] = BY_REGION) -> DataFrame:
    """Per ``by`` (regions, channels, or () for the whole company) and month: revenue of the previous calendar month and the growth on it."""
    m = _months(lines, region, channel, slicers, by).withColumn(
        "prior_month_revenue", _calendar_offset(1, by))
    return (_after_year_slicer(m, slicers)
            .select(*by, "year_month", "total_revenue", "prior_month_revenue",
                    growth_or_zero("total_revenue", "prior_month_revenue").alias("mom_growth"))
            .transform(lambda d: sort_bounded(d, *by, "year_month")))


def measure_yoy(lines: DataFrame, region: DataFrame, channel: DataFrame,
                slicers: Slicers = NO_SLICERS, by: Sequence[str] = BY_REGION) -> DataFrame:
    """Per ``by`` (regions, channels, or () for the whole company) and month: revenue of the same month a year earlier and the growth on it."""
    m = _months(lines, region, channel, slicers, by).withColumn(
        "prior_year_revenue", _calendar_offset(12, by))
    return (_after_year_slicer(m, slicers)
            .select(*by, "year_month", "total_revenue", "prior_year_revenue",
                    growth_or_zero("total_revenue", "prior_year_revenue").alias("yoy_growth"))
            .transform(lambda d: sort_bounded(d, *by, "year_month")))


def measure_ytd(lines: DataFrame, region: DataFrame, channel: DataFrame,
                slicers: Slicers = NO_SLICERS, by: Sequence[str] = BY_REGION) -> DataFrame:
    """Per ``by`` (regions, channels, or () for the whole company) and month: revenue from 1 January through the end of the month."""
    w = (Window.partitionBy(*by, "year").orderBy("_m")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    m = _months(lines, region, channel, slicers, by).withColumn(
        "ytd_revenue", F.sum("total_revenue").over(w).cast("decimal(28,2)"))
    return (_after_year_slicer(m, slicers)
            .select(*by, "year_month", "total_revenue", "ytd_revenue")
            .transform(lambda d: sort_bounded(d, *by, "year_month")))


def measure_rolling_daily_avg(lines: DataFrame, region: DataFrame | None = None, channel: DataFrame | None = None,
                              slicers: Slicers = NO_SLICERS, by: Sequence[str] = (), months: int = 3) -> DataFrame:
    """Per ``by`` (none by default) and month: mean daily revenue over the days with sales in the trailing calendar months.

    ``region`` and ``channel`` are needed where they are sliced or named in ``by``.
    Days never span two months, so the distinct days of a window are the sum
    of each month's distinct days; the window runs over one row per month.
    """
    calendar = ["year", "month", "year_month"]
    daily = (_sliced_grain(lines, region, channel, slicers, [*by, "sale_date", *calendar])
             .groupBy(*by, "sale_date", *calendar).agg(F.sum("net_revenue").alias("_rev")))
    monthly = (daily.groupBy(*by, *calendar)
               .agg(F.sum("_rev").alias("_rev"), F.count(F.lit(1)).alias("_days"))
               .withColumn("_m", month_index()))
    # One row per month and member, so each series fits one partition.
    w = Window.partitionBy(*by).orderBy("_m").rangeBetween(-(months - 1), Window.currentRow)
    out = monthly.select(
        *by, "year", "year_month",
        F.sum("_rev").over(w).cast("decimal(28,2)").alias("window_revenue"),
        F.sum("_days").over(w).cast("bigint").alias("active_days"))
    return (_after_year_slicer(out, slicers).drop("year").withColumn("rolling_daily_avg",
                           F.col("window_revenue").cast("double") / F.col("active_days"))
            .transform(lambda d: sort_bounded(d, *by, "year_month")))


def measure_customer_rank(lines: DataFrame, customer: DataFrame, region: DataFrame,
                          channel: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Rank of every customer name by revenue among all names under the slicers.

    Customers sharing a name are one entry. A name slicer removes output rows
    only; the ranks are computed over every name.
    """
    if slicers.years is not None:
        lines = lines.where(F.col("year").isin(list(slicers.years)))
    pre = (lines.groupBy("customer_id", "region_id", "channel_id")
           .agg(F.sum("net_revenue").alias("net_revenue"), F.sum("gross_profit").alias("gross_profit"),
                F.count(F.lit(1)).alias("lines")))
    if slicers.regions is not None:
        pre = (pre.join(region.select("region_id", "region_name"), "region_id")
               .where(F.col("region_name").isin(list(slicers.regions))))
    if slicers.channels is not None:
        pre = (pre.join(channel.select("channel_id", "channel_name"), "channel_id")
               .where(F.col("channel_name").isin(list(slicers.channels))))
    per_customer = pre.groupBy("customer_id").agg(F.sum("net_revenue").alias("_rev"))
    per_name = (per_customer.join(customer.select("customer_id", "customer_name"), "customer_id")
                .groupBy("customer_name")
                .agg(money_sum("_rev").alias("total_revenue"))
                .withColumn("_rank_value", F.coalesce(F.col("total_revenue"),
                                                      F.lit(0).cast("decimal(28,2)"))))
    ranked = rank_descending(per_name, "_rank_value", "revenue_rank")
    if slicers.names is not None:
        ranked = ranked.where(F.col("customer_name").isin(list(slicers.names)))
    return ranked.select("customer_name", "total_revenue",
                         F.col("revenue_rank").cast("int").alias("revenue_rank"))


# Measures of the sliced report: name -> how it combines pre-summed columns.
_ADDITIVE = {
    "transactions": ("lines", "bigint"),
    "total_revenue": ("net_revenue", "decimal(28,2)"),
    "total_gross_profit": ("gross_profit", "decimal(28,2)"),
    "total_units": ("quantity", "bigint"),
}

_DIMENSION_COLUMNS = {
    "region": ("region_id", ("region_name", "country")),
    "channel": ("channel_id", ("channel_name",)),
    "product": ("product_id", ("product_name", "category")),
    "customer": ("customer_id", ("customer_name", "segment")),
}


def sliced_report(lines: DataFrame, dims: Mapping[str, DataFrame], by: Sequence[str],
                  measures: Sequence[str | Column] = ("total_revenue", "total_gross_profit", "gross_margin"),
                  slicers: Slicers = NO_SLICERS, top: int | None = None) -> DataFrame:
    """Evaluate measures by any dimension or calendar columns under the slicers.

    ``dims`` maps ``region``, ``channel``, ``product`` and ``customer`` to their
    tables. ``by`` may name calendar columns (``year``, ``month``,
    ``year_month``) and any dimension column. Measures are ``transactions``,
    ``total_revenue``, ``total_gross_profit``, ``total_units``, ``gross_margin``
    (profit over revenue, 0 when revenue is zero) and ``revenue_rank`` (rank of
    the group by revenue, ties sharing a rank), or named Spark columns made of
    these, such as ``(F.col("total_revenue") / F.col("transactions")).alias("basket")``.
    ``top`` keeps the groups with the highest value of the first measure.

    Lines are summed to the foreign keys the report needs before any join, so
    only those few rows meet the dimensions.
    """
    needed = {name for name, (_, cols) in _DIMENSION_COLUMNS.items() if set(cols) & set(by)}
    if slicers.regions is not None:
        needed.add("region")
    if slicers.channels is not None:
        needed.add("channel")
    if slicers.names is not None:
        needed.add("customer")
    time_keys = [k for k in ("year", "month", "year_month") if k in by]
    if slicers.years is not None:
        lines = lines.where(F.col("year").isin(list(slicers.years)))
    fk = [_DIMENSION_COLUMNS[n][0] for n in sorted(needed)]
    pre = (lines.groupBy(*fk, *time_keys)
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("net_revenue"),
                F.sum("gross_profit").alias("gross_profit"), F.sum("quantity").alias("quantity")))
    for name in sorted(needed):
        key, cols = _DIMENSION_COLUMNS[name]
        pre = pre.join(dims[name].select(key, *cols), key)
    if slicers.regions is not None:
        pre = pre.where(F.col("region_name").isin(list(slicers.regions)))
    if slicers.channels is not None:
        pre = pre.where(F.col("channel_name").isin(list(slicers.channels)))
    if slicers.names is not None:
        pre = pre.where(F.col("customer_name").isin(list(slicers.names)))
    aggs = [F.sum(src).cast(t).alias(m) for m, (src, t) in _ADDITIVE.items()]
    out = pre.groupBy(*by).agg(*aggs)
    out = out.withColumn("gross_margin", fraction_or_zero("total_gross_profit", "total_revenue"))
    if any(isinstance(m, str) and m == "revenue_rank" for m in measures):
        out = rank_descending(out.withColumn("_v", F.coalesce(
            F.col("total_revenue"), F.lit(0).cast("decimal(28,2)"))), "_v",
            "revenue_rank").drop("_v")
    out = out.select(*by, *measures)
    if top is not None:
        out = out.orderBy(F.col(out.columns[len(by)]).desc_nulls_last(), *by).limit(top)
    return out


_DATED = sql_dated_lines()

MEASURE_TOTALS_SQL = f"""
WITH l AS ({_DATED})
SELECT g.region_name, l.year, CAST(SUM(l.net_revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(l.gross_profit) AS DECIMAL(28,2)) AS total_gross_profit,
       CASE WHEN COALESCE(SUM(l.net_revenue), 0) = 0 THEN 0.0 ELSE CAST(SUM(l.gross_profit) AS DOUBLE)
                / CAST(SUM(l.net_revenue) AS DOUBLE) END AS gross_margin
FROM l JOIN dim_region g ON l.region_id = g.region_id GROUP BY g.region_name, l.year
"""

_REGION_MONTHS = f"""
SELECT g.region_name, l.year, l.month, l.year_month, l.year * 12 + l.month - 1 AS m,
       CAST(SUM(l.net_revenue) AS DECIMAL(28,2)) AS total
FROM ({_DATED}) l JOIN dim_region g ON l.region_id = g.region_id
GROUP BY g.region_name, l.year, l.month, l.year_month
"""


def _offset_sql(offset: int, out: str, growth_name: str) -> str:
    return f"""
WITH r AS ({_REGION_MONTHS})
SELECT a.region_name, a.year_month, a.total AS total_revenue, b.total AS {out},
       CASE WHEN COALESCE(b.total, 0) = 0 THEN 0.0 ELSE CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE) END
         AS {growth_name}
FROM r a LEFT JOIN r b ON a.region_name = b.region_name AND b.m = a.m - {offset}
"""


MEASURE_MOM_SQL = _offset_sql(1, "prior_month_revenue", "mom_growth")
MEASURE_YOY_SQL = _offset_sql(12, "prior_year_revenue", "yoy_growth")

MEASURE_YTD_SQL = f"""
WITH r AS ({_REGION_MONTHS})
SELECT region_name, year_month, total AS total_revenue,
       CAST(SUM(total) OVER (PARTITION BY region_name, year ORDER BY m) AS DECIMAL(28,2)) AS ytd_revenue
FROM r
"""

MEASURE_ROLLING_DAILY_AVG_SQL = f"""
WITH l AS ({_DATED}),
mo AS (SELECT year_month, year * 12 + month - 1 AS m, SUM(net_revenue) AS rev,
              COUNT(DISTINCT sale_date) AS days FROM l GROUP BY year_month, year, month)
SELECT a.year_month, CAST(SUM(b.rev) AS DECIMAL(28,2)) AS window_revenue,
       CAST(SUM(b.days) AS BIGINT) AS active_days,
       CAST(CAST(SUM(b.rev) AS DECIMAL(28,2)) AS DOUBLE) / SUM(b.days) AS rolling_daily_avg
FROM mo a JOIN mo b ON b.m BETWEEN a.m - 2 AND a.m GROUP BY a.year_month
"""

MEASURE_CUSTOMER_RANK_SQL = f"""
WITH l AS ({SQL_CURRENT_LINES}),
n AS (SELECT c.customer_name, CAST(SUM(l.net_revenue) AS DECIMAL(28,2)) AS total
      FROM l JOIN dim_customer c ON l.customer_id = c.customer_id GROUP BY c.customer_name)
SELECT customer_name, total AS total_revenue,
       CAST(rank() OVER (ORDER BY COALESCE(total, 0) DESC) AS INTEGER) AS revenue_rank
FROM n
"""


def dashboard_kpi_cards(lines: DataFrame, region: DataFrame, channel: DataFrame,
                        year: int = 2025, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """The five headline cards for one fiscal year under the year page filter.

    ``lines`` are current lines inside the reporting calendar. The previous
    month of a whole year is that year's dates shifted back one month:
    1 December of the year before through 30 November. One pass of
    conditional sums over the sliced lines gives every card.
    """
    import datetime as dt
    g = _sliced_grain(lines, region, channel, slicers, ["sale_date"])
    d = F.col("sale_date")
    in_year = F.year(d) == year
    prior_month = d.between(F.lit(dt.date(year - 1, 12, 1)), F.lit(dt.date(year, 11, 30)))
    prior_year = F.year(d) == year - 1
    cards = g.agg(
        F.sum(F.when(in_year, F.col("net_revenue"))).cast("decimal(28,2)").alias("total_revenue"),
        F.sum(F.when(prior_month, F.col("net_revenue"))).cast("decimal(28,2)")
        .alias("prior_month_revenue"),
        F.sum(F.when(prior_year, F.col("net_revenue"))).cast("decimal(28,2)")
        .alias("prior_year_revenue"),
        F.sum(F.when(in_year, F.col("gross_profit"))).alias("_gp"))
    return cards.select(
        F.lit(year).cast("int").alias("year"), "total_revenue", "prior_month_revenue",
        growth_or_zero("total_revenue", "prior_month_revenue").alias("mom_growth"),
        "prior_year_revenue",
        growth_or_zero("total_revenue", "prior_year_revenue").alias("yoy_growth"),
        F.col("total_revenue").alias("ytd_revenue"),
        fraction_or_zero("_gp", "total_revenue").alias("gross_margin"))


DASHBOARD_KPI_CARDS_SQL = f"""
WITH l AS ({_DATED}),
a AS (SELECT CAST(SUM(CASE WHEN l.year = 2025 THEN l.net_revenue END) AS DECIMAL(28,2)) AS t,
             CAST(SUM(CASE WHEN l.sale_date BETWEEN DATE '2024-12-01' AND DATE '2025-11-30'
                      THEN l.net_revenue END) AS DECIMAL(28,2)) AS pm,
             CAST(SUM(CASE WHEN l.year = 2024 THEN l.net_revenue END) AS DECIMAL(28,2)) AS py,
             SUM(CASE WHEN l.year = 2025 THEN l.gross_profit END) AS gp
      FROM l)
SELECT 2025 AS year, t AS total_revenue, pm AS prior_month_revenue,
       CASE WHEN COALESCE(pm, 0) = 0 THEN 0.0 ELSE CAST(t - pm AS DOUBLE) / CAST(pm AS DOUBLE) END AS mom_growth,
       py AS prior_year_revenue,
       CASE WHEN COALESCE(py, 0) = 0 THEN 0.0 ELSE CAST(t - py AS DOUBLE) / CAST(py AS DOUBLE) END AS yoy_growth,
       t AS ytd_revenue,
       CASE WHEN COALESCE(t, 0) = 0 THEN 0.0 ELSE CAST(gp AS DOUBLE) / CAST(t AS DOUBLE) END AS gross_margin
FROM a
"""


def region_channel_rollup(lines: DataFrame, region: DataFrame, channel: DataFrame) -> DataFrame:
    """Yearly totals by region and channel with region subtotals and a year total.

    ``level`` is 0 for region and channel rows, 1 for a region's subtotal and 2
    for the year total. Lines with an unknown region or channel are left out.
    """
    pre = (lines.groupBy("year", "region_id", "channel_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("net_revenue").alias("_rev"),
                F.sum("gross_profit").alias("_gp")))
    named = (pre.join(region.select("region_id", "region_name"), "region_id")
             .join(channel.select("channel_id", "channel_name"), "channel_id"))
    rolled = (named.rollup("year", "region_name", "channel_name")
              .agg(F.sum("_n").cast("bigint").alias("transactions"),
                   money_sum("_rev").alias("net_revenue"),
                   money_sum("_gp").alias("gross_profit"),
                   F.grouping_id().alias("_gid")))
    # Grouping ids 0, 1 and 3 are detail, region subtotal and year total; 7 is all years.
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
    return (rolled.where(F.col("_gid") != 7)
            .select("year", level.cast("int").alias("level"), "region_name", "channel_name",
                    "transactions", "net_revenue", "gross_profit")
            .transform(lambda d: sort_bounded(d, "year", "level", "region_name", "channel_name")))


def slicer_measure_table(lines: DataFrame, region: DataFrame, channel: DataFrame,
                         months: int = 3) -> DataFrame:
    """Every measure for every month under every region and channel slicer setting.

    A null ``region_name`` or ``channel_name`` means that this slicer is not set,
    so lines without a known region or channel count there too. Lines are summed
    to region, channel and day before each row is copied to its four settings.
    """
    daily = (lines.groupBy("region_id", "channel_id", "sale_date", "year", "month", "year_month")
             .agg(F.sum("net_revenue").alias("_rev"), F.sum("gross_profit").alias("_gp"))
             .join(region.select("region_id", F.col("region_name").alias("_r")), "region_id", "left")
             .join(channel.select("channel_id", F.col("channel_name").alias("_c")), "channel_id", "left"))
    none = F.lit(None).cast("string")
    settings = F.array(*(F.struct(r.alias("region_name"), c.alias("channel_name"), known.alias("known")) for r, c, known in (
        (none, none, F.lit(True)), (F.col("_r"), none, F.col("_r").isNotNull()), (none, F.col("_c"), F.col("_c").isNotNull()),
        (F.col("_r"), F.col("_c"), F.col("_r").isNotNull() & F.col("_c").isNotNull()))))
    by = ["region_name", "channel_name"]
    spread = daily.withColumn("_s", F.explode(F.filter(settings, lambda s: s["known"]))).select("*", *(f"_s.{c}" for c in by))
    per_day = spread.groupBy(*by, "sale_date", "year", "month", "year_month").agg(F.sum("_rev").alias("_rev"), F.sum("_gp").alias("_gp"))
    monthly = (per_day.groupBy(*by, "year", "month", "year_month")
               .agg(money_sum("_rev").alias("total_revenue"), money_sum("_gp").alias("total_gross_profit"), F.count(F.lit(1)).alias("_days"))
               .withColumn("_m", month_index()))
    series = Window.partitionBy(*by).orderBy("_m")
    trailing = series.rangeBetween(-(months - 1), Window.currentRow)
    to_date = Window.partitionBy(*by, "year").orderBy("_m").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    measured = monthly.withColumns({
        "prior_month_revenue": _calendar_offset(1, by), "prior_year_revenue": _calendar_offset(12, by),
        "ytd_revenue": F.sum("total_revenue").over(to_date).cast("decimal(28,2)"),
        "rolling_daily_avg": F.sum("total_revenue").over(trailing).cast("double") / F.sum("_days").over(trailing)})
    return measured.select(
        *by, "year_month", "total_revenue", "total_gross_profit", fraction_or_zero("total_gross_profit", "total_revenue").alias("gross_margin"),
        "prior_month_revenue", growth_or_zero("total_revenue", "prior_month_revenue").alias("mom_growth"),
        "prior_year_revenue", growth_or_zero("total_revenue", "prior_year_revenue").alias("yoy_growth"), "ytd_revenue", "rolling_daily_avg"
    ).transform(lambda d: sort_bounded(d, *by, "year_month"))


REGION_CHANNEL_ROLLUP_SQL = f"""
WITH l AS ({_DATED}),
k AS (SELECT l.year, g.region_name, h.channel_name, l.net_revenue, l.gross_profit
      FROM l JOIN dim_region g ON l.region_id = g.region_id JOIN dim_channel h ON l.channel_id = h.channel_id)
SELECT year, CAST(CASE grouping_id(year, region_name, channel_name) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS level, region_name, channel_name, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(SUM(net_revenue) AS DECIMAL(28,2)) AS net_revenue, CAST(SUM(gross_profit) AS DECIMAL(28,2)) AS gross_profit
FROM k GROUP BY ROLLUP (year, region_name, channel_name) HAVING grouping_id(year) = 0
"""
