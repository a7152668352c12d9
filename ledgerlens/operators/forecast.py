"""Planning ahead: next months' revenue per region and channel, with a test on months already known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_index, year_month
from ledgerlens.functions.money import money_sum
from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.session import materialize


def _index(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def revenue_forecast(lines: DataFrame, region: DataFrame, channel: DataFrame, start: dt.date = dt.date(2026, 1, 1),
                     months: int = 3, recent: int = 6) -> DataFrame:
    """Revenue per region and channel for ``months`` months from ``start`` on, and the same for the months before it as a test.

    The season comes from the whole company, the level from the pair itself:
    each of the pair's ``recent`` last months is compared with the company's
    revenue a year before it, and the median of these ratios is applied to the company's revenue a
    year before the forecast month. So a pair that is younger than a year has a season too, and one odd month moves nothing. A
    pair without such a ratio is expected to repeat its mean of the last ``months`` months.

    Rows of kind ``backtest`` use only lines dated before the first month that
    they forecast. Lines are summed to pair and month first; the rest runs on those few rows.
    """
    pair = ["region_name", "channel_name"]
    sums = (lines.groupBy("region_id", "channel_id", "year", "month").agg(F.sum("net_revenue").alias("_rev"))
            .join(region.select("region_id", "region_name"), "region_id").join(channel.select("channel_id", "channel_name"), "channel_id"))
    series = materialize(sums.groupBy(*pair, month_index().alias("_m")).agg(F.coalesce(money_sum("_rev"), F.lit(0).cast("decimal(28,2)")).alias("_rev")))
    company = series.groupBy((F.col("_m") + 12).alias("_m")).agg(F.sum("_rev").cast("double").alias("_year_before"))
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(_index(start) - back).alias("_from")) for kind, back in (("backtest", months), ("forecast", 0))))
    pairs = series.groupBy(*pair).agg(F.min("_m").alias("_first")).select("*", F.inline(kinds))

    def at(grid: DataFrame) -> DataFrame:
        """The pair's revenue and the company's a year before, for months ``_m``."""
        return grid.join(series, [*pair, "_m"], "left").join(company, "_m", "left")

    past = at(pairs.withColumn("_m", F.explode(F.sequence(F.col("_from") - recent, F.col("_from") - 1))).where("_m >= _first")).na.fill(0, ["_rev"])
    ratio = F.when(F.col("_year_before") > 0, F.col("_rev").cast("double") / F.col("_year_before"))
    levels = past.groupBy(*pair, "kind").agg(
        F.median(ratio).alias("_ratio"), F.avg(F.when(F.col("_m") >= F.col("_from") - months, F.col("_rev").cast("double"))).alias("_mean"))
    ahead = at(pairs.withColumn("_m", F.explode(F.sequence(F.col("_from"), F.col("_from") + months - 1)))).join(levels, [*pair, "kind"], "left")
    expected = F.coalesce(F.col("_ratio") * F.col("_year_before"), "_mean", F.lit(0.0))
    actual = F.when(F.col("kind") == "backtest", F.coalesce("_rev", F.lit(0).cast("decimal(28,2)")))
    return sort_bounded(ahead.select(
        *pair, year_month(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int")).alias("year_month"), "kind",
        actual.cast("decimal(28,2)").alias("actual_revenue"), F.greatest(expected, F.lit(0.0)).alias("forecast_revenue")), *pair, "year_month")
