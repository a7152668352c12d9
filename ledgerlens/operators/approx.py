"""Approximate aggregates for very large feeds: distinct customers and line-value quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries)
that Spark combines map-side, so a month or category holding a large share of
all lines never needs its values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_bounded


def approx_monthly_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``customer_id`` per month, relative standard deviation ``rsd``."""
    return (lines.groupBy("year_month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
            .transform(lambda d: sort_bounded(d, "year_month")))


def approx_line_value_quantiles(lines: DataFrame, product: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and approximate median and 90th percentile of net revenue.

    The rank error of each returned value is at most ``lines / accuracy``.
    """
    valued = (lines.where(F.col("net_revenue").isNotNull())
              .select("product_id", "net_revenue")
              .join(product.select("product_id", "category"), "product_id"))
    q = F.percentile_approx("net_revenue", [0.5, 0.9], accuracy)
    return (valued.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines",
                    F.col("_q")[0].cast("decimal(18,2)").alias("p50_net_revenue"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90_net_revenue"))
            .transform(lambda d: sort_bounded(d, "category")))


#: Precision of stored customer sketches: 2**14 registers, a standard error below 1 %, at most 16 KB each.
SKETCH_BITS = 14


def customer_sketches(lines: DataFrame, region: DataFrame, channel: DataFrame) -> DataFrame:
    """One mergeable sketch of the buying customers per month, booked region and channel.

    The number of distinct customers of any choice of months, regions and
    channels follows from these rows alone: merge their sketches with
    ``hll_union_agg`` and read the estimate. Lines whose region or channel is
    unknown keep a row of their own with a null name.
    """
    by_key = (lines.groupBy("year_month", "region_id", "channel_id")
              .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))
    return (by_key.join(region.select("region_id", "region_name"), "region_id", "left")
            .join(channel.select("channel_id", "channel_name"), "channel_id", "left")
            .groupBy("year_month", "region_name", "channel_name")
            .agg(F.hll_union_agg("customers").alias("customers")))


def active_customers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct customers per month, and over it and the ``months - 1`` before, under every slicer setting.

    ``sketches`` come from :func:`customer_sketches`. A null ``region_name`` or
    ``channel_name`` means that this slicer is not set, so lines without a known
    region or channel count there too. A customer who buys in several months,
    regions or channels counts once.
    """
    none = F.lit(None).cast("string")
    regions = F.array_distinct(F.array(none, F.col("region_name")))
    channels = F.array_distinct(F.array(none, F.col("channel_name")))
    settings = (sketches.withColumn("region_name", F.explode(regions))
                .withColumn("channel_name", F.explode(channels)))
    by = ["region_name", "channel_name", "year_month"]
    monthly = settings.groupBy(*by).agg(F.hll_union_agg("customers").alias("customers"))
    first = F.to_date(F.concat("year_month", F.lit("-01")))
    later = monthly.select("*", F.posexplode(F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH"))).alias("_after", "_month"))
    trailing = later.withColumn("year_month", F.date_format("_month", "yyyy-MM")).groupBy(*by).agg(
        F.max(F.when(F.col("_after") == 0, F.hll_sketch_estimate("customers"))).cast("double").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("year_customers"))
    return sort_bounded(trailing.where(F.col("month_customers").isNotNull()), *by)
