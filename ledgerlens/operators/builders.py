"""Table builders: calendars, stand-in dimensions and weighted, reproducible sampling.

Random choices come from keyed draws: a hash of the seed, a draw name and the
row's key. A row therefore gets the same draw whatever the partitioning, the
row order or the number of times a stage is retried, which plain ``rand()``
does not promise.

Weighted choice turns weights into half-open ranges ``[lower, upper)`` of a
running total and finds the range holding ``draw mod total``. The lookup is an
equi-join on a range bin, so it scales with any number of weights instead of
comparing every row with every range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import with_totals
from ledgerlens.operators.ranking import group_positions, prefix_sum

# Draw names used to build a fact table, one independent draw per choice.
DRAW_NAMES = ("month", "day", "region", "product", "channel", "qty", "disc", "cust")


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with the date columns."""
    span = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    return calendar_between(span)


def calendar_between(span: DataFrame) -> DataFrame:
    """The date dimension for each ``start``..``end`` row of ``span`` (dates, both included)."""
    days = span.select(
        F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"), F.year(d).alias("fiscal_year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"))


def customer_dimension(spark: SparkSession, region: DataFrame, n: int = 60) -> DataFrame:
    """``n`` numbered stand-in customers with segment and region fixed by id arithmetic.

    Customer ``i`` is named ``Customer`` plus ``i`` padded to three digits, is
    Enterprise when ``i`` is a multiple of 5, else SMB when even, else Consumer,
    and lives in the ``((i - 1) mod k + 1)``-th smallest region of ``k``.
    """
    # The region table has a handful of rows; they are numbered in one partition.
    ordered = (region.select("region_id")
               .withColumn("_slot", F.row_number().over(Window.orderBy("region_id")) - 1))
    k = region.agg(F.count(F.lit(1)).alias("_k"))
    i = F.col("id")
    ids = with_totals(spark.range(1, n + 1), k).withColumn("_slot", F.pmod(i - 1, F.col("_k")))
    return (ids.join(ordered, "_slot")
            .select(i.alias("customer_id"),
                    F.concat(F.lit("Customer "), F.format_string("%03d", i)).alias("customer_name"),
                    F.when(i % 5 == 0, "Enterprise").when(i % 2 == 0, "SMB")
                    .otherwise("Consumer").alias("segment"),
                    "region_id"))


def keyed_draw(seed: int, name: str, key) -> F.Column:
    """Integer from the first 15 hex digits of ``md5("<seed>:<name>:<key>")``.

    Values run from 0 to 16**15 - 1 and depend only on the three inputs.
    """
    text = F.concat(F.lit(f"{seed}:{name}:"), (F.col(key) if isinstance(key, str) else key)
                    .cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def keyed_draws(df: DataFrame, key: str = "transaction_id", names: Sequence[str] = DRAW_NAMES,
                seed: int = 42) -> DataFrame:
    """Add one ``draw_<name>`` column per name, fixed by seed, name and key."""
    return df.select("*", *[keyed_draw(seed, n, key).alias(f"draw_{n}") for n in names])


def _sequence_keys(weights: DataFrame) -> DataFrame:
    """Which sequence a weight row belongs to, and its order within it."""
    ws = F.col("weight_set")
    per_year = ws.isin("region", "channel")
    return (weights
            .withColumn("_seq_year", F.when(per_year, F.coalesce(F.col("year"), F.lit(-1)))
                        .otherwise(F.lit(-1)))
            .withColumn("_order", F.when(ws == "month", F.col("year") * 100 + F.col("month"))
                        .when(ws == "region", F.col("region_id"))
                        .when(ws == "channel", F.col("channel_id"))
                        .when(ws == "product", F.col("product_id")).cast("bigint")))


def weight_buckets(weights: DataFrame) -> DataFrame:
    """Turn weights into half-open cumulative ranges ``[lower_bound, upper_bound)``.

    Month weights form one sequence ordered by year and month; region and
    channel weights one sequence per year ordered by id; product weights one
    sequence ordered by id. The running totals are distributed, so a weight
    set with millions of members never meets in one task.
    """
    keyed = _sequence_keys(weights).withColumn("_w", F.col("weight").cast("bigint"))
    summed = prefix_sum(keyed, "_w", "_order", "upper_bound",
                        group_cols=["weight_set", "_seq_year"], inclusive=True)
    return summed.select(
        "weight_set", "year", "month", "region_id", "channel_id", "product_id", "weight",
        (F.col("upper_bound") - F.col("_w")).cast("bigint").alias("lower_bound"),
        F.col("upper_bound").cast("bigint").alias("upper_bound"))


def weighted_assign(rows: DataFrame, buckets: DataFrame, draw: str, value_cols: Sequence[str],
                    on: Sequence[str] = ()) -> DataFrame:
    """Give each row the bucket value holding ``draw mod total`` of its group's weights.

    ``buckets`` carries ``lower_bound``, ``upper_bound``, ``value_cols`` and the
    group columns ``on``. Rows whose group has no weight, or a total of 0, get no
    value and are dropped. Each bucket is split over bins of a common width
    (about the mean weight), and rows meet buckets by an equi-join on
    ``(group, bin)`` followed by the exact range test.
    """
    on = list(on)
    b = buckets.where(F.col("upper_bound") > F.col("lower_bound"))
    stats = (b.groupBy(*on).agg(F.max("upper_bound").alias("_total"),
                                F.count(F.lit(1)).alias("_n"))
             .withColumn("_width", F.greatest(F.lit(1).cast("bigint"),
                                              F.ceil(F.col("_total") / F.col("_n")).cast("bigint"))))

    def with_stats(df: DataFrame) -> DataFrame:
        if on:
            return df.join(stats, on)
        # A table without weights has no stats row, so its rows get no bucket.
        return with_totals(df, stats)

    spread = (with_stats(b)
              .withColumn("_bin", F.explode(F.sequence(
                  F.floor(F.col("lower_bound") / F.col("_width")).cast("bigint"),
                  F.floor((F.col("upper_bound") - 1) / F.col("_width")).cast("bigint"))))
              .select(*on, "_bin", "lower_bound", "upper_bound", *value_cols))
    r = (with_stats(rows)
         .withColumn("_point", F.pmod(F.col(draw), F.col("_total")))
         .withColumn("_bin", F.floor(F.col("_point") / F.col("_width")).cast("bigint"))
         .drop("_total", "_n", "_width"))
    return (r.join(spread, [*on, "_bin"])
            .where((F.col("_point") >= F.col("lower_bound")) & (F.col("_point") < F.col("upper_bound")))
            .drop("_bin", "_point", "lower_bound", "upper_bound"))


def pick_group_member(rows: DataFrame, members: DataFrame, group: str, member: str,
                      draw: str) -> DataFrame:
    """Pick for each row the member numbered ``draw mod k`` of its group's ``k`` members.

    Members are numbered from 0 in ascending ``member`` order within a group;
    members with a null group belong to none. Rows whose group has no members
    get no pick.
    """
    m = members.where(F.col(group).isNotNull()).select(group, member)
    numbered = group_positions(m, [group], member, "_pos")
    sizes = m.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    slotted = (rows.join(sizes, group)
               .withColumn("_pos", F.pmod(F.col(draw), F.col("_k")))
               .drop("_k"))
    return slotted.join(numbered, [group, "_pos"]).drop("_pos")


@dataclass(frozen=True)
class ChannelRule:
    """Quantity ``qty_min + (q mod qty_span)`` and rate ``rate_min + (c mod rate_span) * 0.001``."""

    channel_name: str
    qty_min: int
    qty_span: int
    rate_min: Decimal
    rate_span: int


# Quantity and discount terms per channel: Wholesale 5-50 units at 8.0-17.9%,
# Online 1-4 units and Retail 1-3 units, both at 0.0-5.9%.
DEFAULT_CHANNEL_RULES = (
    ChannelRule("Wholesale", 5, 46, Decimal("0.080"), 100),
    ChannelRule("Online", 1, 4, Decimal("0.000"), 60),
    ChannelRule("Retail", 1, 3, Decimal("0.000"), 60),
)
#: Terms of every other channel, where each drawn line needs a price.
OTHER_CHANNELS = ChannelRule("", 1, 3, Decimal("0.000"), 60)


def channel_terms(spark: SparkSession, rows: DataFrame, channel: DataFrame,
                  rules: Sequence[ChannelRule] = DEFAULT_CHANNEL_RULES,
                  qty_draw: str = "draw_qty", disc_draw: str = "draw_disc",
                  other: ChannelRule | None = None) -> DataFrame:
    """Quantity and discount rate from each row's channel rule and its draws.

    Rows keep their columns and gain ``channel_name``, ``quantity`` and
    ``discount_rate``; a channel without a rule follows ``other``, or gets nulls. Rows whose channel
    is not in the channel table are dropped.
    """
    rule_rows = spark.createDataFrame(
        [(r.channel_name, r.qty_min, r.qty_span, r.rate_min, r.rate_span) for r in rules],
        "channel_name string, _qmin int, _qspan int, _rmin decimal(5,3), _rspan int")
    named = rows.join(channel.select("channel_id", "channel_name"), "channel_id")
    # The rule table has one row per rule, a bound fixed by the caller.
    ruled = named.join(F.broadcast(rule_rows), "channel_name", "left")
    if other:
        terms = {"_qmin": other.qty_min, "_qspan": other.qty_span, "_rmin": other.rate_min, "_rspan": other.rate_span}
        ruled = ruled.withColumns({c: F.coalesce(c, F.lit(v)) for c, v in terms.items()})
    qty = (F.col("_qmin") + F.pmod(F.col(qty_draw), F.col("_qspan"))).cast("int")
    rate = (F.col("_rmin") + F.pmod(F.col(disc_draw), F.col("_rspan")).cast("decimal(5,0)")
            * F.lit(Decimal("0.001"))).cast("decimal(5,3)")
    return (ruled.withColumn("quantity", qty).withColumn("discount_rate", rate)
            .drop("_qmin", "_qspan", "_rmin", "_rspan"))


def line_economics(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Price lines from list prices: gross, discount, net, cost and profit to the cent.

    ``lines`` carry ``product_id``, ``quantity`` and ``discount_rate``. Prices
    come from the product table, not from the line. All steps are exact
    decimal arithmetic rounded half away from zero.
    """
    priced = (lines.drop("unit_price", "unit_cost")
              .join(product.select("product_id", "unit_price", "unit_cost"), "product_id"))
    q = F.col("quantity").cast("decimal(10,0)")
    gross = (q * F.col("unit_price")).cast("decimal(18,2)")
    return (priced
            .withColumn("gross_revenue", gross)
            .withColumn("discount_amt",
                        F.round(F.col("gross_revenue") * F.col("discount_rate"), 2).cast("decimal(18,2)"))
            .withColumn("net_revenue",
                        F.round(F.col("gross_revenue") - F.col("discount_amt"), 2).cast("decimal(18,2)"))
            .withColumn("total_cost", F.round(q * F.col("unit_cost"), 2).cast("decimal(18,2)"))
            .withColumn("gross_profit",
                        F.round(F.col("net_revenue") - F.col("total_cost"), 2).cast("decimal(18,2)")))


def drawable_weights(weights: DataFrame, product: DataFrame,
                     customer: DataFrame, channel: DataFrame) -> DataFrame:
    """The weights a fact builder can use: every drawn member can be priced.

    Products and channels must exist in their tables and regions must have
    customers; other members get no weight.
    """
    usable = {
        "product": product.select("product_id").distinct(),
        "region": customer.where(F.col("region_id").isNotNull()).select("region_id").distinct(),
        "channel": channel.select("channel_id").distinct(),
    }
    kept = weights.where(~F.col("weight_set").isin(*usable))
    for name, keys in usable.items():
        key = keys.columns[0]
        kept = kept.unionByName(
            weights.where(F.col("weight_set") == name).join(keys, key, "left_semi"))
    return kept


def synthetic_sales(spark: SparkSession, n: int, weights: DataFrame, product: DataFrame,
                    customer: DataFrame, channel: DataFrame,
                    rules: Sequence[ChannelRule] = DEFAULT_CHANNEL_RULES,
                    seed: int = 42) -> DataFrame:
    """Build exactly ``n`` priced fact lines, with ``transaction_id`` 1 to ``n``.

    Month, region (by the month's year), product and channel (by year) are
    drawn by weight; the day uniformly within the month; the customer uniformly
    among the region's customers; quantity and discount from the channel's
    rule, or the common one for channels without; prices from the product table. Only members that can be priced are
    drawn (see :func:`drawable_weights`), so every id gets a line as long as
    each year with month weights also has region and channel weights.
    """
    # Four draws read the buckets; checkpointing them to the shared folder
    # computes the running totals once and cuts their lineage.
    buckets = weight_buckets(
        drawable_weights(weights, product, customer, channel)).checkpoint()

    def of(name: str) -> DataFrame:
        return buckets.where(F.col("weight_set") == name)

    ids = spark.range(1, n + 1).withColumnRenamed("id", "transaction_id")
    d = keyed_draws(ids, "transaction_id", DRAW_NAMES, seed)
    d = weighted_assign(d, of("month").select("lower_bound", "upper_bound", "year", "month"),
                        "draw_month", ["year", "month"])
    d = weighted_assign(d, of("region").select("year", "lower_bound", "upper_bound", "region_id"),
                        "draw_region", ["region_id"], on=["year"])
    d = weighted_assign(d, of("product").select("lower_bound", "upper_bound", "product_id"),
                        "draw_product", ["product_id"])
    d = weighted_assign(d, of("channel").select("year", "lower_bound", "upper_bound", "channel_id"),
                        "draw_channel", ["channel_id"], on=["year"])
    first = F.make_date("year", "month", F.lit(1))
    d = d.withColumn("_date", F.date_add(first, F.pmod(F.col("draw_day"),
                                                      F.dayofmonth(F.last_day(first))).cast("int")))
    d = pick_group_member(d, customer.select("customer_id", "region_id"), "region_id",
                          "customer_id", "draw_cust")
    d = channel_terms(spark, d, channel, rules, other=OTHER_CHANNELS)
    priced = line_economics(d, product)
    return priced.select(
        "transaction_id", F.date_format("_date", "yyyyMMdd").cast("int").alias("date_key"),
        "product_id", "region_id", "channel_id", "customer_id", "quantity", "unit_price",
        "unit_cost", "gross_revenue", "discount_amt", "net_revenue", "total_cost", "gross_profit")


# DuckDB statements stating what several builders return over the raw tables.

CALENDAR_DIMENSION_SQL = """
WITH c AS (SELECT * FROM fact_sales
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM c
      WHERE date_key BETWEEN 10000101 AND 99991231),
s AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS full_date FROM d)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(year(full_date) AS INTEGER) AS year, CAST(year(full_date) AS INTEGER) AS fiscal_year,
       strftime(full_date, '%Y-%m') AS year_month,
       CAST(full_date = last_day(full_date) AS INTEGER) AS is_month_end
FROM s
"""

CUSTOMER_DIMENSION_SQL = """
WITH r AS (SELECT region_id, row_number() OVER (ORDER BY region_id) - 1 AS slot,
                  COUNT(*) OVER () AS k FROM dim_region),
i AS (SELECT range AS i FROM range(1, 61))
SELECT i.i AS customer_id, 'Customer ' || printf('%03d', i.i) AS customer_name,
       CASE WHEN i.i % 5 = 0 THEN 'Enterprise' WHEN i.i % 2 = 0 THEN 'SMB' ELSE 'Consumer' END AS segment,
       r.region_id
FROM i JOIN r ON r.slot = (i.i - 1) % r.k
"""

_SEQ = """
SELECT *, CASE WHEN weight_set IN ('region', 'channel') THEN COALESCE(year, -1) ELSE -1 END AS seq_year,
       CASE weight_set WHEN 'month' THEN year * 100 + month WHEN 'region' THEN region_id
            WHEN 'channel' THEN channel_id WHEN 'product' THEN product_id END AS ord
FROM mix_weights
"""

WEIGHT_BUCKETS_SQL = f"""
WITH s AS ({_SEQ}),
b AS (SELECT *, SUM(CAST(weight AS BIGINT)) OVER (PARTITION BY weight_set, seq_year ORDER BY ord
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ub FROM s)
SELECT weight_set, year, month, region_id, channel_id, product_id, weight,
       CAST(ub - weight AS BIGINT) AS lower_bound, CAST(ub AS BIGINT) AS upper_bound
FROM b
"""


def _sql_draw(name: str, key: str = "transaction_id", seed: int = 42) -> str:
    return (f"CAST(('0x' || substr(md5('{seed}:{name}:' || CAST({key} AS VARCHAR)), 1, 15)) "
            f"AS BIGINT)")


KEYED_DRAWS_SQL = ("SELECT transaction_id, "
                   + ", ".join(f"{_sql_draw(n)} AS draw_{n}" for n in DRAW_NAMES)
                   + " FROM (SELECT DISTINCT transaction_id FROM fact_sales)")

WEIGHTED_ASSIGN_SQL = f"""
WITH b AS ({WEIGHT_BUCKETS_SQL}),
p AS (SELECT * FROM b WHERE weight_set = 'product'),
t AS (SELECT MAX(upper_bound) AS total FROM p),
d AS (SELECT transaction_id, {_sql_draw('product')} AS dr FROM (SELECT DISTINCT transaction_id FROM fact_sales))
SELECT d.transaction_id, p.product_id
FROM d, t, p WHERE t.total > 0 AND d.dr % t.total >= p.lower_bound AND d.dr % t.total < p.upper_bound
"""

WEIGHTED_ASSIGN_GROUPED_SQL = f"""
WITH b AS ({WEIGHT_BUCKETS_SQL}),
r AS (SELECT * FROM b WHERE weight_set = 'region'),
t AS (SELECT year, MAX(upper_bound) AS total FROM r GROUP BY year),
l AS (SELECT transaction_id, CAST(year(d) AS INTEGER) AS year, {_sql_draw('region')} AS dr
      FROM (SELECT *, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
            FROM fact_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
      WHERE date_key BETWEEN 20240101 AND 20251231 AND d IS NOT NULL)
SELECT l.transaction_id, l.year, r.region_id
FROM l JOIN t ON l.year = t.year JOIN r ON r.year = l.year
WHERE t.total > 0 AND l.dr % t.total >= r.lower_bound AND l.dr % t.total < r.upper_bound
"""

PICK_GROUP_MEMBER_SQL = f"""
WITH l AS (SELECT transaction_id, region_id, {_sql_draw('cust')} AS dr FROM fact_sales
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1),
m AS (SELECT customer_id, region_id, row_number() OVER (PARTITION BY region_id ORDER BY customer_id) - 1 AS pos,
             COUNT(*) OVER (PARTITION BY region_id) AS k
      FROM dim_customer WHERE region_id IS NOT NULL)
SELECT l.transaction_id, l.region_id, m.customer_id
FROM l JOIN m ON l.region_id = m.region_id AND m.pos = l.dr % m.k
"""

_TERMS = f"""
SELECT l.transaction_id, l.product_id, h.channel_name,
       CAST(CASE h.channel_name WHEN 'Wholesale' THEN 5 + {_sql_draw('qty')} % 46
            WHEN 'Online' THEN 1 + {_sql_draw('qty')} % 4 WHEN 'Retail' THEN 1 + {_sql_draw('qty')} % 3
            END AS INTEGER) AS quantity,
       CAST(CASE h.channel_name WHEN 'Wholesale' THEN 0.080 + ({_sql_draw('disc')} % 100) * 0.001
            WHEN 'Online' THEN ({_sql_draw('disc')} % 60) * 0.001
            WHEN 'Retail' THEN ({_sql_draw('disc')} % 60) * 0.001 END AS DECIMAL(5,3)) AS discount_rate
FROM (SELECT * FROM fact_sales
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1) l
JOIN dim_channel h ON l.channel_id = h.channel_id
"""

CHANNEL_TERMS_SQL = f"SELECT transaction_id, channel_name, quantity, discount_rate FROM ({_TERMS})"

LINE_ECONOMICS_SQL = f"""
WITH t AS ({_TERMS}),
g AS (SELECT t.transaction_id, t.product_id, t.quantity, p.unit_price, p.unit_cost, t.discount_rate,
             CAST(t.quantity * p.unit_price AS DECIMAL(18,2)) AS gross
      FROM t JOIN dim_product p ON t.product_id = p.product_id
      WHERE t.quantity IS NOT NULL AND t.discount_rate IS NOT NULL),
d AS (SELECT *, CAST(ROUND(gross * discount_rate, 2) AS DECIMAL(18,2)) AS disc FROM g),
n AS (SELECT *, CAST(ROUND(gross - disc, 2) AS DECIMAL(18,2)) AS net,
             CAST(ROUND(quantity * unit_cost, 2) AS DECIMAL(18,2)) AS cost FROM d)
SELECT transaction_id, product_id, quantity, unit_price, unit_cost, gross AS gross_revenue,
       disc AS discount_amt, net AS net_revenue, cost AS total_cost,
       CAST(ROUND(net - cost, 2) AS DECIMAL(18,2)) AS gross_profit
FROM n
"""
