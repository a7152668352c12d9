"""Declared schemas of the sales star and of the report extracts.

Every table is read with one of these schemas; types are never inferred.
Money is ``decimal(18,2)`` on lines and ``decimal(28,2)`` on sums, so totals
are exact and do not depend on how Spark partitions the work.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_UNITS = T.DecimalType(28, 0)

FACT_SALES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("unit_cost", MONEY),
    T.StructField("gross_revenue", MONEY),
    T.StructField("discount_amt", MONEY),
    T.StructField("net_revenue", MONEY),
    T.StructField("total_cost", MONEY),
    T.StructField("gross_profit", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region_id", T.LongType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("unit_price", MONEY),
])

DIM_REGION = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("country", T.StringType()),
])

DIM_CHANNEL = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("channel_name", T.StringType()),
])

MIX_WEIGHTS = T.StructType([
    T.StructField("weight_set", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("weight", T.IntegerType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("is_month_end", T.IntegerType()),
])

# Table name -> declared schema, in the order the star is usually listed.
STAR_TABLES = {
    "fact_sales": FACT_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_region": DIM_REGION,
    "dim_channel": DIM_CHANNEL,
}

# Declared column defaults: a missing or null value takes this value.
FACT_DEFAULTS = {"discount_amt": Decimal("0.00")}

# Foreign keys of the star: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "region_id", "dim_region", "region_id"),
    ("fact_sales", "channel_id", "dim_channel", "channel_id"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("dim_customer", "region_id", "dim_region", "region_id"),
)

# Extract layouts, as written to and read back from CSV.
EXTRACT_MONTHLY = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("net_revenue", MONEY_SUM),
    T.StructField("gross_profit", MONEY_SUM),
])

EXTRACT_REGIONAL = T.StructType([
    T.StructField("region_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("net_revenue", MONEY_SUM),
    T.StructField("gross_profit", MONEY_SUM),
])

EXTRACT_CHANNEL = T.StructType([
    T.StructField("channel_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("net_revenue", MONEY_SUM),
])

EXTRACT_CATEGORY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("net_revenue", MONEY_SUM),
    T.StructField("gross_profit", MONEY_SUM),
])

EXTRACT_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("total_revenue", MONEY_SUM),
    T.StructField("total_gross_profit", MONEY_SUM),
])
