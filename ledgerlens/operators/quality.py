"""Data-quality audits of the star: keys, nulls, orphans, arithmetic and reconciliation.

Audits count; they never drop or repair rows. Each audit reduces the fact to
one row per distinct value it checks (combined map-side) before comparing
with a parent table, so a hot key costs one row, not a third of the feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_bounded, with_totals
from pyspark.sql import types as T

from ledgerlens.functions.dates import (DEFAULT_CALENDAR, ReportingCalendar, sql_in_calendar)
from ledgerlens.functions.money import money_sum
from ledgerlens.operators.builders import (DEFAULT_CHANNEL_RULES, OTHER_CHANNELS, ChannelRule,
                                           calendar_dimension)
from ledgerlens.operators.lines import SQL_CURRENT_LINES, sql_dated_lines
from ledgerlens.schema import RELATIONSHIPS


def key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: keys that occur on more than one row, and nulls in every column.

    The first column of each table is its key. Null counts are one map-side
    aggregate; only the key column is shuffled to find repeated keys. Null
    keys are counted by the null check, not as duplicates.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_null_{i}")
                         for i, c in enumerate(df.columns)])
        dups = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                .agg(F.count_if(F.col("_rows") > 1).alias("_dup")))
        totals = with_totals(nulls, dups)
        rows = [F.struct(F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("check_name"),
                         F.col("_dup").cast("bigint").alias("failures"))]
        rows += [F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("check_name"),
                          F.coalesce(F.col(f"_null_{i}"), F.lit(0)).cast("bigint").alias("failures"))
                 for i, c in enumerate(df.columns)]
        parts.append(totals.select(F.lit(name).alias("table_name"),
                                   F.explode(F.array(*rows)).alias("r"))
                     .select("table_name", "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_audit(tables: Mapping[str, DataFrame], spark: SparkSession,
                 calendar: ReportingCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rows whose foreign key is not null and matches no parent key, per relationship.

    The sale date is checked against the calendar of real dates in the
    reporting span. Zero counts are reported too.
    """
    dates = calendar_dimension(spark, calendar.start, calendar.end)
    checks = [("fact_sales", "date_key", "calendar", dates.select("date_key"))]
    checks += [(child, col, parent, tables[parent].select(pcol)) for child, col, parent, pcol in RELATIONSHIPS]

    def numbered(k: int, key: str | Column) -> list[Column]:
        return [F.lit(k).alias("_check"), (F.col(key) if isinstance(key, str) else key).cast("long").alias("_key")]

    values = []
    for child in dict.fromkeys(c[0] for c in checks):
        # all keys of a table in one scan; equal ones are added up before the shuffle
        keys = F.array(*(F.struct(*numbered(k, col)) for k, (table, col, *_) in enumerate(checks) if table == child))
        values.append(tables[child].select(F.inline(keys)).where(F.col("_key").isNotNull()).groupBy("_check", "_key").agg(F.count(F.lit(1)).alias("_rows")))
    parents = [keys.select(*numbered(k, keys.columns[0])) for k, (*_, keys) in enumerate(checks)]
    orphans = reduce(DataFrame.union, values).join(reduce(DataFrame.union, parents), ["_check", "_key"], "left_anti")
    named = spark.createDataFrame([(k, *names) for k, (*names, _) in enumerate(checks)],
                                  "_check int, child_table string, child_column string, parent_table string")
    counts = named.join(orphans.groupBy("_check").agg(F.sum("_rows").alias("_rows")), "_check", "left")
    return counts.select("child_table", "child_column", "parent_table", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("orphan_rows"))


def reconcile_totals(lines: DataFrame, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each extract's column sums with the totals of all current lines.

    ``extracts`` maps extract names to their tables. The customer extract's
    ``total_revenue`` and ``total_gross_profit`` are compared as net revenue and
    gross profit. ``difference`` is extract minus fact; ``matches`` is true
    when it is zero.
    """
    fact = lines.agg(F.count(F.lit(1)).cast("decimal(28,2)").alias("transactions"),
                     money_sum("net_revenue").alias("net_revenue"),
                     money_sum("gross_profit").alias("gross_profit"))
    measure_columns = {
        "extract_monthly": {"transactions": "transactions", "net_revenue": "net_revenue",
                            "gross_profit": "gross_profit"},
        "extract_regional": {"net_revenue": "net_revenue", "gross_profit": "gross_profit"},
        "extract_channel": {"net_revenue": "net_revenue"},
        "extract_category": {"net_revenue": "net_revenue", "gross_profit": "gross_profit"},
        "extract_customer": {"net_revenue": "total_revenue", "gross_profit": "total_gross_profit"},
    }
    parts = []
    for name, cols in measure_columns.items():
        if name not in extracts:
            continue
        sums = extracts[name].agg(*[F.sum(src).cast("decimal(28,2)").alias(m)
                                    for m, src in cols.items()])
        pairs = [F.struct(F.lit(m).alias("measure_name"),
                          F.coalesce(F.col(f"e.{m}"), F.lit(0).cast("decimal(28,2)"))
                          .alias("extract_total"),
                          F.coalesce(F.col(f"f.{m}"), F.lit(0).cast("decimal(28,2)"))
                          .alias("fact_total"))
                 for m in cols]
        parts.append(with_totals(sums.alias("e"), fact.alias("f"))
                     .select(F.lit(name).alias("extract_name"), F.explode(F.array(*pairs)).alias("p"))
                     .select("extract_name", "p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    diff = (F.col("extract_total") - F.col("fact_total")).cast("decimal(28,2)")
    return out.withColumn("difference", diff).withColumn("matches", F.col("difference") == 0)


def money_arithmetic_audit(lines: DataFrame) -> DataFrame:
    """Lines whose stored money disagrees with their own quantity, prices and discount.

    Four checks per line, in exact cents: gross = quantity x unit price,
    net = gross - discount (a null discount counts as 0), cost = quantity x
    unit cost and profit = net - cost. A check is skipped when any of its
    values is null.
    """
    q = F.col("quantity")
    checks = [
        ("gross", F.col("gross_revenue"), q * F.col("unit_price")),
        ("net", F.col("net_revenue"),
         F.col("gross_revenue") - F.coalesce(F.col("discount_amt"), F.lit(0).cast("decimal(18,2)"))),
        ("cost", F.col("total_cost"), q * F.col("unit_cost")),
        ("profit", F.col("gross_profit"), F.col("net_revenue") - F.col("total_cost")),
    ]
    structs = [F.struct(F.lit(name).alias("check_name"),
                        stored.cast("decimal(18,2)").alias("stored"),
                        expected.cast("decimal(28,2)").alias("expected"))
               for name, stored, expected in checks]
    return (lines.select("transaction_id", F.explode(F.array(*structs)).alias("c"))
            .select("transaction_id", "c.*")
            .where(F.col("stored").isNotNull() & F.col("expected").isNotNull()
                   & (F.col("stored") != F.col("expected"))))


def home_region_mismatch(lines: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales booked outside the customer's home region, by home and booked region."""
    per_key = (lines.groupBy("customer_id", "region_id")
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("net_revenue").alias("_rev")))
    home = (customer.where(F.col("region_id").isNotNull())
            .select("customer_id", F.col("region_id").alias("home_region_id")))
    return (per_key.join(home, "customer_id")
            .where(F.col("region_id") != F.col("home_region_id"))
            .groupBy("home_region_id", F.col("region_id").alias("booked_region_id"))
            .agg(F.sum("_lines").cast("bigint").alias("lines"), money_sum("_rev").alias("net_revenue")))


def late_arrival_report(lines: DataFrame, close_day: int = 6) -> DataFrame:
    """Per sale month: lines, and lines and revenue that arrived after the books closed.

    A month closes at midnight starting day ``close_day`` of the next month,
    compared with ``loaded_at`` as stored.
    """
    first_of_next = F.add_months(F.trunc("sale_date", "month"), 1)
    close = F.date_add(first_of_next, close_day - 1).cast("timestamp_ntz")
    late = F.col("loaded_at") >= close
    return (lines.groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("net_revenue"))),
                            F.lit(0)).cast("decimal(28,2)").alias("late_net_revenue"))
            .withColumn("late_share", F.col("late_lines") / F.col("lines"))
            .transform(lambda d: sort_bounded(d, "year_month")))


def channel_rule_coverage(lines: DataFrame, channel: DataFrame,
                          rules: Sequence[ChannelRule] = DEFAULT_CHANNEL_RULES,
                          other: ChannelRule = OTHER_CHANNELS) -> DataFrame:
    """Per channel, how many lines lie below, within and above its quantity and discount rules.

    Shows whether the rules that price sample tables still describe the feed. A
    discount is compared with the amounts that both ends of the rate range give
    for the line, in cents; a missing one counts as 0. Lines without a known
    channel are left out.
    """
    def term(value) -> F.Column:
        """A value of the line's own rule."""
        found = F.lit(value(other))
        for r in rules:
            found = F.when(F.col("channel_name") == r.channel_name, F.lit(value(r))).otherwise(found)
        return found

    named = lines.join(channel.select("channel_id", "channel_name"), "channel_id")
    discount = F.coalesce("discount_amt", F.lit(0))
    ends = [F.round(F.col("gross_revenue") * term(rate).cast("decimal(5,3)"), 2)
            for rate in (lambda r: r.rate_min, lambda r: r.rate_min + (r.rate_span - 1) * Decimal("0.001"))]
    sides = {
        "quantity": (F.col("quantity") < term(lambda r: r.qty_min), F.col("quantity") > term(lambda r: r.qty_min + r.qty_span - 1)),
        "discount": (discount < F.least(*ends), discount > F.greatest(*ends)),
    }
    counts = named.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *(F.count_if(side).alias(f"{rule}_{k}") for rule, both in sides.items() for k, side in enumerate(both)))
    rows = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_0").alias("below"), F.col(f"{rule}_1").alias("above"))
                               for rule in sides)))
    return (counts.select("channel_name", "lines", rows.alias("r"))
            .select("channel_name", "r.rule", "lines", "r.below",
                    (F.col("lines") - F.col("r.below") - F.col("r.above")).alias("within"), "r.above")
            .transform(lambda d: sort_bounded(d, "channel_name", "rule")))


_DATED = sql_dated_lines()


def _key_audit_sql() -> str:
    from ledgerlens.schema import STAR_TABLES
    parts = []
    for name, schema in STAR_TABLES.items():
        key = schema.fieldNames()[0]
        parts.append(f"SELECT '{name}' AS table_name, '{key}' AS column_name, 'duplicate_key' AS check_name, "
                     f"CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT {key} FROM {name} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1)")
        for c in schema.fieldNames():
            parts.append(f"SELECT '{name}', '{c}', 'null', CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
                         f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


KEY_AUDIT_SQL = _key_audit_sql()


def _orphan_audit_sql() -> str:
    parts = [f"SELECT 'fact_sales' AS child_table, 'date_key' AS child_column, 'calendar' AS parent_table, "
             f"CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM fact_sales "
             f"WHERE date_key IS NOT NULL AND NOT {sql_in_calendar()}"]
    for child, col, parent, pcol in RELATIONSHIPS:
        parts.append(f"SELECT '{child}', '{col}', '{parent}', CAST(COUNT(*) AS BIGINT) FROM {child} c "
                     f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")
    return "\nUNION ALL\n".join(parts)


ORPHAN_AUDIT_SQL = _orphan_audit_sql()

MONEY_ARITHMETIC_AUDIT_SQL = f"""
WITH l AS ({SQL_CURRENT_LINES}),
c AS (
  SELECT transaction_id, 'gross' AS check_name, gross_revenue AS stored,
         CAST(quantity * unit_price AS DECIMAL(28,2)) AS expected FROM l
  UNION ALL SELECT transaction_id, 'net', net_revenue,
         CAST(gross_revenue - COALESCE(discount_amt, 0) AS DECIMAL(28,2)) FROM l
  UNION ALL SELECT transaction_id, 'cost', total_cost, CAST(quantity * unit_cost AS DECIMAL(28,2)) FROM l
  UNION ALL SELECT transaction_id, 'profit', gross_profit,
         CAST(net_revenue - total_cost AS DECIMAL(28,2)) FROM l)
SELECT transaction_id, check_name, stored, expected FROM c
WHERE stored IS NOT NULL AND expected IS NOT NULL AND stored <> expected
"""

HOME_REGION_MISMATCH_SQL = f"""
WITH l AS ({SQL_CURRENT_LINES})
SELECT c.region_id AS home_region_id, l.region_id AS booked_region_id,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(l.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM l JOIN dim_customer c ON l.customer_id = c.customer_id
WHERE c.region_id IS NOT NULL AND l.region_id <> c.region_id
GROUP BY c.region_id, l.region_id
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS ({_DATED}),
k AS (SELECT *, CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
               AS close_at FROM l)
SELECT year_month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE loaded_at >= close_at) AS BIGINT) AS late_lines,
       CAST(COALESCE(SUM(net_revenue) FILTER (WHERE loaded_at >= close_at), 0) AS DECIMAL(28,2))
         AS late_net_revenue,
       CAST(COUNT(*) FILTER (WHERE loaded_at >= close_at) AS DOUBLE) / COUNT(*) AS late_share
FROM k GROUP BY year_month ORDER BY year_month
"""


def _reconcile_sql() -> str:
    from ledgerlens.operators.extracts import (EXTRACT_CATEGORY_SQL, EXTRACT_CHANNEL_SQL,
                                               EXTRACT_CUSTOMER_SQL, EXTRACT_MONTHLY_SQL,
                                               EXTRACT_REGIONAL_SQL)
    fact = (f"SELECT CAST(COUNT(*) AS DECIMAL(28,2)) AS transactions, "
            f"CAST(SUM(net_revenue) AS DECIMAL(28,2)) AS net_revenue, "
            f"CAST(SUM(gross_profit) AS DECIMAL(28,2)) AS gross_profit FROM ({SQL_CURRENT_LINES})")
    checks = [
        ("extract_monthly", EXTRACT_MONTHLY_SQL, [("transactions", "transactions"),
                                                  ("net_revenue", "net_revenue"),
                                                  ("gross_profit", "gross_profit")]),
        ("extract_regional", EXTRACT_REGIONAL_SQL, [("net_revenue", "net_revenue"),
                                                    ("gross_profit", "gross_profit")]),
        ("extract_channel", EXTRACT_CHANNEL_SQL, [("net_revenue", "net_revenue")]),
        ("extract_category", EXTRACT_CATEGORY_SQL, [("net_revenue", "net_revenue"),
                                                    ("gross_profit", "gross_profit")]),
        ("extract_customer", EXTRACT_CUSTOMER_SQL, [("net_revenue", "total_revenue"),
                                                    ("gross_profit", "total_gross_profit")]),
    ]
    parts = []
    for name, sql, pairs in checks:
        for measure, col in pairs:
            e = f"COALESCE((SELECT CAST(SUM({col}) AS DECIMAL(28,2)) FROM ({sql})), 0)"
            f = f"COALESCE((SELECT {measure} FROM ({fact})), 0)"
            parts.append(f"SELECT '{name}' AS extract_name, '{measure}' AS measure_name, "
                         f"CAST({e} AS DECIMAL(28,2)) AS extract_total, "
                         f"CAST({f} AS DECIMAL(28,2)) AS fact_total, "
                         f"CAST({e} - {f} AS DECIMAL(28,2)) AS difference, ({e} = {f}) AS matches")
    return "\nUNION ALL\n".join(parts)


RECONCILE_TOTALS_SQL = _reconcile_sql()

CHANNEL_RULE_COVERAGE_SQL = f"""
WITH l AS (SELECT h.channel_name, quantity AS q, COALESCE(discount_amt, 0) AS d, gross_revenue AS g
           FROM ({SQL_CURRENT_LINES}) f JOIN dim_channel h ON f.channel_id = h.channel_id),
r AS (SELECT *, CASE channel_name WHEN 'Wholesale' THEN 5 ELSE 1 END AS q0,
             CASE channel_name WHEN 'Wholesale' THEN 50 WHEN 'Online' THEN 4 ELSE 3 END AS q1,
             ROUND(g * CASE channel_name WHEN 'Wholesale' THEN 0.080 ELSE 0.000 END, 2) AS d0,
             ROUND(g * CASE channel_name WHEN 'Wholesale' THEN 0.179 ELSE 0.059 END, 2) AS d1 FROM l)
SELECT channel_name, 'quantity' AS rule, COUNT(*) AS lines, COUNT(*) FILTER (q < q0) AS below,
       COUNT(*) FILTER (q BETWEEN q0 AND q1) AS within, COUNT(*) FILTER (q > q1) AS above FROM r GROUP BY channel_name
UNION ALL
SELECT channel_name, 'discount', COUNT(*), COUNT(*) FILTER (d < d0 AND d < d1),
       COUNT(*) FILTER (NOT (d < d0 AND d < d1) AND NOT (d > d0 AND d > d1)), COUNT(*) FILTER (d > d0 AND d > d1)
FROM r GROUP BY channel_name
"""
