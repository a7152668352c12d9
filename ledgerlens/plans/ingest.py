"""Loading the raw feed: conforming, merging restatements and building a clean star."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions.dates import (DEFAULT_CALENDAR, ReportingCalendar, in_calendar,
                                        sale_date)
from ledgerlens.operators.differences import changed_rows
from ledgerlens.operators.lines import current_lines, with_calendar
from ledgerlens.session import broadcast_if_few
from ledgerlens.sources.star import Star, check_columns, load_star, write_star
from ledgerlens.sources.tables import SnapshotTable, conform_table


def conform_fact(fact: DataFrame) -> DataFrame:
    """Raw fact rows cast and ordered to the declared fact schema, defaults applied."""
    return conform_table(fact, S.FACT_SALES, S.FACT_DEFAULTS)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current`` by ``transaction_id``: the later ``loaded_at`` wins.

    The result does not depend on how the feed is split into batches, on
    their order, or on a batch being applied twice.
    """
    cols = S.FACT_SALES.fieldNames()
    return current_lines(current.select(*cols).unionByName(batch.select(*cols)))


def apply_feed_batch(table: SnapshotTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one feed batch into a snapshot table as snapshot ``batch_id``.

    The merge starts from the newest snapshot before ``batch_id``, so replaying
    a batch after a stop rewrites the same snapshot.
    """
    prev = table.latest_version(before=batch_id)
    base = (table.read(prev) if prev is not None
            else table.spark.createDataFrame([], S.FACT_SALES))
    table.write(merge_latest(base, batch), batch_id)


_REASONS = (
    ("date_key is not a real date in the reporting calendar", "_bad_date"),
    ("product_id matches no product", "_no_product"),
    ("customer_id matches no customer", "_no_customer"),
    ("region_id matches no region", "_no_region"),
    ("channel_id is null or matches no channel", "_no_channel"),
    ("net_revenue is null", "_no_net"),
    ("gross_profit is null", "_no_profit"),
)

QUARANTINE = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

ACCEPTED_FACT = T.StructType(S.FACT_SALES.fields + [T.StructField("year_month", T.StringType())])


def _orphans(star: Star) -> dict[str, DataFrame]:
    """For each foreign key of the fact, the values that match no row of its dimension.

    The keys the feed uses are read on their own and reduced to distinct values
    (combined map-side, so a key on a third of the lines costs one row).
    """
    dims = {"product_id": star.product, "customer_id": star.customer, "region_id": star.region, "channel_id": star.channel}
    return {key: broadcast_if_few(star.fact.select(key).where(F.col(key).isNotNull()).distinct()
                                  .join(dim.select(key), key, "left_anti").withColumn(f"_no_{key}", F.lit(True)))
            for key, dim in dims.items()}


def _with_reasons(lines: DataFrame, orphans: dict[str, DataFrame], calendar: ReportingCalendar) -> DataFrame:
    """Add ``reasons``, an array naming every constraint a line breaks. Few orphan keys are broadcast, so no line is shuffled."""
    for key, values in orphans.items():
        lines = lines.join(values, key, "left")
    no_match = {key: F.col(key).isNull() | F.coalesce(F.col(f"_no_{key}"), F.lit(False)) for key in orphans}
    conds = {
        "_bad_date": ~F.coalesce(in_calendar("date_key", calendar), F.lit(False)),
        "_no_product": no_match["product_id"],
        "_no_customer": no_match["customer_id"],
        "_no_region": no_match["region_id"],
        "_no_channel": no_match["channel_id"],
        "_no_net": F.col("net_revenue").isNull(),
        "_no_profit": F.col("gross_profit").isNull(),
    }
    reasons = F.array(*[F.when(conds[flag], F.lit(text)) for text, flag in _REASONS])
    return (lines.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))
            .drop(*(f"_no_{key}" for key in orphans)))


def star_ingest(spark: SparkSession, star_dir: str, out_dir: str,
                calendar: ReportingCalendar = DEFAULT_CALENDAR, loaded_before: str | None = None) -> DataFrame:
    """Load the raw star, keep current versions, quarantine bad lines, write a clean star.

    With ``loaded_before`` the star is the one that stood at that time: rows loaded later are left out.

    Writes ``dim_*`` tables, ``fact_sales`` partitioned by ``year_month`` and a
    ``quarantine`` table of rejected transactions with their reasons, all under
    ``out_dir``, replacing any earlier output. Returns the accepted fact as
    written. A rejected current version is never replaced by an older valid one.

    Whole lines are shuffled once, to find current versions, and written from there.
    They are dealt by ranges of ids: where ids rise with time, a task holds few months and so
    writes few files. Other ids give up to one file per task and month.
    """
    check_columns(spark, star_dir)
    star = load_star(spark, star_dir)
    if loaded_before is not None:
        star = replace(star, fact=star.fact.where(F.col("loaded_at") < F.lit(loaded_before).cast("timestamp_ntz")))
    orphans = _orphans(star)
    checked = _with_reasons(current_lines(star.fact.repartitionByRange("transaction_id")), orphans, calendar)
    accepted = (conform_fact(checked.where(F.size("reasons") == 0))
                .withColumn("year_month", F.date_format(sale_date("date_key"), "yyyy-MM")))
    write_star(replace(star, fact=accepted), out_dir)
    accepted = spark.read.schema(ACCEPTED_FACT).parquet(f"{out_dir}/fact_sales")
    # A transaction is rejected if it has a bad line and no accepted one; its latest bad line is then the current one.
    bad = current_lines(_with_reasons(star.fact, orphans, calendar).where(F.size("reasons") > 0)
                        .select("transaction_id", "loaded_at", F.concat_ws("; ", "reasons").alias("reason")))
    kept = accepted.select(F.col("transaction_id").alias("_kept"))
    (bad.join(kept, F.col("transaction_id").eqNullSafe(F.col("_kept")), "left_anti")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return accepted


def clean_lines(spark: SparkSession, clean_dir: str, first_month: str, last_month: str) -> DataFrame:
    """Lines of some months (``YYYY-MM``, both included) of a clean star, ready for every report.

    A clean star holds current lines by sale month, so only those months' folders are
    read and no restatement is merged again. Calendar columns are added as reports expect them.
    """
    fact = spark.read.schema(ACCEPTED_FACT).parquet(f"{clean_dir}/fact_sales")
    return with_calendar(fact.where(F.col("year_month").between(first_month, last_month)).drop("year_month"))


def load_clean_star(spark: SparkSession, clean_dir: str, first_month: str, last_month: str) -> Star:
    """A clean star whose fact is :func:`clean_lines`; the dimensions are read whole."""
    dims = {name.removeprefix("dim_"): spark.read.schema(schema).parquet(f"{clean_dir}/{name}")
            for name, schema in S.STAR_TABLES.items() if name != "fact_sales"}
    return Star(fact=clean_lines(spark, clean_dir, first_month, last_month), **dims)


def star_diff(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Transactions that differ between two clean stars written by :func:`star_ingest`, with the columns that changed."""
    old, new = (spark.read.schema(ACCEPTED_FACT).parquet(f"{path}/fact_sales").select(*ACCEPTED_FACT.fieldNames()) for path in (old_dir, new_dir))
    return changed_rows(old, new, "transaction_id", ignore=("loaded_at",), show=("net_revenue",))


# DuckDB statements stating what the loading jobs return over the raw tables.

_FACT_COLUMNS = ", ".join(S.FACT_SALES.fieldNames())

CONFORM_FACT_SQL = (
    "SELECT " + ", ".join(
        "CAST(COALESCE(discount_amt, 0) AS DECIMAL(18,2)) AS discount_amt" if c == "discount_amt" else c
        for c in S.FACT_SALES.fieldNames()) + " FROM fact_sales")

FACT_RESTATEMENT_MERGE_SQL = (
    f"SELECT {_FACT_COLUMNS} FROM fact_sales "
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1")

STAR_INGEST_SQL = f"""
WITH c AS ({FACT_RESTATEMENT_MERGE_SQL})
SELECT {", ".join("CAST(COALESCE(discount_amt, 0) AS DECIMAL(18,2)) AS discount_amt" if c == "discount_amt"
                  else c for c in S.FACT_SALES.fieldNames())},
       strftime(CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m') AS year_month
FROM c
WHERE date_key BETWEEN 20240101 AND 20251231
  AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND product_id IN (SELECT product_id FROM dim_product)
  AND customer_id IN (SELECT customer_id FROM dim_customer)
  AND region_id IN (SELECT region_id FROM dim_region)
  AND channel_id IN (SELECT channel_id FROM dim_channel)
  AND net_revenue IS NOT NULL AND gross_profit IS NOT NULL
"""

_COMPARED = [c for c in ACCEPTED_FACT.fieldNames() if c != "loaded_at"]
_EARLIER = "(SELECT * FROM fact_sales WHERE loaded_at < TIMESTAMP '2026-01-06 00:00:00')"

STAR_DIFF_SQL = f"""
WITH o AS ({STAR_INGEST_SQL.replace("FROM fact_sales", f"FROM {_EARLIER}")}),
n AS ({STAR_INGEST_SQL}),
d AS (SELECT COALESCE(o.transaction_id, n.transaction_id) AS transaction_id,
             CASE WHEN o.transaction_id IS NULL THEN 'added' WHEN n.transaction_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
             [x FOR x IN [{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)}] IF x IS NOT NULL] AS columns,
             o.net_revenue AS old_net_revenue, n.net_revenue AS new_net_revenue
      FROM o FULL JOIN n ON o.transaction_id = n.transaction_id)
SELECT transaction_id, change, CASE WHEN change = 'changed' THEN columns ELSE [] END AS changed_columns, old_net_revenue, new_net_revenue
FROM d WHERE change <> 'changed' OR len(columns) > 0
"""

CLEAN_YEAR_REPORT_SQL = f"""
WITH c AS ({STAR_INGEST_SQL})
SELECT c.year_month, g.region_name, h.channel_name, p.category, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(c.quantity) AS BIGINT) AS total_units,
       CAST(SUM(c.net_revenue) AS DECIMAL(28,2)) AS total_revenue, CAST(SUM(c.gross_profit) AS DECIMAL(28,2)) AS total_gross_profit,
       CASE WHEN SUM(c.net_revenue) = 0 THEN 0.0 ELSE CAST(SUM(c.gross_profit) AS DOUBLE) / CAST(SUM(c.net_revenue) AS DOUBLE) END AS gross_margin
FROM c JOIN dim_region g USING (region_id) JOIN dim_channel h USING (channel_id) JOIN dim_product p USING (product_id)
WHERE c.year_month BETWEEN '2025-01' AND '2025-12' GROUP BY ALL
"""
