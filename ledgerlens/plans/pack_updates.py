"""The reporting pack kept up to date: newly arrived rows rewrite only the months they change.

New rows are compared with the versions they replace, and the difference is added to the stored totals of
the months involved. Everything else in the pack is built from those totals.

An update is decided before it is applied. The new totals of its months and its log are written first,
under the update's number; then the stored tables take them over, month by month; last, the update is
marked as done. An update that stopped halfway is applied again from what was decided, which gives the
same months, whole and once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions.dates import DEFAULT_CALENDAR, ReportingCalendar, sql_in_calendar, sql_sale_date
from ledgerlens.functions.money import money_sum
from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.operators import extracts as E
from ledgerlens.operators.lines import current_lines
from ledgerlens.operators.totals import (CUSTOMER_KEYS, SALES_KEYS, add_up, as_lines, in_periods, signed_lines,
                                         totals_schema)
from ledgerlens.plans.report_pack import (BOUNDED_EXTRACTS, EXTRACT_ORDER, Builder, _run_all, bounded_extracts,
                                          pack_reports, write_manifest)
from ledgerlens.session import materialize
from ledgerlens.sources.star import Star, load_star
from ledgerlens.sources.tables import SnapshotTable

CHANGED_MONTHS = T.StructType([
    T.StructField("year_month", T.StringType()), T.StructField("added_lines", T.LongType()),
    T.StructField("removed_lines", T.LongType()), T.StructField("changed_lines", T.LongType()),
    T.StructField("previous_revenue", S.MONEY_SUM), T.StructField("net_revenue", S.MONEY_SUM)])

#: How far an update goes, and the periods it rewrites.
PROGRESS = T.StructType([T.StructField("loaded_before", T.TimestampNTZType()), T.StructField("periods", T.ArrayType(T.StringType()))])

TOTALS = {"sales": SALES_KEYS, "customers": CUSTOMER_KEYS}


def replace_partitions(df: DataFrame, path: str, column: str, values: Sequence[str], first: bool = False) -> None:
    """Replace the partitions ``values`` of the table at ``path`` by ``df``, which has rows of those only; others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    if first:
        return
    filled = {r[0] for r in df.select(column).distinct().collect()}
    for value in sorted(set(values) - filled):  # a month that lost its last line
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


class StoredPack:
    """A reporting pack under ``out_dir``: the outputs at ``pack/<name>``, what they are built from at ``state``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.root = spark, out_dir.rstrip("/")
        self.decided = SnapshotTable(spark, f"{self.root}/state/decided", PROGRESS)
        self.done = SnapshotTable(spark, f"{self.root}/state/done", PROGRESS)
        self.log = SnapshotTable(spark, f"{self.root}/state/log", CHANGED_MONTHS)
        self.new_totals = {name: SnapshotTable(spark, f"{self.root}/state/new_{name}", totals_schema(keys)) for name, keys in TOTALS.items()}

    def totals(self, name: str) -> DataFrame:
        """The stored sales or customer totals; none before the first update."""
        schema = totals_schema(TOTALS[name])
        if self.done.latest_version() is None and self.decided.latest_version() is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/state/{name}").select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame:
        """One output of the pack."""
        if name in BOUNDED_EXTRACTS:
            schema = EXTRACT_ORDER[name][1]
            return self.spark.read.schema(schema).parquet(f"{self.root}/pack/{name}").select(*schema.fieldNames())
        return self.spark.read.parquet(f"{self.root}/pack/{name}")


def _month_changes(versions: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month, the lines that came, went or changed, and its revenue before and after."""
    per_line = versions.where("in_calendar").groupBy("transaction_id", "year_month").agg(
        (F.max("line_count") > 0).alias("_new"), (F.min("line_count") < 0).alias("_old"))
    counts = per_line.groupBy("year_month").agg(
        F.count_if(~F.col("_old")).alias("added_lines"), F.count_if(~F.col("_new")).alias("removed_lines"),
        F.count_if(F.col("_old") & F.col("_new")).alias("changed_lines"))
    zero = F.lit(0).cast(S.MONEY_SUM)
    for name, totals in (("previous_revenue", before), ("net_revenue", after)):
        revenue = totals.where("in_calendar").groupBy("year_month").agg(money_sum("net_revenue").alias(name))
        counts = counts.join(revenue, "year_month", "left").withColumn(name, F.coalesce(name, zero))
    return sort_bounded(counts, "year_month")


def _apply(pack: StoredPack, star: Star, n: int, base_year: int, year: int, as_of: str | None, calendar: ReportingCalendar,
           parallelism: int) -> None:
    """Take over the months of update ``n``; doing it again changes nothing."""
    spark, periods = pack.spark, pack.decided.read(n).first()["periods"]
    _run_all({name: partial(replace_partitions, pack.new_totals[name].read(n), f"{pack.root}/state/{name}", "period", periods, n == 0)
              for name in TOTALS}, parallelism)
    sales, customers = (as_lines(pack.totals(name), keys) for name, keys in TOTALS.items())

    def write(name: str, build: Builder) -> DataFrame:
        build().write.mode("overwrite").parquet(f"{pack.root}/pack/{name}")
        return pack.read(name)

    def rewrite_months(name: str, build: Builder) -> DataFrame:
        months = [p for p in periods if f"{calendar.start:%Y-%m}" <= p <= f"{calendar.end:%Y-%m}"]
        replace_partitions(build(), f"{pack.root}/pack/{name}", "year_month", months, n == 0)
        return pack.read(name)

    changed = bounded_extracts(in_periods(sales, periods), star)
    built = _run_all({name: partial(rewrite_months, name, build) for name, build in changed.items()}
                     | {"extract_customer": lambda: write("extract_customer", lambda: E.extract_customer(customers, star.customer, star.region))}, parallelism)
    reports = pack_reports(sales, customers, built, star, base_year, year, as_of)
    built |= _run_all({name: partial(write, name, build) for name, build in reports.items()}, parallelism)
    write_manifest(built, f"{pack.root}/pack/_manifest")
    pack.done.write(pack.decided.read(n), n)


def update_report_pack(spark: SparkSession, star_dir: str, out_dir: str, until: str | None = None,
                       base_year: int = 2024, year: int = 2025, as_of: str | None = None,
                       calendar: ReportingCalendar = DEFAULT_CALENDAR, parallelism: int = 8) -> DataFrame:
    """Bring the pack under ``out_dir`` up to date with the rows loaded before ``until``; with all if it is not given.

    The first call builds the pack. Returns the changed months: ``added_lines``, ``removed_lines`` and
    ``changed_lines`` count transactions whose current version came into, left or changed within the month;
    ``previous_revenue`` and ``net_revenue`` are the month's revenue before and after. Without new rows
    nothing is written and no month is returned. :class:`StoredPack` reads the outputs.

    Rows are new by ``loaded_at``, so the feed may only grow at its end. Months keep the dimension names
    they were written with; after a change of the dimensions start a new folder.
    """
    pack, star = StoredPack(spark, out_dir), load_star(spark, star_dir)
    last, settings = pack.decided.latest_version(), (base_year, year, as_of, calendar, parallelism)
    if last is not None and pack.done.latest_version() != last:  # an update that stopped halfway
        _apply(pack, star, last, *settings)
    since = None if last is None else pack.done.read(last).first()["loaded_before"]
    arrived = F.lit(True) if since is None else F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    fresh = star.fact.where(arrived if until is None else arrived & (F.col("loaded_at") < F.lit(until).cast("timestamp_ntz")))
    # the largest time of the new rows, and the next possible one
    newest = fresh.agg((F.max("loaded_at") + F.expr("INTERVAL 0.000001 SECOND")).alias("t")).first()["t"]
    if newest is None and last is not None:
        return spark.createDataFrame([], CHANGED_MONTHS)

    versions = signed_lines(current_lines(fresh), 1, calendar)
    if since is not None:
        replaced = star.fact.where(~arrived).join(fresh.select("transaction_id").distinct(), "transaction_id", "left_semi")
        versions = versions.unionByName(signed_lines(current_lines(replaced), -1, calendar))
    versions = materialize(versions)
    periods = sorted(r[0] for r in versions.select("period").distinct().collect())  # a row for each month at most
    n = 0 if last is None else last + 1
    before = {name: in_periods(pack.totals(name), periods) for name in TOTALS}
    for name, keys in TOTALS.items():
        changes = versions.select(*totals_schema(keys).fieldNames())
        pack.new_totals[name].write(add_up(before[name].unionByName(changes), keys), n)
    pack.log.write(_month_changes(versions, before["sales"], pack.new_totals["sales"].read(n)), n)
    pack.decided.write(spark.createDataFrame([(newest, periods)], PROGRESS), n)
    _apply(pack, star, n, *settings)
    return pack.log.read(n)


INCREMENTAL_PACK_REFRESH_SQL = f"""
WITH f AS (SELECT DISTINCT transaction_id, loaded_at, date_key, net_revenue, loaded_at < TIMESTAMP '2026-01-06 00:00:00' AS early FROM fact_sales),
d AS (SELECT *, strftime({sql_sale_date()}, '%Y-%m') AS year_month, {sql_in_calendar()} AS used FROM f),
old AS (SELECT * FROM d WHERE early QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1),
new AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1),
v AS (SELECT COALESCE(o.transaction_id, n.transaction_id) AS id, o.loaded_at AS old_at, n.loaded_at AS new_at, o.net_revenue AS old_net,
             n.net_revenue AS new_net, CASE WHEN o.used THEN o.year_month END AS old_month, CASE WHEN n.used THEN n.year_month END AS new_month
      FROM new n LEFT JOIN old o ON o.transaction_id = n.transaction_id),
m AS (SELECT DISTINCT old_month AS year_month FROM v UNION SELECT DISTINCT new_month FROM v)
SELECT m.year_month, CAST(COUNT(*) FILTER (v.new_month = m.year_month AND v.old_month IS DISTINCT FROM m.year_month) AS BIGINT) AS added_lines,
       CAST(COUNT(*) FILTER (v.old_month = m.year_month AND v.new_month IS DISTINCT FROM m.year_month) AS BIGINT) AS removed_lines,
       CAST(COUNT(*) FILTER (v.old_month = m.year_month AND v.new_month = m.year_month AND v.old_at <> v.new_at) AS BIGINT) AS changed_lines,
       CAST(COALESCE(SUM(v.old_net) FILTER (v.old_month = m.year_month), 0) AS DECIMAL(28,2)) AS previous_revenue,
       CAST(COALESCE(SUM(v.new_net) FILTER (v.new_month = m.year_month), 0) AS DECIMAL(28,2)) AS net_revenue
FROM m JOIN v ON v.old_month = m.year_month OR v.new_month = m.year_month
GROUP BY m.year_month HAVING added_lines + removed_lines + changed_lines > 0
"""
