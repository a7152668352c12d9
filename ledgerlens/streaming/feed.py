"""Keeping reports current while the transaction feed streams in.

The feed is read with Structured Streaming. Each micro-batch is merged by a
``foreachBatch`` step that keeps three tables under one folder:

* ``current``: one row per transaction, the version with the latest
  ``loaded_at`` (restatements replace earlier versions, repeats change nothing).
  It is kept by ranges of transaction ids, and a batch rewrites only the ranges it has rows for;
* ``monthly``: month totals, updated by the difference each batch makes: the
  new versions are added and the versions they replace are taken away, so a
  line arriving months late still lands in its sale month;
* ``alerts``: months whose revenue moved more than the threshold on the
  previous month, recomputed from the month totals after every batch, which
  raises and withdraws alerts as revenue changes.

Every table is a :class:`~ledgerlens.sources.tables.SnapshotTable`. Batch ``n``
reads only snapshots older than ``n`` and writes snapshot ``n``, so a batch
that is replayed after a restart produces the same tables again. Streaming
progress lives in a checkpoint folder beside them.

New transactions have neighbouring ids and restatements are few, so a batch
reads and writes little of a large table: the ranges it touches, merged in one
window by ``transaction_id``. A small table, ``places``, says which snapshot holds each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions.dates import DEFAULT_CALENDAR, ReportingCalendar, in_calendar
from ledgerlens.operators.extracts import EXTRACT_MONTHLY_SQL
from ledgerlens.operators.kpi import GROWTH_ANOMALIES_SQL, flag_growth
from ledgerlens.operators.lines import with_calendar
from ledgerlens.plans.ingest import FACT_RESTATEMENT_MERGE_SQL
from ledgerlens.sources.tables import SnapshotTable

MONTH_STATE = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("net_sum", S.MONEY_SUM),
    T.StructField("net_count", T.LongType()),
    T.StructField("profit_sum", S.MONEY_SUM),
    T.StructField("profit_count", T.LongType()),
])

# The current-row table keeps, beside each snapshot's current rows, the
# versions that snapshot's batch added and replaced, told apart by this column.
KIND = "row_kind"
ID_RANGE = "id_range"
CURRENT_LAYOUT = T.StructType(S.FACT_SALES.fields + [T.StructField(KIND, T.StringType()), T.StructField(ID_RANGE, T.LongType())])

#: Transactions whose ids differ only in so many low bits are kept together: about a million.
RANGE_BITS = 20
PLACES = T.StructType([T.StructField(ID_RANGE, T.LongType()), T.StructField("snapshot", T.LongType())])

ALERTS = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("net_revenue", S.MONEY_SUM),
    T.StructField("mom_growth_pct", T.DoubleType()),
])


def _month_deltas(changes: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Signed month contributions of changed rows: +1 for a new version, -1 for a replaced one."""
    dated = with_calendar(changes.where(in_calendar("date_key", calendar)))
    s = F.when(F.col(KIND) == "added", F.lit(1)).otherwise(F.lit(-1))
    return dated.select(
        "year_month", "year", "month", s.cast("bigint").alias("transactions"),
        (F.coalesce(F.col("net_revenue"), F.lit(0)) * s).cast(S.MONEY_SUM).alias("net_sum"),
        (F.col("net_revenue").isNotNull().cast("bigint") * s).alias("net_count"),
        (F.coalesce(F.col("gross_profit"), F.lit(0)) * s).cast(S.MONEY_SUM).alias("profit_sum"),
        (F.col("gross_profit").isNotNull().cast("bigint") * s).alias("profit_count"))


def monthly_view(state: DataFrame) -> DataFrame:
    """Month totals in the layout of the monthly extract."""
    return (state.select(
        "year_month", "year", "month", "transactions",
        F.when(F.col("net_count") > 0, F.col("net_sum")).cast(S.MONEY_SUM).alias("net_revenue"),
        F.when(F.col("profit_count") > 0, F.col("profit_sum")).cast(S.MONEY_SUM)
        .alias("gross_profit"))
        .orderBy("year_month"))


class FeedMerger:
    """The ``foreachBatch`` step: merge one batch into the current, monthly and alert tables.

    Each batch is one window over its rows and the previous current rows of the id ranges
    they fall into, partitioned by ``transaction_id`` and newest first. A single write
    of that window stores the new current rows and, beside them, the versions
    this batch added and the ones it replaced; the month totals are then
    updated from those few change rows alone.
    """

    def __init__(self, spark: SparkSession, out_dir: str, threshold_pct: float = 15,
                 calendar: ReportingCalendar = DEFAULT_CALENDAR, range_bits: int = RANGE_BITS):
        self.spark = spark
        self.calendar = calendar
        self.threshold_pct = threshold_pct
        self.range_bits = range_bits
        self.current = SnapshotTable(spark, f"{out_dir}/current", CURRENT_LAYOUT, (KIND, ID_RANGE))
        self.places = SnapshotTable(spark, f"{out_dir}/places", PLACES)
        self.monthly = SnapshotTable(spark, f"{out_dir}/monthly", MONTH_STATE)
        self.alerts = SnapshotTable(spark, f"{out_dir}/alerts", ALERTS)

    def _before(self, table: SnapshotTable, batch_id: int) -> DataFrame:
        v = table.latest_version(before=batch_id)
        return table.read(v) if v is not None else self.spark.createDataFrame([], table.schema)

    def _places(self, before: int | None = None) -> dict[int, int]:
        """Which snapshot holds the current rows of each id range: one entry for about a million ids."""
        v = self.places.latest_version(before)
        return {} if v is None else {r[ID_RANGE]: r["snapshot"] for r in self.places.read(v).collect()}

    def _rows_at(self, places: dict[int, int]) -> DataFrame:
        cols = S.FACT_SALES.fieldNames()
        if not places:
            return self.spark.createDataFrame([], S.FACT_SALES)
        paths = [self.current.partition_path(n, {KIND: "current", ID_RANGE: r}) for r, n in sorted(places.items())]
        return self.spark.read.schema(S.FACT_SALES).parquet(*paths).select(*cols)

    def current_rows(self, version: int | None = None) -> DataFrame:
        """One current row per transaction after batch ``version`` (default: the last)."""
        return self._rows_at(self._places(None if version is None else version + 1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cols = S.FACT_SALES.fieldNames()
        id_range = F.coalesce(F.shiftright("transaction_id", self.range_bits), F.lit(0))
        touched = {r[0] for r in batch.select(id_range).distinct().collect()}
        places = self._places(before=batch_id)
        prev = self._rows_at({r: n for r, n in places.items() if r in touched}).withColumn("_old", F.lit(True))
        both = prev.unionByName(batch.select(*cols).withColumn("_old", F.lit(False)))
        # Newest first; on equal loaded_at the stored row wins, as the rows are identical.
        newest = (Window.partitionBy("transaction_id")
                  .orderBy(F.col("loaded_at").desc(), F.col("_old").desc()))
        whole = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ranked = (both.withColumn("_pos", F.row_number().over(newest))
                  .withColumn("_top_is_new", ~F.first("_old").over(whole)))
        top = F.col("_pos") == 1
        kinds = F.filter(F.array(
            F.when(top, F.lit("current")),
            F.when(top & ~F.col("_old"), F.lit("added")),
            F.when(F.col("_old") & F.col("_top_is_new"), F.lit("replaced"))),
            lambda k: k.isNotNull())
        self.current.write(ranked.select(*cols, F.explode(kinds).alias(KIND), id_range.alias(ID_RANGE)), batch_id)
        self.places.write(self.spark.createDataFrame(sorted((places | dict.fromkeys(touched, batch_id)).items()), PLACES).coalesce(1), batch_id)
        changes = self.current.read(batch_id).where(F.col(KIND) != "current")
        keys = ["year_month", "year", "month"]
        months = (self._before(self.monthly, batch_id)
                  .unionByName(_month_deltas(changes, self.calendar))
                  .groupBy(*keys)
                  .agg(*[F.sum(c).cast(MONTH_STATE[c].dataType).alias(c)
                         for c in ("transactions", "net_sum", "net_count", "profit_sum",
                                   "profit_count")])
                  .where(F.col("transactions") != 0))
        # Every input of this batch is an older snapshot, so replaying the batch
        # after a stop rebuilds the same snapshots.
        self.monthly.write(months, batch_id)
        written = self.monthly.read(batch_id)
        self.alerts.write(flag_growth(monthly_view(written), self.threshold_pct), batch_id)


def run_feed(spark: SparkSession, feed_path: str, out_dir: str, threshold_pct: float = 15,
             max_files_per_trigger: int | None = None,
             calendar: ReportingCalendar = DEFAULT_CALENDAR) -> FeedMerger:
    """Consume every file of the feed available now, in micro-batches, and stop.

    ``feed_path`` is a folder or glob of Parquet files with the fact schema.
    Progress is kept in ``out_dir/_progress``; running again over the same
    folder resumes after the last finished batch.
    """
    merger = FeedMerger(spark, out_dir, threshold_pct, calendar)
    reader = spark.readStream.schema(S.FACT_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(feed_path).writeStream
             .foreachBatch(merger)
             .option("checkpointLocation", f"{out_dir}/_progress")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return merger


def stream_monthly_kpis(merger: FeedMerger) -> DataFrame:
    """Month totals after the last merged batch."""
    return monthly_view(merger.monthly.read())


def stream_growth_alerts(merger: FeedMerger) -> DataFrame:
    """The alert table after the last merged batch."""
    return merger.alerts.read().orderBy("year_month")


def stream_feed_dedup(merger: FeedMerger) -> DataFrame:
    """One current row per transaction after the last merged batch."""
    return merger.current_rows()


# DuckDB statements stating the tables once the whole feed has been consumed:
# the same as the batch reports over the whole table.
STREAM_MONTHLY_KPIS_SQL = EXTRACT_MONTHLY_SQL
STREAM_GROWTH_ALERTS_SQL = GROWTH_ANOMALIES_SQL
STREAM_FEED_DEDUP_SQL = FACT_RESTATEMENT_MERGE_SQL
