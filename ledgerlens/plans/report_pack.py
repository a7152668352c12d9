"""The monthly reporting pack: every extract, KPI and report table, written in one refresh.

Restatements are merged once, and the current lines are summed to two small
tables, sales by month and member and purchases by month and customer. Every
output is built from those, so no report reads the feed. Outputs are
written with overwrite, so a rerun after a stop leaves no partial or doubled
output, and the manifest is written last.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions.dates import DEFAULT_CALENDAR, ReportingCalendar
from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.operators import extracts as E
from ledgerlens.operators import kpi as K
from ledgerlens.operators import reports as R
from ledgerlens.operators.lines import current_lines
from ledgerlens.operators.totals import CUSTOMER_KEYS, SALES_KEYS, add_up, as_lines, signed_lines
from ledgerlens.session import materialize
from ledgerlens.sources.csvio import read_csv_extract, write_csv_extract
from ledgerlens.sources.star import Star, load_star

# Extract name -> (row order, declared CSV schema). A leading "-" sorts that
# column descending with nulls last. All but the customer extract are bounded
# by months times dimension members.
EXTRACT_ORDER = {
    "extract_monthly": (("year_month",), S.EXTRACT_MONTHLY),
    "extract_regional": (("region_name", "year_month"), S.EXTRACT_REGIONAL),
    "extract_channel": (("year_month", "channel_name"), S.EXTRACT_CHANNEL),
    "extract_category": (("year_month", "category"), S.EXTRACT_CATEGORY),
    "extract_customer": (("-total_revenue", "customer_id"), S.EXTRACT_CUSTOMER),
}
BOUNDED_EXTRACTS = ("extract_monthly", "extract_regional", "extract_channel", "extract_category")


def extract_order(name: str) -> list:
    """The sort columns of an extract."""
    return [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c)
            for c in EXTRACT_ORDER[name][0]]


def ordered_extract(df: DataFrame, name: str) -> DataFrame:
    """Put an extract's rows in its order, in one partition when its size is bounded."""
    order = extract_order(name)
    return sort_bounded(df, *order) if name in BOUNDED_EXTRACTS else df.orderBy(*order)


MANIFEST = T.StructType([T.StructField("report", T.StringType()),
                         T.StructField("row_count", T.LongType())])


def _run_all(jobs: dict[str, Callable[[], DataFrame]], parallelism: int) -> dict[str, DataFrame]:
    """Run independent write jobs from several threads, so Spark schedules them side by side."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


#: Builds a table when it is called. Some reports run Spark work then, so they are built side by side too.
Builder = Callable[[], DataFrame]


def bounded_extracts(sales: DataFrame, star: Star) -> dict[str, Builder]:
    """The extracts by month, region, channel and category, from sales totals in the layout of lines."""
    dated = sales.where("in_calendar")
    return {"extract_monthly": lambda: E.extract_monthly(dated),
            "extract_regional": lambda: E.extract_regional(dated, star.region),
            "extract_channel": lambda: E.extract_channel(dated, star.channel),
            "extract_category": lambda: E.extract_category(dated, star.product)}


def pack_reports(sales: DataFrame, customers: DataFrame, extracts: dict[str, DataFrame], star: Star,
                 base_year: int, year: int, as_of: str | None) -> dict[str, Builder]:
    """The reports of the pack, from totals in the layout of lines and from the written extracts."""
    dated, monthly = sales.where("in_calendar"), extracts["extract_monthly"]
    return {
        "monthly_scorecard": lambda: R.monthly_scorecard(monthly),
        "monthly_revenue_margin": lambda: K.monthly_revenue_margin(monthly),
        "period_growth": lambda: K.period_growth(monthly),
        "ytd_revenue": lambda: K.ytd_revenue(monthly),
        "rolling_average": lambda: K.rolling_average(monthly),
        "region_yoy": lambda: K.region_yoy(sales, star.region, base_year, year),
        "top_customers": lambda: K.top_customers(customers, star.customer, star.region),
        "category_mix": lambda: K.category_mix(sales, star.product),
        "channel_mix": lambda: K.channel_mix(dated, star.channel),
        "new_vs_repeat": lambda: K.new_vs_repeat(customers.where("in_calendar")),
        "growth_anomalies": lambda: K.growth_anomalies(monthly),
        "regional_scorecard": lambda: R.regional_scorecard(extracts["extract_regional"], base_year, year),
        "channel_scorecard": lambda: R.channel_scorecard(extracts["extract_channel"], base_year, year),
        "category_scorecard": lambda: R.category_scorecard(extracts["extract_category"]),
        "customer_scorecard": lambda: R.customer_scorecard(extracts["extract_customer"]),
        "latest_period_cards": lambda: R.latest_period_cards(R.monthly_scorecard(monthly), as_of),
        "fiscal_year_cards": lambda: R.fiscal_year_cards(dated, star.channel, year),
        "growth_drivers": lambda: R.growth_drivers(dated, star.region, base_year, year),
        "seasonality_index": lambda: R.seasonality_index(monthly),
    }


def write_manifest(outputs: dict[str, DataFrame], path: str) -> DataFrame:
    """Count the rows of written outputs and write the counts."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
              for name, df in outputs.items()]
    reduce(DataFrame.unionByName, counts).write.mode("overwrite").parquet(path)
    return next(iter(outputs.values())).sparkSession.read.schema(MANIFEST).parquet(path)


def refresh_report_pack(spark: SparkSession, star_dir: str, out_dir: str,
                        base_year: int = 2024, year: int = 2025, as_of: str | None = None,
                        calendar: ReportingCalendar = DEFAULT_CALENDAR,
                        parallelism: int = 8) -> DataFrame:
    """Recompute and write the whole reporting pack under ``out_dir``.

    Each output is a Parquet table at ``out_dir/<name>``; the five extracts are
    also written as CSV under ``out_dir/csv/<name>``. Returns the manifest
    (``report``, ``row_count``), emptied first and written last at ``out_dir/_manifest``.
    Independent outputs are written by up to ``parallelism`` concurrent Spark
    jobs; each is small next to the feed.
    """
    star = load_star(spark, star_dir)
    # an earlier manifest must not vouch for a refresh that stops halfway
    spark.createDataFrame([], MANIFEST).write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    lines = materialize(signed_lines(current_lines(star.fact), calendar=calendar))

    def write(name: str, build: Builder) -> DataFrame:
        build().write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    def extract(name: str, build: Builder) -> DataFrame:
        written = write(name, build)
        write_csv_extract(ordered_extract(written, name), f"{out_dir}/csv/{name}")
        return written

    totals = _run_all({
        "_sales_totals": lambda: as_lines(write("_sales_totals", lambda: add_up(lines, SALES_KEYS)), SALES_KEYS),
        "_customer_totals": lambda: as_lines(write("_customer_totals", lambda: add_up(lines, CUSTOMER_KEYS)), CUSTOMER_KEYS),
    }, parallelism)
    sales, customers = totals.values()
    extracts = bounded_extracts(sales, star) | {"extract_customer": lambda: E.extract_customer(customers, star.customer, star.region)}
    built = _run_all({name: partial(extract, name, build) for name, build in extracts.items()}, parallelism)
    reports = pack_reports(sales, customers, built, star, base_year, year, as_of)
    built |= _run_all({name: partial(write, name, build) for name, build in reports.items()}, parallelism)
    return write_manifest(built, f"{out_dir}/_manifest")


def read_extract_csv(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one extract of a written pack back from its CSV, typed and checked."""
    return ordered_extract(read_csv_extract(spark, f"{out_dir}/csv/{name}",
                                            EXTRACT_ORDER[name][1]), name)
