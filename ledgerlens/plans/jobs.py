"""Ready-to-run reporting jobs: each reads the star under a folder and returns a DataFrame.

Every job takes ``(spark, star_dir)``, scans the Parquet tables it needs with
their declared schemas and applies the library's operators with their default
parameters. Jobs that rank, number or reconcile rows, or that write tables, run
Spark work when they are called; the others return lazy DataFrames.

Jobs that keep tables take an ``out_dir``. Given the same one again, a stream
resumes, a merge upserts and the others replace what they wrote; without one
each call starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import approx as A
from ledgerlens.operators import audit, bridges, exceptions, forecast
from ledgerlens.operators import builders as B
from ledgerlens.operators import extracts as E
from ledgerlens.operators import kpi
from ledgerlens.operators import measures as M
from ledgerlens.operators import quality as Q
from ledgerlens.operators import reports as R
from ledgerlens.operators.lines import current_lines, dated_lines, real_dated_lines, with_calendar
from ledgerlens.plans import exports as X
from ledgerlens.plans import ingest as I
from ledgerlens.plans.report_pack import (EXTRACT_ORDER, ordered_extract,
                                          refresh_report_pack)
from ledgerlens.plans.pack_updates import update_report_pack
from ledgerlens.functions.dates import in_calendar
from ledgerlens.session import materialize, run_dir
from ledgerlens.sources.csvio import read_csv_extract, write_csv_extract
from ledgerlens.sources.star import check_columns, load_star, load_weights
from ledgerlens.sources.tables import SnapshotTable
from ledgerlens.streaming import feed
from ledgerlens.streaming.feed import run_feed


def monthly_revenue_margin(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly transactions, revenue, profit and margin percentage."""
    star = load_star(spark, star_dir)
    return kpi.monthly_revenue_margin(dated_lines(star.fact))


def period_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    """Month-over-month and year-over-year growth along the monthly series."""
    star = load_star(spark, star_dir)
    return kpi.period_growth(dated_lines(star.fact))


def ytd_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly revenue with the year-to-date running total."""
    star = load_star(spark, star_dir)
    return kpi.ytd_revenue(dated_lines(star.fact))


def rolling_average(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly revenue with its trailing three-row average."""
    star = load_star(spark, star_dir)
    return kpi.rolling_average(dated_lines(star.fact))


def region_yoy(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue by booked region, 2024 against 2025, worst growth first."""
    star = load_star(spark, star_dir)
    return kpi.region_yoy(real_dated_lines(star.fact), star.region)


def top_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime revenue."""
    star = load_star(spark, star_dir)
    return kpi.top_customers(current_lines(star.fact), star.customer, star.region)


def category_mix(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per product category: volume, revenue, margin and share of all revenue."""
    star = load_star(spark, star_dir)
    return kpi.category_mix(current_lines(star.fact), star.product)


def channel_mix(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each channel's share of its year's revenue."""
    star = load_star(spark, star_dir)
    return kpi.channel_mix(dated_lines(star.fact), star.channel)


def new_vs_repeat(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly revenue and customers split into new and repeat buyers."""
    star = load_star(spark, star_dir)
    return kpi.new_vs_repeat(dated_lines(star.fact))


def growth_anomalies(spark: SparkSession, star_dir: str) -> DataFrame:
    """Months whose revenue moved more than 15% on the previous month."""
    star = load_star(spark, star_dir)
    return kpi.growth_anomalies(dated_lines(star.fact))


def customer_retention_cohorts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Customers by first purchase month and their activity in each later month."""
    star = load_star(spark, star_dir)
    return kpi.customer_retention_cohorts(dated_lines(star.fact))


def product_margin_outliers(spark: SparkSession, star_dir: str) -> DataFrame:
    """Products sold at a loss or listed below cost."""
    star = load_star(spark, star_dir)
    return kpi.product_margin_outliers(current_lines(star.fact), star.product)


# Base extracts: each is written as a headed CSV in row order and read back typed.

def _extract_job(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = f"{run_dir(spark, name)}/csv"
    write_csv_extract(ordered_extract(df, name), path)
    return ordered_extract(read_csv_extract(spark, path, EXTRACT_ORDER[name][1]), name)


def extract_monthly(spark: SparkSession, star_dir: str) -> DataFrame:
    """Month-grain extract of transactions, revenue and profit, to the cent, as CSV."""
    star = load_star(spark, star_dir)
    return _extract_job(spark, "extract_monthly", E.extract_monthly(dated_lines(star.fact)))


def extract_regional(spark: SparkSession, star_dir: str) -> DataFrame:
    """Booked-region by month extract of revenue and profit, as CSV."""
    star = load_star(spark, star_dir)
    return _extract_job(spark, "extract_regional",
                        E.extract_regional(dated_lines(star.fact), star.region))


def extract_channel(spark: SparkSession, star_dir: str) -> DataFrame:
    """Channel by month extract of revenue, as CSV."""
    star = load_star(spark, star_dir)
    return _extract_job(spark, "extract_channel",
                        E.extract_channel(dated_lines(star.fact), star.channel))


def extract_category(spark: SparkSession, star_dir: str) -> DataFrame:
    """Category by month extract of revenue and profit, as CSV."""
    star = load_star(spark, star_dir)
    return _extract_job(spark, "extract_category",
                        E.extract_category(dated_lines(star.fact), star.product))


def extract_customer(spark: SparkSession, star_dir: str) -> DataFrame:
    """Customer lifetime totals with segment and home region, largest first, as CSV."""
    star = load_star(spark, star_dir)
    return _extract_job(spark, "extract_customer",
                        E.extract_customer(current_lines(star.fact), star.customer, star.region))


# Report tables built on the extracts.

def monthly_scorecard(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly scorecard with growth, rolling average and YTD as fractions."""
    star = load_star(spark, star_dir)
    return R.monthly_scorecard(E.extract_monthly(dated_lines(star.fact)))


def regional_scorecard(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per region 2024 and 2025 revenue, growth and share, with a total row."""
    star = load_star(spark, star_dir)
    return R.regional_scorecard(E.extract_regional(dated_lines(star.fact), star.region))


def channel_scorecard(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per channel 2024 and 2025 revenue, growth and yearly shares."""
    star = load_star(spark, star_dir)
    return R.channel_scorecard(E.extract_channel(dated_lines(star.fact), star.channel))


def category_scorecard(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per category revenue, profit, margin and share over all months."""
    star = load_star(spark, star_dir)
    return R.category_scorecard(E.extract_category(dated_lines(star.fact), star.product))


def customer_scorecard(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every customer ranked by lifetime revenue, with profit and margin."""
    star = load_star(spark, star_dir)
    return R.customer_scorecard(
        E.extract_customer(current_lines(star.fact), star.customer, star.region))


def latest_period_cards(spark: SparkSession, star_dir: str) -> DataFrame:
    """Headline row for the latest month, with the margin over all months."""
    star = load_star(spark, star_dir)
    return R.latest_period_cards(R.monthly_scorecard(E.extract_monthly(dated_lines(star.fact))))


def fiscal_year_cards(spark: SparkSession, star_dir: str) -> DataFrame:
    """Headline row for fiscal 2025 with the Online channel's share."""
    star = load_star(spark, star_dir)
    return R.fiscal_year_cards(dated_lines(star.fact), star.channel)


def growth_drivers(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each region's contribution to total growth from 2024 to 2025."""
    star = load_star(spark, star_dir)
    return R.growth_drivers(dated_lines(star.fact), star.region)


def seasonality_index(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each month's revenue and transactions over its year's average month."""
    star = load_star(spark, star_dir)
    return R.seasonality_index(E.extract_monthly(dated_lines(star.fact)))


def display_columns(spark: SparkSession, star_dir: str) -> DataFrame:
    """Presentation strings for the monthly scorecard."""
    star = load_star(spark, star_dir)
    return R.display_columns(R.monthly_scorecard(E.extract_monthly(dated_lines(star.fact))))


# Measures under slicers (no slicer set by default).

def measure_totals(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, profit and margin per booked region and year."""
    star = load_star(spark, star_dir)
    return M.measure_totals(dated_lines(star.fact), star.region, star.channel)


def measure_mom(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per region and month, previous calendar month revenue and growth."""
    star = load_star(spark, star_dir)
    return M.measure_mom(dated_lines(star.fact), star.region, star.channel)


def measure_yoy(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per region and month, same month last year and growth."""
    star = load_star(spark, star_dir)
    return M.measure_yoy(dated_lines(star.fact), star.region, star.channel)


def measure_ytd(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per region and month, revenue from 1 January through the month."""
    star = load_star(spark, star_dir)
    return M.measure_ytd(dated_lines(star.fact), star.region, star.channel)


def measure_rolling_daily_avg(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per month, mean daily revenue over the trailing three calendar months."""
    star = load_star(spark, star_dir)
    return M.measure_rolling_daily_avg(dated_lines(star.fact), star.region, star.channel)


def measure_customer_rank(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every customer name ranked by lifetime revenue."""
    star = load_star(spark, star_dir)
    return M.measure_customer_rank(with_calendar(current_lines(star.fact)), star.customer,
                                   star.region, star.channel)


def sliced_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, profit and margin by category and channel, as a dashboard visual needs."""
    star = load_star(spark, star_dir)
    dims = {"region": star.region, "channel": star.channel, "product": star.product,
            "customer": star.customer}
    return M.sliced_report(dated_lines(star.fact), dims, by=["year", "category", "channel_name"])


def dashboard_kpi_cards(spark: SparkSession, star_dir: str) -> DataFrame:
    """The five headline cards for fiscal 2025."""
    star = load_star(spark, star_dir)
    return M.dashboard_kpi_cards(dated_lines(star.fact), star.region, star.channel)


def region_channel_rollup(spark: SparkSession, star_dir: str) -> DataFrame:
    """Yearly totals by region and channel with subtotals."""
    star = load_star(spark, star_dir)
    return M.region_channel_rollup(dated_lines(star.fact), star.region, star.channel)


def slicer_measure_table(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every measure per month under every region and channel slicer setting."""
    star = load_star(spark, star_dir)
    return M.slicer_measure_table(dated_lines(star.fact), star.region, star.channel)


# Bridges.

def revenue_bridge(spark: SparkSession, star_dir: str) -> DataFrame:
    """Why each category's revenue changed from 2024 to 2025."""
    star = load_star(spark, star_dir)
    return bridges.revenue_bridge(dated_lines(star.fact), star.product)


def month_close_bridge(spark: SparkSession, star_dir: str) -> DataFrame:
    """From each month's revenue at its close to today's; the closed lines are written as a snapshot by month."""
    versions = materialize(bridges.versions_at_close(load_star(spark, star_dir).fact))
    (versions.where("is_closed").drop("is_closed", "is_current", "is_late").hint("rebalance", "year_month")
     .write.partitionBy("year_month").parquet(f"{run_dir(spark, 'month_close_bridge')}/closed_lines"))
    return bridges.month_close_bridge(versions)


def customer_revenue_movement(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each quarter's revenue change by new, returned, growing, shrinking and lost customers, per segment."""
    star = load_star(spark, star_dir)
    return bridges.customer_revenue_movement(dated_lines(star.fact), star.customer)


def revenue_forecast(spark: SparkSession, star_dir: str) -> DataFrame:
    """The next three months' revenue per region and channel, tested on the last three."""
    star = load_star(spark, star_dir)
    return forecast.revenue_forecast(dated_lines(star.fact), star.region, star.channel)


# Audits.

def channel_rule_coverage(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per channel, lines below, within and above its quantity and discount rules."""
    star = load_star(spark, star_dir)
    return Q.channel_rule_coverage(current_lines(star.fact), star.channel)


def key_audit(spark: SparkSession, star_dir: str) -> DataFrame:
    """Repeated keys and nulls in every star table."""
    return Q.key_audit(load_star(spark, star_dir).tables())


def orphan_audit(spark: SparkSession, star_dir: str) -> DataFrame:
    """Unmatched foreign keys for the six star relationships."""
    return Q.orphan_audit(load_star(spark, star_dir).tables(), spark)


def reconcile_totals(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each extract's totals against the totals of all current lines."""
    star = load_star(spark, star_dir)
    # Six totals read the current lines; merge the restatements once, with the columns they need.
    lines = materialize(with_calendar(current_lines(star.fact)).select(
        "transaction_id", "date_key", "product_id", "region_id", "channel_id", "customer_id",
        "net_revenue", "gross_profit", "sale_date", "year", "month", "year_month"))
    dated = lines.where(in_calendar("date_key"))
    extracts = {
        "extract_monthly": E.extract_monthly(dated),
        "extract_regional": E.extract_regional(dated, star.region),
        "extract_channel": E.extract_channel(dated, star.channel),
        "extract_category": E.extract_category(dated, star.product),
        "extract_customer": E.extract_customer(lines, star.customer, star.region),
    }
    return Q.reconcile_totals(lines, extracts)


def money_arithmetic_audit(spark: SparkSession, star_dir: str) -> DataFrame:
    """Current lines whose money columns disagree with their own arithmetic."""
    return Q.money_arithmetic_audit(current_lines(load_star(spark, star_dir).fact))


def home_region_mismatch(spark: SparkSession, star_dir: str) -> DataFrame:
    """Sales booked outside the customer's home region."""
    star = load_star(spark, star_dir)
    return Q.home_region_mismatch(current_lines(star.fact), star.customer)


def late_arrival_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per sale month, lines and revenue that arrived after the books closed."""
    return Q.late_arrival_report(dated_lines(load_star(spark, star_dir).fact))


def approx_monthly_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return A.approx_monthly_customers(dated_lines(load_star(spark, star_dir).fact))


def approx_line_value_quantiles(spark: SparkSession, star_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category."""
    star = load_star(spark, star_dir)
    return A.approx_line_value_quantiles(current_lines(star.fact), star.product)


def active_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    """Estimated customers per month and trailing year under every slicer setting; the sketches behind them are written."""
    star = load_star(spark, star_dir)
    path = f"{run_dir(spark, 'active_customers')}/customer_sketches"
    A.customer_sketches(dated_lines(star.fact), star.region, star.channel).write.parquet(path)
    return A.active_customers(spark.read.parquet(path))


# Exceptions and samples.

def hidden_declines(spark: SparkSession, star_dir: str) -> DataFrame:
    """The broadest groups of region, channel, category and segment whose revenue fell sharply from 2024 to 2025."""
    star = load_star(spark, star_dir)
    return exceptions.hidden_declines(exceptions.attributed_revenue(
        dated_lines(star.fact), star.customer, star.product, star.region, star.channel))


def regional_anomalies(spark: SparkSession, star_dir: str) -> DataFrame:
    """Weeks in which a region's revenue departed from its recent level by far more than the season explains."""
    star = load_star(spark, star_dir)
    return exceptions.regional_anomalies(dated_lines(star.fact), star.region)


def audit_sample(spark: SparkSession, star_dir: str) -> DataFrame:
    """Sixty lines per month, drawn by revenue without replacement."""
    return audit.audit_sample(dated_lines(load_star(spark, star_dir).fact))


# Table builders over the star's own keys and weights.

def _current_ids(fact: DataFrame) -> DataFrame:
    return fact.select("transaction_id").distinct()


def calendar_dimension(spark: SparkSession, star_dir: str) -> DataFrame:
    """The date dimension from the first to the last real sale date of the current lines."""
    span = (real_dated_lines(load_star(spark, star_dir).fact)
            .agg(F.min("sale_date").alias("start"), F.max("sale_date").alias("end"))
            .where(F.col("start").isNotNull()))
    return B.calendar_between(span)


def customer_dimension(spark: SparkSession, star_dir: str) -> DataFrame:
    """Sixty numbered stand-in customers spread over the regions."""
    return B.customer_dimension(spark, load_star(spark, star_dir).region, 60)


def weight_buckets(spark: SparkSession, star_dir: str) -> DataFrame:
    """Cumulative sampling ranges for every weight set."""
    return B.weight_buckets(load_weights(spark, star_dir))


def keyed_draws(spark: SparkSession, star_dir: str) -> DataFrame:
    """Eight reproducible draws per transaction."""
    return B.keyed_draws(_current_ids(load_star(spark, star_dir).fact))


def weighted_assign(spark: SparkSession, star_dir: str) -> DataFrame:
    """A product drawn by weight for every transaction."""
    star = load_star(spark, star_dir)
    buckets = (B.weight_buckets(load_weights(spark, star_dir))
               .where(F.col("weight_set") == "product")
               .select("lower_bound", "upper_bound", "product_id"))
    draws = B.keyed_draws(_current_ids(star.fact), names=["product"])
    return B.weighted_assign(draws, buckets, "draw_product", ["product_id"]).select(
        "transaction_id", "product_id")


def weighted_assign_grouped(spark: SparkSession, star_dir: str) -> DataFrame:
    """A region drawn by the weights of each transaction's sale year."""
    star = load_star(spark, star_dir)
    buckets = (B.weight_buckets(load_weights(spark, star_dir))
               .where(F.col("weight_set") == "region")
               .select("year", "lower_bound", "upper_bound", "region_id"))
    rows = B.keyed_draws(dated_lines(star.fact).select("transaction_id", "year"), names=["region"])
    return B.weighted_assign(rows, buckets, "draw_region", ["region_id"], on=["year"]).select(
        "transaction_id", "year", "region_id")


def pick_group_member(spark: SparkSession, star_dir: str) -> DataFrame:
    """A customer drawn uniformly from each transaction's booked region."""
    star = load_star(spark, star_dir)
    rows = B.keyed_draws(current_lines(star.fact).select("transaction_id", "region_id"),
                         names=["cust"])
    return B.pick_group_member(rows, star.customer, "region_id", "customer_id",
                               "draw_cust").select("transaction_id", "region_id", "customer_id")


def channel_terms(spark: SparkSession, star_dir: str) -> DataFrame:
    """Quantity and discount rate from each transaction's channel rule."""
    star = load_star(spark, star_dir)
    rows = B.keyed_draws(current_lines(star.fact).select("transaction_id", "channel_id"),
                         names=["qty", "disc"])
    return B.channel_terms(spark, rows, star.channel).select(
        "transaction_id", "channel_name", "quantity", "discount_rate")


def line_economics(spark: SparkSession, star_dir: str) -> DataFrame:
    """Lines priced from list prices and channel terms, to the cent."""
    star = load_star(spark, star_dir)
    rows = B.keyed_draws(current_lines(star.fact).select("transaction_id", "product_id",
                                                         "channel_id"), names=["qty", "disc"])
    terms = (B.channel_terms(spark, rows, star.channel)
             .where(F.col("quantity").isNotNull() & F.col("discount_rate").isNotNull()))
    return B.line_economics(terms, star.product).select(
        "transaction_id", "product_id", "quantity", "unit_price", "unit_cost", "gross_revenue",
        "discount_amt", "net_revenue", "total_cost", "gross_profit")


def synthetic_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    """A stand-in fact table with fifty priced lines per customer on average."""
    star = load_star(spark, star_dir)
    return B.synthetic_sales(spark, 50 * star.customer.count(), load_weights(spark, star_dir),
                             star.product, star.customer, star.channel)


# Loading, merging and writing.

def conform_fact(spark: SparkSession, star_dir: str) -> DataFrame:
    """Raw fact rows in the declared schema with defaults applied."""
    check_columns(spark, star_dir)
    return I.conform_fact(load_star(spark, star_dir).fact)


def fact_restatement_merge(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed upserted into a table of one current row per transaction."""
    table = SnapshotTable(spark, out_dir or run_dir(spark, "fact_restatement_merge"), S.FACT_SALES)
    latest = table.latest_version()
    I.apply_feed_batch(table, load_star(spark, star_dir).fact, 0 if latest is None else latest + 1)
    return table.read()


def star_ingest(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """A clean star with current lines, quarantine and a month-partitioned fact."""
    return I.star_ingest(spark, star_dir, out_dir or run_dir(spark, "star_ingest"))


def clean_year_report(spark: SparkSession, star_dir: str, out_dir: str | None = None, year: int = 2025) -> DataFrame:
    """One year's sales by month, region, channel and category, read from that year's months of the clean star."""
    out_dir = out_dir or run_dir(spark, "clean_year_report")
    I.star_ingest(spark, star_dir, out_dir)
    star = I.load_clean_star(spark, out_dir, f"{year}-01", f"{year}-12")
    dims = {"region": star.region, "channel": star.channel, "product": star.product}
    return M.sliced_report(star.fact, dims, by=["year_month", "region_name", "channel_name", "category"],
                           measures=["transactions", "total_units", "total_revenue", "total_gross_profit", "gross_margin"])


def star_diff(spark: SparkSession, star_dir: str, out_dir: str | None = None, as_of: str = "2026-01-06 00:00:00") -> DataFrame:
    """Transactions of the clean star that changed since ``as_of``; both states are written."""
    out_dir = out_dir or run_dir(spark, "star_diff")
    I.star_ingest(spark, star_dir, f"{out_dir}/old", loaded_before=as_of)
    I.star_ingest(spark, star_dir, f"{out_dir}/new")
    return I.star_diff(spark, f"{out_dir}/old", f"{out_dir}/new")


def report_pack_refresh(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole monthly reporting pack, written; returns the manifest."""
    return refresh_report_pack(spark, star_dir, out_dir or run_dir(spark, "report_pack"))


def incremental_pack_refresh(spark: SparkSession, star_dir: str, out_dir: str | None = None,
                             since: str = "2026-01-06 00:00:00") -> DataFrame:
    """The months of the stored pack that rows loaded from ``since`` on changed, before and after."""
    out_dir = out_dir or run_dir(spark, "incremental_pack_refresh")
    update_report_pack(spark, star_dir, out_dir, until=since)
    return update_report_pack(spark, star_dir, out_dir)


def dimension_csv_dump(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four dimensions as ordered CSV files; returns rows written per table."""
    return X.dimension_csv_dump(spark, star_dir, out_dir or run_dir(spark, "dimension_csv_dump"))


def csv_extract_roundtrip(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly extract written as CSV and read back typed."""
    return X.csv_extract_roundtrip(spark, star_dir, out_dir or run_dir(spark, "csv_extract_roundtrip"))


# Streaming: the feed file(s) of the folder consumed as a stream.

def _feed(spark: SparkSession, star_dir: str, name: str, out_dir: str | None):
    return run_feed(spark, f"{star_dir.rstrip('/')}/fact_sales*.parquet", out_dir or run_dir(spark, name))


def stream_monthly_kpis(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month totals kept current from the streamed feed."""
    return feed.stream_monthly_kpis(_feed(spark, star_dir, "stream_monthly_kpis", out_dir))


def stream_growth_alerts(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month-over-month growth alerts kept current from the streamed feed."""
    return feed.stream_growth_alerts(_feed(spark, star_dir, "stream_growth_alerts", out_dir))


def stream_feed_dedup(spark: SparkSession, star_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per transaction, kept current from the streamed feed."""
    return feed.stream_feed_dedup(_feed(spark, star_dir, "stream_feed_dedup", out_dir))
