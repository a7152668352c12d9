"""Hand-computed results on a six-line star: gaps in the month series, ties, a
zero-revenue month, a leap day and a sale outside the customer's home region."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.functions.dates import ReportingCalendar
from ledgerlens.operators import kpi, measures, reports
from ledgerlens.operators.extracts import extract_channel, extract_monthly, extract_regional
from ledgerlens.operators.lines import dated_lines
from ledgerlens.schema import DIM_CHANNEL, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, FACT_SALES

CAL = ReportingCalendar(dt.date(2023, 1, 1), dt.date(2025, 12, 31))

# (id, date_key, customer, region, channel, product, net, profit)
TINY = [
    (1, 20231105, 1, 1, 1, 1, "100.00", "40.00"),
    (2, 20231120, 2, 2, 2, 2, "100.00", "10.00"),
    (3, 20231210, 1, 1, 1, 1, "230.00", "92.00"),
    (4, 20240229, 3, 3, 1, 1, "330.00", "99.00"),
    (5, 20240315, 2, 2, 2, 2, "0.00", "-20.00"),
    (6, 20241101, 2, 2, 2, 2, "250.50", "50.10"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    loaded = dt.datetime(2024, 12, 1)
    fact = spark.createDataFrame(
        [(i, d, 1, r, h, c, 1, D(n), D("0.00"), D(n), D("0.00"), D(n), D("0.00"), D(p), loaded)
         for i, d, c, r, h, prod, n, p in TINY], FACT_SALES)
    customer = spark.createDataFrame([(1, "c1", "SMB", 1), (2, "c2", "SMB", 2), (3, "c3", "SMB", 1)],
                                     DIM_CUSTOMER)
    region = spark.createDataFrame([(1, "North", "N"), (2, "South", "S"), (3, "West", "W")],
                                   DIM_REGION)
    channel = spark.createDataFrame([(1, "Online"), (2, "Retail")], DIM_CHANNEL)
    product = spark.createDataFrame([(1, "p", "A", D("1.00"), D("2.00"))], DIM_PRODUCT)
    lines = dated_lines(fact, CAL)
    return {"fact": fact, "lines": lines, "customer": customer, "region": region,
            "channel": channel, "product": product}


def test_monthly_margin_and_growth(tiny):
    k1 = [tuple(r) for r in kpi.monthly_revenue_margin(tiny["lines"]).collect()]
    assert [(r[0], int(r[2]), r[4]) for r in k1] == [
        ("2023-11", 200, 25.0), ("2023-12", 230, 40.0), ("2024-02", 330, 30.0),
        ("2024-03", 0, None), ("2024-11", 251, 20.0)]
    k2 = kpi.period_growth(tiny["lines"]).collect()
    assert [r["mom_growth_pct"] for r in k2] == [None, 15.0, 43.5, -100.0, None]
    assert all(r["yoy_growth_pct"] is None for r in k2)


def test_ytd_and_rolling(tiny):
    assert [int(r["ytd_revenue"]) for r in kpi.ytd_revenue(tiny["lines"]).collect()] == [
        200, 430, 330, 330, 581]
    assert [int(r["rolling_3mo_avg"]) for r in kpi.rolling_average(tiny["lines"]).collect()] == [
        200, 215, 253, 187, 194]


def test_anomalies_strictly_above_threshold(tiny):
    flagged = [r["year_month"] for r in kpi.growth_anomalies(tiny["lines"]).collect()]
    assert flagged == ["2024-02", "2024-03"]


def test_region_yoy_keeps_missing_years_null(tiny):
    rows = {r["region_name"]: r for r in
            kpi.region_yoy(tiny["lines"], tiny["region"], 2023, 2024).collect()}
    assert rows["North"]["fy2024_revenue"] is None and rows["North"]["yoy_growth_pct"] is None
    assert rows["West"]["fy2023_revenue"] is None
    assert rows["South"]["yoy_growth_pct"] == 150.5


def test_regional_scorecard_counts_missing_year_as_zero(tiny):
    regional = extract_regional(tiny["lines"], tiny["region"])
    rows = {r["region_name"]: r for r in reports.regional_scorecard(regional, 2023, 2024).collect()}
    assert rows["North"]["growth"] == -1.0
    assert rows["West"]["growth"] is None
    assert rows["Total"]["is_total"] and rows["Total"]["share"] is None


def test_top_customers_ties(tiny):
    lines = tiny["lines"]
    two = kpi.top_customers(lines, tiny["customer"], tiny["region"], n=2).collect()
    assert [(r["customer_name"], r["revenue_rank"]) for r in two] == [("c2", 1), ("c1", 2)]
    tied = kpi.top_customers(lines, tiny["customer"], tiny["region"], n=2, with_ties=True).collect()
    assert [(r["customer_name"], r["revenue_rank"]) for r in tied] == [
        ("c2", 1), ("c1", 2), ("c3", 2)]
    # c3 bought in West but lives in North: labelled with the home region.
    assert tied[2]["region_name"] == "North"


def test_customer_scorecard_ranks_every_customer(tiny):
    from ledgerlens.operators.extracts import extract_customer
    sc = reports.customer_scorecard(extract_customer(tiny["lines"], tiny["customer"], tiny["region"]))
    assert [(r["customer_name"], r["revenue_rank"]) for r in sc.collect()] == [
        ("c2", 1), ("c1", 2), ("c3", 2)]


def test_new_vs_repeat(tiny):
    rows = [(r["year_month"], r["customer_type"], r["distinct_customers"])
            for r in kpi.new_vs_repeat(tiny["lines"]).collect()]
    assert rows == [("2023-11", "New", 2), ("2023-12", "Repeat", 1), ("2024-02", "New", 1),
                    ("2024-03", "Repeat", 1), ("2024-11", "Repeat", 1)]


def test_calendar_measures_use_calendar_months(tiny):
    lines, region, channel = tiny["lines"], tiny["region"], tiny["channel"]
    mom = {(r["region_name"], r["year_month"]): r for r in
           measures.measure_mom(lines, region, channel).collect()}
    assert mom[("North", "2023-12")]["prior_month_revenue"] == D("100.00")
    assert mom[("South", "2024-03")]["prior_month_revenue"] is None
    assert mom[("South", "2024-03")]["mom_growth"] == 0.0
    yoy = {(r["region_name"], r["year_month"]): r for r in
           measures.measure_yoy(lines, region, channel).collect()}
    assert yoy[("South", "2024-11")]["prior_year_revenue"] == D("100.00")
    # A year slicer keeps the prior year visible to the measure.
    sliced = measures.measure_yoy(lines, region, channel, measures.Slicers(years=[2024])).collect()
    assert {r["year_month"] for r in sliced} == {"2024-02", "2024-03", "2024-11"}
    assert [r["prior_year_revenue"] for r in sliced if r["year_month"] == "2024-11"] == [D("100.00")]


def test_rolling_daily_average(tiny):
    got = [round(r["rolling_daily_avg"], 2)
           for r in measures.measure_rolling_daily_avg(tiny["lines"]).collect()]
    assert got == [100.0, 143.33, 280.0, 165.0, 250.5]


def test_customer_rank_with_name_filter(tiny):
    got = measures.measure_customer_rank(tiny["lines"], tiny["customer"], tiny["region"],
                                         tiny["channel"], measures.Slicers(names=["c3"])).collect()
    assert [(r["customer_name"], r["revenue_rank"]) for r in got] == [("c3", 2)]


def test_scorecards_add_up(tiny):
    monthly = extract_monthly(tiny["lines"])
    sc = reports.monthly_scorecard(monthly).collect()
    assert sc[-1]["ytd_revenue"] == D("580.50")
    shares = [r["year_share"] for r in
              reports.channel_scorecard(extract_channel(tiny["lines"], tiny["channel"]),
                                        2023, 2024).collect()]
    assert abs(sum(shares) - 1.0) < 1e-12
    idx = reports.seasonality_index(monthly).collect()
    in_2023 = [r["revenue_index"] for r in idx if r["year"] == 2023]
    assert abs(sum(in_2023) / len(in_2023) - 1.0) < 1e-12


def test_display_strings(spark):
    rows = [("2024-01", 1234, D("1234567.49"), D("-1234.50"), D("0.49")),
            ("2024-02", 5, D("0.00"), D("0.00"), None)]
    df = spark.createDataFrame(rows, "year_month string, transactions bigint, "
                               "net_revenue decimal(28,2), gross_profit decimal(28,2), x decimal(28,2)")
    out = reports.display_columns(df).collect()
    assert out[0]["revenue_text"] == "$1,234,567"
    assert out[0]["gross_profit_text"] == "($1,235)"
    assert out[0]["margin_text"] == "-0.1%"
    assert out[0]["transactions_text"] == "1,234"
    assert out[0]["revenue_millions_text"] == "$1.23M"
    assert out[1]["revenue_text"] == "-" and out[1]["margin_text"] is None


def test_empty_fact_keeps_schema(spark, tiny):
    empty = dated_lines(tiny["fact"].limit(0), CAL)
    df = kpi.monthly_revenue_margin(empty)
    assert df.count() == 0
    assert df.columns == ["year_month", "transactions", "net_revenue", "gross_profit",
                          "gross_margin_pct"]


def test_sliced_report_slicers_and_top(tiny):
    dims = {"region": tiny["region"], "channel": tiny["channel"], "product": tiny["product"],
            "customer": tiny["customer"]}
    out = measures.sliced_report(tiny["lines"], dims, by=["region_name"],
                                 measures=("total_revenue", "transactions", "revenue_rank"),
                                 slicers=measures.Slicers(channels=["Retail", "Online"]), top=2)
    rows = [(r["region_name"], r["total_revenue"], r["transactions"], r["revenue_rank"])
            for r in out.collect()]
    assert rows == [("South", D("350.50"), 3, 1), ("North", D("330.00"), 2, 2)]
    by_year = measures.sliced_report(tiny["lines"], dims, by=["year"],
                                     slicers=measures.Slicers(years=[2024])).collect()
    assert [(r["year"], r["total_revenue"]) for r in by_year] == [(2024, D("580.50"))]


def test_growth_drivers_by_any_dimension(tiny):
    by_channel = {r["channel_name"]: r for r in reports.growth_drivers(
        tiny["lines"], tiny["channel"], 2023, 2024, by="channel_name", key="channel_id").collect()}
    # Online: 330 in 2023 -> 330 in 2024; Retail: 100 -> 250.50.
    assert by_channel["Online"]["change"] == D("0.00")
    assert by_channel["Retail"]["change"] == D("150.50")
    assert by_channel["Retail"]["contribution"] == 150.5 / 430
    assert not by_channel["Retail"]["against_total"]
