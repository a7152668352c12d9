"""Laws the reports must satisfy on real star tables, whatever the data."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import builders as B
from ledgerlens.operators import extracts as E
from ledgerlens.operators import kpi, measures, reports
from ledgerlens.operators.lines import current_lines, dated_lines
from ledgerlens.sources.star import load_star, load_weights

from helpers import rows_of, same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star_dir(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_shares_add_up_to_one(spark, star_dir):
    star = load_star(spark, star_dir)
    lines = dated_lines(star.fact)
    cat = reports.category_scorecard(E.extract_category(lines, star.product)).collect()
    assert abs(sum(r["share"] for r in cat) - 1.0) < 1e-9
    ch = reports.channel_scorecard(E.extract_channel(lines, star.channel)).collect()
    assert abs(sum(r["year_share"] for r in ch) - 1.0) < 1e-9
    mix = kpi.channel_mix(lines, star.channel).collect()
    for year in {r["year"] for r in mix}:
        assert abs(sum(r["pct_of_year_revenue"] for r in mix if r["year"] == year) - 100) < 0.5


def test_last_ytd_is_the_year_total(spark, star_dir):
    star = load_star(spark, star_dir)
    lines = dated_lines(star.fact)
    sc = reports.monthly_scorecard(E.extract_monthly(lines)).collect()
    totals = {}
    for r in sc:
        totals[r["year_month"][:4]] = totals.get(r["year_month"][:4], D(0)) + (r["net_revenue"] or 0)
    last = {}
    for r in sc:
        last[r["year_month"][:4]] = r["ytd_revenue"]
    assert last == totals


def test_new_plus_repeat_is_the_month(spark, star_dir):
    star = load_star(spark, star_dir)
    lines = dated_lines(star.fact)
    split = {}
    for r in kpi.new_vs_repeat(lines).collect():
        split.setdefault(r["year_month"], []).append(r)
    month = {r["year_month"]: r for r in kpi.monthly_revenue_margin(lines).collect()}
    assert set(split) == set(month)
    customers = lines.select("customer_id").distinct().count()
    assert sum(r["distinct_customers"] for rs in split.values() for r in rs
               if r["customer_type"] == "New") == customers
    for ym, rs in split.items():
        # Both sides are rounded to whole units, so they may differ by one.
        assert abs(sum(r["net_revenue"] or 0 for r in rs) - (month[ym]["net_revenue"] or 0)) <= 1


def test_buckets_tile_each_sequence(spark, star_dir):
    buckets = B.weight_buckets(load_weights(spark, star_dir)).collect()
    seqs = {}
    for r in buckets:
        key = (r["weight_set"], r["year"] if r["weight_set"] in ("region", "channel") else None)
        seqs.setdefault(key, []).append((r["lower_bound"], r["upper_bound"], r["weight"]))
    for ranges in seqs.values():
        ranges.sort()
        edge = 0
        for lo, hi, w in ranges:
            assert lo == edge and hi - lo == w
            edge = hi
        assert edge == sum(w for _, _, w in ranges)


def test_subtotals_equal_their_rows(spark, star_dir):
    star = load_star(spark, star_dir)
    rows = measures.region_channel_rollup(dated_lines(star.fact), star.region, star.channel).collect()
    for year in {r["year"] for r in rows}:
        detail = [r for r in rows if r["year"] == year and r["level"] == 0]
        total = [r for r in rows if r["year"] == year and r["level"] == 2][0]
        assert sum(r["transactions"] for r in detail) == total["transactions"]


def test_results_ignore_partitioning(spark, star_dir):
    star = load_star(spark, star_dir)
    spread = star.fact.repartition(7, "customer_id")
    single = star.fact.coalesce(1)
    for build in (lambda f: E.extract_monthly(dated_lines(f)),
                  lambda f: reports.customer_scorecard(E.extract_customer(current_lines(f),
                                                                          star.customer,
                                                                          star.region)),
                  lambda f: kpi.new_vs_repeat(dated_lines(f))):
        assert same_rows(rows_of(build(spread)), rows_of(build(single)))
