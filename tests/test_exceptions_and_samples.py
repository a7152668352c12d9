"""Exception lists, audit samples, customer sketches and table differences: laws and brute force beyond the SQL checks."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import approx, audit, exceptions, kpi, measures
from ledgerlens.operators.differences import changed_rows
from ledgerlens.operators.lines import dated_lines, real_dated_lines
from ledgerlens.session import materialize
from ledgerlens.sources.star import load_star

from helpers import rows_of, same_rows


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return load_star(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def lines(star):
    return materialize(dated_lines(star.fact))


def test_customer_counts_for_any_choice_are_close(star, lines):
    exact = defaultdict(set)
    regions = {r.region_id: r.region_name for r in star.region.collect()}
    channels = {r.channel_id: r.channel_name for r in star.channel.collect()}
    for r in lines.select("region_id", "channel_id", "year", "month", "customer_id").distinct().collect():
        month = r.year * 12 + r.month - 1
        for g, h in product({None, regions.get(r.region_id)}, {None, channels.get(r.channel_id)}):
            exact[g, h, month].add(r.customer_id)
    sketches = materialize(approx.customer_sketches(lines, star.region, star.channel))
    got = {(r.region_name, r.channel_name, int(r.year_month[:4]) * 12 + int(r.year_month[5:]) - 1): r for r in approx.active_customers(sketches).collect()}
    assert set(got) == set(exact)
    for (g, h, month), row in got.items():
        year = set().union(*(exact.get((g, h, m), ()) for m in range(month - 11, month + 1)))
        assert abs(row.month_customers - len(exact[g, h, month])) <= 0.05 * len(exact[g, h, month])
        assert abs(row.year_customers - len(year)) <= 0.05 * len(year)
    some = sketches.where(F.col("year_month").isin("2024-03", "2025-07") & F.col("channel_name").isin("Online", "Retail"))
    want = lines.where(F.col("year_month").isin("2024-03", "2025-07") & F.col("channel_id").isin(1, 2)).select("customer_id").distinct().count()
    assert abs(some.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] - want) <= 0.05 * want


def test_larger_audit_samples_only_add_lines(lines):
    small, large = ({(r.transaction_id, r.draw_order) for r in audit.audit_sample(lines, n).collect()} for n in (7, 20))
    assert small < large and len(small) == 24 * 7
    other = {(r.transaction_id, r.draw_order) for r in audit.audit_sample(lines, 7, seed=1).collect()}
    assert len(small & other) < len(small) / 4


def test_audit_sample_favours_revenue(spark):
    # made-up lines: a tenth of them hold half of the revenue
    rows = spark.range(20_000).select(F.lit("2025-01").alias("year_month"), F.col("id").alias("transaction_id"), F.lit(1).cast("long").alias("customer_id"),
                                      F.when(F.col("id") % 10 == 0, 9).otherwise(1).cast("decimal(18,2)").alias("net_revenue"))
    drawn = audit.audit_sample(rows, 1000).collect()
    assert len(drawn) == 1000 and 430 < sum(r.net_revenue == 9 for r in drawn) < 530
    assert {r.month_revenue for r in drawn} == {Decimal(36_000)}


def test_declines_match_brute_force(spark):
    values = [("N", "S", None), ("Web", "Shop"), ("A", "B", "C")]
    # made-up revenue: one region, one channel within a region and one single cell fall
    rows = [(g, h, c, Decimal(100), Decimal(60 if g == "S" else 50 if (g, h) == ("N", "Web") else 10 if (g, h, c) == ("N", "Shop", "C") else 130))
            for g, h, c in product(*values)]
    names = ["region_name", "channel_name", "category"]
    table = spark.createDataFrame(rows, "region_name string, channel_name string, category string, base_revenue decimal(28,2), year_revenue decimal(28,2)")
    falling = {}
    for k in (1, 2, 3):
        for some in combinations(range(3), k):
            sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
            for *cell, base, now in rows:
                if all(cell[i] is not None for i in some):
                    key = tuple(cell[i] if i in some else None for i in range(3))
                    sums[key][0] += base
                    sums[key][1] += now
            falling |= {key: s for key, s in sums.items() if s[0] * 100 >= 5 * len(rows) * 100 and s[1] / s[0] < Decimal("0.85")}
    want = {k for k in falling if not any(w != k and all(b is None or a == b for a, b in zip(k, w)) for w in falling)}
    got = exceptions.hidden_declines(table, names, min_share_pct=5).collect()
    assert {tuple(r)[:3] for r in got} == want and len(want) >= 3
    assert all((r.base_revenue, r.year_revenue) == tuple(falling[tuple(r)[:3]]) for r in got)


def test_planted_week_is_found_and_seasons_are_not(spark):
    region = spark.createDataFrame([(i, f"R{i}", "x") for i in range(5)], "region_id long, region_name string, country string")
    # made-up sales: every region follows one yearly pattern with a little noise; region 2 doubles in week 60
    week, g = F.col("_w"), F.col("_g")
    season = 1000 + 600 * F.sin(week / 8.3) + F.when(week.isin(48, 49, 100), 2000).otherwise(0)
    amount = season * (1 + g) * (1 + F.pmod(F.xxhash64("_w", "_g"), F.lit(100)) / 2000) * F.when((week == 60) & (g == 2), 2).otherwise(1)
    rows = spark.range(104 * 5).select(F.floor(F.col("id") / 5).cast("int").alias("_w"), (F.col("id") % 5).alias("_g")).select(
        F.date_add(F.lit("2024-01-03").cast("date"), week * 7).alias("sale_date"), g.alias("region_id"), amount.cast("decimal(18,2)").alias("net_revenue"))
    got = exceptions.regional_anomalies(rows, region).collect()
    found = max(got, key=lambda r: r.deviation)
    assert (str(found.week_start), found.region_name) == ("2025-02-24", "R2") and 0.8 < found.deviation < 1.2
    assert max(abs(r.deviation) for r in got if r != found) < 0.1  # only noise is left of seasons that triple revenue


def test_differences_of_any_two_states(spark):
    schema = "k long, a string, b int, seen int"
    old = [(i, f"v{i}", i % 7 or None, 1) for i in range(-50, 3000)]
    new = [(i, a, b, 2) for i, a, b, _ in old if i % 500]
    new[10], new[700], new[1500] = (new[10][0], None, 3, 2), (new[700][0], new[700][1], None, 2), (5000, "new", 1, 2)
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    there = {r.k: r for r in changed_rows(a, b, "k", ignore=("seen",), show=("b",)).collect()}
    back = {r.k: r for r in changed_rows(b, a, "k", ignore=("seen",), show=("b",)).collect()}
    was, now = {r[0]: r for r in old}, {r[0]: r for r in new}
    want = {k: [c for c, x, y in zip("kab", was[k], now[k]) if x != y] if k in was and k in now else [] for k in was.keys() | now.keys()
            if was.get(k, ())[:3] != now.get(k, ())[:3]}
    assert {k: r.changed_columns for k, r in there.items()} == want
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {k: swap[r.change] for k, r in there.items()} == {k: r.change for k, r in back.items()}
    assert len(new) - len(old) == sum({"added": 1, "removed": -1, "changed": 0}[r.change] for r in there.values())
    assert changed_rows(a, a, "k").count() == 0


def test_growth_by_any_dimension_and_daily_average_under_slicers(star, lines):
    both = kpi.region_yoy(real_dated_lines(star.fact), star.product, key="product_id", by="category").collect()
    years = {(r.category, r.year): r.r for r in real_dated_lines(star.fact).join(star.product.select("product_id", "category"), "product_id")
             .groupBy("category", "year").agg(F.round(F.sum("net_revenue"), 0).alias("r")).collect()}
    assert len(both) == 6 and all((r.fy2024_revenue, r.fy2025_revenue) == (years[r.category, 2024], years[r.category, 2025]) for r in both)
    table = measures.slicer_measure_table(lines, star.region, star.channel)
    by_region = measures.measure_rolling_daily_avg(lines, star.region, star.channel, by=("region_name",))
    assert same_rows(rows_of(by_region.select("region_name", "year_month", "rolling_daily_avg")), rows_of(
        table.where("region_name is not null and channel_name is null").select("region_name", "year_month", "rolling_daily_avg")))
    online = measures.measure_rolling_daily_avg(lines, star.region, star.channel, measures.Slicers(channels=["Online"], years=[2025]))
    assert same_rows(rows_of(online.select("year_month", "rolling_daily_avg")), rows_of(
        table.where("region_name is null and channel_name = 'Online' and year_month >= '2025'").select("year_month", "rolling_daily_avg")))
