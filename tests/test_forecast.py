"""The revenue forecast against repeating last year, and its independence of the months it is tested on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.forecast import revenue_forecast
from ledgerlens.operators.lines import dated_lines
from ledgerlens.session import materialize
from ledgerlens.sources.star import load_star


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_dir, size):
    star = load_star(spark, os.path.join(data_dir, size))
    lines = materialize(dated_lines(star.fact).select("region_id", "channel_id", "year", "month", "year_month", "net_revenue"))
    rows = revenue_forecast(lines, star.region, star.channel).collect()
    pairs = {(r.region_name, r.channel_name) for r in rows}
    assert len(rows) == 6 * len(pairs) and all(r.forecast_revenue >= 0 for r in rows)
    assert {(r.year_month, r.kind, r.actual_revenue is None) for r in rows} == {
        *((f"2025-{m}", "backtest", False) for m in (10, 11, 12)), *((f"2026-0{m}", "forecast", True) for m in (1, 2, 3))}
    named = lines.join(star.region, "region_id").join(star.channel, "channel_id")
    known = {(r.region_name, r.channel_name, r.year_month): float(r.v) for r in
             named.groupBy("region_name", "channel_name", "year_month").agg(F.sum("net_revenue").alias("v")).collect()}
    tested = [r for r in rows if r.kind == "backtest"]
    assert all(float(r.actual_revenue) == known.get((r.region_name, r.channel_name, r.year_month), 0) for r in tested)
    error = sum(abs(r.forecast_revenue - float(r.actual_revenue)) for r in tested)
    naive = sum(abs(known.get((r.region_name, r.channel_name, r.year_month.replace("2025", "2024")), 0) - float(r.actual_revenue)) for r in tested)
    assert error < 0.9 * naive, (error, naive)

    changed = lines.withColumn("net_revenue", F.when(F.col("year_month") >= "2025-10", F.col("net_revenue") * 9).otherwise(F.col("net_revenue")))
    again = revenue_forecast(changed, star.region, star.channel).where("kind = 'backtest'").collect()
    assert [r.forecast_revenue for r in again] == pytest.approx([r.forecast_revenue for r in tested])
