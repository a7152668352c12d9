"""Approximate aggregates stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import bisect
import os

import pytest

from ledgerlens.plans import jobs

from helpers import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_dir, folder):
    star_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(star_dir):
        pytest.skip("no such tables")
    got = {r["year_month"]: r["approx_customers"]
           for r in jobs.approx_monthly_customers(spark, star_dir).collect()}
    exact = dict(duckdb_rows(star_dir, """
        WITH c AS (SELECT * FROM fact_sales
                   QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
        SELECT strftime(CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m'),
               COUNT(DISTINCT customer_id)
        FROM c WHERE date_key BETWEEN 20240101 AND 20251231
          AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1"""))
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    star_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(star_dir):
        pytest.skip("no such tables")
    got = {r["category"]: r for r in jobs.approx_line_value_quantiles(spark, star_dir).collect()}
    values = {}
    for cat, v in duckdb_rows(star_dir, """
        WITH c AS (SELECT * FROM fact_sales
                   QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
        SELECT p.category, c.net_revenue FROM c JOIN dim_product p ON c.product_id = p.product_id
        WHERE c.net_revenue IS NOT NULL"""):
        values.setdefault(cat, []).append(v)
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50_net_revenue"), (0.9, "p90_net_revenue")):
            v = got[cat][col]
            first, last = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            assert first <= last, (cat, col, "value not taken from the data")
            # Some position r holding v must satisfy |r - q n| <= 0.01 n + 1.
            nearest = min(max(q * n, first), last)
            assert abs(nearest - q * n) <= 0.01 * n + 1
