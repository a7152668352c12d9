"""Hand-computed cases for measures under slicers, loading rules and written tables.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import measures as M
from ledgerlens.plans import jobs
from ledgerlens.sources.star import Star, load_star, write_star

#: (region_id, channel_id, sale date, net revenue, gross profit); region 9 is unknown.
LINES = [
    (1, 1, dt.date(2024, 12, 5), "50.00", "10.00"), (1, 1, dt.date(2025, 1, 10), "100.00", "40.00"),
    (9, 2, dt.date(2025, 1, 10), "60.00", "20.00"), (1, 2, dt.date(2025, 2, 1), None, None),
    (2, 1, dt.date(2025, 2, 3), "80.00", "8.00"),
]


@pytest.fixture(scope="module")
def star_parts(spark):
    rows = [(r, c, d, n and D(n), p and D(p), 1) for r, c, d, n, p in LINES]
    lines = spark.createDataFrame(rows, "region_id long, channel_id long, sale_date date, net_revenue decimal(18,2), gross_profit decimal(18,2), quantity int")
    lines = lines.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date"), "year_month": F.date_format("sale_date", "yyyy-MM")})
    region = spark.createDataFrame([(1, "North", "A"), (2, "South", "A")], "region_id long, region_name string, country string")
    return lines, region, spark.createDataFrame([(1, "Online"), (2, "Retail")], "channel_id long, channel_name string")


def test_cards_count_unknown_regions_unless_sliced(star_parts):
    card = M.dashboard_kpi_cards(*star_parts).first()
    assert (card.total_revenue, card.prior_month_revenue, card.gross_margin) == (D("240.00"), D("290.00"), 68 / 240)
    assert M.dashboard_kpi_cards(*star_parts, slicers=M.Slicers(regions=["North"])).first().total_revenue == D("100.00")


def test_growth_is_zero_only_without_a_prior_value(star_parts):
    rows = {(r.region_name, r.year_month): r for r in M.measure_mom(*star_parts).collect()}
    assert rows["North", "2024-12"].mom_growth == 0 and rows["North", "2025-01"].mom_growth == 1
    assert rows["North", "2025-02"].mom_growth is None  # its own revenue is missing, not zero


def test_company_wide_series(star_parts):
    rows = M.measure_mom(*star_parts, by=()).collect()
    assert [(r.year_month, r.total_revenue, r.prior_month_revenue) for r in rows] == [
        ("2024-12", D("50.00"), None), ("2025-01", D("160.00"), D("50.00")), ("2025-02", D("80.00"), D("160.00"))]


def test_reports_take_named_columns_as_measures(star_parts):
    lines, region, channel = star_parts
    basket = (F.col("total_revenue") / F.col("transactions")).cast("double").alias("basket")
    got = M.sliced_report(lines, {"region": region, "channel": channel}, by=["channel_name"], measures=[basket, "total_revenue"], top=1).collect()
    assert [tuple(r) for r in got] == [("Online", pytest.approx(230 / 3), D("230.00"))]


def test_slicer_settings_agree_with_single_measures(star_parts):
    rows = {(r.region_name, r.channel_name, r.year_month): r for r in M.slicer_measure_table(*star_parts).collect()}
    everything = rows[None, None, "2025-01"]
    assert (everything.total_revenue, everything.prior_month_revenue, everything.mom_growth, everything.ytd_revenue) == (D("160.00"), D("50.00"), 2.2, D("160.00"))
    assert everything.rolling_daily_avg == 210 / 2 and rows["North", None, "2025-01"].total_revenue == D("100.00")
    assert rows[None, "Retail", "2025-01"].total_revenue == D("60.00") and ("North", "Retail", "2025-01") not in rows
    assert rows["North", "Retail", "2025-02"].total_revenue is None and rows["North", "Retail", "2025-02"].gross_margin == 0


def copy_star(spark, data_dir, path, fact):
    star = load_star(spark, os.path.join(data_dir, "sf0.001"))
    for name, df in star.tables().items():
        (fact(df) if name == "fact_sales" else df).write.parquet(f"{path}/{name}.parquet")


def test_loading_fails_without_a_declared_column(spark, data_dir, tmp_path):
    copy_star(spark, data_dir, tmp_path, lambda f: f.drop("unit_cost"))
    for job in (jobs.conform_fact, jobs.star_ingest):
        with pytest.raises(ValueError, match="unit_cost"):
            job(spark, str(tmp_path))


def test_loading_fills_a_column_with_a_default(spark, data_dir, tmp_path):
    copy_star(spark, data_dir, tmp_path, lambda f: f.drop("discount_amt"))
    for job in (jobs.conform_fact, jobs.star_ingest):
        assert job(spark, str(tmp_path)).where("discount_amt is null or discount_amt <> 0").isEmpty()


def test_large_months_are_written_in_many_files(spark, data_dir, tmp_path):
    star = load_star(spark, os.path.join(data_dir, "sf0.01"))
    star.fact.withColumn("year_month", F.lit("2025-01")).repartition(8).write.parquet(f"{tmp_path}/feed")
    fact = spark.read.parquet(f"{tmp_path}/feed")
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
    for size in sizes:
        spark.conf.set(size, "64k")
    try:
        write_star(Star(fact, star.customer, star.product, star.region, star.channel), str(tmp_path))
    finally:
        for size in sizes:
            spark.conf.unset(size)
    files = [f for f in os.listdir(tmp_path / "fact_sales" / "year_month=2025-01") if f.endswith(".parquet")]
    assert len(files) > 4
