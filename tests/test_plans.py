"""Plan checks: no Python in the row path and no unbounded Cartesian products."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.differences import changed_rows
from ledgerlens.plans import jobs

WRITING = {"clean_year_report", "star_diff", "incremental_pack_refresh", "extract_monthly", "extract_regional", "extract_channel", "extract_category",
           "extract_customer", "fact_restatement_merge", "star_ingest", "report_pack_refresh",
           "dimension_csv_dump", "csv_extract_roundtrip", "stream_monthly_kpis",
           "stream_growth_alerts", "stream_feed_dedup"}

NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
               and getattr(jobs, n).__module__ == jobs.__name__ and n not in WRITING)


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert marker not in plan, (name, marker)
    assert "CartesianProduct" not in plan, name


def test_dedup_prunes_columns(spark, data_dir):
    import re
    df = jobs.monthly_revenue_margin(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    fact = [s for s in scans if "loaded_at" in s]
    assert fact, plan
    read = {c.split("#")[0] for c in fact[0].split(",")}
    assert read == {"transaction_id", "date_key", "net_revenue", "gross_profit", "loaded_at"}


@pytest.mark.parametrize("name", NAMES)
def test_feed_is_shuffled_once(spark, data_dir, name):
    # Branches that read different columns of one input are not reused by
    # Spark; such inputs must be materialized or the plan kept to one branch.
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(transaction_id") <= 1, name


def test_clean_star_reads_only_the_months_asked_for(spark, data_dir, tmp_path):
    star_dir = os.path.join(data_dir, "sf0.001")
    report = jobs.clean_year_report(spark, star_dir, str(tmp_path))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "year_month#" in plan.split("PartitionFilters: [")[1].split("]")[0], plan
    assert "Exchange hashpartitioning(transaction_id" not in plan
    assert {r.year_month[:4] for r in report.collect()} == {"2025"}


def test_only_rows_near_a_difference_are_shuffled(spark):
    old = spark.range(5000).withColumn("amount", F.col("id") % 7)
    diff = changed_rows(old, old.withColumn("amount", F.when(F.col("id") == 9, 99).otherwise(F.col("amount"))), "id", show=("amount",))
    assert [tuple(r) for r in diff.collect()] == [(9, "changed", ["amount"], 2, 99)]
    assert "Exchange hashpartitioning(_range" not in diff._jdf.queryExecution().executedPlan().toString()
