"""Sinks and sources: CSV round trips, restatement merges, the streamed feed and the clean star."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.extracts import extract_monthly
from ledgerlens.operators.kpi import growth_anomalies
from ledgerlens.operators.lines import current_lines, dated_lines
from ledgerlens.plans import ingest
from ledgerlens.sources.csvio import read_csv_extract, write_csv_extract
from ledgerlens.sources.star import load_star
from ledgerlens.sources.tables import SnapshotTable, conform_table
from ledgerlens.streaming import feed

from helpers import rows_of, same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up names chosen to stress quoting: commas, quotes, spaces, Unicode.
    rows = [(1, 'Smith, Jones & "Partners"', "SMB", " North ", D("12345678.90"), D("-0.05")),
            (2, "  Ünïcödé 名前  ", None, "", D("0.00"), None),
            (3, "line\nbreak", "Consumer", None, None, D("1.10"))]
    df = spark.createDataFrame(rows, S.EXTRACT_CUSTOMER)
    path = os.path.join(_scratch(), "customers")
    write_csv_extract(df, path, ["customer_id"])
    back = read_csv_extract(spark, path, S.EXTRACT_CUSTOMER).orderBy("customer_id").collect()
    assert [tuple(r) for r in back] == rows
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert "12345678.90" in text and "E" not in text.replace("Ünïcödé", "")


def test_csv_read_fails_fast_on_bad_rows(spark):
    path = os.path.join(_scratch(), "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("year_month,year,month,transactions,net_revenue,gross_profit\n"
                 "2024-01,2024,1,not-a-number,1.00,1.00\n")
    with pytest.raises(Exception):
        read_csv_extract(spark, path, S.EXTRACT_MONTHLY).collect()


def test_conform_fills_defaults_and_fails_without_one(spark):
    df = spark.createDataFrame([(1, None)], "transaction_id bigint, discount_amt decimal(18,2)")
    small = S.T.StructType([S.FACT_SALES["transaction_id"], S.FACT_SALES["discount_amt"]])
    assert conform_table(df, small, S.FACT_DEFAULTS).collect()[0]["discount_amt"] == D("0.00")
    with pytest.raises(ValueError):
        conform_table(df.drop("discount_amt"), S.FACT_SALES, S.FACT_DEFAULTS)


def _feed_files(spark, star_dir: str, parts: int) -> str:
    """Split the feed into files by arrival time, as a landing folder would receive it."""
    fact = load_star(spark, star_dir).fact
    folder = os.path.join(_scratch(), "feed")
    bounds = fact.agg(F.percentile_approx(F.unix_timestamp(F.col("loaded_at").cast("timestamp")),
                                          [i / parts for i in range(1, parts)])).collect()[0][0]
    edges = [None, *bounds, None]
    ts = F.unix_timestamp(F.col("loaded_at").cast("timestamp"))
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (ts > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (ts <= edges[i + 1])
        fact.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"batch={i:03d}"))
    return folder


def test_streamed_feed_equals_batch_reports(spark, data_dir):
    star_dir = os.path.join(data_dir, "sf0.001")
    folder = _feed_files(spark, star_dir, 4)
    out = os.path.join(_scratch(), "stream")
    merger = feed.run_feed(spark, f"{folder}/batch=*", out, max_files_per_trigger=1)
    assert len(merger.current.versions()) == 4
    fact = load_star(spark, star_dir).fact
    assert same_rows(rows_of(feed.stream_monthly_kpis(merger)),
                     rows_of(extract_monthly(dated_lines(fact))))
    assert same_rows(rows_of(feed.stream_growth_alerts(merger)),
                     rows_of(growth_anomalies(dated_lines(fact))))
    assert same_rows(rows_of(feed.stream_feed_dedup(merger)), rows_of(current_lines(fact)))
    # A restart over the same progress folder finds nothing new and changes nothing.
    again = feed.run_feed(spark, f"{folder}/batch=*", out, max_files_per_trigger=1)
    assert again.current.versions() == merger.current.versions()


def test_replayed_batch_rewrites_the_same_snapshots(spark, data_dir):
    fact = load_star(spark, os.path.join(data_dir, "sf0.001")).fact
    out = os.path.join(_scratch(), "replay")
    merger = feed.FeedMerger(spark, out)
    # split by arrival, so that the second batch restates lines of the first
    late = F.col("loaded_at") >= "2025-01-01"
    first, second = fact.where(~late), fact.where(late)
    assert not first.join(second, "transaction_id", "left_semi").isEmpty()
    merger(first, 0)
    merger(second, 1)
    before = rows_of(feed.stream_monthly_kpis(merger))
    merger(second, 1)
    assert rows_of(feed.stream_monthly_kpis(merger)) == before


def test_batch_rewrites_only_the_id_ranges_it_touches(spark, data_dir):
    fact = load_star(spark, os.path.join(data_dir, "sf0.001")).fact
    merger = feed.FeedMerger(spark, os.path.join(_scratch(), "ranges"), range_bits=6)
    later = fact.where(F.col("loaded_at") >= "2025-11-01")
    merger(fact.where(F.col("loaded_at") < "2025-11-01"), 0)
    merger(later, 1)
    touched = {r[0] for r in later.select(F.shiftright("transaction_id", 6)).distinct().collect()}
    written = {r[0] for r in merger.current.read(1).select(feed.ID_RANGE).distinct().collect()}
    before = {r[0] for r in merger.current.read(0).select(feed.ID_RANGE).distinct().collect()}
    assert written == touched and len(before - touched) > len(before) / 2
    want = rows_of(current_lines(fact))
    assert same_rows(rows_of(feed.stream_feed_dedup(merger)), want)
    merger(later, 1)  # a replay
    merger(later.limit(0), 2)
    assert same_rows(rows_of(feed.stream_feed_dedup(merger)), want)
    assert same_rows(rows_of(merger.current_rows(0)), rows_of(current_lines(fact.where(F.col("loaded_at") < "2025-11-01"))))


def test_jobs_continue_in_a_given_folder(spark, data_dir):
    from ledgerlens.plans import jobs
    star_dir, out = os.path.join(data_dir, "sf0.001"), _scratch()
    want = rows_of(jobs.fact_restatement_merge(spark, star_dir, f"{out}/merge"))
    assert same_rows(rows_of(jobs.fact_restatement_merge(spark, star_dir, f"{out}/merge")), want)
    assert SnapshotTable(spark, f"{out}/merge", S.FACT_SALES).versions() == [0, 1]
    months = rows_of(jobs.stream_monthly_kpis(spark, star_dir, f"{out}/stream"))
    assert rows_of(jobs.stream_monthly_kpis(spark, star_dir, f"{out}/stream")) == months
    assert SnapshotTable(spark, f"{out}/stream/monthly", feed.MONTH_STATE).versions() == [0]


def test_merge_ignores_batch_order_and_replays(spark, data_dir):
    fact = load_star(spark, os.path.join(data_dir, "sf0.001")).fact
    late = fact.where(F.col("loaded_at") >= "2025-01-01")
    early = fact.where(F.col("loaded_at") < "2025-01-01")
    a = SnapshotTable(spark, os.path.join(_scratch(), "a"), S.FACT_SALES)
    b = SnapshotTable(spark, os.path.join(_scratch(), "b"), S.FACT_SALES)
    ingest.apply_feed_batch(a, early, 0)
    ingest.apply_feed_batch(a, late, 1)
    ingest.apply_feed_batch(b, late, 0)
    ingest.apply_feed_batch(b, early, 1)
    ingest.apply_feed_batch(b, early, 2)
    want = rows_of(current_lines(fact))
    assert same_rows(rows_of(a.read()), want)
    assert same_rows(rows_of(b.read()), want)


def test_star_ingest_accounts_for_every_transaction(spark, data_dir):
    star_dir = os.path.join(data_dir, "odd")
    if not os.path.isdir(star_dir):
        star_dir = os.path.join(data_dir, "sf0.001")
    out = os.path.join(_scratch(), "star")
    accepted = ingest.star_ingest(spark, star_dir, out)
    kept = accepted.count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    ids = load_star(spark, star_dir).fact.select("transaction_id").distinct().count()
    assert kept + quarantined == ids
    assert accepted.where(F.col("discount_amt").isNull()).count() == 0
    # A rerun replaces the output instead of adding to it.
    assert ingest.star_ingest(spark, star_dir, out).count() == kept


def test_star_ingest_judges_current_lines_and_stores_them_once(spark, tmp_path):
    def line(key, day, net, hour, product=1):
        return (key, day, product, 1, 1, 1, 1, D(9), D(5), D(9), None, net, D(5), D(4), datetime(2025, 3, 1, hour))

    fact = [line(1, 20250110, D(9), 1), line(1, 20250110, D(9), 1),  # sent twice
            line(2, 20250110, None, 1), line(2, 20250210, D(8), 2),  # mended later
            line(3, 20250110, D(9), 1), line(3, 20250110, None, 2, product=7), line(3, 20250110, None, 2, product=7),  # spoilt later
            line(4, 20250231, D(9), 1), line(4, 20250110, None, 2),  # never right
            line(None, 20250110, None, 1), line(None, 20250110, D(7), 2)]
    dims = {"dim_customer": (1, "A", "SMB", 1), "dim_product": (1, "P", "C", D(9), D(5)), "dim_region": (1, "R", "X"), "dim_channel": (1, "Web")}
    for name, rows in {"fact_sales": fact, **{k: [v] for k, v in dims.items()}}.items():
        schema = S.STAR_TABLES[name]
        spark.createDataFrame([(*r, *[None] * (len(schema) - len(r))) for r in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    accepted = ingest.star_ingest(spark, str(tmp_path), f"{tmp_path}/clean")
    assert {(r.transaction_id, r.year_month, r.net_revenue) for r in accepted.collect()} == {(1, "2025-01", D(9)), (2, "2025-02", D(8)), (None, "2025-01", D(7))}
    assert accepted.count() == 3
    quarantine = spark.read.parquet(f"{tmp_path}/clean/quarantine").orderBy("transaction_id").collect()
    assert [tuple(r) for r in quarantine] == [(3, datetime(2025, 3, 1, 2), "product_id matches no product; net_revenue is null"),
                                              (4, datetime(2025, 3, 1, 2), "net_revenue is null")]
    assert set(os.listdir(tmp_path / "clean")) == {"quarantine", *S.STAR_TABLES}


def test_dimension_dump_reads_back_the_source_rows(spark, data_dir):
    from ledgerlens.plans import exports
    star_dir = os.path.join(data_dir, "odd")
    if not os.path.isdir(star_dir):
        star_dir = os.path.join(data_dir, "sf0.001")
    out = os.path.join(_scratch(), "dims")
    counts = {r["table_name"]: r["row_count"]
              for r in exports.dimension_csv_dump(spark, star_dir, out).collect()}
    star = load_star(spark, star_dir).tables()
    for name in exports.DIMENSIONS:
        back = read_csv_extract(spark, os.path.join(out, name), S.STAR_TABLES[name])
        assert counts[name] == star[name].count()
        assert sorted(map(tuple, back.collect()), key=repr) == \
            sorted(map(tuple, star[name].collect()), key=repr)


def test_report_pack_manifest_matches_reports(spark, data_dir):
    from ledgerlens.plans import jobs
    from ledgerlens.plans.report_pack import read_extract_csv, refresh_report_pack
    star_dir = os.path.join(data_dir, "sf0.001")
    out = os.path.join(_scratch(), "pack")
    manifest = {r["report"]: r["row_count"]
                for r in refresh_report_pack(spark, star_dir, out).collect()}
    assert len(manifest) == 24
    for name in ("monthly_revenue_margin", "extract_customer", "customer_scorecard",
                 "regional_scorecard", "growth_anomalies"):
        assert manifest[name] == getattr(jobs, name)(spark, star_dir).count(), name
    monthly_csv = read_extract_csv(spark, out, "extract_monthly")
    assert same_rows(rows_of(monthly_csv), rows_of(spark.read.parquet(f"{out}/extract_monthly")))
    again = {r["report"]: r["row_count"]
             for r in refresh_report_pack(spark, star_dir, out).collect()}
    assert again == manifest
