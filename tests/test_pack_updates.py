"""The stored reporting pack: updates equal full refreshes, touch only changed months and survive a stop."""

from __future__ import annotations

import os
import tempfile
from glob import glob

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import pack_updates
from ledgerlens.plans.pack_updates import StoredPack, update_report_pack
from ledgerlens.plans.report_pack import refresh_report_pack

from helpers import rows_of, same_rows


def _files(out: str, name: str) -> set[str]:
    return set(glob(f"{out}/pack/{name}/year_month=*/*.parquet"))


@pytest.fixture(scope="module")
def star_dir(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


def _same_pack(spark, star_dir: str, out: str) -> None:
    full = tempfile.mkdtemp(prefix="ledgerlens-test-")
    names = [r["report"] for r in refresh_report_pack(spark, star_dir, full).collect()]
    assert len(names) == 24
    pack = StoredPack(spark, out)
    for name in names:
        want = spark.read.parquet(f"{full}/{name}")
        assert pack.read(name).dtypes == want.dtypes, name
        assert same_rows(rows_of(pack.read(name)), rows_of(want)), name


def test_update_after_a_stop_equals_a_full_refresh(spark, star_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="ledgerlens-test-")
    update_report_pack(spark, star_dir, out, until="2025-12-20 00:00:00")
    before = {name: _files(out, name) for name in ("extract_monthly", "extract_regional")}

    whole = pack_updates.replace_partitions

    def stops(df, path, column, values, first=False):
        if path.endswith("extract_regional"):
            raise RuntimeError("stopped for the test")
        whole(df, path, column, values, first)

    monkeypatch.setattr(pack_updates, "replace_partitions", stops)
    with pytest.raises(RuntimeError):
        update_report_pack(spark, star_dir, out)
    monkeypatch.setattr(pack_updates, "replace_partitions", whole)
    assert update_report_pack(spark, star_dir, out).count() == 0  # finishes the update; no row is new
    _same_pack(spark, star_dir, out)

    log = StoredPack(spark, out).log.read()
    changed = {r["year_month"] for r in log.collect()}
    assert changed and log.where("net_revenue <> previous_revenue").count() > 0
    for name, files in before.items():
        kept = {f for f in files if f.split("year_month=")[1][:7] not in changed}
        assert kept <= _files(out, name), name  # other months keep their files
        assert not (files - kept) & _files(out, name), name
    after = {name: _files(out, name) for name in before}
    assert update_report_pack(spark, star_dir, out).count() == 0
    assert after == {name: _files(out, name) for name in before}


def test_month_that_loses_its_last_line(spark, star_dir):
    # made-up feed: one line moves from March to April
    star = tempfile.mkdtemp(prefix="ledgerlens-test-")
    fact = spark.read.parquet(f"{star_dir}/fact_sales.parquet").where("net_revenue > 0 and gross_profit is not null").limit(1)
    rows = [fact.withColumns({"date_key": F.lit(d), "loaded_at": F.lit(t).cast("timestamp_ntz")})
            for d, t in ((20250310, "2025-03-11 00:00:00"), (20250410, "2025-05-01 00:00:00"))]
    rows[0].union(rows[1]).write.parquet(f"{star}/fact_sales.parquet")
    for name in ("dim_customer", "dim_product", "dim_region", "dim_channel"):
        spark.read.parquet(f"{star_dir}/{name}.parquet").write.parquet(f"{star}/{name}.parquet")
    out = f"{star}/out"
    first = update_report_pack(spark, star, out, until="2025-04-01 00:00:00").collect()
    assert [(r.year_month, r.added_lines, r.removed_lines) for r in first] == [("2025-03", 1, 0)]
    second = update_report_pack(spark, star, out).collect()
    assert [(r.year_month, r.added_lines, r.removed_lines, r.net_revenue > 0) for r in second] == [("2025-03", 0, 1, False), ("2025-04", 1, 0, True)]
    _same_pack(spark, star, out)


def test_pack_without_lines(spark, star_dir):
    star = tempfile.mkdtemp(prefix="ledgerlens-test-")
    for name in ("fact_sales", "dim_customer", "dim_product", "dim_region", "dim_channel"):
        table = spark.read.parquet(f"{star_dir}/{name}.parquet")
        (table.limit(0) if name == "fact_sales" else table).write.parquet(f"{star}/{name}.parquet")
    assert update_report_pack(spark, star, f"{star}/out").count() == 0
    _same_pack(spark, star, f"{star}/out")
    assert update_report_pack(spark, star, f"{star}/out").count() == 0
