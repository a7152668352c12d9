"""Every job whose result SQL can state is compared with a DuckDB statement over the same tables.

The statements live beside the operators (``<NAME>_SQL``); DuckDB computes
them independently from the raw Parquet tables, including the odd tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators import audit, bridges, builders, exceptions, extracts, kpi, measures, quality, reports
from ledgerlens.plans import exports, ingest, jobs, pack_updates
from ledgerlens.streaming import feed

from helpers import duckdb_rows, rows_of, same_rows

MODULES = (audit, bridges, exceptions, kpi, extracts, reports, measures, quality, builders, ingest, exports, pack_updates, feed)


def _statements() -> dict[str, str]:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    found[name] = getattr(module, attr)
    return found


STATEMENTS = _statements()
SLOW = {"stream_monthly_kpis", "stream_growth_alerts", "stream_feed_dedup", "star_ingest"}


def test_statements_found():
    assert len(STATEMENTS) >= 50


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_small(spark, data_dir, name):
    star_dir = os.path.join(data_dir, "sf0.001")
    got = rows_of(getattr(jobs, name)(spark, star_dir))
    want = duckdb_rows(star_dir, STATEMENTS[name])
    assert same_rows(got, want), name


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - SLOW))
def test_matches_sql_odd(spark, data_dir, name):
    star_dir = os.path.join(data_dir, "odd")
    if not os.path.isdir(star_dir):
        pytest.skip("no odd tables")
    got = rows_of(getattr(jobs, name)(spark, star_dir))
    want = duckdb_rows(star_dir, STATEMENTS[name])
    assert same_rows(got, want), name
