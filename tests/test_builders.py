"""Table builders: calendar, stand-in customers, keyed draws, weighted choice and pricing."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.sources.star import load_star, load_weights
from ledgerlens.operators import builders as B
from ledgerlens.operators.ranking import group_positions, rank_descending


def test_calendar_dimension(spark):
    cal = B.calendar_dimension(spark, dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    rows = {r["date_key"]: r for r in cal.collect()}
    assert len(rows) == 731
    assert sum(r["is_month_end"] for r in rows.values()) == 24
    assert rows[20240229]["is_month_end"] == 1 and rows[20240228]["is_month_end"] == 0
    assert rows[20240229]["month_name"] == "February" and rows[20241001]["quarter"] == 4


def test_customer_dimension_wide_ids(spark):
    region = spark.createDataFrame([(7,), (3,), (5,)], "region_id bigint")
    rows = {r["customer_id"]: r for r in B.customer_dimension(spark, region, 1234).collect()}
    assert len(rows) == 1234
    assert rows[7]["customer_name"] == "Customer 007"
    assert rows[1234]["customer_name"] == "Customer 1234"
    assert rows[10]["segment"] == "Enterprise" and rows[4]["segment"] == "SMB"
    assert rows[3]["segment"] == "Consumer"
    assert [rows[i]["region_id"] for i in (1, 2, 3, 4)] == [3, 5, 7, 3]


def test_keyed_draw_value(spark):
    got = (spark.range(7, 8).withColumnRenamed("id", "transaction_id")
           .transform(lambda d: B.keyed_draws(d, names=["month"])).collect())[0]["draw_month"]
    assert got == 921461403177058388
    assert got == int(hashlib.md5(b"42:month:7").hexdigest()[:15], 16)


def test_keyed_draws_ignore_partitioning(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "transaction_id")
    a = {r[0]: r[1] for r in B.keyed_draws(ids.repartition(7), names=["qty"]).collect()}
    b = {r[0]: r[1] for r in B.keyed_draws(ids.coalesce(1), names=["qty"]).collect()}
    assert a == b


def _weights(spark, rows):
    return spark.createDataFrame(
        [("product", None, None, None, None, pid, w) for pid, w in rows],
        "weight_set string, year int, month int, region_id bigint, channel_id bigint, "
        "product_id bigint, weight int")


def test_buckets_and_assignment_example(spark):
    buckets = B.weight_buckets(_weights(spark, [(1, 2), (2, 0), (3, 3)])).orderBy("product_id")
    assert [(r["lower_bound"], r["upper_bound"]) for r in buckets.collect()] == [(0, 2), (2, 2), (2, 5)]
    draws = spark.createDataFrame([(i, i) for i in range(5)], "transaction_id bigint, d bigint")
    got = B.weighted_assign(draws, buckets.select("lower_bound", "upper_bound", "product_id"),
                            "d", ["product_id"]).orderBy("transaction_id")
    assert [r["product_id"] for r in got.collect()] == [1, 1, 3, 3, 3]


def test_weighted_assign_matches_brute_force(spark):
    rng = random.Random(3)
    weights = [(pid, rng.choice([0, 0, 1, 2, 5, 40, 1000])) for pid in range(1, 300)]
    buckets = B.weight_buckets(_weights(spark, weights)).select("lower_bound", "upper_bound",
                                                                 "product_id")
    bounds = sorted((r[0], r[1], r[2]) for r in buckets.collect())
    total = sum(w for _, w in weights)
    draws = [(i, rng.randrange(0, 16 ** 15)) for i in range(3000)]
    df = spark.createDataFrame(draws, "transaction_id bigint, d bigint")
    got = {r[0]: r[1] for r in B.weighted_assign(df, buckets, "d", ["product_id"])
           .select("transaction_id", "product_id").collect()}
    for tid, d in draws:
        point = d % total
        want = [p for lo, hi, p in bounds if lo <= point < hi]
        assert got[tid] == want[0]


def test_rank_matches_brute_force_with_ties_and_nulls(spark):
    rng = random.Random(5)
    # A third of the rows share one value, as a hot key would.
    values = [D("7.00")] * 300 + [D(rng.randrange(0, 200)) / 4 for _ in range(600)] + [None] * 5
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, v decimal(28,2)")
    got = {r["id"]: r["r"] for r in rank_descending(df, "v", "r", bins=7).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        want = (1 + sum(1 for x in non_null if x > v)) if v is not None else len(non_null) + 1
        assert got[i] == want


def test_group_positions_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.choice([1, 1, 1, 2, 3]), cid) for cid in rng.sample(range(10000), 800)]
    df = spark.createDataFrame(rows, "g bigint, c bigint")
    got = {(r["g"], r["c"]): r["p"] for r in group_positions(df, ["g"], "c", "p", bins=5).collect()}
    for g in {1, 2, 3}:
        members = sorted(c for gg, c in rows if gg == g)
        for pos, c in enumerate(members):
            assert got[(g, c)] == pos


def test_pick_group_member_stays_in_region(spark):
    members = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None)],
                                    "customer_id bigint, region_id bigint")
    rows = spark.createDataFrame([(1, 1, 0), (2, 1, 3), (3, 2, 5), (4, 9, 1)],
                                 "transaction_id bigint, region_id bigint, d bigint")
    got = {r["transaction_id"]: r["customer_id"] for r in
           B.pick_group_member(rows, members, "region_id", "customer_id", "d").collect()}
    assert got == {1: 10, 2: 11, 3: 12}


def test_half_cent_line_economics(spark):
    lines = spark.createDataFrame([(1, 1, 3, D("0.100"))],
                                  "transaction_id bigint, product_id bigint, quantity int, "
                                  "discount_rate decimal(5,3)")
    product = spark.createDataFrame([(1, "p", "c", D("5.00"), D("8.35"))],
                                    "product_id bigint, product_name string, category string, "
                                    "unit_cost decimal(18,2), unit_price decimal(18,2)")
    r = B.line_economics(lines, product).collect()[0]
    assert (r["gross_revenue"], r["discount_amt"], r["net_revenue"], r["total_cost"],
            r["gross_profit"]) == (D("25.05"), D("2.51"), D("22.54"), D("15.00"), D("7.54"))


def test_channel_terms_ranges(spark):
    channel = spark.createDataFrame([(1, "Online"), (2, "Retail"), (3, "Wholesale"), (4, "Marketplace")],
                                    "channel_id bigint, channel_name string")
    ids = spark.range(0, 3000).select(F.col("id").alias("transaction_id"),
                                      (F.col("id") % 4 + 1).alias("channel_id"))
    terms = B.channel_terms(spark, B.keyed_draws(ids, names=["qty", "disc"]), channel)
    stats = {r["channel_name"]: r for r in terms.groupBy("channel_name").agg(
        F.min("quantity").alias("qmin"), F.max("quantity").alias("qmax"),
        F.min("discount_rate").alias("rmin"), F.max("discount_rate").alias("rmax")).collect()}
    assert (stats["Wholesale"]["qmin"], stats["Wholesale"]["qmax"]) == (5, 50)
    assert (stats["Wholesale"]["rmin"], stats["Wholesale"]["rmax"]) == (D("0.080"), D("0.179"))
    assert (stats["Online"]["qmin"], stats["Online"]["qmax"]) == (1, 4)
    assert (stats["Retail"]["qmin"], stats["Retail"]["qmax"]) == (1, 3)
    assert stats["Retail"]["rmax"] == D("0.059")
    assert stats["Marketplace"]["qmin"] is None


def test_synthetic_sales_draw_every_channel_by_weight(spark, data_dir):
    star_dir = os.path.join(data_dir, "sf0.001")
    star, weights = load_star(spark, star_dir), load_weights(spark, star_dir)
    out = B.synthetic_sales(spark, 20_000, weights, star.product, star.customer, star.channel)
    drawn = {(r["y"], r["channel_id"]): r["count"] for r in
             out.groupBy(F.floor(F.col("date_key") / 10000).alias("y"), "channel_id").count().collect()}
    asked = {(r["year"], r["channel_id"]): r["weight"] for r in weights.where("weight_set = 'channel'").collect()}
    for year in (2024, 2025):
        lines, total = (sum(v for (y, _), v in x.items() if y == year) for x in (drawn, asked))
        for (y, channel), weight in asked.items():
            if y == year:
                assert abs(drawn.get((y, channel), 0) / lines - weight / total) < 0.02
    assert asked[2025, 4] > 0 and drawn[2025, 4] > 0


def test_synthetic_sales_prices_every_id(spark, data_dir):
    star_dir = os.path.join(data_dir, "sf0.001")
    star = load_star(spark, star_dir)
    out = B.synthetic_sales(spark, 2000, load_weights(spark, star_dir), star.product,
                            star.customer, star.channel)
    rows = out.collect()
    assert len(rows) == 2000 and len({r["transaction_id"] for r in rows}) == 2000
    home = {r["customer_id"]: r["region_id"] for r in star.customer.collect()}
    assert all(home[r["customer_id"]] == r["region_id"] for r in rows)
    assert all(r["net_revenue"] == r["gross_revenue"] - r["discount_amt"] for r in rows)
    assert all(20240101 <= r["date_key"] <= 20251231 for r in rows)
    # The same number gives the same table.
    again = B.synthetic_sales(spark, 2000, load_weights(spark, star_dir),
                              star.product, star.customer, star.channel)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
