"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import datetime as dt

from collections import defaultdict

import duckdb

from shoplens.plans import traffic


def test_distinct_ips_within_five_percent(spark, sf001):
    est = {r.day: r.est_distinct_ips
           for r in traffic.run_approx_distinct_ips_per_day(spark, sf001).collect()}
    exact = dict(duckdb.sql(
        f"SELECT CAST(timezone('UTC', \"timestamp\") AS DATE), count(DISTINCT user_ip) "
        f"FROM '{sf001}/view_events.parquet' WHERE \"timestamp\" IS NOT NULL "
        f"AND user_ip IS NOT NULL GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_percentile_positions(spark, sf001):
    rows = traffic.run_ip_rate_percentiles_by_day(spark, sf001).collect()
    counts = defaultdict(list)
    for day, c in duckdb.sql(
            f"SELECT CAST(timezone('UTC', \"timestamp\") AS DATE), count(*) "
            f"FROM '{sf001}/view_events.parquet' WHERE \"timestamp\" IS NOT NULL "
            f"AND user_ip IS NOT NULL GROUP BY 1, user_ip").fetchall():
        counts[day].append(c)
    for r in rows:
        values = sorted(counts[r.day])
        assert r.ips == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, x in enumerate(values, start=1) if x == v]
            target = p * len(values)
            assert min(abs(i - target) for i in positions) <= 0.01 * len(values) + 1


def test_approx_top_items_bounds(spark, sf001):
    rows = traffic.run_approx_top_items_per_window(spark, sf001).collect()
    exact = defaultdict(dict)
    for ws, item, n in duckdb.sql(
            f"SELECT epoch_us(\"timestamp\") // 60000000, item_id, count(*) FROM "
            f"'{sf001}/view_events.parquet' WHERE \"timestamp\" IS NOT NULL "
            f"AND item_id IS NOT NULL GROUP BY 1, 2").fetchall():
        exact[int(ws)][item] = n
    listed = defaultdict(list)
    for r in rows:
        listed[int(r.window_start.timestamp()) // 60].append(r)
    assert set(listed) == set(exact)
    for ws, items in exact.items():
        total = sum(items.values())
        ranked = sorted(items.values(), reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        got = listed[ws]
        assert len(got) == min(10, len(items))
        assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))
        for r in got:
            assert abs(r.est_count - items[r.item_id]) <= 0.01 * total
            assert items[r.item_id] >= c10 - 0.02 * total
        names = {r.item_id for r in got}
        for item, n in items.items():
            if n > c10 + 0.02 * total:
                assert item in names
        if len(items) < 10:
            assert {r.item_id: r.est_count for r in got} == items


def test_approx_top_items_of_light_and_small_windows(spark):
    from shoplens.operators.heavy_hitters import approx_top_k_per_window

    light = [(f"i{n}", dt.datetime(2026, 3, 1, 0, 0, n % 60)) for n in range(3000)]
    small = [(f"s{n % 4}", dt.datetime(2026, 3, 1, 0, 1, n % 60)) for n in range(10)]
    rows = approx_top_k_per_window(spark.createDataFrame(light + small, "item_id string, timestamp timestamp"))
    found = [(r.window_start.minute, r["rank"], r.item_id, r.est_count) for r in rows.collect()]
    assert sum(minute == 0 for minute, *_ in found) == 10
    assert {(item, count) for minute, _, item, count in found if minute == 1} == {
        ("s0", 3), ("s1", 3), ("s2", 2), ("s3", 2)}
