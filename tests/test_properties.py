"""Properties that hold for any input, checked on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import blocklist as bl, ranking, reports
from shoplens.sources.schemas import VIEW_EVENT_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
IPS = st.sampled_from(["a", "b", "c", " a", None])
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

views_rows = st.lists(st.tuples(
    st.sampled_from(["1", "2", "10", "9", None]), IPS,
    st.sampled_from(["mobile:ios", "Mobile:iOS", "", None]),
    st.integers(0, 600), st.integers(0, 900)), min_size=1, max_size=40)

log_rows = st.lists(st.tuples(
    st.sampled_from(["a", "b", "c", "a\n"]), st.integers(0, 900),
    st.one_of(st.none(), st.integers(0, 900))), max_size=8)


def as_views(spark, rows):
    data = [(item, ip, device, "1", T0 + dt.timedelta(seconds=ts),
             T0 + dt.timedelta(seconds=arr)) for item, ip, device, ts, arr in rows]
    return spark.createDataFrame(data, VIEW_EVENT_SCHEMA)


def as_log(spark, rows):
    base = int(T0.timestamp())
    data = [(ip, base + exp, None if listed is None else T0 + dt.timedelta(seconds=listed))
            for ip, exp, listed in rows]
    return spark.createDataFrame(data, "user_ip string, expires_on bigint, listed_at timestamp")


@SETTINGS
@given(rows=views_rows, entries=log_rows)
def test_tagging_keeps_rows_and_splits_them(spark, rows, entries):
    views, log = as_views(spark, rows), as_log(spark, entries)
    tagged = bl.tag_blocked_at(views, log, "arrived_at").collect()
    kept = bl.drop_blocked_at(views, log, "arrived_at").count()
    assert len(tagged) == len(rows)
    assert kept == sum(1 for r in tagged if not r.blocked)
    base = int(T0.timestamp())
    for r in tagged:
        arrived = int(r.arrived_at.replace(tzinfo=UTC).timestamp())
        expected = r.user_ip is not None and any(
            ip == r.user_ip and (listed is None or listed <= arrived - base)
            and base + exp > arrived for ip, exp, listed in entries)
        assert r.blocked == expected


@SETTINGS
@given(rows=views_rows)
def test_shares_sum_to_100(spark, rows):
    shares = [r.distribution_percentage for r in
              reports.device_share(as_views(spark, rows)).collect()]
    assert abs(sum(shares) - 100.0) < 1e-9


@SETTINGS
@given(entries=log_rows)
def test_blocklist_merge_is_idempotent_and_order_free(spark, entries):
    log = as_log(spark, entries)
    once = sorted(tuple(r) for r in bl.upsert_blocklist(log).collect())
    twice = sorted(tuple(r) for r in bl.upsert_blocklist(log.unionByName(log)).collect())
    shuffled = sorted(tuple(r) for r in bl.upsert_blocklist(log.orderBy("expires_on",
                                                                        ascending=False))
                      .collect())
    assert once == twice == shuffled


@SETTINGS
@given(rows=views_rows, parts=st.integers(1, 5))
def test_rankings_do_not_depend_on_partitioning(spark, rows, parts):
    views = as_views(spark, rows)
    a = sorted(tuple(r) for r in ranking.top_k_per_window(views, "item_id", k=2).collect())
    b = sorted(tuple(r) for r in ranking.top_k_per_window(views.repartition(parts), "item_id",
                                                           k=2).collect())
    assert a == b
