"""Boundary cases of each rule, on small rows built here."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions import split_title_body, text_after_first_tab, word_tokens
from shoplens.operators import abuse, blocklist as bl, ranking, ratings, reports
from shoplens.sinks.files import read_blocklist, save_blocklist
from shoplens.sources.records import decode_delivery_records
from shoplens.sources.schemas import VIEW_EVENT_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 14, 6, 29, 55, tzinfo=UTC)


def views(spark, rows):
    """rows: (item_id, user_ip, seconds after BASE or None[, arrival offset])."""
    data = []
    for row in rows:
        item, ip, sec = row[:3]
        arrive = row[3] if len(row) > 3 else (sec or 0)
        ts = None if sec is None else BASE + dt.timedelta(seconds=sec)
        data.append((item, ip, "other", "1", ts, BASE + dt.timedelta(seconds=arrive)))
    return spark.createDataFrame(data, VIEW_EVENT_SCHEMA)


def flagged(df):
    return sorted(r.user_ip for r in abuse.suspicious_ips(df).collect())


def spread_views(ip, count, seconds):
    """``count`` views of one IP, evenly over a span that both its ends belong to."""
    return [(str(n % 7), ip, n * (seconds - 1) // max(1, count - 1)) for n in range(count)]


@pytest.mark.parametrize("count, seconds, blocked", [
    (50, 10, True), (49, 10, False), (301, 60, True), (299, 60, False)])
def test_rate_rule_at_the_limit_of_five_per_second(spark, count, seconds, blocked):
    rows = spread_views("10.0.0.9", count, seconds) + spread_views("10.0.0.8", 12, 40)
    assert flagged(views(spark, rows)) == (["10.0.0.9"] if blocked else [])


@pytest.mark.parametrize("rows, expected", [
    ([("1", "x", 0)] * 4, []),
    ([("1", "x", 0)] * 100 + [("1", "x", 3600)], []),
    ([("1", "x", 0.9)] * 3 + [("1", "x", 1.1)] * 2, []),
    ([("1", "x", 0)] * 4 + [("1", "x", None)], ["x"]),
    ([("1", "x", None)] * 9, []),
])
def test_rate_rule_edges(spark, rows, expected):
    assert flagged(views(spark, rows)) == expected


def test_null_ip_never_flagged(spark):
    assert flagged(views(spark, [("1", None, 0)] * 10)) == []


def log(spark, rows):
    return spark.createDataFrame(rows, "user_ip string, expires_on bigint, listed_at timestamp")


def test_expiry_boundary(spark):
    now = 1_000_000
    listed = dt.datetime(1970, 1, 1, tzinfo=UTC)
    entries = log(spark, [("a", now - 1, listed), ("b", now, listed), ("c", now + 1, listed),
                          ("d", now + 5, None), ("e", now + 5, dt.datetime(2030, 1, 1, tzinfo=UTC))])
    active = bl.blocked_ips_at(entries, F.timestamp_seconds(F.lit(now)))
    assert sorted(r.user_ip for r in active.collect()) == ["c", "d"]


def test_tag_keeps_row_count_with_overlapping_entries(spark):
    t0 = BASE
    entries = log(spark, [("b", int(t0.timestamp()) + 100, t0 - dt.timedelta(seconds=10)),
                          ("b", int(t0.timestamp()) + 200, t0 - dt.timedelta(seconds=5)),
                          ("b", int(t0.timestamp()) + 200, t0 - dt.timedelta(seconds=5))])
    df = views(spark, [("1", "b", 0, 50), ("1", "b", 0, 150), ("1", "b", 0, 250),
                       ("1", None, 0, 50), ("1", "b ", 0, 50)])
    tagged = bl.tag_blocked_at(df, entries, "arrived_at")
    got = sorted((r.user_ip or "", r.blocked) for r in tagged.collect())
    assert got == [("", False), ("b", False), ("b", True), ("b", True), ("b ", False)]
    assert bl.drop_blocked_at(df, entries, "arrived_at").count() == 3


def test_empty_blocklist_keeps_everything(spark):
    df = views(spark, [("1", "a", 0), ("2", None, 1)])
    empty = log(spark, [])
    assert bl.drop_blocked(df, bl.blocked_ips_at(empty, F.current_timestamp())).count() == 2
    tagged = bl.tag_blocked_at(df, empty, "arrived_at")
    assert [r.blocked for r in tagged.collect()] == [False, False]


def test_ties_go_to_the_smaller_string_key(spark):
    rows = [(str(i), "ip", 0) for i in range(1, 9) for _ in range(6)]
    rows += [(item, "ip", 1) for item in ("9", "10", "11") for _ in range(5)]
    top = ranking.top_k_per_window(views(spark, rows), "item_id").collect()
    ids = [r.item_id for r in sorted(top, key=lambda r: r.rank)]
    assert ids == ["1", "2", "3", "4", "5", "6", "7", "8", "10", "11"]


def test_window_edges(spark):
    df = views(spark, [("1", "ip", 4), ("1", "ip", 5)])
    counts = ranking.window_counts(df, "item_id").collect()
    assert sorted(r.views_count for r in counts) == [1, 1]
    assert all(r.window_start.second == 0 for r in counts)


def test_alert_boundary(spark):
    counts = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC), "a", 1000),
         (dt.datetime(2026, 3, 1, 0, 1, tzinfo=UTC), "a", 1001),
         (dt.datetime(2026, 3, 1, 0, 2, tzinfo=UTC), "a", 600),
         (dt.datetime(2026, 3, 1, 0, 2, tzinfo=UTC), "b", 401)],
        "window_start timestamp, item_id string, views_count bigint")
    ranked = ranking.rank_per_window(counts, "item_id")
    alerts = ranking.popularity_alerts(ranked).withColumn("message", ranking.alert_message())
    got = sorted((r.top_10_views_count, r.message) for r in alerts.collect())
    assert got == [(1001, '{"default":"Too many views for top 10 items: 1001"}'),
                   (1001, '{"default":"Too many views for top 10 items: 1001"}')]


def test_late_views(spark):
    # BASE + 5 s is 6:30:00, so the window ends at BASE + 65 s and a view is
    # late from BASE + 185 s on.
    df = views(spark, [("1", "ip", 5, 5), ("1", "ip", 5, 184.5), ("1", "ip", 5, 185),
                       ("1", "ip", 5, 300.7)])
    late = ranking.late_views_per_window(df).collect()
    assert [(r.late_views, r.max_delay_seconds) for r in late] == [(2, 235)]


def test_blank_rule_and_full_text(spark):
    df = spark.createDataFrame([("", ""), (" ", ""), (None, "x"), ("a", "")],
                               "review_title string, review_text string")
    from shoplens.functions import full_text, is_blank
    got = [(r.t, r.b) for r in df.select(full_text().alias("t"), is_blank().alias("b")).collect()]
    assert got == [(" ", True), ("  ", False), (None, False), ("a ", False)]


def test_tokens(spark):
    df = spark.createDataFrame([("Don't a_b I 42 café",), (None,), ("!!",)], "t string")
    got = [r.tok for r in df.select(word_tokens("t").alias("tok")).collect()]
    assert got == [["don", "a_b", "42", "café"], None, []]


def test_text_after_tab_and_split(spark):
    # made-up corpus lines for the test
    df = spark.createDataFrame([("spam\tWin  A\tPrize now\r",), ("no tab here",), ("",),
                                ("ham\tone two",)], "line string")
    msg = df.select(F.lower(text_after_first_tab("line")).alias("m"))
    title, body = split_title_body("m")
    got = [tuple(r) for r in msg.select("m", title, body).collect()]
    assert got == [("win  a\tprize now", "win a prize", "now"),
                   ("no tab here", "no tab here", ""), ("", "", ""),
                   ("one two", "one two", "")]


def test_average_ratings(spark):
    df = spark.createDataFrame([("a", 0), ("a", 5), ("a", None), ("b", None)],
                               "item_id string, review_stars int")
    got = sorted((r.item_id, r.average_rating) for r in reports.average_ratings(df).collect())
    assert got == [("a", 2.5), ("b", None)]


def test_rating_merge_and_rerun(spark):
    old = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "item_id string, average_rating double")
    new = spark.createDataFrame([("b", 3.0), ("c", None)], "item_id string, average_rating double")
    merged = ratings.merge_ratings(old, new)
    expected = [("a", 1.0), ("b", 3.0), ("c", None)]
    assert sorted(tuple(r) for r in merged.collect()) == expected
    again = ratings.merge_ratings(merged, new)
    assert sorted(tuple(r) for r in again.collect()) == expected
    changes = sorted(tuple(r) for r in ratings.rating_changes(old, new).collect())
    assert changes == [("a", "kept", 1.0, None), ("b", "replaced", 2.0, 3.0),
                       ("c", "added", None, None)]


def test_blocklist_modes(spark, scratch):
    rows = spark.createDataFrame([("a", 10), ("b", 20)], "user_ip string, expires_on bigint")
    save_blocklist(rows, f"{scratch}/keyed", "upsert")
    later = spark.createDataFrame([("b", 30), ("c", 40)], "user_ip string, expires_on bigint")
    save_blocklist(later, f"{scratch}/keyed", "upsert")
    save_blocklist(later, f"{scratch}/keyed", "upsert")
    got = sorted(tuple(r) for r in read_blocklist(spark, f"{scratch}/keyed")
                 .select("user_ip", "expires_on").collect())
    assert got == [("a", 10), ("b", 30), ("c", 40)]
    with pytest.raises(ValueError):
        save_blocklist(rows, f"{scratch}/x", "replace")


def _b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def test_decode_records(spark):
    # made-up delivery payloads for the test, including broken ones
    good = _b64('{"item_id": "1", "user_ip": "1.2.3.4", "device_type": "other", '
                '"device_id": "7", "timestamp": "2026-03-01T00:07:11Z", '
                '"review_title": "a b c", "review_text": "", "review_stars": "4"}\n')
    rows = [("r1", "reviews", 1, good), ("r2", "views", 1, "!!not base64"),
            ("r3", "views", 1, _b64('{"item_id": "1", "user_')),
            ("r4", "views", 1, _b64('{"User_IP": "9.9.9.9"}\n')),
            ("r5", "views", 1, good)]
    df = spark.createDataFrame(rows, "record_id string, stream string, batch_id bigint, data string")
    out = {r.record_id: r for r in decode_delivery_records(df).collect()}
    assert not out["r1"].malformed and out["r1"].user_ip == "1.2.3.4"
    assert out["r1"].review_stars is None and out["r1"].review_title == "a b c"
    assert out["r1"].timestamp == dt.datetime(2026, 3, 1, 0, 7, 11)
    assert out["r2"].malformed and out["r3"].malformed
    assert not out["r4"].malformed and out["r4"].user_ip is None
    assert out["r5"].review_title is None and out["r5"].item_id == "1"


def test_record_verdict_needs_a_text_user_ip(spark):
    from shoplens.plans.records import view_record_verdicts

    # made-up delivery payloads for the test
    rows = [("a", 1, _b64('{"user_ip": "1.2.3.4"}\n')), ("b", 1, _b64('{"user_ip": 5}\n')),
            ("c", 1, _b64('{"user_ip": null}\n')), ("d", 1, _b64('{"ip": "1.2.3.4"}\n')),
            ("e", 1, _b64('[{"user_ip": "1.2.3.4"}]\n')),
            ("f", 1, _b64('{"user_ip": "9.9.9.9"}\n'))]
    df = spark.createDataFrame(rows, "record_id string, batch_id bigint, data string") \
        .withColumn("arrived_at", F.timestamp_seconds(F.lit(1_000)))
    blocklist = spark.createDataFrame([("9.9.9.9", 10_000, None)],
                                      "user_ip string, expires_on bigint, listed_at timestamp")
    got = {r.record_id: (r.result, r.reason)
           for r in view_record_verdicts(df, blocklist).collect()}
    assert got == {"a": ("Ok", None), "b": ("Dropped", "malformed"),
                   "c": ("Dropped", "malformed"), "d": ("Dropped", "malformed"),
                   "e": ("Dropped", "malformed"), "f": ("Dropped", "blocked_ip")}
