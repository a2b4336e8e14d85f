"""Streaming jobs on small hand-made streams: restarts, live blocklist, rankings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import ranking
from shoplens.plans.blocking import refresh_from_archive
from shoplens.sinks.files import read_archive_day, save_blocklist
from shoplens.sources.files import read_event_stream
from shoplens.sources.schemas import (BLOCKLIST_LOG_SCHEMA, REVIEW_FIELDS, VIEW_EVENT_SCHEMA,
                                      VIEW_SCHEMA)
from shoplens.streaming import jobs
from shoplens.streaming.batches import write_batch_once

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_file(spark, folder, name, rows):
    df = spark.createDataFrame(rows, VIEW_EVENT_SCHEMA)
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def view(item, ip, ts, arrived):
    return (item, ip, "other", "1", None if ts is None else at(ts), at(arrived))


def stream_of(spark, folder):
    return (spark.readStream.schema(VIEW_EVENT_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(f"{folder}/part-*"))


def test_filter_and_archive_survive_a_restart(spark, scratch):
    source, blocklist = f"{scratch}/source", f"{scratch}/blocklist"
    write_file(spark, source, "part-00000", [view("1", "a", 10, 11), view("2", "b", 20, 21),
                                             view("3", None, None, 30), view("3", "b", 25, 26)])
    ckpt = dict(handoff=f"{scratch}/handoff", checkpoint=f"{scratch}/ck1")
    jobs.start_view_filter(stream_of(spark, source), blocklist, available_now=True,
                           **ckpt).awaitTermination()
    # "b" is blocked from second 100 on, written while the job is stopped.
    save_blocklist(spark.createDataFrame([("b", int(at(10_000).timestamp()), at(100))],
                                         BLOCKLIST_LOG_SCHEMA), blocklist, "append")
    write_file(spark, source, "part-00001", [view("4", "b", 150, 151), view("5", "a", 160, 161)])
    jobs.start_view_filter(stream_of(spark, source), blocklist, available_now=True,
                           **ckpt).awaitTermination()
    for _ in range(2):
        jobs.start_archive(spark, f"{scratch}/handoff", VIEW_EVENT_SCHEMA, f"{scratch}/archive",
                           f"{scratch}/ck2", available_now=True).awaitTermination()
    got = sorted(r.item_id for r in
                 jobs.read_archive_rows(spark, f"{scratch}/archive", VIEW_EVENT_SCHEMA).collect())
    assert got == ["1", "2", "3", "3", "5"]


def test_stream_ranking_equals_batch(spark, scratch):
    source = f"{scratch}/source"
    rows = []
    # Window 0: item 1 twice, item 2 once, one view arriving too late (counts
    # nowhere), one view from a clock 2 hours ahead (counts in its window).
    rows += [view("1", "a", 5, 6), view("1", "a", 50, 55), view("2", "a", 30, 31)]
    rows += [view("2", "a", 40, 180)]
    rows += [view("7", "a", 7200 + 3, 60)]
    # Window 1 (60..120): a view arriving just in time (before 120 + 120).
    rows += [view("3", "a", 61, 239.9), view("3", "a", 119, 130), view("9", "a", 70, 71)]
    write_file(spark, source, "part-00000", rows[:4])
    write_file(spark, source, "part-00001", rows[4:])
    # End of replay: arrives far in the future, never counted itself.
    write_file(spark, source, "part-00002", [view("1", None, 0, 10 ** 9)])
    jobs.start_top_k(stream_of(spark, source), "item_id", f"{scratch}/rankings",
                     f"{scratch}/ck", available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_rankings(spark, f"{scratch}/rankings",
                                                      "item_id").collect())
    every = spark.createDataFrame(rows, VIEW_EVENT_SCHEMA)
    counted = every.where(ranking.counted_in_time(every))
    expected = sorted(tuple(r) for r in ranking.top_k_per_window(counted, "item_id").collect())
    assert got == expected
    assert ("1", 2) in [(r[2], r[3]) for r in got]
    assert all(r[2] != "2" or r[3] == 1 for r in got)


def test_alerts_once_per_window(spark, scratch):
    source = f"{scratch}/source"
    busy = [view(str(i % 10), "a", 1, 2) for i in range(1001)]
    write_file(spark, source, "part-00000", busy + [view("x", "a", 61, 62)])
    write_file(spark, source, "part-00001", [view("1", None, 0, 10 ** 9)])
    jobs.start_top_k(stream_of(spark, source), "item_id", f"{scratch}/rankings",
                     f"{scratch}/ck", alerts=f"{scratch}/outbox",
                     available_now=True).awaitTermination()
    alerts = jobs.read_alerts(spark, f"{scratch}/outbox").collect()
    assert [(a.top_10_views_count, a.message) for a in alerts] == [
        (1001, '{"default":"Too many views for top 10 items: 1001"}')]
    assert alerts[0].window_start == dt.datetime(2026, 3, 1, 0, 0)


def test_pipelines_run_continuously(spark, scratch):
    from pyspark.sql import functions as F

    source, blocklist = f"{scratch}/source", f"{scratch}/blocklist"
    write_file(spark, source, "part-00000", [view("1", "a", 5, 6), view("2", "b", 7, 8),
                                             view("2", "c", 9, 10)])
    write_file(spark, source, "part-00001", [view("1", None, 0, 10 ** 9)])
    save_blocklist(spark.createDataFrame([("b", int(at(10_000).timestamp()), None)],
                                         BLOCKLIST_LOG_SCHEMA), blocklist, "upsert")
    items = spark.createDataFrame([("1", "t", "d", "7"), ("2", "t", "d", "8")],
                                  "item_id string, title string, description string, "
                                  "category string")
    ingest = jobs.start_ingest_views(spark, stream_of(spark, source), blocklist,
                                     f"{scratch}/ingest")
    trends = jobs.start_monitor_trends(spark, stream_of(spark, source), blocklist, items,
                                       f"{scratch}/trends", interval="1 second")
    try:
        for query in ingest + trends:
            query.processAllAvailable()
        for query in trends[1:]:
            query.processAllAvailable()
    finally:
        for query in ingest + trends:
            query.stop()
    archived = jobs.read_archive_rows(spark, f"{scratch}/ingest/archive", VIEW_EVENT_SCHEMA)
    assert sorted(r.item_id for r in archived.collect()) == ["1", "1", "2"]
    top = jobs.read_rankings(spark, f"{scratch}/trends/top-items", "item_id")
    assert sorted((r.item_id, r.views_count) for r in top.collect()) == [("1", 1), ("2", 1)]
    cats = jobs.read_rankings(spark, f"{scratch}/trends/top-categories", "category")
    assert sorted((r.category, r.views_count) for r in cats.where(F.col("rank") > 0)
                  .collect()) == [("7", 1), ("8", 1)]


def test_each_window_is_published_once_however_the_stream_is_cut(spark, scratch):
    source, ranked = f"{scratch}/source", f"{scratch}/rankings"
    run = lambda: jobs.start_top_k(stream_of(spark, source), "item_id", ranked, f"{scratch}/ck",
                                   alerts=f"{scratch}/outbox", available_now=True).awaitTermination()
    # One item has most of the traffic, and the newest arrival falls on the closing time.
    write_file(spark, source, "part-00000", [view("1", "a", 5, 6)] * 700 + [view("2", "a", 9, 10)])
    run()
    write_file(spark, source, "part-00001", [view("1", "a", 6, 90)] * 400 + [view("3", "a", 170, 180)])
    run()
    # A file that comes out of order after its window was published.
    write_file(spark, source, "part-00002", [view("1", "a", 7, 91)] * 3)
    write_file(spark, source, "part-00003", [view("1", None, 0, 10 ** 9)])
    run()
    got = jobs.read_rankings(spark, ranked, "item_id").orderBy("window_start", "rank").collect()
    assert [(r["rank"], r.item_id, r.views_count) for r in got] == [(1, "1", 1100), (2, "2", 1), (1, "3", 1)]
    assert [a.top_10_views_count for a in jobs.read_alerts(spark, f"{scratch}/outbox").collect()] == [1101]
    late = spark.read.parquet(f"{ranked}-late").collect()
    assert [(r.key, r.views_count) for r in late] == [("1", 3)]


def test_a_failed_attempt_is_never_read(spark, scratch):
    handoff = f"{scratch}/handoff"
    rows = spark.createDataFrame([view("1", "a", 5, 6)], VIEW_EVENT_SCHEMA)
    rows.write.parquet(f"{handoff}/_attempt-0-made-up")  # as a lost driver would leave it
    assert write_batch_once(rows, handoff, 0)
    assert not write_batch_once(rows, handoff, 0)
    jobs.start_archive(spark, handoff, VIEW_EVENT_SCHEMA, f"{scratch}/archive", f"{scratch}/ck",
                       available_now=True).awaitTermination()
    assert jobs.read_archive_rows(spark, f"{scratch}/archive", VIEW_EVENT_SCHEMA).count() == 1


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_nightly_check_feeds_the_filter(spark, scratch, mode):
    source, blocklist, archive = (f"{scratch}/{name}" for name in ("source", "blocklist", "archive"))
    day = 86400
    run_at = 23 * 3600  # the check's time of day

    def ingest(number, rows):
        write_file(spark, source, f"part-{number:05d}", rows)
        jobs.start_view_filter(stream_of(spark, source), blocklist, f"{scratch}/handoff",
                               f"{scratch}/ck1", available_now=True).awaitTermination()
        jobs.start_archive(spark, f"{scratch}/handoff", VIEW_EVENT_SCHEMA, archive, f"{scratch}/ck2",
                           available_now=True).awaitTermination()

    def check(number):
        refresh_from_archive(spark, archive, blocklist, (T0 + dt.timedelta(days=number)).date(),
                             int(at(number * day + run_at).timestamp()), mode)

    ingest(0, [view("early", "bot", 50, 51)] * 6 + [view("early", "guest", 70, 71)])
    check(0)
    # In the second file one view arrived before the flag; the others lie within the block.
    ingest(1, [view("before", "bot", 60, run_at - 1), view("blocked", "bot", run_at, run_at)]
           + [view("blocked", "bot", day + 5, day + 6)] * 9 + [view("free", "guest", day, day + 1)])
    check(1)  # what was dropped doesn't prolong the block
    ingest(2, [view("after", "bot", day + run_at, day + run_at)])
    got = sorted(r.item_id for r in jobs.read_archive_rows(spark, archive, VIEW_EVENT_SCHEMA).collect())
    assert got == ["after", "before"] + ["early"] * 7 + ["free"]


def test_a_day_is_read_from_its_own_folders(spark, scratch):
    rows = [view("1", "a", 5, 6), view("2", "a", 86400, 86401), view("3", "a", None, 7)]
    write_file(spark, f"{scratch}/handoff", "microbatch=0", rows)
    jobs.start_archive(spark, f"{scratch}/handoff", VIEW_EVENT_SCHEMA, f"{scratch}/archive",
                       f"{scratch}/ck", available_now=True).awaitTermination()
    found = read_archive_day(spark, f"{scratch}/archive", VIEW_EVENT_SCHEMA, T0.date())
    assert [r.item_id for r in found.collect()] == ["1"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_event_streams_read_whole_and_fractional_seconds(spark, scratch):
    # made-up events in the producers' form
    views = ['{"item_id":" 7","user_ip":null,"device_type":"","device_id":"1","timestamp":"2026-03-01T00:00:01Z"}',
             '{"timestamp":"2026-03-01T00:00:01.000250Z","device_id":"1","item_id":"8"}']
    review = ('{"item_id":"7","timestamp":null,"review_title":"a \\"b\\"","review_text":"c\\nd",'
              '"review_stars":4}')
    schema = type(VIEW_SCHEMA)(VIEW_SCHEMA.fields + REVIEW_FIELDS)

    def run():
        events = jobs.all_events(read_event_stream(spark, f"{scratch}/views", VIEW_SCHEMA),
                                 read_event_stream(spark, f"{scratch}/reviews", schema))
        jobs.start_event_store(events, f"{scratch}/events", f"{scratch}/ck",
                               available_now=True).awaitTermination()

    spark.createDataFrame([(line,) for line in views[:1]], "value string").write.text(f"{scratch}/views")
    spark.createDataFrame([(review,)], "value string").write.text(f"{scratch}/reviews")
    run()
    spark.createDataFrame([(views[1],)], "value string").write.mode("append").text(f"{scratch}/views")
    run()
    run()
    got = {(r.stream, r.item_id, r.device_type, r.timestamp, r.review_text)
           for r in spark.read.parquet(f"{scratch}/events").collect()}
    second = dt.datetime(2026, 3, 1, 0, 0, 1)
    assert got == {("views", " 7", "", second, None),
                   ("views", "8", None, second.replace(microsecond=250), None),
                   ("reviews", "7", None, None, "c\nd")}
    assert spark.read.parquet(f"{scratch}/events").count() == 3


def test_streamed_archives_are_compressed(spark, scratch):
    views = spark.createDataFrame([("a", "x", "other", "1", None, None)] * 3, VIEW_EVENT_SCHEMA)
    write_batch_once(views, f"{scratch}/handoff", 0)
    jobs.start_archive(spark, f"{scratch}/handoff", VIEW_EVENT_SCHEMA, f"{scratch}/archive", f"{scratch}/ck",
                       available_now=True).awaitTermination()
    archived = jobs.read_archive_rows(spark, f"{scratch}/archive", VIEW_EVENT_SCHEMA)
    names = archived.select(F.input_file_name()).collect()
    assert len(names) == 3 and all(name.endswith(".json.gz") for name, in names)
