"""Writers and readers: JDBC copy, rating exports and merges, archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans import ratings
from shoplens.sinks.files import archive_events, list_versions, read_archive, read_latest_version
from shoplens.sources import files, tables
from shoplens.sources.schemas import VIEW_EVENT_SCHEMA, VIEW_SCHEMA


def test_publish_then_rerun_changes_nothing(spark, sf0001, scratch):
    table, prefix, ck = f"{scratch}/table", f"{scratch}/results", f"{scratch}/ck"
    reviews = tables.review_events(spark, sf0001)
    first = ratings.publish_ratings(spark, reviews, table, prefix, ck)
    versions = list_versions(spark, table)
    rows = sorted(tuple(r) for r in first.collect())
    ratings.merge_exports_into_table(spark, prefix, table, ck)
    assert list_versions(spark, table) == versions
    assert sorted(
        tuple(r) for r in read_latest_version(spark, table).select("item_id", "average_rating").collect()) == rows


def test_exported_csv_reads_back(spark, sf0001, scratch):
    prefix = f"{scratch}/results"
    averages = ratings.new_averages(tables.review_events(spark, sf0001))
    ratings.export_csv(averages, prefix)
    back = {r.item_id: r.average_rating for r in ratings.read_exported_csv(spark, prefix).collect()}
    for r in averages.collect():
        if r.average_rating is None:
            assert back[r.item_id] == ""
        else:
            assert abs(float(back[r.item_id]) - r.average_rating) <= 1e-12 * abs(r.average_rating)


def test_archive_round_trip_keeps_microseconds(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [("1", "a", "other", "1", t, t), ("2", None, None, None, None, t)]
    events = spark.createDataFrame(rows, VIEW_EVENT_SCHEMA)
    archive_events(events, f"{scratch}/archive")
    back = read_archive(spark, f"{scratch}/archive", VIEW_EVENT_SCHEMA)
    got = sorted((r.item_id, r.timestamp, r.hour) for r in back.collect())
    assert got == [("1", dt.datetime(2026, 3, 1, 10, 0, 0, 123456), 10), ("2", None, None)]


def test_missing_day_reads_empty(spark, scratch):
    df = files.read_view_day(spark, f"{scratch}/nothing-here", dt.date(2026, 3, 14))
    assert df.count() == 0 and df.schema == VIEW_SCHEMA
    assert df.where(F.col("item_id").isNotNull()).count() == 0
