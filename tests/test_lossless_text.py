"""Values and records with unusual text, all made up here, through readers and writers."""

import base64
import datetime as dt

import pytest

from shoplens.plans.ratings import read_exported_csv
from shoplens.sinks.files import export_csv
from shoplens.sources.files import read_event_stream, read_items
from shoplens.sources.records import decode_delivery_records
from shoplens.sources.schemas import VIEW_EVENT_SCHEMA

VALUES = [" 17", "17", "a,b", 'say "hi"', "two\nlines", "back\\", ""]


def test_exported_ratings_keep_item_ids(spark, scratch):
    rows = spark.createDataFrame([(value, 1.5) for value in VALUES], "item_id string, average_rating double")
    export_csv(rows, f"{scratch}/results")
    assert sorted(r.item_id for r in read_exported_csv(spark, f"{scratch}/results").collect()) == sorted(VALUES)


def test_catalog_reader_keeps_quoted_line_breaks(spark, scratch):
    with open(f"{scratch}/items.csv", "w", newline="") as file:
        file.write('item_id,title,description,category\n 17,"two\nlines","a ""b"", c\\",3\n')
    assert [tuple(r) for r in read_items(spark, scratch).collect()] == [
        (" 17", "two\nlines", 'a "b", c\\', "3")]


@pytest.mark.parametrize("payload, malformed, user_ip", [
    (b'{"user_ip":"1.1.1.1"}\n', False, "1.1.1.1"),
    (b'{"user_ip":5}', False, None),
    (b'{"user_ip":{"a":1}}', False, None),
    (b'{"user_ip":"1"}{"user_ip":"2"}', True, None),
    (b'{"user_ip":"1"} junk', True, None),
    (b'{"user_ip":"1"},{"user_ip":"2"}', True, None),
    (b'{"user_ip":"1"}]', True, None),
    (b'{"user_ip":"1"}}', True, None),
    (b'{"user_ip":"\xff"}', True, None),
    (b'["user_ip"]', True, None),
])
def test_records_hold_exactly_one_object(spark, payload, malformed, user_ip):
    record = ("r1", "views", 1, dt.datetime(2026, 3, 1), base64.b64encode(payload).decode())
    row = decode_delivery_records(spark.createDataFrame(
        [record], "record_id string, stream string, batch_id long, arrived_at timestamp, data string")).first()
    assert (row.malformed, row.user_ip) == (malformed, user_ip)


def test_event_stream_reads_whole_seconds_and_fractions(spark, scratch):
    times = ["2026-03-01T10:00:01Z", "2026-03-01T10:00:01.250Z"]
    with open(f"{scratch}/views.json", "w") as file:
        file.writelines(f'{{"item_id":"1","timestamp":"{t}","arrived_at":"{t}"}}\n' for t in times)
    query = (read_event_stream(spark, scratch, VIEW_EVENT_SCHEMA).writeStream.format("memory")
             .queryName("event_times").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.timestamp.microsecond for r in spark.table("event_times").collect()) == [0, 250000]
