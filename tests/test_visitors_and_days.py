"""Reports on visitors and items, and tables by day, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.operators import also_viewed, bursts, facts, reports, visitors, visits
from shoplens.operators.components import linked_groups
from shoplens.functions import utc_day
from shoplens.plans import blocking
from shoplens.sinks import days as day_tables
from shoplens.sinks import files as sinks
from shoplens.sinks.files import archive_events
from shoplens.sources.files import read_items
from shoplens.sources.schemas import BLOCKLIST_LOG_SCHEMA, VIEW_EVENT_SCHEMA
from shoplens.streaming import compaction
from shoplens.streaming.windows import STATE_SCHEMA, completed_windows
from shoplens.streaming.batches import read_batch

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def view(item, ip, seconds, device="1", kind="other"):
    time = None if seconds is None else START + dt.timedelta(seconds=seconds)
    return (item, ip, kind, device, time, START)


def views_of(spark, rows):
    return spark.createDataFrame(rows, VIEW_EVENT_SCHEMA)


@pytest.mark.parametrize("many_items", [2, 20, 10_000])
def test_also_viewed_equals_counting_pairs(spark, monkeypatch, many_items):
    """One visitor has seen every item; it is counted by blocks, as pairs, or with half of the others."""
    monkeypatch.setattr(also_viewed, "BLOCK_ITEMS", 30)
    choose = random.Random(1)
    items = [str(i) for i in range(80)] + ["é", "", " 7"]
    seen = {f"ip{n}": set(choose.sample(items, choose.choice([1, 2, 3, 15]))) for n in range(40)} | {"all": set(items)}
    rows = [view(item, ip, 0) for ip, mine in seen.items() for item in mine for _ in range(choose.choice([1, 2]))]
    counts = defaultdict(Counter)
    for mine in seen.values():
        for one in mine:
            counts[one].update(mine - {one})
    expected = {(one, rank, other, n) for one, others in counts.items() for rank, (other, n) in enumerate(
        sorted(others.items(), key=lambda pair: (-pair[1], pair[0]))[:10], 1)}
    found = also_viewed.also_viewed_items(views_of(spark, [*rows, view(None, "all", 0), view("1", None, 0)]),
                                          many_items=many_items)
    assert {tuple(row) for row in found.collect()} == expected


def test_also_viewed_counts_in_small_portions_without_joining_visitors_to_themselves(spark, monkeypatch):
    monkeypatch.setattr(also_viewed, "_CELLS", 12)
    monkeypatch.setattr(also_viewed, "_PAIRS_AT_ONCE", 2)
    rows = [view(item, ip, 0) for ip, items in {"a": "1234", "b": "124", "c": "45", "d": "6"}.items() for item in items]
    found = also_viewed.also_viewed_items(views_of(spark, rows), k=2)
    assert {tuple(row) for row in found.collect()} == {
        ("1", 1, "2", 2), ("1", 2, "4", 2), ("2", 1, "1", 2), ("2", 2, "4", 2), ("3", 1, "1", 1), ("3", 2, "2", 1),
        ("4", 1, "1", 2), ("4", 2, "2", 2), ("5", 1, "4", 1)}
    assert "Join Inner, (user_ip" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_burst_is_found_whatever_comes_later(spark):
    burst = [view("1", "hidden", 3599.5 + k * 0.2) for k in range(5)]  # across a full hour
    rows = burst + [view("1", "hidden", 90_000)] + [view("1", "slow", k) for k in range(50)]
    rows += [view("1", "copies", 5)] * 5 + [view("1", "edge", k * 0.25) for k in range(4)] + [view("1", "edge", 1.0)]
    found = {r.user_ip: (r.peak_start.timestamp() - START.timestamp(), r.peak_views)
             for r in bursts.burst_ips(views_of(spark, rows)).collect()}
    assert found == {"hidden": (3599.5, 5), "copies": (5, 5)}


def test_surges_stand_out_from_the_hour_before(spark):
    crowd = lambda item, minute, size: [view(item, f"ip{n}", minute * 60 + n % 60) for n in range(size)]
    rows = [v for minute in range(130) for v in crowd("steady", minute, 12)]
    rows += crowd("sudden", 70, 10) + crowd("sudden", 71, 10) + [view("clicks", "bot", 4000)] * 99
    rows += [v for minute in range(31) for v in crowd("half", minute, 3)] + crowd("half", 59, 15) + crowd("half", 60, 16)
    found = {(r.item_id, int(r.minute_start.timestamp() - START.timestamp()) // 60): r.usual_viewers
             for r in bursts.item_surges(views_of(spark, rows)).collect()}
    assert all(minute < 60 for item, minute in found if item == "steady")
    assert {key: usual for key, usual in found.items() if key[0] != "steady"} == {
        ("sudden", 70): 0, ("sudden", 71): 0, ("half", 60): 3}


def test_ips_are_linked_over_rare_devices_only(spark):
    rows = [view("1", ip, 0, device) for device, ips in {
        "a": ["9.1", "9.2"], "b": ["9.2", "9.3"], "common": [f"9.{n}" for n in range(20, 32)],
        "c": ["9.40", "8.1"], "d": ["x", "x"]}.items() for ip in ips]
    blocked = spark.createDataFrame([("9.3",), ("9.3",), ("9.20",), (None,)], "user_ip string")
    found = {tuple(r) for r in visitors.linked_ips(views_of(spark, rows), blocked).collect()}
    assert found == {("9.1", "9.1", False, 1), ("9.2", "9.1", False, 1), ("9.3", "9.1", True, 1)}


@pytest.mark.parametrize("tasks", [1, 8])
def test_components_equal_a_walk_over_the_links(spark, tasks):
    choose = random.Random(tasks)
    links = [(n, n + 1) for n in range(60)] + [tuple(choose.sample(range(100, 400), 2)) for _ in range(170)] + [(7, 7)]
    choose.shuffle(links)
    group = {end: end for link in links for end in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    names = {n: f"{n:03}" for n in group}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(tasks == 1).lower())
    try:
        found = linked_groups(spark.createDataFrame([(a, b) for a, b in links], "a long, b long"))
        assert {r.id: r.group for r in found.collect()} == group
        found = linked_groups(spark.createDataFrame([(names.get(a), names.get(b)) for a, b in links], "a string, b string"))
        assert {r.id: r.group for r in found.collect()} == {names[n]: names[g] for n, g in group.items()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_visitors_over_any_days_come_from_stored_summaries(spark, scratch):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 5)
    seen = {0: range(3000), 1: range(1000, 4000), 3: range(7)}
    rows = [view("1", f"ip{n}", day * 86400 + 5) for day, ips in seen.items() for n in ips] + [view("1", None, 5)]
    table = f"{scratch}/visitors"
    visitors.save_visitor_summaries(views_of(spark, rows), table, first, last)
    before = day_tables.stored_days(spark, table)
    visitors.save_visitor_summaries(views_of(spark, rows), table, dt.date(2026, 3, 4), dt.date(2026, 3, 4))
    after = day_tables.stored_days(spark, table)
    assert {day for day in before if before[day] != after[day]} == {dt.date(2026, 3, 4)}
    found = {(r.first_day.day - 1, r.last_day.day - 1): r.est_visitors
             for r in visitors.visitors_by_range(spark, table, first, last).collect()}
    assert len(found) == 15
    for (begin, end), estimate in found.items():
        exact = len(set().union(*(seen.get(day, ()) for day in range(begin, end + 1))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_one_day_of_the_item_table_is_rebuilt_alone(spark, scratch):
    rows = [view("1", "a", 0), view("1", "a", 5), view("2", "b", 86400), view("2", None, 86400 * 2)]
    reviews = spark.createDataFrame([("1", START, 0), ("1", START, None), ("3", START, None)],
                                    "item_id string, timestamp timestamp, review_stars int")
    items = spark.createDataFrame([("1", "t", "c"), ("1", "t", "c")], "item_id string, title string, category string")
    table = f"{scratch}/facts"
    facts.save_item_days(facts.item_day_facts(views_of(spark, rows), reviews, items), table)
    before = day_tables.stored_days(spark, table)
    # The rebuilt day has no event left.
    facts.rebuild_item_days(views_of(spark, rows[:2]), reviews, items, table, dt.date(2026, 3, 2), dt.date(2026, 3, 2))
    after = day_tables.stored_days(spark, table)
    assert after == {day: folder for day, folder in before.items() if day != dt.date(2026, 3, 2)}
    assert sorted(tuple(r)[1:] for r in facts.read_item_days(spark, table).collect()) == [
        ("1", "t", "c", 2, 1, 2, 0.0), ("2", None, None, 1, 0, 0, None), ("3", None, None, 0, 0, 1, None)]


def test_an_archive_is_compacted_once_though_a_run_stops_midway(spark, scratch, monkeypatch):
    archive, table = f"{scratch}/archive", f"{scratch}/table"
    run = lambda: compaction.start_compaction(spark, archive, table, f"{scratch}/checkpoint").awaitTermination()
    content = lambda: Counter(map(tuple, compaction.read_compacted(spark, table).collect()))
    early = [view("1", "", 0.25), view("1", "", 0.25), view(None, None, None), view("2", "b", 86400)]
    late = [view("3", "c", 1), view("4", "d", 86400 * 2)]
    stored = lambda rows: Counter(map(tuple, views_of(spark, rows).collect()))
    archive_events(views_of(spark, early), archive)
    run()
    assert content() == stored(early)
    before = day_tables.stored_days(spark, table)
    archive_events(views_of(spark, late), archive)

    def stop(*args):
        raise RuntimeError("stopped before the new days were published")
    with monkeypatch.context() as broken:
        broken.setattr(day_tables, "_publish", stop)
        with pytest.raises(Exception, match="stopped before"):
            run()
    assert content() == stored(early)
    run()
    run()
    assert content() == stored(early + late)
    after = day_tables.stored_days(spark, table)
    assert {day for day in before if before[day] == after[day]} == {None, dt.date(2026, 3, 2)}
    day_tables.add_to_days(views_of(spark, late), table, F.lit(None).cast("date"), 0)  # a batch taken in before
    assert content() == stored(early + late)


def test_views_of_bots_leave_their_days_once(spark, scratch, monkeypatch):
    table = f"{scratch}/views"
    bot = [view("1", "bot", k / 10) for k in range(9)]
    rest = [view("1", "bot", 86400), view("1", "bot", 86500), view("1", None, 0), view("1", "bot", None), view("2", "a", 9),
            view("1", "b", 3 * 86400)]
    stored = lambda rows: Counter(map(tuple, views_of(spark, rows).collect()))
    left = lambda: Counter(map(tuple, day_tables.read_days(spark, table, VIEW_EVENT_SCHEMA).collect()))
    taken = lambda: Counter(map(tuple, day_tables.read_taken_out(spark, table, VIEW_EVENT_SCHEMA).collect()))
    day_tables.replace_days(views_of(spark, bot + rest), table, utc_day("timestamp"))
    before = day_tables.stored_days(spark, table)

    def stop(*args):
        raise RuntimeError("stopped before the new days were published")
    with monkeypatch.context() as broken:
        broken.setattr(day_tables, "_publish", stop)
        with pytest.raises(RuntimeError):
            blocking.scrub_bot_views(spark, table)
    assert left() == stored(bot + rest) and not taken()
    for _ in range(2):  # the second run finds nothing
        blocking.scrub_bot_views(spark, table)
        assert left() == stored(rest) and taken() == stored(bot)
    after = day_tables.stored_days(spark, table)
    assert {day for day in before if before[day] != after.get(day)} == {dt.date(2026, 3, 1)}
    day_tables.add_to_days(views_of(spark, bot[:5]), table, utc_day("timestamp"), 0)
    blocking.scrub_bot_views(spark, table)
    assert left() == stored(rest) and taken() == stored(bot + bot[:5])


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_expired_entries_leave_the_blocklist(spark, scratch, monkeypatch, mode):
    path = f"{scratch}/blocklist"
    save = lambda *rows: sinks.save_blocklist(spark.createDataFrame(list(rows), BLOCKLIST_LOG_SCHEMA), path, mode)
    entries = lambda: sorted((r.user_ip, r.expires_on) for r in sinks.read_blocklist(spark, path).collect())
    sinks.expire_blocklist(spark, path, 100)  # no blocklist yet
    save(("a", 100, START), ("b", 101, START))
    save((" c\n", 500, None))
    sinks.expire_blocklist(spark, path, 100)
    assert entries() == [(" c\n", 500), ("b", 101)]
    save(("d", 90, START), ("e", 700, START))
    assert entries() == [(" c\n", 500), ("b", 101), ("d", 90), ("e", 700)]

    def stop(*args):
        raise RuntimeError("stopped before the new entries were published")
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "write_version", stop)
        with pytest.raises(RuntimeError):
            sinks.expire_blocklist(spark, path, 200)
    assert len(entries()) == 4
    for _ in range(2):
        sinks.expire_blocklist(spark, path, 200)
        assert entries() == [(" c\n", 500), ("e", 700)]
    sinks.expire_blocklist(spark, path, 1000)
    assert entries() == []


def test_the_state_of_rankings_holds_open_windows_only(spark, scratch):
    sizes, published = [], []
    for number in range(12):
        batch = spark.createDataFrame([("a", START + dt.timedelta(minutes=number), START + dt.timedelta(minutes=number))] * 2,
                                      "item_id string, timestamp timestamp, arrived_at timestamp")
        done = completed_windows(batch, number, "item_id", f"{scratch}/state", f"{scratch}/late")
        published += [(int(r.window_start.timestamp() - START.timestamp()) // 60, r.views_count) for r in done.collect()]
        sizes.append(read_batch(spark, f"{scratch}/state", number, STATE_SCHEMA).count())
    assert published == [(minute, 2) for minute in range(9)]
    assert len(set(sizes[4:])) == 1


def test_a_catalog_with_mixed_line_endings_keeps_every_row(spark, scratch):
    lines = ['item_id,title,description,category\r\n', '1,a,"two\nlines, ""quoted""",5\r\n', '2,b,,\n', '3,c,d,\r\n', '4,é,d,7\n']
    with open(f"{scratch}/items.csv", "w", newline="") as file:
        file.writelines(lines)
    assert sorted(map(tuple, read_items(spark, scratch).collect())) == [
        ("1", "a", 'two\nlines, "quoted"', "5"), ("2", "b", None, None), ("3", "c", "d", None), ("4", "é", "d", "7")]


def plan_of(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("gap", [600, 1800, 100_000])
def test_visits_equal_following_each_visitor_and_join_only_those_at_midnight(spark, gap):
    choose = random.Random(gap)
    rows = [view(choose.choice(["a", "b", "c", None]), choose.choice(["x", "y", None]),
                 choose.choice([86_400 * choose.randint(1, 3) + choose.randint(-2500, 2500), choose.randint(0, 300_000)]),
                 choose.choice(["1", "2"])) for _ in range(600)]
    expected, seen = set(), defaultdict(list)
    for item, ip, _, device, time, _ in rows:
        if ip is not None:
            seen[ip, device].append((time, item))
    for visitor, looks in seen.items():
        looks.sort(key=lambda look: look[0])
        starts = [i for i, look in enumerate(looks)
                  if not i or (look[0] - looks[i - 1][0]).total_seconds() >= gap] + [len(looks)]
        for first, end in zip(starts, starts[1:]):
            visit = looks[first:end]
            expected.add((*visitor, visit[0][0].timestamp(), visit[-1][0].timestamp(), len(visit),
                          len({item for _, item in visit if item is not None})))
    found = visits.view_sessions(views_of(spark, rows), gap)
    assert sorted((r[0], r[1], r[2].timestamp(), r[3].timestamp(), r[4], r[5]) for r in found.collect()) == sorted(expected)
    union = found._jdf.queryExecution().optimizedPlan()
    while union.nodeName() != "Union":
        union = union.children().apply(0)
    complete_in_a_day = union.children().apply(0).toString()
    assert "Join" not in complete_in_a_day and "Aggregate" not in complete_in_a_day


def test_traffic_totals_hold_no_ips_per_level(spark):
    rows = [view("a", ip, day * 86_400, kind=kind) for ip in ("x", "y", None) for day in (0, 1) for kind in ("tv", None)]
    totals = reports.traffic_totals(views_of(spark, rows))
    assert {(r.level, r.views_count, r.viewers_count) for r in totals.collect()} == {
        ("day_device", 3, 2), ("day", 6, 2), ("device", 6, 2), ("total", 12, 2)}
    expand = next(line for line in plan_of(totals).splitlines() if "Expand" in line)
    assert "user_ip" not in expand


def test_event_archives_are_compressed(spark, scratch):
    archive_events(views_of(spark, [view("a", "x", 0), view("b", None, None)]), f"{scratch}/archive")
    files = sinks.read_archive(spark, f"{scratch}/archive", VIEW_EVENT_SCHEMA).select(F.input_file_name()).collect()
    assert len(files) == 2 and all(name.endswith(".json.gz") for name, in files)
