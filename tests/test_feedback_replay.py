"""The day-by-day blocklist replay equals a straightforward day loop in SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from shoplens.plans import blocking


def brute_force(tables_dir: str, first: dt.date, last: dt.date) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW v AS SELECT * FROM '{tables_dir}/view_events.parquet'")
    con.execute("CREATE TABLE flags(day DATE, user_ip VARCHAR, expires_on BIGINT)")
    day = first
    while day <= last:
        run = int(dt.datetime(day.year, day.month, day.day, 23, tzinfo=dt.timezone.utc)
                  .timestamp())
        con.execute(f"""
            INSERT INTO flags
            SELECT DATE '{day}', user_ip, {run + 86400} FROM v
            WHERE user_ip IS NOT NULL
              AND "timestamp" >= to_timestamp({run - 23 * 3600})
              AND "timestamp" < to_timestamp({run + 3600})
              AND arrived_at < to_timestamp({run})
              AND NOT EXISTS (
                  SELECT 1 FROM flags f WHERE f.user_ip = v.user_ip
                    AND epoch_us(v.arrived_at) >= (f.expires_on - 86400) * 1000000
                    AND epoch_us(v.arrived_at) < f.expires_on * 1000000)
            GROUP BY user_ip
            HAVING count(*) >= 5 * (max(epoch_us("timestamp") // 1000000)
                                    - min(epoch_us("timestamp") // 1000000) + 1)""")
        day += dt.timedelta(days=1)
    return sorted(con.execute("SELECT * FROM flags").fetchall())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_day_loop(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in blocking.run_blocklist_feedback_replay(spark, tables_dir)
                 .collect())
    assert got == brute_force(tables_dir, blocking.REPLAY_FIRST_DAY, blocking.REPLAY_LAST_DAY)
    assert got, "the replay should flag some IPs"
