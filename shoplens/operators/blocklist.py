"""Blocklist semantics: which IPs are blocked at a given moment.

An IP is blocked at time ``t`` when some blocklist row has exactly the same
``user_ip`` text (no trimming, case kept), was listed at or before ``t`` (a
NULL ``listed_at`` marks a manual entry, listed forever), and expires after
``t`` (``expires_on`` is in epoch seconds). NULL IPs are never blocked.

Two shapes of the question are answered:

* at one fixed clock: the set of IPs in force, joined to events by key;
* at each event's own time: the log is folded into disjoint blocked intervals
  per IP, and events are joined on IP with the interval bounds as the join
  condition. Disjoint intervals match at most once, so a left join keeps every
  event exactly once.

The blocklist side is small compared with the traffic; adaptive execution
broadcasts it when its measured size is under the broadcast threshold and
falls back to a sort-merge join, with skewed IP partitions split, when not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LONG_MIN = -(2 ** 63)
_MICROS = 1_000_000


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def listed_by(now: Column) -> Column:
    return F.col("listed_at").isNull() | (F.col("listed_at") <= now)


def entries_in_force(blocklist: DataFrame, now: Column) -> DataFrame:
    """One row per IP blocked at ``now`` with its latest expiry.

    ``expires_on`` is the largest expiry among the IP's rows listed by ``now``.
    """
    listed = blocklist.where(F.col("user_ip").isNotNull() & listed_by(now))
    return (listed.groupBy("user_ip").agg(F.max("expires_on").alias("expires_on"))
            .where(F.col("expires_on") * F.lit(_MICROS) > _micros(now)))


def blocked_ips_at(blocklist: DataFrame, now: Column) -> DataFrame:
    """Distinct IPs blocked at ``now`` (one column, ``user_ip``)."""
    return entries_in_force(blocklist, now).select("user_ip")


def upsert_blocklist(blocklist: DataFrame) -> DataFrame:
    """Keyed blocklist: one row per IP with its latest expiry, expired kept.

    ``listed_at`` is that of the entry that expires last. Taking the maximum
    makes the merge idempotent and independent of row order: merging the same
    rows again gives the same table.
    """
    last = F.min(F.struct(F.col("expires_on").isNull(), -F.col("expires_on"), "listed_at"))
    return (blocklist.where(F.col("user_ip").isNotNull())
            .groupBy("user_ip").agg(F.max("expires_on").alias("expires_on"),
                                    last["listed_at"].alias("listed_at")))


def merge_blocklist(old: DataFrame, new: DataFrame) -> DataFrame:
    """A keyed blocklist with the entries of ``new`` put in by IP.

    A re-flagged IP takes the new expiry. Where its old block still runs when
    the new one starts, the two become one that began with the old, so that
    views which arrived during the old block stay blocked.
    """
    fresh = upsert_blocklist(new).select(
        F.col("user_ip").alias("_ip"), F.col("expires_on").alias("_expires"),
        F.col("listed_at").alias("_listed"))
    goes_on = F.col("expires_on") * F.lit(_MICROS) >= _micros(F.col("_listed"))
    listed = (F.when(F.col("_ip").isNull() | (goes_on & F.col("listed_at").isNull()), F.col("listed_at"))
              .when(goes_on, F.least("listed_at", "_listed")).otherwise(F.col("_listed")))
    return old.join(fresh, F.col("user_ip") == F.col("_ip"), "full_outer").select(
        F.coalesce("user_ip", "_ip").alias("user_ip"),
        F.coalesce("_expires", "expires_on").alias("expires_on"), listed.alias("listed_at"))


def block_intervals(blocklist: DataFrame) -> DataFrame:
    """Disjoint blocked intervals [start_us, end_us) per IP, in epoch micros.

    Overlapping entries of an IP (listed again before the old block ended)
    are merged with a running maximum over the IP's entries ordered by start.
    """
    start = F.coalesce(_micros(F.col("listed_at")), F.lit(_LONG_MIN).cast("bigint"))
    raw = (blocklist.where(F.col("user_ip").isNotNull() & F.col("expires_on").isNotNull())
           .select("user_ip", start.alias("start_us"),
                   (F.col("expires_on") * F.lit(_MICROS)).alias("end_us"))
           .where(F.col("end_us") > F.col("start_us")))
    order = Window.partitionBy("user_ip").orderBy("start_us", "end_us")
    reach_before = F.max("end_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach_before.isNull() | (F.col("start_us") > reach_before), 1).otherwise(0)
    grouped = (raw.withColumn("_opens", opens)
               .withColumn("_island", F.sum("_opens").over(
                   order.rowsBetween(Window.unboundedPreceding, 0))))
    return (grouped.groupBy("user_ip", "_island")
            .agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"))
            .drop("_island"))


def tag_blocked_at(events: DataFrame, blocklist: DataFrame, time_col: str,
                   flag: str = "blocked") -> DataFrame:
    """Add boolean ``flag``: the event's IP is blocked at its own ``time_col``.

    Row count and columns of ``events`` are unchanged apart from the flag.
    """
    iv = block_intervals(blocklist).select(
        F.col("user_ip").alias("_block_ip"), F.col("start_us").alias("_block_start"),
        F.col("end_us").alias("_block_end"))
    t = _micros(events[time_col])
    cond = ((events["user_ip"] == iv["_block_ip"])
            & (iv["_block_start"] <= t) & (t < iv["_block_end"]))
    return (events.join(iv, cond, "left")
            .withColumn(flag, F.col("_block_ip").isNotNull())
            .drop("_block_ip", "_block_start", "_block_end"))


def drop_blocked_at(events: DataFrame, blocklist: DataFrame, time_col: str) -> DataFrame:
    """Events whose IP is not blocked at their own ``time_col``."""
    iv = block_intervals(blocklist).select(
        F.col("user_ip").alias("_block_ip"), F.col("start_us").alias("_block_start"),
        F.col("end_us").alias("_block_end"))
    t = _micros(events[time_col])
    cond = ((events["user_ip"] == iv["_block_ip"])
            & (iv["_block_start"] <= t) & (t < iv["_block_end"]))
    return events.join(iv, cond, "left_anti")


def tag_blocked(events: DataFrame, blocked_ips: DataFrame, flag: str = "blocked") -> DataFrame:
    """Add boolean ``flag`` for events whose IP is in ``blocked_ips``.

    ``blocked_ips`` must hold distinct IPs, so every event stays one row.
    """
    marks = blocked_ips.select(F.col("user_ip").alias("_block_ip"),
                               F.lit(True).alias("_block_mark"))
    return (events.join(marks, events["user_ip"] == marks["_block_ip"], "left")
            .withColumn(flag, F.coalesce(F.col("_block_mark"), F.lit(False)))
            .drop("_block_ip", "_block_mark"))


def drop_blocked(events: DataFrame, blocked_ips: DataFrame) -> DataFrame:
    """Events whose IP is not in ``blocked_ips``; NULL IPs are kept."""
    return events.join(blocked_ips.select("user_ip"), "user_ip", "left_anti").select(
        *events.columns)


def blocked_ips_seen(events: DataFrame, blocked_ips: DataFrame) -> DataFrame:
    """Distinct IPs of ``events`` that are in ``blocked_ips``.

    Events are first reduced by the (small) blocked set, then de-duplicated,
    so the distinct runs over blocked traffic only.
    """
    return (events.select("user_ip").join(blocked_ips.select("user_ip"), "user_ip",
                                          "left_semi")
            .distinct())


def entry_hits(events: DataFrame, blocklist: DataFrame, time_col: str = "arrived_at"
               ) -> DataFrame:
    """Per distinct blocklist entry: events it blocked while in force.

    An entry (user_ip, listed_at, expires_on) blocks an event of the same IP
    whose time is at or after ``listed_at`` (any time for a NULL) and before
    ``expires_on``. Overlapping entries each count the event. Events are
    joined to the (small) entry table and counted per entry, then the counts
    are attached to every entry, so entries that never matched show 0.
    """
    entries = (blocklist.where(F.col("user_ip").isNotNull())
               .select("user_ip", "listed_at", "expires_on").distinct())
    keyed = entries.select(F.col("user_ip").alias("_entry_ip"),
                           F.col("listed_at").alias("_entry_listed"),
                           F.col("expires_on").alias("_entry_expires"))
    t = _micros(events[time_col])
    cond = ((events["user_ip"] == keyed["_entry_ip"])
            & (keyed["_entry_listed"].isNull() | (keyed["_entry_listed"] <= events[time_col]))
            & (t < keyed["_entry_expires"] * F.lit(_MICROS)))
    hits = (events.select("user_ip", time_col).join(keyed, cond, "inner")
            .groupBy("_entry_ip", "_entry_listed", "_entry_expires")
            .agg(F.count(F.lit(1)).alias("blocked_views")))
    on = ((entries["user_ip"] == hits["_entry_ip"])
          & entries["listed_at"].eqNullSafe(hits["_entry_listed"])
          & (entries["expires_on"] == hits["_entry_expires"]))
    return entries.join(hits, on, "left").select(
        "user_ip", "listed_at", "expires_on",
        F.coalesce(F.col("blocked_views"), F.lit(0)).cast("bigint").alias("blocked_views"))
