"""Judging pages by rules for hosts and paths, and other hosts by the links between them.

A rule allows or blocks the pages below a path of a host. Hosts with such pages
are the seeds of two rankings in the manner of PageRank: trust follows links,
since good pages seldom link to bad ones, and distrust goes against them, since
who links to bad pages is likely bad. What a host receives of each is set against
what it would receive if all hosts were seeds, so one threshold suits well and
poorly linked hosts alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Verdict, host and path of each rule.
RULES = ((ALLOW, "org", "/"), (BLOCK, "example.org", "/es/"), (BLOCK, "example.org", "/en/1"),
         (ALLOW, "com", "/fr/"), (BLOCK, "com", "/de/"))
# The share of its rank that a host passes on.
DAMPING = 0.85
# Ranks are final once no host's changes by more than this share.
TOLERANCE = 0.01
# A host is blocked if at least this share of what it receives is distrust, and if its trust is less.
DISTRUSTED = 0.25

_ADDRESS = r"(?s)://([^/?#]*)([^?#]*)"
# The host of an address in a link; links without one stay on their own host.
_LINKED_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>\\]+)"""
_RANKS = ("trust", "reach", "distrust", "exposure")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _ADDRESS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from its first slash up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or NULL.

    A rule fits its host and the subdomains if the path begins with its own. The
    rules are part of the plan, so this is for lists kept by hand, of hundreds at most.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    fits = [F.when(((host == of) | host.endswith(f".{of}")) & path.startswith(below),
                   F.struct(F.lit(of + below).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, of, below in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Different hosts that pages link to each other across: columns source and target."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(_LINKED_HOST), 1), ascii_lower))
    return (pages.select(url_host(F.col(url)).alias("source"), F.explode(targets).alias("target"))
            .where("source != '' and source != target").distinct())


def _passed_on(ranks: DataFrame, links: DataFrame, giver: str, taker: str, shares: str,
               names: Sequence[str]) -> DataFrame:
    """What each host receives over the links; a giver's rank is shared out evenly."""
    given = links.join(ranks, links[giver] == ranks["host"])
    return given.groupBy(F.col(taker).alias("to")).agg(
        *(F.sum(F.col(name) / F.col(shares)).alias(f"{name}_in") for name in names))


def host_ranks(hosts: DataFrame, links: DataFrame, damping: float = DAMPING,
               tolerance: float = TOLERANCE) -> DataFrame:
    """``trust`` and ``distrust`` of each host, from 0 to 1, spread from ``hosts`` over ``links``.

    ``hosts`` (host, trusted, blocked) says which part of a seed is good or bad,
    which is the least it ends with; hosts that are only linked to or from need no row. Turns end when no rank
    changes by more than ``tolerance``; each is written to the shared folder.
    """
    links = stored(links.join(links.groupBy("source").agg(F.count("*").alias("out")), "source")
                   .join(links.groupBy("target").agg(F.count("*").alias("into")), "target"), "host-links")
    known = hosts.select("host", "trusted", "blocked").union(
        links.select(F.explode(F.array("source", "target")), F.lit(0.0), F.lit(0.0)))
    seeds = stored(known.groupBy("host").agg(F.max("trusted").alias("trusted"), F.max("blocked").alias("blocked")),
                   "host-seeds")
    start = dict(zip(_RANKS, (F.col("trusted"), F.lit(1.0), F.col("blocked"), F.lit(1.0))))
    ranks = seeds.select("*", *(begin.alias(name) for name, begin in start.items()))
    moving = not links.isEmpty()
    while moving:
        forward = _passed_on(ranks, links, "source", "target", "out", _RANKS[:2])
        back = _passed_on(ranks, links, "target", "source", "into", _RANKS[2:])
        met = (ranks.join(forward, ranks["host"] == forward["to"], "left").drop("to")
               .join(back, ranks["host"] == back["to"], "left").drop("to"))
        turn = stored(met.select("host", "trusted", "blocked", *(
            (begin + damping * F.coalesce(f"{name}_in", F.lit(0.0))).alias(name) for name, begin in start.items()),
            reduce(F.greatest, (F.abs(begin + damping * F.coalesce(f"{name}_in", F.lit(0.0)) - F.col(name))
                                / F.col(whole) for (name, begin), whole in zip(
                                    start.items(), ("reach", "reach", "exposure", "exposure")))).alias("change")),
            "host-ranks")
        ranks = turn.drop("change")
        moving = not turn.where(F.col("change") > tolerance).isEmpty()
    received = lambda rank, own, whole: F.when(
        F.col(whole) > 1, (F.col(rank) - F.col(own)) / (F.col(whole) - 1))
    return ranks.select("host", F.greatest("trusted", received("trust", "trusted", "reach")).alias("trust"),
                        F.greatest("blocked", received("distrust", "blocked", "exposure")).alias("distrust"))


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, page_id: str = "page_id",
                 url: str = "url", html: str = "html", distrusted: float = DISTRUSTED) -> DataFrame:
    """Allow or block every page, by the longest rule that fits or else by its host's links.

    One row per page: its id, ``host``, ``path``, ``rule`` (host and path, or NULL)
    and ``verdict``. A host seeds trust and distrust with the shares of its pages
    that rules allow and block. Hosts that no seed reaches are allowed, and so are
    pages without an address. NULL html has no links; repeated pages count as often
    as they occur. Other columns play no part.
    """
    named = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"))
    ruled = named.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host != ''").groupBy("host").agg(share(ALLOW).alias("trusted"), share(BLOCK).alias("blocked"))
    ranks = host_ranks(seeds, stored(host_links(pages, url, html), "links-found"))
    blocked = ranks.where((F.col("distrust") >= distrusted) & (F.col("distrust") > F.col("trust"))).select(
        F.col("host").alias("blocked_host"))
    return ruled.join(blocked, F.col("host") == F.col("blocked_host"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked_host").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"))


def run_judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits and the verdict."""
    return judged_pages(read_table(spark, tables_dir, "pages"))
