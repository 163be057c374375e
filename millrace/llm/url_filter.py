"""URL verdicts: rules on hosts and paths first, then trust and distrust along links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.sizing import MAX_BROADCAST_ROWS

ROUNDS = 20
DAMPING = 0.85
HOST_PARTS = 64
"""Parts into which the pages of each host are dealt where the known hosts are too many to broadcast."""
MAX_DISTRUST = 0.5
"""Share of distrust in all a host receives from which its pages are blocked."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (verdict, `host/path`) rules that fits, as a struct, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    ranked = sorted(set(rules), key=lambda r: (-len(r[1]), r[1], r[0]))
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in reversed(ranked):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Weighted links between different hosts: `source`, `target`, `weight` (a source's sum to 1)."""
    target = F.explode(F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1)))
    links = (pages.select(host_of(F.col(url)).alias("source"), target.alias("target"))
             .withColumn("target", F.translate("target", _UPPER, _LOWER))
             .where("source <> '' AND source <> target").groupBy("source", "target").count())
    total = links.groupBy("source").agg(F.sum("count").alias("total"))
    return links.join(total, "source").select("source", "target", (F.col("count") / F.col("total")).alias("weight"))


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    `seeds` holds `host` and `kind` (`trust` or `distrust`), `links` what `host_links`
    gives. Returns `host`, `kind` and `score`; the scores of a kind never exceed 1 in sum.
    """
    against = links.groupBy("target").agg(F.sum("weight").alias("total"))
    back = links.join(against, "target").select(
        F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"),
        (F.col("weight") / F.col("total")).alias("weight"))
    edges = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"),
                         F.col("target").alias("next"), "weight").union(back).checkpoint()
    sizes = seeds.groupBy("kind").count()
    start = seeds.join(sizes, "kind").select("host", "kind", (1 / F.col("count")).alias("score")).checkpoint()
    if edges.isEmpty():
        return start
    scores, home = start, start.withColumn("score", F.col("score") * (1 - DAMPING))
    for i in range(rounds):
        moved = scores.join(edges, ["kind", "host"]).select(
            F.col("next").alias("host"), "kind", (F.col("score") * F.col("weight") * DAMPING).alias("score"))
        scores = moved.union(home).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if i % 5 == 4:
            scores = scores.checkpoint()
    return scores


def _with_hosts(pages: DataFrame, hosts: DataFrame, key: str) -> DataFrame:
    """Pages with what is known of their hosts, however many pages a host has."""
    if hosts.count() <= MAX_BROADCAST_ROWS:
        return pages.join(F.broadcast(hosts), "host", "left")
    part = F.pmod(F.xxhash64(key), F.lit(HOST_PARTS))
    spread = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return pages.withColumn("part", part).join(spread, ["host", "part"], "left").drop("part")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url",
                html: str = "html") -> DataFrame:
    """Allow or block every page: `key`, `host`, `path`, `rule`, `verdict`.

    The longest fitting rule decides. Elsewhere the host does: hosts most of whose pages
    the rules allow are trusted seeds, those most of whose pages they block are
    distrusted ones, and a host is blocked if over half of what reaches it over links is
    distrust. Hosts that nothing reaches, pages without a host among them, are allowed.
    Null urls and pages have empty hosts and no links; repeated rows are judged alike, pages of
    any length are searched whole for links, and an empty table gives no rows.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path")).withColumn(
        "found", longest_rule(F.col("host"), F.col("path"), rules))
    share = {v: F.count_if(F.col("found.verdict") == v) * 2 > F.count("*") for v in ("allow", "block")}
    seeds = (judged.where("host <> ''").groupBy("host")
             .agg(F.when(share["allow"], "trust").when(share["block"], "distrust").alias("kind"))
             .where("kind IS NOT NULL"))
    scores = propagate(seeds, host_links(pages, url, html))
    kind = {k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)) for k in ("trust", "distrust")}
    bad = (scores.groupBy("host").agg(kind["trust"].alias("trust"), kind["distrust"].alias("distrust"))
           .where(F.col("distrust") > MAX_DISTRUST * (F.col("trust") + F.col("distrust")))
           .select("host", F.lit("block").alias("by_links")).checkpoint())
    return _with_hosts(judged, bad, key).select(
        key, "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"))
