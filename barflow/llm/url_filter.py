"""Judging page addresses by rules and by the company their hosts keep.

Rules settle the addresses they fit.  They also seed the link graph between
hosts: trust starts at hosts whose pages the rules allow and flows along
links (personalised PageRank), distrust starts at hosts whose pages they block
and flows against the links, to those who link there.  How much of it a host
takes on depends on the share of its own links that lead there, not on how
many others link there too.  A host whose distrust outweighs its trust by a
margin has its other pages blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.work import checkpointed

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hosts in absolute links of a page.
LINKED = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest (host, path, verdict) rule that fits, as struct(rule, verdict), or null."""
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):  # the last one set wins
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_scores(hosts: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Spread trust and distrust over host links.

    ``hosts``: host, trusted, blocked (seed strengths from 0 to 1).
    ``links``: from_host, to_host, links (a count).  Returns host, trust,
    distrust for every host that any of it reaches.  Stops when no host
    changes by more than ``tolerance``, which damping brings about.

    Distrust is from 0 to 1: what a host's own seed leaves open is filled by
    the damped mean distrust of the hosts it links to, weighed by links.  Trust
    is a host's own seed plus the mean of what the hosts linking to it pass on,
    so a host gains nothing from being linked to by many that each care little.
    """
    out = links.groupBy("from_host").agg(F.sum("links").alias("all_links"))
    own = hosts.select(F.col("host").alias("from_host"), "blocked")
    part = F.col("links") / F.col("all_links")
    ways = checkpointed(links.join(out, "from_host").join(own, "from_host", "left").select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("from_host").alias("source"), F.col("to_host").alias("host"), part.alias("part")),
        F.struct(F.lit("distrust").alias("kind"), F.col("to_host").alias("source"), F.col("from_host").alias("host"),
                 (part * (1 - F.coalesce("blocked", F.lit(0.0)))).alias("part")))).alias("way")).select("way.*"))
    seeds = checkpointed(hosts.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trusted"), F.lit("distrust"), F.col("blocked"))).alias("kind", "rank")).filter("rank > 0"))
    ranks = seeds
    while True:
        spread = (ways.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"])
                  .select("kind", "host", (damping * F.col("part") * F.col("rank")).alias("rank")))
        after = checkpointed(seeds.unionByName(spread).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        change = after.unionByName(ranks.withColumn("rank", -F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("d"))
        ranks = after
        if (change.agg(F.max(F.abs("d"))).first()[0] or 0) <= tolerance:
            break
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    linkers = links.groupBy(F.col("to_host").alias("host")).agg(F.count("*").alias("linkers"))
    seed = F.coalesce("trusted", F.lit(0.0))
    return (ranks.groupBy("host").agg(part("trust"), part("distrust"))
            .join(hosts.select("host", "trusted"), "host", "left").join(linkers, "host", "left")
            .select("host", (seed + (F.col("trust") - seed) / F.coalesce("linkers", F.lit(1))).alias("trust"), "distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], margin: float = 0.5) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule, verdict, trust, distrust.

    ``pages`` has page_id, url, html.  Where no rule fits, a page is blocked
    if its host's distrust exceeds its trust by more than ``margin``.  A null
    url, or one without ``://``, has an empty host and path, fits no rule and
    is allowed, as are hosts nothing is known of.  Null html has no links.
    Repeated rows are judged alike; further columns are not read.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = judged.filter("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    target = F.explode(F.regexp_extract_all("html", F.lit(LINKED), F.lit(1)))
    links = (pages.select(host_of(F.col("url")).alias("from_host"), target.alias("linked"))
             .select("from_host", F.translate("linked", UPPER, LOWER).alias("to_host"))
             .filter("from_host != '' AND from_host != to_host")
             .groupBy("from_host", "to_host").agg(F.count("*").alias("links")))
    hosts, links = checkpointed(hosts), checkpointed(links)  # needed in every pass, far smaller than the pages
    scores = checkpointed(host_scores(hosts, links))  # read from there, a host with very many pages can be split
    by_host = F.when(F.col("distrust") - F.col("trust") > margin, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust")
