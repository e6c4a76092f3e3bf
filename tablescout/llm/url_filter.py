"""Judging web addresses by rules and, where none fits, by the links between hosts."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import cut, without

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
#: Share of its standing that a host hands on along links, and how little of all standing may still
#: move when links are no longer followed.
DAMPING, STILL = 0.85, 1e-3


def lower_host(host: Column) -> Column:
    """A host name with A-Z lower-cased and all else as it is."""
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    return lower_host(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; nulls if none does.

    A rule is a host and the beginning of a path, like ``example.com/en/``, with ``allow`` or
    ``block``.  It fits the host and all its subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        owner, slash, start = text.partition("/")
        fits = ((host == owner) | host.endswith("." + owner)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Distinct links ``(source, target)`` between different hosts.

    They are the absolute links in the pages, and one from each host with pages to its parent
    domain, from that to its own parent and so on, as parts of a site link to its front page.
    Domains between that have no pages themselves still connect those that have.
    """
    host = host_and_path(F.col(url_col))[0].alias("source")
    linked = F.explode(F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1))))
    absolute = pages.select(host, linked.alias("target")).select("source", lower_host(F.col("target")).alias("target"))
    labels = F.split("source", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = pages.select(host).distinct().select(F.explode(domains).alias("source")).distinct()
    within = hosts.select("source", F.regexp_extract("source", r"^[^.]+\.(.+\..+)$", 1).alias("target"))
    return absolute.union(within).where("source != target and source != '' and target != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` has ``host`` and ``verdict``.  Returns ``(host, trust, distrust)`` for all hosts
    that any of it reaches.  Each kind starts with a total of 1, spread evenly over its seeds;
    a walk begins there again at every step with the probability that it doesn't go on.  Links are
    followed until no new host is reached and the ranks hardly change, however far that is.
    """
    ways = (links.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"))
            .union(links.select(F.lit("block"), "target", "source")))
    ways = cut(ways.join(ways.groupBy("kind", "host").agg((DAMPING / F.count("*")).alias("share")), ["kind", "host"]))
    count = seeds.groupBy(F.col("verdict").alias("kind")).agg(((1 - DAMPING) / F.count("*")).alias("rank"))
    start = cut(seeds.select("host", F.col("verdict").alias("kind")).join(count, "kind").select("kind", "host", "rank"))
    ranks, going = start, True
    while going:
        before = ranks.withColumnRenamed("rank", "old")
        for _ in range(3):
            moved = ranks.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = moved.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = cut(ranks)
        change = F.sum(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0))))
        new, changed = ranks.join(before, ["kind", "host"], "left").agg(F.count_if(F.col("old").isNull()), change).first()
        going = new > 0 or (changed or 0) > STILL
    trust, distrust = (F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)) for k in ("allow", "block"))
    return ranks.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to every page.

    The longest fitting rule decides.  Where none fits, a host is blocked if more distrust than
    trust reaches it over links.  Trust starts from hosts of which rules allow more pages than
    they block, distrust from hosts of which they block more; pages without a rule don't count
    for either.  An address without a host, and a host that neither reaches, is allowed.
    Columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    names = ("host", "path", "rule", "trust", "distrust", "verdict")
    links = host_links(pages, url_col, html_col)
    slim = pages.select(host.alias("host"), path.alias("path"))
    says = fitting_rule(F.col("host"), F.col("path"), rules)[1]
    allowed, blocked = (F.count(F.when(says == v, 1)) for v in ("allow", "block"))
    seeds = (slim.where("host != ''").groupBy("host").agg((allowed - blocked).alias("lead"))
             .select("host", F.when(F.col("lead") > 0, "allow").when(F.col("lead") < 0, "block").alias("verdict"))
             .dropna())
    standing = spread(links, seeds).withColumnRenamed("host", "__host")
    judged = without(pages.withColumns({"__h": host, "__p": path}), *names)
    rule, verdict = fitting_rule(F.col("__h"), F.col("__p"), rules)
    reached = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    others = [c for c in judged.columns if c not in ("__h", "__p")]
    return (judged.join(standing, F.col("__h") == F.col("__host"), "left")
            .select(*others, F.col("__h").alias("host"), F.col("__p").alias("path"), rule.alias("rule"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
                    F.coalesce(verdict, reached).alias("verdict")))
