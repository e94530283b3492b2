"""URL filter: listed rules, and trust propagated over the link graph for the rest.

Hosts with allowed pages are seeds of trust, which follows links: what trusted hosts link to
is trusted. Hosts with blocked pages are seeds of distrust, which runs against the links:
what links to blocked hosts is distrusted. Both are personalised PageRanks over the weighted
host graph. A host and its parent domain are linked both ways, so that the hosts of a site
share a reputation even if its pages only link within themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize, work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains, for paths that begin with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def _by_longest_rule(rules: list[UrlRule], host: Column, path: Column, value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(host, path), F.lit(value(rule))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges (source, target, links) between hosts, from the pages' links and from
    each host to its parent domain and back, one link for each page."""
    absolute = F.filter(F.regexp_extract_all("html", F.lit(_HREF), F.lit(1)), lambda u: u.contains("//"))
    linked = (pages.select(F.col("host").alias("source"), F.explode(absolute).alias("url"))
              .select("source", host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))).alias("target")))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+)$", 1)
    hosts = pages.groupBy("host").agg(F.count("*").alias("links"))
    up = hosts.select(F.col("host").alias("source"), parent.alias("target"), "links")
    edges = (linked.groupBy("source", "target").agg(F.count("*").alias("links"))
             .unionByName(up).unionByName(up.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")))
    return (edges.where("source != '' AND target != '' AND source != target")
            .groupBy("source", "target").agg(F.sum("links").alias("links")))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """(host, trust, distrust): personalised PageRank from the seeds (host, trust, distrust).

    Trust moves along the edges and distrust against them, each in proportion to the links.
    What a host without edges would pass on is lost. The plan is cut every few rounds."""
    work_dir(edges.sparkSession)  # checkpoints need the shared folder
    ways = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links"))
    out = ways.groupBy("kind", "host").agg(F.sum("links").alias("out"))
    ways = ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("out")).alias("part")).checkpoint()
    sums = seeds.agg(*[F.greatest(F.sum(k), F.lit(1e-9)).alias(f"{k}_sum") for k in ("trust", "distrust")])
    start = (seeds.join(F.broadcast(sums)).select("host", F.explode(F.create_map(  # one row
        F.lit("trust"), F.col("trust") / F.col("trust_sum"), F.lit("distrust"), F.col("distrust") / F.col("distrust_sum"))).alias("kind", "score"))
             .where("score > 0").checkpoint())
    scores = start
    for i in range(1, rounds + 1):
        moved = scores.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
        seeded = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
        scores = moved.unionByName(seeded).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % 5 == 0:
            scores = scores.checkpoint()
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: list[UrlRule], threshold: float = 0.0, rounds: int = 20) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    The longest fitting rule decides. Where none fits, the page is blocked if its host's
    distrust exceeds its trust by more than ``threshold``, both as shares of all listed pages.
    Pages without a host, and hosts that nothing reaches, are allowed. ``pages`` has page_id,
    url and html, each of which may be null; other columns are ignored, and repeated pages are
    judged one by one."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), F.col("html").cast("string").alias("html"))
    pages = pages.withColumns({"rule": _by_longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.name),
                               "listed": _by_longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict)})
    seeds = pages.groupBy("host").agg(*[F.count(F.when(F.col("listed") == v, 1)).cast("double").alias(k)
                                        for k, v in (("trust", "allow"), ("distrust", "block"))]).where("host != ''")
    # Trust and distrust each add up to 1 at the seeds. Measured in seed pages instead, an allowed
    # and a blocked page weigh the same, however many of either there are elsewhere.
    weights = seeds.agg(*[F.coalesce(F.sum(k) / F.sum(F.col("trust") + F.col("distrust")), F.lit(0.0)).alias(f"{k}_weight") for k in ("trust", "distrust")])
    scores = propagate(host_links(pages), seeds, rounds=rounds).join(F.broadcast(weights))  # one row
    # Stored, so that Spark knows the size of this table and joins it accordingly.
    scores = materialize(scores.select("host", *[(F.col(k) * F.col(f"{k}_weight")).alias(k) for k in ("trust", "distrust")]), "host-trust")
    scored = pages.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    propagated = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("listed", propagated).alias("verdict"), "trust", "distrust")
