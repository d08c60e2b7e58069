"""Allow or block web pages by address rules and by the company their hosts keep.

Addresses that a rule covers are decided by the most specific rule. For the
others, trust flows from hosts with allowed pages along the links, and distrust
from hosts with blocked pages against the links, to the hosts that point at
them. Both are personalised PageRank scores over the graph of hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
STEPS = 15
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class AddressRule:
    """A verdict for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The host: what follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII letters in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path: what follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: list[AddressRule]) -> Column:
    """``name, verdict`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        own = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(host & F.col("path").startswith(rule.path), own).otherwise(fits)
    return fits


def host_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` for every host that scores above zero.

    ``links`` has ``source, target, links`` (how many), ``seeds`` has ``host,
    allowed, blocked``, the number of pages that a rule allowed and blocked.
    Each score starts from its seeds, in proportion to their pages, and is
    passed on fifteen times, by then down to a tenth of its first weight.
    """
    edges = links.where("source <> target AND source <> '' AND target <> '' AND links > 0")
    edges = edges.groupBy("source", "target").agg(F.sum("links").alias("n"))
    out = edges.groupBy(F.col("source").alias("host")).agg(F.sum("n").alias("total"))
    into = edges.groupBy(F.col("target").alias("host")).agg(F.sum("n").alias("total"))
    forward = edges.join(out, edges["source"] == out["host"]).select(
        "host", F.col("target").alias("to"), (F.col("n") / F.col("total")).alias("trust_share"), F.lit(0.0).alias("distrust_share")
    )
    backward = edges.join(into, edges["target"] == into["host"]).select(
        "host", F.col("source").alias("to"), F.lit(0.0).alias("trust_share"), (F.col("n") / F.col("total")).alias("distrust_share")
    )
    steps = forward.unionByName(backward).checkpoint()
    sums = seeds.agg(F.greatest(F.sum("allowed"), F.lit(1)).alias("a"), F.greatest(F.sum("blocked"), F.lit(1)).alias("b")).first()
    a, b = (sums["a"] or 1), (sums["b"] or 1)
    start = seeds.where("host <> '' AND allowed + blocked > 0").select(
        "host", (F.col("allowed") / a).alias("trust"), (F.col("blocked") / b).alias("distrust")
    ).checkpoint()
    fresh = start.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")])
    scores = start
    for step in range(STEPS):
        passed = steps.join(scores, "host").select(
            F.col("to").alias("host"),
            (F.col("trust") * F.col("trust_share") * DAMPING).alias("trust"),
            (F.col("distrust") * F.col("distrust_share") * DAMPING).alias("distrust"),
        )
        scores = passed.unionByName(fresh).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if step % 5 == 4:
            scores = scores.checkpoint()
    return scores


def judged_urls(pages: DataFrame, links: DataFrame, rules: list[AddressRule]) -> DataFrame:
    """One row ``page_id, host, path, rule, verdict, trust, distrust`` per page.

    ``pages`` has ``page_id`` and ``url``, ``links`` the columns ``source,
    target, links`` between hosts; other columns are ignored. ``verdict`` is
    the rule's, or else ``block`` where a host has more distrust than trust and
    ``allow`` otherwise. A NULL address, or one without ``://``, has an empty host
    and path, fits no rule and is allowed, as are hosts without any links.
    Repeated pages stay repeated.
    """
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = placed.withColumn("by_rule", _matching_rule(rules))
    seeds = ruled.groupBy("host").agg(
        F.count_if(F.col("by_rule.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("by_rule.verdict") == "block").alias("blocked"),
    )
    scores = host_trust(links, seeds)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    verdict = F.coalesce("by_rule.verdict", F.when(distrust > trust, "block").otherwise("allow"))
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), verdict.alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
