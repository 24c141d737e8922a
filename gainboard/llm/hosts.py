"""URL filters: hand-kept rules, and trust that spreads over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from gainboard.llm.storage import keep


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, below a path."""
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Rounds of rank between two cuts of the lineage.
ROUNDS = 5
# Far from all seeds ranks would round to zero, as if no seed reached the host.
LEAST_RANK = 1e-300
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), LETTERS, LETTERS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[UrlRule] = RULES) -> Column:
    """The longest rule that fits, as (rule, verdict), or NULL. ``rules`` is a short list kept by hand."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges between hosts, from (``host``, ``html``): ``src``, ``dst``, ``share`` of src's links.

    Links that name a host count once each, with or without a scheme. Every
    host is also tied to its parent domain both ways, once, since one owner
    answers for both; hosts that nothing links to still hear from their site
    that way.
    """
    links = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all(
        "html", F.lit(r"""(?i)href\s*=\s*["']?((?:[a-z]+:)?//[^"'\s>]*)"""), F.lit(1))).alias("url"))
    # Without a scheme a link takes that of its page.
    absolute = F.regexp_replace("url", "^//", "http://")
    linked = links.select("src", url_host(absolute).alias("dst")).filter("src != dst and src != '' and dst != ''")
    linked = linked.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    known = pages.select("host").union(linked.select("dst")).distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    sites = known.select(F.col("host").alias("src"), parent.alias("dst")).filter("dst != ''")
    both = sites.union(sites.select("dst", "src")).withColumn("n", F.lit(1).cast("long"))
    edges = linked.union(both).groupBy("src", "dst").agg(F.sum("n").alias("n"))
    totals = edges.groupBy("src").agg(F.sum("n").alias("total"))
    return edges.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))


def personalised_rank(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of hosts: ``host``, ``rank``, for every host that the seeds reach.

    ``seeds`` has ``host`` and ``weight``, whose sum is the rank in play. Each
    round a host passes ``damping`` of its rank along its edges and its seed
    weight flows in anew; what hosts without links hold is lost, which only
    scales all ranks. Ranks only grow from round to round. The rounds end when
    ``ROUNDS`` of them reach no new host and add at most ``tolerance`` of its
    rank to any host, however small that rank is, since hosts are judged by
    the ratio of their ranks. ``host`` may be of any type that ``edges`` has.
    """
    base = keep(seeds.select("host", (F.col("weight") * (1 - damping)).alias("rank")), "host-rank")
    rank, growth = base, 1.0
    while growth > tolerance:
        before = rank.select(F.col("host").alias("_host"), F.col("rank").alias("before")).hint("shuffle_hash")
        for _ in range(ROUNDS):
            # Ranks lie by host after each round, so only the edges move, once; no table passes through the driver.
            sent = edges.join(rank.hint("shuffle_hash"), edges["src"] == rank["host"]).select(
                F.col("dst").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
            rank = sent.union(base).groupBy("host").agg(F.greatest(F.sum("rank"), F.lit(LEAST_RANK)).alias("rank"))
        grown = keep(rank.join(before, F.col("host") == F.col("_host"), "left").select(
            "host", "rank", (1 - F.coalesce("before", F.lit(0.0)) / F.col("rank")).alias("growth")), "host-rank")
        growth = grown.agg(F.max("growth")).first()[0] or 0.0
        rank = grown.select("host", "rank")
    return rank


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               rules: Sequence[UrlRule] = RULES, threshold: float = -1 / 3) -> DataFrame:
    """Allow or block every page by its url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    The longest fitting rule decides. Pages without one get their host's
    verdict: trust spreads along links from hosts with allowed pages, and
    distrust against the links from hosts with blocked pages, since whoever
    links to bad hosts is suspect. ``score`` is (trust - distrust) / (trust +
    distrust), from -1 to 1. Hosts below ``threshold`` are blocked, by default
    those with over twice as much distrust as trust; hosts that neither
    reaches have no score and are allowed. A NULL url or one without ``://`` has an empty
    host and path. Returns one row per input row; other columns are ignored.
    """
    url = F.col(url_col)
    read = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                        F.col(html_col).alias("html"))
    judged = read.select("page_id", "host", "path", rule_of(F.col("host"), F.col("path"), rules).alias("by_rule"))
    edges = keep(host_edges(read.select("host", "html")), "host-edges")
    votes = judged.filter("host != ''").groupBy("host").agg(
        F.count_if(F.col("by_rule.verdict") == "allow").alias("allow"),
        F.count_if(F.col("by_rule.verdict") == "block").alias("block"))
    votes = keep(votes, "host-votes")

    # Against the links, each host shares its distrust among those that link to it.
    inward = edges.groupBy("dst").agg(F.sum("share").alias("total"))
    back = edges.join(inward, "dst").select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), (F.col("share") / F.col("total")).alias("share"))

    # Trust and distrust spread side by side, over hosts marked with 1 and -1.
    def marked(sign: int, host: str) -> Column:
        return F.struct(F.lit(sign).alias("sign"), F.col(host).alias("host")).alias(host)

    def seeds(sign: int, verdict: str) -> DataFrame:
        return votes.filter(F.col(verdict) > 0).select(marked(sign, "host"), F.col(verdict).cast("double").alias("weight"))

    links = keep(edges.select(marked(1, "src"), marked(1, "dst"), "share").union(
        back.select(marked(-1, "src"), marked(-1, "dst"), "share")), "host-links")
    ranks = personalised_rank(links, seeds(1, "allow").union(seeds(-1, "block")))
    scores = ranks.groupBy("host.host").agg(
        (F.sum(F.col("host.sign") * F.col("rank")) / F.sum("rank")).alias("score"))
    out = judged.join(scores, "host", "left")
    by_host = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return out.select("page_id", "host", "path", "by_rule.rule",
                      F.coalesce("by_rule.verdict", by_host).alias("verdict"), "score")
