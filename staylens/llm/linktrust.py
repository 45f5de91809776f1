"""Allow or block URLs by host and path rules, and by trust that spreads over links where no rule fits.

Pages under an allow rule are seeds of trust and pages under a block rule seeds of distrust.  Trust follows the
links from host to host; distrust runs against them, to the hosts that link to blocked ones.  Both are
personalised PageRank sums over the same host graph, built and iterated with DataFrame operations alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import stored

#: Share of a score that is passed on over links.
DAMPING = 0.85
#: Net distrust per page of a host above which its undecided pages are blocked.
THRESHOLD = 0.5
#: The iteration ends when all later passes together can add no more than this to any host.
PRECISION = THRESHOLD / 100
#: Passes between two stored tables of scores.
PASSES = 8

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> Rule:
        """Read ``example.com/en/``."""
        host, slash, path = text.partition("/")
        return cls(verdict, host, slash + path)

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _first_fit(rules: list[Rule], host: Column, path: Column, value) -> Column:
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    return F.coalesce(*[F.when(r.fits(host, path), F.lit(value(r))) for r in ordered],
                      F.lit(None).cast("string"))


def host_graph(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Links between hosts, (source, target, links), from the absolute links of pages with a ``host``.

    A subdomain and its parent domain also count as linked both ways when both have pages.
    """
    linked = (pages.where("host <> ''")
              .select(F.col("host").alias("source"),
                      F.explode(F.regexp_extract_all(html_col, F.lit(_LINK), 1)).alias("target"))
              .select("source", _lower(F.col("target")).alias("target")))
    hosts = pages.where("host <> ''").select("host").distinct()
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("target"))
    ties = parents.join(hosts.select(F.col("host").alias("target")), "target").select("source", "target")
    every = linked.union(ties).union(ties.select("target", "source"))
    return every.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(seeds: DataFrame, graph: DataFrame) -> DataFrame:
    """Spread (host, trust, distrust) over the graph; returns the sums that reach each host.

    Each pass hands DAMPING of what a host got in the last one to its neighbours: trust in proportion to the
    links that leave the host, distrust to those that reach it.  What is still on its way is bounded by its sum
    over all hosts, for trust and distrust each: a large host can hand on much more than shows in its own pages.
    """
    def flow(start: str, end: str, kind: str) -> DataFrame:
        held = graph.groupBy(start).agg(F.sum("links").alias("all"))
        return graph.join(held, start).select(F.lit(kind).alias("kind"), F.col(start).alias("host"),
                                              F.col(end).alias("next"), (DAMPING * F.col("links") / F.col("all"))
                                              .alias("part"))

    flows = stored(flow("source", "target", "trust").union(flow("target", "source", "distrust")), "host-links")
    seeded = stored(seeds.select(F.lit("trust").alias("kind"), "host", F.col("trust").alias("score"))
                    .union(seeds.select(F.lit("distrust"), "host", "distrust")).where("score > 0"), "host-seeds")

    def sums(scores: DataFrame) -> dict[str, float]:
        return {r.kind: r.total for r in scores.groupBy("kind").agg(F.sum("score").alias("total")).collect()}

    scores, before = seeded, sums(seeded)
    # So many passes add at most ``fade`` times what as many passes before them added.
    fade = DAMPING**PASSES
    while True:
        for _ in range(PASSES):
            passed = scores.join(flows, ["kind", "host"]).select("kind", "next", F.col("score") * F.col("part"))
            scores = seeded.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        after = sums(scores)
        if all((after[k] - before[k]) * fade / (1 - fade) <= PRECISION for k in after):
            break
        before = after
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k)
                                        for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust), one row for each row of ``pages``.

    The longest rule that fits decides.  Else a page is blocked when its host's distrust exceeds its trust by
    over THRESHOLD for each page of the host, and allowed otherwise.  A url that is null or has no ``://`` has
    an empty host and path and is allowed.  ``rules`` is a hand-kept list that becomes part of the plan.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    parsed = pages.select(F.col(id_col).alias("page_id"), _lower(F.regexp_extract(url, _URL, 1)).alias("host"),
                          F.regexp_extract(url, _URL, 2).alias("path"), F.col(html_col).alias("html"))
    host, path = F.col("host"), F.col("path")
    ruled = parsed.select("page_id", "host", "path",
                          _first_fit(rules, host, path, lambda r: r.host + r.path).alias("rule"),
                          _first_fit(rules, host, path, lambda r: r.verdict).alias("decided"))
    count = lambda verdict: F.sum(F.when(F.col("decided") == verdict, 1.0).otherwise(0.0))
    seeds = stored(ruled.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("n"), count("allow").alias("trust"), count("block").alias("distrust")), "hosts")
    scores = spread(seeds, host_graph(parsed)).join(seeds.select("host", "n"), "host")
    blocked = F.col("distrust") - F.col("trust") > THRESHOLD * F.col("n")
    return (ruled.join(scores, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("decided", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
