"""URL filtering by rules and by trust that spreads over links between hosts.

Rules name a host with all its subdomains and the start of a path; the longest that fits a
URL decides. URLs without a rule follow their host: personalised PageRank spreads trust from
hosts that rules allow along links, and distrust from hosts that rules block against them,
as a page that links to bad hosts is suspect itself. Hosts with more distrust than trust are
blocked. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import require_checkpoint_root

LINK = r"(?i)\b(?:href|src)\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s<>]+)"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and only these, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest of ``rules`` (a short policy list) that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and share of each link between different hosts of ``pages`` (host, html).

    Besides links in the page, a host is tied to its parent domain, whose owner assigned it.
    """
    # a parent with three labels or more, as shorter ones may be public suffixes
    parent = F.when(F.size(F.split("host", r"\.")) > 3, F.regexp_extract("host", r"^[^.]+\.(.+)$", 1))
    targets = F.concat(
        F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), lower_ascii),
        F.array_compact(F.array(parent)),
    )
    return (
        pages.where("host <> ''")
        .select(F.col("host").alias("source"), F.explode(F.coalesce(targets, F.array_compact(F.array(parent)))).alias("target"))
        .where("source <> target")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """host, trust and distrust after personalised PageRank from ``seeds`` (host, trust, distrust).

    Trust follows ``links`` from source to target, distrust the other way. Mass is passed on in
    steps until less than ``tolerance`` moves, which damping makes certain; each step keeps only
    what is still moving, and cuts its lineage in the session's checkpoint folder.
    """

    def shares(start: str, end: str, kind: str) -> DataFrame:
        sums = links.groupBy(start).agg(F.sum("links").alias("all"))
        return links.join(sums, start).select(
            F.col(start).alias("host"), F.col(end).alias("next"), F.lit(kind).alias("kind"), (F.col("links") / F.col("all")).alias("share")
        )

    ways = shares("source", "target", "trust").unionByName(shares("target", "source", "distrust")).checkpoint()
    moving = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass"))
    moving = moving.where("mass > 0").withColumn("mass", F.col("mass") * (1 - damping)).checkpoint()
    settled = moving
    while (moving.agg(F.sum("mass")).first()[0] or 0.0) > tolerance:
        passed = moving.join(ways, ["host", "kind"]).groupBy(F.col("next").alias("host"), "kind")
        moving = passed.agg((F.sum(F.col("mass") * F.col("share")) * damping).alias("mass")).checkpoint()
        settled = settled.unionByName(moving).groupBy("host", "kind").agg(F.sum("mass").alias("mass")).checkpoint()
    sums = {kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")}
    return settled.groupBy("host").agg(*sums.values())


def judge_urls(pages: DataFrame, rules: list[UrlRule], threshold: float = 2.0) -> DataFrame:
    """page_id, host, path, rule, verdict for every page (page_id, url, html), and its host's trust and distrust.

    Without a fitting rule the verdict is ``block`` if the host's distrust exceeds ``threshold``
    times its trust, else ``allow``; hosts that no seed reaches, and URLs without a host, are
    allowed. A null html has no links. Equal rows are all judged; other columns are ignored.
    """
    require_checkpoint_root(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    verdicts = ruled.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"), F.count_if(F.col("found.verdict") == "block").alias("blocked")
    )
    verdicts = verdicts.where("allowed + blocked > 0").checkpoint()
    ruled_pages = verdicts.agg(F.sum(F.col("allowed") + F.col("blocked"))).first()[0] or 1
    seeds = verdicts.select(
        "host", (F.col("allowed") / ruled_pages).alias("trust"), (F.col("blocked") / ruled_pages).alias("distrust")
    )
    scores = spread(seeds, host_links(parsed))
    own = F.when(F.col("distrust") > F.coalesce("trust", F.lit(0.0)) * threshold, "block").otherwise("allow")
    return ruled.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "trust", "distrust"
    )
