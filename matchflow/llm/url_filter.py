"""Judge web pages by url rules and, where none fits, by what their host links to and is linked from."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import cut_lineage, read_corpus

# (host, path, verdict): a rule fits the host and its subdomains where the path starts like the rule's.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
DAMPING = 0.85
# Ranks are settled when none grows by more than this share of itself.
TOLERANCE = 1e-6
# A host is blocked if its distrust is above its trust by this factor.
MARGIN = 1.0
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``weight``: how many links lead from the pages of one host to another host."""
    links = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
    # A link without a scheme keeps that of its page.
    target = host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    return (links.select("src", target.alias("dst")).filter("src <> '' AND dst <> '' AND src <> dst")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def page_rank(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int | None = None) -> DataFrame:
    """Personalised PageRank: ``host`` and ``rank`` of all that is reached from the ``seeds`` (``host``, ``share``).

    Each round passes the damped rank on along the links, by weight, and adds the seeds' share. Ranks only
    grow, so it ends when no new host is reached and all ranks are settled, or after ``rounds`` if given.
    """
    out = links.groupBy("src").agg(F.sum("weight").alias("total"))
    edges = cut_lineage(links.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("part")))
    base = seeds.select("host", (F.col("share") * (1 - damping)).alias("rank"))
    if edges.isEmpty():
        return base
    ranks, none = base, F.lit(0.0)
    for _ in itertools.count() if rounds is None else range(rounds):
        passed = edges.join(ranks, F.col("src") == F.col("host")).select(
            F.col("dst").alias("host"), (F.col("part") * F.col("rank") * damping).alias("rank"))
        before = ranks.select("host", none.alias("rank"), F.col("rank").alias("before"))
        ranks = cut_lineage(base.union(passed).select("host", "rank", none.alias("before")).union(before)
                            .groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")))
        if ranks.filter(F.col("rank") - F.col("before") > F.col("rank") * TOLERANCE).isEmpty():
            break
    return ranks.select("host", "rank")


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, rounds: int | None = None, margin: float = MARGIN) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    The longest rule that fits decides. Elsewhere the host does: trust flows along links from hosts of whose pages rules allow at least
    half, distrust flows against links from hosts of whose pages they block at least half, so linking to blocked hosts counts and being linked by them doesn't. Both
    start in equal amounts; a host is blocked if its distrust is greater. Hosts that neither reaches are allowed, and so are
    pages without a host. Null html has no links; repeated rows stay; an empty table gives no rows.
    """
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = named.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "html", "found.rule", F.col("found.verdict").alias("ruled"))
    marked = cut_lineage(ruled.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("ruled") == "allow", 1)).alias("good"),
                                                   F.count(F.when(F.col("ruled") == "block", 1)).alias("bad")).filter("host <> ''"))
    seeding = lambda kind: F.when(2 * F.col(kind) >= F.col("pages"), F.col(kind)).otherwise(0)
    marked = marked.select("host", seeding("good").alias("good"), seeding("bad").alias("bad"))
    good, bad = marked.agg(F.sum("good"), F.sum("bad")).first()
    links = cut_lineage(host_links(named))
    seeds = lambda kind, total: marked.filter(F.col(kind) > 0).select("host", (F.col(kind) / (total or 1)).alias("share"))
    trust = page_rank(links, seeds("good", good), rounds=rounds).withColumnRenamed("rank", "trust")
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    distrust = page_rank(back, seeds("bad", bad), rounds=rounds).withColumnRenamed("rank", "distrust")
    hosts = trust.join(distrust, "host", "full").na.fill(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") > F.col("trust") * margin
    return (ruled.drop("html").join(hosts, "host", "left").na.fill(0.0, ["trust", "distrust"])
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every page."""
    return judge_pages(read_corpus(spark, base, "pages"))
