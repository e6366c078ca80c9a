"""URL filters: host and path rules, and trust that spreads over links between hosts.

Hosts with allowed pages are trusted seeds, hosts with blocked pages distrusted
ones.  Personalised PageRank carries trust along links, and distrust against
them: who links to blocked hosts is suspect.  A page that no rule decides takes
the verdict of its host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""

#: (rule, verdict); a rule is a host, which includes its subdomains, and the start of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The host after the first ``://``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from all links that name a host, with or without a scheme."""
    links = pages.select(url_host(F.col("url")).alias("source"), F.explode(
        F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("https:"), "link")).otherwise(F.col("link"))
    return links.select("source", url_host(link).alias("target")).filter(
        "source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(
            F.count("*").alias("links"))


def host_scores(links: DataFrame, seeds: DataFrame, damping: float = 0.7, exact: float = 1e-6) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank from ``seeds`` (host, trusted, distrusted).

    Both scores are spread in the same passes, distrust over reversed links.
    Passes end when the scores change by less than ``exact`` in sum.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    back = links.groupBy("target").agg(F.sum("links").alias("all"))
    edges = stored(
        links.join(out, "source").select(F.lit("trust").alias("kind"), F.col("source").alias("from"),
                                         F.col("target").alias("host"), (F.col("links") / F.col("all")).alias("share"))
        .union(links.join(back, "target").select(F.lit("distrust"), "target", "source", F.col("links") / F.col("all"))),
        "edges")
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trusted").cast("double"), F.lit("distrust"), F.col("distrusted").cast("double"))).alias(
            "kind", "seed")).filter("seed > 0")
    start = stored(start.join(start.groupBy("kind").agg(F.sum("seed").alias("sum")), "kind").select(
        "kind", "host", (F.col("seed") / F.col("sum")).alias("seed")), "seeds")
    scores = start.withColumnRenamed("seed", "score")
    change = 1.0
    while change >= exact:
        moved = edges.join(scores.withColumnRenamed("host", "from"), ["kind", "from"]).select(
            "kind", "host", (F.col("score") * F.col("share") * damping).alias("score"), F.lit(0.0).alias("old"))
        lost = moved.groupBy("kind").agg(F.sum("score").alias("kept"))   # the rest returns to the seeds
        home = start.join(lost, "kind", "left").select(
            "kind", "host", ((1 - F.coalesce("kept", F.lit(0.0))) * F.col("seed")).alias("score"), F.lit(0.0))
        before = scores.select("kind", "host", F.lit(0.0), "score")
        both = stored(moved.union(home).union(before).groupBy("kind", "host").agg(
            F.sum("score").alias("score"), F.sum("old").alias("old")), "scores")
        change = both.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores = both.drop("old")
    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(part("trust"), part("distrust"))


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, limit: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every row of ``pages`` (page_id, url, html, ...).

    The longest rule that fits a url decides.  Other pages are blocked if
    distrust makes up more than ``limit`` of both scores of their host, and
    allowed otherwise; hosts without links to or from seeds have no scores.  A
    url that is null or has no ``://`` has an empty host and path.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    rows = stored(parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.col("match.verdict").alias("ruled")), "urls")
    seeds = rows.filter("host <> ''").groupBy("host").agg(
        F.max(F.when(F.col("ruled") == "allow", 1).otherwise(0)).alias("trusted"),
        F.max(F.when(F.col("ruled") == "block", 1).otherwise(0)).alias("distrusted"))
    scores = stored(host_scores(host_links(pages), seeds), "hosts").withColumnRenamed("host", "scored")
    suspect = F.col("distrust") > limit * (F.col("trust") + F.col("distrust"))
    return rows.join(scores, F.col("host") == F.col("scored"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def filtered_pages(spark, sf_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judged_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
