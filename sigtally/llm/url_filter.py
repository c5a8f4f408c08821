"""URL block rules that also reach the aliases of a blocked address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigtally.llm.components import connected_components


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Alias edges (src, dst) that pages declare: canonical links and refresh redirects.

    ``pages`` needs url and html.  Only absolute addresses count."""
    tag = lambda pattern: F.regexp_extract("html", pattern, 1)
    canonical = r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([a-z]+://[^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([a-z]+://[^"'\s>]+)"""
    found = pages.select(F.col("url").alias("src"), F.explode(F.array(tag(canonical), tag(refresh))).alias("dst"))
    return found.where("dst != ''")


def judge_urls(urls: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Decide for each row of ``urls`` whether its address may be crawled.

    ``rules`` are (verdict, host suffix, path prefix) with verdict ``allow`` or
    ``block``.  A rule fits its host and all subdomains if the path starts with
    its prefix; the longest fitting rule decides.  ``links`` (src, dst) are
    redirect and canonical-link edges between addresses.  Addresses joined by
    them, over any number of steps, name one page: if a rule blocks one of
    them, those without a rule of their own are blocked too, while an address
    that a rule allows stays allowed.

    All columns of ``urls`` stay, with host, path, rule and verdict added (a
    column of these names is replaced).  A null or unparsable address has an
    empty host and path, no rule, and is allowed; repeated rows are judged alike."""
    judged = urls.withColumns(dict(zip(("host", "path"), url_parts(F.col("url")), strict=True)))
    longest = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    rule = F.coalesce(*[F.when(_fits(h, p), F.lit(h + p)) for _, h, p in longest])
    own = F.coalesce(*[F.when(_fits(h, p), F.lit(v)) for v, h, p in longest])
    judged = judged.withColumns({"rule": rule, "verdict": own})

    aliases = connected_components(links, "url-aliases").withColumnRenamed("node", "_url")
    sites = aliases.withColumns(dict(zip(("host", "path"), url_parts(F.col("_url")), strict=True)))
    blocked = sites.where(own == "block").select("component").distinct()
    spread = aliases.join(blocked, "component", "left_semi").select("_url")
    reached = judged.where(F.col("verdict").isNull()).join(spread, F.col("url") == F.col("_url"), "left")
    reached = reached.withColumn("verdict", F.when(F.col("_url").isNull(), "allow").otherwise("block")).drop("_url")
    return judged.where(F.col("verdict").isNotNull()).unionByName(reached)


def _fits(host: str, path: str) -> Column:
    return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
