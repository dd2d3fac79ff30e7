"""Allow and block rules for URLs, carried over to aliases of the same page.

A URL takes the decision of the longest rule that fits it.  URLs without a rule
are judged by their aliases: redirects and canonical links tie URLs together,
and a connected component with an explicitly allowed URL is allowed, else one
with a blocked URL is blocked.  Everything else is allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import save

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TAG = r"(?is)<{name}\b(?=[^>]*\b{attribute}\s*=\s*[\"']?{value}\b)[^>]*\b{target}"
CANONICAL = TAG.format(name="link", attribute="rel", value="canonical", target=r"href\s*=\s*[\"']?([^\"'\s>]+)")
REDIRECT = TAG.format(name="meta", attribute="http-equiv", value="refresh", target=r"url\s*=\s*[\"']?([^\"'\s>]+)")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path; both empty without ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, rest, 1), CAPITALS, SMALL), F.regexp_extract(url, rest, 2)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Columns ``url`` and ``target``: canonical links and immediate redirects that pages declare.

    Targets without scheme are completed from the page's own URL.
    """
    url, html = F.col(f"`{url_col}`"), F.col(f"`{html_col}`")
    targets = F.array(*[F.regexp_extract(html, pattern, 1) for pattern in (CANONICAL, REDIRECT)])
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    found = pages.select(url.alias("url"), origin.alias("origin"), F.explode(targets).alias("target"))
    target = F.regexp_replace("target", "&amp;", "&")
    return found.filter("target != '' and origin != ''").select(
        "url", F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("origin", "^([^:]*:)", 1), target))
        .when(target.startswith("/"), F.concat("origin", target))
        .otherwise(F.concat(F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/(?:[^?#]*/)?)?)", 1), target)).alias("target"))


def judge_urls(urls: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, links: DataFrame) -> DataFrame:
    """Verdicts for the distinct values of column ``url``.

    ``rules`` has rows (verdict, host, path) with verdict ``allow`` or
    ``block``.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's; of the rules that fit, the longest wins, and allow
    wins a tie.  ``links`` has columns ``url`` and ``target``; its URLs need not
    be among ``urls``.  Returns ``url``, ``host``, ``path``, ``rule`` (host and
    path of the deciding rule or null) and ``verdict``.  A null URL has an empty
    host and path, fits no rule and is allowed.
    """
    spark = urls.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "rule_verdict string, rule_host string, rule_path string")
    rules = rules.toDF("rule_verdict", "rule_host", "rule_path")
    links = save(links.select("url", "target").filter("url is not null and target is not null"), "url-links")
    known = urls.select("url").unionByName(links.select("url")).unionByName(links.select(F.col("target").alias("url")))
    host, path = host_and_path(F.col("url"))
    known = known.distinct().select("url", host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rule = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("length"),
                    F.when(F.col("rule_verdict") == "allow", 1).otherwise(0).alias("allowed"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))
    ruled = (known.select("url", "path", F.explode(suffixes).alias("rule_host")).join(rules, "rule_host")
             .filter(F.col("path").startswith(F.col("rule_path"))).groupBy("url").agg(F.max(rule).alias("best")))
    judged = known.join(ruled, "url", "left").select("url", "host", "path", "best.rule", "best.verdict")

    # Aliases are rare beside pages: only linked URLs take part in the graph.
    ends = links.select(F.xxhash64("url").alias("a"), F.xxhash64("target").alias("b"))
    components = connected_components(ends)
    linked = (links.select("url").unionByName(links.select(F.col("target").alias("url"))).distinct()
              .join(components, F.xxhash64("url") == F.col("node")).select("url", "component"))
    spread = (linked.join(judged.filter("verdict is not null").select("url", "verdict"), "url")
              .groupBy("component").agg(F.min("verdict").alias("alias_verdict")))
    aliases = linked.join(spread, "component").select("url", "alias_verdict")
    return judged.join(aliases, "url", "left").select(
        "url", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"))


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``judge_urls`` for every row of ``pages``, with the links that the pages declare.

    Columns ``id``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"))
    verdicts = judge_urls(rows, rules, page_links(pages, url_col, html_col))
    same = rows["url"].eqNullSafe(verdicts["url"])
    return rows.join(verdicts, same, "left").select("id", "host", "path", "rule", "verdict")
