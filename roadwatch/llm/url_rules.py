"""URL filters whose regular expressions run only where a literal token calls for them.

Each rule is filed under the rarest of the literal tokens that its URLs must hold.
A URL's own tokens fetch candidate rules, and only those are matched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.tables import read_table

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs (without scheme, as ``host/path``) that ``pattern`` fits."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``; longer rules win."""
    # The path's last token may go on in the URL, so it is no token to look up.
    whole = re.findall(TOKEN, host) + re.findall(f"(?<![A-Za-z0-9]){TOKEN}(?=[^A-Za-z0-9])", path)
    return UrlRule(host + path, f"^(?:[^/]*\\.)?{re.escape(host)}{re.escape(path)}",
                   tuple(whole), verdict, 1000 + len(host) + len(path))


SITE_RULES = (
    site_rule("org", "/", "allow"), site_rule("example.org", "/es/", "block"),
    site_rule("example.org", "/en/1", "block"), site_rule("com", "/fr/", "allow"),
    site_rule("com", "/de/", "block"),
)
# Hosts and paths of spam and of pages without prose; any site rule outranks them.
PATTERN_RULES = (
    UrlRule("spam farm", "^(?:[^/]*[.-])?spam[.-][^/]*/", ("spam",), "block", 10),
    UrlRule("cheap pills", "^(?:[^/]*[.-])?cheap-pills[.-]", ("pills",), "block", 10),
    UrlRule("casino", "^(?:[^/]*[.-])?casino[.-]", ("casino",), "block", 10),
    UrlRule("log-in page", "/login(?:[/.]|$)", ("login",), "block", 5),
    # "checkout" may go on in the URL, so it is no token to look up.
    UrlRule("shopping basket", "/cart/checkout", ("cart",), "block", 5),
    UrlRule("shopping basket", "/basket/checkout", ("basket",), "block", 5),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, A-Z lower-cased."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(f"({TOKEN})"), F.lit(1)))


def token_index(spark: SparkSession, addresses: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``rules`` as a table, each under the one of its tokens that fewest URLs hold."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    counted = (addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
               .where(F.col("token").isin(wanted)).groupBy("token").count().collect())
    count = {r["token"]: r["count"] for r in counted}
    rows = [(min(r.tokens, key=lambda t: (count.get(t, 0), t)), r.name, r.pattern, r.verdict, r.rank)
            for r in rules]
    return spark.createDataFrame(rows, "token string, name string, pattern string, verdict string, rank int")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow") -> DataFrame:
    """page_id, host and path of every page, with the best rule that fits and the verdict.

    A URL that is null or has no ``://`` has an empty host and path, fits no rule and
    gets ``default``.  Each distinct address is judged once; repeated rows all return.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = parts.select(F.concat("host", "path").alias("address")).distinct()
    index = token_index(pages.sparkSession, addresses, rules)
    fetched = addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token")).join(
        F.broadcast(index), "token")  # as many rows as there are rules
    best = (fetched.where(F.expr("address rlike pattern")).groupBy("address")
            .agg(F.max(F.struct("rank", "name", "verdict")).alias("best")))
    judged = parts.withColumn("address", F.concat("host", "path")).join(best, "address", "left")
    return judged.select("page_id", "host", "path", F.col("best.name").alias("rule"),
                         F.col("best.rank").alias("rank"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict; ``rule`` names the site rule that decided."""
    judged = judge_urls(read_table(spark, folder, "pages"), SITE_RULES + PATTERN_RULES)
    site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict")
