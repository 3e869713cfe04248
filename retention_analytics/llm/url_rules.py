"""Allow or block URLs by pattern rules, found through their rarest literal token.

Running thousands of regular expressions on every URL is slow.  But a rule can
only match URLs that hold its literal parts.  So each rule is indexed by the
one of its literal tokens that the fewest URLs have; a URL's tokens fetch
candidate rules, and only those run.  All of it is DataFrame operations.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.sources.tables import table_path

# ASCII characters other than letters and digits part tokens.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, with tokens that every match holds whole."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    length: int


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths that start with ``path``."""
    tokens = re.split(_BREAKS, (host + path).lower())
    # The last token may go on in the URL, unless a separator ends it.
    tokens = tuple(t for t in tokens[:-1] if t)
    pattern = rf"^(?:[^/]*\.)?{_quoted(host)}{_quoted(path)}"
    return UrlRule(host + path, verdict, pattern, tokens, 1, len(host + path))


def page_rule(segment: str) -> UrlRule:
    """Blocks pages that hold no prose: a path segment of this name, on any host."""
    return UrlRule(f"*/{segment}", "block", rf"/{_quoted(segment)}(?:[/.]|$)", (segment,), 0, len(segment))


def _quoted(text: str) -> str:
    return re.sub(r"([^0-9A-Za-z/])", r"\\\1", text)


# Path segments of forms, carts and feeds.
PAGE_RULES = tuple(
    page_rule(s) for s in ("login", "signin", "signup", "register", "logout", "cart", "checkout", "captcha", "rss", "feed")
)

_SCHEMA = "name string, verdict string, pattern string, tokens array<string>, rank int, length int"


def _rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    listed = F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), f"array<struct<{_SCHEMA.replace(' ', ':').replace(',:', ',')}>>")
    return spark.range(1).select(F.inline(listed))


def _tokens(key: Column) -> Column:
    """The key's tokens; the empty one stands for rules without a token."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(key), _BREAKS)))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z in lower case) and path; both are empty without ``://``."""
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Adds host, path, rule, verdict and rule_rank to every row of ``pages`` (url).

    Of the rules that match, the highest rank wins, then the longest.  Without
    a match the rule is null and the verdict is allow.  Null URLs and those
    without ``://`` match no rule.  Columns of ``pages`` with these names are
    replaced.
    """
    pages = with_host_and_path(pages.drop("host", "path", "rule", "verdict", "rule_rank", "key"))
    pages = pages.withColumn("key", F.concat("host", "path"))
    table = _rule_table(pages.sparkSession, rules)
    keys = pages.where("key <> ''").select("key").distinct()
    tokens = keys.select("key", F.explode(_tokens(F.col("key"))).alias("token"))

    wanted = table.select("name", F.explode_outer("tokens").alias("token")).fillna("", ["token"])
    met = tokens.join(wanted.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = wanted.join(met, "token", "left").groupBy("name")
    rarest = rarest.agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    index = table.drop("tokens").join(rarest, "name")

    candidates = tokens.join(index, "token").where(F.expr("key rlike pattern"))
    best = candidates.groupBy("key").agg(F.max(F.struct("rank", "length", "name", "verdict")).alias("best"))
    return pages.join(best, "key", "left").select(
        *[c for c in pages.columns if c != "key"],
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.col("best.rank").alias("rule_rank"),
    )


SITE_RULES = (
    site_rule("com", "/", "allow"),
    site_rule("example.com", "/en/", "block"),
    site_rule("www.example.com", "/en/", "allow"),
    site_rule("net", "/es/", "block"),
    site_rule("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict: by site rule if one fits, else by the rules for pages without prose."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    judged = judge_urls(pages, [*SITE_RULES, *PAGE_RULES])
    by_site = F.col("rule_rank") == 1
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(by_site, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~by_site, F.col("rule")).alias("page_rule"),
    )
