"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule like ``example.com/en/`` names a host with its subdomains and the start of
a path; one like ``*/cgi-bin/`` may stand anywhere, and ``*`` stands for any text.
A rule can only match a URL that has all of its literal tokens, so it is filed
under the one that the fewest URLs have.  The tokens of a URL fetch the rules to
try, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import table

Rule = tuple[str, str]
SITE_RULES: list[Rule] = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]
#: Parts of sites that hold no prose: adverts, trackers, log-in forms, carts, feeds and scripts.
PAGE_RULES: list[Rule] = [("block", f"*/{part}/") for part in (
    "ads", "adserver", "banners", "tracking", "pixel", "cgi-bin", "wp-admin", "wp-json", "login", "signup", "cart", "checkout", "feed")] + [
    ("block", "*/wp-login.php"), ("block", "*/xmlrpc.php"), ("block", "*/search/*/page/"), ("block", "*.doubleclick."), ("block", "*.adservice."),
]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKENS = "[^0-9A-Za-z]+"


def rule_regex(rule: str) -> str:
    parts = ".*".join(re.escape(part) for part in rule.lstrip("*").split("*"))
    return f"(?s){parts}" if rule.startswith("*") else f"(?s)^(?:[^/]*\\.)?{parts}"


def rule_tokens(rule: str) -> list[str]:
    """Tokens that every match has whole: those with a separator, or the rule's start at a host, on both sides."""
    closed = rule if rule.startswith("*") else f".{rule}"
    return list(dict.fromkeys(re.findall(r"(?<=[^0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])", closed)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, site_rules: Iterable[Rule] = SITE_RULES, page_rules: Iterable[Rule] = PAGE_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, page_rule`` for every row of ``pages(page_id, url)``.

    The longest site rule that fits gives ``rule`` and the verdict.  Without one, a
    page rule blocks, and what no rule fits is allowed.  Null and malformed URLs
    have an empty host and path and are allowed; repeated rows are all kept, and
    other columns are ignored.
    """
    rules = [(action, text, True) for action, text in site_rules] + [(action, text, False) for action, text in page_rules]
    wanted = sorted({token for _, text, _ in rules for token in rule_tokens(text)})
    if missing := [text for _, text, _ in rules if not rule_tokens(text)]:
        raise ValueError(f"rules without a whole literal token: {missing}")
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("target", F.concat("host", "path"))
    known = F.array_intersect(F.split("target", TOKENS), F.array(*map(F.lit, wanted)))
    # One row for each token of a rule reaches the driver.
    count = {r["token"]: r["count"] for r in parts.select(F.explode(known).alias("token")).groupBy("token").count().collect()}
    filed: dict[str, list[Column]] = {}
    for action, text, site in rules:
        rarest = min(rule_tokens(text), key=lambda token: (count.get(token, 0), token))
        filed.setdefault(rarest, []).append(F.struct(
            F.lit(site).alias("site"), F.lit(len(text)).alias("size"), F.lit(text).alias("text"), F.lit(action).alias("action"), F.lit(rule_regex(text)).alias("regex")))
    index = F.create_map(*[x for token, own in filed.items() for x in (F.lit(token), F.array(*own))])
    tried = F.flatten(F.transform(F.array_intersect("known", F.array(*map(F.lit, filed))), lambda token: F.element_at(index, token)))
    fits = F.filter(tried, lambda rule: F.regexp_like(F.col("target"), rule["regex"]))
    judged = (parts.withColumn("known", known).withColumn("fits", fits)
              .withColumn("best", F.array_max("fits")))  # site rules first, then the longest
    return judged.select("page_id", "host", "path", F.when(F.col("best.site"), F.col("best.text")).alias("rule"),
                         F.coalesce("best.action", F.lit("allow")).alias("verdict"), F.when(~F.col("best.site"), F.col("best.text")).alias("page_rule"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page URL of the folder."""
    return filter_urls(table(spark, folder, "pages"))
