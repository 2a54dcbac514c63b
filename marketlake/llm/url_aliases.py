"""URL filter whose decisions follow redirects and canonical links to a page's other addresses."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import tables
from marketlake.llm.components import connected


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

#: Query parameters that only tell where a visitor came from.
_TRACKING = r"(?i)^(?:utm_[^=]*|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid|_ga)(?:=|$)"


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """After the host, up to ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """The address that a site's spellings of one page share: https, no www. or m., no fragment or
    tracking parameters, no trailing slash and no .html."""
    bare = F.regexp_replace(host(url), r"^(?:www|m)\.", "")
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(_TRACKING)), "&")
    query = F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")
    return F.concat(F.lit("https://"), bare, F.regexp_replace(path(url), r"(?:/index)?(?:\.html?)?/*$", ""), query)


def resolved(target: Column, page: Column) -> Column:
    """The address that a link target without a host names on a page, with ``.`` and ``..`` followed."""
    own = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.regexp_replace(path(page), "[^/]*$", "")
    whole = F.when(own == "", path(page)).when(own.startswith("/"), own).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), own))
    steps = F.aggregate(
        F.split(F.regexp_replace(whole, "^/", ""), "/"),
        F.array().cast("array<string>"),
        lambda done, x: F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(x == ".", done).otherwise(F.concat(done, F.array(x))),
    )
    return F.concat(F.lit("https://"), host(page), F.lit("/"), F.array_join(steps, "/"), F.substring(target, F.length(own) + 1, F.length(target)))


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses of one page, from canonical links, immediate redirects and spellings.

    Relative targets are resolved against the page's address.
    """
    def absolute(target: Column) -> Column:
        target = F.replace(target, F.lit("&amp;"), F.lit("&"))
        return (
            F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("https:"), target))
            .when((target != "") & ~target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), resolved(target, F.col("url")))
        )

    named = pages.where(F.col("url").contains("://"))
    targets = F.array(*(absolute(F.regexp_extract("html", x, 1)) for x in (_CANONICAL, _REFRESH)))
    declared = named.select("url", F.explode(targets).alias("to")).where("to IS NOT NULL")
    spelled = declared.select("url").union(declared.select("to")).union(named.select("url")).distinct()
    links = declared.union(spelled.select("url", canonical(F.col("url")).alias("to")))
    return links.toDF("a", "b").where("a <> b").distinct()


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the longest rule that fits each url; urls without one are left out."""
    labels = F.split(host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rows = urls.select("url", path(F.col("url")).alias("url_path"), F.explode(suffixes).alias("host")).join(rules, "host")
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best")
    return rows.where("startswith(url_path, path)").groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every page with its host, path, rule and verdict; ``rules`` has verdict, host and path.

    A url that a rule fits gets that rule's verdict. Any other shares the fate of its aliases: it
    is allowed if one of them is explicitly allowed, else blocked if one is blocked, else allowed.
    Null urls and those without a host have no aliases. Rules that tie in length go by name.
    """
    links = alias_links(pages.select("url", "html"))
    aliases = connected(links).select(F.col("node").alias("url"), "component")
    ruled = fitting_rules(aliases.select("url").union(pages.select("url").where("url IS NOT NULL")).distinct(), rules)
    allowed, blocked = (F.max(F.col("verdict") == x) for x in ("allow", "block"))
    shared = aliases.join(ruled, "url").groupBy("component").agg(F.when(allowed, "allow").when(blocked, "block").alias("shared"))
    shared = aliases.join(shared, "component").select("url", "shared")
    judged = pages.join(ruled, "url", "left").join(shared, "url", "left")
    verdict = F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict")
    return judged.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule", verdict)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the address rules and its aliases."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(tables.read(spark, root, "pages").select("page_id", "url", "html"), rules)
