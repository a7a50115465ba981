"""Judge URLs by explicit rules first, then by the reputation of their host.

Reputation is the rate of bad pages, learned from labelled outcomes. A host with few
labelled pages says little by itself, so its rate is shrunk towards that of its registered
domain, the domain's towards that of its suffix, and the suffix's towards the rate of all
pages, each by a beta-binomial prior. How strongly each level shrinks is estimated from
how much rates differ within it. A host is blocked when its rate is bad beyond doubt: when
the lower end of the posterior interval passes the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.llm.common import count_words, read_table, stage
from cohort_lake.llm.quality_cascade import count_symbols

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOCATION = "(?s)^.*?://([^/?#]*)([^?#]*)"
MARKUP = "(?s)<(script|style)\\b.*?</\\1>|<[^>]*>"


class UrlRule(NamedTuple):
    """``verdict`` for the rule's host and its subdomains, where the path starts with its path."""

    verdict: str
    host: str
    path: str


URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty for null or where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, LOCATION, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, LOCATION, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column, long_suffixes: Sequence[str] = ()) -> Column:
    """The suffix and one label before it; ``long_suffixes`` lists suffixes of two labels."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), F.substring_index(host, ".", -3)).otherwise(two) if long_suffixes else two


def public_suffix(host: Column, long_suffixes: Sequence[str] = ()) -> Column:
    two, one = F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)
    return F.when(two.isin(*long_suffixes), two).otherwise(one) if long_suffixes else one


def prior_strength(groups: DataFrame, overall: float, weakest: float = 1.0, strongest: float = 10_000.0) -> float:
    """Pages that a prior is worth, by the method of moments from (pages, bad) per group.

    The more the groups' rates differ beyond chance, the less their parent says about them.
    """
    rate = F.col("bad") / F.col("pages")
    count, pages, squares, spread = groups.agg(
        F.count("*"), F.sum("pages"), F.sum(F.col("pages") * F.col("pages").cast("double")),
        F.sum(F.col("pages") * (rate - overall) ** 2)).first()
    chance = overall * (1 - overall)
    room = pages - squares / pages - (count - 1) if pages else 0.0
    if count < 2 or chance == 0 or room <= 0:
        return strongest
    alike = (spread - chance * (count - 1)) / (chance * room)
    return min(strongest, max(weakest, 1 / alike - 1)) if alike > 0 else strongest


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior bad rate per host: ``host``, ``rate`` and its standard ``deviation``.

    ``outcomes`` has ``host`` and boolean ``bad`` for each labelled page. The counts per host
    are written out, so the outcomes are read and judged once.
    """
    counts = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    hosts = stage(outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad")).select(
        "*", registered_domain(F.col("host"), long_suffixes).alias("domain"),
        public_suffix(F.col("host"), long_suffixes).alias("suffix")), "host_counts")
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    pages, bad = suffixes.agg(F.sum("pages"), F.sum("bad")).first()
    overall = bad / pages if pages else 0.0

    def shrunk(parent: Column, weight: float) -> Column:
        return (F.col("bad") + weight * parent) / (F.col("pages") + weight)

    by_suffix = suffixes.select("suffix", shrunk(F.lit(overall), prior_strength(suffixes, overall)).alias("suffix_rate"))
    by_domain = domains.join(by_suffix, "suffix").select(
        "domain", shrunk(F.col("suffix_rate"), prior_strength(domains, overall)).alias("domain_rate"))
    weight = prior_strength(hosts, overall)
    rate = shrunk(F.col("domain_rate"), weight)
    return hosts.join(by_domain, "domain").select(
        "host", rate.alias("rate"), F.sqrt(rate * (1 - rate) / (F.col("pages") + weight + 1)).alias("deviation"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = URL_RULES,
               highest_rate: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, the rule that fits and the verdict.

    Without a rule a page is blocked when its host's bad rate exceeds ``highest_rate`` by
    ``deviations`` standard deviations. Hosts without labelled pages are allowed. Null urls
    and urls without ``://`` have an empty host and path.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = located.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"))
    blocked = host_reputation(outcomes).where(F.col("rate") - deviations * F.col("deviation") > highest_rate).select(
        "host", F.lit("block").alias("by_host"))
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("found")["rule"].alias("rule"),
        F.coalesce(F.col("found")["verdict"], "by_host", F.lit("allow")).alias("verdict"))


def page_outcomes(pages: DataFrame, symbol_share: int = 10) -> DataFrame:
    """Label pages by their own visible text: bad when it has many symbols for its words.

    Pages without visible words carry no label.
    """
    visible = pages.select("url", F.regexp_replace("html", MARKUP, " ").alias("visible"))
    words = count_words(F.col("visible"))
    return visible.select(host_of(F.col("url")).alias("host"), F.when(
        words > 0, 100 * count_symbols(F.col("visible")) > symbol_share * words).alias("bad"))


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = read_table(spark, sf_dir, "pages")
    return judge_urls(pages, page_outcomes(pages))
