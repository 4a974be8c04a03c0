"""Judging URLs by allow and block rules on hosts and path prefixes, by lookups of hash prefixes.

Each URL is expanded into the host suffixes and path prefixes that a rule could have. The expansions
meet the rules in an equi-join on the first 32 bits of a digest; full digests then confirm the
match, and the longest rule wins. The number of expansions per URL depends on the rules alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """A rule for ``host`` with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    """The first 32 bits of a digest as a number."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to pages with a ``url``; every other column stays.

    Of the rules that fit, the one with the longest host and path wins, ``block`` before ``allow``
    among equal ones; ``rule`` is its host and path, null where none fits and ``default``
    decides. A URL that is null or has no ``://`` has an empty host and path and fits no
    rule. Each distinct host and path is judged once, however many rows have it. Columns of
    ``pages`` called host, path, rule or verdict are replaced.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    table = spark.createDataFrame(
        [(r.host, r.path, r.verdict) for r in rules], "rule_host string, rule_path string, rule_verdict string"
    ).withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
    table = table.withColumn("short", _short(F.col("rule_digest")))

    labels = sorted({r.host.count(".") + 1 for r in rules})
    lengths = sorted({len(r.path) for r in rules})
    hosts = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in labels)))
    paths = F.array_distinct(F.array(*(F.substring("path", 1, n) for n in lengths)))
    expanded = (
        judged.select("host", "path").distinct()
        .withColumn("as_host", F.explode(hosts))
        .withColumn("as_path", F.explode(paths))
        .withColumn("digest", _digest(F.col("as_host"), F.col("as_path")))
        .withColumn("short", _short(F.col("digest")))
    )
    size = F.length("rule_host") + F.length("rule_path")
    best = (
        expanded.join(table, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(size, "rule_verdict", F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
        .select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crawled page's host and path with the rule that decides about it."""
    return judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), RULES).drop("url")
