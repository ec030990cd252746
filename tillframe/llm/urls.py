"""Allowing and blocking URLs by lists of host and path rules.

Each URL is expanded into the host suffixes and path prefixes that rules can
have, and these expressions meet the rules in an equi-join on short hash
prefixes, confirmed by the full digests.  Nothing compares every URL with
every rule, so rule lists can be as long as the crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host up to the first / ? or #, then the path up to ? or #.
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# The rules of the standard page filter: host, path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(F.length(host).cast("string"), F.lit(":"), host, path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Judge each page's URL: ``id_col, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains, where the URL's path starts with the rule's path.  Of the
    fitting rules the longest wins; of equally long ones that with the longer
    host.  A rule listed with both verdicts blocks.  Without a fitting rule,
    ``rule`` is null and the verdict is ``default``.  Rules with a null host,
    path or verdict are ignored.  Only the two named columns of ``pages`` are
    read; pages equal in both come back once.
    """
    targets = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                           url_path(F.col(url_col)).alias("path"))
    listed = (rules.dropna(subset=["host", "path", "verdict"])
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    shape = F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    # At most one shape for each number of labels and path length: bounded by the length of a URL.
    shapes = [r[0] for r in listed.select(shape.alias("shape")).distinct().collect()]
    expressions = F.array_distinct(F.array(*[
        _digest(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)) for s in shapes]))
    best = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("chars"),
                    F.length("rule_host").alias("host_chars"), "listed_verdict",
                    F.concat("rule_host", "rule_path").alias("rule"))
    known = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("listed_verdict"), _digest(F.col("host"), F.col("path")).alias("full"))
    asked = targets.withColumn("expression", F.explode_outer(expressions.cast("array<string>")))
    met = asked.join(known, (F.substring("expression", 1, 8) == F.substring("full", 1, 8))
                     & F.col("expression").eqNullSafe(F.col("full")), "left")
    judged = met.groupBy("id", "host", "path").agg(F.max(F.when(F.col("full").isNotNull(), best)).alias("best"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's URL by the standard page rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


JUDGE_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
    FROM pages)
SELECT p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
