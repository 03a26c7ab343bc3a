"""Allow and block rules on the hosts and paths of URLs.

A URL is expanded into expressions: each suffix of its host at a dot, with each
prefix of its path as long as some rule's path.  Expressions meet the rules in an
equality join on the first four bytes of their SHA-256 digests; the full digest
then confirms a match.  The longest matching rule decides.  Only distinct
expressions of distinct (host, path) pairs are joined, so a host with many pages
costs no more than one with few.

Defined results: a null URL, or one without ``://``, has an empty host and path and
no rule; of rules with equal length the one with the longer host wins, then
``block`` before ``allow``; without a rule the verdict is ``default``; repeated
rows and ids each keep their row; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import read

ALLOW, BLOCK = "allow", "block"
# The default rules: verdict, host, path.
RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """One row per page with its host, path, deciding rule and verdict.

    ``rules``: verdict, host, path, where the path begins with ``/``."""
    rules = rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("rule_host"),
                         F.col("path").alias("rule_path")).where(
        "rule_host != '' AND rule_path LIKE '/%'")
    digest = _digest(F.col("rule_host"), F.col("rule_path"))
    listed = rules.select("*", digest.alias("rule_digest"),
                          F.substring(digest, 1, PREFIX_HEX).alias("prefix"))
    # The lengths of rule paths: as many as there are lengths, not rules.
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())

    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    places = urls.select("host", "path").where("host != '' AND path != ''").distinct()
    dots = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(dots)),
                           lambda i: F.array_join(F.slice(dots, i, F.size(dots)), "."))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                 lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = places.select("host", "path", F.explode(suffixes).alias("suffix")).select(
        "host", "path", "suffix", F.explode(prefixes).alias("start"))
    hashed = expressions.select("host", "path",
                                _digest(F.col("suffix"), F.col("start")).alias("digest"))
    hits = hashed.withColumn("prefix", F.substring("digest", 1, PREFIX_HEX)).join(
        listed, "prefix").where("digest = rule_digest")
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"),
                    F.length("rule_host").alias("host_length"),
                    (F.col("verdict") == BLOCK).alias("blocks"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("verdict"))
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The default rules applied to every URL of ``pages``."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    return url_verdicts(read(spark, sf_dir, "pages"), rules)
