"""Allow and block rules for web addresses, matched by hashed host and path expressions.

A rule names a host and the beginning of a path.  It fits an address on that
host or a subdomain of it whose path begins with the rule's path.  Each
distinct address is expanded into the expressions (host suffix, path prefix)
that some rule could have, judged by the number of host labels and the length
of the path.  Short hash prefixes of the expressions are joined with those of
the rules, full digests confirm the match, and the longest fitting rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: Host, beginning of the path, verdict.
DEFAULT_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
RULES_SCHEMA = "host string, path string, verdict string"
# Hexadecimal digits of the digest in the join key.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Judge every row of ``pages`` (``page_id, url``) by ``rules`` (``host, path, verdict``).

    Returns ``page_id, host, path, rule, verdict``, one row per input row.  Of
    several fitting rules the one with the longest host and path together
    wins; between equally long ones ``block`` wins, then the first in order.
    ``rule`` is its host and path, or NULL with the verdict ``default``.  An
    address that is NULL or has no ``://`` has an empty host and path, which
    no rule fits.  Rules with a NULL part or an empty host are ignored.  A rule with
    an empty path fits every path.
    """
    usable = rules.where("host != '' AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    # The shapes that rules have; labels and path lengths are small numbers, so there are few.
    shapes = [tuple(r) for r in usable.select(F.size(F.split("rule_host", r"\.")), F.length("rule_path")).distinct().collect()]
    # A blank cannot be part of a host, so it separates host and path.
    rule_text = F.concat("rule_host", F.lit(" "), "rule_path")
    keyed_rules = usable.select(
        F.concat("rule_host", "rule_path").alias("rule"), "verdict", _digest(rule_text).alias("rule_digest")) \
        .withColumn("key", F.substring("rule_digest", 1, PREFIX_DIGITS))

    urls = pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    n_labels = F.size(F.split("host", r"\."))
    expressions = [
        F.when((n_labels >= labels) & (F.length("path") >= length) & (F.col("host") != ""),
               F.concat(F.substring_index("host", ".", -labels), F.lit(" "), F.substring("path", 1, length)))
        for labels, length in shapes]
    tried = urls.select("url", F.explode(F.array_compact(F.array(*expressions)) if expressions
                                         else F.array().cast("array<string>")).alias("expression")) \
        .select("url", _digest(F.col("expression")).alias("digest")) \
        .withColumn("key", F.substring("digest", 1, PREFIX_DIGITS))
    order = F.struct(F.length("rule").alias("length"), (F.col("verdict") == BLOCK).alias("blocks"), "rule", "verdict")
    best = (tried.join(keyed_rules, "key").where("digest = rule_digest")
            .groupBy("url").agg(F.max(order).alias("best"))
            .select(F.col("url").alias("judged_url"), "best.rule", "best.verdict"))
    rows = pages.select("page_id", "url")
    return rows.join(best, rows["url"] == best["judged_url"], "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default rules' verdict on the address of every page."""
    return url_verdicts(read_table(spark, data_dir, "pages"), spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA))
