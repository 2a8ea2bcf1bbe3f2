"""Allow and block rules for web addresses.

Every address is expanded into the host suffixes and path prefixes that a rule
could name. The expansions meet the rules in an equi-join on a short hash; the
full digest then confirms each match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules up to this number are sent to every task; more are shuffled like any table.
BROADCAST_RULES = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, key: str, url: str, default: str = "allow") -> DataFrame:
    """Per row of ``pages``: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the address's path starts with the rule's. The longest
    fitting host and path win, then the verdict that sorts last (block before
    allow). Without a fitting rule, ``rule`` is null and the verdict ``default``.
    Null addresses, and those without ``://``, have an empty host and path.
    Rows that repeat stay repeated.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    listed = rules.select(
        F.concat("host", "path").alias("rule"), _digest(F.col("host"), F.col("path")).alias("digest"), "verdict"
    ).select(_short(F.col("digest")).alias("short"), "*")
    # One row for each short hash, so that no page meets two.
    listed = listed.groupBy("short").agg(F.collect_set(F.struct("digest", "rule", "verdict")).alias("rules"))
    size = rules.agg(
        F.count("*"), F.collect_set(F.length("path")), F.collect_set(F.size(F.split("host", r"\.")))
    ).first()
    if size[0] <= BROADCAST_RULES:
        listed = F.broadcast(listed)

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    parts = rows.select("key", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Only suffixes and prefixes as long as some rule's can match one.
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in sorted(size[2])), F.lit("")))
    prefixes = F.array_distinct(F.array(*(F.substring("path", 1, n) for n in sorted(size[1])), F.lit("")))
    expanded = (
        parts.select("key", "host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("key", "host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .withColumn("short", _short(F.col("digest")))
        .withColumn("whole", ((F.col("suffix") == "") & (F.col("prefix") == "")).cast("long"))
    )
    matched = expanded.join(listed, "short", "left").withColumn(
        "found", F.array_max(F.transform(
            F.filter("rules", lambda r: r.digest == F.col("digest")),
            lambda r: F.struct(F.length(r.rule).alias("length"), r.verdict.alias("verdict"), r.rule.alias("rule")),
        ))
    )
    judged = matched.groupBy("key", "host", "path").agg(
        F.max("found").alias("best"),
        F.sum("whole").alias("copies"),
    )
    return judged.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("__copy"),
    ).drop("__copy")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\0"), path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
