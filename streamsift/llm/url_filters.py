"""URL filters: pattern rules found through their rarest literal token.

A rule is a host and the beginning of a path, such as ``example.org/es/``.
It fits its host and all subdomains.  ``*`` stands for any characters within
the host, or anywhere in the path.  Of the rules that fit, the longest of
those with the highest priority wins.

A rule can only fit a URL that holds all of its whole words, so each rule is
filed under the one that is rarest among the URLs.  The words of a URL fetch
its few candidate rules by a join, and only these run their regular
expression.  A rule without a whole word is tried on every URL.

URLs that are null or have no ``://`` have an empty host and path, which no
rule fits.  Repeated URLs are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.session import saved
from streamsift.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
ADDRESS_RULES = [
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
]
# Host names of unwanted kinds of site; they decide where no address rule fits.
SITE_RULES = [
    ("casino-*.*/", BLOCK),
    ("cheap-pills.*/", BLOCK),
    ("free-bets.*/", BLOCK),
    ("spam-farm.*/", BLOCK),
    ("adult-*.*/", BLOCK),
    ("ads-*.*/", BLOCK),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words that are whole on both sides: neither cut by a star nor at the open end of the path.
_WHOLE_WORD = r"(?<![A-Za-z0-9*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression(rule: Column) -> Column:
    """The rule as a regular expression over host and path."""
    host, path = F.regexp_extract(rule, "(?s)^([^/]*)(.*)$", 1), F.regexp_extract(rule, "(?s)^([^/]*)(.*)$", 2)
    quoted = [F.regexp_replace(part, r"([^A-Za-z0-9*])", r"\\$1") for part in (host, path)]
    return F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"), F.replace(quoted[0], F.lit("*"), F.lit("[^/]*")), F.replace(quoted[1], F.lit("*"), F.lit(".*"))
    )


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path and ``fit``, the winning row of ``rules`` (rule, verdict, priority), or null."""
    parts = pages.drop("fit").withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    addresses = parts.select("host", "path").where("host <> ''").distinct().withColumn("address", F.concat("host", "path"))
    words = addresses.select("*", F.explode(F.array_append(F.array_distinct(F.split("address", "[^A-Za-z0-9]+")), F.lit("*"))).alias("word"))
    ruled = rules.distinct().withColumn("word", F.explode_outer(F.regexp_extract_all("rule", F.lit(_WHOLE_WORD), F.lit(1))))
    known = ruled.select("word").distinct()
    frequencies = words.where("word <> '*'").join(known, "word", "left_semi").groupBy("word").count()
    # A word that no URL holds is the rarest of all: its rule can fit nothing.
    ranked = ruled.join(frequencies, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    filed = ranked.groupBy(*rules.columns).agg(F.coalesce(F.min_by("word", "count"), F.lit("*")).alias("word"))
    index = saved(filed.withColumn("expression", _expression(F.col("rule"))), "url_rules")
    fitting = words.join(index, "word").where(F.expr("address rlike expression"))
    longest = F.max_by(F.struct(*rules.columns), F.struct("priority", F.length("rule"), "rule"))
    best = fitting.groupBy("host", "path").agg(longest.alias("fit"))
    return parts.join(best, ["host", "path"], "left")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL: by the longest address rule, else by site rules, else allowed."""
    rows = [(*r, 1) for r in ADDRESS_RULES] + [(*r, 0) for r in SITE_RULES]
    rules = spark.createDataFrame(rows, "rule string, verdict string, priority int")
    judged = judge(read_table(spark, base, "pages").select("page_id", "url"), rules)
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("fit.priority") == 1, F.col("fit.rule")).alias("rule"),
        F.coalesce("fit.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("fit.priority") == 0, F.col("fit.rule")).alias("site_rule"),
    )
