"""URL filtering by host and path rules.

Each URL is expanded into all expressions that a rule for it could have: every suffix of its
host, joined to every prefix of its path that is as long as some rule's path.  Expressions
and rules meet in an equi-join on short hash prefixes; full digests then confirm the hits,
and the longest rule decides.  The work per URL depends on its labels and on the number of
different rule lengths, not on the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    scheme_end = F.instr(url, "://")
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Host suffixes joined to path prefixes, as structs of the whole and the suffix's length."""
    starts = F.filter(F.sequence(F.lit(1), F.length(host)), lambda i: (i == 1) | (F.substring(host, i - 1, F.lit(1)) == "."))
    suffixes = F.when(F.length(host) > 0, F.transform(starts, lambda i: F.substring(host, i, F.length(host)))).otherwise(F.array().cast("array<string>"))
    heads = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(heads, lambda h: F.concat(s, h))))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``judged`` of ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and all subdomains where the URL's path starts with the rule's path.  The
    longest rule wins, host and path together; of equally long ones the one with the longer
    host, then ``block``.  URLs that no rule fits, NULL ones included, get ``otherwise``.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict")
    rules = rules.where("rule is not null").withColumn("digest", _digest(F.col("rule")))
    lengths = sorted(n for n, in rules.select("path_length").distinct().collect())  # at most as many as the longest rule path has characters
    host, path = url_parts(pages[url_col])
    pages = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"))
    places = pages.select("host", "path").distinct()
    asked = places.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), lengths)).alias("expression")).withColumn("asked", _digest(F.col("expression")))
    short = lambda digest: F.substring(digest, 1, PREFIX_HEX_DIGITS)
    hits = asked.join(rules, short(F.col("asked")) == short(F.col("digest"))).where("asked = digest")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", "verdict", "rule")).alias("best"))
    judged = F.struct("host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    return pages.join(best, ["host", "path"], "left").select("page.*", judged.alias("judged"))
