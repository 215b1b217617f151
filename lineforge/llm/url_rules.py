"""Allow and block rules for URLs, matched by host suffix and path prefix.

Every URL is expanded into the expressions a rule could have (each suffix of
its host with each prefix of its path that ends in a slash). Expressions and
rules meet in an equi-join on a short hash; the full digest, the rest of the
rule's path and the precedence between rules are settled on the few matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict) of the rules that the registered report applies.
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
RULE_SCHEMA = "rule_host string, rule_path string, rule_verdict string"
#: Leading hexadecimal digits of a digest on which expressions and rules meet.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text from the end of the host to the next ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _anchor(path: Column) -> Column:
    """The part of a path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Host suffixes of up to ``labels`` labels, with path prefixes of up to ``depth`` slashes."""
    parts = F.split(host, r"\.", -1)
    steps = F.split(path, "/", -1)
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(depth))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("h"), p.alias("p")))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge ``pages.url`` by ``rules`` (``rule_host``, ``rule_path``, ``rule_verdict``).

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. The longest fitting rule wins; between equally long ones the
    longer host, then ``block``. Returns one row per input row with ``page_id``,
    ``host``, ``path``, ``rule`` (null without a match) and ``verdict``. A null
    URL, or one without ``://``, has an empty host and path and gets ``default``.
    Rules with a null part are ignored. Other columns of ``pages`` are dropped.
    """
    known = (
        rules.dropna(subset=["rule_host", "rule_path", "rule_verdict"])
        .withColumn("anchor", _anchor(F.col("rule_path")))
        .withColumn("rule_digest", _digest(F.col("rule_host"), F.col("anchor")))
        .withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    # No URL expression deeper than the deepest rule can match, so none is made.
    most = known.agg(
        F.max(F.size(F.split("rule_host", r"\.", -1))), F.max(F.size(F.split("anchor", "/", -1)) - 1)
    ).first()
    split = pages.select(
        "page_id",
        "url",
        F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"),
    )
    expanded = (
        split.select("host", "path")
        .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), most[0] or 1, most[1] or 0)).alias("e"))
        .withColumn("digest", _digest(F.col("e.h"), F.col("e.p")))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    rule_text = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule_text), F.length("rule_host"), (F.col("rule_verdict") == "block").cast("int"))
    # Rules are matched per distinct address, so that a page's row never moves with its expressions.
    matched = (
        expanded.join(known, "prefix")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(rank.alias("r"), rule_text.alias("rule"), F.col("rule_verdict").alias("v"))).alias("best"))
        .select(F.xxhash64("host", "path").alias("address"), "host", "path", "best.rule", "best.v")
    )
    return (
        split.withColumn("address", F.xxhash64("host", "path"))
        .join(matched, ["address", "host", "path"], "left")
        .select("page_id", "host", "path", "rule", F.coalesce("v", F.lit(default)).alias("verdict"))
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the default rules on every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA))
