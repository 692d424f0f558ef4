"""Allow and block rules for URLs, matched by hash prefixes of URL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.when(url.contains("://"), F.translate(host, UPPER, LOWER)).otherwise(F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``? #``; empty without a host part."""
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.when(url.contains("://"), path).otherwise(F.lit(""))


def _keyed(df: DataFrame, expression: Column) -> DataFrame:
    digest = F.sha2(expression, 256)
    return (df.withColumn("digest", digest)
            .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The host, path, winning rule and verdict of every page.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the page's path starts with the rule's path. The longest
    fitting rule wins; of equally long ones the one with the longer host, then
    block before allow. Pages without a fitting rule get ``otherwise``.

    Each URL is expanded to every suffix of its host at a dot, joined with
    every start of its path that is as long as some rule's path. Those meet
    the rules in an equi-join on a short hash prefix; the full digest then
    confirms the match. Pages are grouped by host and path start beforehand, so
    a host with a third of all pages costs no more than any other.

    A null URL or one without ``://`` has an empty host and path and fits no
    rule. Repeated pages each get their row; rules with null fields are void.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()
                         & F.col("verdict").isNotNull())
             .select(F.translate("host", UPPER, LOWER).alias("rule_host"),
                     F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")))
    # Distinct lengths of rule paths: a short list, however many rules there are.
    lengths = sorted(r.n for r in rules.select(F.length("rule_path").alias("n")).distinct().collect())
    longest = lengths[-1] if lengths else 0
    parts = (pages.select(F.col(id_column).alias("page_id"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
             .withColumn("start", F.substring("path", 1, longest)))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.array(*[F.when(F.length("start") >= n, F.substring("start", 1, n)) for n in lengths])
    kinds = (parts.where(F.col("host") != "").select("host", "start").distinct()
             .select("host", "start", F.explode(hosts).alias("suffix"),
                     F.array_compact(heads.cast("array<string>")).alias("heads"))
             .select("host", "start", "suffix", F.explode("heads").alias("head")))
    kinds = _keyed(kinds, F.concat_ws("\n", "suffix", "head"))
    keyed_rules = _keyed(rules, F.concat_ws("\n", "rule_host", "rule_path"))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"),
                    F.length("rule_host").alias("host_size"),
                    (F.col("rule_verdict") == "block").alias("blocks"))
    chosen = (kinds.join(keyed_rules.withColumnRenamed("digest", "rule_digest"), "short")
              .where(F.col("digest") == F.col("rule_digest"))
              .groupBy("host", "start")
              .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"),
                                     F.col("rule_verdict")), rank).alias("best")))
    return (parts.join(chosen, ["host", "start"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict")))
