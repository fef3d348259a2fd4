"""URL filtering by host rules and, where none fits, by a tree of path templates per host.

Every host has a tree of path templates, built level by level to the depth of its paths.  A segment stays
literal if many of its node's URLs share it and the rules block another share of them than of the node's
URLs; otherwise it is a variable, or too like its siblings to stand alone, and merges into the node's
wildcard.  A template is rejected if its share of blocked labels, smoothed by its host's and that by the
overall share, is high.  A template without a label of its own is never rejected: what is known of its
siblings does not hold for it.  The overall share is one of all URLs, so that rules which mostly block do
not speak against other hosts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.sinks import publish

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty for null or without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(F.col(url), F.instr(url, "://") + 3, F.length(url))).otherwise("")
    after = F.coalesce(after, F.lit(""))
    return F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, else null."""
    cases = [
        F.when(
            ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def templates(spark: SparkSession, urls: DataFrame, least_share: float, confidence: float) -> DataFrame:
    """Add the path template to stored ``urls`` (host, path, blocked 0/1/null, ...).

    A segment is kept if at least ``least_share`` of its node's URLs have it, and if its share of blocked
    URLs differs from the node's by more than Hoeffding's bound at ``confidence``.  Nodes whose URLs are all
    labelled, hold no blocked one, or are too few to ever differ that much are not divided further; only
    the URLs of other nodes are read again for the next level.
    """
    # A node has at most 1 / least_share literal children, so trees stay small however large a host is.
    width = math.sqrt(0.5 * math.log(2 / (1 - confidence)))
    counts = F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")
    columns = [*urls.columns, "template"]
    grown = urls.withColumn("parts", F.split(F.regexp_replace("path", "^/+|/+$", ""), "/+")).withColumn("template", F.col("host"))
    done, level = [], 0
    while True:
        nodes = grown.groupBy("template").agg(*counts)
        divided = nodes.where((F.col("bad") > 0) & (F.col("labelled") < F.col("n")) & (F.col("n") > 4 * width**2))
        divided = publish(spark, divided.select("template", F.col("n").alias("all_n"), F.col("bad").alias("all_bad")), "url-nodes")
        rows = grown.join(divided, "template", "left")
        goes_on = F.col("all_n").isNotNull() & (F.size("parts") > level)
        done.append(rows.where(~goes_on).select(*columns))
        if divided.isEmpty():
            return reduce(DataFrame.unionByName, done)
        # A star in a URL is written as its escape, so that it can't be taken for the wildcard.
        rows = rows.where(goes_on).withColumn("segment", F.replace(F.get("parts", F.lit(level)), F.lit("*"), F.lit("%2A")))
        children = rows.groupBy("template", "segment", "all_n", "all_bad").agg(*counts)
        gap = F.abs(F.col("bad") / F.col("n") - F.col("all_bad") / F.col("all_n"))
        literal = (
            children.where(F.col("n") >= least_share * F.col("all_n"))
            .where(gap > width * (1 / F.sqrt("n") + 1 / F.sqrt("all_n")))
            .select("template", "segment", F.col("segment").alias("kept"))
        )
        below = rows.join(publish(spark, literal, "url-literals"), ["template", "segment"], "left")
        below = below.withColumn("template", F.concat_ws("/", "template", F.coalesce("kept", F.lit("*"))))
        grown = publish(spark, below.select(*columns, "parts"), "url-templates")
        level += 1


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: tuple[Rule, ...], id_col: str = "page_id", url_col: str = "url",
    least_share: float = 0.05, confidence: float = 0.95, prior_weight: float = 5.0, reject_at: float = 0.8,
) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits, else by its path template.

    The rules' verdicts are the labels that templates are judged by.  Returns (page_id, host, path, rule,
    verdict, template, purity): ``purity`` is the template's smoothed share of blocked labels, null without
    labels.  Null URLs and URLs without ``://`` have an empty host and path and are judged like any other;
    repeated rows get equal verdicts; with no labels at all everything is allowed.
    """
    host, path = host_and_path("url")
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("match", matching_rule(rules))
    urls = urls.select("page_id", "host", "path", "match.rule", "match.verdict", F.when(F.col("match").isNotNull(), (F.col("match.verdict") == "block").cast("int")).alias("blocked"))
    urls = templates(spark, publish(spark, urls, "url-rules"), least_share, confidence)
    leaves = urls.groupBy("host", "template").agg(F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    leaves = publish(spark, leaves, "url-leaves")
    total, bad = leaves.agg(F.sum("n"), F.sum("bad")).first()
    hosts = leaves.groupBy("host").agg(((F.sum("bad") + prior_weight * (bad / total if total else 0.0)) / (F.sum("labelled") + prior_weight)).alias("host_purity"))
    purity = F.when(F.col("labelled") > 0, (F.col("bad") + prior_weight * F.col("host_purity")) / (F.col("labelled") + prior_weight))
    judged = leaves.join(hosts, "host").select("template", purity.alias("purity"))
    verdict = F.coalesce("verdict", F.when(F.col("purity") >= reject_at, "block").otherwise("allow"))
    return urls.join(judged, "template").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
