"""URL filter: host and path rules first, then learned path templates.

For each host a tree of path templates is grown level by level: path segments
that take a fair share of their branch stay as they are, all others become a
wildcard.  Pages that a rule decides serve as labels.  Sibling branches whose
blocked shares do not differ significantly are merged, and a template is
blocked when its smoothed share of blocked labels reaches one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postlens.session import scratch_dir

#: Verdict and site with path prefix; a rule holds for the host and all of its subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
LEVELS = 4
LITERAL_SHARE = 0.02
PRIOR_PAGES = 5.0
Z_LIMIT = 1.96


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Site and verdict of the longest rule that fits, else nulls."""
    site, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)
        site, verdict = F.when(fits, F.lit(rule)).otherwise(site), F.when(fits, F.lit(action)).otherwise(verdict)
    return site, verdict


def add_templates(pages: DataFrame, levels: int = LEVELS, literal_share: float = LITERAL_SHARE) -> DataFrame:
    """Add each page's ``parent`` and ``template``: its path with variable segments as ``*``.

    A segment stays literal if at least ``literal_share`` of its branch's
    pages have it.  Segments below the last level count as one.  Each level
    is written, so that the next one does not repeat its work.
    """
    spark, folder = pages.sparkSession, scratch_dir(pages.sparkSession, "templates")
    segments = F.filter(F.split("path", "/", levels + 1), lambda s: s != "")
    pages = pages.select("*", segments.alias("segments"), F.lit("").alias("parent"), F.lit("").alias("template"))
    for level in range(levels):
        segment = F.try_element_at("segments", F.lit(level + 1))
        pages = pages.withColumn("segment", segment)
        counts = pages.where("segment is not null").groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        total = F.sum("n").over(W.partitionBy("host", "template"))
        literal = (counts.withColumn("total", total).where(F.col("n") >= literal_share * F.col("total"))
                   .where("n > 1").select("host", "template", "segment", F.lit(True).alias("literal")))
        grown = F.concat("template", F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise("*"))
        (pages.join(literal, ["host", "template", "segment"], "left")
         .withColumn("parent", F.when(F.col("segment").isNull(), F.col("parent")).otherwise(F.col("template")))
         .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(grown))
         .drop("literal", "segment").write.parquet(f"{folder}/{level}"))
        pages = spark.read.parquet(f"{folder}/{level}")
    return pages.drop("segments")


def template_purities(pages: DataFrame) -> DataFrame:
    """``host, template, purity``: the smoothed share of blocked pages among a template's labelled ones.

    The share leans on that of the same template over all hosts, which leans
    on the share of all labels, each as heavily as ``PRIOR_PAGES`` pages.
    """
    blocked, labelled = F.count_if(F.col("rule_verdict") == "block"), F.count("rule_verdict")
    total = pages.agg(blocked.alias("blocked"), labelled.alias("labelled")).first()
    overall = (total["blocked"] + PRIOR_PAGES / 2) / (total["labelled"] + PRIOR_PAGES)

    def smoothed(part: Column, whole: Column, prior: Column) -> Column:
        return (part + PRIOR_PAGES * prior) / (whole + PRIOR_PAGES)

    def summed(column: str, *keys: str) -> Column:
        return F.sum(column).over(W.partitionBy(*keys))

    counts = pages.groupBy("host", "parent", "template").agg(blocked.alias("blocked"), labelled.alias("labelled"))
    rate = summed("blocked", "host", "parent") / F.greatest(summed("labelled", "host", "parent"), F.lit(1))
    counts = (counts.withColumn("prior", smoothed(summed("blocked", "template"), summed("labelled", "template"), F.lit(overall)))
              .withColumn("rate", rate)
              .withColumn("similar", F.abs(F.col("blocked") - F.col("labelled") * F.col("rate"))
                          <= Z_LIMIT * F.sqrt(F.col("labelled") * F.col("rate") * (1 - F.col("rate")))))
    pooled = [F.when(F.col("similar"), summed(c, "host", "parent", "similar")).otherwise(F.col(c))
              for c in ("blocked", "labelled")]
    return counts.select("host", "template", smoothed(*pooled, F.col("prior")).alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of ``pages``.

    Null URLs and those without ``://`` have an empty host and path and are
    judged by the empty template.  Repeated rows get equal results, a purity
    of exactly one half blocks, other columns are ignored, and an empty table
    gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    templated = add_templates(located.select("*", rule.alias("rule"), verdict.alias("rule_verdict")))
    learned = F.when(F.col("purity") >= 0.5, "block").otherwise("allow")
    return (templated.join(template_purities(templated), ["host", "template"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "template", "purity"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
