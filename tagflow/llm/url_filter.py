"""Judge urls by rules and by a tree of path templates, with built-in functions only.

Rules name a host (with all its subdomains) and the start of a path; the longest that fits
decides. Urls without a rule are judged by where they lie on their host. Paths are
generalised segment by segment: a segment that makes up a fair share of the pages under
its parent stays as it is, and so does a folder whose share of bad pages differs from its
siblings'; any other becomes a wildcard. Sibling templates whose shares of bad pages don't
differ significantly are merged, and a template is rejected when its smoothed share of bad
pages is high. A template without labelled pages is never merged with others or rejected.

Labelled pages speak for the unlabelled ones beside them only if the labels are a sample and
the pages lie in one folder. Where rules give the labels, or a template lumps folders
together, unlabelled pages count too, as bad by the prior share, and the template is judged alone.

Defined cases: a null url, or one without ``://``, has an empty host and path, fits no
rule and is allowed unless pages like it are labelled bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


DEPTH = 3
LITERAL_SHARE, LITERAL_PAGES = 0.05, 3
PRIOR_BAD, PRIOR_PAGES = 0.2, 4.0
REJECT_AT = 0.5
SAME_WITHIN = 1.96


def host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    found = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """The part after the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host_col: Column, path_col: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. ``rules`` is a short list."""
    verdict = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host_col == rule.host) | host_col.endswith("." + rule.host)) & path_col.startswith(rule.path)
        verdict = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(verdict)
    return verdict


def _noise(share: Column, n: Column) -> Column:
    """Variance of a share found among n pages."""
    return (share * (1 - share) + F.lit(0.25) / (n + 1)) / n


def path_templates(pages: DataFrame) -> DataFrame:
    """Adds ``template`` to pages with ``host``, ``path`` and ``bad``.

    Segments that are rare under their parent become ``*``, but for folders that are
    better or worse than their siblings.
    """
    parts = F.array_remove(F.split("path", "/"), "")
    out = pages.withColumn("segments", parts).withColumn("template", F.lit(""))
    count, others = F.col("count"), F.nullif(F.col("all") - F.col("count"), F.lit(0))
    many, fair = count >= LITERAL_PAGES, count >= LITERAL_SHARE * F.col("all")
    share, beside = F.col("count_bad") / count, (F.col("all_bad") - F.col("count_bad")) / others
    differs = F.abs(share - beside) > SAME_WITHIN * F.sqrt(_noise(share, count) + _noise(beside, others))
    for depth in range(DEPTH):
        segment = F.get("segments", F.lit(depth))
        out = out.withColumn("segment", segment)
        seen = (
            out.filter("segment is not null")
            .groupBy("host", "template", "segment")
            .agg(
                F.count(F.lit(1)).alias("count"),
                F.count_if("bad").alias("count_bad"),
                F.max(F.size("segments") > depth + 1).alias("folder"),
            )
        )
        # Page names are nearly all distinct: they are added up where they are, and only segments that may stay are joined.
        parents = seen.groupBy("host", "template").agg(F.sum("count").alias("all"), F.sum("count_bad").alias("all_bad"))
        literal = (
            seen.filter(many | F.col("folder"))
            .join(parents, ["host", "template"])
            .filter((many & fair) | ((many | fair) & F.col("folder") & differs))
            .select("host", "template", "segment", F.lit(True).alias("literal"))
        )
        step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(
            F.concat(F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise(F.lit("*")))
        )
        out = out.join(literal, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("literal")
    deeper = F.when(F.size("segments") > DEPTH, F.lit("/**")).otherwise(F.lit(""))
    return out.withColumn("template", F.concat("template", deeper)).drop("segments", "segment")


def judge_templates(pages: DataFrame, sampled: bool = True) -> DataFrame:
    """(host, template, pages, purity, reject) from pages with ``host``, ``template`` and ``bad`` (null: unlabelled).

    Siblings (same host and depth) are put in order of their share of bad pages; each joins
    the one before it unless the difference is significant. ``purity`` is the smoothed share
    of good pages in the merged branch. ``sampled`` says that labels are a sample of the pages.
    """
    each = pages.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("bad").alias("labelled"),
        F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"),
    )
    lumped = F.col("template").contains("/*/") | F.col("template").endswith("/**")
    unknown = F.when(lumped | F.lit(not sampled), F.col("pages") - F.col("labelled")).otherwise(0)
    each = each.withColumn("depth", F.regexp_count("template", F.lit("/"))).withColumn("share", F.col("bad") / F.nullif(F.col("labelled"), F.lit(0)))
    each = each.withColumn("unknown", unknown).withColumn("merges", (F.col("labelled") > 0) & (F.col("unknown") == 0))
    siblings = Window.partitionBy("host", "depth", "merges").orderBy("share", "template")
    share, before = F.col("share"), F.lag("share").over(siblings)
    error = F.sqrt(_noise(share, F.col("labelled")) + _noise(before, F.lag("labelled").over(siblings)))
    apart = F.when(share - before <= SAME_WITHIN * error, 0).otherwise(1)
    each = each.withColumn("apart", apart).withColumn("branch", F.when(F.col("merges"), F.sum("apart").over(siblings)))
    branch = Window.partitionBy("host", "depth", F.coalesce(F.col("branch").cast("string"), F.col("template")))
    weight = F.sum(F.col("labelled") + F.col("unknown")).over(branch) + PRIOR_PAGES
    bad = (F.sum(F.col("bad") + PRIOR_BAD * F.col("unknown")).over(branch) + PRIOR_BAD * PRIOR_PAGES) / weight
    return each.withColumn("purity", 1 - bad).select("host", "template", "pages", "purity", (F.col("purity") <= 1 - REJECT_AT).alias("reject"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", bad_col: str | None = None) -> DataFrame:
    """Per page: id, host, path, rule, verdict and template.

    ``bad_col`` labels pages (true: bad, null: unknown). Without it, the rules' own
    verdicts are the labels, so what they block teaches the tree about pages near by.
    """
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), (F.col(bad_col) if bad_col else F.lit(None)).cast("boolean").alias("bad"))
    own = own.select("id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "bad")
    own = own.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    own = path_templates(own.withColumn("bad", F.coalesce("bad", F.col("ruled.verdict") == "block")))
    judged = judge_templates(own, sampled=bad_col is not None).select("host", "template", "reject")
    verdict = F.coalesce(F.col("ruled.verdict"), F.when(F.col("reject"), F.lit("block")).otherwise(F.lit("allow")))
    return own.join(judged, ["host", "template"], "left").select("id", "host", "path", F.col("ruled.rule").alias("rule"), verdict.alias("verdict"), "template")
