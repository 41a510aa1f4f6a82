"""URL filter: curated host and path rules, then a path-template tree per host.

Urls that no rule covers are judged by the company they keep. The path of each
url becomes a template in which variable segments are wildcards. The templates of
a host form a tree. A branch whose share of blocked pages does not differ from the
branch above is merged into that one, and a template is rejected when the smoothed share of blocked
pages among its labelled ones is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.text import ascii_lower
from basketlens.plans.materialize import reliable
from basketlens.sources.tables import read_table

#: (verdict, host and path). A rule holds for its host and every subdomain.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Blocked share, after smoothing, from which a template is rejected.
MIN_BLOCKED = 0.8
#: Weight of the host's share, in pages, when a template's share is smoothed; below the host, the weight of the branch above.
PRIOR_PAGES = 5.0
#: Difference, in standard errors, from which a branch is judged apart from the one above.
APART = 1.96


def url_host(url: Column) -> Column:
    """Lower-case host of a url; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path of a url without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); null if none does.

    Rules are curated by hand and few, so they are part of the expression.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _templates(urls: DataFrame) -> DataFrame:
    """Add ``template``: the path with variable segments as ``*``.

    A segment stays literal if it has no digit and is common at its place in
    the host: it occurs at least as often as the square root of the number of
    pages that reach that depth.
    """
    shape = F.transform(F.split(F.col("path"), "/"), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    shapes = urls.groupBy("host", shape.alias("shape")).agg(F.count(F.lit(1)).alias("pages"))
    parts = shapes.select("host", "shape", "pages", F.posexplode("shape").alias("depth", "segment"))
    seen = parts.groupBy("host", "depth", "segment").agg(F.sum("pages").alias("seen"))
    reach = seen.groupBy("host", "depth").agg(F.sum("seen").alias("reach"))
    common = seen.join(reach, ["host", "depth"]).where((F.col("segment") != "*") & (F.col("seen") >= F.sqrt("reach")))
    kept = parts.join(common.select("host", "depth", "segment", F.lit(True).alias("literal")), ["host", "depth", "segment"], "left")
    named = kept.groupBy("host", "shape").agg(
        F.sort_array(F.collect_list(F.struct("depth", F.when(F.col("literal"), F.col("segment")).otherwise("*").alias("s")))).alias("parts")
    )
    named = named.select("host", "shape", F.array_join("parts.s", "/").alias("template"))
    return urls.withColumn("shape", shape).join(named, ["host", "shape"]).drop("shape")


def judge_templates(labelled: DataFrame, min_blocked: float = MIN_BLOCKED, prior: float = PRIOR_PAGES, apart: float = APART) -> DataFrame:
    """Verdict per (host, template) from pages with a boolean or null ``blocked``.

    Shares are smoothed downwards: a host's towards the share over all pages, a
    branch's towards that of the branch above. One without labelled pages, or whose
    share lies within ``apart`` standard errors of the one above, gets that one's.
    The pages of a template are the last branch, below all that it shares with others.
    On a host without any labelled page, a template starts from its share over all hosts.
    """
    counted = labelled.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("bad"))
    hosts = counted.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    overall = hosts.agg(F.coalesce(F.try_divide(F.sum("host_bad"), F.sum("host_n")), F.lit(0.0)).alias("overall"))
    # The overall share is one row, so this join adds a column and no rows.
    hosts = hosts.join(F.broadcast(overall)).withColumn("host_share", (F.col("host_bad") + F.col("overall") * prior) / (F.col("host_n") + prior))
    elsewhere = counted.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    steps = F.split("template", "/")
    branches = F.when(F.size(steps) > 1, F.transform(F.sequence(F.lit(2), F.size(steps)), lambda d: F.struct(d.alias("depth"), F.array_join(F.slice(steps, 1, d), "/").alias("branch"))))
    placed = counted.select("*", F.inline_outer(branches))
    sums = placed.groupBy("host", "branch").agg(F.sum("n").alias("branch_n"), F.sum("bad").alias("branch_bad"))
    path = F.sort_array(F.collect_list(F.struct("depth", F.col("branch_n").alias("n"), F.col("branch_bad").alias("bad"))))
    paths = placed.join(sums, ["host", "branch"], "left").groupBy("host", "template").agg(F.first("n").alias("n"), F.first("bad").alias("bad"), path.alias("path"))

    def descend(above: Column, x: Column) -> Column:
        # A branch with all the labels of the one above adds no evidence.
        share, n = above["share"], F.greatest(x["n"], F.lit(1))
        error = F.sqrt(share * (1 - share) / n)
        own = (x["n"] > 0) & (x["n"] != above["n"]) & (F.abs(x["bad"] / n - share) > apart * error)
        return F.struct(F.when(own, (x["bad"] + share * prior) / (x["n"] + prior)).otherwise(share).alias("share"), F.coalesce(x["n"], above["n"]).alias("n"))

    last = F.array(F.struct(F.lit(None).cast("int").alias("depth"), "n", "bad"))
    same_template = (F.col("all_bad") + F.col("overall") * prior) / (F.col("all_n") + prior)
    top = F.struct(F.when(F.col("host_n") > 0, F.col("host_share")).otherwise(same_template).alias("share"), F.lit(-1).cast("long").alias("n"))
    judged = paths.join(hosts, "host").join(elsewhere, "template").withColumn("blocked_share", F.aggregate(F.concat("path", last), top, descend, lambda s: s["share"]))
    verdict = F.when(F.col("blocked_share") >= min_blocked, "block").otherwise("allow")
    return judged.select("host", "template", "blocked_share", verdict.alias("template_verdict"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, blocked: Column | None = None) -> DataFrame:
    """Judge every url: page_id, host, path, rule, verdict, template and blocked_share.

    ``blocked`` labels pages for the template tree (true, false or null); without
    it, the pages that a rule covers are the labelled ones. A null url, or one
    without ``://``, has an empty host and path and is judged like any other.
    Repeated rows are judged alike and all returned.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    label = F.lit(None).cast("boolean") if blocked is None else blocked
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("blocked"))
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    urls = urls.withColumn("blocked", F.coalesce("blocked", F.col("found.verdict") == "block"))
    urls = reliable(_templates(urls))
    return urls.join(judge_templates(urls), ["host", "template"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.col("template_verdict")).alias("verdict"), "template", "blocked_share",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the urls of all pages of a data folder."""
    return filter_urls(read_table(spark, data_dir, "pages"))
