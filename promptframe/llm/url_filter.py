"""URL filtering by explicit rules and by a per-host tree of path templates.

Explicit rules name a host and the start of a path. A rule fits its host and all
subdomains; the longest fitting rule decides. URLs that no rule fits are judged
by the template of their path, learnt from the URLs that have a verdict:

1. Variable segments become wildcards: runs of digits and long hexadecimal
   strings at once, and segments that are rare among very many siblings.
2. Labelled branches of a node whose share of good URLs does not differ
   significantly from that of their siblings are merged, so that sparse branches
   pool evidence. Branches without labels stay apart.
3. A template is rejected when its purity, the share of good URLs smoothed
   towards a prior, is below a threshold. The prior is the mean share of the
   labelled branches beside it and of one more that is all good. Every branch
   counts once there, so that a single bad one, however large, rejects no other.

The tree grows, level by level, as deep as URLs of one template differ and some of
them have a verdict. All statistics are kept per (host, path shape), which map-side aggregation makes
small before anything is shuffled. Null or malformed URLs have an empty host and
path and are judged like any other host. Without any labelled URL all are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import packed
from promptframe.session import materialize

Rule = tuple[str, str, str]  # verdict, host, start of the path

_URL = r"(?s)://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MERGED = "~"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct(verdict, rule)``, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """Path segments with digits and long hexadecimal strings as wildcards."""
    return F.transform(F.split(F.regexp_replace(path, "^/", ""), "/"), lambda s: F.regexp_replace(s, r"[0-9a-fA-F]{16,}|[0-9]+", "*"))


def _differs(good: str, bad: str, all_good: str, all_bad: str, z: float) -> Column:
    """Whether a branch's share of good URLs differs from its siblings' by more than ``z`` standard errors."""
    g, b = F.col(good), F.col(bad)
    rest_g, rest_b = F.col(all_good) - g, F.col(all_bad) - b
    n, rest = g + b, rest_g + rest_b
    share = (g + rest_g + 1) / (n + rest + 2)
    gap = F.abs((g + 1) / (n + 2) - (rest_g + 1) / (rest + 2))
    return (n > 0) & (rest > 0) & (gap > z * F.sqrt(share * (1 - share) * (1 / (n + 2) + 1 / (rest + 2))))


def path_templates(urls: DataFrame, branches: int = 50, z: float = 2.0, smoothing: float = 10.0) -> DataFrame:
    """Learns ``host, shape -> template, purity`` from ``host, shape, good`` (true, false or null where unlabelled)."""
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("bad").alias("bad")]
    shapes = materialize(urls.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count_if(F.col("good")).alias("good"), F.count_if(~F.col("good")).alias("bad"),
    ).withColumns({"template": F.lit(""), "prior": F.lit(1.0)}))
    done, level = [], 1
    while True:
        # A template with one shape left, or without labels, cannot be told apart any further.
        own = shapes.groupBy("host", "template").agg((F.count("*") > 1).alias("several"), (F.sum("good") + F.sum("bad") > 0).alias("labelled"))
        shapes = materialize(shapes.join(own, ["host", "template"]).withColumn("open", F.col("several") & F.col("labelled") & (F.size("shape") >= level)).drop("several", "labelled"))
        done.append(shapes.where("NOT open").drop("open"))
        shapes = shapes.where("open").drop("open")
        if shapes.isEmpty():
            break
        at = shapes.withColumn("segment", F.try_element_at("shape", F.lit(level)))
        nodes = at.groupBy("host", "template", "segment").agg(*counts)
        parents = nodes.groupBy("host", "template").agg(
            F.count("*").alias("branches"), F.sum("n").alias("all_n"), F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        rare = (F.col("branches") > branches) & (F.col("n") * branches < F.col("all_n"))
        unlabelled = F.col("good") + F.col("bad") == 0
        apart = unlabelled | _differs("good", "bad", "all_good", "all_bad", z) | F.col("segment").contains("*")
        rated = nodes.join(parents, ["host", "template"]).withColumn("branch", F.when(rare, F.lit("*")).otherwise(F.col("segment")))
        priors = rated.groupBy("host", "template", "branch").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).where(~unlabelled) \
            .groupBy("host", "template").agg(((1 + F.sum(F.col("good") / (F.col("good") + F.col("bad")))) / (1 + F.count("*"))).alias("beside"))
        named = rated.join(priors, ["host", "template"], "left").select(
            "host", "template", "segment", "beside",
            F.when(rare, F.lit("*")).when(apart, F.col("segment")).otherwise(F.lit(MERGED)).alias("name"))
        shapes = materialize(
            shapes.withColumn("segment", F.try_element_at("shape", F.lit(level)))
            .join(named, ["host", "template", "segment"], "left")
            .withColumns({"template": F.concat("template", F.coalesce(F.concat(F.lit("/"), "name"), F.lit(""))),
                          "prior": F.coalesce("beside", "prior")})
            .drop("segment", "name", "beside"))
        level += 1
    shapes = reduce(DataFrame.unionByName, done)
    purity = shapes.groupBy("host", "template").agg(*counts, F.min("prior").alias("prior")).select(
        "host", "template", ((F.col("good") + smoothing * F.col("prior")) / (F.col("good") + F.col("bad") + smoothing)).alias("purity"))
    return shapes.select("host", "shape", "template").join(purity, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", least_purity: float = 0.3, **tree) -> DataFrame:
    """``row`` (the whole page), ``host, path, rule, template, purity, verdict`` for every page."""
    split = packed(pages, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = split.withColumns({"found": longest_rule(F.col("host"), F.col("path"), rules), "shape": path_shape(F.col("path"))})
    templates = path_templates(ruled.select("host", "shape", (F.col("found.verdict") == "allow").alias("good")), **tree)
    learnt = F.when(F.col("purity") < least_purity, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(templates, ["host", "shape"], "left").select(
        "row", "host", "path", F.col("found.rule").alias("rule"), "template", "purity",
        F.coalesce(F.col("found.verdict"), learnt).alias("verdict"))
