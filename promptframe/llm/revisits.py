"""Resolving not-modified captures of a web crawl.

A crawler that already holds a page may get the answer "304 Not Modified" and
store a revisit without a body. Each revisit is matched with the latest earlier
full response of the same canonical URL. Where the validators agree, it is served by
that response, with the headers that a 304 may renew replaced. Only complete
successful responses (status 200) serve revisits; redirects, errors and partial
responses stand for themselves alone.

The as-of join has two levels: the latest full response of every URL and day is
carried to the later days that have captures, and within a day a window looks
back. A URL with very many captures is thus spread over its days.

Validators are compared in the order of their strength: ETag (weak marks
ignored), Last-Modified, payload digest. The first that both sides have decides;
if they share none, the revisit is not resolved. Captures without a URL or time
match nothing. At equal times no capture is earlier than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.common import packed

# Header fields that a 304 response carries to renew the stored ones (RFC 9110, section 15.4.5), and Last-Modified.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that name a campaign or a click, not a page.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """URLs of the same page made equal: no scheme, default port, fragment, tracking parameters or last slash; sorted query."""
    part = lambda n: F.regexp_extract(url, r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)(?:\?([^#]*))?", n)
    host = F.regexp_replace(F.lower(part(1)), r"^[^@]*@|:(80|443)$", "")
    query = F.array_sort(F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    joined = F.concat(host, F.regexp_replace(part(2), "/+$", ""), F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))
    return F.when(host != "", joined)


def header_map(headers: Column) -> Column:
    """Header names in lower case; the first of equal names counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    return F.map_from_entries(F.transform(
        F.filter(entries, lambda e, i: F.array_position(names, F.lower(e["key"])) == i + 1),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def _same(new: Column, old: Column) -> Column:
    """Whether the strongest validator that both captures have is equal; null if they share none."""
    tag = lambda c: F.regexp_replace(c["headers"]["etag"], "^W/", "")
    modified = lambda c: c["headers"]["last-modified"]
    return F.coalesce(tag(new) == tag(old), modified(new) == modified(old), new["digest"] == old["digest"])


def resolve_revisits(captures: DataFrame, key: str = "record_id", url: str = "url", time: str = "captured_at",
                     status: str = "status", headers: str = "headers", digest: str = "payload_digest") -> DataFrame:
    """``row`` (the whole capture), ``canonical_url, outcome, served_by, headers`` of every capture.

    ``outcome`` is ``full``, ``resolved``, ``changed`` (validators differ or are missing) or ``unmatched``;
    ``served_by`` is the id of the response whose body stands for this capture.
    """
    own = F.struct(F.col(key).alias("id"), header_map(F.col(headers)).alias("headers"), F.col(digest).alias("digest"))
    rows = packed(captures, own.alias("own"), canonical_url(F.col(url)).alias("canonical_url"),
                  F.unix_micros(F.col(time).cast("timestamp")).alias("at"), F.coalesce(F.col(status) != 304, F.lit(True)).alias("full"),
                  F.coalesce(F.col(status) == 200, F.lit(False)).alias("serves")) \
        .withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    dated = F.col("canonical_url").isNotNull() & F.col("at").isNotNull()
    latest = lambda: F.max_by(F.when(F.col("serves"), F.col("own")), F.when(F.col("serves"), F.struct("at", "own.id")))
    days = rows.where(dated).groupBy("canonical_url", "day").agg(latest().alias("of_day"))
    earlier_days = Window.partitionBy("canonical_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("canonical_url", "day", F.last("of_day", ignorenulls=True).over(earlier_days).alias("carried"))
    same_day = Window.partitionBy("canonical_url", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.where(dated).join(carried, ["canonical_url", "day"]).withColumn("before", F.coalesce(latest().over(same_day), "carried"))
    undated = rows.where(~dated).withColumn("before", F.lit(None).cast(found.schema["before"].dataType))
    outcome = F.when(F.col("full"), "full").when(F.col("before").isNull(), "unmatched") \
        .when(_same(F.col("own"), F.col("before")), "resolved").otherwise("changed")
    renewed = F.map_filter("own.headers", lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("before.headers", lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    return found.unionByName(undated, allowMissingColumns=True).withColumn("outcome", outcome).select(
        "row", "canonical_url", "outcome",
        F.when(F.col("outcome") == "full", F.col("own.id")).when(F.col("outcome") == "resolved", F.col("before.id")).alias("served_by"),
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("own.headers")).alias("headers"))
