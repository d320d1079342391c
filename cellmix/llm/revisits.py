"""Web archive records that say "not modified", completed from the response that they confirm.

A crawler that asks again for a page it has may get a 304 answer without a body, stored as a revisit record. Here each
one is matched to the latest earlier full response of the same canonical address. If the validators agree, the revisit
gets that response's body and headers, renewed by those headers that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmix.operators.ordering import numbered

#: Headers that a 304 answer may renew.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The address without scheme, `www.`, default port, fragment and campaign parameters, host in small letters, parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^https?://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    fields = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda f: ~f.rlike(r"(?i)^(?:utm_[a-z]+|gclid|fbclid)=|^$")))
    return F.concat(host, path, F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(fields, "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide where both have one, then modification times; without a common validator nothing is confirmed."""
    tag = lambda headers: F.regexp_replace(F.trim(header(headers, "etag")), "^W/", "")
    changed = lambda headers: F.trim(header(headers, "last-modified"))
    return F.coalesce(tag(revisit) == tag(response), changed(revisit) == changed(response), F.lit(False))


def resolve(records: DataFrame) -> DataFrame:
    """One row per revisit: `record_id`, `url`, `fetched_at`, `response_id`, `confirmed` and merged `headers`.

    `records` has `record_id`, `url`, `fetched_at`, `kind` (`response` or `revisit`), `status` and `headers` (an array of
    `name` and `value`); bodies stay where they are and are found by `response_id`. Full responses have status 200. One
    fetched in the same moment counts as earlier; of several, the one with the largest id is the latest. Revisits without
    url, time or earlier response have a null `response_id`; those whose validators differ are not `confirmed` and keep
    their own headers. Null headers count as none.
    """
    none = F.expr("cast(array() as array<struct<name:string,value:string>>)")
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = records.select("record_id", "url", "fetched_at", F.coalesce("headers", none).alias("headers"), (F.col("kind") == "revisit").alias("again"), full.alias("full")).where("again or full")
    rows = rows.withColumns({"page": F.when(F.col("fetched_at").isNotNull(), canonical_url(F.col("url"))), "last": F.when(F.col("full"), F.struct(F.col("record_id").alias("id"), "headers"))})
    # A page with many records spans several sorted partitions; what is known at the end of each goes on to the next.
    sorted_rows = numbered(rows.where("page is not null"), ["page", "fetched_at", "again", "record_id"])
    here = Window.partitionBy("_part", "page").orderBy("_local")
    earlier = Window.partitionBy("page").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = sorted_rows.where("full").groupBy("_part", "page").agg(F.max_by("last", "_local").alias("end"))
    parts = sorted_rows.select("_part", "page").distinct().join(ends, ["_part", "page"], "left")
    carried = parts.select("_part", "page", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    found = sorted_rows.withColumn("last", F.last("last", ignorenulls=True).over(here)).where("again").join(carried, ["_part", "page"])
    found = found.withColumn("last", F.coalesce("last", "carried")).select("record_id", "url", "fetched_at", "headers", "last")
    found = found.unionByName(rows.where("again and page is null").select("record_id", "url", "fetched_at", "headers", "last"))
    found = found.withColumn("confirmed", F.col("last").isNotNull() & _agree(F.col("headers"), F.col("last.headers")))
    new = F.filter("headers", lambda h: F.lower(h["name"]).isin(*RENEWED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("last.headers", lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)
    return found.select("record_id", "url", "fetched_at", F.col("last.id").alias("response_id"), "confirmed", F.when(F.col("confirmed"), merged).otherwise(F.col("headers")).alias("headers"))
