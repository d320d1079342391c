"""Connected components of large link tables, and a filter for the rows that they concern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmix.session import materialize


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it reaches, for each node of `links` (two columns of numbers).

    Each round ties all neighbours of a node to their smallest one, first the larger and then the smaller ones, until
    only stars are left. Minima are combined before the shuffle, so a node may have any number of neighbours.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    links, before = materialize(links), None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = materialize(small.union(low).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())


def divided_by(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` is in the only column of `keys`, with a few others, and all other rows, without a shuffle of `rows`.

    Keys set bits in bitmaps of 8 MB in all, whatever their number, which is what is broadcast. Very many keys fill the
    bitmaps, so that more other rows are among the first; a join must follow. Null is a key like any other.
    """
    bits = 1 << 26
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    at = place(keys.columns[0])
    maps = keys.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    row = rows.select(F.struct("*").alias("row"), F.bitmap_bucket_number(place(key)).alias("bucket"), F.bitmap_bit_position(place(key)).alias("bit"))
    found = row.join(F.broadcast(maps), "bucket", "left")
    isset = F.expr("coalesce(shiftright(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) & 1 = 1, false)")
    return found.where(isset).select("row.*"), found.where(~isset).select("row.*")


def possibly_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The first part of `divided_by`."""
    return divided_by(rows, key, keys)[0]
