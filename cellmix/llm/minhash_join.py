"""Near copies among whole texts, found by posting MinHash signatures under their coordinates.

A signature has one minimum per coordinate, and two texts agree in a coordinate as often as their shingle sets are alike.
A text is posted under each pair of coordinate and value. Pairs that collide under enough of them are retained and
confirmed on the full sets. Two devices keep the merged lists short:

- Prefix: of a text's lists only its rarest are merged. So many are left out that no pair could reach the threshold in
  these alone, so passages that very many texts share are hardly ever merged.
- Skip: lists are merged a few at a time, and a partner is skipped once the lists left can't bring it to the threshold.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.llm.graph import components, possibly_among
from cellmix.llm.jaccard_join import divided, joined_region, shingled
from cellmix.session import materialize

#: Odd factors, one for each coordinate: each orders the hashes of all shingles in another way.
FACTORS = np.random.default_rng(11).integers(1 << 61, 1 << 63, 256).astype(np.uint64) | np.uint64(1)


def least_collisions(coordinates: int, percent: int, missed: float = 1e-7) -> int:
    """The highest threshold that a pair of `percent` similarity falls short of with a chance of at most `missed`."""
    alike, short = percent / 100, 0.0
    for k in range(coordinates + 1):
        short += math.comb(coordinates, k) * alike**k * (1 - alike) ** (coordinates - k)
        if short > missed:
            return max(1, k)
    return coordinates


def signature(members: np.ndarray, coordinates: int) -> np.ndarray:
    """The least product of the shingle hashes with each coordinate's factor."""
    return np.array([(members * factor).min() for factor in FACTORS[:coordinates]])


def retained(signatures: np.ndarray, least: int, lists: int = 8) -> Iterator[tuple[int, int]]:
    """Pairs of rows that agree in `least` columns or more: enough of them to connect all rows that such pairs connect."""
    left, ahead = np.arange(len(signatures)), []
    while len(left):
        if not ahead:
            ahead, left = [left[0]], left[1:]
            continue
        row = ahead.pop()
        alive, count = left, np.zeros(len(left), np.int64)
        for k in range(0, signatures.shape[1], lists):
            count = count + (signatures[alive, k : k + lists] == signatures[row, k : k + lists]).sum(1)
            able = count + signatures.shape[1] - k - lists >= least
            alive, count = alive[able], count[able]
        if len(alive):
            yield from ((int(row), int(k)) for k in alive)
            ahead += alive.tolist()
            left = np.setdiff1d(left, alive, assume_unique=True)


def merged_lists(least: int):
    """A function that merges the posting lists of a bucket and returns the retained pairs."""

    def merge(rows: pa.Table) -> pa.Table:
        posting, node = rows["posting"].to_numpy(), rows["node"].to_numpy()
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(node), -1)
        order = np.argsort(posting, kind="stable")
        cuts = np.flatnonzero(np.diff(posting[order], prepend=posting[order[:1]] - 1, append=posting[order[-1:]] + 1))
        pairs = [(node[own[a]], node[own[b]]) for own in np.split(order, cuts[1:-1]) if len(own) > 1 for a, b in retained(signatures[own], least)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return merge


def candidates(signed: DataFrame, coordinates: int, least: int, most: int) -> DataFrame:
    """Pairs `a`, `b` that connect all nodes which retained pairs connect. `signed` has `node` and `signature`.

    Lists of more than `most` nodes aren't merged: their nodes are all connected, which is more than what retained pairs
    connect and so loses nothing.
    """
    value = lambda k: F.substring("signature", 8 * k + 1, 8)
    posting = F.array(*[F.xxhash64(F.lit(k), value(k)) for k in range(coordinates)])
    posted = signed.select("node", F.explode(posting).alias("posting"))
    lists = materialize(posted.groupBy("posting").agg(F.count("*").alias("n"), F.min("node").alias("first")).where("n > 1"))
    # At most `coordinates` * 1000 lists hold a thousandth of all nodes. These meet the postings without a shuffle.
    common = F.col("n") * 1000 >= signed.count()
    often = posted.join(F.broadcast(lists.where(common)), "posting", "left")
    known = often.where("n is not null").unionByName(often.where("n is null").drop("n", "first").join(lists.where(~common), "posting"))
    held = known.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "posting", "first"))).alias("lists"))
    # Lists of one node come first in this order and can't be shared, so the prefix is as much shorter as they are many.
    prefix = F.slice("lists", F.lit(1), F.size("lists") - (least - 1))
    merged = materialize(held.where(F.size("lists") >= least).select("node", F.explode(prefix).alias("list")).select("node", "list.*"))
    stars = merged.where((F.col("n") > most) & (F.col("node") != F.col("first"))).select(F.col("first").alias("a"), F.col("node").alias("b"))
    buckets = 1 + merged.count() // 100_000
    small = merged.where(F.col("n") <= most).join(signed, "node").withColumn("bucket", F.pmod("posting", F.lit(buckets)))
    return small.groupBy("bucket").applyInArrow(merged_lists(least), "a bigint, b bigint").unionByName(stars)


def near_copies(documents: DataFrame, shingle: int = 5, percent: int = 80, coordinates: int = 48, most: int = 20000) -> DataFrame:
    """For each row: `doc_id`, `n_shingles`, `component_id` (smallest `doc_id` that links reach from it) and `kept`.

    Words are runs without white space with A-Z in small letters. Two texts link when their sets of `shingle`-word
    sequences have a Jaccard similarity of `percent` or more. A shorter text is one sequence; one without words is linked
    with nothing. Links are confirmed on full sets; a pair at the very limit is overlooked with a chance of 1e-7.
    Rows may repeat an id or lack it: each takes part by its text, and a group's id is null where none has one. `kept` is
    true where the id is the group's. Other columns are ignored.
    """
    least = least_collisions(coordinates, percent)
    key = lambda found: hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    row = lambda node, i, found: (node, i, len(found), key(found), signature(found, coordinates).tobytes() if len(found) else None)
    signed = shingled(texts.select(F.monotonically_increasing_id(), "*"), shingle, row, "node bigint, doc_id bigint, n_shingles bigint, set_key binary, signature binary")
    rows = materialize(signed)
    classes = rows.where("set_key is not null").groupBy("set_key").agg(F.min(F.struct("node", "signature")).alias("own"), F.min("doc_id").alias("id"), F.min_by("doc_id", "node").alias("doc_id"))
    classes = materialize(classes.select("set_key", "own.*", "id", "doc_id"))
    regions = components(candidates(classes.select("node", "signature"), coordinates, least, most)).select(F.col("component").alias("region"), "node")
    regions = materialize(classes.join(regions, "node").select("set_key", "region", F.col("node").alias("id"), "doc_id"))

    # Only texts in regions are read again. The key tells apart texts that share an id.
    among = possibly_among(texts, "doc_id", regions.select("doc_id"))
    full = shingled(among, shingle, lambda i, found: (i, key(found), found.tobytes()), "doc_id bigint, set_key binary, members binary")
    sets = full.join(regions.withColumnRenamed("doc_id", "own_id"), "set_key").where(F.col("doc_id").eqNullSafe(F.col("own_id")))
    parts, known = divided(materialize(sets.select("region", "id", "members")), most, percent)
    links = parts.groupBy("region").applyInArrow(joined_region(percent), "a bigint, b bigint")
    families = materialize(classes.join(components(links if known is None else links.unionByName(known)), "node").select("set_key", "id", "component"))
    first = families.groupBy("component").agg(F.min("id").alias("first"))
    groups = classes.select("set_key", "id").join(families.join(first, "component").select("set_key", "first"), "set_key", "left")
    found = rows.select("doc_id", "n_shingles", "set_key").join(groups.select("set_key", F.coalesce("first", "id").alias("group_id")), "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Families of near copies by five-word shingles at a similarity of 85 percent."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
