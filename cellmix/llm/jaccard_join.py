"""Near copies among whole texts: an exact join in the metric space of Jaccard distances between shingle sets.

Pivots divide a region of that space into Voronoi cells. A text also goes to the cells of other pivots that lie at most
twice the join distance farther than its own; by the triangle inequality every linked pair then meets in a cell.
Cells are divided again in the same way and joined exactly in the end. Where sets are too alike or too unlike for that, they are
cut into blocks, and each pair of blocks that can hold a link is joined on its own.

Most texts are at distance 1 from any pivot, where cells don't divide. So the first regions are made of texts that can
have a partner at all: linked sets share most of their smallest shingle hashes, and so some of the rarest among these.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.llm.graph import components, possibly_among
from cellmix.llm.text import Words, shingle_sets, text_parts
from cellmix.session import materialize


def missing(size, percent: int):
    """How many members of a set of `size` a linked set can lack at most."""
    return size * (100 - percent) // 100


def shingled(texts: DataFrame, shingle: int, row, schema: str) -> DataFrame:
    """Rows that `row` makes of the columns before the last and of each text's shingle set; the last column is the text."""
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns - 1))))
            for first, end, data, offsets in text_parts(batch.column(batch.num_columns - 1)):
                made = [row(*key, found) for key, found in zip(keys[first:end], shingle_sets(Words.of(data, offsets, lower=True), shingle))]
                columns = [np.concatenate(c) if isinstance(c[0], np.ndarray) else c for c in zip(*made)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return texts.mapInArrow(rows, schema)



def cells(to_pivots: np.ndarray, reach: float) -> np.ndarray:
    """Which sets (rows) go to which pivot's cell (columns): the nearest pivot's, and those at most twice `reach` farther."""
    return to_pivots <= to_pivots.min(1, keepdims=True) + 2 * reach + 1e-9


class Region:
    """Sets that are joined in memory."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.reach = percent, 1 - percent / 100
        self.size = np.array([len(s) for s in sets])
        _, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.bounds = np.append(0, np.cumsum(self.size))
        self.mark = np.zeros(int(self.flat.max()) + 1, np.uint8)

    def part(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members and bounds of some sets."""
        bounds = np.append(0, np.cumsum(self.size[rows]))
        return self.flat[np.arange(bounds[-1]) + np.repeat(self.bounds[rows] - bounds[:-1], self.size[rows])], bounds

    def shared(self, row: int, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How many members each of some sets shares with one."""
        own = self.flat[self.bounds[row] : self.bounds[row + 1]]
        self.mark[own] = 1
        found = np.add.reduceat(self.mark[flat], bounds[:-1], dtype=np.int64)
        self.mark[own] = 0
        return found

    def links(self, rows: np.ndarray, few: int = 200, pivots: int = 8) -> Iterator[tuple[int, int]]:
        """Links that connect all sets of `rows` which links connect; a link that adds nothing may be left out."""
        if len(rows) > few:
            flat, bounds = self.part(rows)
            chosen = rows[:: len(rows) // pivots][:pivots]
            shared = np.column_stack([self.shared(p, flat, bounds) for p in chosen])
            far = 1 - shared / (self.size[rows][:, None] + self.size[chosen] - shared)
            inside = cells(far, self.reach)
            if inside.sum() <= 2 * len(rows) and inside.sum(0).max() <= 0.7 * len(rows):
                for cell in inside.T:
                    yield from self.links(rows[cell], few, pivots)
                return
        else:
            far = np.zeros((len(rows), 1))
        # From each set reached, go on to those not yet reached that the distances to the pivots allow.
        left = np.arange(len(rows))
        flat, bounds = self.part(rows)
        ahead: list[int] = []
        while len(left):
            if not ahead:
                ahead, left = [int(left[0])], left[1:]
                flat, bounds = flat[bounds[1] :], bounds[1:] - bounds[1]
                continue
            at = ahead.pop()
            row, size = rows[at], self.size[rows[left]]
            near = (np.abs(far[left] - far[at]).max(1) <= self.reach + 1e-9) & (100 * np.minimum(size, self.size[row]) >= self.percent * np.maximum(size, self.size[row]))
            if not near.any():
                continue
            some = near.mean() < 0.3
            shared = self.shared(row, *(self.part(rows[left[near]]) if some else (flat, bounds)))
            size = size[near] if some else size
            linked = 100 * shared >= self.percent * (size + self.size[row] - shared)
            reached = left[near][linked] if some else left[linked]
            if len(reached):
                yield from ((int(row), int(rows[k])) for k in reached)
                ahead += reached.tolist()
                left = np.setdiff1d(left, reached, assume_unique=True)
                flat, bounds = self.part(rows[left])


def joined_region(percent: int):
    """A function that joins one region's sets and returns links between their ids."""

    def join(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        _, first = np.unique(ids, return_index=True)
        found = []
        if len(first) > 1:
            region = Region([np.frombuffer(s, np.uint64) for s in rows["members"].take(pa.array(first)).to_pylist()], percent)
            found = list(region.links(np.arange(len(first))))
        pairs = ids[first][np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return join


def divided(sets: DataFrame, most: int, percent: int, most_bytes: int = 64 << 20, pivots: int = 16) -> tuple[DataFrame, DataFrame | None]:
    """Regions of about `most` sets and `most_bytes` at most, and pairs of ids (`a`, `b`) already known to be connected, if any.

    Larger regions are divided into cells around pivots until all are small. Those that don't divide any more, and those
    of few but long sets, are joined by pairs of blocks.
    """
    done, known = None, None
    while True:
        counts = sets.groupBy("region").agg(F.count("*").alias("n"), F.sum(F.length("members")).alias("bytes"))
        large = materialize(counts.where((F.col("n") > most) | (F.col("bytes") > most_bytes)))
        if not large.take(1):
            return sets if done is None else done.unionByName(sets), known
        small = sets.join(large, "region", "left_anti")
        long = sets.join(large.where(F.col("n") <= most), "region", "left_semi").withColumns({"near": F.lit(0.0), "hub": F.lit(None).cast("bigint")})
        large = large.where(F.col("n") > most)
        order = F.struct(F.xxhash64("region", "id"), "id", "members")
        # A bounded number of pivots for each large region; its sets meet them without being gathered in one task.
        buckets = sets.join(large.select("region"), "region").withColumn("b", F.pmod(F.xxhash64("id"), F.lit(pivots)))
        chosen = buckets.groupBy("region", "b").agg(F.min(order).alias("p")).groupBy("region").agg(F.sort_array(F.collect_list(F.struct("p.id", "p.members"))).alias("pivots"))

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hubs: dict[int, np.ndarray] = {}
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    own = np.frombuffer(row["members"], np.uint64)
                    others = [np.frombuffer(p["members"], np.uint64) for p in row["pivots"]]
                    if row["region"] not in hubs:
                        hubs[row["region"]] = hubs_of(others, percent)
                    far, linked = compared(own, others, percent)
                    hub = row["pivots"][hubs[row["region"]][linked.argmax()]]["id"] if linked.any() else None
                    out += [(row["region"], int(k), row["id"], row["members"], float(far.min()), hub, bool(k == far.argmin())) for k in np.flatnonzero(cells(far[None], 1 - percent / 100)[0])]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.float64(), pa.int64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 7, types)], ["region", "cell", "id", "members", "near", "hub", "home"])

        parts = materialize(buckets.drop("b").join(chosen, "region").mapInArrow(spread, "region bigint, cell int, id bigint, members binary, near double, hub bigint, home boolean"))
        sizes = parts.groupBy("region", "cell").agg(F.count("*").alias("m")).groupBy("region").agg(F.max("m").alias("m"), F.sum("m").alias("all"))
        whole = materialize(large.join(sizes, "region").where("m > 0.7 * n or all > 2 * n").select("region"))
        undivided = parts.where("home").join(whole, "region", "left_semi").select("region", "id", "members", "near", "hub")
        kept = small.unionByName(block_pairs(undivided.unionByName(long), most, percent, most_bytes))
        done = materialize(kept if done is None else done.unionByName(kept))
        stars = undivided.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
        known = stars if known is None else known.unionByName(stars)
        sets = parts.join(whole, "region", "left_anti").select(F.xxhash64("region", "cell").alias("region"), "id", "members")


def compared(own: np.ndarray, others: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A set's distance to each of the others, and whether they are linked."""
    shared = np.array([len(np.intersect1d(own, p, assume_unique=True)) for p in others])
    either = len(own) + np.array([len(p) for p in others]) - shared
    return 1 - shared / either, 100 * shared >= percent * either


def hubs_of(pivots: list[np.ndarray], percent: int) -> np.ndarray:
    """For each pivot the first one that links among the pivots reach from it."""
    hubs = np.arange(len(pivots))
    for k, pivot in enumerate(pivots):
        joined = np.isin(hubs, hubs[compared(pivot, pivots, percent)[1]])
        hubs[joined] = hubs[joined].min()
    return hubs


def block_pairs(sets: DataFrame, most: int, percent: int, most_bytes: int) -> DataFrame:
    """Regions of two blocks each, in which all sets meet that can be linked and aren't known to be connected.

    Blocks hold sets of like size and distance to the nearest pivot (`near`). Linked sets differ in either by less than the
    width of a class, so only blocks of neighbouring classes are paired. Sets with the same `hub` are connected through it.
    """
    kind = ["region", "hub", "size", "ring"]
    size = F.floor(F.log(F.length("members") / 8) / (math.log(100 / percent) + 1e-6))
    sets = sets.withColumns({"size": size, "ring": F.floor(F.col("near") / (1 - percent / 100 + 1e-6))})
    # Half of what a region may hold, as two blocks meet in one.
    count = F.ceil(F.greatest(2.5 * F.count("*") / most, 2.5 * F.sum(F.length("members")) / most_bytes)).cast("int")
    classes = materialize(sets.groupBy(kind).agg(count.alias("blocks")))
    a, b = classes.alias("a"), classes.alias("b")
    meet = F.expr("a.region = b.region and abs(a.size - b.size) <= 1 and abs(a.ring - b.ring) <= 1 and (a.hub is null or b.hub is null or a.hub != b.hub)")
    pairs = a.join(b, meet).select("a.*", F.struct("b.hub", "b.size", "b.ring", "b.blocks").alias("other"))
    same = F.expr("s.region = p.region and s.hub <=> p.hub and s.size = p.size and s.ring = p.ring")
    met = sets.alias("s").join(pairs.alias("p"), same).select("s.*", "blocks", "other", F.explode(F.expr("sequence(0, other.blocks - 1)")).alias("nth"))
    own = F.xxhash64("hub", "size", "ring", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.xxhash64("other.hub", "other.size", "other.ring", "nth")
    return met.select(F.xxhash64("region", F.least(own, other), F.greatest(own, other)).alias("region"), "id", "members")


def looked_up(found: np.ndarray, percent: int) -> np.ndarray:
    """The smallest 2 * missing + 1 hashes of a set; more than `missing` of them are in a linked set's too."""
    return found[: 2 * missing(len(found), percent) + 1].view(np.int64)


def frequent(texts: DataFrame, shingle: int, percent: int, count: int, share: float = 0.01) -> DataFrame:
    """`hash` and about how many texts have it (`n`), for each looked-up hash that at least a `share` of all `count` texts have.

    All texts are counted, in blocks. A block reports what half the share of its own texts have, so what is left out of a
    hash's sum is less than the other half. The result has at most 2 / `share` hashes per hash of a text.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= max(2, share / 2 * len(held))
            return pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(times[often])], ["hash", "n"])

        for batch in batches:
            for _, _, data, offsets in text_parts(batch.column(1)):
                held += [looked_up(found, percent) for found in shingle_sets(Words.of(data, offsets, lower=True), shingle)]
                size += sum(map(len, held[1 - len(offsets) :]))
                if size > 1_000_000:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    return texts.mapInArrow(counted, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= share / 2 * count)


def near_copies(documents: DataFrame, shingle: int = 5, percent: int = 80, most: int = 20000) -> DataFrame:
    """For each row: `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` that links reach from it.

    Words are runs without white space with A-Z in small letters. Two texts link when their sets of `shingle`-word
    sequences have a Jaccard similarity of `percent` or more. A shorter text is one sequence; one without words is linked
    with nothing. A null id takes part by its text's copies alone. Other columns are ignored. Regions of more than `most` sets are divided
    among tasks, also where all their sets are alike.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    key = lambda found: hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
    rows = materialize(shingled(texts, shingle, lambda i, found: (i, len(found), key(found)), "doc_id bigint, n_shingles bigint, set_key binary"))
    classes = materialize(rows.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n")))

    def tokens(i, found):
        used = looked_up(found, percent)
        return np.full(len(used), i), used

    hashes = shingled(texts.where("doc_id is not null"), shingle, tokens, "id bigint, hash bigint")
    # Rows of a frequent hash, known to be common, need not meet; the others do, a hundredth of all texts at most.
    marked = hashes.join(F.broadcast(frequent(texts, shingle, percent, rows.count())), "hash", "left")
    marked = marked.withColumn("share", F.when(F.col("n").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(4096))).otherwise(0))
    same = Window.partitionBy("hash", "share")
    common = marked.select("id", "hash", "n", F.count("*").over(same).alias("df"), F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high")).where("n is not null or low < high")
    found = common.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", "df").alias("df"), "hash"))).alias("known"))
    least = F.expr(f"((n * {percent} + 99) div 100) * {100 - percent} div 100 + 1")
    used = F.least(F.col("n"), F.expr(f"2 * (n * {100 - percent} div 100) + 1"))
    # All but the `least` - 1 most frequent must hold a hash in common with any linked set.
    rare = F.slice("known", F.lit(1), F.greatest(F.lit(0), F.size("known") - least + 1).cast("int"))
    keys = materialize(found.join(classes, "id").withColumn("rare", rare).where(F.size("known") >= least).select("id", F.explode("rare.hash").alias("hash")))
    stars = keys.join(keys.groupBy("hash").agg(F.min("id").alias("first")), "hash").where("id != first").select("id", "first")
    regions = components(stars).select(F.col("component").alias("region"), F.col("node").alias("id"))

    texts = possibly_among(texts, "doc_id", regions.select("id"))
    members = regions.join(texts, F.col("id") == F.col("doc_id")).select("region", "id", "text")
    sets = materialize(shingled(members, shingle, lambda region, i, found: (region, i, found.tobytes()), "region bigint, id bigint, members binary"))
    parts, known = divided(sets, most, percent)
    links = parts.groupBy("region").applyInArrow(joined_region(percent), "a bigint, b bigint")
    links = links if known is None else links.unionByName(known)
    groups = classes.join(components(links), F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return rows.join(groups, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Families of near copies by four-word shingles at a similarity of 85 percent."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, percent=85)
