"""Exact k-nearest neighbours by Euclidean distance, without comparing all pairs.

Each distinct position is solved once. A tree of median splits, fitted on a sample of
positions, deals them to regions of near points; it decides only where a position is
looked up, never what is found. A region answers its own positions first. The
distance of the last neighbour found then tells which other regions may hold a nearer
one, and the position is sent to those alone. Inside a region, blocks of points are
compared in the same way: nearest block first, until none can hold a nearer point.

Identical points share an answer, to which each position gives only its ``k + 1``
smallest ids (ties go to smaller ids), so a position shared by a third of all rows
costs as much as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmix.session import materialize

#: Positions in a region on average, the most regions as a power of two, and how many positions a region the tree is fitted on.
REGION, MOST_SPLITS, SAMPLED = 4_000, 14, 40
#: Points in a block inside a region.
BLOCK = 400


class Regions:
    """A tree of median splits across the widest side, with ``2 ** depth`` leaves."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.axes, self.values = depth, np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
        parts = [sample]
        for node in range(2**depth - 1):
            part, parts[node] = parts[node], None
            if len(part):
                self.axes[node] = np.argmax(np.ptp(part, axis=0))
                self.values[node] = np.median(part[:, self.axes[node]])
            below = part[:, self.axes[node]] <= self.values[node]
            parts += [part[below], part[~below]]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.values[node])
        return node - (2**self.depth - 1)


def gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """The least distance from each box ``low`` to ``high`` to each box ``lows`` to ``highs``; a point is a box too."""
    total = np.zeros((len(low), len(lows)))
    for axis in range(low.shape[1]):
        apart = np.maximum(lows[None, :, axis] - high[:, None, axis], low[:, None, axis] - highs[None, :, axis])
        total += np.maximum(apart, 0.0) ** 2
    return np.sqrt(total)


def blocks(points: np.ndarray, tree: Regions) -> list[np.ndarray]:
    """Rows of near points together."""
    leaf = tree.of(points)
    order = np.argsort(leaf, kind="stable")
    return [rows for rows in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1) if len(rows)]


def nearest(queries: np.ndarray, reach: np.ndarray, places: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query its ``count`` nearest ``places`` within ``reach``: distances and rows, in order of both.

    Where fewer are found, the distance is infinite and the row is ``len(places)``.
    """
    distances, rows = np.full((len(queries), count), np.inf), np.full((len(queries), count), len(places))
    tree = Regions(places, max(0, int(np.ceil(np.log2(max(1, len(places)) / BLOCK)))))
    held = blocks(places, tree)
    lows, highs = (np.array([side(places[b], axis=0) for b in held]) for side in (np.min, np.max))
    for asked in blocks(queries, tree):
        for few in np.array_split(asked, -(-len(asked) // BLOCK)):
            own, limit = queries[few], reach[few]
            found = np.zeros(0, int), np.zeros(0), np.zeros(0, int)
            bounds = gaps(own.min(axis=0)[None], own.max(axis=0)[None], lows, highs)[0]
            for b in np.argsort(bounds):
                if bounds[b] > limit.max():
                    break
                apart = gaps(own, own, places[held[b]], places[held[b]])
                if apart.shape[1] >= count:
                    limit = np.minimum(limit, np.partition(apart, count - 1, axis=1)[:, count - 1])
                query, place = np.nonzero(apart <= limit[:, None])
                found = tuple(np.concatenate(pair) for pair in zip(found, (query, apart[query, place], held[b][place])))
                order = np.lexsort(found[::-1])
                found = tuple(part[order] for part in found)
                rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
                found, rank = tuple(part[rank < count] for part in found), rank[rank < count]
                last = rank == count - 1
                limit[found[0][last]] = np.minimum(limit[found[0][last]], found[1][last])
            if len(found[0]):
                distances[few[found[0]], rank], rows[few[found[0]], rank] = found[1:]
    return distances, rows


def lists_of(values: list[np.ndarray], rows: pd.DataFrame) -> pd.Series:
    """A column of lists, also where there are no rows."""
    return pd.Series(values, index=rows.index, dtype=object)


def nearest_neighbours(points: DataFrame, id_col: str, cols: list[str], k: int = 5) -> DataFrame:
    """Per point, its ``k`` nearest other points: ``id_col``, ``rank``, ``neighbour_id``, ``distance``.

    Ties in distance go to the smaller neighbour id; a point has fewer than ``k``
    rows only when there are not ``k`` other points. Ids are unique; points with a
    null or NaN coordinate have no neighbours and are none.
    """
    xs = [f"_x{i}" for i in range(len(cols))]
    pts = points.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(x) for c, x in zip(cols, xs)])
    for x in xs:
        pts = pts.where(F.col(x).isNotNull() & ~F.isnan(x))
    pts = materialize(pts)
    # The limit on the rank is applied before the shuffle too, so a frequent position sends k + 1 rows a task.
    first_ids = F.row_number().over(Window.partitionBy(*xs).orderBy("_id"))
    ids = pts.withColumn("_place", first_ids).where(F.col("_place") <= k + 1)
    places = materialize(ids.groupBy(*xs).agg(F.array_sort(F.collect_list("_id")).alias("_ids")).withColumn("_name", F.col("_ids")[0]))
    total = places.count()
    depth = min(MOST_SPLITS, max(0, int(np.ceil(np.log2(max(1, total) / REGION)))))
    share = min(1.0, SAMPLED * 2**depth / max(1, total))
    tree = Regions(places.select(*xs).sample(share, seed=1).toPandas().to_numpy(float) if depth else np.zeros((0, len(xs))), depth)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(_region=tree.of(batch[xs].to_numpy()))

    coordinates = ", ".join(f"{x} double" for x in xs)
    name = f"_name {places.schema['_name'].dataType.simpleString()}"
    regions = places.select("_name", *xs).mapInPandas(dealt, f"{name}, {coordinates}, _region int")
    # One row a region, of which there are at most 2 ** MOST_SPLITS.
    sides = regions.groupBy("_region").agg(*[F.min(x).alias(f"l{x}") for x in xs], *[F.max(x).alias(f"h{x}") for x in xs]).toPandas()
    numbers, lows, highs = sides["_region"].to_numpy(), *(sides[[f"{side}{x}" for x in xs]].to_numpy() for side in "lh")

    def answers(asked: pd.DataFrame, reach: np.ndarray, held: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        held = held.sort_values("_name")
        distances, rows = nearest(asked[xs].to_numpy(), reach, held[xs].to_numpy(), k + 1)
        names, found = held["_name"].to_numpy(), rows < len(held)
        near, far = ([side[f] for side, f in zip(sides, found)] for sides in (names[np.minimum(rows, len(held) - 1)], distances))
        return asked.assign(_near=lists_of(near, asked), _far=lists_of(far, asked)), distances[:, -1]

    def at_home(held: pd.DataFrame) -> pd.DataFrame:
        out, reach = answers(held, np.full(len(held), np.inf), held)
        own = held[xs].to_numpy()
        near = np.flatnonzero((gaps(own.min(axis=0)[None], own.max(axis=0)[None], lows, highs)[0] <= reach.max()) & (numbers != held["_region"].iloc[0]))
        visits = []
        for first in range(0, len(own), 1000):
            part = slice(first, first + 1000)
            visits += [numbers[near[row]] for row in gaps(own[part], own[part], lows[near], highs[near]) <= reach[part, None]]
        return out.assign(_reach=reach, _visits=lists_of(visits, held)).drop(columns="_region")

    def abroad(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return answers(asked, asked["_reach"].to_numpy(), held)[0][["_name", "_near", "_far"]]

    lists = f"_near array<{name.split(' ', 1)[1]}>, _far array<double>"
    home = materialize(regions.groupBy("_region").applyInPandas(at_home, f"{name}, {coordinates}, {lists}, _reach double, _visits array<int>"))
    visits = home.select("_name", *xs, "_reach", F.explode("_visits").alias("_region"))
    away = visits.groupBy("_region").cogroup(regions.groupBy("_region")).applyInPandas(abroad, f"{name}, {lists}")
    pairs = home.select("_name", "_near", "_far").unionByName(away).select("_name", F.explode(F.arrays_zip("_near", "_far")).alias("_p"))
    best = F.row_number().over(Window.partitionBy("_name").orderBy("_p._far", "_p._near"))
    pairs = pairs.withColumn("_rank", best).where(F.col("_rank") <= k + 1).select(F.col("_name").alias("_asked"), F.col("_p._near").alias("_name"), F.col("_p._far").alias("_far"))
    others = pairs.join(places.select("_name", F.explode("_ids").alias("_other")), "_name")
    answer = others.groupBy("_asked").agg(F.slice(F.array_sort(F.collect_list(F.struct("_far", "_other"))), 1, k + 1).alias("_all"))
    solved = places.select(*xs, F.col("_name").alias("_asked")).join(answer, "_asked").drop("_asked")
    own = pts.join(solved, xs).select("_id", F.slice(F.filter("_all", lambda o: o["_other"] != F.col("_id")), 1, k).alias("_all"))
    return own.select("_id", F.posexplode("_all").alias("_rank", "_o")).select(
        F.col("_id").alias(id_col), (F.col("_rank") + 1).alias("rank"), F.col("_o._other").alias("neighbour_id"), F.col("_o._far").alias("distance"))
