"""Whitening of embeddings by an eigendecomposition that grows with each row.

Each task keeps the spectrum of the rows it has seen. A further row changes it by a rank-one update: the new eigenvalues
are the roots of a secular equation, after directions that the row doesn't touch are deflated. Spectra of several tasks are
combined in the same way, by one update for each eigenpair. In the end all rows are projected on the leading directions, and
the small eigenproblem between these (Rayleigh-Ritz) removes what rounding has left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.session import materialize

SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
_EPS = np.finfo(float).eps


def updated(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of a symmetric matrix after `row row'` was added to it."""
    vectors, share = vectors.copy(), vectors.T @ row
    tiny = 8 * _EPS * max(values[-1], share @ share)
    if not tiny:
        return values, vectors
    # Deflation: directions of equal eigenvalues are turned so that the row touches the last of them only.
    for run in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > tiny) + 1):
        length = np.linalg.norm(share[run])
        if len(run) > 1 and length > 0:
            mirror = share[run] / length
            mirror[-1] += 1 if mirror[-1] >= 0 else -1
            turned = vectors[:, run]
            vectors[:, run] = turned - np.outer(turned @ mirror, mirror) * (2 / (mirror @ mirror))
            share[run] = 0
            share[run[-1]] = vectors[:, run[-1]] @ row
    # Directions that the row doesn't touch stay as they are.
    touched = np.flatnonzero(np.abs(share) * np.linalg.norm(share) > tiny)
    if not len(touched):
        return values, vectors
    poles, weight = values[touched], share[touched] ** 2
    gap = np.append(np.diff(poles), weight.sum())
    # Each root lies between two poles and is sought as its distance from the nearer one, which keeps its leading digits.
    right = np.append(1 + (weight[:, None] / (poles[:, None] - poles - gap / 2)).sum(0)[:-1] < 0, False)
    near = np.arange(len(poles)) + right
    away = poles[:, None] - poles[near]
    low, high = np.where(right, -gap / 2, 0), np.where(right, 0, np.append(gap[:-1] / 2, gap[-1:]))
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(64):
            middle = (low + high) / 2
            below = 1 + (weight[:, None] / (away - middle)).sum(0) < 0
            low, high = np.where(below, middle, low), np.where(below, high, middle)
    root = np.where(right, low, high)
    # The weights for which these roots are exact give orthogonal vectors.
    with np.errstate(divide="ignore"):
        between = np.log(np.abs(poles[:, None] - poles))
        np.fill_diagonal(between, 0)
        exact = np.exp((np.log(np.abs(away - root)).sum(1) - between.sum(1)) / 2) * np.where(share[touched] < 0, -1, 1)
    turn = exact[:, None] / (away - root)
    vectors[:, touched] = vectors[:, touched] @ (turn / np.linalg.norm(turn, axis=0))
    values = values.copy()
    values[touched] = poles[near] + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def usable(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and whole-number entries of vectors that aren't null or empty and hold no null, non-finite or huge entry."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    places, found = [], []
    for k, vector in enumerate(column):
        if vector.is_valid and len(vector.values):
            entries = np.floor(1024 * vector.values.to_numpy(zero_copy_only=False).astype(float))
            if (np.abs(entries) < 1 << 52).all():
                places.append(k)
                found.append(entries.astype(np.int64) + 100_000)
    return np.array(places, np.int64), found


def blocks(batches: Iterator[pa.RecordBatch], size: int, most: int = 1 << 21) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors of `size` entries, in blocks of about `most` entries."""
    ids, rows = [], []
    for batch in batches:
        places, found = usable(batch.column(1))
        fit = [k for k, vector in enumerate(found) if len(vector) == size]
        ids.append(batch.column(0).take(pa.array(places[fit])))
        rows += [found[k] for k in fit]
        if len(rows) * size > most:
            yield pa.concat_arrays(ids), np.array(rows)
            ids, rows = [], []
    if rows:
        yield pa.concat_arrays(ids), np.array(rows)


def totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many usable vectors have the commonest length, and their exact sums per dimension."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for vector in usable(batch.column(1))[1]:
                own = sums.setdefault(len(vector), [0, np.zeros(len(vector), np.int64)])
                own[0] += 1
                own[1] += vector
        for size, (n, total) in sums.items():
            yield pa.RecordBatch.from_pydict({"size": [size] * size, "place": range(size), "n": [n] * size, "total": total.tolist()}, pa.schema([("size", pa.int32()), ("place", pa.int32()), ("n", pa.int64()), ("total", pa.int64())]))

    found = vectors.mapInArrow(summed, "size int, place int, n bigint, total bigint").groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    largest = found.where("place = 0").orderBy(F.desc("n"), "size").first()
    if largest is None:
        return 0, np.zeros(0, np.int64)
    return largest.n, np.array([r.total for r in found.where(F.col("size") == largest["size"]).orderBy("place").collect()], np.int64)


def spectrum(vectors: DataFrame, n: int, sums: np.ndarray, together: int = 16) -> np.ndarray:
    """Eigenvectors of the centred vectors' covariance as columns, by falling eigenvalue."""
    size = len(sums)
    schema = "part int, eigen binary"

    def coded(part: int, values: np.ndarray, axes: np.ndarray) -> dict:
        return {"part": pa.array([part], pa.int32()), "eigen": pa.array([np.vstack([values, axes]).tobytes()], pa.binary())}

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, axes = np.zeros(size), np.eye(size)
        for _, rows in blocks(batches, size):
            # A block's rows are first replaced by as many as there are dimensions, with the same sum of products.
            for row in np.linalg.qr((n * rows - sums) / n / np.sqrt(n), mode="r"):
                values, axes = updated(values, axes, row)
        yield pa.RecordBatch.from_pydict(coded(TaskContext.get().partitionId(), values, axes))

    def combined(rows: pa.Table) -> pa.Table:
        spectra = [np.frombuffer(eigen).reshape(size + 1, size) for eigen in rows.sort_by("part")["eigen"].to_pylist()]
        values, axes = spectra[0][0], spectra[0][1:]
        for other in spectra[1:]:
            for value, axis in zip(other[0], other[1:].T):
                values, axes = updated(values, axes, np.sqrt(max(value, 0)) * axis)
        return pa.table(coded(rows["part"][0].as_py() // together, values, axes))

    spectra = materialize(vectors.mapInArrow(own, schema))
    while spectra.count() > 1:
        spectra = materialize(spectra.groupBy(F.floor(F.col("part") / together)).applyInArrow(combined, schema))
    return np.frombuffer(spectra.first().eigen).reshape(size + 1, size)[1:, ::-1]


def products(vectors: DataFrame, size: int, projected: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the outer products of what `projected` makes of all vectors."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, rows in blocks(batches, size):
            made = projected(rows)
            total += made.T @ made
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(width**2), pa.int32()), "total": pa.array(total.ravel())})

    sums = vectors.mapInArrow(own, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sums.orderBy("place").collect()]).reshape(width, width)


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates along the leading eigenvectors, scaled to unit variance: a row per vector and component.

    The first two columns of `vectors` are an id and a list of numbers; others are ignored. Each entry c counts as the whole
    number floor(1024 c) + 100000. Left out are vectors that are null or empty, that hold a null, non-finite or huge entry
    (2**52 or more after scaling), or whose length isn't the commonest. Repeated and null ids stay. Each row has the number of vectors
    `n`, the exact squared `deviation` from the mean times n squared (null where it passes 64 bits), the component's share
    `explained` of all variance, and `identity_error`, by how much at most the covariance of the results differs from the identity.
    Components without variance are left out. The vectors are read several times, so they should come from a table.
    """
    vectors = vectors.select(F.col(vectors.columns[0]).cast("bigint"), F.col(vectors.columns[1]).cast("array<double>"))
    n, sums = totals(vectors)
    if not n:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    size = len(sums)
    centred = lambda rows: (n * rows - sums) / n
    basis = spectrum(vectors, n, sums)[:, : 3 * components]
    inner = products(vectors, size, lambda rows: centred(rows) @ basis, basis.shape[1]) / n
    # The whole variance, for the shares: each centred vector's squared length.
    whole = products(vectors, size, lambda rows: np.linalg.norm(centred(rows), axis=1)[:, None], 1)[0, 0] / n
    values, turn = np.linalg.eigh(inner)
    leading = [k for k in range(len(values))[::-1] if values[k] > 1e-12 * whole][:components]
    if not leading:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    axes = basis @ turn[:, leading]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), range(len(leading))] < 0, -1, 1) / np.sqrt(values[leading])
    error = float(np.abs(products(vectors, size, lambda rows: centred(rows) @ axes, len(leading)) / n - np.eye(len(leading))).max())
    explained = values[leading] / whole

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for ids, own in blocks(batches, size, 1 << 19):
            apart, many = n * own - sums, len(leading)
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(1), mask=~fits)
            each = np.repeat(np.arange(len(own)), many)
            constants = [np.full(len(each), n), np.full(len(each), error)]
            columns = [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(own))), constants[0], deviation.take(pa.array(each)), ((apart / n) @ axes).ravel(), np.tile(explained, len(own)), constants[1]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return vectors.mapInArrow(rows, SCHEMA)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings along their eight leading components."""
    return whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
