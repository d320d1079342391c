"""Which columns of the landed feed almost determine others.

The search keeps, for each column, the smallest sets known to determine it and the largest ones known not to. What lies above the
former or below the latter needs no test: a set determines all that its subsets do. Each round tests the smallest or the largest
of the sets left in a single job, so most sets are never tested.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.session import materialize
from cellmix.sources.feed import read_feed, typed_rows

COLUMNS = ("project", "subject", "condition", "age", "sex", "treatment", "response", "sample", "sample_type", "time_from_treatment_start")
#: Columns with about as many values as there are subjects or samples.
IDS = ("subject", "sample")

Test = tuple[frozenset[int], int]


def open_sets(n: int, column: int, yes: list[frozenset[int]], no: list[frozenset[int]]) -> list[frozenset[int]]:
    """The sets of other columns, smallest first, of which it is not known yet whether they determine the column."""
    others = [c for c in range(n) if c != column]
    sets = (frozenset(c for k, c in enumerate(others) if bits >> k & 1) for bits in range(2 ** len(others)))
    return sorted((s for s in sets if not any(s >= y for y in yes) and not any(s <= x for x in no)), key=len)


def counted_exceptions(counts: DataFrame, tests: list[Test]) -> dict[Test, int]:
    """For each test, how many rows to leave out so that rows equal in the set are equal in the column.

    ``counts`` has the columns' ``values`` as texts, and ``n``, the number of such rows.
    """
    text = json.dumps([{"test": k, "given": sorted(s), "column": a} for k, (s, a) in enumerate(tests)])
    listed = F.from_json(F.lit(text), "array<struct<test: int, given: array<int>, column: int>>")
    rows = counts.select("values", "n", F.inline(listed))
    # Summed before the shuffle, so a value that many rows share is a few rows in it.
    groups = rows.groupBy("test", F.transform("given", lambda c: F.get("values", c)).alias("given"), F.get("values", "column").alias("value")).agg(F.sum("n").alias("n"))
    kept = groups.groupBy("test", "given").agg((F.sum("n") - F.max("n")).alias("n")).groupBy("test").agg(F.sum("n").alias("n"))
    found = {r.test: r.n for r in kept.collect()}
    return {test: found.get(k, 0) for k, test in enumerate(tests)}


def sharing(counts: DataFrame, column: int) -> DataFrame:
    """The rows of ``counts`` whose value in a column occurs in other rows too. Only they can break what this value determines."""
    value = F.get("values", F.lit(column))
    often = counts.groupBy(value.alias("_value")).agg(F.count("*").alias("_rows")).where("_rows > 1").select("_value")
    # Hashed, not sorted: one value may be in very many rows.
    return counts.join(often.hint("shuffle_hash"), value.eqNullSafe(F.col("_value")), "left_semi")


def almost_determined(rows: DataFrame, columns: tuple[str, ...] = COLUMNS, ids: tuple[str, ...] = IDS, percent: int = 5) -> DataFrame:
    """Each smallest set of columns that determines another one but for at most ``percent`` of the rows.

    Null is a value like any other, and repeated rows count. A test reads distinct values without the ``ids`` that it doesn't
    name: without any, they are few however many rows there are. A test of a set with the last of the ``ids``, which
    has the most values, reads only rows that share theirs. Without rows the empty set determines every column.
    """
    texts = F.array(*[F.col(c).cast("string") for c in columns])
    every = materialize(rows.select(texts.alias("values")).groupBy("values").agg(F.count("*").alias("n")))
    places = frozenset(columns.index(c) for c in ids)
    finest = columns.index(ids[-1]) if ids else None
    tables: dict[frozenset[int] | None, DataFrame] = {places: every}

    def table(kept: frozenset[int]) -> DataFrame:
        """The distinct values with only some of the ids, and how many rows have them."""
        if kept not in tables:
            left_out = F.array(*[F.lit(k) for k in sorted(places - kept)])
            traits = F.transform("values", lambda v, k: F.when(~F.array_contains(left_out, k), v))
            tables[kept] = materialize(every.groupBy(traits.alias("values")).agg(F.sum("n").alias("n")))
        return tables[kept]

    few = table(frozenset())
    shared = materialize(sharing(every, finest)) if ids else every
    total = few.agg(F.sum("n")).first()[0] or 0

    size = len(columns)
    yes: dict[int, list[frozenset[int]]] = {a: [] for a in range(size)}
    no: dict[int, list[frozenset[int]]] = {a: [] for a in range(size)}
    exceptions: dict[Test, int] = {}
    smallest = True
    while left := {a: sets for a in range(size) if (sets := open_sets(size, a, yes[a], no[a]))}:
        tests = []
        for a, sets in left.items():
            level = [s for s in sets if len(s) == len(sets[0 if smallest else -1])]
            # Other columns hardly determine an id, which the largest set of them shows in one test.
            tests += [(s, a) for s in (a in places and smallest and [s for s in level if s & places] or level)]
        by_table: dict[frozenset[int] | None, list[Test]] = {}
        for s, a in tests:
            by_table.setdefault(None if finest in s else places & {*s, a}, []).append((s, a))
        for kept, some in by_table.items():
            exceptions |= counted_exceptions(shared if kept is None else table(kept), some)
        for s, a in tests:
            (yes if 100 * exceptions[s, a] <= percent * total else no)[a].append(s)
        smallest = not smallest
    out = [(",".join(columns[c] for c in sorted(s)), columns[a], exceptions[s, a]) for a in yes for s in yes[a] if not any(y < s for y in yes[a])]
    return rows.sparkSession.createDataFrame(out, "determinants string, dependent string, exceptions bigint")


def column_dependencies(spark: SparkSession, store: str) -> DataFrame:
    """Which columns of the landed feed almost determine others, to check that its split into tables still fits."""
    return almost_determined(typed_rows(read_feed(spark, store)))
