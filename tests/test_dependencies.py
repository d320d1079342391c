"""Column dependencies against a brute-force search over all sets, and their laws."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cellmix.plans import dependencies
from cellmix.plans.dependencies import COLUMNS, almost_determined, column_dependencies
from cellmix.sources.feed import read_feed, typed_rows


def brute_force(rows, columns):
    found = {}
    for a, name in enumerate(columns):
        others, smallest = [c for c in range(len(columns)) if c != a], []
        for size in range(len(columns)):
            for given in combinations(others, size):
                if any(set(s) <= set(given) for s in smallest):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[c] for c in given)][row[a]] += 1
                exceptions = len(rows) - sum(max(g.values()) for g in groups.values())
                if 100 * exceptions <= 5 * len(rows):
                    smallest.append(given)
                    found[",".join(columns[c] for c in given), name] = exceptions
    return found


def as_dict(df):
    rows = df.collect()
    out = {(r.determinants, r.dependent): r.exceptions for r in rows}
    assert len(out) == len(rows)
    return out


def test_landed_feed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in typed_rows(read_feed(spark, folder)).select(*COLUMNS).collect()]
    assert as_dict(column_dependencies(spark, folder)) == brute_force(rows, COLUMNS)


@pytest.mark.parametrize("ids", [(), ("a", "d")])
def test_laws(spark, ids):
    # Rows made up for this test: d follows from b and c together but for one row, e is nearly constant, and nulls are values.
    rows = [(str(k % 37), k % 3 or None, str(k % 4), str((k % 3) * (k % 4)) if k else "odd", None if k % 50 else "x") for k in range(150)]
    df, names = spark.createDataFrame(rows, "a string, b bigint, c string, d string, e string"), ("a", "b", "c", "d", "e")
    got = as_dict(almost_determined(df, names, ids))
    assert got == brute_force(rows, names) and got["b,c", "d"] == 1 and got["", "e"] == 3
    assert as_dict(almost_determined(df.union(df), names, ids)) == {k: 2 * n for k, n in got.items()}
    assert as_dict(almost_determined(df.where("false"), names, ids)) == {("", name): 0 for name in names}


def test_sets_with_the_finest_id_read_only_rows_that_share_it(spark, monkeypatch):
    # Rows made up for this test: each has a sample of its own, but for the last two.
    rows = [(f"p{k % 20}", f"s{min(k, 98)}", k % 3) for k in range(100)]
    read, counted = [], dependencies.counted_exceptions

    def noted(counts, tests):
        read.extend((counts.count(), given) for given, _ in tests)
        return counted(counts, tests)

    monkeypatch.setattr(dependencies, "counted_exceptions", noted)
    names = ("subject", "sample", "day")
    assert as_dict(almost_determined(spark.createDataFrame(rows, "subject string, sample string, day int"), names, ("subject", "sample"))) == brute_force(rows, names)
    assert {n for n, given in read if 1 in given} == {2}
