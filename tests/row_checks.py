"""Rows of reference SQL in DuckDB, and comparison of rows whatever their order."""

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import functions as F

from cellmix.functions.labels import recode_strict
from cellmix.operators.cohort import join_subjects, select_cohort
from cellmix.operators.composition import with_total
from cellmix.plans.baseline import baseline_cohort
from cellmix.presets import COMPARISON_COHORT, COMPARISON_RESPONSES, RESPONSE_LABELS
from cellmix.sources.store import read_table

TABLES = ("count_feed", "projects", "patients", "treatments", "populations")


def cohort_views(spark, folder: str, out: str) -> dict[str, str]:
    """Paths of the cohorts as the library selects them, which the SQL texts take as views; tests/test_cohorts.py checks the selection."""
    tables = (read_table(spark, folder, name) for name in ("treatments", "patients"))
    samples = select_cohort(join_subjects(*tables), COMPARISON_COHORT, COMPARISON_RESPONSES)
    labelled = with_total(samples).withColumn("response", recode_strict(F.col("response"), RESPONSE_LABELS))
    views = {"comparison_cohort": labelled, "baseline_cohort": baseline_cohort(spark, folder)}
    for name, rows in views.items():
        rows.write.parquet(f"{out}/{name}")
    return {name: f"{out}/{name}/*.parquet" for name in views}


def duck_rows(folder: str, sql: str, views: dict[str, str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def same_value(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], tol=1e-9):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(x, y, tol) for x, y in zip(g, w)), f"{g} != {w}"
