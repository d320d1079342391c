"""Per-sample composition: totals and population percentages in long or wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmix.functions.composition import percent_of_total, row_total
from cellmix.presets import POPULATIONS


def with_total(df: DataFrame, measures: tuple[str, ...] = POPULATIONS, name: str = "total_count") -> DataFrame:
    return df.withColumn(name, row_total(measures))


def with_percentages(
    df: DataFrame,
    measures: tuple[str, ...] = POPULATIONS,
    prefix: str = "pct_",
    total: str = "total_count",
) -> DataFrame:
    """Add ``<prefix><measure>`` percentage columns (and the total if it is missing)."""
    if total not in df.columns:
        df = with_total(df, measures, total)
    return df.withColumns({f"{prefix}{m}": percent_of_total(F.col(m), F.col(total)) for m in measures})


def long_counts(
    df: DataFrame,
    ids: list[str],
    measures: tuple[str, ...] = POPULATIONS,
    name: str = "population",
    value: str = "count",
) -> DataFrame:
    """One row per input row and measure: ``ids``, the measure's name and its value.

    A single scan feeding an expand step; null measures are kept.
    """
    return df.unpivot(ids, list(measures), name, value)


def long_percentages(
    df: DataFrame,
    ids: list[str],
    measures: tuple[str, ...] = POPULATIONS,
    total: str = "total_count",
) -> DataFrame:
    """Long form with ``total_count``, ``population``, ``count`` and ``percentage`` columns."""
    with_tot = with_total(df, measures, total) if total not in df.columns else df
    keep = list(dict.fromkeys([*ids, total]))
    long = long_counts(with_tot, keep, measures)
    return long.withColumn("percentage", percent_of_total(F.col("count"), F.col(total)))


def long_percentages_only(
    df: DataFrame, ids: list[str], measures: tuple[str, ...] = POPULATIONS, prefix: str = "pct_"
) -> DataFrame:
    """Long form of precomputed ``pct_`` columns: ``ids``, ``population``, ``percentage``."""
    renamed = df.select(*ids, *[F.col(f"{prefix}{m}").alias(m) for m in measures])
    return renamed.unpivot(ids, list(measures), "population", "percentage")
