"""Recoding and display formatting of result columns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _chain(col: Column, mapping: dict[str, str]):
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == F.lit(code), F.lit(label)) if expr is None else expr.when(
            col == F.lit(code), F.lit(label)
        )
    return expr


def recode_strict(col: Column, mapping: dict[str, str]) -> Column:
    """Map codes to labels; a value outside the mapping becomes null."""
    return _chain(col, mapping)


def recode_passthrough(col: Column, mapping: dict[str, str]) -> Column:
    """Map codes to labels; a value outside the mapping is kept as it is."""
    return _chain(col, mapping).otherwise(col)


def _fixed(values: pd.Series, signed: bool) -> pd.Series:
    spec = "{:+.2f}" if signed else "{:.2f}"

    def one(v):
        if v is None or pd.isna(v):
            return None
        if v == 0:
            v = 0.0
        return spec.format(v)

    return values.map(one).astype(object)


@pandas_udf(StringType())
def fixed2(values: pd.Series) -> pd.Series:
    """Text with exactly two decimals, rounding the exact binary value half to even."""
    return _fixed(values, signed=False)


@pandas_udf(StringType())
def signed_fixed2(values: pd.Series) -> pd.Series:
    """Like :func:`fixed2` with a leading sign; zero prints as ``+0.00``."""
    return _fixed(values, signed=True)


@pandas_udf(StringType())
def shortest_double_text(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double; ``None`` for null."""
    return values.map(lambda v: "None" if v is None or pd.isna(v) else repr(float(v))).astype(object)
