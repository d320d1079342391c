"""Finding when a site's lab began to measure differently, from the reference donor that every run measures."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmix.operators.composition import with_percentages
from cellmix.presets import POPULATIONS, REFERENCE_DONOR

SEGMENTS = "site string, population string, segment int, first_run string, n_runs bigint, level double"


def segment_starts(levels: np.ndarray, weight: float = 3.0) -> list[int]:
    """Where the segments begin that fit a series best: least squared deviations from their means, plus a price for each.

    The price is ``weight * ln(n) * v``, with v half the mean squared difference of neighbours, which a change of level
    hardly raises. Of equally good cuts the one with fewer segments is taken. Every cut is considered, but starts that
    can no longer be best are dropped on the way, so that a long series with changes takes little more than linear time.
    """
    n = len(levels)
    steps = np.diff(levels)
    price = weight * np.log(n) * float(np.mean(steps**2)) / 2 if n > 1 else 0.0
    if price == 0:
        return [0]
    centred = levels - levels.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    near = 1e-12 * max(squares[-1], price)
    best, count, came_from = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    starts = np.array([0])
    for end in range(1, n + 1):
        costs = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        equal = starts[costs <= costs.min() + near]
        start = equal[np.argmin(count[equal])]
        best[end], count[end], came_from[end] = costs.min() + price, count[start] + 1, start
        starts = np.append(starts[costs <= best[end] + near], end)
    cuts = [int(came_from[n])]
    while cuts[-1]:
        cuts.append(int(came_from[cuts[-1]]))
    return cuts[::-1]


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["at", "src_file"], ignore_index=True)
    starts = segment_starts(series["level"].to_numpy())
    parts = np.split(series["level"].to_numpy(), starts[1:])
    return pd.DataFrame({"site": series["site"][0], "population": series["population"][0], "segment": range(1, len(starts) + 1),
                         "first_run": series["src_file"][starts].to_numpy(), "n_runs": [len(p) for p in parts], "level": [p.mean() for p in parts]})


def lab_changes(good: DataFrame) -> DataFrame:
    """Stretches of runs in which a site's lab read the reference donor alike, from typed landed rows that are fit to load.

    A run is one landed file, its level of a population the donor's mean percentage there, and a site the folder of its files.
    Runs follow each other by arrival. One task holds one site's levels of one population, a number for each file that the site ever sent.
    """
    rows = with_percentages(good).withColumn("donor", F.col("subject") == REFERENCE_DONOR)
    runs = rows.groupBy("src_file").agg(F.min("received_at").alias("at"), *[F.avg(F.when(F.col("donor"), F.col(f"pct_{p}"))).alias(p) for p in POPULATIONS])
    levels = runs.select(F.regexp_extract("src_file", r"^(?s)(.*)/", 1).alias("site"), "src_file", "at", *POPULATIONS).unpivot(
        ["site", "src_file", "at"], list(POPULATIONS), "population", "level").where("level IS NOT NULL")
    return levels.groupBy("site", "population").applyInPandas(_segments, SEGMENTS)
