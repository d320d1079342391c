"""Change points against all possible cuts of short series, and over landed rows."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmix.plans.change_points import lab_changes, segment_starts
from cellmix.plans.drift import donor_normalised_composition
from cellmix.presets import POPULATIONS, REFERENCE_DONOR
from cellmix.sources.feed import is_good, read_feed, typed_rows


def cost(levels, starts):
    price = 3 * np.log(len(levels)) * np.mean(np.diff(levels) ** 2) / 2
    return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(levels, starts[1:]))


def test_best_of_all_cuts():
    draw = np.random.default_rng(5)
    for n in [*range(2, 11)] * 6:
        levels = draw.normal(20, 1, n) + 9 * (np.arange(n) >= draw.integers(1, n)) + 9 * (np.arange(n) >= draw.integers(1, n))
        every = [[0, *cuts] for k in range(n) for cuts in combinations(range(1, n), k)]
        best = min(every, key=lambda starts: (round(cost(levels, starts), 9), len(starts)))
        assert segment_starts(levels) == best


def test_plain_and_long_series():
    assert segment_starts(np.array([3.0])) == segment_starts(np.array([3.0, 4.0])) == segment_starts(np.full(9, 0.1)) == [0]
    steps = np.repeat([10.0, 12.0, 11.0, 10.0], 5000) + np.random.default_rng(1).normal(0, 0.1, 20000)
    assert segment_starts(steps) == [0, 5000, 10000, 15000]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_runs(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    good = typed_rows(read_feed(spark, folder)).where(is_good())
    got = lab_changes(good).toPandas()
    # The runs' levels, from the job that corrects for them.
    donor = good.where(F.col("subject") == REFERENCE_DONOR).select("src_file", "src_line").distinct()
    levels = donor_normalised_composition(spark, folder).join(donor, ["src_file", "src_line"]).groupBy("src_file", "population").agg(F.avg("percentage").alias("level"))
    first = good.groupBy("src_file").agg(F.min("received_at").alias("at"))
    runs = levels.where("level IS NOT NULL").join(first, "src_file").toPandas().sort_values(["at", "src_file"])
    runs["site"] = runs.src_file.str.rpartition("/")[0]
    assert len(got) and got.groupby(["site", "population"]).ngroups == runs.groupby(["site", "population"]).ngroups
    for (site, population), series in runs.groupby(["site", "population"]):
        starts = segment_starts(series.level.to_numpy())
        own = got[(got.site == site) & (got.population == population)].sort_values("segment")
        assert list(own.segment) == list(range(1, len(starts) + 1)) and list(own.first_run) == list(series.src_file.iloc[starts])
        assert own.n_runs.sum() == len(series) and own.level @ own.n_runs == pytest.approx(series.level.sum())
    assert got.groupby(["site", "population"]).n_runs.sum().groupby("site").nunique().eq(1).all() and set(got.population) == set(POPULATIONS)
