"""Every job of the library by name, for command-line and scheduler use."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellmix.plans import (
    adjusted, baseline, comparison, composition, drift, exports, history, incremental, loading, models, quality, release, removal, replay,
    statistics, summaries,
)
from cellmix.streaming import feed_stream

_MODULES = (composition, comparison, baseline, loading, quality, summaries, statistics, exports, history,
            drift, release, incremental, removal, replay, adjusted, models, feed_stream)


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the job modules callable as ``(spark, store)``, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "store"] and rest_optional:
                jobs[name] = fn
    return jobs
