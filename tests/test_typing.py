"""Landed rows are typed once for all that a load does with them."""

import pytest
from pyspark.sql import DataFrame

from cellmix.plans import removal, replay
from cellmix.streaming import feed_stream


@pytest.mark.parametrize("module, step, job", [
    (removal, "withdrawn_rows", removal.resent_file_replacement),
    (feed_stream, "append_run", replay.results_after_loads),
])
def test_steps_get_stored_typed_rows(spark, data_root, monkeypatch, module, step, job):
    real, read = getattr(module, step), []

    def watched(*args):
        read.append([path for a in args if isinstance(a, DataFrame) for path in a.inputFiles()])
        return real(*args)

    monkeypatch.setattr(module, step, watched)
    job(spark, f"{data_root}/sf0.001")
    assert read and not any("count_feed" in path for paths in read for path in paths)
