"""The release of samples without ids."""

import pytest
from pyspark.sql import functions as F

from cellmix.plans.release import RELEASED_SAMPLES_SQL, TRAITS, deidentified_release

from row_checks import assert_same_rows, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_released_samples(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    released = deidentified_release(spark, folder)
    assert_same_rows([tuple(r) for r in released.drop("release_id").collect()], duck_rows(folder, RELEASED_SAMPLES_SQL))
    held = released.groupBy(*TRAITS).agg(F.count_distinct("release_id")).collect()
    assert all(row[-1] >= 5 for row in held)


def test_ids_depend_on_the_secret(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ids = [{r.release_id for r in deidentified_release(spark, folder, secret=s).select("release_id").distinct().collect()} for s in ("a", "b", "a")]
    assert ids[0] == ids[2] and not ids[0] & ids[1]


def test_row_order_says_nothing_about_stored_rows(spark, data_root, tmp_path):
    folder, other = f"{data_root}/sf0.001", str(tmp_path)
    for name in ("patients", "projects", "treatments"):
        spark.read.parquet(f"{folder}/{name}.parquet").orderBy(F.rand(3)).write.parquet(f"{other}/{name}.parquet")
    first, second = ([tuple(r) for r in deidentified_release(spark, store, secret="s").collect()] for store in (folder, other))
    assert first == second and [r[0] for r in first] == sorted(r[0] for r in first)
