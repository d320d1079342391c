"""The signature join against all pairs in plain Python."""

import random

import numpy as np
import pytest
from samples import documents, odd_texts
from test_jaccard_join import one_family, one_template, plain_families, varied

from cellmix.llm.minhash_join import least_collisions, near_copies, retained


def kept(families):
    return [(*family, family[0] == family[2]) for family in families]


@pytest.mark.parametrize(("shingle", "percent", "most"), [(5, 85, 20000), (5, 80, 20000), (5, 85, 6)])
def test_families_equal_all_pairs(spark, shingle, percent, most):
    texts = [*varied(90, shingle + percent), *odd_texts(60), *["Aa bB"] * 5]
    got = near_copies(documents(spark, texts), shingle, percent, most=most)
    assert sorted(map(tuple, got.collect())) == kept(plain_families(texts, shingle, percent))


@pytest.mark.parametrize(("made", "most"), [(one_family, 20000), (one_family, 150), (one_template, 150)])
def test_large_groups(spark, made, most):
    texts = list(made(random.Random(5), 600))
    got = near_copies(documents(spark, texts), 4, 85, most=most)
    assert sorted(map(tuple, got.collect())) == kept(plain_families(texts, 4, 85))


def test_retained_pairs_connect_what_collisions_connect():
    pick = np.random.default_rng(2)
    rows = pick.integers(0, 3, (150, 24))
    found = list(retained(rows, 14))
    agree = (rows[:, None] == rows).sum(2)
    assert found and all(agree[a, b] >= 14 for a, b in found)
    group = list(range(150))
    for pairs in (found, np.argwhere(agree >= 14).tolist()):
        before, group = group, list(range(150))
        for a, b in pairs:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert group == before


def test_threshold_rises_with_the_chance_to_miss():
    assert 0 < least_collisions(48, 85, 1e-9) < least_collisions(48, 85, 1e-4) < 41


def test_repeated_and_null_ids_and_no_rows(spark):
    a, b = " ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(60))
    rows = [(5, a), (5, b), (3, b + " more"), (None, a + " more"), (None, "alone"), (9, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, 56, 5, True), (5, 56, 3, False), (3, 57, 3, True), (None, 57, 5, False), (None, 1, None, True), (9, 0, 9, True)], key=str)
    assert near_copies(documents(spark, ["x"]).where("false")).collect() == []
