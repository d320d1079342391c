"""The similarity join against all pairs in plain Python."""

import random
import re

import pytest
from samples import documents, odd_texts

from cellmix.llm.graph import components, possibly_among
from cellmix.llm.jaccard_join import divided, joined_region, near_copies, shingled


def plain_families(texts, shingle, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set())
    family = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and family[a] != family[b]:
                low, high = sorted((family[a], family[b]))
                family = [low if f == high else f for f in family]
    return [(k, len(s), family[k]) for k, s in enumerate(sets)]


def varied(count, seed):
    """Families of texts with a few words changed, shared passages, and exact copies."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 6)))
    passage, texts = [word() for _ in range(40)], []
    for _ in range(count):
        base = [word() for _ in range(pick.randint(3, 150))] + passage * pick.randint(0, 1)
        for _ in range(pick.choice((1, 1, 2, 12))):
            copy = list(base)
            for _ in range(pick.randint(0, 1 + len(copy) // 40)):
                copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + texts[:20]


@pytest.mark.parametrize(("shingle", "percent", "most"), [(4, 85, 20000), (5, 80, 20000), (4, 85, 4)])
def test_families_equal_all_pairs(spark, shingle, percent, most):
    texts = [*varied(90, shingle), *odd_texts(60), *["Aa bB"] * 5]
    got = near_copies(documents(spark, texts), shingle, percent, most)
    assert sorted(map(tuple, got.collect())) == plain_families(texts, shingle, percent)


def test_large_family_in_one_region(spark):
    pick = random.Random(3)
    base = [str(k) for k in range(120)]
    texts = [" ".join([*base[: (at := pick.randrange(120))], "new", str(k), *base[at:]]) for k in range(700)]
    texts += [" ".join(f"{k}-{j}" for j in range(60)) for k in range(100)]
    got = near_copies(documents(spark, texts), 4, 85)
    assert sorted(map(tuple, got.collect())) == plain_families(texts, 4, 85)


def one_family(pick, count):
    """Texts that differ from one text in a place or two, or in more, so that only others lie between."""
    base = [str(k) for k in range(120)]
    for k in range(count):
        text = list(base)
        for _ in range(pick.choice((1, 1, 2, 4))):
            text[pick.randrange(120)] = f"new{k}"
        yield " ".join(text)


def one_template(pick, count):
    """Texts that share half of their words and are otherwise unlike, but for some pairs."""
    for k in range(count):
        yield " ".join([*map(str, range(60)), *(f"{k - k % 7 // 6}-{j}" for j in range(60)), str(k)])


@pytest.mark.parametrize("made", [one_family, one_template])
@pytest.mark.parametrize("limits", [(150, 64 << 20), (20000, 150 * 960)])
def test_region_that_does_not_divide_is_joined_in_bounded_parts(spark, made, limits):
    texts = list(made(random.Random(5), 600))
    rows = documents(spark, texts).selectExpr("0L region", "doc_id", "text")
    sets = shingled(rows, 4, lambda region, i, found: (region, i, found.tobytes()), "region bigint, id bigint, members binary")
    parts, known = divided(sets, limits[0], 85, limits[1])
    assert parts.groupBy("region").count().agg({"count": "max"}).first()[0] <= 150
    links = parts.groupBy("region").applyInArrow(joined_region(85), "a bigint, b bigint").union(known)
    found = {r.node: r.component for r in components(links).collect()}
    assert [found.get(k, k) for k in range(len(texts))] == [family for _, _, family in plain_families(texts, 4, 85)]


def test_filter_by_bitmaps_keeps_members_and_few_others(spark):
    rows = spark.range(-50_000, 50_000).selectExpr("id doc_id", "'x' text")
    kept = possibly_among(rows, "doc_id", spark.range(-3000, 9000, 3))
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= set(range(-3000, 9000, 3)) and len(ids) < 4100 and kept.columns == rows.columns
    assert possibly_among(rows, "doc_id", spark.range(0)).count() == 0


def test_no_documents(spark):
    assert near_copies(documents(spark, ["x"]).where("false")).collect() == []
    assert [tuple(r) for r in near_copies(spark.createDataFrame([(None, "a b"), (3, "a b")], "doc_id bigint, text string")).orderBy("doc_id").collect()] == [(None, 1, 3), (3, 1, 3)]
