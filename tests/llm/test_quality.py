"""Quality rules against plain Python, and the quality model on texts it has not seen."""

import re

import numpy as np
import pytest
from samples import documents, odd_texts
from pyspark.sql import functions as F

from cellmix.llm import quality_model
from cellmix.llm.quality_rules import RULES, ablations, ledger, passes


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    found: dict = {}
    for window in windows:
        found[window] = found.get(window, 0) + 1
    repeated = {k + j for k, window in enumerate(windows) if found[window] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), sum(a == b for a, b in zip(words, words[1:]))


def test_measures_equal_plain_counts(spark):
    texts = [*odd_texts(), "a b c d e f g h i a b c d e f g h", "x y\nx y\n x y\n\n\nz", "one\n" * 30, "ÉÀ É\n" * 9]
    rows = {r.doc_id: r for r in ledger(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_echoes) == plain_measures(text), text


def test_policies_and_ablations_read_the_bits(spark):
    rows = ledger(documents(spark, [*odd_texts(), "A good sentence with many different words stands here. " + " ".join(map(str, range(30)))]))
    failed = [r.failed for r in rows.collect()]
    assert rows.where(passes("2")).count() == failed.count(0) > 0
    for row in ablations(rows, "2").collect():
        bit = 1 << list(RULES).index(row.rule)
        assert (row.failing, row.dropped_by_it_alone) == (sum(f & bit > 0 for f in failed), failed.count(bit))
    assert ledger(documents(spark, ["x"]).where("false")).collect() == []


def made_texts(count, seed):
    """Sentences of invented words, every other one with a loud or stuttering passage."""
    draw, texts = np.random.default_rng(seed), []
    for k in range(count):
        words = ["".join(draw.choice(list("aeioustrnl"), draw.integers(2, 9))) for _ in range(draw.integers(100, 400))]
        if k % 2 == 0:
            at = int(draw.integers(0, 60))
            words[at : at + 60] = [w.upper() + "!!" for w in words[at : at + 60]] if k % 4 else [words[at]] * 60
        texts.append(" ".join(words))
    return texts


def test_model_finds_bad_passages_in_unseen_texts(spark):
    texts = made_texts(400, 1)
    rows = documents(spark, texts)
    labels = rows.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = {r.doc_id: r.score for r in quality_model.score(rows, quality_model.train(rows, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == k % 2 for k in range(300, 400)]) >= 0.95


@pytest.mark.parametrize("limit", [{}, {"most_passages": 4000}])
def test_model_learns_from_every_passage_of_long_texts(spark, limit):
    draw, size = np.random.default_rng(2), quality_model.PASSAGE_WORDS
    known = np.array(["".join(draw.choice(list("aeioustrnl"), draw.integers(2, 9))) for _ in range(500)])
    texts = []
    for k in range(120):
        words = draw.choice(known, 55 * size).tolist()
        if k % 2 == 0:
            words[7 * size : 8 * size] = [w.upper() + "!!" for w in words[7 * size : 8 * size]]
        texts.append(" ".join(words))
    rows = documents(spark, texts)
    model = quality_model.train(rows, rows.select("doc_id", (F.col("doc_id") % 2).alias("quality")), **limit)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in quality_model.score(rows, model).collect()]) >= 0.95


def test_scores_of_odd_texts_and_of_missing_labels(spark):
    rows = documents(spark, odd_texts())
    labels = rows.select("doc_id", F.lit(1).alias("quality"))
    scores = [r.score for r in quality_model.score(rows, quality_model.train(rows, labels)).collect()]
    assert len(scores) == rows.count() and set(scores) == {0.5}
    fitted = quality_model.train(rows, rows.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert all(0 <= r.score <= 1 for r in quality_model.score(rows, fitted).collect())
