"""Quality rules over documents, kept as a ledger: measurements and one failure bit per rule, evaluated once.

A policy is a set of rules under a version name. Applying one, or counting what each of its rules costs, reads the
ledger's bits alone and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.llm.text import _BASE, _INVERSE, _SPACE, Words, _powers, mixed, text_parts, windows

#: Measurements of a text. Counts are of code points, words are runs without ASCII white space. A marked word ends in a
#: symbol or exclamation; an echo is a word equal to the one before it.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marked_words", "n_echoes")

#: Rules in bit order: a rule's bit is set where it fails. New rules go to the end, so that older ledgers stay valid.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "mostly_capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "mostly_marks": lambda m: 2 * m["n_marked_words"] > m["n_words"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "echoes": lambda m: 5 * m["n_echoes"] > m["n_words"],
}

#: Rule sets by version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(RULES),
}

_SYMBOL, _MARK, _CAPITAL = (np.zeros(256, bool) for _ in range(3))
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK[list(b"!?*#$%&|<>=~^@+_{}[]\\/")] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_WEIGHT = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measured(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of several texts, given as bytes and where each begins."""
    words, texts = Words.of(data, offsets), len(offsets) - 1
    of_word = np.repeat(np.arange(texts), np.diff(words.bounds))

    def counted(where: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(where, dtype=np.int64))[offsets])

    point = (data & 0xC0) != 0x80
    out = {"n_words": np.diff(words.bounds), "word_chars": counted(point & ~_SPACE[data]), "n_symbols": counted(_SYMBOL[data]), "n_capitals": counted(_CAPITAL[data] | (data == 0xC3) & np.append(data[1:] - np.uint8(0x80) < 0x1F, False)[: len(data)])}
    out["n_marked_words"] = np.bincount(of_word, _MARK[data[words.ends - 1]] if len(of_word) else None, texts).astype(np.int64)

    breaks = np.flatnonzero(data == 0x0A) + 1
    begins = np.union1d(breaks[breaks < len(data)], offsets[:-1][np.diff(offsets) > 0])
    filled = np.diff(np.append(np.searchsorted(words.starts, begins), len(words.starts))) > 0
    of_line = np.searchsorted(offsets, begins, "right") - 1
    if len(begins):
        sums = np.add.reduceat(np.where(data == 0x0A, np.uint64(0), _WEIGHT[data]) * _powers(_BASE, len(data)), begins)
        lines = mixed(mixed(sums * _powers(_INVERSE, len(data))[begins]) + of_line.astype(np.uint64))
        _, firsts = np.unique(lines[filled], return_index=True)
        out["n_lines"] = np.bincount(of_line[filled], minlength=texts)
        out["n_dup_lines"] = out["n_lines"] - np.bincount(of_line[filled][firsts], minlength=texts)
    else:
        out["n_lines"] = out["n_dup_lines"] = np.zeros(texts, np.int64)

    hashes = words.hashes()
    echo = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    out["n_echoes"] = np.bincount(of_word[1:], echo, texts).astype(np.int64)
    runs = windows(hashes, 8)
    inside = np.flatnonzero(np.arange(len(runs)) + 8 <= words.bounds[1:][of_word[: len(runs)]])
    keys = mixed(runs[inside] + of_word[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = inside[order[np.append(same, False) | np.append(False, same)]] if len(keys) else inside
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + 8, -1)
    out["n_repeat_words"] = np.bincount(of_word, np.cumsum(edges)[:-1] > 0, texts).astype(np.int64)
    return out


def ledger(documents: DataFrame) -> DataFrame:
    """Measure every whole text once: `doc_id`, the measurements, and `failed` with a bit for each rule that fails.

    Null text counts as empty. Repeated rows have a row each; null ids stay; other columns are ignored.
    """
    schema = "doc_id bigint, " + ", ".join(f"{name} bigint" for name in MEASURES) + ", failed bigint"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_parts(batch.column(1)):
                found = measured(data, offsets)
                failed = sum(rule(found).astype(np.int64) << bit for bit, rule in enumerate(RULES.values()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *(pa.array(found[name], pa.int64()) for name in MEASURES), pa.array(failed)], ["doc_id", *MEASURES, "failed"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(rows, schema)


def passes(policy: str) -> F.Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule drops, from the bits alone."""
    rules = POLICIES[policy]
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(rules))).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).cast("bigint").alias("bit")) for r in rules))).alias("r")
    return patterns.select("bits", "n", each).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("dropped_by_it_alone"),
    )


def document_quality(spark: SparkSession, sf_dir: str, policy: str = "2") -> DataFrame:
    """Measurements, failure bits and verdict of each document."""
    rows = ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select("doc_id", *MEASURES, (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"), "failed")
