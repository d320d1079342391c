"""Small documents with odd cases, made up for the tests."""

import itertools
import random

from pyspark.sql import DataFrame, SparkSession

PARTS = ["the", "a", " ", " ", "  ", "\n", "\t", " ", "é", "Straße", "1", "23", "'s", "!?", "&&", "中文", "<|endoftext|>", "\0", " ", "Σ", "İ", "\x1c", "word", "Word", "."]


def odd_texts(count: int = 200, seed: int = 5) -> list[str | None]:
    """Null, empty and blank texts, one very long text, and random runs of words, spaces and marks."""
    pick = random.Random(seed)
    return [None, "", " ", "\n\n", "word", "word " * 9000, *("".join(pick.choices(PARTS, k=pick.randint(1, 60))) for _ in range(count))]


def documents(spark: SparkSession, texts: list[str | None], partitions: int = 3) -> DataFrame:
    """A table of the texts with rising ids from 0, in shuffled order over several partitions, with further columns."""
    rows = [(k, text, "en", f"s{k % 3}", 7, k) for k, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, part int").repartition(partitions)
