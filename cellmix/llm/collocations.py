"""Phrases whose words occur together more often than apart, mined as relations of occurrences.

The words of all texts are stored once as a relation in the order of pieces and positions. An occurrence of a longer phrase
is joined from two shorter ones, one position apart in the same piece. Groups of equal phrases are counted, and only
occurrences of frequent groups take part in the next length. The relation keeps its order and no piece is divided, so these
joins are merges within a task; only counts, summed per task before, are exchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.llm.text import Words, mixed, text_parts, windows
from cellmix.session import materialize

#: All marks that end a piece become line breaks.
_ENDS = np.arange(256, dtype=np.uint8)
_ENDS[list(b".,;:!?\x0b\x0c\r")] = ord("\n")


def relation(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as their words, a key for each place, the word at each place, each word's text, and each text's shard.

    A key stands for a word in its language. Places count words and, with key 0 and word -1, the ends of pieces. A shard is
    one of 1024 and depends on the text alone.
    """
    seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.to_pylist()], np.uint64)
    for first, end, data, offsets in text_parts(texts, 1 << 20):
        words = Words.of(_ENDS[data], offsets, lower=True)
        text = first + np.repeat(np.arange(end - first), np.diff(words.bounds))
        piece = np.append(0, np.cumsum(words.data == ord("\n")))[words.starts] + text
        place = np.arange(len(text)) + np.append(0, np.cumsum(np.diff(piece) > 0))[: len(text)]
        word = np.full(int(place[-1]) + 2 if len(place) else 0, -1)
        word[place] = np.arange(len(place))
        keys, own = np.zeros(len(word), np.uint64), np.maximum(mixed(words.hashes() ^ seeds[text]), np.uint64(1))
        keys[place] = own
        sums = np.append(np.uint64(0), np.cumsum(own, dtype=np.uint64))[words.bounds]
        yield words, keys, word, text, (mixed(np.diff(sums)) >> np.uint64(54)).astype(np.int64)


class Frequent:
    """A set of 64-bit keys, shipped to all tasks as a bitmap of bounded size. It seems to hold a few other keys too."""

    def __init__(self, keys: DataFrame, most_bits: int = 1 << 30):
        width = min(max(15, (64 * keys.count()).bit_length()), most_bits.bit_length() - 1)
        at = F.shiftrightunsigned("key", 64 - width) + 1
        found = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        bits = np.zeros((1 << width) // 8, np.uint8)
        for row in found.toLocalIterator():
            bits[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
        self.shift, self.bits = np.uint64(64 - width), keys.sparkSession.sparkContext.broadcast(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = (keys >> self.shift).astype(np.int64)
        return self.bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def occurrences(keys: np.ndarray, length: int, shorter: Frequent | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of the runs of `length` words in one piece whose two shorter runs are frequent."""
    runs = windows(keys, length)
    ends = np.append(0, np.cumsum(keys == 0))
    joined = ends[length:] == ends[: len(ends) - length]
    if shorter:
        frequent = shorter.has(windows(keys, length - 1))
        joined &= frequent[: len(runs)] & frequent[1 : len(runs) + 1]
    return np.flatnonzero(joined), runs[joined]


def stored(texts: DataFrame) -> DataFrame:
    """The relation of word occurrences, with a row for each text: its `keys`, `shard`, `lang` and how many `words` it has."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for words, keys, word, _, shard in relation(batch.column(0), batch.column(1)):
                bounds = np.append(np.flatnonzero(word >= 0), len(word))[words.bounds]
                own = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([own, pa.array(shard), batch.column(1).slice(first, len(own)), pa.array(np.diff(words.bounds))], ["keys", "shard", "lang", "words"])
                first += len(own)

    return materialize(texts.mapInArrow(rows, "keys array<bigint>, shard bigint, lang string, words bigint"))


def counted(words: DataFrame, length: int, shorter: Frequent | None, least: int, most: int = 500_000) -> DataFrame:
    """`key` and `n` of the runs of `length` words that occur `least` times or more, and a `shard` of texts that holds one.

    Tasks sum about `most` runs at once.
    """

    def counts(runs: list[np.ndarray], shards: list[np.ndarray]) -> pa.RecordBatch:
        found, first, times = np.unique(np.concatenate(runs), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times), pa.array(np.concatenate(shards)[first])], ["key", "n", "shard"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[np.ndarray] = []
        shards: list[np.ndarray] = []
        for batch in batches:
            bounds = batch.column(0).offsets.to_numpy()
            keys = batch.column(0).values.to_numpy().view(np.uint64)
            shard = np.repeat(batch.column(1).to_numpy().astype(np.int16), np.diff(bounds))
            cuts = np.unique(np.append(bounds[np.searchsorted(bounds, np.arange(bounds[0], bounds[-1], most))], bounds[-1]))
            for first, end in zip(cuts[:-1], cuts[1:]):
                place, found = occurrences(keys[first:end], length, shorter)
                runs.append(found)
                shards.append(shard[first - bounds[0] : end - bounds[0]][place])
                if sum(map(len, runs)) > most:
                    yield counts(runs, shards)
                    runs, shards = [], []
        if runs:
            yield counts(runs, shards)

    found = words.select("keys", "shard").mapInArrow(grouped, "key bigint, n bigint, shard smallint")
    return materialize(found.groupBy("key").agg(F.sum("n").alias("n"), F.min("shard").cast("bigint").alias("shard")).where(F.col("n") >= least))


def spelled(texts: DataFrame, frequent: list[DataFrame]) -> DataFrame:
    """`key`, `lang` and `phrase` of all runs in `frequent`, which lists those of 1, 2, ... words.

    A run is spelled only by tasks that meet it in its own shard of texts, so most are spelled once.
    """
    placed = [Frequent(runs.select(F.col("key").bitwiseXOR(F.shiftleft("shard", 54)).alias("key"))) for runs in frequent]

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, first_row = batch.column(1), 0
            for words, keys, word, text, shard in relation(batch.column(0), langs):
                raw = words.data.tobytes()
                own = np.zeros(len(keys), np.uint64)
                own[word >= 0] = shard[text - first_row].astype(np.uint64) << np.uint64(54)
                for length, known in enumerate(placed, 1):
                    place, found = occurrences(keys, length, None)
                    alive = known.has(found ^ own[place])
                    found, at = np.unique(found[alive], return_index=True)
                    first = word[place[alive][at]]
                    spans = zip(words.starts[first].tolist(), words.ends[first + length - 1].tolist())
                    spelling = pa.array([b" ".join(raw[a:b].split()) for a, b in spans], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), langs.take(pa.array(text[first])), spelling], ["key", "lang", "phrase"])
                first_row += len(shard)

    return texts.mapInArrow(phrases, "key bigint, lang string, phrase string").dropDuplicates(["key"])


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """`lang`, `phrase`, `words` and `f` of all phrases of up to `longest` words, and `n` words of each `lang`."""
    words = stored(texts)
    groups: list[DataFrame] = []
    for length in range(1, longest + 1):
        groups.append(counted(words, length, Frequent(groups[-1].select("key")) if groups else None, least))
    counts = groups[0].withColumn("words", F.lit(1))
    for length, group in enumerate(groups[1:], 2):
        counts = counts.unionByName(group.withColumn("words", F.lit(length)))
    found = materialize(counts.join(spelled(texts, groups), "key").select("lang", "phrase", "words", F.col("n").alias("f")))
    return found, words.groupBy("lang").agg(F.sum("words").alias("n"))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `longest` words of each language whose parts occur least without each other.

    Texts are split into pieces at `. , ; : ! ?` and line breaks and these into words at spaces and tabs, with A-Z in small
    letters. All counts are per `lang`, null being `und`; a null text is empty. A phrase occurs `a` times, at least
    `least`. Its score is 2,000,000 a / (l + r), rounded down, for the cut into a first part that occurs `l` and a rest that occurs
    `r` times which gives the lowest; of equal cuts the first. Phrases within a longer one that occurs `covered` percent as often or
    more are left out. Equal scores are ordered by `a`, then by the phrase's bytes. `n` is the number of words of the language.
    Rows may repeat; other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    phrases, sizes = frequent_phrases(texts, longest, least)
    candidates = phrases.where("words > 1").withColumnRenamed("f", "a").withColumn("list", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("list", start, length), " ")
    known = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    cuts = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), k -> array_join(slice(list, k, s), ' '))))"))
    longer = candidates.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("whole"))
    apart = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"whole is null or 100 * cast(whole as decimal(19, 0)) < {covered} * cast(a as decimal(19, 0))"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = apart.select("lang", "phrase", "a", "lowest.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
