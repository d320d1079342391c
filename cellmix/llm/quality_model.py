"""A quality score for whole documents, learned from labels of documents by attention over their passages.

A text is cut into passages of equal size. A small network encodes each passage from its make-up, gated attention
weighs the passages, and the weighted mean gives the document's score, so a label of the whole document is enough to
learn which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.llm.text import Words, text_parts
from cellmix.session import materialize

PASSAGE_WORDS = 96

#: Groups of bytes whose shares describe a passage: capitals, small letters, digits, parts of longer characters, and each mark.
_MARKS = b"!?.,;:'\"-_()[]{}<>/\\|#*$%&@+=~^`"
_GROUP = np.zeros(256, np.int64)
_GROUP[ord("A") : ord("Z") + 1], _GROUP[ord("a") : ord("z") + 1], _GROUP[ord("0") : ord("9") + 1], _GROUP[128:] = 1, 2, 3, 4
_GROUP[0x0A] = 5
_GROUP[list(_MARKS)] = np.arange(6, 6 + len(_MARKS))
_GROUPS = 6 + len(_MARKS)
FEATURES = _GROUPS + 5


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and each text's range of passages. A text without words has one passage."""
    words = Words.of(data, offsets)
    count = np.maximum(1, -(-np.diff(words.bounds) // PASSAGE_WORDS))
    bounds = np.append(0, np.cumsum(count))
    nth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], count)
    first = np.repeat(words.bounds[:-1], count) + nth * PASSAGE_WORDS
    begins = np.where(nth == 0, np.repeat(offsets[:-1], count), np.append(words.starts, len(data))[first])
    sizes = np.diff(np.append(begins, len(data)))
    shares = np.bincount(np.repeat(np.arange(len(begins)), sizes) * _GROUPS + _GROUP[data], minlength=len(begins) * _GROUPS).reshape(-1, _GROUPS) / np.maximum(sizes, 1)[:, None]
    sizes = np.diff(np.append(first, len(words.starts)))
    hashes, of_word = words.hashes(), np.repeat(np.arange(len(first)), sizes)
    order = np.lexsort((hashes, of_word))
    again = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (of_word[order][1:] == of_word[order][:-1]))[: len(order)]
    echo = np.append(False, (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1]))[: len(order)]
    each = np.maximum(sizes, 1)
    length = np.bincount(of_word, words.ends - words.starts, len(first)) / each
    return np.column_stack([np.sqrt(shares), np.bincount(of_word[order], again, len(first)) / each, np.bincount(of_word, echo, len(first)) / each, length / 10, np.log1p(sizes) / 5, np.log1p(np.repeat(np.diff(words.bounds), count)) / 10]).astype(np.float32), bounds


class PassageAttention:
    """Encoder, gated attention and output weights; plain arrays, so that it travels to the tasks as it is."""

    def __init__(self, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.weights = [draw(0, 0.3, (FEATURES, hidden)), np.zeros(hidden), draw(0, 0.3, (hidden, hidden)), draw(0, 0.3, (hidden, hidden)), draw(0, 0.3, hidden), draw(0, 0.3, hidden), np.zeros(1)]
        self.shift, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, rows: np.ndarray, bounds: np.ndarray) -> tuple:
        encode, bias, value, gate, attend, out, base = self.weights
        x = np.clip((rows - self.shift) / self.scale, -6, 6)
        h = np.tanh(x @ encode + bias)
        t, g = np.tanh(h @ value), 1 / (1 + np.exp(-(h @ gate)))
        counts = np.diff(bounds)
        raw = (t * g) @ attend
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, bounds[:-1]), counts))
        share /= np.repeat(np.add.reduceat(share, bounds[:-1]), counts)
        mean = np.add.reduceat(share[:, None] * h, bounds[:-1])
        return x, h, t, g, share, mean, 1 / (1 + np.exp(-np.clip(mean @ out + base, -30, 30)))

    def scores(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One score from 0 to 1 for each document."""
        return self._forward(rows, bounds)[-1]

    def fit(self, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> PassageAttention:
        """Learn from labelled documents; either label weighs as much as the other."""
        self.shift, self.scale = rows.mean(0), rows.std(0) + 0.02
        counts = np.diff(bounds)
        weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            _, _, value, gate, attend, out, _ = self.weights
            x, h, t, g, share, mean, score = self._forward(rows, bounds)
            error = weight * (score - labels)
            to_mean = np.repeat(error[:, None] * out, counts, 0)
            to_share = (to_mean * h).sum(1)
            to_raw = share * (to_share - np.repeat(np.add.reduceat(share * to_share, bounds[:-1]), counts))
            to_t, to_g = to_raw[:, None] * attend * g * (1 - t * t), to_raw[:, None] * attend * t * g * (1 - g)
            to_h = (share[:, None] * to_mean + to_t @ value.T + to_g @ gate.T) * (1 - h * h)
            slopes = [x.T @ to_h, to_h.sum(0), h.T @ to_t, h.T @ to_g, (t * g).T @ to_raw, mean.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] = self.weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000, most_passages: int = 200_000) -> PassageAttention:
    """Fit on at most `sample` labelled documents, drawn by a hash of their id with both labels in equal numbers where there are enough.

    `labels` has `doc_id` and `quality` (0 or 1; others and nulls are left out). All passages of a document are used for learning. Where documents are
    long, fewer are drawn, so that they have about `most_passages` in all; each label keeps one document at least.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_parts(batch.column(2)):
                rows, bounds = passages(data, offsets)
                used = [rows[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                keys = [batch.column(k).slice(first, len(used)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(np.diff(bounds)), pa.array(used, pa.binary())], ["quality", "place", "passages", "rows"])

    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(sample // 2) for label in (0, 1)]
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    # The chosen ids number at most `sample`, which bounds the broadcast.
    drawn = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("quality", order.alias("place"), "text")
    drawn = materialize(drawn.mapInArrow(described, "quality int, place bigint, passages bigint, rows binary"))
    last, total = {}, {0: 0, 1: 0}
    for label, place, count in sorted(map(tuple, drawn.select("quality", "place", "passages").collect())):
        total[label] += count
        if label not in last or total[label] <= most_passages // 2:
            last[label] = place
    within = [(F.col("quality") == label) & (F.col("place") <= place) for label, place in last.items()]
    found = drawn.where(within[0] | within[-1]).select("quality", "rows").collect() if within else []
    model = PassageAttention()
    if {row.quality for row in found} == {0, 1}:
        found.sort(key=lambda row: (row.quality, bytes(row.rows)))
        rows = [np.frombuffer(row.rows, np.float32).reshape(-1, FEATURES) for row in found]
        model.fit(np.concatenate(rows).astype(float), np.append(0, np.cumsum([len(r) for r in rows])), np.array([row.quality for row in found]))
    else:
        model.weights[-2][:] = 0  # nothing to tell apart: every score is a half
    return model


def score(documents: DataFrame, model: PassageAttention) -> DataFrame:
    """`doc_id` and `score` of every whole text; null text counts as empty, and empty texts have a score too."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_parts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(model.scores(*passages(data, offsets)))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(scored, "doc_id bigint, score double")


def held_out() -> F.Column:
    """A third of all documents, chosen by id, from whose labels nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of those not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def accepted(documents: DataFrame, model: PassageAttention, least: float = 0.5) -> DataFrame:
    """The documents that score `least` or more, with all their columns; each is read once and none is shuffled."""
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.scores(*passages(data, offsets)) >= least for _, _, data, offsets in text_parts(batch.column(text))]
            yield batch.filter(pa.array(np.concatenate(good))) if good else batch

    return documents.mapInArrow(keep, documents.schema)
