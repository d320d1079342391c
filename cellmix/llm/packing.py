"""Pack token sequences of fixed capacity, by a linear program over the histogram of lengths.

The program's unknowns are configurations (what a sequence holds). Multiplicative weights solve it: lengths that
are covered least weigh most, and a knapsack over those weights prices the next configuration. The whole part of the
solution becomes sequences; what is left, and the short pieces, go where they fit best. All of this works on
counts of lengths, at most one per token of capacity, so it takes the driver as long for any number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.llm.text import text_parts
from cellmix.llm.tokens import encoded_texts, tokenizer_file
from cellmix.session import materialize

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
_PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def cut_pieces(documents: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every whole text with an end id and cut only those longer than `capacity`; the last piece may be shorter.

    `nth` counts the pieces of the same length earlier in the same task (`part`).
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, _, data, offsets in text_parts(batch.column(1)):
                buffer, places = encoded_texts(data, offsets, vocabulary)
                ids = np.insert(np.frombuffer(buffer, "<u4"), places[1:] // 4, end_id)
                begins = places // 4 + np.arange(len(places))
                counts = -(-np.diff(begins) // capacity)
                doc = np.repeat(np.arange(len(counts)), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(capacity, np.diff(begins)[doc] - start)
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip((begins[doc] + start).tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                firsts = np.searchsorted(length[order], length[order])
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - firsts
                nth += seen[length]
                np.add.at(seen, length, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc + first)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64()), pa.array(np.full(len(doc), part, np.int32)), pa.array(nth)], [f.split()[0] for f in _PIECE.split(", ")])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pieces, _PIECE)


def configurations(counts: dict[int, int], capacity: int, classes: int = 48, rounds: int = 240) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences hold which lengths, so that all pieces have a place and few sequences are used.

    `counts`: pieces by length. Lengths over an eighth of the capacity go into at most `classes` classes, each as long
    as its longest, for the linear program; `rounds` configurations are priced.
    """
    left, made = Counter({k: n for k, n in counts.items() if n}), []
    if left[capacity]:
        made.append((left.pop(capacity), (capacity,)))
    long = sorted(k for k in left if k > capacity // 8)
    if long:
        share = np.cumsum([left[k] for k in long])
        group = np.minimum(share * classes // (share[-1] + 1), classes - 1) if len(long) > classes else np.arange(len(long))
        members = [[k for k, g in zip(long, group) if g == c] for c in np.unique(group)]
        size, need = np.array([m[-1] for m in members]), np.array([sum(left[k] for k in m) for m in members], float)
        there = sorted(left)
        for chosen, times in _program(size, need, capacity, rounds):
            times = int(times)
            while times:
                # Real lengths take the classes' places, the longest first. In place of the shortest come the longest that
                # fit, so that hardly any room stays free. A run lasts until one of the lengths is used up.
                taken: Counter = Counter()
                for c in sorted(chosen, reverse=True)[: max(1, len(chosen) - 1)]:
                    fit = next((k for k in reversed(members[c]) if left[k] > taken[k]), None)
                    if fit:
                        taken[fit] += 1
                if not taken:
                    break
                free = capacity - sum(k * n for k, n in taken.items())
                at = bisect_right(there, free)
                while at:
                    k = there[at - 1]
                    if left[k] > taken[k]:
                        taken[k] += 1
                        free -= k
                        at = bisect_right(there, free, 0, at)
                    elif left[k]:
                        at -= 1
                    else:
                        del there[at - 1]
                        at -= 1
                run = min(times, min(left[k] // n for k, n in taken.items()))
                made.append((run, tuple(sorted(taken.elements(), reverse=True))))
                for k, n in taken.items():
                    left[k] -= run * n
                times -= run
    # Where the program's classes are too coarse, plain best fit may need fewer sequences.
    plans = _best_fit(made, left, capacity), _best_fit([], Counter(counts), capacity)
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _program(size: np.ndarray, need: np.ndarray, capacity: int, rounds: int) -> list[tuple[tuple[int, ...], float]]:
    """Configurations of classes and how often each is used, found by multiplicative weights; fractions are cut off."""
    covered, used = np.zeros(len(size)), defaultdict(float)
    room = np.arange(capacity + 1)
    after = room - size[:, None]  # the room left once a piece of a class is in; the last place stands for no room
    after[after < 0] = capacity + 1
    for _ in range(rounds):
        value = size * np.exp(-6 * covered / need)
        # Each pass allows one more piece: `best` is what the pieces in a room are worth, `picks` which class comes next.
        best, picks = np.append(np.zeros(capacity + 1), -np.inf), []
        for _ in range(capacity // int(size.min())):
            gains = best[after] + value[:, None]
            picks.append(gains.argmax(axis=0))
            best[:-1] = np.maximum(gains[picks[-1], room], 0)
        free, chosen = capacity, []
        for pick in reversed(picks):
            if size[pick[free]] > free:
                break
            chosen.append(int(pick[free]))
            free -= int(size[chosen[-1]])
        held = np.bincount(chosen, minlength=len(size))
        step = (need[held > 0] / held[held > 0]).min() / 8
        used[tuple(chosen)] += step
        covered += step * held
        if (covered >= need).all():
            break
    over = np.maximum(1, covered / need)  # more than is needed of a class: fewer of the configurations that hold it
    return [(c, n / over[list(c)].max()) for c, n in used.items()]


def _best_fit(made: list[tuple[int, tuple[int, ...]]], left: Counter, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Put the rest, longest first, where the least room stays free, for all sequences with equal room at once."""
    open_: dict[int, list] = defaultdict(list)
    for times, lengths in made:
        open_[capacity - sum(lengths)].append((times, lengths))
    rooms = sorted(open_)

    def put(room: int, times: int, lengths: tuple[int, ...]) -> None:
        if room not in open_:
            insort(rooms, room)
        open_[room].append((times, lengths))

    for length in sorted((k for k, n in left.items() if n > 0), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(capacity, -(-n // (capacity // length)), ())
                continue
            room = rooms[at]
            times, lengths = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = min(room // length, n)
            run = min(times, n // each)
            if times > run:
                put(room, times - run, lengths)
            put(room - each * length, run, lengths + (length,) * each)
            n -= run * each
    return [(times, lengths) for group in open_.values() for times, lengths in group if lengths]


def places(made: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows of length, first rank, pieces of it in a sequence, offset and first sequence: where the n-th piece of a length goes."""
    rows, rank, sequence = [], Counter(), 0
    for times, lengths in made:
        offset = 0
        for length, n in Counter(lengths).items():
            rows.append((length, rank[length], n, offset, sequence))
            rank[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(documents: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Give every piece of every document a sequence and an offset in it.

    Null text counts as empty: its piece is the end id alone. Repeated rows are packed as often as they come, null ids
    too; an empty table gives no rows. Other columns are ignored.
    """
    pieces = materialize(cut_pieces(documents, vocabulary, end_id, capacity))
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    # At most `capacity` rows reach the driver, whatever the number of documents.
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = places(configurations(counts, capacity))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(plan):
            bounds = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
            spread = int(plan[:, 1].max()) + 1
            keys = plan[:, 0] * spread + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("nth").to_numpy() + batch.column("before").to_numpy()
            row = plan[np.minimum(np.searchsorted(keys, length * spread + np.minimum(rank, spread - 1), "right"), bounds[length + 1]) - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(row[:, 4] + nth // row[:, 2]), pa.array(row[:, 3] + nth % row[:, 2] * length)], [f.split()[0] for f in _PLACED.split(", ")])

    earlier = Window.partitionBy("length").orderBy("part")
    before = by_part.select("part", "length", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    return pieces.join(before, ["part", "length"]).mapInArrow(placed, _PLACED)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json", tokenizers))
