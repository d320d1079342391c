"""Byte pair encoding by a table of distinct words: Spark splits the texts, each distinct word is encoded once, and its
ids go back to every place where it stands. Decoding looks each id's bytes up in the vocabulary's table of pieces.

Texts are taken in blocks. A block sends each of its distinct words once, to the task that encodes that word for all
blocks, and keeps its texts as word numbers. So a frequent word costs one entry per block, not one per occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.llm.text import text_parts
from cellmix.llm.tokens import by_position, distinct_words, encoder, tokenizer_file

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK = 24 << 20


def blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[int, pa.Array, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For each block its number, ids, word numbers of all texts, distinct words by bucket, where buckets and texts begin.

    The number comes from the block's whole content, so that it is the same whenever the same rows are read. Equal blocks
    have the same number.
    """
    for batch in batches:
        for first, end, data, offsets in text_parts(batch.column(1), BLOCK):
            yield split_block(batch.column(0).slice(first, end - first), data, offsets, buckets)


def split_block(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[int, pa.Array, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """One of the `blocks`; its large helper arrays are gone before the block is used."""
    codes, words, bounds = distinct_words(data, offsets)
    bucket = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % buckets
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    number = hashlib.blake2b(repr((ids.to_pylist(), np.diff(offsets).tolist())).encode(), digest_size=8)
    number.update(data)
    return int.from_bytes(number.digest(), "little", signed=True), ids, place[codes], words.take(pa.array(order)), np.searchsorted(bucket[order], np.arange(buckets + 1)), bounds


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """`doc_id` and `ids` (an array) of every whole text, as the tokenizer file says, without added special tokens.

    Null text counts as empty and has no ids. Null `doc_id`s and repeated rows stay. Other columns are ignored. The rows are
    read twice and must then come in the same order, as those of a table do; a block that differs raises an error.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, codes, found, cuts, _ in blocks(batches, buckets):
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), found)
            del codes, found
            yield pa.RecordBatch.from_arrays([pa.array(np.full(buckets, block)), pa.array(np.arange(buckets, dtype=np.int32)), lists], ["block", "bucket", "words"])
            del lists  # before the next block is split

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        done = set()  # equal blocks share one table; all their rows of a bucket come to the same task
        ids = encoder(vocabulary).ids
        for batch in batches:
            for block, bucket, own in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (block, bucket) in done:
                    continue
                done.add((block, bucket))
                for word in own:
                    if word not in known:
                        known[word] = np.array(ids(word), "<u4").tobytes()
                found = [known[word] for word in own]
                sizes = np.array([len(f) // 4 for f in found], "<u4")
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([bucket], pa.int32()), pa.array([packed(sizes)]), pa.array([packed(np.frombuffer(b"".join(found), "<u4"))])], ["block", "bucket", "sizes", "ids"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, codes, found, _, bounds in blocks(batches, buckets):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([packed(bounds)]), pa.array([packed(codes)]), pa.array([len(found)])], ["block", "doc_ids", "bounds", "codes", "words"])
            del ids, codes, found, bounds  # before the next block is split

    def put_back(texts: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        sizes = np.concatenate([unpacked(s) for s in table["sizes"].to_pylist()] or [np.zeros(0, np.uint32)])
        ids = np.concatenate([unpacked(s) for s in table["ids"].to_pylist()] or [np.zeros(0, np.uint32)]).astype("<u4")
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64)) * 4
        values = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.tobytes())])
        out = []
        for row in texts.to_pylist():
            if row["words"] != len(sizes):
                raise ValueError("a block of texts changed between two reads; write the documents as a table first")
            found, places = by_position(values, unpacked(row["codes"]), unpacked(row["bounds"]))
            lists = pa.ListArray.from_arrays(pa.array((places // 4).astype(np.int32)), pa.array(np.frombuffer(found, "<i4")))
            out.append(pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": lists}))
        return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})

    table = texts.mapInArrow(words, "block bigint, bucket int, words array<string>").repartition("bucket").mapInArrow(encoded, "block bigint, bucket int, sizes binary, ids binary")
    numbers = texts.mapInArrow(numbered, "block bigint, doc_ids array<bigint>, bounds binary, codes binary, words bigint")
    return numbers.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(put_back, "doc_id bigint, ids array<int>")


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in two or four bytes each and compressed, for the way between tasks."""
    width = 2 if not len(numbers) or numbers.max() < 1 << 16 else 4
    plain = numbers.astype(f"<u{width}").tobytes()
    return bytes([width]) + len(plain).to_bytes(8, "little") + (pa.compress(plain, "zstd", asbytes=True) if plain else b"")


def unpacked(data: bytes) -> np.ndarray:
    """The numbers again."""
    size = int.from_bytes(data[1:9], "little")
    return np.frombuffer(pa.decompress(data[9:], size, "zstd", asbytes=True) if size else b"", f"<u{data[0]}")


def digests(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """`doc_id`, `n_tokens`, and SHA-256 of the decimal ids joined by commas and of the text decoded from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(encoder(vocabulary).pieces(), pa.large_binary())
        written = pa.array([b"%d," % k for k in range(len(pieces))], pa.large_binary())
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = part.column(1).flatten().to_numpy()
                bounds = np.append(0, np.cumsum(part.column(1).value_lengths().to_numpy()))
                text, ends = by_position(pieces, ids, bounds)
                numbers, stops = by_position(written, ids, bounds)
                decoded = [sha(bytes(text[a:b]).decode(errors="replace").encode()) for a, b in zip(ends, ends[1:])]
                listed = [sha(numbers[a : max(a, b - 1)]) for a, b in zip(stops, stops[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds).astype(np.int64)), pa.array(listed), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents, decode them again and describe both."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return digests(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary), vocabulary)
