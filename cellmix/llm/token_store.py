"""Token ids of a corpus as stored segments: one id array each, with Elias-Fano coded document ends.

A segment is a row of a Parquet table: `ids` holds the ids of its documents one after another as little-endian
unsigned integers of `id_bytes` bytes, and `count`, `width`, `lows`, `highs` and `index` the documents' ends in it.
Segments follow each other in ascending `doc_id` order by `part`, then `start`, the number of ids before them in
the same part. A reader finds any document with one select, without a table of 64-bit offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.llm.elias_fano import EliasFano
from cellmix.llm.text import text_parts
from cellmix.llm.tokens import encoded_texts, encoder, tokenizer_file
from cellmix.session import new_work_dir

_SEGMENT = "part int, start bigint, n_ids bigint, doc_ids array<bigint>, id_bytes int, ids binary, count int, width int, lows binary, highs binary, index binary"


def write_segments(documents: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every whole text, end it with `end_id`, and write the ids in ascending `doc_id` order to `path`.

    Null text counts as empty and gives the end id alone. Null ids come first, equal ones in any order.
    Other columns are ignored. Each task streams its range of documents, a few megabytes of text at a time.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        width = 2 if encoder(vocabulary).size <= 1 << 16 else 4
        for batch in batches:
            for first, end, data, offsets in text_parts(batch.column(1), 1 << 22):
                buffer, places = encoded_texts(data, offsets, vocabulary)
                ids = np.insert(np.frombuffer(buffer, "<u4"), places[1:] // 4, end_id)
                ends = EliasFano.of(places[1:] // 4 + np.arange(1, len(places)))
                row = {"part": part, "start": start, "n_ids": len(ids), "doc_ids": batch.column(0).slice(first, end - first).to_pylist(), "id_bytes": width, "ids": ids.astype(f"<u{width}").tobytes(), **vars(ends)}
                start += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, _SEGMENT).write.parquet(path)


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _SEGMENT.split(", "))])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: `doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids_crc32`.

    `ids_crc32` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                ends = EliasFano(*(row[k] for k in ("count", "width", "lows", "highs", "index"))).values()
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(_SEGMENT).parquet(path)
    # One row per written part, so the window and the broadcast hold as many rows as the write had tasks.
    sums = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return stored.join(F.broadcast(before), "part").mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_token_offsets(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents as segments and read each document's place and checksum back."""
    path = new_work_dir(spark, "token_store")
    write_segments(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return read_segments(spark, path)
