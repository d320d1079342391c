"""Chat conversations as one sequence of training tokens in which shared beginnings occur once.

Conversations that start with the same turns share those nodes of a prefix tree. The tree is written depth first:
each node has its token ids, its place in the whole sequence, the position id of its first token in its own
conversation, and the stretches of its ancestors, which are all that it may attend to besides itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.llm.tokens import encoder, tokenizer_file
from cellmix.session import materialize

_KEY = 16
_NODE = "path binary, role string, part int, start bigint, ids array<int>, learn_from int, learn_to int"


def opening(role: str) -> str:
    """The mark that begins a turn."""
    return "<turn " + re.sub(r"[\\<>\n]", r"\\\g<0>", role) + ">\n"


CLOSING = "</turn>\n"
_TURN = re.compile(r"<turn ((?:\\.|[^\\>])*)>\n((?:\\.|(?!</turn)[^\\])*)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    """The text with a backslash before each backslash and each string that could pass for a mark."""
    return re.sub(r"\\|<(?=/?turn)", r"\\\g<0>", text)


def unescaped(text: str) -> str:
    """The text as it was."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parsed(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def paths(turns: DataFrame) -> DataFrame:
    """A row per turn: `conv_id`, `role`, `text`, and `path`, the chained digests of all turns up to it.

    Turns are taken by `turn`, then role and text; null role or text counts as empty. One task holds one conversation.
    """
    whole = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation, said in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                path = b""
                for turn in said:
                    path += hashlib.sha256(b"%b%d:%b%b" % (path[-_KEY:], len(turn["role"].encode()), turn["role"].encode(), turn["text"].encode())).digest()[:_KEY]
                    rows.append((conversation, turn["role"], turn["text"], path))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.int64(), pa.string(), pa.string(), pa.binary()))], ["conv_id", "role", "text", "path"])

    return turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(whole.alias("said")).mapInArrow(chain, "conv_id bigint, role string, text string, path binary")


def tree(turns: DataFrame, vocabulary: str, learned_role: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """The tree's nodes and, for each conversation, the `start` of its last node.

    Nodes: `start` (place of the first token in the whole sequence), `position` (its position id), `role`, `ids`,
    `learn_from` and `learn_to` (tokens of `ids` that count for the loss) and `ancestors` (their stretches, first to last).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, ids = TaskContext.get().partitionId(), 0, encoder(vocabulary).pairs.encode_ordinary
        for batch in batches:
            rows = []
            for node in batch.to_pylist():
                head, body, tail = ids(opening(node["role"])), ids(escaped(node["text"])), ids(CLOSING)
                learned = len(body) if node["role"] == learned_role else 0
                rows.append((node["path"], node["role"], part, start, head + body + tail, len(head), len(head) + learned))
                start += len(rows[-1][4])
            kinds = (pa.binary(), pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, kinds)], [f.split()[0] for f in _NODE.replace("array<int>", "array").split(", ")])

    said = materialize(paths(turns))
    # Byte order of paths is depth-first order: a node comes before all that continue it.
    nodes = said.select("path", "role", "text").dropDuplicates(["path"]).repartitionByRange("path").sortWithinPartitions("path")
    nodes = materialize(nodes.mapInArrow(encode, _NODE))
    sums = nodes.groupBy("part").agg(F.sum(F.size("ids")).alias("n"))
    # One row per task that wrote nodes.
    before = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    nodes = nodes.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")

    # The last digest of a path names its node, so the rows between nodes and ancestors carry no whole paths.
    digests = F.expr(f"transform(sequence(1, length(path) div {_KEY}), k -> substring(path, (k - 1) * {_KEY} + 1, {_KEY}))")
    nodes = nodes.withColumn("node", F.element_at(digests, -1))
    stretches = nodes.select(F.col("node").alias("above"), F.col("start").alias("from"), (F.col("start") + F.size("ids")).alias("to"))
    above = nodes.select("start", F.explode(F.slice(digests, F.lit(1), F.size(digests) - 1)).alias("above"))
    lines = above.join(stretches, "above").groupBy("start").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("ancestors"))
    nodes = nodes.drop("path").join(lines, "start", "left").withColumn("ancestors", F.coalesce("ancestors", F.expr("cast(array() as array<struct<from:bigint,to:bigint>>)")))
    nodes = materialize(nodes.withColumn("position", F.aggregate("ancestors", F.lit(0).cast("bigint"), lambda n, a: n + a["to"] - a["from"])))
    last = said.groupBy("conv_id").agg(F.max_by(F.expr(f"substring(path, length(path) - {_KEY - 1}, {_KEY})"), F.length("path")).alias("node"))
    return nodes.drop("node"), last.join(nodes.select("node", "start"), "node").select("conv_id", "start")


def read_back(nodes: DataFrame, last: DataFrame, vocabulary: str) -> DataFrame:
    """Each conversation from the tree's tokens: `conv_id`, `formatted` text and `learned`, the formatted texts under the loss mask."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(vocabulary).pieces()
        text = lambda ids: b"".join([pieces[i] for i in ids]).decode()
        for batch in batches:
            rows = batch.to_pylist()
            learned = [text(r["ids"][r["learn_from"] : r["learn_to"]]) if r["learn_to"] > r["learn_from"] else None for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text(r["ids"]) for r in rows], pa.string()), pa.array(learned, pa.string())], ["start", "formatted", "learned"])

    texts = nodes.select("start", "ids", "learn_from", "learn_to").mapInArrow(decode, "start bigint, formatted string, learned string")
    own = nodes.select("start", F.explode(F.concat(F.col("ancestors.from"), F.array("start"))).alias("node"))
    parts = last.join(own, "start").select("conv_id", "node").join(texts.withColumnRenamed("start", "node"), "node")
    said = F.sort_array(F.collect_list(F.struct("node", "formatted", "learned")))
    return parts.groupBy("conv_id").agg(said.alias("s")).select("conv_id", F.array_join("s.formatted", "").alias("formatted"), F.filter("s.learned", lambda t: t.isNotNull()).alias("learned"))


def formatted_conversations(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format conversations as a prefix tree and describe each one as read back from it."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizers)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, learned = parsed(row["formatted"]), "".join(map(unescaped, row["learned"]))
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in turns)), "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(row["formatted"])})
            kinds = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return read_back(*tree(turns, vocabulary), vocabulary).mapInArrow(describe, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
