"""Credentials in texts, found once per distinct text and rule version.

Every version of a text is addressed by its SHA-256. A ledger holds the findings of each such blob under a rule
version, so a scan reads only blobs that it lacks, and findings are joined back to every place where the blob occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.llm.graph import divided_by, possibly_among
from cellmix.session import materialize, new_work_dir
from cellmix.sources import fs

#: Changes with every change of the rules below, so that known blobs are scanned anew.
RULES_VERSION = 2

#: Kinds in the order in which equal starts are listed: pattern, and the least length of its last group or else of the match.
RULES = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16),
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----"), 1),
    "web_token": (re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 1),
    "service_token": (re.compile(r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"), 1),
    "url_login": (re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s:/@]*:[^\s:/@]{3,}@"), 1),
}
BASE = ("assign", "access", "hex")
#: A text without any of a kind's words, compared in small letters, can't match it.
_NEEDED = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",), "private_key": ("-----begin ",), "web_token": ("eyj",), "service_token": ("gh", "xox", "sk_live_"), "url_login": ("://",)}

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each finding in code points, by start, then kind as listed in the rules."""
    small, found = text.lower(), []
    for order, (kind, (pattern, least)) in enumerate(RULES.items()):
        if kind not in _NEEDED or any(word in small for word in _NEEDED[kind]):
            for match in pattern.finditer(text):
                if len(match[pattern.groups]) >= least:
                    found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan(texts: DataFrame, ledger: str) -> DataFrame:
    """Bring the ledger, a folder, up to date for `texts` and return the findings of every row.

    `texts` has `doc_id` (any id of a version's place) and `text`; null counts as empty. Returns `doc_id`, `blob`
    and `spans`, in which texts without findings have an empty list. Repeated rows have a row each. A run that stops
    early leaves the ledger as it was, and the next one scans what is missing.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    places = texts.select("doc_id", "blob")
    unseen = places.groupBy("blob").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    if fs.exists(spark, ledger):
        unseen = materialize(unseen.join(_findings(spark, ledger), "blob", "left_anti"))
        texts = possibly_among(texts, "blob", unseen.select("blob"))
        skipped = unseen.where("n > 1").select("blob").union(_findings(spark, ledger).select("blob"))
    else:
        unseen = materialize(unseen)
        skipped = unseen.where("n > 1").select("blob")

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in find(text)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["blob", "spans"])

    # Only texts that may be known or repeated are joined with the blobs to scan; all others are read where they lie.
    doubtful, single = divided_by(texts, "blob", skipped)
    first = doubtful.join(unseen, "blob").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("blob", "text")
    first = first.unionByName(single.select("blob", "text"))
    first.mapInArrow(findings, f"blob string, spans {_SPANS}").withColumn("rules", F.lit(RULES_VERSION)).write.mode("append").parquet(ledger)
    return places.join(_findings(spark, ledger), "blob", "left").select("doc_id", "blob", "spans")


def _findings(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's findings under the present rules; rows that repeat id and text can have brought a blob in twice."""
    return spark.read.schema(f"blob string, spans {_SPANS}, rules int").parquet(ledger).where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"]).drop("rules")


def listed(spans: F.Column) -> F.Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str | None, spans: list) -> str | None:
    """The text with each finding replaced by its kind in brackets; of overlapping ones, the whole stretch by the first's."""
    out, end = [], 0
    for span in spans:
        if span["start"] >= end:
            out += [text[end : span["start"]], f"[{span['kind']}]"]
        end = max(end, span["end"])
    return "".join([*out, text[end:]]) if out else text


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Findings of every document: counts per basic kind, a digest of the basic findings, and all of them as text."""
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *(count(kind) for kind in BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def without_secrets(documents: DataFrame, ledger: str) -> DataFrame:
    """The documents with their findings masked; all rows and columns stay, and `n_chars` follows where there is one."""
    found = materialize(scan(documents, ledger).where(F.size("spans") > 0).dropDuplicates(["doc_id", "blob"]))
    names = documents.columns
    spans = "spans" + "_" * max(map(len, names))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), batch[spans].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch["text"].type) if c == "text" else batch[c] for c in names], names)

    # Only texts that may have findings are joined with them.
    doubtful, clean = divided_by(documents, "doc_id", found.select("doc_id"))
    rows = doubtful.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").cast("bigint").eqNullSafe(F.col("doc_id")) & (F.sha2("row.text", 256) == F.col("blob"))
    dirty = rows.join(found, same, "left").select("row.*", F.col("spans").alias(spans))
    out = clean.unionByName(dirty.mapInArrow(mask, documents.schema))
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in names else out
