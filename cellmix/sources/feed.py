"""The landed feed: delivered CSV lines as text, and their typed reading.

Landed rows keep every CSV field as delivered text plus where the line came from
(``src_file``, ``src_line``) and when it arrived (``received_at``). Typing nulls
the missing-value tokens and turns numeric fields into longs, recording the
fields whose text is not a whole number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.operators.ordering import numbered, with_running_sum
from cellmix.presets import FEED_FIELDS, FEED_NUMERIC_FIELDS, FEED_TEXT_FIELDS, NA_TOKENS, REQUIRED_FEED_FIELDS
from cellmix.session import materialize
from cellmix.sources import fs
from cellmix.sources.store import read_table

# A whole number: optional minus sign, digits, optionally a point followed only by zeros.
WHOLE_NUMBER = r"^(-?[0-9]+)(\.0*)?\z"

TYPED_COLUMNS = [
    "src_file", "src_line", "received_at", "project", "subject", "condition", "age", "sex",
    "treatment", "response", "sample", "sample_type", "time_from_treatment_start",
    *FEED_NUMERIC_FIELDS[2:], "invalid",
]


#: Digests of the subjects whose rows a store must never hold again.
ERASED_SUBJECTS = "_erased_subjects"


def subject_digest(subject: Column) -> Column:
    """Stands for a subject id, whatever its case and outer spaces."""
    return F.sha2(F.lower(F.trim(subject)), 256)


def without_erased(spark: SparkSession, store: str, feed: DataFrame) -> DataFrame:
    """The landed rows but for those of subjects erased from the store."""
    path = f"{store.rstrip('/')}/{ERASED_SUBJECTS}"
    if not fs.exists(spark, path):
        return feed
    return feed.join(spark.read.parquet(path), subject_digest(F.col("subject")) == F.col("digest"), "left_anti")


def read_feed(spark: SparkSession, store: str) -> DataFrame:
    """The landed rows kept next to a store (table ``count_feed``)."""
    return without_erased(spark, store, read_table(spark, store, "count_feed"))


#: A quote inside a quoted field is doubled.
CSV_OPTIONS = {"escape": '"'}


def _names(width: int) -> list[str]:
    return [f"_c{i}" for i in range(width)]


def _text_fields(width: int) -> str:
    return ", ".join(f"{name} string" for name in _names(width))


def _picked(rows: DataFrame, headers: DataFrame, key: list[str], line: Column) -> DataFrame:
    """Landed rows from parsed ones: each field from where the header of its file has it, and its ``line``.

    Names are looked up once per file, not per row. Headers are hashed and the rows stream past them.
    """
    names = (*FEED_FIELDS, "lab_note")
    places = F.array(*[F.array_position("_names", f).cast("int") - 1 for f in names])
    joined = rows.join(headers.withColumn("_at", places).drop("_names").hint("shuffle_hash"), key).withColumn("_line", line)
    return joined.where("_line > 1").select(
        F.col("_path").alias("src_file"), F.col("_line").cast("bigint").alias("src_line"), F.col("_mtime").alias("received_at"),
        *[F.get("_fields", F.get("_at", F.lit(i))).alias(f) for i, f in enumerate(names)])


def _rows_by_line(lines: DataFrame, width: int) -> DataFrame:
    """Landed rows of files in which every row is one line.

    A task reads the lines of a block of a file one after the other, so a row's line follows from the number of the block's
    first row and from the rows in earlier blocks. Rows need no sorting for that.
    """
    blocks = lines.groupBy("_path", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    first = starts.where("_before = 0").select(F.col("_first").alias("_seq"))

    def parsed(text: DataFrame) -> DataFrame:
        row = F.from_csv("value", F.lit(_text_fields(width)), CSV_OPTIONS)
        return text.withColumn("_row", row).withColumn("_fields", F.array(*[F.col("_row")[i] for i in _names(width)])).drop("_row", "value")

    headers = parsed(lines.join(first, "_seq", "left_semi")).select("_path", F.col("_fields").alias("_names"))
    return _picked(parsed(lines), starts.join(headers, "_path"), ["_path", "_block"], F.col("_seq") - F.col("_first") + F.col("_before") + 1)


def _rows_over_lines(parsed: DataFrame) -> DataFrame:
    """Landed rows of files in which some rows span several lines."""
    taken = F.aggregate("_fields", F.lit(1), lambda n, f: n + F.coalesce(F.regexp_count(f, F.lit("\r\n|\r|\n")), F.lit(0)))
    rows = numbered(parsed.withColumn("_lines", taken), ["_path", "_block", "_seq"])
    counted = with_running_sum(rows, ["_path"], "_lines", "_end")
    headers = counted.where("_end = _lines").select("_path", F.col("_fields").alias("_names"))
    return _picked(counted, headers, ["_path"], F.col("_end") - F.col("_lines") + 1)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files into the landed-row layout.

    Fields are read as text and picked by the name in their own file's header, so
    files may differ in column order; missing columns are null and extra ones are
    ignored. Quoted fields may hold commas, quotes and line breaks. ``received_at`` is
    the file's modification time and ``src_line`` the number of the line on which the
    row begins (the header is line 1). A very large file is read and numbered by many tasks.
    Only a file with a line break inside quotes is parsed by a single task.
    """
    def count(mark: str) -> Column:
        return F.length("value") - F.length(F.replace("value", F.lit(mark), F.lit("")))

    meta = [F.col(f"_metadata.{name}").alias(alias) for name, alias in (("file_path", "_path"), ("file_block_start", "_block"), ("file_modification_time", "_mtime"))]
    # Lines without any text are no rows, as in Spark's CSV reader.
    lines = materialize(spark.read.text(path).where(F.col("value").rlike(r"[^\x00-\x20]")).select(*meta, "value", F.monotonically_increasing_id().alias("_seq")))
    # A header has at most one field more than commas; fields that a row lacks read as null.
    # A quote left open at the end of a line means that a field goes on in the next one.
    files = materialize(lines.groupBy("_path").agg((F.max(count(",")) + 1).alias("n"), F.bool_or(count('"') % 2 == 1).alias("broken")))
    width = files.agg(F.max("n")).first()[0] or 1
    broken = files.where("broken").select("_path")
    if broken.isEmpty():
        return _rows_by_line(lines, width)
    whole = spark.read.schema(_text_fields(width)).options(**CSV_OPTIONS, multiLine=True).csv(path).select(*meta, F.array(*_names(width)).alias("_fields"), F.monotonically_increasing_id().alias("_seq"))
    return _rows_by_line(lines.join(broken, "_path", "left_anti"), width).unionByName(_rows_over_lines(whole.join(broken, "_path", "left_semi")))


def is_na(col: Column) -> Column:
    """True for null or an exact missing-value token."""
    return col.isNull() | col.isin(*NA_TOKENS)


def clean_text(col: Column) -> Column:
    return F.when(is_na(col), F.lit(None).cast("string")).otherwise(col)


def _number(raw: Column) -> Column:
    """The whole number that a text holds, or null."""
    # Other text gives an empty match, which is no number.
    return F.when(~is_na(raw), F.regexp_extract(F.trim(raw), WHOLE_NUMBER, 1).try_cast("bigint"))


def typed_rows(feed: DataFrame) -> DataFrame:
    """One typed row per landed row: text fields with tokens nulled, numbers as longs, ``invalid`` names."""
    # Numbers are columns before they are tested, so each is parsed once.
    rows = feed.select(
        "src_file", "src_line", "received_at", *[clean_text(F.col(f)).alias(f) for f in FEED_TEXT_FIELDS],
        *[_number(F.col(f)).alias(f) for f in FEED_NUMERIC_FIELDS], *[(~is_na(F.col(f))).alias(f"_has_{f}") for f in FEED_NUMERIC_FIELDS])
    bad = F.array(*[F.when(F.col(f"_has_{f}") & F.col(f).isNull(), F.lit(f)) for f in FEED_NUMERIC_FIELDS])
    return rows.withColumn("invalid", F.filter(bad, lambda x: x.isNotNull())).select(*TYPED_COLUMNS)


def bad_reasons(required: tuple[str, ...] = REQUIRED_FEED_FIELDS) -> Column:
    """Names of required fields that are null after typing, in layout order (empty when the row is good)."""
    return F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in required]), lambda x: x.isNotNull())


def with_reasons(typed: DataFrame) -> DataFrame:
    return typed.withColumn("reasons", bad_reasons())


def is_good(required: tuple[str, ...] = REQUIRED_FEED_FIELDS) -> Column:
    """Whether a typed row has all required fields: true where :func:`bad_reasons` is empty, without making the list."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in required])
