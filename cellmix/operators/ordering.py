"""Positions in a total order, computed without moving a whole table or group into one task.

A global ``row_number`` gathers every row in one partition, and a window per group
gathers a whole group in one task; both fail when a table is large or one group
holds a large share of it. Here rows are range-partitioned and sorted on the
order columns (a large group spans many partitions), each row gets its
partition and position inside the partition, and the position in the whole
order comes from per-partition counts, which are small (one row per partition
and group). The numbered rows are written as a table in the shared checkpoint folder,
so every later use sees the same numbering and recovery never renumbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmix.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def numbered(df: DataFrame, order_cols: list) -> DataFrame:
    """Range-partition and sort on ``order_cols``; add ``_part`` and ``_local`` (position in the partition).

    The result is written to the shared checkpoint folder, so all later uses share one numbering.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    out = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    out = materialize(out)
    return out.withColumns({
        "_part": F.shiftrightunsigned(F.col("_row_id"), _LOCAL_BITS),
        "_local": F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }).drop("_row_id")


def global_positions(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based position of each row in the order of ``order_cols``.

    Ties are broken arbitrarily, so give a unique order for a reproducible numbering.
    """
    numbered_rows = numbered(df, order_cols)
    seg = numbered_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition: the offsets table is bounded by the partition count.
    seg = seg.select("_part", "_first", (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_before"))
    out = numbered_rows.join(F.broadcast(seg), "_part")
    return out.withColumn(name, F.col("_before") + F.col("_local") - F.col("_first") + 1).drop(
        "_part", "_local", "_first", "_before"
    )


def ranks_within_groups(df: DataFrame, keys: list[str], value: str, order: list | None = None) -> DataFrame:
    """Add ``_rank`` (0-based ascending position of ``value`` in its group) and ``_n``.

    Rows with a null ``value`` are dropped; ``order`` replaces ``value`` as the sort
    order when given. Group keys may be null (null is one group).
    """
    base = df.where(F.col(value).isNotNull())
    rows = numbered(base, [*keys, *(order or [value])])
    seg = rows.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = seg.select(
        "_part",
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        "_first",
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    cond = rows["_part"] == seg["_part"]
    for i, k in enumerate(keys):
        cond = cond & rows[k].eqNullSafe(seg[f"_key{i}"])
    joined = rows.join(seg, cond)
    return joined.select(
        *[rows[c] for c in base.columns],
        (seg["_before"] + rows["_local"] - seg["_first"]).alias("_rank"),
        seg["_n"],
    )


def _segment_join(rows: DataFrame, seg: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-row data with per-(partition, group) data, null-safe on the group keys."""
    seg = seg.select("_part", *[F.col(k).alias(f"_sk{i}") for i, k in enumerate(keys)],
                     *[c for c in seg.columns if c not in keys and c != "_part"])
    cond = rows["_part"] == seg["_part"]
    for i, k in enumerate(keys):
        cond = cond & rows[k].eqNullSafe(seg[f"_sk{i}"])
    return rows.join(seg, cond).drop(seg["_part"]).drop(*[f"_sk{i}" for i in range(len(keys))])


def with_previous(rows: DataFrame, keys: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """On :func:`numbered` rows, add ``<prefix><col>``: the value of the previous row of the same group.

    Within a partition the previous row comes from a window over (partition, group),
    which is bounded by the partition's size; the first row of a group's segment
    takes the last row of the group's nearest earlier segment. The first row of a
    group gets nulls and ``_first_of_group`` is true.
    """
    local = Window.partitionBy("_part", *keys).orderBy("_local")
    seg = rows.groupBy("_part", *keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_local")).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select("_part", *keys, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    staged = rows.withColumns({
        **{f"_lag_{c}": F.lag(c).over(local) for c in cols},
        "_seg_first": F.row_number().over(local) == 1,
    })
    joined = _segment_join(staged, seg, keys)
    out = joined.withColumns({
        **{f"{prefix}{c}": F.when(F.col("_seg_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")) for c in cols},
        "_first_of_group": F.col("_seg_first") & F.col("_carry").isNull(),
    })
    return out.drop("_carry", "_seg_first", *[f"_lag_{c}" for c in cols])


def with_running_sum(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """On :func:`numbered` rows, add ``name``: the sum of ``value`` over the group's rows so far (inclusive)."""
    local = Window.partitionBy("_part", *keys).orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = rows.groupBy("_part", *keys).agg(F.sum(value).alias("_seg_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select("_part", *keys, F.coalesce(F.sum("_seg_sum").over(earlier), F.lit(0)).alias("_carry_sum"))
    joined = _segment_join(rows.withColumn("_local_sum", F.sum(value).over(local)), seg, keys)
    return joined.withColumn(name, F.col("_carry_sum") + F.col("_local_sum")).drop("_carry_sum", "_local_sum")


def with_running_min_before(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """On :func:`numbered` rows, add ``name``: the minimum of ``value`` over the group's earlier rows."""
    local = Window.partitionBy("_part", *keys).orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    seg = rows.groupBy("_part", *keys).agg(F.min(value).alias("_seg_min"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select("_part", *keys, F.min("_seg_min").over(earlier).alias("_carry_min"))
    joined = _segment_join(rows.withColumn("_local_min", F.min(value).over(local)), seg, keys)
    return joined.withColumn(name, F.least(F.col("_carry_min"), F.col("_local_min"))).drop("_carry_min", "_local_min")
