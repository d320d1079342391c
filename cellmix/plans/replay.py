"""The responder comparison as the store grows: after each way of loading, and month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.functions.labels import recode_strict
from cellmix.operators.cohort import equals_all
from cellmix.operators.composition import with_percentages
from cellmix.operators.normalize import FILE_ORDER
from cellmix.plans.comparison import arm_comparison, comparison_wide
from cellmix.plans.incremental import merge_feed, read_merged
from cellmix.presets import COMPARISON_COHORT, COMPARISON_RESPONSES, NON_RESPONDER, POPULATIONS, RESPONDER, RESPONSE_LABELS
from cellmix.session import new_work_dir
from cellmix.sources.feed import is_good, read_feed, typed_rows
from cellmix.streaming.feed_stream import streaming_feed_ingest

FIGURES = ["responder_mean", "responder_std", "non_responder_mean", "non_responder_std", "mean_difference"]


def store_comparison(spark: SparkSession, store: str, merge: str, stage: str) -> DataFrame:
    """The comparison over the store and all that was loaded into ``merge`` until now, with the cohort's size."""
    rows = comparison_wide(*(read_merged(spark, store, merge, name) for name in ("treatments", "patients")))
    size = rows.agg(F.count("*")).scalar()
    return arm_comparison(rows).select(F.lit(stage).alias("stage"), "population", size.alias("n_samples"), *FIGURES)


def results_after_loads(spark: SparkSession, store: str, merge: str | None = None, until: str = "2026-07-01 00:00:00") -> DataFrame:
    """The comparison before loading, after a merge of the files that arrived ``until`` then (UTC), and after the others were streamed in.

    Both ways of loading write to the same merge folder, by default a fresh one beside the store, and skip what the other
    has loaded.
    """
    merge = merge or new_work_dir(spark, "merge")
    feed = read_feed(spark, store)
    arrived = feed.groupBy("src_file").agg(F.min(F.unix_micros("received_at")).alias("at"))
    early = arrived.where(F.col("at") < F.unix_micros(F.to_timestamp(F.lit(f"{until}+00:00")))).select("src_file")
    stages = [store_comparison(spark, store, merge, "stored")]
    merge_feed(spark, store, feed.join(early, "src_file", "left_semi").select(feed.columns), merge)
    stages.append(store_comparison(spark, store, merge, "merged"))
    streaming_feed_ingest(spark, store, merge=merge)
    stages.append(store_comparison(spark, store, merge, "streamed"))
    return reduce(DataFrame.unionByName, stages)


#: Percentages are summed as whole multiples of 1e-11, so that taking a subject out of a sum leaves no trace of it.
_SCALE = 10**11
_WHOLE = "decimal(38,0)"


def _month(at: Column) -> Column:
    """The first day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int")), "month")


def arm_changes(typed: DataFrame) -> DataFrame:
    """What each month adds to and takes from the sums of each arm (``month``, ``arm``, counts and sums).

    A subject's record is its first good row in file order so far. Whenever one of its rows arrives, all that the subject
    had in its old arm is taken out and all that it has now goes into its present one.
    """
    cohort = dict(COMPARISON_COHORT)
    measured = F.col("sample_type") == cohort.pop("sample_type")
    parts = {"n_samples": F.lit(1).cast(_WHOLE)}
    for p in POPULATIONS:
        share = F.round(F.col(f"pct_{p}") * _SCALE).cast(_WHOLE)
        parts |= {f"n_{p}": share.isNotNull().cast("int").cast(_WHOLE), f"sum_{p}": share, f"squares_{p}": share * share}
    rows = with_percentages(typed.where(is_good())).withColumn("month", _month(F.col("received_at")))
    monthly = rows.groupBy("subject", "month").agg(
        F.min(F.struct(*FILE_ORDER, *cohort, "response")).alias("record"),
        *[F.coalesce(F.sum(F.when(measured, v)), F.lit(0)).cast(_WHOLE).alias(name) for name, v in parts.items()])
    # A subject has at most one row a month here, however many samples it has.
    past = Window.partitionBy("subject").orderBy("month")
    so_far = monthly.select("subject", "month", F.min("record").over(past).alias("record"), *[F.sum(name).over(past).cast(_WHOLE).alias(name) for name in parts])
    so_far = so_far.select("subject", "month", "record.*", *parts).withColumn("n_subjects", (F.col("n_samples") > 0).cast("int").cast(_WHOLE))
    in_arm = equals_all(cohort) & F.col("response").isin(*COMPARISON_RESPONSES)
    sums = ["n_subjects", *parts]
    now = so_far.select("subject", "month", F.struct(F.when(in_arm, recode_strict(F.col("response"), RESPONSE_LABELS)).alias("arm"), *sums).alias("now"))
    both = now.withColumn("before", F.lag("now").over(past))
    out = F.struct(F.col("before.arm").alias("arm"), *[(-F.col(f"before.{name}")).cast(_WHOLE).alias(name) for name in sums])
    moves = both.select("month", F.inline(F.array("now", out))).where(F.col("arm").isNotNull())
    return moves.groupBy("month", "arm").agg(*[F.sum(name).cast(_WHOLE).alias(name) for name in sums])


def interim_results(typed: DataFrame) -> DataFrame:
    """The responder comparison at the end of each month in which rows arrived, from typed landed rows."""
    changes = arm_changes(typed)
    sums = changes.columns[2:]
    months = typed.where(F.col("received_at").isNotNull()).select(_month(F.col("received_at")).alias("month")).distinct()
    every = months.select("month", F.explode(F.array(F.lit(RESPONDER), F.lit(NON_RESPONDER))).alias("arm"))
    # Two rows a month from here on.
    until = Window.partitionBy("arm").orderBy("month")
    totals = every.join(changes, ["month", "arm"], "left").select("month", "arm", *[F.coalesce(F.sum(name).over(until), F.lit(0)).cast(_WHOLE).alias(name) for name in sums])
    long = totals.select("month", "arm", "n_samples", "n_subjects", F.inline(F.array(*[
        F.struct(F.lit(p).alias("population"), F.nullif(F.col(f"n_{p}"), F.lit(0)).alias("n"), F.col(f"sum_{p}").alias("total"), F.col(f"squares_{p}").alias("squares"))
        for p in POPULATIONS])))
    # Squared deviations from the mean, total / n = whole + rest / n, without a difference of rounded numbers.
    split = long.withColumn("whole", F.floor(F.col("total") / F.col("n")).cast(_WHOLE)).withColumn("rest", (F.col("total") - F.col("whole") * F.col("n")).cast(_WHOLE))
    exact = F.col("squares") - (F.col("n") * F.col("whole") * F.col("whole")).cast(_WHOLE) - (2 * F.col("whole") * F.col("rest")).cast(_WHOLE)
    n, rest = F.col("n").cast("double"), F.col("rest").cast("double")
    deviations = F.greatest(exact.cast("double") - rest * rest / n, F.lit(0.0))
    stats = split.select("month", "population", "arm", "n_samples", "n_subjects", (F.col("total").cast("double") / n / _SCALE).alias("mean"),
                         F.when(n > 1, F.sqrt(F.try_divide(deviations, n - 1)) / _SCALE).alias("std"))
    figures = [F.max(F.when(F.col("arm") == arm, F.col(figure))).alias(f"{name}_{figure}")
               for arm, name in ((RESPONDER, "responder"), (NON_RESPONDER, "non_responder")) for figure in ("mean", "std")]
    out = stats.groupBy("month", "population").agg(F.sum("n_samples").cast("bigint").alias("n_samples"), F.sum("n_subjects").cast("bigint").alias("n_subjects"), *figures)
    return out.withColumn("mean_difference", F.col("responder_mean") - F.col("non_responder_mean"))


def interim_result_history(spark: SparkSession, store: str) -> DataFrame:
    """The responder comparison as it stood at each month's end, from the landed rows that had arrived by then.

    The landed rows are read once, not once a month: months change the sums of the arms.
    """
    return interim_results(typed_rows(read_feed(spark, store)))
