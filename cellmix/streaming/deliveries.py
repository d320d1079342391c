"""Alerts about sites whose next file is overdue, by event-time timers over the landed stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cellmix.session import new_work_dir
from cellmix.sources import fs
from cellmix.sources.store import table_path
from cellmix.streaming.feed_stream import feed_stream

ALERT = "site string, last_arrival bigint, n_arrivals bigint, due_at bigint"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def due_second(first: int, last: int, n: int) -> int:
    """The second by which arrival n + 1 is due: twice the mean gap so far after the last one (times in microseconds)."""
    return (last * (n - 1) + 2 * (last - first)) // ((n - 1) * 1_000_000)


def _timer(due: int) -> int:
    """A timer fires once the watermark reaches it; a file that arrives just when it is due is still in time."""
    return due * 1000 + 1


class Deliveries(StatefulProcessor):
    """Per site, its files, first and last arrival and their number, and a timer for the time when the next one is due."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.arrivals = handle.getValueState("arrivals", "first bigint, last bigint, n bigint, due bigint")
        self.files = handle.getMapState("files", "src_file string", "at bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen: dict[str, int] = {}
        for part in rows:
            for file, at in part.groupby("src_file")["at"].min().items():
                seen[file] = min(int(at), seen.get(file, int(at)))
        new = {file: at for file, at in seen.items() if not self.files.containsKey((file,))}
        for file, at in new.items():
            self.files.updateValue((file,), (at,))
        first, last, n, due = self.arrivals.get() if self.arrivals.exists() else (None, None, 0, None)
        waited, alerts = due, []
        for at in sorted(set(new.values())):
            if n and at <= last:
                continue
            if due is not None and at > due * 1_000_000:
                alerts.append((key[0], last, n, due))
            first, last, n = at if first is None else first, at, n + 1
            due = due_second(first, last, n) if n > 1 else None
            # Gaps of less than a second can round to a time that has passed already.
            if due is not None and last > due * 1_000_000:
                alerts.append((key[0], last, n, due))
                due = None
        if due != waited:
            if waited is not None:
                self.handle.deleteTimer(_timer(waited))
            if due is not None:
                self.handle.registerTimer(_timer(due))
        if n:
            self.arrivals.update((first, last, n, due))
        yield pd.DataFrame(alerts, columns=["site", "last_arrival", "n_arrivals", "due_at"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, last, n, due = self.arrivals.get()
        late = due is not None and _timer(due) == expiredTimerInfo.getExpiryTimeInMs()
        if late:
            self.arrivals.update((first, last, n, None))
        yield pd.DataFrame([(key[0], last, n, due)] if late else [], columns=["site", "last_arrival", "n_arrivals", "due_at"])

    def close(self) -> None:
        pass


def overdue_deliveries(feed: DataFrame) -> DataFrame:
    """A stream of alerts from a stream of landed rows in order of arrival.

    A site is the folder of a file. Its next file is due after twice the mean gap between its arrivals so far. The alert
    comes as soon as a row of any site was received later than that. Rows without a file or time are left out.
    """
    # The watermark is the latest arrival in whole milliseconds, rounded up. Rows that arrived just then are not late yet.
    clock = F.timestamp_micros((F.ceil(F.unix_micros("received_at") / 1000) * 1000 + 1000).cast("bigint"))
    rows = feed.where("src_file IS NOT NULL AND received_at IS NOT NULL").select(
        F.regexp_extract("src_file", r"^(?s)(.*)/", 1).alias("site"), "src_file", F.unix_micros("received_at").alias("at"), clock.alias("clock"))
    alerts = rows.withWatermark("clock", "1 millisecond").groupBy("site").transformWithStateInPandas(Deliveries(), ALERT, "Append", "EventTime")
    return alerts.select("site", F.timestamp_micros("last_arrival").alias("last_arrival"), "n_arrivals", F.timestamp_seconds("due_at").alias("due_at"))


def missing_delivery_alerts(spark: SparkSession, store: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the landed files for sites whose next file is overdue; all alerts until now.

    Alerts are appended to ``<out>/alerts``. A run with the same ``out`` goes on where the last one stopped and repeats none.
    """
    out = out or new_work_dir(spark, "deliveries")
    before = spark.conf.get(_PROVIDER)
    # Timers need this state store; a query keeps the one that it was started with.
    spark.conf.set(_PROVIDER, _ROCKS)
    try:
        alerts = overdue_deliveries(feed_stream(spark, table_path(store, "count_feed"), max_files_per_trigger))
        query = alerts.writeStream.format("parquet").option("path", f"{out}/alerts").option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set(_PROVIDER, before)
    query.awaitTermination()
    schema = "site string, last_arrival timestamp, n_arrivals bigint, due_at timestamp"
    return spark.read.schema(schema).parquet(f"{out}/alerts") if fs.exists(spark, f"{out}/alerts") else spark.createDataFrame([], schema)
