"""Stream jobs that remember something about each key across batches, in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY = 86_400_000_000


class SilenceAlerts(StatefulProcessor):
    """Passes on the rows of a domain that come first or more than ``silence`` microseconds after the row before them."""

    def __init__(self, silence: int) -> None:
        self.silence = silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_seen", "micros bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(rows)).sort_values(["micros", "partition", "offset"])
        last = self.last.get()[0] if self.last.exists() else None
        before = pd.Series([last, *found["micros"].iloc[:-1]], index=found.index, dtype="Int64")
        self.last.update((int(found["micros"].iloc[-1]),))
        alert = (before.isna() | (found["micros"] - before > self.silence).fillna(True)).astype(bool)
        yield found.assign(before=before)[alert][["topic", "partition", "offset", "domainname", "url", "micros", "before"]]

    def close(self) -> None:
        pass


class RepeatFilter(StatefulProcessor):
    """Passes on the rows whose event did not come at most ``limit`` microseconds before.

    A key is a bucket of events.  Its state holds the last time of each event and drops
    those older than the limit, once for each limit that passes.
    """

    def __init__(self, limit: int) -> None:
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "topic string, uuid string", "micros bigint")
        self.cleaned = handle.getValueState("cleaned", "micros bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(rows), ignore_index=True).sort_values(["micros", "partition", "offset"])
        passed = []
        last: dict[tuple[str, str], int] = {}
        for topic, uuid, micros in zip(found["topic"], found["uuid"], found["micros"].tolist()):
            if uuid is None:
                passed.append(True)
                continue
            event = (topic, uuid)
            if event not in last and self.seen.containsKey(event):
                last[event] = self.seen.getValue(event)[0]
            passed.append(event not in last or micros - last[event] > self.limit)
            last[event] = max(micros, last.get(event, micros))
        for event, micros in last.items():
            self.seen.updateValue(event, (micros,))
        self._forget(int(found["micros"].iloc[-1]))
        yield found[passed]

    def _forget(self, now: int) -> None:
        if not self.cleaned.exists():
            self.cleaned.update((now,))
        elif now - self.cleaned.get()[0] > self.limit:
            for event in [event for event, (micros,) in self.seen.iterator() if now - micros > self.limit]:
                self.seen.removeKey(event)
            self.cleaned.update((now,))

    def close(self) -> None:
        pass


def drop_repeated_events(events: DataFrame, limit: int = DAY, buckets: int = 256) -> DataFrame:
    """Events of a stream without those that their topic brought at most ``limit`` microseconds before.

    Events are the same if topic and ``uuid`` are; without a ``uuid`` they always stay.  A
    repeat that is dropped still counts as the last time its event came.  ``events`` arrive
    in the order of their timestamps; that of a batch doesn't matter.
    """
    # Times travel as text: pandas can't hold all of them, nor whole numbers beside nulls.
    slim = events.select(
        F.pmod(F.xxhash64("topic", F.coalesce("uuid", F.concat_ws(":", "partition", "offset"))), F.lit(buckets)).alias("bucket"),
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("micros"), "type", "uuid", "host",
        F.unix_micros("event_time").cast("string").alias("happened"), "data",
    )
    schema = slim.schema
    kept = slim.groupBy("bucket").transformWithStateInPandas(RepeatFilter(limit), schema, "Append", "None")
    return kept.select(
        "topic", "partition", "offset", "type", "uuid", "host", F.timestamp_micros(F.col("happened").cast("long")).alias("event_time"), "data"
    )


def alert_on_new_domains(rows: DataFrame, silence: int = DAY) -> DataFrame:
    """Rows of a stream whose ``domainname`` is new or returns after a silence, with when it was last seen.

    ``rows`` arrive in the order of their timestamps; that of a batch doesn't matter.  The
    state holds one number for each domain.
    """
    slim = rows.select("topic", "partition", "offset", "domainname", "url", F.unix_micros("timestamp").alias("micros"))
    schema = "topic string, partition int, offset bigint, domainname string, url string, micros bigint, before bigint"
    alerts = slim.groupBy("domainname").transformWithStateInPandas(SilenceAlerts(silence), schema, "Append", "None")
    return alerts.select(
        "topic", "partition", "offset", "domainname", "url", F.timestamp_micros("micros").alias("seen_at"), F.timestamp_micros("before").alias("last_seen")
    )
