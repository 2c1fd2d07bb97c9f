"""Captured topics as a log that streams can read from any moment, in batches of limited size.

``write_topic_log`` stores bus records as Parquet files, each a run of offsets of one
partition of a topic.  ``register_topic_log`` makes the format ``topic_log`` known to a
session.  Its position is the next offset of each partition, kept in the stream's
checkpoint, so a restarted job goes on where it stopped.

    register_topic_log(spark)
    spark.readStream.format("topic_log").option("path", path).option("topic", "UrlFeed")
        .option("startingTimestamp", "2016-10-18T00:00:00Z").option("maxRecordsPerTrigger", 100_000).load()

Only file footers and the offsets at a batch's ends are read to plan a batch.  Tasks read
the records, one task for each file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlens.sources.tables import WIRE_SCHEMA

#: Records in one file of a log.
FILE_RECORDS = 250_000


def write_topic_log(records: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Add bus records to the log at ``path``; a partition's new offsets must lie after those it has there.

    Partitions of any size are split into runs of offsets, so none is written by one task alone.
    """
    order = ("topic", "partition", "offset")
    named = records.select(
        "key", "value", "offset", "timestampType", F.unix_micros("timestamp").alias("micros"), F.col("topic"), F.col("partition")
    )
    ranged = named.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.write.mode("append").option("maxRecordsPerFile", file_records).partitionBy("topic", "partition").parquet(path)


def register_topic_log(spark: SparkSession) -> None:
    spark.dataSource.register(TopicLog)


@dataclass(frozen=True)
class LogFile:
    """A run of offsets of one partition, as the footer of its file describes it."""

    path: str
    records: int
    first: int
    last: int
    latest: int


@dataclass
class OffsetRange(InputPartition):
    """The records of one file from offset ``start`` up to, but not including, ``end``."""

    path: str
    partition: int
    start: int
    end: int


class TopicLog(DataSource):
    """Options: ``path``, ``topic``, and optionally ``startingTimestamp`` (ISO 8601) and ``maxRecordsPerTrigger``.

    Reading starts in each partition at the smallest offset whose timestamp is at or after
    ``startingTimestamp``, and takes every record from there on.  A partition without such an
    offset gives nothing.  Records of one partition with equal offsets stay in one batch, even
    beyond the limit.  A reader sees the files that were there when it started.
    """

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> StructType:
        return WIRE_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return TopicLogReader({k.lower(): v for k, v in self.options.items()})


class TopicLogReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.root, self.topic = options["path"], options["topic"]
        since = options.get("startingtimestamp")
        self.since = None if since is None else _micros(since)
        limit = options.get("maxrecordspertrigger")
        self.limit = None if limit is None else max(1, int(limit))
        self.files: dict[str, list[LogFile]] | None = None
        #: The position up to which batches are planned.  Spark tells it again after a restart.
        self.planned: dict[str, int] = {}

    def initialOffset(self) -> dict[str, int]:
        return {partition: self._beginning(files) for partition, files in self._partitions().items()}

    def latestOffset(self) -> dict[str, int]:
        """The end of the next batch; the limit is shared out so that all partitions end together."""
        starts, counts = {}, {}
        for partition, files in self._partitions().items():
            starts[partition] = self.planned[partition] if partition in self.planned else self._beginning(files)
            counts[partition] = self._waiting(files, starts[partition])
        taken = share_limit(counts, self.limit)
        return {p: self._end_after(files, starts[p], taken[p]) for p, files in self._partitions().items()}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[OffsetRange]:
        self.planned = end
        ranges = []
        for partition, files in self._partitions().items():
            first = start[partition] if partition in start else self._beginning(files)
            last = end.get(partition, first)
            ranges += [OffsetRange(f.path, int(partition), first, last) for f in files if f.last >= first and f.first < last]
        return ranges

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(WIRE_SCHEMA)
        with _file_system(self.root)[0].open_input_file(partition.path) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=4096):
                offsets = batch.column("offset")
                rows = batch.filter(pc.and_(pc.greater_equal(offsets, partition.start), pc.less(offsets, partition.end)))
                columns = {name: rows.column(name) for name in rows.schema.names}
                columns["topic"] = pa.array([self.topic] * len(rows), pa.string())
                columns["partition"] = pa.array(np.full(len(rows), partition.partition), pa.int32())
                columns["timestamp"] = columns["micros"].cast(pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)

    def _partitions(self) -> dict[str, list[LogFile]]:
        """The topic's files by partition, in the order of their offsets."""
        if self.files is None:
            system, root = _file_system(self.root)
            found: dict[str, list[LogFile]] = {}
            for info in system.get_file_info(FileSelector(f"{root}/topic={self.topic}", allow_not_found=True, recursive=True)):
                folder, _, name = info.path.rpartition("/")
                if name.endswith(".parquet") and not name.startswith(("_", ".")):
                    partition = folder.rpartition("partition=")[2]
                    found.setdefault(partition, []).append(_describe(system, info.path))
            self.files = {p: sorted(files, key=lambda f: (f.first, f.last)) for p, files in sorted(found.items())}
        return self.files

    def _beginning(self, files: list[LogFile]) -> int:
        if self.since is None:
            return files[0].first
        for file in files:
            if file.latest >= self.since:
                rows = self._columns(file, ["offset", "micros"])
                return pc.min(rows.filter(pc.greater_equal(rows.column("micros"), self.since)).column("offset")).as_py()
        return max(f.last for f in files) + 1

    def _columns(self, file: LogFile, names: list[str]) -> pa.Table:
        with _file_system(self.root)[0].open_input_file(file.path) as source:
            return pq.read_table(source, columns=names)

    def _waiting(self, files: list[LogFile], start: int) -> int:
        """The number of records from offset ``start`` on; only a file that holds earlier ones too is read."""
        whole = sum(f.records for f in files if f.first >= start)
        return whole + sum(len(self._offsets(f, start)) for f in files if f.first < start <= f.last)

    def _end_after(self, files: list[LogFile], start: int, records: int) -> int:
        """The end of the range that starts at ``start`` and holds ``records`` records."""
        if not records:
            return start
        found = np.zeros(0, dtype=np.int64)
        for file in files:
            if file.last >= start and len(found) <= records:
                found = np.concatenate([found, self._offsets(file, start)])
        found = np.sort(found)
        end = int(found[records]) if len(found) > records else int(found[-1]) + 1
        return max(end, int(found[0]) + 1)

    def _offsets(self, file: LogFile, start: int) -> np.ndarray:
        offsets = self._columns(file, ["offset"]).column("offset").to_numpy()
        return offsets[offsets >= start]


def share_limit(counts: dict[str, int], limit: int | None) -> dict[str, int]:
    """Deal ``limit`` records over the partitions in proportion to what waits in each."""
    total = sum(counts.values())
    if limit is None or total <= limit:
        return counts
    taken = {p: n * limit // total for p, n in counts.items()}
    left = limit - sum(taken.values())
    for partition in sorted(counts, key=lambda p: taken[p] - counts[p])[:left]:
        taken[partition] += 1
    return taken


def _micros(moment: str) -> int:
    parsed = datetime.fromisoformat(moment)
    parsed = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    return (parsed - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def _file_system(root: str) -> tuple[FileSystem, str]:
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(root)


def _describe(system: FileSystem, path: str) -> LogFile:
    with system.open_input_file(path) as source:
        footer = pq.read_metadata(source)
    places = {footer.schema.column(i).name: i for i in range(footer.num_columns)}
    groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
    offsets = [g.column(places["offset"]).statistics for g in groups]
    micros = [g.column(places["micros"]).statistics for g in groups]
    return LogFile(path, footer.num_rows, min(s.min for s in offsets), max(s.max for s in offsets), max(s.max for s in micros))
