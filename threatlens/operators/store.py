"""The keyed threat store: documents upserted by id.

The store is a Parquet table partitioned by a hash of ``id``.  An upsert joins the new
documents with the partitions that they fall into, writes the result beside the table
and then replaces those partitions.  If it stops in between, the next use of the store
finishes it, so nothing is lost; an upsert that is repeated changes nothing.  One writer
at a time may use a store.

In production the same documents can go to a search index with the id as
document key (see ``write_to_index``); this table is the offline equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators.common import materialize
from threatlens.sources.tables import STORE_COLUMNS

#: Partitions of the table.  An upsert rewrites those that it touches.
PARTITIONS = 32
_DOCUMENT = "id bigint, url string, classification string, cluster int, messageId string, createdAt string"


def created_at(ts=None) -> F.Column:
    """Zone-less 'yyyy-MM-ddTHH:mm:ss' text in UTC of ``ts`` (default: the query's current time)."""
    return stamp(F.current_timestamp() if ts is None else ts)


def stamp(ts: F.Column, day: bool = False) -> F.Column:
    """UTC wall time of ``ts`` as text, to the second or to the day, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts).cast("decimal(18,6)"))
    return F.date_format(utc, "yyyy-MM-dd") if day else F.replace(utc.cast("string"), F.lit(" "), F.lit("T"))


def _part() -> F.Column:
    return F.pmod(F.xxhash64("id"), F.lit(PARTITIONS)).cast("int").alias("part")


def latest_per_id(docs: DataFrame, order_cols: list[str]) -> DataFrame:
    """One document per id: the one with the greatest ``order_cols``."""
    doc = F.struct(*STORE_COLUMNS)
    picked = docs.groupBy("id").agg(F.max_by(doc, F.struct(*order_cols)).alias("__doc"))
    return picked.select("__doc.*")


class ThreatStore:
    """A keyed store of threat documents under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table, self.staged = f"{self.path}/documents", f"{self.path}/staged"

    def exists(self) -> bool:
        """True once the starting documents are complete; a half-written start does not count."""
        return self._has(f"{self.table}/_SUCCESS")

    def initialize(self, docs: DataFrame) -> None:
        """Write the starting documents (ids are unique there)."""
        self._write(docs.select(*STORE_COLUMNS, _part()), self.table)

    def read(self) -> DataFrame:
        """All documents, as they are until the next upsert."""
        return self._documents().select(*STORE_COLUMNS)

    def upsert(self, docs: DataFrame, order_cols: list[str]) -> None:
        """Put ``docs`` in the place of those with the same id; among equal new ids the greatest ``order_cols`` wins."""
        new = materialize(latest_per_id(docs, order_cols).select(*STORE_COLUMNS, _part()))
        touched = [row.part for row in new.select("part").distinct().collect()]
        kept = self._documents().where(F.col("part").isin(touched)).join(new.select("id"), "id", "left_anti")
        self._write(kept.unionByName(new), self.staged)
        self._replace_partitions()

    def _documents(self) -> DataFrame:
        if self._has(f"{self.staged}/_SUCCESS") and not self._has(self._done):
            self._replace_partitions()
        return self.spark.read.schema(f"{_DOCUMENT}, part int").parquet(self.table)

    def _replace_partitions(self) -> None:
        staged = self.spark.read.schema(f"{_DOCUMENT}, part int").parquet(self.staged)
        self._write(staged, self.table, partitionOverwriteMode="dynamic")
        path, files = self._file(self._done)
        files.create(path).close()

    def _write(self, docs: DataFrame, path: str, **options: str) -> None:
        docs.hint("rebalance", "part").write.mode("overwrite").options(**options).partitionBy("part").parquet(path)

    @property
    def _done(self) -> str:
        """Tells that the staged partitions are in the table; the next upsert replaces it with them."""
        return f"{self.staged}/_DONE"

    def _has(self, path: str) -> bool:
        path, files = self._file(path)
        return files.exists(path)

    def _file(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())


def write_to_index(docs: DataFrame, resource: str = "url_message/url_message", **options: str) -> None:
    """Write documents to a search index, replacing those of equal id, through its Spark connector, id as document key.

    Needs the index connector on the classpath; the offline store above is the
    tested path.
    """
    writer = docs.select(*STORE_COLUMNS).write.format("org.elasticsearch.spark.sql")
    writer = writer.option("es.mapping.id", "id").option("es.write.operation", "index")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.mode("append").save(resource)
